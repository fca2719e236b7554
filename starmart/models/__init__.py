"""Estimates and predictions, fitted on the cluster with aggregates or MLlib.

A model that predicts learns only from what was known at its cutoff, and returns the later outcome beside
each prediction, so that its accuracy can be read off the result.
"""
