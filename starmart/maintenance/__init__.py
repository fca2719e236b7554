"""Incremental updates to stored tables as deliveries arrive, without a full reload.

Each job commits its changes atomically, so a failed run leaves the tables unchanged. Jobs are idempotent
and safe to rerun, including after an interruption.
"""
