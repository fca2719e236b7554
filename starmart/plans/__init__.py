"""Business logic that transforms staging tables into priced sales, invoices and stock balances.

Each module defines DataFrame transformations, followed by the jobs that apply them to a
staging location.
"""
