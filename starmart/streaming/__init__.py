"""Structured Streaming jobs for sales and stock.

Sales rows can arrive months late or without an event time, so no job sets a watermark. Late data is never
dropped, and results are independent of arrival order and micro-batch boundaries. Because state cannot be
evicted, Spark's state store holds only aggregates per day or product. State that grows with sales volume is
kept in partitioned tables, where each micro-batch reads only the partitions covering its invoices.
"""
