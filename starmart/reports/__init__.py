"""Analytical reports on revenue, products, customers, employees and inventory.

Reports aggregate before applying window functions, so window size depends on the number of calendar periods or
employees rather than on sales volume. Returns count as negative sales unless a report states otherwise.
"""
