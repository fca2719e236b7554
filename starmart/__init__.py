"""A sales and inventory warehouse on PySpark, from raw staging tables to star schema and reports."""
