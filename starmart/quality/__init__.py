"""Data quality checks for staged values that would fail a load, distort a total, or are likely errors."""
