"""A PySpark invoice warehouse: source CSV files to bronze, silver, a validated star schema and reports."""

__version__ = "0.1.0"
