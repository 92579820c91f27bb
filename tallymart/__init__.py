"""A retail data warehouse on Spark: staging, star schema, change data capture and data quality."""

__version__ = "0.1.0"
