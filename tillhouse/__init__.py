"""A PySpark retail data warehouse with feed ingestion, a star schema, data quality checks and customer analytics."""

__version__ = "0.2.0"
