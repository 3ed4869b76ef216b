"""A retail medallion pipeline (bronze, silver, gold) on Spark, with data quality checks, reports and streaming jobs."""

__version__ = "0.1.0"
