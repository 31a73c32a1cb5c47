"""Point-of-sale analytics on Apache Spark: ingestion, rollups, history, metrics and data quality."""

__version__ = "0.1.0"
