"""Sources and sinks for sales data: exports, topics, databases and Parquet tables."""
