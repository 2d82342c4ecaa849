"""Data sources: Parquet datasets, JDBC databases, Kafka topics and raw records."""
