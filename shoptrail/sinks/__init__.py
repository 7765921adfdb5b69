"""Output sinks: Parquet tables, the console, Kafka topics and JDBC tables."""
