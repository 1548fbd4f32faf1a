"""Sources and sinks: landing lines, topic messages, keyed Parquet tables,
JDBC and text archives."""
