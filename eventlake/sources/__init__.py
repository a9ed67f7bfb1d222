"""Readers: raw JSON event trees, the Parquet event lake, Kafka-shaped record topics,
text file streams, relational tables over JDBC and key-value snapshots."""
