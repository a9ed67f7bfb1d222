"""Writers: Parquet result tables, the day-partitioned lake, JSON message topics and
keyed upserts."""
