"""Batch jobs. Each public ``*_job``/query function takes its inputs as arguments;
functions taking ``(spark, tables_dir)`` read the standard Parquet tables from that folder."""
