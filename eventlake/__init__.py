"""eventlake: event-lake, word-stream, location-ping and order-service data jobs on Spark.

Every job is a DataFrame plan: sources read raw files, Kafka-shaped record tables or
relational tables; functions hold column expressions; operators hold reusable
relational building blocks; plans hold the batch jobs; streaming holds the
Structured Streaming jobs.
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
