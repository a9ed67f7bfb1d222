"""Structured Streaming jobs: running word counts, ping de-duplication, the order
service and streamed tag candidates. Each job takes a streaming DataFrame (a Kafka
or file source) plus output and checkpoint paths and returns the started query."""
