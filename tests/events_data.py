"""Small social-event tables built by the tests (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlake.sources.events import EVENT_STRUCT

EVENT_ROW_SCHEMA = f"event_id BIGINT, date DATE, event_type STRING, event {EVENT_STRUCT.simpleString()}"


def event(message_from=None, channel=None, tags=None, message=None, reaction_from=None, reaction_type=None,
          reacted=None, sub_channel=None, sub_user=None, when=None):
    return (None, message_from, None, channel, message, tags, reaction_from, reaction_type, reacted,
            sub_channel, sub_user, when)


def events_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_ROW_SCHEMA)


D = dt.date.fromisoformat

# The lake cases of the tag rules: repeated tags, the window edges, missing channels and
# authors, other event types, case, empty and NULL arrays.
TAG_CASES = [
    (1, D("2024-01-28"), "message", event(1, 10, ["a", "a", "b", "old"])),
    (2, D("2024-01-27"), "message", event(2, 10, ["a", "old", None])),
    (3, D("2024-01-28"), "message", event(1, 11, ["b", None])),
    (4, D("2024-01-26"), "message", event(3, 10, ["b"])),
    (5, D("2024-01-29"), "message", event(4, 10, ["b"])),
    (6, D("2024-01-28"), "message", event(5, None, ["b"])),
    (7, D("2024-01-28"), "reaction", event(6, 10, ["b"])),
    (8, D("2024-01-28"), "message", event(None, 10, ["b"])),
    (9, D("2024-01-28"), "message", event(7, 10, ["B"])),
    (10, D("2024-01-28"), "message", event(8, 10, [])),
    (11, D("2024-01-28"), "message", event(9, 10, None)),
    (1, D("2024-01-28"), "message", event(1, 10, ["a", "a", "b", "old"])),
]
