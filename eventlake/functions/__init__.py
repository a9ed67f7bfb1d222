"""Column expressions shared by batch and streaming jobs (all JVM-side, no Python UDFs)."""

from eventlake.functions.text import normal_form, split_tokens, tokens
from eventlake.functions.time import (
    epoch_to_second, lookback_dates, utc_date, utc_hour,
)
from eventlake.functions.json import decode_utf8, parse_document, serialize_document
from eventlake.functions.geo import haversine_km

__all__ = [
    "split_tokens", "tokens", "normal_form", "epoch_to_second", "lookback_dates",
    "utc_date", "utc_hour", "decode_utf8", "parse_document", "serialize_document",
    "haversine_km",
]
