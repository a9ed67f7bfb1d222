"""Decoding and JSON expressions for Kafka-shaped records and key-value documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_utf8(raw: Column | str) -> Column:
    """Bytes to text as UTF-8; NULL stays NULL. Invalid sequences are replaced."""
    return _c(raw).cast("string")


def strict_utf8(raw: Column | str) -> Column:
    """Bytes to text as UTF-8; NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(_c(raw).cast("string"))


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let the session's VARIANT parser accept objects that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed(rows: DataFrame, name: str, parsed: Column) -> DataFrame:
    """``rows`` with a parsed value that is computed once per row.

    The optimiser would repeat a costly expression wherever a later column uses it. It doesn't
    look through the unfolding of an array, here one with a single element.
    """
    return rows.select("*", F.explode(F.array(parsed)).alias(name))


def parse_document(text: Column | str) -> Column:
    """JSON text of any shape to a VARIANT; NULL when the text is not exactly one JSON value.

    The parser stops at the end of the first value. So the text is parsed as the only
    element of an array and as the only field of an object: whatever follows the value
    breaks at least one of them.
    """
    text = _c(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(named.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))


def parse_fields(text: Column | str, names: list[str]) -> Column:
    """The named fields of a JSON object as a struct of VARIANTs; bare NaN and Infinity are numbers.

    NULL when the text is not exactly one JSON object (see ``parse_document``).
    """
    text, options = _c(text), {"allowSingleQuotes": "false"}
    kind = f"struct<{', '.join(f'{n}: variant' for n in names)}>"
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", options)
    named = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"struct<v: {kind}>", options)
    return F.when(F.size(listed) == 1, named["v"])


def as_number(value: Column) -> Column:
    """A VARIANT that holds a number as DOUBLE, else NULL: a quoted number is text."""
    kind = F.schema_of_variant(value)
    return F.when(kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL"), F.try_variant_get(value, "$", "double"))


def as_text(value: Column) -> Column:
    """A VARIANT that holds a string as STRING, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def serialize_document(doc: Column | str) -> Column:
    """A VARIANT back to JSON text, keeping null fields and unknown fields."""
    return F.to_json(_c(doc))


def as_object(doc: Column | str) -> Column:
    """The document as ``map<string, variant>`` when it is a JSON object, else NULL."""
    return F.try_variant_get(_c(doc), "$", "map<string,variant>")


def as_array(doc: Column | str) -> Column:
    """The document as ``array<variant>`` when it is a JSON array, else NULL."""
    return F.try_variant_get(_c(doc), "$", "array<variant>")


def has_key(doc: Column | str, path: str) -> Column:
    """True when ``path`` (``$.a.b``) exists in the document, even holding JSON null."""
    return F.try_variant_get(_c(doc), path, "variant").isNotNull()


def get_string(doc: Column | str, path: str) -> Column:
    return F.try_variant_get(_c(doc), path, "string")
