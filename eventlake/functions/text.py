"""Text expressions: comma tokenisation and tag normal forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(text: Column | str, delimiter: str = ",") -> Column:
    """Split on every delimiter, verbatim: no trimming, no case folding, empty tokens kept.

    ``"a,,b,"`` gives ``["a", "", "b", ""]`` and an empty line gives ``[""]``. The
    delimiter is taken literally (it is quoted before it reaches the regex engine).
    """
    col = F.col(text) if isinstance(text, str) else text
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    return F.split(col, pattern, -1)


def tokens(text: Column | str, delimiter: str = ",") -> Column:
    """One output row per token (``explode`` of :func:`split_tokens`)."""
    return F.explode(split_tokens(text, delimiter))


def normal_form(text: Column | str) -> Column:
    """Leading and trailing Unicode white space removed, then Unicode lower case."""
    col = F.col(text) if isinstance(text, str) else text
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))
