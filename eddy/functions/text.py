"""Text expressions: the line tokenizer and the printed text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One separator character: space, tab, line feed, vertical tab, form feed or
#: carriage return (Java's ``\s``). No-break, ideographic and zero-width spaces
#: are not separators and stay inside words.
SEPARATOR = "[ \\t\\n\\x0B\\f\\r]"


def words(line: Column, drop_empty: bool = False) -> Column:
    """Split a line into words, as ``String.split("\\\\s")`` does.

    One trailing carriage return is removed first. Every single separator
    splits, so leading or repeated separators give empty words; trailing empty
    words are dropped; an empty line gives ``[""]`` and a line of separators
    only gives ``[]``. A null line gives null. With ``drop_empty=True`` empty
    words are removed as well.
    """
    body = F.regexp_replace(line, "\\r\\z", "")
    trimmed = F.regexp_replace(body, SEPARATOR + "+\\z", "")
    parts = (
        F.when(body == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SEPARATOR, -1))
    )
    if drop_empty:
        parts = F.filter(parts, lambda w: w != F.lit(""))
    return parts


def join_longs(values: Column) -> Column:
    """``[400, 100, 200]``: a list of numbers as Java prints a ``List<Long>``."""
    return F.concat(
        F.lit("["), F.array_join(F.transform(values, lambda v: v.cast("string")), ", ", "null"), F.lit("]")
    )


def format_pair(left: Column, right: Column, sep: str = ",") -> Column:
    """``left + sep + right`` with ``null`` written for a missing part, e.g. ``xx,null``."""
    return F.concat(
        F.coalesce(left.cast("string"), F.lit("null")),
        F.lit(sep),
        F.coalesce(right.cast("string"), F.lit("null")),
    )
