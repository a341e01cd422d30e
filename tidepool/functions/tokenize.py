"""The three tokenisers of the word-count jobs, as array-valued columns.

* batch: lower-case (Unicode full mapping), cut at every single U+0020
  space, drop empty tokens;
* streaming: lower-case, cut at every newline, U+0020 space and ASCII comma,
  drop empty tokens;
* raw: case kept, cut at every single space, and - like Java's
  ``String.split`` - only trailing empty strings removed, so ``""`` gives
  ``[""]``, ``" "`` gives ``[]`` and ``" a"`` gives ``["", "a"]``.

All three stay inside the JVM (``split``/``filter`` are code-generated), so a
tokeniser never leaves whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_SEPARATOR = " "
STREAMING_SEPARATOR = "[\n ,]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def batch_tokens(value: Column | str) -> Column:
    """Lower-cased tokens cut at single spaces, empty tokens dropped."""
    parts = F.split(F.lower(_col(value)), BATCH_SEPARATOR, -1)
    return F.coalesce(F.filter(parts, lambda t: t != ""), F.array().cast("array<string>"))


def streaming_tokens(value: Column | str) -> Column:
    """Lower-cased tokens cut at newline, space and ASCII comma, empties dropped."""
    parts = F.split(F.lower(_col(value)), STREAMING_SEPARATOR, -1)
    return F.coalesce(F.filter(parts, lambda t: t != ""), F.array().cast("array<string>"))


def split_drop_trailing(value: Column | str, lower: bool = False) -> Column:
    """Split at single spaces keeping leading and inner empties, dropping trailing ones.

    This is the behaviour of Java's ``String.split(" ")``: trailing empty
    strings come only from trailing spaces, so they vanish by splitting the
    right-trimmed string; a non-empty all-space string gives no tokens; the
    empty string gives one empty token.  Null stays null.
    """
    v = _col(value)
    if lower:
        v = F.lower(v)
    trimmed = F.rtrim(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("array<string>"))
        .when(v == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def raw_tokens(value: Column | str) -> Column:
    """Case-kept tokens with leading and inner empty tokens kept."""
    return F.coalesce(split_drop_trailing(value), F.array().cast("array<string>"))
