"""Word counts: per input, per processing-time window, and as result lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_tokens(df: DataFrame, tokens: Column, name: str = "word") -> DataFrame:
    """One row per token (keeps the other columns)."""
    return df.withColumn(name, F.explode(tokens))


def word_counts(df: DataFrame, tokens: Column, name: str = "word") -> DataFrame:
    """One row per distinct token with its number of occurrences."""
    return df.select(F.explode(tokens).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("count"))


def windowed_counts(df: DataFrame, tokens: Column, time_col: str, duration: str = "3 seconds",
                    name: str = "word", watermark: str | None = None) -> DataFrame:
    """Token counts per tumbling window of ``time_col`` (epoch aligned).

    Works on batch and streaming input; on a stream pass ``watermark`` (a
    delay such as ``"0 seconds"``) so each window is emitted once, when it
    closes, in append mode.
    """
    src = df.withWatermark(time_col, watermark) if watermark is not None else df
    out = (src.select(F.window(time_col, duration).alias("w"), F.explode(tokens).alias(name))
              .groupBy("w", name).agg(F.count(F.lit(1)).alias("count")))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), name, "count")


def tuple_lines(*cols: Column | str, label: str | None = None) -> Column:
    """Render columns as ``(a,b,...)``, optionally prefixed with ``label> ``."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    body = F.concat(F.lit("("), F.concat_ws(",", *[p.cast("string") for p in parts]), F.lit(")"))
    return F.concat(F.lit(f"{label}> "), body) if label else body
