"""Exact medians per key without collecting or sorting a key's rows.

A mergeable sketch gives, per key, two values between which the median must lie.
One more aggregate counts the rows below that range as a whole and those inside it by
value.  Only these few counts, at most ``6 / ACCURACY`` of a key's rows, are put in
order to find the middle ranks, so a key may hold any share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def exact_medians(df: DataFrame, key: str, value: str, accuracy: int = ACCURACY) -> DataFrame:
    """``key``, ``median`` and ``n``: the exact median of the key's ``n`` values, null and NaN left out.

    Of an even number of values it is the mean of the two middle ones.  Keys
    without a value are missing; rows without a key are left out.  ``accuracy`` is the
    sketch's: its ranks are wrong by at most ``n / accuracy``.
    """
    rows = df.select(F.col(key).alias("key"), F.col(value).cast("double").alias("v")).where("key is not null and v is not null and not isnan(v)")
    margin = 3 / accuracy
    ranges = rows.groupBy("key").agg(
        F.count("*").alias("n"), F.percentile_approx("v", [0.5 - margin, 0.5 + margin], accuracy).alias("range"))
    counts = (
        rows.join(ranges, "key").where(F.col("v") <= F.col("range")[1])
        .groupBy("key", "n", F.when(F.col("v") >= F.col("range")[0], F.col("v")).alias("v")).agg(F.count("*").alias("rows")))
    upto = F.sum("rows").over(Window.partitionBy("key").orderBy(F.asc_nulls_first("v")).rowsBetween(Window.unboundedPreceding, 0))
    low, high = F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")
    ranked = counts.withColumn("upto", upto)
    middle = F.when((F.col("upto") >= low) & (F.col("upto") - F.col("rows") < low), F.col("v"))
    next_ = F.when((F.col("upto") >= high) & (F.col("upto") - F.col("rows") < high), F.col("v"))
    return ranked.groupBy("key", "n").agg(((F.max(middle) + F.max(next_)) / 2).alias("median")).select(F.col("key").alias(key), "median", "n")
