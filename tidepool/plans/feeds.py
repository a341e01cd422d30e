"""Jobs over ``int_feeds``: two small integer streams, ``first`` and ``second``.

These exercise the stateless operators: map, split and
select, union, connected maps, placement of rows into partitions and the
generated sources whose size is taken from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.tokenize import raw_tokens
from tidepool.operators import routing
from tidepool.operators.scan import Prefix, positions, prefix_scan
from tidepool.sources import generated
from tidepool.sources.tables import load


def feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The two integer streams, as one table with a ``feed`` column."""
    return load(spark, folder, "int_feeds")


def map_double(spark: SparkSession, folder: str) -> DataFrame:
    """Every element mapped to twice its value, as an exact 64-bit integer."""
    return feeds(spark, folder).select("seq", "value", (F.col("value").cast("long") * 2).alias("doubled"))


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The first and second streams merged, duplicates kept."""
    df = feeds(spark, folder)
    first = df.where(F.col("feed") == "first")
    second = df.where(F.col("feed") == "second")
    return routing.union_all(first, second).select("seq", "feed", "value")


def split_select_other(spark: SparkSession, folder: str) -> DataFrame:
    """Tag ``hadoop`` when the value is 2, else ``other``; keep the ``other`` elements."""
    tagged = routing.tag(feeds(spark, folder), [("hadoop", F.col("value") == 2)], default="other")
    return routing.select_tags(tagged, ["other"]).select("seq", "feed", "value")


def multi_tag_rules(value: str = "value") -> list:
    """The tags of the multi-tag split, in output order."""
    v = F.col(value)
    return [("even", v % 2 == 0), ("large", v >= 100), ("negative", v < 0)]


def split_multi_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Every matching tag (even, large, negative) per element, ``other`` when none."""
    tagged = routing.tag(feeds(spark, folder), multi_tag_rules(), default="other")
    return tagged.select("seq", "value", "tags")


def select_tags(spark: SparkSession, folder: str, names=("even", "negative")) -> DataFrame:
    """Elements carrying any of the selected tags, with all their tags."""
    tagged = routing.tag(feeds(spark, folder), multi_tag_rules(), default="other")
    return routing.select_tags(tagged, list(names)).select("seq", "value", "tags")


def shard_parity_flat_map(spark: SparkSession, folder: str, shards: int = 2, start: int = 1) -> DataFrame:
    """Rows dealt round-robin to two shards from shard 1; a shard emits values whose ``% 2`` is its number."""
    dealt = routing.deal(feeds(spark, folder), "seq", shards, start, name="shard")
    return routing.shard_filter(dealt, "value", "shard").select("seq", "shard", "value")


def custom_partition(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Rows placed by the rule ``value mod n`` (non-negative; null to 0) into that physical partition."""
    df = feeds(spark, folder)
    part = F.coalesce(F.pmod(F.col("value"), F.lit(int(n))), F.lit(0)).cast("int")
    return routing.place(df.select("seq", "value", part.alias("partition")), n)


def parallel_text_write(spark: SparkSession, folder: str, path: str | None = None,
                        replace: bool = False) -> DataFrame:
    """Write the values as text with two writer tasks (dealt from task 1) and read the files back.

    Without ``path`` a fresh folder under the checkpoint folder is used; a
    given ``path`` is replaced only with ``replace=True``.
    """
    from tidepool.session import new_work_dir
    from tidepool.sinks.text import read_lines, write_by_task

    target = path or new_work_dir(spark, "parallel_text_write")
    mode = "overwrite" if (path is None or replace) else "errorifexists"
    dealt = routing.deal(feeds(spark, folder), "seq", 2, 1, name="task")
    write_by_task(dealt, "task", "seq", F.col("value"), target, tasks=2, mode=mode)
    back = read_lines(spark, target)
    return back.select((F.col("task") + 1).alias("file_no"), "line")


def literal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds as labelled collections: ``fromCollection`` holds first, ``fromElements`` second."""
    df = feeds(spark, folder)
    label = F.when(F.col("feed") == "first", F.lit("fromCollection")).otherwise(F.lit("fromElements"))
    pos = positions(df.withColumn("source", label), "seq", "pos", keys=["source"])
    return pos.select("source", "pos", "value")


def long_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """The integers 0..N (both ends included), N the row count of ``int_feeds``."""
    return generated.sequence(spark, 0, feeds(spark, folder).count())


def generated_series(spark: SparkSession, folder: str) -> DataFrame:
    """1..n from an iterator that increments before returning, n the row count."""
    return generated.series(spark, feeds(spark, folder).count())


def counter_source(spark: SparkSession, folder: str) -> DataFrame:
    """The counter source's values 0..n-1, n the row count (read as a bounded source)."""
    return generated.counter(spark, feeds(spark, folder).count())


def co_map_streams(spark: SparkSession, folder: str) -> DataFrame:
    """int_feeds (value as text) and kv_lines (line unchanged) mapped into one (side, seq, text) stream."""
    left = feeds(spark, folder)
    right = load(spark, folder, "kv_lines")
    out = routing.co_map(
        left, right,
        lambda d: d.select("seq", F.col("value").cast("string").alias("text")),
        lambda d: d.select("seq", F.col("value").alias("text")),
    )
    return out.select("side", "seq", "text")


def co_flat_map_shared_state(spark: SparkSession, folder: str) -> DataFrame:
    """Flat-map both streams into tokens that share one keyed state: occurrences seen so far.

    The left stream (int_feeds) emits the value as decimal text, the right
    stream (kv_lines) emits each raw token of its line.  Both sides update the
    same per-token counter, taken in arrival order (``seq``, then left before
    right); ``seen`` is the token's count including this emission.
    """
    left = feeds(spark, folder).where(F.col("value").isNotNull()).select(
        F.lit("left").alias("side"), F.lit(0).alias("side_no"), "seq",
        F.array(F.col("value").cast("string")).alias("tokens"))
    right = load(spark, folder, "kv_lines").select(
        F.lit("right").alias("side"), F.lit(1).alias("side_no"), "seq", raw_tokens("value").alias("tokens"))
    both = left.unionByName(right).select("side", "side_no", "seq", F.posexplode("tokens").alias("pos", "token"))
    ordered = both.withColumn("__arrival", F.col("seq") * 2 + F.col("side_no"))
    seen = prefix_scan(ordered, "__arrival", [Prefix("seen", "count")], keys=["token"], then=["pos"])
    return seen.select("side", "seq", "pos", "token", "seen")


# ----------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect).

MAP_DOUBLE_SQL = "SELECT seq, value, value::BIGINT * 2 AS doubled FROM int_feeds"

UNION_FEEDS_SQL = """
SELECT seq, feed, value FROM int_feeds WHERE feed = 'first'
UNION ALL
SELECT seq, feed, value FROM int_feeds WHERE feed = 'second'
"""

SPLIT_SELECT_OTHER_SQL = "SELECT seq, feed, value FROM int_feeds WHERE value IS NULL OR value <> 2"

_MULTI_TAGS = """
WITH t AS (
  SELECT seq, value, list_filter([CASE WHEN value % 2 = 0 THEN 'even' END,
                                  CASE WHEN value >= 100 THEN 'large' END,
                                  CASE WHEN value < 0 THEN 'negative' END], lambda x: x IS NOT NULL) AS l
  FROM int_feeds
),
tagged AS (SELECT seq, value, CASE WHEN len(l) = 0 THEN ['other'] ELSE l END AS tags FROM t)
"""

SPLIT_MULTI_TAG_SQL = _MULTI_TAGS + "SELECT seq, value, tags FROM tagged"

SELECT_TAGS_SQL = _MULTI_TAGS + """
SELECT seq, value, tags FROM tagged WHERE list_contains(tags, 'even') OR list_contains(tags, 'negative')
"""

SHARD_PARITY_FLAT_MAP_SQL = """
WITH d AS (SELECT seq, value, ((row_number() OVER (ORDER BY seq)) % 2)::INTEGER AS shard FROM int_feeds)
SELECT seq, shard, value FROM d WHERE value % 2 = shard
"""

CUSTOM_PARTITION_SQL = """
SELECT seq, value, coalesce(((value % 3) + 3) % 3, 0)::INTEGER AS partition FROM int_feeds
"""

PARALLEL_TEXT_WRITE_SQL = """
WITH d AS (SELECT value, ((row_number() OVER (ORDER BY seq)) % 2)::INTEGER + 1 AS file_no FROM int_feeds)
SELECT file_no, value::VARCHAR AS line FROM d WHERE value IS NOT NULL
"""

LITERAL_ROWS_SQL = """
SELECT CASE WHEN feed = 'first' THEN 'fromCollection' ELSE 'fromElements' END AS source,
       row_number() OVER (PARTITION BY feed ORDER BY seq) - 1 AS pos, value
FROM int_feeds
"""

LONG_SEQUENCE_SQL = "SELECT range AS value FROM range(0, (SELECT count(*) FROM int_feeds) + 1)"

GENERATED_SERIES_SQL = "SELECT range::INTEGER AS value FROM range(1, (SELECT count(*) FROM int_feeds) + 1)"

COUNTER_SOURCE_SQL = "SELECT range AS value FROM range(0, (SELECT count(*) FROM int_feeds))"

CO_MAP_STREAMS_SQL = """
SELECT 'left' AS side, seq, value::VARCHAR AS text FROM int_feeds
UNION ALL
SELECT 'right' AS side, seq, value AS text FROM kv_lines
"""

CO_FLAT_MAP_SHARED_STATE_SQL = """
WITH sides AS (
  SELECT 'left' AS side, 0 AS side_no, seq, [value::VARCHAR] AS tokens FROM int_feeds WHERE value IS NOT NULL
  UNION ALL
  SELECT 'right' AS side, 1 AS side_no, seq,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM kv_lines
),
t AS (SELECT side, side_no, seq, unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS pos FROM sides)
SELECT side, seq, pos::INTEGER AS pos, token,
       count(*) OVER (PARTITION BY token ORDER BY seq * 2 + side_no, pos ROWS UNBOUNDED PRECEDING) AS seen
FROM t
"""
