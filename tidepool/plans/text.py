"""Jobs over ``text_lines`` and ``kafka_records``: word counts and tokenisation.

The three tokenisers differ and the differences change
the counts (see ``tidepool.functions.tokenize``).  Processing time is the
stored ``arrival_ts`` of a line (or the producer timestamp of a message), so
windowed counts are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.tokenize import batch_tokens, raw_tokens, streaming_tokens
from tidepool.operators.wordcount import tuple_lines, windowed_counts, word_counts
from tidepool.session import new_work_dir, stage
from tidepool.sinks.search import FolderBulkTransport, index_actions, one_field_document, send_bulk
from tidepool.sources import kafka
from tidepool.sources.tables import load, spread


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines, spread over all cores when the input arrives in too few partitions."""
    return spread(load(spark, folder, "text_lines"))


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final count per word over all lines with the batch tokeniser."""
    return word_counts(lines(spark, folder), batch_tokens("value"))


def count_lines(counts: DataFrame) -> DataFrame:
    """Word counts rendered as ``word,count`` text lines."""
    return counts.select(F.concat_ws(",", "word", F.col("count").cast("string")).alias("value"))


def word_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The batch word count as the ``word,count`` lines its text output holds."""
    return count_lines(batch_word_count(spark, folder))


def word_count_text_export(spark: SparkSession, folder: str, path: str | None = None,
                           replace: bool = False) -> DataFrame:
    """Write the batch word count as ``(word,count)`` lines into a folder and read it back.

    Without ``path`` a fresh folder under the checkpoint folder is used; a
    given ``path`` is replaced only with ``replace=True``.
    """
    from tidepool.session import new_work_dir
    from tidepool.sinks.text import write_lines

    target = path or new_work_dir(spark, "word_count_text_export")
    mode = "overwrite" if (path is None or replace) else "errorifexists"
    write_lines(batch_word_count(spark, folder), tuple_lines("word", "count"), target, mode=mode)
    return spark.read.text(target)


def tokenize_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's ordered token list with the batch tokeniser."""
    return lines(spark, folder).select("line_id", batch_tokens("value").alias("tokens"))


def tokenize_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's ordered token list with the streaming tokeniser."""
    return lines(spark, folder).select("line_id", streaming_tokens("value").alias("tokens"))


def tokenize_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's raw token list (case kept, only trailing empties removed)."""
    return lines(spark, folder).select("line_id", raw_tokens("value").alias("tokens"))


def windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Words per 3 s processing-time window (by arrival) with the streaming tokeniser."""
    return windowed_counts(lines(spark, folder), streaming_tokens("value"), "arrival_ts", "3 seconds")


def raw_token_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tokens (case kept, empty tokens counted) per 3 s processing-time window."""
    return windowed_counts(lines(spark, folder), raw_tokens("value"), "arrival_ts", "3 seconds", name="token")


def file_keywords(spark: SparkSession, folder: str, most: int = 10) -> DataFrame:
    """Per file, the ``most`` words that set it apart: occurrences times the log of how rare the word is among files."""
    text = load(spark, folder, "text_lines")
    files = text.select("file").distinct().count()
    counts = stage(text.select("file", F.explode(streaming_tokens("value")).alias("word")).groupBy("file", "word").agg(F.count("*").alias("count")), "file-words")
    holders = counts.groupBy("word").agg(F.count("*").alias("files")).where(F.col("files") < files)
    scored = counts.join(holders, "word").withColumn("score", F.round(F.col("count") * F.log(F.lit(files) / F.col("files")), 6))
    rank = F.row_number().over(Window.partitionBy("file").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= most).select("file", "rank", "word", "count", "files", "score")


def search_index_strings(spark: SparkSession, folder: str, index: str = "Text_Lines",
                         doc_type: str = "line") -> DataFrame:
    """Each line as a ``{"data": line}`` index action into a lower-cased index, no id.

    The actions are sent in bulk requests, to a new work folder, and returned with the number of their line.
    """
    actions = index_actions(lines(spark, folder), index, one_field_document("value"), doc_type=doc_type,
                            keep=["line_id"])
    send_bulk(actions, FolderBulkTransport(new_work_dir(spark, "line-requests"))).write.format("noop").mode("overwrite").save()
    return actions.select("line_id", "index", "source")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message records of both topics, as a Kafka reader gives them."""
    return load(spark, folder, "kafka_records")


def kafka_topic_print(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with a value (redeliveries included) as a UTF-8 line."""
    return kafka.decode_lines(messages(spark, folder))


def kafka_windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 3 s window of message time, each message counted once."""
    decoded = kafka.decode_lines(kafka.distinct_messages(messages(spark, folder)), keep=("timestamp",))
    return windowed_counts(decoded, streaming_tokens("line"), "timestamp", "3 seconds")


# ----------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect).  DuckDB's lower() has no final-sigma rule, so a capital sigma
# that ends a word is mapped to the final form first; the rest is the plain lower-case mapping.

_LOWER = r"lower(regexp_replace(value, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"

_BATCH_TOKENS = f"list_filter(string_split({_LOWER}, ' '), lambda t: t <> '')"
_STREAMING_TOKENS = f"list_filter(regexp_split_to_array({_LOWER}, '[\\n ,]'), lambda t: t <> '')"
_RAW_TOKENS = ("CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
               "ELSE string_split(rtrim(value, ' '), ' ') END")

BATCH_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_BATCH_TOKENS}) AS word FROM text_lines) GROUP BY word
"""

WORD_COUNT_TEXT_EXPORT_SQL = f"""
SELECT '(' || word || ',' || count(*)::VARCHAR || ')' AS value
FROM (SELECT unnest({_BATCH_TOKENS}) AS word FROM text_lines) GROUP BY word
"""

WORD_COUNT_LINES_SQL = f"""
SELECT word || ',' || count(*)::VARCHAR AS value
FROM (SELECT unnest({_BATCH_TOKENS}) AS word FROM text_lines) GROUP BY word
"""

TOKENIZE_BATCH_SQL = f"SELECT line_id, {_BATCH_TOKENS} AS tokens FROM text_lines"

TOKENIZE_STREAMING_SQL = f"SELECT line_id, {_STREAMING_TOKENS} AS tokens FROM text_lines"

TOKENIZE_RAW_SQL = f"SELECT line_id, {_RAW_TOKENS} AS tokens FROM text_lines"

WINDOWED_WORD_COUNT_SQL = f"""
WITH t AS (SELECT epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 3000000) AS ws, unnest({_STREAMING_TOKENS}) AS word
           FROM text_lines)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end, word, count(*) AS count
FROM t GROUP BY ws, word
"""

RAW_TOKEN_WINDOW_COUNT_SQL = f"""
WITH t AS (SELECT epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 3000000) AS ws, unnest({_RAW_TOKENS}) AS token
           FROM text_lines)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end, token, count(*) AS count
FROM t GROUP BY ws, token
"""

SEARCH_INDEX_STRINGS_SQL = """
SELECT line_id, 'text_lines' AS "index", to_json(map(['data'], [value])) AS source FROM text_lines
"""

FILE_KEYWORDS_SQL = """
WITH w AS (SELECT file, unnest(regexp_split_to_array(lower(value), '[\\n ,]')) AS word FROM text_lines),
c AS (SELECT file, word, count(*) AS count FROM w WHERE word <> '' GROUP BY ALL),
f AS (SELECT *, count(*) OVER (PARTITION BY word) AS files, (SELECT count(DISTINCT file) FROM text_lines) AS total FROM c),
s AS (SELECT *, round(count * ln(total / files), 6) AS score FROM f WHERE files < total),
r AS (SELECT *, row_number() OVER (PARTITION BY file ORDER BY score DESC, word)::INTEGER AS rank FROM s)
SELECT file, rank, word, count, files, score FROM r WHERE rank <= 10
"""
