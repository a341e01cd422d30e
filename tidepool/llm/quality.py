"""Quality rules whose cutoffs are certified on labelled documents.

Text measures are column expressions, so the whole job runs in the JVM.  A rule
rejects documents whose measure lies above a cutoff.  For every stratum the
strictest cutoff is taken for which the labelled good documents prove a small
false-rejection rate: with ``k`` of ``n`` good documents above the cutoff, the
exact binomial probability of so few at the allowed rate must not exceed the
allowed error.  The allowed rate is split among the rules and the error among
all (stratum, rule) tests, so with the stated confidence no stratum loses more
than the stated share of its good documents.  Along one rule, cutoffs are tested from lenient
to strict up to the first failure, which needs no further correction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import stage
from tidepool.sources.tables import load

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Measures that reject a document when too large, with the cutoffs to choose from.
RULES = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75, 1.0, 1.5, 2.5],
    "capital_share": [0.05, 0.08, 0.12, 0.2, 0.3, 0.4, 0.5, 0.6, 0.75, 0.9],
    "repeat_share": [0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45],
    "dup_lines_per_word": [0.001, 0.002, 0.005, 0.01, 0.02, 0.035, 0.05, 0.075, 0.1, 0.15],
}
OTHER = "other"


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its counts, all long; the other columns stay.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words inside three-word windows that occur twice or
    more) and ``n_capitals`` (A-Z).  A null text has no words.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split("__body", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    split = (
        docs.withColumn("__body", body).drop(text)
        .withColumn("__lines", lines)
        .select(
            "*",
            F.filter(F.split("__body", WORD_GAP), lambda word: word != "").alias("__words"),
            F.regexp_count("__body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count("__body", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
            (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        )
        .drop("__body", "__lines")
    )
    hashed = split.select(
        "*",
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.transform("__words", lambda word: F.xxhash64(word)).alias("__hashes"),
    ).drop("__words")
    after = lambda column, n: F.slice(column, n + 1, F.greatest(F.size(column) - n, F.lit(0)))
    pairs = F.zip_with("__hashes", after("__hashes", 1), lambda a, b: F.xxhash64(a, b))
    windows = F.slice(
        F.zip_with(pairs, after("__hashes", 2), lambda a, b: F.xxhash64(a, b)),
        1, F.greatest(F.size("__hashes") - 2, F.lit(0)))
    placed = hashed.withColumn(
        "__windows", F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("w"), at.alias("at"))))
    ).drop("__hashes")
    twice = F.flatten(F.zip_with(
        "__windows", after("__windows", 1),
        lambda a, b: F.when(a["w"] == b["w"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>"))))
    covered = F.aggregate(
        F.sort_array(F.array_distinct(twice)),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda seen, at: F.struct((seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n"), at.alias("last")),
        lambda seen: seen["n"],
    )
    return placed.withColumn("n_repeat_words", covered).drop("__windows")


def log_factorial(n: Column) -> Column:
    """The natural logarithm of ``n!``: exact up to 20, then Stirling's series (error below 1e-12)."""
    x = n.cast("double")
    series = x * F.log(x) - x + F.log(x * (2 * math.pi)) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_at_most(k: Column, n: Column, rate: float) -> Column:
    """The probability of ``k`` or fewer successes in ``n`` trials at ``rate``, for ``k`` below the mean.

    Terms further below ``k`` than 40 standard deviations are left out; they
    are smaller than any double.
    """
    spread = (F.sqrt(n * rate) * 40).cast("long") + 40

    def term(i: Column) -> Column:
        return F.exp(log_factorial(n) - log_factorial(i) - log_factorial(n - i)
                     + i * math.log(rate) + (n - i) * math.log1p(-rate))

    return F.aggregate(F.sequence(F.greatest(F.lit(0).cast("long"), k - spread), k), F.lit(0.0), lambda total, i: total + term(i))


def rule_values() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "capital_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_lines_per_word": F.col("n_dup_lines") / words,
    }


def _levels() -> Column:
    """For each rule, how many of its cutoffs the document lies above."""
    values = rule_values()
    return F.array(*(
        F.struct(F.lit(rule).alias("rule"), sum((values[rule] > c).cast("int") for c in cutoffs).alias("level"))
        for rule, cutoffs in RULES.items()
    ))


def certified_cutoffs(
    good: DataFrame, rejected: float = 0.03, error: float = 0.05
) -> DataFrame:
    """Choose cutoffs per stratum from the measures of good documents.

    ``good`` has a ``stratum`` and the counts of :func:`text_measures`.  Returns
    ``stratum, rule, level``: documents above at least ``level`` cutoffs of the
    rule are rejected.  A rule that can't be certified in a stratum has no row
    there.
    """
    totals = good.groupBy("stratum").agg(F.count("*").alias("n"))
    totals = totals.crossJoin(totals.agg(F.count("*").alias("strata")))
    counts = (
        good.select("stratum", F.explode(_levels()).alias("r")).select("stratum", "r.*")
        .groupBy("stratum", "rule", "level").agg(F.count("*").alias("here"))
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(max(map(len, RULES.values()))))).alias("level")
    grid = totals.select("stratum", "n", "strata", F.explode(F.array(*map(F.lit, RULES))).alias("rule")).select("*", steps)
    stricter = Window.partitionBy("stratum", "rule").orderBy(F.desc("level"))
    rate = rejected / len(RULES)
    tried = (
        grid.join(counts, ["stratum", "rule", "level"], "left")
        .withColumn("k", F.sum(F.coalesce("here", F.lit(0))).over(stricter))
        .withColumn("chance", F.when(F.col("k") < F.col("n") * rate, binomial_at_most(F.col("k"), F.col("n"), rate)).otherwise(1.0))
        .withColumn("failed", F.max((F.col("chance") > error / (F.col("strata") * len(RULES))).cast("int")).over(stricter))
    )
    return tried.where("failed = 0").groupBy("stratum", "rule").agg(F.min("level").alias("level"))


def quality_verdicts(measured: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with the counts of :func:`text_measures`.

    ``labels`` (``doc_id``, ``quality``) marks good documents with 1.  Documents
    with fewer than 50 words, or with more than half of them in repeated
    windows, fail the base rules; the certified rules decide on the others.

    Every stratum has cutoffs of its own, and null is one of them.  Rows without
    ``doc_id`` are judged but never used as labelled ones.  In a stratum without
    enough labels only the base rules apply.
    """
    marked = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    good = measured.join(marked, "doc_id", "left_semi").where("n_words >= 50 and 2 * n_repeat_words <= n_words")
    name = F.coalesce(F.col(stratum).cast("string"), F.lit(OTHER))
    chosen = certified_cutoffs(good.withColumn("stratum", name)).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "level"))).alias("levels"))
    # Only a stratum with hundreds of good documents has a row in chosen, and joining by key would put a language in one task.
    judged = measured.withColumn("stratum", name).join(F.broadcast(chosen), "stratum", "left")
    over = F.exists(_levels(), lambda r: F.coalesce(r["level"] >= F.element_at("levels", r["rule"]), F.lit(False)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        judged.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(over, F.lit(False)))
        .drop("stratum", "levels")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all ``documents``, certified per language on ``labels``."""
    docs = load(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text")
    measured = stage(text_measures(docs), "measures")
    return quality_verdicts(measured, load(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``, ``lang``) that pass the quality rules, columns as they are."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "lang", "text")
    return quality_verdicts(stage(text_measures(whole), "measures"), labels).where("kept").select("row.*")
