"""Quality rules for documents and for the hosts they come from.

Every document is measured against fixed rules.  Failures are then counted per
host (the ``source`` column), and each host's failure rate is shrunk towards the
rate of all hosts with a beta prior.  The prior's weight follows from how much more
the hosts' rates differ than chance alone would make them, so that a host with a
handful of documents is neither condemned for one bad page nor trusted for one good one.

The limits of the finer rules are widened on hosts that fail less often than all
hosts together, and narrowed on the others.  Documents far from the limits stay or go
whatever their host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.barrier import evaluate_once, store
from fleetlens.sources.tables import table_path

BLANKS = " \t\n\x0b\f\r"
#: Limits of the finer rules are widened or narrowed by this factor at most.
MOST_LENIENT = 2.0


def text_figures(docs: DataFrame, carry: bool = False) -> DataFrame:
    """The rule figures of every row's whole text, with ``doc_id`` and ``host``.

    n_words, word_chars, n_symbols, n_dup_lines (lines equal to an earlier
    one), n_repeat_words (words in three-word windows that occur at least
    twice), base_failed, and ``excess``: the largest of the finer rules' figures
    as a share of its limit.  Null counts as an empty text.  With ``carry``, the
    struct ``row`` holds all columns of the row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    host = F.coalesce(F.col("source").cast("string"), F.lit(""))
    bare = F.btrim(text, F.lit(BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), host.alias("host"), text.alias("text"),
                       *([F.struct("*").alias("row")] if carry else []))
    rows = evaluate_once(rows, n_symbols=F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long"),
                         lines=lines, words=F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \t-\r]+")))
    rows = evaluate_once(rows.drop("text"), n_words=F.size("words").cast("long"),
                         word_chars=F.length(F.array_join("words", "")).cast("long"),
                         n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                         windows=F.transform("words", lambda w, i: F.xxhash64(
                             w, F.get("words", i + 1), F.get("words", i + 2))))
    # The last two windows are cut off by the end of the text.
    windows = F.slice("windows", 1, F.greatest(F.size("windows") - 2, F.lit(0)))
    rows = evaluate_once(rows.drop("words", "lines"), windows=windows)
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    rows = evaluate_once(rows, placed=F.when(repeats, F.sort_array(placed))).drop("windows")
    twice = F.filter(F.transform("placed", lambda p, k: F.when(
        (p["w"] == F.get("placed", k - 1)["w"]) | (p["w"] == F.get("placed", k + 1)["w"]), p["i"])), lambda i: i.isNotNull())
    rows = evaluate_once(rows, at=F.sort_array(twice)).drop("placed")
    # Each window adds the words that the next one does not cover.
    covered = F.aggregate(F.transform("at", lambda i, k: F.least(F.coalesce(F.get("at", k + 1) - i, F.lit(3)), F.lit(3))),
                          F.lit(0), lambda total, n: total + n)
    rows = rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("at")
    words, repeated, chars = F.col("n_words"), F.col("n_repeat_words"), F.col("word_chars")
    excess = F.greatest(10 * F.col("n_symbols") / words, repeated / (0.3 * words), F.col("n_dup_lines") / 5, 2 * words / chars,
                        chars / (15 * words))
    return rows.withColumns({"base_failed": (words < 50) | (100 * repeated > 50 * words),
                             "excess": F.when(words > 0, excess).otherwise(0.0)})


def host_limits(figures: DataFrame) -> DataFrame:
    """Per host its shrunk failure rate, ``host_rate``, and ``leniency``, the factor for the finer rules' limits.

    The prior is fitted by the method of moments; five sums reach the driver.
    """
    failed = F.count_if(F.col("base_failed") | (F.col("excess") > 1))
    hosts = figures.groupBy("host").agg(F.count("*").alias("_n"), failed.alias("_failed"))
    n, f = F.col("_n").cast("double"), F.col("_failed").cast("double")
    k, rows, fails, squares, spread = hosts.agg(F.count("*"), F.sum(n), F.sum(f), F.sum(n * n), F.sum(f * f / n)).first()
    mean = fails / rows if rows else 0.0
    weight = 1e6
    if 0 < mean < 1 and k > 1:
        # Squared deviations beyond those of equal hosts, as a share of what hosts that always or never fail would add.
        share = ((spread - fails * mean) / (mean * (1 - mean)) - (k - 1)) / (rows - squares / rows - (k - 1) or 1.0)
        weight = min(1 / share - 1, 1e6) if 0 < share < 1 else 1e6 if share <= 0 else 0.0
    rate = (f + F.lit(mean * weight)) / (n + F.lit(weight))
    leniency = F.when(rate > 0, F.least(F.greatest(F.lit(mean) / rate, F.lit(1 / MOST_LENIENT)), F.lit(MOST_LENIENT))).otherwise(
        MOST_LENIENT if mean else 1.0)
    return hosts.select("host", rate.alias("host_rate"), leniency.alias("leniency"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Rule figures and verdict for every row of ``docs`` (doc_id, text, source).

    An empty or null text fails the base rules; a null source is one host of
    its own; repeated rows are judged each; an empty table gives no rows; other
    columns are ignored.
    """
    figures = store(text_figures(docs), "text-figures")
    return figures.join(host_limits(figures), "host").withColumn("kept", ~F.col("base_failed") & (F.col("excess") <= F.col("leniency")))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the rules keep.

    Only documents near the limits, for which the host decides, are joined with
    their host; the others do not leave their task.
    """
    figures = store(text_figures(docs, carry=True), "judged-documents")
    passed = figures.where(~F.col("base_failed"))
    clear = passed.where(F.col("excess") <= 1 / MOST_LENIENT)
    open_cases = passed.where((F.col("excess") > 1 / MOST_LENIENT) & (F.col("excess") <= MOST_LENIENT))
    lenient = open_cases.join(host_limits(figures), "host").where("excess <= leniency")
    return clear.select("row.*").unionByName(lenient.select("row.*"))


def document_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule figures and verdict for every document."""
    verdicts = judge_documents(spark.read.parquet(table_path(tables_dir, "documents")))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "host", "host_rate", "leniency")
