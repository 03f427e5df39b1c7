"""Removal of lines that follow a template recurring across documents.

Lines are parsed like log messages, by a tree of fixed depth: the first level is
the number of tokens, the next ones the leading tokens, with every token that
holds a digit read as a variable field.  Below that, lines belong to one
template if they agree in all but one of four stretches of tokens; that stretch
is the template's variable part.  Each line is therefore filed under a few
template keys instead of being compared with the templates met so far, which
makes the result independent of order and lets Spark count templates with
partial aggregates.

A template needs several constant words, and twice as many as variable fields;
other lines, such as rows of a table, recur by their exact words only.  Lines
without a letter never recur.

A line recurs if documents with at least three different texts use it.  For a
passage, a line of more than fifty tokens, two texts that hold it word for word
are enough.  Lines of fewer than four tokens are common by chance: they need a
share of all texts.  Recurring lines stay in the document with the smallest id and
go from all others.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tokens import slices
from fleetlens.operators.barrier import TEXT_ROWS, store
from fleetlens.sources.tables import table_path

DIGIT = re.compile(r"\d")
LEADING = 2
STRETCHES = 4
#: Constant words that a template needs at least.
CONSTANT_WORDS = 5
#: Lines with this many constant words may vary in a whole stretch; others only in tokens with digits.
STRETCH_WORDS = 12
#: Shorter lines recur only if this share of all texts, and this many, hold them.
SHORT_TOKENS, SHORT_SHARE, SHORT_TEXTS = 4, 0.001, 20
#: Longer lines are passages, which no two texts hold word for word by chance.
PASSAGE_TOKENS, PASSAGE_TEXTS = 50, 2
#: A document that would lose this many lines, and over half of its words, to one other document is a copy of it.
COPIED_LINES = 3
#: What a key stands for, held in its last two bits.
TEMPLATE, SHORT, PASSAGE = ALL_KINDS = range(3)


def _key(text: str, kind: int) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 3 << 2 | kind


def line_keys(words: list[str]) -> list[int]:
    """Keys of what a line of these words can recur as."""
    exact = " ".join(words)
    if not any(map(str.isalpha, exact)):
        return []
    if len(words) < SHORT_TOKENS:
        return [_key(exact, SHORT)]
    keys = [_key(exact, PASSAGE)] if len(words) > PASSAGE_TOKENS else []
    tokens = ["<*>" if DIGIT.search(w) else w for w in words] if DIGIT.search(exact) else words
    constant = len([t for t in tokens if (t[0].isalpha() or any(map(str.isalpha, t))) and "<*>" not in t])
    if constant < CONSTANT_WORDS or 3 * constant < 2 * len(tokens):
        return [*keys, _key(exact, TEMPLATE)]
    path, rest = f"{len(tokens)} {' '.join(tokens[:LEADING])}", tokens[LEADING:]
    masks = [" ".join(rest)]
    if constant >= STRETCH_WORDS:
        edges = [len(rest) * i // STRETCHES for i in range(STRETCHES + 1)]
        masks += [" ".join([*rest[:a], "<*>", *rest[b:]]) for a, b in zip(edges, edges[1:])]
    return keys + [_key(f"{path}\n{i}\n{mask}", TEMPLATE) for i, mask in enumerate(masks)]


def _row_key(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id.cast("long"), text.cast("string"))


def _lines(docs: DataFrame, kinds: Collection[int]) -> DataFrame:
    """A row for each line that can recur: the row's and text's keys, doc_id, line number, keys, words of the line and of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                lines = [line.split() for line in (text or "").split("\n")]
                total = sum(map(len, lines))
                found += [(row, i, own, len(words), total) for i, words in enumerate(lines) if (own := [k for k in line_keys(words) if k & 3 in kinds])]
            columns = list(zip(*found)) or [()] * 5
            rows, *figures = (pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int32(), pa.int32()]))
            yield pa.RecordBatch.from_arrays([batch.column(c).take(rows) for c in ("row_key", "text_key", "doc_id")] + figures,
                                             ["row_key", "text_key", "doc_id", "line", "keys", "words", "text_words"])

    rows = docs.select(_row_key(docs["doc_id"], docs["text"]).alias("row_key"), F.xxhash64(docs["text"].cast("string")).alias("text_key"),
                       docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(run, "row_key long, text_key long, doc_id long, line int, keys array<long>, words int, text_words int")


def repeated_lines(docs: DataFrame, least_texts: int = 3, kinds: Collection[int] = ALL_KINDS, leave_copies: bool = False) -> DataFrame:
    """Line numbers to drop, as ``drop_key`` (of doc_id and text) and ``dropped`` (array, from 0).

    With ``leave_copies``, a document that is mostly a copy of another one
    keeps all its lines, so that it can still be recognised as a copy.
    """
    filed = store(_lines(docs, kinds), "template-keys", TEXT_ROWS).withColumn("key", F.explode("keys")).drop("keys")
    short = max(SHORT_TEXTS, math.ceil(SHORT_SHARE * docs.count()))
    kind = F.col("key").bitwiseAND(3)
    needed = F.when(kind == SHORT, short).when(kind == PASSAGE, PASSAGE_TEXTS).otherwise(least_texts)
    recurring = (filed.groupBy("key", "text_key").agg(F.min("doc_id").alias("first"))
                      .groupBy("key").agg(F.count("*").alias("texts"), F.min("first").alias("first"))
                      .where(F.col("texts") >= needed).select("key", "first"))
    later = filed.join(recurring, "key").where("doc_id > first")
    lines = later.groupBy("row_key", "line").agg(F.min("first").alias("first"), F.first("words").alias("words"),
                                                 F.first("text_words").alias("text_words"))
    sources = lines.groupBy("row_key", "first").agg(F.collect_list("line").alias("lines"), F.sum("words").alias("words"),
                                                    F.first("text_words").alias("text_words"))
    copied = (F.size("lines") >= COPIED_LINES) & (2 * F.col("words") > F.col("text_words"))
    texts = sources.groupBy(F.col("row_key").alias("drop_key")).agg(F.flatten(F.collect_list("lines")).alias("dropped"),
                                                                    F.max(copied).alias("copy"))
    return texts.where(~F.col("copy") | F.lit(not leave_copies)).drop("copy")


def drop_repeated_lines(docs: DataFrame, least_texts: int = 3, kinds: Collection[int] = ALL_KINDS,
                        leave_copies: bool = False) -> DataFrame:
    """``docs`` as a struct column ``row`` with ``text`` (cleaned) and ``n_dropped``.

    Lines that are kept stay as they are, in order.  Null and empty texts have
    no lines to drop; equal rows lose the same lines; an empty table gives no
    rows.  Other columns are carried along inside ``row``.
    """
    dropped = repeated_lines(docs, least_texts, kinds, leave_copies)
    rows = docs.select(F.struct("*").alias("row"), _row_key(docs["doc_id"], docs["text"]).alias("row_key"))
    joined = rows.join(dropped, F.col("row_key") == F.col("drop_key"), "left")
    text = F.col("row")["text"].cast("string")
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("dropped", i))
    return joined.select("row", F.when(F.col("dropped").isNull(), text).otherwise(F.array_join(kept, "\n")).alias("text"),
                         F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"))


def without_repeated_lines(docs: DataFrame, kinds: Collection[int] = ALL_KINDS, leave_copies: bool = False) -> DataFrame:
    """``docs`` with cleaned texts; a document that has no word left after losing lines goes."""
    cleaned = drop_repeated_lines(docs, kinds=kinds, leave_copies=leave_copies)
    emptied = (F.col("n_dropped") > 0) & (F.btrim("text", F.lit(" \t\n\x0b\f\r")) == "")
    changes = {"text": F.col("text")} | ({"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    columns = [changes.get(c, F.col("row")[c]).alias(c) for c in docs.columns]
    return cleaned.where(~emptied).select(columns)


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines of recurring templates, and how many lines went."""
    cleaned = drop_repeated_lines(spark.read.parquet(table_path(tables_dir, "documents")))
    return cleaned.select(F.col("row")["doc_id"].alias("doc_id"), "text", "n_dropped")
