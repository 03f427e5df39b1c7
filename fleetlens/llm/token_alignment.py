"""Alignment of two tokenizers' tokens, and how often token ids go together.

A byte-level BPE and a SentencePiece model cut the same text in different places.
Where tokens of both end at one byte offset, the text is cut into groups, and the
tokens of a group are linked with each other.  A dictionary per tokenizer leads
from each end offset to the number of tokens up to it; the offsets that both hold,
in order, are the cuts.

In how many documents a pair of ids is linked is counted over the whole corpus.
Each document then looks its pairs up: the frequent ones, a table of bounded size,
in every task, the others through a join.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tokens import encode, load_encoding, slices, vocabulary_path
from fleetlens.operators.barrier import store
from fleetlens.sources.tables import table_path

BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
#: Pairs that every task may hold to look them up, about 24 MB.
FREQUENT_PAIRS = 500_000
#: Groups with more links than this are counted by distinct ids instead of being written out.
WIDE_GROUP = 4096


def cuts(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte offset at which tokens of both lists end, how many tokens of each lie before it; first 0, 0."""
    ends_a = dict(zip(np.cumsum(sizes_a).tolist(), range(1, len(sizes_a) + 1)))
    ends_b = dict(zip(np.cumsum(sizes_b).tolist(), range(1, len(sizes_b) + 1)))
    shared = sorted(ends_a.keys() & ends_b.keys())
    return np.array([0, *map(ends_a.get, shared)]), np.array([0, *map(ends_b.get, shared)])


def linked_pairs(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs, an id of ``a`` times 2^32 plus one of ``b``, and how often each is linked."""
    n_a, n_b = np.diff(cut_a), np.diff(cut_b)
    narrow = np.flatnonzero(n_a * n_b <= WIDE_GROUP)
    sizes = (n_a * n_b)[narrow]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    group = np.repeat(narrow, sizes)
    links = [a[cut_a[group] + within // n_b[group]] << 32 | b[cut_b[group] + within % n_b[group]]]
    times = [np.ones(len(within), np.int64)]
    for i in np.flatnonzero(n_a * n_b > WIDE_GROUP):
        (x, n_x), (y, n_y) = (np.unique(ids[cut[i]:cut[i + 1]], return_counts=True) for ids, cut in ((a, cut_a), (b, cut_b)))
        links.append((x[:, None] << 32 | y).ravel())
        times.append(np.outer(n_x, n_y).ravel())
    pairs, at = np.unique(np.concatenate(links), return_inverse=True)
    totals = np.zeros(len(pairs), np.int64)
    np.add.at(totals, at, np.concatenate(times))
    return pairs, totals


class Aligner:
    """Aligns the tokens of a byte-level BPE vocabulary with those of a SentencePiece model."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.encoding = load_encoding(byte_vocabulary)
        special = {self.encoding.encode_single_token(t) for t in self.encoding.special_tokens_set}
        self.sizes_a = np.array([0 if i in special else len(self.encoding.decode_single_token_bytes(i))
                                 for i in range(self.encoding.n_vocab)])
        self.model = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        spelled = [bytes.fromhex(found[1]) if (found := BYTE_PIECE.fullmatch(p)) else p.replace("\u2581", " ").encode() for p in pieces]
        self.spelled_b = np.array(spelled, object)
        self.sizes_b = np.array([len(s) for s in spelled])
        # Each id as text with what can follow it: more of its group, the other tokenizer's part, the next group.
        self.ids = max(len(self.sizes_a), len(pieces))
        self.shown = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self.ids)], object)

    def _groups(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> str:
        """Groups as ``a1,a2|b1;a3|b2,b3``."""
        shown = np.empty(len(a) + len(b), np.int64)
        shown[np.arange(len(a)) + np.repeat(cut_b[:-1], np.diff(cut_a))] = a
        shown[np.arange(len(b)) + np.repeat(cut_a[1:], np.diff(cut_b))] = b
        shown[cut_a[1:] + cut_b[:-1] - 1] += self.ids
        shown[cut_a[1:] + cut_b[1:] - 1] += 2 * self.ids
        return "".join(self.shown[shown].tolist())[:-1]

    def align(self, text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """n_a, n_b, n_groups, n_links, groups_sha256, pairs and their times for a space and the text."""
        b = np.array(self.model.encode(text) if text else [], np.int64)
        if not len(b) or b"".join(self.spelled_b[b].tolist()) != (" " + text).encode():
            return 0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
        a = encode(self.encoding, " " + text, special=False).astype(np.int64)
        cut_a, cut_b = cuts(self.sizes_a[a], self.sizes_b[b])
        pairs, times = linked_pairs(a, b, cut_a, cut_b)
        groups = hashlib.sha256(self._groups(a, b, cut_a, cut_b).encode()).hexdigest()
        return len(a), len(b), len(cut_a) - 1, int(times.sum()), groups, pairs, times


@functools.lru_cache(maxsize=2)
def _aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def align_documents(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Per row doc_id, n_a, n_b, n_groups, n_links, groups_sha256, and its distinct ``pairs`` with their ``times``.

    A pair is the first tokenizer's id times 2^32 plus the second one's.  Both
    paths must be readable by every executor.  Texts that are null or empty, or
    that a tokenizer does not spell in full, have no tokens: zeros and empty
    values.  Repeated rows are aligned each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_vocabulary, piece_model)
        for batch in slices(batches):
            columns = list(zip(*[aligner.align(t) for t in batch.column("text").to_pylist()]))
            if columns:
                types = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                "pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per linked ``pair`` in how many rows it occurs (``docs``), and whether no pair of its first id occurs in more (``best``)."""
    counts = store(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")), "pair-counts")
    # One row per id of the first tokenizer, so no larger than its vocabulary.
    most = counts.groupBy(F.shiftright("pair", 32).alias("first_id")).agg(F.max("docs").alias("most"))
    return (counts.join(F.broadcast(most), F.shiftright("pair", 32) == F.col("first_id"))
                  .select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")))


def frequent_from(counts: DataFrame, most_pairs: int) -> int:
    """The smallest power of two such that at most ``most_pairs`` pairs occur in that many rows."""
    levels = {r["level"]: r["n"] for r in counts.groupBy(F.length(F.bin("docs")).alias("level")).agg(F.count("*").alias("n")).collect()}
    level, held = max(levels, default=0) + 1, 0
    while level > 1 and held + levels.get(level - 1, 0) <= most_pairs:
        level -= 1
        held += levels.get(level, 0)
    return 1 << level - 1


def score_alignments(docs: DataFrame, byte_vocabulary: str, piece_model: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Alignment figures per row, with what the corpus says about its links.

    ``count_sum`` adds up, over the row's links, in how many rows their pair of
    ids is linked; ``n_best`` counts the links whose pair is linked in as many
    rows as any pair with the same first id.  Both are 0 without links; an empty
    table gives no rows.
    """
    rows = align_documents(docs, byte_vocabulary, piece_model)
    aligned = store(rows.withColumn("row_id", F.monotonically_increasing_id()), "aligned-tokens")
    counts = store(pair_counts(aligned), "scored-pairs")
    least = frequent_from(counts, frequent_pairs)
    frequent = F.broadcast(counts.where(F.col("docs") >= least))
    links = aligned.select("row_id", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")

    def summed(scored: DataFrame) -> DataFrame:
        best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0))
        return scored.groupBy("row_id").agg(best.alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))

    rare = links.join(frequent, "pair", "left_anti").join(counts.where(F.col("docs") < least), "pair")
    scores = summed(links.join(frequent, "pair")).unionByName(summed(rare))
    scores = scores.groupBy("row_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return (aligned.drop("pairs", "times").join(scores, "row_id", "left")
                   .fillna(0, ["n_best", "count_sum"]).drop("row_id"))


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the 50k byte-level and the 32k piece vocabulary line up in every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return score_alignments(docs, vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"))
