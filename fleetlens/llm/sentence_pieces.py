"""SentencePiece encoding and decoding through a table of distinct chunks.

A BPE model whose pieces never run on across a word marker treats every marked
word on its own.  Each task therefore keeps a table of the distinct marked
words it has met, lets the library segment each of them once, and joins ids
and decoded text back by position.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tokens import slices, vocabulary_path
from fleetlens.sources.tables import table_path

MARK = "▁"
#: A word with the markers before it, or the markers that end a text.
CHUNK = re.compile(" *[^ ]+| +")


class ChunkTable:
    """Ids and decoded text of marked words, each segmented once while it is kept."""

    def __init__(self, path: str, limit: int = 500_000, longest: int = 100):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError(f"{path}: pieces cross word markers")
        if self.model.normalize("a  ﬁ b ") != f"{MARK}a{MARK}{MARK}ﬁ{MARK}b{MARK}":
            raise ValueError(f"{path}: the model rewrites text before it splits words")
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        self.limit, self.longest = limit, longest
        self.known: dict[str, tuple[bytes, str]] = {}

    def look_up(self, chunks: list[str]) -> list[tuple[bytes, str]]:
        found = list(map(self.known.get, chunks))
        if None in found:
            fresh = self._segment(list({c for c, f in zip(chunks, found) if f is None}))
            if len(self.known) > self.limit:
                self.known.clear()
            self.known.update({c: f for c, f in fresh.items() if len(c) <= self.longest})
            found = [fresh[c] if f is None else f for c, f in zip(chunks, found)]
        return found

    def _segment(self, chunks: list[str]) -> dict[str, tuple[bytes, str]]:
        """The library's ids and decoded text of each chunk.

        The library puts a marker before a text by itself, so a chunk goes in
        without its first one; a single marker cannot be given that way.
        """
        ids = self.model.encode([c[1:] for c in chunks], num_threads=1)
        ids = [i or [self.model.piece_to_id(MARK)] for i in ids]
        packed = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        edges = [0, *accumulate(4 * len(i) for i in ids)]
        texts = self.model.decode(ids, num_threads=1)
        return {c: (packed[a:b], " " + t) for c, a, b, t in zip(chunks, edges, edges[1:], texts)}

    def encode(self, text: str | None) -> tuple[bytes, str]:
        """Ids with begin and end (little-endian uint32) and what they decode to."""
        if not text:
            return self.begin + self.end, ""
        found = self.look_up(CHUNK.findall(" " + text.replace(MARK, " ")))
        return self.begin + b"".join([f[0] for f in found]) + self.end, "".join([f[1] for f in found])[1:]


@functools.lru_cache(maxsize=2)
def _table(path: str) -> ChunkTable:
    return ChunkTable(path)


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """Per row ``doc_id``, ``ids`` (packed little-endian uint32, with begin and end) and ``decoded``.

    ``model`` is a path that every executor can read.  Null and empty texts
    give begin and end only and decode to an empty text; repeated rows are
    encoded each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in slices(batches):
            found = [table.encode(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.binary()),
                 pa.array([f[1] for f in found], pa.string())], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary, decoded string")


def document_piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    coded = encode_and_decode(docs, vocabulary_path("piece_bpe_32k.model"))
    return coded.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
