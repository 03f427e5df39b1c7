"""A supervised text classifier on averaged subword embeddings.

Words, pairs of neighbouring words and character n-grams are hashed to
buckets, each bucket has a learned vector, a document is the mean of its
features' vectors, and a softmax layer turns that mean into class
probabilities.  Stochastic gradient descent in numpy learns vectors and layer
together on a bounded sample of labelled documents.

The layer is linear, so a trained model folds into one number per bucket: a
document's score needs the mean of those numbers over its features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tokens import slices
from fleetlens.sources.tables import table_path

BUCKETS = 1 << 17
GRAMS = (3, 4)
END_MARKS = 20
#: Text that is scored at once; its features take over a hundred times as much memory.
SCORED_BYTES = 1 << 19
PRIME = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.full(64, 1_000_003, np.uint64))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * PRIME) >> np.uint64(64 - 17)).astype(np.int64)


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of whole texts: the bucket of each, and the text it is from."""
    joined = "\n" + "\n".join(t or "" for t in texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    codes[blank] = 32
    owner = np.repeat(np.arange(len(texts)), [len(t or "") + 1 for t in texts])
    owner = np.concatenate([[0], owner])
    found, where = [], []
    for n in GRAMS:  # n-grams of one word, which may take in the blank on either side
        if len(codes) < n:
            continue
        size = len(codes) - n + 1
        hashed = np.full(size, n, np.uint64)
        inside = np.ones(size, bool)
        for i in range(n):
            hashed = hashed * np.uint64(1_000_003) + codes[i:i + size]
            if 0 < i < n - 1:
                inside &= ~blank[i:i + size]
        at = np.flatnonzero(inside)
        found.append(hashed[at])
        where.append(owner[at + 1])
    starts = np.flatnonzero(~blank[1:] & blank[:-1]) + 1
    if len(starts):
        ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
        letters = np.flatnonzero(~blank)
        offset = letters - np.repeat(starts, ends - starts)
        edges = np.concatenate([[0], np.cumsum(ends - starts)[:-1]])
        words = np.add.reduceat(codes[letters] * POWERS[offset % 64], edges)
        found.append(words)
        where.append(owner[starts])
        pair = np.flatnonzero(owner[starts[1:]] == owner[starts[:-1]])
        # A word that follows itself is one feature whatever the word, so that stutter can be learned.
        found.append(np.where(words[pair] == words[pair + 1], np.uint64(1), words[pair] * np.uint64(31) + words[pair + 1]))
        where.append(owner[starts[pair]])
    # End marks: with them, a text of two or three words is not judged by those alone.
    found.append(np.full(len(texts) * END_MARKS, 2, np.uint64))
    where.append(np.repeat(np.arange(len(texts)), END_MARKS))
    return _bucket(np.concatenate(found)), np.concatenate(where)


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], dim: int = 8, epochs: int = 4, rate: float = 4.0,
          seed: int = 7) -> tuple[np.ndarray, float]:
    """Learn from (buckets, their shares of the document, label 0 or 1).

    Returns the folded model: a number per bucket and a bias.  Without samples
    the model is neutral, and with one class only it leans to that class.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    layer, bias = rng.normal(0, 1 / np.sqrt(dim), (dim, 2)).astype(np.float32), np.zeros(2, np.float32)
    steps, step = max(1, epochs * len(samples)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(samples)):
            buckets, share, label = samples[i]
            now = np.float32(rate * (1 - step / steps))
            step += 1
            rows = vectors[buckets]
            mean = share @ rows
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            vectors[buckets] = rows - now * share[:, None] * (layer @ error)
            layer -= now * np.float32(0.1) * np.outer(mean, error)
            bias -= now * np.float32(0.01) * error
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def score(texts: list[str | None], weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of class 1 for each text; a text without words says nothing either way and gets one half."""
    buckets, owner = features(texts)
    total = np.bincount(owner, weights=weights[buckets], minlength=len(texts))
    count = np.bincount(owner, minlength=len(texts))
    found = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -50, 50)))
    return np.where(count > END_MARKS, found, 0.5)


def held_out_fold() -> F.Column:
    """Documents whose labels are never learned: a quarter, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> tuple[np.ndarray, float]:
    """Train on at most ``sample_rows`` labelled rows outside the held-out fold.

    The sample is the same for the same labels: the rows whose ids hash
    lowest.  Their hashed features reach the driver, never their texts.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label"))
    usable = usable.where(F.col("label").isin(0, 1) & ~held_out_fold())
    chosen = usable.groupBy("doc_id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                buckets, count = np.unique(features([text])[0], return_counts=True)
                rows.append((buckets.astype(np.int32), (count / max(1, count.sum())).astype(np.float32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1] for r in rows], pa.list_(pa.float32()))], ["doc_id", "label", "buckets", "share"])

    found = (texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
                  .mapInArrow(run, "doc_id long, label int, buckets array<int>, share array<float>").toArrow())
    samples = [(b.values.to_numpy(), s.values.to_numpy(), y) for b, s, y in
               zip(found["buckets"], found["share"], found["label"].to_pylist())]
    order = np.argsort(found["doc_id"].to_numpy(), kind="stable")
    return train([samples[i] for i in order])


def score_documents(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """``docs`` rows as doc_id and ``score``; null and empty texts get one half."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SCORED_BYTES):
            scores = score(batch.column("text").to_pylist(), weights, bias)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def keep_likely_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``threshold``.

    Repeated rows share a score.  Null and empty texts score one half.
    """
    weights, bias = learn_quality(docs, labels)

    @F.pandas_udf("double")
    def quality(text):
        return _series(text, weights, bias)

    return docs.where(quality(docs["text"].cast("string")) >= threshold)


def _series(text, weights: np.ndarray, bias: float):
    """Scores of a pandas series of texts, a bounded number at a time."""
    values, parts, start, held = text.tolist(), [], 0, 0
    for i, t in enumerate(values):
        held += len(t or "")
        if held > SCORED_BYTES or i == len(values) - 1:
            parts.append(score(values[start:i + 1], weights, bias))
            start, held = i + 1, 0
    return type(text)(np.concatenate(parts) if parts else [], dtype="float64")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    weights, bias = learn_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    scored = score_documents(docs, weights, bias)
    return scored.select("doc_id", held_out_fold().alias("held_out"), "score",
                         F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
