"""Product codes for vectors, from codebooks fitted by Lloyd rounds that skip settled work.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in its position's codebook.  All arithmetic is on whole numbers, so
results do not depend on the order of rows or on partitioning.

Every stored part keeps its entry and the exact distance to it.  If that entry did
not move in the last round, no other unmoved entry can have become nearer, so the
part is compared with the moved entries only.  Parts whose entry moved look at the
whole codebook.  Rows stay distributed; only the codebooks, whose size is a
parameter, and their sums reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.barrier import store
from fleetlens.sources.tables import table_path

BLOCK_ROWS = 4096
#: Sums of squares of whole numbers below this are exact in double precision.
EXACT = 2 ** 53


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows to entries, shaped (rows, entries)."""
    largest = max(int(np.abs(rows).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if 4 * rows.shape[1] * largest ** 2 < EXACT:
        a, b = rows.astype(float), entries.astype(float)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    return np.stack([((rows - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def nearest_entries(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray,
                    distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each row and the distance to it; ties go to the lower entry.

    ``codes`` and ``distances`` hold the last assignment, with code -1 for rows
    that have none; ``moved`` marks the entries that changed since.
    """
    codes, distances = codes.copy(), distances.copy()
    settled = (codes >= 0) & ~moved[codes]
    fresh, changed = np.flatnonzero(~settled), np.flatnonzero(moved)
    for at in np.split(fresh, range(BLOCK_ROWS, len(fresh), BLOCK_ROWS)):
        if len(at):
            found = squared_distances(rows[at], entries)
            codes[at] = found.argmin(axis=1)
            distances[at] = found.min(axis=1)
    kept = np.flatnonzero(settled) if len(changed) else fresh[:0]
    for at in np.split(kept, range(BLOCK_ROWS, len(kept), BLOCK_ROWS)):
        if len(at):
            found = squared_distances(rows[at], entries[changed])
            best, near = changed[found.argmin(axis=1)], found.min(axis=1)
            better = (near < distances[at]) | ((near == distances[at]) & (best < codes[at]))
            codes[at[better]], distances[at[better]] = best[better], near[better]
    return codes, distances


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def _assign(coded: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """The rows with ``codes`` and ``distances`` brought up to date."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, codes, distances = (_matrix(batch.column(c)) for c in ("numbers", "codes", "distances"))
            parts = np.split(rows, len(books), axis=1)
            found = [nearest_entries(part, books[i], moved[i], codes[:, i], distances[:, i]) for i, part in enumerate(parts)]
            columns = {"codes": _lists(np.stack([f[0] for f in found], axis=1)),
                       "distances": _lists(np.stack([f[1] for f in found], axis=1))}
            yield pa.RecordBatch.from_arrays([columns.get(n, batch.column(n)) for n in batch.schema.names], batch.schema.names)

    return coded.mapInArrow(run, coded.schema)


def _moved_books(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of their parts; unused entries stay.

    Each task adds up its own rows first, so a task sends one row per entry.
    """
    n_parts, n_entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * n_entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                parts = np.split(_matrix(batch.column("numbers")), n_parts, axis=1)
                for i, code in enumerate(_matrix(batch.column("codes")).T):
                    np.add.at(sums, i * n_entries + code, np.column_stack([parts[i], np.ones(len(code), np.int64)]))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), _lists(sums[used])], ["entry", "sums"])

    partial = coded.select("numbers", "codes").mapInArrow(run, "entry long, sums array<long>")
    totals = partial.select("entry", F.posexplode("sums")).groupBy("entry", "pos").agg(F.sum("col").alias("total")).collect()
    sums = np.zeros((n_parts * n_entries, width + 1), np.int64)
    for row in totals:
        sums[row["entry"], row["pos"]] = row["total"]
    used = sums[:, -1] > 0
    moved = books.reshape(n_parts * n_entries, width).copy()
    moved[used] = sums[used, :-1] // sums[used, -1:]
    return moved.reshape(books.shape)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Code every vector of ``vectors`` (vec_id, embedding) and return the rows and the codebooks.

    A component x counts as floor(scale * x).  The codebooks start with the
    parts of the smallest vec_ids and are moved ``rounds`` times.  The rows have
    all columns of ``vectors`` inside the struct ``row``, and ``codes`` and
    ``distances``, a number per part.  Vectors that are null or hold a null or
    non-finite component are left out; repeated rows are coded each; an empty
    table gives no rows and codebooks without entries.  All vectors need the
    same number of components, a multiple of ``parts``.
    """
    finite = F.forall("row.embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = F.transform("row.embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    none = F.array_repeat(F.lit(-1).cast("long"), parts)
    rows = vectors.select(F.struct("*").alias("row")).where(F.col("row.embedding").isNotNull() & finite)
    first = rows.orderBy("row.vec_id", "row.embedding").limit(entries).select(numbers.alias("numbers")).collect()
    size = len(first[0]["numbers"]) if first else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    start = np.array([r["numbers"] for r in first], np.int64).reshape(len(first), parts, size // parts)
    books = start.swapaxes(0, 1).copy()

    coded = rows.select("row", numbers.alias("numbers"), none.alias("codes"), none.alias("distances"))
    moved = np.ones(books.shape[:2], bool)
    for _ in range(rounds):
        coded = store(_assign(coded, books, moved), "vector-codes")
        last, books = books, _moved_books(coded, books)
        moved = (books != last).any(axis=2)
    return store(_assign(coded, books, moved), "vector-codes").drop("numbers"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, with the summed error of its label."""
    coded, books = compress_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    rows = coded.select(F.col("row.vec_id").alias("vec_id"), F.col("row.label").alias("label"), code.alias("code"), error.alias("error"))
    labels = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (rows.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
                .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")))
