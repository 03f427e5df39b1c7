"""Vector codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import numpy as np

from fleetlens.llm import vector_codes


def _plain(numbers, parts, entries, rounds):
    """Codes, squared distances and codebooks by full scans; ``argmin`` takes the lower entry on ties."""
    cut = numbers.reshape(len(numbers), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        distances = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        if step < rounds:
            for i in range(parts):
                for e in range(books.shape[1]):
                    if (codes[:, i] == e).any():
                        own = cut[codes[:, i] == e, i]
                        books[i, e] = own.sum(axis=0) // len(own)
    return codes, distances.min(axis=2), books


def _check(spark, points, parts=2, entries=8, rounds=4):
    odd = [(5000, None, 1), (5001, [None] + [0.0] * (points.shape[1] - 1), 1), (5002, [float("nan")] * points.shape[1], 1),
           (5003, [float("-inf")] * points.shape[1], 1)]
    rows = [(i, p.tolist(), 7) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows[::-1] + odd, "vec_id long, embedding array<float>, codes int")
    coded, books = vector_codes.compress_vectors(table, parts, entries, rounds)
    got = sorted(coded.collect(), key=lambda r: r["row"]["vec_id"])
    codes, distances, expected = _plain(np.floor(points.astype(float) * 1024).astype(np.int64), parts, entries, rounds)
    assert [r["row"]["vec_id"] for r in got] == list(range(len(points))) and {r["row"]["codes"] for r in got} <= {7}
    assert [r["codes"] for r in got] == codes.tolist() and [r["distances"] for r in got] == distances.tolist()
    assert (books == expected).all()


def test_codes_equal_full_scans(spark):
    rng = np.random.default_rng(4)
    _check(spark, (rng.normal(size=(9, 6))[rng.integers(0, 9, 700)] + rng.normal(size=(700, 6)) / 20).astype(np.float32))


def test_ties_copies_and_few_rows(spark):
    grid = np.random.default_rng(5).integers(-2, 3, (300, 4)).astype(np.float32)
    _check(spark, grid)
    _check(spark, grid[:3])
    _check(spark, np.repeat(grid[:1], 40, axis=0))


def test_large_numbers_stay_exact():
    rows = np.array([[2 ** 30, 1], [-(2 ** 30), 0]])
    assert vector_codes.squared_distances(rows, rows).tolist() == [[0, 2 ** 62 + 1], [2 ** 62 + 1, 0]]


def test_no_vectors(spark):
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert coded.count() == 0 and books.size == 0


def test_errors_are_summed_by_label_and_nulls_together(spark, tmp_path):
    points = np.random.default_rng(6).normal(size=(600, 8))
    labels = [None if i % 3 == 0 else i % 3 for i in range(600)]
    rows = [(i, p.tolist(), label) for i, (p, label) in enumerate(zip(points, labels))]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_codes.embedding_codes(spark, str(tmp_path)).toPandas().sort_values("vec_id")
    codes, distances, books = _plain(np.floor(points * 1024).astype(np.int64), 4, 256, 4)
    assert got.code.tolist() == [bytes(c).hex() for c in codes.astype(np.uint8)]
    assert got.error.tolist() == distances.sum(axis=1).tolist()
    assert set(got.codebooks_sha256) == {vector_codes.codebooks_digest(books)}
    for label in (None, 1, 2):
        own = got[[x == label for x in labels]]
        assert set(own.label_error) == {own.error.sum()}
