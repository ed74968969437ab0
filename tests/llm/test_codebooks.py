"""Vector codes against a direct computation on small vectors made for the test."""

import numpy as np
import pytest

from eventlake.llm import codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _direct(whole):
    """Codes, errors and codebooks of whole-number vectors in the order of their ids."""
    parts = whole.reshape(len(whole), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()

    def assign():
        apart = ((parts[:, :, None] - books[None]) ** 2).sum(3)
        return apart.argmin(2), apart.min(2).sum(1)

    for _ in range(4):
        codes, _ = assign()
        for p in range(4):
            for e in range(books.shape[1]):
                near = parts[codes[:, p] == e, p]
                if len(near):
                    books[p, e] = near.sum(0) // len(near)
    codes, errors = assign()
    return ["".join(f"{e:02x}" for e in row) for row in codes], errors.tolist(), books


def _run(spark, rows):
    vectors, width = codebooks.usable_vectors(
        spark.createDataFrame(rows, SCHEMA).repartition(5), "embedding")
    books = codebooks.learn_codebooks(vectors, width)
    coded = codebooks.encode(vectors, books)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    return {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()}, books


@pytest.mark.parametrize("n, spread", [(700, 0.2), (40, 0.2), (300, 3000.0)])
def test_equals_direct_computation(spark, n, spread):
    rng = np.random.default_rng(n)
    vectors = (rng.normal(size=(n, 12)) * spread).astype(np.float32)
    vectors[n // 2:n // 2 + 9] = vectors[3]  # repeated rows and ties
    rows = [(i * 3 - 50, v.tolist(), None, "x") for i, v in enumerate(vectors)]
    got, books = _run(spark, rows)
    codes, errors, expected = _direct(np.floor(vectors.astype(float) * 1024).astype(np.int64))
    assert np.array_equal(books, expected)
    assert got == {r[0]: (c, e) for r, c, e in zip(rows, codes, errors)}


def test_unusable_vectors_are_dropped(spark):
    good = [0.5, -0.5, 0.25, 1.0]
    rows = [(1, good, 1, None), (2, None, 1, None), (3, [], 1, None), (4, [0.1, None, 0.2, 0.3], 1, None),
            (5, [float("nan"), 0.0, 0.0, 0.0], 1, None), (6, [float("-inf"), 0.0, 0.0, 0.0], 1, None),
            (7, [0.1, 0.2], 1, None), (8, good * 2, 1, None), (9, good, None, None),
            (10, [3e38, -3e38, 0.0, 0.0], 1, None)]
    got, _ = _run(spark, rows)
    assert set(got) == {1, 9, 10} and got[1] == got[9]


def test_empty_table(spark):
    got, books = _run(spark, [])
    assert got == {} and books.size == 0


def test_search_is_exact_for_any_radius():
    rng = np.random.default_rng(1)
    entries, points = rng.integers(-50, 50, (100, 3)), rng.integers(-90, 90, (500, 3))
    apart = ((points[:, None] - entries[None]) ** 2).sum(2)
    for radius in (1, 10, 1000):
        book = codebooks.Slices(entries)
        book.radius = radius
        entry, error = book.nearest(points)
        assert (entry == apart.argmin(1)).all() and (error == apart.min(1)).all()
