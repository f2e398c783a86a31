"""Vector codes against plain quantization of all vectors at once."""
import numpy as np

from larder.llm import codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string, numbers int"


def plain_codes(vectors, parts, entries, rounds):
    own = np.floor(vectors * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = own[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        squares = ((own[:, :, None, :] - books[None]) ** 2).sum(3)
        found = squares.argmin(2)
        for part, entry in np.ndindex(books.shape[:2]) if turn < rounds else ():
            members = own[found[:, part] == entry, part]
            if len(members):
                books[part, entry] = members.sum(0) // len(members)
    return [bytes(f).hex() for f in found.astype(np.uint8)], squares.min(2).sum(1).tolist(), books


def test_codes_equal_plain_quantization(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(400, 16)), 1)  # few distinct values, so that distances tie
    vectors[50:90] = vectors[3]
    odd = [None, [], [float("nan")] * 16, [None] * 16, [1.0] * 15 + [float("inf")], [1e300] * 16, [1.0] * 8]
    rows = [(i, v.tolist(), i % 3 or None, "", 0) for i, v in enumerate(vectors)] + [(1000 + i, v, 1, "", 0) for i, v in enumerate(odd)]
    found, books = codes.vector_codes(spark.createDataFrame(rows[::-1], SCHEMA))
    found = found.orderBy("vec_id").collect()
    want, errors, want_books = plain_codes(vectors, codes.PARTS, codes.ENTRIES, codes.ROUNDS)
    assert [r.code for r in found] == want and [r.error for r in found] == errors and (books == want_books).all()


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5] * 8, None), (1, [0.5] * 8, None), (None, [-0.5] * 8, 2)], "vec_id long, embedding array<float>, label int")
    found, books = codes.vector_codes(rows)
    assert [(r.vec_id, r.code, r.error) for r in found.orderBy("vec_id").collect()] == [(None, "02" * 8, 0), (1, "00" * 8, 0), (1, "00" * 8, 0)]
    assert not codes.vector_codes(rows.where("false"))[0].count()


def test_pivots_save_evaluations():
    rng = np.random.default_rng(3)
    entries = rng.integers(-4000, 4000, (16, 8))
    points = entries[rng.integers(0, 16, 1000)] + rng.integers(-50, 50, (1000, 8))
    pivots = codes.farthest_first(entries, 4)
    found, squares, evaluated = codes.nearest_entries(points, codes.distances(points, pivots), pivots, entries)
    every = ((points[:, None] - entries[None]) ** 2).sum(2)
    assert (found == every.argmin(1)).all() and (squares == every.min(1)).all() and evaluated < 3 * len(points)
