"""Vector compression against plain k-means over all entries."""

import math

import numpy as np
import pytest

from ridestack.llm.vector_codes import Part, compress_vectors, whole_numbers


def _plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks from a search of the whole codebook for every part."""
    ordered = sorted(rows)
    width = len(rows[0][1]) // parts
    codes, errors, books = [], [0] * len(rows), []
    for p in range(parts):
        points = [v[p * width : (p + 1) * width] for _, v in rows]
        book = [v[p * width : (p + 1) * width] for _, v in ordered[:entries]]

        def nearest(x, book=book):
            return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), i) for i, e in enumerate(book))

        for _ in range(rounds):
            found = [nearest(x)[1] for x in points]
            for i in range(len(book)):
                own = [x for x, f in zip(points, found, strict=True) if f == i]
                if own:
                    book[i] = [sum(c) // len(own) for c in zip(*own, strict=True)]
        codes.append([nearest(x)[1] for x in points])
        errors = [e + nearest(x)[0] for e, x in zip(errors, points, strict=True)]
        books.append(book)
    return [bytes(c) for c in zip(*codes, strict=True)], errors, books


@pytest.mark.parametrize(("spread", "entries"), [(4, 20), (3000, 20), (10**6, 7), (50, 1)])
def test_codes_equal_plain_k_means(spark, spread, entries):
    rng = np.random.default_rng(spread)
    rows = [(i, [int(x) for x in rng.integers(-spread, spread, 8)]) for i in range(300)]
    rows += rows[:5] + [(300 + i, rows[7][1]) for i in range(40)]  # repeated rows and ties
    got, books = compress_vectors(spark.createDataFrame(rows, "id long, vector array<long>"), 4, entries, 4)
    codes, errors, want = _plain(rows, 4, entries, 4)
    assert [b.tolist() for b in books] == want
    assert sorted((r["id"], bytes(r["code"]), r["error"]) for r in got.collect()) == sorted(
        (i, c, e) for (i, _), c, e in zip(rows, codes, errors, strict=True))


def test_bounds_hold_while_entries_move():
    rng = np.random.default_rng(3)
    values, book = rng.integers(-500, 500, (2000, 6)), rng.integers(-500, 500, (64, 6))
    part = Part.searched(values, book, 8)
    for number in range(12):
        before, book = book, book + rng.integers(-40, 41, book.shape) // (number + 1)
        if number == 5:
            part.shorten(3)
        part.follow(book, np.sqrt(((book - before) ** 2).sum(axis=1)))
        distance = ((values[:, None] - book) ** 2).sum(axis=2)
        assert (part.near[:, 0] == distance.argmin(axis=1)).all()
        true = np.sqrt(distance)
        assert (part.bounds[:, :-1] <= np.take_along_axis(true, part.near[:, 1:].astype(int), 1)).all()
        np.put_along_axis(true, part.near.astype(int), np.inf, 1)
        assert (part.bounds[:, -1] <= true.min(axis=1)).all()


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.001], None), (None, [1.0, 2.0, 3.0], "a"), (2, None, "a"), (3, [1.0, None], "a"),
            (4, [math.nan], "a"), (5, [math.inf], "a"), (6, [], "b"), (1, [0.5, -0.001], "code")]
    made = spark.createDataFrame(rows, "id long, x array<double>, near string")
    vectors = made.select("id", "near", whole_numbers(made["x"], 1024).alias("vector"))
    got, books = compress_vectors(vectors, 2, 3, 2)
    # The row without an id comes last, and is nearest to an entry that it then moves.
    codes, errors, want = _plain([(1, [512, -2, 0, 0]), (9, [1024, 2048, 3072, 0]), (1, [512, -2, 0, 0]), (6, [0] * 4)], 2, 3, 2)
    assert [b.tolist() for b in books] == want
    assert sorted((str(r["id"]), str(r["near"]), bytes(r["code"]), r["error"]) for r in got.collect()) == [
        (*name, codes[i], errors[i]) for name, i in zip([("1", "None"), ("1", "code"), ("6", "b"), ("None", "a")], (0, 2, 3, 1), strict=True)]
    none, books = compress_vectors(vectors.limit(0))
    assert none.columns == ["id", "near", "code", "error"] and none.isEmpty() and books == []
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [2**40])], "id long, vector array<long>"))
