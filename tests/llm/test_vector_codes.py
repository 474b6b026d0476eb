"""Vector codes against plain k-means in integers, on invented vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedlink.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes int, error string"


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks of (id, integer vector) rows, with every distance computed."""
    first = sorted(range(len(rows)), key=lambda i: rows[i])[:entries]
    codes, errors, books = [], np.zeros(len(rows), np.int64), []
    for position in np.split(np.array([vector for _, vector in rows]), parts, 1):
        book = position[first]
        for number in range(rounds + 1):
            distances = np.array([((part - book) ** 2).sum(1) for part in position])
            near = distances.argmin(1)
            for k in set(near) if number < rounds else ():
                book[k] = position[near == k].sum(0) // (near == k).sum()
        codes.append(near.tolist())
        errors += distances.min(1)
        books.append(book.tolist())
    return list(zip(*codes)), errors.tolist(), books


@pytest.mark.parametrize("size, spread, count", [(12, 1, 700), (8, 30_000, 300), (4, 0.002, 400), (8, 1, 7)])
def test_codes_equal_plain_ones(spark, size, spread, count):
    rng = np.random.default_rng(size)
    vectors = (rng.normal(size=(count, size)) * spread + rng.integers(0, 3, (count, 1))).astype(np.float32)
    vectors[5] = vectors[3]
    rows = [(i, vector.tolist(), i % 3 or None, 1, "x") for i, vector in enumerate(vectors)]
    odd = [None, [], [math.nan] * size, [math.inf] * size, [None] * size, [1.0] * (size + 1)]
    frame = spark.createDataFrame(rows + [(-1 - i, vector, 1, 1, "x") for i, vector in enumerate(odd)] + rows[:2], SCHEMA)
    integers = [(i, [min(max(math.floor(x * 1024), -(1 << 26)), 1 << 26) for x in vector]) for i, vector, *_ in rows + rows[:2]]
    codes, errors, books = plain_codes(integers)
    coded, codebooks = vector_codes.compress(frame)
    assert codebooks.tolist() == books
    found = sorted((r["vec_id"], tuple(r["codes"]), r["error"]) for r in coded.collect())
    assert found == sorted((i, code, error) for (i, _), code, error in zip(integers, codes, errors))


def test_equal_vectors_take_the_first_entry_and_come_back(spark):
    frame = spark.createDataFrame([(i, [0.5, -0.25, 0.0, 1.0], None, 1, "x") for i in range(300)], SCHEMA)
    coded, codebooks = vector_codes.compress(frame)
    rows = coded.collect()
    assert {(tuple(r["codes"]), r["error"]) for r in rows} == {((0, 0, 0, 0), 0)}
    assert vector_codes.decompress(np.array([rows[0]["codes"]]), codebooks).tolist() == [[0.5, -0.25, 0.0, 1.0]]


def test_no_vectors(spark):
    coded, codebooks = vector_codes.compress(spark.createDataFrame([(1, None, 1, 1, "x")], SCHEMA))
    assert coded.count() == 0 and codebooks.size == 0
