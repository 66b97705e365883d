"""Vector codes against a plain version in whole numbers, and the rows that take no part."""

import math
import random

import pytest
from pyspark.sql import functions as F

from rowtide.llm import vector_codes
from rowtide.llm.vector_codes import compress_vectors, with_group_error

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, row STRING, code STRING, error STRING, key STRING"


def code_plainly(vectors, parts, entries, rounds, scale):
    """Codes, errors and entries for vectors in order of their keys, one part at a time."""
    whole = [[math.floor(scale * x) for x in v] for v in vectors]
    width = len(whole[0]) // parts
    codes, errors, books = [[] for _ in whole], [0] * len(whole), []

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(book))

    for p in range(parts):
        cut = [v[p * width : (p + 1) * width] for v in whole]
        book = [list(c) for c in cut[:entries]]
        for _ in range(rounds):
            chosen = [nearest(c, book)[1] for c in cut]
            for e in range(len(book)):
                own = [c for c, i in zip(cut, chosen, strict=True) if i == e]
                if own:
                    book[e] = [sum(x) // len(own) for x in zip(*own, strict=True)]
        for i, c in enumerate(cut):
            distance, entry = nearest(c, book)
            codes[i].append(entry)
            errors[i] += distance
        books.append(book)
    return [bytes(c) for c in codes], errors, books


@pytest.mark.parametrize("n, block", [(120, 1 << 20), (120, 40), (5, 1 << 20), (1, 1 << 20)])
def test_codes_equal_a_plain_version(spark, monkeypatch, n, block):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    rng = random.Random(n)
    # Quarters make ties between entries and repeated vectors likely.
    vectors = [[rng.randrange(-4, 5) / 4 for _ in range(8)] for _ in range(n)]
    odd = [None, [], [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [float("-inf")] + [0.0] * 7]
    rows = [(i, v, i % 3 or None, "r", "c", "e", "k") for i, v in enumerate(vectors)]
    rows += [(-1 - i, v, 1, None, None, None, None) for i, v in enumerate(odd)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id", "embedding", 4, 16, 6, scale=3)
    codes, errors, plain = code_plainly(vectors, 4, 16, 6, 3)
    assert [p.tolist() for p in books.parts] == plain
    got = {r["row"]["vec_id"]: r for r in with_group_error(coded, F.col("row.label")).collect()}
    assert {i: (bytes(r["code"]), r["error"]) for i, r in got.items()} == dict(enumerate(zip(codes, errors, strict=True)))
    for i, r in got.items():
        assert r["group_error"] == sum(e for j, e in enumerate(errors) if j % 3 == i % 3)
        assert r["row"]["code"] == "c"


def test_without_vectors_there_are_no_codes(spark):
    for rows in ([], [(1, None, 1, None, None, None, None)]):
        coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding")
        assert with_group_error(coded, F.col("row.label")).count() == 0
        assert sum(p.size for p in books.parts) == 0


def test_vectors_of_different_lengths_are_refused(spark):
    rows = [(i, [0.5] * n, 1, None, None, None, None) for i, n in enumerate((8, 16))]
    with pytest.raises(ValueError, match="8 to 16"):
        compress_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding")
