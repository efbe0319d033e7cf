"""Vector codes against plain Lloyd rounds that compare every part with every entry."""

import math
import random

import numpy as np
import pytest

from starmart.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, error string, codes int"


def plain_codes(rows, parts, entries, rounds):
    """Everything anew in whole Python numbers."""
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v], y) for i, v, y in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    order = sorted((k for k in range(len(kept)) if kept[k][0] is not None), key=lambda k: kept[k][:2])[:entries]
    books = [[cut[k][p] for k in order] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p])) for p, x in enumerate(v)] for v in cut]

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cut[n][p] for n in range(len(cut)) if found[n][p][1] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    return sorted(((i, y, bytes(k for _, k in f), sum(d for d, _ in f)) for (i, _, y), f in zip(kept, assign())), key=str), books


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    made = [(k, [pick.choice([-0.5, 0.25, pick.gauss(0, 1)]) for _ in range(8)], k % 3 or None) for k in range(300)]
    bad = [None, [], [None] * 8, [math.nan] + [0.0] * 7, [0.0] * 7 + [-math.inf]]
    return made + [made[7], made[7], (None, [0.1] * 8, 5)] + [(1000 + k, v, 1) for k, v in enumerate(bad)]


@pytest.mark.parametrize(("entries", "rounds"), [(7, 2), (16, 6), (1000, 1)])
def test_equals_plain_rounds(spark, rows, entries, rounds):
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    expected, books = plain_codes(rows, 4, min(entries, 256), rounds)
    coded, codebooks = vector_codes.compress_vectors(vectors, parts=4, entries=min(entries, 256), rounds=rounds)
    assert codebooks.tolist() == books
    found = vector_codes.with_label_error(coded).collect()
    assert sorted(((r["vec_id"], r["label"], bytes(r["codes"]), r["error"]) for r in found), key=str) == expected
    for row in found:
        assert row["label_error"] == sum(e for _, y, _, e in expected if y == row["label"])


def test_unmoved_entries_are_not_compared_again(monkeypatch):
    parts, entries = np.array([[0], [3], [9], [10]]), np.array([[0], [4], [10]])
    codes, distances = vector_codes.nearest(parts, entries)
    entries[1], moved = 6, np.array([False, True, False])
    seen, plain = [], vector_codes.nearest
    monkeypatch.setattr(vector_codes, "nearest", lambda p, e: seen.append((len(p), len(e))) or plain(p, e))
    vector_codes.reassign(parts, entries, moved, codes, distances)
    assert seen == [(1, 3), (3, 1)]
    assert codes.tolist() == [0, 0, 2, 2] and distances.tolist() == [0, 9, 1, 0]


def test_without_usable_vectors(spark):
    for rows in ([], [(1, None, 1, "x", 1), (2, [math.nan], None, "x", 1)]):
        coded, codebooks = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
        assert vector_codes.with_label_error(coded).count() == 0 and codebooks.size == 0


def test_vectors_that_cannot_be_encoded_fail(spark):
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 6, 1, "x", 1)], SCHEMA), parts=4)
