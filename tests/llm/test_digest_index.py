"""The digest index on small batches made up for the tests."""

import hashlib
from collections import Counter, defaultdict

import pytest

from starmart.llm import digest_index, queries

SCHEMA = "doc_id bigint, text string, digest string, kept string"


def add(spark, path, rows):
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    digests = digest_index.with_digest(docs)
    digest_index.add_batch(digests, path, buckets=4)
    found = digest_index.with_kept_ids(digests, digest_index.read_index(spark, path))
    return sorted(((r["doc_id"], r["keep_id"], r["kept"]) for r in found.collect()), key=str)


def test_batches_meet_earlier_ones(spark, workdir):
    path = f"{workdir}/it's an index"
    first = [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (5, "A"), (6, "long " * 200_000), (None, "b")]
    expected = sorted([(1, 2, False), (2, 2, True), (2, 2, True), (3, 4, False), (4, 4, True), (5, 5, True), (6, 6, True), (None, None, True)], key=str)
    assert add(spark, path, first) == expected
    assert add(spark, path, first) == expected  # the same batch again changes nothing
    assert digest_index.read_index(spark, path).count() == 5
    assert add(spark, path, [(9, "a"), (8, "c"), (7, "long " * 200_000)]) == [(7, 6, False), (8, 8, True), (9, 2, False)]
    assert add(spark, path, []) == []
    assert digest_index.read_index(spark, path).count() == 6


def test_batches_are_merged_without_moving_the_index(spark, workdir):
    digests = digest_index.with_digest(spark.createDataFrame([(k, str(k)) for k in range(50)], "doc_id bigint, text string"))
    digest_index.add_batch(digests, f"{workdir}/index", buckets=4)
    with digest_index.index_table(spark, f"{workdir}/index", 4) as name:
        plan = digest_index.new_texts(digests, spark.table(name))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_largest_id_of_equal_texts_stays(spark, data_root, tables):
    docs = [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{data_root}/{tables}/documents.parquet").collect()]
    ids = defaultdict(list)
    for i, text in docs:
        ids[text].append(i)
    expected = Counter((i, max(ids[t]), len(ids[t]), i == max(ids[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in docs)
    assert Counter(map(tuple, queries.exact_copies(spark, f"{data_root}/{tables}").collect())) == expected
