"""Corpus operators on small documents made up for the tests, against plain brute-force versions."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from starmart.llm import bpe, compression, leaks, licences, near_copies, pieces, quality, repeats, shards, token_files

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = "the river ran past a mill and its old wheel turned slowly while nobody watched or cared".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


BASE = prose(1, 300)
TEXTS = [
    None, "", " \n\t", "word", BASE, BASE, BASE.replace("mill", "Mill"), prose(2, 60) + BASE[500:900] + prose(3, 60),
    "né 漢字 \U0001f600 ’ don't we'll  x\n\n y", "a" * 5000, "same words again " * 200, prose(4, 20_000), "<|endoftext|></s> All rights reserved.",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a null id, a repeated row, and extra columns named like results."""
    rows = [*enumerate(TEXTS), (None, prose(5, 80)), (4, BASE)]
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id bigint, text string, score string, kept int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def rows_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_tokens_round_trip(docs, empty, ranks, reference):
    coded = bpe.encode(docs, ranks, keep=("doc_id", "text"))
    for row in bpe.decode(coded, ranks, keep=("text", "ids", "offsets")).collect():
        text = row["text"] or ""
        assert row["ids"] == reference.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
        ends = [*row["offsets"][1:], len(text.encode())]
        assert all(reference.decode_single_token_bytes(i) == text.encode()[a:b] for i, a, b in zip(row["ids"], row["offsets"], ends, strict=False))
    assert bpe.decode(bpe.encode(empty, ranks), ranks).count() == 0


def test_token_files(spark, docs, empty, reference, workdir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{workdir}/ids", path)
    stored = token_files.read_token_files(spark, f"{workdir}/ids")
    expected = {(i, *(ids := reference.encode_ordinary(t) + [2])) for i, t in rows_of(docs)}
    assert {(r["doc_id"], *r["ids"]) for r in stored.collect()} == expected
    at = 0
    for row in token_files.with_checksums(stored.orderBy("start"), keep=("start", "ids")).collect():
        assert row["start"] == at
        at += row["n_tokens"]
        assert row["ids_crc32"] == zlib.crc32(b"".join(k.to_bytes(4, "little") for k in row["ids"]))
    assert "EqualTo(doc_id,4)" in stored.where("doc_id = 4")._jdf.queryExecution().toString()
    token_files.write_token_files(empty, f"{workdir}/none", path)
    assert token_files.read_token_files(spark, f"{workdir}/none").count() == 0


@pytest.mark.parametrize("size", [50, 300])
def test_repeated_strings_are_removed(docs, empty, size):
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    seen, expected = set(), {}
    for i, text in sorted(rows_of(unique)):
        data = text.encode()
        grams = [data[k : k + size] for k in range(len(data) - size + 1)]
        gone = {k + j for k, g in enumerate(grams) if g in seen for j in range(size)}
        seen |= set(grams)
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone), len([k for k in gone if k - 1 not in gone])
    found = {r["doc_id"]: (bytes(r["kept_bytes"]), r["n_spans"]) for r in repeats.remove_repeats(unique, size).collect()}
    assert found == expected
    assert repeats.remove_repeats(docs).count() == docs.count()
    assert repeats.remove_repeats(docs.withColumn("found", F.lit(1)), keep=("doc_id", "found", "score")).count() == docs.count()
    assert repeats.remove_repeats(empty).count() == 0


def test_copies_of_a_common_passage_leave_early(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON_FROM", 4)
    passage = prose(8, 40)
    texts = {k: f"{prose(1000 + k, 8)}{k % 2} {passage} {k % 2}{prose(2000 + k, 8)}" for k in range(300)}
    made = spark.createDataFrame([*texts.items()], "doc_id bigint, text string").repartition(100)
    assert repeats.parts_to_compare(made, 50).where("whole AND part IS NOT NULL").count() > 1000
    rows = [{"key": k // 3000, "doc_id": k % 3000, "start": 0, "n": 1, "part": b"the same", "whole": True} for k in range(6000)]
    tables = [*repeats.whole_keys(pa.Table.from_pylist(rows).to_batches(), some_bytes=20_000)]
    assert sum(map(len, tables)) == 6000 and max(map(len, tables)) < 1500
    assert [r["doc_id"] for t in tables for r in t.to_pylist() if r["part"]] == [0, 0]
    seen, expected = set(), {}
    for k, text in texts.items():
        grams = [text[a : a + 50] for a in range(len(text) - 49)]
        gone = {a + j for a, g in enumerate(grams) if g in seen for j in range(50)}
        seen |= set(grams)
        expected[k] = "".join(c for a, c in enumerate(text) if a not in gone)
    assert {r["doc_id"]: r["kept_bytes"].decode() for r in repeats.remove_repeats(made).collect()} == expected


def test_anchors_take_six_bytes():
    anchors = repeats.string_anchors(np.frombuffer(BASE.encode(), np.uint8), 50)
    assert anchors.max() < 1 << 48
    assert len(np.unique(anchors)) > 50


def test_near_copies_hand_python_few_rows_at_a_time(spark):
    def sizes(batches):
        yield from (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches)

    rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = near_copies.stored(spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n bigint"), "sizes")
    assert found.agg(F.max("n"), F.sum("n")).first() == (1000, 5000)
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == rows


def test_near_copies(spark, docs, empty):
    found = {r["doc_id"]: r for r in near_copies.near_copies(docs).where("doc_id IS NOT NULL").collect()}
    sets = {}
    for i, text in rows_of(docs.where("doc_id IS NOT NULL")):
        words = text.encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    for i, own in sets.items():
        linked = [j for j, other in sets.items() if own and 5 * len(own & other) >= 4 * len(own | other)]
        assert (found[i]["n_shingles"], found[i]["component_id"], found[i]["kept"]) == (len(own), min([i, *linked]), i == min([i, *linked]))
    assert near_copies.near_copies(docs).count() == docs.count()
    assert near_copies.near_copies(empty).count() == 0


def test_near_copies_send_no_ids_through_the_driver(spark, docs):
    able = near_copies.sketches(docs, 4).where("signature IS NOT NULL")
    assert "Broadcast" not in near_copies.meetings(able)._jdf.queryExecution().executedPlan().toString()
    wanted = spark.createDataFrame([(4, "a"), (7, "b"), (7, "c"), (99, "d")], "doc_id bigint, place string")
    found = near_copies.texts_of(docs, wanted)
    assert sorted((r["place"], r["text"]) for r in found.collect()) == [("a", BASE), ("a", BASE), ("b", TEXTS[7]), ("c", TEXTS[7])]


def test_near_copies_around_the_threshold(spark, monkeypatch, words=4, percent=80):
    """Copies of a few texts with more and more words changed, so that links are missing within groups; blocks of three."""
    monkeypatch.setattr(near_copies, "BLOCK", 3)
    monkeypatch.setattr(near_copies, "SHARE", 4)
    pick, texts = random.Random(3), {}
    for base in range(6):
        text = prose(50 + base, 150).split()
        for copy in range(12):
            own = [*text]
            for place in pick.sample(range(150), copy):
                own[place] = f"other{pick.randrange(10**6)}"
            texts[pick.randrange(10**9)] = " ".join(own)
    sets = {i: {tuple(t.split()[k : k + words]) for k in range(151 - words)} for i, t in texts.items()}
    expected = {i: i for i in sets}
    for _ in range(12):
        expected = {i: min(expected[j] for j in sets if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])) for i in sets}
    found = near_copies.near_copies(spark.createDataFrame([*texts.items()], "doc_id bigint, text string"), words, percent).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert 6 < len(set(expected.values())) < 60


def test_components_of_a_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(3, 39), (7, 7)]
    found = {r["doc_id"]: r["component_id"] for r in near_copies.components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {k: 100 for k in range(101, 161)} | {k: 3 for k in range(5, 40)}


def test_compression_rules(docs, empty):
    found = {r["doc_id"]: r for r in compression.compression_rules(docs).where("doc_id IS NOT NULL").collect()}
    for i, text in rows_of(docs.where("doc_id IS NOT NULL")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
    assert not found[10]["kept"] and not found[9]["kept"]
    assert compression.compression_rules(empty).count() == 0


def test_varied_text_is_kept(spark):
    pick = random.Random(8)
    words = ["".join(pick.choices("etaoinshrdlu", k=pick.randrange(2, 9))) for _ in range(400)]
    assert compression.compression_rules(spark.createDataFrame([(1, " ".join(words))], "doc_id bigint, text string")).first()["kept"]


def test_incompressible_text_is_rejected(spark):
    noise = hashlib.shake_256(b"x").hexdigest(2000)
    text = " ".join(re.findall(".{9}", noise))
    row = compression.compression_rules(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), bands=(compression.Band(0, 0.2, 0.5),)).first()
    assert not row["base_failed"] and not row["kept"]


def test_licences(spark, empty):
    texts = ["Released under the MIT license. all  rights, reserved", "gnu GENERAL public license / general public license", "all rights are reserved by cc", "CC-BY", None]
    found = licences.scan_licences(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in found] == [
        (1, 5, 5, "reserved", "mit,reserved"), (2, 1, 4, "gpl", "gpl"), (0, None, None, "", ""), (1, 0, 0, "cc-by", "cc-by"), (0, None, None, "", ""),
    ]
    assert licences.scan_licences(empty).count() == 0


def test_leaks(spark, docs, empty):
    items = spark.createDataFrame([(1, "What turned slowly past the mill at noon?", "The old wheel."), (2, None, None), (1, "Who", "cared")], "item_id bigint, question string, answer string")
    leaky = [(1, f"{prose(6, 500)} what turned slowly, past the MILL at noon? The old wheel. {prose(7, 90)}"), (2, "What turned slowly past the mill at noon? The new boat."), (3, None)]
    leaky = spark.createDataFrame(leaky, "doc_id bigint, text string")
    assert [(r["doc_id"], r["item_id"]) for r in leaks.find_leaks(leaky, items).collect()] == [(1, 1)]
    assert leaks.find_leaks(empty, items).count() == 0 and leaks.find_leaks(docs, items.where("false")).count() == 0


def test_items_in_several_indexes(spark, monkeypatch):
    monkeypatch.setattr(leaks, "INDEX_BYTES", 4000)
    items = [(k, prose(100 + k, 12), prose(200 + k, 5)) for k in range(10)]
    docs = spark.createDataFrame([(k, f"{prose(300 + k, 70)} {q} {a}") for k, q, a in items], "doc_id bigint, text string")
    found = leaks.find_leaks(docs, spark.createDataFrame(items, "item_id bigint, question string, answer string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(k, k) for k in range(10)]


def test_scores_do_not_depend_on_the_index(spark, monkeypatch):
    items = [(k, prose(100 + k, 6 + 3 * k), prose(200 + k, 5)) for k in range(10)]
    docs = spark.createDataFrame([(k, f"{prose(300 + k, 70)} {q[: len(q) * 3 // 4]} {a}") for k, q, a in items], "doc_id bigint, text string")
    items = spark.createDataFrame(items, "item_id bigint, question string, answer string")
    whole = sorted(map(tuple, leaks.find_leaks(docs, items).collect()))
    monkeypatch.setattr(leaks, "INDEX_BYTES", 4000)
    assert whole and sorted(map(tuple, leaks.find_leaks(docs, items).collect())) == [pytest.approx(row) for row in whole]


def test_indexes_have_a_size_limit(spark, monkeypatch):
    monkeypatch.setattr(leaks, "INDEX_BYTES", 20_000)
    items = spark.createDataFrame([(k, prose(k, 5 + k % 90), "yes") for k in range(200)], "item_id bigint, question string, answer string")
    words = leaks.item_words(items)
    total = words.agg(F.sum("size")).first()[0]
    placed = leaks.in_blocks(words, total).join(words.select("item_id", "size"), "item_id")
    sizes = [r["size"] for r in placed.groupBy("block").agg(F.sum("size").alias("size")).collect()]
    assert sum(sizes) == total and len(sizes) > 10 and max(sizes) < 20_000 + 100 * 80


def test_quality_learns(spark, docs, empty):
    rows = [(k, prose(k, 60) if k % 2 else re.sub(" ", "&&& ", prose(k, 60))) for k in range(400)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    network = quality.fit(made, labels)
    scored = quality.score_quality(made, network).where(quality.held_out()).collect()
    assert len(scored) > 40 and all((r["score"] >= quality.ACCEPTED) == r["doc_id"] % 2 for r in scored)
    assert quality.score_quality(docs, network).where("score BETWEEN 0 AND 1").count() == docs.count()
    assert quality.score_quality(empty, quality.fit(empty, labels)).count() == 0


def test_shards(spark, docs, empty):
    made = spark.createDataFrame([(k, "x" * (k % 90), f"s{k % 3 // 2}") for k in range(3000)], "doc_id bigint, text string, source string")
    dimensions = {"source": F.col("source"), "doc_id": F.col("doc_id")}
    placed = shards.kd_shards(made, dimensions, shards=6).collect()
    sizes = Counter()
    for row in placed:
        sizes[row["shard"]] += row["size"]
    assert sorted(sizes) == [*range(6)] and max(sizes.values()) - min(sizes.values()) <= 4 * 90
    assert {(r["shard"], r["slot"]) for r in placed} == {(s, k) for s in sizes for k in range(sum(r["shard"] == s for r in placed))}
    assert shards.kd_shards(docs, {"doc_id": F.col("doc_id")}, target_bytes=20_000).count() == docs.count()
    assert shards.kd_shards(empty, dimensions | {"source": F.lit(1)}, shards=4).count() == 0


def test_shards_tell_texts_with_a_common_start_apart(spark):
    made = [(k, "x" * 40, None if k % 4 == 0 else f"https://example.org/{'ab'[k % 2]}") for k in range(800)]
    placed = shards.kd_shards(spark.createDataFrame(made, "doc_id bigint, text string, source string"), {"source": F.col("source")}, shards=2)
    sources = {k: source for k, _, source in made}
    # b is the half of all documents, so it fills a shard by itself.
    assert {r["shard"] for r in placed.collect() if sources[r["doc_id"]] == "https://example.org/b"} == {1}


def test_every_character_is_split_as_the_tokenizers_do():
    single = {bytes([k]): k for k in range(256)}
    letters, numbers, others = (pieces.LETTER, pieces.NUMBER, pieces.OTHER)
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    classes = pieces._tables()[0][[ord(c) for c in characters]]
    for pattern, expected in ((r"\p{L}", [letters]), (r"\p{N}", [numbers]), (r"[^\s\p{L}\p{N}]", [others])):
        wanted = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={})
        found = wanted.decode_bytes(wanted.encode_ordinary("".join(characters))).decode()
        assert found == "".join(c for c, k in zip(characters, classes, strict=True) if k in expected)
        left = pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str("".join(characters))
        assert sum(end - start for _, (start, end) in left) == len(characters) - len(found)
