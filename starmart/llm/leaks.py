"""Benchmark items that leaked into documents: BM25 search of every passage in an index of the items.

The index lists, for each word, the items it weighs most in. A passage without enough of an item's
heaviest words cannot reach the threshold, so only few pairs are scored in full and none above the
threshold is missed. Items are dealt to indexes of limited size; scores do not depend on that.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.llm.batches import plain_words, with_computed
from starmart.llm.bpe import spread
from starmart.llm.near_copies import stored

INDEX_BYTES = 64 << 20
WORD_BYTES = 64  # of an index for each word, besides its letters
PASSAGES_AT_ONCE = 2_000
WORDS_AT_ONCE = 500_000
MATCHES = "matches array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double, first_word: bigint>>"


def _words(text: str | None) -> list[bytes]:
    """Words whatever their case, that of accented letters too."""
    return plain_words((text or "").lower())


def overlap(part: list[bytes], passage: list[bytes], size: int = 3) -> float:
    """The share of a part's runs of ``size`` words (fewer in a shorter part) that the passage has too."""
    if not part:
        return 1.0
    size = min(size, len(part))
    runs = {tuple(part[k : k + size]) for k in range(len(part) - size + 1)}
    return len(runs & {tuple(passage[k : k + size]) for k in range(len(passage) - size + 1)}) / len(runs)


class Index:
    """An inverted index of benchmark items with BM25 impacts, scaled so that a copy of an item scores 1."""

    def __init__(self, items: list[Row], frequency: dict[bytes, int], totals: Row, threshold: float, k1: float = 1.2, b: float = 0.75):
        """``frequency`` (items with a word) and ``totals`` are those of all items, so scores do not depend on the index."""
        parts = [(r["item_id"], r["question"], r["answer"]) for r in items]
        self.items = sorted(parts, key=lambda p: (len(p[1]) + len(p[2]), str(p)))
        self.threshold = threshold
        self.terms = {w: k for k, w in enumerate(frequency)}
        self.passage = 2 * totals["longest"]  # with half of it as step, some passage holds all of an item
        terms, impacts, heavy = [], [], []
        for _, question, answer in self.items:
            c = Counter(question + answer)
            n = np.array([frequency[w] for w in c])
            tf = np.array([*c.values()])
            weights = np.log1p((totals["n"] - n + 0.5) / (n + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * tf.sum() / totals["mean"]))
            order = np.argsort(-weights, kind="stable")
            weights = weights[order] / weights.sum()
            terms.append(np.array([self.terms[w] for w in c], np.int32)[order])
            impacts.append(weights)
            heavy.append(1 - np.cumsum(weights) + weights > threshold / 2)  # the words after these weigh less than that
        self.sizes = np.array([*map(len, terms)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words, self.impacts, heavy = (np.concatenate(x) for x in (terms, impacts, heavy))
        self.light = np.add.reduceat(np.where(heavy, 0, self.impacts), self.starts)
        listed = np.flatnonzero(heavy)
        self.listed = listed[np.argsort(self.words[listed], kind="stable")]
        self.owners = np.repeat(np.arange(len(terms)), self.sizes)[self.listed]
        self.lists = np.bincount(self.words[listed], minlength=len(self.terms))
        self.firsts = np.cumsum(self.lists) - self.lists

    def search(self, passages: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Passage, item and score of all pairs that reach the threshold. A row of ``passages`` has the passage's terms."""
        for first in range(0, len(passages), PASSAGES_AT_ONCE):
            some = np.sort(passages[first : first + PASSAGES_AT_ONCE], 1)
            known = some < len(self.terms)
            known[:, 1:] &= some[:, 1:] != some[:, :-1]  # a word counts once
            row, column = np.nonzero(known)
            term = some[row, column]
            held = row * len(self.terms) + term
            at = spread(self.firsts[term], self.lists[term])
            pair = np.repeat(row, self.lists[term]) * len(self.items) + self.owners[at]
            if not len(pair):
                continue
            order = np.argsort(pair, kind="stable")
            pair, new = np.unique(pair[order], return_index=True)
            heavy = np.add.reduceat(self.impacts[self.listed[at[order]]], new)
            row, item = np.divmod(pair, len(self.items))
            near = heavy + self.light[item] >= self.threshold - 1e-9
            row, item = row[near], item[near]
            if not len(row):
                continue
            sizes = self.sizes[item]
            at = spread(self.starts[item], sizes)
            wanted = np.repeat(row, sizes) * len(self.terms) + self.words[at]
            there = held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted
            scores = np.add.reduceat(np.where(there, self.impacts[at], 0), np.cumsum(sizes) - sizes)
            found = scores >= self.threshold
            yield first + row[found], item[found], scores[found]


def item_words(items: DataFrame) -> DataFrame:
    """The distinct items that have words, with the words of question and answer and their ``size`` in an index."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[_words(t.as_py()) for t in batch[c]] for c in ("question", "answer")]
            sizes = [sum(len(w) + WORD_BYTES for w in q + a) for q, a in zip(*parts, strict=True)]
            arrays = [batch["item_id"], *(pa.array(p, pa.list_(pa.binary())) for p in parts), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names, "size"])

    rows = items.select("item_id", "question", "answer").distinct()
    schema = StructType([rows.schema["item_id"], *StructType.fromDDL("question array<binary>, answer array<binary>, size bigint")])
    return rows.mapInArrow(split, schema).where("size(question) + size(answer) > 0")


def in_blocks(items: DataFrame, total: int) -> DataFrame:
    """Items with a ``block``: those of a block have ``INDEX_BYTES``, and at most one item more."""
    columns = ["item_id", "question", "answer"]
    items = items.withColumn("part", F.pmod(F.xxhash64(*columns), F.lit(total // INDEX_BYTES + 1)))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    parts = items.groupBy("part").agg(F.sum("size").alias("sum")).select("part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    items = items.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(parts, "part")
    return items.select(*columns, F.floor((F.col("before") + F.col("inside")) / INDEX_BYTES).alias("block"))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, min_overlap: float = 0.5) -> DataFrame:
    """Every document and benchmark item of which a passage of the document holds the question and the answer.

    ``items`` has ``item_id``, ``question`` and ``answer``. Returned are ``doc_id``, ``item_id``, the best
    passage's ``score`` (1: all words of the item), the share of three-word runs of question and answer
    found in it, and where it begins. All passages of whole texts are searched, and all items, in
    indexes of about ``INDEX_BYTES``. Items without words and null or empty texts match nothing;
    repeated rows give repeated matches.
    """
    found = [_matches(docs, index, min_overlap).select("doc_id", F.inline("matches")) for index in indexes(items, threshold)]
    none = F.inline(F.lit(None).cast(MATCHES.split(" ", 1)[1]))
    return reduce(DataFrame.unionAll, found) if found else docs.limit(0).select("doc_id", none)


def without_leaks(docs: DataFrame, items: DataFrame, keep: tuple[str, ...], threshold: float = 0.6, min_overlap: float = 0.5) -> DataFrame:
    """The ``keep`` columns of all rows whose own text holds no item, whatever their id."""
    for index in indexes(items, threshold):
        docs = _matches(docs, index, min_overlap, (*keep, "text")).where("size(matches) = 0").drop("matches")
    return docs.select(*keep)


def indexes(items: DataFrame, threshold: float) -> Iterator[Index]:
    """Indexes of all items that have words."""
    items = stored(item_words(items), "item-words")
    length = F.size("question") + F.size("answer")
    totals = items.agg(F.count("*").alias("n"), F.mean(length).alias("mean"), F.max(length).alias("longest"), F.sum("size").alias("size")).first()
    if not totals["n"]:
        return
    words = items.select("item_id", F.explode(F.array_distinct(F.concat("question", "answer"))).alias("word"))
    frequency = stored(words.groupBy("word").count(), "item-word-counts")
    placed = stored(in_blocks(items, totals["size"]), "item-blocks")
    for (number,) in placed.select("block").distinct().orderBy("block").collect():
        block = placed.where(F.col("block") == number)
        own = block.select(F.explode(F.concat("question", "answer")).alias("word")).distinct()
        counts = {bytes(r["word"]): r["count"] for r in frequency.join(own, "word").collect()}
        yield Index(block.collect(), counts, totals, threshold)


def _matches(docs: DataFrame, index: Index, min_overlap: float, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def matches(texts: list[list[bytes]]) -> list[list[tuple]]:
        index, out = shared.value, [{} for _ in texts]
        none, step = len(index.terms), index.passage // 2
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ids = np.fromiter((k for t in texts for k in map(index.terms.get, t, repeat(none))), np.int32, sizes.sum())
        counts = np.maximum(-(-(sizes - step) // step), 1)
        owner = np.repeat(np.arange(len(texts)), counts)
        first = step * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
        at = first[:, None] + np.arange(min(index.passage, sizes.max(initial=1)))
        inside = at < sizes[owner][:, None]
        at += (np.cumsum(sizes) - sizes)[owner][:, None]
        passages = np.where(inside, np.append(ids, none)[np.where(inside, at, len(ids))], none)
        for rows, items, scores in index.search(passages):
            for row, item, score in zip(rows.tolist(), items.tolist(), scores.tolist(), strict=True):
                item_id, question, answer = index.items[item]
                start = int(first[row])
                passage = texts[owner[row]][start : start + index.passage]
                shares = overlap(question, passage), overlap(answer, passage)
                best = out[owner[row]].get(item)
                if min(shares) >= min_overlap and (best is None or (score, -start) > (best[1], -best[4])):
                    out[owner[row]][item] = (item_id, score, *shares, start)
        return [[*found.values()] for found in out]

    def compute(texts: pa.Array) -> tuple[list]:
        out, group, size = [], [], 0
        for k, text in enumerate(texts):
            group.append(_words(text.as_py()))
            size += len(group[-1])
            if size >= WORDS_AT_ONCE or k == len(texts) - 1:
                out += matches(group)
                group, size = [], 0
        return (out,)

    return with_computed(docs, compute, MATCHES, keep)
