"""Near copies: documents whose sets of word shingles have a Jaccard similarity above a threshold.

MinHash signatures are joined through an inverted index. Each document is posted under its
coordinate-value pairs. Two documents that agree on ``MATCHES`` of ``COORDINATES`` also agree on one
of the ``COORDINATES - MATCHES + 1`` rarest of either, so only those are merged and frequent values are
skipped. The documents of a posting list are first compared with its first document, which settles
most copies in one pass. What is left meets by signature, and only documents that agree on enough
coordinates with one of another group send their texts, to be compared on their full shingle sets.

All joins by id are merge joins: both sides grow with the documents, and a broadcast would gather one in
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import WordHashes, release_memory, shingle_hashes, small_batches, with_computed
from starmart.session import scratch_path

COORDINATES = 32
#: A pair of similarity 0.8 agrees on fewer coordinates once in a million.
MATCHES = 14
BLOCK = 500
SHARE = 5000  # documents compared with one hub in a task
ID_BITS = 2**25  # size of the bitmap of wanted ids: 4 MB, however many are wanted
MULTIPLIERS = np.random.default_rng(1).integers(1, 2**63, (COORDINATES, 1), np.uint64) | np.uint64(1)
_HASHES = WordHashes()


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text in lower case (A-Z only)."""
    return np.unique(shingle_hashes(_HASHES.of((text or "").encode().lower().split()), size))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``COORDINATES`` hash functions, cut to 32 bits."""
    parts = [(MULTIPLIERS * shingles[k : k + 4096]).min(1) for k in range(0, len(shingles), 4096)]
    return (np.min(parts, 0) >> np.uint64(16)).astype(np.uint32).view(np.int32)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps start from the files."""
    path = scratch_path(df.sparkSession, label)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the ``text`` of its ``doc_id``.

    A bitmap of hashed ids drops most other documents where they are read, so that their texts aren't shuffled.
    """

    def bit(doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(ID_BITS)) + 1

    bits = wanted.select(bit(F.col("doc_id")).alias("bit"))
    bitmaps = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))
    own = bit(docs["doc_id"])
    position = F.bitmap_bit_position(own).cast("int")
    byte = F.conv(F.hex(F.substring(bitmaps["bitmap"], F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(own) == bitmaps["bucket"]) & (F.getbit(byte, position % 8) == 1)
    likely = docs.select("doc_id", "text").join(F.broadcast(bitmaps), marked, "left_semi")
    return wanted.join(likely.hint("merge"), "doc_id")


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the shingle set and its signature (null for an empty set)."""

    def compute(texts: pa.Array) -> tuple[list, list, list]:
        sets = [shingle_set(t.as_py(), shingle_words) for t in texts]
        return (
            [len(s) for s in sets],
            [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
            [signature(s) if len(s) else None for s in sets],
        )

    return with_computed(docs, compute, "n_shingles bigint, digest binary, signature array<int>")


def meetings(members: DataFrame) -> DataFrame:
    """Who is to be compared: rows of ``hub`` and ``doc_id``; two documents with the same hub meet.

    The hub of a posting list is its smallest id, so documents that share many postings still meet
    only once or a few times.
    """
    postings = members.select("doc_id", F.posexplode("signature").alias("coordinate", "value"))
    shared = postings.groupBy("coordinate", "value").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub")).where("n > 1")
    posted = postings.join(shared.hint("merge"), ["coordinate", "value"]).groupBy("doc_id")
    ranked = posted.agg(F.sort_array(F.collect_list(F.struct("n", "coordinate", "hub"))).alias("lists"))  # COORDINATES at most
    # Values that no other document has are the rarest, and take their places in the prefix.
    prefix = F.size("lists") - F.lit(MATCHES - 1)
    kept = ranked.where(prefix > 0).select("doc_id", F.explode(F.array_distinct(F.slice("lists", F.lit(1), prefix)["hub"])).alias("hub"))
    return kept


def links_to_hubs(meeting: DataFrame, members: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs of a document and the hub that agrees with it on most coordinates, if they are similar."""
    hubs = members.select(F.col("doc_id").alias("hub"), F.col("signature").alias("theirs"), F.col("n_shingles").alias("n_theirs"))
    pairs = meeting.where("doc_id != hub").join(members.hint("merge"), "doc_id").join(hubs.hint("merge"), "hub")
    pairs = pairs.withColumn("matches", F.size(F.filter(F.zip_with("signature", "theirs", lambda a, b: a == b), lambda same: same)))
    near = (F.col("matches") >= MATCHES) & (100 * F.least("n_shingles", "n_theirs") >= percent * F.greatest("n_shingles", "n_theirs"))
    best = pairs.where(near).groupBy("doc_id").agg(F.max_by("hub", F.struct("matches", -F.col("hub"))).alias("hub"))
    best = stored(best, "best-hubs")
    # A hub with many documents goes to several tasks, each with a part of them.
    shares = best.groupBy("hub").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares"))
    own = best.join(shares.hint("merge"), "hub").select("hub", F.pmod(F.xxhash64("doc_id"), "shares").cast("int").alias("share"), "doc_id", F.lit(1).alias("place"))
    first = shares.select("hub", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("hub").alias("doc_id"), F.lit(0).alias("place"))
    placed = texts_of(docs, own.unionAll(first)).repartition("hub", "share").sortWithinPartitions("hub", "share", "place")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, theirs = None, None
        for batch in (b.slice(k, 100) for b in batches for k in range(0, len(b), 100)):
            found = []
            for row in batch.to_pylist():
                own = shingle_set(row["text"], shingle_words)
                if row["place"] == 0:
                    hub, theirs = row["hub"], own
                elif similar(own, theirs, percent):
                    found.append((hub, row["doc_id"]))
            if found:
                yield pairs_batch(found)
        release_memory()

    return placed.mapInArrow(compare, "a bigint, b bigint")


def groups_of_hubs(settled: DataFrame, jumps: int = 2) -> DataFrame:
    """The group of each linked ``doc_id``: its hub, or the hub's own hub if that has one, and so on.

    Hubs have smaller ids than their documents. Documents of a group are linked; a long chain of hubs may
    leave linked documents in several groups, which then only meet once more than they need to.
    """
    groups = settled.select(F.col("b").alias("doc_id"), F.col("a").alias("component_id"))
    for _ in range(jumps):
        above = groups.select(F.col("doc_id").alias("component_id"), F.col("component_id").alias("above"))
        groups = groups.join(above.hint("merge"), "component_id", "left").select("doc_id", F.coalesce("above", "component_id").alias("component_id"))
    return groups


def links_between_groups(meeting: DataFrame, members: DataFrame, groups: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs of similar documents of different ``groups``, enough of them to connect all that are linked.

    Documents of the hub's own group needn't meet each other, only those outside it. They meet in
    blocks: a task holds two blocks at most, however many documents meet.
    """
    named = groups.withColumnRenamed("component_id", "own")
    group = F.coalesce("own", "doc_id")
    sketched = members.join(named.hint("merge"), "doc_id", "left").select("doc_id", "n_shingles", "signature", group.alias("group"))
    of_hub = groups.select(F.col("doc_id").alias("hub"), F.col("component_id").alias("of_hub"))
    placed = meeting.join(sketched.select("doc_id", "group").hint("merge"), "doc_id").join(of_hub.hint("merge"), "hub", "left")
    placed = placed.select("hub", "doc_id", (F.col("group") != F.coalesce("of_hub", "hub")).alias("outside"), "group")
    sizes = placed.groupBy("hub").agg(
        F.ceil(F.count_if("outside") / BLOCK).cast("int").alias("outer"),
        F.ceil(F.count_if(~F.col("outside")) / BLOCK).cast("int").alias("inner"),
        F.min("group").alias("least"),
        F.max("group").alias("most"),
    ).where("least < most")
    in_block = F.when(F.col("outside"), F.pmod(F.xxhash64("doc_id"), "outer")).otherwise(F.col("outer") + F.pmod(F.xxhash64("doc_id"), "inner"))
    others = F.when(F.col("outside"), F.col("outer") + F.col("inner")).otherwise(F.col("outer"))  # the outer blocks come first
    cells = placed.join(sizes.hint("merge"), "hub").select("doc_id", "hub", in_block.cast("int").alias("block"), F.explode(F.sequence(F.lit(0), others - 1)).alias("other"))
    cells = cells.select("doc_id", "hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    cell = ["hub", "low", "high"]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for met in whole_cells(batches, cell):
            if len(met) > 1:
                signatures = met["signature"].combine_chunks().flatten().to_numpy().reshape(len(met), COORDINATES)
                sizes, groups = met["n_shingles"].to_numpy(), met["group"].to_numpy()
                wanted = np.zeros(len(met), bool)
                for k in range(1, len(met)):
                    _, near = may_be_similar(signatures, sizes, k, percent)
                    near &= groups[:k] != groups[k]
                    wanted[:k] |= near
                    wanted[k] |= near.any()
                if wanted.any():
                    yield from met.filter(pa.array(wanted)).select([*cell, "doc_id", "group"]).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for met in whole_cells(batches, cell):
            rows = {i: (shingle_set(t.as_py(), shingle_words), g) for i, t, g in zip(met["doc_id"].to_pylist(), met["text"], met["group"].to_pylist(), strict=True)}
            sets, groups = zip(*rows.values(), strict=True)  # a repeated id counts once
            found = linked_pairs([*rows], sets, np.array(groups), percent)
            if found:
                yield pairs_batch(found)
        release_memory()

    met = cells.join(sketched.hint("merge"), "doc_id").repartition(*cell).sortWithinPartitions(*cell)
    met = stored(met.mapInArrow(candidates, "hub bigint, low int, high int, doc_id bigint, group bigint"), "candidates")
    texts = texts_of(docs, met).repartition(*cell).sortWithinPartitions(*cell, "doc_id")
    return texts.mapInArrow(compare, "a bigint, b bigint")


def whole_cells(batches: Iterator[pa.RecordBatch], cell: list[str]) -> Iterator[pa.Table]:
    """The rows of each cell, from rows sorted by cell."""
    held, last = [], None
    for batch in batches:
        columns = [batch[c].to_numpy() for c in cell]
        starts = np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], 0))[: len(batch)])
        for first, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            own = tuple(c[first] for c in columns)
            if own != last and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(first, end - first))
            last = own
    if held:
        yield pa.Table.from_batches(held)


def pairs_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs, strict=True)], names=["a", "b"])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets have ``percent`` or more of their union in common."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def may_be_similar(signatures: np.ndarray, sizes: np.ndarray, k: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """On how many coordinates each document before ``k`` agrees with it, and whether that and their sizes suffice."""
    agree = (signatures[:k] == signatures[k]).sum(1)
    return agree, (agree >= MATCHES) & (100 * np.minimum(sizes[:k], sizes[k]) >= percent * np.maximum(sizes[:k], sizes[k]))


def linked_pairs(ids: list[int], sets: list[np.ndarray], group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Similar pairs that connect all documents which links between them connect, beyond the ``group`` of each."""
    signatures = np.array([signature(s) for s in sets])
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    found = []
    for k in range(1, len(ids)):
        agree, near = may_be_similar(signatures, sizes, k, percent)
        candidates = np.flatnonzero(near)
        for j in candidates[np.argsort(-agree[candidates], kind="stable")]:
            if group[j] != group[k] and similar(sets[j], sets[k], percent):
                group[group == group[k]] = group[j]
                found.append((ids[j], ids[k]))
    return found


def components(pairs: DataFrame) -> DataFrame:
    """``doc_id`` and the smallest id it is connected with, for all ids in ``pairs`` (columns a and b).

    Every round moves edges towards smaller ids, which takes about the logarithm of the longest
    chain; rounds end when nothing moves.
    """
    edges = stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        large = both.where("b > a").join(lowest.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.unionAll(lowest.where("low < a")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest.hint("merge"), "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = stored(small.where("a != b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        before = state


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links between
    documents whose shingle sets have ``percent`` or more of their union in common) and ``kept``, true
    for that smallest id. A text of fewer words is one shingle; a null or empty text has none and is
    linked with nothing, like a row with a null id. Rows with a repeated id are one document to links.
    """
    sketched = stored(sketches(docs, shingle_words), "sketches")
    able = sketched.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    # Equal sets are one class; only its smallest id is compared with others.
    classes = stored(able.groupBy("digest").agg(F.min("doc_id").alias("first")), "classes")
    members = able.join(classes.hint("merge"), (able["digest"] == classes["digest"]) & (able["doc_id"] == classes["first"]), "leftsemi")
    members = members.select("doc_id", "n_shingles", "signature").dropDuplicates(["doc_id"])
    meeting = stored(meetings(members), "meetings")
    settled = stored(links_to_hubs(meeting, members, docs, shingle_words, percent).distinct(), "links")
    hub_groups = stored(groups_of_hubs(settled), "hub-groups")
    more = links_between_groups(meeting, members, hub_groups, docs, shingle_words, percent)
    groups = components(settled.unionAll(more))
    named = classes.join(groups.hint("merge"), classes["first"] == groups["doc_id"], "left").select("digest", F.coalesce("component_id", "first").alias("component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    found = sketched.join(named.hint("merge"), "digest", "left").select("doc_id", "n_shingles", own.alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
