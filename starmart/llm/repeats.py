"""Removing long byte strings that an earlier document holds already.

Every string of ``size`` bytes has an anchor: the smallest hash among the shorter grams in it. Equal
strings have equal anchors, so only text around anchors that two documents share can repeat. That
text is cut into short reads, one for each run of strings with the same anchor; reads meet by
anchor, and the suffix order of each collection tells which strings stand in an earlier document.
Reads of an anchor that stands all over the input would not fit one task: each of them meets only its
equals, and then the strings of the first copies do the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import mixed, release_memory, with_computed
from starmart.llm.bpe import groups_of_texts, spread
from starmart.llm.suffixes import smallest_owners

RUN = 48  # strings in a read, at most
READS_AT_ONCE = 40_000
ANCHORS_AT_ONCE = 1 << 16
ANCHOR_SHIFT = np.uint64(16)  # 48 bits tell anchors apart, and most of what is shuffled are anchors
NEIGHBOURS = 256  # documents that share the rows in which their anchors travel
COMMON_FROM = 64  # groups of documents with an anchor, from which on its reads meet only their equals
COMMON = np.iinfo(np.int64).min  # the hub of such anchors
PARTS = "key bigint, doc_id bigint, start bigint, n bigint, part binary, whole boolean"
FACTOR = 0x9E3779B97F4A7C15


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on, put together from halves."""
    if size == 1:
        return data.astype(np.uint64) + np.uint64(1)
    half = gram_hashes(data, size // 2)
    shift = np.uint64(pow(FACTOR, size // 2, 1 << 64))
    both = half[: len(half) - size // 2] * shift + half[size // 2 :]
    return both if size % 2 == 0 else both[:-1] * np.uint64(FACTOR) + data[size - 1 :] + np.uint64(1)


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``width`` values from each position on."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def string_anchors(data: np.ndarray, size: int) -> np.ndarray:
    """The anchor of the string from each position on, block by block: the arrays in between are many times the data."""
    anchors = np.empty(len(data) - size + 1, np.uint64)
    for first in range(0, len(anchors), ANCHORS_AT_ONCE):
        part = anchors[first : first + ANCHORS_AT_ONCE]
        grams = mixed(gram_hashes(data[first : first + len(part) + size - 1], size // 2)) >> ANCHOR_SHIFT
        part[:] = smallest_within(grams, size - size // 2 + 1)
    return anchors


def anchored_runs(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same anchor: the anchor, the text, the first start in it, and how many."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < size:
        return (np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3)))
    anchors = string_anchors(data, size)
    ends = np.cumsum(lengths)
    inside = np.zeros(len(data) + 1, np.int8)  # strings that don't cross into the next text
    long = lengths >= size
    inside[(ends - lengths)[long]] += 1
    inside[(ends - size + 1)[long]] -= 1
    inside = np.cumsum(inside[: len(anchors)], dtype=np.int8).astype(bool)
    change = np.append(True, (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]))
    change[(ends - lengths)[long]] = True
    starts = np.flatnonzero(change)
    counts = np.diff(np.append(starts, len(anchors)))
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    pieces = -(-counts // RUN)  # periodic text makes long runs
    nth = spread(np.zeros(len(pieces), np.int64), pieces)
    starts, counts = np.repeat(starts, pieces) + RUN * nth, np.minimum(np.repeat(counts, pieces) - RUN * nth, RUN)
    text = np.searchsorted(ends, starts, side="right")
    return anchors[starts], text, starts - (ends - lengths)[text], counts


def packed(values: np.ndarray) -> bytes:
    """64-bit values byte by byte: first all low bytes, and so on, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(dtype).ravel()


def shared_anchors(docs: DataFrame, size: int) -> DataFrame:
    """Packed ``anchors`` of each ``doc_id`` that another document has too, and their ``hubs``: the first document with each, or ``COMMON``."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, _ in groups(batches):
            anchors, text, _, _ = anchored_runs(texts, size)
            order = np.lexsort((ids[text], anchors))
            anchors, owners = anchors[order], ids[text][order]
            new = changes(anchors)
            fresh = new | changes(owners)
            anchors, owners, new = anchors[fresh], owners[fresh], new[fresh]
            # The first document here speaks for each anchor (0; 1 if others here have it too). The others (2) only ask for its hub.
            kind = np.where(new, (~np.append(new[1:], True)[: len(new)]).astype(np.int64), 2)
            # Anchors are minima of hashes and mostly small, so they are mixed again before the buckets are cut.
            key = ((mixed(anchors) >> np.uint64(32)).astype(np.int64) * buckets >> 32) * 3 + kind
            order = np.argsort(key, kind="stable")
            cuts = np.flatnonzero(changes(key[order]))
            parts = [(int(key[order[a]]) // 3, int(key[order[a]]) % 3, packed(anchors[order[a:b]]), packed(owners[order[a:b]])) for a, b in zip(cuts, [*cuts[1:], len(key)], strict=True)]
            if parts:
                yield record_batch(["bucket", "kind", "anchors", "owners"], *zip(*parts, strict=True), types=[pa.int32(), pa.int32(), pa.binary(), pa.binary()])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r["bucket"], r["kind"], r["anchors"], r["owners"]) for b in batches for k in range(0, len(b), 50) for r in b.slice(k, 50).to_pylist())
        for _, members in groupby(rows, key=lambda r: r[0]):
            spoken, known = [], None
            for _, kind, anchors, owners in members:  # kind 2 comes last, and is not held
                anchors, owners = unpacked(anchors, np.uint64), unpacked(owners, np.int64)
                if kind < 2:
                    spoken.append((anchors, owners, np.full(len(anchors), kind == 1)))
                    continue
                if known is None:
                    known, answer = hubs_of(spoken)
                    yield from answer
                yield from by_owner(anchors, owners, known[1][np.searchsorted(known[0], anchors)])
            if known is None:
                yield from hubs_of(spoken)[1]
            release_memory()

    def hubs_of(spoken: list[tuple]) -> tuple[tuple[np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]:
        anchors, owners, shared = (np.concatenate(x) for x in zip(*spoken, strict=True))
        order = np.lexsort((owners, anchors))
        anchors, owners, shared = anchors[order], owners[order], shared[order]
        new = changes(anchors)
        shared |= ~new | ~np.append(new[1:], True)
        first = np.flatnonzero(new)
        spread_over = np.diff(np.append(first, len(anchors)))  # each group of documents speaks once
        known = np.where(spread_over < COMMON_FROM, owners[first], COMMON)
        hubs = np.repeat(known, spread_over)
        return (anchors[first], known), by_owner(anchors[shared], owners[shared], hubs[shared])

    def by_owner(anchors: np.ndarray, owners: np.ndarray, hubs: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(owners, kind="stable")
        cuts = np.flatnonzero(changes(owners[order] // NEIGHBOURS))
        if len(cuts):
            offsets = pa.py_buffer((8 * np.append(cuts, len(owners))).astype(np.int32))
            lists = [pa.Array.from_buffers(pa.binary(), len(cuts), [None, offsets, pa.py_buffer(x[order])]) for x in (owners, anchors, hubs)]
            yield record_batch(["near", "owners", "anchors", "hubs"], owners[order[cuts]] // NEIGHBOURS, *lists)

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
                owners = np.frombuffer(b"".join(row["owners"]), np.int64)
                order = np.argsort(owners, kind="stable")
                cuts = np.flatnonzero(changes(owners[order]))
                offsets = pa.py_buffer((8 * np.append(cuts, len(owners))).astype(np.int32))
                lists = [pa.py_buffer(np.frombuffer(b"".join(row[c]), np.int64)[order]) for c in ("anchors", "hubs")]
                yield record_batch(["doc_id", "anchors", "hubs"], owners[order[cuts]], *(pa.Array.from_buffers(pa.binary(), len(cuts), [None, offsets, x]) for x in lists))

    posted = docs.where("doc_id IS NOT NULL").mapInArrow(post, "bucket int, kind int, anchors binary, owners binary")
    met = posted.repartition("bucket").sortWithinPartitions("bucket", "kind").mapInArrow(meet, "near bigint, owners binary, anchors binary, hubs binary")
    lists = met.groupBy("near").agg(*(F.collect_list(c).alias(c) for c in ("owners", "anchors", "hubs")))
    return lists.mapInArrow(by_document, "doc_id bigint, anchors binary, hubs binary")


def changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; the first does."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def record_batch(names: list[str], *columns, types: list[pa.DataType] | None = None) -> pa.RecordBatch:
    types = types or [None] * len(columns)
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes], pa.RecordBatch]]:
    """Ids and texts of a few megabytes of documents at a time, and their rows."""
    for batch in batches:
        first = 0
        for group in groups_of_texts(batch["text"]):
            rows = batch.slice(first, len(group))
            first += len(group)
            yield rows["doc_id"].to_numpy(), [t.encode() for t in group], rows
            release_memory()


def after_earlier(codes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Whether an earlier owner has the same code."""
    least = np.full(codes.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, codes, owners)
    return owners > least[codes]


def parts_to_compare(docs: DataFrame, size: int) -> DataFrame:
    """Parts of texts around shared anchors, to be compared with those of the same ``key``.

    A null ``part`` is known to repeat. Parts with ``whole`` stand around a common anchor and are compared
    as wholes: of equal ones, only those of the first document can hold a string that is new.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, rows in groups(b.filter(b["anchors"].is_valid()) for b in batches):
            anchors, text, start, n = anchored_runs(texts, size)
            hubs, hit = np.zeros(len(anchors), np.int64), np.zeros(len(anchors), bool)
            ends = np.searchsorted(text, np.arange(len(texts) + 1))
            for a, b, wanted, theirs in zip(ends[:-1], ends[1:], rows["anchors"], rows["hubs"], strict=True):
                wanted, theirs = (np.frombuffer(x.as_buffer(), t) for x, t in ((wanted, np.uint64), (theirs, np.int64)))
                order = np.argsort(wanted)
                at = order[np.minimum(np.searchsorted(wanted, anchors[a:b], sorter=order), len(wanted) - 1)]
                hubs[a:b], hit[a:b] = theirs[at], wanted[at] == anchors[a:b]
            text, start, n, hubs = text[hit], start[hit], n[hit], hubs[hit]
            reads = pa.array([texts[t][a : a + k + size - 1] for t, a, k in zip(text.tolist(), start.tolist(), n.tolist(), strict=True)], pa.binary())
            # A read that an earlier document here has too is decided, and only passes through.
            decided = after_earlier(reads.dictionary_encode().indices.to_numpy(), ids[text])
            common = ~decided & (hubs == COMMON)
            digests = map(xxhash.xxh3_64_intdigest, reads.filter(pa.array(common)).to_pylist())
            hubs[common] = np.fromiter(digests, np.uint64, common.sum()).view(np.int64)
            key = np.where(decided, ids[text], hubs)
            first = np.flatnonzero(changes(text) | changes(decided) | common | changes(key) | np.append(True, start[1:] != start[:-1] + n[:-1])[: len(text)])
            if len(first):
                n = np.add.reduceat(n, first)
                text, start, decided = text[first], start[first], decided[first]
                parts = [None if d else texts[t][a : a + k + size - 1] for d, t, a, k in zip(decided.tolist(), text.tolist(), start.tolist(), n.tolist(), strict=True)]
                yield record_batch(["key", "doc_id", "start", "n", "part", "whole"], key[first], ids[text], start, n, pa.array(parts, pa.binary()), common[first])

    # An outer join, like the one in remove_repeats: Spark then shuffles the texts once for both.
    shared = shared_anchors(docs, size).withColumnRenamed("doc_id", "owner")
    joined = docs.join(shared, F.col("doc_id") == F.col("owner"), "left").select("doc_id", "text", "anchors", "hubs")
    return joined.mapInArrow(cut, PARTS)


def repeated_starts(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``start`` and ``n``: runs of strings that also stand in an earlier document."""

    def decide(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            yield from table.filter(table["part"].is_null()).to_batches()
            wholes = table.filter(pc.and_(table["part"].is_valid(), table["whole"]))
            for k in range(0, 0 if last else len(wholes), 5000):
                yield strings_of(wholes.slice(k, 5000))
            rest = table.filter(pc.and_(table["part"].is_valid(), pc.invert(table["whole"])))
            if len(rest):
                owners, start, n = (rest[c].to_numpy() for c in ("doc_id", "start", "n"))
                found = repeated_in(rest["part"].to_pylist(), owners, size)
                edge = np.cumsum(n) - n
                change = changes(found)
                change[edge] = True
                first = np.flatnonzero(change)
                runs = np.diff(np.append(first, len(found)))[found[first]]
                first = first[found[first]]
                part = np.searchsorted(edge, first, side="right") - 1
                none = pa.nulls(len(part), pa.binary()), np.zeros(len(part), bool)
                yield record_batch(table.column_names, owners[part], owners[part], start[part] + first - edge[part], runs, *none)
            release_memory()

    def strings_of(wholes: pa.Table) -> pa.RecordBatch:
        """The strings of the first copies, each with its own key; a digest of 128 bits stands for the string."""
        n = wholes["n"].to_numpy()
        digests = [xxhash.xxh3_128_digest(part[k : k + size]) for part, own in zip(wholes["part"].to_pylist(), n.tolist(), strict=True) for k in range(own)]
        key = np.frombuffer(b"".join(digests), np.int64)[::2]
        owners, start = np.repeat(wholes["doc_id"].to_numpy(), n), spread(wholes["start"].to_numpy(), n)
        return record_batch(wholes.schema.names, key, owners, start, np.ones(len(key), np.int64), pa.array(digests, pa.binary()), np.ones(len(key), bool))

    parts = parts_to_compare(docs, size)
    for last in (False, True):  # reads of common anchors meet first, then the strings of those that are left
        parts = parts.repartition("key").sortWithinPartitions("key").mapInArrow(partial(decide, last=last), PARTS)
    return parts.where("part IS NULL").select("doc_id", "start", "n")


def without_copies(table: pa.Table) -> pa.Table:
    """Parts that are compared as wholes lose their text, and so are known to repeat, if an earlier document has the same."""
    whole = pc.and_(table["whole"], table["part"].is_valid()).to_numpy()
    if not whole.any():
        return table
    parts = table["part"].combine_chunks()
    found = np.zeros(len(table), bool)
    found[whole] = after_earlier(parts.filter(pa.array(whole)).dictionary_encode().indices.to_numpy(), table["doc_id"].to_numpy()[whole])
    return table.set_column(table.schema.get_field_index("part"), "part", pc.if_else(pa.array(found), pa.scalar(None, pa.binary()), parts))


def whole_keys(batches: Iterable[pa.RecordBatch], some_bytes: int = 4 << 20) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables of ``some_bytes`` or more, the rows of a key never apart.

    Copies of one part can be without number, so those known to repeat leave early.
    """
    held, size = [], 0
    for whole in batches:
        for first in range(0, len(whole), 500):
            batch = whole.slice(first, 500)
            held.append(batch)
            size += batch.get_total_buffer_size() * len(batch) // len(whole)
            if size >= some_bytes:
                table = without_copies(pa.Table.from_batches(held))
                keys = table["key"].to_numpy()
                end = int(np.searchsorted(keys, keys[-1]))
                if end:
                    yield table.slice(0, end)
                last = table.slice(end)
                repeated = last["part"].is_null()
                if pc.any(repeated).as_py():
                    yield last.filter(repeated)
                    last = last.filter(pc.invert(repeated))
                held, size = last.to_batches(), 0
    if held:
        yield without_copies(pa.Table.from_batches(held))


def repeated_in(parts: list[bytes], owners: np.ndarray, size: int) -> np.ndarray:
    """For every string of all parts, one part after another: whether a part of an earlier owner holds it."""
    anchors, part, start, n = anchored_runs(parts, size)
    strings = np.fromiter(map(len, parts), np.int64, len(parts)) - size + 1
    out = np.zeros(strings.sum(), bool)
    order = np.argsort(anchors, kind="stable")
    new = np.flatnonzero(changes(anchors[order]))
    who = owners[part][order]
    several = np.repeat(np.minimum.reduceat(who, new) < np.maximum.reduceat(who, new), np.diff(np.append(new, len(order))))
    anchors, order = anchors[order][several], order[several]
    if not len(order):
        return out
    part, start, n = part[order], start[order], n[order]
    place, owners = (np.cumsum(strings) - strings)[part] + start, owners[part]
    coded = pa.array([parts[p][a : a + k + size - 1] for p, a, k in zip(part.tolist(), start.tolist(), n.tolist(), strict=True)], pa.binary()).dictionary_encode()
    codes, reads = coded.indices.to_numpy(), coded.dictionary
    least = np.full(len(reads), np.iinfo(np.int64).max)
    np.minimum.at(least, codes, owners)
    repeat = owners > least[codes]  # the whole read stands in an earlier document
    out[spread(place[repeat], n[repeat])] = True
    # Where all reads of an anchor are equal nothing is left to tell; the others need the suffix order.
    new = np.flatnonzero(changes(anchors))
    differ = np.repeat(np.minimum.reduceat(codes, new) < np.maximum.reduceat(codes, new), np.diff(np.append(new, len(anchors))))
    rest = np.flatnonzero(differ)
    first = 0
    while first < len(rest):
        last = min(first + READS_AT_ONCE, len(rest))
        last = int(np.searchsorted(anchors[rest], anchors[rest[last - 1]], side="right"))  # reads of an anchor stay together
        some = rest[first:last]
        first = last
        distinct, own = np.unique(codes[some], return_inverse=True)
        texts = reads.take(pa.array(distinct)).to_pylist()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        width = int(lengths.max())
        rows = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(-1, width)
        found = smallest_owners(rows, lengths, least[distinct], size)
        read, nth = np.nonzero((found[own] < owners[some][:, None]) & (np.arange(found.shape[1]) < n[some][:, None]))
        out[place[some][read] + nth] = True
    return out


def remove_repeats(docs: DataFrame, size: int = 50, keep: tuple[str, ...] = ("doc_id",), whole_characters: bool = False) -> DataFrame:
    """Every text without the bytes that lie in a string of ``size`` bytes which also starts in an earlier document.

    Earlier means a smaller ``doc_id``. Strings never cross documents and are judged on the whole
    input. Adds ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_bytes``. Null and empty texts
    have no bytes; texts shorter than ``size`` and rows with a null id stay whole. Rows that repeat an
    id are one document: they lose nothing to each other, and all lose what either would.
    With ``whole_characters`` a character that a cut would halve goes whole.
    """
    found = repeated_starts(docs.select("doc_id", "text"), size).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("found"))

    def compute(rows: pa.Array) -> list[tuple]:
        out = []
        for k in range(len(rows)):
            row = rows[k]
            data = (row["text"].as_py() or "").encode()
            starts = row["found"].values
            cut = spans = 0
            if starts is not None and len(starts):
                at, n = starts.field("start").to_numpy(), starts.field("n").to_numpy()
                ends = np.minimum(at + n + size - 1, len(data))
                edges = np.bincount(np.minimum(at, len(data)), minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
                gone = np.cumsum(edges)[: len(data)] > 0
                if whole_characters:
                    leads = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)  # the first byte of each character
                    gone = np.repeat(np.logical_or.reduceat(gone, leads), np.diff(np.append(leads, len(data))))
                cut, spans = int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            else:
                kept = data
            out.append((len(data), cut, spans, kept))
        return [*zip(*out, strict=True)] or [[]] * 4

    joined = docs.alias("docs").join(found.alias("repeats"), F.col("docs.doc_id") == F.col("repeats.doc_id"), "left")
    joined = joined.select(*(F.col(f"docs.`{c}`") for c in keep), F.struct("docs.text", "repeats.found").alias("text with its repeats"))
    return with_computed(joined, compute, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary", keep, text="text with its repeats")
