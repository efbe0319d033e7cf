"""Byte-level BPE over cached pieces: encoding to token ids with their byte offsets, and decoding."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import with_computed
from starmart.llm.pieces import CHARS_AT_ONCE, split

MAX_KNOWN_PIECES = 250_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens and ranks, one pair a line. It is read once, on the driver."""
    lines = (line.split() for line in spark.read.text(path).toPandas()["value"])
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece: join the adjacent pair of lowest rank, the leftmost of equals, until none is known.

    Pairs wait in a heap, so that a piece of a million letters takes seconds rather than days.
    """
    size = len(piece)
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))  # by where a part starts
    heap = [(ranks[p], k, k + 2) for k in range(size - 1) if (p := piece[k : k + 2]) in ranks]
    heapify(heap)
    while heap:
        _, k, stop = heappop(heap)
        if not end[k] or end[k] == size or end[end[k]] != stop:
            continue  # one of the two parts has changed since
        end[end[k]], end[k] = 0, stop
        if stop < size:
            before[stop] = k
        for left in (before[k], k):
            if left >= 0 and end[left] < size and (p := piece[left : end[end[left]]]) in ranks:
                heappush(heap, (ranks[p], left, end[end[left]]))
    starts = [k for k in range(size) if end[k]]
    return [ranks[piece[k : end[k]]] for k in starts]


class Merger:
    """Merges many short pieces at a time: a row of token ids for each, one pair joined per row and round."""

    LONGEST = 48
    ROWS = 8192

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.none = ranks, max(ranks.values(), default=0) + 1
        pairs = {
            ranks[token[:k]] * self.none + ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.keys = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.joined = np.array([*(pairs[k] for k in self.keys[:-1].tolist()), self.none])
        self.single = np.array([ranks.get(bytes([b]), self.none) for b in range(256)])

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = np.where((left < self.none) & (right < self.none), left * self.none + right, -1)
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.joined[at], self.none)

    def __call__(self, pieces: list[bytes]) -> list[list[int]]:
        out = [[whole] if (whole := self.ranks.get(p)) is not None else None for p in pieces]
        by_width = {}
        for k, piece in enumerate(pieces):
            if out[k] is None and len(piece) > self.LONGEST:
                out[k] = merge(piece, self.ranks)
            elif out[k] is None:
                by_width.setdefault(-(-len(piece) // 8) * 8, []).append(k)
        for width, members in by_width.items():
            for first in range(0, len(members), self.ROWS):
                some = members[first : first + self.ROWS]
                for k, ids in zip(some, self._merge_rows([pieces[k] for k in some], width), strict=True):
                    out[k] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[list[int]]:
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(p.ljust(width + 1, b"\0") for p in pieces), np.uint8).reshape(-1, width + 1)
        columns = np.arange(width + 1)
        ids = np.where(columns < sizes[:, None], self.single[raw], self.none)
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        done, rows = np.empty_like(ids), np.arange(len(ids))
        while len(rows):
            at = ranks.argmin(1)
            each = np.arange(len(rows))
            low = ranks[each, at]
            over = low == self.none
            done[rows[over]] = ids[over]
            ids, ranks, at, low, rows = ids[~over], ranks[~over], at[~over], low[~over], rows[~over]
            each = each[: len(rows)]
            moved = np.minimum(columns + (columns > at[:, None]), width)
            ids = np.take_along_axis(ids, moved, 1)
            ids[each, at], ids[:, -1] = low, self.none
            ranks = np.take_along_axis(ranks, np.minimum(moved[:, :-1], width - 1), 1)
            ranks[:, -1] = self.none
            ranks[each, at] = self.pair_ranks(low, ids[each, at + 1])
            left = np.maximum(at - 1, 0)
            ranks[each, left] = np.where(at > 0, self.pair_ranks(ids[each, left], low), ranks[each, left])
        counts = (done < self.none).sum(1)
        return [row[:n] for row, n in zip(done.tolist(), counts.tolist(), strict=True)]


class PieceCache:
    """Token ids by piece, as the bytes of 32-bit integers. ``merge_all`` encodes pieces not met before; the first ``MAX_KNOWN_PIECES`` are kept."""

    def __init__(self, merge_all: Callable[[list[bytes]], list[list[int]]], known: dict[bytes, bytes] | None = None):
        self.merge_all, self.known = merge_all, {} if known is None else known

    def ids(self, pieces: list[bytes]) -> list[bytes]:
        found = [self.known.get(p) for p in pieces]
        missing = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(missing, self.merge_all([pieces[k] for k in missing]) if missing else [], strict=True):
            found[k] = array("i", ids).tobytes()
            if len(self.known) < MAX_KNOWN_PIECES:
                self.known[pieces[k]] = found[k]
        return found


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[0], starts[0] + 1, ... of all ranges, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def groups_of_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Whole texts (null: empty) in groups of about ``CHARS_AT_ONCE`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= CHARS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_texts(texts: pa.Array, cache: PieceCache) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts one after another, and how many each text has."""
    all_ids, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    for group in groups_of_texts(texts):
        pieces, per_text = split(group)
        coded = pieces.dictionary_encode()
        ids = cache.ids(coded.dictionary.to_pylist())
        which = coded.indices.to_numpy()
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.int32)
        all_ids.append(flat[spread((np.cumsum(lengths) - lengths)[which], lengths[which])])
        ends = np.append(0, np.cumsum(lengths[which]))[np.cumsum(per_text)]
        counts.append(np.diff(ends, prepend=0))
    return np.concatenate(all_ids), np.concatenate(counts)


def int_lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow list of integers for each count."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pa.array(values, pa.int32()))


class Vocabulary:
    """Tokens laid end to end, so that ids turn into bytes by array lookups."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        ordered = [tokens.get(k, b"") for k in range(max(tokens, default=-1) + 1)]
        self.lengths = np.fromiter(map(len, ordered), np.int64, len(ordered))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)


class Coder:
    """What a worker keeps for one vocabulary. Only the last one is kept."""

    last: Coder | None = None

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.vocabulary = ranks, Vocabulary(ranks)

    @cached_property
    def merger(self) -> Merger:
        """Only encoding needs it."""
        return Merger(self.ranks)

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Coder:
        if cls.last is None or (cls.last.ranks is not ranks and cls.last.ranks != ranks):
            cls.last = None  # frees the old one before the new one is built
            cls.last = cls(ranks)
        cls.last.ranks = ranks
        return cls.last


def encode(df: DataFrame, ranks: dict[bytes, int], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``ids``, the tokens of each whole text, and ``offsets``, the byte at which each token starts.

    A null or empty text has no tokens. Control strings in a text are ordinary text. Rows are
    independent: repeated rows and ids give repeated results.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    known: dict[bytes, bytes] = {}  # each task fills its own copy, which goes with it: workers outlive their tasks

    def compute(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        coder = Coder.of(shared.value)
        ids, counts = encode_texts(texts, PieceCache(coder.merger, known))
        sizes = coder.vocabulary.lengths[ids]
        ends = np.cumsum(sizes)
        first = np.append(0, ends)[np.cumsum(counts) - counts]
        return int_lists(ids, counts), int_lists(ends - sizes - np.repeat(first, counts), counts)

    return with_computed(df, compute, "ids array<int>, offsets array<int>", keep)


def decode(df: DataFrame, ranks: dict[bytes, int], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``decoded``, the bytes of ``ids``, each token put at its place in ``offsets``.

    A null list of ids gives no bytes. An id without a token in the vocabulary fails the job.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def compute(coded: pa.Array) -> tuple[pa.Array]:
        words = Coder.of(shared.value).vocabulary
        ids = coded.field("ids")
        counts = np.nan_to_num(ids.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        flat, at = ids.flatten().to_numpy(), coded.field("offsets").flatten().to_numpy()
        sizes = words.lengths[flat]
        if len(flat) and (flat.min() < 0 or not sizes.all()):
            raise ValueError("an id has no token in the vocabulary")
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        out = np.empty(ends[-1], np.uint8)
        out[spread(np.repeat(ends[:-1], counts) + at, sizes)] = words.bytes[spread(words.starts[flat], sizes)]
        return (pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out)]),)

    # Ids and offsets go to Python once, also if they are kept.
    others = [c for c in keep if c not in ("ids", "offsets", "decoded")]
    coded = df.select(*others, F.struct("ids", "offsets").alias("_coded"))
    through = coded.columns if {"ids", "offsets"} & {*keep} else others
    decoded = with_computed(coded, compute, "decoded binary", through, text="_coded")
    kept = (c if c in others else F.col("_coded")[c].alias(c) for c in keep if c != "decoded")
    return decoded.select(*kept, "decoded")
