"""Equal strings in a collection of short reads, from its suffixes in sorted order.

The order is built column by column: every round puts the next longer suffix of each read into the
Burrows-Wheeler transform of the collection. A round reads the transform from one file in sequence
and writes the next, so memory holds a few numbers per read and one block, not the suffixes.
"""

from __future__ import annotations

from tempfile import TemporaryFile

import numpy as np

#: A suffix: the symbol before it in its read, where it starts, and its read.
ENTRY = np.dtype([("symbol", "u1"), ("start", "<u4"), ("read", "<u4")])
NONE = 0xFF  # before a whole read; never a byte of UTF-8
BLOCK = 1 << 16


def _places(file, n: int, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the suffixes at sorted ``positions``: their symbol, and how many with that symbol come before."""
    counts = np.zeros(256, np.int64)
    symbols, before = np.empty(len(positions), np.uint8), np.empty(len(positions), np.int64)
    file.seek(0)
    for first in range(0, n, BLOCK):
        block = np.fromfile(file, ENTRY, min(BLOCK, n - first))["symbol"]
        low, high = np.searchsorted(positions, (first, first + len(block)))
        own = np.bincount(block, minlength=256)
        if low < high:
            rank = np.empty(len(block), np.int64)
            rank[np.argsort(block, kind="stable")] = np.arange(len(block))
            at = positions[low:high] - first
            symbols[low:high] = block[at]
            before[low:high] = rank[at] - (np.cumsum(own) - own)[block[at]] + counts[block[at]]
        counts += own
    smaller = np.cumsum(counts) - counts
    return symbols, smaller[symbols] + before


def _insert(old, n: int, positions: np.ndarray, entries: np.ndarray):
    """A new file with ``entries`` at ``positions`` and the old entries, in order, around them."""
    new = TemporaryFile()
    old.seek(0)
    total = n + len(entries)
    for first in range(0, total, BLOCK):
        low, high = np.searchsorted(positions, (first, first + BLOCK))
        size = min(BLOCK, total - first)
        block, stays = np.empty(size, ENTRY), np.ones(size, bool)
        stays[positions[low:high] - first] = False
        block[~stays] = entries[low:high]
        block[stays] = np.fromfile(old, ENTRY, size - (high - low))
        block.tofile(new)
    old.close()
    return new


def sorted_suffixes(reads: np.ndarray, lengths: np.ndarray):
    """A file of all suffixes in order, and their number. A row of ``reads`` has a read, left-aligned."""
    m = len(reads)
    entries = np.empty(m, ENTRY)
    entries["read"], entries["start"] = np.arange(m), lengths
    entries["symbol"] = reads[np.arange(m), lengths - 1]
    file, n = TemporaryFile(), m
    entries.tofile(file)
    positions = np.arange(m)  # of the suffix of each read that came last, in order
    while len(entries):
        _, places = _places(file, n, positions)
        places += m  # the empty suffixes come first
        starts = entries["start"] - np.uint32(1)
        order = np.argsort(places)
        entries, positions, starts = entries[order].copy(), places[order], starts[order]
        entries["start"] = starts
        entries["symbol"] = np.where(starts > 0, reads[entries["read"], np.maximum(starts, 1) - 1], NONE)
        file = _insert(file, n, positions, entries)
        n += len(entries)
        unfinished = starts > 0
        entries, positions = entries[unfinished], positions[unfinished]
    return file, n


def smallest_owners(reads: np.ndarray, lengths: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """For each read and start, the smallest owner of a read that holds the same ``size`` bytes anywhere.

    Starts with fewer than ``size`` bytes behind them have the largest integer.
    """
    out = np.full((len(reads), max(reads.shape[1] - size + 1, 0)), np.iinfo(np.int64).max)
    if not len(reads):
        return out
    file, n = sorted_suffixes(reads, lengths)
    file.seek(0)
    held = np.empty(0, ENTRY)
    for first in range(0, n, BLOCK):
        block = np.fromfile(file, ENTRY, min(BLOCK, n - first))
        held = np.concatenate([held, block[block["start"].astype(np.int64) + size <= lengths[block["read"]]]])
        if not len(held):
            continue
        text = reads[held["read"][:, None], held["start"][:, None] + np.arange(size)]
        new = np.append(True, (text[1:] != text[:-1]).any(1))  # the common prefix with the suffix before is shorter
        starts = np.flatnonzero(new)
        done = len(held) if first + BLOCK >= n else starts[-1]  # the last class may go on in the next block
        if done:
            starts = starts[starts < done]
            least = np.minimum.reduceat(owners[held["read"][:done]], starts)
            out[held["read"][:done], held["start"][:done]] = np.repeat(least, np.diff(np.append(starts, done)))
        held = held[done:]
    file.close()
    return out
