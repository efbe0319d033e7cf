"""Splitting texts into the pieces that byte-level BPE merges within, without a regular expression.

Every character becomes a symbol (its class, and for white space and apostrophes what follows).
Each symbol is a function on the state of the splitter. Function composition is associative, so
the state before every character comes from a blocked prefix scan over whole arrays.

The pieces are those of this pattern, tried from left to right:
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
"""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

LETTER, NUMBER, OTHER, BLANK, SPACE = range(5)
#: Unicode's White_Space characters but for the ranges U+0009-000D and U+2000-200A.
WHITE_SPACE = "\x20\x85\xa0     　"

# Symbols: the first three are the classes above.
SHORT_SUFFIX, LONG_SUFFIX, INNER_BLANK, LAST_SPACE, LAST_BLANK = range(3, 8)
FIRST = 8  # added to the symbol of a text's first character

# States: what the piece so far is.
NEW, LETTERS, NUMBERS, OTHERS, AFTER_SPACE, ONE_LEFT, TWO_LEFT, BLANKS = range(8)
WIDTH = 64
CHARS_AT_ONCE = 1_000_000


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a character, and whether the character starts a piece."""
    if symbol >= FIRST:
        return _step(NEW, symbol - FIRST)
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return NEW, False
    if symbol in (LETTER, NUMBER):
        run = LETTERS if symbol == LETTER else NUMBERS
        return run, state not in (run, AFTER_SPACE)
    if symbol in (OTHER, SHORT_SUFFIX, LONG_SUFFIX):
        if state in (OTHERS, AFTER_SPACE):
            return OTHERS, False
        return {OTHER: OTHERS, SHORT_SUFFIX: ONE_LEFT, LONG_SUFFIX: TWO_LEFT}[symbol], True
    if symbol == INNER_BLANK:
        return BLANKS, state != BLANKS
    return (AFTER_SPACE if symbol == LAST_SPACE else NEW), True


@cache
def _tables() -> tuple[np.ndarray, ...]:
    """Class by code point; function by symbol; composition and application of functions; piece starts."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            classes[code] = LETTER if kind == "L" else NUMBER
    # Python's character tables are older than the tokenizers' own: ask those about what Python doesn't know yet.
    unknown = [c for c in range(0x40000) if unicodedata.category(chr(c)) == "Cn"]
    for group, kind in (("L", LETTER), ("N", NUMBER)):
        known = pre_tokenizers.Split(Regex(rf"\P{{{group}}}+"), "removed").pre_tokenize_str("".join(map(chr, unknown)))
        for _, (start, end) in known:
            classes[unknown[start:end]] = kind
    classes[[*range(9, 14), *range(0x2000, 0x200B), *map(ord, WHITE_SPACE)]] = BLANK
    classes[0x20] = SPACE
    symbols, states = range(2 * FIRST), range(8)
    functions = {tuple(states): 0} | {}
    by_symbol = [tuple(_step(s, x)[0] for s in states) for x in symbols]
    for f in by_symbol:
        functions.setdefault(f, len(functions))
    size = 0
    while size < len(functions):  # close the set under composition
        size = len(functions)
        for f, g in product(list(functions), repeat=2):
            functions.setdefault(tuple(g[s] for s in f), len(functions))
    composed = np.array([[functions[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    starts = np.array([[_step(s, x)[1] for x in symbols] for s in states])
    return classes, np.array([functions[f] for f in by_symbol], np.uint16), composed, np.array([*functions], np.uint8), starts


def _states_before(steps: np.ndarray) -> np.ndarray:
    """The state before each step (a function number), from the state NEW."""
    _, _, composed, applied, _ = _tables()
    if len(steps) <= WIDTH:
        state, out = NEW, np.empty(len(steps), np.uint8)
        for k, f in enumerate(steps):
            out[k] = state
            state = applied[f, state]
        return out
    many, flat = len(composed), composed.ravel()
    rows = -(-len(steps) // WIDTH)
    grid = np.zeros(rows * WIDTH, np.uint16)
    grid[: len(steps)] = steps
    grid = np.ascontiguousarray(grid.reshape(rows, WIDTH).T)
    before, total = np.empty_like(grid), np.zeros(rows, np.uint16)
    for k in range(WIDTH):
        before[k] = total
        total = flat.take(total * many + grid[k])
    entry = _states_before(total)
    return applied.ravel().take(before * np.uint16(8) + entry).T.reshape(-1)[: len(steps)]


def split(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in order, as one binary array, and the number of pieces of each text."""
    classes, by_symbol, _, _, starts = _tables()
    joined = "\n".join(texts) + "\n"  # a line end behind each text: nothing looks into the next one
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kinds = classes[codes]
    blank = kinds >= BLANK
    symbols = kinds.copy()
    last = blank & ~np.append(blank[1:], True)
    symbols[blank] = INNER_BLANK
    symbols[last] = np.where(kinds[last] == SPACE, LAST_SPACE, LAST_BLANK)
    quotes = np.flatnonzero(codes == ord("'"))
    after = [codes[np.minimum(quotes + k, len(codes) - 1)] for k in (1, 2)]
    symbols[quotes[np.isin(after[0], [*map(ord, "stmd")])]] = SHORT_SUFFIX
    for a, b in ("re", "ve", "ll"):
        symbols[quotes[(after[0] == ord(a)) & (after[1] == ord(b))]] = LONG_SUFFIX
    # A text's last white space has the line end behind it and so is inner, as it has to be.
    symbols[ends] = INNER_BLANK + FIRST
    firsts = np.append(0, ends[:-1] + 1)
    symbols[firsts] |= FIRST
    at = np.flatnonzero(starts.ravel().take(_states_before(by_symbol[symbols]) * np.uint8(2 * FIRST) + symbols))
    data = joined.encode()
    if len(data) == len(codes):
        offsets = at
    else:
        wide = 1 + (codes > 0x7F).astype(np.int8) + (codes > 0x7FF) + (codes > 0xFFFF)
        offsets = (np.cumsum(wide, dtype=np.int64) - wide)[at]
    pieces = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(np.append(offsets, len(data)).astype(np.int32)), pa.py_buffer(data)])
    ended = np.searchsorted(at, ends)  # the piece that is the line end behind each text
    inside = np.ones(len(at), bool)
    inside[ended] = False
    return pieces.filter(pa.array(inside)), np.diff(ended, prepend=-1) - 1
