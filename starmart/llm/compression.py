"""Quality rules from compression: text that packs too well repeats itself, text that hardly packs is noise."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from starmart.llm.batches import with_computed


class Band(NamedTuple):
    """Accepted compressed size over size, from ``low`` to ``high``, for texts of ``min_bytes`` or more."""

    min_bytes: int
    low: float
    high: float


#: Short texts pack badly whatever they say, so limits depend on the length. Prose stays well inside.
BANDS = (Band(0, 0.0, 9.0), Band(200, 0.42, 0.92), Band(1_000, 0.40, 0.75), Band(4_000, 0.36, 0.65), Band(20_000, 0.30, 0.60))
CHUNK_BYTES = 4_000
MAX_BAD_CHUNKS = 0.3
SYMBOLS = b"#*$%&|<>"
SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
ratio double, bad_chunks double, base_failed boolean, kept boolean"""


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    if len(words) <= size:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows, top = ids, len(numbers)
    for k in range(1, size):
        if top > np.iinfo(np.int64).max // len(numbers):
            values, windows = np.unique(windows, return_inverse=True)
            top = len(values)
        windows = windows[: len(ids) - k] * len(numbers) + ids[k:]
        top *= len(numbers)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    starts = order[np.append(same, False) | np.append(False, same)]
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + size, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


@cache
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False)


def ratio_in_band(data: bytes, bands: tuple[Band, ...]) -> tuple[float, bool]:
    """Compressed size over size, and whether the band for this length accepts it. Empty data has ratio 1."""
    ratio = len(_compressor().compress(data)) / len(data) if data else 1.0
    band = max(b for b in bands if b.min_bytes <= len(data))
    return ratio, band.low <= ratio <= band.high


def compression_rules(docs: DataFrame, bands: tuple[Band, ...] = BANDS, chunk_bytes: int = CHUNK_BYTES, max_bad_chunks: float = MAX_BAD_CHUNKS) -> DataFrame:
    """Word statistics and the verdict ``kept`` for every whole text, one row per row of ``docs``.

    Kept are texts that pass the base rules (ten words or more; at most a fifth of the words in
    repeated five-word windows), whose zstandard ratio lies in the band for their length, and of
    whose fixed chunks at most ``max_bad_chunks`` lie outside theirs. A null or empty text has no
    words and so fails.
    """

    def measure(text: str) -> tuple:
        data = text.encode()
        words = data.split()  # for bytes these are the runs between ASCII white space
        lines = [line for line in data.split(b"\n") if line and not line.isspace()]
        n_repeat = repeated_words(words)
        failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
        ratio, good = ratio_in_band(data, bands)
        chunks = [ratio_in_band(data[k : k + chunk_bytes], bands)[1] for k in range(0, len(data), chunk_bytes)]
        bad = 1 - sum(chunks) / len(chunks) if chunks else 0.0
        n_symbols = len(data) - len(data.translate(None, SYMBOLS))
        return (
            *(len(words), len(b"".join(words).decode()), n_symbols, len(lines) - len(set(lines)), n_repeat),
            *(ratio, bad, failed, not failed and good and bad <= max_bad_chunks),
        )

    def compute(texts: pa.Array) -> list[tuple]:
        return [*zip(*(measure(t.as_py() or "") for t in texts), strict=True)] or [[]] * 9

    return with_computed(docs, compute, SCHEMA)
