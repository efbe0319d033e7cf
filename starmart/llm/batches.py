"""Running a function over documents in Arrow batches, and hashing their words."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_KNOWN_WORDS = 200_000
BYTES_AT_ONCE = 4 << 20
ROWS_AT_ONCE = 1_000


def with_computed(
    df: DataFrame, compute: Callable[[pa.Array], Sequence], schema: str, keep: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """The ``keep`` columns of ``df`` and those that ``compute`` makes from the ``text`` column.

    ``compute`` gets an Arrow string array and returns one array or list per field of ``schema``.
    A computed column replaces a kept column of the same name.
    """
    new = StructType.fromDDL(schema)
    kept = [c for c in keep if c not in new.names]
    columns = kept if text in kept else [*kept, text]
    source = columns.index(text)
    out = StructType([df.schema[c] for c in kept] + new.fields)
    types = [f.type for f in to_arrow_schema(new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole)):
            made = compute(batch.column(source))
            arrays = [m if isinstance(m, pa.Array) else pa.array(m, t) for m, t in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *arrays], names=out.names)
            del made, arrays
            release_memory()

    return df.select(*columns).mapInArrow(run, out)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What is run inside hands at most ``ROWS_AT_ONCE`` rows to Python at a time.

    Spark and the Python worker each hold a whole batch, and thousands of texts are many megabytes for every task.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    if not 0 < int(before) <= ROWS_AT_ONCE:
        spark.conf.set(setting, ROWS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def release_memory() -> None:
    """Give freed memory back to the system. Python workers outlive their tasks, and an executor has several."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``BYTES_AT_ONCE``, since arrays made from texts are many times as large."""
    rows = max(1, len(batch) * BYTES_AT_ONCE // max(1, batch.nbytes))
    return (batch.slice(k, rows) for k in range(0, len(batch), rows))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to ``MAX_KNOWN_WORDS`` words."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < MAX_KNOWN_WORDS:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit affects every output bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; shorter texts give one hash of all their words."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(out)])
    return out


#: Maps letters to lower case and everything that is neither letter, digit nor non-ASCII to a space.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case (A-Z only), without ASCII punctuation. A null text has none."""
    return (text or "").encode().translate(PLAIN).split()
