"""Token ids in ORC files, in document order, with what a reader needs to skip stripes.

Ids are run-length encoded integers. Every file has row indexes and a Bloom filter on ``doc_id``,
and holds a range of document ids, so a look-up by id or range reads few stripes, and a
full read works on all stripes at once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.batches import parts, release_memory, with_computed
from starmart.llm.bpe import PieceCache, encode_texts, int_lists

SCHEMA = "part int, doc_id bigint, first bigint, n int, ids array<int>"


@lru_cache(1)
def _piece_cache(definition: str) -> PieceCache:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and its pieces are short
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def encode(pieces: list[bytes]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]

    return PieceCache(encode)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, stripe_bytes: int = 64 << 20) -> None:
    """Write the token ids of every whole text to ORC files under ``path``, in ascending ``doc_id`` order.

    ``tokenizer_path`` is a byte-level BPE definition of the tokenizers library whose split pattern
    is the one in ``starmart.llm.pieces``; each distinct piece of a text is encoded by that library.
    ``end_id`` ends each document, so an empty or null text is that id alone. Repeated ids stay
    separate rows next to each other; null ids come first.
    """
    spark = docs.sparkSession
    definition = spark.read.text(tokenizer_path, wholetext=True).first()[0]
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part, first = _piece_cache(shared.value), TaskContext.get().partitionId(), 0
        for batch in (part for whole in batches for part in parts(whole)):
            ids, counts = encode_texts(batch["text"], cache)
            ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
            ends = first + np.cumsum(counts)
            columns = [np.full(len(counts), part, np.int32), batch["doc_id"], ends - counts, counts.astype(np.int32), int_lists(ids, counts)]
            first = ends[-1] if len(ends) else first
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["part", "doc_id", "first", "n", "ids"])
            del ids, ends, columns
            release_memory()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(encode, SCHEMA).write.option("orc.bloom.filter.columns", "doc_id")
    files.option("orc.create.index", "true").option("orc.stripe.size", stripe_bytes).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    A filter on ``doc_id`` reaches the files: stripes outside its range are not read.
    """
    stored = spark.read.schema(SCHEMA).orc(path)
    sizes = stored.groupBy("part").agg(F.max(F.col("first") + F.col("n")).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("part", before.alias("before"))  # one row per file
    return stored.join(F.broadcast(offsets), "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "ids")


def with_checksums(tokens: DataFrame, keep: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Add ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def compute(ids: pa.Array) -> tuple[np.ndarray, list[int]]:
        counts = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        ends = 4 * np.cumsum(counts)
        data = memoryview(ids.flatten().to_numpy().astype("<u4", copy=False)).cast("B")
        return counts, [zlib.crc32(data[a:b]) for a, b in zip((ends - 4 * counts).tolist(), ends.tolist(), strict=True)]

    return with_computed(tokens, compute, "n_tokens bigint, ids_crc32 bigint", keep, text="ids")
