"""Vector compression: each part of a vector becomes the number of the nearest entry in a learnt codebook.

Codebooks are learnt by Lloyd's rounds. Most entries soon stop moving, so a round looks only at what
can have changed: a part whose entry stayed where it was has its exact distance stored and is compared
with the moved entries alone; a part whose entry moved is compared with all. Components are whole
numbers, so every distance and every tie is exact and results don't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.near_copies import stored
from starmart.operators.keys import bounded_broadcast

SCALE = 256
#: Largest scaled component: squared distances of vectors up to 512 components then fit 64 bits.
LARGEST = 1 << 26
ROWS_AT_ONCE = 4096
STATE = "vec_id bigint, label int, components array<bigint>, codes binary, distances array<bigint>"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with a vector whose components are all known and finite, scaled by ``SCALE`` and rounded down."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    kept = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(F.forall("embedding", sound))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return kept.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("int").alias("label"), scaled.alias("components"))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and its squared distance."""
    distances = np.zeros((len(parts), len(entries)), np.int64)
    for k in range(parts.shape[1]):
        step = parts[:, k, None] - entries[:, k]
        distances += step * step
    best = distances.argmin(1)
    return best, distances[np.arange(len(parts)), best]


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> None:
    """Update ``codes`` and ``distances`` of one part position after the ``moved`` entries have moved."""
    stale = moved[codes]
    codes[stale], distances[stale] = nearest(parts[stale], entries)
    numbers, still = np.flatnonzero(moved), np.flatnonzero(~stale)
    if len(numbers) and len(still):
        best, found = nearest(parts[still], entries[numbers])
        best = numbers[best]
        closer = (found < distances[still]) | ((found == distances[still]) & (best < codes[still]))
        codes[still[closer]], distances[still[closer]] = best[closer], found[closer]


def assigned(rows: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``rows`` (of ``STATE``) with every part at its nearest entry. ``codebooks``: part x entry x component."""
    parts, _, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, len(b), ROWS_AT_ONCE)):
            vectors, codes, distances = matrices(batch, parts)
            for p in range(parts):
                reassign(vectors[:, p], codebooks[p], moved[p], codes[:, p], distances[:, p])
            yield state(batch, batch["components"], codes, distances)

    return rows.mapInArrow(run, STATE)


def matrices(batch: pa.RecordBatch, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Components (row x part x component), codes and distances (row x part) of a batch."""
    codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).astype(np.int64)
    vectors, distances = (batch[c].flatten().to_numpy() for c in ("components", "distances"))
    return vectors.reshape(len(batch), parts, -1), codes.reshape(-1, parts), distances.copy().reshape(-1, parts)


def state(batch: pa.RecordBatch, components: pa.Array, codes: np.ndarray, distances: np.ndarray) -> pa.RecordBatch:
    """A batch of ``STATE`` with the ids and labels of ``batch``."""
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * distances.shape[1]), pa.array(distances.ravel()))
    codes = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
    return pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], components, codes, lists], names=["vec_id", "label", "components", "codes", "distances"])


def mean_entries(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, len(b), ROWS_AT_ONCE)):
            vectors, codes, _ = matrices(batch, parts)
            at = (codes + entries * np.arange(parts)).ravel()
            np.add.at(sums, at, np.concatenate([vectors, np.ones((*codes.shape, 1), np.int64)], 2).reshape(-1, width + 1))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], names=["entry", "sums"])

    partial = rows.mapInArrow(total, "entry bigint, sums array<bigint>")
    summed = partial.groupBy("entry").agg(F.array(*(F.sum(F.col("sums")[k]) for k in range(width + 1))).alias("sums"))
    out = codebooks.copy().reshape(-1, width)
    for row in summed.collect():  # a row per entry at most
        out[row["entry"]] = [s // row["sums"][-1] for s in row["sums"][:-1]]
    return out.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook for each of ``parts`` equal parts and encode every vector with them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Codebooks start from the vectors of the smallest
    ids (fewer entries if there are fewer vectors). Returns rows of ``vec_id``, ``label``, ``codes`` (a byte
    per part) and ``error``, the squared distance to the entries; and the codebooks (part x entry x
    component). Vectors that are null, empty or hold a null or non-finite component are dropped, as are
    those of another length than most; a null id or label is kept, and repeated rows count each time.
    """
    kept = whole_vectors(vectors)
    size = kept.agg(F.mode(F.size("components"), deterministic=True)).first()[0]
    if size is None:
        empty = kept.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("bigint").alias("error"))
        return empty, np.empty((parts, 0, 0), np.int64)
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("components") == size)
    first = kept.where("vec_id IS NOT NULL").orderBy("vec_id", "components").limit(entries).collect()
    if not first:  # no vector has an id
        first = kept.orderBy("components").limit(entries).collect()
    codebooks = np.array([r["components"] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    fits = F.when(F.forall("components", lambda x: F.abs(x) <= LARGEST), F.col("components")).otherwise(F.raise_error(F.lit(f"a component is larger than {LARGEST // SCALE}")))
    unassigned = F.lit(bytes(parts)).alias("codes"), F.array_repeat(F.lit(0).cast("bigint"), parts).alias("distances")
    rows = kept.select("vec_id", "label", fits.cast("array<bigint>").alias("components"), *unassigned)
    moved = np.ones(codebooks.shape[:2], bool)
    for _ in range(rounds):
        rows = stored(assigned(rows, codebooks, moved), "vectors")
        before, codebooks = codebooks, mean_entries(rows, codebooks)
        moved = (before != codebooks).any(2)
    rows = stored(assigned(rows, codebooks, moved), "vectors")
    error = F.aggregate("distances", F.lit(0).cast("bigint"), lambda a, b: a + b)
    return rows.select("vec_id", "label", "codes", error.alias("error")), codebooks


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the ``error`` of all rows with the same label; rows without one share theirs."""
    totals = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    totals, _ = bounded_broadcast(totals)
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
