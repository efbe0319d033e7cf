"""A quality classifier over bytes: a small convolutional network in numpy.

Filters look at overlapping windows of a few bytes in every chunk of a text. A chunk keeps the
strongest answer of each filter, a linear layer turns these into evidence, and the mean evidence of
all chunks gives the probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import with_computed
from starmart.llm.bpe import spread

CHUNK = 1024
OVERLAP = 32
WIDTH, STRIDE, FILTERS = 6, 2, 16
CHUNKS_AT_ONCE = 64
#: Scores from here on count as good quality.
ACCEPTED = 0.3


class Network(NamedTuple):
    """``filters`` has the answer of each filter to each byte at each place of a window."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def answers(self, chunks: np.ndarray) -> np.ndarray:
        """Each filter's answer at each window: chunks x windows x filters."""
        windows = (CHUNK - WIDTH) // STRIDE + 1
        out = self.filters[0][chunks[:, : STRIDE * windows : STRIDE]]
        for k in range(1, WIDTH):
            out += self.filters[k][chunks[:, k : k + STRIDE * windows : STRIDE]]
        return out

    def evidence(self, chunks: np.ndarray) -> np.ndarray:
        """Log-odds of good quality for each chunk."""
        pooled = [self.answers(chunks[k : k + CHUNKS_AT_ONCE]).max(1) for k in range(0, len(chunks), CHUNKS_AT_ONCE)]
        return np.maximum(np.concatenate(pooled) + self.bias, 0) @ self.weights + self.offset[0]


def cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Chunks that cover all texts, neighbours overlapping, ends padded with zeros; and the number of each text's chunks."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = np.maximum(-(-(sizes - OVERLAP) // (CHUNK - OVERLAP)), 1)
    room = counts * (CHUNK - OVERLAP) + OVERLAP
    data = np.frombuffer(b"".join(t.ljust(n, b"\0") for t, n in zip(texts, room.tolist(), strict=True)), np.uint8)
    starts = np.repeat(np.cumsum(room) - room, counts) + (CHUNK - OVERLAP) * spread(np.zeros(len(texts), np.int64), counts)
    return data[starts[:, None] + np.arange(CHUNK)], counts


def train(chunks: np.ndarray, labels: np.ndarray, weights: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network to labelled and weighted chunks with Adam; the same input gives the same network."""
    random = np.random.default_rng(seed)
    params = [
        random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        random.normal(0, 0.3, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    ]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(chunks))
        for k in range(0, len(order), batch):
            x, y, weight = (part[order[k : k + batch]] for part in (chunks, labels, weights))
            net = Network(*params)
            answers = net.answers(x)
            best = answers.argmax(1)  # only the strongest window of a filter learns
            pooled = np.maximum(np.take_along_axis(answers, best[:, None], 1)[:, 0] + net.bias, 0)
            error = (1 / (1 + np.exp(-(pooled @ net.weights + net.offset[0]))) - y) * weight / len(y)
            back = error[:, None] * net.weights * (pooled > 0)
            slopes = [np.zeros_like(params[0]), back.sum(0), error @ pooled, error.sum(keepdims=True)]
            for j in range(WIDTH):
                np.add.at(slopes[0][j], (np.take_along_axis(x, STRIDE * best + j, 1), np.arange(FILTERS)), back)
            step += 1
            for p, g, m, s in zip(params, slopes, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return Network(*params)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents never learnt from: one in five, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, sample_documents: int = 3_000, sample_bytes: int = 1 << 24) -> Network:
    """Learn ``labels.quality`` from at most ``sample_documents`` labelled documents that aren't held out.

    Documents are taken whole, in the order of a hash of their id, for as long as they hold ``sample_bytes``
    together; both limits bound what the driver holds. All chunks of a document teach, and all documents
    count alike. Rows with a null id or label teach nothing. Without any labelled text the network is
    untrained, and all scores are near a half.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = usable.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(*order).limit(sample_documents)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    sizes = texts.select("doc_id", F.octet_length("data").alias("size")).join(F.broadcast(chosen), "doc_id")
    upto = F.sum("size").over(Window.orderBy(*order, "size"))  # over the few chosen documents alone
    within = sizes.withColumn("upto", upto).where(F.col("upto") <= sample_bytes).select("doc_id", "quality").distinct()
    rows = sorted((r["doc_id"], r["quality"], bytes(r["data"])) for r in texts.join(F.broadcast(within), "doc_id").collect())
    chunks, counts = cut([data for _, _, data in rows])
    weights = counts.mean() / counts if rows else counts
    return train(chunks, np.repeat([q for _, q, _ in rows], counts).astype(np.float32), np.repeat(weights, counts).astype(np.float32))


def score_quality(docs: DataFrame, network: Network, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a whole text is of good quality.

    Only the text counts. A null or empty text is scored like a chunk of nothing. One row per row.
    """

    def compute(texts: pa.Array) -> tuple[np.ndarray]:
        scores, group = [], []
        for k, text in enumerate(texts):
            group.append((text.as_py() or "").encode())
            if sum(map(len, group[-1:])) > 1 << 20 or len(group) == 500 or k == len(texts) - 1:
                chunks, counts = cut(group)
                sums = np.add.reduceat(network.evidence(chunks).astype(np.float64), np.cumsum(counts) - counts)
                scores.append(1 / (1 + np.exp(-np.clip(sums / counts, -50, 50))))
                group = []
        return (np.concatenate([*scores, np.empty(0)]),)

    return with_computed(docs, compute, "score double", keep)
