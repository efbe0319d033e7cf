"""From raw documents to token ids: five stages, each over all that the one before has kept.

1. Documents of poor quality go, by a classifier learnt from the labelled ones.
2. Of each group of near copies one document stays.
3. Long passages that an earlier document holds are cut out.
4. Documents that hold benchmark items go.
5. The rest is encoded to token ids, and decoded again as a check.

Every stage takes (spark, docs, tables_dir). All but the last return the columns they got.
Stages that hand whole documents to Python store their result, since that is what keeps the batches small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, leaks, near_copies, quality, queries, repeats
from starmart.session import scratch_path
from starmart.sources.tables import read_table


def _whole_rows(docs: DataFrame) -> DataFrame:
    """The rows as one column beside id and text, so that no added column clashes with theirs."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    network = quality.fit(docs, read_table(spark, tables_dir, "labels"))
    scored = quality.score_quality(_whole_rows(docs), network, keep=("row",))
    return near_copies.stored(scored.where(F.col("score") >= quality.ACCEPTED).select("row.*"), "good-quality")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rows with a null id stay."""
    copies = near_copies.near_copies(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which nothing is left go. A character that a cut would halve goes whole."""
    left = repeats.remove_repeats(_whole_rows(docs), keep=("row",), whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_bytes").cast("string")).otherwise(F.col("row.text"))
    left = left.withColumn("left", text).where("n_removed = 0 OR trim(left) != ''")
    changed = {"text": F.col("left"), "n_chars": F.length("left").cast("bigint")}
    return left.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    clean = leaks.without_leaks(_whole_rows(docs), queries.benchmark_items(spark, tables_dir), keep=("row",))
    return near_copies.stored(clean.select("row.*"), "without-leaks")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``ids``, their ``offsets``, and ``round_trip``: whether decoding gives the text back."""
    ranks = queries.byte_bpe_ranks(spark)
    coded = bpe.encode(docs, ranks, keep=("doc_id", "text"))
    decoded = bpe.decode(coded, ranks, keep=("doc_id", "text", "ids", "offsets"))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return near_copies.stored(decoded.select("doc_id", "ids", "offsets", same.alias("round_trip")), "token-ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-copy removal", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each result stored before the next stage starts."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
