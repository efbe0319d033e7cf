"""Reports over whole stored tables: each applies one operator and returns a row of figures per document, chat or match."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, chats, compression, digest_index, leaks, licences, near_copies, quality, repeats, shards, token_files, vector_codes
from starmart.session import scratch_path
from starmart.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compression_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics, compression ratio and verdict for every document."""
    return compression.compression_rules(read_table(spark, tables_dir, "documents"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report where each stands in them."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def byte_bpe_ranks(spark: SparkSession) -> dict[bytes, int]:
    return bpe.read_ranks(spark, _tokenizer("byte_bpe_50k.tiktoken"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its token ids and of the decoded bytes."""
    ranks = byte_bpe_ranks(spark)
    coded = bpe.encode(read_table(spark, tables_dir, "documents"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    coded = coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "ids", "offsets")
    decoded = bpe.decode(coded, ranks, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def chat_digests(events: DataFrame) -> DataFrame:
    """Format all conversations of an event log and report what the formatted texts hold when read back."""
    formatted = chats.format_chats(chats.fold_messages(events)).withColumn("turns", chats.parsed_turns(F.col("formatted")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = chats.learned_text(F.col("formatted"), F.col("loss"))
    return formatted.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn quality from the labelled documents and score all documents."""
    docs = read_table(spark, tables_dir, "documents")
    scored = quality.score_quality(docs, quality.fit(docs, read_table(spark, tables_dir, "labels")))
    good = F.col("score") >= quality.ACCEPTED
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", good.cast("int").alias("predicted"))


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items as question and answer. An item's text holds both; its last sentence is the answer."""
    text = F.rtrim(F.col("text"))
    answer = F.regexp_extract(text, r"(?s)[.!?]\s+([^.!?]+[.!?]*)$", 1)
    question = F.substr(text, F.lit(1), F.length(text) - F.length(answer))
    return read_table(spark, tables_dir, "benchmark").select("item_id", question.alias("question"), answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items that it holds."""
    return leaks.find_leaks(read_table(spark, tables_dir, "documents"), benchmark_items(spark, tables_dir))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, split by source, language, length and id."""
    docs = read_table(spark, tables_dir, "documents")
    dimensions = {c: F.col(c) for c in ("source", "lang", "n_chars", "doc_id")}
    placed = shards.kd_shards(docs, dimensions, shards=16)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_copies.near_copies(read_table(spark, tables_dir, "documents"), shingle_words=4)


def repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    left = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of equal texts stays.

    The table is loaded into a new index as two batches, the larger ids first: of equal texts the
    one with the largest id is then the first to be indexed.
    """
    digests = near_copies.stored(digest_index.with_digest(read_table(spark, tables_dir, "documents")), "digests")
    middle = digests.agg(F.coalesce(F.percentile_approx("doc_id", 0.5), F.lit(0))).first()[0]
    path = scratch_path(spark, "digest-index")
    newer = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    for batch in (newer, ~newer):
        digest_index.add_batch(digests.where(batch), path)
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    index = near_copies.stored(digest_index.read_index(spark, path).join(sizes, "digest"), "digest-groups")
    found = digest_index.with_kept_ids(digests, index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def vector_compression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding and what it loses, alone and summed by label."""
    coded, codebooks = vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256")
    return vector_codes.with_label_error(coded).select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", digest)
