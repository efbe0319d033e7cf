"""Spelling variants: words that differ by one letter, each traced to a much more frequent form.

A word's letters, as a multiset, are a binary vector: one place for "at least one a", one for "at
least two", and so on. One inserted or deleted letter changes one place, one replaced letter two. The
places are dealt into ``PARTITIONS`` by letter; two words within two places agree on all partitions but
two. So every word gets one signature for each pair of partitions left out, near words share one of
them exactly, and an equality join finds all candidates. The edit distance then verifies them.
"""

from __future__ import annotations

import math
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.near_copies import stored

PARTITIONS = 7
#: Letters beside a-z: the upper half of Latin-1 from U+00C0 on.
ACCENTED = "".join(map(chr, range(0xC0, 0x100)))


def runs_of_letters(text: Column, least: int) -> Column:
    """All maximal runs of ``least`` or more letters of a text, A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"([A-Za-z{ACCENTED[0]}-{ACCENTED[-1]}]{{{least},}})"))
    return F.transform(runs, lambda run: F.translate(run, ascii_uppercase, ascii_lowercase))


def word_counts(words: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its number of rows, for the words that are long and frequent enough."""
    long = words.where(F.length("word") >= least_letters)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def letter_partitions(words: DataFrame) -> list[str]:
    """The letters of each partition. Frequent letters are dealt out first, so that all partitions tell words apart."""
    letters = [*ascii_lowercase, *ACCENTED]
    having = words.agg(*(F.count_if(F.contains("word", F.lit(c))).alias(str(k)) for k, c in enumerate(letters))).first()
    dealt = sorted(range(len(letters)), key=lambda k: -having[str(k)])
    return ["".join(letters[k] for k in dealt[p::PARTITIONS]) for p in range(PARTITIONS)]


def signatures(words: DataFrame) -> DataFrame:
    """Every word once for each pair of partitions left out, with a hash of its other letters in order.

    A hash takes fewer bytes through the shuffle. Two signatures of one hash only add a pair to verify.
    """
    partitions = letter_partitions(words)
    left_out = [partitions[a] + partitions[b] for a, b in combinations(range(PARTITIONS), 2)]
    kept = (F.xxhash64(F.lit(k), F.translate("sorted", gone, "")) for k, gone in enumerate(left_out))
    in_order = F.array_join(F.array_sort(F.split("word", "")), "")
    return words.withColumn("sorted", in_order).select("word", F.explode(F.array(*kept)).alias("signature"))


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word``, ``near`` at one inserted, deleted or replaced letter, with the near word's count."""
    signed = signatures(words)
    a, b = signed.alias("a"), signed.alias("b")  # two uses of one plan: Spark shuffles it once
    one_edit = F.levenshtein("a.word", "b.word", 1) == 1  # stops early for words further apart
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word")) & one_edit)
    pairs = pairs.select("a.word", F.col("b.word").alias("near")).distinct()
    both = pairs.select(F.inline(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))))
    return both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The form that each of the counted ``words`` is a variant of.

    ``words`` has each ``word`` once, with its count ``n``. Returns ``word``; ``form``, its near word of
    largest count (ties: the smallest in code-point order) if that is ``ratio`` times as frequent, else
    null; ``root``, the last word reached over forms (the word itself without a form); ``n``; ``n_near``, how
    many near words it has; and ``form_n``. Rows with a null word are dropped. An empty table gives
    an empty result.
    """
    words = stored(words.where("word IS NOT NULL").select("word", F.col("n").cast("bigint").alias("n")), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near").alias("form")))
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.minus") >= ratio * F.col("n")
    named = words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.minus")).alias("form_n")
    )
    named = stored(named, "forms")
    roots = named.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each step from a word to its form multiplies the count by the ratio, which bounds the steps; each round doubles them.
    largest = named.agg(F.max("n")).first()[0] or 1
    steps = math.ceil(math.log(largest, ratio)) + 1
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
