"""Spelling variants against a comparison of all words with each other. Words are made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from starmart.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def plain_variants(counts, ratio=10):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_equals_comparing_all_words(spark):
    pick = random.Random(3)
    letters = "abcdeéÿ×"
    counts = {"".join(pick.choices(letters, k=pick.randrange(3, 6))): pick.choice([2, 3, 20, 200, 2000]) for _ in range(500)}
    chain = {"window": 10**9, "windw": 10**7, "wndw": 10**5, "wnd": 10**3, "wn": 50, "w": 5, "word" * 3000: 40, "word" * 3000 + "s": 2}
    counts |= chain | {"tie": 30, "lie": 30, "die": 3}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 7, "x")], "word string, n int, form string")
    assert {tuple(r) for r in spelling.spelling_variants(words.repartition(4)).collect()} == plain_variants(counts)
    assert spelling.spelling_variants(words.where("false")).count() == 0


def test_each_near_pair_comes_once(spark):
    words = spark.createDataFrame([("letters", 5), ("lettters", 5), ("better", 5), ("letter", 50)], "word string, n bigint")
    pairs = [(r["word"], r["near"]) for r in spelling.near_words(words).collect()]
    assert sorted(pairs) == [("better", "letter"), ("letter", "better"), ("letter", "letters"), ("letters", "letter"), ("letters", "lettters"), ("lettters", "letters")]


def test_words_of_texts(spark):
    texts = [None, "", "Ünder ÀÉÎwords123abcdefg short", "ABCDEFGH-abcdefgh_ñandúes×÷ œabcdefg", "x" * 300_000, "Abcdefgh"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = docs.select(F.explode(spelling.runs_of_letters(F.col("text"), 7)).alias("word"))
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    expected = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    assert Counter(r["word"] for r in words.collect()) == expected
    assert {r["word"]: r["n"] for r in spelling.word_counts(words).collect()} == {w: n for w, n in expected.items() if n > 1}
