"""Licence notices in files, found through a positional index of the rarest words of notice templates.

A file's licence words are looked up in the index; template places that agree on where the notice
would begin are put together; a template counts once enough of its rare words stand in place and
its mandatory phrase is there.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import plain_words, with_computed


class Template(NamedTuple):
    label: str
    notice: str
    phrase: str


TEMPLATES = (
    Template("apache", "Licensed under the Apache License, Version 2.0", "apache license"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "source and binary forms"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Template("gpl", "Licensed under the GNU General Public License", "general public license"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission is hereby granted"),
    Template("mit", "Released under the MIT License", "mit license"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla public license"),
)
#: Phrases that always give their label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
SCHEMA = """n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"""


def document_frequencies(docs: DataFrame, words: list[bytes]) -> dict[bytes, int]:
    """In how many documents each of a few ``words`` stands, counted over all documents."""
    wanted = {w: k for k, w in enumerate(words)}

    def compute(texts: pa.Array) -> tuple[pa.Array]:
        # Counts leave the batch, not the words of each document.
        found = Counter(k for t in texts for k in {wanted.get(w, -1) for w in plain_words(t.as_py())})
        row = np.array([found[k] for k in range(len(words))], np.int64)
        return (pa.array([row if k == 0 else None for k in range(len(texts))], pa.list_(pa.int64())),)

    counted = with_computed(docs, compute, "found array<bigint>", keep=())
    sums = counted.select(F.posexplode("found").alias("word", "n")).groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {words[r["word"]]: r["n"] for r in sums}


def places(ids: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the words of a phrase stand consecutively."""
    if len(ids) < len(phrase):
        return np.empty(0, np.int64)
    starts = len(ids) - len(phrase) + 1
    return np.flatnonzero(np.logical_and.reduce([ids[k : k + starts] == w for k, w in enumerate(phrase)]))


def scan_licences(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, rare_words: int = 4, min_share: float = 0.7) -> DataFrame:
    """The licences that every whole text names, one row per row of ``docs``.

    ``n_base``, ``first_word`` and ``last_word`` tell of the fixed ``PHRASES``: how many places, and the
    word at which the first and last begins (null without any). ``labels`` are those of the phrases and
    of templates with at least ``min_share`` of their ``rare_words`` rarest words in place and their
    phrase within reach. ``score`` is the largest share of a labelled template's words that stand in
    place. A null or empty text has no words, no labels and score 0.
    """
    notices = [plain_words(t.notice) for t in templates]
    known = {w: k for k, w in enumerate(sorted({w for n in notices for w in n} | {w for p in (*PHRASES, *(t.phrase for t in templates)) for w in plain_words(p)}))}
    frequency = document_frequencies(docs, [*known])
    postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
    needed = []
    for number, notice in enumerate(notices):
        rarest = sorted(range(len(notice)), key=lambda k, n=notice: (frequency.get(n[k], 0), -len(n[k]), k))[:rare_words]
        needed.append(min_share * len(rarest))
        for k in rarest:
            postings[known[notice[k]]].append((number, k))
    in_order = [np.array([known[w] for w in n]) for n in notices]
    required = [[known[w] for w in plain_words(t.phrase)] for t in templates]
    base = [([known[w] for w in plain_words(p)], label) for p, label in PHRASES.items()]

    def scan(text: str | None) -> tuple:
        words = plain_words(text)
        ids = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(ids >= 0)
        if not len(at):
            return len(words), 0, None, None, "", "", 0.0
        found = [(places(ids, phrase), label) for phrase, label in base]
        starts = np.concatenate([p for p, _ in found])
        labels = {label for p, label in found if len(p)}
        votes = Counter((number, place - k) for place, word in zip(at.tolist(), ids[at].tolist(), strict=True) for number, k in postings.get(word, ()))
        named, score = set(labels), 0.0
        for (number, start), n in votes.items():
            notice = in_order[number]
            near = ids[max(start, 0) : start + len(notice)]
            if n >= needed[number] and len(places(near, required[number])):
                named.add(templates[number].label)
                score = max(score, float((near == notice[max(-start, 0) :][: len(near)]).mean()) * len(near) / len(notice))
        first, last = (int(starts.min()), int(starts.max())) if len(starts) else (None, None)
        return len(words), len(starts), first, last, ",".join(sorted(labels)), ",".join(sorted(named)), score

    return with_computed(docs, lambda texts: [*zip(*(scan(t.as_py()) for t in texts), strict=True)] or [[]] * 7, SCHEMA)
