"""Find licences in documents: by name, and by passages that hold most words of a known notice.

The second search is a set-similarity join of passages with notices. Words are
ordered by how often all documents use them, rarest first. A passage that holds
enough of a notice must share one of its rarest words, so only those are looked
up; lengths and places in that order rule out most of what remains, and the
rest is counted exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.llm.staging import documents
from tabulae.llm.word_runs import word_runs

# Names of licences and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences that licences ask to be stated in works under them, with their labels.
NOTICES = [
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]
# Share of a notice's distinct words that a passage must hold.
CONTAINMENT = 0.8
# A passage starts at every STEP-th word and has twice as many, so a notice of up to STEP words lies in one whole.
STEP_WORDS = 64


def _distinct_words(text: str) -> set[bytes]:
    return {word for run in word_runs(text) for word in run}


def word_frequencies(docs: DataFrame, words: frozenset[bytes], text_col: str = "text") -> dict[bytes, int]:
    """How often all documents use each of the given words; at most one row for each reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for run in word_runs(text):
                    total.update(filter(words.__contains__, run))
        yield pd.DataFrame({"word": [w.decode() for w in total], "n": list(total.values())}).astype({"n": "int64"})

    rows = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"].encode(): r["n"] for r in rows.collect()}


@dataclass
class NoticeIndex:
    """Notices as ranks of their words, rarest first, with the few words that any match must share."""

    rank: dict[bytes, int]
    notices: list[tuple[str, list[int], int]]  # label, ranks, words needed
    prefixes: dict[int, list[tuple[int, int]]]  # rank: notices and the word's place in them
    rare: frozenset[bytes]

    @classmethod
    def build(cls, notices: Sequence[tuple[str, str]], frequencies: dict[bytes, int], containment: float) -> NoticeIndex:
        sets = [(label, _distinct_words(text)) for label, text in notices]
        vocabulary = sorted(set().union(*(words for _, words in sets)), key=lambda w: (frequencies.get(w, 0), w))
        rank = {word: i for i, word in enumerate(vocabulary)}
        known = [(label, sorted(rank[w] for w in words), math.ceil(containment * len(words) - 1e-9)) for label, words in sets if words]
        prefixes: dict[int, list[tuple[int, int]]] = {}
        for number, (_, ranks, needed) in enumerate(known):
            for place, r in enumerate(ranks[: len(ranks) - needed + 1]):
                prefixes.setdefault(r, []).append((number, place))
        return cls(rank, known, prefixes, frozenset(vocabulary[r] for r in prefixes))

    def matches(self, passage: list[bytes]) -> Iterator[tuple[str, float]]:
        """(label, share held) of every notice of which the passage holds enough."""
        ranks = sorted({self.rank[w] for w in passage if w in self.rank})
        tried = set()
        for place, r in enumerate(ranks):
            for number, at in self.prefixes.get(r, ()):
                label, notice, needed = self.notices[number]
                if number in tried:
                    continue
                tried.add(number)  # this is the first word they share, so all others follow it in both
                if len(ranks) >= needed and min(len(ranks) - place, len(notice) - at) >= needed:
                    held = len(set(notice).intersection(ranks))
                    if held >= needed:
                        yield label, held / len(notice)


def _phrase_starts(words: bytes, phrase: bytes, begin: int) -> Iterator[int]:
    """Where a phrase starts in space-separated words that begin and end with a space, ending after ``begin``."""
    found = words.find(phrase, max(0, begin - len(phrase) + 1))
    while found >= 0:
        yield found
        found = words.find(phrase, found + 1)


def scan(text: str | None, phrases: dict[bytes, str], index: NoticeIndex, step: int = STEP_WORDS) -> tuple:
    """Words, places of names, the first and last of them, labels by name, all labels and the score of one text."""
    longest = max(p.count(b" ") - 1 for p in phrases)
    n_words = n_base = 0
    first = last = None
    base: set[str] = set()
    shares: dict[str, float] = {}
    before: list[bytes] = []  # the end of earlier runs, for names that reach into this one
    waiting: list[bytes] = []  # what is left for the next passage

    def compare(passage: list[bytes]) -> None:
        for label, share in index.matches(passage):
            shares[label] = max(share, shares.get(label, 0.0))

    for run in word_runs(text):
        joined = b" ".join([b"", *before, *run, b""])
        begin = sum(map(len, before)) + len(before) + 1
        for phrase, label in phrases.items():
            if starts := list(_phrase_starts(joined, phrase, begin)):
                low, high = (n_words - len(before) + joined.count(b" ", 0, at) for at in (starts[0], starts[-1]))
                first, last = min(low, low if first is None else first), max(high, high if last is None else last)
                n_base += len(starts)
                base.add(label)
        n_words += len(run)
        before = (before + run)[-longest:][1:]
        waiting += run
        done = max(0, len(waiting) // step - 1) * step
        if not index.rare.isdisjoint(waiting):  # few texts hold any of these words
            for start in range(0, done, step):
                compare(waiting[start : start + 2 * step])
        waiting = waiting[done:]
    compare(waiting)
    score = 1.0 if base else max(shares.values(), default=0.0)
    return n_words, n_base, first, last, ",".join(sorted(base)), ",".join(sorted(base | shares.keys())), score


def _scanned(text: Column, phrases: dict[bytes, str], index: NoticeIndex) -> Column:
    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def scan_all(texts: pd.Series) -> pd.DataFrame:
        rows = [scan(t, phrases, index) for t in texts]
        return pd.DataFrame(rows, columns=[f.split()[0] for f in fields.split(", ")], dtype=object)

    return F.pandas_udf(scan_all, fields)(text)


def find_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] = tuple(NOTICES),
    containment: float = CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places of licence names, the first and last of which are
    given as word numbers from 0. ``labels`` adds those of notices. ``score`` is 1
    for a text with a name, else the largest share of a notice that a passage
    holds, if that is enough for a label, else 0. A null or empty text has no words
    and no labels. Repeated rows and missing ids get a row each; other columns are
    ignored; an empty table gives an empty one.
    """
    words = frozenset(set().union(*(_distinct_words(text) for _, text in notices)))
    index = NoticeIndex.build(notices, word_frequencies(docs, words, text_col), containment)
    names = {b" ".join([b"", *name.encode().split(), b""]): label for name, label in phrases.items()}
    return docs.select(F.col(id_col), _scanned(F.col(text_col), names, index).alias("found")).select(id_col, "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences it names or states."""
    return find_licenses(documents(spark, data_dir))
