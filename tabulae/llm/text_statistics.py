"""Counts over whole texts that quality rules are made of."""

from __future__ import annotations

import string

import numpy as np

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
STEM_CHARS = 5

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_distinct_words", "n_flagged_words")


def stems(text: str | None) -> list[str]:
    """The first letters of every word, in lower case and without punctuation around it."""
    return [w.strip(string.punctuation)[:STEM_CHARS] for w in (text or "").lower().split()]


def _repeated_window_words(words: list[bytes]) -> int:
    """Words inside any run of ``WINDOW`` words that occurs twice or more, the first time included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    runs = [joined[a:b] for a, b in zip(starts[:n].tolist(), ends[WINDOW - 1 :].tolist())]
    if len(set(runs)) == n:
        return 0
    seen: dict[bytes, int] = {}
    first = np.fromiter((seen.setdefault(run, i) for i, run in enumerate(runs)), np.int64, n)
    again = first != np.arange(n)
    again[first[again]] = True
    change = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(again)
    np.add.at(change, at, 1)
    np.add.at(change, at + WINDOW, -1)
    return int((np.cumsum(change)[:-1] > 0).sum())


def text_statistics(text: str | None, flagged: frozenset[str] = frozenset()) -> tuple[int, ...]:
    """The counts named in ``FIELDS``; all zero for a null or empty text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # on bytes, only ASCII white space separates words
    lines = [line for line in data.split(b"\n") if line.strip()]
    count = lambda chars: len(data) - len(data.translate(None, chars))
    return (
        len(words),
        len(text) - count(WHITE_SPACE),
        count(SYMBOLS),
        len(lines) - len(set(lines)),
        _repeated_window_words(words),
        count(string.ascii_uppercase.encode()),
        count(string.punctuation.encode()),
        len(set(words)),
        sum(s in flagged for s in stems(text)) if flagged else 0,
    )
