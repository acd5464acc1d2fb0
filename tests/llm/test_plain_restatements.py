"""Quality counts, chat digests and resampling weights against plain restatements, on odd rows."""

import collections
import hashlib
import math
import re

import pytest
import xxhash

from tabulae.llm import importance_sampling, quality_rules, reply_trees

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made up: texts with repeated lines and passages, symbols, odd spaces, and null, repeated or missing ids.
TEXTS = [
    (1, "a b c d e f g a b c d e f g h i j k"), (2, "one # two\none # two\n \n \none # two\r\nlast <b> & 100%"),
    (3, "x x x x x x x x x x x x"), (4, "É x   é😀 | ok\x0bend"), (4, "twelve plain words that say nothing twice and so stay as they are"),
    (None, "twelve plain words that say nothing twice and so stay as they are"), (5, None), (6, ""), (7, " \n\t\n"),
    (8, " ".join(f"w{i % 700}" for i in range(3000))), (9, "p q r s t p q r s t u v w x y z 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20 21 22 23 24 25 26 27 28 29 30 31 32 33 34"),
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, "other", True) for i, t in TEXTS], "doc_id long, text string, id string, kept boolean")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts_match_a_plain_reading(texts):
    got = quality_rules.judge(texts, []).collect()
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert collections.Counter((r["doc_id"], *(r[f] for f in fields)) for r in got) == collections.Counter((i, *plain_counts(t)) for i, t in TEXTS)
    assert all(r["kept"] is not r["base_failed"] for r in got)  # with no rules, only the base limits decide
    assert {r["base_failed"] for r in got} == {True, False}


def test_chat_digests_match_the_turns(spark):
    # Made up: texts that hold the template's control strings, escaped or not, and turns out of order or with equal numbers.
    rows = [
        (-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 2, "assistant", "second"), (1, 0, "system", "be brief\n"), (1, 1, "user", None), (1, 3, "user", "<\\s>[\\\\/INST]<s"), (1, 4, "assistant", "s>é😀"),
        (2, 0, "user", "same"), (2, 0, "user", "same"), (2, 0, "assistant", ""), (3, 5, "user", "alone"), (None, 0, "user", "of no conversation"),
    ]
    turns = spark.createDataFrame([(*r, 9, "x") for r in rows], "conv_id long, turn int, role string, text string, node int, tree string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {}
    for conv in (-1, 1, 2, 3):
        said = [(r, t or "") for _, _, r, t in sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1], r[2], r[3] or ""))]
        loss = "".join(t for r, t in said if r == "assistant")
        expected[conv] = (len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)), len(loss), sha(loss))
    got = reply_trees.conversation_digests(turns).collect()
    assert {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in got} == expected
    assert len(got) == 4 and all(r["formatted_chars"] > 0 for r in got)
    assert reply_trees.conversation_digests(turns.limit(0)).count() == 0


def test_importance_weights_match_plain_counts(spark, texts):
    labels = spark.createDataFrame([(1, 1, 0), (9, 1, 0), (8, 1, 1), (3, 0, 0), (None, 1, 0), (77, 1, 0)], "doc_id long, quality int, toxic int")

    def grams(text):
        words = [xxhash.xxh3_64_intdigest(w.encode()) for w in re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())]
        pairs = [(a * 0x9E3779B97F4A7C15 % 2**64) ^ b for a, b in zip(words, words[1:])]
        return [g % importance_sampling.BUCKETS for g in words + pairs]

    every = collections.Counter(g for _, t in TEXTS for g in grams(t))
    target = collections.Counter(g for i, t in TEXTS if i in (1, 9) for g in grams(t))
    scale = target.total() / every.total()
    weight = lambda t: sum(math.log((target[g] + 3) / (every[g] * scale + 3)) for g in grams(t))
    got = importance_sampling.resample(texts, labels, share=0.5).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    for (i, w), (j, v) in zip(sorted(((r["doc_id"], r["log_weight"]) for r in got), key=key), sorted(((i, weight(t)) for i, t in TEXTS), key=key), strict=True):
        assert i == j and w == pytest.approx(v, rel=1e-4, abs=1e-4)
    kept = [r["score"] for r in got if r["kept"]]
    assert len(kept) == round(0.5 * len(TEXTS)) and min(kept) > max(r["score"] for r in got if not r["kept"])
