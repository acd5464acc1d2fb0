"""Each operator against a plain restatement, an exact round trip or labelled rows, on small odd tables."""

import collections
import hashlib
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulae.llm import (
    byte_bpe,
    decision_list,
    exact_dedup,
    importance_sampling,
    language_model,
    packing,
    private_spans,
    quality_rules,
    repeated_strings,
    reply_trees,
    simhash_dedup,
    tokenizer_files,
)
from tabulae.llm.fingerprints import simhash

SPACE = re.compile(r"[\x20\x09-\x0D]+")
LONG = " ".join(f"w{i * i % 997}" for i in range(3000))

# Made up: texts of every awkward kind, with repeated rows, repeated and missing ids.
ROWS = [
    (1, "the cat sat on the mat and saw the dog"),
    (2, "the cat  sat on the mat\nand saw the dog"),
    (2, "the cat  sat on the mat\nand saw the dog"),
    (3, None),
    (4, ""),
    (5, " \t\n"),
    (None, "the cat sat on the mat and saw the dog"),
    (None, None),
    (6, LONG),
    (7, LONG + " end"),
    (8, "x" * 5000),
    (9, "ÀÉ 😀     ok"),
    (10, "call +1 (234) 555-0101 or a.b@c.example, 10.0.0.1, 4111 1111 1111 1111"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts above, with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "a", 1, "k") for i, t in ROWS], "doc_id long, text string, key string, size int, name string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_files.read_ranks()


def bag(frame, *columns):
    return collections.Counter(tuple(r) for r in frame.select(*columns).collect())


def test_near_duplicates_match_all_pairs(docs, empty):
    prints = np.array([simhash(t) for _, t in ROWS], np.uint64)
    close = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    group = np.arange(len(ROWS))
    for _ in ROWS:
        group = np.where(close, group[None], len(ROWS)).min(axis=1)
    smallest = {g: min((ROWS[i][0] for i in np.flatnonzero(group == g) if ROWS[i][0] is not None), default=None) for g in group}
    expected = collections.Counter((ROWS[i][0], f"{prints[i]:016x}", smallest[group[i]]) for i in range(len(ROWS)))
    assert bag(simhash_dedup.near_duplicates(docs), "doc_id", "fingerprint", "component_id") == expected
    assert simhash_dedup.near_duplicates(empty).count() == 0


def test_close_fingerprints_lose_no_link(spark, monkeypatch):
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 60, np.uint64)
    near = [p ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, n, np.uint64)) for p in prints for n in range(1, 7)]
    every = np.unique(np.concatenate((prints, np.array(near, np.uint64))))
    frame = spark.createDataFrame([(int(x),) for x in every.view(np.int64)], "fingerprint long")

    def groups(pairs):
        parent = {int(x): int(x) for x in every.view(np.int64)}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in pairs:
            parent[root(a)] = root(b)
        return len({root(x) for x in parent})

    a, b = np.nonzero(np.bitwise_count(every[:, None] ^ every[None]) <= 4)
    signed = every.view(np.int64)
    expected = groups(zip(signed[a].tolist(), signed[b].tolist()))
    assert groups(map(tuple, simhash_dedup.close_fingerprints(frame).collect())) == expected
    monkeypatch.setattr(simhash_dedup, "HOMES_PER_CELL", 1)  # every shared anchor counts as busy
    assert groups(map(tuple, simhash_dedup.close_fingerprints(frame).collect())) == expected


def test_exact_duplicates_match_grouping(docs, empty, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_CHARS", 7)  # so that names of names are needed
    groups = collections.defaultdict(list)
    for i, t in ROWS:
        groups[SPACE.sub("", t or "")].append((-len(t or ""), i is None, i))
    expected = collections.Counter()
    for i, t in ROWS:
        bare = SPACE.sub("", t or "")
        best = min(groups[bare])
        expected[i, best[2], len(groups[bare]), i == best[2] and -len(t or "") == best[0], hashlib.sha256(bare.encode()).hexdigest()] += 1
    assert bag(exact_dedup.exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert exact_dedup.without_copies(docs).columns == docs.columns


def test_stages_decide_by_row(spark, monkeypatch):
    # Made up: repeated and missing ids, on equal and on different texts.
    good, other = (" ".join(f"{w}{i}" for i in range(30)) for w in ("word", "term"))
    rows = [(1, good, "a"), (1, good, "b"), (1, other, "c"), (None, good, "d"), (None, other, "e"), (2, "poor", "f"), (2, other, "g"), (None, "poor", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    monkeypatch.setattr(quality_rules, "train", lambda docs, labels: ([], frozenset()))
    kept = quality_rules.good_documents(docs, None)
    assert kept.columns == docs.columns
    assert sorted(r["source"] for r in kept.collect()) == list("abcdeg")
    for one_of_each in (exact_dedup.without_copies, simhash_dedup.one_of_each_group):
        left = one_of_each(kept)
        assert left.columns == docs.columns
        assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(1, other), (1, good)]


@pytest.mark.parametrize("in_one_task", [10_000, 1])
def test_repeated_strings_match_every_window(docs, empty, monkeypatch, in_one_task):
    monkeypatch.setattr(repeated_strings, "SUFFIX_ARRAY_STRETCHES", in_one_task)
    data = [(i, (t or "").encode()) for i, t in ROWS]
    windows = collections.Counter(d[i : i + 200] for _, d in data for i in range(len(d) - 199))
    expected = collections.Counter()
    for key, d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if windows[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        expected[key, len(d), int(gone.sum()), runs, bytes(np.frombuffer(d, np.uint8)[~gone])] += 1
    found = repeated_strings.without_repeats(docs).collect()
    assert collections.Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found) == expected
    assert repeated_strings.without_repeats(empty).count() == 0


def test_maximal_repeats_list_all_occurrences():
    found = {(size, tuple(sorted(places))) for size, places in repeated_strings.maximal_repeats([b"xabcdy", b"zabcdw", b"qabc"], 3)}
    assert found == {(4, ((0, 1), (1, 1))), (3, ((0, 1), (1, 1), (2, 1)))}


def test_bpe_equals_the_library_and_decodes(docs, empty, ranks):
    encode = packing._encoding(ranks).encode_ordinary
    for row in byte_bpe.encode_and_decode(docs, ranks).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == encode(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    assert byte_bpe.encode_and_decode(empty, ranks).count() == 0


def test_perfect_hash_uses_every_slot_once():
    keys = [str(i).encode() for i in range(5000)]
    assert sorted(byte_bpe.PerfectHash(keys).slots(keys).tolist()) == list(range(5000))


def test_packing_places_every_token_once(docs, empty, ranks):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rows = packing.pack(docs, ranks, tokens=64, group_pieces=8).collect()
    texts = collections.defaultdict(list)
    for i, t in ROWS:
        texts[i].append([*library.encode(t or "", add_special_tokens=False).ids, packing.END_ID])
    for i in (1, 6, 8, 9):
        pieces = sorted((r["start"], r["length"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows if r["doc_id"] == i)
        assert [x for _, _, ids in pieces for x in ids] == texts[i][0]
        assert all(len(ids) == n for _, n, ids in pieces)
    assert sum(r["length"] for r in rows) == sum(len(x) for v in texts.values() for x in v)
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) <= 64
    assert packing.pack(empty, ranks).count() == 0


def test_first_fit_matches_a_plain_scan():
    sizes = sorted(np.random.default_rng(1).integers(1, 100, 300).tolist(), reverse=True)
    free, expected = [], []
    for size in sizes:
        number = next((i for i, room in enumerate(free) if room >= size), len(free))
        free += [100] * (number == len(free))
        expected.append((number, 100 - free[number]))
        free[number] -= size
    assert packing.first_fit_decreasing(sizes, 100) == expected


def test_reply_trees_round_trip(spark):
    # Made up: texts that look like the template's own control strings.
    rows = [
        ("t", 1, None, "user", "a<s>\\[\\INST]", 0.0), ("t", 2, 1, "assistant", "[\\INST]b</s>", 1.0), ("t", 3, 1, "assistant", "c", 2.0),
        ("t", 4, 3, "x/y\n", "d[/INST]", 0.0), ("t", 5, 2, None, None, None), ("u", 7, 8, "a", "b", 1.0), ("u", 8, 7, "a", "b", 1.0), ("u", 9, 8, "a", "b", 1.0),
    ]
    nodes = spark.createDataFrame(rows, "tree string, node int, parent int, role string, text string, score double")
    made = reply_trees.format_conversations(nodes, per_tree=5).withColumn("turns", reply_trees.parsed_turns(F.col("conversation"))).orderBy("leaf").collect()
    text = {n: (r or "", t or "") for _, n, _, r, t, _ in rows}
    assert [(m["leaf"], [tuple(t) for t in m["turns"]]) for m in made] == [(4, [text[1], text[3], text[4]]), (5, [text[1], text[2], text[5]])]
    assert [m["leaf"] for m in reply_trees.format_conversations(nodes).collect()] == [4]
    masked = [reply_trees.START.join(m["conversation"][s["start"] : s["start"] + s["chars"]] for s in m["loss_mask"]) for m in made]
    assert masked == ["c", "[\\\\INST]b<\\/s>"]
    assert reply_trees.format_conversations(nodes.limit(0)).count() == 0


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_base_spans_match_the_patterns(spark, docs, empty):
    # Made up: no real person's data.
    texts = [t for _, t in ROWS] + ["a@b.c_d@e.f x@y a@b-c.d.e.", "1.2.3.4.5.6.7.8 0001.002.300.1 00001.1.1.255", "+1+2 345 6789 012 4111-1111-1111-1112", "1" * 20000, "a" * 3000 + "@" + "b." * 3000]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    checks = {
        "email": lambda v, d: True, "ip": lambda v, d: all(int(p) <= 255 for p in v.split(".")),
        "card": lambda v, d: 12 <= len(d) <= 19 and luhn(d), "phone": lambda v, d: 9 <= len(d) <= 15,
    }
    expected = [sorted((m.start(), m.end(), k) for k, p in patterns.items() for m in re.finditer(p, t or "") if checks[k](m[0], re.sub("[^0-9]", "", m[0]))) for t in texts]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = frame.select("doc_id", private_spans.base_spans(F.coalesce("text", F.lit(""))).alias("s")).orderBy("doc_id").collect()
    assert [sorted((s["start"], s["end"], s["kind"]) for s in r["s"]) for r in found] == expected
    assert private_spans.span_report(empty, private_spans.train(empty)).count() == 0
    clean = private_spans.redact(docs, private_spans.SpanModel())
    assert clean.columns == docs.columns
    assert clean.filter("doc_id = 10").first()["text"] == "call <phone> or <email>, <ip>, <card>"


def test_boosted_trees_learn_credentials(spark):
    # Made up: random keys and ordinary long numbers in words.
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'Set token = "{digest(i)}" now' if i % 2 else f"in year{i}ofthelonghistory of it") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    report = private_spans.span_report(docs, private_spans.train(docs)).collect()
    assert np.mean([(r["spans"] != "") == (r["doc_id"] % 2 == 1) for r in report]) > 0.95


def test_copies_of_a_text_take_one_place_in_training(spark, monkeypatch):
    # Made up: one text copied often, and a few others with long numbers.
    rows = [(i, "token = abcdef123456 in it") for i in range(50)] + [(50 + i, f"in year{i}ofthelonghistory of it") for i in range(9)]
    kept = []
    monkeypatch.setattr(private_spans, "staged", lambda frame, name: kept.append(frame.count()) or frame.limit(0))
    private_spans.train(spark.createDataFrame(rows, "doc_id long, text string"), sample=40)
    assert kept == [10]


def test_a_selected_span_goes_whole_if_a_base_span_lies_in_it(spark):
    # Made up: a key with a test card number inside, and that number alone.
    rows = [(1, "key deadbeef4111111111111111cafe0123beef end"), (2, "card 4111111111111111 end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    every = private_spans.SpanModel(((1.0, 1.0),), 0.0)
    assert [r["text"] for r in private_spans.redact(docs, every).orderBy("doc_id").collect()] == ["key <secret> end", "card <card> end"]
    report = private_spans.span_report(docs, every).orderBy("doc_id").collect()
    assert [r["spans"] for r in report] == ["secret:4:40,card:12:28", "card:5:21"]


@pytest.mark.parametrize("block_bytes", [200, 32 << 20])
def test_language_model_scores_match_counts(docs, empty, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    words = [[w for w in SPACE.split((t or "").lower()) if w] for _, t in ROWS]
    single, pairs = collections.Counter(w for x in words for w in x), collections.Counter(p for x in words for p in zip(x, x[1:]))
    expected = collections.Counter()
    for (i, _), x in zip(ROWS, words):
        score = sum(math.log(pairs[a, b] / single[a]) if pairs[a, b] > 1 else math.log(0.4 * single[b] / single.total()) for a, b in zip([None, *x], x))
        expected[i, len(x), round(score, 6) if x else None] += 1
    assert bag(language_model.score_documents(docs).withColumn("s", F.round("log_score", 6)), "doc_id", "n_words", "s") == expected
    assert language_model.score_documents(empty).count() == 0


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    folder = f"{data_root}/sf0.1"
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_quality_rules_hold_on_held_out_labels(labelled, docs, empty):
    texts, labels = labelled
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rules, flagged = quality_rules.train(texts, labels.filter(~held))
    verdicts = quality_rules.judge(texts, rules, flagged).join(labels.filter(held), "doc_id").filter("NOT base_failed")
    rates = {(r["quality"], r["toxic"]): r["kept"] for r in verdicts.groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1, 0] > 0.97
    assert rates[0, 0] < 0.1
    assert rates[1, 1] < 0.3
    assert quality_rules.judge(docs, rules, flagged).count() == len(ROWS)
    assert quality_rules.train(empty, labels.limit(0)) == ([], frozenset())


def test_rules_are_ordered_and_separate():
    table = {"a": np.arange(300.0), "b": np.tile([0.0, 1.0], 150)}
    bad = (table["a"] < 60) | ((table["a"] > 200) & (table["b"] == 1))
    rules = decision_list.learn_rules(table, bad)
    assert (np.logical_or.reduce([decision_list.covers(r, table) for r in rules]) == bad).mean() > 0.97
    assert decision_list.learn_rules(table, np.zeros(300, bool)) == []


def test_resampling_prefers_good_documents(labelled, docs, empty):
    texts, labels = labelled
    chosen = importance_sampling.resample(texts, labels)
    share = labels.agg(F.avg(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int"))).first()[0]
    assert chosen.filter("kept").count() == round(share * texts.count())
    rates = {r["quality"]: r["kept"] for r in chosen.join(labels.filter("toxic = 0"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.85 and rates[0] < 0.1
    assert importance_sampling.resample(docs, labels.limit(0)).filter("kept").count() == len(ROWS)
    assert importance_sampling.resample(empty, labels.limit(0)).count() == 0


def test_spans_reached_by_others_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(private_spans, "BLOCK", 3)  # so that results reach across blocks
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(40):
        a, b = ([(int(s), int(s + n)) for s, n in zip(rng.integers(0, 20, k), rng.integers(1, 6, k))] for k in rng.integers(0, 9, 2))
        rows.append((a, b))
    frame = spark.createDataFrame(rows, "a array<struct<start:int,end:int>>, b array<struct<start:int,end:int>>")
    reach = lambda until, inclusive: private_spans._reach(F.col("a"), F.col("b"), until, inclusive)
    for row in frame.select("a", "b", reach("end", False).alias("before_end"), reach("start", True).alias("by_start")).collect():
        assert row["before_end"] == [max((o["end"] for o in row["b"] if o["start"] < s["end"]), default=0) for s in row["a"]]
        assert row["by_start"] == [max((o["end"] for o in row["b"] if o["start"] <= s["start"]), default=0) for s in row["a"]]
