"""Target sampling, vector clusters and licence scans against plain restatements, on small odd tables."""

import collections
import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulae.llm import centroid_clusters, license_scan, target_sampling, word_runs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}
PROSE = [" ".join(random.Random(i).choices("the cat sat on a mat and saw one more dog run home to Été 語".split(), k=20 + i)) for i in range(30)]

# Made up: texts of every awkward kind, with repeated rows, repeated and missing ids.
TEXTS = [
    *enumerate(PROSE),
    (100, PROSE[3]),
    (100, PROSE[3]),
    (None, PROSE[4]),
    (None, None),
    (101, None),
    (102, ""),
    (103, " .,\n"),
    (104, "ÀB_c-9 İ K\x00x\x7fy"),
    (105, "é" * 3000 + " z " + "q" * 200),
    (106, "MIT License; cc-by cc by CC BY. " * 3),
    (107, "mit " * 50 + "GNU General\nPublic  License"),
]


def words(text):
    return WORD.findall((text or "").translate(SMALL))


@pytest.fixture(scope="module")
def docs(spark):
    """The texts above, with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "k", 2) for i, t in TEXTS], "doc_id long, text string, rank int, weight string, n_words int")


@pytest.fixture(params=[1 << 20, 16])
def run_bytes(request, monkeypatch):
    monkeypatch.setattr(word_runs, "RUN_BYTES", request.param)  # short runs, so that results reach across them


def test_buckets_match_plain_checksums(run_bytes, monkeypatch):
    monkeypatch.setattr(target_sampling, "CHUNK_WORDS", 50)
    found = collections.Counter()
    n_words = collections.Counter()
    for owner, buckets, word_owner in target_sampling.ngram_buckets([t for _, t in TEXTS], 997):
        found.update(zip(owner.tolist(), buckets.tolist()))
        n_words.update(word_owner.tolist())
    expected = collections.Counter()
    for i, (_, text) in enumerate(TEXTS):
        w = words(text)
        assert n_words[i] == len(w)
        for n in (1, 2, 3):
            expected.update((i, zlib.crc32(" ".join(w[k : k + n]).encode()) % 997) for k in range(len(w) - n + 1))
    assert found == expected


def plain_draw(texts, target, percent):
    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[k : k + n]).encode()) % 10000 for n in (1, 2, 3) for k in range(len(w) - n + 1)]

    every = collections.Counter(b for _, t in texts for b in features(t))
    wanted = collections.Counter(b for t in target for b in features(t))
    s, t = every.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((every[b] + 1) * (t + 10000)))) for b in range(10000)]
    rows = []
    for i, text in texts:
        f = features(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words(text))))
    long_enough = sorted((-r[3], r[0] is None, r[0] or 0) for r in rows if r[4] >= 20)
    drawn = long_enough[: percent * len(long_enough) // 100]
    return collections.Counter(r[:4] for r in rows), [(-score, None if missing else i) for score, missing, i in drawn]


@pytest.mark.parametrize("percent", [5, 40, 100])
def test_draw_matches_plain_statement(spark, docs, percent):
    target = [PROSE[7], None, "a dog", ""]
    drawn = target_sampling.draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent)
    rows = drawn.collect()
    every, chosen = plain_draw(TEXTS, target, percent)
    assert collections.Counter(tuple(r)[:4] for r in rows) == every
    ranks = sorted((r["rank"], r["score"], r["doc_id"]) for r in rows if r["rank"] is not None)
    assert [r[0] for r in ranks] == list(range(1, len(chosen) + 1))
    assert [r[1:] for r in ranks] == chosen


def test_draw_from_empty_tables(docs):
    none = docs.limit(0)
    assert target_sampling.draw_like_target(none, none).count() == 0
    assert target_sampling.draw_like_target(docs, none).count() == len(TEXTS)


def vectors():
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(i % 5, 1, 64).tolist()) for i in range(200)]
    rows += [(7, rows[7][1]), (7, rows[7][1]), (None, rows[8][1]), (300, [0.5] * 64), (301, [0.5] * 64)]
    odd = [(400, None), (401, []), (402, [1.0] * 63), (403, [float("nan")] + [1.0] * 63), (404, [None] + [1.0] * 63), (405, [float("-inf")] * 64), (406, [1e30] * 64)]
    return rows, odd


def test_clusters_match_plain_rounds(spark):
    rows, odd = vectors()
    frame = spark.createDataFrame([(i, v, 1, 2) for i, v in rows + odd], "vec_id long, embedding array<float>, cluster int, id int")
    whole = [(i, tuple(math.floor(64 * x) for x in np.array(v, np.float32).astype(float).tolist())) for i, v in rows]
    key = lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(whole, key=key)[:16]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for n in range(4):
        found = [min((far(v, c), k) for k, c in enumerate(centroids)) for _, v in whole]
        if n < 3:
            members = [[v for (_, v), (_, k) in zip(whole, found) if k == c] for c in range(16)]
            centroids = [tuple(sum(x) // len(m) for x in zip(*m)) if m else old for m, old in zip(members, centroids)]
    inertia = collections.Counter()
    for distance, k in found:
        inertia[k] += distance
    name = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    expected = collections.Counter((i, k, d, inertia[k], inertia.total(), name(k)) for (i, _), (d, k) in zip(whole, found))
    assert collections.Counter(map(tuple, centroid_clusters.cluster_vectors(frame).collect())) == expected


def test_search_equals_all_distances():
    rng = np.random.default_rng(6)
    for k, width, spread in itertools.product((1, 2, 9), (1, 5), (2, 1000)):
        points, centres = rng.integers(-spread, spread, (300, width)), rng.integers(-spread, spread, (k, width))
        every = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        cluster, distance = centroid_clusters.nearest(points, centres)
        assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_of_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0] * 64), (2, [2.0] * 64), (3, None)], "vec_id long, embedding array<float>")
    assert {(r["vec_id"], r["distance"]) for r in centroid_clusters.cluster_vectors(frame).collect()} == {(1, 0), (2, 0)}
    assert centroid_clusters.cluster_vectors(frame.filter("vec_id = 3")).count() == 0


def plain_licenses(text):
    w = words(text)
    places = [(k, label) for name, label in license_scan.PHRASES.items() for k in range(len(w)) if w[k : k + len(name.split())] == name.split()]
    shares = collections.defaultdict(float)
    step = license_scan.STEP_WORDS
    for start in range(0, max(1, len(w) - step), step):
        passage = set(w[start : start + 2 * step])
        for label, notice in license_scan.NOTICES:
            held = len(passage & set(words(notice))) / len(set(words(notice)))
            if held >= license_scan.CONTAINMENT:
                shares[label] = max(shares[label], held)
    base = {label for _, label in places}
    spots = [k for k, _ in places]
    score = 1.0 if base else max(shares.values(), default=0.0)
    return len(w), len(spots), min(spots, default=None), max(spots, default=None), ",".join(sorted(base)), ",".join(sorted(base | set(shares))), score


def test_licenses_match_plain_search(spark, run_bytes):
    rng = random.Random(4)
    notices = []
    for label, notice in license_scan.NOTICES * 6:
        kept = [w for w in notice.split() if rng.random() > 0.15]  # made up: notices with words left out, inside prose
        notices.append((len(notices) + 200, " ".join(rng.choices(PROSE, k=rng.randrange(9)) + kept + rng.choices(PROSE, k=3))))
    rows = TEXTS + notices
    index = license_scan.NoticeIndex.build(license_scan.NOTICES, {b"the": 9, b"software": 1}, license_scan.CONTAINMENT)
    names = {f" {name} ".encode(): label for name, label in license_scan.PHRASES.items()}
    for _, text in rows:
        assert license_scan.scan(text, names, index) == plain_licenses(text)
    assert len({plain_licenses(text)[5] for _, text in notices}) > 5


def test_license_table(docs):
    found = collections.Counter(map(tuple, license_scan.find_licenses(docs).collect()))
    assert found == collections.Counter((i, *plain_licenses(t)) for i, t in TEXTS)
    assert license_scan.find_licenses(docs.limit(0)).count() == 0
