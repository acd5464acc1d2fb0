"""The corpus pipeline from start to end on made-up documents, odd ones among them."""

import collections
from pathlib import Path

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from tabulae.llm.tokenizer_files import SPLIT_PATTERN, parse_ranks, read_ranks
from tabulae.session import checkpoint_root


def words(name, n=400):
    return " ".join(f"{name}{i * i % 997}" for i in range(n))


KEPT = words("sun")
CONTACT = " ".join(["Please write to ann@mail.example about the", *words("moon", 30).split()])
ROWS = [
    (1, KEPT),
    (2, KEPT.replace(" ", "\n")),  # equal but for white space
    (3, KEPT + " indeed"),  # nearly equal
    (4, CONTACT),
    (4, words("star")),  # an id used twice
    (None, words("comet")),
    (None, words("comet")),
    (5, "too short"),
    (6, None),
    (7, ""),
    (8, " ".join(["again and again and"] * 50)),
]
EXPECTED = [(1, KEPT), (4, CONTACT.replace("ann@mail.example", "<email>")), (4, words("star")), (None, words("comet"))]
SCHEMA = "doc_id long, text string, n_chars long, __row string, __base int, row string, doc int"


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_each_good_text_is_packed_once(spark, folder):
    rows = [(i, t, len(t or ""), "a", 1, "b", 2) for i, t in ROWS]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    stored = Path(checkpoint_root(spark).removeprefix("file:")) / "tabulae"
    before = set(stored.glob("*"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    encoding = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(read_ranks()), special_tokens={})
    assert all(p["start"] == 0 and p["length"] == p["doc_tokens"] for p in pieces)
    texts = [(p["doc_id"], encoding.decode(np.frombuffer(p["ids"], "<u4").tolist()[:-1])) for p in pieces]
    assert collections.Counter(texts) == collections.Counter(EXPECTED)
    # Of all that the stages stored, only what the result reads is left.
    assert {p.name.rsplit("-", 1)[0] for p in set(stored.glob("*")) - before} == {"private_data", "pieces"}


def test_stages_keep_the_columns(spark, folder):
    docs = spark.createDataFrame([(i, t, len(t or ""), "a", 1, "b", 2) for i, t in ROWS[:5]], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        assert {tuple(r)[3:] for r in left.collect()} == {("a", 1, "b", 2)}


def test_no_documents(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
