"""The history of corrected files against a plain replay of their copies, however deliveries are spread over runs."""

import datetime

import pytest

from tabulae.plans.triple_history import graph_at, history, record_deliveries

# Made up: (delivery, file, hour, objects its copy holds). File a drops x and takes it back; two of its
# copies arrive at one moment, so the first of them is never current; file b ends with an empty copy.
COPIES = [
    (1, "a", 1, "xy"), (2, "b", 1, "x"), (3, "a", 2, "y"), (4, "a", 3, "xz"), (5, "b", 3, "xx"),
    (6, "a", 4, "w"), (7, "a", 4, "xy"), (8, "b", 5, ""), (9, "c", 6, "x"),
]


def hour(h):
    return datetime.datetime(2026, 1, 1, h)


def replayed():
    rows = set()
    for file in "abc":
        copies = [c for c in COPIES if c[1] == file]
        ends = [c[2] for c in copies[1:]] + [None]
        current = [(set(text), start, end) for (_, _, start, text), end in zip(copies, ends) if start != end]
        for o in "wxyz":
            since = None
            for held, start, _ in current + [(set(), None, None)]:
                if o in held and since is None:
                    since = start
                elif o not in held and since is not None:
                    rows.add((file, "<s>", "<p>", f"<{o}>", hour(since), start and hour(start)))
                    since = None
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    lines = [(d, i, f"<s> <p> <{o}> .") for d, _, _, text in COPIES for i, o in enumerate(text)]
    lines += [lines[0], (8, 1, "broken"), (99, 1, "<s> <p> <unlisted> .")]
    deliveries = [(d, f, hour(h)) for d, f, h, _ in COPIES]
    return (
        spark.createDataFrame(lines, "delivery_id bigint, line_no bigint, line string"),
        spark.createDataFrame(deliveries, "delivery_id bigint, file string, delivered_at timestamp_ntz"),
    )


@pytest.mark.parametrize("runs", [[9], [6, 9], [2, 3, 7, 7, 9]])
def test_any_spread_of_deliveries_gives_the_replayed_history(spark, tables, scratch, runs):
    lines, deliveries = tables
    for last in runs:  # each run brings all deliveries so far again
        record_deliveries(lines, deliveries.filter(deliveries.delivery_id <= last), scratch, buckets=2)
    rows = [tuple(r) for r in history(spark, scratch).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == replayed()
    assert {r["o"] for r in graph_at(spark, scratch, "2026-01-01 02:30:00").collect()} == {"<x>", "<y>"}
    assert {r["o"] for r in graph_at(spark, scratch, "2026-01-01 05:00:00").collect()} == {"<x>", "<y>"}


def test_a_copy_that_comes_too_late_is_refused(tables, scratch):
    lines, deliveries = tables
    record_deliveries(lines, deliveries.filter("delivery_id = 4"), scratch, buckets=2)
    with pytest.raises(ValueError, match="delivery 3"):
        record_deliveries(lines, deliveries.filter("delivery_id = 3"), scratch)


def test_repeated_lines_make_one_unbroken_time(spark):
    from tabulae.plans.triple_history import _unbroken

    rows = [("f", "<a>", "<p>", "<b>", day, day + 1, n) for n, day in ((1, 1), (1, 1), (2, 2), (4, 4))]
    runs = _unbroken(spark.createDataFrame(rows, "file string, s string, p string, o string, valid_from int, valid_to int, copy_no int"))
    assert sorted(tuple(r)[4:] for r in runs.collect()) == [(1, 3), (4, 5)]
