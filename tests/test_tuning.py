"""Costs of layouts: joins and NULL cells worked by hand, and against the layouts as they would be stored."""

import pytest

from helpers import histogram_triples, triples_frame
from tabulae.operators.layout_costs import mark_dominated, query_join_counts
from tabulae.plans import layout_tuning
from tabulae.plans.graph_profile import GraphProfile

QUERIES = "query_name string, patterns array<struct<s:string,p:string,o:string>>"


def test_patterns_of_one_subject_share_a_property_table(spark):
    patterns = [("?x", "<a>", "?1"), ("?x", "<b>", "?2"), ("?X", "<a>", "?3"), ("?x", "<c>", "?4"), ("?x", "<c>", "?4"), ("?x", "?p", "?5"), ("?x", "<none>", "?6")]
    queries = spark.createDataFrame([("q", patterns), ("one", patterns[:1])], QUERIES)
    placed = spark.createDataFrame([("L", "<a>", "t"), ("L", "<b>", "t")], "layout string, p string, table_name string")
    counts = {(r["query_name"], r["layout"]): (r["n_scans"], r["n_joins"]) for r in query_join_counts(queries, placed, ["L", "VP"]).collect()}
    assert counts == {("q", "L"): (6, 5), ("q", "VP"): (7, 6), ("one", "L"): (1, 0), ("one", "VP"): (1, 0)}


def test_equal_settings_do_not_dominate_each_other(spark):
    rows = [(0, 9), (0, 9), (3, 9), (3, 5), (4, 5), (9, 1), (10, 0)]
    marked = mark_dominated(spark.createDataFrame(rows, "n_null_cells bigint, n_joins bigint")).collect()
    beaten = lambda a: any(b[0] <= a[0] and b[1] <= a[1] and b != a for b in rows)
    assert sorted(map(tuple, marked)) == sorted((*row, beaten(row)) for row in rows)


def test_settings_match_their_own_layouts(spark, scratch):
    triples = histogram_triples("a b c ×60; a b ×30; c d ×8; d e ×20; a b c d ×3; f ×4")
    frame = triples_frame(spark, triples + triples[:7])
    queries = spark.createDataFrame([("q1", [("?x", "<a>", "?1"), ("?x", "<b>", "?2"), ("?x", "<d>", "?3")]), ("q2", [("?x", "<d>", "?1"), ("?x", "<e>", "?2")])], QUERIES)
    tuned = layout_tuning.tune_layout(GraphProfile.from_triples(frame), queries, scratch, (1, 10), (None, 5, 30)).collect()
    assert len(tuned) == 6 and not all(r["dominated"] for r in tuned)
    sets = {}
    for s, p, _ in triples:
        sets.setdefault(s, set()).add(p)
    for r in tuned:
        g = GraphProfile.from_triples(frame, min_support=r["min_support"], max_null_pct=r["max_null_pct"])
        tables = [set(t["props"]) for t in g.layout.collect()]
        nulls = sum(len(t - props) for t in tables for props in sets.values() if t & props)
        joins = sum(q["n_joins"] for q in layout_tuning.layout_join_counts(g, queries).collect() if q["layout"] == "DESIGNED")
        assert (r["n_tables"], r["n_property_tables"]) == (len(tables), sum(len(t) > 1 for t in tables))
        assert (r["n_null_cells"], r["n_joins"]) == (nulls, joins)


def test_an_empty_graph_needs_no_tables(spark, scratch):
    queries = spark.createDataFrame([], QUERIES)
    tuned = layout_tuning.tune_layout(GraphProfile.from_triples(triples_frame(spark, [])), queries, scratch, (1,), (None, 30)).collect()
    assert [tuple(r) for r in tuned] == [(1, None, 0, 0, 0, 0, False), (1, 30, 0, 0, 0, 0, False)]
