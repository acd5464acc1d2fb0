"""Estimates and mined sets, checked against exact counts."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tabulae.plans import job_queries, queries
from tabulae.plans.graph_profile import GraphProfile


@pytest.fixture(scope="module")
def odd(spark, data_root):
    data_dir = f"{data_root}/odd"
    return data_dir, GraphProfile.from_folder(spark, data_dir)


def test_predicate_cardinality_estimates(spark, odd):
    data_dir, g = odd
    exact = {
        r["p"]: (r["n_s"], r["n_o"])
        for r in g.graph.groupBy("p").agg(F.count_distinct("s").alias("n_s"), F.count_distinct("o").alias("n_o")).collect()
    }
    got = {r["p"]: (r["approx_subjects"], r["approx_objects"]) for r in queries.approx_predicate_cardinalities(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for p, (n_s, n_o) in exact.items():
        assert abs(got[p][0] - n_s) <= 0.05 * n_s
        assert abs(got[p][1] - n_o) <= 0.05 * n_o


def test_distinct_triple_estimates(spark, odd):
    data_dir, g = odd
    row = queries.approx_distinct_triples(spark, data_dir).first()
    n_triples = g.graph.count()
    n_subjects = g.graph.select("s").distinct().count()
    assert abs(row["approx_triples"] - n_triples) <= 0.02 * n_triples
    assert abs(row["approx_subjects"] - n_subjects) <= 0.02 * n_subjects


def test_property_set_share_estimates(spark, odd):
    data_dir, g = odd
    n = g.property_sets.count()
    exact = {" ".join(r["props"]): r["exact_count"] / n for r in g.set_counts.collect()}
    got = {r["props"]: r["est_share"] for r in queries.approx_property_set_shares(spark, data_dir).collect()}
    assert all(props in got for props, share in exact.items() if share >= 0.01)
    assert all(exact[props] >= 0.005 for props in got)
    assert all(abs(got[props] - exact[props]) <= 0.05 * exact[props] for props in got)


def test_frequent_itemsets_match_subset_enumeration(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    g = GraphProfile.from_folder(spark, data_dir)
    histogram = [(tuple(r["props"]), r["exact_count"]) for r in g.set_counts.collect()]
    n = sum(c for _, c in histogram)
    counts = Counter()
    for props, c in histogram:
        for k in range(2, len(props) + 1):
            for subset in combinations(props, k):
                counts[subset] += c
    expected = {" ".join(s): c for s, c in counts.items() if c * 20 >= n}
    got = {r["props"]: r["n_subjects"] for r in queries.frequent_predicate_itemsets(spark, data_dir).collect()}
    assert got == expected


def test_query_join_counts_follow_the_layouts(spark, data_root):
    from tabulae.operators.patterns import is_variable
    from tabulae.plans import jobs

    data_dir = f"{data_root}/sf0.001"
    g = GraphProfile.from_folder(spark, data_dir)
    stored = jobs.collect_queries(spark.read.parquet(f"{data_dir}/bgp_queries.parquet"))
    table_of = {}
    for r in g.layout.collect():
        for p in r["props"]:
            table_of[p] = (r["table_name"], r["kind"])
    known = {r["p"] for r in g.predicates.collect()}
    expected = {}
    for q in stored:
        expected[(q.name, "TT")] = expected[(q.name, "VP")] = len(q.patterns)
        expected[(q.name, "WPT")] = len({p.s for p in q.patterns if p.p in known}) + sum(1 for p in q.patterns if p.p not in known)
        scans = set()
        for i, p in enumerate(q.patterns):
            table, kind = table_of.get(p.p, (None, None))
            scans.add((p.s, table) if kind == "nary" else ("own", i))
        expected[(q.name, "DESIGNED")] = len(scans)
    got = {(r["query_name"], r["layout"]): (r["n_scans"], r["n_joins"]) for r in job_queries.query_join_counts(spark, data_dir).collect()}
    assert got == {k: (v, v - 1) for k, v in expected.items()}
    assert not any(is_variable(p.p) for q in stored for p in q.patterns)


def test_itemsets_are_counted_exactly_from_few_baskets(spark):
    from tabulae.operators.approx import frequent_predicate_itemsets

    sets = [(["a", "b", "c"], 7 * 10**9), (["a", "b"], 5 * 10**9 - 1), (["a", "c"], 1), (["d"], 8 * 10**9)]
    counts = spark.createDataFrame(sets, "props array<string>, exact_count bigint")
    got = {tuple(r["props"]): r["n_subjects"] for r in frequent_predicate_itemsets(counts, 0.35, max_baskets=10).collect()}
    assert got == {("a", "b"): 12 * 10**9 - 1, ("a", "c"): 7 * 10**9 + 1, ("b", "c"): 7 * 10**9, ("a", "b", "c"): 7 * 10**9}
