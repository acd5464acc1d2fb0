"""The plans stay inside the JVM, avoid cartesian products and push filters to Parquet."""

import re

import pytest

from tabulae.plans import jobs, queries

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["read_triples", "predicate_usage", "subject_property_sets", "q1_triangle", "q4_multivalued_triangle",
     "wide_property_table", "route_triples", "subject_records", "predicate_cooccurrence"],
)
def test_no_python_or_cartesian_operators(spark, data_root, name):
    plan = physical(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_triple_table_scan_prunes_and_pushes_down(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from tabulae.plans.graph_profile import GraphProfile

    g = GraphProfile.from_folder(spark, f"{data_root}/sf0.001")
    stored = jobs.write_triple_table(g.triples, f"{scratch}/triples")
    plan = physical(stored.filter(F.col("p") == "<x>").select("s"))
    assert "PushedFilters: [IsNotNull(p), EqualTo(p,<x>)]" in plan
    assert "ReadSchema: struct<s:string,p:string>" in plan


def test_records_lose_repeats_before_they_are_put_together(spark):
    from tabulae.operators.tables import subject_records

    triples = spark.createDataFrame([("s", "p", "b"), ("s", "p", "a"), ("s", "p", "b"), ("s", "a", "z")], "s string, p string, o string")
    records = subject_records(triples)
    assert [tuple(pair) for pair in records.first()["pairs"]] == [("a", "z"), ("p", "a"), ("p", "b")]
    # All tasks share the triples of one subject while repeats are removed.
    assert re.search(r"hashpartitioning\(s#\d+, p#\d+, o#\d+", physical(records))
