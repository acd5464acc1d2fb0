from pyspark.sql import functions as F

from helpers import triples_frame
from tabulae.operators import naming, profile, tables
from tabulae.plans.graph_profile import GraphProfile

# A made-up graph with a multi-valued predicate, a repeated triple and a
# subject holding none of the pivoted predicates.
ROWS = [
    ("s1", "name", '"A"'),
    ("s1", "tag", "t2"),
    ("s1", "tag", "t1"),
    ("s1", "tag", "t1"),
    ("s2", "name", '"B"'),
    ("s3", "tag", "t1"),
    ("s4", "other", "x"),
]


def test_usage_counts_every_triple(spark):
    t = triples_frame(spark, ROWS)
    assert {r["p"]: r["usage"] for r in profile.predicate_usage(t).collect()} == {"name": 2, "tag": 4, "other": 1}


def test_property_table_pivots_with_nulls(spark):
    g = triples_frame(spark, ROWS).distinct()
    pt = tables.property_table(g, {"name": "name", "tag": "tag"}, scalar=["name"])
    got = {r["s"]: (r["name"], r["tag"]) for r in pt.collect()}
    assert got == {"s1": ('"A"', ["t1", "t2"]), "s2": ('"B"', None), "s3": (None, ["t1"])}


def test_binary_tables(spark):
    t = triples_frame(spark, ROWS)
    g = t.distinct()
    assert sorted(tuple(r) for r in tables.binary_table(t, "tag").collect()) == [
        ("s1", "t1"), ("s1", "t1"), ("s1", "t2"), ("s3", "t1"),
    ]
    assert sorted(tuple(r) for r in tables.binary_table_single(g, "tag").collect()) == [("s1", "t1"), ("s3", "t1")]
    assert sorted((r["s"], r["o"]) for r in tables.binary_table_array(g, "tag").collect()) == [
        ("s1", ["t1", "t2"]), ("s3", ["t1"]),
    ]


def test_predicate_stats(spark):
    g = triples_frame(spark, ROWS).distinct()
    row = profile.predicate_stats(g).filter(F.col("p") == "tag").first()
    assert (row["n_triples"], row["n_subjects"], row["max_values"], row["multi_valued"]) == (3, 2, 2, True)


def test_subject_records_round_trip(spark):
    g = triples_frame(spark, ROWS + [("s5", "has_part", '"a b_c"'), ("s5", "has_part", '"a b_c"@en')]).distinct()
    records = tables.subject_records(g)
    back = tables.unnest_records(records)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in g.collect())
    s5 = records.filter(F.col("s") == "s5").first()["pairs"]
    assert [(p["p"], p["o"]) for p in s5] == [("has_part", '"a b_c"'), ("has_part", '"a b_c"@en')]


PREDICATES = [
    "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>",
    "<http://www.w3.org/2002/07/owl#imports>",
    "<http://xmlns.com/foaf/0.1/name>",
    "<http://e/a-b>",
    "<http://e/a.b>",
    "<http://e/A_b>",
    "<s>",
]


def test_column_names(spark):
    preds = spark.createDataFrame([(p,) for p in PREDICATES], "p string")
    names = {r["p"]: r["column_name"] for r in naming.predicate_column_names(preds).collect()}
    assert names[PREDICATES[0]] == "http___www_w3_org_1999_02_22_rdf_syntax_ns_type"
    assert names[PREDICATES[1]] == "http___www_w3_org_2002_07_owl_imports"
    assert names[PREDICATES[2]] == "http___xmlns_com_foaf_0_1_name"
    clashing = [names[p] for p in PREDICATES[3:6]]
    assert len({n.lower() for n in clashing}) == 3
    assert all(n.lower().startswith("http___e_a_b_") and len(n) == len("http___e_a_b_") + 8 for n in clashing)
    assert names["<s>"].startswith("s_") and len(names["<s>"]) == 10
    groups = naming.column_name_collisions(preds).collect()
    assert sorted((r["lower_name"], r["n_predicates"]) for r in groups) == [("http___e_a_b", 3), ("s", 1)]


def test_prefixed_names(spark):
    preds = spark.createDataFrame([(p,) for p in PREDICATES[:3]], "p string")
    namespaces = spark.createDataFrame(
        [
            (1, "rdf", "http://www.w3.org/1999/02/22-rdf-syntax-ns#"),
            (2, "owl", "http://www.w3.org/2002/07/owl#"),
            (3, "w3", "http://www.w3.org/"),
            (4, "foaf", "http://xmlns.com/foaf/0.1/"),
        ],
        "priority int, prefix string, namespace string",
    )
    got = {r["p"]: (r["prefix"], r["short_name"]) for r in naming.predicate_prefixed_names(preds, namespaces).collect()}
    assert got == {
        PREDICATES[0]: ("rdf", "type"),
        PREDICATES[1]: ("owl", "imports"),
        PREDICATES[2]: ("foaf", "name"),
    }


def test_route_triples_sends_each_row_to_one_table(spark):
    rows = [(f"<x{i}>", "<a>", "<v>") for i in range(5)] + [(f"<x{i}>", "<b>", "<v>") for i in range(5)]
    rows += [("<y>", "<c>", "<v>"), ("<y>", "<c>", "<v>")]
    g = GraphProfile.from_triples(triples_frame(spark, rows))
    routed = tables.route_triples(g.triples, g.layout)
    assert routed.count() == len(rows)
    assert routed.select("p", "table_name").distinct().groupBy("p").count().filter("count > 1").count() == 0
