"""Bounded rows, lost facts, miscased links, merged files and stored databases, worked by hand."""

import shutil

import pytest
from pyspark.sql import functions as F

from helpers import lines_frame, triples_frame
from tabulae.functions.terms import is_valid_xsd_date, strip_angle_brackets
from tabulae.operators import merging, reports, row_bounds
from tabulae.operators.tables import unnest_records
from tabulae.plans import jobs
from tabulae.sources import databases
from tabulae.sources.ntriples import parsed_lines

TYPE = reports.RDF_TYPE


def test_record_chunks_are_bounded_and_whole(spark):
    sizes = {"<few>": 3, "<full>": 1000, "<over>": 1001, "<hot>": 12345}
    graph = triples_frame(spark, [(s, f"<p{i % 3}>", f'"{i}"') for s, n in sizes.items() for i in range(n)])
    chunks = row_bounds.subject_record_chunks(graph).cache()
    for s, n in sizes.items():
        lengths = [len(r["pairs"]) for r in chunks.filter(F.col("s") == s).collect()]
        assert sum(lengths) == n and 0 < min(lengths) and max(lengths) <= 1000
        assert len(lengths) == 1 if n <= 1000 else len(lengths) <= n / 250
    assert all(r["pairs"] == sorted(r["pairs"]) for r in chunks.collect())
    assert unnest_records(chunks).exceptAll(graph).isEmpty() and chunks.select("s", "chunk").distinct().count() == chunks.count()


def test_largest_cells_leave_rows_over_the_bound(spark):
    layout = spark.createDataFrame([("pt_0", "nary", ["a", "b", "c"]), ("vp_d", "binary", ["d"])], "table_name string, kind string, props array<string>")
    cells = {
        "exact": {"a": 6, "b": 4},  # exactly at the bound
        "over": {"a": 6, "b": 5},  # loses a
        "tie": {"a": 1, "b": 7, "c": 7},  # loses b, the smaller text, and then fits
        "both": {"b": 11, "c": 12},  # loses c, then b
        "binary": {"d": 99},
    }
    rows = [(s, p, "é" * (n // 2) + "x" * (n % 2)) for s, row in cells.items() for p, n in row.items()]
    found = row_bounds.oversized_predicates(triples_frame(spark, rows), layout, 10).collect()
    assert {tuple(r) for r in found} == {("pt_0", "a", 1, 6), ("pt_0", "b", 2, 11), ("pt_0", "c", 1, 12)}


def test_only_gaps_of_nearly_complete_predicates_are_listed(spark):
    rows = [(f"s{i}", TYPE, "<C>") for i in range(100)] + [("s1", TYPE, "<Small>"), ("s2", TYPE, "<Small>")]
    rows += [(f"s{i}", "<name>", "n") for i in range(99)] + [("s0", "<name>", "second")]
    rows += [(f"s{i}", "<mail>", "m") for i in range(98)] + [("untyped", "<name>", "n"), ("s2", "<rare>", "x")]
    subjects = reports.typed_property_sets(triples_frame(spark, rows))
    assert [tuple(r) for r in reports.missing_expected_properties(subjects).collect()] == [("<C>", "<name>", "s99", 100, 1)]


def test_miscased_links_fold_only_ascii_letters(spark):
    rows = [
        ("<http://x/dept1>", "<p>", "<http://x/Dept2>"), ("<http://x/Dept1>", "<p>", "<http://x/Dept2>"),
        ("<http://x/dept2>", "<p>", "<http://x/DEPT1>"), ("<http://x/é>", "<p>", "<http://x/É>"),
        ("<http://x/a>", "<p>", "<http://x/dept1>"), ("<http://x/a>", "<p>", '"<HTTP://X/A>"'), ("<http://x/a>", "<p>", "<http://x/out>"),
    ]
    assert {tuple(r) for r in reports.miscased_links(triples_frame(spark, rows)).collect()} == {
        ("<http://x/Dept2>", "<http://x/dept2>", 2), ("<http://x/DEPT1>", "<http://x/dept1>", 1), ("<http://x/DEPT1>", "<http://x/Dept1>", 1),
    }


def test_schema_counts_every_pair_of_classes(spark):
    rows = [
        ("<a>", TYPE, "<Person>"), ("<a>", TYPE, "<Chair>"), ("<d>", TYPE, "<Dept>"), ("<a>", "<heads>", "<d>"), ("<a>", "<heads>", "<e>"),
        ("<u>", "<heads>", "<d>"), ("<u>", "<at>", "_:b"), ("<u>", "<at>", '"room"'), ("<u>", "<at>", '"hall"'),
    ]
    assert {tuple(r) for r in reports.graph_schema(triples_frame(spark, rows)).collect()} == {
        ("<Person>", TYPE, "iri", 2, 1, 2), ("<Chair>", TYPE, "iri", 2, 1, 2), ("<Dept>", TYPE, "iri", 1, 1, 1),
        ("<Person>", "<heads>", "<Dept>", 1, 1, 1), ("<Chair>", "<heads>", "<Dept>", 1, 1, 1),
        ("<Person>", "<heads>", "iri", 1, 1, 1), ("<Chair>", "<heads>", "iri", 1, 1, 1),
        ("none", "<heads>", "<Dept>", 1, 1, 1), ("none", "<at>", "blank", 1, 1, 1), ("none", "<at>", "literal", 2, 1, 2),
    }


def test_merged_files_keep_their_blank_nodes_apart(spark, scratch):
    shared = '<http://x/a> <http://v/name> "_:b1 \\"   \r x" .'
    one = lines_frame(spark, ["<http://x/a> <http://v/at> _:b1 .", '_:b1 <http://v/room> "1" .', shared], 12)
    two = lines_frame(spark, ['_:b1 <http://v/room> "1" .', shared, "<http://x/a> ."], 3)
    merged = merging.merged_graph(parsed_lines(one.union(two)))
    merging.write_ntriples(merged, f"{scratch}/text")
    expected = {
        ("<http://x/a>", "<http://v/at>", "_:d12_b1"), ("_:d12_b1", "<http://v/room>", '"1"'), ("_:d3_b1", "<http://v/room>", '"1"'),
        ("<http://x/a>", "<http://v/name>", '"_:b1 \\"   \r x"'),
    }
    known_distinct = merging.read_ntriples(spark, f"{scratch}/text", distinct=True)
    for frame in (merged, merging.read_ntriples(spark, f"{scratch}/text"), known_distinct):
        assert sorted(map(tuple, frame.collect())) == sorted(expected)
    assert "Exchange" not in known_distinct._jdf.queryExecution().executedPlan().toString()


def test_databases_are_opened_by_location_and_replaced_whole(spark, scratch):
    people = spark.createDataFrame([("a", ["x", "y"]), ("b", None)], "s string, mail array<string>")
    pages = spark.createDataFrame([("a", "p")], "s string, o string")
    described = {"PT_0": [("s", None), ("mail", "<mail>")], "vp_page": [("s", None), ("o", "<page>")]}
    place, exported = f"{scratch}/stored", f"{scratch}/export"
    databases.publish({"PT_0": people, "vp_page": pages}, described, place, "kept")
    databases.export(spark, place, "kept", exported)
    databases.restore(spark, exported, "kept", place, "kept_again")
    shutil.rmtree(exported)
    shutil.rmtree(f"{place}/kept")  # the restored database has rows of its own
    later = spark.newSession()
    assert databases.open_database(later, place, "kept_again") == ["pt_0", "vp_page"]
    assert later.sql("SELECT mail[1] FROM kept_again.pt_0 WHERE s = 'a'").first()[0] == "y"
    databases.publish({"pt_0": people.withColumn("age", F.lit("7"))}, {"pt_0": [*described["PT_0"], ("age", "<age>")]}, place, "kept_again")
    counts = databases.value_counts(later, place, ["kept_again"]).collect()
    assert {tuple(r)[1:] for r in counts} == {("pt_0", "s", None, "string", 2), ("pt_0", "mail", "<mail>", "array<string>", 1), ("pt_0", "age", "<age>", "string", 2)}
    with pytest.raises(LookupError):
        databases.columns(spark, place, "never_published")


def test_line_ends_inside_terms(spark):
    frame = spark.createDataFrame([("2024-01-01\r", "<http://x#a\rb>"), ("2024-01-01", "<http://x>")], "day string, iri string")
    rows = frame.select(is_valid_xsd_date(F.col("day")), strip_angle_brackets(F.col("iri"))).collect()
    assert [tuple(r) for r in rows] == [(False, "http://x#a\rb"), (True, "http://x")]


def test_text_export_names_folders_after_predicates(spark, scratch):
    triples = triples_frame(spark, [("<a>", "<http://v/p>", "x\ty\rz"), ("<a>", "<http://v/p>", "x\ty\rz"), ("<a>", "<http://v/q>", "1")])
    layout = spark.createDataFrame([("vp_p", "binary", ["<http://v/p>"]), ("pt_0", "nary", ["<http://v/q>", "<http://v/r>"])], "table_name string, kind string, props array<string>")
    prefixed = spark.createDataFrame([("<http://v/p>", "v", "p"), ("<http://v/q>", "v", "q")], "p string, prefix string, short_name string")
    back = jobs.export_binary_text(triples, layout, prefixed, f"{scratch}/text")
    assert [tuple(r) for r in back.collect()] == [("v_p", "<a>", "x\ty\rz")] * 2
    assert spark.read.text(f"{scratch}/text/v_p", lineSep="\n").count() == 2


def test_expected_properties_are_sent_to_the_instances(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        subjects = spark.createDataFrame([("<a>", ["<p>"], ["<C>"])], "s string, props array<string>, classes array<string>")
        assert "BroadcastHashJoin [class" in reports.missing_expected_properties(subjects)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)


def test_schema_counts_each_pair_of_classes(spark):
    a = reports.RDF_TYPE
    rows = [("<s>", a, "<A>"), ("<s>", a, "<B>"), ("<t>", a, "<A>"), ("<s>", "<p>", "<t>"), ("<t>", "<p>", "<s>"), ("<s>", "<p>", '"x"'), ("_:u", "<p>", '"x"')]
    schema = reports.graph_schema(spark.createDataFrame(rows, "s string, p string, o string"))
    assert sorted(tuple(r) for r in schema.collect() if r["p"] == "<p>") == [
        ("<A>", "<p>", "<A>", 2, 2, 2), ("<A>", "<p>", "<B>", 1, 1, 1), ("<A>", "<p>", "literal", 1, 1, 1),
        ("<B>", "<p>", "<A>", 1, 1, 1), ("<B>", "<p>", "literal", 1, 1, 1), ("none", "<p>", "literal", 1, 1, 1),
    ]
    # A second distinct count would send every row twice more.
    assert "Expand" not in schema._jdf.queryExecution().executedPlan().toString()
