"""Reports over small made-up graphs, with results worked out by hand."""

import datetime

import pytest

from helpers import histogram_triples, lines_frame, triples_frame
from tabulae.functions.terms import RDF_TYPE
from tabulae.operators import reports
from tabulae.plans import queries

TYPE, KNOWS, NAME = RDF_TYPE, "<knows>", "<name>"  # in the order of their text
GRAPH = [
    ("<a>", TYPE, "<C>"), ("<a>", KNOWS, "<b>"), ("<a>", KNOWS, "<x>"), ("<a>", NAME, '"A"'),
    ("<b>", TYPE, "<C>"), ("<b>", NAME, '"B"'),
    ("<c>", NAME, '"C"'),
]


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def graph(spark):
    return triples_frame(spark, GRAPH)


def test_classes_and_degrees(graph):
    assert rows(reports.class_instance_counts(graph)) == [("<C>", 2)]
    assert rows(reports.hot_subjects_top_k(graph, 2)) == [(1, "<a>", 4, 3), (2, "<b>", 2, 2)]
    assert rows(reports.subject_degree_histogram(graph)) == [(1, 1, 1), (2, 1, 2), (4, 1, 4)]


def test_links_and_predicates_used_together(spark, graph):
    assert rows(reports.predicate_object_links(graph)) == [(TYPE, 2, 0, 0.0), (KNOWS, 2, 1, 0.5), (NAME, 3, 0, 0.0)]
    sets = spark.createDataFrame([([TYPE, KNOWS, NAME], 1), ([TYPE, NAME], 1), ([NAME], 1)], "props array<string>, exact_count bigint")
    assert rows(reports.predicate_cooccurrence(sets)) == [(TYPE, KNOWS, 1, 1 / 2), (TYPE, NAME, 2, 2 / 3), (KNOWS, NAME, 1, 1 / 3)]


def test_cells_with_most_objects(spark, graph):
    layout = spark.createDataFrame([("pt_0", [TYPE, KNOWS]), ("name", [NAME])], "table_name string, props array<string>")
    # Repeated rows add no objects; among cells of one object the smaller subject and predicate come first.
    found = reports.oversized_cells_top_k(graph.unionByName(graph), layout, 3)
    assert rows(found) == [(1, "<a>", KNOWS, "pt_0", 2), (2, "<a>", TYPE, "pt_0", 1), (3, "<a>", NAME, "name", 1)]


def test_triples_parsed_more_than_once(spark):
    keyed = [(1, 1, "<a>", "<p>", "<b>"), (1, 2, "<a>", "<p>", "<b>"), (2, 1, "<a>", "<p>", "<b>"), (2, 2, "<a>", "<p>", "<c>")]
    keyed = spark.createDataFrame(keyed, "delivery_id bigint, line_no bigint, s string, p string, o string")
    assert rows(reports.duplicate_triple_report(keyed)) == [("<a>", "<p>", "<b>", 3, 2)]


# File a.nt is delivered three times (1, 3, 4) and b.nt once (2); each delivery is a day's snapshot.
LINES = {
    1: ['<x> <p> "1" .', '<x> <p> "2" .', "<x> <r> <old> ."],
    2: ['<x> <p> "9" .', '_:n <q> "v" .'],
    3: ['<x> <p> "2" .', '<x> <p> "3" .', "<y> <q> _:n ."],
    4: ['<x> <p> "2" .', '<x> <p> "3" .', "<y> <q> _:n ."],
}
DAYS = {1: 1, 2: 1, 3: 2, 4: 3}
LAG_HOURS = {1: 24, 2: 25, 3: 1, 4: 1}


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("delivered"))
    lines = [(d, i, line) for d, found in LINES.items() for i, line in enumerate(found)]
    lines += lines[:2]  # stored twice
    spark.createDataFrame(lines, "delivery_id bigint, line_no bigint, line string").write.parquet(f"{folder}/nt_lines.parquet")
    taken = {d: datetime.datetime(2026, 3, day) for d, day in DAYS.items()}
    deliveries = [(d, "b.nt" if d == 2 else "a.nt", at, at + datetime.timedelta(hours=LAG_HOURS[d])) for d, at in taken.items()]
    schema = "delivery_id bigint, file string, snapshot_at timestamp_ntz, delivered_at timestamp_ntz"
    spark.createDataFrame(deliveries, schema).write.parquet(f"{folder}/nt_deliveries.parquet")
    return folder


def test_null_cells_of_a_designed_table(spark, scratch):
    triples = histogram_triples("a b ×3; a ×1")
    lines_frame(spark, [f"{s} {p} {o} ." for s, p, o in triples]).write.parquet(f"{scratch}/nt_lines.parquet")
    (table,) = queries.layout_null_cells(spark, scratch).collect()
    assert (table["n_rows"], table["n_value_columns"], table["n_null_cells"]) == (4, 2, 1)
