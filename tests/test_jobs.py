import datetime

import pytest
from pyspark.sql import functions as F

from helpers import lines_frame, triples_frame
from tabulae.operators import patterns
from tabulae.plans import delivery_jobs, jobs
from tabulae.plans.graph_profile import GraphProfile
from tabulae.plans.layouts import ColumnSpec, baseline_specs
from tabulae.sources import storage
from tabulae.sources.ntriples import load_lines, parsed_lines
from test_patterns import GRAPH


@pytest.fixture(scope="module")
def campus_profile(spark):
    rows = [(s, p, o) for s, pos in GRAPH.items() for p, o in pos]
    return GraphProfile.from_triples(triples_frame(spark, rows + rows[:3]))


def test_written_layout_unpivots_to_the_graph(spark, campus_profile, scratch):
    g = campus_profile
    written = jobs.write_layout_tables(g, jobs.designed_specs(g), f"{scratch}/tables")
    row = jobs.unpivot_roundtrip_check(g, written).first()
    assert row["n_missing"] == 0 and row["n_extra"] == 0 and row["n_unpivoted"] == row["n_input"]
    # Every predicate is stored in exactly one table.
    placed = [c.predicate for spec in written.specs for c in spec.columns]
    assert sorted(placed) == sorted(r["p"] for r in g.predicates.collect())


def test_rewriting_a_layout_replaces_it(spark, campus_profile, scratch):
    g = campus_profile
    first = sorted(map(tuple, jobs.load_layout_tables_job(g, f"{scratch}/tables").collect()))
    second = sorted(map(tuple, jobs.load_layout_tables_job(g, f"{scratch}/tables").collect()))
    assert first == second


def test_all_layouts_agree(spark, campus_profile, scratch):
    from test_patterns import EXPECTED

    queries = [
        (name, select, [{"s": p.s, "p": p.p, "o": p.o} for p in pats]) for name, ((select, pats), _) in EXPECTED.items()
    ]
    bgp = spark.createDataFrame(
        queries, "query_name string, select_vars array<string>, patterns array<struct<s:string,p:string,o:string>>"
    )
    comparison, measurements = jobs.compare_layouts_job(campus_profile, bgp, scratch)
    rows = comparison.collect()
    assert len(rows) == 4 * len(EXPECTED)
    assert all(r["agrees"] for r in rows)
    expected = {name: len(rows_) for name, (_, rows_) in EXPECTED.items()}
    assert all(r["n_rows"] == expected[r["query_name"]] for r in rows)
    metrics = {r["metric"] for r in measurements.collect()}
    assert metrics == {"design_seconds", "load_seconds", "stored_bytes", "query_seconds"}


def test_register_and_export_tables(spark, campus_profile, scratch):
    g = campus_profile
    written = jobs.write_layout_tables(g, jobs.designed_specs(g), f"{scratch}/tables")
    counts = {r["table_name"]: r["n_rows"] for r in jobs.register_tables(spark, written.paths).collect()}
    assert counts == {name.lower(): spark.read.parquet(path).count() for name, path in written.paths.items()}
    report = jobs.export_import_tables(spark, written.paths, f"{scratch}/exports").collect()
    assert len(report) == len(written.paths)
    assert all(r["same_content"] and r["n_rows"] == r["n_rows_restored"] for r in report)
    for name, path in written.paths.items():
        own = spark.table(f"{name}_restored".lower())
        assert not set(own.inputFiles()) & set(spark.read.parquet(path, f"{scratch}/exports/exported/{name}").inputFiles())
        assert own.count() == counts[name.lower()]


def test_tables_registered_in_a_database_can_be_registered_again(spark, scratch):
    for n in (2, 3):
        spark.range(n).write.parquet(f"{scratch}/{n}")
        rows = jobs.register_tables(spark, {"numbers": f"{scratch}/{n}"}, database="campus_tables").collect()
        assert [tuple(r) for r in rows] == [("numbers", n)]
    spark.range(4).selectExpr("id", "id * 2 AS twice").write.parquet(f"{scratch}/wider")
    jobs.register_tables(spark, {"numbers": f"{scratch}/wider"}, database="campus_tables")
    assert spark.table("campus_tables.numbers").columns == ["id", "twice"]
    spark.sql("DROP DATABASE campus_tables CASCADE")


def test_a_table_that_owns_its_files_is_never_replaced(spark, scratch):
    spark.sql("CREATE DATABASE campus_owned")
    spark.range(5).write.saveAsTable("campus_owned.numbers")
    spark.range(2).write.parquet(f"{scratch}/two")
    with pytest.raises(ValueError, match="owns its files"):
        jobs.register_tables(spark, {"numbers": f"{scratch}/two"}, database="campus_owned")
    assert spark.table("campus_owned.numbers").count() == 5
    spark.sql("DROP DATABASE campus_owned CASCADE")


def test_queries_are_timed_on_every_layout(spark, campus_profile, scratch):
    from test_patterns import EXPECTED
    from tabulae.plans.query_timing import layout_query_seconds

    queries = [(name, select, [{"s": p.s, "p": p.p, "o": p.o} for p in pats]) for name, ((select, pats), _) in list(EXPECTED.items())[:2]]
    queries.append(("unused", ["?s"], [{"s": "?s", "p": "<http://nowhere.example/p>", "o": "?o"}]))
    bgp = spark.createDataFrame(queries, "query_name string, select_vars array<string>, patterns array<struct<s:string,p:string,o:string>>")
    timed = layout_query_seconds(campus_profile, bgp, scratch, runs=1).collect()
    expected = {name: len(EXPECTED[name][1]) if name in EXPECTED else 0 for name, _, _ in queries}
    assert sorted((r["query_name"], r["n_rows"]) for r in timed) == sorted((name, n) for name, n in expected.items() for _ in range(4))
    assert {r["layout"] for r in timed} == {"TT", "VP", "WPT", "DESIGNED"} and all(r["seconds"] > 0 for r in timed)


def test_stored_profile_has_the_columns_of_its_reports(campus_profile, scratch):
    saved = jobs.save_profile(campus_profile, scratch)
    assert saved["set_counts"].columns == ["props", "exact_count", "contained_count"]
    assert saved["ranked_clusters"].columns == ["rank", "props", "support"]
    assert dict(saved["layout"].dtypes)["props"] == "string"
    assert sorted(map(tuple, saved["layout"].collect())) == sorted(map(tuple, jobs.layout_rows(campus_profile.layout).collect()))


def test_unknown_deliveries_are_quarantined_once(spark, scratch):
    # Made-up lines: delivery 9 is not listed.
    lines = spark.createDataFrame([(1, 1, "<a> <p> <b> ."), (1, 2, "<a> <p>"), (9, 1, "<a> <p> <c> .")], "delivery_id bigint, line_no bigint, line string")
    deliveries = spark.createDataFrame([(1, "a.nt", 2)], "delivery_id bigint, file string, declared_lines bigint")
    for _ in range(2):
        delivery_jobs.ingest_deliveries(lines, deliveries, scratch)
        held = spark.read.parquet(f"{scratch}/quarantine").select("delivery_id", "line_no", "reason").collect()
        assert sorted(map(tuple, held)) == [(1, 2, "malformed"), (9, 1, "unknown_delivery")]


def test_design_job_is_repeatable(spark, data_root, scratch):
    lines = load_lines(spark, f"{data_root}/sf0.001/nt_lines.parquet")
    first = sorted(map(tuple, jobs.design_layout_job(lines, f"{scratch}/a").collect()))
    second = sorted(map(tuple, jobs.design_layout_job(lines.repartition(3), f"{scratch}/b").collect()))
    assert first == second
    from_scratch = sorted(map(tuple, jobs.layout_rows(GraphProfile(lines).layout).collect()))
    assert first == from_scratch
    assert spark.read.parquet(f"{scratch}/a/quarantine").count() > 0


def _deliveries_frame(spark, rows):
    return spark.createDataFrame(rows, "delivery_id bigint, file string, delivered_at timestamp_ntz")


def test_merge_keeps_the_newest_copy_in_any_order(spark, scratch):
    # Made-up deliveries: file a is corrected once, file b arrives once.
    t0 = datetime.datetime(2026, 1, 5, 10, 0)
    deliveries = [(1, "a.nt", t0), (2, "b.nt", t0), (3, "a.nt", t0 + datetime.timedelta(days=3))]
    lines = spark.createDataFrame(
        [
            (1, 1, "<x> <p> <old> ."), (1, 2, "<x> <q> <v> ."), (1, 2, "<x> <q> <v> ."),
            (2, 1, "<y> <p> <w> ."), (2, 2, "<y> <p> <w> ."),
            (3, 1, "<x> <p> <new> ."), (3, 2, "<x> <q> <v> ."),
        ],
        "delivery_id bigint, line_no bigint, line string",
    )

    def run(order, root):
        for ids in order:
            batch = _deliveries_frame(spark, [d for d in deliveries if d[0] in ids])
            delivery_jobs.merge_deliveries(lines.filter(F.col("delivery_id").isin(ids)), batch, root)
        table = delivery_jobs.current_triples(spark, root).select("file", "s", "p", "o")
        return sorted(map(tuple, table.collect()))

    forward = run([[1, 2], [3]], f"{scratch}/f")
    backward = run([[3], [1, 2]], f"{scratch}/b")
    again = run([[1, 2], [3], [3], [1]], f"{scratch}/r")
    assert forward == backward == again
    assert ("a.nt", "<x>", "<p>", "<new>") in forward and ("a.nt", "<x>", "<p>", "<old>") not in forward
    assert forward.count(("b.nt", "<y>", "<p>", "<w>")) == 2


def test_incremental_profile_equals_profile_from_scratch(spark, data_root, scratch):
    lines = load_lines(spark, f"{data_root}/odd/nt_lines.parquet")
    for part in delivery_jobs.arrival_increments(lines, 3):
        delivery_jobs.refresh_profile(parsed_lines(part), scratch)
    stored = delivery_jobs.stored_profile(spark, scratch)
    g = GraphProfile(lines)
    assert sorted(map(tuple, jobs.layout_rows(stored["layout"]).collect())) == sorted(
        map(tuple, jobs.layout_rows(g.layout).collect())
    )
    assert sorted(map(tuple, stored["usage"].collect())) == sorted(map(tuple, g.usage.collect()))
    assert stored["property_sets"].count() == g.property_sets.count()


def test_no_task_writes_a_large_table_alone(spark, scratch):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20k")
    try:
        rows = spark.range(0, 40_000, 1, 8).selectExpr("concat('<s', id, '>') AS s", "'<p>' AS p", "sha2(string(id), 256) AS o")
        g = GraphProfile.from_triples(rows.unionByName(rows.limit(100)))
        written = jobs.write_layout_tables(g, jobs.designed_specs(g), f"{scratch}/tables")
        (table,) = written.tables(spark).values()
        assert table.count() == 40_000
        assert len(table.inputFiles()) > 1
    finally:
        spark.conf.set(setting, before)


def test_tables_are_written_from_the_counted_triples_without_a_shuffle(spark):
    same = '<http://x/a> <http://v/name> "a" .'
    lines = lines_frame(spark, [same, same, "<http://x/a> <http://v/at> <http://x/b> ."])
    g = GraphProfile(lines.union(lines.limit(1)))  # made up: one line is stored twice, one triple is stated twice
    specs = baseline_specs(g.column_names, g.stats)["VP"]
    bag = lambda df: sorted(map(tuple, df.collect()))
    assert bag(g.stored_triples) == bag(g.triples) and g.stored_triples.count() == 3
    assert bag(g.usage) == [("<http://v/at>", 1), ("<http://v/name>", 2)]
    rows = jobs._binary_rows(g, specs)
    assert rows.count() == 2
    for frame in (rows, g.stored_triples):
        assert "partitioning(" not in frame._jdf.queryExecution().executedPlan().toString()


def test_files_of_stored_triples_stay_small(spark):
    rows = spark.range(0, 120_000, 1, 2).selectExpr("concat('<s', id, '>') AS s", "concat('<p', id % 2, '>') AS p", "string(id) AS o")
    g = GraphProfile.from_triples(rows)
    assert len(g.counted_graph.inputFiles()) >= 3
    assert g.stored_graph.count() == 120_000


def test_roundtrip_check_counts_lost_and_foreign_triples(spark, scratch):
    rows = [("<a>", "<p>", "1"), ("<b>", "<p>", "2"), ("<c>", "<p>", "3")]
    written = jobs.write_layout_tables(GraphProfile.from_triples(triples_frame(spark, rows)), [jobs.TableSpec("t", "binary", [ColumnSpec("<p>", "o", False)])], scratch)
    other = GraphProfile.from_triples(triples_frame(spark, rows[:2] + [("<d>", "<p>", "4"), ("<e>", "<p>", "5")]))
    check = jobs.unpivot_roundtrip_check(other, written)
    assert tuple(check.first()) == (4, 3, 2, 1)
    plan = check._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(s" in plan and "Join" not in plan


def test_several_values_are_told_without_grouping_triples_by_subject(campus_profile):
    kinds = campus_profile.value_kinds
    assert dict(map(tuple, kinds.collect())) == {r["p"]: r["multi_valued"] for r in campus_profile.stats.collect()}


def test_parsed_lines_are_stored_in_files_of_few_rows(spark, scratch):
    stored = storage.stage(spark.range(0, 1_000, 1, 1), f"{scratch}/rows", file_rows=300)
    assert stored.count() == 1_000 and len(stored.inputFiles()) == 4


def test_stored_layouts_answer_selective_queries_without_a_shuffle(spark, campus_profile, scratch):
    from test_patterns import EXPECTED

    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    written = jobs.write_baseline_layouts(campus_profile, scratch)
    spark.conf.set(setting, "-1")
    try:
        for (select, pats), rows in EXPECTED.values():
            for name in ("TT", "VP"):
                found = patterns.match_patterns(written[name].store(spark), pats, select)
                assert found.count() == len(rows)
                assert "hashpartitioning(" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
