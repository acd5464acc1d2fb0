from pyspark.sql import functions as F

from helpers import lines_frame, triples_frame
from tabulae.functions import terms
from tabulae.operators import naming, reports
from tabulae.sources import ntriples

# Made-up N-Triples lines covering the grammar's edge cases.
CASES = [
    ('<a> <p> <b> .', "<b>"),
    ('<a> <p> "Ada King" .', '"Ada King"'),
    ('<a> <has_part> <part_1> .', "<part_1>"),
    ("_:b0 <p> _:b1.", "_:b1"),
    ('<a> <p> "a"@en .', '"a"@en'),
    ('<a> <p> "7"^^<int> .', '"7"^^<int>'),
    ('<a> <p> "say \\"hi\\" . # x" . # note', '"say \\"hi\\" . # x"'),
    ("<a> <p> <b>", "<b>"),
    ("  <a>\t<p>   <b> .  ", "<b>"),
]
SKIPPED = ["# comment", "", "   ", "  # indented comment"]
MALFORMED = ["<a> <p> .", "<a> <p> \"cut off", "a b c .", "<a> _:p <b> ."]


def test_objects_keep_their_exact_text(spark):
    lines = lines_frame(spark, [line for line, _ in CASES])
    got = {r["line_no"]: r["o"] for r in ntriples.read_triples(lines).collect()}
    assert got == {i + 1: o for i, (_, o) in enumerate(CASES)}


def test_blank_and_comment_lines_are_skipped_and_others_quarantined(spark):
    lines = lines_frame(spark, SKIPPED + MALFORMED + ["<a> <p> <b> ."])
    status = {r["line_no"]: r["status"] for r in ntriples.classify_lines(lines).collect()}
    assert [status[i + 1] for i in range(len(SKIPPED))] == ["skipped"] * len(SKIPPED)
    assert [status[len(SKIPPED) + i + 1] for i in range(len(MALFORMED))] == ["malformed"] * len(MALFORMED)
    bad = ntriples.malformed_lines(lines).orderBy("line_no").select("line").collect()
    assert [r["line"] for r in bad] == MALFORMED


def test_copies_of_a_line_count_once_but_repeated_triples_count(spark):
    rows = [(1, 1, "<a> <p> <b> ."), (1, 1, "<a> <p> <b> ."), (1, 2, "<a> <p> <b> ."), (2, 1, "<a> <p> <b> .")]
    lines = spark.createDataFrame(rows, "delivery_id bigint, line_no bigint, line string")
    assert ntriples.read_triples(lines).count() == 3
    assert ntriples.graph(lines).count() == 1


def test_line_status_counts_add_up(spark):
    lines = lines_frame(spark, SKIPPED + MALFORMED + [c for c, _ in CASES])
    row = ntriples.line_status_counts(lines).first()
    assert row["lines_received"] == row["n_triples"] + row["n_skipped"] + row["n_malformed"]
    assert (row["n_triples"], row["n_skipped"], row["n_malformed"]) == (len(CASES), len(SKIPPED), len(MALFORMED))


def test_terms_functions_classify_objects(spark):
    from tabulae.functions.terms import is_valid_xsd_date, literal_language, term_kind

    df = spark.createDataFrame(
        [("<x>",), ("_:b",), ('"a"',), ('"a"@en-GB',), ('"2024-02-29"^^<d>',)], "o string"
    )
    kinds = [r[0] for r in df.select(term_kind(F.col("o"))).collect()]
    assert kinds == ["iri", "blank", "plain", "tagged", "typed"]
    assert [r[0] for r in df.select(literal_language(F.col("o"))).collect()][3] == "en-GB"
    dates = spark.createDataFrame(
        [("2024-02-29",), ("2023-02-29",), ("2024-02-30",), ("fall 2024",), ("",), ("2024-01-05Z",), ("2024-01-05+02:00",)],
        "d string",
    )
    assert [r[0] for r in dates.select(is_valid_xsd_date(F.col("d"))).collect()] == [
        True, False, False, False, False, True, True,
    ]


def test_only_a_newline_ends_a_line(spark):
    breaks = ["\r", "\u0085", "\u2028"]
    lines = lines_frame(spark, [f"<a> <p> <b> . # note{b}" for b in breaks] + [f"# one{b}two" for b in breaks])
    got = [(r["status"], r["o"]) for r in ntriples.classify_lines(lines).orderBy("line_no").collect()]
    assert got == [("triple", "<b>")] * 3 + [("skipped", None)] * 3


def test_literals_are_read_from_their_closing_quote(spark):
    long = '"' + "x" * 100_000 + '"^^' + terms.XSD_DATE
    objects = ['"a"^^<t"u>', '"say \\"hi\\""@en', long]
    rows = triples_frame(spark, [("<s>", "<p>", o) for o in objects])
    kinds = {r["o"]: r["k"] for r in rows.select("o", terms.term_kind(F.col("o")).alias("k")).collect()}
    assert [kinds[o] for o in objects] == ["typed", "tagged", "typed"]
    assert [len(r["lexical"]) for r in reports.invalid_typed_literals(rows).collect()] == [100_000]


def test_recasing_a_language_tag_changes_no_count(spark):
    for tags in (("en", "EN"), ("en", "en")):
        rows = triples_frame(spark, {("<s>", "<p>", f'"a"@{t}') for t in tags} | {("<s>", "<p>", '"b"@en')})
        assert [r["n_literals"] for r in reports.language_tag_profile(rows).collect()] == [2]


def test_long_namespace_lists_resolve_in_order(spark):
    rows = [(i, f"p{i}", f"http://n{i}.example/") for i in range(6000)] + [(6000, "late", "http://n7.example/x#")]
    namespaces = spark.createDataFrame(rows, "priority int, prefix string, namespace string")
    predicates = spark.createDataFrame([("<http://n7.example/x#name>",), ("<urn:other>",)], "p string")
    got = {r["p"]: (r["prefix"], r["short_name"]) for r in naming.predicate_prefixed_names(predicates, namespaces).collect()}
    assert got == {"<http://n7.example/x#name>": ("p7", "name"), "<urn:other>": ("", "urn:other")}
