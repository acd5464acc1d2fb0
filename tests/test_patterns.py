import pytest
from pyspark.sql import functions as F

from helpers import lines_frame, triples_frame
from tabulae.operators.patterns import Pattern, graph_store, join_order, match_bindings, match_patterns
from tabulae.plans import university_queries as uq
from tabulae.plans.graph_profile import GraphProfile
from tabulae.plans.layouts import in_memory_layouts

TYPE = uq.TYPE
U0, U1 = uq.UNIVERSITY_1, "<http://www.univ9.example>"
D0, D1 = uq.DEPARTMENT_0_OF_1, "<http://www.dept1.univ1.example>"


def node(name):
    return f"<http://people.example/{name}>"


# A made-up campus graph small enough to answer the five queries by hand.
GRAPH = {
    U0: [(TYPE, uq.ub("University"))],
    U1: [(TYPE, uq.ub("University"))],
    D0: [(TYPE, uq.ub("Department")), (uq.ub("subOrganizationOf"), U0)],
    D1: [(TYPE, uq.ub("Department")), (uq.ub("subOrganizationOf"), U1)],
    node("g0"): [(TYPE, uq.ub("ResearchGroup")), (uq.ub("subOrganizationOf"), U0)],
    node("c0"): [(TYPE, uq.ub("Course"))],
    node("c1"): [(TYPE, uq.ub("Course"))],
    node("c2"): [(TYPE, uq.ub("Course"))],
    node("f0"): [
        (TYPE, uq.ub("Professor")), (TYPE, uq.ub("Faculty")), (TYPE, uq.ub("Chair")), (uq.ub("worksFor"), D0),
        (uq.ub("name"), '"Ada King"'), (uq.ub("emailAddress"), '"f0@u0"'), (uq.ub("telephone"), '"100"'),
        (uq.ub("teacherOf"), node("c0")), (uq.ub("teacherOf"), node("c1")),
    ],
    node("f1"): [
        (TYPE, uq.ub("Professor")), (TYPE, uq.ub("Faculty")), (uq.ub("worksFor"), D0), (uq.ub("name"), '"Bo"'),
        (uq.ub("emailAddress"), '"f1@u0"'), (uq.ub("teacherOf"), node("c2")),
    ],
    node("f2"): [(TYPE, uq.ub("Professor")), (TYPE, uq.ub("Faculty")), (TYPE, uq.ub("Chair")), (uq.ub("worksFor"), D1)],
    node("s0"): [
        (TYPE, uq.ub("Student")), (TYPE, uq.ub("GraduateStudent")), (uq.ub("memberOf"), D0),
        (uq.ub("undergraduateDegreeFrom"), U0), (uq.ub("advisor"), node("f0")),
        (uq.ub("takesCourse"), node("c0")), (uq.ub("takesCourse"), node("c1")), (uq.ub("takesCourse"), node("c2")),
        (uq.ub("emailAddress"), '"s0@u0"'), (uq.ub("emailAddress"), '"s0_alt@u0"'),
    ],
    node("s1"): [
        (TYPE, uq.ub("Student")), (TYPE, uq.ub("GraduateStudent")), (uq.ub("memberOf"), D0),
        (uq.ub("undergraduateDegreeFrom"), U1), (uq.ub("advisor"), node("f1")), (uq.ub("takesCourse"), node("c0")),
    ],
    node("s2"): [(TYPE, uq.ub("Student")), (uq.ub("memberOf"), D1), (uq.ub("memberOf"), node("g0")), (uq.ub("emailAddress"), '"s2@u1"')],
}

EXPECTED = {
    "q1": (uq.GRADUATE_TRIANGLE, [(node("s0"), U0, D0)]),
    "q2": (uq.PROFESSOR_STAR, [(node("f0"), '"Ada King"', '"f0@u0"', '"100"')]),
    "q3": (uq.STUDENT_SNOWFLAKE, [(node("s0"), D0, '"s0@u0"'), (node("s0"), D0, '"s0_alt@u0"')]),
    "q4": (uq.ADVISOR_COURSE_TRIANGLE, [(node("s0"), node("f0"), node("c0")), (node("s0"), node("f0"), node("c1"))]),
    "q5": (uq.CHAIR_CHAIN, [(node("f0"), D0)]),
}


@pytest.fixture(scope="module")
def campus(spark):
    rows = [(s, p, o) for s, pos in GRAPH.items() for p, o in pos]
    # One repeated line: the triple table keeps it, answers must not.
    rows.append(rows[0])
    g = GraphProfile.from_triples(triples_frame(spark, rows))
    stores = {"G": graph_store(g.graph), **in_memory_layouts(g)}
    return g, stores


@pytest.mark.parametrize("layout", ["G", "TT", "VP", "WPT", "DESIGNED"])
@pytest.mark.parametrize("query", sorted(EXPECTED))
def test_queries_on_every_layout(campus, layout, query):
    _, stores = campus
    (select, pats), expected = EXPECTED[query]
    got = sorted(tuple(r) for r in match_patterns(stores[layout], pats, select).collect())
    assert got == sorted(expected)


@pytest.mark.parametrize("layout", ["G", "TT", "VP", "WPT", "DESIGNED"])
def test_variable_twice_and_unknown_predicate(campus, layout):
    _, stores = campus
    store = stores[layout]
    self_advised = [Pattern("?X", uq.ub("advisor"), "?X")]
    assert match_patterns(store, self_advised, ["?X"]).count() == 0
    unknown = [Pattern("?X", TYPE, uq.ub("Student")), Pattern("?X", uq.ub("shoeSize"), "?V")]
    assert match_patterns(store, unknown, ["?X", "?V"]).count() == 0
    constant_subject = [Pattern(node("s0"), uq.ub("takesCourse"), "?C"), Pattern(node("s0"), uq.ub("advisor"), "?A")]
    assert match_patterns(store, constant_subject, ["?C"]).count() == 3


def test_projection_keeps_duplicates(campus):
    _, stores = campus
    pats = [Pattern("?X", uq.ub("takesCourse"), "?C")]
    assert match_patterns(stores["G"], pats, ["?X"]).count() == 4


def test_variables_differing_only_in_case_and_variable_predicates_answer_alike(campus):
    _, stores = campus
    queries = [
        ([Pattern("?x", TYPE, "?X")], ["?x", "?X"]),
        ([Pattern("?s", "?p", "?o")], ["?s", "?p", "?o"]),
    ]
    for patterns, select in queries:
        answers = [sorted(map(tuple, match_bindings(s, patterns, select).select(F.concat_ws(" ", "binding")).collect())) for s in stores.values()]
        assert answers[0] and all(a == answers[0] for a in answers)


def test_star_on_property_table_needs_no_join(campus):
    _, stores = campus
    select, pats = uq.PROFESSOR_STAR
    plan = match_patterns(stores["WPT"], pats, select)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_constants_choose_what_patterns_read(spark):
    rows = [("<a>", "<p>", "<x>"), ("<a>", "<p>", "<y>"), ("<b>", "<p>", "<z>"), ("<b>", "<q>", "<x>"), ("<c>", "<q>", "<y>"), ("<c>", "<r>", "<p>")]
    g = GraphProfile(lines_frame(spark, [f"{s} {p} {o} ." for s, p, o in rows + rows[:2]]))
    found = lambda *patterns: sorted(map(tuple, g.graph_for([Pattern(*t) for t in patterns]).collect()))
    assert found(("?s", "<p>", "<x>"), ("<b>", "<p>", "?o"), ("?s", "<q>", "?o"), ("?s", "<q>", "<x>")) == sorted([rows[0], *rows[2:5]])
    assert found(("<a>", "<p>", "<y>")) == [rows[1]]
    assert found(("<a>", "<p>", "<y>"), ("?s", "?p", "?o")) == sorted(rows)


def test_joins_begin_where_few_rows_are_expected():
    people = {"": 1000, "x": 1000}
    members = {"": 1000, "x": 1000, "z": 50}
    staff = {"": 3, "x": 3}
    assert join_order([people, members, staff]) == [2, 0, 1]
    # Made up: each of 5 schools has 100 departments and 2000 alumni, so joining alumni by school alone gives 1,000,000 rows.
    schools, parts = {"": 5, "y": 5}, {"": 500, "y": 5, "z": 500}
    alumni, enrolled = {"": 10_000, "x": 10_000, "y": 5}, {"": 20_000, "x": 20_000, "z": 500}
    assert join_order([alumni, enrolled, parts, schools]) == [3, 2, 1, 0]
    assert join_order([{"": 9, "a": 9}, {"": 1, "b": 1}, {"": 99, "b": 9}]) == [1, 2, 0]
