import pytest
from pyspark.sql import functions as F

from helpers import histogram_triples, layout_text, triples_frame
from tabulae.operators import design, profile
from tabulae.plans.graph_profile import GraphProfile

MAIN = "a b ×10; a b c ×1; a b d e ×4; x y ×5; z ×2"

LAYOUT_CASES = [
    (MAIN, 1, None, "unclustered:z; isolated:x y; greedy:a b; greedy:d e; greedy:c"),
    (MAIN, 4, None, "unclustered:c; unclustered:z; isolated:x y; greedy:a b; greedy:d e"),
    ("a b ×99; c d ×1", 1, None, "unclustered:c; unclustered:d; isolated:a b"),
    ("a b ×5; b c ×4; a c ×3", 1, None, "greedy:a b; greedy:c"),
    ("a b ×3; a c ×3", 1, None, "greedy:a b; greedy:c"),
    ("a ×9; a b ×1", 1, 30, "greedy:a b"),
    ("a ×19; a b ×1", 1, 30, "greedy:a; evicted:b"),
    ("a ×19; a b ×1", 1, None, "isolated:a b"),
    ("a ×40; a b ×2; b c ×1", 1, 30, "greedy:a; greedy:b c"),
]


def profile_of(spark, spec, **params):
    return GraphProfile.from_triples(triples_frame(spark, histogram_triples(spec)), **params)


@pytest.mark.parametrize("spec,min_support,max_null_pct,expected", LAYOUT_CASES)
def test_layouts(spark, spec, min_support, max_null_pct, expected):
    g = profile_of(spark, spec, min_support=min_support, max_null_pct=max_null_pct)
    assert layout_text(g.layout) == expected


def test_main_profile(spark):
    g = profile_of(spark, MAIN)
    usage = {r["p"]: r["usage"] for r in g.usage.collect()}
    assert usage == {"<a>": 15, "<b>": 15, "<c>": 1, "<d>": 4, "<e>": 4, "<x>": 5, "<y>": 5, "<z>": 2}
    assert profile.support_total(g.containment).first()["total"] == 27
    rows = {
        " ".join(p.strip("<>") for p in r["props"]): (r["exact_count"], r["contained_count"])
        for r in g.containment.collect()
    }
    assert rows == {"a b": (10, 15), "x y": (5, 5), "a b d e": (4, 4), "z": (2, 2), "a b c": (1, 1)}
    ranked = [(r["rank"], " ".join(p.strip("<>") for p in r["props"]), round(r["support"], 4)) for r in g.clusters.orderBy("rank").collect()]
    assert ranked == [(1, "a b", 55.5556), (2, "x y", 18.5185), (3, "a b d e", 14.8148), (4, "a b c", 3.7037)]
    ratios = {
        " ".join(p.strip("<>") for p in r["props"]): round(100 * r["null_ratio"], 4)
        for r in design.cluster_null_stats(g.clusters, g.usage).collect()
    }
    assert ratios == {"a b": 0.0, "x y": 0.0, "a b d e": 29.3333, "a b c": 23.3333}


def test_names_of_tables(spark):
    g = profile_of(spark, MAIN)
    rows = g.layout.orderBy("position").collect()
    assert [(r["position"], r["table_name"], r["kind"]) for r in rows] == [
        (1, "vp_z", "binary"),
        (2, "pt_0", "nary"),
        (3, "pt_1", "nary"),
        (4, "pt_2", "nary"),
        (5, "vp_c", "binary"),
    ]


def test_empty_input_gives_empty_layout(spark):
    g = GraphProfile.from_triples(triples_frame(spark, []))
    layout = g.layout
    assert layout.count() == 0
    assert layout.columns == ["position", "table_name", "kind", "origin", "props"]


def test_min_support_must_be_positive(spark):
    with pytest.raises(ValueError):
        profile_of(spark, MAIN, min_support=0).clusters


# The recorded university layout: an invented histogram over the univ-bench
# vocabulary that yields three n-ary and eight binary tables.
UNIV = "http://www.lehigh.edu/~zhp2/2004/0401/univ-bench.owl#"
STUDENT = "type name emailAddress telephone memberOf takesCourse"
FACULTY = "type name emailAddress telephone worksFor teacherOf undergraduateDegreeFrom mastersDegreeFrom doctoralDegreeFrom"
UNIVERSITY_HISTOGRAM = "; ".join(
    [
        "type ×50",
        "type name ×160",
        "type name publicationAuthor ×600",
        f"{STUDENT} ×470",
        f"{STUDENT} advisor ×120",
        f"{STUDENT} advisor undergraduateDegreeFrom ×150",
        f"{STUDENT} advisor undergraduateDegreeFrom teachingAssistantOf ×40",
        f"{FACULTY} ×15",
        f"{FACULTY} researchInterest ×43",
        f"{FACULTY} researchInterest headOf ×2",
        "type subOrganizationOf ×20",
        "type name subOrganizationOf ×2",
        "type imports ×2",
    ]
)


def _full_iri(p):
    if p == "type":
        return "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
    if p == "imports":
        return "<http://www.w3.org/2002/07/owl#imports>"
    return f"<{UNIV}{p}>"


def test_recorded_university_layout(spark):
    rows = histogram_triples(UNIVERSITY_HISTOGRAM, iri=_full_iri)
    g = GraphProfile.from_triples(triples_frame(spark, rows))
    assert g.containment.agg(F.sum("contained_count")).first()[0] == 5329
    local = lambda p: p.strip("<>").split("#")[-1]
    layout = g.layout.orderBy("position").collect()
    nary = [sorted(local(p) for p in r["props"]) for r in layout if r["kind"] == "nary"]
    binary = [local(r["props"][0]) for r in layout if r["kind"] == "binary"]
    assert nary == [
        ["name", "type"],
        ["emailAddress", "memberOf", "takesCourse", "telephone"],
        ["doctoralDegreeFrom", "mastersDegreeFrom", "teacherOf", "worksFor"],
    ]
    assert binary == [
        "headOf", "researchInterest", "subOrganizationOf", "teachingAssistantOf",
        "imports", "publicationAuthor", "advisor", "undergraduateDegreeFrom",
    ]
