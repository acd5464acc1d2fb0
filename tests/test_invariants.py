"""Properties that hold for any graph, checked on generated histograms."""

from fractions import Fraction
from itertools import chain

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import triples_frame
from tabulae.plans.graph_profile import GraphProfile

PREDICATES = "abcdef"
histograms = st.lists(
    st.tuples(st.frozensets(st.sampled_from(PREDICATES), min_size=1, max_size=4), st.integers(1, 6)),
    min_size=1,
    max_size=6,
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(hist):
    rows, n = [], 0
    for props, count in hist:
        for _ in range(count):
            n += 1
            rows += [(f"<s{n}>", f"<{p}>", "<v>") for p in sorted(props)]
    return rows


def _subject_sets(hist):
    return list(chain.from_iterable([frozenset(props)] * count for props, count in hist))


def _reference_layout(hist, max_null_pct):
    """Plain-Python statement of the layout rules, for comparison."""
    subjects = _subject_sets(hist)
    usage = {p: sum(1 for s in subjects if p in s) for p in PREDICATES if any(p in s for s in subjects)}
    observed = set(subjects)
    contained = {c: sum(1 for s in subjects if c <= s) for c in observed}
    total = sum(contained.values())
    clusters = sorted(
        (c for c in observed if len(c) > 1 and 100 * contained[c] > total),
        key=lambda c: (-contained[c], " ".join(f"<{p}>" for p in sorted(c))),
    )

    def over(props, strict_below=False):
        top = max(usage[p] for p in props)
        gap = sum(top - usage[p] for p in props)
        lhs, rhs = 100 * gap, Fraction(max_null_pct) * (len(props) + 1) * top
        return lhs >= rhs if strict_below else lhs > rhs

    tables = []
    clustered = set().union(*clusters) if clusters else set()
    for p in sorted(set(usage) - clustered, key=lambda p: f"<{p}>"):
        tables.append(("unclustered", (p,)))
    isolated = [
        c for c in clusters
        if all(sum(1 for d in clusters if p in d) == 1 for p in c) and (max_null_pct is None or not over(c, True))
    ]
    for c in sorted(isolated, key=lambda c: " ".join(f"<{p}>" for p in sorted(c))):
        tables.append(("isolated", tuple(sorted(c))))
    placed = set()
    for c in [c for c in clusters if c not in isolated]:
        remaining = sorted((p for p in c if p not in placed), key=lambda p: (usage[p], f"<{p}>"), reverse=True)
        while max_null_pct is not None and len(remaining) > 1 and over(remaining):
            remaining.pop()
        if remaining:
            placed |= set(remaining)
            tables.append(("greedy", tuple(sorted(remaining))))
    residual_preds = set().union(*[c for c in clusters if c not in isolated]) if clusters else set()
    for p in sorted(residual_preds - placed, key=lambda p: f"<{p}>"):
        tables.append(("evicted", (p,)))
    return tables


@SETTINGS
@given(hist=histograms, bound=st.sampled_from([None, 30, 10]))
def test_layout_follows_the_rules(spark, hist, bound):
    g = GraphProfile.from_triples(triples_frame(spark, _rows(hist)), max_null_pct=bound)
    got = [(r["origin"], tuple(p.strip("<>") for p in r["props"])) for r in g.layout.orderBy("position").collect()]
    assert got == _reference_layout(hist, bound)
    placed = sorted(p for _, props in got for p in props)
    assert placed == sorted(set(placed)) == sorted({p for props, _ in hist for p in props})


@SETTINGS
@given(hist=histograms)
def test_containment_and_support(spark, hist):
    g = GraphProfile.from_triples(triples_frame(spark, _rows(hist)))
    subjects = _subject_sets(hist)
    got = {frozenset(p.strip("<>") for p in r["props"]): (r["exact_count"], r["contained_count"]) for r in g.containment.collect()}
    assert got == {c: (subjects.count(c), sum(1 for s in subjects if c <= s)) for c in set(subjects)}
    from tabulae.operators.profile import cluster_support

    assert abs(sum(r["support"] for r in cluster_support(g.containment).collect()) - 100) < 1e-9


def test_partitioning_changes_nothing(spark):
    rows = _rows([(frozenset("ab"), 5), (frozenset("abc"), 2), (frozenset("de"), 4), (frozenset("f"), 1)])
    one = GraphProfile.from_triples(triples_frame(spark, rows).coalesce(1))
    many = GraphProfile.from_triples(triples_frame(spark, list(reversed(rows))).repartition(7))
    as_set = lambda df: sorted(map(tuple, df.collect()))
    assert as_set(one.layout) == as_set(many.layout)
