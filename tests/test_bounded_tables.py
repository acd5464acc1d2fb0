"""Tables of a skewed graph: no oversized rows, no lost triple, and the same again on a second run."""

from helpers import triples_frame
from tabulae.plans.bounded_tables import load_bounded_tables
from tabulae.plans.graph_profile import GraphProfile
from tabulae.sources import databases


def test_oversized_predicates_get_tables_of_their_own(spark, scratch):
    # Every subject has a, b and c; d and e go together. One subject has many b, and one a long e.
    rows = [(f"<s{i}>", p, f'"{i}"') for i in range(20) for p in ("<a>", "<b>", "<c>")]
    rows += [(f"<t{i}>", p, '"é"') for i in range(20) for p in ("<d>", "<e>")]
    rows += [("<s3>", "<b>", f'"more {i}"') for i in range(20)] + [("<t3>", "<e>", '"' + "é" * 60 + '"'), ("<t4>", "<z>", '"1"')]
    graph = triples_frame(spark, rows + rows[:3])
    runs = []
    for _ in range(2):
        report = load_bounded_tables(GraphProfile.from_triples(graph, max_null_pct=30), scratch, max_row_bytes=100).collect()
        tables, described = databases.load(spark, scratch, "bounded")
        back = set()
        for name, table in tables.items():
            predicate = dict(described[name])
            for r in table.collect():
                cells = {predicate[c]: v for c, v in r.asDict().items() if c != "s" and v is not None}
                back |= {(r["s"], p, o) for p, v in cells.items() for o in (v if isinstance(v, list) else [v])}
        assert back == set(rows)
        runs.append({tuple(r) for r in report})
    assert runs[0] == runs[1] == {
        ("pt_0", "nary", "<a> <c>", 20, 0, 8), ("vp_b", "binary", "<b>", 40, 0, 9), ("vp_d", "binary", "<d>", 20, 0, 4),
        ("vp_e", "binary", "<e>", 21, 0, 122), ("vp_z", "binary", "<z>", 1, 0, 3),
    }
