"""Table layouts as specifications, and stores that serve patterns from them.

Four layouts are compared: ``TT`` (one triple table), ``VP`` (a binary
table per predicate), ``WPT`` (one property table of all predicates) and
``DESIGNED`` (the designed layout). A specification is schema-sized: one
entry per predicate, collected once so Spark can be given column names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.operators.patterns import Placement, Store
from tabulae.operators.tables import property_table

TRIPLE_TABLE = "triples"
COPY_NUMBER = "copy_no"
WIDE_TABLE = "wpt"
LAYOUT_NAMES = ("TT", "VP", "WPT", "DESIGNED")


@dataclass
class ColumnSpec:
    predicate: str
    column: str
    is_array: bool


@dataclass
class TableSpec:
    name: str
    kind: str  # 'triples', 'binary' or 'nary'
    columns: list[ColumnSpec] = field(default_factory=list)

    @property
    def value_columns(self) -> int:
        return 1 if self.kind == "binary" else len(self.columns)


def _predicate_rows(column_names: DataFrame, stats: DataFrame) -> DataFrame:
    """``stats`` need only p and multi_valued."""
    return column_names.join(stats.select("p", "multi_valued"), "p")


def designed_spec(layout: DataFrame, column_names: DataFrame, stats: DataFrame) -> list[TableSpec]:
    """Specification of a designed layout, ordered by position."""
    rows = (
        layout.select("position", "table_name", "kind", F.posexplode("props").alias("i", "p"))
        .join(_predicate_rows(column_names, stats), "p")
        .orderBy("position", "i")
        .collect()
    )
    tables: dict[str, TableSpec] = {}
    for r in rows:
        spec = tables.setdefault(r["table_name"], TableSpec(r["table_name"], r["kind"]))
        column = "o" if r["kind"] == "binary" else r["column_name"]
        spec.columns.append(ColumnSpec(r["p"], column, bool(r["multi_valued"]) and r["kind"] != "binary"))
    return list(tables.values())


def baseline_specs(column_names: DataFrame, stats: DataFrame) -> dict[str, list[TableSpec]]:
    """Specifications of the TT, VP and WPT layouts."""
    rows = _predicate_rows(column_names, stats).orderBy("p").collect()
    vp = [TableSpec(f"vp_{r['column_name']}", "binary", [ColumnSpec(r["p"], "o", False)]) for r in rows]
    wide = TableSpec(WIDE_TABLE, "nary", [ColumnSpec(r["p"], r["column_name"], bool(r["multi_valued"])) for r in rows])
    return {"TT": [TableSpec(TRIPLE_TABLE, "triples")], "VP": vp, "WPT": [wide]}


def build_table(graph: DataFrame, triples: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of one table of a layout, built from the distinct triples G.

    The triple table is the exception: it stores the bag ``triples``.
    """
    if spec.kind == "triples":
        return triples.select("s", "p", "o")
    if spec.kind == "binary":
        return graph.filter(F.col("p") == spec.columns[0].predicate).select("s", "o")
    columns = {c.predicate: c.column for c in spec.columns}
    scalar = [c.predicate for c in spec.columns if not c.is_array]
    return property_table(graph, columns, scalar)


def store_for(spark: SparkSession, specs: list[TableSpec], tables: dict[str, DataFrame]) -> Store:
    """A pattern store over the given tables of one layout."""
    placements: dict[str, Placement] = {}
    for spec in specs:
        for c in spec.columns:
            placements[c.predicate] = Placement(spec.name, c.column, c.is_array, spec.kind)
    if any(spec.kind == "triples" for spec in specs):
        return _TripleTableStore(spark, tables, placements)
    return Store(spark, tables, placements)


class _TripleTableStore(Store):
    """Every predicate, known or not, is read from the one triple table.

    The triple table stores the bag of parsed triples, and every other layout
    distinct ones. For the same answers, scans read only the first copy of each
    triple where the table numbers them, which needs no shuffle, and otherwise
    keep distinct matches.
    """

    def __init__(self, spark, tables, placements):
        super().__init__(spark, tables, placements)
        self._numbered = COPY_NUMBER in self.tables[TRIPLE_TABLE].columns
        if self._numbered:
            self.tables[TRIPLE_TABLE] = self.tables[TRIPLE_TABLE].filter(F.col(COPY_NUMBER) == 1)

    def placement(self, predicate):
        return Placement(TRIPLE_TABLE, "o", False, "triples")

    def _triple_table(self) -> str:
        return TRIPLE_TABLE

    def _triple_scan(self, pat):
        found = super()._triple_scan(pat)
        return found if self._numbered else found.distinct()


def in_memory_store(spark: SparkSession, graph: DataFrame, specs: list[TableSpec]) -> Store:
    """A store whose tables are plans over G, not stored datasets."""
    tables = {spec.name: build_table(graph, graph, spec) for spec in specs}
    return store_for(spark, specs, tables)


def in_memory_layouts(g) -> dict[str, Store]:
    """Stores for the four layouts of a GraphProfile, built as plans over its triples."""
    spark = g.spark
    specs = baseline_specs(g.column_names, g.stats)
    specs["DESIGNED"] = designed_spec(g.layout, g.column_names, g.stats)
    stores = {}
    for name, layout_specs in specs.items():
        tables = {spec.name: build_table(g.graph, g.triples, spec) for spec in layout_specs}
        stores[name] = store_for(spark, layout_specs, tables)
    return stores
