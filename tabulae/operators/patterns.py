"""Basic graph pattern matching over any table layout.

A query is a list of triple patterns; a term starting with '?' is a
variable, any other is an N-Triples term compared as exact text. Answers
follow set semantics on the graph and bag semantics after projection.

Patterns are read from a ``Store``: the triple table, one binary table per
predicate, or property tables. In a property table, the patterns that share
a subject term and a table are answered by one scan with no join; a
multi-valued column is exploded once per pattern, giving every combination.
The scans are then joined on shared variables. The next scan joined is the
one sharing the most variables with the result so far, so no cross product
appears unless the query itself is disconnected; a scan whose variables are
all bound already becomes a semi-join. Scans of stored tables are counted
first, and the next one joined is the one that should leave the fewest rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.sources.storage import unpivot_table

# Solutions that are sent to every task rather than shuffling the scan they are joined with.
SMALL_ROWS = 100_000


@dataclass(frozen=True)
class Pattern:
    s: str
    p: str
    o: str

    def terms(self) -> tuple[str, str, str]:
        return (self.s, self.p, self.o)


def is_variable(term: str) -> bool:
    return term.startswith("?")


def variable_column(term: str) -> str:
    return term[1:]


def query_variables(patterns: Sequence[Pattern]) -> list[str]:
    seen: list[str] = []
    for pat in patterns:
        for t in pat.terms():
            if is_variable(t) and t not in seen:
                seen.append(t)
    return seen


def numbered(patterns: Sequence[Pattern]) -> tuple[list[Pattern], dict[str, str]]:
    """The patterns with variables named ?v0, ?v1, ..., and the new name of each.

    Spark's column names ignore case and variables do not.
    """
    names = {v: f"?v{i}" for i, v in enumerate(query_variables(patterns))}
    return [Pattern(*(names.get(t, t) for t in pat.terms())) for pat in patterns], names


@dataclass(frozen=True)
class Placement:
    """Where a predicate is stored: table, value column and whether it holds arrays."""

    table: str
    column: str
    is_array: bool
    kind: str  # 'triples', 'binary' or 'nary'


class Store:
    """Tables of one layout and where each predicate lives.

    ``stored`` says that the tables are stored files, which are cheap to scan once more:
    queries then count the rows of each scan to choose the order of joins, and look how many
    solutions they have so far before they join the next scan.
    """

    stored = False

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame], placements: Mapping[str, Placement]):
        self.spark = spark
        self.tables = dict(tables)
        self.placements = dict(placements)

    def placement(self, predicate: str) -> Placement | None:
        return self.placements.get(predicate)

    def scan_groups(self, patterns: Sequence[Pattern]) -> list[list[Pattern]]:
        """Patterns grouped into scans: one per (subject term, property table), else one each."""
        groups: dict[tuple, list[Pattern]] = {}
        for i, pat in enumerate(patterns):
            place = None if is_variable(pat.p) else self.placement(pat.p)
            key = (pat.s, place.table) if place is not None and place.kind == "nary" else ("single", i)
            groups.setdefault(key, []).append(pat)
        return list(groups.values())

    def scan(self, group: Sequence[Pattern]) -> DataFrame:
        first = group[0]
        if is_variable(first.p):
            return self._triple_scan(first)
        place = self.placement(first.p)
        if place is None:
            return self._empty(group)
        if place.kind == "triples":
            return self._triple_scan(first)
        if place.kind == "binary":
            return self._binary_scan(first, place)
        return self._property_scan(group)

    # Scans ------------------------------------------------------------
    def _empty(self, group: Sequence[Pattern]) -> DataFrame:
        names = [variable_column(v) for v in query_variables(group)]
        schema = ", ".join(f"`{n}` string" for n in names) or "`_` string"
        return self.spark.createDataFrame([], schema).select(*names)

    def _triple_scan(self, pat: Pattern) -> DataFrame:
        place = None if is_variable(pat.p) else self.placement(pat.p)
        table = self.tables[place.table] if place else self._every_triple()
        return bind_columns(table, {"s": pat.s, "p": pat.p, "o": pat.o})

    def _triple_table(self) -> str | None:
        for place in self.placements.values():
            if place.kind == "triples":
                return place.table
        return None

    def _every_triple(self) -> DataFrame:
        """(s, p, o) of the whole layout: its triple table, or its other tables turned back into triples."""
        if name := self._triple_table():
            return self.tables[name]
        columns: dict[str, dict[str, tuple[str, bool]]] = {}
        for predicate, place in self.placements.items():
            columns.setdefault(place.table, {})[place.column] = (predicate, place.is_array)
        return reduce(DataFrame.unionByName, [unpivot_table(self.tables[t], c) for t, c in columns.items()])

    def _binary_scan(self, pat: Pattern, place: Placement) -> DataFrame:
        table = self.tables[place.table]
        return bind_columns(table, {"s": pat.s, place.column: pat.o})

    def _property_scan(self, group: Sequence[Pattern]) -> DataFrame:
        place0 = self.placement(group[0].p)
        df = self.tables[place0.table]
        conds: list[Column] = []
        bound: dict[str, str] = {}
        subject = group[0].s
        if is_variable(subject):
            bound[subject] = "s"
        else:
            conds.append(F.col("s") == subject)
        explodes: list[tuple[str, str]] = []
        for pat in group:
            place = self.placement(pat.p)
            col = F.col(place.column)
            if is_variable(pat.o):
                conds.append(col.isNotNull())
                explodes.append((pat.o, place.column))
            elif place.is_array:
                conds.append(F.array_contains(col, pat.o))
            else:
                conds.append(col == pat.o)
        if conds:
            df = df.filter(_all(conds))
        equal: list[Column] = []
        for i, (var, column) in enumerate(explodes):
            place_is_array = self._column_is_array(place0.table, column)
            alias = f"__v{i}"
            value = F.col(column)
            df = df.withColumn(alias, F.explode(value) if place_is_array else value)
            if var in bound:
                equal.append(F.col(alias) == F.col(bound[var]))
            else:
                bound[var] = alias
        if equal:
            df = df.filter(_all(equal))
        return df.select(*[F.col(c).alias(variable_column(v)) for v, c in bound.items()])

    def _column_is_array(self, table: str, column: str) -> bool:
        for place in self.placements.values():
            if place.table == table and place.column == column:
                return place.is_array
        return False


def _all(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def bind_columns(table: DataFrame, terms: Mapping[str, str]) -> DataFrame:
    """Filter a table on constant terms and name its variable columns.

    ``terms`` maps a column to a term; a variable used in two columns
    becomes an equality between them.
    """
    conds: list[Column] = []
    bound: dict[str, str] = {}
    for column, term in terms.items():
        if is_variable(term):
            if term in bound:
                conds.append(F.col(column) == F.col(bound[term]))
            else:
                bound[term] = column
        else:
            conds.append(F.col(column) == term)
    df = table.filter(_all(conds)) if conds else table
    return df.select(*[F.col(c).alias(variable_column(v)) for v, c in bound.items()])


def _constants(group: Sequence[Pattern]) -> int:
    return sum(1 for pat in group for t in (pat.s, pat.o) if not is_variable(t))


def has_few_rows(df: DataFrame) -> bool:
    """Whether a frame has at most SMALL_ROWS rows; no task produces more than that to find out."""
    return df.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS


def scan_sizes(frames: Sequence[DataFrame]) -> list[dict[str, int]]:
    """For each frame, its number of rows as ``""`` and about how many values each column has, all from one job."""
    parts = []
    for i, df in enumerate(frames):
        values = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.approx_count_distinct(c))]) if df.columns else F.create_map().cast("map<string,bigint>")
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"), values.alias("n_values")).select(F.lit(i).alias("i"), "n_rows", "n_values"))
    rows = reduce(DataFrame.unionByName, parts).collect()
    return [{"": r["n_rows"], **r["n_values"]} for r in sorted(rows, key=lambda r: r["i"])]


def join_order(sizes: Sequence[Mapping[str, int]]) -> list[int]:
    """Smallest frame first, then always the connected frame that should leave the fewest rows.

    Two frames match in about the product of their rows, divided for each shared
    variable by the number of its values in the frame that has more of them.
    """
    remaining = list(range(len(sizes)))
    order = [min(remaining, key=lambda i: sizes[i][""])]
    remaining.remove(order[0])
    have = dict(sizes[order[0]])

    def left(i: int) -> float:
        rows = have[""] * sizes[i][""]
        for v in (have.keys() & sizes[i].keys()) - {""}:
            rows /= max(have[v], sizes[i][v], 1)
        return rows

    while remaining:
        best = min(remaining, key=lambda i: (len(have.keys() & sizes[i].keys()) == 1, left(i), sizes[i][""]))
        n_rows = left(best)
        remaining.remove(best)
        order.append(best)
        have = {v: min(have.get(v, n), sizes[best].get(v, n)) for v, n in (have | sizes[best]).items()} | {"": n_rows}
    return order


def join_scans(scans: Sequence[tuple[DataFrame, list[str], int]], few: Callable[[DataFrame], bool] = lambda df: False, order: Sequence[int] = ()) -> DataFrame:
    """Join scans on shared variables, most-connected first.

    Each scan is (frame, variable columns, number of constants). The first
    frame is the most constrained; each next frame shares the most
    variables with the result so far, unless ``order`` lists the scans' numbers
    in the order of joins. A frame adding no new variable is a
    semi-join; a frame sharing none (a disconnected query) is a cross
    product, which the query itself asks for.

    While ``few`` finds the result small, it is broadcast to the next frame, which
    then isn't shuffled. No frame repeats a row, so that join also does for a semi-join.
    """
    remaining = list(range(len(scans)))
    start = order[0] if order else max(remaining, key=lambda i: (scans[i][2], -i))
    remaining.remove(start)
    result, have = scans[start][0], set(scans[start][1])
    small = True
    while remaining:
        small = small and few(result)
        best = order[-len(remaining)] if order else max(remaining, key=lambda i: (len(have & set(scans[i][1])), scans[i][2], -i))
        remaining.remove(best)
        frame, names, _ = scans[best]
        shared = sorted(have & set(names))
        if not shared:
            result = result.crossJoin(frame)
        elif small:
            result = frame.join(F.broadcast(result), shared)
        elif set(names) <= have:
            result = result.join(frame, shared, "left_semi")
        else:
            result = result.join(frame, shared, "inner")
        have |= set(names)
    return result


def _solutions(store: Store, patterns: Sequence[Pattern], select: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """Every solution, and the column of each selected variable."""
    if not patterns:
        raise ValueError("a query needs at least one pattern")
    patterns, names = numbered(patterns)
    scans = []
    for group in store.scan_groups(patterns):
        columns = [variable_column(v) for v in query_variables(group)]
        scans.append((store.scan(group), columns, _constants(group)))
    if store.stored and len(scans) > 1:
        solutions = join_scans(scans, has_few_rows, join_order(scan_sizes([frame for frame, _, _ in scans])))
    else:
        solutions = join_scans(scans)
    return solutions, [F.col(variable_column(names[v])) for v in select]


def match_patterns(store: Store, patterns: Sequence[Pattern], select: Sequence[str]) -> DataFrame:
    """Bindings of ``select`` (variables with '?') for every solution, duplicates kept."""
    solutions, columns = _solutions(store, patterns, select)
    return solutions.select(*[c.alias(variable_column(v)) for c, v in zip(columns, select)])


def match_bindings(store: Store, patterns: Sequence[Pattern], select: Sequence[str]) -> DataFrame:
    """The same as one array ``binding`` per solution, in the order of ``select``."""
    solutions, columns = _solutions(store, patterns, select)
    return solutions.select(F.array(*columns).alias("binding"))


def graph_store(graph: DataFrame) -> Store:
    """A store answering every pattern from one (s, p, o) table of distinct triples."""
    return _TripleStore(graph.sparkSession, {"triples": graph}, {})


class _TripleStore(Store):
    def placement(self, predicate: str) -> Placement | None:
        return Placement("triples", "o", False, "triples")

    def _triple_table(self) -> str:
        return "triples"
