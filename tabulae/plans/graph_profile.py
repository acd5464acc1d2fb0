"""Lazily built views of one graph, shared by the queries and jobs.

``GraphProfile`` holds DataFrame definitions. The large views (lines,
triples, per-subject sets) stay plans. The small profile results that the
layout design reads many times over (usage, set counts, clusters,
statistics, layout) are written to the shared checkpoint folder once
computed: that cuts their lineage, so each later plan reads a few stored
rows instead of re-planning the whole profile in every branch, and a lost
executor never forces the profile to be rebuilt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.operators import design, naming, profile
from tabulae.operators.patterns import Pattern, is_variable
from tabulae.plans.layouts import COPY_NUMBER
from tabulae.session import run_folder
from tabulae.sources import ntriples

# Lines whose triples one file holds, about. Readers put files together by size, where opening
# one counts as 4 MB: files of this many rows, a few hundred kB, keep a reader's task below two
# million triples however large the graph, so that it can sort or group them in little memory.
TASK_ROWS = 50_000


class GraphProfile:
    """Triples, profile and layout of the graph in a table of delivered lines."""

    def __init__(
        self,
        lines: DataFrame | None = None,
        min_support: float = 1,
        max_null_pct: float | None = None,
        parsed: DataFrame | None = None,
        usage: DataFrame | None = None,
        property_sets: DataFrame | None = None,
        set_counts: DataFrame | None = None,
        stats: DataFrame | None = None,
        materialize: bool = True,
    ):
        """``lines`` are delivered lines; ``parsed`` may replace them with lines
        already parsed into delivery_id, line_no, s, p, o (for example a
        staged parse). A stored ``usage`` with ``property_sets`` or ``set_counts``
        is enough to design a layout without any lines; ``stats`` says which of
        its columns hold arrays."""
        source = next((df for df in (lines, parsed, usage) if df is not None), None)
        if source is None or (lines is None and parsed is None and property_sets is None and set_counts is None):
            raise ValueError("give lines, parsed lines, or usage with property sets or their counts")
        self.lines = lines
        self._parsed_input = parsed
        given = {"usage": usage, "property_sets": property_sets, "set_counts": set_counts, "stats": stats}
        self.__dict__.update({name: df for name, df in given.items() if df is not None})
        self.spark: SparkSession = source.sparkSession
        self.min_support = min_support
        self.max_null_pct = max_null_pct
        self.materialize = materialize
        self._store: str | None = None
        self._kept = 0

    def _keep(self, df: DataFrame) -> DataFrame:
        """Store a small result in the checkpoint folder so later plans read it back.

        One write job per result; the stored copy survives executor loss and
        ends the lineage of everything built on it.
        """
        if not self.materialize:
            return df
        if self._store is None:
            self._store = run_folder(self.spark, "profile")
        self._kept += 1
        path = f"{self._store}/{self._kept}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, **params) -> GraphProfile:
        return cls(ntriples.load_lines(spark, f"{data_dir}/nt_lines.parquet"), **params)

    @classmethod
    def from_triples(cls, triples: DataFrame, **params) -> GraphProfile:
        """A profile over (s, p, o) rows, each counted as one delivered line."""
        key = [F.lit(0).cast("bigint").alias("delivery_id"), F.monotonically_increasing_id().alias("line_no")]
        return cls(parsed=triples.select(*key, "s", "p", "o"), **params)

    def with_params(self, **params) -> GraphProfile:
        merged = {
            "min_support": self.min_support,
            "max_null_pct": self.max_null_pct,
            "materialize": self.materialize,
            **params,
        }
        return GraphProfile(self.lines, parsed=self._parsed_input, **merged)

    # Triples -----------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        """Parsed lines, copies of a line not yet removed: delivery_id, line_no, s, p, o."""
        if self._parsed_input is not None:
            return self._parsed_input.select("delivery_id", "line_no", "s", "p", "o")
        return ntriples.parsed_lines(self.lines)

    @cached_property
    def keyed_triples(self) -> DataFrame:
        """T with its line key: delivery_id, line_no, s, p, o."""
        return self.parsed.distinct()

    @cached_property
    def triples(self) -> DataFrame:
        """T: the bag of parsed triples."""
        return self.keyed_triples.select("s", "p", "o")

    @cached_property
    def graph(self) -> DataFrame:
        """G: the distinct triples."""
        return self.parsed.select("s", "p", "o").distinct()

    @cached_property
    def counted_graph(self) -> DataFrame:
        """s, p, o, n_lines: G with the number of lines that state each triple, stored once in the order of p, s, o.

        A single shuffle removes copies of lines and repeats of triples. Each file
        holds few predicates, so tables are written from it without another shuffle.
        """
        triple = ["p", "s", "o"]
        # Triples compress so well that adaptive execution, which goes by bytes, would give a task millions of them.
        n_lines = (self.lines if self._parsed_input is None else self._parsed_input).count()
        # A smaller graph is still dealt to every core.
        tasks = 1 + max(n_lines // TASK_ROWS, min(n_lines // 10_000, self.spark.sparkContext.defaultParallelism))
        counted = self.parsed.repartitionByRange(tasks, *triple).distinct().groupBy(*triple).agg(F.count(F.lit(1)).alias("n_lines"))
        return self._keep(counted.select("s", "p", "o", "n_lines").sortWithinPartitions(*triple))

    @cached_property
    def stored_graph(self) -> DataFrame:
        """G, read from the counted triples."""
        return self.counted_graph.select("s", "p", "o")

    @cached_property
    def numbered_triples(self) -> DataFrame:
        """s, p, o, copy_no: T, read from the counted triples, with the copies of each triple numbered from 1."""
        return self.counted_graph.select("s", "p", "o", F.explode(F.sequence(F.lit(1).cast("bigint"), "n_lines")).alias(COPY_NUMBER))

    @cached_property
    def stored_triples(self) -> DataFrame:
        """T, read from the counted triples: each as often as lines state it."""
        return self.numbered_triples.select("s", "p", "o")

    def graph_for(self, patterns: Sequence[Pattern]) -> DataFrame:
        """The distinct triples that some pattern's constants admit; all of G if one has no constant predicate.

        A line can only carry a term if its text contains it, so substring tests
        drop most lines before the grammar's regular expression runs. Several
        patterns would each scan all lines, so what they need is stored once, sorted
        by predicate to let each skip the others' row groups. One pattern stores nothing.
        """
        if not patterns or any(is_variable(pat.p) for pat in patterns):
            return self.graph
        constants: dict[str, set[tuple[tuple[str, str], ...]]] = {}
        for pat in patterns:
            ends = tuple((c, t) for c, t in (("s", pat.s), ("o", pat.o)) if not is_variable(t))
            constants.setdefault(pat.p, set()).add(ends)

        def admits(has: Callable[[str, str], Column]) -> Column:
            """Whether some predicate is there, with the constants of one of its patterns if all of them have any."""
            found = F.lit(False)
            for pred, choices in sorted(constants.items()):
                ends = [reduce(Column.__and__, [has(*end) for end in choice]) for choice in sorted(choices)] if () not in choices else []
                found = found | (has("p", pred) & reduce(Column.__or__, ends) if ends else has("p", pred))
            return found

        parsed = self.parsed
        if self.lines is not None and self._parsed_input is None:
            parsed = ntriples.parsed_lines(self.lines.filter(admits(lambda _, term: F.col("line").contains(term))))
        subset = parsed.filter(admits(lambda column, term: F.col(column) == term)).select("s", "p", "o").distinct()
        return subset if len(patterns) == 1 else self._keep(subset.sortWithinPartitions("p"))

    @cached_property
    def subject_predicates_objects(self) -> DataFrame:
        """(s, p, o) of every parsed line, copies included; for estimates and set-valued views."""
        return self.parsed.select("s", "p", "o")

    @cached_property
    def subject_predicates(self) -> DataFrame:
        """(s, p) of every parsed line; duplicates do not matter to set-valued profiles."""
        return self.parsed.select("s", "p")

    # Profile -----------------------------------------------------------
    @cached_property
    def usage(self) -> DataFrame:
        if "counted_graph" in self.__dict__:
            return self._keep(self.counted_graph.groupBy("p").agg(F.sum("n_lines").alias("usage")))
        return self._keep(profile.predicate_usage(self.parsed.select(*ntriples.LINE_KEY, "p").distinct()))

    @cached_property
    def predicates(self) -> DataFrame:
        """Distinct predicates; read from usage when that is already stored."""
        if "usage" in self.__dict__ or self.lines is None and self._parsed_input is None:
            return self.usage.select("p")
        return self._keep(self.parsed.select("p").distinct())

    @cached_property
    def property_sets(self) -> DataFrame:
        return profile.subject_property_sets(self.subject_predicates)

    @cached_property
    def set_counts(self) -> DataFrame:
        return self._keep(profile.property_set_counts(self.property_sets))

    @cached_property
    def containment(self) -> DataFrame:
        # A small plan over the stored set counts; the clusters built on it are stored.
        return profile.containment_counts(self.set_counts)

    @cached_property
    def clusters(self) -> DataFrame:
        return self._keep(profile.ranked_clusters(self.containment, self.min_support))

    @cached_property
    def column_names(self) -> DataFrame:
        # A window over the stored predicate list: cheap to recompute wherever it is used.
        return naming.predicate_column_names(self.predicates)

    @cached_property
    def isolated(self) -> DataFrame:
        return design.isolated_clusters(self.clusters, self.usage, self.max_null_pct)

    @cached_property
    def residual(self) -> DataFrame:
        return design.residual_clusters(self.clusters, self.isolated)

    @cached_property
    def layout(self) -> DataFrame:
        """position, table_name, kind, origin, props (array)."""
        usage = self.usage  # stored first, so the predicate list is read from it
        return self._keep(
            design.design_layout(self.predicates, usage, self.clusters, self.column_names, self.max_null_pct)
        )

    @cached_property
    def stats(self) -> DataFrame:
        return self._keep(profile.graph_stats(self.stored_graph))

    @cached_property
    def value_kinds(self) -> DataFrame:
        """p, multi_valued: whether some subject has several values of a predicate.

        That is so if a predicate has more triples than subjects. The sets of predicates
        tell its subjects, so that no triples are grouped by subject.
        """
        if "stats" in self.__dict__:
            return self.stats.select("p", "multi_valued")
        n_triples = self.stored_graph.groupBy("p").agg(F.count("o").alias("n_triples"))
        n_subjects = self.set_counts.select(F.explode("props").alias("p"), "exact_count").groupBy("p").agg(F.sum("exact_count").alias("n_subjects"))
        return self._keep(n_triples.join(n_subjects, "p").select("p", (F.col("n_triples") > F.col("n_subjects")).alias("multi_valued")))
