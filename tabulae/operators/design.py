"""Design a table layout from ranked clusters.

A layout lists tables; each table holds one or more predicates and every
predicate of the graph lands in exactly one table:

1. each predicate in no cluster is a binary table (origin ``unclustered``);
2. a cluster sharing no predicate with another cluster is a table whole
   (``isolated``), if its estimated NULL share is under the bound;
3. the other clusters, in rank order and without predicates already
   placed, become tables (``greedy``); with a NULL bound, their least-used
   predicates are evicted until the estimate fits, and evicted predicates
   no later cluster takes become binary tables (``evicted``).

Tables are listed unclustered, isolated (each sorted by predicate text),
greedy by rank, then evicted by predicate text. Binary tables are named
``vp_<column name>``; n-ary tables ``pt_<k>`` with k counting from 0.

The cluster list is bounded by ``100 / min_support`` and the layout by the
number of predicates, so the global orderings below handle schema-sized
data only.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulae.operators.profile import props_text

DEC = "decimal(38,0)"

LAYOUT_COLUMNS = ["position", "table_name", "kind", "origin", "props"]

# Group order of the four table origins in a layout.
ORIGIN_ORDER = {"unclustered": 1, "isolated": 2, "greedy": 3, "evicted": 4}


def _fraction(pct: float | int) -> Fraction:
    return Fraction(pct).limit_denominator(10**9) if isinstance(pct, float) else Fraction(pct)


def _null_share_sides(gap: Column, n: Column, top: Column, pct: float | int) -> tuple[Column, Column]:
    """Both sides of ``100 * gap / ((n + 1) * top)`` against ``pct``, as exact decimals."""
    frac = _fraction(pct)
    lhs = gap.cast(DEC) * F.lit(100 * frac.denominator).cast(DEC)
    rhs = (n + 1).cast(DEC) * top.cast(DEC) * F.lit(frac.numerator).cast(DEC)
    return lhs, rhs


def cluster_members(clusters: DataFrame) -> DataFrame:
    """rank, props, p: one row per predicate of each cluster."""
    return clusters.select("rank", "props", F.explode("props").alias("p"))


def clustered_predicates(clusters: DataFrame) -> DataFrame:
    """p: distinct predicates of all clusters."""
    return cluster_members(clusters).select("p").distinct()


def cluster_null_stats(clusters: DataFrame, usage: DataFrame) -> DataFrame:
    """rank, props, n, top, gap, null_ratio for each cluster.

    ``top`` is the highest usage among its n predicates and ``gap`` the sum
    of ``top - usage(p)``; ``null_ratio = gap / ((n + 1) * top)``, the + 1
    counting the subject column. It estimates NULL cells from usage, it
    does not count them.
    """
    stats = (
        cluster_members(clusters)
        .join(usage, "p")
        .groupBy("rank", "props")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("usage").alias("top"),
            F.sum("usage").alias("total_usage"),
        )
    )
    gap = F.col("n") * F.col("top") - F.col("total_usage")
    return stats.select(
        "rank",
        "props",
        "n",
        "top",
        gap.alias("gap"),
        (gap.cast("double") / ((F.col("n") + 1) * F.col("top")).cast("double")).alias("null_ratio"),
    )


def predicate_cluster_counts(clusters: DataFrame, residual: DataFrame) -> DataFrame:
    """p, n_clusters, n_residual: how many clusters and residual clusters hold each predicate."""
    in_all = cluster_members(clusters).groupBy("p").agg(F.count(F.lit(1)).alias("n_clusters"))
    in_residual = cluster_members(residual).groupBy("p").agg(F.count(F.lit(1)).alias("n_residual"))
    return in_all.join(in_residual, "p", "left").select(
        "p", "n_clusters", F.coalesce("n_residual", F.lit(0)).cast("bigint").alias("n_residual")
    )


def isolated_clusters(clusters: DataFrame, usage: DataFrame, max_null_pct: float | None = None) -> DataFrame:
    """rank, props: clusters none of whose predicates is in another cluster.

    With ``max_null_pct`` set, the estimated NULL share must also be strictly
    below it, compared exactly.
    """
    members = cluster_members(clusters)
    owners = members.groupBy("p").agg(F.count(F.lit(1)).alias("n_clusters"))
    alone = (
        members.join(owners, "p")
        .groupBy("rank", "props")
        .agg(F.max("n_clusters").alias("max_clusters"))
        .filter(F.col("max_clusters") == 1)
        .select("rank", "props")
    )
    if max_null_pct is None:
        return alone
    stats = cluster_null_stats(clusters, usage)
    lhs, rhs = _null_share_sides(F.col("gap"), F.col("n"), F.col("top"), max_null_pct)
    within = stats.filter(lhs < rhs).select("rank")
    return alone.join(within, "rank", "left_semi")


def residual_clusters(clusters: DataFrame, isolated: DataFrame) -> DataFrame:
    """Clusters not accepted whole, with all their columns and original rank."""
    return clusters.join(isolated.select("rank"), "rank", "left_anti")


def unclustered_predicates(predicates: DataFrame, clusters: DataFrame) -> DataFrame:
    """p: predicates of the graph that are in no cluster."""
    return predicates.select("p").distinct().join(clustered_predicates(clusters), "p", "left_anti")


def least_used_predicate(clusters: DataFrame, usage: DataFrame) -> DataFrame:
    """props, p, usage: each cluster's least-used predicate, ties to the smallest text."""
    best = F.min(F.struct("usage", "p"))
    return (
        cluster_members(clusters)
        .join(usage, "p")
        .groupBy("props")
        .agg(best.alias("least"))
        .select("props", F.col("least.p").alias("p"), F.col("least.usage").alias("usage"))
    )


def disjoint_clusters(residual: DataFrame) -> DataFrame:
    """rank, props: each residual cluster minus the predicates of better-ranked ones.

    A predicate belongs to the best-ranked residual cluster that holds it,
    so one grouping by predicate replaces the ordered loop. Clusters left
    empty give no row.
    """
    members = cluster_members(residual)
    owner = members.groupBy("p").agg(F.min("rank").alias("owner"))
    return (
        members.join(owner, "p")
        .filter(F.col("rank") == F.col("owner"))
        .groupBy("rank")
        .agg(F.array_sort(F.collect_list("p")).alias("props"))
    )


def _evicting_fold(residual: DataFrame, usage: DataFrame, max_null_pct: float | int) -> DataFrame:
    """One row, ``fold``: struct(placed, tables) after visiting clusters by rank.

    Each cluster keeps the longest prefix of its remaining predicates, ordered
    by (usage, text) descending, whose NULL estimate is within the bound; that
    is the result of evicting the least-used predicate while it exceeds the
    bound. The fold runs as one higher-order ``aggregate`` over the cluster
    list, which is bounded by ``100 / min_support``.
    """
    frac = _fraction(max_null_pct)
    items = (
        cluster_members(residual)
        .join(usage, "p")
        .groupBy("rank")
        .agg(F.sort_array(F.collect_list(F.struct("usage", "p")), asc=False).alias("items"))
    )
    ordered = items.agg(F.array_sort(F.collect_list(F.struct("rank", "items"))).alias("clusters"))

    def fits(prefix: Column) -> Column:
        top = prefix[0]["usage"].cast(DEC)
        gap = F.aggregate(prefix, F.lit(0).cast(DEC), lambda acc, x: acc + (top - x["usage"].cast(DEC)))
        lhs = gap * F.lit(100 * frac.denominator).cast(DEC)
        rhs = (F.size(prefix) + 1).cast(DEC) * top * F.lit(frac.numerator).cast(DEC)
        return lhs <= rhs

    def visit(acc: Column, cluster: Column) -> Column:
        remaining = F.filter(cluster["items"], lambda x: ~F.array_contains(acc["placed"], x["p"]))
        lengths = F.sequence(F.lit(1), F.greatest(F.size(remaining), F.lit(1)))
        keep = F.array_max(F.filter(lengths, lambda k: fits(F.slice(remaining, 1, k))))
        kept = F.when(F.size(remaining) > 0, F.transform(F.slice(remaining, 1, keep), lambda x: x["p"])).otherwise(
            F.array().cast("array<string>")
        )
        table = F.struct(cluster["rank"].alias("rank"), F.array_sort(kept).alias("props"))
        return F.struct(
            F.array_union(acc["placed"], kept).alias("placed"),
            F.array_append(acc["tables"], table).alias("tables"),
        )

    start = F.struct(
        F.array().cast("array<string>").alias("placed"),
        F.array().cast("array<struct<rank:int,props:array<string>>>").alias("tables"),
    )
    return ordered.select(F.aggregate(F.coalesce("clusters", F.array()), start, visit).alias("fold"))


def _layout_row(origin: str, props: Column, sort_rank: Column, sort_text: Column) -> list[Column]:
    return [
        F.lit(ORIGIN_ORDER[origin]).alias("group"),
        sort_rank.cast("int").alias("sort_rank"),
        sort_text.alias("sort_text"),
        F.lit(origin).alias("origin"),
        props.alias("props"),
    ]


def candidate_tables(
    predicates: DataFrame,
    usage: DataFrame,
    clusters: DataFrame,
    max_null_pct: float | None = None,
) -> DataFrame:
    """group, sort_rank, sort_text, origin, props for every candidate table, before de-duplication."""
    isolated = isolated_clusters(clusters, usage, max_null_pct)
    residual = residual_clusters(clusters, isolated)
    unclustered = unclustered_predicates(predicates, clusters).select(
        *_layout_row("unclustered", F.array("p"), F.lit(0), F.col("p"))
    )
    whole = isolated.select(*_layout_row("isolated", F.col("props"), F.lit(0), props_text("props")))
    if max_null_pct is None:
        greedy = disjoint_clusters(residual).select(*_layout_row("greedy", F.col("props"), F.col("rank"), F.lit("")))
        return unclustered.unionByName(whole).unionByName(greedy)
    fold = _evicting_fold(residual, usage, max_null_pct)
    greedy = (
        fold.select(F.explode("fold.tables").alias("t"))
        .filter(F.size("t.props") > 0)
        .select(*_layout_row("greedy", F.col("t.props"), F.col("t.rank"), F.lit("")))
    )
    placed = fold.select(F.explode("fold.placed").alias("p"))
    evicted = (
        cluster_members(residual)
        .select("p")
        .distinct()
        .join(placed, "p", "left_anti")
        .select(*_layout_row("evicted", F.array("p"), F.lit(0), F.col("p")))
    )
    return unclustered.unionByName(whole).unionByName(greedy).unionByName(evicted)


def distinct_tables(candidates: DataFrame) -> DataFrame:
    """One row per distinct predicate set, keeping its first occurrence in layout order."""
    first = F.min(F.struct("group", "sort_rank", "sort_text", "origin"))
    return (
        candidates.groupBy("props")
        .agg(first.alias("first"))
        .select("first.group", "first.sort_rank", "first.sort_text", "first.origin", "props")
    )


def name_tables(tables: DataFrame, column_names: DataFrame) -> DataFrame:
    """position, table_name, kind, origin, props for ordered, de-duplicated tables."""
    order = Window.orderBy("group", "sort_rank", "sort_text")
    positioned = tables.withColumn("position", F.row_number().over(order)).withColumn(
        "kind", F.when(F.size("props") == 1, F.lit("binary")).otherwise(F.lit("nary"))
    )
    nary_order = Window.partitionBy("kind").orderBy("position")
    numbered = positioned.withColumn("k", F.row_number().over(nary_order) - 1)
    named = numbered.join(
        column_names.select(F.col("p").alias("only_p"), "column_name"),
        F.when(F.col("kind") == "binary", F.col("props")[0]) == F.col("only_p"),
        "left",
    )
    table_name = F.when(F.col("kind") == "binary", F.concat(F.lit("vp_"), "column_name")).otherwise(
        F.concat(F.lit("pt_"), F.col("k").cast("string"))
    )
    return named.select("position", table_name.alias("table_name"), "kind", "origin", "props")


def design_layout(
    predicates: DataFrame,
    usage: DataFrame,
    clusters: DataFrame,
    column_names: DataFrame,
    max_null_pct: float | None = None,
) -> DataFrame:
    """position, table_name, kind, origin, props (sorted array) of the designed layout."""
    candidates = candidate_tables(predicates, usage, clusters, max_null_pct)
    return name_tables(distinct_tables(candidates), column_names)
