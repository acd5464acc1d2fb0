"""Data-quality and shape reports over triples, lines and deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulae.functions.terms import (
    RDF_TYPE,
    XSD_DATE,
    fold_ascii_case,
    is_blank_node,
    is_valid_xsd_date,
    literal_datatype,
    literal_language,
    literal_lexical,
    term_kind,
)


def duplicate_triple_report(keyed_triples: DataFrame) -> DataFrame:
    """s, p, o, n_copies, n_deliveries for triples parsed from two or more lines."""
    return (
        keyed_triples.groupBy("s", "p", "o")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.count_distinct("delivery_id").alias("n_deliveries"))
        .filter(F.col("n_copies") > 1)
    )


def object_term_kinds(graph: DataFrame) -> DataFrame:
    """p, n_iri, n_blank, n_plain, n_tagged, n_typed over distinct triples."""
    kind = term_kind(F.col("o"))
    return graph.groupBy("p").agg(
        *[F.count_if(kind == k).alias(f"n_{k}") for k in ("iri", "blank", "plain", "tagged", "typed")]
    )


def invalid_typed_literals(graph: DataFrame, datatype: str = XSD_DATE) -> DataFrame:
    """s, p, o, lexical of date-typed literals that name no real calendar day."""
    typed = graph.filter(F.col("o").startswith('"') & (literal_datatype(F.col("o")) == datatype))
    with_lexical = typed.withColumn("lexical", literal_lexical(F.col("o")))
    return with_lexical.filter(~is_valid_xsd_date(F.col("lexical"))).select("s", "p", "o", "lexical")


def language_tag_profile(graph: DataFrame) -> DataFrame:
    """p, lang, n_literals, n_spellings: tagged literals per predicate and lower-cased tag."""
    tagged = graph.filter(F.col("o").startswith('"')).withColumn("tag", literal_language(F.col("o")))
    return (
        tagged.filter(F.col("tag") != "")
        .groupBy("p", F.lower("tag").alias("lang"))
        .agg(F.count_distinct("s", literal_lexical(F.col("o"))).alias("n_literals"), F.count_distinct("tag").alias("n_spellings"))
    )


def class_instance_counts(graph: DataFrame, type_predicate: str = RDF_TYPE) -> DataFrame:
    """class, n_instances: distinct subjects typed with each class; nothing inferred."""
    return (
        graph.filter(F.col("p") == type_predicate)
        .groupBy(F.col("o").alias("class"))
        .agg(F.count(F.lit(1)).alias("n_instances"))
    )


def graph_schema(graph: DataFrame, type_predicate: str = RDF_TYPE) -> DataFrame:
    """subject_class, p, object_class, n_triples, n_subjects, n_objects: which classes each predicate links.

    A triple counts under every pair of a class of its subject and one of its object.
    A subject without a class counts as 'none'; such an object as its kind of term:
    'iri', 'blank' or 'literal'. Nothing is inferred. ``graph`` is read several times.
    Adaptive execution splits the triples of hot subjects and objects in both joins.

    Terms keep their classes as one list until they are counted, so a triple is sent
    once for each class of one end, not for each pair. Literals have no classes to look up.
    """
    classes = graph.filter(F.col("p") == type_predicate).groupBy("s").agg(F.array_sort(F.collect_set("o")).alias("classes"))
    of_subject = classes.select("s", F.col("classes").alias("of_s"))
    of_object = classes.select(F.col("s").alias("o"), F.col("classes").alias("of_o"))
    placed = graph.join(of_subject, "s", "left").withColumn("of_s", F.coalesce("of_s", F.array(F.lit("none"))))
    is_iri, is_blank = F.col("o").startswith("<"), is_blank_node(F.col("o"))
    kind = F.array(F.when(is_iri, "iri").otherwise("blank"))
    resources = placed.filter(is_iri | is_blank).join(of_object, "o", "left").withColumn("of_o", F.coalesce("of_o", kind))
    linked = resources.unionByName(placed.filter(~(is_iri | is_blank)).withColumn("of_o", F.array(F.lit("literal"))))

    def ends(is_subject: bool, term: str, own: str, others: str) -> Column:
        """The term at one end of a triple with its own classes, for each class of the other end."""
        return F.transform(others, lambda c: F.struct(F.lit(is_subject).alias("is_subject"), F.col(own).alias("own"), c.alias("other"), F.col(term).alias("term")))

    group = ["is_subject", "own", "p", "other"]
    terms = linked.select("p", F.inline(F.concat(ends(True, "s", "of_s", "of_o"), ends(False, "o", "of_o", "of_s"))))
    per_term = terms.groupBy(*group, "term").agg(F.count(F.lit(1)).alias("n"))
    sums = per_term.groupBy(*group).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_terms")).withColumn("own", F.explode("own"))
    is_subject = F.col("is_subject")
    return sums.groupBy(
        F.when(is_subject, F.col("own")).otherwise(F.col("other")).alias("subject_class"),
        "p",
        F.when(is_subject, F.col("other")).otherwise(F.col("own")).alias("object_class"),
    ).agg(
        F.sum(F.when(is_subject, F.col("n"))).alias("n_triples"),
        F.sum(F.when(is_subject, F.col("n_terms"))).alias("n_subjects"),
        F.sum(F.when(~is_subject, F.col("n_terms"))).alias("n_objects"),
    )


def subject_degrees(graph: DataFrame) -> DataFrame:
    """s, n_triples, n_predicates over distinct triples."""
    per_predicate = graph.groupBy("s", "p").agg(F.count(F.lit(1)).alias("n"))
    return per_predicate.groupBy("s").agg(
        F.sum("n").cast("bigint").alias("n_triples"), F.count(F.lit(1)).alias("n_predicates")
    )


def hot_subjects_top_k(graph: DataFrame, k: int = 20) -> DataFrame:
    """rank, s, n_triples, n_predicates for the k subjects with the most distinct triples.

    ``orderBy(...).limit(k)`` plans a per-task top-k followed by a merge of k
    rows per task, so no task sorts the whole subject list.
    """
    top = subject_degrees(graph).orderBy(F.desc("n_triples"), F.asc("s")).limit(k)
    order = Window.orderBy(F.desc("n_triples"), F.asc("s"))
    return top.select(F.row_number().over(order).alias("rank"), "s", "n_triples", "n_predicates")


def oversized_cells_top_k(triples: DataFrame, layout: DataFrame, k: int = 20) -> DataFrame:
    """rank, s, p, table_name, n_objects: the k (subject, predicate) cells with most objects.

    A property table stores each such cell as one array, so these are the
    cells that make oversized rows; their predicates are candidates for
    binary tables. ``triples`` may repeat rows (objects are counted
    distinct); ties go to the smaller subject, then predicate. The top-k is
    taken per task and merged, so no task sorts every cell.
    """
    cells = triples.groupBy("s", "p").agg(F.count_distinct("o").alias("n_objects"))
    order = [F.desc("n_objects"), F.asc("s"), F.asc("p")]
    top = cells.orderBy(*order).limit(k)
    placed = layout.select("table_name", F.explode("props").alias("p"))
    ranked = top.join(placed, "p", "left")
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "s", "p", "table_name", "n_objects"
    )


def subject_degree_histogram(graph: DataFrame) -> DataFrame:
    """bucket_low, n_subjects, n_triples: subjects bucketed by powers of two of their degree."""
    degrees = subject_degrees(graph)
    guess = F.pow(F.lit(2.0), F.floor(F.log2("n_triples"))).cast("bigint")
    # Correct a floating-point log2 that lands one off near a power of two.
    bucket = (
        F.when(guess > F.col("n_triples"), guess / 2)
        .when(guess * 2 <= F.col("n_triples"), guess * 2)
        .otherwise(guess)
        .cast("bigint")
    )
    return degrees.groupBy(bucket.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("n_subjects"), F.sum("n_triples").cast("bigint").alias("n_triples")
    )


def predicate_object_links(graph: DataFrame) -> DataFrame:
    """p, n_triples, n_linking, link_share: how often objects are themselves subjects.

    Triples are first counted per (predicate, object), so an object that
    thousands of triples point at (a university, a department) enters the
    join as one row per predicate instead of one row per triple.
    """
    per_object = graph.groupBy("p", "o").agg(F.count(F.lit(1)).alias("n"))
    subjects = graph.select(F.col("s").alias("o")).distinct().withColumn("is_subject", F.lit(True))
    linked = per_object.join(subjects, "o", "left")
    return (
        linked.groupBy("p")
        .agg(
            F.sum("n").cast("bigint").alias("n_triples"),
            F.sum(F.when(F.col("is_subject").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_linking"),
        )
        .withColumn("link_share", F.col("n_linking") / F.col("n_triples"))
    )


def predicate_cooccurrence(set_counts: DataFrame) -> DataFrame:
    """p1, p2, n_subjects, jaccard for predicate pairs used together by some subject.

    Pairs are formed inside each distinct property set, weighted by the
    number of subjects having it, so the work follows the histogram of sets
    rather than the number of subjects.
    """
    pairs = set_counts.select(
        "exact_count",
        F.explode(
            F.flatten(
                F.transform(
                    "props",
                    lambda x, i: F.transform(
                        F.slice("props", i + 2, F.greatest(F.size("props") - i - 1, F.lit(0))),
                        lambda y: F.struct(x.alias("p1"), y.alias("p2")),
                    ),
                )
            )
        ).alias("pair"),
    )
    together = pairs.groupBy(F.col("pair.p1").alias("p1"), F.col("pair.p2").alias("p2")).agg(
        F.sum("exact_count").cast("bigint").alias("n_subjects")
    )
    single = set_counts.select("exact_count", F.explode("props").alias("p")).groupBy("p").agg(
        F.sum("exact_count").alias("n")
    )
    n1 = single.select(F.col("p").alias("p1"), F.col("n").alias("n1"))
    n2 = single.select(F.col("p").alias("p2"), F.col("n").alias("n2"))
    joined = together.join(n1, "p1").join(n2, "p2")
    union = F.col("n1") + F.col("n2") - F.col("n_subjects")
    return joined.select("p1", "p2", "n_subjects", (F.col("n_subjects") / union).alias("jaccard"))


def subject_file_spread(located_triples: DataFrame) -> DataFrame:
    """s, n_files, n_triples for subjects whose parsed lines come from two or more files.

    ``located_triples`` has s, p, o and file, and is read once; its rows may repeat.
    Spark counts the distinct files and pairs of a subject in many tasks before it adds them up.
    """
    return (
        located_triples.groupBy("s")
        .agg(F.count_distinct("file").alias("n_files"), F.count_distinct("p", "o").alias("n_triples"))
        .filter(F.col("n_files") > 1)
    )


def redelivery_diff(parsed: DataFrame, corrections: DataFrame) -> DataFrame:
    """file, delivery_id, previous_delivery_id, n_added, n_removed: what each corrected copy changed.

    ``corrections`` has the first three columns. ``parsed`` holds the parsed lines of all
    copies named there, and is read once: a copy between two others takes part in two
    corrections, as the newer and as the older one.
    """
    pair = ["file", "delivery_id", "previous_delivery_id"]
    roles = F.array(
        F.struct(F.col("delivery_id").alias("copy"), F.lit(True).alias("is_new")),
        F.struct(F.col("previous_delivery_id").alias("copy"), F.lit(False).alias("is_new")),
    )
    copies = corrections.select(*pair, F.inline(roles))
    lines = parsed.select(F.col("delivery_id").alias("copy"), "s", "p", "o")
    held = lines.join(copies, "copy").groupBy(*pair, "s", "p", "o").agg(
        F.bool_or("is_new").alias("is_there"), F.bool_or(~F.col("is_new")).alias("was_there")
    )
    changes = held.groupBy(*pair).agg(F.count_if(~F.col("was_there")).alias("n_added"), F.count_if(~F.col("is_there")).alias("n_removed"))
    none = F.lit(0).cast("bigint")
    return corrections.join(changes, pair, "left").select(*pair, *[F.coalesce(c, none).alias(c) for c in ("n_added", "n_removed")])


def blank_node_scope_check(located_triples: DataFrame) -> DataFrame:
    """label, n_files, n_triples for blank-node labels used in two or more files.

    ``located_triples`` is the bag T with a file column; a row mentioning a
    label as both subject and object counts once for it.
    """
    mentions = located_triples.select(
        "file", F.explode(F.array_distinct(F.array("s", "o"))).alias("label")
    ).filter(is_blank_node(F.col("label")))
    return (
        mentions.groupBy("label")
        .agg(F.count_distinct("file").alias("n_files"), F.count(F.lit(1)).alias("n_triples"))
        .filter(F.col("n_files") > 1)
    )


def late_deliveries(deliveries: DataFrame, max_lag_hours: float = 24) -> DataFrame:
    """delivery_id, file, snapshot_at, delivered_at, lag_hours for deliveries later than the bound."""
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("snapshot_at"), F.col("delivered_at"))
    return deliveries.select(
        "delivery_id",
        "file",
        "snapshot_at",
        "delivered_at",
        (lag_micros / F.lit(3_600_000_000.0)).alias("lag_hours"),
    ).filter(F.col("lag_hours") > F.lit(float(max_lag_hours)))


def missing_expected_properties(subjects: DataFrame, min_share_pct: int = 99) -> DataFrame:
    """class, p, s, n_instances, n_lacking: instances without a predicate that nearly all others of their class have.

    ``subjects`` has s, props and classes, as ``typed_property_sets`` gives them, and is read twice. A
    predicate is expected in a class if at least ``min_share_pct`` in a hundred of its
    instances have it. Instances are first counted by class and predicate set, so the
    gaps are the only rows made for single subjects. What classes expect is sent to every
    task, one row for each class of a hundred instances or more, so instances are never sorted.
    """
    instances = subjects.select("s", "props", F.explode("classes").alias("class"))
    sets = instances.groupBy("class", "props").agg(F.count(F.lit(1)).alias("n"))
    sizes = sets.groupBy("class").agg(F.sum("n").alias("n_instances"))
    have = sets.select("class", "n", F.explode("props").alias("p")).groupBy("class", "p").agg(F.sum("n").alias("n_have"))
    lacking = (F.col("n_instances") - F.col("n_have")).alias("n_lacking")
    expected = (
        have.join(sizes, "class")
        .filter((F.col("n_have") < F.col("n_instances")) & (100 * F.col("n_have") >= min_share_pct * F.col("n_instances")))
        .groupBy("class")
        .agg(F.collect_list(F.struct("p", "n_instances", lacking)).alias("expected"))
    )
    gaps = F.filter("expected", lambda e: ~F.array_contains("props", e["p"]))
    return instances.join(F.broadcast(expected), "class").select("class", "s", F.explode(gaps).alias("gap")).select(
        "class", "gap.p", "s", "gap.n_instances", "gap.n_lacking"
    )


def typed_property_sets(triples: DataFrame, type_predicate: str = RDF_TYPE) -> DataFrame:
    """s, props, classes of every typed subject: its distinct predicates, and the classes it states."""
    is_type = F.col("p") == type_predicate
    sets = triples.groupBy("s").agg(F.collect_set("p").alias("props"), F.collect_set(F.when(is_type, F.col("o"))).alias("classes"))
    return sets.filter(F.size("classes") > 0).select("s", F.array_sort("props").alias("props"), "classes")


def miscased_links(graph: DataFrame) -> DataFrame:
    """o, s, n_triples: IRIs linked to that are no subject, with the subjects they equal but for the case of A to Z."""
    subjects = graph.select("s").distinct()
    linked = graph.filter(F.col("o").startswith("<")).groupBy("o").agg(F.count(F.lit(1)).alias("n_triples"))
    dangling = linked.join(subjects, F.col("o") == F.col("s"), "left_anti").withColumn("folded", fold_ascii_case(F.col("o")))
    return dangling.join(subjects.withColumn("folded", fold_ascii_case(F.col("s"))), "folded").select("o", "s", "n_triples")
