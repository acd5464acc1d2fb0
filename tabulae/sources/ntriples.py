"""Read raw N-Triples lines into triples.

Input is a DataFrame of delivered lines ``(delivery_id, line_no, line)``.
A line is identified by ``(delivery_id, line_no)``; a landing zone may store
the same line more than once, and such copies count once.

Two views of the parsed data are used throughout the library:

* ``T``, the bag of parsed triples: one row per distinct line that parses.
  A triple repeated in a file or in a re-delivered copy appears every time.
* ``G``, the graph: the distinct ``(s, p, o)`` of ``T``.

``G`` never needs the per-line de-duplication, because copies of a line are
identical; skipping it saves a shuffle of the largest table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.functions.terms import MALFORMED, SKIPPED, SKIPPED_LINE_PATTERN, TRIPLE, line_term_array

LINE_KEY = ["delivery_id", "line_no"]


def load_lines(spark: SparkSession, path: str) -> DataFrame:
    """The delivered lines table, only the columns parsing needs."""
    return spark.read.parquet(path).select("delivery_id", "line_no", "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every input row with its status and terms; no rows are dropped.

    Columns: delivery_id, line_no, line, status, s, p, o. For skipped and
    malformed lines the terms are NULL.

    The status and terms come out of a generator (``inline`` of a one-row
    array). A filter on them then stays above the generator instead of
    being pushed below the projection and re-running the grammar, so the
    regular expression runs once per line.
    """
    with_terms = lines.select("delivery_id", "line_no", "line", line_term_array(F.col("line")).alias("terms"))
    terms = F.col("terms")
    matched = (F.size(terms) == 3) & (terms[0] != "")
    status = (
        F.when(matched, F.lit(TRIPLE))
        .when(F.col("line").rlike(SKIPPED_LINE_PATTERN), F.lit(SKIPPED))
        .otherwise(F.lit(MALFORMED))
    )
    row = F.struct(
        status.alias("status"),
        *[F.when(matched, terms[i]).alias(c) for i, c in enumerate("spo")],
    )
    return with_terms.select("delivery_id", "line_no", "line", F.inline(F.array(row)))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Rows of lines that parse, copies not yet removed: delivery_id, line_no, s, p, o."""
    return (
        classify_lines(lines)
        .filter(F.col("status") == TRIPLE)
        .select("delivery_id", "line_no", "s", "p", "o")
    )


def read_triples(lines: DataFrame) -> DataFrame:
    """``T`` with its line key: one row per distinct parsed line.

    Columns: delivery_id, line_no, s, p, o.
    """
    return parsed_lines(lines).distinct()


def triple_bag(lines: DataFrame) -> DataFrame:
    """``T``: one (s, p, o) row per distinct parsed line."""
    return read_triples(lines).select("s", "p", "o")


def graph(lines: DataFrame) -> DataFrame:
    """``G``: the distinct (s, p, o) of all parsed lines."""
    return parsed_lines(lines).select("s", "p", "o").distinct()


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: distinct lines that are neither a triple, a comment nor blank."""
    return (
        classify_lines(lines)
        .filter(F.col("status") == MALFORMED)
        .select("delivery_id", "line_no", "line")
        .distinct()
    )


def line_status_counts(lines: DataFrame) -> DataFrame:
    """Per delivery: distinct lines received and how many are triples, skipped or malformed."""
    distinct_lines = classify_lines(lines).select("delivery_id", "line_no", "status").distinct()
    return distinct_lines.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines_received"),
        F.count_if(F.col("status") == TRIPLE).alias("n_triples"),
        F.count_if(F.col("status") == SKIPPED).alias("n_skipped"),
        F.count_if(F.col("status") == MALFORMED).alias("n_malformed"),
    )
