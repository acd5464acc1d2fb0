"""Naming rules that turn predicate IRIs into column and table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulae.functions.terms import strip_angle_brackets

# Characters allowed to stay in a column name; every other character,
# including non-ASCII letters, becomes one '_'. Runs are not collapsed.
UNSAFE_NAME_CHARS = r"[^A-Za-z0-9_]"

# Column name that property tables reserve for the subject.
SUBJECT_COLUMN = "s"


def column_base(predicate: Column) -> Column:
    """Brackets stripped, then each unsafe character replaced by '_'."""
    return F.regexp_replace(strip_angle_brackets(predicate), UNSAFE_NAME_CHARS, "_")


def hash_suffix(predicate: Column) -> Column:
    """'_' and the first 8 hex digits of the MD5 of the predicate text."""
    return F.concat(F.lit("_"), F.substring(F.md5(predicate), 1, 8))


def short_name(iri: Column) -> Column:
    """Text after the last '#', else after the last '/', else the whole IRI."""
    return (
        F.when(F.instr(iri, "#") > 0, F.substring_index(iri, "#", -1))
        .when(F.instr(iri, "/") > 0, F.substring_index(iri, "/", -1))
        .otherwise(iri)
    )


def first_namespace(iri: Column, namespaces: Column) -> Column:
    """The first (priority, prefix, namespace) of an ordered array whose text occurs in the IRI, or NULL."""
    return F.get(F.filter(namespaces, lambda n: F.instr(iri, n["namespace"]) > 0), F.lit(0))
