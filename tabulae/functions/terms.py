"""Column expressions over N-Triples terms.

All expressions are built-in Spark SQL functions, so they stay inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# One N-Triples statement per line. Groups 1, 2 and 3 are the subject,
# predicate and object exactly as written. Subject: IRI or blank node.
# Predicate: IRI. Object: IRI, blank node not ending in '.', or a literal
# whose backslash escapes the next character, optionally followed by a
# language tag or a datatype IRI. After the object: optional spaces, an
# optional final dot, optional spaces and an optional trailing comment.
TRIPLE_LINE_PATTERN = (
    r'(?s)^\s*(<[^>]*>|_:\S+)\s+(<[^>]*>)\s+'
    r'(<[^>]*>|_:\S*[^\s.]|"[^"\\]*+(?:\\.[^"\\]*+)*+"(?:@[A-Za-z0-9-]+|\^\^<[^>]*>)?)'
    r'\s*\.?\s*(?:#.*)?\z'
)

# A line that is empty, only white space, or a comment carries no triple.
SKIPPED_LINE_PATTERN = r"(?s)^\s*(#.*)?\z"

# A literal's text between its quotes. The possessive loops keep long texts off the stack.
_QUOTED = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

RDF_TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
XSD_DATE = "<http://www.w3.org/2001/XMLSchema#date>"

# Line status values given to each delivered line.
TRIPLE, SKIPPED, MALFORMED = "triple", "skipped", "malformed"


# Separator placed between the three terms when a line is rewritten in one
# regular-expression pass; lines that contain it take the slower path.
TERM_SEPARATOR = "\u0001"


def line_terms(line: Column) -> tuple[Column, Column, Column]:
    """Subject, predicate and object text of a line ('' when it does not parse)."""
    return tuple(F.regexp_extract(line, TRIPLE_LINE_PATTERN, i) for i in (1, 2, 3))


def line_term_array(line: Column) -> Column:
    """[s, p, o] of a line that parses, else an array of another length.

    One pass of the grammar rewrites a matching line to its three terms
    joined by a separator, and a split recovers them; this costs one regular
    expression per line instead of three. A line already holding the
    separator character is parsed group by group instead.
    """
    fast = F.split(F.regexp_replace(line, TRIPLE_LINE_PATTERN, f"$1{TERM_SEPARATOR}$2{TERM_SEPARATOR}$3"), TERM_SEPARATOR)
    slow = F.array(*line_terms(line))
    return F.when(line.contains(TERM_SEPARATOR), slow).otherwise(fast)


def fold_ascii_case(term: Column) -> Column:
    """The term with A to Z in lower case and every other character as it is."""
    return F.translate(term, ascii_uppercase, ascii_lowercase)


def is_blank_node(term: Column) -> Column:
    return term.startswith("_:")


def term_kind(term: Column) -> Column:
    """'iri', 'blank', 'tagged', 'typed' or 'plain' for an object term."""
    after_quote = F.regexp_extract(term, rf"(?s)^{_QUOTED}(.*)\z", 1)
    return (
        F.when(term.startswith("<"), F.lit("iri"))
        .when(term.startswith("_:"), F.lit("blank"))
        .when(after_quote.startswith("@"), F.lit("tagged"))
        .when(after_quote.startswith("^^"), F.lit("typed"))
        .otherwise(F.lit("plain"))
    )


def literal_lexical(term: Column) -> Column:
    """Text between the opening quote and the closing quote of a literal."""
    return F.regexp_extract(term, r'(?s)^"([^"\\]*+(?:\\.[^"\\]*+)*+)"', 1)


def literal_datatype(term: Column) -> Column:
    """Datatype IRI of a typed literal, '' otherwise."""
    return F.regexp_extract(term, rf"(?s)^{_QUOTED}\^\^(<[^>]*>)\z", 1)


def literal_language(term: Column) -> Column:
    """Language tag of a tagged literal exactly as written, '' otherwise."""
    return F.regexp_extract(term, rf"(?s)^{_QUOTED}@([A-Za-z0-9-]+)\z", 1)


def is_valid_xsd_date(lexical: Column) -> Column:
    """True when the text is YYYY-MM-DD naming a real day, optionally with Z or an offset."""
    shape = lexical.rlike(r"^\d{4}-\d{2}-\d{2}(Z|[+-]\d{2}:\d{2})?\z")
    day = F.substring(lexical, 1, 10)
    parsed = F.try_to_date(day, "yyyy-MM-dd")
    # try_to_date accepts only real calendar days; the round trip rules out
    # any lenient reading of the digits.
    return shape & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == day)


def strip_angle_brackets(term: Column) -> Column:
    """The IRI text inside an enclosing '<' and '>'; other text unchanged."""
    return F.regexp_replace(term, r"(?s)^<(.*)>\z", "$1")
