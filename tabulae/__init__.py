"""tabulae: design relational tables for RDF graphs and query them, on Spark.

The library reads N-Triples lines, profiles which predicates occur together
on a subject, designs a table layout that needs few joins and stores few
NULLs, writes that layout as Parquet and answers basic graph-pattern queries
over any layout. Every step is a DataFrame transformation that Spark plans
and runs; only schema-sized values (predicate names and the layout) are
brought to the driver, because Spark needs column names to build a plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
