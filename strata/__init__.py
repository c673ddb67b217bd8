"""strata: turn raw JSON feeds into clean, typed tables with Spark.

Raw tables hold one JSON document per row. The library discovers the
document's paths over a whole table, flattens them into string columns
(bronze), types and derives business fields (silver), and builds history,
quality checks and aggregates on top. Every step is a DataFrame -> DataFrame
function made of built-in Spark expressions, so Catalyst plans and
distributes all of the work.
"""

from strata.session import configure

__all__ = ["configure"]
