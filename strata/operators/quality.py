"""Data-quality checks. Each returns a DataFrame of violations, so an empty
result means the check passed; the suite report turns named checks into one
pass/fail row each."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: str | Sequence[str], count_name: str = "rows") -> DataFrame:
    """Non-NULL keys seen on more than one row, with how many rows."""
    cols = _cols(columns)
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    return (keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def check_accepted_values(df: DataFrame, column: str | Column, values: Sequence[str],
                          name: str | None = None, count_name: str = "rows") -> DataFrame:
    """Non-NULL values outside ``values`` (exact match), with row counts."""
    c = F.col(column) if isinstance(column, str) else column
    out = name or (column if isinstance(column, str) else "value")
    return (df.select(c.alias(out)).where(F.col(out).isNotNull() & ~F.col(out).isin(list(values)))
            .groupBy(out).agg(F.count(F.lit(1)).alias(count_name)))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row.

    The parent side is reduced to its distinct keys before the anti join, so
    repeated parent rows cost nothing in the shuffle.
    """
    keys = parent.select(F.col(field).alias("__parent_key")).where("__parent_key is not null").distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("__parent_key"), "left_anti"))


def check_single_value_per_group(df: DataFrame, group_by: str | Sequence[str], column: str,
                                 values_name: str = "values",
                                 count_name: str = "distinct_values") -> DataFrame:
    """Groups holding more than one distinct non-NULL value of ``column``.

    Distinct values are gathered with map-side deduplication, so a hot group
    ships each of its values once per partition, not once per row.
    """
    cols = _cols(group_by)
    pairs = df.where(F.col(column).isNotNull()).select(*cols, column).distinct()
    return (pairs.groupBy(*cols)
            .agg(F.array_sort(F.collect_list(column)).alias(values_name),
                 F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def check_business_rule(df: DataFrame, rule: Column | str) -> DataFrame:
    """Rows where ``rule`` is false; as with a SQL CHECK, NULL passes."""
    r = F.expr(rule) if isinstance(rule, str) else rule
    return df.where(~F.coalesce(r, F.lit(True)))


def check_suite_report(checks: Mapping[str, DataFrame], name_column: str = "check_name") -> DataFrame:
    """One row per named check: its failure count and whether it passed.

    Every check stays a lazy plan; the report is a union of per-check counts
    that Spark runs as one job.
    """
    rows = [df.select(F.lit(name).alias(name_column),
                      F.count(F.lit(1)).cast("long").alias("failures"))
            for name, df in checks.items()]
    return (reduce(DataFrame.unionByName, rows)
            .withColumn("passed", F.col("failures") == 0))
