"""Selecting loads: the newest load day of a raw table and its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.scalars import load_day


def day_of(df: DataFrame, column: str) -> Column:
    """UTC load day of ``column``, whatever its type; NULL when unreadable."""
    return load_day(F.col(column), df.schema[column].dataType)


def latest_day(df: DataFrame, column: str) -> DataFrame:
    """One row, one column ``latest_day``: the newest UTC load day."""
    return df.select(F.max(day_of(df, column)).alias("latest_day"))


def filter_latest_load(df: DataFrame, column: str, loads: DataFrame | None = None) -> DataFrame:
    """Keep every row whose load day is the newest one in ``df``.

    The maximum is taken over the whole input, before any other predicate,
    and is planned as a scalar subquery so that a table partitioned by day
    is pruned to one partition. Rows with unreadable dates never match, and
    several loads on the newest day all survive. One day's rows tend to lie
    in few files, so they are dealt evenly to all tasks for the work that
    follows. ``loads``, if given, holds ``column`` of all rows of ``df`` and is
    cheaper to read.
    """
    newest = latest_day(df if loads is None else loads, column).scalar()
    return df.where(day_of(df, column) == newest).hint("rebalance")
