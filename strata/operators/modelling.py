"""Modelling steps: null handling, latest-row deduplication and splitting a
wide table into a fact and a dimension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def handle_nulls(df: DataFrame, defaults: Mapping[str, object] | None = None,
                 required: Sequence[str] = ()) -> DataFrame:
    """Drop rows missing any ``required`` column, then fill ``defaults``."""
    out = df.na.drop(subset=list(required)) if required else df
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType)))
    return out


def _orders(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in order_by]


def deduplicate_latest(df: DataFrame, keys: Sequence[str],
                       order_by: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` (strings sort newest
    first, NULLs last). Give enough order columns for a deterministic pick.

    Planned as a max over a struct of the order columns, which Spark
    aggregates partially on the map side, so a hot key is reduced before
    the shuffle instead of being sorted whole in one task.
    """
    cols = _orders(order_by)
    if all(isinstance(c, str) for c in order_by):
        rest = [c for c in df.columns if c not in keys]
        order_names = list(order_by)
        payload = [c for c in rest if c not in order_names]
        # Sort key: order columns (NULL sorts lowest in max), then the other
        # columns so that rows equal on the order columns still pick one.
        key_struct = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order_names)],
                              F.struct(*payload).alias("rest"))
        best = (df.groupBy(*keys).agg(F.max(key_struct).alias("__best")))
        return best.select(*keys, *[F.col(f"__best.k{i}").alias(c) for i, c in enumerate(order_names)],
                           *[F.col(f"__best.rest.{c}").alias(c) for c in payload]).select(*df.columns)
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def split_fact_dimension(df: DataFrame, roles: Mapping[str, Mapping[str, str]], key: str,
                         order_by: Sequence[str], keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Extract a dimension from role column sets (e.g. home and away team).

    ``roles`` maps a role name to {dimension column: source column}; the
    ``key`` dimension column identifies the member. The dimension keeps the
    newest attributes per key by ``order_by`` (columns of ``df``); the fact
    keeps ``keep`` plus each role's key column.
    """
    parts = []
    for role, mapping in roles.items():
        parts.append(df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()],
                               *[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)]))
    members = reduce(DataFrame.unionByName, parts).where(F.col(key).isNotNull())
    dim = deduplicate_latest(members, [key], [f"__o{i}" for i in range(len(order_by))])
    dim = dim.drop(*[f"__o{i}" for i in range(len(order_by))])
    fact_cols = list(keep) + [mapping[key] for mapping in roles.values()]
    return df.select(*fact_cols), dim


def with_inferred_members(dimension: DataFrame, key: str, fact_keys: DataFrame) -> DataFrame:
    """The dimension plus a row for every non-NULL fact key that it lacks.

    ``fact_keys`` has one column, in any number of rows per key. Added rows hold
    NULL in every other column; ``inferred`` marks them.
    """
    keys = fact_keys.toDF(key).where(F.col(key).isNotNull()).distinct()
    missing = keys.join(dimension.select(key), key, "left_anti")
    return (dimension.withColumn("inferred", F.lit(False))
            .unionByName(missing.withColumn("inferred", F.lit(True)), allowMissingColumns=True))


def broken_keys(dimension: DataFrame, key: str, fact_keys: DataFrame) -> DataFrame:
    """Non-NULL fact keys that don't find exactly one dimension row, with the rows they find."""
    keys = fact_keys.toDF(key).where(F.col(key).isNotNull()).distinct()
    found = dimension.groupBy(key).agg(F.count("*").alias("rows"))
    return keys.join(found, key, "left").na.fill(0, ["rows"]).where("rows <> 1")
