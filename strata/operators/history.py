"""Change tracking over timestamped observations: Type 2 history, snapshot
folding, latest state per key and transitions between observations.

Observations are ordered by an instant and a tie-break column (the load
time and the run id). Rows equal on key, instant and tie-break are repeats
of one observation and collapse before any window, through an aggregation
that Spark partially applies on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_FROM, VALID_TO, IS_CURRENT = "valid_from", "valid_to", "is_current"


def collapse_repeats(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str,
                     values: Sequence[str]) -> DataFrame:
    """One row per (keys, ts, tiebreak) with NULL keys and instants dropped.

    When repeats disagree, the greatest value tuple is kept, so the result
    does not depend on partitioning.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, ts]])
    if not values:
        return df.where(present).select(*keys, ts, tiebreak).distinct()
    best = F.max(F.struct(*[F.col(c) for c in values])).alias("__v")
    return (df.where(present).groupBy(*keys, ts, tiebreak).agg(best)
            .select(*keys, ts, tiebreak, *[F.col(f"__v.{c}").alias(c) for c in values]))


def same_values(tracked: Sequence[str], left: str = "", right: str = "__prev_") -> Column:
    """Null-safe equality of every tracked column with its ``right`` copy."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in tracked])


def scd2_history(df: DataFrame, keys: Sequence[str], tracked: Sequence[str], ts: str,
                 tiebreak: str) -> DataFrame:
    """Type 2 versions from observations.

    A version starts at a key's first observation and whenever a tracked
    value differs, null-safely, from the previous observation. Versions are
    valid over [valid_from, valid_to); the open one has NULL valid_to and
    is_current true.
    """
    obs = collapse_repeats(df, keys, ts, tiebreak, tracked)
    order = Window.partitionBy(*keys).orderBy(F.col(ts), F.col(tiebreak))
    prev = obs.select(*keys, ts, *tracked,
                      F.row_number().over(order).alias("__rn"),
                      *[F.lag(c).over(order).alias(f"__prev_{c}") for c in tracked])
    starts = prev.where((F.col("__rn") == 1) | ~same_values(tracked))
    versions = Window.partitionBy(*keys).orderBy(F.col("__rn"))
    return (starts.select(*keys, *tracked, F.col(ts).alias(VALID_FROM), "__rn")
            .withColumn(VALID_TO, F.lead(VALID_FROM).over(versions))
            .withColumn(IS_CURRENT, F.lead("__rn").over(versions).isNull())
            .drop("__rn"))


def scd2_apply_snapshot(history: DataFrame, snapshot: DataFrame, keys: Sequence[str],
                        tracked: Sequence[str], ts: str) -> DataFrame:
    """Fold a snapshot (one row per key, instant in ``ts``) into a history.

    Unchanged keys keep their open version; a changed key's open version is
    closed at the snapshot instant and a new one opens there; new keys open
    a version; keys absent from the snapshot stay open. Snapshot rows no
    newer than the open version change nothing, so applying the same
    snapshot twice gives the same history.
    """
    cols = [*keys, *tracked, VALID_FROM, VALID_TO, IS_CURRENT]
    closed = history.where(~F.col(IS_CURRENT)).select(*cols)
    current = history.where(F.col(IS_CURRENT)).select(*cols)
    snap = snapshot.select(*keys, *[F.col(c).alias(f"__snap_{c}") for c in tracked],
                           F.col(ts).alias("__snap_ts"))
    joined = current.join(snap, list(keys), "full_outer")
    has_open = F.col(VALID_FROM).isNotNull()
    has_snap = F.col("__snap_ts").isNotNull()
    changed = has_open & has_snap & (F.col("__snap_ts") > F.col(VALID_FROM)) & \
        ~same_values(tracked, right="__snap_")
    kept_open = joined.where(has_open).select(
        *keys, *tracked, VALID_FROM,
        F.when(changed, F.col("__snap_ts")).otherwise(F.col(VALID_TO)).alias(VALID_TO),
        (~changed).alias(IS_CURRENT))
    opened = joined.where(has_snap & (~has_open | changed)).select(
        *keys, *[F.col(f"__snap_{c}").alias(c) for c in tracked],
        F.col("__snap_ts").alias(VALID_FROM), F.lit(None).cast("timestamp").alias(VALID_TO),
        F.lit(True).alias(IS_CURRENT))
    return closed.unionByName(kept_open).unionByName(opened)


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str,
                   values: Sequence[str]) -> DataFrame:
    """Each key's last observation by (ts, tiebreak), with its ts and tiebreak.

    A max over a struct led by the order columns: Spark pre-aggregates it
    on the map side, so a key with many observations costs one row per
    partition in the shuffle.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, ts]])
    best = F.max(F.struct(F.col(ts).alias("__ts"), F.col(tiebreak).alias("__tb"),
                          *[F.col(c) for c in values])).alias("__v")
    return (df.where(present).groupBy(*keys).agg(best)
            .select(*keys, F.col("__v.__ts").alias(ts), F.col("__v.__tb").alias(tiebreak),
                    *[F.col(f"__v.{c}").alias(c) for c in values]))


def transitions(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, column: str,
                carry: Sequence[str] = ()) -> DataFrame:
    """Consecutive observations of a key whose ``column`` differs (NULL is a
    value of its own): from_<column>, to_<column> and the ``carry`` columns
    of the later observation."""
    obs = collapse_repeats(df, keys, ts, tiebreak, [column, *carry])
    order = Window.partitionBy(*keys).orderBy(F.col(ts), F.col(tiebreak))
    prev = obs.select(*keys, *carry, F.lag(column).over(order).alias("__from"),
                      F.col(column).alias("__to"), F.row_number().over(order).alias("__rn"))
    return (prev.where((F.col("__rn") > 1) & ~F.col("__from").eqNullSafe(F.col("__to")))
            .select(*keys, *carry, F.col("__from").alias(f"from_{column}"),
                    F.col("__to").alias(f"to_{column}")))


def max_seen_before(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str,
                    column: str, out: str = "max_seen_before") -> DataFrame:
    """Every row of ``df`` with the greatest ``column`` among strictly
    earlier observations of its key (NULL when none).

    Repeats of one observation are not earlier than each other: the
    running maximum is taken over per-observation maxima, then joined back.
    """
    groups = (df.groupBy(*keys, ts, tiebreak).agg(F.max(column).alias("__m")))
    order = Window.partitionBy(*keys).orderBy(F.col(ts), F.col(tiebreak)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = groups.select(*keys, ts, tiebreak, F.max("__m").over(order).alias(out))
    return df.join(before, [*keys, ts, tiebreak], "inner")


def field_changes(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, names: Sequence[str],
                  values: str) -> DataFrame:
    """One row per field whose value differs from the key's previous observation.

    ``values`` is an array of text with one place per field of ``names``; NULL
    equals NULL. Returns the keys, ts and tiebreak of the later observation,
    path, old_value and new_value. A whole observation travels once, as one row,
    and fields are only taken apart where something changed.
    """
    obs = collapse_repeats(df.repartition(*keys), keys, ts, tiebreak, [values])
    order = Window.partitionBy(*keys).orderBy(F.col(ts), F.col(tiebreak))
    fields = F.arrays_zip(F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("path"), F.col("__old").alias("old_value"),
                          F.col(values).alias("new_value"))
    return (obs.withColumn("__old", F.lag(values).over(order)).where(F.col("__old").isNotNull())
            .select(*keys, ts, tiebreak, F.inline(F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"])))))
