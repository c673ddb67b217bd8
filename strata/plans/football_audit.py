"""Load audits of the raw football feeds: per-run health, same-day reloads,
gaps in the match feed, the newest load of each feed, quarantine of
unreadable documents and spelling variants of team names."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.json import json_scalar, with_document
from strata.functions.scalars import cast_int64
from strata.operators.audit import (
    has_payload, missing_days, newest_load, reload_days, run_audit, split_invalid,
)
from strata.operators.discovery import with_shapes
from strata.operators.flatten import flatten_json
from strata.plans.football import (
    BRONZE, DOC, FEEDS, LEVELS, LOADED_AT, MATCHES, PASS_THROUGH, PAYLOAD, STANDINGS, TEAMS,
    TOP_SCORERS, table_name,
)
from strata.session import configure
from strata.sources.raw import read_feed
from strata.sources.tables import replace_table

QUARANTINE = "qrn_football"


def _per_feed(spark: SparkSession, raw_dir: str, build, feeds=FEEDS) -> DataFrame:
    configure(spark)
    parts = [build(read_feed(spark, raw_dir, name)).select(F.lit(name).alias("table_name"), "*")
             for name in feeds]
    return reduce(DataFrame.unionByName, parts)


def raw_load_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per feed and scraper run: rows, repeated rows, bad documents, NULL dates."""
    return _per_feed(spark, raw_dir, lambda raw: run_audit(raw, "run_id", LOADED_AT, DOC))


def same_day_reloads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """UTC days on which a feed was loaded by two or more runs."""
    return _per_feed(spark, raw_dir, lambda raw: reload_days(raw, "run_id", LOADED_AT))


def missing_load_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days between the first and last load of the match feed with no load."""
    configure(spark)
    return missing_days(read_feed(spark, raw_dir, MATCHES), LOADED_AT)


def latest_load_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest load day of each feed with its rows and runs."""
    return _per_feed(spark, raw_dir, lambda raw: newest_load(raw, "run_id", LOADED_AT))


def quarantine_feed(raw: DataFrame, feed: str) -> DataFrame:
    """Store a feed's invalid rows in the quarantine namespace, with the reason."""
    _, invalid = split_invalid(raw, DOC, PAYLOAD)
    rows = invalid.select(F.lit(feed).alias("table_name"), "run_id",
                          F.col(LOADED_AT).cast("string").alias(LOADED_AT), "reason", DOC)
    return replace_table(rows, QUARANTINE, table_name(QUARANTINE, feed.removeprefix("football_")))


def bronze_from_valid(raw: DataFrame, feed: str, shapes: DataFrame | None = None) -> DataFrame:
    """Flatten and store the valid rows of a feed's newest load day.

    The newest day is taken over all rows, invalid ones included, so a day
    that brought nothing valid gives an empty table. ``shapes`` are those of
    the valid documents, if stored already.
    """
    valid = flatten_json(raw, DOC, payload_key=PAYLOAD, keep=PASS_THROUGH, levels=LEVELS, max_depth=LEVELS,
                         where=lambda doc: has_payload(doc, PAYLOAD), latest_by=LOADED_AT, shapes=shapes)
    return replace_table(valid, BRONZE, table_name(BRONZE, f"{feed.removeprefix('football_')}_valid"))


def separate_invalid(raw: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Quarantine a feed's invalid rows and flatten its valid ones; returns both stored tables.

    All documents are parsed once, for both. Until both tables are stored, the
    executors' disks keep the invalid rows and the shapes of valid documents.
    """
    checked = with_shapes(raw, DOC, lambda doc: has_payload(doc, PAYLOAD)).persist(StorageLevel.DISK_ONLY)
    try:
        invalid = checked.where("shape is null").select(*raw.columns)
        return quarantine_feed(invalid, feed), bronze_from_valid(raw, feed, checked)
    finally:
        checked.unpersist()


def bronze_teams_quarantined(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Team details of the newest day from valid rows; invalid rows are stored aside."""
    raw = read_feed(configure(spark), raw_dir, TEAMS)
    _, valid = separate_invalid(raw, TEAMS)
    return valid


def quarantine_invalid_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine every feed's invalid documents and return them; the valid
    rows of each feed are flattened and stored."""
    configure(spark)
    stored = [separate_invalid(read_feed(spark, raw_dir, feed), feed) for feed in FEEDS]
    return reduce(DataFrame.unionByName, [invalid for invalid, _ in stored])


@F.pandas_udf(StringType())
def normal_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, outer white space trimmed, case-folded."""
    import unicodedata

    return names.map(lambda s: None if s is None
                     else unicodedata.normalize("NFC", s).strip().casefold())


def team_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct (team_id, name) pairs over every parseable row of the match,
    standings, top-scorer and team feeds."""
    doc = F.col("__doc")

    def pairs(feed: str, roles: list[list[str]]) -> DataFrame:
        parsed = with_document(read_feed(spark, raw_dir, feed), DOC, objects_only=True)
        structs = F.array(*[F.struct(
            cast_int64(json_scalar(doc, [PAYLOAD, *r, "id"])).alias("team_id"),
            json_scalar(doc, [PAYLOAD, *r, "name"]).alias("name")) for r in roles])
        return parsed.select(F.inline(structs))

    parts = [pairs(MATCHES, [["homeTeam"], ["awayTeam"]]), pairs(STANDINGS, [["team"]]),
             pairs(TOP_SCORERS, [["team"]]), pairs(TEAMS, [[]])]
    return (reduce(DataFrame.unionByName, parts)
            .where(F.col("team_id").isNotNull() & F.col("name").isNotNull()).distinct())


def team_name_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Teams carrying two or more exact spellings of their name.

    Names are reduced to distinct (team, name) pairs with a map-side
    aggregation before the Python normaliser runs, so it sees each spelling
    once per team rather than once per row.
    """
    configure(spark)
    names = team_names(spark, raw_dir)
    return (names.withColumn("normal", normal_name("name"))
            .groupBy("team_id").agg(
                F.array_sort(F.collect_set("name")).alias("variants"),
                F.count(F.lit(1)).alias("exact_names"),
                F.count_distinct("normal").alias("normal_names"))
            .where(F.col("exact_names") >= 2))


# Reference SQL (DuckDB) for the audits, over views named like the feeds.
# UTC load day of execution_date text: offsets are converted, text without
# one is UTC, and text must start with a date.
_SQL_LOAD_DAY = (r"CASE WHEN regexp_matches(execution_date, '^\s*\d{4}-\d{2}-\d{2}') THEN "
                 r"CAST(CASE WHEN regexp_matches(execution_date, '(Z|[+-]\d{2}:?\d{2})$') "
                 r"THEN timezone('UTC', TRY_CAST(execution_date AS TIMESTAMPTZ)) "
                 r"ELSE TRY_CAST(execution_date AS TIMESTAMP) END AS DATE) END")
_SQL_ALL_FEEDS = " UNION ALL ".join(
    f"SELECT '{f}' AS table_name, run_id, execution_date, data FROM {f}" for f in FEEDS)

LATEST_LOAD_DATE_SQL = f"""
WITH feeds AS ({_SQL_ALL_FEEDS}),
dated AS (SELECT table_name, run_id, {_SQL_LOAD_DAY} AS day FROM feeds),
newest AS (SELECT table_name, max(day) AS latest_day FROM dated GROUP BY table_name)
SELECT n.table_name, n.latest_day, count(*) AS rows_on_day,
       count(DISTINCT d.run_id) AS runs_on_day
FROM newest n JOIN dated d ON d.table_name = n.table_name AND d.day = n.latest_day
GROUP BY n.table_name, n.latest_day
"""

RAW_LOAD_AUDIT_SQL = f"""
WITH feeds AS ({_SQL_ALL_FEEDS}),
tagged AS (
  SELECT table_name, run_id, execution_date, data, {_SQL_LOAD_DAY} AS day,
         NOT coalesce(CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' END, false) AS bad
  FROM feeds),
distinct_pairs AS (
  SELECT table_name, run_id, count(*) AS n
  FROM (SELECT DISTINCT table_name, run_id, execution_date, data FROM tagged)
  GROUP BY table_name, run_id)
SELECT t.table_name, t.run_id, max(t.day) AS load_day, count(*) AS rows,
       max(p.n) AS distinct_rows, count(*) - max(p.n) AS repeated_rows,
       count(*) FILTER (WHERE t.bad) AS bad_documents,
       count(*) FILTER (WHERE t.execution_date IS NULL) AS null_dates
FROM tagged t JOIN distinct_pairs p ON p.table_name = t.table_name AND p.run_id = t.run_id
GROUP BY t.table_name, t.run_id
"""

SAME_DAY_RELOADS_SQL = f"""
WITH feeds AS ({_SQL_ALL_FEEDS}),
dated AS (SELECT table_name, run_id, {_SQL_LOAD_DAY} AS day FROM feeds)
SELECT table_name, day AS load_day, list_sort(list(DISTINCT run_id)) AS run_ids,
       count(*) AS rows
FROM dated WHERE day IS NOT NULL
GROUP BY table_name, day
HAVING count(DISTINCT run_id) >= 2
"""

MISSING_LOAD_DAYS_SQL = f"""
WITH days AS (SELECT DISTINCT {_SQL_LOAD_DAY.replace('execution_date', 'm.execution_date')} AS day
              FROM football_matches m),
bounds AS (SELECT min(day) AS lo, max(day) AS hi FROM days)
SELECT CAST(g.d AS DATE) AS missing_day
FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) AS g(d)
WHERE CAST(g.d AS DATE) NOT IN (SELECT day FROM days WHERE day IS NOT NULL)
"""
