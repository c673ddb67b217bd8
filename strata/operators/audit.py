"""Load audits of raw feeds: per-run health, same-day reloads, gaps,
newest load, and quarantine of unreadable documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.json import document, json_field, with_document
from strata.operators.discovery import as_object
from strata.operators.snapshots import day_of


def _doc_state(column: str):
    return document(column).try_cast("map<string,variant>")


def run_audit(df: DataFrame, run_col: str, loaded_at: str, doc_col: str) -> DataFrame:
    """Per run: rows, distinct and repeated rows, unreadable documents, NULL
    dates and the run's load day (the greatest UTC day of its dates).

    Distinct rows are (load time, document) pairs with NULLs equal. The
    document enters the shuffle as a SHA-256 digest, so the exchange carries
    32 bytes per row instead of the document, and repeated rows collapse in
    the map-side partial aggregation.
    """
    keyed = df.select(
        F.col(run_col).alias("run_id"), F.col(loaded_at).alias("__at"),
        F.sha2(F.col(doc_col), 256).alias("__digest"),
        F.coalesce(_doc_state(doc_col).isNull(), F.lit(True)).alias("__bad"),
        day_of(df, loaded_at).alias("__day"))
    pairs = (keyed.groupBy("run_id", "__at", "__digest")
             .agg(F.count(F.lit(1)).alias("__n"), F.max("__bad").alias("__bad"),
                  F.max("__day").alias("__day")))
    return (pairs.groupBy("run_id")
            .agg(F.max("__day").alias("load_day"),
                 F.sum("__n").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.sum(F.when(F.col("__bad"), F.col("__n")).otherwise(0)).alias("bad_documents"),
                 F.sum(F.when(F.col("__at").isNull(), F.col("__n")).otherwise(0)).alias("null_dates"))
            .select("run_id", "load_day", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                    "bad_documents", "null_dates"))


def reload_days(df: DataFrame, run_col: str, loaded_at: str) -> DataFrame:
    """UTC days loaded by two or more runs, with the sorted run ids and rows."""
    days = (df.select(day_of(df, loaded_at).alias("load_day"), F.col(run_col).alias("run_id"))
            .where("load_day is not null")
            .groupBy("load_day", "run_id").agg(F.count(F.lit(1)).alias("n")))
    return (days.groupBy("load_day")
            .agg(F.array_sort(F.collect_list("run_id")).alias("run_ids"),
                 F.sum("n").alias("rows"))
            .where(F.size("run_ids") >= 2))


def missing_days(df: DataFrame, loaded_at: str) -> DataFrame:
    """Calendar days strictly between the first and last load day with no load."""
    days = df.select(day_of(df, loaded_at).alias("day")).where("day is not null").distinct()
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("missing_day"))
    return calendar.join(days, calendar["missing_day"] == days["day"], "left_anti")


def newest_load(df: DataFrame, run_col: str, loaded_at: str) -> DataFrame:
    """Newest UTC load day with its rows and distinct runs."""
    dated = df.select(day_of(df, loaded_at).alias("day"), F.col(run_col).alias("run_id"))
    newest = dated.agg(F.max("day")).scalar()
    return (dated.where(F.col("day") == newest)
            .agg(F.max("day").alias("latest_day"), F.count(F.lit(1)).alias("rows_on_day"),
                 F.count_distinct("run_id").alias("runs_on_day")))


def has_payload(doc: Column, payload_key: str) -> Column:
    """Whether a parsed document can be flattened: an object with an object under the payload key."""
    return as_object(json_field(doc, [payload_key])).isNotNull()


def split_invalid(df: DataFrame, doc_col: str, payload_key: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, invalid rows with a ``reason`` column).

    Reasons: 'null_data', 'unparseable' (not a JSON object) or 'no_payload'
    (the payload key is missing, null or not an object). Each document is
    parsed once.
    """
    doc = F.col("__doc")
    reason = F.when(~has_payload(doc, payload_key),
                    F.when(F.col(doc_col).isNull(), "null_data")
                    .when(doc.try_cast("map<string,variant>").isNull(), "unparseable")
                    .otherwise("no_payload"))
    tagged = with_document(df, doc_col, keep=df.columns).withColumn("reason", reason).drop("__doc")
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    invalid = tagged.where(F.col("reason").isNotNull())
    return valid, invalid
