"""Silver tables that are cleaned and tested before anyone reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.scalars import load_timestamp
from strata.operators.quality import check_suite_report
from strata.operators.snapshots import filter_latest_load
from strata.plans.football import DOC, LOADED_AT, MODELS, bronze_columns
from strata.plans.football_checks import silver_tests
from strata.plans.silver_columns import SILVER_COLUMNS
from strata.session import configure
from strata.sources.raw import read_feed
from strata.sources.tables import publish_build, replace_table, write_build

PUBLISHED = "pub_football"
RAW_COLUMNS = ("run_id", LOADED_AT, "document")
KEYS = {"matches": ["match_id"], "standings": ["team_id", "season", "standing_type"], "top_scorers": ["player_id", "season"]}


def newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: that of the latest load, then of the greater run, then of the greater document."""
    rest = [c for c in rows.columns if c not in (*keys, *RAW_COLUMNS)]
    newest = F.max(F.struct(load_timestamp(LOADED_AT).alias("load_ts"), "run_id", "document", *rest)).alias("newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[f"newest.{c}" for c in rest])


def publish_model(spark: SparkSession, raw: DataFrame, model: str) -> tuple:
    """Clean, test and publish one silver table; returns its counts.

    Rows with an incomplete key are stored as ``incomplete_<model>``. The clean
    rows are written and tested before the name ``<model>`` is switched to
    them; if a test fails, it stays with the build published before.
    """
    keys = KEYS[model]
    bronze = bronze_columns(filter_latest_load(raw, LOADED_AT), model, keep=("run_id", LOADED_AT, f"{DOC} AS document"))
    rows = MODELS[model][1](bronze, keep=RAW_COLUMNS)
    missing = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    incomplete = replace_table(rows.where(missing), PUBLISHED, f"incomplete_{model}").count()
    read = Observation()
    complete = rows.where(~missing).observe(read, F.count("*").alias("rows"))
    columns = [c for c in rows.columns if c not in RAW_COLUMNS]
    build = write_build(newest_rows(complete, keys).select(*columns), PUBLISHED, model, SILVER_COLUMNS[model])
    clean = spark.read.parquet(build)
    failed = check_suite_report(silver_tests(model, clean)).where("not passed").count()
    if not failed:
        publish_build(spark, PUBLISHED, model, build)
    kept, found = clean.count(), read.get["rows"]
    return model, incomplete + found, incomplete, found - kept, kept, failed, failed == 0


def publish_clean_silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish each silver table without incomplete and repeated rows, if its data tests pass."""
    configure(spark)
    report = [publish_model(spark, read_feed(spark, raw_dir, feed), model) for model, (feed, _) in MODELS.items()]
    return spark.createDataFrame(report, "table_name string, input_rows bigint, incomplete_rows bigint, duplicate_rows bigint, "
                                         "clean_rows bigint, failed_tests bigint, published boolean")
