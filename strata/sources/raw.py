"""Raw feeds: one Parquet table per feed, one JSON document per row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from strata.sources.tables import Files

# Session setting: number of partitions that feeds are dealt to after the scan.
FEED_PARTITIONS = "spark.strata.feedPartitions"


def feed_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Full address of a raw table, which stored tables note as their source."""
    return Files(spark).qualified(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, base_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read the raw table ``name`` stored as ``<base_dir>/<name>.parquet``.

    A small feed stored as one row group is scanned, and its JSON parsed, by a
    single task. ``partitions``, or else the session setting
    ``spark.strata.feedPartitions``, deals its rows to that many tasks; without
    either the feed is read as it lies and never shuffled.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    partitions = partitions or int(spark.conf.get(FEED_PARTITIONS, "0"))
    return df.repartition(partitions) if partitions else df


def read_feeds(spark: SparkSession, base_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_feed(spark, base_dir, name) for name in names}
