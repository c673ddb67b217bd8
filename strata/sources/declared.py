"""Sources declared as data: one declaration per feed, and one bronze table for each."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import json_scalar
from strata.operators.flatten import flatten_json
from strata.sources.raw import feed_path, read_feed
from strata.sources.tables import replace_table


@dataclass(frozen=True)
class Declaration:
    """Where a feed's documents are and what of them its bronze table holds.

    - ``source``, ``feed``: name the bronze table, brz_<source>__<feed>;
    - ``table``: raw table; ``column``: its JSON documents;
    - ``payload_key``: key of the payload in an enveloped document, else None;
    - ``pass_through``: raw columns kept as they are;
    - ``loaded_at``: column whose newest UTC day is kept;
    - ``where``: payload paths and the text that each must hold;
    - ``ignore``: top-level keys left out with all below them;
    - ``levels``: depth to which objects become columns.
    """

    source: str
    feed: str
    table: str
    column: str
    loaded_at: str
    payload_key: str | None = None
    pass_through: tuple[str, ...] = ()
    where: Mapping[str, str] = field(default_factory=dict)
    ignore: tuple[str, ...] = ()
    levels: int = 3

    @property
    def namespace(self) -> str:
        return f"brz_{self.source}"

    @property
    def table_name(self) -> str:
        return f"{self.namespace}__{self.feed}"

    def qualifies(self, doc: Column) -> Column:
        """Whether a parsed document meets every condition of ``where``."""
        prefix = [] if self.payload_key is None else [self.payload_key]
        met = F.lit(True)
        for path, text in self.where.items():
            met = met & (json_scalar(doc, [*prefix, *path.split(".")]) == text)
        return met


def read_declarations(path: str | Path) -> list[Declaration]:
    """Declarations from a JSON file: a list of objects with the fields of Declaration."""
    return [Declaration(**{k: tuple(v) if isinstance(v, list) else v for k, v in entry.items()})
            for entry in json.loads(Path(path).read_text())]


def bronze_rows(raw: DataFrame, feed: Declaration, sample_rows: int | None = None) -> DataFrame:
    """The newest load day of a declared feed, one string column per JSON path."""
    return flatten_json(raw, feed.column, payload_key=feed.payload_key, keep=feed.pass_through,
                        where=feed.qualifies if feed.where else None, ignore=feed.ignore,
                        levels=feed.levels, max_depth=feed.levels, latest_by=feed.loaded_at, sample_rows=sample_rows)


def store_bronze(spark: SparkSession, raw_dir: str, feed: Declaration) -> DataFrame:
    """Build and store the bronze table of one declared feed; returns the stored table."""
    rows = bronze_rows(read_feed(spark, raw_dir, feed.table), feed)
    return replace_table(rows, feed.namespace, feed.table_name, source=feed_path(spark, raw_dir, feed.table))


def refresh_bronze(spark: SparkSession, raw_dir: str, feeds: list[Declaration]) -> DataFrame:
    """Rebuild the bronze table of every declared feed; one row per table with its rows and columns."""
    report = []
    for feed in feeds:
        stored = store_bronze(spark, raw_dir, feed)
        report.append((feed.namespace, feed.table_name, stored.count(), len(stored.columns)))
    return spark.createDataFrame(report, "namespace string, table_name string, row_count bigint, column_count bigint")
