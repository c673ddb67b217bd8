"""Layer tables: each layer is a catalog namespace; a table is replaced whole.

Every build of a table writes its own folder of Parquet files under the
session's warehouse folder. When the files are complete, one catalog statement
switches the table's name to them, schema and column comments included. A
reader that opened the table before still finds its files, builds that run at
the same time don't disturb each other (the last to finish wins), and a build
that stops halfway changes nothing. A new session finds the newest complete
build by its folder.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# File that completes a build; Spark skips names with a leading underscore.
BUILD_FILE = "_BUILD"


def _check_identifier(name: str) -> str:
    if not name.replace("_", "").isalnum():
        raise ValueError(f"invalid namespace or table name: {name!r}")
    return name


def table_location(spark: SparkSession, namespace: str, table: str) -> str:
    """Folder that holds the table's builds, under ``spark.sql.warehouse.dir``."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{_check_identifier(namespace)}/{_check_identifier(table)}"


def _switch(spark: SparkSession, namespace: str, table: str, folder: str) -> None:
    """Point the table's name at a build in one catalog statement."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    statement = f"CREATE OR REPLACE VIEW {namespace}.{table} AS SELECT * FROM parquet.`{folder}`"
    try:
        spark.sql(statement)
    except AnalysisException as error:
        # Two first builds at once: the name exists now, so it can be replaced.
        if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        spark.sql(statement)


def write_build(df: DataFrame, namespace: str, table: str, comments: Mapping[str, str] | None = None) -> str:
    """Write a build of ``namespace.table`` that no reader sees before ``publish_build``; returns its folder."""
    folder = f"{table_location(df.sparkSession, namespace, table)}/build-{time.time_ns():020d}-{uuid.uuid4().hex}"
    if comments:
        df = df.select(*[F.col(f"`{c}`").alias(c, metadata={"comment": comments[c]}) if c in comments
                         else F.col(f"`{c}`") for c in df.columns])
    df.write.parquet(folder)
    return folder


def publish_build(spark: SparkSession, namespace: str, table: str, folder: str, source: str | None = None) -> DataFrame:
    """Complete a written build and point the table's name at it; returns the build."""
    Files(spark).write_text(f"{folder}/{BUILD_FILE}", json.dumps({"source": source}))
    _switch(spark, namespace, table, folder)
    return spark.read.parquet(folder)


def replace_table(df: DataFrame, namespace: str, table: str, *, source: str | None = None,
                  comments: Mapping[str, str] | None = None) -> DataFrame:
    """Fully replace ``namespace.table`` (schema included) with ``df``.

    ``source`` names what the rows were made from (see ``table_source``);
    ``comments`` are stored with the columns they describe. Returns the build
    just written, which later builds of the same table don't change.
    """
    return publish_build(df.sparkSession, namespace, table, write_build(df, namespace, table, comments), source)


def table_builds(spark: SparkSession, namespace: str, table: str) -> list[str]:
    """Folders of the table's complete builds, oldest first.

    All but the last are only kept for readers that opened them; remove them
    with the storage's own tools once those have finished.
    """
    files, root = Files(spark), table_location(spark, namespace, table)
    return [f"{root}/{name}" for name in sorted(files.names(root))
            if name.startswith("build-") and BUILD_FILE in files.names(f"{root}/{name}")]


def table_source(spark: SparkSession, namespace: str, table: str) -> str | None:
    """What the newest build was made from; None without a build or a source."""
    builds = table_builds(spark, namespace, table)
    return json.loads(Files(spark).read_text(f"{builds[-1]}/{BUILD_FILE}"))["source"] if builds else None


def stored_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """The newest complete build of a layer table, registered under its name."""
    builds = table_builds(spark, namespace, table)
    if not builds:
        raise ValueError(f"{namespace}.{table} has not been stored")
    if not spark.catalog.tableExists(f"{namespace}.{table}"):
        _switch(spark, namespace, table, builds[-1])
    return spark.read.parquet(builds[-1])


class Files:
    """Files and folders on whatever storage a path names, through Hadoop."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _open(self, path: str):
        found = self.jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.conf)

    def qualified(self, path: str) -> str:
        found, fs = self._open(path)
        return fs.makeQualified(found).toString()

    def is_folder(self, path: str) -> bool:
        found, fs = self._open(path)
        return fs.getFileStatus(found).isDirectory()

    def names(self, folder: str) -> list[str]:
        found, fs = self._open(folder)
        return [s.getPath().getName() for s in fs.listStatus(found)] if fs.exists(found) else []

    def mark(self, path: str) -> None:
        found, fs = self._open(path)
        fs.create(found, True).close()

    def write_text(self, path: str, text: str) -> None:
        found, fs = self._open(path)
        out = fs.create(found, True)
        out.write(bytearray(text.encode()))
        out.close()

    def read_text(self, path: str) -> str:
        found, fs = self._open(path)
        stream = fs.open(found)
        text = self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return text

    def delete(self, path: str) -> None:
        found, fs = self._open(path)
        fs.delete(found, True)
