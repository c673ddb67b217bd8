"""Stored state split by a hash of its key, of which a change rewrites only the parts it touches."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import Files

PART = "part"


class KeyedState:
    """A table under ``location`` whose rows lie in ``parts`` parts by a hash of ``key``.

    Version n writes the parts that it changes to their own folders and then a
    list of all current part folders. That list completes the version, so a stop
    leaves the version before, and writing a version again replaces it. Parts
    that this object wrote itself are removed once two later lists do without
    them; the last but one stays whole for a batch that is repeated.

    ``parts`` should grow with the table, so that a part suits one task. It is
    fixed for a location.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str, key: str, parts: int = 64):
        self.spark, self.schema, self.key, self.parts = spark, schema, key, parts
        self.location, self.files = location.rstrip("/"), Files(spark)
        self.written: set[str] = set()

    def versions(self) -> list[int]:
        return sorted(int(name) for name in self.files.names(f"{self.location}/versions") if name.isdigit())

    def folders(self, before: int | None = None) -> dict[str, str]:
        """Current folder of each part, as of the newest version or the newest one older than ``before``."""
        found = [v for v in self.versions() if before is None or v < before]
        return json.loads(self.files.read_text(f"{self.location}/versions/{found[-1]}")) if found else {}

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.location}/{f}" for f in folders])

    def read(self) -> DataFrame:
        """All rows of the newest version."""
        return self._rows(list(self.folders().values()))

    def merge(self, changes: DataFrame, version: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Rewrite the touched parts as ``combine(changes, stored rows of those parts)``; returns their new rows.

        Every row of the result must lie in a touched part, as it does if its key comes from either side.
        """
        touched = [str(r[0]) for r in changes.select(self.part()).distinct().collect()]
        stored = self.folders(before=version)
        merged = combine(changes, self._rows([stored[p] for p in touched if p in stored]))
        return self.replace(merged, touched, version)

    def replace(self, rows: DataFrame, touched: list[str], version: int) -> DataFrame:
        """Store ``rows`` as all there is in the ``touched`` parts; returns them as stored."""
        kept = {p: f for p, f in self.folders(before=version).items() if p not in touched}
        target = f"data/v={version}"
        if touched:
            columns = self.spark.createDataFrame([], self.schema).columns
            (rows.select(*columns, self.part()).repartition(len(touched), PART)
             .write.mode("overwrite").partitionBy(PART).parquet(f"{self.location}/{target}"))
        new = {n.partition("=")[2]: f"{target}/{n}" for n in (self.files.names(f"{self.location}/{target}") if touched else [])
               if n.startswith(f"{PART}=")}
        self.files.write_text(f"{self.location}/versions/{version}", json.dumps(kept | new))
        self._remove_replaced(version)
        self.written |= set(new.values())
        return self._rows(list(new.values()))

    def touched(self, version: int) -> list[str]:
        """Parts that a version wrote."""
        return [p for p, folder in self.folders(before=version + 1).items() if folder.startswith(f"data/v={version}/")]

    def part(self) -> Column:
        """Part in which a row lies."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).alias(PART)

    def _remove_replaced(self, version: int) -> None:
        needed = {*self.folders().values(), *self.folders(before=version).values()}
        for folder in self.written - needed:
            self.files.delete(f"{self.location}/{folder}")
        self.written &= needed
