"""Keyed tables that a stream adds to while others read and compact them.

::

    <path>/batches/batch_id=N/   what micro-batch N adds; a replayed batch overwrites its own folder
    <path>/whole/through=N/      one row per key, with all batches up to N folded in
    <path>/manifest/             which of the whole tables count

What a batch adds are partial rows. ``merge`` folds partial rows of equal keys into one and may be
applied again and again, so it does not matter which batches a whole table already holds. A whole
table counts from the moment that the manifest names it; until then, and if its writer fails, readers
go on with the former one and the batches since.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pagecast.sources.files import exists, folders, remove_folder
from pagecast.sources.keyed import BATCH_COLUMN, write_batch, write_keyed


class LiveTable:
    def __init__(self, path: str, keys: list[str], schema: StructType, merge: Callable[[DataFrame], DataFrame]):
        self.path, self.keys, self.schema, self.merge = path, keys, schema, merge
        # Folders that this object wrote, and from which whole table on they are not read any more.
        self._made: dict[str, int] = {}

    def _batch_dir(self, batch_id: int) -> str:
        return os.path.join(self.path, "batches", f"{BATCH_COLUMN}={batch_id}")

    def add(self, partial: DataFrame, batch_id: int) -> None:
        """Write what a micro-batch adds; writing it again changes nothing."""
        write_batch(partial, os.path.join(self.path, "batches"), batch_id)
        self._made[self._batch_dir(batch_id)] = batch_id

    def latest_batch(self, spark: SparkSession) -> int:
        """The last batch that was added, or -1."""
        return max((int(f.partition("=")[2]) for f in folders(spark, os.path.join(self.path, "batches"))), default=self._through(spark))

    def _through(self, spark: SparkSession, before: int | None = None) -> int:
        manifest = os.path.join(self.path, "manifest")
        if not exists(spark, manifest):
            return -1
        known = spark.read.schema("through long").parquet(manifest)
        known = known if before is None else known.filter(F.col("through") < before)
        return -1 if (last := known.agg(F.max("through")).first()[0]) is None else last

    def parts(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The stored partial rows; ``before`` leaves out what that batch and later ones added."""
        through, found = self._through(spark, before), []
        if through >= 0:
            found.append(spark.read.schema(self.schema).parquet(os.path.join(self.path, "whole", f"through={through}")))
        batches = os.path.join(self.path, "batches")
        if exists(spark, batches):
            numbered = StructType([*self.schema.fields, StructField(BATCH_COLUMN, LongType())])
            since = spark.read.schema(numbered).parquet(batches).filter(F.col(BATCH_COLUMN) > through)
            found.append((since if before is None else since.filter(F.col(BATCH_COLUMN) < before)).drop(BATCH_COLUMN))
        return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """One row per key."""
        return self.merge(self.parts(spark, before))

    def compact(self, spark: SparkSession, through: int | None = None) -> None:
        """Fold all batches up to ``through``, or the latest one, into a new whole table.

        Batches may be added meanwhile. Folders that the former whole table already replaced are removed
        if this object wrote them; so readers that began before have time to finish.
        """
        through = self.latest_batch(spark) if through is None else through
        former = self._through(spark)
        if through <= former:
            return
        whole = os.path.join(self.path, "whole", f"through={through}")
        write_keyed(self.read(spark, through + 1), whole, self.keys)
        spark.createDataFrame([(through,)], "through long").coalesce(1).write.mode("append").parquet(os.path.join(self.path, "manifest"))
        for folder in [f for f, replaced in self._made.items() if replaced <= former]:
            remove_folder(spark, folder)
            del self._made[folder]
        self._made[whole] = through + 1
