"""Sets of stored views that are replaced together.

::

    <root>/version=N/<view>/   the views of one set
    <root>/manifest/           which sets are complete

A set is written to a folder of its own and counts once the manifest names it. Readers get all views
from the latest complete set, so a failure halfway, or a set that is still being written, leaves them with
the former one. Hourly views lie by UTC date, so that a report reads only the dates of its window; other views
are clustered by their keys. Ids that are looked up have Bloom filters, which let a lookup skip what does
not hold the id.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.operators.views import VIEW_KEYS
from pagecast.sources.files import exists, folders
from pagecast.sources.keyed import read_by_date, read_partitioned_range, write_by_date, write_keyed

HOURS = ("hour_window_start", "time_window_start")
LOOKUPS = {"pages_by_user": ["user_id", "page_id"], "page_by_id": ["page_id"]}


class PublishedViews:
    def __init__(self, root: str):
        self.root = root

    def _folder(self, version: int, name: str) -> str:
        return os.path.join(self.root, f"version={version}", name)

    def publish(self, spark: SparkSession, views: dict[str, DataFrame]) -> int:
        """Write views by name, then let readers see them all; returns the set's number."""
        version = max((int(f.partition("=")[2]) for f in folders(spark, self.root) if "=" in f), default=-1) + 1
        for name, view in views.items():
            keys = VIEW_KEYS[name]
            if keys[0] in HOURS:
                write_by_date(view, self._folder(version, name), keys[0], keys, by_hour=False)
            else:
                write_keyed(view, self._folder(version, name), keys, lookups=LOOKUPS.get(name, ()))
        complete = spark.createDataFrame([(version, name) for name in views], "version int, name string")
        complete.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "manifest"))
        return version

    def _latest(self, spark: SparkSession, name: str) -> str:
        manifest = os.path.join(self.root, "manifest")
        complete = spark.read.parquet(manifest) if exists(spark, manifest) else spark.createDataFrame([], "version int, name string")
        last = complete.groupBy("version").agg(F.collect_set("name").alias("names")).orderBy(F.desc("version")).first()
        if last is None or name not in last.names:
            raise LookupError(f"no view {name} has been published in {self.root}")
        return self._folder(last.version, name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """A whole view."""
        path, key = self._latest(spark, name), VIEW_KEYS[name][0]
        return read_by_date(spark, path, key).drop("date") if key in HOURS else spark.read.parquet(path)

    def read_hours(self, spark: SparkSession, name: str, start: datetime, end: datetime) -> DataFrame:
        """The hours ``start <= hour < end`` of an hourly view; only their dates are read."""
        return read_partitioned_range(spark, self._latest(spark, name), VIEW_KEYS[name][0], start, end).drop("date")
