"""Keyed views kept current from one stream.

Each micro-batch is read and decoded once. Records that landed before are left out by their log offsets,
which are remembered as ranges, so memory grows with the gaps in the log and not with the log. What the
new records add to each view is written to its live table (:class:`pagecast.sources.live.LiveTable`).

Nothing that a micro-batch writes depends on its own earlier attempt. So if the job stops between two
views, the batch is replayed on restart and overwrites what was there. Events of any age revise their
hour, and log partitions may lag behind each other by any time.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagecast.operators.coverage import RANGE_KEYS, merge_ranges, new_records, offset_ranges
from pagecast.operators.partials import EVENT_HOUR, PARTIAL_VIEWS
from pagecast.operators.views import with_event_hour
from pagecast.schemas import EVENT_SCHEMA
from pagecast.sources.live import LiveTable

_RECORDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA) + ", log_partition int, log_offset long, log_time timestamp"


class LiveViews:
    """Views under ``root``, and the ranges of log offsets that they hold."""

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str] = tuple(PARTIAL_VIEWS)):
        none = spark.createDataFrame([], _RECORDS)
        self.tables = {}
        for name in names:
            view = PARTIAL_VIEWS[name]
            self.tables[name] = LiveTable(os.path.join(root, name), view.keys, view.partial(none).schema, view.merge)
        self.seen = LiveTable(os.path.join(root, "seen_offsets"), RANGE_KEYS, offset_ranges(none).schema, merge_ranges)

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Bring all views up to date with a micro-batch."""
        fresh = new_records(records, self.seen.read(records.sparkSession, before=batch_id))
        if any(PARTIAL_VIEWS[name].hourly for name in self.tables):
            # Reading a time costs more than all else about a record, so the views share it.
            fresh = with_event_hour(fresh, EVENT_HOUR).drop("event_time")
        fresh = fresh.persist()
        try:
            for name, table in self.tables.items():
                table.add(PARTIAL_VIEWS[name].partial(fresh), batch_id)
            self.seen.add(offset_ranges(fresh), batch_id)
        finally:
            fresh.unpersist()

    def compact(self, spark: SparkSession) -> None:
        """Fold the batches of all tables. The stream may go on meanwhile."""
        for table in self.tables.values():
            table.compact(spark)
        # The latest batch may be replayed, and must not find its own records landed before.
        self.seen.compact(spark, self.seen.latest_batch(spark) - 1)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """A view as it stands, one row per key."""
        return PARTIAL_VIEWS[name].rows(self.tables[name].read(spark))


def keep_views(records: DataFrame, views: LiveViews, checkpoint: str, available_now: bool = True, compact_every: int | None = None) -> StreamingQuery:
    """Keep views current from a stream of records: log position, ``log_time`` and the event's fields.

    With ``compact_every``, tables are compacted after each so many micro-batches. A restart from the
    checkpoint goes on where the stream stopped. Without ``available_now`` it runs until it is stopped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        views.add(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            views.compact(batch.sparkSession)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
