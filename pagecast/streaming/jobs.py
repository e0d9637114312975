"""Streaming ingest, and tables that a stream only appends to.

- **Append-only views** (pages by user, page by id): rows go straight to a file sink, which is
  exactly-once across restarts, with no per-key state; reads resolve the first or last row per
  key in log order.
- **First-seen tables** (first page per site): each micro-batch writes only keys that no earlier
  batch wrote, so a row never changes once written.
- **The event log**: each raw record's event once. Copies of records that landed before are left out
  by ranges of log offsets.

Views with counts are kept by :mod:`pagecast.streaming.live`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from pagecast.functions.times import parse_event_time
from pagecast.operators import ingest, views
from pagecast.operators.coverage import RANGE_KEYS, merge_ranges, new_records, offset_ranges
from pagecast.sources.files import exists
from pagecast.sources.keyed import BATCH_COLUMN, write_batch
from pagecast.sources.live import LiveTable
from pagecast.sources.tables import LOG_POSITION
from pagecast.sources.topics import Log, log_columns

#: Micro-batches after which the ranges of seen offsets are folded.
COMPACT_EVERY = 50


def read_landing(
    spark: SparkSession, landing_dir: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files landed under ``landing_dir`` (one sub-folder per landing)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(landing_dir, "*"))


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def append_rows(
    rows: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append rows to a Parquet file sink (exactly-once across restarts)."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", table_dir)
    return _run(writer, checkpoint, available_now)


# --- append-only views resolved on read ------------------------------------------------------


def pages_by_user(records: DataFrame, table_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    rows = records.filter(F.col("user_id").isNotNull() & F.col("page_id").isNotNull()).select(
        "user_id", "page_id", "page_title", "domain", "is_bot", "log_time", *LOG_POSITION
    )
    return append_rows(rows, table_dir, checkpoint, **kw)


def page_by_id(records: DataFrame, table_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    rows = records.filter(F.col("page_id").isNotNull()).select(
        "page_id", "domain", "page_title", "log_time", *LOG_POSITION
    )
    return append_rows(rows, table_dir, checkpoint, **kw)


def read_pages_by_user(spark: SparkSession, table_dir: str) -> DataFrame:
    """The pages-by-user table as read: the last appended row per user and page wins."""
    return views.pages_by_user(spark.read.parquet(table_dir))


def read_page_by_id(spark: SparkSession, table_dir: str) -> DataFrame:
    """The page lookup table as read: the first appended row per page id wins."""
    return views.page_by_id(spark.read.parquet(table_dir))


# --- first-seen table -------------------------------------------------------------------------


def _first_seen_writer(table_dir: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = views.domain_first_page(batch)
        if exists(spark, table_dir):
            # The schema is given, as a first batch that failed leaves a folder without data.
            schema = StructType([*fresh.schema.fields, StructField(BATCH_COLUMN, LongType())])
            earlier = spark.read.schema(schema).parquet(table_dir).filter(F.col(BATCH_COLUMN) < batch_id)
            fresh = fresh.join(earlier.select(*keys), keys, "left_anti")
        write_batch(fresh, table_dir, batch_id)

    return write


def domain_first_page(records: DataFrame, table_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Write each site once, at the first micro-batch holding it; the written rows are the
    state, so seen sites survive restarts and a replayed batch writes the same rows again."""
    rows = records.filter(F.col("domain").isNotNull() & F.col("page_id").isNotNull()).select(
        "domain", "created_at", "page_id", "log_time", *LOG_POSITION
    )
    writer = rows.writeStream.outputMode("append").foreachBatch(
        _first_seen_writer(table_dir, ["domain"])
    )
    return _run(writer, checkpoint, kw.get("available_now", True))


def read_first_seen(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).drop(BATCH_COLUMN)


# --- ingest streams ---------------------------------------------------------------------------


def feed_ingest(frames: DataFrame, raw_log_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Admit feed frames and append each admitted payload to the raw log exactly once."""
    return append_rows(ingest.admit_frames(frames), raw_log_dir, checkpoint, **kw)


def normalise_raw_log(raw: DataFrame, event_log_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Normalise raw log records into the event log, one row per record, with its JSON message.

    ``event_log_dir`` gets the ``events`` and the ranges of offsets that they hold.
    """
    none = raw.sparkSession.createDataFrame([], "log_partition int, log_offset long, log_time timestamp")
    seen = LiveTable(os.path.join(event_log_dir, "seen_offsets"), RANGE_KEYS, offset_ranges(none).schema, merge_ranges)

    def write(batch: DataFrame, batch_id: int) -> None:
        events = ingest.normalise(new_records(batch, seen.read(batch.sparkSession, before=batch_id)))
        write_batch(events.withColumn("message", ingest.encode_event(events)), os.path.join(event_log_dir, "events"), batch_id)
        seen.add(offset_ranges(batch), batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            seen.compact(batch.sparkSession, batch_id - 1)  # the latest batch may be replayed

    return _run(raw.writeStream.foreachBatch(write), checkpoint, kw.get("available_now", True))


def read_event_log(spark: SparkSession, event_log_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(event_log_dir, "events")).drop(BATCH_COLUMN)


# --- final counts behind a lateness bound ------------------------------------------------------


def watermarked_hourly_counts(
    records: DataFrame, table_dir: str, checkpoint: str, lateness: str = "2 hours", **kw
) -> StreamingQuery:
    """Per-site hourly counts emitted once, when the event-time watermark passes the hour.

    Events later than ``lateness`` behind the newest event time are dropped; state holds only
    the open hours. Copies of a record share its event time and are removed within the bound.
    """
    timed = records.withColumn("event_time", parse_event_time("created_at")).filter(
        F.col("domain").isNotNull() & F.col("event_time").isNotNull()
    )
    deduped = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(
        list(LOG_POSITION)
    )
    counts = deduped.groupBy(F.window("event_time", "1 hour"), "domain").agg(
        F.count(F.lit(1)).alias("page_count")
    )
    rows = counts.select(
        F.col("window.start").alias("hour_window_start"), "domain", "page_count"
    )
    return append_rows(rows, table_dir, checkpoint, **kw)


# --- from topic to topic -----------------------------------------------------------------------


def normalise_topic(
    spark: SparkSession, source: Log, target: Log, checkpoint: str, raw_topic: str = "input", event_topic: str = "processed", **kw
) -> StreamingQuery:
    """Give each message of the raw topic one message of the event topic: its normalised event as JSON,
    null fields left out. Nothing is filtered; a payload that is not an event becomes ``{}``."""
    events = ingest.normalise(log_columns(source.stream(spark, raw_topic)))
    value = ingest.encode_event(events).cast("binary").alias("value")
    return target.append(events.select(F.lit(None).cast("binary").alias("key"), value), event_topic, checkpoint, **kw)


def read_events(messages: DataFrame) -> DataFrame:
    """The events in messages of the event topic."""
    return ingest.decode_messages(log_columns(messages))
