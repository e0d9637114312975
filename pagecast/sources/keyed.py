"""Keyed view tables on plain Parquet.

A keyed view holds one row per primary key, and a write of a key replaces its row. Without a table
format that supports ``MERGE``, the tables here use two layouts:

- **Whole tables** (:func:`write_keyed`, :func:`write_by_date`): a batch job rewrites the table,
  clustered by the partition key and sorted by the clustering key, the way the views are read.
- **Batch-upserted tables** (:func:`write_batch`, :func:`read_latest`): each streaming
  micro-batch writes its changed rows under ``batch_id=N``; a replayed batch overwrites its own
  folder, so replay is idempotent. Reading resolves every key to the row of its latest batch, and
  :func:`compact_batches` folds the batches into one whole table.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.functions.times import SECONDS_PER_HOUR, utc_date

BATCH_COLUMN = "batch_id"
# The partition below the date in hourly tables: 0 to 23, UTC.
HOUR_OF_DAY = "hour_of_day"


def write_keyed(
    df: DataFrame,
    path: str,
    keys: list[str],
    sort_by: list[str] | None = None,
    mode: str = "overwrite",
    lookups: Iterable[str] = (),
) -> None:
    """Write a view clustered by its keys and sorted within each file by ``sort_by``.

    Ranges of the keys keep the rows of a partition key in neighbouring files, split where one has
    many, and the sort gives point lookups tight Parquet row-group statistics. Columns in ``lookups``
    also get Bloom filters, for lookups by a column that the rows are not sorted by.
    """
    filters = {f"parquet.bloom.filter.enabled#{c}": "true" for c in lookups}
    (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*(sort_by or keys))
        .write.mode(mode)
        .options(**filters)
        .parquet(path)
    )


def write_by_date(
    df: DataFrame,
    path: str,
    hour_column: str,
    sort_by: list[str],
    date_column: str = "date",
    by_hour: bool = True,
) -> None:
    """Write an hourly view partitioned by UTC date and hour of the day, ordered by ``sort_by``.

    Without ``by_hour`` it is partitioned by date alone: fewer files, but single hours cannot be replaced.
    Hours that the new rows do not touch are kept (dynamic partition overwrite). Rows are dealt by
    range, so a large hour is written by several tasks. Reads of an hour range prune to their dates.
    """
    dated = df if date_column in df.columns else df.withColumn(date_column, utc_date(hour_column))
    if by_hour:
        dated = dated.withColumn(HOUR_OF_DAY, _hour_of_day(F.col(hour_column)))
    _write_hours(dated, path, sort_by, date_column)


def _hour_of_day(hour_start: Column) -> Column:
    return (F.pmod(F.unix_seconds(hour_start), F.lit(86400)) / 3600).cast("int")


def _write_hours(df: DataFrame, path: str, sort_by: list[str], date_column: str) -> None:
    parts = [c for c in (date_column, HOUR_OF_DAY) if c in df.columns]
    order = list(dict.fromkeys([*parts, *sort_by]))
    (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def replace_hours(
    df: DataFrame,
    path: str,
    hour_column: str,
    sort_by: list[str],
    start: datetime,
    end: datetime,
    date_column: str = "date",
) -> None:
    """Replace the hours ``start <= hour < end`` of a table that :func:`write_by_date` wrote.

    Other hours stay as they are. An hour for which ``df`` has no rows is emptied: it gets one row
    whose hour is null, which readers leave out. An hour that
    has begun before ``start`` is left alone.
    """
    first = -(-start.timestamp() // SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    hours = df.sparkSession.range(int(first), int(end.timestamp()), SECONDS_PER_HOUR)
    hours = hours.select(F.timestamp_seconds("id").alias("_hour"))
    chosen = df.filter((F.col(hour_column) >= F.lit(start)) & (F.col(hour_column) < F.lit(end)))
    every = hours.join(chosen, F.col("_hour") == F.col(hour_column), "left")
    every = every.withColumns({date_column: utc_date("_hour"), HOUR_OF_DAY: _hour_of_day(F.col("_hour"))})
    _write_hours(every.drop("_hour"), path, sort_by, date_column)


def read_by_date(spark: SparkSession, path: str, hour_column: str) -> DataFrame:
    """All rows of an hourly table that :func:`write_by_date` wrote."""
    return spark.read.parquet(path).filter(F.col(hour_column).isNotNull()).drop(HOUR_OF_DAY)


def read_partitioned_range(
    spark: SparkSession,
    path: str,
    hour_column: str,
    start: datetime,
    end: datetime,
    date_column: str = "date",
) -> DataFrame:
    """Rows of a date-partitioned hourly table with ``start <= hour < end``.

    The date predicate prunes partitions; the hour predicate is pushed to the Parquet scan.
    """
    df = read_by_date(spark, path, hour_column)
    first_day = F.lit(start.date()) if start < end else F.lit(end.date())
    return df.filter(
        (F.col(date_column) >= first_day)
        & (F.col(date_column) <= F.lit(end.date()))
        & (F.col(hour_column) >= F.lit(start))
        & (F.col(hour_column) < F.lit(end))
    )


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows under ``batch_id=N``; a replay overwrites it."""
    batch.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COLUMN}={int(batch_id)}"))


def write_batches(batches: DataFrame, path: str) -> None:
    """Write many upsert batches at once, each under its own ``batch_id=N`` folder.

    Only the batch folders present in ``batches`` are replaced, so writing a batch again (a
    replay) overwrites that batch and leaves the others alone.
    """
    (
        batches.repartition(BATCH_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def compact_table(spark: SparkSession, batches_path: str, keys: list[str], out_path: str) -> DataFrame:
    """Compact a batch-upserted table into one row per key and rewrite it in the view layout."""
    compacted = compact_batches(spark.read.parquet(batches_path), keys).drop(BATCH_COLUMN)
    write_keyed(compacted, out_path, keys)
    return spark.read.parquet(out_path)


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Resolve a batch-upserted table to one row per key, taken from its latest batch."""
    return compact_batches(spark.read.parquet(path), keys)


def compact_batches(batches: DataFrame, keys: list[str], batch_column: str = BATCH_COLUMN) -> DataFrame:
    """Fold upsert batches into one row per key: the row of the key's latest batch wins.

    The result does not depend on the order batches arrive in, and replaying a batch (the same
    rows under the same batch id) leaves it unchanged.
    """
    values = [c for c in batches.columns if c not in keys and c != batch_column]
    latest = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(batch_column)).alias("_row")
    )
    ordered = [c for c in batches.columns if c != batch_column]
    return latest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in ordered])
