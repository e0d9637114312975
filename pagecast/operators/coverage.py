"""Which log offsets have landed, as ranges.

A log is nearly without gaps, so ranges of offsets remember any number of records in little space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagecast.sources.tables import LOG_POSITION

#: Offsets that are looked at together; a partition of the log has many such blocks.
BLOCK = 1 << 16
RANGE_KEYS = ["log_partition", "first_offset"]


def _block(offset: str):
    return F.floor(F.col(offset) / BLOCK)


def offset_ranges(records: DataFrame) -> DataFrame:
    """The longest runs of landed offsets: ``log_partition, first_offset, last_offset, first_log_time,
    last_log_time``. Copies of a record and their order change nothing."""
    landed = records.groupBy(*LOG_POSITION).agg(F.min("log_time").alias("first"), F.max("log_time").alias("last"))
    landed = landed.withColumn("block", _block("log_offset"))
    place = F.row_number().over(Window.partitionBy("log_partition", "block").orderBy("log_offset"))
    runs = landed.withColumn("run", F.col("log_offset") - place).groupBy("log_partition", "block", "run")
    found = runs.agg(F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset"), F.min("first").alias("first_log_time"), F.max("last").alias("last_log_time"))
    return merge_ranges(found.drop("block", "run"))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges of one log partition that overlap or touch."""
    in_order = Window.partitionBy("log_partition").orderBy("first_offset", "last_offset")
    before = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first_offset") <= before + 1, 0).otherwise(1)
    numbered = ranges.withColumn("opens", opens).withColumn("run", F.sum("opens").over(in_order))
    return numbered.groupBy("log_partition", "run").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min("first_log_time").alias("first_log_time"),
        F.max("last_log_time").alias("last_log_time"),
    ).drop("run")


def new_records(records: DataFrame, seen: DataFrame) -> DataFrame:
    """One row per log position of ``records`` that lies in none of the ranges ``seen``.

    Ranges are cut down to the blocks that the records are in, so records and ranges meet block by block.
    """
    records = records.withColumn("_block", _block("log_offset"))
    blocks = records.select("log_partition", "_block").distinct()
    records = records.dropDuplicates(list(LOG_POSITION))
    touched = (_block("first_offset") <= F.col("_block")) & (_block("last_offset") >= F.col("_block"))
    near = blocks.join(seen.select("log_partition", "first_offset", "last_offset"), "log_partition").filter(touched)
    near = near.select(F.col("log_partition").alias("p"), F.col("_block").alias("b"), "first_offset", "last_offset")
    inside = F.col("log_offset").between(F.col("first_offset"), F.col("last_offset"))
    known = (F.col("log_partition") == F.col("p")) & (F.col("_block") == F.col("b")) & inside
    return records.join(near, known, "left_anti").drop("_block")
