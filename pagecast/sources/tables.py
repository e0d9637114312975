"""Table readers and the log-record model.

A log table (``page_creations``, ``raw_log``, ``event_messages``) may hold the same record more
than once when a landing was replayed: rows that share ``log_partition`` and ``log_offset`` are
copies of one record. Every job counts records, so it first reduces a table to one row per log
position with :func:`log_records`. Redeliveries by the producer are different records (new
offsets) and still count.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ("page_creations", "raw_log", "event_messages", "feed_frames", "api_requests")

# The position of a record in the log; equal positions mean copies of one record.
LOG_POSITION = ("log_partition", "log_offset")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def log_records(df: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per log position, keeping ``columns`` (all columns when omitted).

    The log positions are always kept. Copies are whole-row copies, so a distinct over the
    projected columns is the same as keeping one row per position; it plans as a hash
    aggregate with map-side combining and shuffles only the projected columns.
    """
    if columns is None:
        cols = list(df.columns)
    else:
        cols = list(dict.fromkeys([*columns, *LOG_POSITION]))
    return df.select(*cols).distinct()


def log_order() -> Column:
    """Record order: broker append time, then partition, then offset. Never null."""
    return F.struct(F.col("log_time"), F.col("log_partition"), F.col("log_offset"))


def scratch_root(spark: SparkSession) -> str:
    """A fresh folder for a job's intermediate tables and checkpoints.

    It is a new sub-folder of the cluster's shared ``spark.checkpoint.dir`` (or of the context's
    checkpoint folder). A local session without either gets a fresh temporary folder, which also
    becomes its context's checkpoint folder; a cluster session without one is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        root = tempfile.mkdtemp(prefix="pagecast-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return os.path.join(root, f"run-{uuid.uuid4().hex[:12]}")
