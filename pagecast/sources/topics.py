"""Logs that hold messages by topic.

A message has ``key``, ``value`` (bytes), ``topic``, ``partition``, ``offset`` and ``timestamp``. Jobs take
the log that they read and the one that they write as arguments, so the same job runs on a message broker
and on files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagecast.sources.keyed import write_batch

MESSAGE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
MESSAGE_COLUMNS = [c.split()[0] for c in MESSAGE.split(", ")]


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka cluster. ``options`` are those of Spark's connector, which must be on the class path."""

    servers: str
    options: dict[str, str] = field(default_factory=dict)

    def _reader(self, reader, topic: str) -> DataFrame:
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.servers).option("startingOffsets", "earliest")
        return reader.options(**self.options).option("subscribe", topic).load().select(*MESSAGE_COLUMNS)

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        return self._reader(spark.readStream, topic)

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return self._reader(spark.read, topic)

    def append(self, messages: DataFrame, topic: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Append ``key`` and ``value``. A restart may send the last micro-batch again, under new offsets."""
        writer = messages.select("key", "value", F.lit(topic).alias("topic")).writeStream.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", self.servers).option("kafka.acks", "all").options(**self.options)
        writer = writer.option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()


@dataclass(frozen=True)
class FileLog:
    """A folder of Parquet files, one sub-folder per topic. Offsets rise within a partition, with gaps."""

    root: str

    def _folder(self, topic: str) -> str:
        return os.path.join(self.root, topic)

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """All messages from the earliest on, then new ones."""
        return spark.readStream.schema(MESSAGE).parquet(os.path.join(self._folder(topic), "*"))

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return spark.read.schema(MESSAGE).parquet(os.path.join(self._folder(topic), "*"))

    def append(self, messages: DataFrame, topic: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Append ``key`` and ``value``, each message once, also over restarts."""

        def write(batch: DataFrame, batch_id: int) -> None:
            # Each task writes one partition of the log; its offsets follow those of earlier batches.
            place = F.monotonically_increasing_id()
            columns = {
                "topic": F.lit(topic),
                "partition": F.shiftright(place, 33).cast("int"),
                "offset": F.lit(batch_id << 33) + place.bitwiseAND(F.lit((1 << 33) - 1)),
                "timestamp": F.current_timestamp(),
            }
            write_batch(batch.select("key", "value").withColumns(columns), self._folder(topic), batch_id)

        writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()


Log = KafkaLog | FileLog


def log_columns(messages: DataFrame) -> DataFrame:
    """Messages as log records: ``log_partition, log_offset, log_time, value``."""
    return messages.select(
        F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"), F.col("timestamp").alias("log_time"), "value"
    )
