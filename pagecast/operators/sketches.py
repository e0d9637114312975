"""Approximate statistics of the event log: distinct users per hour, heavy-hitter users and
arrival-delay quantiles.

All three run as ordinary aggregates with bounded map-side state (HyperLogLog++ registers, a
frequent-items summary, Greenwald-Khanna quantile summaries), so a group holding a third of the
log never lands on one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagecast.functions.times import floor_hour, parse_event_time
from pagecast.sources.tables import log_records


def approx_distinct_users_by_hour(rows: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct users per UTC hour among rows with a user, a page id and a readable
    time (HyperLogLog++, relative standard deviation ``relative_sd``). Repeated rows do not
    matter to a distinct count, so copies need not be removed first."""
    timed = rows.withColumn("hour_window_start", floor_hour(parse_event_time("created_at")))
    active = timed.filter(
        F.col("user_id").isNotNull()
        & F.col("page_id").isNotNull()
        & F.col("hour_window_start").isNotNull()
    )
    return active.groupBy("hour_window_start").agg(
        F.approx_count_distinct("user_id", rsd=relative_sd).cast("bigint").alias("users")
    )


def approx_top_users(
    page_creations: DataFrame, share: float = 0.01, candidate_support: float = 0.002
) -> DataFrame:
    """Users holding at least ``share`` of all records with a user id, with their counts.

    Candidates come from one pass of Spark's frequent-items summary at ``candidate_support``
    (at most ``1 / candidate_support`` ids, so the list has a fixed bound). Only the candidates'
    rows are then counted exactly after removing copies; the total is an exact record count.
    The summary reads one row per record, so a user at or above ``share`` of them is never missed,
    however often a landing was replayed.
    """
    users = log_records(page_creations.filter(F.col("user_id").isNotNull()), ["user_id"])
    summary = users.stat.freqItems(["user_id"], support=candidate_support).collect()
    candidates = [u for u in summary[0][0] if u is not None] if summary else []
    spark = page_creations.sparkSession
    if not candidates:
        return spark.createDataFrame([], "user_id string, estimated_count bigint")
    # The exact record total is one number; it becomes a constant of the threshold filter.
    total = users.count()
    counts = (
        users.filter(F.col("user_id").isin(candidates))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("estimated_count"))
    )
    return counts.filter(F.col("estimated_count") >= F.lit(share * total))


def approx_lateness_quantiles(
    records: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Per log partition: the exact number of timed records and approximate quantiles of their
    arrival delay (``log_time`` minus event time, in seconds; negative when the clock ran ahead).

    ``percentile_approx`` merges bounded summaries; rank error is at most ``1 / accuracy``.
    """
    timed = records.withColumn("_event", parse_event_time("created_at")).filter(
        F.col("_event").isNotNull()
    )
    delay = (F.unix_micros("log_time") - F.unix_micros("_event")) / F.lit(1_000_000.0)
    stats = timed.withColumn("_delay", delay).groupBy("log_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("_delay", list(quantiles), accuracy).alias("_q"),
    )
    names = ["p50", "p90", "p99"]
    return stats.select(
        "log_partition",
        "records",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)],
    )
