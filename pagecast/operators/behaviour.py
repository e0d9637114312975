"""How users create pages over time: sessions, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagecast.functions.times import parse_event_time, utc_date


def user_creation_sessions(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each user's records into sessions: runs in which each comes at most ``gap_minutes`` after
    the one before. One row per session: ``user_id, session_start, session_end, page_count, site_count``.

    Uses records with a user and a readable time; there must be one per log position. Records in one slot
    as long as the gap always belong together. So they are first folded by slot and site, before any
    shuffle, and only slots are put in order.
    """
    gap = gap_minutes * 60_000_000
    timed = records.select("user_id", "domain", F.unix_micros(parse_event_time("created_at")).alias("at")).filter("user_id is not null and at is not null")
    slots = timed.groupBy("user_id", F.floor(F.col("at") / gap).alias("slot"), "domain").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("pages"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    opened = F.min("first").over(in_order.rangeBetween(0, 0))
    before = F.max("last").over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    slots = slots.withColumn("opens", F.when(F.coalesce(opened - before > gap, F.lit(True)), opened))
    slots = slots.withColumn("session", F.max("opens").over(in_order))
    sessions = slots.groupBy("user_id", "session").agg(F.max("last").alias("last"), F.sum("pages").alias("page_count"), F.count_distinct("domain").alias("site_count"))
    return sessions.select("user_id", F.timestamp_micros("session").alias("session_start"), F.timestamp_micros("last").alias("session_end"), "page_count", "site_count")


def user_retention_by_week(records: DataFrame) -> DataFrame:
    """How many of the users who first created a page in one week did so again in each later week:
    ``cohort_week`` (its Monday), ``weeks_later``, ``active_users``, ``cohort_users``.

    Weeks are UTC. Uses records with a user and a readable time; repeated records change nothing.
    """
    week = F.trunc(utc_date(parse_event_time("created_at")), "week").alias("week")
    weeks = records.select("user_id", week).filter("user_id is not null and week is not null").distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active = cohorts.groupBy("cohort_week", later).agg(F.count("*").alias("active_users"))
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", everyone)
