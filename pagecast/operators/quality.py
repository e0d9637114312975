"""Data-quality views of the event log: copies, id collisions, renames, unreadable times and
bot pages the reports cannot show."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagecast.functions.times import parse_event_time
from pagecast.operators.views import VIEW_KEYS, known_domains
from pagecast.schemas import EVENT_FIELDS
from pagecast.sources.tables import LOG_POSITION


def distinct_page_creations(records: DataFrame) -> DataFrame:
    """Collapse redelivered and replayed copies of an event into one row.

    Two records are the same event when all eight event fields are equal (null equal to null).
    ``copies`` counts the distinct records, ``first_log_time`` is the earliest arrival.
    """
    grouped = records.groupBy(*EVENT_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("log_time").alias("first_log_time")
    )
    return grouped.select(*EVENT_FIELDS, "copies", "first_log_time")


def page_id_collisions(rows: DataFrame) -> DataFrame:
    """Page ids seen on at least two sites, with the sorted list of those sites.

    Pairs are made distinct first, so a hot page id reaches its reducer as at most one row per
    site.
    """
    pairs = (
        rows.filter(F.col("page_id").isNotNull() & F.col("domain").isNotNull())
        .select("page_id", "domain")
        .distinct()
    )
    grouped = pairs.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("domain_count"),
        F.array_sort(F.collect_list("domain")).alias("domains"),
    )
    return grouped.filter(F.col("domain_count") >= 2)


def user_name_history(records: DataFrame) -> DataFrame:
    """Every name each user id has appeared under, first and last seen, and its record count."""
    named = records.filter(F.col("user_id").isNotNull() & F.col("user_name").isNotNull())
    return named.groupBy("user_id", "user_name").agg(
        F.min("log_time").alias("first_log_time"),
        F.max("log_time").alias("last_log_time"),
        F.count(F.lit(1)).alias("records"),
    )


def quarantine_unparsable_times(records: DataFrame) -> DataFrame:
    """Records whose ``created_at`` is null, empty or not an ISO 8601 date-time."""
    bad = records.filter(parse_event_time("created_at").isNull())
    return bad.select(*LOG_POSITION, "log_time", "created_at", "domain", "user_id", "page_id")


def unknown_bot_domains(records: DataFrame) -> DataFrame:
    """Sites with timed bot records that never appear with a page id, so the bot report omits
    them; ``bot_pages`` counts those records over all time."""
    bots = records.filter(
        F.col("domain").isNotNull()
        & F.coalesce(F.col("is_bot"), F.lit(False))
        & parse_event_time("created_at").isNotNull()
    )
    totals = bots.groupBy("domain").agg(F.count(F.lit(1)).alias("bot_pages"))
    return totals.join(known_domains(records), "domain", "left_anti")


def _both_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each different row of two states of a table: ``_now``, how often the later one has it, and ``_more``,
    how much oftener than the earlier one."""
    sides = before.withColumn("_now", F.lit(0)).unionByName(after.withColumn("_now", F.lit(1)))
    return sides.groupBy(*before.columns).agg(F.sum("_now").alias("_now"), F.sum(2 * F.col("_now") - 1).alias("_more"))


def changed_keys(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """The keys whose rows differ between two states of a table: added, removed or altered.

    Rows are compared whole, nulls equal to nulls, in whatever order; repeated rows count.
    """
    return _both_states(before, after).filter("_more <> 0").select(*keys).distinct()


def table_totals(name: str, table: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """One row about a keyed view: ``view``, ``row_count`` and ``page_total``, the sum of its counts (null
    if it counts nothing). With ``before``, an earlier state of it, also ``changed_rows``."""
    count = next((c for c in ("page_count", "pages_by_bots") if c in table.columns), None)
    times, changes = F.lit(1), []
    if before is not None:
        # Both states are read once, for the totals and the comparison together.
        table, times = _both_states(before, table), F.col("_now")
        changes = [F.count_distinct(F.when(F.col("_more") != 0, F.struct(*VIEW_KEYS[name]))).alias("changed_rows")]
    total = F.coalesce(F.sum(F.col(count) * times), F.lit(0)) if count else F.lit(None)
    found = table.agg(F.coalesce(F.sum(times), F.lit(0)).alias("row_count"), total.cast("long").alias("page_total"), *changes)
    return found.select(F.lit(name).alias("view"), *found.columns)


def unioned(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)
