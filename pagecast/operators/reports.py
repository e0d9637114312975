"""Reports and lookups over the keyed views.

A report is a lazy plan over a view: a range filter on the hour (partition-pruned when the view is
stored by date), a small aggregate, and a top-k or sort. Windows are computed once on the driver
from the reference time, so they fold into the plan as constants; nothing is collected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagecast.functions.times import hour_minute_label, report_window
from pagecast.operators.views import known_domains, page_by_id, pages_by_user

STATISTICS_TYPE = "array<map<string,bigint>>"


def in_window(view: DataFrame, hour_column: str, start: datetime, end: datetime) -> DataFrame:
    """Rows of an hourly view with ``start <= hour < end``; empty when ``start >= end``."""
    return view.filter((F.col(hour_column) >= F.lit(start)) & (F.col(hour_column) < F.lit(end)))


def hour_spine(spark, start: datetime, hours: int, column: str = "time_start") -> DataFrame:
    """One row per hour of the window ``[start, start + hours)``; no rows when ``hours <= 0``."""
    n = max(int(hours), 0)
    return spark.range(n).select(
        (F.lit(start) + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias(column)
    )


def hourly_statistics(hourly: DataFrame, hour_column: str = "hour_window_start") -> DataFrame:
    """Per hour, the list of one-entry maps ``{domain: count}`` ordered by domain as text."""
    per_hour = hourly.groupBy(hour_column).agg(
        F.array_sort(F.collect_list(F.struct("domain", "page_count"))).alias("_stats")
    )
    return per_hour.select(
        F.col(hour_column).alias("time_start"),
        F.transform("_stats", lambda s: F.create_map(s["domain"], s["page_count"])).alias(
            "statistics"
        ),
    )


def _statistics_or_empty(c: Column) -> Column:
    return F.coalesce(c, F.array().cast(STATISTICS_TYPE)).alias("statistics")


def pages_by_hour_report(hourly: DataFrame, now=None, hours: int = 6) -> DataFrame:
    """Every site's page count for each hour of the report window, empty hours included.

    ``hourly`` is the per-site hourly view. One row per hour: ``time_start``, ``time_end`` and
    ``statistics`` (``[]`` for an hour without records).
    """
    start, end = report_window(now, hours)
    stats = hourly_statistics(in_window(hourly, "hour_window_start", start, end))
    spine = hour_spine(hourly.sparkSession, start, hours)
    joined = spine.join(stats, "time_start", "left")
    return joined.select(
        "time_start",
        (F.col("time_start") + F.expr("INTERVAL 1 HOUR")).alias("time_end"),
        _statistics_or_empty(F.col("statistics")),
    )


def bot_pages_by_domain_report(
    bot_hourly: DataFrame, known: DataFrame, now=None, hours: int = 6
) -> DataFrame:
    """Bot page totals per known site over the window, sites with none left out, by domain.

    ``known`` lists the sites seen with a page id anywhere in the log; bot pages of other sites
    are left out (a semi-join, planned as a broadcast when the known-site list is small).
    """
    start, end = report_window(now, hours)
    totals = (
        in_window(bot_hourly, "time_window_start", start, end)
        .groupBy("domain")
        .agg(F.sum("pages_by_bots").alias("created_by_bots"))
        .join(known, "domain", "left_semi")
        .filter(F.col("created_by_bots") > 0)
    )
    return totals.select(
        "domain",
        F.col("created_by_bots").cast("bigint").alias("created_by_bots"),
        F.lit(start).alias("time_start"),
        F.lit(end).alias("time_end"),
    ).orderBy("domain")


def user_window_totals(user_hourly: DataFrame, name_column: str = "user_name") -> DataFrame:
    """Per user over the given hourly rows: total pages, the latest hour's name, first hour."""
    return user_hourly.groupBy("user_id").agg(
        F.sum("page_count").cast("bigint").alias("pages_created"),
        F.max_by(F.col(name_column), F.col("time_window_start")).alias("user_name"),
        F.min("time_window_start").alias("first_hour"),
    )


def top_users_order() -> list[Column]:
    """Most pages first, then the user active earliest in the window, then user id as text."""
    return [F.desc("pages_created"), F.asc("first_hour"), F.asc("user_id")]


def top_users_report(user_hourly: DataFrame, now=None, hours: int = 6, k: int = 20) -> DataFrame:
    """The ``k`` users with most page creations in the window, bots included.

    Ties go to the user active earliest in the window, then to the smaller user id as text.
    Planned as a top-k (``TakeOrderedAndProject``); only ``k`` rows are ranked.
    """
    start, end = report_window(now, hours)
    totals = user_window_totals(in_window(user_hourly, "time_window_start", start, end))
    top = totals.orderBy(*top_users_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*top_users_order())))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "user_id",
        "user_name",
        "pages_created",
        F.lit(start).alias("time_start"),
        F.lit(end).alias("time_end"),
    )


def list_domains(records: DataFrame) -> DataFrame:
    """Distinct sites that have page creations with a page id, in code-point order."""
    return known_domains(records).orderBy("domain")


def user_pages(records: DataFrame, user_id: str) -> DataFrame:
    """One user's pages (title, site, bot flag of the last record per page), by page id as text.

    The user filter is applied before the aggregation and reaches the Parquet scan.
    """
    mine = records.filter(F.col("user_id") == F.lit(user_id))
    return (
        pages_by_user(mine)
        .select("page_id", "page_title", "domain", "is_bot")
        .orderBy("page_id")
    )


def articles_count(records: DataFrame, domain: str) -> DataFrame:
    """One row: the site and its all-time page-creation count, 0 for an unknown site."""
    hits = records.filter((F.col("domain") == F.lit(domain)) & F.col("page_id").isNotNull())
    return hits.agg(F.count(F.lit(1)).alias("article_count")).select(
        F.lit(domain).alias("domain"), "article_count"
    )


def page_lookup(records: DataFrame, page_id: str) -> DataFrame:
    """The site and title of a page id's first record; no rows for an unknown id."""
    return page_by_id(records.filter(F.col("page_id") == F.lit(page_id)))


def active_users_hourly(activity: DataFrame, now=None, hours: int = 6) -> DataFrame:
    """Active users once per hour of the window with the hour's name and count.

    Users are not summed across hours. Rows are ordered by hour, then id as text.
    """
    start, end = report_window(now, hours)
    rows = in_window(activity, "time_window_start", start, end)
    return rows.select(
        "time_window_start",
        F.col("user_id").alias("id"),
        F.col("user_name").alias("name"),
        "page_count",
    ).orderBy("time_window_start", "id")


def active_users_total(activity: DataFrame, now=None, hours: int = 6) -> DataFrame:
    """Each active user's page creations summed over the window, named by the latest hour."""
    start, end = report_window(now, hours)
    totals = user_window_totals(in_window(activity, "time_window_start", start, end))
    return totals.select(
        F.col("user_id").alias("id"), F.col("user_name").alias("name"),
        F.col("pages_created").alias("page_count"),
    )


# Rendering of the documented response bodies. Each body is one JSON value built by one global
# aggregate over the (already small) report rows.

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _ordered_list(rows: DataFrame, sort_key: Column, item: Column) -> Column:
    """Collect ``item`` of every row into a list ordered by the (unique) ``sort_key``."""
    collected = F.collect_list(F.struct(sort_key.alias("k"), item.alias("v")))
    ordered = F.array_sort(
        collected,
        lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0),
    )
    return F.transform(ordered, lambda x: x["v"])


def pages_by_hour_json(report: DataFrame) -> DataFrame:
    """Body ``[{time_start, time_end, statistics: [{domain: count}]}]`` in hour order."""
    item = F.struct(
        hour_minute_label("time_start").alias("time_start"),
        hour_minute_label("time_end").alias("time_end"),
        F.col("statistics"),
    )
    return report.agg(
        F.to_json(_ordered_list(report, F.col("time_start"), item), _JSON_OPTIONS).alias("body")
    )


def bot_pages_json(report: DataFrame, now=None, hours: int = 6) -> DataFrame:
    """Body ``{time_start, time_end, statistics: [{domain, created_by_bots}]}`` by domain."""
    start, end = report_window(now, hours)
    item = F.struct("domain", "created_by_bots")
    body = F.struct(
        hour_minute_label(F.lit(start)).alias("time_start"),
        hour_minute_label(F.lit(end)).alias("time_end"),
        _ordered_list(report, F.col("domain"), item).alias("statistics"),
    )
    return report.agg(F.to_json(body, _JSON_OPTIONS).alias("body"))


def top_users_json(report: DataFrame) -> DataFrame:
    """Body ``[{user_id, user_name, pages_created, time_start, time_end}]`` in rank order."""
    item = F.struct(
        "user_id",
        "user_name",
        "pages_created",
        hour_minute_label("time_start").alias("time_start"),
        hour_minute_label("time_end").alias("time_end"),
    )
    return report.agg(
        F.to_json(_ordered_list(report, F.col("rank"), item), _JSON_OPTIONS).alias("body")
    )


def user_pages_json(pages: DataFrame, user_id: str) -> DataFrame:
    """Body ``{user_id, pages: [{page_id, page_title, domain, is_bot}]}`` by page id."""
    item = F.struct("page_id", "page_title", "domain", "is_bot")
    body = F.struct(
        F.lit(user_id).alias("user_id"),
        _ordered_list(pages, F.col("page_id"), item).alias("pages"),
    )
    return pages.agg(F.to_json(body, _JSON_OPTIONS).alias("body"))


def page_lookup_json(records: DataFrame, page_ids: list[str]) -> DataFrame:
    """One body per requested page id: the page, or ``{"error": "Page not found"}``."""
    spark = records.sparkSession
    wanted = spark.createDataFrame([(p,) for p in page_ids], "page_id string")
    found = page_by_id(records.filter(F.col("page_id").isin(list(page_ids))))
    joined = wanted.join(found.withColumn("_found", F.lit(True)), "page_id", "left")
    page = F.to_json(F.struct("page_id", "domain", "page_title"), _JSON_OPTIONS)
    missing = F.to_json(F.struct(F.lit("Page not found").alias("error")))
    return joined.select(
        "page_id", F.when(F.col("_found"), page).otherwise(missing).alias("body")
    )


def active_users_json(report: DataFrame) -> DataFrame:
    """Body ``[{id, name, page_count}]`` ordered by hour, then id; one entry per hour and user."""
    item = F.struct("id", "name", "page_count")
    key = F.struct("time_window_start", "id")
    return report.agg(F.to_json(_ordered_list(report, key, item), _JSON_OPTIONS).alias("body"))


def compare_reports(stored: tuple[DataFrame, DataFrame], fresh: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Hold the bot-pages and top-users reports from one source against those from another.

    One row per entry of either: ``report, entry, rank, user_name, stored_pages, fresh_pages``. A report
    that lacks an entry has null pages for it.
    """

    def entries(bots: DataFrame, users: DataFrame, pages: str) -> DataFrame:
        no_rank, no_name = F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("user_name")
        bots = bots.select(F.lit("bot_pages").alias("report"), F.col("domain").alias("entry"), no_rank, no_name, F.col("created_by_bots").alias(pages))
        users = users.select(F.lit("top_users").alias("report"), F.col("user_id").alias("entry"), "rank", "user_name", F.col("pages_created").alias(pages))
        return bots.unionAll(users)

    ours, others = entries(*stored, "stored_pages"), entries(*fresh, "fresh_pages").withColumnsRenamed({"rank": "_rank", "user_name": "_name"})
    joined = ours.join(others, ["report", "entry"], "full")
    rank, name = F.coalesce("rank", "_rank").alias("rank"), F.coalesce("user_name", "_name").alias("user_name")
    return joined.select("report", "entry", rank, name, "stored_pages", "fresh_pages")
