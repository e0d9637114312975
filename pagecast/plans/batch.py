"""Batch jobs over the feed's tables.

Each job prunes the log to the columns it needs, removes copies of log records (one row per log
position), and hands the records to an operator. Filters on parameters (a user, a page, a site)
are applied to the table before anything else, so they reach the Parquet scan.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagecast.functions.times import parse_reference_time, report_window
from pagecast.schemas import EVENT_FIELDS
from pagecast.operators import behaviour, classifier, ingest, quality, reports, requests, sketches, views
from pagecast.sources.keyed import read_by_date, read_partitioned_range, write_by_date, write_keyed
from pagecast.sources.keyed import replace_hours as rewrite_hours
from pagecast.sources.published import PublishedViews
from pagecast.sources.tables import LOG_POSITION, log_records, read_table, scratch_root

# Reference time and window length of the packaged reports.
REPORT_NOW = "2024-05-15T10:20:00Z"
REPORT_HOURS = 6
TOP_K = 20
# Keys of the packaged lookups.
LOOKUP_USER = "48213377"
LOOKUP_PAGE = "200000123"
MISSING_PAGE = "999999999999"
LOOKUP_DOMAIN = "www.databank.example"
# Hour range of the packaged range read and log time of the packaged as-of view.
RANGE_START = "2024-05-10T00:00:00Z"
RANGE_END = "2024-05-13T00:00:00Z"
AS_OF = "2024-05-10T12:00:00Z"
PREVIEW_ROWS = 10
# Hours that are rewritten without the pages of a runaway bot.
REPLACED_START = "2024-05-14T18:00:00Z"
REPLACED_END = "2024-05-15T09:00:00Z"


def page_records(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """``page_creations`` pruned to ``columns`` with one row per log position."""
    return log_records(read_table(spark, tables_dir, "page_creations"), columns)


def _view_records(spark: SparkSession, tables_dir: str, view: str) -> DataFrame:
    columns = views.VIEW_INPUTS[view]
    if view in views.ORDERED_VIEWS:
        # A copy of a record cannot change which record is first or last.
        return read_table(spark, tables_dir, "page_creations").select(*columns, *LOG_POSITION)
    return page_records(spark, tables_dir, columns)


def _window_records(spark: SparkSession, tables_dir: str, view: str, now: str, hours: int) -> DataFrame:
    """The records that a report's window can hold, and a few around it.

    Event times are text that begins with a date at most a day off the UTC one. So a bound on the text
    reaches the Parquet scan, which skips row groups of other days.
    """
    start, end = report_window(now, hours)
    first, last = (start - timedelta(days=1)).date(), (end + timedelta(days=2)).date()
    table = read_table(spark, tables_dir, "page_creations")
    near = table.filter((F.col("created_at") >= str(first)) & (F.col("created_at") < str(last)))
    return log_records(near, views.VIEW_INPUTS[view])


def _store(spark: SparkSession, df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    path = os.path.join(scratch_root(spark), name)
    write_keyed(df, path, keys)
    return spark.read.parquet(path)


# --- ingest -----------------------------------------------------------------------------------


def ingest_feed_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admit feed frames and append their payloads to the raw log in frame order."""
    admitted = ingest.admit_frames(read_table(spark, tables_dir, "feed_frames"))
    raw_log = os.path.join(scratch_root(spark), "raw_log")
    admitted.orderBy("frame_id").write.mode("append").parquet(raw_log)
    return spark.read.parquet(raw_log)


def normalise_raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise every raw log record and write the event log with JSON messages."""
    events = ingest.normalise_raw_log(read_table(spark, tables_dir, "raw_log"))
    event_log = os.path.join(scratch_root(spark), "event_log")
    events.withColumn("value", ingest.encode_event(events)).write.parquet(event_log)
    stored = spark.read.parquet(event_log)
    return stored.drop("value")


def encode_event_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.encode_event_json(read_table(spark, tables_dir, "raw_log"))


def decode_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.decode_event_messages(read_table(spark, tables_dir, "event_messages"))


def validate_raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine raw values that are not JSON objects; normalise the rest into the event log."""
    valid, quarantined = ingest.validate_raw_log(read_table(spark, tables_dir, "raw_log"))
    root = scratch_root(spark)
    quarantined.write.parquet(os.path.join(root, "raw_quarantine"))
    ingest.normalise(valid).write.parquet(os.path.join(root, "event_log"))
    return spark.read.parquet(os.path.join(root, "raw_quarantine"))


def dedupe_raw_by_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.dedupe_raw_by_event_id(read_table(spark, tables_dir, "raw_log"))


def bucket_event_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.bucket_event_hours(page_records(spark, tables_dir, ["created_at"]))


# --- keyed views ------------------------------------------------------------------------------


def domain_hourly_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = views.domain_hourly_pages(_view_records(spark, tables_dir, "domain_hourly_pages"))
    return _store(spark, view, "domain_hourly_pages", views.VIEW_KEYS["domain_hourly_pages"])


def domain_hourly_bot_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = views.domain_hourly_bot_pages(
        _view_records(spark, tables_dir, "domain_hourly_bot_pages")
    )
    return _store(spark, view, "domain_hourly_bot_pages", views.VIEW_KEYS["domain_hourly_bot_pages"])


def user_hourly_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = views.user_hourly_pages(_view_records(spark, tables_dir, "user_hourly_pages"))
    return _store(spark, view, "user_hourly_pages", views.VIEW_KEYS["user_hourly_pages"])


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = views.user_activity(_view_records(spark, tables_dir, "user_activity"))
    return _store(spark, view, "user_activity", views.VIEW_KEYS["user_activity"])


def user_activity_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.user_activity_by_name(_view_records(spark, tables_dir, "user_activity_by_name"))


def domain_first_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = views.domain_first_page(_view_records(spark, tables_dir, "domain_first_page"))
    return _store(spark, view, "domain_first_page", views.VIEW_KEYS["domain_first_page"])


def pages_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = views.pages_by_user(_view_records(spark, tables_dir, "pages_by_user"))
    return _store(spark, view, "pages_by_user", views.VIEW_KEYS["pages_by_user"])


def page_count_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = views.page_count_by_domain(_view_records(spark, tables_dir, "page_count_by_domain"))
    return _store(spark, view, "page_count_by_domain", views.VIEW_KEYS["page_count_by_domain"])


def page_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = views.page_by_id(_view_records(spark, tables_dir, "page_by_id"))
    return _store(spark, view, "page_by_id", views.VIEW_KEYS["page_by_id"])


def _store_hourly_by_date(spark: SparkSession, tables_dir: str) -> str:
    view = views.domain_hourly_pages(_view_records(spark, tables_dir, "domain_hourly_pages"))
    path = os.path.join(scratch_root(spark), "domain_hourly_pages_by_date")
    write_by_date(view, path, "hour_window_start", ["hour_window_start", "domain"])
    return path


def store_domain_hourly_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the per-site hourly counts partitioned by UTC date, ordered by hour and site."""
    path = _store_hourly_by_date(spark, tables_dir)
    return _read_hourly(spark, path)


def _read_hourly(spark: SparkSession, path: str) -> DataFrame:
    return read_by_date(spark, path, "hour_window_start").select("date", "hour_window_start", "domain", "page_count")


def replace_hours(
    spark: SparkSession, tables_dir: str, start: str = REPLACED_START, end: str = REPLACED_END, without_user: str = LOOKUP_USER
) -> DataFrame:
    """Rewrite a range of hours of the stored per-site counts without one user's pages."""
    path = _store_hourly_by_date(spark, tables_dir)
    records = page_records(spark, tables_dir, ["domain", "created_at", "user_id"])
    others = records.filter(~F.col("user_id").eqNullSafe(F.lit(without_user)))
    hours = (parse_reference_time(start), parse_reference_time(end))
    rewrite_hours(views.domain_hourly_pages(others), path, "hour_window_start", ["hour_window_start", "domain"], *hours)
    return _read_hourly(spark, path)


def domain_hourly_pages_in_range(
    spark: SparkSession, tables_dir: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """Hour-range read of the stored per-site hourly counts; only the range's dates are read."""
    path = _store_hourly_by_date(spark, tables_dir)
    rows = read_partitioned_range(
        spark, path, "hour_window_start", parse_reference_time(start), parse_reference_time(end)
    )
    return rows.select("hour_window_start", "domain", "page_count")


def pages_by_hour_from_store(
    spark: SparkSession, tables_dir: str, now: str = REPORT_NOW, hours: int = REPORT_HOURS
) -> DataFrame:
    """The pages-by-hour report served from the date-partitioned stored view.

    This is how a deployment answers the report: the view is stored once, and the report reads
    only the dates of its window (partition pruning) instead of scanning the event log.
    """
    path = _store_hourly_by_date(spark, tables_dir)
    start, end = report_window(now, hours)
    hourly = read_partitioned_range(spark, path, "hour_window_start", start, end)
    return reports.pages_by_hour_report(hourly, now, hours)


def domain_hourly_pages_as_of(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The per-site hourly counts as the live view held them at log time ``as_of``."""
    table = read_table(spark, tables_dir, "page_creations")
    seen = table.filter(F.col("log_time") <= F.lit(parse_reference_time(as_of)))
    return views.domain_hourly_pages(log_records(seen, ["domain", "created_at"]))


# --- reports and lookups ----------------------------------------------------------------------


def pages_by_hour_report(
    spark: SparkSession, tables_dir: str, now: str = REPORT_NOW, hours: int = REPORT_HOURS
) -> DataFrame:
    hourly = views.domain_hourly_pages(_window_records(spark, tables_dir, "domain_hourly_pages", now, hours))
    return reports.pages_by_hour_report(hourly, now, hours)


def _known_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies do not change a distinct list, so the raw table serves without removing them.
    return views.known_domains(read_table(spark, tables_dir, "page_creations"))


def bot_pages_by_domain_report(
    spark: SparkSession, tables_dir: str, now: str = REPORT_NOW, hours: int = REPORT_HOURS
) -> DataFrame:
    bots = views.domain_hourly_bot_pages(_window_records(spark, tables_dir, "domain_hourly_bot_pages", now, hours))
    return reports.bot_pages_by_domain_report(bots, _known_sites(spark, tables_dir), now, hours)


def top_users_report(
    spark: SparkSession,
    tables_dir: str,
    now: str = REPORT_NOW,
    hours: int = REPORT_HOURS,
    k: int = TOP_K,
) -> DataFrame:
    hourly = views.user_hourly_pages(_window_records(spark, tables_dir, "user_hourly_pages", now, hours))
    return reports.top_users_report(hourly, now, hours, k)


def list_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.list_domains(read_table(spark, tables_dir, "page_creations"))


def user_pages(spark: SparkSession, tables_dir: str, user_id: str = LOOKUP_USER) -> DataFrame:
    return reports.user_pages(_view_records(spark, tables_dir, "pages_by_user"), user_id)


def articles_count(spark: SparkSession, tables_dir: str, domain: str = LOOKUP_DOMAIN) -> DataFrame:
    return reports.articles_count(page_records(spark, tables_dir, ["domain", "page_id"]), domain)


def page_lookup(spark: SparkSession, tables_dir: str, page_id: str = LOOKUP_PAGE) -> DataFrame:
    return reports.page_lookup(_view_records(spark, tables_dir, "page_by_id"), page_id)


def active_users_hourly(
    spark: SparkSession, tables_dir: str, now: str = REPORT_NOW, hours: int = REPORT_HOURS
) -> DataFrame:
    activity = views.user_activity(_window_records(spark, tables_dir, "user_activity", now, hours))
    return reports.active_users_hourly(activity, now, hours)


def active_users_total(
    spark: SparkSession, tables_dir: str, now: str = REPORT_NOW, hours: int = REPORT_HOURS
) -> DataFrame:
    activity = views.user_activity(_window_records(spark, tables_dir, "user_activity", now, hours))
    return reports.active_users_total(activity, now, hours)


def preview_pages_by_user(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of the pages-by-user view in key order (a top-n, not a full sort)."""
    view = views.pages_by_user(_view_records(spark, tables_dir, "pages_by_user"))
    return view.orderBy("user_id", "page_id").limit(n)


# --- response bodies --------------------------------------------------------------------------


def pages_by_hour_json(spark: SparkSession, tables_dir: str, now: str = REPORT_NOW) -> DataFrame:
    return reports.pages_by_hour_json(pages_by_hour_report(spark, tables_dir, now))


def bot_pages_json(spark: SparkSession, tables_dir: str, now: str = REPORT_NOW) -> DataFrame:
    report = bot_pages_by_domain_report(spark, tables_dir, now)
    return reports.bot_pages_json(report, now, REPORT_HOURS)


def top_users_json(spark: SparkSession, tables_dir: str, now: str = REPORT_NOW) -> DataFrame:
    return reports.top_users_json(top_users_report(spark, tables_dir, now))


def user_pages_json(spark: SparkSession, tables_dir: str, user_id: str = LOOKUP_USER) -> DataFrame:
    return reports.user_pages_json(user_pages(spark, tables_dir, user_id), user_id)


def page_lookup_json(
    spark: SparkSession, tables_dir: str, page_ids: tuple[str, ...] = (LOOKUP_PAGE, MISSING_PAGE)
) -> DataFrame:
    records = _view_records(spark, tables_dir, "page_by_id")
    return reports.page_lookup_json(records, list(page_ids))


def active_users_json(spark: SparkSession, tables_dir: str, now: str = REPORT_NOW) -> DataFrame:
    return reports.active_users_json(active_users_hourly(spark, tables_dir, now))


# --- whole paths from the raw inputs ----------------------------------------------------------


def raw_log_top_users(
    spark: SparkSession, tables_dir: str, now: str = REPORT_NOW, hours: int = REPORT_HOURS,
    k: int = TOP_K,
) -> DataFrame:
    """Raw feed log to the top-users report: decode, normalise, bucket, aggregate, rank."""
    events = log_records(ingest.flatten_event(ingest.decode_raw(read_table(spark, tables_dir, "raw_log"))))
    hourly = views.user_hourly_pages(events)
    return reports.top_users_report(hourly, now, hours, k).select(
        "rank", "user_id", "user_name", "pages_created"
    )


def event_messages_pages_by_hour(
    spark: SparkSession, tables_dir: str, now: str = REPORT_NOW, hours: int = REPORT_HOURS
) -> DataFrame:
    """Processed JSON log to the pages-by-hour report."""
    events = ingest.decode_event_messages(read_table(spark, tables_dir, "event_messages"))
    return reports.pages_by_hour_report(views.domain_hourly_pages(events), now, hours)


def feed_frames_page_count_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed frames to the all-time per-site counts: admit, decode, normalise, count."""
    admitted = ingest.admit_frames(read_table(spark, tables_dir, "feed_frames"))
    events = ingest.flatten_event(ingest.decode_raw(admitted))
    return views.page_count_by_domain(events)


# --- data quality -----------------------------------------------------------------------------


def distinct_page_creations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_page_creations(page_records(spark, tables_dir, [*EVENT_FIELDS, "log_time"]))


def page_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.page_id_collisions(read_table(spark, tables_dir, "page_creations"))


def user_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.user_name_history(page_records(spark, tables_dir, ["user_id", "user_name", "log_time"]))


def quarantine_unparsable_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside records whose event time is unreadable, in their own table."""
    records = page_records(spark, tables_dir, ["log_time", "created_at", "domain", "user_id", "page_id"])
    bad = quality.quarantine_unparsable_times(records)
    path = os.path.join(scratch_root(spark), "time_quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def unknown_bot_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_bot_domains(page_records(spark, tables_dir, ["domain", "is_bot", "created_at", "page_id"]))


# --- sketches and scoring ---------------------------------------------------------------------


def approx_distinct_users_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_users_by_hour(read_table(spark, tables_dir, "page_creations"))


def approx_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_users(read_table(spark, tables_dir, "page_creations"))


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_lateness_quantiles(page_records(spark, tables_dir, ["log_time", "created_at"]))


def bot_flag_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = page_records(spark, tables_dir, ["user_id", "user_name", "is_bot", "domain", "log_time"])
    return classifier.bot_flag_classifier(records)


# --- logged requests --------------------------------------------------------------------------


def _parsed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.parse_api_requests(read_table(spark, tables_dir, "api_requests"))


def parse_api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode logged requests and write the invalid ones to a quarantine table."""
    path = os.path.join(scratch_root(spark), "request_quarantine")
    requests.invalid_requests(read_table(spark, tables_dir, "api_requests")).write.parquet(path)
    return _parsed_requests(spark, tables_dir)


def request_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_windows(_parsed_requests(spark, tables_dir))


def answer_domains_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request for the site list with the sorted list of known sites."""
    sites = views.known_domains(read_table(spark, tables_dir, "page_creations").select("domain", "page_id"))
    return requests.answer_domains_requests(read_table(spark, tables_dir, "api_requests"), sites)


def answer_page_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.answer_page_requests(
        _parsed_requests(spark, tables_dir), _view_records(spark, tables_dir, "page_by_id")
    )


def answer_user_page_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.answer_user_page_requests(
        _parsed_requests(spark, tables_dir), _view_records(spark, tables_dir, "pages_by_user")
    )


def answer_article_count_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.answer_article_count_requests(
        _parsed_requests(spark, tables_dir), page_records(spark, tables_dir, ["domain", "page_id"])
    )


def answer_active_users_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.answer_active_users_requests(
        _parsed_requests(spark, tables_dir), _view_records(spark, tables_dir, "user_activity")
    )


def answer_top_users_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.answer_top_users_requests(
        _parsed_requests(spark, tables_dir), _view_records(spark, tables_dir, "user_hourly_pages")
    )


def answer_pages_by_hour_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.answer_pages_by_hour_requests(
        _parsed_requests(spark, tables_dir), _view_records(spark, tables_dir, "domain_hourly_pages")
    )


def answer_bot_pages_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = page_records(spark, tables_dir, ["domain", "created_at", "is_bot", "page_id"])
    return requests.answer_bot_pages_requests(_parsed_requests(spark, tables_dir), records)


# --- users over time --------------------------------------------------------------------------


def user_creation_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.user_creation_sessions(page_records(spark, tables_dir, ["user_id", "domain", "created_at"]))


def user_retention_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.user_retention_by_week(read_table(spark, tables_dir, "page_creations"))


# --- published views --------------------------------------------------------------------------


def rebuild_all_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all eight views from the raw log and publish them together; one row about each.

    The log is decoded once, and its narrow events are stored for the eight views.
    """
    root = scratch_root(spark)
    events = os.path.join(root, "events")
    log_records(ingest.flatten_event(ingest.decode_raw(read_table(spark, tables_dir, "raw_log")))).write.parquet(events)
    stored = PublishedViews(os.path.join(root, "views"))
    stored.publish(spark, {name: build(spark.read.parquet(events)) for name, build in views.VIEW_BUILDERS.items()})
    return quality.unioned(quality.table_totals(name, stored.read(spark, name)) for name in views.VIEW_BUILDERS)


REPORT_VIEWS = ("domain_hourly_bot_pages", "user_hourly_pages", "domain_first_page")


def stored_reports(spark: SparkSession, stored: PublishedViews, now: str, hours: int, k: int) -> tuple[DataFrame, DataFrame]:
    """The bot-pages and top-users reports from published views alone."""
    start, end = report_window(now, hours)
    bots = stored.read_hours(spark, "domain_hourly_bot_pages", start, end)
    users = stored.read_hours(spark, "user_hourly_pages", start, end)
    sites = stored.read(spark, "domain_first_page").select("domain")
    return reports.bot_pages_by_domain_report(bots, sites, now, hours), reports.top_users_report(users, now, hours, k)


def stored_view_reports(
    spark: SparkSession, tables_dir: str, now: str = REPORT_NOW, hours: int = REPORT_HOURS, k: int = TOP_K
) -> DataFrame:
    """Publish the views behind two reports, and hold the reports from them against fresh ones."""
    stored = PublishedViews(os.path.join(scratch_root(spark), "views"))
    stored.publish(spark, {name: views.VIEW_BUILDERS[name](_view_records(spark, tables_dir, name)) for name in REPORT_VIEWS})
    from_views = stored_reports(spark, stored, now, hours, k)
    afresh = bot_pages_by_domain_report(spark, tables_dir, now, hours), top_users_report(spark, tables_dir, now, hours, k)
    return reports.compare_reports(from_views, afresh)
