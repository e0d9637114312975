"""The keyed views of the event log.

Each view is a pure function of the log's records (one row per log position, see
:func:`pagecast.sources.tables.log_records`) and works the same on a batch or a streaming
DataFrame. Counts are of events, not distinct pages: a redelivered event under a new offset counts
again. "First" and "last" follow record order (``log_time``, ``log_partition``, ``log_offset``),
which makes them reproducible whatever the shuffle order.

All aggregations combine map-side before their shuffle, so a hot key (one bot user or one site
holding a tenth of the log) reaches the reducer as one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagecast.functions.times import floor_hour, hour_end, parse_event_time
from pagecast.sources.tables import LOG_POSITION, log_order

ORDER = "_order"


def with_event_hour(records: DataFrame, start: str = "hour_window_start") -> DataFrame:
    """Add ``event_time`` (``created_at`` read as ISO 8601, else null) and its UTC hour."""
    return records.withColumn("event_time", parse_event_time("created_at")).withColumn(
        start, floor_hour("event_time")
    )


def bucket_event_hours(records: DataFrame) -> DataFrame:
    """Each record's event time with the start and end of the UTC hour it falls in."""
    timed = with_event_hour(records)
    return timed.select(
        *LOG_POSITION,
        "event_time",
        "hour_window_start",
        hour_end("hour_window_start").alias("hour_window_end"),
    )


def _present(*columns: str):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def domain_hourly_pages(records: DataFrame) -> DataFrame:
    """Page creations per UTC hour and site: ``hour_window_start, domain, page_count``.

    Uses records with a site and a readable time; page id, user and bot flag may be null.
    """
    timed = with_event_hour(records).filter(_present("domain", "event_time"))
    return timed.groupBy("hour_window_start", "domain").agg(F.count(F.lit(1)).alias("page_count"))


def domain_hourly_bot_pages(records: DataFrame) -> DataFrame:
    """Page creations by flagged bots per UTC hour and site.

    A null bot flag is not a bot. Columns ``time_window_start, time_window_end, domain,
    pages_by_bots``.
    """
    timed = with_event_hour(records, "time_window_start").filter(
        _present("domain", "event_time") & F.coalesce(F.col("is_bot"), F.lit(False))
    )
    counted = timed.groupBy("time_window_start", "domain").agg(
        F.count(F.lit(1)).alias("pages_by_bots")
    )
    return counted.select(
        "time_window_start",
        hour_end("time_window_start").alias("time_window_end"),
        "domain",
        "pages_by_bots",
    )


def user_hourly_pages(records: DataFrame) -> DataFrame:
    """Page creations per UTC hour and user with the name on the user's first record of the hour.

    Uses records with a site, a user id and a readable time (the series behind the top-users
    report). A null first name is kept.
    """
    timed = with_event_hour(records, "time_window_start").filter(
        _present("domain", "user_id", "event_time")
    )
    counted = timed.groupBy("time_window_start", "user_id").agg(
        F.min_by(F.col("user_name"), log_order()).alias("user_name"),
        F.count(F.lit(1)).alias("page_count"),
    )
    return counted.select(
        "time_window_start",
        hour_end("time_window_start").alias("time_window_end"),
        "user_id",
        "user_name",
        "page_count",
    )


def user_activity(records: DataFrame) -> DataFrame:
    """Page creations per UTC hour and user with the name on the user's last record of the hour.

    Uses records with a user id, a page id and a readable time; the site may be null. A rename
    within the hour still gives one row that counts every record.
    """
    timed = with_event_hour(records, "time_window_start").filter(
        _present("user_id", "page_id", "event_time")
    )
    counted = timed.groupBy("time_window_start", "user_id").agg(
        F.max_by(F.col("user_name"), log_order()).alias("user_name"),
        F.count(F.lit(1)).alias("page_count"),
    )
    return counted.select(
        "time_window_start",
        hour_end("time_window_start").alias("time_window_end"),
        "user_id",
        "user_name",
        "page_count",
    )


def user_activity_by_name(records: DataFrame) -> DataFrame:
    """Page creations per UTC hour, user and name; a null name is its own group.

    Summing over names gives :func:`user_activity`'s count.
    """
    timed = with_event_hour(records, "time_window_start").filter(
        _present("user_id", "page_id", "event_time")
    )
    counted = timed.groupBy("time_window_start", "user_id", "user_name").agg(
        F.count(F.lit(1)).alias("page_count")
    )
    return counted.select(
        "time_window_start",
        hour_end("time_window_start").alias("time_window_end"),
        "user_id",
        "user_name",
        "page_count",
    )


def domain_first_page(records: DataFrame) -> DataFrame:
    """Each site seen with a page id, with the time and page id of its first such record.

    ``created_at`` is the first record's time read as ISO 8601, null when it does not parse.
    """
    known = records.filter(_present("domain", "page_id"))
    first = known.groupBy("domain").agg(
        F.min_by(F.struct(F.col("created_at"), F.col("page_id")), log_order()).alias("_first")
    )
    return first.select(
        "domain",
        parse_event_time("_first.created_at").alias("created_at"),
        F.col("_first.page_id").alias("page_id"),
    )


def pages_by_user(records: DataFrame) -> DataFrame:
    """One row per user and page id with the title, site and bot flag of the pair's last record.

    Equal page ids on different sites merge, as the key has no site; anonymous performers (null
    user id) are absent.
    """
    known = records.filter(_present("user_id", "page_id"))
    last = known.groupBy("user_id", "page_id").agg(
        F.max_by(
            F.struct(F.col("page_title"), F.col("domain"), F.col("is_bot")), log_order()
        ).alias("_last")
    )
    return last.select(
        "user_id",
        "page_id",
        F.col("_last.page_title").alias("page_title"),
        F.col("_last.domain").alias("domain"),
        F.col("_last.is_bot").alias("is_bot"),
    )


def page_count_by_domain(records: DataFrame) -> DataFrame:
    """All-time page creations per site, whether or not their time parses."""
    known = records.filter(_present("domain", "page_id"))
    return known.groupBy("domain").agg(F.count(F.lit(1)).alias("page_count"))


def page_by_id(records: DataFrame) -> DataFrame:
    """One row per page id with the site and title of its first record; later events never
    replace it. Equal ids on different sites share the row."""
    known = records.filter(_present("page_id"))
    first = known.groupBy("page_id").agg(
        F.min_by(F.struct(F.col("domain"), F.col("page_title")), log_order()).alias("_first")
    )
    return first.select(
        "page_id",
        F.col("_first.domain").alias("domain"),
        F.col("_first.page_title").alias("page_title"),
    )


def known_domains(records: DataFrame) -> DataFrame:
    """Sites that appear in some record together with a page id."""
    return records.filter(_present("domain", "page_id")).select("domain").distinct()


# The columns each view is built from; jobs prune the log to these before removing copies.
VIEW_INPUTS = {
    "domain_hourly_pages": ["domain", "created_at"],
    "domain_hourly_bot_pages": ["domain", "created_at", "is_bot"],
    "user_hourly_pages": ["domain", "created_at", "user_id", "user_name", "log_time"],
    "user_activity": ["created_at", "user_id", "user_name", "page_id", "log_time"],
    "user_activity_by_name": ["created_at", "user_id", "user_name", "page_id"],
    "domain_first_page": ["domain", "created_at", "page_id", "log_time"],
    "pages_by_user": ["user_id", "page_id", "page_title", "domain", "is_bot", "log_time"],
    "page_count_by_domain": ["domain", "page_id"],
    "page_by_id": ["page_id", "domain", "page_title", "log_time"],
}

# Views that take only the first or last record of each key.
ORDERED_VIEWS = {"domain_first_page", "pages_by_user", "page_by_id"}

# Primary keys of the stored views.
VIEW_KEYS = {
    "domain_hourly_pages": ["hour_window_start", "domain"],
    "domain_hourly_bot_pages": ["time_window_start", "domain"],
    "user_hourly_pages": ["time_window_start", "user_id"],
    "user_activity": ["time_window_start", "user_id"],
    "domain_first_page": ["domain"],
    "pages_by_user": ["user_id", "page_id"],
    "page_count_by_domain": ["domain"],
    "page_by_id": ["page_id"],
}

VIEW_BUILDERS = {
    "domain_hourly_pages": domain_hourly_pages,
    "domain_hourly_bot_pages": domain_hourly_bot_pages,
    "user_hourly_pages": user_hourly_pages,
    "user_activity": user_activity,
    "domain_first_page": domain_first_page,
    "pages_by_user": pages_by_user,
    "page_count_by_domain": page_count_by_domain,
    "page_by_id": page_by_id,
}
