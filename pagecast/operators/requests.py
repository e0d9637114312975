"""Logged report and lookup requests: decoding, windows, and answering them all in one batch.

Each logged request is answered against the views of the whole event log, the way the report and
lookup endpoints answer one request at a time. Answering in one batch turns the per-request
loops into joins: lookups become a semi-join of the log on the requested keys followed by the
view's aggregate, and hour-window reports become an equi-join on the hour after expanding each
window into its hours. Requests that share a window share its work.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagecast.functions.text import percent_decode
from pagecast.functions.times import floor_hour, parse_event_time
from pagecast.operators.reports import STATISTICS_TYPE, hourly_statistics
from pagecast.operators.views import (
    domain_hourly_bot_pages,
    domain_hourly_pages,
    known_domains,
    page_by_id,
    page_count_by_domain,
    pages_by_user,
    user_activity,
    user_hourly_pages,
    with_event_hour,
)

PAGES_BY_HOUR = "/api/pages-by-hour"
BOT_PAGES = "/api/bot-pages-by-domain"
TOP_USERS = "/api/top-users"
DOMAINS = "/api/domains"
ACTIVE_USERS = "/api/active-users"
PAGES_BY_USER = "/api/pages-by-user/{user_id}"
ARTICLES_COUNT = "/api/articles-count/{domain}"
PAGE = "/api/page/{page_id}"

# Routes without a path parameter, matched exactly.
FIXED_ROUTES = [PAGES_BY_HOUR, BOT_PAGES, TOP_USERS, DOMAINS, ACTIVE_USERS]
# Routes with one path parameter: the route and the path prefix before the parameter.
PARAM_ROUTES = [
    (PAGES_BY_USER, "/api/pages-by-user/"),
    (ARTICLES_COUNT, "/api/articles-count/"),
    (PAGE, "/api/page/"),
]
# Report routes that always cover six hours before the last full hour.
SIX_HOUR_ROUTES = [PAGES_BY_HOUR, BOT_PAGES, TOP_USERS]
REPORT_HOURS = 6
# Pages of one user that one task lists for all requests.
PAGES_AT_ONCE = 2000


def _query_value(query: Column, name: str) -> Column:
    """The percent-decoded value of the first ``name=value`` pair of a query string."""
    pairs = F.split(F.coalesce(query, F.lit("")), "&")
    decoded = F.transform(
        pairs,
        lambda p: F.struct(
            percent_decode(F.substring_index(p, "=", 1)).alias("k"),
            F.when(F.instr(p, "=") > 0, percent_decode(F.substr(p, F.instr(p, "=") + 1))).alias(
                "v"
            ),
        ),
    )
    matching = F.filter(decoded, lambda kv: kv["k"] == F.lit(name))
    return F.when(F.size(matching) > 0, F.element_at(matching, 1)["v"])


def invalid_requests(requests: DataFrame) -> DataFrame:
    """The logged requests that :func:`parse_api_requests` finds invalid, as they were logged."""
    return parse_api_requests(requests, keep=requests.columns).filter(~F.col("valid")).select(F.inline(F.array("_logged")))


def parse_api_requests(requests: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Decode requests into ``request_id, endpoint, param, hours, now_at, valid``.

    ``endpoint`` is the matched route (``/api/page/{page_id}`` for a page lookup), ``param`` the
    percent-decoded path parameter. ``hours`` is 6 for the six-hour reports and the integer
    ``hours`` query value for active users. ``now_at`` is the active-users ``now`` in UTC, else
    the request time. Unknown routes, active-users requests without an integer ``hours`` or with
    an unreadable ``now`` are invalid and get a null ``now_at``. With ``keep``, columns of the request
    follow, in a struct ``_logged``.
    """
    logged = [F.struct(*keep).alias("_logged")] if keep else []
    path = F.col("path")
    endpoint = F.lit(None).cast("string")
    param = F.lit(None).cast("string")
    for route, prefix in reversed(PARAM_ROUTES):
        hit = path.startswith(prefix) & (F.length(path) > len(prefix))
        endpoint = F.when(hit, F.lit(route)).otherwise(endpoint)
        param = F.when(hit, percent_decode(F.substr(path, F.lit(len(prefix) + 1)))).otherwise(param)
    endpoint = F.when(path.isin(FIXED_ROUTES), path).otherwise(endpoint)

    hours_text = _query_value(F.col("query"), "hours")
    hours_given = F.when(hours_text.rlike(r"^[+-]?\d+\z"), hours_text.try_cast("int"))
    now_text = _query_value(F.col("query"), "now")
    now_given = parse_event_time(now_text)

    staged = requests.select(
        "request_id",
        "requested_at",
        endpoint.alias("endpoint"),
        param.alias("param"),
        hours_given.alias("_hours"),
        now_text.alias("_now_text"),
        now_given.alias("_now"),
        *logged,
    )
    is_active = F.col("endpoint") == F.lit(ACTIVE_USERS)
    valid = F.col("endpoint").isNotNull() & (
        ~is_active
        | (F.col("_hours").isNotNull() & (F.col("_now_text").isNull() | F.col("_now").isNotNull()))
    )
    hours = (
        F.when(F.col("endpoint").isin(SIX_HOUR_ROUTES), F.lit(REPORT_HOURS))
        .when(is_active, F.col("_hours"))
        .cast("int")
    )
    now_at = F.when(valid, F.when(is_active, F.coalesce("_now", "requested_at")).otherwise(
        F.col("requested_at")
    ))
    return staged.select(
        "request_id",
        "endpoint",
        "param",
        hours.alias("hours"),
        now_at.alias("now_at"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        *(["_logged"] if keep else []),
    )


def request_windows(parsed: DataFrame) -> DataFrame:
    """The hour window of each valid report request: ``hours`` full hours ending at the last
    full hour before its reference time. ``hours <= 0`` gives an empty window."""
    reports = parsed.filter(
        F.col("valid") & F.col("endpoint").isin([*SIX_HOUR_ROUTES, ACTIVE_USERS])
    )
    end_s = F.unix_seconds(floor_hour("now_at")) - F.lit(3600)
    start_s = end_s - F.col("hours").cast("bigint") * F.lit(3600)
    return reports.select(
        "request_id",
        "hours",
        F.timestamp_seconds(start_s).alias("window_start"),
        F.timestamp_seconds(end_s).alias("window_end"),
    )


def _lookups(parsed: DataFrame, route: str, key: str) -> DataFrame:
    return parsed.filter(F.col("endpoint") == F.lit(route)).select(
        "request_id", F.col("param").alias(key)
    )


def answer_page_requests(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Every page lookup with ``found`` and the site and title of the page's first record."""
    reqs = _lookups(parsed, PAGE, "page_id")
    wanted = reqs.select("page_id").filter(F.col("page_id").isNotNull()).distinct()
    pages = page_by_id(records.join(wanted, "page_id", "left_semi")).withColumn(
        "found", F.lit(True)
    )
    joined = reqs.join(pages, "page_id", "left")
    return joined.select(
        "request_id",
        "page_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        "domain",
        "page_title",
    )


def answer_user_page_requests(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """One row per pages-by-user request and page of the requested user.

    The log is first cut to the requested users. A user's pages are dealt into parts of about
    ``PAGES_AT_ONCE``, and each part meets all of the user's requests in a task of its own: a bot with
    many pages and many requests owes most of the answer.
    """
    reqs = _lookups(parsed, PAGES_BY_USER, "user_id")
    wanted = reqs.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    found = records.join(wanted, "user_id", "left_semi")
    parts = F.greatest(F.lit(1), F.ceil(F.count("page_id") / PAGES_AT_ONCE)).cast("int")
    parts = found.groupBy("user_id").agg(parts.alias("parts"))
    pages = pages_by_user(found).join(parts, "user_id").withColumn("part", F.pmod(F.hash("page_id"), "parts"))
    asked = reqs.join(parts, "user_id").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    joined = pages.join(asked, ["user_id", "part"])
    return joined.select("request_id", "page_id", "page_title", "domain", "is_bot")


def answer_article_count_requests(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Every articles-count request with the site's all-time count, 0 for unknown sites."""
    reqs = _lookups(parsed, ARTICLES_COUNT, "domain")
    wanted = reqs.select("domain").filter(F.col("domain").isNotNull()).distinct()
    counts = page_count_by_domain(records.join(wanted, "domain", "left_semi"))
    joined = reqs.join(counts, "domain", "left")
    return joined.select(
        "request_id", "domain", F.coalesce("page_count", F.lit(0)).cast("bigint").alias("article_count")
    )


def _window_hours(windows: DataFrame, lo, hi, keys: list[str]) -> DataFrame:
    """Expand each window into its hours, clipped to ``[lo, hi]`` (the hours that hold data),
    so a request for a huge number of hours expands only over the data's span."""
    first = F.greatest(F.col("window_start"), F.lit(lo))
    last = F.least(F.col("window_end") - F.expr("INTERVAL 1 HOUR"), F.lit(hi))
    hours = F.when(
        first <= last, F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))
    ).otherwise(F.array().cast("array<timestamp>"))
    return windows.select(*keys, F.explode(hours).alias("hour"))


def _hour_span(view: DataFrame, hour_column: str):
    """The first and last hour present in an hourly view (two scalars)."""
    row = view.agg(F.min(hour_column).alias("lo"), F.max(hour_column).alias("hi")).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def answer_active_users_requests(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Every valid active-users request with the hourly user rows of its own window."""
    windows = request_windows(parsed.filter(F.col("endpoint") == F.lit(ACTIVE_USERS)))
    lo, hi = _hour_span(with_event_hour(records), "hour_window_start")
    if lo is None:
        return records.sparkSession.createDataFrame(
            [],
            "request_id bigint, time_window_start timestamp, id string, name string, "
            "page_count bigint",
        )
    hours = _window_hours(windows, lo, hi, ["request_id"])
    activity = user_activity(_in_hours(records, hours, "hour"))
    # Every user of an hour meets all of its requests, so the answer is far larger than what is joined.
    # A fixed number of parts keeps Spark from giving that small input to a few tasks.
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    activity = activity.repartition(parts, "time_window_start")
    joined = activity.join(hours, hours["hour"] == activity["time_window_start"])
    return joined.select(
        "request_id",
        "time_window_start",
        F.col("user_id").alias("id"),
        F.col("user_name").alias("name"),
        "page_count",
    )


def _in_hours(records: DataFrame, hours: DataFrame, column: str) -> DataFrame:
    """The records whose events fall in any of the hours, so that views are built of these alone."""
    wanted = hours.select(F.col(column).alias("_hour")).distinct()
    return with_event_hour(records, "_hour").join(wanted, "_hour", "left_semi").drop("_hour", "event_time")


def _shared_windows(parsed: DataFrame, route: str):
    """Requests of a six-hour route with their window, and the distinct windows among them."""
    windows = request_windows(parsed.filter(F.col("endpoint") == F.lit(route)))
    distinct = windows.select("window_start", "window_end").distinct()
    return windows, distinct


def answer_top_users_requests(parsed: DataFrame, records: DataFrame, k: int = 20) -> DataFrame:
    """Every top-users request with the ``k`` most active users of its window, ranked.

    Ranks are computed once per distinct window; ``row_number() <= k`` is planned with a
    per-partition group limit before the shuffle, so no window's users meet in one task.
    """
    windows, distinct = _shared_windows(parsed, TOP_USERS)
    hours = distinct.select(
        "window_start",
        F.explode(
            F.sequence(
                F.col("window_start"),
                F.col("window_end") - F.expr("INTERVAL 1 HOUR"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour"),
    )
    hourly = user_hourly_pages(_in_hours(records, hours, "hour"))
    rows = hours.join(hourly, hours["hour"] == hourly["time_window_start"])
    totals = rows.groupBy("window_start", "user_id").agg(
        F.sum("page_count").cast("bigint").alias("pages_created"),
        F.max_by("user_name", "time_window_start").alias("user_name"),
        F.min("time_window_start").alias("first_hour"),
    )
    order = Window.partitionBy("window_start").orderBy(
        F.desc("pages_created"), F.asc("first_hour"), F.asc("user_id")
    )
    top = totals.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    joined = windows.join(top, "window_start")
    return joined.select(
        "request_id", F.col("rank").cast("int").alias("rank"), "user_id", "user_name",
        "pages_created",
    )


def answer_pages_by_hour_requests(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Every pages-by-hour request with six rows, one per hour, each with per-site counts."""
    windows = request_windows(parsed.filter(F.col("endpoint") == F.lit(PAGES_BY_HOUR)))
    hours = windows.select(
        "request_id",
        F.explode(
            F.sequence(
                F.col("window_start"),
                F.col("window_end") - F.expr("INTERVAL 1 HOUR"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("time_start"),
    )
    stats = hourly_statistics(domain_hourly_pages(_in_hours(records, hours, "time_start")))
    joined = hours.join(stats, "time_start", "left")
    return joined.select(
        "request_id",
        "time_start",
        F.coalesce("statistics", F.array().cast(STATISTICS_TYPE)).alias("statistics"),
    )


def answer_bot_pages_requests(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Every bot-pages-by-domain request with bot totals per known site in its window."""
    windows, distinct = _shared_windows(parsed, BOT_PAGES)
    hours = distinct.select(
        "window_start",
        F.explode(
            F.sequence(
                F.col("window_start"),
                F.col("window_end") - F.expr("INTERVAL 1 HOUR"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour"),
    )
    bots = domain_hourly_bot_pages(_in_hours(records, hours, "hour"))
    rows = hours.join(bots, hours["hour"] == bots["time_window_start"])
    totals = (
        rows.groupBy("window_start", "domain")
        .agg(F.sum("pages_by_bots").cast("bigint").alias("created_by_bots"))
        .join(known_domains(records), "domain", "left_semi")
        .filter(F.col("created_by_bots") > 0)
    )
    joined = windows.join(totals, "window_start")
    return joined.select("request_id", "domain", "created_by_bots")


def answer_domains_requests(api_requests: DataFrame, domains: DataFrame) -> DataFrame:
    """One row per request for the site list and site: ``request_id, domain, position``, the
    positions from 1 in code-point order. Query and client make no difference."""
    listed = domains.agg(F.sort_array(F.collect_set("domain")).alias("domains"))
    asked = api_requests.filter(F.col("path") == "/api/domains")
    rows = asked.select("request_id", F.posexplode(listed.scalar()).alias("place", "domain"))
    return rows.select("request_id", "domain", (F.col("place") + 1).alias("position"))
