"""Checks of the queries without exact SQL: sketch error bounds, the bot scorer's accuracy on
flagged users, request decoding, and laws between views."""

import os

import pytest
from pyspark.sql import functions as F

from pagecast.functions.times import parse_event_time
from pagecast.operators import requests
from pagecast.plans import batch
from pagecast.sources.tables import log_records, read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_users_estimates_within_bounds(spark, tables):
    est = {r[0]: r[1] for r in batch.approx_distinct_users_by_hour(spark, tables).collect()}
    rows = read_table(spark, tables, "page_creations")
    hour = F.date_trunc("hour", parse_event_time("created_at"))
    exact = {
        r[0]: r[1]
        for r in rows.filter("user_id is not null and page_id is not null")
        .filter(hour.isNotNull())
        .groupBy(hour.alias("h")).agg(F.countDistinct("user_id")).collect()
    }
    assert set(est) == set(exact)
    for h, n in exact.items():
        assert abs(est[h] - n) <= (2 if n < 40 else 0.05 * n)


def test_heavy_hitters_are_complete_and_counts_close(spark, tables):
    got = {r[0]: r[1] for r in batch.approx_top_users(spark, tables).collect()}
    recs = log_records(read_table(spark, tables, "page_creations"), ["user_id"]).filter("user_id is not null")
    exact = {r[0]: r[1] for r in recs.groupBy("user_id").count().collect()}
    n = sum(exact.values())
    for user, c in exact.items():
        if c >= 0.01 * n:
            assert user in got
        if c < 0.005 * n:
            assert user not in got
    for user, c in got.items():
        assert abs(c - exact[user]) <= 0.001 * n


def test_lateness_quantiles_have_small_rank_error(spark, tables):
    got = {r["log_partition"]: r for r in batch.approx_lateness_quantiles(spark, tables).collect()}
    recs = log_records(read_table(spark, tables, "page_creations"), ["log_time", "created_at"])
    delay = (F.unix_micros("log_time") - F.unix_micros(parse_event_time("created_at"))) / 1e6
    values = {}
    for r in recs.select("log_partition", delay.alias("d")).filter("d is not null").collect():
        values.setdefault(r[0], []).append(r[1])
    for part, ds in values.items():
        ds.sort()
        assert got[part]["records"] == len(ds)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = got[part][col]
            ranks = [i for i, d in enumerate(ds) if d == est]
            assert ranks, col
            assert min(abs((i + 1) / len(ds) - q) for i in ranks) <= 0.01 + 1 / len(ds)


def test_bot_scorer_agrees_with_flag_majority(spark, tables):
    scored = batch.bot_flag_classifier(spark, tables)
    recs = log_records(read_table(spark, tables, "page_creations"), ["user_id", "is_bot"])
    flags = recs.filter("user_id is not null and is_bot is not null").groupBy("user_id").agg(
        (F.sum(F.col("is_bot").cast("int")) * 2 >= F.count("*")).alias("majority")
    )
    checked = scored.join(flags, "user_id").collect()
    assert checked
    agree = sum(r["is_bot_predicted"] == r["majority"] for r in checked)
    assert agree >= 0.95 * len(checked)
    assert all(0.0 <= r["bot_score"] <= 1.0 for r in scored.collect())


def test_request_decoding(spark):
    # Made-up request log lines.
    rows = [
        (1, "/api/active-users", "hours=6&now=2024-05-10T12%3A19%3A27%2B02%3A00"),
        (2, "/api/active-users", "hours=abc"),
        (3, "/api/active-users", None),
        (4, "/api/active-users", "hours=3&now=yesterday"),
        (5, "/api/pages-by-user/%20100", None),
        (6, "/api/articles-count/EN.EXAMPLE.ORG", None),
        (7, "/api/unknown", None),
        (8, "/api/top-users", "hours=99"),
        (9, "/api/active-users", "hours=-2"),
        (10, "/api/page/42", None),
    ]
    import datetime as dt

    df = spark.createDataFrame(
        [(i, dt.datetime(2024, 5, 1, 8, 30), p, q, "c") for i, p, q in rows],
        "request_id bigint, requested_at timestamp, path string, query string, client string",
    )
    got = {r["request_id"]: r for r in requests.parse_api_requests(df).collect()}
    assert got[1]["valid"] and got[1]["hours"] == 6
    assert got[1]["now_at"] == dt.datetime(2024, 5, 10, 10, 19, 27)
    assert not got[2]["valid"] and got[2]["now_at"] is None
    assert not got[3]["valid"]
    assert not got[4]["valid"]
    assert got[5]["endpoint"] == "/api/pages-by-user/{user_id}" and got[5]["param"] == " 100"
    assert got[6]["param"] == "EN.EXAMPLE.ORG"
    assert got[7]["endpoint"] is None and not got[7]["valid"]
    assert got[8]["hours"] == 6 and got[8]["now_at"] == dt.datetime(2024, 5, 1, 8, 30)
    assert got[9]["valid"] and got[9]["hours"] == -2
    assert got[10]["endpoint"] == "/api/page/{page_id}" and got[10]["hours"] is None
    windows = {r["request_id"]: r for r in requests.request_windows(requests.parse_api_requests(df)).collect()}
    assert windows[1]["window_end"] == dt.datetime(2024, 5, 10, 9)
    assert windows[1]["window_start"] == dt.datetime(2024, 5, 10, 3)
    assert windows[9]["window_start"] > windows[9]["window_end"]
    assert set(windows) == {1, 8, 9}


def test_view_laws(spark, tables):
    hourly = {(r[0], r[1]): r[2] for r in batch.domain_hourly_pages(spark, tables).collect()}
    for r in batch.domain_hourly_bot_pages(spark, tables).collect():
        assert r["pages_by_bots"] <= hourly[(r["time_window_start"], r["domain"])]
    first = {r["domain"] for r in batch.domain_first_page(spark, tables).collect()}
    counts = {r["domain"]: r["page_count"] for r in batch.page_count_by_domain(spark, tables).collect()}
    assert first == set(counts)
    known = {r["domain"] for r in batch.list_domains(spark, tables).collect()}
    assert known == set(counts) and min(counts.values()) > 0
    by_name = batch.user_activity_by_name(spark, tables).groupBy("time_window_start", "user_id").agg(
        F.sum("page_count").alias("n"))
    activity = batch.user_activity(spark, tables)
    joined = activity.join(by_name, ["time_window_start", "user_id"], "full")
    assert joined.filter("n is null or page_count is null or n != page_count").count() == 0


def test_report_from_stored_view_equals_report_from_log(spark, tables):
    from tests.compare import spark_rows

    assert spark_rows(batch.pages_by_hour_from_store(spark, tables)) == spark_rows(
        batch.pages_by_hour_report(spark, tables)
    )
