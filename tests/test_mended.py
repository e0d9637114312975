"""Payload tests, lagging log partitions, failed first batches, and rewriting single hours."""

import os
import re

import pytest
from pyspark.sql import functions as F
from pagecast.functions.times import parse_event_time
from pagecast.operators import requests, views
from pagecast.plans import batch
from pagecast.sources.tables import log_records, read_table
from pagecast.streaming import jobs
from pagecast.streaming.live import LiveViews, keep_views
from tests.compare import spark_rows
from tests.events import golden_frame


def test_time_followed_by_newline_is_unreadable(spark):
    df = spark.createDataFrame([("2024-05-03T10:11:12Z\n",), ("2024-05-03T10:11:12\n",)], "t string")
    assert df.filter(parse_event_time("t").isNotNull()).count() == 0


def test_lagging_log_partition_loses_nothing(spark, tmp_path):
    frame = golden_frame(spark)
    late = frame.withColumns({"log_partition": F.lit(9), "log_time": F.col("log_time") - F.expr("INTERVAL 3 HOURS")})
    landing, root, checkpoint = (str(tmp_path / p) for p in ("landing", "views", "cp"))
    kept = LiveViews(spark, root, ["page_count_by_domain"])
    for name, part in (("a", frame), ("b", late)):
        part.write.parquet(os.path.join(landing, name))
        keep_views(jobs.read_landing(spark, landing, frame.schema), kept, checkpoint).awaitTermination()
    whole = views.page_count_by_domain(log_records(frame.unionByName(late)))
    assert spark_rows(kept.read(spark, "page_count_by_domain")) == spark_rows(whole)


def test_first_seen_table_starts_over_an_empty_folder(spark, tmp_path):
    frame = golden_frame(spark)
    landing, table, checkpoint = (str(tmp_path / p) for p in ("landing", "table", "cp"))
    frame.write.parquet(os.path.join(landing, "a"))
    os.makedirs(os.path.join(table, "batch_id=0", "_temporary"))
    jobs.domain_first_page(jobs.read_landing(spark, landing, frame.schema), table, checkpoint).awaitTermination()
    assert spark_rows(jobs.read_first_seen(spark, table)) == spark_rows(views.domain_first_page(log_records(frame)))


def test_replaced_hours_leave_the_others(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    start, end = "2024-05-14T18:00:00Z", "2024-05-15T09:00:00Z"
    got = batch.replace_hours(spark, tables, start, end, "48213377")
    records = log_records(read_table(spark, tables, "page_creations"))
    inside = F.col("hour_window_start").between("2024-05-14T18:00:00Z", "2024-05-15T08:00:00Z")
    rest = views.domain_hourly_pages(records).filter(~inside)
    kept = views.domain_hourly_pages(records.filter("user_id is null or user_id <> '48213377'")).filter(inside)
    columns = ["hour_window_start", "domain", "page_count"]
    assert kept.count() > 0
    assert spark_rows(got.select(*columns)) == spark_rows(rest.unionByName(kept).select(*columns))


def test_emptied_hours_have_no_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    view = batch.domain_hourly_pages(spark, tables)
    hour = view.first()["hour_window_start"].strftime("%Y-%m-%dT%H:00:00Z")
    got = batch.replace_hours(spark, tables, hour, hour[:11] + "23:59:59Z", "nobody")
    assert spark_rows(got.select(*view.columns)) == spark_rows(view)


def test_domains_requests_all_get_the_list(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    asked = read_table(spark, tables, "api_requests").filter("path = '/api/domains'").count()
    sites = [r.domain for r in batch.list_domains(spark, tables).collect()]
    rows = batch.answer_domains_requests(spark, tables).collect()
    assert asked > 0 and len(rows) == asked * len(sites)
    assert {(r.position, r.domain) for r in rows} == set(enumerate(sorted(sites), 1))


def test_first_and_last_views_shuffle_once(spark, data_root):
    records = batch._view_records(spark, os.path.join(data_root, "sf0.01"), "page_by_id")
    plan = views.page_by_id(records)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_reports_scan_their_days_only(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for report in (batch.pages_by_hour_report, batch.top_users_report, batch.active_users_total):
        plan = report(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
        assert re.search(r"Filter .*created_at#\d+ >= 2024-05-14.*created_at#\d+ < 2024-05-17.*\n.*Relation", plan)


def test_a_number_followed_by_a_newline_is_no_hour_count(spark):
    rows = [(1, None, "/api/active-users", "hours=6%0A", "c"), (2, None, "/api/active-users", "hours=6", "c")]
    logged = spark.createDataFrame(rows, "request_id long, requested_at timestamp, path string, query string, client string")
    assert {r.request_id: r.valid for r in requests.parse_api_requests(logged).collect()} == {1: False, 2: True}
    assert requests.invalid_requests(logged).collect() == logged.filter("request_id = 1").collect()


def test_pages_of_one_busy_user_are_listed_by_many_tasks(spark):
    # Made-up records of two users, one of whom is asked for 20 times.
    pages = spark.range(40_000).selectExpr(
        "cast(id % 2 + 7 as string) user_id", "cast(id as string) page_id", "'T' page_title", "'en.example.org' domain", "false is_bot",
        "0 log_partition", "id log_offset", "timestamp_seconds(id) log_time",
    )
    asked = spark.range(21).selectExpr("id request_id", "concat('/api/pages-by-user/', if(id < 20, 7, 8)) path", "'' query", "timestamp_seconds(id) requested_at")
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in plain.items():
        spark.conf.set(key, value)
    try:
        answer = requests.answer_user_page_requests(requests.parse_api_requests(asked), pages)
        by_task = answer.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()
        assert sum(r.n for r in by_task) == 420_000
        assert max(r.n for r in by_task) < 300_000
        assert answer.select("request_id", "page_id").distinct().count() == 420_000
    finally:
        for key in plain:
            spark.conf.unset(key)


def test_active_users_of_many_requests_are_listed_by_many_tasks(spark):
    # Made-up records: 10 users in each of 48 hours, and 20 requests for all these hours.
    pages = spark.range(480).selectExpr(
        "cast(id % 10 as string) user_id", "'N' user_name", "cast(id as string) page_id", "0 log_partition", "id log_offset",
        "timestamp_seconds(id) log_time", "date_format(timestamp_seconds(int(id / 10) * 3600), \"yyyy-MM-dd'T'HH:mm:ss'Z'\") created_at",
    )
    asked = spark.range(20).selectExpr("id request_id", "'/api/active-users' path", "'hours=48' query", "timestamp_seconds(49 * 3600) requested_at")
    answer = requests.answer_active_users_requests(requests.parse_api_requests(asked), pages)
    by_task = answer.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()
    assert sum(r.n for r in by_task) == 9_600
    assert max(r.n for r in by_task) < 6_000
    assert answer.select("request_id", "time_window_start", "id").distinct().count() == 9_600
