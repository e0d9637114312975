"""Published sets of views, reports from them, and messages from topic to topic."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pagecast.operators import behaviour, reports, views
from pagecast.plans import batch
from pagecast.sources.keyed import read_by_date, replace_hours, write_by_date, write_keyed
from pagecast.sources.published import PublishedViews
from pagecast.sources.tables import log_records
from pagecast.sources.topics import FileLog
from pagecast.streaming import jobs
from tests.compare import spark_rows
from tests.events import DE, EN, NOW, golden_frame


def _views(frame, names=tuple(views.VIEW_BUILDERS)):
    return {name: views.VIEW_BUILDERS[name](log_records(frame)) for name in names}


def test_views_are_published_together(spark, tmp_path):
    stored, frame = PublishedViews(str(tmp_path)), golden_frame(spark)
    with pytest.raises(LookupError):
        stored.read(spark, "page_by_id")
    stored.publish(spark, _views(frame))
    for name, want in _views(frame).items():
        assert spark_rows(stored.read(spark, name).select(*want.columns)) == spark_rows(want), name
    # The second set fails at its last view: readers keep the first one whole.
    fewer = _views(frame.limit(3))
    fewer["page_by_id"] = fewer["page_by_id"].withColumn("domain", F.raise_error(F.lit("lost")))
    with pytest.raises(Exception, match="lost"):
        stored.publish(spark, fewer)
    assert spark_rows(stored.read(spark, "page_count_by_domain")) == spark_rows(_views(frame)["page_count_by_domain"])
    stored.publish(spark, _views(frame.limit(3)))
    assert spark_rows(stored.read(spark, "page_by_id")) == spark_rows(_views(frame.limit(3))["page_by_id"])


def test_stored_reports_read_their_dates_only(spark, tmp_path):
    stored, frame = PublishedViews(str(tmp_path / "views")), golden_frame(spark)
    frame.write.parquet(str(tmp_path / "log"))
    stored.publish(spark, _views(spark.read.parquet(str(tmp_path / "log")), batch.REPORT_VIEWS))
    found = batch.stored_reports(spark, stored, NOW, 6, 20)
    fresh = _views(frame)
    assert spark_rows(found[0]) == spark_rows(reports.bot_pages_by_domain_report(fresh["domain_hourly_bot_pages"], fresh["domain_first_page"].select("domain"), NOW, 6))
    assert spark_rows(found[1]) == spark_rows(reports.top_users_report(fresh["user_hourly_pages"], NOW, 6, 20))
    for report in found:
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert f"{tmp_path}/log" not in plan and "PartitionFilters: [isnotnull(date" in plan


def test_reports_that_differ_show_it(spark, data_root):
    rows = batch.stored_view_reports(spark, os.path.join(data_root, "sf0.01")).collect()
    assert {r.report for r in rows} == {"bot_pages", "top_users"} and all(r.stored_pages == r.fresh_pages for r in rows)
    bots = spark.createDataFrame([(EN, 2)], "domain string, created_by_bots long")
    users = spark.createDataFrame([(1, "7", "ann", 5)], "rank int, user_id string, user_name string, pages_created long")
    found = reports.compare_reports((bots, users), (bots.filter("false"), users.withColumn("pages_created", F.lit(6).cast("long"))))
    assert spark_rows(found) == [("bot_pages", EN, None, None, 2, None), ("top_users", "7", 1, "ann", 5, 6)]


def test_lookups_skip_what_lacks_the_id(spark, tmp_path):
    # Even numbers only, in an order that leaves the statistics of each file wide open.
    rows = spark.range(0, 2000, 2).select((F.col("id") % 7).cast("string").alias("user_id"), F.col("id").cast("string").alias("page_id"))

    def rows_read(path: str) -> int:
        found = spark.read.parquet(path).filter("page_id = '1001'")
        found.collect()
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    write_keyed(rows, str(tmp_path / "plain"), ["user_id", "page_id"])
    write_keyed(rows, str(tmp_path / "filtered"), ["user_id", "page_id"], lookups=["page_id"])
    assert rows_read(str(tmp_path / "plain")) > 0 == rows_read(str(tmp_path / "filtered"))


def test_hours_that_began_before_the_start_stay(spark, tmp_path):
    view, path = _views(golden_frame(spark))["domain_hourly_pages"], str(tmp_path / "t")
    write_by_date(view, path, "hour_window_start", ["domain"])
    half_past, end = (dt.datetime(2024, 3, 10, h, m, tzinfo=dt.timezone.utc) for h, m in ((3, 30), (7, 0)))
    replace_hours(view, path, "hour_window_start", ["domain"], half_past, end)
    assert spark_rows(read_by_date(spark, path, "hour_window_start").drop("date")) == spark_rows(view)
    replace_hours(view.limit(0), path, "hour_window_start", ["domain"], half_past, end)
    left = view.filter("hour(hour_window_start) not in (4, 5, 6)")
    assert 0 < left.count() < view.count()
    assert spark_rows(read_by_date(spark, path, "hour_window_start").drop("date")) == spark_rows(left)


def test_topics(spark, tmp_path):
    source, target = FileLog(str(tmp_path / "a")), FileLog(str(tmp_path / "b"))
    # Made-up events, one of them twice and one unreadable.
    values = ['{"page_id": 1, "meta": {"domain": "x"}}', '{"page_id": 1, "meta": {"domain": "x"}}', "junk", '{"page_title": "T"}']
    for part in range(2):
        rows = [(None, v.encode(), "input", part, i, dt.datetime(2024, 3, 10)) for i, v in enumerate(values)]
        spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp").write.parquet(f"{source.root}/input/{part}")
        jobs.normalise_topic(spark, source, target, str(tmp_path / "cp")).awaitTermination()
    messages = target.read(spark, "processed")
    assert messages.select("partition", "offset").distinct().count() == 8
    assert sorted(bytes(r.value).decode() for r in messages.collect()) == ['{"domain":"x","page_id":"1"}'] * 4 + ['{"page_title":"T"}'] * 2 + ["{}"] * 2
    assert {(r.page_id, r.domain, r.page_title) for r in jobs.read_events(messages).collect()} == {("1", "x", None), (None, None, None), (None, None, "T")}


def _created(spark, *times):
    rows = [("u", site, at, k) for k, (at, site) in enumerate(times)]
    return spark.createDataFrame(rows, "user_id string, domain string, created_at string, log_offset int")


def test_sessions_end_after_half_an_hour(spark):
    times = [("2024-05-01T23:50:00Z", EN), ("2024-05-02T00:20:00Z", DE), ("2024-05-02T00:50:00.000001Z", None), ("2024-05-02T03:10:00+02:00", EN), ("bad", EN)]
    found = behaviour.user_creation_sessions(_created(spark, *times)).orderBy("session_start").collect()
    assert [(r.session_start.minute, r.session_end.minute, r.page_count, r.site_count) for r in found] == [(50, 20, 2, 2), (50, 10, 2, 1)]


def test_retention_counts_users_once_a_week(spark):
    one = _created(spark, ("2024-05-05T23:59:59Z", EN), ("2024-05-06T00:00:00Z", EN), ("2024-05-12T00:00:00Z", EN), ("2024-05-20T00:00:00Z", None))
    two = _created(spark, ("2024-05-01T00:00:00Z", EN)).withColumn("user_id", F.lit("v"))
    monday = dt.date(2024, 4, 29)
    assert spark_rows(behaviour.user_retention_by_week(one.unionAll(two))) == [(monday, 0, 2, 2), (monday, 1, 1, 2), (monday, 3, 1, 2)]
