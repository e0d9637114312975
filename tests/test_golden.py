"""Views and reports over hand-made records with known answers."""

from pagecast.operators import reports, views
from pagecast.sources.tables import log_records
from tests.events import DE, EN, FR, NOW, golden_frame, h


def records(spark):
    return log_records(golden_frame(spark))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_domain_hourly_pages_counts_events_once_per_record(spark):
    got = rows(views.domain_hourly_pages(records(spark)), "hour_window_start", "domain", "page_count")
    assert got == sorted([
        (h(2), EN, 1), (h(3), DE, 2), (h(3), EN, 3), (h(5), EN, 1), (h(5), FR, 1),
        (h(6), EN, 1), (h(8), DE, 1), (h(9), DE, 1), (h(10), EN, 1),
    ])


def test_domain_hourly_bot_pages(spark):
    got = rows(views.domain_hourly_bot_pages(records(spark)), "time_window_start", "domain", "pages_by_bots")
    assert got == sorted([(h(3), DE, 2), (h(5), FR, 1), (h(9), DE, 1)])


def test_user_hourly_pages_keeps_first_name(spark):
    got = rows(views.user_hourly_pages(records(spark)), "time_window_start", "user_id", "user_name", "page_count")
    assert got == sorted([
        (h(2), "1", "ann", 1), (h(3), "10", "tenbot", 2), (h(3), "4", "dee", 1), (h(3), "9", "nia", 2),
        (h(5), "1", "ann", 1), (h(5), "2", "twobot", 1), (h(8), "1", "ann2", 1),
        (h(9), "10", "tenbot", 1), (h(10), "9", "nia2", 1),
    ])


def test_user_activity_keeps_last_name(spark):
    got = rows(views.user_activity(records(spark)), "time_window_start", "user_id", "user_name", "page_count")
    assert got == sorted([
        (h(2), "1", "ann", 1), (h(3), "10", "tenbot", 2), (h(3), "4", "dee", 1), (h(3), "9", "nia2", 2),
        (h(5), "1", "ann", 1), (h(5), "3", "cy", 1), (h(8), "1", "ann2", 1),
        (h(9), "10", "tenbot", 1), (h(10), "9", "nia2", 1),
    ])


def test_site_and_page_views(spark):
    recs = records(spark)
    assert rows(views.domain_first_page(recs), "domain", "page_id") == [(DE, "101"), (EN, "100")]
    assert rows(views.page_count_by_domain(recs), "domain", "page_count") == [(DE, 4), (EN, 8)]
    by_id = dict(rows(views.page_by_id(recs), "page_id", "page_title"))
    assert by_id["101"] == "B" and len(by_id) == 11
    mine = rows(views.pages_by_user(recs).filter("user_id = '9'"), "page_id", "page_title")
    assert mine == [("101", "B"), ("108", "L"), ("99", "D")]


def test_pages_by_hour_report_has_six_hours_with_empty_ones(spark):
    report = reports.pages_by_hour_report(views.domain_hourly_pages(records(spark)), NOW)
    got = {r["time_start"]: [tuple(m.items())[0] for m in r["statistics"]] for r in report.collect()}
    assert got == {
        h(3): [(DE, 2), (EN, 3)], h(4): [], h(5): [(EN, 1), (FR, 1)],
        h(6): [(EN, 1)], h(7): [], h(8): [(DE, 1)],
    }


def test_bot_report_leaves_out_unknown_sites(spark):
    recs = records(spark)
    report = reports.bot_pages_by_domain_report(
        views.domain_hourly_bot_pages(recs), views.known_domains(recs), NOW
    )
    assert rows(report, "domain", "created_by_bots") == [(DE, 2)]


def test_top_users_ties_follow_first_hour_then_id_text(spark):
    report = reports.top_users_report(views.user_hourly_pages(records(spark)), NOW)
    got = [(r["rank"], r["user_id"], r["user_name"], r["pages_created"]) for r in report.orderBy("rank").collect()]
    assert got == [(1, "10", "tenbot", 2), (2, "9", "nia", 2), (3, "1", "ann2", 2), (4, "4", "dee", 1), (5, "2", "twobot", 1)]


def test_lookups(spark):
    recs = records(spark)
    assert [r["domain"] for r in reports.list_domains(recs).collect()] == [DE, EN]
    assert [r["page_id"] for r in reports.user_pages(recs, "9").collect()] == ["101", "108", "99"]
    assert reports.user_pages(recs, "404").count() == 0
    assert reports.articles_count(recs, EN).collect()[0]["article_count"] == 8
    assert reports.articles_count(recs, FR).collect()[0]["article_count"] == 0
    page = reports.page_lookup(recs, "101").collect()
    assert [(r["domain"], r["page_title"]) for r in page] == [(EN, "B")]
    assert reports.page_lookup(recs, "404").count() == 0


def test_active_users_per_hour_and_total(spark):
    activity = views.user_activity(records(spark))
    hourly = rows(reports.active_users_hourly(activity, NOW), "time_window_start", "id", "name", "page_count")
    assert hourly == sorted([
        (h(3), "10", "tenbot", 2), (h(3), "4", "dee", 1), (h(3), "9", "nia2", 2),
        (h(5), "1", "ann", 1), (h(5), "3", "cy", 1), (h(8), "1", "ann2", 1),
    ])
    total = rows(reports.active_users_total(activity, NOW), "id", "name", "page_count")
    assert total == [("1", "ann2", 2), ("10", "tenbot", 2), ("3", "cy", 1), ("4", "dee", 1), ("9", "nia2", 2)]
    assert reports.active_users_hourly(activity, NOW, hours=0).count() == 0
    assert reports.active_users_hourly(activity, NOW, hours=-3).count() == 0


def test_json_bodies(spark):
    import json

    recs = records(spark)
    body = json.loads(reports.pages_by_hour_json(
        reports.pages_by_hour_report(views.domain_hourly_pages(recs), NOW)).collect()[0]["body"])
    assert body[0] == {"time_start": "03:00", "time_end": "04:00", "statistics": [{DE: 2}, {EN: 3}]}
    assert body[1]["statistics"] == [] and len(body) == 6
    pages = json.loads(reports.page_lookup_json(recs, ["101", "404"]).orderBy("page_id").collect()[1]["body"])
    assert pages == {"error": "Page not found"}
    mine = json.loads(reports.user_pages_json(reports.user_pages(recs, "404"), "404").collect()[0]["body"])
    assert mine == {"user_id": "404", "pages": []}
