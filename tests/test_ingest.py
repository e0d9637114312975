"""Frame admission, raw decoding, message encoding and event-time parsing on odd inputs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from pagecast.functions.times import parse_event_time

# Made-up feed payloads, including deliberately broken ones.
GOOD = '{"meta": {"domain": "en.example.org", "dt": "2024-03-10T03:00:00Z", "id": "e1"}, ' \
       '"performer": {"user_is_bot": false, "user_id": 9, "user_text": "nia"}, ' \
       '"page_title": "B", "page_id": 101}'
SINGLE_QUOTED = "{'meta': {'domain': 'de.example.org'}, 'page_id': 7}"
TRUNCATED = '{"meta": {"domain": "x.example.org", "dt": "2024-03-10T03:00:00Z"}, "page_id": 5, "perf'
TRAILING = '{"meta": {"domain": "x.example.org"}} extra'
BOT_AS_TEXT = '{"performer": {"user_is_bot": "true", "user_id": 3}}'


def test_event_time_reading_does_not_depend_on_session_zone(spark):
    texts = ["2024-05-03T10:11:12Z", "2024-05-03T10:11:12.5Z", "2024-05-03T10:11:12+05:30",
             "2024-05-03 10:11:12", "2024-05-03T10:11:12", "2024-05-03", "2024-05-03T10",
             "not-a-date", "", None, "2024-05-03T10:11:12+0530"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    expected = [dt.datetime(2024, 5, 3, 10, 11, 12), dt.datetime(2024, 5, 3, 10, 11, 12, 500000),
                dt.datetime(2024, 5, 3, 4, 41, 12), dt.datetime(2024, 5, 3, 10, 11, 12),
                dt.datetime(2024, 5, 3, 10, 11, 12), None, None, None, None, None, None]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        as_epoch = df.select(F.unix_micros(parse_event_time("t")).alias("u")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    epoch = dt.datetime(1970, 1, 1)
    got = [None if r["u"] is None else epoch + dt.timedelta(microseconds=r["u"]) for r in as_epoch]
    assert got == expected
