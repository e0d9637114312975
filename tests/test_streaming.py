"""Streaming views equal their batch views under restarts, late data and a replayed batch."""

import datetime as dt
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from pagecast.operators import coverage, quality, views
from pagecast.sources.files import folders
from pagecast.sources.live import LiveTable
from pagecast.sources.tables import log_records
from pagecast.streaming import jobs
from pagecast.streaming.live import LiveViews, keep_views
from tests.compare import as_multiset, spark_rows
from tests.events import golden_frame

def _land(spark, landing, rows_df, name):
    rows_df.write.parquet(os.path.join(landing, name))


def _split(spark):
    frame = golden_frame(spark, replay=(2, 13))
    early = frame.filter("log_offset <= 7")
    late = frame.filter("log_offset > 7")
    return frame, early, late


def _forget_last_commit(checkpoint):
    """The restarted query then replays that micro-batch, as after a stop between write and commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def _run(spark, schema, root, **kw):
    live_views = LiveViews(spark, f"{root}/views")
    stream = jobs.read_landing(spark, f"{root}/landing", schema)
    keep_views(stream, live_views, f"{root}/checkpoint", **kw).awaitTermination()
    return live_views


def _check(spark, live_views, frame):
    for name, build in views.VIEW_BUILDERS.items():
        want = build(log_records(frame))
        got = live_views.read(spark, name)
        assert got.columns == want.columns and spark_rows(got) == spark_rows(want), name


def test_live_views_equal_batch_views(spark, tmp_path):
    frame, early, late = _split(spark)
    # The second landing repeats a record of the first, and an old record comes last.
    parts = [early, late.unionAll(early.filter("log_offset = 3")), frame.filter("log_offset < 3")]
    for i, part in enumerate(parts):
        _land(spark, f"{tmp_path}/landing", part, f"landing-{i}")
        _run(spark, frame.schema, tmp_path, compact_every=2)
    _forget_last_commit(f"{tmp_path}/checkpoint")
    live_views = _run(spark, frame.schema, tmp_path)
    _check(spark, live_views, frame)
    for _ in range(2):  # compacting, and compacting again, change nothing
        live_views.compact(spark)
        _check(spark, live_views, frame)
    table = live_views.tables["pages_by_user"]
    assert table.parts(spark).count() == live_views.read(spark, "pages_by_user").count()


def test_a_crash_between_two_views_mends_itself(spark, tmp_path, monkeypatch):
    frame, early, late = _split(spark)
    _land(spark, f"{tmp_path}/landing", early, "landing-0")
    _run(spark, frame.schema, tmp_path)
    _land(spark, f"{tmp_path}/landing", late, "landing-1")
    add = LiveTable.add

    def failing(self, partial, batch_id):
        if self.path.endswith("user_activity"):
            raise OSError("the disk is full")
        add(self, partial, batch_id)

    monkeypatch.setattr(LiveTable, "add", failing)
    with pytest.raises(StreamingQueryException):
        _run(spark, frame.schema, tmp_path)
    monkeypatch.undo()
    _check(spark, _run(spark, frame.schema, tmp_path), frame)


def test_a_late_record_replaces_nothing_after_compaction(spark, tmp_path):
    frame, _, _ = _split(spark)
    late = frame.filter("log_offset = 3")
    _land(spark, f"{tmp_path}/landing", frame.filter("log_offset > 3"), "landing-0")
    _run(spark, frame.schema, tmp_path).compact(spark)
    _land(spark, f"{tmp_path}/landing", late, "landing-1")
    _check(spark, _run(spark, frame.schema, tmp_path), frame.filter("log_offset >= 3"))


def test_compaction_removes_only_what_it_wrote(spark, tmp_path):
    frame, _, _ = _split(spark)
    kept = LiveViews(spark, f"{tmp_path}/views", ["page_by_id"])
    kept.add(frame.filter("log_offset <= 4"), 0)
    writer = LiveViews(spark, f"{tmp_path}/views", ["page_by_id"])
    for k in range(1, 4):
        writer.add(frame.filter(f"log_offset > 4 * {k}"), k)
        writer.compact(spark)
    assert folders(spark, f"{tmp_path}/views/page_by_id/batches") == ["batch_id=0", "batch_id=3"]
    assert folders(spark, f"{tmp_path}/views/page_by_id/whole") == ["through=2", "through=3"]
    assert spark_rows(writer.read(spark, "page_by_id")) == spark_rows(views.page_by_id(log_records(frame)))


def test_views_share_the_reading_of_event_times(spark, tmp_path, monkeypatch):
    frame, _, _ = _split(spark)
    kept = LiveViews(spark, f"{tmp_path}/views", ["user_activity", "domain_hourly_pages"])
    read, parse = [], views.parse_event_time
    monkeypatch.setattr(views, "parse_event_time", lambda text: read.append(text) or parse(text))
    kept.add(frame, 0)
    assert len(read) == 1


def test_seen_offsets_grow_with_gaps_only(spark, monkeypatch):
    monkeypatch.setattr(coverage, "BLOCK", 8)
    rng = random.Random(1)
    landed = [(p, o) for p in range(2) for o in range(200) if rng.random() < 0.9]
    missing = {(p, o) for p in range(2) for o in range(200)} - set(landed)
    rng.shuffle(landed)
    at = dt.datetime(2024, 3, 10)
    rows = spark.createDataFrame([(p, o, at + dt.timedelta(minutes=o)) for p, o in landed * 2], "log_partition int, log_offset long, log_time timestamp")
    halves = [coverage.offset_ranges(rows.filter(f"hash(log_offset) % 2 {op} 0")) for op in ("=", "<>")]
    ranges = coverage.merge_ranges(halves[0].unionAll(halves[1]))
    found = ranges.collect()
    assert sorted((r.log_partition, o) for r in found for o in range(r.first_offset, r.last_offset + 1)) == sorted(landed)
    assert len(found) <= len(missing) + 2
    assert all(r.first_log_time == at + dt.timedelta(minutes=r.first_offset) and r.last_log_time == at + dt.timedelta(minutes=r.last_offset) for r in found)
    asked = spark.createDataFrame([(p, o, at) for p in range(3) for o in range(201)], rows.schema)
    new = {(r.log_partition, r.log_offset) for r in coverage.new_records(asked.unionAll(asked), ranges).collect()}
    assert new == missing | {(0, 200), (1, 200)} | {(2, o) for o in range(201)}


def test_changed_keys(spark):
    schema = "k string, v int"
    before = spark.createDataFrame([("same", 1), ("null", None), ("gone", 1), ("altered", 1), ("twice", 1)], schema)
    after = spark.createDataFrame([("null", None), ("altered", 2), ("twice", 1), ("twice", 1), ("added", 1), ("same", 1)], schema)
    assert {r.k for r in quality.changed_keys(before, after, ["k"]).collect()} == {"gone", "altered", "added", "twice"}
    assert quality.changed_keys(before, before.orderBy("v"), ["k"]).count() == 0


def test_append_and_first_seen_views_resolve_on_read(spark, tmp_path):
    frame, early, late = _split(spark)
    cases = {
        "pages_by_user": (jobs.pages_by_user, jobs.read_pages_by_user, views.pages_by_user),
        "page_by_id": (jobs.page_by_id, jobs.read_page_by_id, views.page_by_id),
        "domain_first_page": (jobs.domain_first_page, jobs.read_first_seen, views.domain_first_page),
    }
    for name, (start, read, build) in cases.items():
        root = str(tmp_path / name)
        landing, table, checkpoint = (os.path.join(root, p) for p in ("landing", "table", "cp"))
        for i, part in enumerate([early, late]):
            _land(spark, landing, part, f"landing-{i}")
            start(jobs.read_landing(spark, landing, frame.schema), table, checkpoint).awaitTermination()
        batch = build(log_records(frame))
        streamed = read(spark, table).select(*batch.columns)
        assert spark_rows(streamed) == spark_rows(batch), name


def test_watermarked_counts_are_final_and_drop_very_late_events(spark, tmp_path):
    frame, early, late = _split(spark)
    root = str(tmp_path)
    landing, table, checkpoint = (os.path.join(root, p) for p in ("landing", "table", "cp"))
    for i, part in enumerate([early, late]):
        _land(spark, landing, part, f"landing-{i}")
        jobs.watermarked_hourly_counts(
            jobs.read_landing(spark, landing, frame.schema), table, checkpoint, lateness="30 minutes"
        ).awaitTermination()
    emitted = as_multiset(spark.read.parquet(table).collect())
    batch = dict(
        ((r["hour_window_start"], r["domain"]), r["page_count"])
        for r in views.domain_hourly_pages(log_records(frame)).collect()
    )
    for hour, domain, count in emitted:
        assert count <= batch[(hour, domain)]
    assert len(emitted) == len(set((h, d) for h, d, _ in emitted))
