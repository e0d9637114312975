"""Hand-made page-creation records for tests.

The events, users and titles are made up for the tests. Record order (log time, partition,
offset) follows the sequence number; the last event is a late arrival.
"""

from __future__ import annotations

import datetime as dt

PAGE_CREATIONS_SCHEMA = (
    "user_id string, user_name string, domain string, created_at string, created_ts string, "
    "page_title string, is_bot boolean, page_id string, log_partition int, log_offset bigint, "
    "log_time timestamp"
)

EN, DE, FR = "en.example.org", "de.example.org", "fr.example.org"

# seq, created_at, domain, user_id, user_name, is_bot, page_id, page_title
GOLDEN = [
    (1, "2024-03-10T02:59:59Z", EN, "1", "ann", False, "100", "A"),
    (2, "2024-03-10T03:00:00Z", EN, "9", "nia", False, "101", "B"),
    (3, "2024-03-10T03:10:00Z", DE, "10", "tenbot", True, "101", "C"),
    (4, "2024-03-10T03:10:00Z", DE, "10", "tenbot", True, "101", "C"),
    (5, "2024-03-10T03:30:00Z", EN, "9", "nia2", False, "99", "D"),
    (6, "2024-03-10T05:15:00Z", EN, "1", "ann", None, "102", "E"),
    (7, "2024-03-10T05:30:00Z", FR, "2", "twobot", True, None, "F"),
    (8, "2024-03-10T05:45:00Z", None, "3", "cy", False, "103", "G"),
    (9, "2024-03-10T06:00:00Z", EN, None, "anon", False, "104", "H"),
    (10, "not-a-date", EN, "3", "cy", False, "105", "I"),
    (11, "2024-03-10T08:59:59Z", DE, "1", "ann2", False, "106", "Über/J"),
    (12, "2024-03-10T09:00:00Z", DE, "10", "tenbot", True, "107", "K"),
    (13, "2024-03-10T10:05:00Z", EN, "9", "nia2", False, "108", "L"),
    (14, "2024-03-10T03:40:00Z", EN, "4", "dee", False, "109", "M"),
]

NOW = "2024-03-10T10:20:00Z"
LOG_START = dt.datetime(2024, 3, 10, 11, 0, 0)


def golden_rows(replay: tuple[int, ...] = (2,)) -> list[tuple]:
    """The golden records as page_creations rows; ``replay`` lists records landed twice."""
    rows = []
    for seq, created, domain, user, name, bot, page, title in GOLDEN:
        row = (
            user, name, domain, created, created, title, bot, page,
            0, seq, LOG_START + dt.timedelta(minutes=seq),
        )
        rows.append(row)
        if seq in replay:
            rows.append(row)
    return rows


def golden_frame(spark, replay: tuple[int, ...] = (2,)):
    return spark.createDataFrame(golden_rows(replay), PAGE_CREATIONS_SCHEMA)


def h(hour: int) -> dt.datetime:
    return dt.datetime(2024, 3, 10, hour)
