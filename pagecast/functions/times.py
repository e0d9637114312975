"""Event-time parsing and hour arithmetic.

Every expression here gives the same answer whatever the session time zone is: text without an
offset is read as UTC by appending ``Z`` before the cast, and hour and date buckets are computed
from epoch seconds rather than with ``date_trunc``, which works in the session zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO 8601 date-time: date, "T" or a space, time with an optional fraction of a second, then
# optionally "Z" or a +hh:mm / -hh:mm offset.
ISO_8601_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Read ISO 8601 text as a UTC timestamp; anything else (null, empty, junk) gives null.

    A ``+05:30`` offset lands on the instant it denotes; text without a zone is taken as UTC.
    """
    s = _as_col(text)
    normalised = F.concat(
        F.substring(s, 1, 10),
        F.lit("T"),
        F.substring(s, 12, 64),
        F.when(s.rlike(_ZONE_SUFFIX), F.lit("")).otherwise(F.lit("Z")),
    )
    return F.when(s.rlike(ISO_8601_PATTERN), F.try_to_timestamp(normalised))


def _epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(_as_col(ts))


def floor_hour(ts: Column | str) -> Column:
    """The start of the UTC hour holding ``ts``."""
    s = _epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(SECONDS_PER_HOUR)))


def hour_end(hour_start: Column | str) -> Column:
    """One hour after ``hour_start``."""
    return _as_col(hour_start) + F.expr("INTERVAL 1 HOUR")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    s = _epoch_seconds(ts)
    days = ((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def hour_minute_label(ts: Column | str) -> Column:
    """``HH:MM`` of ``ts`` in UTC, as the report bodies show window bounds."""
    s = F.pmod(_epoch_seconds(ts), F.lit(SECONDS_PER_DAY))
    hours = F.floor(s / SECONDS_PER_HOUR).cast("string")
    minutes = F.floor(F.pmod(s, F.lit(SECONDS_PER_HOUR)) / 60).cast("string")
    return F.concat(F.lpad(hours, 2, "0"), F.lit(":"), F.lpad(minutes, 2, "0"))


def parse_reference_time(now: str | datetime | None) -> datetime:
    """A report's reference time as an aware UTC datetime; ``None`` means the current time."""
    if now is None:
        return datetime.now(timezone.utc)
    if isinstance(now, datetime):
        moment = now
    else:
        moment = datetime.fromisoformat(now.strip().replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def report_window(now: str | datetime | None = None, hours: int = 6) -> tuple[datetime, datetime]:
    """The ``hours`` full hours that end at the last full hour before ``now``.

    With ``H`` the reference time floored to the hour, the window is ``[H - 1h - hours, H - 1h)``:
    the current hour and the last full hour are both left out. ``hours <= 0`` gives an empty
    window (start at or after end).
    """
    moment = parse_reference_time(now)
    floored = moment.replace(minute=0, second=0, microsecond=0)
    end = floored - timedelta(hours=1)
    start = end - timedelta(hours=hours)
    return start, end
