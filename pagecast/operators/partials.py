"""The keyed views as partial rows that can be merged.

Each view counts records or picks one record of each key, or both. A partial row holds a key's count and
its picked record so far, with that record's place in the log. Partial rows of any sets of records merge
into that of all of them, in whatever order, so a stream only ever adds what is new.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagecast.functions.times import hour_end, parse_event_time
from pagecast.operators.views import VIEW_KEYS, with_event_hour
from pagecast.schemas import EVENT_FIELDS
from pagecast.sources.tables import LOG_POSITION

#: The hour of a record's event, where it was read beforehand for several views.
EVENT_HOUR = "_event_hour"


@dataclass(frozen=True)
class PartialView:
    """``needs``: columns that a record must have. ``picks``: columns taken from one record of each key,
    the first in the log or, with ``last``, the last."""

    name: str
    needs: tuple[str, ...]
    count: str | None = None
    picks: tuple[str, ...] = ()
    last: bool = False
    only_bots: bool = False

    @property
    def keys(self) -> list[str]:
        return VIEW_KEYS[self.name]

    @property
    def hourly(self) -> bool:
        return self.keys[0] not in EVENT_FIELDS

    def _picked(self, record: Column) -> Column:
        return (F.max if self.last else F.min)(record).alias("picked")

    def partial(self, records: DataFrame) -> DataFrame:
        """The partial rows of records, of which there must be one per log position."""
        if self.hourly:
            known = EVENT_HOUR in records.columns
            records = records.withColumnRenamed(EVENT_HOUR, self.keys[0]) if known else with_event_hour(records, self.keys[0])
            records = records.filter(F.col(self.keys[0]).isNotNull())
        for c in self.needs:
            records = records.filter(F.col(c).isNotNull())
        if self.only_bots:
            records = records.filter("is_bot")
        found = [F.count("*").alias("pages")] if self.count else []
        if self.picks:
            found.append(self._picked(F.struct("log_time", *LOG_POSITION, *self.picks)))
        return records.groupBy(*self.keys).agg(*found)

    def merge(self, partials: DataFrame) -> DataFrame:
        found = [F.sum("pages").alias("pages")] if self.count else []
        return partials.groupBy(*self.keys).agg(*found, *([self._picked(F.col("picked"))] if self.picks else []))

    def rows(self, merged: DataFrame) -> DataFrame:
        """The view's own columns."""
        picked = [F.col(f"picked.{c}").alias(c) for c in self.picks]
        if self.name == "domain_first_page":
            picked[0] = parse_event_time("picked.created_at").alias("created_at")
        key, *others = self.keys
        end = [hour_end(key).alias("time_window_end")] if key == "time_window_start" else []
        return merged.select(key, *end, *others, *picked, *([F.col("pages").alias(self.count)] if self.count else []))


PARTIAL_VIEWS = {
    v.name: v
    for v in (
        PartialView("domain_hourly_pages", ("domain",), "page_count"),
        PartialView("domain_hourly_bot_pages", ("domain",), "pages_by_bots", only_bots=True),
        PartialView("user_hourly_pages", ("domain", "user_id"), "page_count", ("user_name",)),
        PartialView("user_activity", ("user_id", "page_id"), "page_count", ("user_name",), last=True),
        PartialView("domain_first_page", ("domain", "page_id"), picks=("created_at", "page_id")),
        PartialView("pages_by_user", ("user_id", "page_id"), picks=("page_title", "domain", "is_bot"), last=True),
        PartialView("page_count_by_domain", ("domain", "page_id"), "page_count"),
        PartialView("page_by_id", ("page_id",), picks=("domain", "page_title")),
    )
}
