"""Processing windows of the daily run.

A run for run date D with lookback N reads the closed date range
[D - N, D]; the default lookback of 2 gives three days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LOOKBACK_DAYS = 2


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class RunWindow:
    """Closed business-date range a daily run reads and republishes."""

    start: dt.date
    end: dt.date

    @classmethod
    def for_run(cls, run_date, lookback_days: int | None = DEFAULT_LOOKBACK_DAYS) -> "RunWindow":
        if lookback_days is None:
            lookback_days = DEFAULT_LOOKBACK_DAYS
        if lookback_days < 0:
            raise ValueError(f"lookback_days must be >= 0, got {lookback_days}")
        end = as_date(run_date)
        return cls(end - dt.timedelta(days=lookback_days), end)

    @classmethod
    def spanning(cls, first_run_date, last_run_date, lookback_days: int | None = DEFAULT_LOOKBACK_DAYS) -> "RunWindow":
        """Union of the windows of every run date from first to last."""
        first = cls.for_run(first_run_date, lookback_days)
        last = cls.for_run(last_run_date, lookback_days)
        if last.end < first.end:
            raise ValueError("last run date precedes the first")
        return cls(first.start, last.end)

    def days(self) -> list[dt.date]:
        n = (self.end - self.start).days
        return [self.start + dt.timedelta(days=i) for i in range(n + 1)]

    def business_in(self, column: str = "business_date") -> Column:
        """Business date inside the window, both ends included."""
        return F.col(column).between(F.lit(self.start), F.lit(self.end))

    def ingested_in(self, column: str = "ingested_at") -> Column:
        """UTC arrival date inside the window; the whole last day counts.

        Stated as an instant range so Parquet min/max statistics can prune it.
        """
        lo = utc_midnight(self.start)
        hi = utc_midnight(self.end + dt.timedelta(days=1))
        c = F.col(column)
        return (c >= F.lit(lo)) & (c < F.lit(hi))

    def either_in(self, business: str = "business_date", ingested: str = "ingested_at") -> Column:
        """Business date or arrival date inside the window; NULL on one axis does not block the other."""
        return self.business_in(business) | self.ingested_in(ingested)
