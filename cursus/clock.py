"""The fixed reference time that a job uses for all time-based rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class Clock:
    """A fixed UTC time, held as a naive datetime to match the stored timestamps."""

    now: datetime

    @classmethod
    def wall(cls) -> Clock:
        """Return a clock fixed at the current wall-clock time."""
        return cls(datetime.now(timezone.utc).replace(tzinfo=None))

    @classmethod
    def parse(cls, text: str) -> Clock:
        """Parse an ISO date or timestamp, assuming UTC unless it has an offset."""
        timestamp = datetime.fromisoformat(text)
        if timestamp.tzinfo:
            timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        return cls(timestamp)

    @property
    def today(self) -> date:
        return self.now.date()

    def days_ago(self, days: int) -> date:
        return self.today - timedelta(days=days)

    def years_ago(self, years: int) -> date:
        """Return the same date `years` years ago; 29 February falls back to the 28th in a non-leap year."""
        year = self.today.year - years
        try:
            return self.today.replace(year=year)
        except ValueError:
            return self.today.replace(year=year, day=28)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `lit(datetime)` would shift with the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


# Snapshot time of the sample tables. Entry points default to it so that results are reproducible.
SNAPSHOT_CLOCK = Clock(datetime(2026, 3, 16, 6))
