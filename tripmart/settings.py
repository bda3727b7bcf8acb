"""Configuration shared by all models."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date, timedelta

PARTITION_GRAINS = ("month", "day")


@dataclass(frozen=True)
class Settings:
    """Shared settings that keep the calendar, data cleaning and the audit trail consistent.

    Attributes:
        period_start: Start of the reporting period (inclusive).
        period_end: End of the reporting period (exclusive).
        max_duration: Maximum duration of a valid trip.
        lookback: How far before the latest stored pickup an incremental run looks for late data.
        partition_grain: Pickup time granularity for partitioning trip-level tables. A merge
            rewrites partitions with changed trips. Use "month" for tables that change a month
            at a time.
    """

    period_start: date = date(2024, 1, 1)
    period_end: date = date(2025, 1, 1)
    max_duration: timedelta = timedelta(hours=3)
    lookback: timedelta = timedelta(days=3)
    partition_grain: str = "day"

    def __post_init__(self) -> None:
        if self.period_start >= self.period_end:
            raise ValueError("the reporting period must start before it ends")
        if self.max_duration <= timedelta(0):
            raise ValueError("max_duration must be positive")
        if self.lookback < timedelta(0):
            raise ValueError("lookback must not be negative")
        if self.partition_grain not in PARTITION_GRAINS:
            raise ValueError(f"partition_grain must be one of {PARTITION_GRAINS}")

    @property
    def period(self) -> list[str]:
        """The start and end of the reporting period as ISO date strings."""
        return [self.period_start.isoformat(), self.period_end.isoformat()]

    def covers(self, other: Settings) -> bool:
        """Return whether this reporting period fully contains that of `other`."""
        return (
            self.period_start <= other.period_start
            and other.period_end <= self.period_end
        )

    def to_json(self) -> str:
        return json.dumps(
            {
                "period": self.period,
                "max_duration_seconds": self.max_duration.total_seconds(),
                "lookback_seconds": self.lookback.total_seconds(),
                "partition_grain": self.partition_grain,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> Settings:
        config = json.loads(text)
        return cls(
            *map(date.fromisoformat, config["period"]),
            timedelta(seconds=config["max_duration_seconds"]),
            timedelta(seconds=config["lookback_seconds"]),
            config["partition_grain"],
        )


DEFAULT_SETTINGS = Settings()
