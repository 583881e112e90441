"""Reference model of a single series' state, stored as sets of days and updated on each fetch."""

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta


def to_day_ordinals(start, end):
    return set(range(start.toordinal(), end.toordinal() + 1))


def to_date_ranges(ordinals):
    """Group consecutive day ordinals into inclusive (start, end) date ranges."""
    starts = sorted(ordinal for ordinal in ordinals if ordinal - 1 not in ordinals)
    ends = sorted(ordinal for ordinal in ordinals if ordinal + 1 not in ordinals)
    return [
        (date.fromordinal(start), date.fromordinal(end))
        for start, end in zip(starts, ends)
    ]


@dataclass
class SeriesModel:
    status: str = "unknown"
    errors: int = 0
    first_data: date | None = None
    last_data: date | None = None
    last_checked: datetime | None = None
    data_days: set = field(default_factory=set)
    empty_days: set = field(default_factory=set)

    @property
    def state(self):
        return (
            self.status,
            self.errors,
            self.first_data,
            self.last_data,
            self.last_checked,
        )

    def note(self, start, end, result, data_start, data_end, checked_at):
        self.last_checked = checked_at
        self.errors = self.errors + 1 if result == "error" else 0
        if result == "has_data":
            self.status = "active"
            self.data_days |= to_day_ordinals(start, end)
            self.first_data = min(
                filter(None, (self.first_data, data_start)), default=None
            )
            self.last_data = max(filter(None, (self.last_data, data_end)), default=None)
        elif result == "empty":
            self.status = "inactive"
            self.empty_days |= to_day_ordinals(start, end)
        elif self.errors >= 3:
            self.status = "error"

    def task(self, start, end, is_live, now, refresh=False):
        """Return the next fetch task as (start, end, reason, day count), or None if none is due."""
        time_since_check = now - (self.last_checked or now)
        if (
            self.errors > 0
            and self.last_checked
            and time_since_check < timedelta(hours=24)
        ):
            return None
        days_to_fetch = to_day_ordinals(start, end)
        reason = "refresh"
        if not refresh and is_live and self.status == "active":
            recent_days = (
                to_day_ordinals(end - timedelta(1), end)
                if time_since_check >= timedelta(hours=1)
                else set()
            )
            days_to_fetch = days_to_fetch & recent_days
            reason = "tail"
        elif not refresh:
            days_since_data = self.last_data and (now.date() - self.last_data).days
            ttl_days = (
                30
                if days_since_data is None
                else 1 if days_since_data <= 30 else 3 if days_since_data <= 365 else 7
            )
            days_to_retry = (
                self.empty_days if time_since_check >= timedelta(ttl_days) else set()
            )
            days_to_fetch = days_to_fetch - (
                (self.data_days | self.empty_days) - days_to_retry
            )
            reason = "backfill"
        if not days_to_fetch:
            return None
        return (
            date.fromordinal(min(days_to_fetch)),
            date.fromordinal(max(days_to_fetch)),
            reason,
            len(days_to_fetch),
        )
