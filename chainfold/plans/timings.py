"""Time dependencies, which describe when a view can change without new data."""

from datetime import datetime
from typing import NamedTuple


class Deadlines(NamedTuple):
    """The view uses the time only to compare it with an event ``column`` in epoch seconds."""

    table: str
    column: str


class Periods(NamedTuple):
    """The view uses the time only to determine the calendar period of length ``months``."""

    months: int

    def of(self, timestamp: datetime) -> int:
        """Return the index of the period containing the timestamp, in UTC."""
        year, month, *_ = timestamp.utctimetuple()
        return (12 * year + month - 1) // self.months


TimeDependency = Deadlines | Periods
