"""Aggregates over multiple trailing time windows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from chainfold.functions.numbers import Wide
from chainfold.functions.sql import literal
from chainfold.functions.times import timestamp_or_now
from chainfold.operators.grouping import aggregate

TimeWindows = Mapping[str, timedelta | None]

RECENT_WINDOWS: TimeWindows = {
    "24h": timedelta(hours=24),
    "7d": timedelta(days=7),
    "30d": timedelta(days=30),
}
RECENT_AND_ALL_TIME_WINDOWS: TimeWindows = {**RECENT_WINDOWS, "all": None}


@dataclass(frozen=True)
class Trailing:
    """Amount totals and an event count (named by ``count``) per key and time window (``span``).

    A window contains the events with ``ts`` strictly after the current time minus its duration,
    with no upper bound; a duration of ``None`` includes all events. A key has no row for an empty
    window. If there are no keys, every window has a row.

    An amount is the sum of its terms. Totals are exact: null only on overflow, and ``empty`` if
    there are no values to sum.
    """

    events: DataFrame
    keys: Sequence[str]
    amounts: Mapping[str, Sequence[str]]
    spans: TimeWindows = field(default_factory=lambda: RECENT_AND_ALL_TIME_WINDOWS)
    count: str | None = None
    empty: str = "0"

    @property
    def lengths(self) -> dict[str, int | None]:
        """The window durations in microseconds."""
        return {
            name: span and span // timedelta.resolution
            for name, span in self.spans.items()
        }

    def entries(self) -> DataFrame:
        """Select each event's keys and ``ts``, with its amounts as ``Wide`` columns."""
        wide = (Wide.of(*terms).named(name) for name, terms in self.amounts.items())
        return self.events.selectExpr(
            *self.keys, "ts", *(limb for limbs in wide for limb in limbs)
        )

    def columns(self, count_expr: str, sums: Mapping[str, Wide]) -> list[str]:
        """Return the output expressions that follow the key and ``span`` columns."""
        totals = [f"{wide.amount(self.empty)} AS {name}" for name, wide in sums.items()]
        return [f"{count_expr} AS {self.count}", *totals] if self.count else totals

    def at(self, now: datetime | None) -> DataFrame:
        """Compute the totals relative to ``now`` (query time if ``None``) in a single pass."""
        window_structs = []
        for span, duration in self.lengths.items():
            start = (
                f"timestamp_micros(unix_micros({timestamp_or_now(now)}) - {duration})"
            )
            in_window = "true" if duration is None else f"ts > {start}"
            sums = {name: Wide.column(name).summed(in_window) for name in self.amounts}
            count = f"count_if({in_window})"
            fields = [
                f"{count} AS _count",
                f"{literal(span)} AS span",
                *self.columns(count, sums),
            ]
            window_structs.append(f"struct({', '.join(fields)})")
        totals = aggregate(
            self.entries(), self.keys, f"array({', '.join(window_structs)}) AS _spans"
        )
        totals = totals.selectExpr(*self.keys, "inline(_spans)")
        return totals.filter("_count > 0" if self.keys else "true").drop("_count")
