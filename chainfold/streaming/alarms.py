"""Timers for time-dependent views, limiting recomputation to slices whose deadlines are due."""

from collections.abc import Collection, Mapping
from datetime import datetime
from math import floor

from pyspark.sql import DataFrame

from chainfold.functions.sql import quoted
from chainfold.operators.grouping import union_by_name
from chainfold.plans.lineage import Lineage
from chainfold.plans.timings import Deadlines, Periods, TimeDependency
from chainfold.storage.results import Results
from chainfold.storage.tiers import CLUSTER_KEY, TieredTable


class ViewTimers:
    """Tracks which slices of a view may have become stale between ``last_refresh`` and ``now``.

    Elapsed time invalidates the whole view (``everything``), some ``slices``, or nothing. Pending
    deadlines are keyed by timestamp and stored with their event's slice. If ``timings`` is None,
    the time dependencies are unknown and any clock change invalidates the whole view.
    """

    def __init__(
        self,
        timings: Collection[TimeDependency] | None,
        lineage: Lineage,
        results: Results,
        last_refresh: datetime | None,
        now: datetime,
    ):
        self._deadlines = sorted(
            dep for dep in timings or () if isinstance(dep, Deadlines)
        )
        self._lineage = lineage
        self._second = floor(now.timestamp())
        self._pending = TieredTable(results, "alarms")
        self.everything = last_refresh is None
        self.slices = None
        if last_refresh is None:
            self._pending.clear()
        elif last_refresh != now:
            periods = (dep for dep in timings or () if isinstance(dep, Periods))
            self.everything = timings is None or any(
                p.of(last_refresh) != p.of(now) for p in periods
            )
            self._ring(floor(last_refresh.timestamp()))

    @property
    def rang(self) -> bool:
        """Whether the view may have changed even without new events."""
        return self.everything or self.slices is not None

    def wind(self, new_rows: Mapping[str, DataFrame]) -> list[TieredTable]:
        """Register timers for new rows, evict expired ones, and return the tables to commit."""
        dependencies = (dep for dep in self._deadlines if dep.table in new_rows)
        timer_dfs = [self._of(dep, new_rows[dep.table]) for dep in dependencies]
        if not timer_dfs:
            return []
        self._pending.drop_up_to(self._second - 1)
        self._pending.add(
            union_by_name(*timer_dfs)
            .filter(f"{CLUSTER_KEY} >= {self._second}")
            .distinct()
        )
        return [self._pending]

    def _ring(self, since: int) -> None:
        """Fire due timers. Bounds are inclusive: a view can change at and just after a deadline."""
        part_stats = (
            part.measures for part in self._pending.parts if part.measures["count"]
        )
        if any(
            stats["low"] <= self._second and since <= stats["high"]
            for stats in part_stats
        ):
            due_df = self._pending.between([(since, self._second)])
            due_count, sliced_count = due_df.selectExpr(
                "count(*)", "count(slice)"
            ).first()
            self.everything |= due_count > sliced_count
            self.slices = (
                due_df.selectExpr(f"slice AS {CLUSTER_KEY}") if sliced_count else None
            )

    def _of(self, deadlines: Deadlines, df: DataFrame) -> DataFrame:
        """Return each row's deadline as ``CLUSTER_KEY`` and its ``slice`` (null for all slices)."""
        table = deadlines.table
        column = quoted(deadlines.column)
        if table in self._lineage.hashes:
            df = self._lineage.sliced(table, df, "slice")
            df = df.selectExpr("slice", f"{quoted(table)}.{column} AS due")
        else:
            df = df.selectExpr("bigint(NULL) AS slice", f"{column} AS due")
        return df.selectExpr(
            f"try_cast(floor(due) AS bigint) AS {CLUSTER_KEY}", "slice"
        )
