"""Incremental maintenance and a change data feed for any view over a store."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chainfold.functions.sql import as_utc, quoted
from chainfold.operators.grouping import aggregate
from chainfold.operators.rollups import Rollup
from chainfold.plans.catalog import (
    ROLLUP_VIEWS,
    SUMMARY_VIEWS,
    TRAILING_VIEWS,
    Catalog,
    catalog_from_store,
)
from chainfold.plans.events import TablesFrom
from chainfold.plans.lineage import Lineage, Reader, reads_clock, trace
from chainfold.plans.timings import TimeDependency
from chainfold.plans.user_views import InvalidView, define_views, find_referenced_names
from chainfold.rules import RuleSet
from chainfold.session import run_concurrently, clone_session
from chainfold.storage.results import Results
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import Store
from chainfold.storage.tiers import commit_tiered_tables
from chainfold.streaming.alarms import ViewTimers
from chainfold.streaming.queries import for_each_trigger
from chainfold.streaming.upkeep import (
    RecomputedSlices,
    RefreshStep,
    changed_slices,
    get_row_counts_table,
    refresh_windowed_totals,
    refresh_summary,
    apply_row_changes,
    refresh_rollup,
)
from chainfold.views import VIEWS

_CHANGES, _ROWS = "changes", "rows"
_SIDES = ("old", "new")


class ViewSubscription:
    """Materializes a built-in view or one of ``user_views``, with its change feed, in one folder.

    Each refresh step processes the rows committed since the previous one. Balances, reserves and
    latest-event lists merge them into a summary. Trailing-window totals add them and expire old
    events using timers. Leaderboards and other rollups recompute the affected games or lotteries
    and apply the delta. Other views recompute the slices that are affected according to
    ``lineage``, plus those with a due deadline. A full refresh happens only on the first run,
    after a repair has modified stored rows, or when the lineage cannot narrow down the effect of
    new rows or elapsed time.

    Rows, changes and progress are committed atomically, so each change is emitted exactly once
    across restarts. ``key`` must uniquely identify the view's rows; without one, an update is
    emitted as a delete and an insert.
    """

    def __init__(
        self,
        store: Store,
        rules: RuleSet,
        folder: str,
        view: str,
        key: Sequence[str] = (),
        user_views: Mapping[str, str] | None = None,
        nft_since: datetime | None = None,
    ):
        self._name = view
        self._key = [*key]
        self._rules = rules
        self._nft_since = nft_since
        self._sql = _resolve_view_dependencies(view, user_views or {})
        if not self._sql and view not in VIEWS:
            raise InvalidView(view, "no view has this name")
        # Use an isolated session so table names can be rebound to subsets of their rows.
        spark = clone_session(store.spark)
        self._store = Store(spark, store.root.path)
        self._results = Results(spark, folder)
        self._store.ensure_tables(rules.tables)
        self._folder = folder
        self._published = Results(store.spark, folder)
        self._turn = Lock()
        self.lineage = trace(self._store, partial(self._view, now=None), key)
        self._slicing = self._lineage_of_shares() or self.lineage
        self._timings = self._declared_timings() if self.lineage.reads_clock else []
        if not {*key} <= {*self.lineage.schema.names}:
            raise InvalidView(view, f"it lacks a column of the key {self._key}")
        schema_string = self.lineage.schema.simpleString()
        self._shape = [view, self._key, schema_string]
        if self._results.progress.get("shape", self._shape) != self._shape:
            raise InvalidView(
                view, f"{folder} holds another view, key or set of columns"
            )

    @property
    def steps(self) -> int:
        """The number of committed refresh steps."""
        return self._results.progress.get("steps", 0)

    @property
    def delivered(self) -> int:
        """The total number of changes emitted across all steps."""
        return self._results.progress.get("delivered", 0)

    def read(self) -> DataFrame:
        """Return the view as of the last committed step."""
        if not self.steps:
            return self._published.read_folders(self.lineage.schema, [])
        row_counts_df = get_row_counts_table(self._published, _ROWS).read()
        return row_counts_df.selectExpr(
            "row", "explode(sequence(1L, copies))"
        ).selectExpr("row.*")

    def changes(self, after: int = 0) -> DataFrame:
        """Return the changes emitted after the given step. Requires at least one committed step.

        Each row has its ``step``, the key, the ``change`` ('insert', 'update' or 'delete') and the
        view's ``old`` and ``new`` row. Replaying the changes in step order reconstructs the view.
        """
        return self._published.read(_CHANGES, skip=after)

    def follow(
        self, interval: str | None = None, now: datetime | None = None
    ) -> StreamingQuery:
        """Refresh the view every ``interval``, or once if no interval is given."""
        advance = partial(self.advance, now)
        return for_each_trigger(
            self._store.spark, advance, f"{self._folder}/_progress", interval
        )

    def advance(self, now: datetime | None = None) -> int:
        """Refresh the view as of ``now`` (default: current time) and return the number of changes.

        If neither new rows nor elapsed time can affect it, nothing is written or counted as a step.
        """
        with self._turn, Scratch(self._store.spark) as scratch:
            store = self._store.snapshot()
            results = self._results
            tables = self.lineage.tables
            table_versions = {
                t: [store.corrections(t), len(store.columns(t))] for t in tables
            }
            view_type = [self._name in views for views in (SUMMARY_VIEWS, ROLLUP_VIEWS)]
            strategy = [view_type, self._slicing.hashes, self._slicing.guards]
            progress = {
                "basis": [
                    table_versions,
                    self._sql,
                    strategy,
                    str(self._timings),
                    str(self._nft_since),
                ],
                "cursors": {table: store.last_id(table) for table in tables},
                "time": as_utc(now or datetime.now(UTC)).isoformat(),
            }
            step = self._step(store, results.progress, progress)
            timers = ViewTimers(
                self._timings, self._slicing, results, step.then, step.now
            )
            if not step.arrivals and not timers.rang:
                return 0

            recomputed = self._recompute(step, timers, scratch)
            row_counts = get_row_counts_table(results, _ROWS)
            step_number = self.steps + 1
            delta_df = apply_row_changes(row_counts, recomputed, results)
            changes_part = results.write(_CHANGES, self._paired(delta_df, step_number))
            count = changes_part.measures["count"]
            progress |= {
                "steps": step_number,
                "delivered": self.delivered + count,
                "shape": self._shape,
            }
            commit_tiered_tables(
                results, [row_counts, *recomputed.kept], [changes_part], **progress
            )
            return count

    def _step(self, store: Store, before: Mapping, after: Mapping) -> RefreshStep:
        now = datetime.fromisoformat(after["time"])
        last_refresh = datetime.fromisoformat(before.get("time", after["time"]))
        if (
            before.get("basis") != after["basis"]
            or self.lineage.reads_clock
            and now < last_refresh
        ):
            return RefreshStep(
                store,
                {table: store.read(table) for table in after["cursors"]},
                None,
                now,
            )
        lagging = {
            t: last
            for t, last in before["cursors"].items()
            if last < after["cursors"][t]
        }
        return RefreshStep(
            store,
            {t: store.read_ids(t, last + 1) for t, last in lagging.items()},
            last_refresh,
            now,
        )

    def _declared_timings(self) -> list[TimeDependency] | None:
        """Return the view's time dependencies, or None if any of its clock reads is undeclared."""
        timings: set[TimeDependency] = set()
        view_df = self._view(partial(self._store.read, around={}), None, timings)
        return None if reads_clock(view_df) else sorted(timings, key=repr)

    def _recompute(
        self, step: RefreshStep, timers: ViewTimers, scratch: Scratch
    ) -> RecomputedSlices:
        if not self._sql and self._name in TRAILING_VIEWS:
            totals = TRAILING_VIEWS[self._name](self._catalog(step.arrived, step.now))
            return refresh_windowed_totals(totals, step, self._results, scratch)
        if not self._sql and self._name in SUMMARY_VIEWS:
            batch_summary = SUMMARY_VIEWS[self._name](
                self._catalog(step.arrived, step.now)
            )
            return refresh_summary(batch_summary, step, self._results)
        if not self._sql and self._name in ROLLUP_VIEWS:
            build_rollup = partial(self._rollup, now=step.now)
            return refresh_rollup(
                build_rollup, self._slicing, step, timers, self._results, scratch
            )
        build_view = partial(self._view, now=step.now)
        return changed_slices(
            build_view, self.lineage, step, timers, self._results, scratch
        )

    def _lineage_of_shares(self) -> Lineage | None:
        """Return the lineage of per-entity contributions if the view is a rollup over entities."""
        if self._sql or self._name not in ROLLUP_VIEWS:
            return None
        build_rollup = partial(self._rollup, now=None)
        entity_key = build_rollup(partial(self._store.read, around={})).entity
        return (
            trace(self._store, lambda reader: build_rollup(reader).shares(), entity_key)
            if entity_key
            else None
        )

    def _rollup(self, reader: Reader, now: datetime | None) -> Rollup:
        return ROLLUP_VIEWS[self._name](self._catalog(reader, now))

    def _catalog(self, reader: Reader, now: datetime | None) -> Catalog:
        return catalog_from_store(TablesFrom(reader), self._rules, now, self._nft_since)

    def _view(
        self,
        reader: Reader,
        now: datetime | None,
        timings: set[TimeDependency] | None = None,
    ) -> DataFrame:
        catalog = replace(self._catalog(reader, now), timings=timings)
        if not self._sql:
            return VIEWS[self._name](catalog)
        define_views(self._store.spark, catalog, self._sql)
        return self._store.spark.table(quoted(self._name))

    def _paired(self, delta_df: DataFrame, step_number: int) -> DataFrame:
        changes_df = delta_df.selectExpr(
            *(f"row.{quoted(name)} AS key{n}" for n, name in enumerate(self._key)),
            "if(copies < 0, row, NULL) AS old",
            "if(copies > 0, row, NULL) AS new",
            "explode(sequence(1L, abs(copies)))",
        )
        if self._key:
            error_expr = (
                "raise_error('the key does not tell the rows of the view apart')"
            )
            agg_exprs = (
                f"if(count({s}) > 1, {error_expr}, any_value({s}, true)) {s}"
                for s in _SIDES
            )
            changes_df = aggregate(
                changes_df, changes_df.columns[: len(self._key)], *agg_exprs
            )
        return changes_df.selectExpr(
            f"{step_number} AS step",
            *(f"key{n} AS {quoted(name)}" for n, name in enumerate(self._key)),
            "if(old IS NULL, 'insert', if(new IS NULL, 'delete', 'update')) AS change",
            *_SIDES,
        )


def publish_changed_views(
    views: Mapping[str, ViewSubscription], results: Results, now: datetime | None = None
) -> None:
    """Refresh the views and atomically overwrite the published tables of those that changed."""
    run_concurrently(
        results.spark, (partial(view.advance, now) for view in views.values())
    )
    delivered = {name: view.delivered for name, view in views.items()}
    published = results.progress.get("delivered", {})
    changed = (name for name in views if delivered[name] != published.get(name))
    writes = (partial(results.write, name, views[name].read()) for name in changed)
    results.commit(
        run_concurrently(results.spark, writes), delivered=published | delivered
    )


def _resolve_view_dependencies(
    view: str, user_views: Mapping[str, str]
) -> dict[str, str]:
    """Return a user view and its dependencies in definition order; empty for any other name."""
    required = {view}
    for name in reversed(user_views):
        if name in required:
            required.update(find_referenced_names(user_views, user_views[name]))
    return {name: sql for name, sql in user_views.items() if name in required}
