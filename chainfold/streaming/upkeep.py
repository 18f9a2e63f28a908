"""Four incremental refresh strategies that recompute the part of a view affected by a step."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from chainfold.functions.numbers import Wide, negated
from chainfold.functions.sql import any_of, literal, quoted
from chainfold.operators.constants import listed
from chainfold.operators.grouping import aggregate, union_by_name
from chainfold.operators.joins import lookup, matching
from chainfold.operators.rollups import Rollup
from chainfold.operators.spans import Trailing
from chainfold.operators.summaries import Summary
from chainfold.plans.lineage import Lineage, Reader
from chainfold.storage.results import Results
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import Store
from chainfold.storage.tiers import CLUSTER_KEY, TieredTable
from chainfold.streaming.alarms import ViewTimers


@dataclass(frozen=True)
class RefreshStep:
    """A refresh of a snapshot from ``then`` to ``now``, with new rows by table in ``arrivals``.

    If ``then`` is None, this is a full refresh: saved state is ignored and all stored rows are new.
    """

    store: Store
    arrivals: Mapping[str, DataFrame]
    then: datetime | None
    now: datetime

    def arrived(self, table: str) -> DataFrame:
        """Return the new rows of ``table``, or an empty DataFrame if it has none."""
        return (
            self.arrivals[table]
            if table in self.arrivals
            else self.store.read(table, {})
        )


@dataclass(frozen=True)
class RecomputedSlices:
    """A view's current ``rows`` in the affected ``slices``, or all rows if ``slices`` is None.

    Each row has its slice in ``CLUSTER_KEY`` and its columns in the struct ``row``. ``kept`` lists
    the state tables for the next step, which must be committed together with the rows.
    """

    rows: DataFrame
    slices: DataFrame | None
    kept: list[TieredTable]


def get_row_counts_table(results: Results, name: str) -> TieredTable:
    """Return the table of a view's rows, where ``copies`` is a step's signed change in row count."""
    return TieredTable(results, name, _net_row_counts)


def apply_row_changes(
    rows: TieredTable, recomputed: RecomputedSlices, results: Results
) -> DataFrame:
    """Update a table from ``get_row_counts_table`` and return the delta of inserts and deletes."""
    signed_rows = recomputed.rows.selectExpr("*", "1L AS copies")
    if rows.parts:
        previous_rows = (
            rows.read() if recomputed.slices is None else rows.at(recomputed.slices)
        )
        signed_rows = signed_rows.union(
            previous_rows.selectExpr(CLUSTER_KEY, "row", "-copies")
        )
    return results.read_part(rows.add(_net_row_counts(signed_rows)))


def changed_slices(
    view: Callable[[Reader], DataFrame],
    lineage: Lineage,
    step: RefreshStep,
    alarms: ViewTimers,
    results: Results,
    scratch: Scratch,
) -> RecomputedSlices:
    """Recompute any view from only the events in slices affected by new rows or fired timers.

    The store is organized by block height, so a copy of the view's events is clustered by slice.
    """
    events = TieredTable(results, "events")
    state_tables = alarms.wind(step.arrivals)
    affected = [] if alarms.slices is None else [alarms.slices]
    if step.then is None:
        events.clear()
    if lineage.hashes.keys() & step.arrivals.keys():
        new_events = (
            lineage.sliced(table, step.arrived(table), CLUSTER_KEY)
            for table in lineage.hashes
        )
        affected.append(
            results.read_part(events.add(union_by_name(*new_events))).select(
                CLUSTER_KEY
            )
        )
        state_tables.append(events)

    def compute_view_rows(reader: Reader) -> DataFrame:
        return view(reader).selectExpr(
            f"{lineage.slice_of_view} AS {CLUSTER_KEY}", "struct(*) AS row"
        )

    if alarms.everything or step.arrivals.keys() - lineage.hashes.keys():
        return RecomputedSlices(compute_view_rows(step.store.read), None, state_tables)
    slices = union_by_name(*affected)
    slice_events = scratch.stage(events.at(slices))

    def read_affected(table: str) -> DataFrame:
        if table not in lineage.hashes:
            return step.store.read(table)
        rows = slice_events.filter(f"{quoted(table)} IS NOT NULL").selectExpr(
            f"{quoted(table)}.*"
        )
        return (
            rows.distinct() if len({*map(tuple, lineage.hashes[table])}) > 1 else rows
        )

    return RecomputedSlices(
        matching(compute_view_rows(read_affected), slices, [CLUSTER_KEY]),
        slices,
        state_tables,
    )


def refresh_summary(
    batch_summary: Summary, step: RefreshStep, results: Results, name: str = "summary"
) -> RecomputedSlices:
    """Merge the summary of new events into the stored one and return rows for the affected keys.

    Earlier events are neither stored nor read, so the cost per key is independent of its history.
    Keys that are not admitted yet are recorded under their admission key and emitted once admitted.
    """
    cluster_key_expr = _place(batch_summary.keys)

    def merge(rows: DataFrame) -> DataFrame:
        return batch_summary.merge(rows.drop(CLUSTER_KEY)).selectExpr(
            "*", cluster_key_expr
        )

    summary = TieredTable(results, name, merge)
    admitted = TieredTable(results, "admitted")
    pending = TieredTable(results, "waiting", lambda rows: rows.distinct())
    if step.then is None:
        for table in (summary, admitted, pending):
            table.clear()
    added = results.read_part(summary.add(merge(batch_summary.rows)))
    affected = added.select(CLUSTER_KEY)
    current = batch_summary
    state_tables = [summary]
    if batch_summary.admitted is not None:
        admission_keys = batch_summary.admitted.columns
        admitted_part = admitted.add(batch_summary.admitted.distinct())
        if admitted_part.measures["count"] and pending.parts:
            newly_admitted = pending.at(
                results.read_part(admitted_part).selectExpr(_place(admission_keys))
            )
            affected = affected.union(newly_admitted.select("slice"))
        unmatched = lookup(added, admitted.read(), admission_keys, "left_anti")
        pending.add(
            unmatched.selectExpr(
                f"{CLUSTER_KEY} AS slice", _place(admission_keys)
            ).distinct()
        )
        current = batch_summary.only(admitted.read())
        state_tables = [summary, admitted, pending]

    slices = affected if step.then and batch_summary.keys else None
    rows = summary.read() if slices is None else summary.at(slices)
    view = replace(current, rows=rows.drop(CLUSTER_KEY)).view()
    return RecomputedSlices(
        view.selectExpr(cluster_key_expr, "struct(*) AS row"), slices, state_tables
    )


def refresh_rollup(
    build_rollup: Callable[[Reader], Rollup],
    lineage: Lineage,
    step: RefreshStep,
    alarms: ViewTimers,
    results: Results,
    scratch: Scratch,
) -> RecomputedSlices:
    """Recompute the detail rows of affected entities and merge the delta of their contributions.

    ``lineage`` describes the contributions (``Rollup.shares``). A key's other detail rows are never
    read, so a player with many games costs no more than one with few. Distinct values are reference
    counted and change a metric only when their first detail row is added or their last is removed.
    """
    batch_rollup = build_rollup(step.arrived)
    state_tables = []

    def update_contributions(name: str, recomputed: RecomputedSlices) -> DataFrame:
        row_counts = get_row_counts_table(results, name)
        if step.then is None:
            row_counts.clear()
        state_tables.extend([row_counts, *recomputed.kept])
        return batch_rollup.weighed(
            apply_row_changes(row_counts, recomputed, results).selectExpr(
                "row.*", "copies"
            )
        )

    delta = batch_rollup.shares()
    detail_step = replace(
        step,
        arrivals={t: step.arrived(t) for t in lineage.tables if t in step.arrivals},
    )
    if batch_rollup.entity and (detail_step.arrivals or alarms.rang):
        details = changed_slices(
            lambda reader: build_rollup(reader).shares(),
            lineage,
            detail_step,
            alarms,
            results,
            scratch,
        )
        delta = update_contributions("shares", details)
    if batch_rollup.counts_values:
        values = refresh_summary(batch_rollup.by_value(delta), step, results, "values")
        delta = update_contributions("value_shares", values)
    totals = refresh_summary(batch_rollup.by_key(delta), step, results)
    return replace(totals, kept=[*state_tables, *totals.kept])


def refresh_windowed_totals(
    totals: Trailing, step: RefreshStep, results: Results, scratch: Scratch
) -> RecomputedSlices:
    """Add the events of ``totals`` to their trailing windows and subtract those that have expired.

    Contributions are stored as timers keyed by event time. Advancing the clock reads only the
    timers between each window's old and new start, and evicts those outside every window.
    """
    counts = {
        f"{name}_count": f"count({Wide.column(name).low})" for name in totals.amounts
    }
    measures = {
        part: f"sum({part})" for name in totals.amounts for part in Wide.column(name)
    }
    measures |= {**counts, "events": "count(*)"}
    group_keys = [*totals.keys, "span"]
    sum_measures = partial(
        _sum_by_keys, keys=[*group_keys, CLUSTER_KEY], measures=measures
    )
    retain_condition = "events > 0" if totals.keys else "true"
    sums = TieredTable(results, "sums", sum_measures, retain_condition)
    timers = TieredTable(results, "timers")

    def get_window_starts(as_of: datetime) -> dict[str, int]:
        """Return the exclusive start of each bounded window, in epoch microseconds."""
        micros = (as_of - datetime.fromtimestamp(0, UTC)) // timedelta.resolution
        return {
            window: micros - length
            for window, length in totals.lengths.items()
            if length
        }

    def explode_windows(rows: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
        windows_sql = ", ".join(
            f"if({condition}, {literal(w)}, NULL)"
            for w, condition in conditions.items()
        )
        return rows.selectExpr(
            "*", f"explode(array_compact(array({windows_sql}))) AS span"
        )

    new_starts = get_window_starts(step.now)
    deltas = []
    if step.then is None:
        sums.clear()
        timers.clear()
    elif step.then < step.now and new_starts:
        expired_ranges = {
            w: (old_start + 1, new_starts[w])
            for w, old_start in get_window_starts(step.then).items()
        }
        expired_conditions = {
            w: f"{CLUSTER_KEY} BETWEEN {low} AND {high}"
            for w, (low, high) in expired_ranges.items()
        }
        expired_rows = explode_windows(
            timers.between([*expired_ranges.values()]), expired_conditions
        )
        deltas.append(
            expired_rows.selectExpr(
                *group_keys, *(f"{negated(m)} AS {m}" for m in measures)
            )
        )
        timers.drop_up_to(min(new_starts.values()))
    if step.arrivals or not deltas:
        agg_exprs = (f"coalesce({sql}, 0) AS {name}" for name, sql in measures.items())
        keys = [*totals.keys, f"unix_micros(ts) AS {CLUSTER_KEY}"]
        entries = scratch.stage(aggregate(totals.entries(), keys, *agg_exprs))
        window_conditions = {
            w: f"{CLUSTER_KEY} > {start}" for w, start in new_starts.items()
        }
        deltas.append(
            explode_windows(
                entries, dict.fromkeys(totals.spans, "true") | window_conditions
            )
        )
        timers.add(entries.filter(any_of(window_conditions.values())))
    if not totals.keys:
        windows = listed(results.spark, "span", totals.spans)
        deltas.append(
            windows.selectExpr("span", *(f"0 AS {name}" for name in measures))
        )

    cluster_key_expr = f"xxhash64({', '.join(group_keys)}) AS {CLUSTER_KEY}"
    net_delta = sum_measures(
        union_by_name(*deltas).selectExpr(*group_keys, cluster_key_expr, *measures)
    )
    slices = results.read_part(sums.add(net_delta)).select(CLUSTER_KEY)
    amounts = {
        name: Wide.column(name).only_if(f"{name}_count > 0") for name in totals.amounts
    }
    row_expr = (
        f"struct({', '.join([*group_keys, *totals.columns('events', amounts)])}) AS row"
    )
    rows = sums.at(slices).selectExpr(CLUSTER_KEY, row_expr)
    return RecomputedSlices(rows, slices if step.then else None, [sums, timers])


def _place(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *keys])}) AS {CLUSTER_KEY}"


def _net_row_counts(rows: DataFrame) -> DataFrame:
    return aggregate(rows, [CLUSTER_KEY, "row"], "sum(copies) AS copies").filter(
        "copies <> 0"
    )


def _sum_by_keys(
    rows: DataFrame, keys: list[str], measures: Mapping[str, str]
) -> DataFrame:
    return aggregate(rows, keys, *(f"sum({name}) AS {name}" for name in measures))
