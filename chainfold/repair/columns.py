"""Repair column values in stored events by re-decoding their raw logs."""

import logging
from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame

from chainfold.functions.sql import any_of, literal, quoted
from chainfold.ingest.appending import DecodedLogs
from chainfold.ingest.cursors import get_max_heights, refresh_max_heights
from chainfold.ingest.decoding import Decoder
from chainfold.ingest.events import normalize_raw_logs, prepare_stored_logs
from chainfold.ingest.routing import with_tracking
from chainfold.operators.joins import lookup
from chainfold.rules import RuleSet
from chainfold.session import run_concurrently
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import RAW_LOGS, REGISTRY, HeightRanges, Store, atomic

logger = logging.getLogger(__name__)


@atomic
def fill_null_columns(
    store: Store, rules: RuleSet, look_back: int, raw_logs: DataFrame | None = None
) -> dict[str, int]:
    """Backfill rows that have a null column within each contract's last ``look_back`` blocks.

    Every non-null decoded value is applied, even to populated columns, because older rules may have
    shifted values between columns. A ``look_back`` of 0 disables the repair. ``raw_logs`` overrides
    the store's logs as the source. Returns the number of updated rows per table.

    The first repair of a store scans three narrow columns of all logs to find each contract's last
    block. Otherwise, only buckets that have new data or overlap a look-back window are read.
    """
    if look_back <= 0:
        return {}
    store.ensure_tables(rules.tables)
    max_heights = (
        refresh_max_heights(store) if raw_logs is None else get_max_heights(raw_logs)
    )
    windows = max_heights.selectExpr(
        "contract_id", f"cursor_height - {look_back} AS low", "cursor_height AS high"
    )
    height_ranges = store.heights_between(windows)
    source_logs = store.read(RAW_LOGS, height_ranges) if raw_logs is None else raw_logs
    contracts = with_tracking(windows, rules, store.read(REGISTRY))
    logs = lookup(
        normalize_raw_logs(source_logs), contracts, ["contract_id"], "inner"
    ).filter("block_height >= low")
    update_counts = _redecode_tables(
        store, rules, logs, rules.tables, gaps_around=height_ranges
    )
    logger.info("repaired null columns in %s", update_counts)
    return update_counts


@atomic
def refresh_values(
    store: Store,
    rules: RuleSet,
    tables: Collection[str],
    decoded: DecodedLogs | None = None,
) -> dict[str, int]:
    """Update all rows of the given tables with values re-decoded using ``rules``.

    Rows whose log is missing or now rejected are unchanged. Returns updated row counts per table.
    Pass ``decoded`` to reuse the already decoded logs of these tables.
    """
    logs = decoded or prepare_stored_logs(
        store.read(RAW_LOGS), rules, store.read(REGISTRY)
    )
    return _redecode_tables(store, rules, logs, tables)


def _redecode_tables(
    store: Store,
    rules: RuleSet,
    logs: DataFrame | DecodedLogs,
    tables: Iterable[str],
    gaps_around: HeightRanges | None = None,
) -> dict[str, int]:
    tables = store.filled([table for table in tables if rules.tables[table]])
    if not tables:
        return {}
    decoder = Decoder(rules, tables)
    events = (
        logs.events(tables) if isinstance(logs, DecodedLogs) else decoder.events(logs)
    )
    events = events.selectExpr(
        "event_table",
        "event_hash AS indexer_log_hash",
        *(slot.name for slot in decoder.slots),
    )
    with Scratch(store.spark) as scratch:
        if len(tables) > 1:
            events = scratch.stage(events, "event_table")
        tasks = (
            partial(_update_table, store, decoder, events, name, gaps_around)
            for name in tables
        )
        return dict(zip(tables, run_concurrently(store.spark, tasks)))


def _update_table(
    store: Store,
    decoder: Decoder,
    events: DataFrame,
    table: str,
    gaps_around: HeightRanges | None,
) -> int:
    """Update a table's stale rows, or only those with nulls near the ``gaps_around`` heights."""
    decoded_exprs = {
        quoted(name): expr for name, expr in decoder.columns(table).items()
    }
    fields = ", ".join(f"{expr} AS {name}" for name, expr in decoded_exprs.items())
    decoded_df = events.filter(f"event_table = {literal(table)}").selectExpr(
        "indexer_log_hash", f"struct({fields}) AS _fresh"
    )
    stored_df = store.read(table, gaps_around)
    update_exprs = {name: f"_fresh.{name}" for name in decoded_exprs}
    if gaps_around is not None:
        stored_df = stored_df.filter(
            any_of(f"{name} IS NULL" for name in decoded_exprs)
        )
        update_exprs = {
            name: f"coalesce({expr}, {name})" for name, expr in update_exprs.items()
        }
    stale_df = lookup(stored_df, decoded_df, ["indexer_log_hash"], "inner").filter(
        any_of(f"{expr} IS DISTINCT FROM {name}" for name, expr in update_exprs.items())
    )
    updates_df = stale_df.selectExpr(
        f"* EXCEPT (_fresh, {', '.join(update_exprs)})",
        *(f"{expr} AS {name}" for name, expr in update_exprs.items()),
    )
    return store.update(table, updates_df)
