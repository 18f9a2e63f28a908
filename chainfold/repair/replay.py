"""Backfill missing event rows by replaying the stored raw logs."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from chainfold.ingest.appending import AppendResult, DecodedLogs, NewEvents, decode_logs
from chainfold.ingest.decoding import Decoder
from chainfold.ingest.events import FROM_START, STORED_FROM_START, prepare_stored_logs
from chainfold.operators.joins import matching
from chainfold.rules import RuleSet
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import QUARANTINE, RAW_LOGS, REGISTRY, Store, atomic

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplayResult:
    """Replay counts and events. ``inserted`` is valid only while the scratch directory exists."""

    counts: AppendResult
    inserted: DataFrame


def decode_stored(
    store: Store, rules: RuleSet, scratch: Scratch, tables: Iterable[str]
) -> DecodedLogs:
    """Decode the stored logs that may belong to the given tables, for reuse across repairs."""
    store = store.snapshot()
    decoder = Decoder(rules, tables)
    logs = decoder.candidates(
        prepare_stored_logs(store.read(RAW_LOGS), rules, store.read(REGISTRY))
    )
    return decode_logs(
        decoder, logs, scratch, f"{STORED_FROM_START} AS counts_as_event"
    )


@atomic
def replay(
    store: Store,
    rules: RuleSet,
    scratch: Scratch,
    tables: Iterable[str] | None = None,
    raw_logs: DataFrame | None = None,
    decoded: DecodedLogs | None = None,
) -> ReplayResult:
    """Insert raw log events whose hash is missing from their table. Existing rows never change.

    Logs that were rejected under earlier rules but now become events are removed from quarantine.
    ``tables`` limits the replay to those tables. Either ``raw_logs`` or ``decoded`` overrides the
    source; ``decoded`` must come from ``decode_stored`` with the same rules and tables.
    """
    store.ensure_tables(rules.tables)
    decoder = Decoder(rules, tables)
    if decoded is not None:
        logs = replace(decoded, rows=decoded.rows.filter("counts_as_event"))
    else:
        start_filter = FROM_START if raw_logs is not None else STORED_FROM_START
        if raw_logs is None:
            raw_logs = store.read(RAW_LOGS)
        logs = prepare_stored_logs(raw_logs, rules, store.read(REGISTRY)).filter(
            start_filter
        )
        if tables is not None:
            logs = decoder.candidates(logs)
    events = NewEvents(store, decoder, logs, scratch)
    if store.filled([QUARANTINE]):
        released = matching(store.read(QUARANTINE), events.rows(), ["log_id"])
        store.update(QUARANTINE, released, delete_if="true")
    counts = events.append()
    logger.info("replayed %s", counts)
    inserted = events.rows().selectExpr(
        "log_id",
        "event_table",
        "event_hash",
        "contract_id",
        "block_height",
        "tx_hash",
        "ts",
        f"{decoder.null_columns()} AS null_columns",
    )
    return ReplayResult(counts, inserted)
