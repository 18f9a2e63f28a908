"""Reprocess quarantined logs after a rule change."""

from pyspark.sql import DataFrame

from chainfold.functions.text import EVENT_HASH
from chainfold.ingest.appending import NewEvents
from chainfold.ingest.decoding import Decoder
from chainfold.ingest.events import STORED_FROM_START, prepare_stored_logs
from chainfold.operators.bitmaps import apply_bloom_filter
from chainfold.operators.grouping import aggregate
from chainfold.operators.joins import lookup, matching
from chainfold.rules import RuleSet
from chainfold.storage.scratch import ZSTD_OPTIONS, Scratch
from chainfold.storage.store import QUARANTINE, RAW_LOGS, REGISTRY, Store, atomic


@atomic
def release_quarantine(store: Store, rules: RuleSet, scratch: Scratch) -> DataFrame:
    """Decode the quarantined logs again and move those that are now valid to their event tables.

    Returns each log with its old and new table and bad columns, and its ``outcome``: 'unmapped',
    'rejected', 'early' (below its start height), 'duplicate' (of an event with a lower id) or
    'released'. The result is valid only while the scratch directory exists. Only rejected logs stay
    quarantined, with updated reasons. Reads are pruned to the height ranges of these logs, and all
    tables are updated atomically.
    """
    store.ensure_tables(rules.tables)
    decoder = Decoder(rules)
    scratch = scratch.with_options(ZSTD_OPTIONS)
    routed = store.read(QUARANTINE).filter("event_table IS NOT NULL")
    quarantined, heights = store.stage_with_heights(routed, scratch)

    # A non-quarantined log may be the same event, so validate every log with a matching hash.
    select_exprs = ("*", f"{EVENT_HASH} AS _hash")
    raw_logs = store.read(RAW_LOGS, heights).selectExpr(*select_exprs)
    hashed_quarantine = quarantined.selectExpr(*select_exprs)
    candidates = matching(
        apply_bloom_filter(raw_logs, hashed_quarantine, ["_hash"], quarantined.count()),
        hashed_quarantine,
        ["_hash"],
    )
    logs = scratch.stage(prepare_stored_logs(candidates, rules, store.read(REGISTRY)))
    validated = scratch.stage(
        decoder.decode(decoder.route(logs)).selectExpr(
            "log_id",
            "event_hash",
            "event_table",
            f"coalesce({decoder.bad_columns()}, array()) AS bad_columns",
            f"""CASE WHEN event_table IS NULL THEN 'unmapped'
                     WHEN rejected THEN 'rejected'
                     WHEN NOT {STORED_FROM_START} THEN 'early' END AS hindrance""",
        )
    )
    dedup_keys = ["event_hash", "event_table"]
    first_ids = aggregate(
        validated.filter("hindrance IS NULL"), dedup_keys, "min(log_id) AS first_id"
    )
    previous = quarantined.withColumnsRenamed(
        {c: f"old_{c}" for c in ("event_table", "bad_columns")}
    )
    outcomes = scratch.stage(
        lookup(
            lookup(previous, validated, ["log_id"], "inner"), first_ids, dedup_keys
        ).selectExpr(
            "*",
            "coalesce(hindrance, if(log_id > first_id, 'duplicate', 'released')) AS outcome",
        )
    )

    released = matching(logs, outcomes.filter("outcome = 'released'"), ["log_id"])
    NewEvents(store, decoder, released, scratch, heights).append()
    store.update(QUARANTINE, outcomes, delete_if="outcome <> 'rejected'")
    return outcomes.selectExpr(
        "log_id",
        "contract_id",
        "block_height",
        "event_hash",
        "log",
        "old_event_table",
        "old_bad_columns",
        "event_table",
        "bad_columns",
        "outcome",
    )
