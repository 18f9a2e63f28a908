"""Audit reports on indexer health, coverage, missed logs and decoding failures."""

from datetime import datetime

from pyspark.sql import DataFrame

from chainfold.functions.times import timestamp_or_now
from chainfold.ingest.cursors import ABOVE_START, with_tracking_and_cursors
from chainfold.ingest.decoding import Decoder
from chainfold.ingest.enrich import (
    LOG_KEY_COLUMNS,
    deduplicate_logs,
    explode_output_logs,
    resolve_heights,
)
from chainfold.ingest.events import prepare_stored_logs
from chainfold.operators.grouping import aggregate, union_by_name
from chainfold.operators.joins import lookup, lookup_nullable_keys
from chainfold.operators.summaries import Summary, make_sum_merge
from chainfold.rules import RuleSet
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import QUARANTINE, RAW_LOGS, REGISTRY, Store


def compute_health(raw_logs: DataFrame, now: datetime | None) -> DataFrame:
    """Return one row with the latest height and timestamp, and the contract and log counts."""
    return health_summary(raw_logs, now).view()


def health_summary(raw_logs: DataFrame, now: datetime | None) -> Summary:
    """Build the per-contract summary for ``compute_health``, into which new logs can be merged."""
    contract_aggs = (
        "max(block_height) AS block_height",
        "max(ts) AS ts",
        "count(*) AS logs",
    )
    global_aggs = (
        "coalesce(max(block_height), 0) AS latest_block_height",
        f"coalesce(max(ts), {timestamp_or_now(now)}) AS last_update",
        "count(contract_address) AS tracked_contracts",
        "coalesce(sum(logs), 0) AS total_logs",
    )
    return Summary(
        aggregate(raw_logs, ["contract_address"], *contract_aggs),
        merge=make_sum_merge(["contract_address"], greatest=["block_height", "ts"]),
        present=lambda contracts: aggregate(contracts, [], *global_aggs),
    )


def missed_logs(
    outputs: DataFrame,
    transactions: DataFrame,
    raw_logs: DataFrame,
    rules: RuleSet,
    registry: DataFrame,
) -> DataFrame:
    """Return logs at or below their contract's cursor that are missing from the raw log table."""
    tracked = with_tracking_and_cursors(outputs, rules, registry, raw_logs)
    logs = explode_output_logs(
        tracked.filter(f"{ABOVE_START} AND block_height <= cursor_height")
    )
    stored = raw_logs.selectExpr(
        "contract_address AS contract_id", *LOG_KEY_COLUMNS[1:]
    )
    missed = lookup(
        resolve_heights(logs, transactions), stored, LOG_KEY_COLUMNS, "left_anti"
    )
    return deduplicate_logs(missed).selectExpr(
        "output_id",
        "result_pos",
        "log_pos",
        "contract_id",
        "output_height",
        "cursor_height",
        "block_height",
        "tx_hash",
        "log",
    )


def find_rejected_logs(
    raw_logs: DataFrame, rules: RuleSet, registry: DataFrame, predicate: str = "true"
) -> DataFrame:
    """Return stored logs, at any height, with values that do not fit their ``bad_columns`` types.

    ``predicate`` filters the logs before decoding and may reference ``start_height``.
    """
    decoder = Decoder(rules)
    decoded = decoder.decode(
        decoder.select(prepare_stored_logs(raw_logs, rules, registry).filter(predicate))
    )
    return decoded.filter("rejected").selectExpr(
        "log_id",
        "contract_id",
        "block_height",
        "tx_hash",
        "event_table",
        f"{decoder.bad_columns()} AS bad_columns",
        "log",
    )


def compute_coverage(
    raw_logs: DataFrame, rules: RuleSet, registry: DataFrame, scratch: Scratch
) -> DataFrame:
    """Count logs by contract, event table and decoding outcome."""
    decoder = Decoder(rules)
    decoded = decoder.decode(
        decoder.route(prepare_stored_logs(raw_logs, rules, registry))
    )
    classified = scratch.stage(
        decoded.selectExpr(
            "log_id",
            "contract_id",
            "block_height",
            "event_table",
            f"""CASE WHEN start_height IS NULL THEN 'untracked'
                     WHEN event_table IS NULL THEN 'unmapped'
                     WHEN block_height < start_height THEN 'early'
                     WHEN rejected THEN 'rejected'
                     WHEN {decoder.filled_columns()} = 0 THEN 'empty'
                     ELSE 'typed' END AS verdict""",
            "if(verdict IN ('empty', 'typed'), unhex(event_hash), NULL) AS identity",
        )
    )
    event_keys = ["identity", "event_table"]
    event_counts = aggregate(
        classified, event_keys, "min(log_id) AS first_id", "count(*) AS copies"
    )
    outcome_expr = "if(log_id > first_id, 'duplicate', verdict) AS outcome"
    coverage = aggregate(
        lookup_nullable_keys(
            classified, event_counts.filter("copies > 1"), event_keys, "log_id"
        ),
        ["contract_id", "event_table", outcome_expr],
        "count(*) AS logs",
        "min(block_height) AS first_height",
        "max(block_height) AS last_height",
        "max(log_id) AS id",
    )
    example_logs = raw_logs.selectExpr("id", "log AS example_log")
    # Stage the aggregates so Spark knows whether they are small enough to broadcast.
    return lookup(scratch.stage(coverage), example_logs, ["id"], "inner").drop("id")


def get_routed_logs(store: Store, rules: RuleSet) -> DataFrame:
    """Return every raw log in the store with the ``event_table`` it is routed to, if any."""
    return Decoder(rules).route(
        prepare_stored_logs(store.read(RAW_LOGS), rules, store.read(REGISTRY))
    )


def get_log_outcomes(store: Store, rules: RuleSet) -> DataFrame:
    """Return every raw log in the store with its routed ``event_table`` and its ``outcome``.

    The ``outcome`` is derived from the written tables: 'typed' if the log is in an event table,
    'rejected' if it is in the quarantine, otherwise 'unmapped' or 'duplicate'.
    """
    logs = get_routed_logs(store, rules)
    written = union_by_name(
        store.envelopes(rules.tables).selectExpr(
            "indexer_log_id AS log_id", "'typed' AS written"
        ),
        store.read(QUARANTINE).selectExpr("log_id", "'rejected' AS written"),
    )
    written = aggregate(written, ["log_id"], "bool_or(written = 'typed') AS typed")
    outcome_expr = """CASE WHEN typed THEN 'typed' WHEN NOT typed THEN 'rejected'
                      ELSE nvl2(event_table, 'duplicate', 'unmapped') END AS outcome"""
    return lookup(logs, written, ["log_id"]).selectExpr(
        "* EXCEPT (typed)", outcome_expr
    )
