"""Rebuild events from calls and return values for legacy pool contracts that emitted no logs."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from chainfold.functions.documents import json_source, json_text, with_parsed_json
from chainfold.functions.numbers import AMOUNT_TYPE, is_zero, leading_integer
from chainfold.functions.sql import case_when, literal, translate
from chainfold.ingest.discovery import register_contracts
from chainfold.ingest.enrich import transaction_id
from chainfold.ingest.indexer import Indexer
from chainfold.operators.grouping import (
    aggregate,
    in_event_tables,
    first_per_key,
    any_match,
    union_by_name,
)
from chainfold.operators.joins import lookup, matching
from chainfold.operators.numbering import NumberedRows
from chainfold.repair.calls import decode_calls, get_first_operations
from chainfold.session import run_concurrently
from chainfold.sources.node import VALID_OUTPUT_FILTER
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import REGISTRY, Store, atomic

# Maps each pool or router action to its event table.
ACTION_TABLES = {
    "swap": "pool_swap",
    "deposit": "pool_add",
    "add_liquidity": "pool_add",
    "withdrawal": "pool_remove",
    "remove_liquidity": "pool_remove",
    "init": "pool_init",
    "register_pool": "router_register",
}

# For each table and rebuilt value: the target column, followed by its sources in priority order.
# `arguments` is the call payload and `returned` is the JSON returned by the output's first result.
REBUILT_COLUMNS = {
    "pool_swap": {
        "asset_a": ("asset_in", "arguments.asset_in"),
        "asset_b": ("asset_out", "arguments.asset_out"),
        "amount_a": ("amount_in", "arguments.amount_in"),
        "amount_b": ("amount_out", "returned.amount_out"),
        "account": ("recipient", "arguments.recipient", "arguments.to"),
    },
    "pool_add": {
        "amount_a": ("amount0", "arguments.metadata.amount0", "arguments.amount0"),
        "amount_b": ("amount1", "arguments.metadata.amount1", "arguments.amount1"),
        "extra": ("lp_minted", "returned.lp_minted"),
        "account": ("provider", "arguments.recipient", "signer"),
    },
    "pool_remove": {
        "amount_a": ("amount0", "returned.amount0"),
        "amount_b": ("amount1", "returned.amount1"),
        "extra": ("lp_burned", "arguments.metadata.lp_amount", "arguments.lp_amount"),
        "account": ("provider", "arguments.recipient", "signer"),
    },
    "pool_init": {
        "asset_a": ("asset0", "arguments.asset0"),
        "asset_b": ("asset1", "arguments.asset1"),
        "extra": ("fee_bps", "arguments.fee_bps"),
    },
    "router_register": {
        "asset_a": ("asset0", "arguments.asset0"),
        "asset_b": ("asset1", "arguments.asset1"),
        "account": ("pool_contract_id", "arguments.dex_contract_id"),
    },
}

_ASSET_COLUMNS = ("asset_a", "asset_b")
_AMOUNT_COLUMNS = ("amount_a", "amount_b", "extra")
_VALUE_COLUMNS = (*_ASSET_COLUMNS, *_AMOUNT_COLUMNS, "account")
_CALL_ORDER = ("block_height", "output_id", "input_pos")
_DEDUP_KEYS = ("event_table", "contract_id", "tx_id")


def extract_legacy_calls(outputs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row per input that has a call, from the successful outputs of legacy contracts.

    A contract is considered legacy if any of its outputs succeeded without a log. ``event_table``
    and the rebuilt values are null for actions that do not map to an event.
    """
    successful_outputs = outputs.filter(f"{VALID_OUTPUT_FILTER} AND get(results.ok, 0)")
    outputs_without_logs = successful_outputs.filter(
        "exists(get(results.logs, 0), log -> log IS NOT NULL) IS NOT TRUE"
    )
    inputs = (
        matching(successful_outputs, outputs_without_logs, ["contract_id"])
        .selectExpr(
            "id AS output_id",
            "contract_id",
            "block_height",
            "get(results.ret, 0) AS ret",
            "posexplode(inputs) AS (input_pos, input)",
        )
        .selectExpr("* EXCEPT (input)", f"{transaction_id('input')} AS tx_id")
        .distinct()
    )
    # Join first so that only the payloads of legacy contracts are parsed.
    operations = lookup(
        inputs, get_first_operations(transactions), ["tx_id"], "inner"
    ).distinct()
    calls = decode_calls(operations).selectExpr(
        "*", f"{translate('action', ACTION_TABLES, 'string')} AS event_table"
    )
    raw_values = with_parsed_json(calls, "ret", "returned").selectExpr(
        "*",
        *(f"{_rebuilt_value_expr(column)} AS {column}" for column in _VALUE_COLUMNS),
    )
    return raw_values.selectExpr(
        "output_id",
        "input_pos",
        "contract_id",
        "tx_id",
        "block_height",
        "coalesce(first_seen, timestamp_seconds(0)) AS ts",
        "action",
        "event_table",
        *(f"{_lower_case(c)} AS {c}" for c in _ASSET_COLUMNS),
        *(
            f"CAST(nvl2({c}, {leading_integer(c)}, NULL) AS {AMOUNT_TYPE}) AS {c}"
            for c in _AMOUNT_COLUMNS
        ),
        "account",
    )


def rebuild_events(outputs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rebuild swap, liquidity, init and registration events from legacy calls."""
    return (
        extract_legacy_calls(outputs, transactions)
        .filter("event_table IS NOT NULL")
        .drop("action")
    )


def merge_legacy_calls(
    indexer: Indexer, calls: DataFrame, scratch: Scratch
) -> DataFrame:
    """Append the rebuilt events and register their pools at height 0, preserving existing rows.

    Rebuilt rows have no event hash, so they are deduplicated by table, contract and transaction.
    Returns the call count per contract, action and outcome.
    """
    return _merge(indexer.store, scratch.stage(calls), indexer.now(), scratch)


@atomic
def _merge(
    store: Store, calls: DataFrame, now: datetime, scratch: Scratch
) -> DataFrame:
    existing_keys = store.envelopes(REBUILT_COLUMNS).selectExpr(
        "event_table", "indexer_contract_id AS contract_id", "indexer_tx_hash AS tx_id"
    )
    deduped_calls = first_per_key(
        calls.filter("event_table IS NOT NULL"), _DEDUP_KEYS, _CALL_ORDER
    )
    new_calls = lookup(
        deduped_calls, existing_keys.distinct(), _DEDUP_KEYS, "left_anti"
    )
    inserted = NumberedRows(new_calls, _CALL_ORDER, scratch, by="event_table")

    pools = (
        inserted.all()
        .filter("startswith(event_table, 'pool_')")
        .selectExpr("contract_id")
    )
    unregistered = lookup(
        pools.distinct(), store.read(REGISTRY), ["contract_id"], "left_anti"
    )
    registry_rows = unregistered.selectExpr(
        "*", "'pool_init' AS discover_event", "0L AS block_height"
    )
    new_pools = NumberedRows(registry_rows, ["contract_id"], scratch)
    register_contracts(store, new_pools, now)
    last_ids = store.reserve_ids(inserted.counts)
    append_jobs = (
        partial(_append, store, inserted, table, last_id)
        for table, last_id in last_ids.items()
    )
    run_concurrently(store.spark, append_jobs)
    return _summarize_outcomes(calls, inserted.all(), new_pools.all())


def _rebuilt_value_expr(value_column: str) -> str:
    """Build SQL for a rebuilt value as a string: empty if missing, null if unused by the table."""
    branches = [
        (in_event_tables(table), _first_non_empty(columns[value_column][1:]))
        for table, columns in REBUILT_COLUMNS.items()
        if value_column in columns
    ]
    return case_when(branches, "string")


def _first_non_empty(sources: Sequence[str]) -> str:
    """Build SQL for the first value that is not missing, null, empty or the unquoted number 0."""
    json_paths = [source.split(".") for source in sources if "." in source]
    candidates = ", ".join(
        f"struct({json_source(document, path)} AS source, {json_text(document, path)} AS text)"
        for document, *path in json_paths
    )
    non_empty = f"filter(array({candidates}), it -> it.text <> '' AND NOT {is_zero('it.source')})"
    fallback_columns = [source for source in sources if "." not in source]
    return (
        f"coalesce({', '.join([f'get({non_empty}, 0).text', *fallback_columns])}, '')"
    )


def _lower_case(expr: str) -> str:
    """Build SQL to lowercase Unicode. ASCII skips ``lower``, whose tables take seconds to load."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    ascii_lower = f"translate({expr}, {literal(letters.upper())}, {literal(letters)})"
    return f"if(length({expr}) = octet_length({expr}), {ascii_lower}, lower({expr}))"


def _append(store: Store, inserted: NumberedRows, table: str, last_id: int) -> None:
    rows = inserted.of(table).selectExpr(
        f"{last_id} + ordinal AS indexer_id",
        "block_height AS indexer_block_height",
        "tx_id AS indexer_tx_hash",
        "output_id AS indexer_output_hash",
        "ts AS indexer_ts",
        "contract_id AS indexer_contract_id",
        *(
            f"{column} AS {target}"
            for column, (target, *_) in REBUILT_COLUMNS[table].items()
        ),
    )
    store.append(table, rows)


def _summarize_outcomes(
    calls: DataFrame, inserted: DataFrame, new_pools: DataFrame
) -> DataFrame:
    counts = aggregate(
        union_by_name(
            calls.selectExpr("contract_id", "action", "event_table"),
            inserted.selectExpr("contract_id", "action", "event_table", "ordinal"),
        ),
        ["contract_id", "action"],
        f"{any_match('event_table IS NULL')} AS skipped",
        "count_if(ordinal IS NULL) AS made",
        "count(ordinal) AS taken",
    )
    outcomes = counts.selectExpr(
        "contract_id",
        "action",
        "stack(2, 'inserted', taken, if(skipped, 'skipped', 'duplicate'), made - taken)"
        " AS (outcome, calls)",
    )
    registered = new_pools.selectExpr("contract_id", "ordinal")
    return lookup(outcomes.filter("calls > 0"), registered, ["contract_id"]).selectExpr(
        "* EXCEPT (ordinal)", "ordinal IS NOT NULL AS newly_registered"
    )
