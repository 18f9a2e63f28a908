"""Tests for repair jobs: their effect on stored tables and their idempotency."""

import base64
import hashlib
import json

import pytest

from chainfold.functions.numbers import AMOUNT_TYPE
from chainfold.functions.sql import to_ddl
from chainfold.ingest.indexer import Indexer
from chainfold.plans.catalog import Catalog
from chainfold.plans.events import LogEvents
from chainfold.repair.calls import extract_call_payloads
from chainfold.repair.columns import fill_null_columns
from chainfold.repair.findings import event_table_findings
from chainfold.repair.layout import Layout, fill_layout
from chainfold.repair.legacy_pools import extract_legacy_calls, merge_legacy_calls
from chainfold.repair.opening_balances import DEPOSITS, reconcile_deposits
from chainfold.repair.release import release_quarantine
from chainfold.repair.replay import replay
from chainfold.rules import Field, RuleSet
from chainfold.sources.export import Export
from chainfold.sources.schemas import ENVELOPE_COLUMNS
from chainfold.storage.store import QUARANTINE, RAW_LOGS, REGISTRY, Store
from tests.builders import (
    FIXED_NOW,
    make_df,
    node,
    make_output,
    make_pipe_rule,
    make_raw_log,
    collect_sorted,
    table,
)

FEE_RULES = RuleSet(
    [
        make_pipe_rule(
            "fee",
            "fees",
            Field("asset", "string", "1"),
            Field("fee", "numeric", "2"),
            address="c",
        )
    ]
)


def load_fees(
    spark, store, logs, stored_values, columns="asset string, fee decimal(38,6)"
):
    """Load the raw logs, plus one fee event per entry of `stored_values`, paired in log order."""
    raw_logs = [
        make_raw_log(log_id, height, "c", log)
        for log_id, (height, log) in enumerate(logs, 1)
    ]
    store.load(RAW_LOGS, table(spark, "contract_logs", raw_logs))
    rows = []
    for log, values in zip(raw_logs, stored_values):
        hash_input = "{block_height}:{tx_hash}:{log}".format(**log).encode()
        rows.append(
            (
                log["id"],
                log["block_height"],
                hashlib.sha256(hash_input).hexdigest(),
                *values,
            )
        )
    envelope_ddl = (
        "indexer_id bigint, indexer_block_height bigint, indexer_log_hash string"
    )
    store.load("fees", make_df(spark, f"{envelope_ddl}, {columns}", rows))


def test_audit_reports_first_finding_per_invalid_row(spark):
    log_texts = ["fee|x|1", "fee|y|2", "fee|z|3", "fee|w", "unmapped"]
    logs = [
        make_raw_log(log_id, 10 * log_id, "c", text)
        for log_id, text in enumerate(log_texts, 1)
    ]
    hash_inputs = (
        "{block_height}:{tx_hash}:{log}".format(**log).encode() for log in logs
    )
    valid_hash, stale_hash, missing_hash, no_fee_hash, _ = (
        hashlib.sha256(text).hexdigest() for text in hash_inputs
    )
    rows = [
        (valid_hash, "x", 1),
        (valid_hash, "also stale", 9),
        (stale_hash, "Y", None),
        (no_fee_hash, "w", None),
        (None, "x", 1),
        (None, "x", 1),
        ("unknown", "x", 1),
        ("unknown", "x", 1),
    ]
    columns = ("indexer_id", "indexer_block_height", "indexer_log_hash", "asset", "fee")
    rows = [dict(zip(columns, (row_id, 7, *row))) for row_id, row in enumerate(rows, 1)]
    stored_df = make_df(
        spark, to_ddl({**ENVELOPE_COLUMNS, "asset": "string", "fee": AMOUNT_TYPE}), rows
    )
    tables = {
        RAW_LOGS: table(spark, RAW_LOGS, logs),
        REGISTRY: table(spark, REGISTRY, []),
    }
    events = LogEvents(tables[RAW_LOGS], FEE_RULES, lambda: tables[REGISTRY])
    findings_df = event_table_findings(
        Catalog(events, tables.get, FIXED_NOW), {"fees": stored_df}
    )
    assert collect_sorted(findings_df.drop("event_table")) == [
        (None, 3, "missing", missing_hash, 30, None, None),
        (2, 1, "duplicate", valid_hash, 10, None, None),
        (3, 2, "stale", stale_hash, 20, ["asset", "fee"], 30),
        (5, None, "unhashed", None, 7, None, None),
        (6, None, "unhashed", None, 7, None, None),
        (7, None, "orphan", "unknown", 7, None, None),
        (8, None, "duplicate", "unknown", 7, None, None),
    ]


def test_replay_inserts_only_missing_events(spark, store, scratch):
    logs = [(1, "fee|x|1"), (2, "fee|y"), (3, "fee|z|1e40"), (4, "other")]
    load_fees(spark, store, logs, [("stale", 9)])
    first_run, second_run = (replay(store, FEE_RULES, scratch) for _ in range(2))
    assert collect_sorted(first_run.inserted, "log_id", "null_columns") == [(2, 1)]
    assert (
        first_run.counts.unmapped,
        first_run.counts.rejected,
        second_run.counts.events,
    ) == (1, 1, {})
    assert collect_sorted(store.read("fees"), "indexer_id", "asset") == [
        (1, "stale"),
        (2, "y"),
    ]
    assert collect_sorted(store.read(QUARANTINE), "log_id") == [(3,)]


def test_replay_with_corrected_rules_releases_quarantined_logs(spark, store, scratch):
    load_fees(spark, store, [(1, "fee|x|1e40|7"), (2, "fee|y|1e40|1e40")], [])
    replay(store, FEE_RULES, scratch)
    corrected_rules = RuleSet(
        [make_pipe_rule("fee", "fees", Field("fee", "numeric", "3"), address="c")]
    )
    replay(store, corrected_rules, scratch)
    assert collect_sorted(store.read("fees"), "fee") == [(7,)]
    assert collect_sorted(store.read(QUARANTINE), "log_id") == [(2,)]


def test_null_columns_are_backfilled_within_lookback_window(spark, store):
    logs = [(899, "fee|old|1"), (900, "fee|x|2"), (950, "fee|y|3"), (1000, "fee|z")]
    load_fees(spark, store, logs, [(None, None), (None, 77), ("full", 88), (None, 99)])
    assert fill_null_columns(store, FEE_RULES, look_back=0) == {}
    assert fill_null_columns(store, FEE_RULES, look_back=100) == {"fees": 2}
    assert fill_null_columns(store, FEE_RULES, look_back=100) == {"fees": 0}
    expected = [(899, None, None), (900, "x", 2), (950, "full", 88), (1000, "z", 99)]
    assert (
        collect_sorted(store.read("fees"), "indexer_block_height", "asset", "fee")
        == expected
    )


def test_lookback_window_advances_with_new_logs_and_prunes_old_buckets(
    spark, store, tmp_path
):
    logs = [(5, "fee|old|1"), (700, "fee|x|2"), (850, "fee|y|3"), (1000, "fee|z|4")]
    load_fees(spark, store, logs, [(None, None)] * 4)
    assert fill_null_columns(store, FEE_RULES, look_back=100) == {"fees": 1}
    # Deliberately corrupt the oldest bucket's files so that any read of them fails.
    for table_name in ("fees", RAW_LOGS):
        (old_file,) = tmp_path.glob(f"store/{table_name}/*/indexer_bucket=0/*.parquet")
        old_file.write_bytes(b"unreadable")
    Indexer(store, FEE_RULES, FIXED_NOW).index(
        node(spark, [make_output("a", 1200, "c", "fee|new|5")])
    )
    assert fill_null_columns(store, FEE_RULES, look_back=400) == {"fees": 1}


def test_quarantine_release_recovers_from_failure_and_keeps_only_rejected_logs(
    spark, store, scratch, monkeypatch
):
    log_texts = ["fee|x|1e40|7", "fee|y|1e40|1e40", "fee|z|1e40|8"]
    load_fees(spark, store, zip((5, 5, 1), log_texts), [])
    replay(store, FEE_RULES, scratch)
    total_field = Field("total", "numeric", "3")
    corrected_rules = RuleSet(
        [make_pipe_rule("fee", "totals", total_field, address="c", from_block_height=2)]
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Store, "update")
        release_quarantine(store, corrected_rules, scratch)
    outcomes = collect_sorted(
        release_quarantine(store, corrected_rules, scratch), "log_id", "outcome"
    )
    assert outcomes == [(1, "released"), (2, "rejected"), (3, "early")]
    assert collect_sorted(store.read("totals"), "total") == [(7,)]
    assert collect_sorted(store.read(QUARANTINE), "log_id", "bad_columns") == [
        (2, ["total"])
    ]


def test_fill_layout_adds_columns_and_skips_unparseable_rows(spark, store, scratch):
    logs = [
        (1, "fee|a= x=y|n= 2 "),
        (2, "fee|a|n="),
        (3, "fee|a=z|n=junk"),
        (4, "fee|a=short"),
    ]
    load_fees(spark, store, logs, [(7,)] * 4, columns="fee decimal(38,6)")
    layout = Layout(
        "fees", "fee", {"asset": "string", "fee": AMOUNT_TYPE}, guard="asset"
    )
    runs = [fill_layout(store, store.read(RAW_LOGS), layout, scratch) for _ in range(2)]
    assert [(run.candidates_before, run.candidates_after) for run in runs] == [
        (3, 1),
        (1, 1),
    ]
    expected = [(1, " x", 2), (2, "", None), (3, None, 7), (4, None, 7)]
    assert collect_sorted(store.read("fees"), "indexer_id", "asset", "fee") == expected


def make_call_transaction(tx_id: str, action: str | None, payload: str) -> dict:
    return {"id": tx_id, "ops": [{"data": {"action": action, "payload": payload}}]}


def encode_payload(text: str) -> str:
    return json.dumps({"Data": base64.b64encode(text.encode()).decode()})


def test_call_payloads_are_decoded_from_all_supported_encodings(spark):
    payload = json.dumps({"type": "swap", "é": None, "Z": 10**40})
    transactions = [
        make_call_transaction("1", "execute", payload),
        make_call_transaction("2", "", encode_payload(payload)),
        make_call_transaction("3", "Init", encode_payload(json.dumps(payload))),
        make_call_transaction("string", "init", json.dumps(payload)),
        make_call_transaction("array", "init", encode_payload("[]")),
        make_call_transaction(
            "thrice", "init", encode_payload(json.dumps(json.dumps(payload)))
        ),
        {"id": "none", "ops": []},
    ]
    calls_df = extract_call_payloads(table(spark, "transaction_pool", transactions * 2))
    keys = ["Z", "type", "é"]
    assert collect_sorted(calls_df) == [
        ("1", "execute", "swap", "plain", keys, payload),
        ("2", "", "unknown", "base64", keys, payload),
        ("3", "Init", "Init", "base64_twice", keys, payload),
    ]


def test_merge_legacy_calls_inserts_events_and_registers_pool(
    spark, store, scratch, sample
):
    results = [{"ok": True, "ret": '{"amount_out":"9 units"}'}]
    outputs = [
        {
            **make_output("o", 7, "old"),
            "inputs": ["t-0", "t-1", "u"],
            "results": results,
        }
    ]
    payload = '{"asset_in":"ÉX","amount_in":4.9,"recipient":0,"to":"ann"}'
    transactions_df = table(
        spark,
        "transaction_pool",
        [
            make_call_transaction("t", "swap", payload),
            make_call_transaction("u", "x", "{}"),
        ],
    )
    calls_df = extract_legacy_calls(
        table(spark, "contract_outputs", outputs), transactions_df
    )
    indexer = Indexer(store, Export(spark, sample).rules, FIXED_NOW)
    first_run, second_run = (
        collect_sorted(merge_legacy_calls(indexer, calls_df, scratch)) for _ in range(2)
    )
    assert [row[1:] for row in first_run] == [
        ("swap", "duplicate", 1, True),
        ("swap", "inserted", 1, True),
        ("x", "skipped", 1, True),
    ]
    assert [row[2:] for row in second_run] == [
        ("duplicate", 2, False),
        ("skipped", 1, False),
    ]
    columns = ("indexer_tx_hash", "indexer_log_hash", *store.event_tables["pool_swap"])
    assert collect_sorted(store.read("pool_swap"), *columns) == [
        ("t", None, "éx", "", 4, 9, "ann")
    ]
    registry_rows = collect_sorted(
        store.read(REGISTRY), "contract_id", "discover_event", "block_height"
    )
    assert registry_rows == [("old", "pool_init", 0)]


def test_reconcile_deposits_covers_balance_gap_and_is_idempotent(spark, store):
    deposits = [
        ("real", "ann", 3),
        ("snapshot-ann", "ann", 1),
        ("backfill-1", "ann", 50),
    ]
    deposits += [("real", "bo", 9), ("snapshot-bo", "bo", 1), ("snapshot-di", "di", 1)]
    columns = ("indexer_tx_hash", "recipient", "amount")
    rows = [
        {"indexer_id": row_id, "indexer_block_height": 0, **dict(zip(columns, deposit))}
        for row_id, deposit in enumerate(deposits, start=1)
    ]
    store.load(DEPOSITS, table(spark, "stored_deposits", rows))
    balance_rows = [("ann", 10), ("bo", 9), ("cy", 2)]
    balances_df = make_df(spark, f"account string, balance {AMOUNT_TYPE}", balance_rows)
    for _ in range(2):
        examined_df = reconcile_deposits(
            store, balances_df, "bridge", FIXED_NOW
        ).examined
        assert collect_sorted(examined_df, "account", "gap") == [
            ("ann", 7),
            ("bo", 0),
            ("cy", 2),
        ]
        assert collect_sorted(
            store.read(DEPOSITS), "indexer_id", "amount", "indexer_contract_id"
        ) == [
            (1, 3, None),
            (2, 7, None),
            (4, 9, None),
            (6, 1, None),
            (7, 2, "bridge"),
        ]
