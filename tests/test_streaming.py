"""Tests for streaming with late data, duplicates, restarts and batches that fail after writing."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from chainfold.ingest.appending import NewEvents
from chainfold.ingest.indexer import Indexer
from chainfold.repair.rule_change import change_rules
from chainfold.rules import Field, InvalidRules, RuleSet
from chainfold.session import STATE_STORE_SETTINGS, clone_session
from chainfold.sources.export import Export
from chainfold.storage.results import Results
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import RAW_LOGS, REGISTRY, Store
from chainfold.streaming import live
from chainfold.streaming.frames import FRAME_FAULTS_TABLE, stream_frames
from chainfold.streaming.outputs import stream_outputs
from chainfold.streaming.subscriptions import Subscription
from tests.builders import (
    DISCOVERY_LOG,
    FIXED_NOW,
    RULES,
    TICK_RULE,
    make_df,
    make_json_log,
    node,
    make_output,
    make_pipe_rule,
    make_raw_log,
    collect_sorted,
    table,
    make_transfer_log,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to an input table and returns the table as a stream."""

    def append_and_stream(table_name: str, *rows):
        path = str(tmp_path / f"{table_name}.parquet")
        table(spark, table_name, rows).coalesce(1).write.parquet(path, mode="append")
        return Export(spark, str(tmp_path)).stream(table_name)

    return append_and_stream


def fail_after(monkeypatch, target_class: type, method_name: str, run_stream) -> None:
    """Run a stream with a failure injected right after the given method completes."""
    original_method = getattr(target_class, method_name)

    def call_and_fail(*args, **kwargs):
        original_method(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(target_class, method_name, call_and_fail)
        run_stream()


def test_late_discovery_event_backfills_contract_history(
    spark, store, arrive, tmp_path, monkeypatch
):
    indexer = Indexer(store, RULES, FIXED_NOW)

    def read_node():
        outputs_df = Export(spark, str(tmp_path)).table("contract_outputs")
        return replace(node(spark, []), outputs=outputs_df)

    def run_stream(*outputs):
        stream_df = arrive("contract_outputs", *outputs)
        stream_outputs(
            stream_df, indexer, read_node, str(tmp_path / "progress")
        ).awaitTermination()

    tick_output = make_output("a", 500, "beacon", "tick|1")
    run_stream(
        tick_output, make_output("b", 20, "token", make_transfer_log("", "ann", 5))
    )
    assert store.read("token_transfer").isEmpty()
    discovery_output = make_output("c", 30, "token", DISCOVERY_LOG)
    fail_after(monkeypatch, NewEvents, "append", lambda: run_stream(discovery_output))
    fail_after(monkeypatch, Indexer, "index_arrivals", run_stream)
    run_stream(tick_output, make_output("late", 11, "beacon", "tick|2"))
    assert collect_sorted(store.read(RAW_LOGS), "output_id") == [
        ("a",),
        ("b",),
        ("c",),
        ("late",),
    ]
    assert collect_sorted(store.read("token_transfer"), "to_addr") == [("ann",)]
    assert collect_sorted(store.read("ticks"), "price") == [(1,), (2,)]
    assert collect_sorted(store.read(REGISTRY), "contract_id") == [("token",)]


def make_log_frame(log, **overrides) -> str:
    event = {"blockHeight": 10, "txHash": "t", "contractAddress": "beacon", "log": log}
    event |= {"timestamp": "2026-01-01T00:00:00", **overrides}
    return json.dumps({"type": "data", "payload": {"data": {"logs": event}}})


def test_frames_are_deduplicated_and_faults_reported(
    spark, store, arrive, tmp_path, monkeypatch
):
    indexer = Indexer(store, RULES, FIXED_NOW)

    def run_stream(*frames):
        stream_df = arrive("pushed_frames", *frames)
        stream_frames(stream_df, indexer, str(tmp_path / "progress")).awaitTermination()

    # These frames are synthetic, and some are deliberately malformed.
    first_batch = [
        make_log_frame("tick|1"),
        make_log_frame("tick|1"),
        '{"type":"ka"}',
        '{"type":"error"}',
        '{"ty',
    ]
    first_batch += [
        make_log_frame("tick|2", blockHeight="10"),
        make_log_frame("tick|3", blockHeight=9),
    ]
    first_batch += ['{"type":"data"}']
    fail_after(
        monkeypatch, Scratch, "__exit__", lambda: run_stream(*enumerate(first_batch))
    )
    run_stream((20, make_log_frame("tick|1")), (21, make_log_frame(None, txHash=None)))
    expected = [(0, "t", "tick|1"), (21, "", "")]
    assert (
        collect_sorted(store.read(RAW_LOGS), "frame_no", "tx_hash", "log") == expected
    )
    assert collect_sorted(store.read("ticks"), "price") == [(1,)]
    faults = collect_sorted(store.reports.read(FRAME_FAULTS_TABLE), "frame_no", "kind")
    assert faults == [(3, "error"), (4, "unreadable"), (5, "unreadable")]


def test_failed_poll_commits_nothing_and_retry_after_newer_frame_skips_no_logs(
    spark, store, arrive, tmp_path, monkeypatch
):
    indexer = Indexer(store, RULES, FIXED_NOW)
    original_append = Store.append
    tick_output = make_output("a", 20, "beacon", "tick|1", "tick|2")
    source = node(
        spark,
        [
            tick_output,
            make_output(
                "b", 30, "token", DISCOVERY_LOG, make_transfer_log("", "ann", 5)
            ),
        ],
    )

    def append_raw_logs_or_fail(self, name, df):
        if name != RAW_LOGS:
            raise InterruptedError
        original_append(self, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "append", append_raw_logs_or_fail)
        indexer.poll(source)
    assert store.read(RAW_LOGS).isEmpty()
    frames_df = arrive("pushed_frames", (1, make_log_frame("tick|3", blockHeight=99)))
    stream_frames(frames_df, indexer, str(tmp_path / "progress")).awaitTermination()
    assert collect_sorted(store.read("ticks"), "price") == [(3,)]
    indexer.poll(source)
    assert collect_sorted(store.read("ticks"), "price") == [(1,), (2,), (3,)]
    assert collect_sorted(store.read("token_transfer"), "amount") == [(5,)]
    assert collect_sorted(store.read(RAW_LOGS), "id") == [(1,), (2,), (3,), (4,), (5,)]


def test_running_stream_applies_rule_changes(spark, store, arrive, tmp_path):
    indexer = Indexer(store, RuleSet([TICK_RULE]), FIXED_NOW)

    def read_node():
        outputs_df = Export(spark, str(tmp_path)).table("contract_outputs")
        return replace(node(spark, []), outputs=outputs_df)

    stream_df = arrive(
        "contract_outputs", make_output("a", 20, "beacon", "tick|1", "tock")
    )
    query = stream_outputs(
        stream_df, indexer, read_node, str(tmp_path / "progress"), "0 seconds"
    )
    try:
        query.processAllAvailable()
        with pytest.raises(InvalidRules):
            incompatible_rule = replace(
                TICK_RULE, fields=(Field("price", "string", "1"),)
            )
            change_rules(indexer, RuleSet([incompatible_rule]), read_node)
        change_rules(
            indexer,
            RuleSet([make_pipe_rule("tock", "tocks", address="beacon")]),
            read_node,
        )
        arrive("contract_outputs", make_output("b", 21, "beacon", "tick|2", "tock"))
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(store.read("tocks"), "indexer_output_hash") == [
        ("a",),
        ("b",),
    ]
    assert collect_sorted(store.read("ticks"), "price") == [(1,)]


def test_subscription_delivers_each_row_exactly_once(
    spark, store, tmp_path, monkeypatch
):
    store.ensure_tables({"notes": {}})

    def run_subscription(*ids):
        notes_df = make_df(
            spark,
            "indexer_id bigint, indexer_block_height bigint",
            [(row_id, 1) for row_id in ids],
        )
        store.append("notes", notes_df)
        subscription = Subscription(
            spark, str(tmp_path / "outbox"), after=1, batch_size=2
        )
        subscription.follow_table(store, "notes").awaitTermination()
        return subscription

    fail_after(monkeypatch, Results, "commit", lambda: run_subscription(7, 1, 3, 4))
    store.compact("notes")
    subscription = run_subscription(20, 9)
    columns = ("indexer_id", "delivery_no", "batch_no", "next_cursor")
    expected = [(3, 1, 1, 4), (4, 2, 1, 4), (7, 3, 2, 7), (9, 4, 3, 20), (20, 5, 3, 20)]
    assert collect_sorted(subscription.deliveries(), *columns) == expected
    assert subscription.cursor == 20


def test_new_subscription_reflects_prior_updates_and_deletes(spark, store, tmp_path):
    schema = "indexer_id bigint, indexer_block_height bigint, note string"
    store.load(
        "notes",
        make_df(spark, schema, [(1, 5, "stale"), (2, 5, "gone"), (3, 500, "kept")]),
    )
    stale_df = store.read("notes").filter("indexer_id < 3")
    updates_df = stale_df.selectExpr("* EXCEPT (note)", "'fresh' AS note")
    store.update("notes", updates_df, delete_if="indexer_id = 2")
    subscription = Subscription(spark, str(tmp_path / "outbox"))
    subscription.follow_table(store, "notes").awaitTermination()
    assert collect_sorted(subscription.deliveries(), "indexer_id", "note") == [
        (1, "fresh"),
        (3, "kept"),
    ]


@pytest.fixture
def tokens(spark):
    contracts = [(1, "t1", "init_token"), (2, "t2", "init_token")]
    return lambda: table(spark, "discovered_contracts", contracts)


def test_live_balance_is_removed_at_zero_and_restored_on_credit(
    spark, arrive, tokens, tmp_path, monkeypatch
):
    view_dir = str(tmp_path / "view")
    view = live.LiveView(
        spark, view_dir, live.TOKEN_BALANCES, RULES, tokens, compact_after=1
    )
    assert view.read().isEmpty()

    def run_stream(*logs):
        view.catch_up(arrive(RAW_LOGS, *logs))
        return collect_sorted(view.read())

    mint_log = make_transfer_log("", "ann", 5)
    assert run_stream(make_raw_log(1, 10, "t1", mint_log, "tx")) == [("t1", "ann", 5)]
    second_batch = make_raw_log(2, 10, "t2", mint_log, "tx"), make_raw_log(
        3, 11, "t1", make_transfer_log("ann", "bo", 5)
    )
    fail_after(monkeypatch, Store, "append", lambda: run_stream(*second_batch))
    fail_after(monkeypatch, Results, "commit", run_stream)
    assert run_stream() == [("t1", "bo", 5)]
    late_log = make_raw_log(4, 1, "t1", make_transfer_log("bo", "ann", 2))
    assert run_stream(late_log) == [("t1", "ann", 2), ("t1", "bo", 3)]


def test_late_approval_does_not_overwrite_newer_approval(
    spark, arrive, tokens, sample, tmp_path
):
    rules = Export(spark, sample).rules
    view = live.LiveView(
        spark, str(tmp_path / "view"), live.TOKEN_ALLOWANCES, rules, tokens
    )
    queries = view.follow(arrive(RAW_LOGS), interval="100 milliseconds")
    try:
        for log_id, height in enumerate([50, 40]):
            arrive(
                RAW_LOGS,
                make_raw_log(
                    log_id, height, "t1", make_json_log("approval", amount=height)
                ),
            )
            for query in queries:
                query.processAllAvailable()
            assert collect_sorted(view.read()) == [("t1", None, None, 50, 50)]
    finally:
        for query in queries:
            query.stop()


def test_out_of_order_sale_is_applied_when_listing_arrives(
    spark, arrive, tokens, sample, tmp_path
):
    rules = Export(spark, sample).rules
    view = live.LiveView(
        spark, str(tmp_path / "view"), live.MARKET_LISTINGS, rules, tokens
    )
    logs = [
        make_json_log("bought", listingId=1, amount=2),
        make_json_log("listed", listingId=1, amount=5),
    ]
    for log_id, (log, expected) in enumerate(zip(logs, [[], [(1, 3, True)]])):
        view.catch_up(
            arrive(
                RAW_LOGS,
                make_raw_log(log_id, 9_000_000, rules.address_of("market"), log),
            )
        )
        assert collect_sorted(view.read(), "listing_id", "amount", "active") == expected


def test_live_balances_survive_overflow_and_use_rocksdb_on_any_session(
    spark, arrive, tokens, tmp_path
):
    provider_key, rocksdb_provider = next(iter(STATE_STORE_SETTINGS.items()))
    hdfs_session = clone_session(
        spark, {provider_key: rocksdb_provider.replace("RocksDB", "HDFSBacked")}
    )
    view = live.LiveView(
        hdfs_session, str(tmp_path / "view"), live.TOKEN_BALANCES, RULES, tokens
    )
    mint_log = make_transfer_log("", "ann", 9 * 10**31)
    burn_log = make_transfer_log("ann", "", 9 * 10**31)
    batches = [
        [("t1", mint_log), ("t1", mint_log), ("t2", make_transfer_log("", "bo", 1))],
        [("t1", burn_log)],
    ]
    for first_id, logs, expected_balance in zip((0, 10), batches, (None, 9 * 10**31)):
        view.catch_up(
            arrive(
                RAW_LOGS,
                *(
                    make_raw_log(log_id, 5, *log)
                    for log_id, log in enumerate(logs, first_id)
                ),
            )
        )
        assert collect_sorted(view.read()) == [
            ("t1", "ann", expected_balance),
            ("t2", "bo", 1),
        ]
    assert any(tmp_path.glob("view/_progress/fold/state/**/*.changelog"))


def test_live_reserves_include_swap_received_before_pool_init(
    spark, arrive, sample, tmp_path
):
    def read_pool_registry():
        return table(spark, "discovered_contracts", [(1, "pool", "pool_init")])

    rules = Export(spark, sample).rules
    view = live.LiveView(
        spark, str(tmp_path / "view"), live.POOL_LIQUIDITY, rules, read_pool_registry
    )
    logs = ["add_liq|ann|1000|2000|100", "swap|x|y|50|90|bo", "pool_init|x|y|30"]
    logs = [
        make_raw_log(log_id, 9_000_000, "pool", log) for log_id, log in enumerate(logs)
    ]
    for batch, expected_reserves in (
        (logs[:2], (1000, 2000)),
        (logs[2:], (1050, 1910)),
    ):
        view.catch_up(arrive(RAW_LOGS, *batch))
        assert collect_sorted(view.read()) == [("pool", *expected_reserves, 100)]
