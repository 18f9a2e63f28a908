"""Tests that appends, releases and followers shuffle few rows and columns, even without broadcasts."""

import re
from contextlib import redirect_stdout
from dataclasses import replace
from hashlib import sha256
from io import StringIO

import pytest
from pyarrow.parquet import read_metadata
from pyspark.sql import DataFrameWriter

from chainfold.ingest import appending
from chainfold.ingest.audits import find_rejected_logs
from chainfold.ingest.decoding import Decoder
from chainfold.ingest.events import FROM_START
from chainfold.ingest.indexer import Indexer
from chainfold.jobs.repair import replay_raw_logs
from chainfold.operators.bitmaps import apply_bloom_filter
from chainfold.repair import release
from chainfold.repair.replay import replay
from chainfold.rules import Field, RuleSet
from chainfold.sources.export import Export
from chainfold.sources.node import ParquetSource
from chainfold.storage.store import QUARANTINE, RAW_LOGS
from chainfold.streaming.followers import TableFollower
from tests.builders import (
    FIXED_NOW,
    RULES,
    TICK_RULE,
    make_df,
    node,
    make_output,
    make_pipe_rule,
    make_raw_log,
    collect_sorted,
    table,
)


@pytest.fixture
def shuffles(settings, monkeypatch) -> list[tuple[set[str], str]]:
    """Record the columns and partitioning of each shuffle in every Parquet write."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    exchanges, parquet = [], DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs) -> None:
        with redirect_stdout(StringIO()) as plan:
            writer._df.explain("formatted")
        for columns, partitioning in re.findall(
            r"\) Exchange\n(.*)\n(.*)", plan.getvalue()
        ):
            exchanges.append((set(re.findall(r"(\w+)#", columns)), partitioning))
        parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return exchanges


def test_replay_assigns_event_ids_without_shuffling_values(
    spark, store, scratch, shuffles
):
    def hash_tick_log(price: int) -> str:
        return sha256(f"20:tx:tick|{price}".encode()).hexdigest()

    prices = [n * n % 701 for n in range(600)]
    logs = [
        make_raw_log(n, 20, "beacon", f"tick|{price}", "tx")
        for n, price in enumerate(prices)
    ]
    logs += [make_raw_log(n, 20, "beacon", "tick|1e99", "tx") for n in (600, 601)]
    hashes = [hash_tick_log(4), hash_tick_log(9).upper(), hash_tick_log(100), None]
    stored_events = [
        (event_id, 20, log_hash) for event_id, log_hash in enumerate(hashes, 1)
    ]
    schema = "indexer_id bigint, indexer_block_height bigint, indexer_log_hash string"
    store.load("ticks", make_df(spark, schema, stored_events))

    raw_logs_df = table(spark, RAW_LOGS, logs[::-1] + logs[::7])
    result = replay(store, RULES, scratch, raw_logs=raw_logs_df)
    missing_prices = [price for price in dict.fromkeys(prices) if price not in (4, 100)]
    assert collect_sorted(store.read_ids("ticks", 5), "indexer_id", "price") == [
        *enumerate(missing_prices, 5)
    ]
    assert collect_sorted(result.inserted, "log_id") == [
        (prices.index(price),) for price in missing_prices
    ]
    assert collect_sorted(store.read(QUARANTINE), "log_id") == [(600,), (601,)]
    assert shuffles and not [
        columns
        for columns, partitioning in shuffles
        if "_number0" in columns and "position" not in partitioning
    ]


def test_follower_copies_envelopes_compressed_without_shuffle(
    spark, store, tmp_path, shuffles
):
    Indexer(store, RULES, FIXED_NOW).index(
        node(spark, [make_output("a", 20, "beacon", "tick|1", "tick|2")])
    )
    store.read("ticks").createOrReplaceTempView("followed_ticks")
    shuffles.clear()
    fetched_df = TableFollower(spark, str(tmp_path / "follower")).fetch(
        ["followed_ticks"]
    )
    spark.catalog.dropTempView("followed_ticks")
    assert collect_sorted(fetched_df, "indexer_id") == [(1,), (2,)]
    assert not shuffles
    file_metadata = [read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {
        meta.row_group(0).column(0).compression
        for meta in file_metadata
        if meta.num_rows
    } == {"ZSTD"}


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("id", "concat('tx', id) AS name")
    keys_df = df.filter("id % 50 = 0").selectExpr("int(id) AS id", "name")
    filtered_df = apply_bloom_filter(df, keys_df, ["id", "name"], 1000)
    assert filtered_df.columns == df.columns
    assert filtered_df.filter("id % 50 = 0").count() == 1000
    assert filtered_df.count() < 4000
    assert apply_bloom_filter(df, keys_df.filter("false"), ["id"], 0).isEmpty()


def test_poll_does_not_shuffle_stored_log_text(spark, store, shuffles):
    stored_logs = [
        make_raw_log(1, 20, "beacon", "tick|1", "txa"),
        make_raw_log(2, 20, "beacon", "ick|2", "txat"),
    ]
    store.load(RAW_LOGS, table(spark, RAW_LOGS, stored_logs))
    source = node(
        spark, [make_output("a", 30, "beacon", "tick|1", "tick|2")], [("txa", 20)]
    )
    assert Indexer(store, RULES, FIXED_NOW).poll(source).logs == 1
    assert collect_sorted(store.read("ticks"), "price", "indexer_log_id") == [
        (1, 1),
        (2, 4),
    ]
    stored_log_shuffles = [columns for columns, _ in shuffles if "stored_id" in columns]
    assert stored_log_shuffles and not [
        columns for columns in stored_log_shuffles if "log" in columns
    ]


def test_quarantine_release_prefilters_logs_before_join(
    spark, store, scratch, monkeypatch, shuffles
):
    matching, join_inputs = release.matching, []
    monkeypatch.setattr(
        release,
        "matching",
        lambda *args: join_inputs.append(args[0]) or matching(*args),
    )
    logs = [
        make_raw_log(n, 20, "beacon", "tick|1" if n % 100 else "tick|1e99")
        for n in range(1, 301)
    ]
    store.load(RAW_LOGS, table(spark, RAW_LOGS, logs))
    replay(store, RULES, scratch)
    string_rules = RuleSet(
        [
            make_pipe_rule(
                "tick", "notes", Field("note", "string", "1"), address="beacon"
            )
        ]
    )
    outcomes_df = release.release_quarantine(store, string_rules, scratch)
    assert collect_sorted(outcomes_df, "log_id", "outcome") == [
        (n, "released") for n in (100, 200, 300)
    ]
    assert join_inputs[0].count() < 30
    assert not [columns for columns, _ in shuffles if {"log", "_mask"} <= columns]


def test_find_rejected_logs_can_filter_to_logs_before_start_height(spark):
    logs_df = table(
        spark, RAW_LOGS, [make_raw_log(n, n, "beacon", "tick|1e99") for n in (9, 10)]
    )
    assert collect_sorted(find_rejected_logs(logs_df, RULES, None), "log_id") == [
        (9,),
        (10,),
    ]
    assert collect_sorted(
        find_rejected_logs(logs_df, RULES, None, f"NOT {FROM_START}"), "log_id"
    ) == [(9,)]


def test_id_lookup_joins_only_duplicate_logs_in_batch(spark, store, monkeypatch):
    lookup, join_row_counts = appending.lookup, []

    def spy_lookup(df, lookup_df, keys, *args):
        if keys == ["ordinal"]:
            join_row_counts.append(df.count())
        return lookup(df, lookup_df, keys, *args)

    monkeypatch.setattr(appending, "lookup", spy_lookup)
    log_id_by_price = {63: 1, 64: 2, 130: 3}
    stored_logs = [
        make_raw_log(log_id, 20, "beacon", f"tick|{n}", "txa")
        for n, log_id in log_id_by_price.items()
    ]
    store.load(RAW_LOGS, table(spark, RAW_LOGS, stored_logs))
    tick_output = make_output("a", 20, "beacon", *(f"tick|{n}" for n in range(1, 201)))
    assert (
        Indexer(store, RULES, FIXED_NOW).index(node(spark, [tick_output])).logs == 197
    )
    expected = [(n, log_id_by_price.get(n, n + 3)) for n in range(1, 201)]
    assert collect_sorted(store.read("ticks"), "price", "indexer_log_id") == expected
    assert join_row_counts == [3]


def test_replay_job_repartitions_logs_once(spark, empty_export, monkeypatch, shuffles):
    spread = Export.spread
    monkeypatch.setattr(
        Export, "spread", lambda export, name: spread(export, name, above=0)
    )
    assert replay_raw_logs(spark, empty_export).isEmpty()
    log_partitionings = " ".join(
        partitioning for columns, partitioning in shuffles if "log" in columns
    )
    assert re.findall("RoundRobin|rangepartitioning", log_partitionings) == [
        "rangepartitioning"
    ]


def test_timestamp_lookup_for_few_blocks_does_not_shuffle_logs(
    spark, store, settings, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    ranges = [(start, start + 40, "2026-01-01T00:00:00") for start in range(200)]
    blocks = [{"block": {"block_number": 21, "timestamp": "2027-01-01T00:00:00"}}]
    source = node(
        spark, [make_output("a", 20, "beacon", "tick|1")], blocks=blocks, ranges=ranges
    )
    Indexer(store, RULES, FIXED_NOW).index(source)
    assert collect_sorted(store.read(RAW_LOGS), "year(ts)") == [(2026,)]
    height_shuffles = [
        columns
        for columns, partitioning in shuffles
        if "hashpartitioning(block_height" in partitioning
    ]
    assert height_shuffles and not [
        columns for columns in height_shuffles if "log" in columns
    ]


def test_large_batch_resolves_heights_without_shuffling_all_transactions(
    spark, store, tmp_path, shuffles
):
    path = str(tmp_path / "transactions")
    transactions_df = spark.range(3000).selectExpr(
        "'tx' || id AS id", "nullif(id % 50, 0) anchr_height"
    )
    transactions_df.union(transactions_df.limit(20)).write.parquet(path)
    files = ParquetSource(spark.read.parquet(path), path)

    def index_batch(output_ids: range) -> None:
        source = node(
            spark, [make_output(str(n), 90, "beacon", f"tick|{n}") for n in output_ids]
        )
        source = replace(source, transactions=files.rows, transaction_files=files)
        Indexer(store, RULES, FIXED_NOW).index_arrivals(source.outputs, source)

    index_batch(range(0, 3300, 5))
    assert shuffles and not [columns for columns, _ in shuffles if "_place" in columns]
    index_batch(range(1, 3))
    assert [columns for columns, _ in shuffles if "_place" in columns]
    expected_heights = {
        f"tx{n}": n < 3000 and n % 50 or 90 for n in (1, 2, *range(0, 3300, 5))
    }
    assert collect_sorted(store.read(RAW_LOGS), "tx_hash", "block_height") == sorted(
        expected_heights.items()
    )


def test_batch_tracking_does_not_shuffle_call_results(spark, store, shuffles):
    results = [None, {"ret": "unused"}, {"ret": "unused", "logs": [None, "tick|1"]}]
    multi_call_output = {
        **make_output("a", 20, "beacon"),
        "inputs": ["x", "y", "z"],
        "results": results,
    }
    source = node(
        spark,
        [
            multi_call_output,
            {**make_output("b", 21, "beacon"), "inputs": None, "results": None},
        ],
    )
    Indexer(store, RULES, FIXED_NOW).index_arrivals(source.outputs, source)
    assert shuffles and not [
        columns
        for columns, partitioning in shuffles
        if "results" in columns and "contract_id" in partitioning
    ]
    assert collect_sorted(store.read(RAW_LOGS), "tx_hash", "log") == [("z", "tick|1")]


def test_rule_change_decodes_stored_logs_once(spark, store, scratch, monkeypatch):
    logs = [
        (5, "tick|1|a"),
        (20, "tick|2|b"),
        (20, "tick|2|b"),
        (5, "tock|3"),
        (20, "tock|4"),
    ]
    logs += [(5, "tock|5"), (20, "tock|6"), (5, "tock|1e99"), (20, "tock|1e99")]
    rows = [
        make_raw_log(n, height, "beacon", log, "tx")
        for n, (height, log) in enumerate(logs, 1)
    ]
    store.load(RAW_LOGS, table(spark, RAW_LOGS, rows))
    old_rules = RuleSet([replace(TICK_RULE, from_block_height=1)])
    indexer = Indexer(store, old_rules, FIXED_NOW)
    source = node(spark, [])
    indexer.finish_switch(lambda: source)
    replay(store, old_rules, scratch)

    decode_calls, decode = [], Decoder.decode
    monkeypatch.setattr(
        Decoder,
        "decode",
        lambda *args: decode_calls.append(args[0].tables) or decode(*args),
    )
    extended_rule = replace(
        TICK_RULE, fields=(*TICK_RULE.fields, Field("note", "string", "2"))
    )
    indexer.use_rules(
        RuleSet(
            [extended_rule, replace(TICK_RULE, log_type="tock", event_table="tocks")]
        )
    )
    steps = indexer.finish_switch(lambda: source)
    assert steps == {"values": {"ticks": 2}, "logs": {"tocks": 2}, "history": {}}
    # Below the new start height, existing rows are updated but no new rows are inserted.
    assert collect_sorted(store.read("ticks"), "indexer_id", "price", "note") == [
        (1, 1, "a"),
        (2, 2, "b"),
    ]
    assert collect_sorted(store.read("tocks"), "indexer_id", "price") == [
        (1, 4),
        (2, 6),
    ]
    assert collect_sorted(store.read(QUARANTINE), "log_id") == [(9,)]
    assert decode_calls == [["ticks", "tocks"]]
