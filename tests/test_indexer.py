"""Indexer tests on synthetic outputs: idempotency, crash recovery, cursors and rule changes."""

import re
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from chainfold.ingest.appending import PARSER_LIMIT_EXCEEDED
from chainfold.ingest.enrich import explode_output_logs, resolve_heights, resolve_times
from chainfold.ingest.indexer import Indexer
from chainfold.repair.rule_change import change_rules
from chainfold.rules import Field, InvalidRules, RuleSet
from chainfold.sources.node import (
    compute_output_sizes,
    filter_outputs_with_logs,
    read_json_outputs,
)
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import QUARANTINE, RAW_LOGS, REGISTRY, Store
from tests.builders import (
    DISCOVERY_LOG,
    FIXED_NOW,
    RULES,
    TICK_RULE,
    node,
    make_output,
    make_pipe_rule,
    collect_sorted,
    make_transfer_log,
)

OUTPUTS = [
    make_output("a", 20, "token", make_transfer_log("", "ann", 5)),
    make_output(
        "b",
        150,
        "token",
        DISCOVERY_LOG,
        make_transfer_log("ann", "bo", "much"),
        "noise",
    ),
    make_output("c", 10, "beacon", "tick|1"),
    make_output("d", 11, "beacon", "tick|2", "tick|2", "tick|3"),
    make_output("d", 11, "beacon", "tick|2", "tick|2", "tick|3"),
    make_output("e", 30, "stranger", "tick|4"),
]


def assert_indexed_once(store: Store) -> None:
    raw_logs = dict(collect_sorted(store.read(RAW_LOGS), "id", "log"))
    assert len(raw_logs) == store.read(RAW_LOGS).count() == 6
    ticks = collect_sorted(store.read("ticks"), "indexer_id", "price", "indexer_log_id")
    assert [(price, raw_logs[log_id]) for _, price, log_id in ticks] == [
        (2, "tick|2"),
        (3, "tick|3"),
    ]
    assert collect_sorted(
        store.read("token_transfer"), "indexer_output_hash", "amount"
    ) == [("a", 5)]
    assert collect_sorted(store.read(QUARANTINE), "tx_hash", "bad_columns") == [
        ("txb", ["amount"])
    ]
    assert collect_sorted(store.read(REGISTRY), "contract_id", "block_height") == [
        ("token", 150)
    ]


def test_logs_are_enriched_with_transaction_height_and_timestamp(spark):
    results = [
        {"logs": ["first", None, "third"]},
        None,
        {"ok": False, "logs": ["no input"]},
    ]
    outputs = [
        {**make_output("o", 50, "c"), "inputs": ["tx-1", "x"], "results": results}
    ]
    outputs += [
        make_output("p", 99, "c", "late"),
        {**make_output("q", 1, "c", "lost"), "contract_id": None},
    ]
    timestamps = ["2026-01-03T00:00:00", "2026-01-02T00:00:00"]
    blocks = [{"block": {"block_number": 40, "timestamp": ts}} for ts in timestamps]
    ranges = [
        (1, 50, "2026-01-01T00:00:00Z"),
        (50, 60, "2026-01-05T00:00:00"),
        (0, 99, "soon"),
    ]
    source = node(spark, outputs, [("tx", 40)] * 2, blocks, ranges)
    logs_df = resolve_heights(explode_output_logs(source.outputs), source.transactions)
    columns = (
        "log",
        "log_pos",
        "tx_hash",
        "block_height",
        "unix_seconds(ts)",
        "time_source",
    )
    epoch_seconds = [datetime(2026, 1, day, tzinfo=UTC).timestamp() for day in (1, 2)]
    assert collect_sorted(resolve_times(logs_df, source, FIXED_NOW), *columns) == [
        ("first", 0, "tx-1", 40, epoch_seconds[1], "block"),
        ("late", 0, "txp", 99, FIXED_NOW.timestamp(), "clock"),
        ("no input", 0, "o", 50, epoch_seconds[0], "range"),
        ("third", 2, "tx-1", 40, epoch_seconds[1], "block"),
    ]


def test_indexing_is_idempotent(spark, store):
    indexer = Indexer(store, RULES, FIXED_NOW)
    first, second = (indexer.index(node(spark, OUTPUTS)) for _ in range(2))
    assert first.events == {"ticks": 2, "token_init": 1, "token_transfer": 1}
    assert (first.contracts, first.logs, first.unmapped, first.rejected) == (1, 6, 1, 1)
    assert (second.contracts, second.logs, second.events) == (0, 0, {})
    assert_indexed_once(store)


@pytest.mark.parametrize("failing", [RAW_LOGS, "ticks", REGISTRY])
def test_poll_recovers_after_interruption(spark, store, monkeypatch, failing):
    append = Store.append

    def append_or_fail(self, table, df):
        if table == failing:
            raise InterruptedError
        append(self, table, df)

    indexer = Indexer(store, RULES, FIXED_NOW)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Store, "append", append_or_fail)
        indexer.poll(node(spark, OUTPUTS))
    indexer.poll(node(spark, OUTPUTS))
    assert_indexed_once(store)


def test_poll_reads_after_cursor_and_index_backfills(spark, store):
    indexer = Indexer(store, RULES, FIXED_NOW)
    indexer.poll(node(spark, [make_output("a", 50, "beacon", "tick|1")]))
    next_source = node(
        spark,
        [
            make_output("b", 50, "beacon", "tick|2"),
            make_output("c", 51, "beacon", "tick|3"),
        ],
    )
    indexer.poll(next_source)
    assert collect_sorted(store.read("ticks"), "indexer_id", "price") == [
        (1, 1),
        (2, 3),
    ]
    indexer.index(next_source)
    assert collect_sorted(store.read("ticks"), "indexer_id", "price") == [
        (1, 1),
        (2, 3),
        (3, 2),
    ]


def test_incremental_poll_scans_only_above_watermark_and_cursors(
    spark, store, tmp_path, settings, monkeypatch, capsys
):
    def poll(*outputs):
        source = node(spark, outputs)
        path = str(tmp_path / "outputs")
        source.outputs.write.parquet(path, mode="append")
        Indexer(store, RULES, FIXED_NOW).poll(
            replace(source, outputs=spark.read.parquet(path))
        )

    poll(
        make_output("a", 50, "beacon", "tick|1"),
        make_output("b", 900, "token", DISCOVERY_LOG),
    )
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    stage = Scratch.stage
    monkeypatch.setattr(
        Scratch, "stage", lambda *args: args[1].explain() or stage(*args)
    )
    pre_discovery_output = make_output("d", 7, "fresh", make_transfer_log("", "ann", 5))
    poll(
        make_output("c", 60, "beacon", "tick|2"),
        pre_discovery_output,
        make_output("e", 901, "fresh", DISCOVERY_LOG),
    )
    capsys.readouterr()
    poll(make_output("f", 902, "beacon", "tick|3"))

    scans = re.findall(r"FileScan parquet .*/outputs\].*", capsys.readouterr().out)
    lower_bounds = [
        re.search(r"GreaterThan\w*\(block_height,(\d+)\)", scan)[1] for scan in scans
    ]
    reads_logs = ["results" in scan for scan in scans]
    assert [*zip(lower_bounds, reads_logs)] == [
        ("901", True),
        ("60", False),
        ("902", True),
    ]
    assert collect_sorted(store.reports.read("polls").filter("poll_no > 1")) == [
        (2, "beacon", False, 50, 60, 1, 1, 901),
        (2, "fresh", True, 0, 901, 2, 2, 901),
        (3, "beacon", False, 60, 902, 1, 1, 902),
    ]


def test_log_exceeding_nesting_limit_is_quarantined(spark, store):
    nested_log = (
        make_transfer_log("", "ann", 5)[:-1]
        + ',"memo":'
        + "[" * 1100
        + "]" * 1100
        + "}"
    )
    Indexer(store, RULES, FIXED_NOW).index(
        node(spark, [make_output("a", 20, "token", DISCOVERY_LOG, nested_log)])
    )
    assert collect_sorted(store.read(QUARANTINE), "log", "bad_columns") == [
        (nested_log, [PARSER_LIMIT_EXCEEDED])
    ]


def test_log_with_very_long_key_is_decoded_or_quarantined(spark, store):
    def make_long_key_log(amount: int, char: str) -> str:
        return make_transfer_log("", "ann", amount)[:-1] + f',"{char * 26_000}":0}}'

    logs = make_long_key_log(
        1, "\N{FULLWIDTH LATIN SMALL LETTER A}"
    ), make_long_key_log(2, "\U0001f701")
    Indexer(store, RULES, FIXED_NOW).index(
        node(spark, [make_output("a", 20, "token", DISCOVERY_LOG, *logs)])
    )
    assert collect_sorted(store.read("token_transfer"), "amount") == [(1,)]
    assert collect_sorted(store.read(QUARANTINE), "log", "bad_columns") == [
        (logs[1], [PARSER_LIMIT_EXCEEDED])
    ]


def test_rule_change_backfills_history_rows_and_column_values(spark, store):
    logs = ("tick|1|on=yes", "tick|2|on=junk", "tick|3", "tock|4")
    source = node(
        spark,
        [make_output("a", 20, "beacon", *logs), make_output("b", 5, "other", "tick|5")],
    )
    old_indexer = Indexer(store, RuleSet([TICK_RULE]), FIXED_NOW)
    old_indexer.index(source)
    with pytest.raises(InvalidRules):
        retyped_rule = replace(TICK_RULE, fields=(Field("price", "string", "1"),))
        change_rules(old_indexer, RuleSet([retyped_rule]), lambda: source)

    rules = RuleSet(
        [
            replace(TICK_RULE, fields=(*TICK_RULE.fields, Field("on", "boolean", "2"))),
            make_pipe_rule("tock", "tocks", address="beacon"),
            replace(TICK_RULE, address="other", from_block_height=None),
        ]
    )
    report = change_rules(old_indexer, rules, lambda: source)
    assert collect_sorted(report) == [("ticks", 3, 1, 1, 4), ("tocks", 0, 1, 0, 1)]
    expected = [(1, True), (2, None), (3, None), (5, None)]
    assert collect_sorted(store.read("ticks"), "price", "`on`") == expected
    rerun_report = change_rules(
        Indexer(store, RuleSet([TICK_RULE]), FIXED_NOW), rules, lambda: source
    )
    assert collect_sorted(rerun_report, "rows_added", "rows_changed") == [
        (0, 0),
        (0, 0),
    ]


def test_malformed_export_lines_are_separated_from_valid_outputs(spark, tmp_path):
    # Both the valid and the malformed lines are synthetic.
    valid_line = '{"id":"a","block_height":9,"contract_id":"c","results":[null,{"logs":["é",null,""]}]}'
    malformed_lines = [
        valid_line[:45],
        valid_line.replace("9", '"nine"'),
        "[]",
        "null",
        valid_line + valid_line,
        valid_line + "}",
    ]
    old_line = valid_line.replace("9", "5")
    no_logs_line = valid_line.replace('"é",null,""', "null")
    (tmp_path / "outputs.jsonl").write_text(
        "\n".join(
            [valid_line, valid_line, old_line, no_logs_line, "", *malformed_lines]
        )
    )
    loaded = read_json_outputs(spark, str(tmp_path))
    assert collect_sorted(loaded.damaged, "line") == sorted(
        (line,) for line in malformed_lines
    )
    sizes_df = compute_output_sizes(filter_outputs_with_logs(loaded.outputs, after=5))
    assert collect_sorted(sizes_df) == [("a", 9, "c", 0, 2, 2, 2)]
