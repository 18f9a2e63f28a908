"""Tests for routing and decoding individual logs. All logs are synthetic."""

from dataclasses import replace
from decimal import Decimal

from chainfold.functions.sql import quoted
from chainfold.ingest.decoding import Decoder
from chainfold.ingest.events import prepare_stored_logs, with_event_ids
from chainfold.ingest.profiling import profile_layouts
from chainfold.plans.events import LogEvents
from chainfold.rules import Field, Rule, RuleSet
from tests.builders import (
    RULES,
    make_df,
    make_pipe_rule,
    make_raw_log,
    collect_sorted,
    table,
    make_transfer_log,
)


def make_stored_logs(spark, rules: RuleSet, texts, registry_df=None):
    rows = [
        make_raw_log(log_id, 1000, "c", text, "0xabc")
        for log_id, text in enumerate(texts)
    ]
    return prepare_stored_logs(table(spark, "contract_logs", rows), rules, registry_df)


def decode(spark, rule: Rule, *texts: str) -> list:
    """Return each log's decoded values, its invalid column names if any, or None if unmapped."""
    rules = RuleSet([replace(rule, address="c")])
    decoder = Decoder(rules)
    column_exprs = (
        f"{expr} AS {quoted(name)}"
        for name, expr in decoder.columns(rule.event_table).items()
    )
    decoded_df = decoder.decode(decoder.route(make_stored_logs(spark, rules, texts)))
    rows = collect_sorted(
        decoded_df, "log_id", "event_table", decoder.bad_columns(), *column_exprs
    )
    return [
        event_table and (bad_columns or tuple(values))
        for _, event_table, bad_columns, *values in rows
    ]


def test_json_paths(spark):
    fields = (
        Field("id", "bigint", "$.attributes.id"),
        Field("from", "string", "$.attributes.from"),
        Field("intact", "boolean", "$.crate.lid.seal.intact"),
    )
    assert decode(
        spark,
        Rule("cargo", "shipped", fields),
        '{"type":"cargo","attributes":{"id":815,"from":"quay"}}',
        '{"crate":{"lid":{"seal":{"intact":true}}},"type":"\\u0063argo"}',
        '{"type":"cargo","attributes":"text","crate":[{"lid":1}]}',
        '{"type":"cargo","attributes":{"id":" 7 ","from":{"b":1.0,"a":[null]}}}',
        '{"type":"cargo","attributes":{"id":1.5},"crate":{"lid":{"seal":{"intact":""}}}}',
        '{"type":"CARGO"}',
        "cargo, in plain words",
    ) == [
        (815, "quay", None),
        (None, None, True),
        (None, None, None),
        (7, '{"a":[null],"b":1.0}', None),
        ["id", "intact"],
        None,
        None,
    ]


def test_log_type_must_be_a_string(spark):
    assert decode(spark, Rule("1", "ones"), '{"type":"1"}', '{"type":1}') == [(), None]


def test_token_positions(spark):
    fields = (
        Field("id", "numeric", "1"),
        Field("by", "string", "2"),
        Field("on", "bool", "3"),
    )
    assert decode(
        spark,
        make_pipe_rule("m", "moves", *fields),
        "m|815|quay|True",
        "\tm |id=60.125|\xa0by=a=b\n|on=yes",
        "m|n= 5||",
        "m|plenty",
        "m|1e40",
        "m",
        "mm|1",
    ) == [
        (815, "quay", True),
        (Decimal("60.125"), "a=b", False),
        (0, "", False),
        (0, None, None),
        ["id"],
        (None, None, None),
        None,
    ]


def test_default_delimiter_is_space_for_log_type_and_whitespace_for_tokens(spark):
    rule = Rule(
        "haul", "hauls", (Field("n", "numeric", "1"), Field("s", "string", "2")), "csv"
    )
    assert decode(spark, rule, "haul   64\tx", "haul\t1", " haul 1") == [
        (64, "x"),
        None,
        None,
    ]


def test_delimiters_are_literal(spark):
    rule = Rule("a", "dotted", (Field("s", "string", "1"),), "csv", ".*", "\\E")
    assert decode(spark, rule, "a.*k\\Ev.w.*z") == [("v.w",)]


def test_layouts_are_chosen_by_token_count(spark):
    fields = (
        Field("total", "numeric", "1", 3),
        Field("asset", "string", "1", 4),
        Field("total", "numeric", "2", 4),
        Field("kind", "string", "0"),
    )
    logs = ("fee|sum=5|cut=1", "fee|in=x|sum=70|cut=2", "fee|x")
    expected = [(5, None, "fee"), (70, "x", "fee"), (None, None, "fee")]
    assert decode(spark, make_pipe_rule("fee", "fees", *fields), *logs) == expected


def test_first_matching_rule_applies_even_if_its_table_is_not_selected(spark):
    rules = RuleSet(
        [
            Rule("a", "never", parse_mode="xml", address="c", from_block_height=5),
            make_pipe_rule("a", "by_template", discover_event="announced"),
            make_pipe_rule("a", "shadowed", address="c"),
            make_pipe_rule("b", "by_address", address="c"),
            make_pipe_rule("b", "shadowed", address="c"),
        ]
    )
    registry_df = table(spark, "discovered_contracts", [(1, "c", "announced")])
    logs_df = make_stored_logs(spark, rules, ["a|", "b|"], registry_df)
    routed_rows = collect_sorted(
        Decoder(rules).route(logs_df), "log_id", "event_table", "start_height"
    )
    assert routed_rows == [(0, "by_template", 5), (1, "by_address", 5)]
    assert Decoder(rules, ["shadowed"]).select(logs_df).isEmpty()


def test_event_hash_includes_height_transaction_and_text(spark):
    rules = RuleSet([Rule("x", "xs", address="c")])
    decoder = Decoder(rules)
    decoded_df = decoder.decode(
        decoder.route(make_stored_logs(spark, rules, ['{"id":1}']))
    )
    expected = "ed4be16cb28738e4b0000b9874b18b0232dd12d33f24bdc89ac417b79723360b"
    assert collect_sorted(decoded_df, "event_hash") == [(expected,)]


def test_events_are_deduplicated_to_lowest_id_and_filtered_by_start_height(spark):
    duplicate_log = make_transfer_log("", "a", 5)
    rows = [
        make_raw_log(9, 20, "t1", duplicate_log, "tx"),
        make_raw_log(3, 20, "t2", duplicate_log, "tx"),
    ]
    rows += [make_raw_log(1, 20, "unregistered", duplicate_log, "tx")]
    rows += [
        make_raw_log(4, 9, "beacon", "tick|1"),
        make_raw_log(5, 10, "beacon", "tick|2"),
    ]
    contracts = [(1, "t1", "init_token"), (2, "t2", "init_token")]
    events_df = LogEvents(
        table(spark, "contract_logs", rows),
        RULES,
        lambda: table(spark, "discovered_contracts", contracts),
    ).stack("token_transfer", "ticks")
    expected = [(3, "t2", 5, None), (5, "beacon", None, 2)]
    assert (
        collect_sorted(events_df, "log_id", "contract_id", "amount", "price")
        == expected
    )


def test_field_name_can_match_metadata_column(spark):
    rules = RuleSet(
        [make_pipe_rule("m", "moves", Field("ts", "bigint", "1"), address="c")]
    )
    logs_df = table(spark, "contract_logs", [make_raw_log(1, 1, "c", "m|ts=17")])
    assert collect_sorted(
        LogEvents(logs_df, rules, lambda: None).stack("moves"), "data_ts"
    ) == [(17,)]


def test_event_ids_continue_per_table_across_batches(spark, scratch):
    rows = [(7 * i, "ab"[i % 3 > 0]) for i in range(20)]
    events_df = make_df(spark, "log_id bigint, event_table string", rows)
    first_batch_df = with_event_ids(events_df.filter("log_id < 50"), scratch)
    last_ids = dict(first_batch_df.groupBy("event_table").max("indexer_id").collect())
    second_batch_df = with_event_ids(
        events_df.filter("log_id >= 50"), scratch, last_ids
    )
    assert collect_sorted(first_batch_df.union(second_batch_df)) == collect_sorted(
        with_event_ids(events_df, scratch)
    )


def test_profile_reports_observed_and_mapped_fields(spark):
    nested_log = '{"type":"transfer","amount":" 1e3","to":null,"m":{"a.b":1,"":2,"e":{},"x":{"y":[1]}}}'
    texts = [
        nested_log,
        "tick| p= 5 |q",
        " tock |",
        '{"type":"bare"}',
        '{"type":7,"a":"|"}',
        "words",
    ]
    logs = [
        make_raw_log(n, 10 * n, "beacon", text) for n, text in enumerate(texts, start=1)
    ]
    registry_df = table(spark, "discovered_contracts", [(1, "beacon", "init_token")])
    profile_df = profile_layouts(
        table(spark, "contract_logs", logs), RULES, registry_df
    )
    assert collect_sorted(profile_df.drop("contract_id")) == [
        ("csv", "tick", 3, "1", 1, 1, 1, 20, 20),
        ("csv", "tick", 3, "2", 1, 0, 0, 20, 20),
        ("csv", "tock", 2, "1", 1, 0, 0, 30, 30),
        ("json", "bare", None, None, 1, 0, 0, 40, 40),
        ("json", "transfer", None, "$.amount", 1, 1, 1, 10, 10),
        ("json", "transfer", None, "$.m.x.y", 1, 0, 0, 10, 10),
        ("json", "transfer", None, "$.to", 1, 0, 1, 10, 10),
        ("other", None, None, None, 2, 0, 0, 50, 60),
    ]
