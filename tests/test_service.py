"""Tests for the service and CLI against a synthetic export."""

import time
from dataclasses import replace

import pytest

from chainfold.cli import main
from chainfold.plans.user_views import InvalidView, define_views
from chainfold.repair.release import release_quarantine
from chainfold.repair.replay import replay
from chainfold.rules import Field, InvalidRules, RuleSet
from chainfold.service import Service, Settings
from chainfold.session import clone_session
from chainfold.storage.files import StateFile
from chainfold.storage.results import Results
from chainfold.storage.store import RAW_LOGS, REGISTRY, Store
from chainfold.views import VIEWS as BUILT_IN_VIEWS
from tests.builders import (
    DISCOVERY_LOG,
    FIXED_NOW,
    TOKEN_TRANSFER_RULE,
    make_json_log,
    node,
    make_output,
    make_raw_log,
    collect_sorted,
    make_transfer_log,
)
from tests.made_up import write_export

MAPPINGS_YAML = """
contracts:
  - discoverEvent: init_token
    events:
      - {log_type: init_token, table: token_started, parse: json}
      - log_type: transfer
        table: token_transfer
        parse: json
        schema: {from_addr: string, to_addr: string, amount: numeric}
        fields: {from_addr: $.from, to_addr: $.to, amount: $.amount}
"""
VIEWS = """
views:
  - name: rich
    sql: CREATE OR REPLACE VIEW rich AS SELECT account FROM token_balances WHERE balance > 2;
  - {name: rich_count, sql: SELECT count(*) AS n FROM rich}
"""


@pytest.fixture
def configured(samples, tmp_path) -> Settings:
    config_dir = tmp_path / "config"
    config_dir.mkdir()
    (config_dir / "token_mappings.yaml").write_text(MAPPINGS_YAML)
    (config_dir / "token_views.yaml").write_text(VIEWS)
    tables = {
        "contract_outputs": [
            make_output("a", 5, "new", DISCOVERY_LOG, make_transfer_log("", "ann", 5))
        ],
        "contract_logs": [make_raw_log(4, 3, "known", make_transfer_log("", "bo", 7))],
        "discovered_contracts": [
            {"id": 1, "contract_id": "known", "discover_event": "init_token"}
        ],
    }
    export_dir = write_export(tmp_path / "export", samples / "sf0.001", tables)
    return Settings(
        str(export_dir),
        str(tmp_path / "store"),
        str(config_dir),
        str(config_dir),
        10,
        FIXED_NOW,
    )


def test_invalid_rules_fail_before_any_write(spark, configured, tmp_path):
    (tmp_path / "config" / "token_mappings.yaml").write_text(
        MAPPINGS_YAML.replace("numeric", "float")
    )
    with pytest.raises(InvalidRules):
        Service(spark, configured)
    assert not (tmp_path / "store").exists()


def test_views_refresh_after_poll_and_invalid_reload_has_no_effect(
    spark, configured, tmp_path
):
    service = Service(spark, configured)
    service.start()
    assert collect_sorted(spark.table("rich_count")) == [(0,)]
    assert service.poll().logs == 2
    assert collect_sorted(spark.table("rich_count")) == [(1,)]
    assert collect_sorted(
        spark.table("ingest_health"), "latest_block_height", "total_logs"
    ) == [(5, 2)]

    (tmp_path / "config" / "token_mappings.yaml").write_text(
        MAPPINGS_YAML.replace("numeric", "string")
    )
    with pytest.raises(InvalidRules):
        service.reload()
    assert service.poll().logs == 0
    assert collect_sorted(service.sql("SELECT amount FROM token_transfer")) == [(5,)]


def test_start_registers_all_tables_and_views_under_distinct_names(
    spark, samples, configured, tmp_path
):
    paused_output = make_output(
        "a", 5, "new", make_json_log("init_token"), make_json_log("paused", by="ann")
    )
    export_dir = write_export(
        tmp_path / "full", samples / "sf0.001", {"contract_outputs": [paused_output]}
    )
    settings = replace(
        configured, source=str(export_dir), rules=f"{export_dir}/event_mappings.parquet"
    )
    session = spark.newSession()
    service = Service(session, settings)
    service.start()
    for name in (*service.store.event_tables, *BUILT_IN_VIEWS):
        assert session.table(name).columns
    service.poll()
    assert collect_sorted(session.sql("SELECT paused FROM token_current_paused")) == [
        (True,)
    ]
    assert collect_sorted(session.sql("SELECT actor FROM token_paused")) == [("ann",)]
    assert session.sql("SELECT paused FROM nft_current_paused").isEmpty()


def test_temp_views_expose_rows_from_any_writer_with_envelope_columns(
    spark, configured, scratch
):
    session = clone_session(spark)
    service = Service(session, replace(configured, clock=None))
    service.start()
    other_writer = Store(spark, configured.store)
    service.source.copy_into(other_writer, RAW_LOGS, REGISTRY)
    replay(other_writer, service.indexer.rules, scratch)
    logs = make_transfer_log("", "ann", 5), make_transfer_log("", "cy", "much")
    service.indexer.index(node(session, [make_output("a", 9, "known", *logs)]))
    latest_transfers = (
        "SELECT indexer_id, indexer_output_hash, to_addr FROM token_transfer"
    )
    latest_transfers = session.sql(
        f"{latest_transfers} ORDER BY indexer_id DESC LIMIT 5"
    )
    assert [*map(tuple, latest_transfers.collect())] == [
        (2, "a", "ann"),
        (1, None, "bo"),
    ]
    assert collect_sorted(session.table("rich_count")) == [(2,)]
    assert collect_sorted(service.row("token_transfer", 2), "to_addr") == [("ann",)]

    memo_field = Field("memo", "string", "$.amount")
    lenient_rule = replace(
        TOKEN_TRANSFER_RULE, event_table="memos", fields=(memo_field,)
    )
    release_quarantine(other_writer, RuleSet([lenient_rule]), scratch)
    assert collect_sorted(session.table("memos"), "indexer_id", "memo") == [(1, "much")]


def test_detects_commits_without_notification_and_refreshes_only_affected_views(
    spark, configured, monkeypatch
):
    session = clone_session(spark)
    service = Service(session, configured)
    refreshed_views = []
    service.start()
    df_class = type(spark.range(1))
    create_view = df_class.createOrReplaceTempView
    monkeypatch.setattr(StateFile, "_announce", lambda _: None)
    monkeypatch.setattr(
        df_class,
        create_view.__name__,
        lambda *args: (create_view(*args), refreshed_views.append(args[1])),
    )
    service.source.copy_into(Store(spark, configured.store), RAW_LOGS)
    deadline = time.monotonic() + 60
    while len(refreshed_views) < 2 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert collect_sorted(session.table("ingest_health"), "total_logs") == [(1,)]
    assert (refreshed_views, service.refresh()) == ([RAW_LOGS, "ingest_health"], [])


def test_start_with_changed_rules_backfills_store(spark, configured, tmp_path):
    mappings_path = tmp_path / "config" / "token_mappings.yaml"
    mappings_path.write_text(
        MAPPINGS_YAML.replace("log_type: transfer", "log_type: other")
    )
    Service(spark, configured).poll()
    mappings_path.write_text(MAPPINGS_YAML)
    restarted_service = Service(clone_session(spark), configured)
    restarted_service.start()
    assert collect_sorted(
        restarted_service.sql("SELECT to_addr FROM token_transfer")
    ) == [("ann",)]


def test_rejects_view_name_conflicting_with_table(spark, configured, tmp_path):
    conflicting_views = VIEWS.replace("rich_count", "Token_Started")
    (tmp_path / "config" / "token_views.yaml").write_text(conflicting_views)
    with pytest.raises(InvalidView, match="a table has this name"):
        Service(spark, configured)


def test_define_views_stops_at_first_invalid_view(spark, configured):
    views = {
        "fine": "SELECT 1",
        "broken": "SELECT nothing FROM fine",
        "unreached": "SELECT 2",
    }
    with pytest.raises(InvalidView, match="view broken"):
        define_views(spark, Service(spark, configured).catalog(), views)
    assert [spark.catalog.tableExists(name) for name in views] == [True, False, False]


def test_cli_adopts_store_and_publishes_views(spark, configured, tmp_path, capsys):
    common_args = ["--source", configured.source, "--store", configured.store]
    common_args += ["--rules", configured.rules]
    target_dir = str(tmp_path / "published")
    commands = [["adopt"], ["poll"], ["compact"], ["audit", target_dir]]
    commands += [
        ["stream", "--target", target_dir],
        ["release"],
        ["verify", target_dir, "token_transfer"],
    ]
    for command in commands:
        main([*common_args, *command])
    result_store = Results(spark, target_dir)
    assert collect_sorted(result_store.read("token_balances")) == [
        ("known", "bo", 7),
        ("new", "ann", 5),
    ]
    assert collect_sorted(result_store.read("coverage"), "sum(logs)") == [(3,)]
    assert result_store.read("findings").isEmpty() and not result_store.folders(
        "pool_liquidity"
    )

    capsys.readouterr()
    main([*common_args, "sql", "SELECT max(account) FROM token_balances"])
    assert "|bo " in capsys.readouterr().out
    main([*common_args, "subscribe", "token_transfer", str(tmp_path / "outbox")])
    assert "up to id 2" in capsys.readouterr().out
    main(
        [
            *common_args,
            "watch",
            "token_supply",
            str(tmp_path / "supply"),
            "--key",
            "contract_id",
        ]
    )
    assert "2 changes in 1 steps" in capsys.readouterr().out
    for command in (
        ["profile", target_dir],
        ["history", target_dir],
        ["holders", target_dir, "4"],
    ):
        main([*common_args, *command])
    stdout = capsys.readouterr().out
    assert (
        "|bo " in stdout
        and "|ann " not in stdout
        and result_store.folders("log_layouts")
    )
    jdbc_url = "jdbc:derby:memory:commands;create=true"
    main([*common_args, "publish", "token_transfer", jdbc_url])
    assert collect_sorted(spark.read.jdbc(jdbc_url, '"token_transfer"'), "to_addr") == [
        ("ann",),
        ("bo",),
    ]
