"""Tests for switching a store's rules, including crash recovery and concurrent indexers."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from chainfold.ingest.indexer import Indexer
from chainfold.repair.rule_change import change_rules
from chainfold.rules import Field, RuleSet
from chainfold.storage.files import Folder
from chainfold.storage.store import QUARANTINE, RAW_LOGS, REGISTRY, Store
from tests.builders import (
    DISCOVERY_LOG,
    FIXED_NOW,
    TICK_RULE,
    TOKEN_INIT_RULE,
    TOKEN_TRANSFER_RULE,
    node,
    make_output,
    make_pipe_rule,
    collect_sorted,
    make_transfer_log,
)

TOCK_RULE = make_pipe_rule("tock", "tocks", address="beacon")
OLD_RULES = RuleSet([TICK_RULE])
NEW_RULES = RuleSet(
    [
        replace(TICK_RULE, fields=(*TICK_RULE.fields, Field("on", "boolean", "2"))),
        TOCK_RULE,
        replace(TICK_RULE, address="other", from_block_height=None),
        TOKEN_INIT_RULE,
        TOKEN_TRANSFER_RULE,
    ]
)
OUTPUTS = [
    make_output("a", 20, "beacon", "tick|1|on=yes", "tick|2|on=junk", "tock"),
    make_output("b", 5, "other", "tick|5"),
    make_output("c", 30, "token", make_transfer_log("", "ann", 5), DISCOVERY_LOG),
]


def collect_store_tables(store: Store) -> dict[str, list[tuple]]:
    table_names = (RAW_LOGS, REGISTRY, QUARANTINE, *NEW_RULES.tables)
    return {name: collect_sorted(store.read(name)) for name in table_names}


def test_restart_after_failure_at_any_write_produces_same_tables(
    spark, store, tmp_path, monkeypatch
):
    source = node(spark, OUTPUTS)
    original_create = Folder.create
    remaining_writes = {}
    Indexer(store, OLD_RULES, FIXED_NOW).index(source)

    def create_or_fail(self, name, content):
        root = str(Path(self.path).parent)
        remaining_writes[root] -= 1
        if remaining_writes[root] < 0:
            raise InterruptedError
        original_create(self, name, content)

    def switch_rules_on_copy(copy_name: str, max_writes: int) -> str:
        root = str(shutil.copytree(store.root.path, tmp_path / copy_name))
        remaining_writes[root] = max_writes
        change_rules(
            Indexer(Store(spark, root), OLD_RULES, FIXED_NOW), NEW_RULES, lambda: source
        )
        return root

    def fail_and_restart(max_writes: int) -> dict[str, list[tuple]]:
        with pytest.raises(InterruptedError):
            switch_rules_on_copy(f"stopped{max_writes}", max_writes)
        restarted_store = Store(spark, str(tmp_path / f"stopped{max_writes}"))
        remaining_writes[restarted_store.root.path] = 1000
        Indexer(restarted_store, NEW_RULES, FIXED_NOW).finish_switch(lambda: source)
        return collect_store_tables(restarted_store)

    monkeypatch.setattr(Folder, "create", create_or_fail)
    baseline_root = switch_rules_on_copy("unbroken", 1000)
    expected = collect_store_tables(Store(spark, baseline_root))
    total_writes = 1000 - remaining_writes[baseline_root]
    assert all(expected.values()) and total_writes > 10
    with ThreadPoolExecutor(4) as pool:
        assert [*pool.map(fail_and_restart, range(total_writes))] == [
            expected
        ] * total_writes


def test_re_added_contract_is_backfilled_on_next_batch(spark, store):
    all_rules = RuleSet([TICK_RULE, replace(TICK_RULE, address="other")])
    Indexer(store, all_rules, FIXED_NOW)
    with Indexer(store, OLD_RULES, FIXED_NOW).writing():
        source = node(spark, [make_output("a", 20, "other", "tick|1")])
    Indexer(store, all_rules, FIXED_NOW).index_arrivals(source.outputs.limit(0), source)
    assert collect_sorted(store.read("ticks"), "price") == [(1,)]


def test_in_flight_batch_is_retried_after_concurrent_rule_change(
    spark, store, monkeypatch
):
    indexer = Indexer(store, OLD_RULES, FIXED_NOW)
    original_append = Store.append

    def append_and_switch_rules(*args):
        monkeypatch.undo()
        original_append(*args)
        other_indexer = Indexer(
            Store(spark, store.root.path), RuleSet([TICK_RULE, TOCK_RULE]), FIXED_NOW
        )
        other_indexer.finish_switch(lambda: node(spark, []))

    monkeypatch.setattr(Store, "append", append_and_switch_rules)
    assert indexer.index(node(spark, OUTPUTS)).events == {"ticks": 2, "tocks": 1}
    assert indexer.rules.rules == (TICK_RULE, TOCK_RULE)
