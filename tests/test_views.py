"""Tests for view materialization and for query plans over stored events and raw logs."""

import re
from dataclasses import replace

import pytest

from chainfold.jobs import views
from chainfold.jobs.setting import catalog
from chainfold.plans.events import StoredEvents
from chainfold.plans.materialize import materialize
from chainfold.repair.replay import replay
from chainfold.sources.export import Export
from chainfold.storage.results import Results
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import RAW_LOGS, REGISTRY, Store
from chainfold.views import VIEWS
from tests.comparison import get_executed_plan

JOB_NAMES = {
    "lottery_latest_metadata": "lottery_metadata",
    "token_current_paused": "token_paused",
    "nft_current_paused": "nft_paused",
}


@pytest.fixture(scope="module")
def stored(spark, sample, tmp_path_factory):
    """Return a catalog of event tables populated by replaying the sample's raw logs."""
    reader = Export(spark, sample)
    store = Store(spark, str(tmp_path_factory.mktemp("store")), bucket_blocks=1_000_000)
    reader.copy_into(store, RAW_LOGS, REGISTRY)
    with Scratch(spark) as scratch:
        replay(store, reader.rules, scratch)
    return replace(catalog(spark, sample), source=StoredEvents(store, reader.rules))


@pytest.fixture(scope="module")
def publication(spark, stored, tmp_path_factory):
    """Materialize all views from the stored event tables."""
    result_store = Results(spark, str(tmp_path_factory.mktemp("published")))
    return result_store, materialize(stored, result_store)


def test_materialize_publishes_nothing_if_any_view_fails(spark, sample, tmp_path):
    def read_table_or_fail(name: str):
        if name == REGISTRY:
            raise InterruptedError
        return Export(spark, sample).table(name)

    result_store = Results(spark, str(tmp_path))
    failing_catalog = replace(catalog(spark, sample), table=read_table_or_fail)
    with pytest.raises(InterruptedError):
        materialize(failing_catalog, result_store, ["ingest_health", "contract_types"])
    assert not result_store.folders("ingest_health")


@pytest.mark.parametrize(
    "job",
    [
        views.pool_liquidity,
        views.lottery_state,
        views.game_boards,
        views.account_portfolio,
    ],
)
def test_view_scans_logs_once_without_python_udfs_or_expensive_operators(
    spark, sample, job
):
    plan = get_executed_plan(job(spark, sample))
    assert len(re.findall(r"FileScan parquet \[[^\]]*contract_address", plan)) == 1
    assert not re.search("Python|CartesianProduct|NestedLoopJoin|SinglePartition", plan)


def test_static_address_and_log_type_filters_are_pushed_down(spark, sample, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(views.dao_membership(spark, sample))
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan)
    assert (
        "EqualTo(contract_address" in pushed_filters
        and "StringContains(log,mj)" in pushed_filters
    )
    assert "log_hash" not in pushed_filters


def test_listing_id_filter_is_pushed_down_to_all_scans(stored, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    plan = get_executed_plan(VIEWS["market_listings"](stored).filter("listing_id = 5"))
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert len(pushed_filters) == 4 and all(
        "EqualTo(listing_id,5)" in filters for filters in pushed_filters
    )


def test_account_filter_is_pushed_down_to_credit_and_debit_scans(stored, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    plan = get_executed_plan(VIEWS["token_balances"](stored).filter("account = 'ann'"))
    credit_filters, debit_filters = re.findall(r"PushedFilters: .*", plan)
    assert (
        "EqualTo(to_addr,ann)" in credit_filters
        and "EqualTo(from_addr,ann)" in debit_filters
    )


@pytest.mark.parametrize("name", ["token_overview", "nft_overview"])
def test_overview_sums_transfers_with_hash_aggregation(stored, name):
    aggregate_types = re.findall(
        r"(\w+)Aggregate\(.*sum\(", get_executed_plan(VIEWS[name](stored))
    )
    assert set(aggregate_types) == {"Hash"}
