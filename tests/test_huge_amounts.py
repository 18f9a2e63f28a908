"""Test totals, signs and balance histories near decimal overflow. All events are synthetic."""

from decimal import Decimal
from itertools import count

import pytest

from chainfold.analytics.history import (
    build_balance_history,
    get_holders_at_height,
    publish_history,
)
from chainfold.functions.numbers import AMOUNT_TYPE
from chainfold.functions.sql import to_ddl
from chainfold.operators.grouping import safe_sum
from chainfold.plans.catalog import catalog_from_store
from chainfold.plans.events import TablesFrom
from chainfold.sources.export import Export
from chainfold.storage.results import Results
from chainfold.views import VIEWS
from tests.builders import FIXED_NOW, make_df, collect_sorted

HUGE_AMOUNT = 9 * 10**31
MAX_AMOUNT = Decimal("9" * 32 + ".999999")
TRANSFER_SCHEMA = (
    f"block_height bigint, from_addr string, to_addr string, amount {AMOUNT_TYPE}"
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def view(request, spark, store, sample, settings):
    """Return a function that computes a view from events keyed by table name."""
    settings({"spark.sql.ansi.enabled": request.param})
    rules, ids = Export(spark, sample).rules, count()
    store.ensure_tables(rules.tables)

    def compute_view(name: str, **events: list[dict]):
        def read_table(table: str):
            defaults = {"indexer_contract_id": "c", "indexer_ts": FIXED_NOW}
            rows = [
                {**defaults, "indexer_id": next(ids), **event}
                for event in events.get(table, [])
            ]
            return make_df(spark, to_ddl(store.columns(table)), rows)

        return VIEWS[name](catalog_from_store(TablesFrom(read_table), rules, FIXED_NOW))

    return compute_view


def test_fee_totals_tolerate_intermediate_overflow(view):
    fees = [{"asset": "x", "node_share": HUGE_AMOUNT, "network_credit": HUGE_AMOUNT}]
    fees += [
        {
            "asset": "x",
            "total_fee": -HUGE_AMOUNT,
            "protocol_fee": -HUGE_AMOUNT,
            "node_share": HUGE_AMOUNT,
        }
    ]
    fees_by_asset_df = view("pool_fees_by_asset", pool_fee=fees).filter("span = '7d'")
    assert collect_sorted(fees_by_asset_df) == [
        ("c", "x", "7d", HUGE_AMOUNT, HUGE_AMOUNT, 0, None, HUGE_AMOUNT)
    ]
    pool_events = {
        "pool_init": [{"asset0": "x"}] * 2,
        "pool_add": [{"amount0": HUGE_AMOUNT}] * 3,
    }
    assert collect_sorted(view("pool_liquidity", pool_fee=fees, **pool_events)) == [
        ("c", HUGE_AMOUNT, 0, 0)
    ]


def test_volumes_tolerate_intermediate_overflow(view):
    swaps_df = view(
        "pool_volume",
        pool_swap=[{"amount_in": n} for n in (HUGE_AMOUNT, HUGE_AMOUNT, -HUGE_AMOUNT)],
    )
    assert collect_sorted(swaps_df.filter("span = 'all'")) == [
        ("c", "all", 3, HUGE_AMOUNT, None)
    ]
    deposits_df = view(
        "bridge_volume",
        bridge_deposit=[
            {"amount": n} for n in (HUGE_AMOUNT, HUGE_AMOUNT, -HUGE_AMOUNT)
        ],
    )
    assert collect_sorted(deposits_df, "total_amount") == [(HUGE_AMOUNT,)] * 3


def test_overflowing_balance_preserves_sign(view):
    transfers = [{"from_addr": "ann", "to_addr": "bo", "amount": HUGE_AMOUNT}] * 2
    assert collect_sorted(view("token_balances", token_transfer=transfers)) == [
        ("c", "bo", None)
    ]
    liquidity_events = {
        "pool_add": [{"provider": "bo", "lp_minted": HUGE_AMOUNT}] * 2,
        "pool_remove": [{"provider": "ann", "lp_burned": HUGE_AMOUNT}] * 2,
    }
    portfolio_df = view(
        "account_portfolio", token_transfer=transfers, **liquidity_events
    )
    assert collect_sorted(portfolio_df) == [("bo", 1, 0, 0, 1, 0)]


def test_safe_sum_is_exact_over_millions_of_max_amounts(spark):
    signed_amount_expr = f"if(id <= 1100000, {MAX_AMOUNT}BD, -{MAX_AMOUNT}BD)"
    total_df = spark.range(2_200_001, numPartitions=2).selectExpr(
        safe_sum(signed_amount_expr)
    )
    assert collect_sorted(total_df) == [(MAX_AMOUNT,)]


@pytest.mark.parametrize("stretch_blocks", [1, 4, 1000])
def test_balance_history_is_independent_of_block_range_size(spark, stretch_blocks):
    rows = [
        (9, "ann", "", HUGE_AMOUNT),
        (1, "", "ann", HUGE_AMOUNT),
        (2, "ann", "ann", 7),
    ]
    rows += [
        (3, None, "ann", None),
        (5, "", "ann", HUGE_AMOUNT),
        *[(10, "ann", "bo", HUGE_AMOUNT)] * 2,
    ]
    transfers_df = make_df(spark, TRANSFER_SCHEMA, rows).selectExpr(
        "'c' AS contract_id", "*"
    )
    assert collect_sorted(
        build_balance_history(transfers_df, stretch_blocks).drop("contract_id")
    ) == [
        ("ann", 1, 5, HUGE_AMOUNT, HUGE_AMOUNT, True),
        ("ann", 5, 9, HUGE_AMOUNT, None, True),
        ("ann", 9, 10, -HUGE_AMOUNT, HUGE_AMOUNT, True),
        ("ann", 10, None, None, -HUGE_AMOUNT, False),
        ("bo", 10, None, None, None, True),
    ]


def test_holders_are_listed_as_of_any_block(spark, tmp_path):
    transfers = [(10, "", "ann", 5), (20, "ann", "bo", 5)]
    result_store = Results(spark, str(tmp_path))
    publish_history(
        make_df(spark, TRANSFER_SCHEMA, transfers).selectExpr(
            "'c' AS contract_id", "*"
        ),
        result_store,
    )
    holders = [
        collect_sorted(get_holders_at_height(result_store, height), "account")
        for height in (9, 10, 19, 20)
    ]
    assert holders == [[], [("ann",)], [("ann",)], [("bo",)]]
