"""Fungible token views: balances, allowances, supply, ownership and pause state."""

from pyspark.sql import DataFrame

from chainfold.operators.balances import SUPPLY_CHANGE, split_transfer_legs
from chainfold.operators.grouping import aggregate, latest_event
from chainfold.operators.summaries import Summary, sum_summary
from chainfold.plans.catalog import Catalog, summary_view, view
from chainfold.views.common import (
    control_table_names,
    is_paused_expr,
    latest_owner_expr,
    overview,
)

ALLOWANCE_KEYS = ("contract_id", "owner", "spender")


def latest_allowances(approvals: DataFrame) -> DataFrame:
    """Return the amount and block height of the latest approval per token, owner and spender."""
    latest_approvals = aggregate(
        approvals, ALLOWANCE_KEYS, f"{latest_event('amount')} AS newest"
    )
    return latest_approvals.selectExpr(
        *ALLOWANCE_KEYS, "newest.amount AS allowance", "newest.block_height"
    )


def _summarize_supply(catalog: Catalog) -> Summary:
    return sum_summary(
        catalog.events("token_transfer"), ["contract_id"], current_supply=SUPPLY_CHANGE
    )


@view
def token_registry(catalog: Catalog) -> DataFrame:
    """Return one row per token init event, with the initial owner."""
    return catalog.events("token_init").selectExpr(
        "log_id",
        "contract_id",
        "name",
        "symbol",
        "decimals",
        "max_supply",
        "owner",
        "block_height AS init_block",
        "ts AS init_ts",
    )


@summary_view
def token_balances(catalog: Catalog) -> Summary:
    """Return positive balances per token and account. Balances that overflow are null."""
    transfers = catalog.events("token_transfer")
    is_columnar = catalog.source.is_columnar
    legs = split_transfer_legs(transfers, ["contract_id"], is_columnar).filter(
        "account <> ''"
    )
    return sum_summary(
        legs, ["contract_id", "account"], positive="balance", balance="amount"
    )


@summary_view
def token_supply(catalog: Catalog) -> Summary:
    """Return the circulating supply (minted minus burned) of each token with transfers."""
    return _summarize_supply(catalog)


@view
def token_owner(catalog: Catalog) -> DataFrame:
    """Return the current owner of each token whose owner has changed."""
    owner_changes = catalog.events("token_owner_change")
    return aggregate(
        owner_changes, ["contract_id"], f"{latest_owner_expr('token')} AS owner"
    )


@view
def token_current_paused(catalog: Catalog) -> DataFrame:
    """Return the current pause state of each token with a pause or unpause event."""
    pause_events = catalog.events("token_paused", "token_unpaused")
    return aggregate(
        pause_events, ["contract_id"], f"{is_paused_expr('token')} AS paused"
    )


@view
def token_allowances(catalog: Catalog) -> DataFrame:
    """Return the allowance per token, owner and spender. Each approval replaces earlier ones."""
    return latest_allowances(catalog.events("token_approval")).drop("block_height")


@summary_view
def token_overview(catalog: Catalog) -> Summary:
    """Return each initialised token with its current owner, supply and pause state."""
    catalog = catalog.sharing(
        "token_init", "token_transfer", *control_table_names("token")
    )
    return overview(
        catalog, "token", token_registry(catalog), _summarize_supply(catalog)
    )
