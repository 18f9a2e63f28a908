"""Cross-chain bridge views: deposits, withdrawals and balances."""

from chainfold.functions.numbers import Wide
from chainfold.functions.sql import literal
from chainfold.operators.balances import split_transfer_legs
from chainfold.operators.grouping import aggregate, in_event_tables, union_by_name
from chainfold.operators.spans import RECENT_WINDOWS, Trailing
from chainfold.operators.summaries import (
    Summary,
    make_sum_merge,
    latest_events_summary,
    sum_summary,
    wide_sums,
)
from chainfold.plans.catalog import Catalog, summary_view, trailing_view
from chainfold.rules import RuleSet

RECENT_DEPOSITS_LIMIT = 50


def get_issuer(rules: RuleSet) -> str:
    """Return the account from which the bridge mints."""
    return f"contract:{rules.address_of('bridge')}"


@summary_view
def bridge_stats(catalog: Catalog) -> Summary:
    """Aggregate all-time deposits, withdrawals and fees into a single row."""
    events = union_by_name(
        catalog.as_stored("bridge_deposit"),
        catalog.events("bridge_unmap", "bridge_fee"),
    )
    sums = aggregate(
        events,
        [],
        f"count_if({in_event_tables('bridge_deposit')}) AS total_deposits",
        f"count_if({in_event_tables('bridge_unmap')}) AS total_unmaps",
        *wide_sums({name: name for name in ("amount", "protocol_fee", "chain_fee")}),
    )
    output_columns = (
        "total_deposits",
        f"{Wide.column('amount').amount()} AS total_deposited",
        "total_unmaps",
        f"{Wide.column('protocol_fee').amount()} AS total_protocol_fees",
        f"{Wide.column('chain_fee').amount()} AS total_chain_fees",
    )
    return Summary(sums, make_sum_merge([]), lambda df: df.selectExpr(*output_columns))


@trailing_view
def bridge_volume(catalog: Catalog) -> Trailing:
    """Count and sum deposits per trailing window, with zeros for empty windows."""
    deposits = catalog.as_stored("bridge_deposit")
    return Trailing(
        deposits, [], {"total_amount": ["amount"]}, RECENT_WINDOWS, "deposit_count"
    )


@summary_view
def bridge_recent_deposits(catalog: Catalog) -> Summary:
    """Return the latest deposits."""
    output_columns = (
        "place",
        "recipient",
        "sender",
        "amount",
        "tx_hash",
        "block_height",
        "ts",
    )
    return latest_events_summary(
        catalog.as_stored("bridge_deposit"), RECENT_DEPOSITS_LIMIT, *output_columns
    )


@summary_view
def bridge_balances(catalog: Catalog) -> Summary:
    """Compute account balances: deposits and transfers in, minus transfers out and withdrawals.

    The issuer is excluded. Zero and negative balances are included.
    """
    transfers = union_by_name(
        catalog.as_stored("bridge_deposit").selectExpr(
            "recipient AS to_addr", "amount"
        ),
        catalog.events("bridge_transfer", "bridge_unmap").selectExpr(
            "from_addr",
            f"if({in_event_tables('bridge_transfer')}, to_addr, NULL) AS to_addr",
            "coalesce(amount, deducted) AS amount",
        ),
    )
    legs = split_transfer_legs(transfers).filter(
        f"account <> {literal(get_issuer(catalog.rules))}"
    )
    return sum_summary(legs, ["account"], balance="amount")
