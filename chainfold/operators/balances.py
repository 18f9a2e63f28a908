"""Compute balances and supplies from transfers, in batch or streaming queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chainfold.functions.numbers import negated
from chainfold.operators.grouping import aggregate, safe_sum_with_sign

# Transfers from the empty address are mints, and transfers to it are burns. Null is neither.
SUPPLY_CHANGE = "if(from_addr = '', amount, 0) - if(to_addr = '', amount, 0)"


def split_transfer_legs(
    transfers: DataFrame, keys: Sequence[str] = (), separate_scans: bool = False
) -> DataFrame:
    """Split each transfer into a credit row and a debit row with ``account`` and signed ``amount``.

    With ``separate_scans``, the input is scanned once per leg, but a filter on ``account`` can be
    pushed down to both scans.
    """
    debit = negated("amount")
    if separate_scans:
        credits = transfers.selectExpr(*keys, "to_addr AS account", "amount")
        return credits.union(transfers.selectExpr(*keys, "from_addr", debit))
    legs = f"stack(2, to_addr, amount, from_addr, {debit}) AS (account, amount)"
    return transfers.selectExpr(*keys, legs)


def compute_net_balances(transfers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``balance`` (received minus sent) per key and non-null, non-empty ``account``.

    A balance that overflows its column type is null. ``held`` indicates whether it is positive.
    """
    legs = split_transfer_legs(transfers, keys).filter("account <> ''")
    return aggregate(legs, [*keys, "account"], *safe_sum_with_sign("amount", "balance"))


def holdings(balances: DataFrame) -> DataFrame:
    """Filter the output of ``compute_net_balances`` to positive balances."""
    return balances.filter("held").drop("held")
