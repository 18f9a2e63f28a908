"""Synthetic opening deposits for bridged funds that appear in contract state but not in logs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from chainfold.functions.numbers import hex_to_amount
from chainfold.functions.sql import literal
from chainfold.operators.constants import listed
from chainfold.operators.grouping import aggregate, safe_sum
from chainfold.operators.joins import lookup, matching
from chainfold.operators.numbering import NumberedRows
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import Store, atomic

DEPOSITS = "bridge_deposit"
EXAMINED_ACCOUNTS = "examined_accounts"

# Prefixes of user accounts, balance keys and synthetic deposit hashes.
ACCOUNT_PREFIX = "acct:"
BALANCE_KEY_PREFIX = "a-"
SNAPSHOT_PREFIX = "snapshot-"
BACKFILL_PREFIX = "backfill-"

_IS_SNAPSHOT = f"startswith(indexer_tx_hash, '{SNAPSHOT_PREFIX}')"
_IS_BACKFILL = f"startswith(indexer_tx_hash, '{BACKFILL_PREFIX}')"


@dataclass(frozen=True)
class Reconciliation:
    """The ``examined`` accounts with balance and gap, and the ``deposits`` with change type."""

    examined: DataFrame
    deposits: DataFrame


def get_state_balances(
    transactions: DataFrame,
    state: DataFrame,
    contract_id: str,
    seed_accounts: Sequence[str] = (),
) -> DataFrame:
    """Return the positive state balances of a contract's confirmed signers and seed accounts."""
    contract_filter = f"contract_id = {literal(contract_id)}"
    signers = (
        transactions.filter(f"{contract_filter} AND status = 'CONFIRMED'")
        .selectExpr("explode(required_auths) AS account")
        .filter(f"startswith(account, '{ACCOUNT_PREFIX}')")
    )
    accounts = signers.union(listed(state.sparkSession, "account", seed_accounts))
    balances = state.filter(
        f"{contract_filter} AND startswith(state_key, '{BALANCE_KEY_PREFIX}')"
    ).selectExpr(
        f"substring(state_key, {len(BALANCE_KEY_PREFIX) + 1}) AS account",
        f"{hex_to_amount('value_hex')} AS balance",
    )
    return matching(balances.filter("balance > 0"), accounts, ["account"])


@atomic
def reconcile_deposits(
    store: Store, balances: DataFrame, contract_id: str, now: datetime
) -> Reconciliation:
    """Upsert one opening deposit per account for the balance not covered by its real deposits.

    Deletes opening deposits that are no longer needed, along with all legacy backfill rows. The
    examined accounts are published to the store's reports. If an account's deposit total overflows
    the amount type, its ``gap`` is reported as null and its opening deposit is left unchanged.
    """
    existing_deposits = store.read(DEPOSITS)
    last_id = store.last_id(DEPOSITS)
    real_deposits = existing_deposits.filter(f"NOT ({_IS_SNAPSHOT} OR {_IS_BACKFILL})")
    deposit_totals = aggregate(
        real_deposits,
        ["recipient AS account"],
        f"{safe_sum('amount')} AS deposited",
        "true AS funded",
    )
    examined = store.reports.publish(
        EXAMINED_ACCOUNTS,
        lookup(balances, deposit_totals, ["account"]).selectExpr(
            "account",
            "balance",
            "try_subtract(balance, if(funded, deposited, 0)) AS gap",
        ),
    )
    join_keys = ["indexer_tx_hash"]
    gaps = examined.selectExpr(
        "*", f"concat('{SNAPSHOT_PREFIX}', account) AS indexer_tx_hash"
    )

    synthetic = lookup(
        existing_deposits.filter(f"{_IS_SNAPSHOT} OR {_IS_BACKFILL}"), gaps, join_keys
    )
    stale = synthetic.filter(
        f"{_IS_BACKFILL} OR gap <= 0 OR gap > 0 AND NOT gap <=> amount"
    )
    updates = stale.selectExpr("* EXCEPT (amount)", "gap AS amount")
    store.update(DEPOSITS, updates, delete_if=f"{_IS_BACKFILL} OR amount <= 0")

    snapshot_keys = (
        existing_deposits.filter(_IS_SNAPSHOT).selectExpr(*join_keys).distinct()
    )
    new_gaps = lookup(gaps.filter("gap > 0"), snapshot_keys, join_keys, "left_anti")
    with Scratch(store.spark) as scratch:
        _insert_opening_balances(
            store, NumberedRows(new_gaps, ["account"], scratch), contract_id, now
        )

    deposits = lookup(store.read(DEPOSITS), gaps, join_keys).selectExpr(
        "indexer_tx_hash AS tx_hash",
        "indexer_block_height AS block_height",
        "recipient",
        "sender",
        "amount",
        f"if(indexer_id > {last_id}, 'inserted', if(gap > 0, 'updated', 'kept')) AS change",
    )
    return Reconciliation(examined, deposits)


def _insert_opening_balances(
    store: Store, gaps: NumberedRows, contract_id: str, now: datetime
) -> None:
    if not gaps.total:
        return
    last_id = store.reserve_ids({DEPOSITS: gaps.total})[DEPOSITS]
    rows = gaps.all().selectExpr(
        f"{last_id} + ordinal AS indexer_id",
        "0L AS indexer_block_height",
        "indexer_tx_hash",
        f"{literal(now)} AS indexer_ts",
        f"{literal(contract_id)} AS indexer_contract_id",
        "account AS recipient",
        "'snapshot' AS sender",
        "gap AS amount",
    )
    store.append(DEPOSITS, rows)
