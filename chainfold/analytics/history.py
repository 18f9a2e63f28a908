"""Token balance history for point-in-time holder queries at any block height."""

from pyspark.sql import DataFrame

from chainfold.functions.numbers import Wide
from chainfold.operators.balances import split_transfer_legs
from chainfold.operators.grouping import aggregate
from chainfold.storage.results import Results

HISTORY_TABLE = "token_balance_history"

_BALANCE_KEY = "contract_id, account"


def build_balance_history(
    transfers_df: DataFrame, bucket_blocks: int = 2**14
) -> DataFrame:
    """Build an SCD Type 2 table with a row per contract, account and height with a balance change.

    Each row is valid from ``from_height`` (inclusive) to ``until_height`` (exclusive, null for the
    current row). ``change`` and ``balance`` are exact, and null only if their own value overflows.
    ``held`` indicates whether the balance is positive, even on overflow.

    To avoid skew from high-volume accounts, running totals are computed within height buckets (the
    ``stretch`` column) and then offset by the total of all preceding buckets.
    """
    legs_df = split_transfer_legs(transfers_df, ["contract_id", "block_height"]).filter(
        "account <> ''"
    )
    group_keys = ["contract_id", "account", "block_height AS from_height"]
    change, subtotal, opening, balance = map(
        Wide.column, ("change", "own", "before", "balance")
    )
    changes_df = aggregate(
        legs_df, group_keys, *Wide.of("amount").summed().named("change")
    )
    changes_df = changes_df.filter(f"NOT {change.amount()} <=> 0").selectExpr(
        "*", f"floor(from_height / {bucket_blocks}) AS stretch"
    )

    bucket_keys = ["contract_id", "account", "stretch"]
    account_window = f"PARTITION BY {_BALANCE_KEY} ORDER BY stretch"
    buckets_df = aggregate(
        changes_df,
        bucket_keys,
        "min(from_height) AS first",
        *change.summed().named("own"),
    )
    buckets_df = buckets_df.selectExpr(
        *bucket_keys,
        f"lead(first) OVER ({account_window}) AS next_first",
        *subtotal.running(
            f"{account_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        ).named("before"),
    )
    bucket_window = f"PARTITION BY {_BALANCE_KEY}, stretch ORDER BY from_height"
    history_df = changes_df.join(buckets_df, bucket_keys).selectExpr(
        "*",
        f"coalesce(lead(from_height) OVER ({bucket_window}), next_first) AS until_height",
        *opening.plus(
            change.running(f"{bucket_window} ROWS UNBOUNDED PRECEDING")
        ).named("balance"),
    )
    return history_df.selectExpr(
        "contract_id",
        "account",
        "from_height",
        "until_height",
        f"{change.amount()} AS change",
        f"{balance.amount()} AS balance",
        f"{balance.is_positive} AS held",
    )


def publish_history(transfers_df: DataFrame, result_store: Results) -> DataFrame:
    """Publish the balance history, sorted by height within partitions to enable data skipping."""
    return result_store.publish(
        HISTORY_TABLE,
        build_balance_history(transfers_df).sortWithinPartitions("from_height"),
    )


def get_holders_at_height(result_store: Results, height: int) -> DataFrame:
    """Return the positive balances as of the end of a block, read from the published history."""
    valid_at_height = (
        f"from_height <= {height} AND (until_height IS NULL OR until_height > {height})"
    )
    holders_df = result_store.read(HISTORY_TABLE).filter(f"held AND {valid_at_height}")
    return holders_df.select("contract_id", "account", "balance")
