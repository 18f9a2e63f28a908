"""Approximate dashboard metrics computed from mergeable sketches."""

from pyspark.sql import DataFrame

from chainfold.functions.times import utc_day
from chainfold.operators.grouping import aggregate
from chainfold.operators.quantiles import decimal_quantiles
from chainfold.plans.catalog import Catalog

# 2^14 registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
_WEEK_DAYS = 7


def estimate_active_accounts(catalog: Catalog) -> DataFrame:
    """Estimate daily and rolling 7-day active accounts for each UTC day with token transfers.

    Builds one HyperLogLog sketch per day and unions the daily sketches for the 7-day count.
    """
    participants_df = catalog.events("token_transfer").selectExpr(
        f"{utc_day('ts')} AS day",
        "posexplode(array(from_addr, to_addr)) AS (side, account)",
    )
    daily_df = aggregate(
        participants_df,
        ["day"],
        "count_if(side = 0) AS transfers",
        f"hll_sketch_agg(nullif(account, ''), {_HLL_LG_CONFIG_K}) AS accounts",
    )
    rolling_df = aggregate(
        daily_df.selectExpr("*", f"explode(sequence(0, {_WEEK_DAYS - 1})) AS age"),
        ["date_add(day, age) AS day"],
        "max(transfers) FILTER (WHERE age = 0) AS transfers",
        "max(hll_sketch_estimate(accounts)) FILTER (WHERE age = 0) AS active_accounts",
        "hll_sketch_estimate(hll_union_agg(accounts)) AS active_accounts_7d",
    )
    return rolling_df.filter("transfers IS NOT NULL")


def estimate_swap_size_quantiles(catalog: Catalog) -> DataFrame:
    """Return the swap count, approximate size quantiles and maximum size for each asset sold."""
    swaps_df = catalog.events("pool_swap").filter(
        "asset_in IS NOT NULL AND amount_in IS NOT NULL"
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "max_amount": 1.0}
    quantiles_df = decimal_quantiles(
        swaps_df, "asset_in", "amount_in", probabilities, spread_by="log_id"
    )
    return quantiles_df.withColumnRenamed("row_count", "swap_count")
