"""Liquidity pool views: reserves, LP shares, volumes and fees."""

from pyspark.sql import DataFrame

from chainfold.functions.numbers import Wide, negated
from chainfold.operators.grouping import (
    aggregate,
    in_event_tables,
    latest_event,
    safe_sum_with_sign,
)
from chainfold.operators.spans import Trailing
from chainfold.operators.summaries import (
    Summary,
    make_sum_merge,
    latest_events_summary,
    wide_sums,
)
from chainfold.plans.catalog import Catalog, summary_view, trailing_view, view

RECENT_SWAPS_LIMIT = 100
LIQUIDITY_TABLES = ("pool_init", "pool_add", "pool_remove", "pool_swap", "pool_fee")

_POOL = "contract_id AS pool_contract"
_LIQUIDITY_COLUMNS = ("reserve0", "reserve1", "total_lp")


def _total_or_component_exprs(
    total: str, first_component: str, *other_components: str
) -> list[str]:
    return [
        f"coalesce({total}, {first_component})",
        *(f"nvl2({total}, NULL, {component})" for component in other_components),
    ]


# Older fee logs record the total and the protocol's share; the latest schema has only components.
# Both are lists of terms because summing the components of one fee may overflow the amount type.
TOTAL_FEE_TERMS = _total_or_component_exprs(
    "total_fee", "lp_fee", "node_share", "network_credit"
)
_PROTOCOL_FEE_TERMS = _total_or_component_exprs(
    "protocol_fee", "node_share", "network_credit"
)
_FEE_TERMS = {
    "total_fees": TOTAL_FEE_TERMS,
    "protocol_fees": _PROTOCOL_FEE_TERMS,
    "lp_fees": ["lp_fee"],
}


def reserve_parts(events: DataFrame) -> DataFrame:
    """Compute reserve and LP share subtotals per pool and ``leg_asset``.

    Swaps and protocol fees reference an asset rather than a pool side, so they count once for every
    init event that assigns their asset to a side. Each event is split into one leg per side and
    aggregated by pool and asset, which combines init events and trades without a join.
    """
    return _compute_leg_reserves(_aggregate_legs(events))


def _aggregate_legs(events: DataFrame) -> DataFrame:
    """Compute sums and counts per pool and ``leg_asset`` that can be merged incrementally."""
    first_fee_delta, second_fee_delta = map(negated, _PROTOCOL_FEE_TERMS)
    legs = events.selectExpr(
        "contract_id",
        "event_table",
        f"""stack(2,
            0, coalesce(asset0, asset_in, asset), coalesce(amount_in, {first_fee_delta}),
               amount0, coalesce(lp_minted, lp_burned),
            1, coalesce(asset1, asset_out, asset), coalesce({negated('amount_out')}, {second_fee_delta}),
               amount1, NULL
        ) AS (side, leg_asset, traded, provided, shares)""",
    )

    def sum_net_amount(amount: str, side: int) -> Wide:
        signed_amount = (
            f"if({in_event_tables('pool_add')}, {amount}, {negated(amount)})"
        )
        return Wide.of(signed_amount).summed(f"side = {side}")

    init_count_template = f"count(leg_asset) FILTER (WHERE {in_event_tables('pool_init')} AND side = {{0}}) AS inits{{0}}"
    return aggregate(
        legs,
        [_POOL, "leg_asset"],
        *map(init_count_template.format, (0, 1)),
        *sum_net_amount("provided", 0).named("provided0"),
        *sum_net_amount("provided", 1).named("provided1"),
        *Wide.of("traded").summed().named("traded"),
        *sum_net_amount("shares", 0).named("total_lp"),
        f"count_if({in_event_tables('pool_add', 'pool_remove')}) AS fundings",
    )


def _compute_leg_reserves(leg_totals: DataFrame) -> DataFrame:
    def build_reserve_exprs(side: int) -> list[str]:
        provided = Wide.column(f"provided{side}")
        return provided.plus(Wide.column("traded"), f"inits{side}").named(
            f"reserve{side}"
        )

    metric_exprs = (
        *build_reserve_exprs(0),
        *build_reserve_exprs(1),
        *Wide.column("total_lp"),
    )
    return leg_totals.selectExpr(
        "pool_contract", "leg_asset", *metric_exprs, "fundings > 0 AS funded"
    )


def summed_reserves(subtotals: DataFrame) -> DataFrame:
    """Aggregate ``reserve_parts`` into one row per funded pool. Totals that overflow are null."""
    sum_exprs = (
        f"{Wide.column(name).summed().amount()} AS {name}"
        for name in _LIQUIDITY_COLUMNS
    )
    pools = aggregate(
        subtotals, ["pool_contract"], *sum_exprs, "bool_or(funded) AS funded"
    )
    return pools.filter("funded").drop("funded")


def shares(catalog: Catalog) -> DataFrame:
    """Return ``pool_positions`` with a ``held`` flag marking positive balances."""
    balance_exprs = safe_sum_with_sign(
        f"coalesce(lp_minted, {negated('lp_burned')})", "lp_balance"
    )
    return aggregate(
        catalog.events("pool_add", "pool_remove"), [_POOL, "provider"], *balance_exprs
    )


@view
def pool_registry(catalog: Catalog) -> DataFrame:
    """Return one row per pool init event, with the asset pair and fee."""
    return catalog.events("pool_init").selectExpr(
        "log_id",
        _POOL,
        "asset0",
        "asset1",
        "fee_bps",
        "block_height AS init_block",
        "ts AS init_ts",
    )


@summary_view
def pool_liquidity(catalog: Catalog) -> Summary:
    """Return the reserves and outstanding LP shares of each pool that has ever been funded."""
    return Summary(
        _aggregate_legs(catalog.events(*LIQUIDITY_TABLES)),
        merge=make_sum_merge(["pool_contract", "leg_asset"]),
        present=lambda leg_totals: summed_reserves(_compute_leg_reserves(leg_totals)),
        keys=["pool_contract"],
    )


@view
def pool_positions(catalog: Catalog) -> DataFrame:
    """Return LP share balances per pool and provider, including zero and negative balances."""
    return shares(catalog).drop("held")


@trailing_view
def pool_volume(catalog: Catalog) -> Trailing:
    """Return swap counts and volumes across both assets, per pool and trailing window."""
    volume_terms = {
        "total_volume_in": ["amount_in"],
        "total_volume_out": ["amount_out"],
    }
    swaps = catalog.events("pool_swap").selectExpr("*", _POOL)
    return Trailing(
        swaps, ["pool_contract"], volume_terms, count="swap_count", empty="NULL"
    )


@trailing_view
def pool_fees(catalog: Catalog) -> Trailing:
    """Return total, protocol and LP fees per pool and trailing window, across all log schemas."""
    return Trailing(
        catalog.as_stored("pool_fee").selectExpr("*", _POOL),
        ["pool_contract"],
        _FEE_TERMS,
    )


@trailing_view
def pool_fees_by_asset(catalog: Catalog) -> Trailing:
    """Return fees by recipient per pool, asset and trailing window, excluding null assets."""
    fees = (
        catalog.as_stored("pool_fee").filter("asset IS NOT NULL").selectExpr("*", _POOL)
    )
    fee_terms = _FEE_TERMS | {
        "node_fees": ["node_share"],
        "network_fees": ["network_credit"],
    }
    return Trailing(fees, ["pool_contract", "asset"], fee_terms)


@summary_view
def pool_stabilizer_stats(catalog: Catalog) -> Summary:
    """Return each pool's total payments to the network and its latest fee multiplier and ratio."""
    payment_columns = ("node_bucket", "node_share", "network_credit")
    pools = aggregate(
        catalog.as_stored("pool_fee").filter("contract_id IS NOT NULL"),
        [_POOL],
        *wide_sums(
            {name: f"nvl2(node_bucket, {name}, NULL)" for name in payment_columns}
        ),
        "count(node_bucket) AS payments",
        f"{latest_event('multiplier_bps', 's_bps', where='multiplier_bps IS NOT NULL')} AS newest",
    )

    def finalize_stats(stats: DataFrame) -> DataFrame:
        return stats.filter("payments > 0 AND newest IS NOT NULL").selectExpr(
            "pool_contract",
            *(
                f"{Wide.column(name).amount()} AS {name}_total"
                for name in payment_columns
            ),
            "newest.multiplier_bps AS last_multiplier_bps",
            "newest.s_bps AS last_s_bps",
        )

    keys = ["pool_contract"]
    return Summary(
        pools, make_sum_merge(keys, greatest=["newest"]), finalize_stats, keys
    )


@summary_view
def pool_recent_swaps(catalog: Catalog) -> Summary:
    """Return the latest swaps across all pools."""
    swaps = catalog.events("pool_swap").selectExpr(
        "log_id",
        _POOL,
        "asset_in",
        "asset_out",
        "amount_in",
        "amount_out",
        "recipient",
        "tx_hash",
        "block_height",
        "ts",
    )
    return latest_events_summary(swaps, RECENT_SWAPS_LIMIT)
