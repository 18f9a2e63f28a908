"""Views of account holdings and listings across apps."""

from pyspark.sql import DataFrame

from chainfold.operators.balances import split_transfer_legs
from chainfold.operators.grouping import aggregate, safe_sum_subtotals, union_by_name
from chainfold.operators.rollups import Count, Rollup, Total
from chainfold.operators.summaries import Summary, combine_summaries, sum_summary
from chainfold.plans.catalog import Catalog, rollup_view, view
from chainfold.views.dao import stakes
from chainfold.views.market import LISTING_FOLLOW_UP_TABLES, market_listings
from chainfold.views.nfts import TRANSFER_TABLES, explode_batch_transfers, nft_balances
from chainfold.views.pools import shares
from chainfold.views.tokens import token_balances


@view
def account_portfolio(catalog: Catalog) -> DataFrame:
    """Count the tokens, NFTs, pool positions and governance stakes held by each account."""
    catalog = catalog.sharing(
        "token_transfer",
        "nft_init",
        *TRANSFER_TABLES,
        "pool_add",
        "pool_remove",
        "dao_funds_added",
        "dao_funds_removed",
    )
    positions = union_by_name(
        token_balances(catalog).selectExpr("account", "true AS token"),
        nft_balances(catalog).selectExpr("account", "true AS nft", "balance AS copies"),
        shares(catalog)
        .filter("held")
        .selectExpr("provider AS account", "true AS pool"),
        stakes(catalog).filter("held").selectExpr("account", "true AS stake"),
    )
    return aggregate(
        positions.filter("account <> ''"),
        ["account"],
        "count(token) AS tokens_held",
        "count(nft) AS nfts_held",
        f"{safe_sum_subtotals('copies', 'nft')} AS nft_copies",
        "count(pool) AS pools_held",
        "count(stake) AS stakes_held",
    )


@rollup_view
def unbacked_listings(catalog: Catalog) -> Rollup:
    """Find sellers whose open listings exceed their NFT balance, ignoring the collection cut-off."""
    catalog = catalog.sharing(
        "market_listed", *LISTING_FOLLOW_UP_TABLES, *TRANSFER_TABLES
    )
    keys = ["seller", "nft_contract", "token_id"]
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    legs = split_transfer_legs(
        explode_batch_transfers(catalog.events(*TRANSFER_TABLES)),
        ["contract_id", "token_id"],
    )
    seller_legs = legs.withColumnsRenamed(
        {"account": "seller", "contract_id": "nft_contract"}
    )

    def compute_shortfalls(offers: DataFrame, holdings: DataFrame) -> DataFrame:
        sellers = offers.join(
            holdings.selectExpr("*", "true AS holds"), keys, "left"
        ).selectExpr(
            *offers.columns,
            "if(holds IS NULL OR balance < 0, 0, balance) AS held_amount",
        )
        unbacked = sellers.filter("(listed_amount > held_amount) IS NOT FALSE")
        return unbacked.selectExpr("*", "listed_amount - held_amount AS shortfall")

    def combine_with_holdings(offers: Summary) -> Summary:
        holdings = sum_summary(
            seller_legs.filter(keys_not_null), keys, balance="amount"
        )
        return combine_summaries(
            compute_shortfalls, keys, offers=offers, holdings=holdings
        )

    listings = market_listings(catalog).filter(
        f"active AND amount IS NOT NULL AND {keys_not_null}"
    )
    metrics = {"open_listings": Count(), "listed_amount": Total("amount")}
    return Rollup(listings, keys, metrics, ["listing_id"], combine_with_holdings)
