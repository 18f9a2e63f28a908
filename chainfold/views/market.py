"""Marketplace views: each creation event joined with its aggregated fills, updates and closures.

Closing is permanent, and expiry is not evaluated. If the sum of fills overflows the amount type,
the remaining amount and the active flag are null.
"""

from pyspark.sql import DataFrame

from chainfold.functions.numbers import plain_text, to_amount
from chainfold.functions.text import trim_whitespace
from chainfold.operators.grouping import (
    in_event_tables,
    safe_sum,
    first_per_key,
    latest_event,
    any_match,
)
from chainfold.operators.joins import with_event_aggregates
from chainfold.plans.catalog import Catalog, view
from chainfold.views.common import join_follow_up_aggregates

_ORIGIN_COLUMNS = ("contract_id", "block_height", "ts")
_FILLED = f"{safe_sum('amount')} AS filled"
# The closed column is null only for creation events with no follow-up events.
_SOLD = "if(closed IS NULL, 0, filled)"
_REMAINING = (
    f"if(amount IS NULL OR {_SOLD} >= amount, 0, try_subtract(amount, {_SOLD}))"
)
_OPEN = "closed IS NOT TRUE"
_OPEN_AND_UNFILLED = f"{_OPEN} AND {_SOLD} < amount AS active"


def _closed_flag_expr(*tables: str) -> str:
    return f"{any_match(in_event_tables(*tables))} AS closed"


LISTING_FOLLOW_UP_TABLES = (
    "market_bought",
    "market_delisted",
    "market_listing_updated",
)
LISTING_AGGREGATES = (
    _FILLED,
    _closed_flag_expr("market_delisted"),
    f"{latest_event('new_price', where=in_event_tables('market_listing_updated'))}.new_price AS new_price",
)


def derive_listing_state(listings: DataFrame) -> DataFrame:
    """Derive the current state of listings already joined with ``LISTING_AGGREGATES``."""
    return listings.selectExpr(
        "log_id",
        "listing_id",
        "seller",
        "nft_contract",
        "token_id",
        f"{_REMAINING} AS amount",
        "coalesce(new_price, price_per_unit) AS price_per_unit",
        "payment_token",
        "expiration_block",
        _OPEN_AND_UNFILLED,
        *_ORIGIN_COLUMNS,
    )


@view
def market_listings(catalog: Catalog) -> DataFrame:
    """Return fixed-price NFT listings with their remaining amount and latest price."""
    return derive_listing_state(
        join_follow_up_aggregates(
            catalog,
            "market_listed",
            LISTING_FOLLOW_UP_TABLES,
            "listing_id",
            *LISTING_AGGREGATES,
        )
    )


@view
def market_offers(catalog: Catalog) -> DataFrame:
    """Return purchase offers with their unfilled amount."""
    offers = join_follow_up_aggregates(
        catalog,
        "market_offer_made",
        ["market_offer_accepted", "market_offer_cancelled"],
        "offer_id",
        _FILLED,
        _closed_flag_expr("market_offer_cancelled"),
    )
    return offers.selectExpr(
        "log_id",
        "offer_id",
        "buyer",
        "nft_contract",
        "token_id",
        f"{_REMAINING} AS amount",
        "price_per_unit",
        "payment_token",
        "expiration_block",
        "is_collection",
        _OPEN_AND_UNFILLED,
        *_ORIGIN_COLUMNS,
    )


@view
def market_auctions(catalog: Catalog) -> DataFrame:
    """Return auctions with their status and latest bid, which is not necessarily the highest."""
    auctions = join_follow_up_aggregates(
        catalog,
        "market_auction_created",
        ["market_bid_placed", "market_auction_settled", "market_auction_cancelled"],
        "auction_id",
        f"{latest_event('bidder', 'bid_amount', where=in_event_tables('market_bid_placed'))} AS bid",
        f"{any_match(in_event_tables('market_auction_settled'))} AS settled",
        _closed_flag_expr("market_auction_settled", "market_auction_cancelled"),
    )
    return auctions.selectExpr(
        "log_id",
        "auction_id",
        "seller",
        "nft_contract",
        "token_id",
        "amount",
        "auction_type",
        "start_price",
        "end_price",
        "start_block",
        "end_block",
        "bid.bidder AS high_bidder",
        "bid.bid_amount AS high_bid",
        "settled IS TRUE AS settled",
        f"{_OPEN} AS active",
        *_ORIGIN_COLUMNS,
    )


@view
def market_bundles(catalog: Catalog) -> DataFrame:
    """Return NFT bundle listings, which are active until bought or delisted."""
    closing_tables = ("market_bundle_bought", "market_bundle_delisted")
    bundles = join_follow_up_aggregates(
        catalog,
        "market_bundle_listed",
        closing_tables,
        "bundle_id",
        _closed_flag_expr(*closing_tables),
    )
    return bundles.selectExpr(
        "log_id",
        "bundle_id",
        "seller",
        "nft_contract",
        "item_count",
        "price",
        f"{_OPEN} AS active",
        *_ORIGIN_COLUMNS,
    )


@view
def market_swaps(catalog: Catalog) -> DataFrame:
    """Return proposed NFT-for-NFT swaps, which are active until accepted or cancelled."""
    closing_tables = ("market_swap_accepted", "market_swap_cancelled")
    swaps = join_follow_up_aggregates(
        catalog,
        "market_swap_proposed",
        closing_tables,
        "swap_id",
        _closed_flag_expr(*closing_tables),
    )
    return swaps.selectExpr(
        "log_id",
        "swap_id",
        "proposer",
        "offered_nft",
        "wanted_nft",
        f"{_OPEN} AS active",
        *_ORIGIN_COLUMNS,
    )


@view
def market_rentals(catalog: Catalog) -> DataFrame:
    """Return rental listings with their latest renter. A listing stays open when a rental ends."""
    rentals = join_follow_up_aggregates(
        catalog,
        "market_rental_listed",
        ["market_rented", "market_rental_delisted"],
        "rental_id",
        f"{latest_event('renter', 'until_block', where=in_event_tables('market_rented'))} AS rental",
        _closed_flag_expr("market_rental_delisted"),
    )
    return rentals.selectExpr(
        "log_id",
        "rental_id",
        "owner",
        "nft_contract",
        "token_id",
        "rental.renter",
        "rental.until_block AS end_block",
        f"{_OPEN} AS active",
        *_ORIGIN_COLUMNS,
    )


@view
def market_mint_spots(catalog: Catalog) -> DataFrame:
    """Return primary sales with the number of spots sold. A ``max_spots`` of 0 means unlimited."""
    listings = join_follow_up_aggregates(
        catalog,
        "market_spots_listed",
        ["market_spot_bought", "market_spots_delisted"],
        "listing_id",
        _FILLED,
        _closed_flag_expr("market_spots_delisted"),
    )
    return listings.selectExpr(
        "log_id",
        "listing_id",
        "lister",
        "nft_contract",
        "token_id",
        "max_spots",
        f"{_SOLD} AS sold",
        f"{_OPEN} AND (max_spots = 0 OR sold < max_spots) AS active",
        *_ORIGIN_COLUMNS,
    )


@view
def market_token_listings(catalog: Catalog) -> DataFrame:
    """Return fungible token listings. Amounts are strings in both the logs and the output."""
    follow_up_tables = ("market_token_bought", "market_token_delisted")
    catalog = catalog.sharing("market_token_listed", *follow_up_tables)

    def read_with_numeric_amounts(*tables: str) -> DataFrame:
        events = catalog.events(*tables).selectExpr(
            "*", f"{trim_whitespace('amount')} AS digits"
        )
        return events.selectExpr(
            "* EXCEPT (amount, digits)", f"{to_amount('digits')} AS amount"
        )

    listings = with_event_aggregates(
        read_with_numeric_amounts("market_token_listed"),
        read_with_numeric_amounts(*follow_up_tables),
        "listing_id",
        _FILLED,
        _closed_flag_expr("market_token_delisted"),
    )
    return listings.selectExpr(
        "log_id",
        "listing_id",
        "seller",
        "token_contract",
        f"{plain_text(_REMAINING)} AS amount",
        "price_per_unit",
        "payment_token",
        "expiration_block",
        _OPEN_AND_UNFILLED,
        *_ORIGIN_COLUMNS,
    )


@view
def market_payment_tokens(catalog: Catalog) -> DataFrame:
    """Return whether each token is accepted as payment. Additions override same-block removals."""
    changes = catalog.events(
        "market_payment_added", "market_payment_removed"
    ).selectExpr(
        "token",
        f"{in_event_tables('market_payment_added')} AS active",
        *_ORIGIN_COLUMNS,
        "log_id",
    )
    order_by = ["block_height DESC", "active DESC", "log_id DESC"]
    return first_per_key(changes, ["token"], order_by).drop("log_id")
