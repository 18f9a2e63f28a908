"""Tests for view edge cases, using synthetic contract logs."""

from datetime import timedelta
from decimal import Decimal

import pytest

from chainfold.functions.numbers import AMOUNT_TYPE
from chainfold.plans.catalog import Catalog
from chainfold.plans.events import LogEvents
from chainfold.sources.export import Export
from chainfold.views import (
    escrow,
    games,
    lottery,
    market,
    nfts,
    players,
    pools,
    tokens,
    wallets,
)
from tests.builders import FIXED_NOW, make_json_log, make_raw_log, collect_sorted, table

HEIGHT = 9_000_000
HUGE_AMOUNT = 9 * 10**31


@pytest.fixture
def after(spark, sample):
    """Return a factory that builds a catalog from an app's logs, using one contract and one block.

    Pass logs for additional apps as keyword arguments, keyed by app name.
    """
    rules = Export(spark, sample).rules

    def build_catalog(
        app: str, *logs: str, as_of=FIXED_NOW, **logs_by_app: list[str]
    ) -> Catalog:
        contract_logs, registry_rows = [], []
        for app_name, payloads in {app: logs, **logs_by_app}.items():
            rule = next(rule for rule in rules if rule.app == app_name)
            contract_logs += [
                (rule.address or app_name, payload) for payload in payloads
            ]
            registry_rows.append(
                (len(registry_rows), rule.address or app_name, rule.discover_event)
            )
        rows = [
            make_raw_log(log_id, HEIGHT, *log)
            for log_id, log in enumerate(contract_logs)
        ]
        registry_df = table(spark, "discovered_contracts", registry_rows)
        events = LogEvents(
            table(spark, "contract_logs", rows), rules, lambda: registry_df
        )
        return Catalog(events, spark.table, as_of)

    return build_catalog


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(settings, request):
    """Run the test in ANSI mode (overflow raises) and legacy mode (overflow returns null)."""
    settings({"spark.sql.ansi.enabled": request.param})


def collect_typed_rows(df, **expected_types: str) -> list[tuple]:
    """Assert that the given columns have the expected SQL types and return their sorted rows."""
    assert dict(df.select(*expected_types).dtypes) == expected_types
    return collect_sorted(df, *expected_types)


def make_token_transfer_log(sender: str | None, receiver: str, amount) -> str:
    return make_json_log("transfer", **{"from": sender}, to=receiver, amount=amount)


def make_nft_transfer_log(
    sender: str, receiver: str, token_id: str, amount: int
) -> str:
    return make_json_log(
        "TransferSingle", **{"from": sender}, to=receiver, id=token_id, value=amount
    )


def test_reserves_deduct_protocol_fees_only_when_asset_is_specified(after):
    catalog = after(
        "pool",
        "pool_init|x|y|30",
        "add_liq|ann|1000|2000|100",
        "rem_liq|ann|100|200|10",
        "swap|x|y|50|90|bo",
        "fee|t=4|m=1|lp=3",
        "fee|a=x|t=8|m=2|lp=6",
        "fee|a=y|lp=9|ns=3|nc=4|nb=1|m=1|s=1",
    )
    assert collect_sorted(pools.pool_liquidity(catalog)) == [
        ("pool", 900 + 50 - 2, 1800 - 90 - 7, 90)
    ]


def test_trailing_window_lower_bound_is_exclusive(after):
    catalog = after("pool", "swap|x|y|1|2|bo", as_of=FIXED_NOW + timedelta(days=7))
    assert collect_sorted(pools.pool_volume(catalog), "span") == [("30d",), ("all",)]


def test_batch_transfer_truncates_to_shorter_array(after):
    batch_log = make_json_log(
        "TransferBatch", ids=[2**255, "b", "c"], values=["1.5", "many"]
    )
    transfers_df = nfts.nft_transfers(
        after("nft", make_json_log("init_nft"), batch_log)
    )
    expected = [(1, str(2**255), Decimal("1.5")), (2, "b", None)]
    assert collect_sorted(transfers_df, "item_pos", "token_id", "amount") == expected


def test_payment_token_addition_overrides_removal_in_same_block(after):
    logs = (
        make_json_log(f"payment_token_{action}", token="x")
        for action in ("added", "removed")
    )
    assert collect_sorted(
        market.market_payment_tokens(after("market", *logs)), "active"
    ) == [(True,)]


def test_joiner_plays_x_after_paying_for_first_move(after):
    moves = ("m|1|bo|0", "m|1|bo|4", "m|1|ann|4", "m|1|ann|9", "m|1|stranger|8")
    boards_df = games.game_boards(after("game", "c|1|ann|0|x|1", "j|1|bo|0.5", *moves))
    assert collect_sorted(boards_df, "x_player", "board_string") == [
        ("bo", "100020000")
    ]


def test_next_player_and_move_type_follow_opening_sequence(after):
    steps = ["place"] * 3 + ["choose|||add"] + ["add"] * 2 + ["color||2"]
    logs = []
    for game_id in range(len(steps) + 1):
        logs += [f"c|{game_id}|ann|0|x|3", f"j|{game_id}|bo"]
        logs += [f"s|{game_id}|any|{step}" for step in steps[:game_id]]
    turns_df = games.game_turns(after("game", *logs))
    assert [
        row[1:]
        for row in collect_sorted(turns_df, "game_id", "next_turn_player", "movetype")
    ] == [
        *[("ann", "s_1")] * 3,
        *[("bo", "s_2")] * 3,
        ("ann", "s_3"),
        ("ann", "m"),
    ]


def test_resignation_credits_opponent_only_in_stats_by_type(after):
    catalog = after("game", "c|1|ann|0|x|1", "j|1|bo", "r|1|ann")
    overall = collect_sorted(
        players.player_stats(catalog), "player", "resigns", "active_games"
    )
    by_type = collect_sorted(
        players.player_stats_by_type(catalog), "player", "wins", "losses"
    )
    assert (overall, by_type) == (
        [("ann", 1, 0), ("bo", 0, 1)],
        [("ann", 0, 1), ("bo", 1, 0)],
    )


def test_leaderboard_counts_payout_once_per_purchase(after):
    catalog = after("lottery", "lc|1|ann", "lj|1|bo|1|1", "lj|1|bo|2|2", "lp|1|bo|10")
    columns = ("total_spent", "total_winnings", "roi_multiplier")
    assert collect_sorted(lottery.lottery_leaderboard(catalog), *columns) == [
        (3, 20, Decimal("6.67"))
    ]


def test_escrow_state_reports_latest_decision_and_closed_flag(after):
    created_logs = [
        make_json_log("cr", id=escrow_id, f="ann", t="bo", am="2.5")
        for escrow_id in (1, 2, None)
    ]
    update_logs = [
        make_json_log("de", id=1, d="release"),
        make_json_log("de", id=1, d="refund"),
        make_json_log("cl", id=2),
    ]
    states_df = escrow.escrow_state(
        after("escrow", *created_logs, *update_logs, make_json_log("cl", o="lost"))
    )
    amount = Decimal("2.5")
    assert collect_typed_rows(
        states_df,
        escrow_id="bigint",
        amount=AMOUNT_TYPE,
        decision="string",
        closed="boolean",
    ) == [
        (None, amount, None, False),
        (1, amount, "refund", False),
        (2, amount, None, True),
    ]


def test_high_bid_uses_latest_bid_even_if_lower(after):
    logs = [
        make_json_log("auction_created", auctionId=auction_id)
        for auction_id in (1, 2, 3)
    ]
    logs += [make_json_log("bid_placed", auctionId=1, bidder="ann", bidAmount="90")]
    logs += [make_json_log("bid_placed", auctionId=1, bidder="bo", bidAmount="7")]
    logs += [
        make_json_log("auction_settled", auctionId=2),
        make_json_log("auction_cancelled", auctionId=3),
    ]
    auctions_df = market.market_auctions(after("market", *logs))
    assert collect_typed_rows(
        auctions_df,
        auction_id="bigint",
        high_bid="string",
        settled="boolean",
        active="boolean",
    ) == [(1, "7", False, True), (2, None, True, False), (3, None, False, False)]


def test_offer_is_active_until_filled_or_cancelled(after):
    logs = [
        make_json_log("offer_made", offerId=offer_id, amount=5)
        for offer_id in (1, 2, 3)
    ]
    logs += [
        make_json_log("offer_accepted", offerId=offer_id, amount=amount)
        for offer_id, amount in ((1, 2), (2, 9))
    ]
    offers_df = market.market_offers(
        after("market", make_json_log("offer_cancelled", offerId=3), *logs)
    )
    actual = collect_typed_rows(
        offers_df, offer_id="bigint", amount=AMOUNT_TYPE, active="boolean"
    )
    assert actual == [(1, 3, True), (2, 0, False), (3, 5, False)]


def test_ended_rental_retains_latest_renter(after):
    logs = [make_json_log("rentalListed", rentalId=rental_id) for rental_id in (1, 2)]
    logs += [
        make_json_log("rented", rentalId=1, renter=renter, until=end_block)
        for renter, end_block in (("al", 9), ("bo", 8))
    ]
    logs += [
        make_json_log("rentalEnded", rentalId=1),
        make_json_log("rentalDelisted", rentalId=2),
    ]
    rentals_df = market.market_rentals(after("market", *logs))
    assert collect_typed_rows(
        rentals_df,
        rental_id="bigint",
        renter="string",
        end_block="bigint",
        active="boolean",
    ) == [(1, "bo", 8, True), (2, None, None, False)]


def test_registered_marketplace_uses_template_start_height(spark, sample):
    rules = Export(spark, sample).rules
    address = rules.address_of("market")
    logs_df = table(
        spark,
        "contract_logs",
        [make_raw_log(1, 5, address, make_json_log("listed", listingId=1))],
    )
    for registry_rows in ([], [(1, address, "init_token")]):
        registry_df = table(spark, "discovered_contracts", registry_rows)
        catalog = Catalog(
            LogEvents(logs_df, rules, registry_df.distinct), spark.table, FIXED_NOW
        )
        assert market.market_listings(catalog).count() == len(registry_rows)


def test_token_overview_falls_back_to_initial_owner(after):
    logs = [
        make_json_log("init_token", owner="ann"),
        make_token_transfer_log("", "bo", 10),
        make_token_transfer_log("bo", "", "0.25"),
    ]
    logs += [
        make_token_transfer_log(None, "bo", 99),
        make_json_log("ownerChange", newOwner="cy"),
        make_json_log("ownerChange"),
    ]
    overview_df = tokens.token_overview(
        after("token", *logs, make_json_log("unpaused"), make_json_log("paused"))
    )
    actual = collect_typed_rows(
        overview_df, owner="string", current_supply=AMOUNT_TYPE, paused="boolean"
    )
    assert actual == [("ann", Decimal("9.75"), True)]


def test_nft_overview_counts_all_transferred_tokens(after):
    logs = [
        make_nft_transfer_log("", "ann", "a", 5),
        make_nft_transfer_log("ann", "", "a", 2),
    ]
    logs += [
        make_nft_transfer_log("ann", "bo", "b", 1),
        make_json_log("ownerChange", newOwner="cy"),
    ]
    overview_df = nfts.nft_overview(
        after("nft", make_json_log("init_nft", owner="ann"), *logs)
    )
    assert collect_typed_rows(
        overview_df,
        owner="string",
        token_count="bigint",
        total_minted=AMOUNT_TYPE,
        total_burned=AMOUNT_TYPE,
    ) == [("cy", 2, 5, 2)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_token_totals_are_null_only_when_final_sum_overflows(after, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    huge_amount = 9 * 10**31
    max_amount = f"{'9' * 32}.999999"
    catalog = after(
        "token",
        make_token_transfer_log("", "ann", huge_amount),
        make_token_transfer_log("", "ann", huge_amount),
        make_token_transfer_log("ann", "", huge_amount),
    )
    assert collect_typed_rows(
        tokens.token_supply(catalog), current_supply=AMOUNT_TYPE
    ) == [(huge_amount,)]
    assert collect_typed_rows(tokens.token_balances(catalog), balance=AMOUNT_TYPE) == [
        (huge_amount,)
    ]
    mint_logs = [make_token_transfer_log("", "ann", huge_amount)] * 3 + [
        make_token_transfer_log("", "bo", max_amount)
    ]
    catalog = after("token", make_json_log("init_token"), *mint_logs)
    balances = collect_sorted(tokens.token_balances(catalog), "account", "balance")
    assert balances == [("ann", None), ("bo", Decimal(max_amount))]
    assert collect_sorted(tokens.token_overview(catalog), "current_supply") == [(None,)]


def test_fill_overflow_does_not_affect_other_listings(after, any_mode):
    logs = [
        make_json_log("listed", listingId=listing_id, amount=5)
        for listing_id in (1, 2, 3)
    ]
    fills = [
        (1, HUGE_AMOUNT),
        (1, HUGE_AMOUNT),
        (2, HUGE_AMOUNT),
        (2, HUGE_AMOUNT),
        (2, -HUGE_AMOUNT),
        (2, 2 - HUGE_AMOUNT),
    ]
    logs += [
        make_json_log("bought", listingId=listing_id, amount=amount)
        for listing_id, amount in fills
    ]
    listings_df = market.market_listings(after("market", *logs))
    actual = collect_typed_rows(
        listings_df, listing_id="bigint", amount=AMOUNT_TYPE, active="boolean"
    )
    assert actual == [(1, None, None), (2, 3, True), (3, 5, True)]


def test_lottery_sales_overflow_propagates_null_to_dependent_totals(after, any_mode):
    logs = [
        "lc|1|ann",
        "lc|2|bo",
        "lc|3|bo",
        f"lj|1|cy|1|{HUGE_AMOUNT}",
        f"lj|1|cy|1|{HUGE_AMOUNT}",
        "lp|1|cy|1",
    ]
    catalog = after("lottery", *logs, "lj|2|di|1|0.5", f"lp|2|di|{HUGE_AMOUNT}")
    ticket_price = Decimal("0.5")
    states = collect_sorted(
        lottery.lottery_state(catalog), "lottery_id", "total_collected"
    )
    assert states == [(1, None), (2, ticket_price), (3, 0)]
    assert (
        collect_sorted(lottery.lottery_winners(catalog), "lottery_id", "lottery_pool")
        == states[:2]
    )
    creator_stats = collect_sorted(
        lottery.lottery_creator_stats(catalog), "creator", "total_volume"
    )
    assert creator_stats == [("ann", None), ("bo", ticket_price)]
    global_stats_df = lottery.lottery_global_stats(catalog)
    assert collect_typed_rows(
        global_stats_df, total_volume=AMOUNT_TYPE, total_tickets_sold=AMOUNT_TYPE
    ) == [(None, 3)]
    leaderboard = collect_sorted(
        lottery.lottery_leaderboard(catalog), "total_spent", "roi_multiplier"
    )
    assert leaderboard == [(None, 0), (ticket_price, None)]


def test_wallet_views_report_positive_holdings_and_unbacked_listings(after):
    listing_log = make_json_log(
        "listed", listingId=1, seller="ann", nftContract="nft", tokenId="a", amount=5
    )
    catalog = after(
        "token",
        make_token_transfer_log("", "ann", 1),
        make_token_transfer_log("bo", "", 1),
        nft=[
            make_json_log("init_nft"),
            make_nft_transfer_log("", "ann", "a", 3),
            make_nft_transfer_log("", "ann", "b", 4),
        ],
        pool=["add_liq|ann|1|1|2", "rem_liq|ann|1|1|2"],
        market=[listing_log],
    )
    portfolio_df = wallets.account_portfolio(catalog)
    assert collect_typed_rows(
        portfolio_df,
        account="string",
        tokens_held="bigint",
        nft_copies=AMOUNT_TYPE,
        pools_held="bigint",
    ) == [("ann", 1, 7, 0)]
    unbacked_df = wallets.unbacked_listings(catalog)
    assert collect_typed_rows(
        unbacked_df, held_amount=AMOUNT_TYPE, shortfall=AMOUNT_TYPE
    ) == [(3, 2)]
