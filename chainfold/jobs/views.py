"""Job wrappers that run each view on an export. See the views for their output descriptions."""

from chainfold.jobs.setting import make_export_job
from chainfold.views import (
    activity,
    bridge,
    dao,
    escrow,
    games,
    lottery,
    market,
    nfts,
    players,
    pools,
    system,
    tokens,
    wallets,
)

contract_types = make_export_job(system.contract_types)
trailing_activity = make_export_job(activity.trailing_activity)

pool_registry = make_export_job(pools.pool_registry)
pool_liquidity = make_export_job(pools.pool_liquidity)
pool_positions = make_export_job(pools.pool_positions)
pool_volume = make_export_job(pools.pool_volume)
pool_fees = make_export_job(pools.pool_fees)
pool_fees_by_asset = make_export_job(pools.pool_fees_by_asset)
pool_stabilizer_stats = make_export_job(pools.pool_stabilizer_stats)
pool_recent_swaps = make_export_job(pools.pool_recent_swaps)

bridge_stats = make_export_job(bridge.bridge_stats)
bridge_volume = make_export_job(bridge.bridge_volume)
bridge_recent_deposits = make_export_job(bridge.bridge_recent_deposits)
bridge_balances = make_export_job(bridge.bridge_balances)

token_registry = make_export_job(tokens.token_registry)
token_balances = make_export_job(tokens.token_balances)
token_supply = make_export_job(tokens.token_supply)
token_owner = make_export_job(tokens.token_owner)
token_paused = make_export_job(tokens.token_current_paused)
token_allowances = make_export_job(tokens.token_allowances)
token_overview = make_export_job(tokens.token_overview)

nft_registry = make_export_job(nfts.nft_registry)
nft_transfers = make_export_job(nfts.nft_transfers)
nft_template_tokens = make_export_job(nfts.nft_template_tokens)
nft_token_info = make_export_job(nfts.nft_token_info)
nft_balances = make_export_job(nfts.nft_balances)
nft_token_supply = make_export_job(nfts.nft_token_supply)
nft_token_count = make_export_job(nfts.nft_token_count)
nft_owner = make_export_job(nfts.nft_owner)
nft_paused = make_export_job(nfts.nft_current_paused)
nft_overview = make_export_job(nfts.nft_overview)

market_listings = make_export_job(market.market_listings)
market_offers = make_export_job(market.market_offers)
market_auctions = make_export_job(market.market_auctions)
market_bundles = make_export_job(market.market_bundles)
market_swaps = make_export_job(market.market_swaps)
market_rentals = make_export_job(market.market_rentals)
market_mint_spots = make_export_job(market.market_mint_spots)
market_token_listings = make_export_job(market.market_token_listings)
market_payment_tokens = make_export_job(market.market_payment_tokens)

dao_events = make_export_job(dao.dao_events)
dao_votes = make_export_job(dao.dao_votes)
dao_membership = make_export_job(dao.dao_membership)
dao_treasury_movements = make_export_job(dao.dao_treasury_movements)
dao_stake_balances = make_export_job(dao.dao_stake_balances)
dao_proposal_states = make_export_job(dao.dao_proposal_states)
dao_proposal_summary = make_export_job(dao.dao_proposal_summary)
dao_project_overview = make_export_job(dao.dao_project_overview)
dao_proposal_overview = make_export_job(dao.dao_proposal_overview)
dao_notification_audience = make_export_job(dao.dao_notification_audience)

escrow_events = make_export_job(escrow.escrow_events)
escrow_latest_decision = make_export_job(escrow.escrow_latest_decision)
escrow_state = make_export_job(escrow.escrow_state)
escrow_open = make_export_job(escrow.escrow_open)

game_events = make_export_job(games.game_events)
player_activity = make_export_job(games.player_activity)
game_state = make_export_job(games.game_state)
games_completed = make_export_job(games.games_completed)
games_active = make_export_job(games.games_active)
games_waiting = make_export_job(games.games_waiting)
game_boards = make_export_job(games.game_boards)
game_turns = make_export_job(games.game_turns)
game_joins = make_export_job(games.game_joins)
game_moves = make_export_job(games.game_moves)

player_stats = make_export_job(players.player_stats)
player_stats_by_type = make_export_job(players.player_stats_by_type)
player_season_stats = make_export_job(players.player_season_stats)

lottery_events = make_export_job(lottery.lottery_events)
lottery_recent_activity = make_export_job(lottery.lottery_recent_activity)
lottery_metadata = make_export_job(lottery.lottery_latest_metadata)
lottery_state = make_export_job(lottery.lottery_state)
lotteries_active = make_export_job(lottery.lotteries_active)
lotteries_completed = make_export_job(lottery.lotteries_completed)
lottery_detail = make_export_job(lottery.lottery_detail)
lottery_participation = make_export_job(lottery.lottery_participation)
lottery_leaderboard = make_export_job(lottery.lottery_leaderboard)
lottery_winners = make_export_job(lottery.lottery_winners)
lottery_creator_stats = make_export_job(lottery.lottery_creator_stats)
lottery_global_stats = make_export_job(lottery.lottery_global_stats)

account_portfolio = make_export_job(wallets.account_portfolio)
unbacked_listings = make_export_job(wallets.unbacked_listings)
