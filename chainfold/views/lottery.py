"""Lottery views: sales, draws and payouts.

Creation and execution events can be logged more than once. A lottery has one *state* row per
(creation, execution) pair, or one per creation if it was never executed.
"""

from pyspark.sql import DataFrame

from chainfold.functions.numbers import rounded_ratio
from chainfold.operators.grouping import (
    aggregate,
    in_event_tables,
    safe_sum_or_null,
    safe_sum,
    latest_event,
    ordered_list,
    union_by_name,
)
from chainfold.operators.joins import salted_left_join, lookup, with_event_aggregates
from chainfold.operators.rollups import (
    Count,
    DistinctCount,
    Rollup,
    Total,
    total_of_subtotals,
)
from chainfold.operators.summaries import Summary, latest_events_summary
from chainfold.plans.catalog import Catalog, rollup_view, summary_view, view
from chainfold.plans.timings import Deadlines
from chainfold.views.common import event_type_expr, join_follow_up_aggregates

RECENT_EVENTS_LIMIT = 100

_CREATED = "lottery_created"
_EXECUTED = "lottery_executed"
_PURCHASE = "lottery_joined"
_PAYOUT = "lottery_payout"
_MAIN_TABLES = (_CREATED, _EXECUTED, _PURCHASE, _PAYOUT)
_ORIGIN_COLUMNS = ("block_height", "ts", "tx_hash")
_POSITION_ORDER = ("position", "log_id")
_DEDUCTION_COLUMNS = ("burned", "donated")
_PURCHASE_COLUMNS = ("tickets", "paid")


def _now_epoch_expr(catalog: Catalog) -> str:
    """Build an expression for the catalog's current time in epoch seconds, the unit of deadlines."""
    return f"(unix_micros({catalog.now(Deadlines(_CREATED, 'deadline'))}) / 1000000BD)"


def _states(catalog: Catalog) -> DataFrame:
    """Return the state rows: creation columns, plus execution columns in the struct ``draw``."""
    draws = catalog.events(_EXECUTED).selectExpr("lottery_id", "struct(*) AS draw")
    return salted_left_join(
        catalog.events(_CREATED), draws, ["lottery_id"], "draw.log_id"
    )


def _aggregate_lottery_stats(catalog: Catalog) -> DataFrame:
    """Return each creation with counts and sums over its state rows, without materializing them."""
    is_executed = "executed_at IS NOT NULL"
    creations = join_follow_up_aggregates(
        catalog,
        _CREATED,
        [_EXECUTED, _PURCHASE],
        "lottery_id",
        f"count_if({in_event_tables(_EXECUTED)}) AS executions",
        "count(executed_at) AS dated_executions",
        "count(DISTINCT participant) AS buyers",
        f"{safe_sum('tickets', in_event_tables(_PURCHASE))} AS tickets",
        *(f"{safe_sum(name)} AS {name}" for name in ("paid", *_DEDUCTION_COLUMNS)),
        *(
            f"{safe_sum(name, is_executed)} AS {name}_when_executed"
            for name in _DEDUCTION_COLUMNS
        ),
    )
    return creations.selectExpr(
        "*",
        "greatest(executions, 1L) AS states",
        "coalesce(dated_executions, 0) AS completed",
        f"if(deadline < {_now_epoch_expr(catalog)}, 0, states - completed) AS active",
    )


def _total_over_creations(subtotal: str) -> Total:
    """Sum ``subtotal`` over ``_aggregate_lottery_stats``, using 0 for creations with no follow-ups."""
    return total_of_subtotals(f"if(executions IS NULL, 0, {subtotal})")


@view
def lottery_events(catalog: Catalog) -> DataFrame:
    """Return all lottery events except metadata in one feed."""
    tables = (
        _CREATED,
        _PURCHASE,
        _EXECUTED,
        _PAYOUT,
        "lottery_donation",
        "lottery_undistributed",
    )

    def null_unless_from(column: str, *source_tables: str) -> str:
        return f"if({in_event_tables(*source_tables)}, {column}, NULL)"

    return catalog.events(*tables).selectExpr(
        "log_id",
        event_type_expr("lottery"),
        "lottery_id",
        "creator",
        "name",
        "created_at",
        "deadline",
        "burn",
        "ticket",
        *(
            f"{null_unless_from(name, _CREATED)} AS {name}"
            for name in ("asset", "winners")
        ),
        "shares",
        "donation_account",
        "donation_percent",
        "participant",
        f"{null_unless_from('tickets', _PURCHASE)} AS tickets",
        "paid",
        "ticket_start",
        "ticket_end",
        "pool",
        "burned",
        "donated",
        "draw_value",
        f"{null_unless_from('tickets', _EXECUTED)} AS total_tickets",
        "participants",
        "executed_at",
        "winner",
        f"{null_unless_from('amount', _PAYOUT, 'lottery_undistributed')} AS amount",
        "share",
        "position",
        "recipient",
        "percent",
        *_ORIGIN_COLUMNS,
    )


@summary_view
def lottery_recent_activity(catalog: Catalog) -> Summary:
    """Return the latest lottery events, each with its actor and ticket count or amount."""
    output_columns = (
        "place",
        "log_id",
        "event_type",
        "lottery_id",
        "coalesce(creator, participant, winner, recipient) AS actor",
        "coalesce(tickets, amount) AS value",
        "asset",
        "ts",
        "tx_hash",
    )
    return latest_events_summary(
        lottery_events(catalog), RECENT_EVENTS_LIMIT, *output_columns
    )


@view
def lottery_latest_metadata(catalog: Catalog) -> DataFrame:
    """Return the latest metadata for each lottery that has any."""
    latest_expr = f"{latest_event('metadata', 'ts', 'tx_hash')} AS newest"
    return aggregate(
        catalog.events("lottery_metadata"), ["lottery_id"], latest_expr
    ).selectExpr(
        "lottery_id", "newest.metadata", *(f"newest.{name}" for name in _ORIGIN_COLUMNS)
    )


@view
def lottery_state(catalog: Catalog) -> DataFrame:
    """Return each state row with its sales, draw and winners.

    Exactly at its deadline, an unexecuted lottery is neither active nor closed.
    """
    catalog = catalog.sharing(*_MAIN_TABLES)
    states = with_event_aggregates(
        _states(catalog),
        catalog.events(_PURCHASE, _PAYOUT),
        "lottery_id",
        "count(DISTINCT participant) AS buyers",
        *(f"{safe_sum(name)} AS {name}" for name in _PURCHASE_COLUMNS),
        f"{safe_sum_or_null('amount')} AS total_paid_to_winners",
        f"{ordered_list('struct(winner, amount)', _POSITION_ORDER, in_event_tables(_PAYOUT))} AS payouts",
    )
    now = _now_epoch_expr(catalog)
    return states.selectExpr(
        "log_id",
        "draw.log_id AS executed_log_id",
        "lottery_id",
        "creator",
        "name",
        "created_at",
        "deadline",
        "burn AS burn_percent",
        "ticket AS ticket_price",
        "asset",
        "winners AS winner_count",
        "shares AS winner_shares",
        "donation_account",
        "donation_percent",
        "block_height AS created_block",
        "ts AS created_ts",
        "coalesce(buyers, 0) AS unique_participants",
        "if(buyers IS NULL, 0, tickets) AS total_tickets_sold",
        "if(buyers IS NULL, 0, paid) AS total_collected",
        "draw.executed_at IS NOT NULL AS is_executed",
        f"is_executed OR (deadline < {now}) IS TRUE AS is_closed",
        f"NOT is_executed AND (deadline > {now}) IS TRUE AS is_active",
        "draw.pool",
        "draw.burned",
        "draw.donated",
        "draw.draw_value",
        "draw.executed_at",
        "draw.block_height AS executed_block",
        "draw.ts AS executed_ts",
        "payouts.winner AS winners",
        "payouts.amount AS winner_amounts",
        "total_paid_to_winners",
    )


@view
def lotteries_active(catalog: Catalog) -> DataFrame:
    """Return the lotteries that are still selling tickets."""
    return lottery_state(catalog).filter("is_active")


@view
def lotteries_completed(catalog: Catalog) -> DataFrame:
    """Return the lotteries that have been drawn."""
    return lottery_state(catalog).filter("is_executed")


@view
def lottery_detail(catalog: Catalog) -> DataFrame:
    """Return each state row with all its purchases and payouts as ordered arrays.

    Each array must fit in a single row. ``lottery_participation`` and ``lottery_winners`` expose
    the same data as separate rows and scale to lotteries of any size.
    """
    purchase_struct = "struct(participant, tickets, paid, ticket_start, ticket_end, ts)"
    payout_struct = "struct(winner, amount, share, position)"
    catalog = catalog.sharing(*_MAIN_TABLES)
    states = with_event_aggregates(
        _states(catalog),
        catalog.events(_PURCHASE, _PAYOUT),
        "lottery_id",
        f"{ordered_list(purchase_struct, ['block_height', 'log_id'], in_event_tables(_PURCHASE))} AS participants",
        f"{ordered_list(payout_struct, _POSITION_ORDER, in_event_tables(_PAYOUT))} AS winner_details",
    )
    return states.selectExpr(
        "log_id",
        "draw.log_id AS executed_log_id",
        "lottery_id",
        "creator",
        "name",
        "participants",
        "winner_details",
    )


@view
def lottery_participation(catalog: Catalog) -> DataFrame:
    """Return each purchase in a known lottery, once per state row and per payout to its buyer."""
    catalog = catalog.sharing(*_MAIN_TABLES)
    states = _states(catalog).selectExpr(
        "lottery_id",
        "name AS lottery_name",
        "draw.executed_at IS NOT NULL AS is_executed",
    )
    payouts = catalog.events(_PAYOUT).selectExpr(
        "lottery_id",
        "winner AS participant",
        "log_id AS payout_id",
        "amount",
        "position",
    )
    join_keys = ["lottery_id", "participant"]
    purchases = salted_left_join(
        catalog.events(_PURCHASE), payouts, join_keys, "payout_id"
    )
    return lookup(purchases, states, ["lottery_id"], "inner").selectExpr(
        "log_id",
        "participant",
        "lottery_id",
        "lottery_name",
        "tickets",
        "paid",
        "asset",
        "ticket_start",
        "ticket_end",
        "block_height",
        "ts",
        "is_executed",
        "payout_id IS NOT NULL AS is_winner",
        "amount AS win_amount",
        "position AS win_position",
    )


@rollup_view
def lottery_leaderboard(catalog: Catalog) -> Rollup:
    """Compute each participant's totals over the rows of ``lottery_participation``.

    That view repeats each purchase per payout and each payout per purchase, inflating the sums of
    participants with several. This join fan-out is reproduced from counts without materializing it.
    """
    catalog = catalog.sharing(*_MAIN_TABLES)
    lotteries = aggregate(
        catalog.events(_CREATED, _EXECUTED),
        ["lottery_id"],
        f"count_if({in_event_tables(_CREATED)}) * greatest(count_if({in_event_tables(_EXECUTED)}), 1) AS states",
    ).filter("states > 0")
    entries = aggregate(
        catalog.events(_PURCHASE, _PAYOUT),
        ["lottery_id", "coalesce(participant, winner) AS address"],
        f"count_if({in_event_tables(_PURCHASE)}) AS purchases",
        "count(winner) AS payouts",
        *(f"{safe_sum(name)} AS {name}" for name in _PURCHASE_COLUMNS),
        *(f"count({name}) > 0 AS has_{name}" for name in _PURCHASE_COLUMNS),
        f"{safe_sum('amount', 'winner IS NOT NULL')} AS won",
    ).filter("purchases > 0")
    fan_out = "states * greatest(payouts, 1)"
    metrics = {
        "lotteries_entered": Count(),
        "lotteries_won": Count("payouts > 0"),
        **{
            name: total_of_subtotals(f"try_multiply({name}, {fan_out})")
            for name in _PURCHASE_COLUMNS
        },
        **{f"with_{name}": Count(f"has_{name}") for name in _PURCHASE_COLUMNS},
        "total_winnings": total_of_subtotals("try_multiply(won, states * purchases)"),
    }
    entries = lookup(entries, lotteries, ["lottery_id"], "inner")
    return Rollup(
        entries,
        ["address"],
        metrics,
        ["lottery_id"],
        lambda summary: summary.shown_as(_add_leaderboard_ratios),
    )


def _add_leaderboard_ratios(participants: DataFrame) -> DataFrame:
    """Select the leaderboard metrics and add net profit, win rate and ROI multiplier."""
    participants = participants.selectExpr(
        "address",
        "lotteries_entered",
        "lotteries_won",
        "if(with_tickets > 0, tickets, NULL) AS total_tickets_purchased",
        "if(with_paid > 0, paid, NULL) AS total_spent",
        "total_winnings",
    )
    win_rate = rounded_ratio("100 * lotteries_won", "lotteries_entered", 2)
    roi_multiplier = rounded_ratio("total_winnings", "total_spent", 2)
    return participants.selectExpr(
        "*",
        "try_subtract(total_winnings, total_spent) AS net_profit",
        f"CAST({win_rate} AS decimal(5,2)) AS win_rate_percent",
        f"CAST({roi_multiplier} AS decimal(38,2)) AS roi_multiplier",
    )


@view
def lottery_winners(catalog: Catalog) -> DataFrame:
    """Return each payout in a known lottery, once per state row, with that lottery's total sales."""
    catalog = catalog.sharing(*_MAIN_TABLES)
    states = _states(catalog).selectExpr(
        "lottery_id", "name AS lottery_name", "creator", "asset", "draw.executed_at"
    )
    sales_exprs = (f"{safe_sum('paid')} AS paid", "true AS entered")
    states = with_event_aggregates(
        states, catalog.events(_PURCHASE), "lottery_id", *sales_exprs
    )
    payouts = catalog.events(_PAYOUT).drop("asset")
    return lookup(payouts, states, ["lottery_id"], "inner").selectExpr(
        "log_id",
        "lottery_id",
        "lottery_name",
        "creator",
        "asset",
        "winner",
        "amount",
        "share AS share_percent",
        "position",
        "if(entered, paid, 0) AS lottery_pool",
        "executed_at",
        *_ORIGIN_COLUMNS,
    )


@rollup_view
def lottery_creator_stats(catalog: Catalog) -> Rollup:
    """Compute each creator's totals over all state rows, counting a buyer once per state row."""
    metrics = {
        "lotteries_created": Count("states"),
        "lotteries_completed": Count("completed"),
        "lotteries_active": Count("active"),
        "total_volume": _total_over_creations("try_multiply(paid, states)"),
        "total_burned": _total_over_creations("burned_when_executed"),
        "total_donated": _total_over_creations("donated_when_executed"),
        "total_participants": Count("buyers * states"),
    }
    return Rollup(
        _aggregate_lottery_stats(catalog), ["creator"], metrics, ["lottery_id"]
    )


@rollup_view
def lottery_global_stats(catalog: Catalog) -> Rollup:
    """Compute one row of totals over all state rows, with distinct buyers across all purchases."""
    catalog = catalog.sharing(_CREATED, _EXECUTED, _PURCHASE)
    buyers = catalog.events(_PURCHASE).selectExpr("lottery_id", "participant")
    metrics = {
        "total_lotteries": Count("states"),
        "completed_lotteries": Count("completed"),
        "active_lotteries": Count("active"),
        "total_volume": _total_over_creations("try_multiply(paid, states)"),
        "total_burned": _total_over_creations("burned"),
        "total_donated": _total_over_creations("donated"),
        "total_tickets_sold": _total_over_creations("try_multiply(tickets, states)"),
        "unique_creators": DistinctCount("creator"),
        "unique_participants": DistinctCount("participant"),
    }
    return Rollup(
        union_by_name(_aggregate_lottery_stats(catalog), buyers),
        [],
        metrics,
        ["lottery_id"],
    )
