"""Leaderboard views for board-game players."""

from pyspark.sql import DataFrame

from chainfold.functions.numbers import rounded_ratio
from chainfold.operators.grouping import aggregate, in_event_tables, union_by_name
from chainfold.operators.joins import lookup, with_event_aggregates
from chainfold.operators.rollups import Count, Maximum, Rollup
from chainfold.plans.catalog import Catalog, rollup_view
from chainfold.plans.timings import Periods
from chainfold.views.games import GAME_END_TABLES

_TABLES = ("game_created", "game_joined", *GAME_END_TABLES)
_OUTCOME_PLAYER = "coalesce(winner, resigner, timedout)"
_OUTCOME_TABLES = {
    "wins": "game_won",
    "resigns": "game_resign",
    "timeouts": "game_timeout",
}


def _results(catalog: Catalog, end_event_filter: str = "true") -> DataFrame:
    """Return each player's result per game, or null if no end event matches ``end_event_filter``.

    An end event determines the result for every participant, so only the latest one per game is
    joined to the participants. This avoids a many-to-many join.
    """
    catalog = catalog.sharing(*_TABLES)
    creators = catalog.events("game_created").selectExpr(
        "game_id", "game_type", "actor AS player"
    )
    join_events = catalog.events("game_joined").selectExpr("game_id", "actor AS player")
    joiners = lookup(
        join_events, creators.drop("player").distinct(), ["game_id"], "inner"
    )
    end_events = catalog.events(*GAME_END_TABLES).selectExpr(
        "*", f"{_OUTCOME_PLAYER} AS named"
    )
    player_games = with_event_aggregates(
        union_by_name(creators, joiners).filter("player IS NOT NULL").distinct(),
        end_events.filter(
            f"{end_event_filter} AND (named IS NOT NULL OR {in_event_tables('game_draw')})"
        ),
        "game_id",
        f"max(struct(ts, block_height, log_id, named, {in_event_tables('game_won')} AS won)) AS ending",
        hot=True,
    )
    result_expr = """CASE WHEN ending IS NULL THEN NULL
                     WHEN ending.named IS NULL THEN 'draw'
                     WHEN (ending.named = player) = ending.won THEN 'win'
                     ELSE 'loss' END AS result"""
    return player_games.selectExpr(
        "game_id", "player", "game_type", "ending.ts", result_expr
    )


def _build_leaderboard(player_games: DataFrame) -> Rollup:
    metrics = {
        "games_played": Count(),
        "wins": Count("result = 'win'"),
        "draws": Count("result = 'draw'"),
        "losses": Count("result = 'loss'"),
        "active_games": Count("result IS NULL"),
        # A game's result is only ever superseded by a later one.
        "last_result_ts": Maximum("ts"),
    }

    def finalize_stats(stats: DataFrame) -> DataFrame:
        return stats.filter("active_games < games_played").selectExpr(
            "* EXCEPT (last_result_ts)",
            f"CAST({rounded_ratio('wins', 'games_played', 4)} AS decimal(5,4)) AS win_ratio",
            "last_result_ts",
        )

    keys = ["player", "game_type"]
    return Rollup(
        player_games,
        keys,
        metrics,
        ["game_id"],
        lambda summary: summary.shown_as(finalize_stats),
    )


@rollup_view
def player_stats(catalog: Catalog) -> Rollup:
    """Count each player's games by the outcome events that reference the player.

    The opponent in a finished game is not referenced and so counts as active, and a draw is
    attributed only to the creator. ``player_stats_by_type`` assigns a result to both players.
    """
    catalog = catalog.sharing(*_TABLES)
    keys_not_null = "game_id IS NOT NULL AND player IS NOT NULL"
    events = catalog.events("game_created", "game_joined", *_OUTCOME_TABLES.values())
    player_games = aggregate(
        events.selectExpr("*", f"coalesce(actor, {_OUTCOME_PLAYER}) AS player"),
        ["game_id", "player"],
        f"count_if({in_event_tables('game_created', 'game_joined')}) AS entries",
        *(
            f"count_if({in_event_tables(table)} AND {keys_not_null}) AS {name}"
            for name, table in {**_OUTCOME_TABLES, "creations": "game_created"}.items()
        ),
    ).filter("entries > 0")
    player_games = with_event_aggregates(
        player_games,
        catalog.events("game_draw"),
        "game_id",
        "count(*) AS game_draws",
        hot=True,
    ).selectExpr("*", "if(game_draws > 0, creations, 0) AS draws")
    outcome_columns = [*_OUTCOME_TABLES, "draws"]
    outcome_count_expr = " + ".join(outcome_columns)
    metrics = {
        "total_games": Count(f"greatest({outcome_count_expr}, 1)"),
        **{name: Count(name) for name in outcome_columns},
        "active_games": Count(f"{outcome_count_expr} = 0"),
    }
    return Rollup(player_games, ["player"], metrics, ["game_id"])


@rollup_view
def player_stats_by_type(catalog: Catalog) -> Rollup:
    """Return all-time wins, draws and losses per player and game type."""
    return _build_leaderboard(_results(catalog))


@rollup_view
def player_season_stats(catalog: Catalog) -> Rollup:
    """Return wins, draws and losses per player and game type for the current quarter."""
    today = f"date_from_unix_date(int(unix_seconds({catalog.now(Periods(months=3))}) div 86400))"
    quarter_start = (
        f"make_timestamp(year({today}), 3 * quarter({today}) - 2, 1, 0, 0, 0, 'UTC')"
    )
    return _build_leaderboard(
        _results(catalog, f"ts >= {quarter_start}").filter("result IS NOT NULL")
    )
