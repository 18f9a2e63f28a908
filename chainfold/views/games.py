"""Board game views derived from recorded events. They do not simulate games or detect wins."""

from pyspark.sql import DataFrame

from chainfold.functions.sql import is_in, translate
from chainfold.functions.text import full_match
from chainfold.operators.grouping import (
    aggregate,
    in_event_tables,
    latest_event,
    any_match,
)
from chainfold.operators.joins import salted_left_join, lookup, with_event_aggregates
from chainfold.plans.catalog import Catalog, view
from chainfold.views.common import (
    event_type_expr,
    join_follow_up_aggregates,
    app_table_names,
)

# Board (width, height) by game type.
BOARD_SIZES = {1: (3, 3), 2: (7, 6), 3: (15, 15), 4: (5, 5), 5: (5, 5), 6: (15, 15)}

# Game types with an opening phase in which the players can swap sides.
OPENING_TYPES = (3, 6)

GAME_END_TABLES = app_table_names("game", "won", "resign", "timeout", "draw")
_ACTION_TABLES = app_table_names("game", "created", "joined", "move", "swap")
_HAS_OPENING = f"({is_in('game_type', OPENING_TYPES)}) IS TRUE"
_LATEST_JOIN = (
    f"{latest_event('actor', 'fmp', where=in_event_tables('game_joined'))} AS joining"
)


def _sides(swap_condition: str) -> tuple[str, str]:
    """Build expressions assigning X to the creator and O to the joiner, unless they swapped sides."""
    return (
        f"if({swap_condition}, joiner, creator) AS x_player",
        f"if({swap_condition}, creator, joiner) AS o_player",
    )


def _get_unfinished_games(catalog: Catalog) -> DataFrame:
    """Return the creation events of unfinished games with sides, last move and opening steps."""
    choice_condition = "operation = 'choose' AND choice IS NOT NULL"
    swap_condition = "choice = 'swap' OR operation = 'color' AND color = 2"
    games = join_follow_up_aggregates(
        catalog,
        "game_created",
        ["game_joined", "game_move", "game_swap", *GAME_END_TABLES],
        "game_id",
        _LATEST_JOIN,
        f"{latest_event('actor', 'ts', where=in_event_tables('game_move'))} AS last_move",
        f"{latest_event('choice', where=choice_condition)}.choice AS chosen",
        f"{any_match(swap_condition)} AS traded",
        f"{any_match(in_event_tables(*GAME_END_TABLES))} AS ended",
        *(
            f"count_if(operation = '{op}') AS {op}_steps"
            for op in ("place", "add", "choose", "color")
        ),
    )
    bought_first_move = full_match("joining.fmp", "(?i)true")
    return games.filter("ended IS NOT TRUE").selectExpr(
        "* EXCEPT (actor)",
        "actor AS creator",
        "joining.actor AS joiner",
        *_sides(f"{bought_first_move} OR {_HAS_OPENING} AND traded"),
    )


@view
def game_events(catalog: Catalog) -> DataFrame:
    """Return all game events in one feed."""
    return catalog.events(*_ACTION_TABLES, *GAME_END_TABLES).selectExpr(
        "log_id",
        event_type_expr("game"),
        "game_id",
        "actor",
        "fmp",
        "cell",
        "winner",
        "resigner",
        "timedout",
        "operation",
        "choice",
        "color",
        "block_height",
    )


@view
def player_activity(catalog: Catalog) -> DataFrame:
    """Return every creation, join, move and opening step with the player who made it."""
    actions = catalog.events(*_ACTION_TABLES).selectExpr(
        "log_id", "actor AS player", event_type_expr("game"), "game_id", "block_height"
    )
    return actions.withColumnRenamed("event_type", "action")


@view
def game_state(catalog: Catalog) -> DataFrame:
    """Return each game with its latest event of each type and a ``completed`` flag."""
    games = join_follow_up_aggregates(
        catalog,
        "game_created",
        [*_ACTION_TABLES, *GAME_END_TABLES],
        "game_id",
        _LATEST_JOIN,
        f"{latest_event('winner', where=in_event_tables('game_won'))}.winner AS winner",
        f"{latest_event('resigner', where=in_event_tables('game_resign'))}.resigner AS resigner",
        f"{latest_event('timedout', where=in_event_tables('game_timeout'))}.timedout AS timedout",
        f"{latest_event('actor', 'cell', where=in_event_tables('game_move'))} AS move",
        f"{latest_event('actor', 'operation', 'color', 'choice', where=in_event_tables('game_swap'))} AS step",
        f"{any_match(in_event_tables('game_draw'))} AS drawn",
        "max(ts) AS last_event_ts",
    )
    return games.selectExpr(
        "log_id",
        "game_id",
        "actor AS creator",
        "betamount",
        "betasset",
        "game_type",
        "name",
        "joining.actor AS joined_by",
        "winner",
        "resigner",
        "timedout",
        "move.actor AS last_move_by",
        "move.cell AS last_move_cell",
        "step.actor AS last_swap_by",
        *(
            f"step.{name} AS last_swap_{name}"
            for name in ("operation", "color", "choice")
        ),
        "last_event_ts",
        "coalesce(winner, resigner, timedout) IS NOT NULL OR drawn IS TRUE AS completed",
    )


@view
def games_completed(catalog: Catalog) -> DataFrame:
    """Return the games that ended in a win, resignation, timeout or draw."""
    return game_state(catalog).filter("completed").drop("completed")


@view
def games_active(catalog: Catalog) -> DataFrame:
    """Return the games that are not completed, whether or not anyone has joined."""
    return game_state(catalog).filter("NOT completed").drop("completed")


@view
def games_waiting(catalog: Catalog) -> DataFrame:
    """Return the games that nobody has joined and that have not ended."""
    catalog = catalog.sharing("game_created", "game_joined", *GAME_END_TABLES)
    unavailable_ids = (
        catalog.events("game_joined", *GAME_END_TABLES).selectExpr("game_id").distinct()
    )
    return lookup(
        catalog.events("game_created"), unavailable_ids, ["game_id"], "left_anti"
    ).selectExpr(
        "log_id",
        "game_id",
        "actor AS creator",
        "betamount",
        "betasset",
        "game_type",
        "fmcosts",
        "name",
        "block_height AS created_block",
    )


@view
def game_boards(catalog: Catalog) -> DataFrame:
    """Return the board of each game of a known type, with cells as 1 (X), 2 (O) or 0 (neither).

    Moves are first deduplicated to the latest per cell, so ``marks`` is bounded by the board size.
    """
    catalog = catalog.sharing(*_ACTION_TABLES)
    max_cells = max(width * height for width, height in BOARD_SIZES.values())
    latest_per_cell = aggregate(
        catalog.events("game_joined", "game_move"),
        ["game_id", f"if(cell BETWEEN 0 AND {max_cells - 1}, cell, NULL) AS place"],
        _LATEST_JOIN,
        f"{latest_event('actor')}.actor AS mover",
    )
    games = with_event_aggregates(
        catalog.events("game_created").filter(is_in("game_type", BOARD_SIZES)),
        latest_per_cell,
        "game_id",
        "max(joining).actor AS joiner",
        "max(joining).fmp AS fmp",
        "map_from_entries(collect_list(struct(place, mover)) FILTER (WHERE place >= 0)) AS marks",
    ).withColumnRenamed("actor", "creator")

    swaps = (
        catalog.events("game_swap")
        .filter("choice = 'swap'")
        .selectExpr("game_id", "actor")
    )
    for role in ("creator", "joiner"):
        swap_flags = swaps.distinct().selectExpr(
            "game_id", f"actor AS {role}", f"true AS by_{role}"
        )
        games = lookup(games, swap_flags, ["game_id", role])

    paid_for_first_move = full_match("fmp", r"(?=.*[1-9])\d+(\.\d+)?")
    widths, heights = (
        {game_type: size[axis] for game_type, size in BOARD_SIZES.items()}
        for axis in (0, 1)
    )
    mark_expr = (
        "CASE marks[cell] WHEN x_player THEN '1' WHEN o_player THEN '2' ELSE '0' END"
    )
    board_expr = f"concat_ws('', transform(sequence(0L, width * height - 1), cell -> {mark_expr}))"
    return games.selectExpr(
        "log_id",
        "game_id",
        "game_type",
        "creator",
        "joiner",
        *_sides(
            f"{paid_for_first_move} OR {_HAS_OPENING} AND (by_creator OR by_joiner)"
        ),
        f"{translate('game_type', widths, 'int')} AS width",
        f"{translate('game_type', heights, 'int')} AS height",
        "marks",
    ).selectExpr("* EXCEPT (marks)", f"{board_expr} AS board_string")


@view
def game_turns(catalog: Catalog) -> DataFrame:
    """Return the next player and the expected move type for each unfinished game.

    In an opening, X places three stones (``s_1``). O then stays, swaps sides or adds two stones
    (``s_2``), after which X picks a colour (``s_3``). Any other move is a regular move (``m``).
    """
    opening_complete = "color_steps > 0 OR chosen IN ('swap', 'stay')"
    o_is_next = f"""CASE WHEN last_move.actor IS NOT NULL THEN last_move.actor = x_player
                         WHEN NOT {_HAS_OPENING} OR coalesce(place_steps, 0) = 0 THEN false
                         WHEN {opening_complete} THEN true
                         WHEN chosen = 'add' THEN add_steps < 2
                         ELSE place_steps >= 3 END"""
    move_type_expr = f"""CASE WHEN NOT {_HAS_OPENING} OR {opening_complete} THEN 'm'
                         WHEN coalesce(place_steps, 0) < 3 THEN 's_1'
                         WHEN choose_steps = 0 THEN 's_2'
                         WHEN chosen = 'add' THEN if(add_steps < 2, 's_2', 's_3')
                         ELSE 'm' END"""
    return _get_unfinished_games(catalog).selectExpr(
        "log_id",
        "game_id",
        "game_type",
        "creator",
        "joiner",
        "x_player",
        "o_player",
        "last_move.actor AS last_move_by",
        "last_move.ts AS last_move_ts",
        f"if({o_is_next}, o_player, x_player) AS next_turn_player",
        f"{move_type_expr} AS movetype",
        "betamount",
        "betasset",
        "fmcosts",
        "name",
    )


@view
def game_joins(catalog: Catalog) -> DataFrame:
    """Return every join event with its game's creator and name, for notifying the creator."""
    catalog = catalog.sharing("game_created", "game_joined")
    creations = catalog.events("game_created").selectExpr(
        "game_id",
        "log_id AS created_log_id",
        "actor AS game_creator",
        "name AS game_name",
    )
    join_events = salted_left_join(
        catalog.events("game_joined"), creations, ["game_id"], "created_log_id"
    )
    return join_events.selectExpr(
        "log_id",
        "created_log_id",
        "game_id",
        "actor",
        "fmp",
        "block_height",
        "ts",
        "tx_hash",
        "game_creator",
        "game_name",
    )


@view
def game_moves(catalog: Catalog) -> DataFrame:
    """Return every move with the player whose turn it is now, or null once the game has ended."""
    catalog = catalog.sharing(*_ACTION_TABLES, *GAME_END_TABLES)
    turns = _get_unfinished_games(catalog).selectExpr(
        "game_id",
        "log_id AS created_log_id",
        "if(last_move.actor = x_player, o_player, x_player) AS next_turn_player",
    )
    return salted_left_join(
        catalog.events("game_move"), turns, ["game_id"], "created_log_id"
    ).selectExpr(
        "log_id",
        "game_id",
        "actor",
        "cell",
        "block_height",
        "ts",
        "tx_hash",
        "next_turn_player",
    )
