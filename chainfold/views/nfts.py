"""NFT collection views, limited to collections initialised since the catalog's cut-off."""

from functools import partial

from pyspark.sql import DataFrame

from chainfold.functions.documents import (
    escaped_elements,
    unescape_text,
    with_parsed_json,
)
from chainfold.functions.numbers import to_amount
from chainfold.functions.sql import literal
from chainfold.functions.text import trim_whitespace
from chainfold.operators.balances import SUPPLY_CHANGE, split_transfer_legs
from chainfold.operators.grouping import aggregate, in_event_tables
from chainfold.operators.joins import lookup, matching
from chainfold.operators.rollups import DistinctCount, Rollup, Total
from chainfold.operators.summaries import (
    Summary,
    combine_summaries,
    distinct_summary,
    append_only_summary,
    sum_summary,
)
from chainfold.plans.catalog import Catalog, rollup_view, summary_view, view
from chainfold.views.common import (
    control_table_names,
    is_paused_expr,
    latest_owner_expr,
    overview,
)

TRANSFER_TABLES = ("nft_single", "nft_batch")

_EVENT_KEYS = ("contract_id", "log_id")
_TOKEN_KEYS = ("contract_id", "token_id")
_MINTED = "if(from_addr = '', amount, NULL)"
_COLLECTION_TOTALS = {
    "token_count": DistinctCount("token_id"),
    "total_minted": Total(_MINTED),
    "total_burned": Total("if(to_addr = '', amount, NULL)"),
}


def explode_batch_transfers(events: DataFrame) -> DataFrame:
    """Explode batch transfers into one row per (id, amount) pair, truncating to the shorter array.

    ``item_pos`` is 1-based for batch items. Any other event remains a single row at position 0.
    """
    events = with_parsed_json(
        with_parsed_json(events, "ids", "id_list"), "amounts", "amount_list"
    )
    parsed_events = events.selectExpr(
        "* EXCEPT (ids, amounts, id_list, amount_list)",
        f"coalesce({escaped_elements('id_list')}, array()) AS ids",
        f"coalesce({escaped_elements('amount_list')}, array()) AS amounts",
    )
    pairs_expr = "slice(arrays_zip(ids, amounts), 1, least(size(ids), size(amounts)))"
    items = parsed_events.selectExpr(
        "* EXCEPT (ids, amounts)", f"posexplode_outer({pairs_expr}) AS (pos, item)"
    )
    items = items.filter(
        f"pos IS NOT NULL OR NOT {in_event_tables('nft_batch')}"
    ).selectExpr("*", f"{trim_whitespace(unescape_text('item.amounts'))} AS digits")
    return items.selectExpr(
        "* EXCEPT (pos, item, digits, token_id, amount)",
        "coalesce(pos + 1, 0) AS item_pos",
        f"coalesce(token_id, {unescape_text('item.ids')}) AS token_id",
        f"coalesce(amount, {to_amount('digits')}) AS amount",
    )


def _get_events_and_collections(
    catalog: Catalog, *tables: str
) -> tuple[DataFrame, DataFrame]:
    """Return the events of all collections and the ``contract_id`` of each registered one."""
    catalog = catalog.sharing("nft_init", *tables)
    return catalog.events(*tables), nft_registry(catalog).select("contract_id")


def _shown(catalog: Catalog, *tables: str) -> DataFrame:
    """Return events filtered to registered collections."""
    return matching(*_get_events_and_collections(catalog, *tables), ["contract_id"])


@view
def nft_registry(catalog: Catalog) -> DataFrame:
    """Return one row per collection init event since the cut-off, with the initial owner."""
    init_events = catalog.events("nft_init")
    if catalog.nft_since:
        init_events = init_events.filter(f"ts >= {literal(catalog.nft_since)}")
    return init_events.selectExpr(
        "log_id",
        "contract_id",
        "name",
        "symbol",
        "base_uri",
        "owner",
        "block_height AS init_block",
        "ts AS init_ts",
    )


@summary_view
def nft_transfers(catalog: Catalog) -> Summary:
    """Return one row per token in each single or batch transfer."""
    events, collections = _get_events_and_collections(catalog, *TRANSFER_TABLES)
    transfers = explode_batch_transfers(events).selectExpr(
        "log_id",
        "item_pos",
        "contract_id",
        "operator",
        "from_addr",
        "to_addr",
        "token_id",
        "amount",
        "block_height",
        "ts",
        "tx_hash",
    )
    return append_only_summary(transfers, _EVENT_KEYS).only(collections)


@summary_view
def nft_template_tokens(catalog: Catalog) -> Summary:
    """Map each template-minted token to its template. The template itself is included as item 0."""
    events, collections = _get_events_and_collections(catalog, "nft_template_mint")
    mints = with_parsed_json(events, "copy_ids", "copies")
    copy_ids_expr = (
        f"transform({escaped_elements('copies')}, item -> {unescape_text('item')})"
    )
    token_ids_expr = f"concat(array(template_id), coalesce({copy_ids_expr}, array()))"
    minted_tokens = mints.selectExpr(
        "*", f"posexplode({token_ids_expr}) AS (item_pos, token_id)"
    ).selectExpr(
        "log_id",
        "item_pos",
        "contract_id",
        "template_id",
        "token_id",
        "block_height",
        "ts",
    )
    return append_only_summary(minted_tokens, _EVENT_KEYS).only(collections)


@summary_view
def nft_token_info(catalog: Catalog) -> Summary:
    """Return each created token's maximum supply and whether it is soulbound and has properties."""
    catalog = catalog.sharing("nft_init", "nft_token_created", "nft_properties_set")
    tokens = catalog.events("nft_token_created").selectExpr(
        "log_id",
        *_TOKEN_KEYS,
        "max_supply",
        "soulbound = 'true' AS soulbound",
        "block_height",
        "ts AS created_ts",
    )
    property_events = catalog.events("nft_properties_set").selectExpr(
        *_TOKEN_KEYS, "true AS is_described"
    )

    def add_properties_flag(created: DataFrame, described: DataFrame) -> DataFrame:
        joined = lookup(created, described, _TOKEN_KEYS)
        return joined.selectExpr(
            *created.columns, "is_described IS TRUE AS has_properties"
        )

    summaries = {
        "created": append_only_summary(tokens, _TOKEN_KEYS),
        "described": distinct_summary(property_events, _TOKEN_KEYS),
    }
    return combine_summaries(add_properties_flag, _TOKEN_KEYS, **summaries).only(
        nft_registry(catalog).select("contract_id")
    )


@summary_view
def nft_balances(catalog: Catalog) -> Summary:
    """Return positive balances per account and token."""
    events, collections = _get_events_and_collections(catalog, *TRANSFER_TABLES)
    legs = split_transfer_legs(explode_batch_transfers(events), _TOKEN_KEYS).filter(
        "account <> ''"
    )
    keys = ["contract_id", "account", "token_id"]
    return sum_summary(legs, keys, positive="balance", balance="amount").only(
        collections
    )


@summary_view
def nft_token_supply(catalog: Catalog) -> Summary:
    """Return the circulating supply and total minted for each token with transfers."""
    events, collections = _get_events_and_collections(catalog, *TRANSFER_TABLES)
    supply_summary = sum_summary(
        explode_batch_transfers(events),
        _TOKEN_KEYS,
        current_supply=SUPPLY_CHANGE,
        total_minted=_MINTED,
    )
    return supply_summary.only(collections)


@rollup_view
def nft_token_count(catalog: Catalog) -> Rollup:
    """Return the distinct token count and mint and burn totals per collection with transfers."""
    events, collections = _get_events_and_collections(catalog, *TRANSFER_TABLES)
    filter_registered = partial(Summary.only, admitted=collections)
    return Rollup(
        explode_batch_transfers(events),
        ["contract_id"],
        _COLLECTION_TOTALS,
        finish=filter_registered,
    )


@view
def nft_owner(catalog: Catalog) -> DataFrame:
    """Return the current owner of each collection whose owner has changed."""
    owner_changes = _shown(catalog, "nft_owner_change")
    return aggregate(
        owner_changes, ["contract_id"], f"{latest_owner_expr('nft')} AS owner"
    )


@view
def nft_current_paused(catalog: Catalog) -> DataFrame:
    """Return the current pause state of each collection with a pause or unpause event."""
    pause_events = _shown(catalog, "nft_paused", "nft_unpaused")
    return aggregate(
        pause_events, ["contract_id"], f"{is_paused_expr('nft')} AS paused"
    )


@rollup_view
def nft_overview(catalog: Catalog) -> Rollup:
    """Return each collection with its current owner, token count, totals and pause state."""
    catalog = catalog.sharing("nft_init", *TRANSFER_TABLES, *control_table_names("nft"))
    transfers = explode_batch_transfers(catalog.events(*TRANSFER_TABLES))
    build_overview = partial(overview, catalog, "nft", nft_registry(catalog))
    return Rollup(transfers, ["contract_id"], _COLLECTION_TOTALS, finish=build_overview)
