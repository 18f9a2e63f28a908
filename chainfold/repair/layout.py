"""Backfill all historical rows whose log layout was not supported by older rules."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chainfold.functions.numbers import AMOUNT_TYPE, to_amount
from chainfold.functions.sql import any_of, literal, quoted
from chainfold.functions.text import EVENT_HASH, tokens, trim_whitespace
from chainfold.operators.grouping import first_per_key
from chainfold.operators.joins import lookup
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import Store, atomic

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """A log format ``type|key=value|...`` with one token per entry in ``columns``.

    Columns are strings or amounts. A row needs repair if its ``guard`` column is null.
    """

    table: str
    log_type: str
    columns: Mapping[str, str]
    guard: str


EIGHT_TOKEN_FEE = Layout(
    table="pool_fee",
    log_type="fee",
    columns={
        "asset": "string",
        "lp_fee": AMOUNT_TYPE,
        "node_share": AMOUNT_TYPE,
        "network_credit": AMOUNT_TYPE,
        "node_bucket": AMOUNT_TYPE,
        "multiplier_bps": AMOUNT_TYPE,
        "s_bps": AMOUNT_TYPE,
    },
    guard="asset",
)


@dataclass(frozen=True)
class LayoutRepair:
    """Candidate row counts before and after a repair, and each candidate's ``status`` by ID."""

    candidates_before: int
    candidates_after: int
    statuses: DataFrame


@atomic
def fill_layout(
    store: Store, raw_logs: DataFrame, layout: Layout, scratch: Scratch
) -> LayoutRepair:
    """Atomically overwrite the layout's columns in all rows that need repair.

    Empty numeric values become null, not 0. Rows with any other unparseable number are unchanged.
    """
    store.ensure_tables({layout.table: layout.columns})
    needs_repair = f"{quoted(layout.guard)} IS NULL"
    stored_df = store.read(layout.table).filter(needs_repair).drop(*layout.columns)
    candidates, metrics = scratch.stage_measured(
        lookup(
            stored_df,
            _decode_with_layout(raw_logs, layout),
            ["indexer_log_hash"],
            "inner",
        )
    )
    store.update(layout.table, candidates.filter("status = 'repaired'"))
    statuses = candidates.selectExpr("indexer_id", "status")
    remaining_df = lookup(
        store.read(layout.table).filter(needs_repair),
        statuses,
        ["indexer_id"],
        "left_semi",
    )
    result = LayoutRepair(metrics["count"], remaining_df.count(), statuses)
    logger.info(
        "rows to fill: %d before, %d after", metrics["count"], result.candidates_after
    )
    return result


def _decode_with_layout(raw_logs: DataFrame, layout: Layout) -> DataFrame:
    """Return the decoded values and ``status`` per event hash for logs matching the layout."""
    token_exprs = []
    amount_exprs = []
    error_conditions = []
    for position, (name, sql_type) in enumerate(layout.columns.items(), start=1):
        token_expr = f"split_part(get(_tokens, {position}), '=', 2)"
        raw_column = f"_piece{position}"
        if sql_type == AMOUNT_TYPE:
            token_exprs.append(
                f"nullif({trim_whitespace(token_expr)}, '') AS {raw_column}"
            )
            amount_exprs.append(f"{to_amount(raw_column)} AS {quoted(name)}")
            error_conditions.append(
                f"{raw_column} IS NOT NULL AND {quoted(name)} IS NULL"
            )
        else:
            token_exprs.append(f"{token_expr} AS {quoted(name)}")
    logs = (
        raw_logs.filter(f"startswith(log, {literal(layout.log_type + '|')})")
        .selectExpr(
            "id",
            f"{EVENT_HASH} AS indexer_log_hash",
            f"{tokens('log', '|')} AS _tokens",
        )
        .filter(f"size(_tokens) = {len(layout.columns) + 1}")
    )
    return (
        first_per_key(logs, ["indexer_log_hash"], ["id"])
        .selectExpr("indexer_log_hash", *token_exprs)
        .selectExpr("*", *amount_exprs)
        .selectExpr(
            "indexer_log_hash",
            *map(quoted, layout.columns),
            f"if({any_of(error_conditions)}, 'unreadable', 'repaired') AS status",
        )
    )
