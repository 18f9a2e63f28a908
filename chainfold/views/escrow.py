"""Views of escrows between a payer and a payee, with an arbitrator."""

from pyspark.sql import DataFrame

from chainfold.operators.grouping import aggregate, latest_event
from chainfold.operators.joins import salted_left_join, lookup
from chainfold.plans.catalog import Catalog, view
from chainfold.views.common import event_type_expr

_TABLES = ("escrow_created", "escrow_decision", "escrow_closed")
_TERM_COLUMNS = ("payer", "payee", "arbitrator", "amount", "asset")


@view
def escrow_events(catalog: Catalog) -> DataFrame:
    """Return escrow creation, decision and closing events in one feed."""
    return catalog.events(*_TABLES).selectExpr(
        "log_id",
        event_type_expr("escrow"),
        "escrow_id",
        *_TERM_COLUMNS,
        "role",
        "address",
        "decision",
        "outcome",
        "block_height",
    )


@view
def escrow_latest_decision(catalog: Catalog) -> DataFrame:
    """Return the latest decision on each escrow and who made it."""
    latest_expr = f"{latest_event('decision', 'role', 'address')} AS newest"
    return aggregate(
        catalog.events("escrow_decision"), ["escrow_id"], latest_expr
    ).selectExpr(
        "escrow_id",
        "newest.decision",
        "newest.role",
        "newest.address",
        "newest.block_height",
    )


@view
def escrow_state(catalog: Catalog) -> DataFrame:
    """Return each escrow with its latest decision: one row per closing event, or one if open."""
    catalog = catalog.sharing(*_TABLES)
    created = catalog.events("escrow_created").selectExpr(
        "log_id", "escrow_id", *_TERM_COLUMNS, "block_height AS created_block"
    )
    closed = catalog.events("escrow_closed").selectExpr(
        "escrow_id",
        "log_id AS closed_log_id",
        "outcome",
        "block_height AS closed_block",
    )
    escrows = salted_left_join(created, closed, ["escrow_id"], "closed_log_id")
    return lookup(escrows, escrow_latest_decision(catalog), ["escrow_id"]).selectExpr(
        "log_id",
        "closed_log_id",
        "escrow_id",
        *_TERM_COLUMNS,
        "created_block",
        "decision",
        "role AS last_decision_by_role",
        "address AS last_decision_address",
        "block_height AS last_decision_block",
        "closed_log_id IS NOT NULL AS closed",
        "outcome",
        "closed_block",
    )


@view
def escrow_open(catalog: Catalog) -> DataFrame:
    """Return the escrows that have not been closed."""
    open_escrows = escrow_state(catalog).filter("NOT closed")
    return open_escrows.drop("closed_log_id", "closed", "outcome", "closed_block")
