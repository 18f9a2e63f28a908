"""Helpers shared by the views of several apps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chainfold.operators.grouping import in_event_tables, latest_event
from chainfold.operators.joins import with_event_aggregates
from chainfold.operators.summaries import (
    Summary,
    combine_summaries,
    append_only_summary,
    max_summary,
)
from chainfold.plans.catalog import Catalog


def app_table_names(app: str, *names: str) -> list[str]:
    """Prefix each event name with the app to form its full table name."""
    return [f"{app}_{name}" for name in names]


def join_follow_up_aggregates(
    catalog: Catalog,
    creation_table: str,
    follow_up_tables: Sequence[str],
    join_key: str,
    *agg_exprs: str,
) -> DataFrame:
    """Join each event in ``creation_table`` to aggregates of its follow-up events on ``join_key``."""
    catalog = catalog.sharing(creation_table, *follow_up_tables)
    return with_event_aggregates(
        catalog.events(creation_table),
        catalog.events(*follow_up_tables),
        join_key,
        *agg_exprs,
    )


def event_type_expr(app: str) -> str:
    """Build the ``event_type`` expression: the event's table name without its app prefix."""
    return f"substring(event_table, {len(app) + 2}) AS event_type"


def _latest_owner_change_expr(app: str) -> str:
    return latest_event("new_owner", where=in_event_tables(f"{app}_owner_change"))


def _latest_pause_event_expr(app: str) -> str:
    return latest_event(
        "event_table",
        where=in_event_tables(*app_table_names(app, "paused", "unpaused")),
    )


def latest_owner_expr(app: str) -> str:
    """Build an aggregate expression for the new owner in a contract's latest ownership change."""
    return f"{_latest_owner_change_expr(app)}.new_owner"


def is_paused_expr(app: str) -> str:
    """Build an aggregate expression for whether a contract's latest pause or unpause is a pause."""
    return f"{_latest_pause_event_expr(app)}.event_table = '{app}_paused'"


def overview(
    catalog: Catalog, app: str, registry: DataFrame, totals: Summary
) -> Summary:
    """Summarize each registered contract with its current ``owner``, totals and ``paused`` flag.

    Finding the latest event requires a sort, so the high-volume transfers are summed separately
    from the few ownership and pause events.
    """
    keys = ["contract_id"]

    def build_view(
        contracts: DataFrame, totals: DataFrame, control: DataFrame
    ) -> DataFrame:
        with_totals = contracts.join(
            totals.selectExpr("*", "true AS moved"), keys, "left"
        )
        owner_expr = "coalesce(handover.new_owner, owner) AS owner"
        return with_totals.join(control, keys, "left").selectExpr(
            *(owner_expr if name == "owner" else name for name in contracts.columns),
            *(
                f"if(moved, {name}, 0) AS {name}"
                for name in totals.columns
                if name not in keys
            ),
            f"switch.event_table <=> '{app}_paused' AS paused",
        )

    control_events = catalog.events(*control_table_names(app))
    control = max_summary(
        control_events,
        keys,
        handover=_latest_owner_change_expr(app),
        switch=_latest_pause_event_expr(app),
    )
    return combine_summaries(
        build_view,
        keys,
        contracts=append_only_summary(registry, keys),
        totals=totals,
        control=control,
    )


def control_table_names(app: str) -> list[str]:
    """Return the names of an app's ownership change, pause and unpause tables."""
    return app_table_names(app, "owner_change", "paused", "unpaused")
