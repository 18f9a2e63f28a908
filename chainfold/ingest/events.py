"""Helpers for deriving events from a raw log table and a rule set."""

from pyspark.sql import DataFrame

from chainfold.functions.sql import translate
from chainfold.ingest.cursors import filter_tracked_outputs
from chainfold.ingest.enrich import OUTPUT_ORDER, explode_output_logs, resolve_heights
from chainfold.ingest.routing import with_tracking
from chainfold.operators.grouping import union_by_name
from chainfold.operators.numbering import NumberedRows
from chainfold.rules import RuleSet
from chainfold.storage.scratch import Scratch

# For stored logs, the contract's start height is an inclusive lower bound.
FROM_START = "block_height >= start_height"

# A log ingested from an output has already passed the start check using that output's height.
STORED_FROM_START = (
    f"({FROM_START} OR output_id IS NOT NULL AND start_height IS NOT NULL)"
)


def normalize_raw_logs(raw_logs: DataFrame) -> DataFrame:
    """Rename raw log table columns to the names used in the rest of the pipeline."""
    return raw_logs.withColumnsRenamed(
        {"id": "log_id", "contract_address": "contract_id"}
    )


def prepare_stored_logs(
    raw_logs: DataFrame, rules: RuleSet, registry: DataFrame | None
) -> DataFrame:
    """Return all raw logs with the decoder's input columns and ``start_height``."""
    return with_tracking(normalize_raw_logs(raw_logs), rules, registry)


def with_output_logs(
    raw_logs: DataFrame,
    outputs: DataFrame,
    transactions: DataFrame,
    rules: RuleSet,
    registry: DataFrame,
) -> DataFrame:
    """Union raw logs with the tracked logs of ``outputs``, to read events without storing them.

    ``id`` becomes a struct used only as a sort key, with stored logs first. The added logs have no
    timestamp. Logs in both inputs need no anti join, because events are deduplicated by hash.
    """
    output_logs = resolve_heights(
        explode_output_logs(filter_tracked_outputs(outputs, rules, registry)),
        transactions,
    )
    logs = union_by_name(
        raw_logs, output_logs.withColumnRenamed("contract_id", "contract_address")
    )
    return logs.selectExpr(
        f"struct(id IS NULL AS added, id, {', '.join(OUTPUT_ORDER)}) AS id",
        "block_height",
        "tx_hash",
        "contract_address",
        "log",
        "ts",
    )


def with_event_ids(
    events: DataFrame, scratch: Scratch, last_ids: dict[str, int] | None = None
) -> DataFrame:
    """Add a sequential ``indexer_id`` in ``log_id`` order, continuing from each table's last id."""
    last_id_expr = f"coalesce({translate('event_table', last_ids or {}, 'bigint')}, 0)"
    numbered = NumberedRows(events, ["log_id"], scratch, by="event_table").all()
    return numbered.selectExpr(
        "* EXCEPT (ordinal)", f"{last_id_expr} + ordinal AS indexer_id"
    )
