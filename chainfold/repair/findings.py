"""Audit stored event tables against events re-decoded from their raw logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from chainfold.functions.sql import literal, quoted
from chainfold.ingest.cursors import get_max_heights
from chainfold.operators.grouping import aggregate, union_by_name
from chainfold.operators.joins import lookup, lookup_nullable_keys
from chainfold.plans.catalog import Catalog
from chainfold.plans.events import EVENT_ATTRIBUTES, as_events
from chainfold.storage.store import RAW_LOGS


def event_table_findings(
    catalog: Catalog, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per discrepancy between the stored tables and the catalog's events.

    An event with no stored row is 'missing' and can be fixed by a replay. A stored row can be
    'unhashed', a 'duplicate' of a row with a lower ID, an 'orphan' with no matching log, or
    'stale'. For stale rows, ``stale_columns`` lists the mismatched columns and ``blocks_back`` is
    the look-back needed to include the row.
    """
    catalog = catalog.sharing(*stored_tables)
    findings = union_by_name(
        *(_audit_table(catalog.events(n), df, n) for n, df in stored_tables.items())
    )
    max_heights = get_max_heights(catalog.table(RAW_LOGS))
    return lookup_nullable_keys(
        findings, max_heights, ["contract_id"], "indexer_id, log_id"
    ).selectExpr(
        "event_table",
        "indexer_id",
        "log_id",
        "finding",
        "event_hash",
        "block_height",
        "stale_columns",
        "cursor_height - block_height AS blocks_back",
    )


def _audit_table(events: DataFrame, stored_df: DataFrame, table: str) -> DataFrame:
    """Return the findings for one table. ``contract_id`` is set only for stale rows."""
    data_columns = sorted(set(events.columns) - set(EVENT_ATTRIBUTES))
    actual_df = as_events(stored_df.drop("indexer_log_id"), table).withColumnRenamed(
        "log_id", "indexer_id"
    )
    first_ids = aggregate(actual_df, ["event_hash"], "min(indexer_id) AS first_id")
    expected_df = events.selectExpr("event_hash", "struct(*) AS fresh")
    expected_by_hash = first_ids.join(expected_df, "event_hash", "left")
    missing_df = lookup(events, first_ids, ["event_hash"], "left_anti").selectExpr(
        "event_table", "log_id", "'missing' AS finding", "event_hash", "block_height"
    )

    diff_exprs = (
        f"if({quoted(c)} <=> fresh.{quoted(c)}, NULL, {literal(c)})"
        for c in data_columns
    )
    classified_df = lookup_nullable_keys(
        actual_df, expected_by_hash, ["event_hash"], "indexer_id"
    ).selectExpr(
        "*",
        f"array_compact(CAST(array({', '.join(diff_exprs)}) AS array<string>)) AS _differing",
        """CASE WHEN event_hash IS NULL THEN 'unhashed'
                WHEN indexer_id > first_id THEN 'duplicate'
                WHEN fresh IS NULL THEN 'orphan'
                WHEN size(_differing) > 0 THEN 'stale' END AS _finding""",
    )
    invalid_df = classified_df.filter("_finding IS NOT NULL").selectExpr(
        "event_table",
        "indexer_id",
        "fresh.log_id",
        "_finding AS finding",
        "event_hash",
        "coalesce(fresh.block_height, block_height) AS block_height",
        "if(_finding = 'stale', _differing, NULL) AS stale_columns",
        "if(_finding = 'stale', fresh.contract_id, NULL) AS contract_id",
    )
    return union_by_name(invalid_df, missing_df)
