"""Migrate a store that was indexed under old rules to a new rule set."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame

from chainfold.functions.sql import translate
from chainfold.ingest.indexer import Indexer
from chainfold.operators.constants import listed
from chainfold.operators.grouping import aggregate, union_by_name
from chainfold.rules import RuleSet
from chainfold.sources.node import NodeTables


def change_rules(
    indexer: Indexer, rules: RuleSet, read_node: Callable[[], NodeTables]
) -> DataFrame:
    """Switch an indexer to new rules, reprocessing only the affected tables and history.

    Updates existing rows for added columns and layouts, replays stored logs of added types, and
    backfills the node's history for previously untracked contracts and heights. A stream on the
    indexer blocks during the switch and resumes under the new rules. Rules that are incompatible
    with the store are rejected before anything changes. The operation is idempotent.

    The new rules are compared with those saved in the store. After an interruption, any indexer
    that has the new rules completes the switch before its next batch.

    Returns each event table's row count before the switch, and its added and changed row counts.
    """
    with indexer.turn:
        indexer.use_rules(rules)
        step_counts = indexer.finish_switch(read_node)
        envelopes = indexer.store.envelopes(rules.tables)
    rows_changed = step_counts.pop("values", {})
    rows_added = sum(map(Counter, step_counts.values()), Counter())

    tables = listed(indexer.store.spark, "event_table", rules.tables)
    counts = aggregate(
        union_by_name(tables, envelopes),
        ["event_table"],
        f"coalesce({translate('event_table', rows_added, 'bigint')}, 0) AS rows_added",
        f"coalesce({translate('event_table', rows_changed, 'bigint')}, 0) AS rows_changed",
        "count(indexer_id) AS rows_after",
    )
    rows_before_expr = "rows_after - rows_added AS rows_before"
    return counts.selectExpr("event_table", rows_before_expr, "* EXCEPT (event_table)")
