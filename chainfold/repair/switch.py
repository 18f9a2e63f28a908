"""Steps that migrate a store to new rules, each checkpointed on completion."""

import logging
from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame

from chainfold.functions.sql import any_of
from chainfold.ingest.routing import competing_rules, start_height, with_tracking
from chainfold.repair.columns import refresh_values
from chainfold.repair.replay import decode_stored, replay
from chainfold.rules import RuleSet
from chainfold.storage.saved_rules import RuleVersion, RuleStore
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import REGISTRY, Store

logger = logging.getLogger(__name__)

Counts = Mapping[str, int]


def find_affected_tables(old_rules: RuleSet, new_rules: RuleSet) -> list[str]:
    """Return the tables whose logs the new rules may route or decode differently."""
    return [
        table
        for table in new_rules.tables
        if list(competing_rules(old_rules, [table]).values())
        != list(competing_rules(new_rules, [table]).values())
    ]


def complete_switch(
    store: Store,
    rule_store: RuleStore,
    version: RuleVersion,
    outputs: DataFrame,
    index_outputs: Callable[[DataFrame], Counts],
) -> dict[str, Counts]:
    """Run a pending switch's remaining steps, mark it complete and return all steps' row counts.

    ``values`` updates existing rows for added columns and layouts, ``logs`` replays stored logs of
    added types, and ``history`` passes outputs that an earlier rule set did not track to
    ``index_outputs``. A step interrupted before its checkpoint is safe to retry: it either has
    nothing left to do or has written nothing.

    The first two steps share one decoding pass over the stored logs. A log written between them is
    decoded by its own writer, because the store rejects writes under the earlier rules.
    """
    rules = version.rules
    affected_tables = sorted(
        {table for old in version.earlier for table in find_affected_tables(old, rules)}
    )
    scratch = Scratch(store.spark)
    get_decoded = cache(partial(decode_stored, store, rules, scratch, affected_tables))

    def update_values() -> Counts:
        return (
            refresh_values(store, rules, affected_tables, get_decoded())
            if affected_tables
            else {}
        )

    def replay_stored_logs() -> Counts:
        if not affected_tables:
            return {}
        return replay(
            store, rules, scratch, affected_tables, decoded=get_decoded()
        ).counts.events

    def backfill_history() -> Counts:
        untracked_filters = (
            f"(block_height > {start_height(old)}) IS NOT TRUE"
            for old in version.earlier
        )
        history = with_tracking(outputs, rules, store.read(REGISTRY)).filter(
            any_of(untracked_filters)
        )
        return index_outputs(history.drop("discover_event", "start_height"))

    steps = {
        "values": update_values,
        "logs": replay_stored_logs,
        "history": backfill_history,
    }
    completed = dict(version.done)
    with scratch:
        for name, run_step in steps.items():
            if name not in completed:
                completed[name] = run_step()
                rule_store.record(version, done=dict(completed))
    rule_store.record(version, earlier=[])
    logger.info("switched to version %d of the rules: %s", version.number, completed)
    return completed
