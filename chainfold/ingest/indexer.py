"""Index a node's outputs into a store."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from threading import RLock

from pyspark.sql import DataFrame

from chainfold.functions.sql import literal, is_in
from chainfold.ingest.appending import AppendResult, append_logs
from chainfold.ingest.cursors import (
    Poll,
    outer_join_by_contract,
    filter_tracked_outputs,
)
from chainfold.ingest.decoding import Decoder
from chainfold.ingest.discovery import discover, extend_registry, register_contracts
from chainfold.ingest.enrich import (
    LOG_KEY_COLUMNS,
    OUTPUT_ORDER,
    deduplicate_logs,
    explode_output_logs,
    resolve_heights,
    resolve_times,
    transaction_id,
)
from chainfold.ingest.heights import lookup_batch_heights
from chainfold.operators.constants import empty_dataframe
from chainfold.operators.grouping import aggregate
from chainfold.operators.joins import matching
from chainfold.operators.numbering import NumberedRows
from chainfold.repair.switch import Counts, complete_switch
from chainfold.rules import RuleSet
from chainfold.sources.node import (
    LOG_COUNT,
    NodeTables,
    prune_outputs_by_height,
    prune_results_to_logs,
)
from chainfold.storage.commits import retried
from chainfold.storage.results import Results
from chainfold.storage.saved_rules import RuleVersion, RuleStore
from chainfold.storage.scratch import ZSTD_OPTIONS, Scratch
from chainfold.storage.store import RAW_LOGS, REGISTRY, Store

logger = logging.getLogger(__name__)

_MAX_NAMED_CONTRACTS = 1000

_READ_STATS_COLUMNS = {"contract_id": "string", "is_new": "boolean"} | dict.fromkeys(
    ("from_height", "next_height", "logs_read", "logs_added"), "bigint"
)


class Indexer:
    """Discovers contracts and appends their raw logs and events. Every method is safe to rerun.

    Each batch is committed atomically across all tables. If the store was indexed with different
    rules, the first batch migrates it to this indexer's rules. If another indexer later saves new
    rules to the store, this indexer adopts them.

    ``clock`` overrides the current time used to timestamp new contracts and logs of unknown blocks.
    The ``turn`` lock serializes writes and rule changes across threads, such as streaming queries.
    """

    def __init__(self, store: Store, rules: RuleSet, clock: datetime | None = None):
        self.store = store
        self.clock = clock
        self.turn = RLock()
        self.use_rules(rules)
        self._saved_rules = RuleStore(store, rules)

    def use_rules(self, rules: RuleSet) -> None:
        """Apply new rules starting with the next batch, which first migrates the existing data."""
        with self.turn:
            self.store.ensure_tables(rules.tables)
            self.rules, self.decoder, self._unsaved = rules, Decoder(rules), True

    def now(self) -> datetime:
        """Return ``clock`` if set, otherwise the current UTC time."""
        return self.clock or datetime.now(UTC)

    @contextmanager
    def writing(self) -> Iterator[tuple[Store, Scratch]]:
        """Hold the write lock and yield a transaction under the current rules, plus scratch space."""
        with self.turn, Scratch(self.store.spark) as scratch:
            self._agree_on_rules()
            with self.store.transaction() as store:
                # Sync again: the transaction only fails on rule changes made after it starts.
                self._agree_on_rules()
                yield store, scratch

    def finish_switch(self, read_node: Callable[[], NodeTables]) -> dict[str, Counts]:
        """Complete any pending rule migration and return row counts per step and table."""
        with self.turn:
            version = self._agree_on_rules()
            if not version.earlier:
                return {}
            node = read_node()

            def index_history(history: DataFrame) -> Counts:
                return self._index_arrivals(history, node, node.outputs).events

            return complete_switch(
                self.store, self._saved_rules, version, node.outputs, index_history
            )

    @retried
    def index(self, node: NodeTables) -> AppendResult:
        """Index all of the node's outputs, including late-arriving ones."""
        self.finish_switch(lambda: node)
        with self.writing() as (store, scratch):
            new_contracts = discover(store, self.rules, node.outputs, scratch)
            outputs = filter_tracked_outputs(
                node.outputs, self.rules, _read_extended_registry(store, new_contracts)
            )
            return self._append(store, outputs, node, new_contracts, scratch)

    @retried
    def poll(self, node: NodeTables) -> AppendResult:
        """Discover contracts above the discovery watermark and index each contract past its cursor."""
        with self.turn, Scratch(self.store.spark) as scratch:
            self.finish_switch(lambda: node)
            with self.writing() as (store, _):
                poll = Poll(store, self.rules, node.outputs)
                last_id = store.last_id(RAW_LOGS)
                new_contracts = discover(store, self.rules, poll.unsearched(), scratch)
                unread = poll.unread(
                    _read_extended_registry(store, new_contracts), scratch
                )
                if unread is None:
                    register_contracts(store, new_contracts, self.now())
                    result, stats = AppendResult(new_contracts.total), empty_dataframe(
                        store.spark, _READ_STATS_COLUMNS
                    )
                else:
                    batch = self._narrowed(node, unread, scratch)
                    result = self._append(
                        store, batch.outputs, batch, new_contracts, scratch
                    )
                    stats = _compute_read_stats(
                        batch.outputs,
                        new_contracts,
                        store.read_ids(RAW_LOGS, last_id + 1),
                    )
            poll.advance(stats)
            return result

    def index_arrivals(self, new_outputs: DataFrame, node: NodeTables) -> AppendResult:
        """Index new outputs and backfill the history of any contracts discovered in them."""
        self.finish_switch(lambda: node)
        return self._index_arrivals(new_outputs, node, new_outputs)

    @retried
    def _index_arrivals(
        self, new_outputs: DataFrame, node: NodeTables, discovery_outputs: DataFrame
    ) -> AppendResult:
        with self.writing() as (store, scratch):
            new_contracts = discover(store, self.rules, discovery_outputs, scratch)
            if new_contracts.total:
                new_outputs = _get_contract_outputs(
                    new_contracts, node.outputs, scratch
                ).unionByName(new_outputs)
            outputs = filter_tracked_outputs(
                new_outputs, self.rules, _read_extended_registry(store, new_contracts)
            )
            batch = self._narrowed(node, outputs, scratch)
            return self._append(store, batch.outputs, batch, new_contracts, scratch)

    def _agree_on_rules(self) -> RuleVersion:
        """Persist any unsaved local rules before they are used, then adopt the saved version."""
        if self._unsaved:
            self._saved_rules.aim_at(self.rules)
            self._unsaved = False
        version = self._saved_rules.current()
        self.store.require_rules(version.number)
        if version.rules.rules != self.rules.rules:
            self.rules, self.decoder = version.rules, Decoder(version.rules)
        return version

    def _append(
        self,
        store: Store,
        outputs: DataFrame,
        node: NodeTables,
        new_contracts: NumberedRows,
        scratch: Scratch,
    ) -> AppendResult:
        now = self.now()
        logs = deduplicate_logs(
            resolve_heights(explode_output_logs(outputs), node.transactions)
        )
        logs = resolve_times(logs, node, now, scratch.with_options(ZSTD_OPTIONS))
        logs = logs.selectExpr(*LOG_KEY_COLUMNS, *OUTPUT_ORDER, "discover_event", "ts")
        result = append_logs(store, self.decoder, logs, OUTPUT_ORDER, scratch)
        register_contracts(store, new_contracts, now)
        result = replace(result, contracts=new_contracts.total)
        logger.info("indexed %s", result)
        return result

    def _narrowed(
        self, node: NodeTables, outputs: DataFrame, scratch: Scratch
    ) -> NodeTables:
        """Stage ``outputs`` and prune the other node tables to roughly the rows they need."""
        scratch = scratch.with_options(ZSTD_OPTIONS)
        outputs, output_stats = scratch.stage_measured(
            prune_results_to_logs(outputs),
            low="min(block_height)",
            high="max(block_height)",
            input_count="coalesce(sum(array_size(inputs)), 0)",
        )
        inputs = outputs.selectExpr("explode(inputs) AS input")
        tx_ids = inputs.selectExpr(f"{transaction_id('input')} AS id")
        result_store = Results(self.store.spark, self.store.root / "_transactions")
        transactions, height_bounds = scratch.stage_measured(
            lookup_batch_heights(
                node, tx_ids, output_stats["input_count"], result_store
            ),
            low=f"least(min(anchr_height), {literal(output_stats['low'])})",
            high=f"greatest(max(anchr_height), {literal(output_stats['high'])})",
        )
        low = literal(height_bounds["low"])
        high = literal(height_bounds["high"])
        blocks = node.blocks.filter(f"block.block_number BETWEEN {low} AND {high}")
        ranges = node.ranges.filter(f"start_block <= {high} AND end_block >= {low}")
        return NodeTables(outputs, transactions, blocks, ranges)


def _read_extended_registry(store: Store, new_contracts: NumberedRows) -> DataFrame:
    return extend_registry(store.read(REGISTRY), new_contracts.all())


def _compute_read_stats(
    outputs: DataFrame, new_contracts: NumberedRows, added_logs: DataFrame
) -> DataFrame:
    """Return a poll's height range and counts of logs read and added, per contract."""
    read_stats = aggregate(
        outputs.selectExpr(
            "id", "contract_id", "from_height", "block_height", f"{LOG_COUNT} AS logs"
        ).distinct(),
        ["contract_id", "from_height"],
        "max(block_height) AS next_height",
        "sum(logs) AS logs_read",
    )
    added_logs = aggregate(
        added_logs, ["contract_address AS contract_id"], "count(*) AS logs_added"
    )
    contracts = outer_join_by_contract(
        read_stats,
        added_logs,
        new_contracts.all().selectExpr("contract_id", "true AS is_new"),
    )
    return contracts.filter("logs_read > 0").selectExpr(
        "contract_id",
        "is_new IS TRUE AS is_new",
        "from_height",
        "next_height",
        "logs_read",
        "coalesce(logs_added, 0) AS logs_added",
    )


def _get_contract_outputs(
    contracts: NumberedRows, outputs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the contracts' outputs, reading nested logs only at heights where they have outputs."""
    if contracts.total > _MAX_NAMED_CONTRACTS:
        contract_outputs = matching(outputs, contracts.all(), ["contract_id"])
    else:
        contract_ids = [
            contract_id
            for (contract_id,) in contracts.all().selectExpr("contract_id").collect()
        ]
        contract_outputs = outputs.filter(is_in("contract_id", contract_ids))
    history = prune_outputs_by_height(
        contract_outputs,
        scratch.stage(contract_outputs.select("block_height").distinct()),
    )
    return outputs.filter("false") if history is None else history
