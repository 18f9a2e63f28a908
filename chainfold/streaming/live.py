"""Views maintained incrementally from raw logs, with cost driven by batch size, not history.

Each view runs two chained queries. The first decodes each batch and appends its events to a
journal, skipping hashes that are already there. The second runs a stateful aggregation over the
journal and upserts the changed keys into the result table. This suits keys with very long
histories; other views are maintained by ``streaming.changes``.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chainfold.operators.balances import holdings, compute_net_balances
from chainfold.operators.constants import empty_dataframe
from chainfold.operators.grouping import aggregate, in_event_tables, first_per_key
from chainfold.operators.joins import lookup, matching
from chainfold.plans.events import LogEvents
from chainfold.rules import RuleSet
from chainfold.session import SHUFFLE_PARTITIONS, STATE_STORE_SETTINGS, clone_session
from chainfold.sources.schemas import TABLE_SCHEMAS
from chainfold.storage.files import Folder
from chainfold.storage.results import Results
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import RAW_LOGS, REGISTRY, Store
from chainfold.storage.tiers import TieredTable, commit_tiered_tables
from chainfold.streaming.queries import for_each_batch
from chainfold.views.market import (
    LISTING_AGGREGATES,
    LISTING_FOLLOW_UP_TABLES,
    derive_listing_state,
)
from chainfold.views.pools import LIQUIDITY_TABLES, reserve_parts, summed_reserves
from chainfold.views.tokens import ALLOWANCE_KEYS, latest_allowances

_HASHES = "hashes"
_RESULT = "result"
_COMPACT_HASHES_AFTER = 64


@dataclass(frozen=True)
class IncrementalViewSpec:
    """A live view definition: ``state`` aggregates events from ``tables`` to one row per ``keys``.

    The result table holds the rows that satisfy ``keep``; ``present`` transforms them on read.
    """

    tables: Sequence[str]
    keys: Sequence[str]
    state: Callable[[DataFrame], DataFrame]
    keep: str = "true"
    present: Callable[[DataFrame], DataFrame] = lambda rows: rows


def _aggregate_listing_events(events: DataFrame) -> DataFrame:
    """Return one row per creation and one per listing id for follow-ups, in any arrival order."""
    is_creation = in_event_tables("market_listed")
    keys = ["listing_id", f"if({is_creation}, log_id, NULL) AS creation_id"]
    listed_expr = f"max(struct(*)) FILTER (WHERE {is_creation}) AS listed"
    return aggregate(events, keys, listed_expr, *LISTING_AGGREGATES)


def _finalize_listings(rows: DataFrame) -> DataFrame:
    creations = (
        rows.filter("creation_id IS NOT NULL").selectExpr("listed.*").drop("new_price")
    )
    return derive_listing_state(
        lookup(creations, rows.filter("creation_id IS NULL"), ["listing_id"])
    )


TOKEN_BALANCES = IncrementalViewSpec(
    tables=["token_transfer"],
    keys=["contract_id", "account"],
    state=lambda transfers: compute_net_balances(transfers, ["contract_id"]),
    keep="held",
    present=holdings,
)
TOKEN_ALLOWANCES = IncrementalViewSpec(
    tables=["token_approval"], keys=ALLOWANCE_KEYS, state=latest_allowances
)
POOL_LIQUIDITY = IncrementalViewSpec(
    tables=LIQUIDITY_TABLES,
    keys=["pool_contract", "leg_asset"],
    state=reserve_parts,
    present=summed_reserves,
)
MARKET_LISTINGS = IncrementalViewSpec(
    tables=["market_listed", *LISTING_FOLLOW_UP_TABLES],
    keys=["listing_id", "creation_id"],
    state=_aggregate_listing_events,
    present=_finalize_listings,
)


class LiveView:
    """A streaming aggregation over raw logs arriving in id order, with all state in one folder.

    The registry is read for each batch, and a contract must be registered before its logs arrive.
    Result parts are compacted once more than ``compact_after`` of them are similar in size.
    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle setting.
    The state store is always RocksDB, regardless of the session's configuration.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: IncrementalViewSpec,
        rules: RuleSet,
        read_registry: Callable[[], DataFrame],
        compact_after: int = 3,
        state_partitions: int | None = None,
    ):
        rules.require(spec.tables)
        partition_conf = (
            {SHUFFLE_PARTITIONS: str(state_partitions)} if state_partitions else {}
        )
        spark = clone_session(spark, {**STATE_STORE_SETTINGS, **partition_conf})
        self._folder = folder
        self._fold = spec
        self._rules = rules
        self._read_registry = read_registry
        self._compact_after = compact_after
        self._results = Results(spark, folder)
        self._journal = Folder(spark, f"{folder}/_journal")
        self._recorded = Store(spark, f"{folder}/_recorded")
        self._recorded.ensure_tables({_HASHES: {}})
        empty_logs, empty_registry = (
            empty_dataframe(spark, TABLE_SCHEMAS[name]) for name in (RAW_LOGS, REGISTRY)
        )
        self._no_events = LogEvents(empty_logs, rules, lambda: empty_registry).stack(
            *spec.tables
        )

    def read(self) -> DataFrame:
        """Return the view as of the last completed batch."""
        result_table = self._upserts()
        state_df = (
            result_table.read()
            if result_table.parts
            else self._fold.state(self._no_events)
        )
        return self._fold.present(state_df.drop("_batch"))

    def follow(self, raw_logs: DataFrame, interval: str) -> list[StreamingQuery]:
        """Keep the view up to date until the two returned queries are stopped."""
        return [self._start_journal(raw_logs, interval), self._start_fold(interval)]

    def catch_up(self, raw_logs: DataFrame) -> None:
        """Process the logs that have arrived since the last checkpoint, then stop."""
        self._start_journal(raw_logs, None).awaitTermination()
        self._start_fold(None).awaitTermination()

    def _start_journal(
        self, raw_logs: DataFrame, interval: str | None
    ) -> StreamingQuery:
        return for_each_batch(
            raw_logs, self._record, f"{self._folder}/_progress/journal", interval
        )

    def _start_fold(self, interval: str | None) -> StreamingQuery:
        reader = self._results.spark.readStream.schema(self._no_events.schema)
        state_df = self._fold.state(reader.parquet(self._journal / "batch-*"))
        checkpoint_dir = f"{self._folder}/_progress/fold"
        return for_each_batch(
            state_df, self._upsert, checkpoint_dir, interval, output_mode="update"
        )

    def _record(self, raw_logs: DataFrame, batch_id: int) -> None:
        """Write a batch to the journal atomically and idempotently, then record its hashes."""
        spark = self._results.spark
        batch_dir = f"batch-{batch_id}"
        if not self._journal.exists(batch_dir):
            events = LogEvents(raw_logs, self._rules, self._read_registry).stack(
                *self._fold.tables
            )
            join_keys = ["event_hash"]
            staging_dir = f"draft-{uuid.uuid4().hex}"
            with Scratch(spark) as scratch:
                events, heights = self._recorded.stage_with_heights(events, scratch)
                seen_df = self._recorded.read(_HASHES, heights)
                seen_df = matching(
                    seen_df.selectExpr("indexer_log_hash AS event_hash"),
                    events,
                    join_keys,
                )
                lookup(events, seen_df, join_keys, "left_anti").write.parquet(
                    self._journal / staging_dir
                )
            self._journal.reveal(staging_dir, batch_dir)
        hashes = (
            spark.read.schema(self._no_events.schema)
            .parquet(self._journal / batch_dir)
            .selectExpr(
                "log_id AS indexer_id",
                "block_height AS indexer_block_height",
                "event_hash AS indexer_log_hash",
            )
        )
        self._recorded.append(_HASHES, hashes)
        if (batch_id + 1) % _COMPACT_HASHES_AFTER == 0:
            self._recorded.compact(_HASHES)

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        result_table = self._upserts()
        result_table.add(updates_df.selectExpr("*", f"{batch_id}L AS _batch"))
        commit_tiered_tables(self._results, [result_table])

    def _upserts(self) -> TieredTable:
        keep_latest = partial(
            first_per_key, keys=self._fold.keys, order=["_batch DESC"]
        )
        return TieredTable(
            self._results,
            _RESULT,
            keep_latest,
            self._fold.keep,
            self._compact_after + 1,
        )
