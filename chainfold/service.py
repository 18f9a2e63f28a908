"""The top-level indexer service: configuration, startup repair, polling and queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chainfold.functions.sql import literal
from chainfold.ingest.appending import AppendResult
from chainfold.ingest.indexer import Indexer
from chainfold.operators.grouping import aggregate, union_by_name
from chainfold.plans.catalog import Catalog, catalog_from_store
from chainfold.plans.names import Names
from chainfold.plans.user_views import (
    validate_view_names,
    define_views,
    register_temp_views,
)
from chainfold.repair.columns import fill_null_columns
from chainfold.repair.rule_change import change_rules
from chainfold.rules import RuleSet
from chainfold.sources.config import read_rules, read_views
from chainfold.sources.export import Export
from chainfold.storage.store import DEFAULT_BUCKET_BLOCKS, REGISTRY, Store
from chainfold.streaming.changes import ViewSubscription
from chainfold.streaming.outputs import stream_outputs
from chainfold.views.system import ingest_health

DEFAULT_BATCH_BYTES = 2**36


@dataclass(frozen=True)
class Settings:
    """Service settings, including paths to the node export, store, rules and user-defined views.

    ``look_back`` is the number of recent blocks per contract to repair at startup, ``clock``
    overrides the current time, and ``nft_since`` excludes older NFT collections from the views. A
    new store partitions its tables into ranges of ``bucket_blocks`` heights. ``batch_bytes`` is a
    soft limit on the input size of each streaming micro-batch.
    """

    source: str
    store: str
    rules: str
    views: str | None = None
    look_back: int = 0
    clock: datetime | None = None
    nft_since: datetime | None = None
    bucket_blocks: int = DEFAULT_BUCKET_BLOCKS
    batch_bytes: int = DEFAULT_BATCH_BYTES


class Service:
    """Runs an indexer on one store. Invalid rules are rejected before anything is written.

    Once started, every table and view is registered as a temp view in the session. These views
    reflect commits from any writer until the service is closed or garbage collected.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark, self.settings = spark, settings
        self.source = Export(spark, settings.source)
        rules, self._user_views = self._read_configuration(settings.rules)
        self.store = Store(spark, settings.store, settings.bucket_blocks)
        self.indexer = Indexer(self.store, rules, settings.clock)
        self._names: Names | None = None

    def start(self) -> dict[str, int]:
        """Migrate the store to the current rules, backfill recent nulls and register temp views.

        Returns the number of repaired rows per table.
        """
        self.indexer.finish_switch(self.source.node)
        repaired_counts = fill_null_columns(
            self.store, self.indexer.rules, self.settings.look_back
        )
        self._names = self._names or Names(
            self.store, self.settings.clock, self.settings.nft_since
        )
        self._define_names()
        return repaired_counts

    def close(self) -> None:
        """Stop refreshing the session's temp views from the store."""
        if self._names:
            self._names.close()
        self._names = None

    def poll(self) -> AppendResult:
        """Discover contracts and incrementally index the outputs after each contract's cursor."""
        return self.indexer.poll(self.source.node())

    def stream(
        self,
        interval: str | None = None,
        after_batch: Callable[[], object] = lambda: None,
    ) -> StreamingQuery:
        """Index output files as they arrive, every ``interval`` or until all are read."""
        source, settings = self.source, self.settings
        outputs = source.stream(
            "contract_outputs", maxBytesPerTrigger=settings.batch_bytes
        )
        checkpoint_path = f"{settings.store}/_progress/outputs"
        return stream_outputs(
            outputs, self.indexer, source.node, checkpoint_path, interval, after_batch
        )

    def reload(self, rules: str | None = None) -> DataFrame:
        """Reload the configuration, optionally from another rules path, and migrate the store.

        Running streams pick up the new rules in their next batch. If the new rules are invalid, the
        old ones stay active. Returns the row counts per event table.
        """
        new_rules, user_views = self._read_configuration(rules or self.settings.rules)
        report = change_rules(self.indexer, new_rules, self.source.node)
        self._user_views = user_views
        self._define_names()
        return report

    def refresh(self) -> list[str]:
        """Refresh temp views with other processes' commits and return the changed view names."""
        return self._names.refresh() if self._names else []

    def catalog(self) -> Catalog:
        """Return a snapshot of the store's event tables for use by the built-in views."""
        indexer = self.indexer
        return catalog_from_store(
            self.store, indexer.rules, indexer.now(), self.settings.nft_since
        )

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL over the tables, built-in views and user-defined views."""
        if self._names:
            self._names.refresh()
        else:
            catalog = self.catalog()
            register_temp_views(self.spark, catalog, query)
            define_views(self.spark, catalog, self._user_views)
        return self.spark.sql(query)

    def row(self, table: str, row_id: int) -> DataFrame:
        """Look up a row by primary key, scanning only directories whose id range contains it."""
        return self.store.read_ids(table, row_id, row_id)

    def subscribe(
        self, view: str, folder: str, key: Sequence[str] = ()
    ) -> ViewSubscription:
        """Subscribe to the change feed of a built-in or user view, materialized in ``folder``."""
        rules = self.indexer.rules
        nft_since = self.settings.nft_since
        return ViewSubscription(
            self.store, rules, folder, view, key, self._user_views, nft_since
        )

    def status(self, phase: str) -> DataFrame:
        """Return one row of health metrics, with registered contract and readable table counts."""
        table_count = sum(
            map(self.spark.catalog.tableExists, self.indexer.rules.tables)
        )
        health = ingest_health(self.catalog())
        contracts = self.store.read(REGISTRY).selectExpr("contract_id")
        return aggregate(
            union_by_name(health, contracts),
            [],
            f"{literal(phase)} AS phase",
            *(f"max({metric}) AS {metric}" for metric in health.columns),
            "count(contract_id) AS registered_contracts",
            f"{table_count}L AS event_tables",
        )

    def _define_names(self) -> None:
        if self._names:
            indexer = self.indexer
            self._names.define(lambda: indexer.rules, self._user_views)

    def _read_configuration(self, rules_path: str) -> tuple[RuleSet, dict[str, str]]:
        rules = read_rules(self.spark, rules_path)
        views = (
            read_views(self.spark, self.settings.views) if self.settings.views else {}
        )
        validate_view_names(rules, views)
        return rules, views
