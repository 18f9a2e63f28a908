"""Shared setup for jobs that run on an export: reference timestamps, catalog and working store."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from typing import override

from pyspark.sql import DataFrame, SparkSession

from chainfold.plans.catalog import Catalog, View
from chainfold.plans.events import EventSource, LogEvents, needs_registry
from chainfold.rules import RuleSet
from chainfold.sources.export import MIB, STORED_EVENT_TABLES, Export
from chainfold.storage.scratch import Scratch
from chainfold.storage.store import RAW_LOGS, REGISTRY, Store

logger = logging.getLogger(__name__)

# Fixed timestamps keep job results deterministic for a given export.
AS_OF = datetime(2026, 4, 20, tzinfo=UTC)
CLOCK = datetime(2026, 5, 8, tzinfo=UTC)
NFT_SINCE = datetime(2026, 3, 11, tzinfo=UTC)


class _ExportEvents(EventSource):
    """Event source backed by an export's raw logs."""

    def __init__(self, export: Export):
        self._export = export

    @property
    def rules(self) -> RuleSet:
        """The export's rules, loaded lazily when a view needs them."""
        return self._export.rules

    @override
    def stack(self, *tables: str) -> DataFrame:
        return self._source(tables).stack(*tables)

    @override
    def sharing(self, *tables: str) -> EventSource:
        return self._source(tables).sharing(*tables)

    def _source(self, tables: tuple[str, ...]) -> LogEvents:
        # One static contract has far fewer logs to parse than all contracts of a template.
        export = self._export
        repartition_threshold = (
            2 if needs_registry(export.rules, tables) else 16
        ) * MIB
        raw_logs = export.spread(RAW_LOGS, above=repartition_threshold)
        return LogEvents(raw_logs, export.rules, partial(export.table, REGISTRY))


def catalog(spark: SparkSession, export_dir: str) -> Catalog:
    """Build a catalog that decodes the export's raw logs on read."""
    export = Export(spark, export_dir)
    return Catalog(
        _ExportEvents(export), export.table, AS_OF, NFT_SINCE, STORED_EVENT_TABLES
    )


def make_export_job(view: View) -> Callable[[SparkSession, str], DataFrame]:
    """Wrap a view as a job that takes a Spark session and an export directory."""

    def job(spark: SparkSession, export_dir: str) -> DataFrame:
        return view(catalog(spark, export_dir))

    job.__name__, job.__doc__ = view.__name__, view.__doc__
    return job


def bucket_blocks(export: Export) -> int:
    """Return the blocks per partition: 100,000 for up to 100 GB of data, down to 100 at 100 TB."""
    return min(max(10**16 // max(export.size, 1), 100), 100_000)


def resolve_output_dir(spark: SparkSession, target: str | None = None) -> str:
    """Return ``target`` if given, otherwise a new path under the cluster's checkpoint directory."""
    output_dir = target or Scratch(spark).new_path()
    logger.info("writing to %s", output_dir)
    return output_dir


def init_store(export: Export, *tables: str, target: str | None = None) -> Store:
    """Open a store and seed it with the given export tables, unless it already has them."""
    store = Store(
        export.spark, resolve_output_dir(export.spark, target), bucket_blocks(export)
    )
    export.copy_into(store, *tables)
    return store
