"""Read a directory of Parquet tables containing a node export and existing indexer tables."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from chainfold.functions.sql import to_ddl
from chainfold.rules import RuleSet
from chainfold.session import run_concurrently
from chainfold.sources.config import read_rules
from chainfold.sources.node import NodeTables, ParquetSource
from chainfold.sources.schemas import TABLE_SCHEMAS
from chainfold.storage.files import Folder
from chainfold.storage.store import Store

# Maps the event tables that are exported as stored to their table names in the export.
STORED_EVENT_TABLES = {"pool_fee": "stored_fees", "bridge_deposit": "stored_deposits"}

MIB = 2**20
_ROW_GROUP_BYTES = 128 * MIB


class Export:
    """Reads ``<folder>/<table>.parquet``, which may be a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)

    @cached_property
    def rules(self) -> RuleSet:
        """The validated rules from the ``event_mappings`` table."""
        return read_rules(self.spark, self._path("event_mappings"))

    @property
    def size(self) -> int:
        """The total size of all tables in bytes."""
        return self._folder.size(".")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            self._path(name)
        )

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Stream the files arriving in a table's directory, with Spark file source ``options``."""
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).options(
            **options
        )
        # Use a glob pattern, because a plain path would have to be a directory.
        return reader.parquet(self._path("{" + name + "}"))

    def spread(self, name: str, above: int = 2 * MIB) -> DataFrame:
        """Read a table for parsing, repartitioning it if the scan would not use all cores.

        A scan has at most one task per row group. Tables smaller than ``above`` bytes are not worth
        a shuffle, and tables with a row group per core do not need one.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        if (
            above
            < self._folder.size(f"{name}.parquet")
            < parallelism * _ROW_GROUP_BYTES // 2
        ):
            return self.table(name).repartition(parallelism)
        return self.table(name)

    def node(self) -> NodeTables:
        """Read the node's contract outputs and lookup tables."""
        table_names = (
            "contract_outputs",
            "transaction_pool",
            "chain_blocks",
            "block_ranges",
        )
        outputs, transactions, blocks, ranges = map(self.table, table_names)
        transaction_source = ParquetSource(transactions, self._path("transaction_pool"))
        return NodeTables(outputs, transactions, blocks, ranges, transaction_source)

    def copy_into(self, store: Store, *tables: str) -> None:
        """Seed the given store tables with the previously indexed rows in the export."""
        exported = {
            table: self.table(STORED_EVENT_TABLES.get(table, table)) for table in tables
        }
        run_concurrently(
            self.spark, (partial(store.load, *entry) for entry in exported.items())
        )

    def _path(self, name: str) -> str:
        return self._folder / f"{name}.parquet"
