"""Transactional storage of the indexer's tables as partitioned Parquet.

Each write creates new directories, one per block height bucket, which become visible once the
state file references them. Transactions are therefore atomic, and indexing, repairs and compaction
can run concurrently, even across processes. Files are never deleted, so a DataFrame keeps
returning the snapshot it was read from.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import copy, deepcopy
from dataclasses import dataclass
from functools import wraps
from typing import Any, Concatenate, Self

from pyspark.sql import DataFrame, SparkSession

from chainfold.functions.sql import any_of, to_ddl, quoted
from chainfold.operators.constants import empty_dataframe
from chainfold.operators.grouping import aggregate
from chainfold.operators.joins import lookup
from chainfold.rules import InvalidRules
from chainfold.sources.schemas import ENVELOPE_COLUMNS, TABLE_SCHEMAS
from chainfold.storage.commits import NEW_TABLE, Change, Conflict, retried
from chainfold.storage.files import Folder, StateFile
from chainfold.storage.parts import BucketPart, decode_runs, get_write_folder
from chainfold.storage.results import Results
from chainfold.storage.scratch import ZSTD_OPTIONS, Scratch, observe_metrics

logger = logging.getLogger(__name__)

RAW_LOGS = "contract_logs"
REGISTRY = "discovered_contracts"
QUARANTINE = "quarantined_logs"

DEFAULT_BUCKET_BLOCKS = 10_000
_MAX_PUSHED_RANGES = 64

# Maps each bucket covered by a set of rows to their minimum and maximum block height.
HeightRanges = Mapping[int, tuple[int, int]]

# Maps each event attribute to the envelope column that stores it.
STORED_COLUMN_NAMES = {
    "block_height": "indexer_block_height",
    "tx_hash": "indexer_tx_hash",
    "output_id": "indexer_output_hash",
    "ts": "indexer_ts",
    "event_hash": "indexer_log_hash",
    "contract_id": "indexer_contract_id",
    "log_id": "indexer_log_id",
}


@dataclass(frozen=True)
class _TableSpec:
    columns: Mapping[str, str]
    key: str
    height: str


# indexer_log_id is the raw log's id, which orders events across tables within a block.
_EVENT_TABLE_SPEC = _TableSpec(
    ENVELOPE_COLUMNS | {"indexer_log_id": "bigint"},
    "indexer_id",
    "indexer_block_height",
)
_SYSTEM_TABLE_SPECS = {
    RAW_LOGS: _TableSpec(
        TABLE_SCHEMAS[RAW_LOGS] | {"output_id": "string", "frame_no": "bigint"},
        "id",
        "block_height",
    ),
    REGISTRY: _TableSpec(TABLE_SCHEMAS[REGISTRY], "id", "0"),
    QUARANTINE: _TableSpec(
        {
            "log_id": "bigint",
            "contract_id": "string",
            "block_height": "bigint",
            "tx_hash": "string",
            "event_table": "string",
            "bad_columns": "array<string>",
            "log": "string",
        },
        "log_id",
        "block_height",
    ),
}


class Store:
    """The raw logs, contract registry, quarantine and event tables under one root.

    ``bucket_blocks`` takes effect only when the store is created.
    """

    def __init__(
        self, spark: SparkSession, root: str, bucket_blocks: int = DEFAULT_BUCKET_BLOCKS
    ):
        self.spark, self.root = spark, Folder(spark, root)
        initial = {
            "bucket_blocks": bucket_blocks,
            "event_tables": {},
            "tables": {},
            "rules": 1,
        }
        self._state = StateFile(spark, self.root / "_state", initial)
        self._pinned: dict[str, Any] | None = None
        self._changes: dict[str, Change] | None = None

    @property
    def event_tables(self) -> dict[str, dict[str, str]]:
        """The data columns of every event table."""
        return self._state.known["event_tables"]

    @property
    def reports(self) -> Results:
        """The side outputs of jobs that run against this store."""
        return Results(self.spark, self.root / "_reports")

    def columns(self, table: str) -> dict[str, str]:
        """Return all columns of a table with their SQL types."""
        data_columns = {} if table in _SYSTEM_TABLE_SPECS else self.event_tables[table]
        return {**_shape(table).columns, **data_columns}

    def ensure_tables(self, schemas: Mapping[str, Mapping[str, str]]) -> None:
        """Add missing event tables and columns. New columns are null for existing rows.

        Column types cannot change; a type mismatch rejects the entire update.
        """

        def merge_schemas(state: dict[str, Any]) -> None:
            for table, columns in schemas.items():
                if table.lower() in _SYSTEM_TABLE_SPECS:
                    raise InvalidRules(f"the table name {table} is reserved")
                stored_schema = state["event_tables"].setdefault(table, {})
                for name, sql_type in columns.items():
                    if stored_schema.setdefault(name, sql_type) != sql_type:
                        raise InvalidRules(
                            f"{table}.{name} is stored as {stored_schema[name]}"
                        )

        self._state.update(merge_schemas, announce=True)

    def require_rules(self, min_version: int) -> None:
        """Reject appends and updates from transactions started under an older rules version."""
        self._state.update(
            lambda state: state.update(rules=max(state["rules"], min_version))
        )

    def snapshot(self) -> Self:
        """Return a point-in-time view for consistent reads and the writes that depend on them."""
        snapshot = copy(self)
        snapshot._pinned = self._pinned or self._state.current()
        return snapshot

    @contextmanager
    def transaction(self) -> Iterator[Self]:
        """Yield a snapshot whose writes commit atomically on exit, or not at all on failure.

        Raises ``Conflict`` on a conflicting concurrent write. Nested transactions join the outer one.
        """
        if self._changes is not None:
            yield self
            return
        txn = self.snapshot()
        txn._changes = defaultdict(Change)
        yield txn
        self._state.update(txn._commit, announce=True)

    def on_commit(self, listener: Callable[[], object]) -> None:
        """Register a bound method, held weakly, to run after this process commits to this root."""
        self._state.listen(listener)

    def version(self, table: str) -> object:
        """Return a version token that changes when the table's files or schema change."""
        return self._record(table)["runs"], self.columns(table)

    def corrections(self, table: str) -> int:
        """Return the number of commits that updated or deleted rows, which excludes compaction."""
        return self._record(table)["corrections"]

    def last_id(self, table: str) -> int:
        """Return a table's highest committed id, initially 0. Ids increase monotonically."""
        return self._record(table)["last_id"]

    def read(self, table: str, around: HeightRanges | None = None) -> DataFrame:
        """Read a table with its current schema, returning an empty DataFrame if it has no rows.

        ``around`` enables partition pruning, so rows outside those height ranges may be omitted.
        """
        return _narrowed(
            self._read_parts(table, self._parts(table, around)), _shape(table), around
        )

    def read_ids(self, table: str, min_id: int, max_id: int = 2**63 - 1) -> DataFrame:
        """Read the rows in an inclusive id range, scanning only the parts that overlap it."""
        parts = (
            p for p in self._parts(table) if max(p.low, min_id) <= min(p.high, max_id)
        )
        id_filter = f"{_shape(table).key} BETWEEN {min_id} AND {max_id}"
        return self._read_parts(table, parts).filter(id_filter)

    def envelopes(
        self, tables: Collection[str], around: HeightRanges | None = None
    ) -> DataFrame:
        """Read the envelope columns of several event tables in one scan, adding ``event_table``."""
        snapshot = self.snapshot()
        folders = [
            f"{table}/{p.folder}"
            for table in tables
            for p in snapshot._parts(table, around)
        ]
        table_expr = "split_part(_metadata.file_path, '/', -4)" if folders else "''"
        df = self._scan(_EVENT_TABLE_SPEC.columns, folders).selectExpr(
            "*", f"{table_expr} AS event_table"
        )
        return _narrowed(df, _EVENT_TABLE_SPEC, around)

    def filled(self, tables: Collection[str]) -> list[str]:
        """Return the sorted names of the given tables that are non-empty."""
        return sorted(filter(self.snapshot()._parts, tables))

    def heights_of(self, df: DataFrame) -> HeightRanges:
        """Collect ``block_height`` bounds per bucket. Bucket count grows with time, not volume."""
        bounds = ("min(block_height)", "max(block_height)")
        bounds_df = aggregate(df, [self._bucket("block_height")], *bounds)
        return {bucket: (low, high) for bucket, low, high in bounds_df.collect()}

    def stage_with_heights(
        self, df: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, HeightRanges]:
        """Stage a DataFrame, collecting its ``block_height`` buckets in the same pass."""
        df, metrics = scratch.stage_measured(
            df,
            buckets=f"collect_set({self._bucket('block_height')})",
            low="min(block_height)",
            high="max(block_height)",
        )
        return df, dict.fromkeys(metrics["buckets"], (metrics["low"], metrics["high"]))

    def heights_between(self, ranges_df: DataFrame) -> HeightRanges:
        """Like ``heights_of``, for rows that each hold a height range from ``low`` to ``high``."""
        bucket_expr = f"explode(sequence({self._bucket('low')}, {self._bucket('high')})) AS bucket"
        bounds_df = aggregate(
            ranges_df.selectExpr("*", bucket_expr), ["bucket"], "min(low)", "max(high)"
        )
        return {bucket: (low, high) for bucket, low, high in bounds_df.collect()}

    def reserve_ids(self, row_counts: Mapping[str, int]) -> dict[str, int]:
        """Reserve an id range for each table's new rows and return the id preceding each range.

        A failed transaction releases its reserved ids, so the sequence has no gaps.
        """
        offsets = {}
        with self.transaction() as txn:
            for table, metadata in txn._claim_writes(row_counts).items():
                change = txn._changes[table]
                reserved = change.ids or range(
                    metadata["last_id"] + 1, metadata["last_id"] + 1
                )
                offsets[table] = reserved.stop - 1
                change.ids = range(reserved.start, reserved.stop + row_counts[table])
        return offsets

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows whose ids are already assigned."""
        with self.transaction() as txn:
            txn._changes[table].appended += txn._write(table, df)

    def load(self, table: str, df: DataFrame) -> None:
        """Atomically bulk load a new table with rows from another indexer, preserving their ids.

        A table that is already in use is left unchanged.
        """
        with self.transaction() as txn:
            if txn._record(table)["appends"]:
                logger.info("%s is in use and is not loaded again", table)
                return
            if table not in _SYSTEM_TABLE_SPECS:
                data_columns = {
                    name: dtype
                    for name, dtype in df.dtypes
                    if name not in _EVENT_TABLE_SPEC.columns
                }
                txn.ensure_tables({table: data_columns})
            txn.append(table, df)

    def update(self, table: str, df: DataFrame, delete_if: str = "false") -> int:
        """Atomically replace stored rows by id and return the number of input rows.

        Block heights must not change. Rows matching ``delete_if`` are deleted instead. Call this on
        the snapshot the rows were read from, to avoid overwriting a concurrent update.
        """
        spec = _shape(table)
        with Scratch(self.spark) as scratch, self.transaction() as txn:
            changes_df, metrics = scratch.stage_measured(
                df, buckets=f"collect_set({self._bucket(spec.height)})"
            )
            if metrics["count"]:
                parts = txn._parts(table, set(metrics["buckets"]))
                existing_df = txn._read_parts(table, parts)
                unchanged_df = lookup(
                    existing_df,
                    changes_df.selectExpr(spec.key),
                    [spec.key],
                    "left_anti",
                )
                updated_df = changes_df.filter(f"({delete_if}) IS NOT TRUE").selectExpr(
                    *map(quoted, self.columns(table))
                )
                txn._replace(
                    table, parts, unchanged_df.unionByName(updated_df)
                ).corrects = True
        return metrics["count"]

    @retried
    def compact(self, table: str, from_height: int = 0) -> None:
        """Compact buckets with multiple parts, starting at ``from_height``. Rows are unchanged."""
        with self.transaction() as txn:
            by_bucket = defaultdict(list)
            for part in txn._parts(table):
                if part.bucket >= from_height // self._state.known["bucket_blocks"]:
                    by_bucket[part.bucket].append(part)
            if parts := [
                part for group in by_bucket.values() if len(group) > 1 for part in group
            ]:
                key = _shape(table).key
                df = txn._read_parts(table, parts).repartitionByRange(key)
                txn._replace(table, parts, df.sortWithinPartitions(key))

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories. They are safe to delete while no job is running."""
        snapshot = self.snapshot()
        tables = [*_SYSTEM_TABLE_SPECS, *self.event_tables]
        referenced = {
            f"{table}/{part.folder}"
            for table in tables
            for part in snapshot._parts(table)
        }
        return [
            self.root / name
            for name in self.root.glob("*/*=*/*=*")
            if name not in referenced
        ]

    def _record(self, table: str) -> dict[str, Any]:
        return (self._pinned or self._state.current())["tables"].get(table, NEW_TABLE)

    def _parts(
        self, table: str, buckets: Collection[int] | None = None
    ) -> list[BucketPart]:
        parts = decode_runs(self._record(table)["runs"])
        if self._changes and table in self._changes:
            parts = self._changes[table].applied_to(parts)
        return [part for part in parts if buckets is None or part.bucket in buckets]

    def _bucket(self, height_expr: str) -> str:
        return f"({height_expr} div {self._state.known['bucket_blocks']})"

    def _read_parts(self, table: str, parts: Iterable[BucketPart]) -> DataFrame:
        return self._scan(
            self.columns(table), [f"{table}/{part.folder}" for part in parts]
        )

    def _scan(self, columns: Mapping[str, str], folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *(self.root / name for name in folders)
        )

    def _claim_writes(self, tables: Collection[str]) -> dict[str, dict[str, Any]]:
        """Allocate a write id per table. Write ids are never reused, even after a failed write."""

        def allocate_write_ids(state: dict[str, Any]) -> dict[str, dict[str, Any]]:
            for table in tables:
                state["tables"].setdefault(table, deepcopy(NEW_TABLE))[
                    "last_write"
                ] += 1
            return {table: state["tables"][table] for table in tables}

        metadata_by_table = self._state.update(allocate_write_ids)
        for table, metadata in metadata_by_table.items():
            self._changes[table].unused_writes.append(metadata["last_write"])
        return metadata_by_table

    def _commit(self, state: dict[str, Any]) -> None:
        for table, change in self._changes.items():
            if (change.appended or change.corrects) and state["rules"] > self._pinned[
                "rules"
            ]:
                raise Conflict("the rules were changed meanwhile")
            change.commit(table, self._record(table), state["tables"][table])

    def _replace(self, table: str, parts: list[BucketPart], df: DataFrame) -> Change:
        change = self._changes[table]
        change.rewritten += self._write(table, df)
        change.replaced.update(part.folder for part in parts)
        return change

    def _write(self, table: str, df: DataFrame) -> list[BucketPart]:
        spec = _shape(table)
        input_columns = set(df.columns)
        cast_exprs = [
            f"CAST({quoted(name)} AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in self.columns(table).items()
            if name in input_columns
        ]
        bounds = {"low": f"min({spec.key})", "high": f"max({spec.key})"}
        output_df = df.selectExpr(
            *cast_exprs, f"{self._bucket(spec.height)} AS indexer_bucket"
        )
        output_df, observation = observe_metrics(
            output_df, buckets="collect_set(indexer_bucket)", **bounds
        )
        unused_write_ids = self._changes[table].unused_writes
        if not unused_write_ids:
            self._claim_writes([table])
        write_id = unused_write_ids.pop()
        folder = f"{table}/{get_write_folder(write_id)}"
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.options(**ZSTD_OPTIONS).parquet(
            self.root / folder, partitionBy="indexer_bucket"
        )

        metrics = observation.get
        id_ranges = [
            (bucket, metrics["low"], metrics["high"]) for bucket in metrics["buckets"]
        ]
        if len(id_ranges) > 1:
            ids_df = self._scan(
                {spec.key: "bigint", "indexer_bucket": "bigint"}, [folder]
            )
            id_ranges = aggregate(
                ids_df, ["indexer_bucket"], *bounds.values()
            ).collect()
        return [
            BucketPart(bucket, write_id, low, high) for bucket, low, high in id_ranges
        ]


def atomic[**P, T](
    job: Callable[Concatenate[Store, P], T],
) -> Callable[Concatenate[Store, P], T]:
    """Decorate a job to run in a single store transaction, retrying on ``Conflict``."""

    @retried
    @wraps(job)
    def run_in_transaction(store: Store, *args: P.args, **kwargs: P.kwargs) -> T:
        with store.transaction() as txn:
            return job(txn, *args, **kwargs)

    return run_in_transaction


def _narrowed(
    df: DataFrame, spec: _TableSpec, around: HeightRanges | None
) -> DataFrame:
    """Filter by height so predicate pushdown can skip most Parquet row groups in each bucket."""
    if not around or len(around) > _MAX_PUSHED_RANGES:
        return df
    predicates = (
        f"{spec.height} BETWEEN {low} AND {high}" for low, high in around.values()
    )
    return df.filter(any_of(predicates))


def _shape(table: str) -> _TableSpec:
    return _SYSTEM_TABLE_SPECS.get(table, _EVENT_TABLE_SPEC)
