"""Derived tables with atomic commits."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from chainfold.storage.files import Folder, StateFile
from chainfold.storage.scratch import ZSTD_OPTIONS, observe_metrics


@dataclass(frozen=True)
class Part:
    """Rows written for a table that become visible on ``Results.commit``."""

    table: str
    number: int
    schema: StructType
    measures: Mapping[str, Any]

    @property
    def folder(self) -> str:
        """The part's path relative to the store root."""
        return _folder(self.table, self.number)


class Results:
    """Named Parquet tables under one root, with one writer at a time.

    Each write goes to its table's next unused numbered directory. A state file tracks the ranges
    of committed part numbers and the writer's ``progress``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self._state = StateFile(
            spark, self._root / "_state", {"tables": {}, "progress": {}}
        )

    @property
    def progress(self) -> Mapping[str, Any]:
        """The writer's progress, as recorded by previous commits."""
        return self._state.current()["progress"]

    def folders(self, table: str) -> list[str]:
        """List a table's committed directories. The list is empty before its first commit."""
        return [self._root / _folder(table, number) for number in self._numbers(table)]

    def schema(self, table: str) -> StructType:
        """Return the schema of a committed table."""
        return StructType.fromJson(self._state.current()["tables"][table]["schema"])

    def read(self, table: str, skip: int = 0) -> DataFrame:
        """Read a table as of its latest commit, excluding its first ``skip`` parts."""
        return self._scan(self.schema(table), self.folders(table)[skip:])

    def read_folders(self, schema: StructType, names: Iterable[str]) -> DataFrame:
        """Read all files in the given part directories or subdirectories, skipping missing ones."""
        return self._scan(
            schema, [self._root / name for name in names if self._root.exists(name)]
        )

    def write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **measures: str,
    ) -> Part:
        """Write an uncommitted part, collecting its row ``count`` and the given metrics."""
        candidates = count(max(self._numbers(table), default=0) + 1)
        number = next(n for n in candidates if not self._root.exists(_folder(table, n)))
        observed_df, observation = observe_metrics(rows, **measures)
        writer = observed_df.write.options(**ZSTD_OPTIONS)
        writer.parquet(self._root / _folder(table, number), partitionBy=partition_by)
        return Part(table, number, rows.schema, observation.get)

    def read_part(self, part: Part) -> DataFrame:
        """Read a part, whether or not it has been committed."""
        return self.spark.read.schema(part.schema).parquet(self._root / part.folder)

    def commit(
        self, replace: Iterable[Part] = (), extend: Iterable[Part] = (), **progress: Any
    ) -> None:
        """Atomically commit overwrites (``replace``), appends (``extend``) and progress."""
        replace, extend = list(replace), list(extend)

        def apply_commit(state: dict[str, Any]) -> None:
            for part in replace:
                state["tables"].pop(part.table, None)
            for part in [*replace, *extend]:
                new_entry = {"schema": part.schema.jsonValue(), "runs": []}
                runs = state["tables"].setdefault(part.table, new_entry)["runs"]
                if runs and runs[-1][1] + 1 == part.number:
                    runs[-1][1] = part.number
                else:
                    runs.append([part.number, part.number])
            state["progress"].update(progress)

        self._state.update(apply_commit)

    def publish(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.commit(replace=[self.write(table, rows)])
        return self.read(table)

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories. They are safe to delete while no job is running."""
        referenced = {
            f for table in self._state.current()["tables"] for f in self.folders(table)
        }
        all_folders = (self._root / name for name in self._root.glob("[^_]*/[0-9]*"))
        return [folder for folder in all_folders if folder not in referenced]

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).filter("false")
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def _numbers(self, table: str) -> list[int]:
        runs = self._state.current()["tables"].get(table, {}).get("runs", [])
        return [number for first, last in runs for number in range(first, last + 1)]


def _folder(table: str, number: int) -> str:
    return f"{table}/{number:09d}"
