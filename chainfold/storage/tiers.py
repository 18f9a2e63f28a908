"""Result tables with size-tiered compaction, optimized for batch appends and key lookups."""

from collections.abc import Callable, Iterable, Sequence
from math import isqrt
from typing import Any

from pyspark.sql import DataFrame

from chainfold.functions.sql import any_of
from chainfold.operators.joins import matching
from chainfold.storage.results import Part, Results

# The column used for lookups and range partitioning: a 64-bit key hash, timestamp or similar.
CLUSTER_KEY = "_place"

# Parts with fewer rows are too small to benefit from partitioning.
MIN_ROWS_TO_PARTITION = 1024


class TieredTable:
    """A ``Results`` table that compacts parts of similar size.

    This keeps read and write amplification logarithmic. Compaction applies ``merge_fn`` to the
    rows, and a full compaction also filters them by ``keep_condition``. If the rows have a
    ``CLUSTER_KEY``, parts are range-partitioned on it. Partition count and partition size both
    grow with the square root of the part's row count.

    Changes are visible to this instance immediately, and to others after ``commit_tiered_tables``.
    """

    def __init__(
        self,
        results: Results,
        name: str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        keep_condition: str = "true",
        fan_in: int = 4,
    ):
        self._results, self.name = results, name
        self._combine = merge_fn
        self._matter = keep_condition
        self._fan_in = fan_in
        saved = results.progress.get("tiers", {}).get(name, [])
        self.parts = [
            Part(name, number, results.schema(name), stats) for number, stats in saved
        ]

    def clear(self) -> None:
        """Drop all rows. ``add`` must be called before the table is read or committed."""
        self.parts = []

    def drop_up_to(self, cutoff: int) -> None:
        """Drop parts whose maximum cluster key is at most ``cutoff``, except the latest part."""
        self.parts[:-1] = [
            part for part in self.parts[:-1] if part.measures["high"] > cutoff
        ]

    def add(self, df: DataFrame) -> Part:
        """Append rows, compact if needed, and return a part containing only the new rows."""
        new_part = self._results.write(self.name, df, **_min_max_exprs(df))
        self.parts = [
            *(part for part in self.parts if part.measures["count"]),
            new_part,
        ]
        if num_to_compact := self._due():
            self.parts[-num_to_compact:] = [self._merged(self.parts[-num_to_compact:])]
        return new_part

    def read(self) -> DataFrame:
        """Return all merged rows that satisfy ``keep_condition``."""
        return self._combine(self._read(part.folder for part in self.parts)).filter(
            self._matter
        )

    def at(self, keys_df: DataFrame) -> DataFrame:
        """Like ``read``, but only for the cluster keys in ``keys_df``, with partition pruning."""
        partitioned = [part for part in self.parts if "shift" in part.measures]
        folders = [part.folder for part in self.parts if part not in partitioned]
        if partitioned:
            path_exprs = (
                f"'{p.folder}/slot=' || {_partition_expr(p.measures['shift'])}"
                for p in partitioned
            )
            paths_df = keys_df.selectExpr(
                f"explode(array({', '.join(path_exprs)}))"
            ).distinct()
            folders += (folder for (folder,) in paths_df.collect())
        return self._combine(
            matching(self._read(folders), keys_df, [CLUSTER_KEY])
        ).filter(self._matter)

    def between(self, ranges: Sequence[tuple[int, int]]) -> DataFrame:
        """Return unmerged rows within inclusive cluster key ranges, with partition pruning."""
        folders = set()
        for part in self.parts:
            for low, high in ranges if part.measures["count"] else ():
                low, high = max(low, part.measures["low"]), min(
                    high, part.measures["high"]
                )
                if low > high:
                    continue
                if (shift := part.measures.get("shift")) is None:
                    folders.add(part.folder)
                else:
                    partitions = range(low >> shift, (high >> shift) + 1)
                    folders.update(
                        f"{part.folder}/slot={partition}" for partition in partitions
                    )
        range_filter = any_of(
            f"{CLUSTER_KEY} BETWEEN {low} AND {high}" for low, high in ranges
        )
        return self._read(folders).filter(range_filter)

    def _due(self) -> int:
        """Return how many of the latest parts to compact, based on their sizes and ``fan_in``."""
        sizes = [part.measures["count"] for part in self.parts]
        for start in range(len(sizes) - self._fan_in + 1):
            if sizes[start] * (self._fan_in - 1) <= sum(sizes[start + 1 :]):
                return len(sizes) - start
        return int(
            "low" in self.parts[-1].measures and sizes[-1] >= MIN_ROWS_TO_PARTITION
        )

    def _merged(self, parts: list[Part]) -> Part:
        df = self._combine(self._read(part.folder for part in parts))
        if len(parts) == len(self.parts):
            df = df.filter(self._matter)
        part_stats = [part.measures for part in parts if part.measures["count"]]
        row_count = sum(stats["count"] for stats in part_stats)
        if CLUSTER_KEY not in df.columns or row_count < MIN_ROWS_TO_PARTITION:
            return self._results.write(
                self.name, df.hint("rebalance"), **_min_max_exprs(df)
            )

        key_span = max(stats["high"] for stats in part_stats) - min(
            stats["low"] for stats in part_stats
        )
        shift = min((key_span // max(isqrt(row_count) // 4, 1)).bit_length() or 63, 63)
        partitioned_df = df.selectExpr("*", f"{_partition_expr(shift)} AS slot").hint(
            "rebalance", "slot"
        )
        part = self._results.write(
            self.name, partitioned_df, partition_by="slot", **_min_max_exprs(df)
        )
        return Part(
            self.name, part.number, df.schema, {**part.measures, "shift": shift}
        )

    def _read(self, folders: Iterable[str]) -> DataFrame:
        return self._results.read_folders(self.parts[-1].schema, folders)


def commit_tiered_tables(
    results: Results,
    tables: Sequence[TieredTable],
    extend: Iterable[Part] = (),
    **progress: Any,
) -> None:
    """Atomically commit tiered tables, parts appended to other tables, and progress metadata."""
    tiers = {
        table.name: [[p.number, p.measures] for p in table.parts] for table in tables
    }
    parts = [part for table in tables for part in table.parts]
    results.commit(
        parts, extend, tiers={**results.progress.get("tiers", {}), **tiers}, **progress
    )


def _partition_expr(shift: int) -> str:
    return f"shiftright({CLUSTER_KEY}, {shift})"


def _min_max_exprs(df: DataFrame) -> dict[str, str]:
    return (
        {"low": f"min({CLUSTER_KEY})", "high": f"max({CLUSTER_KEY})"}
        if CLUSTER_KEY in df.columns
        else {}
    )
