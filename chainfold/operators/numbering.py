"""Gapless row numbers without a global window."""

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from chainfold.functions.sql import literal, is_in, translate
from chainfold.operators.bitmaps import bit_mask_expr, word_index_expr
from chainfold.operators.grouping import aggregate
from chainfold.storage.scratch import Scratch

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33
_PARTITION_ID_EXPR = f"int(shiftright(position, {_ROW_BITS}))"


class NumberedRows:
    """Rows with a gapless, 1-based ``ordinal`` within each value of the string column ``by``.

    The rows are range-partitioned and sorted, so a large group spans many tasks, then staged, so
    the numbering is stable across reads. Only the row count per group and partition is collected
    to the driver: at most one count per partition plus one per group. ``order`` must be unique
    within a group, and ``by`` must have low cardinality, such as table names.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str | Column],
        scratch: Scratch,
        by: str = "''",
    ):
        self._by = by
        sort_keys = [expr(key) if isinstance(key, str) else key for key in (by, *order)]
        sorted_rows = (
            rows.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .selectExpr(
                "*",
                f"monotonically_increasing_id() % {2**_ROW_BITS} AS _row",
                "spark_partition_id() AS _part",
            )
        )
        self._staged = scratch.stage(sorted_rows, "_part")
        runs = aggregate(
            self._staged, ["_part", f"{by} AS _group"], "count(*)"
        ).collect()
        self._runs: dict[str, dict[int, int]] = {}
        for part, group, row_count in runs:
            self._runs.setdefault(group, {})[part] = row_count
        self.counts = {
            group: sum(self._runs[group].values()) for group in sorted(self._runs)
        }
        self.total = sum(self.counts.values())

    def all(self) -> DataFrame:
        """Return the numbered rows of all groups."""
        return self._with_ordinal(
            self._staged, translate(self._by, self._starts(), "bigint")
        )

    def of(self, group: str) -> DataFrame:
        """Return the numbered rows of one group, reading only the partitions that contain it."""
        parts = self._runs.get(group, [0])
        rows = self._staged.filter(
            f"_part BETWEEN {min(parts)} AND {max(parts)} AND {self._by} = {literal(group)}"
        )
        return self._with_ordinal(rows, literal(self._starts().get(group, 0)))

    def between(self, first: int, last: int) -> DataFrame:
        """Return an inclusive ordinal range using partition pruning. For ungrouped rows only."""
        sizes = dict(sorted(self._runs.get("", {}).items()))
        ends = dict(zip(sizes, accumulate(sizes.values())))
        parts = (
            part
            for part, end in ends.items()
            if end >= first and end - sizes[part] < last
        )
        rows = self._with_ordinal(self._staged.filter(is_in("_part", parts)), "0")
        return rows.filter(f"ordinal BETWEEN {first} AND {last}")

    def _starts(self) -> dict[str, int]:
        """Return the starting row offset of each group."""
        return dict(zip(self.counts, accumulate(self.counts.values(), initial=0)))

    def _with_ordinal(self, rows: DataFrame, group_offset: str) -> DataFrame:
        sizes = sum(map(Counter, self._runs.values()), Counter())
        offsets = accumulate(
            (sizes[part] for part in range(max(sizes, default=0))), initial=0
        )
        partition_offset = f"get(from_json('{list(offsets)}', 'array<bigint>'), _part)"
        ordinal = f"{partition_offset} + _row + 1 - {group_offset} AS ordinal"
        return rows.selectExpr("* EXCEPT (_row, _part)", ordinal)


def with_positions(rows: DataFrame, by: str, order: Sequence[str]) -> DataFrame:
    """Add a unique ``position`` to rows that are already range-partitioned by ``order``.

    Positions increase in that order within each value of ``by``. The caller must stage the result.
    """
    position = "monotonically_increasing_id() AS position"
    return rows.sortWithinPartitions(by, *order).selectExpr("*", position)


class _PartitionRun(NamedTuple):
    """Count and first and last position of a group's selected rows in one partition."""

    length: int = 0
    first: int = 0
    last: int = -1


class NumberedSubset:
    """A subset of staged ``with_positions`` rows, numbered from 1 within each value of ``by``.

    ``selected`` contains the group and position of each row in the subset, without duplicates. It
    is converted to a bitmap with running counts, from which ordinals are computed at read time.
    Three statistics are collected to the driver per group and partition, so ``by`` must have low
    cardinality, such as table names.
    """

    def __init__(
        self, staged: DataFrame, selected: DataFrame, by: str, scratch: Scratch
    ):
        self._staged, self._by = staged, by
        word = f"{word_index_expr('position')} AS _word"
        part = f"{_PARTITION_ID_EXPR} AS _part"
        words = aggregate(
            selected.selectExpr(by, "position", word, part).repartition(by, "_part"),
            [by, "_part", "_word"],
            f"bit_or({bit_mask_expr('position')}) AS _bits",
            "min(position) AS _first",
            "max(position) AS _last",
        )
        cumsum = f"sum(bit_count(_bits)) OVER (PARTITION BY {by}, _part ORDER BY _word)"
        self._words = scratch.stage(
            words.selectExpr("*", f"{cumsum} - bit_count(_bits) AS _before")
        )
        agg_exprs = ("sum(bit_count(_bits))", "min(_first)", "max(_last)")
        runs = aggregate(self._words, [by, "_part"], *agg_exprs).collect()
        self._runs: dict[str, dict[int, _PartitionRun]] = {}
        for group, partition_id, *stats in sorted(runs):
            self._runs.setdefault(group, {})[partition_id] = _PartitionRun(*stats)
        self._parts = 1 + max(map(max, self._runs.values()), default=0)
        self.counts = {
            group: sum(run.length for run in parts.values())
            for group, parts in self._runs.items()
        }

    def all(self) -> DataFrame:
        """Return the selected rows of all groups, without ordinals."""
        return _filter_by_bitmap(self._staged, self._words).select(
            *self._staged.columns
        )

    def of(self, group: str) -> DataFrame:
        """Return a group's rows with their ``ordinal``, coalesced in proportion to its size.

        ``group`` must be a key of ``counts``.
        """
        runs = [
            self._runs[group].get(part, _PartitionRun()) for part in range(self._parts)
        ]
        lengths, starts, ends = zip(*runs)
        group_filter = f"{self._by} = {literal(group)}"
        rows = self._staged.filter(group_filter)
        if all(run.length == run.last - run.first + 1 for run in runs):
            rows = rows.filter(
                f"position BETWEEN {_partition_value_expr(starts)} AND {_partition_value_expr(ends)}"
            )
            rank = f"position - {_partition_value_expr(starts)} + 1"
        else:
            rows = _filter_by_bitmap(rows, self._words.filter(group_filter))
            rank = "_before + bit_count(shiftleft(_bits, 63 - int(position & 63)))"
        ordinal = f"{_partition_value_expr(accumulate(lengths, initial=0))} + {rank} AS ordinal"
        num_partitions = (
            self._parts * self.counts[group] // sum(self.counts.values()) + 1
        )
        return rows.selectExpr(*self._staged.columns, ordinal).coalesce(num_partitions)


def _filter_by_bitmap(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Return the rows whose bit is set, each joined with its bitmap word."""
    is_set = f"{word_index_expr('position')} = _word AND _bits & {bit_mask_expr('position')} <> 0"
    return rows.join(words.select("_word", "_bits", "_before"), expr(is_set))


def _partition_value_expr(values: Iterable[int]) -> str:
    """Build an expression that indexes ``values`` by the partition ID encoded in ``position``."""
    return f"get(from_json('{list(values)}', 'array<bigint>'), {_PARTITION_ID_EXPR})"
