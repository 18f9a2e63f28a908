"""Row-level lineage from source tables to views, inferred from Spark's predicate pushdown.

Probe predicates are applied to view columns, and the optimized plan shows how they are pushed down
to each scan. Where a predicate reaches a scan, view rows with a given value can depend only on
source rows with that value. No SQL is parsed, so this works regardless of how a view is written.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, StructType, VariantType

from chainfold.functions.sql import to_ddl, quoted
from chainfold.storage.store import Store

Reader = Callable[[str], DataFrame]

# Each probe compares a column's hash with a marker that identifies the column. It is true for
# nulls and constants, so the optimizer can push it down but cannot infer anything else from it.
_PROBE_MARKER = 7_364_019_285_000_000
_PROBE_CONDITION_PATTERN = re.compile(
    r"\(NOT \((xxhash64\(.*\)) = (\d+)L\)\)", re.DOTALL
)
_PROBE_PREFIX = "probe_"

# Matches the predicates that views use to filter out null and empty keys, which many rows share.
_GUARD_PATTERN = re.compile(
    rf"\({_PROBE_PREFIX}\w+ IS NOT NULL\)|\(NOT \({_PROBE_PREFIX}\w+ = ''\)\)"
)


@dataclass(frozen=True)
class Lineage:
    """Splits a view by ``columns`` into slices that each depend only on matching source rows.

    This applies to the tables in ``hashes``, which holds a hash expression per scan and slice
    column. ``guards`` holds a predicate per scan, satisfied by every row that passes its filters.
    A row in any of the remaining ``tables`` can affect the whole view, as can the current time if
    ``reads_clock`` is true.
    """

    schema: StructType
    tables: list[str]
    columns: list[str]
    hashes: Mapping[str, list[list[str]]]
    guards: Mapping[str, list[str]]
    reads_clock: bool

    @property
    def slice_of_view(self) -> str:
        """The SQL expression for a view row's slice ID."""
        return _slice_hash_expr([f"xxhash64({quoted(name)})" for name in self.columns])

    def sliced(self, table: str, df: DataFrame, slice_column: str) -> DataFrame:
        """Return each row as a struct named after its table, once per slice it can affect."""
        fields = ", ".join(
            f"{_PROBE_PREFIX}{column} AS {quoted(column)}" for column in df.columns
        )
        scans = zip(self.guards[table], self.hashes[table], strict=True)
        slice_exprs = ", ".join(
            f"if({guard}, {_slice_hash_expr(hashes)}, NULL)" for guard, hashes in scans
        )
        return _prefix_columns(df).selectExpr(
            f"explode(array_distinct(array_compact(array({slice_exprs})))) AS {slice_column}",
            f"struct({fields}) AS {quoted(table)}",
        )


def trace(
    store: Store, view: Callable[[Reader], DataFrame], key: Sequence[str] = ()
) -> Lineage:
    """Trace a view's lineage, slicing by the columns whose probes reach the most source tables.

    If ``key`` is given, only its columns are probed. No data is read.
    """

    @cache
    def placeholder(table: str) -> DataFrame:
        columns = store.columns(table)
        schema = to_ddl(
            {_PROBE_PREFIX + name: sql_type for name, sql_type in columns.items()}
        )
        return store.spark.read.load([], "parquet", schema, probe=table).toDF(*columns)

    view_df = view(placeholder)
    scalar_columns = [f.name for f in view_df.schema if _is_scalar_type(f.dataType)]
    candidates = [name for name in key or scalar_columns if name in scalar_columns]
    probes = (
        f"xxhash64({quoted(name)}) <> {_PROBE_MARKER + i}"
        for i, name in enumerate(candidates)
    )
    execution = view_df.filter(" AND ".join(["true", *probes]))._jdf.queryExecution()

    scans = defaultdict(list)
    guards = defaultdict(list)
    for table, filters in _iter_scans(execution.optimizedPlan()):
        matches = (
            match.groups()
            for match in map(_PROBE_CONDITION_PATTERN.fullmatch, filters)
            if match
        )
        pushed_exprs = {int(marker) - _PROBE_MARKER: expr for expr, marker in matches}
        usable_indices = (
            i
            for i in range(len(candidates))
            if _can_compute(pushed_exprs.get(i), placeholder(table))
        )
        scans[table].append({candidates[i]: pushed_exprs[i] for i in usable_indices})
        guards[table].append(
            " AND ".join(["true", *sorted(filter(_GUARD_PATTERN.fullmatch, filters))])
        )
    coverage = {
        c: {
            t
            for t, table_scans in scans.items()
            if all(c in scan for scan in table_scans)
        }
        for c in candidates
    }
    covered_tables = max(coverage.values(), key=len, default=set())
    columns = [
        name
        for name in candidates
        if covered_tables and coverage[name] == covered_tables
    ]
    hashes = {
        t: [[scan[name] for name in columns] for scan in scans[t]]
        for t in sorted(covered_tables)
    }
    return Lineage(
        view_df.schema,
        sorted(scans),
        columns,
        hashes,
        dict(guards),
        reads_clock(view_df),
    )


def reads_clock(df: DataFrame) -> bool:
    """Return whether a query references the current time or date."""
    patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return df._jdf.queryExecution().analyzed().containsPattern(patterns.CURRENT_LIKE())


def _slice_hash_expr(hashes: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *hashes])})"


def _is_scalar_type(sql_type: object) -> bool:
    return isinstance(sql_type, AtomicType) and not isinstance(sql_type, VariantType)


def _prefix_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(_PROBE_PREFIX + name for name in df.columns))


def _can_compute(expr: str | None, df: DataFrame) -> bool:
    """Check that an expression resolves, since optimizer rewrites may have no valid SQL form."""
    try:
        return expr is not None and bool(_prefix_columns(df).selectExpr(expr).columns)
    except AnalysisException:
        return False


def _iter_scans(
    plan: JavaObject, filters: Sequence[str] = ()
) -> Iterator[tuple[str, Sequence[str]]]:
    """Yield each scan's table and the predicates directly above it, including in subqueries."""
    if plan.nodeName() == "LogicalRelation" and plan.relation().options().contains(
        "probe"
    ):
        yield plan.relation().options().apply("probe"), filters
    predicates = (
        _split_conjuncts(plan.condition()) if plan.nodeName() == "Filter" else ()
    )
    for subplans in (plan.children(), plan.subqueries()):
        for i in range(subplans.size()):
            yield from _iter_scans(subplans.apply(i), predicates)
        predicates = ()


def _split_conjuncts(condition: JavaObject) -> list[str]:
    if condition.nodeName() == "And":
        return _split_conjuncts(condition.left()) + _split_conjuncts(condition.right())
    return [condition.sql()]
