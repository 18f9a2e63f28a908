"""Per-key aggregation and deduplication, always with a partial reduce before the shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainfold.functions.numbers import Wide
from chainfold.functions.sql import is_in


def aggregate(rows: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Group by ``keys`` and aggregate ``measures``, both given as SQL expressions."""
    return rows.groupBy(*map(expr, keys)).agg(*map(expr, measures))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``.

    Spark rewrites this filter as a window group limit that also runs before the shuffle, so each
    task shuffles one row per key regardless of the number of duplicates.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    ranked = rows.selectExpr("*", f"row_number() OVER ({window}) AS _rank")
    return ranked.filter("_rank = 1").drop("_rank")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def in_event_tables(*tables: str) -> str:
    """Build a predicate matching unioned events that come from one of the given tables."""
    return is_in("event_table", tables)


def latest_event(*columns: str, where: str = "true") -> str:
    """Build an aggregate for the latest event's ``(block_height, log_id, *columns)`` struct."""
    return f"max(struct({', '.join(['block_height', 'log_id', *columns])})) FILTER (WHERE {where})"


def safe_sum(amount: str, where: str = "true", empty: str = "0") -> str:
    """Build an exact sum that is null on overflow, since amounts are untrusted and can be huge.

    Nulls are skipped, and the result is ``empty`` if there are no amounts. An overflow does not
    affect other keys.
    """
    return Wide.of(amount).summed(where).amount(empty)


def safe_sum_with_sign(amount: str, alias: str, empty: str = "0") -> list[str]:
    """Build an aliased ``safe_sum`` and a ``held`` flag for a positive sum, even on overflow."""
    wide_sum = Wide.of(amount).summed()
    return [f"{wide_sum.amount(empty)} AS {alias}", f"{wide_sum.is_positive} AS held"]


def safe_sum_or_null(amount: str) -> str:
    """Build a ``safe_sum`` that is null if there are no amounts, like SQL's ``sum``."""
    return safe_sum(amount, empty="NULL")


def safe_sum_subtotals(subtotal: str, where: str = "true") -> str:
    """Build a ``safe_sum`` of subtotals that is null if any subtotal is null from overflow."""
    has_overflow = any_match(f"({where}) AND ({subtotal}) IS NULL")
    return f"if({has_overflow}, NULL, {safe_sum(subtotal, where)})"


def any_match(condition: str) -> str:
    """Build an aggregate that is true if any row matches the condition."""
    return f"(count_if({condition}) > 0)"


def ordered_list(value: str, order: Sequence[str], where: str = "true") -> str:
    """Build an aggregate that collects values into an array sorted by ``order``, nulls last.

    Null values are included, and the result is null if no rows match. The whole array is stored in
    one row, so use this only for results that are defined as a list.
    """
    keys = ", ".join(
        f"{key} IS NULL AS no_key{i}, {key} AS key{i}" for i, key in enumerate(order)
    )
    entries = f"collect_list(struct({keys}, {value} AS value)) FILTER (WHERE {where})"
    return f"if({any_match(where)}, sort_array({entries}).value, NULL)"
