"""Client-facing read queries for any table or view."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, lit, row_number

from chainfold.functions.sql import Value, literal, quoted
from chainfold.operators.grouping import aggregate, safe_sum_or_null
from chainfold.operators.numbering import NumberedRows
from chainfold.storage.scratch import Scratch

MAX_PUBLIC_PAGE_SIZE = 100

# Up to this offset, skipping rows in a single task is cheaper than a full distributed sort.
SHALLOW_OFFSET = 1000


def page(
    rows: DataFrame,
    order_by: Sequence[str],
    where: str = "true",
    limit: int = MAX_PUBLIC_PAGE_SIZE,
    offset: int = 0,
    cap: int = MAX_PUBLIC_PAGE_SIZE,
    after: Sequence[Any] | None = None,
) -> DataFrame:
    """Return a page of at most ``cap`` rows matching a filter, numbered from 1 as ``row_no``.

    ``order_by`` lists column names, with a leading ``-`` for descending order. Null sorts as the
    largest value, and a row hash breaks ties, so pages neither overlap nor leave gaps.

    Each task keeps only its top N rows, which avoids a full sort. This also applies at any depth
    to keyset pagination, where ``after`` holds a row's sort key values and the ordering should be
    unique. A large ``offset`` is resolved by range-partitioning the rows and counting each
    partition; such a page is computed eagerly.
    """
    if limit < 0 or offset < 0 or not order_by:
        raise ValueError(
            "a page needs an order, and a limit and offset that are not negative"
        )
    keys = [
        (expr(f"row.{quoted(key.removeprefix('-'))}"), key.startswith("-"))
        for key in order_by
    ]
    order = [
        key.desc_nulls_first() if is_desc else key.asc_nulls_last()
        for key, is_desc in keys
    ]
    order.append(expr("xxhash64(to_json(row))"))
    limit = min(limit, cap)
    packed = rows.filter(where).selectExpr("struct(*) AS row")
    if after is not None:
        packed = packed.filter(_is_after_cursor(keys, after))

    if offset <= SHALLOW_OFFSET:
        page_rows = packed.orderBy(*order).offset(offset).limit(limit)
    else:
        with Scratch(rows.sparkSession) as scratch:
            page_rows = NumberedRows(packed, order, scratch).between(
                offset + 1, offset + limit
            )
            page_rows = rows.sparkSession.createDataFrame(
                page_rows.toArrow(), page_rows.schema
            )
    return page_rows.select(
        row_number().over(Window.orderBy(*order)).alias("row_no"), "row.*"
    )


def _is_after_cursor(
    keys: Sequence[tuple[Column, bool]], values: Sequence[Any]
) -> Column:
    """Build a predicate matching rows that sort strictly after the cursor ``values``."""
    condition = lit(False)
    for (key, is_desc), value in reversed([*zip(keys, values, strict=True)]):
        if value is None:
            sorts_after = key.isNotNull() & lit(is_desc)
        else:
            sorts_after = key < value if is_desc else (key > value) | key.isNull()
        condition = sorts_after | key.eqNullSafe(value) & condition
    return condition


def get_latest_events(events: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` events, numbered from 1 as ``place``."""
    latest = page(events, ["-block_height", "-log_id"], limit=count, cap=count)
    return latest.withColumnRenamed("row_no", "place")


def get_row_by_key(rows: DataFrame, key: str, value: Value) -> DataFrame:
    """Look up a row by primary key, with a filter that can skip data using Parquet statistics."""
    return rows.filter(f"{quoted(key)} = {literal(value)}")


def summarize(rows: DataFrame, where: str = "true", **measures: str) -> DataFrame:
    """Return one row of named aggregates over all matching rows; no page size limit applies."""
    agg_exprs = (f"{measure} AS {quoted(name)}" for name, measure in measures.items())
    return aggregate(rows.filter(where), [], *agg_exprs)


def amount_statistics(column: str) -> dict[str, str]:
    """Build ``summarize`` measures: count, exact sum, min, max, mean and sample standard deviation.

    The sum and mean are null if the sum overflows the amount type.
    """
    amount = quoted(column)
    return {
        f"{column}_count": f"count({amount})",
        f"{column}_sum": safe_sum_or_null(amount),
        f"{column}_min": f"min({amount})",
        f"{column}_max": f"max({amount})",
        f"{column}_avg": f"try_divide(CAST({safe_sum_or_null(amount)} AS double), count({amount}))",
        f"{column}_stddev": f"stddev_samp({amount})",
    }
