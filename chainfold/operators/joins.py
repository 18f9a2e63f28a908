"""Joins that tolerate heavily skewed keys.

None of them forces a broadcast: Spark broadcasts a side only after checking its size, and
shuffles otherwise. Filters on a join key are pushed down to the scans of both sides.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chainfold.functions.sql import literal
from chainfold.operators.grouping import aggregate

NUM_SALTS = 1024


def lookup(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on shared key columns, tolerating skew in ``rows``. Null keys never match.

    Adaptive query execution splits a hot key across tasks, but only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. A plain join to an
    aggregate on the same key meets neither condition. The join condition therefore also includes
    a hash of the keys that is specific to this join, which gives it dedicated shuffles.

    Outer joins are split on the left only; use ``salted_left_join`` if ``other`` can have
    duplicate keys.
    """
    aliases = [f"_matched_{key}" for key in keys]
    join_tag = literal(" ".join(other.columns))
    hashes = (f"hash({join_tag}, {', '.join(side)})" for side in (keys, aliases))
    condition = " AND ".join(
        f"{left} = {right}" for left, right in [*zip(keys, aliases), hashes]
    )
    other = other.withColumnsRenamed(dict(zip(keys, aliases)))
    return rows.join(other, expr(condition), how).drop(*aliases)


def lookup_nullable_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Perform a left ``lookup`` where many rows have a null join key.

    Those rows never match, so they are salted by ``salt_by`` to distribute them evenly instead of
    shuffling them all to one partition.
    """
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    rows = rows.selectExpr("*", f"if({has_null_key}, hash({salt_by}), 0) AS _spread")
    other = other.selectExpr("*", f"if({has_null_key}, NULL, 0) AS _spread")
    return lookup(rows, other, [*keys, "_spread"]).drop("_spread")


def matching(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``wanted`` (a left semi join).

    Applied before an outer or anti join of a small batch with a large table, this filters the
    table during its scan, whereas the join alone would shuffle the whole table.
    """
    return lookup(rows, wanted.selectExpr(*keys).distinct(), keys, "left_semi")


def with_event_aggregates(
    rows: DataFrame, events: DataFrame, key: str, *agg_exprs: str, hot: bool = False
) -> DataFrame:
    """Left join per-key aggregates of ``events`` to ``rows``; keys without events get nulls.

    ``events`` can be arbitrarily skewed, as it is partially aggregated before its only shuffle.
    Set ``hot`` if ``rows`` can be skewed too.
    """
    aggregated = aggregate(events, [key], *agg_exprs)
    if hot:
        return lookup(rows, aggregated, [key])
    aggregated = aggregated.withColumnRenamed(key, "_matched")
    return rows.join(aggregated, expr(f"{key} = _matched"), "left").drop("_matched")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *agg_exprs: str,
    having: str = "true",
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy ``having``.

    A window would shuffle each group to a single task. Instead, rows are salted by ``salt_by`` and
    a group's aggregates are replicated to the salts its rows use. Keys must not be null.
    """
    rows = _with_salt(rows, salt_by)
    groups = aggregate(rows, keys, *agg_exprs, "collect_set(_salt) AS _salts").filter(
        having
    )
    groups = groups.selectExpr("* EXCEPT (_salts)", "explode(_salts) AS _salt")
    return rows.join(groups, [*keys, "_salt"]).drop("_salt")


def salted_left_join(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *agg_exprs: str,
) -> DataFrame:
    """Left join ``parents`` to ``children``, salting the join key to handle skew.

    Children are salted by ``salt_by``, which should vary among the children of a key. A parent is
    replicated only to the salts its children use, so a hot key is spread across many tasks and a
    small one costs no more rows than it outputs. ``agg_exprs`` are aggregates over a key's children
    that are added to each of its rows. They may be large, so they are shuffled once per salt,
    regardless of the number of parents, and joined last.
    """
    children = _with_salt(children, salt_by)
    salted_keys = [*keys, "_salt"]
    explode_exprs = ("* EXCEPT (_salts)", "explode_outer(_salts) AS _salt")
    salts = "collect_set(_salt) AS _salts"
    parents = lookup(parents, aggregate(children, keys, salts), keys).selectExpr(
        *explode_exprs
    )
    joined = parents.join(children, salted_keys, "left")
    if agg_exprs:
        child_aggregates = aggregate(children, keys, salts, *agg_exprs).selectExpr(
            *explode_exprs
        )
        joined = joined.join(child_aggregates, salted_keys, "left")
    return joined.select(*dict.fromkeys([*parents.columns, *joined.columns])).drop(
        "_salt"
    )


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.selectExpr("*", f"pmod(hash({salt_by}), {NUM_SALTS}) AS _salt")
