"""Point-in-interval lookups implemented as an equi-join."""

from itertools import batched, chain, pairwise

from pyspark.sql import DataFrame

from chainfold.operators.grouping import aggregate
from chainfold.operators.joins import lookup

_BITS_PER_LEVEL = 4
_LEVELS = f"explode(sequence(0, 63, {_BITS_PER_LEVEL})) AS shift"

# Approximate number of equal-width buckets whose min and max are collected to the driver.
_CELLS = 4096


def min_over_covering_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the minimum ``value`` over the ``[low, high]`` intervals containing each ``point``.

    Bounds are inclusive bigints; intervals with null or reversed bounds match nothing. Points
    outside all intervals are dropped.

    Numbers are bucketed at widths of 1, 16, 256 and so on. At each level, an interval emits only
    the 15 outermost fully contained buckets on each side, because the next level covers the rest.
    Overlaps are aggregated per bucket, and a point probes one bucket per level. The cost is
    therefore independent of both interval length and the number of overlaps.
    """
    mask = "(shiftleft(1L, shift) - 1)"
    per_side = 2**_BITS_PER_LEVEL - 1
    buckets = (
        intervals.filter("low <= high")
        .selectExpr("*", _LEVELS)
        .selectExpr(
            "value",
            "shift",
            f"shiftright(low, shift) + if(low & {mask} = 0, 0, 1) AS first_cell",
            f"shiftright(high, shift) - if(high & {mask} = {mask}, 0, 1) AS last_cell",
        )
        .filter("first_cell <= last_cell")
        .selectExpr(
            "*",
            f"explode(sequence(0, least(try_subtract(last_cell, first_cell), {per_side - 1})))"
            " AS step",
        )
        .selectExpr(
            "value",
            "shift",
            "explode(array(first_cell + step, last_cell - step)) AS cell",
        )
    )
    buckets = aggregate(buckets, ["shift", "cell"], "min(value) AS value")
    probes = points.selectExpr("point", _LEVELS).selectExpr(
        "*", "shiftright(point, shift) AS cell"
    )
    matches = lookup(probes, buckets, ["shift", "cell"], "inner")
    return aggregate(matches, ["point"], "min(value) AS value")


def compute_covering_ranges(
    rows: DataFrame, column: str, most: int = 64
) -> list[tuple[int, int]]:
    """Return up to ``most`` inclusive ranges covering a column's values, omitting the widest gaps.

    Used as a filter, they let a scan skip files, row groups and pages, which a join would not.
    """
    low, high = rows.selectExpr(f"min({column})", f"max({column})").first()
    if low is None:
        return []
    bucket_expr = f"{column} div {(high - low) // _CELLS + 1}"
    bounds = aggregate(rows, [bucket_expr], f"min({column})", f"max({column})")
    buckets = sorted(row[1:] for row in bounds.collect() if row[0] is not None)
    gaps = sorted(pairwise(buckets), key=lambda pair: pair[0][1] - pair[1][0])[
        : most - 1
    ]
    splits = sorted(
        (left[1], right[0]) for left, right in gaps if right[0] > left[1] + 1
    )
    return [*batched([low, *chain.from_iterable(splits), high], 2)]
