"""Approximate quantiles that return actual column values at full precision."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from chainfold.operators.grouping import aggregate
from chainfold.session import get_shuffle_partitions

NUM_TILES = 1000


def decimal_quantiles(
    rows: DataFrame,
    key: str,
    value: str,
    quantiles: Mapping[str, float],
    spread_by: str,
) -> DataFrame:
    """Compute the exact ``row_count`` and the named approximate quantiles for each key.

    ``percentile_approx`` uses doubles, which lose precision on large amounts. Instead, each key's
    rows are sharded by ``spread_by``, each shard is sorted and split into equal tiles, and only
    each tile's maximum and row count are merged. The rank error is at most one tile per shard, or
    0.1% of the key's rows, and quantile 1 returns the exact maximum.
    """
    num_shards = get_shuffle_partitions(rows.sparkSession)
    sharded = rows.selectExpr(
        key, value, f"pmod(xxhash64({spread_by}), {num_shards}) AS shard"
    )
    tiled = sharded.selectExpr(
        "*",
        f"ntile({NUM_TILES}) OVER (PARTITION BY {key}, shard ORDER BY {value}) AS tile",
    )
    tiles = aggregate(
        tiled, [key, "shard", "tile"], f"max({value}) AS top", "count(*) AS weight"
    )
    ranked = tiles.selectExpr(
        "*",
        f"sum(weight) OVER (PARTITION BY {key} ORDER BY top) AS rank",
        f"sum(weight) OVER (PARTITION BY {key}) AS size",
    )
    aggs = (
        f"min(top) FILTER (WHERE rank >= {q} * size) AS {name}"
        for name, q in quantiles.items()
    )
    return aggregate(ranked, [key], "sum(weight) AS row_count", *aggs)
