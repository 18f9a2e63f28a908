"""Earliest arrival times along time-respecting paths in a temporal graph."""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from chainfold.functions.sql import literal
from chainfold.operators.constants import listed
from chainfold.operators.grouping import aggregate, union_by_name
from chainfold.operators.joins import lookup, matching
from chainfold.storage.scratch import Scratch

SLICE_EDGES = 500_000
_MIN_TIME = -(2**63)


def find_earliest_arrivals(
    edges: DataFrame, origin: str, scratch: Scratch
) -> DataFrame:
    """Return each ``node`` reachable from ``origin``, its earliest ``time`` and a ``direct`` flag.

    ``edges`` has the string columns ``source`` and ``target`` and the bigint ``time``. It is
    range-partitioned by time into one slice per core plus one for every ``SLICE_EDGES`` edges. Each
    iteration runs a full local traversal of the slices reachable from a node whose arrival time
    just improved, until no arrival time improves. A path visits slices in order, so the number of
    iterations depends on how many slices it crosses rather than on its hop count.
    """
    spark = edges.sparkSession
    edges, metrics = scratch.stage_measured(
        edges.selectExpr("source", "target", "time").distinct()
    )
    num_slices = spark.sparkContext.defaultParallelism + metrics["count"] // SLICE_EDGES
    partitioned = edges.repartitionByRange(num_slices, "time", "source", "target")
    edges = scratch.stage(partitioned.selectExpr("*", "spark_partition_id() AS slice"))

    since = _MIN_TIME
    reached = listed(spark, "node", [origin]).selectExpr(
        "node", f"{since}L AS time", "true AS improved"
    )
    while since is not None:
        reached, metrics = scratch.stage_measured(
            _relax_edges(edges.filter(f"time >= {since}L"), reached),
            since="min(if(improved, time, NULL))",
        )
        since = metrics["since"]

    first_hops = edges.filter(f"source = {literal(origin)}").selectExpr(
        "target AS node"
    )
    return aggregate(
        union_by_name(reached, first_hops).filter(f"node <> {literal(origin)}"),
        ["node"],
        "min(time) AS time",
        "bool_or(time IS NULL) AS direct",
    )


def _relax_edges(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Return ``reached`` after one iteration. Slices receive seed nodes as null-source edges."""
    frontier = reached.filter("improved").selectExpr(
        "node AS source", "time AS arrival"
    )
    frontier_edges = lookup(edges, frontier, ["source"], "inner").filter(
        "time >= arrival"
    )
    # Known arrivals have a null slice, so they win ties and do not seed another traversal.
    seed_candidates = union_by_name(
        frontier_edges, reached.selectExpr("node AS target", "time")
    )
    seeds = (
        aggregate(seed_candidates, ["target"], "min(struct(time, slice)) AS first")
        .selectExpr("target", "first.*")
        .filter("slice IS NOT NULL")
    )
    active_edges = union_by_name(matching(edges, seeds, ["slice"]), seeds)
    visited = active_edges.groupBy("slice").applyInArrow(
        _traverse_edges, "node string, time bigint"
    )
    candidates = union_by_name(
        reached.selectExpr("node", "time", "false AS improved"),
        visited.selectExpr("*", "true AS improved"),
    )
    earliest = aggregate(candidates, ["node"], "min(struct(time, improved)) AS best")
    return earliest.selectExpr("node", "best.*")


def _traverse_edges(rows: pa.Table) -> pa.Table:
    adjacency = defaultdict(list)
    columns = (rows[name].to_pylist() for name in ("source", "time", "target"))
    for source, time, target in zip(*columns):
        adjacency[source].append((time, target))
    heap = sorted(adjacency[None])
    arrivals: dict[str, int] = {}
    while heap:
        time, node = heapq.heappop(heap)
        if node not in arrivals:
            arrivals[node] = time
            for edge in adjacency[node]:
                if edge[0] >= time:
                    heapq.heappush(heap, edge)
    return pa.table(
        {
            "node": pa.array(list(arrivals), rows["target"].type),
            "time": pa.array(list(arrivals.values()), pa.int64()),
        }
    )
