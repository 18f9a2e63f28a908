"""Connected components of graphs of any size and shape."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainfold.operators.grouping import aggregate
from chainfold.operators.joins import lookup, with_group_aggregates
from chainfold.session import get_shuffle_partitions
from chainfold.storage.scratch import Scratch

# Approximate number of edges a task merges at a time, regardless of partition size.
RUN_LINKS = 500_000


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``component`` (its smallest node) and its ``size`` per ``graph`` and ``node``.

    ``edges`` has the string columns ``graph``, ``a`` and ``b``. A self-loop only declares that the
    node exists.
    """
    # Prefix nodes with the hex-encoded graph name, so the first colon is always the delimiter.
    prefixed = edges.selectExpr(
        *(f"concat(hex(graph), ':', {end}) AS {end}" for end in "ab")
    )
    members = label_components(prefixed, scratch).selectExpr(
        "string(unhex(substring_index(node, ':', 1))) AS graph",
        "substring(node, instr(node, ':') + 1) AS node",
        "label",
    )
    agg_exprs = ("min(node) AS component", "count(*) AS size")
    return with_group_aggregates(members, ["label"], "node", *agg_exprs).drop("label")


def label_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign a component ``label`` to each ``node`` in the endpoint columns ``a`` and ``b``.

    Edges are distributed across tasks, and each task computes local components and picks a root
    for each. A node with multiple roots connects them, and those edges form the smaller graph for
    the next iteration, until no edges remain. Roots are chosen by a hash that is reseeded in each
    iteration, so even a path graph shrinks by a constant fraction. A high-degree node costs one
    row per task that sees it.
    """
    spark = edges.sparkSession
    node_type = edges.schema["a"].dataType.simpleString()
    # Round-robin partitioning also spreads out duplicate edges. Sorting ensures that a retried
    # task merges the same batches of edges.
    edges = edges.repartition(get_shuffle_partitions(spark)).sortWithinPartitions(
        "a", "b"
    )
    iteration_labels = []
    for seed in count():
        rank_exprs = (f"xxhash64({seed}, {end}) AS rank_{end}" for end in "ab")
        local_roots = edges.selectExpr("a", "b", *rank_exprs).mapInArrow(
            _find_local_roots, f"node {node_type}, root {node_type}"
        )
        nodes, metrics = scratch.stage_measured(
            aggregate(local_roots, ["node"], "sort_array(collect_set(root)) AS roots"),
            undecided="count_if(size(roots) > 1)",
        )
        iteration_labels.append(nodes.selectExpr("node", "roots[0] AS label"))
        if not metrics["undecided"]:
            break
        edges = nodes.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        )

    labels = iteration_labels.pop()
    for previous_labels in reversed(iteration_labels):
        label_mapping = labels.selectExpr("node AS label", "label AS merged")
        labels = lookup(previous_labels, label_mapping, ["label"]).selectExpr(
            "node", "coalesce(merged, label) AS label"
        )
    return labels


def union_find(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union ``a`` with ``b`` and return an updated ``least``, the minimum of each index's set."""
    least = least.copy()
    while (disjoint := least[a] != least[b]).any():
        a, b = least[a[disjoint]], least[b[disjoint]]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := least[least], least):
            least = grandparents
    return least


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= RUN_LINKS:
            yield _find_roots(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _find_roots(pa.concat_batches(buffer))


def _find_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in a batch of edges to the lowest-ranked node in its local component."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = np.concatenate([edges["rank_a"], edges["rank_b"]])
    rank_order = np.argsort(ranks, kind="stable")
    a, b = np.split(np.argsort(rank_order)[endpoints.indices], 2)
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(union_find(np.arange(len(nodes)), a, b))}
    )
