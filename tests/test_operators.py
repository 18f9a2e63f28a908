"""Tests that compare the operators with brute-force implementations on skewed data."""

import random
from collections import Counter
from decimal import Decimal

import pytest

from chainfold.operators import components, reachability
from chainfold.operators.components import connected_components
from chainfold.operators.grouping import aggregate, first_per_key, ordered_list
from chainfold.operators.intervals import min_over_covering_intervals
from chainfold.operators.joins import (
    salted_left_join,
    lookup_nullable_keys,
    with_event_aggregates,
    with_group_aggregates,
)
from chainfold.operators.numbering import NumberedRows
from chainfold.operators.quantiles import decimal_quantiles
from chainfold.operators.reachability import find_earliest_arrivals
from chainfold.operators.reads import page
from tests.builders import make_df, collect_sorted
from tests.comparison import get_executed_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_are_consecutive_across_partitions(spark, scratch, settings):
    settings(NO_COALESCE_CONF)
    rng = random.Random(1)
    rows = [(rng.choice("aaaabc"), key) for key in rng.sample(range(10**12), 500)]
    numbered = NumberedRows(
        make_df(spark, "name string, key bigint", rows), ["key"], scratch, "name"
    )
    group_counts = Counter()
    expected = []
    for name, key in sorted(rows):
        group_counts[name] += 1
        expected.append((name, key, group_counts[name]))
    assert numbered.counts == group_counts
    assert collect_sorted(numbered.all()) == expected
    assert collect_sorted(numbered.of("b")) == [
        row for row in expected if row[0] == "b"
    ]
    assert numbered.of("absent").isEmpty()


def test_min_over_covering_intervals_handles_any_interval_length(spark):
    rng = random.Random(2)
    bounds = [
        rng.randrange(-(10**digits), 10**digits) for digits in (1, 2, 3, 5, 18) * 12
    ]
    intervals = [(*rng.sample(bounds, 2), rng.randrange(500, 999)) for _ in range(6)]
    intervals += [
        (low, low + rng.randrange(300), rng.randrange(500)) for low in bounds[::2]
    ]
    intervals += [(-(2**63), -(10**18), 5), (10**18, 2**63 - 1, 6)]
    boundary_points = {
        bound + delta
        for *endpoints, _ in intervals
        for bound in endpoints
        for delta in (-1, 0, 1)
    }
    points = sorted(
        point
        for point in boundary_points | {*range(-400, 400)}
        if -(2**63) <= point < 2**63
    )
    null_bound_intervals = [(None, 9, 0), (9, None, 0)]
    result_df = min_over_covering_intervals(
        make_df(spark, "point bigint", [(point,) for point in points]),
        make_df(
            spark,
            "low bigint, high bigint, value int",
            intervals + null_bound_intervals,
        ),
    )
    values_by_point = {
        point: [v for low, high, v in intervals if low <= point <= high]
        for point in points
    }
    assert collect_sorted(result_df) == [
        (point, min(values)) for point, values in values_by_point.items() if values
    ]


def test_salted_left_join_matches_plain_left_join(spark):
    parents_df = make_df(
        spark, "key int, parent int", [(1, 1), (1, 2), (2, 3), (3, 4), (None, 5)]
    )
    rows = [(1, n) for n in range(3000)] + [(2, None), (None, 1), (4, 1)]
    children_df = make_df(spark, "key int, child int", rows)
    expected = collect_sorted(parents_df.join(children_df, "key", "left"))
    assert (
        collect_sorted(salted_left_join(parents_df, children_df, ["key"], "child"))
        == expected
    )


def test_skew_join_splits_hot_key_in_both_aggregate_joins(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key_expr = "if(id % 4 > 0, 0, id % 1000) AS key"
    df = spark.range(60_000, numPartitions=6).selectExpr(skewed_key_expr, "id")
    joined_df = with_event_aggregates(df, df, "key", "count(*) AS size", hot=True)
    joined_df = with_event_aggregates(joined_df, df, "key", "max(id) AS last", hot=True)
    assert (
        get_executed_plan(aggregate(joined_df, ["key"], "max(size + last + id)")).count(
            "skew=true"
        )
        == 2
    )


def test_null_keys_and_hot_group_are_distributed_across_partitions(spark, settings):
    settings({**NO_COALESCE_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(4000).selectExpr(
        "id", "if(id < 10, id, NULL) AS key", "id < 10 AS small"
    )
    lookup_df = make_df(spark, "key bigint, fact bigint", [(1, 7), (None, 8)])
    enriched_df = lookup_nullable_keys(df, lookup_df, ["key"], "id")
    grouped_df = with_group_aggregates(df, ["small"], "id", "min(id) AS fact")
    for joined_df, expected_total in ((enriched_df, 7), (grouped_df, 10 * 3990)):
        rows = collect_sorted(joined_df, "spark_partition_id()", "coalesce(fact, 0)")
        assert len(rows) == 4000 and sum(value for _, value in rows) == expected_total
        assert max(Counter(partition for partition, _ in rows).values()) < 1500


def test_first_per_key_deduplicates_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    deduplicated_df = first_per_key(df, ["key"], ["id DESC"])
    assert collect_sorted(deduplicated_df) == [(0, 998), (1, 999)]
    assert "row_number(), 1, Partial" in get_executed_plan(deduplicated_df)


def test_ordered_list_keeps_null_values_and_sorts_null_keys_last(spark):
    df = make_df(spark, "position int, name string", [(None, "z"), (2, None), (1, "a")])
    list_exprs = (
        ordered_list("name", ["position"], condition) for condition in ("true", "false")
    )
    assert collect_sorted(aggregate(df, [], *list_exprs)) == [(["a", None, "z"], None)]


@pytest.mark.parametrize("run_links", [components.RUN_LINKS, 20])
def test_connected_components_match_label_propagation(
    spark, scratch, settings, monkeypatch, run_links
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    monkeypatch.setattr(components, "RUN_LINKS", run_links)
    rng = random.Random(3)
    edges = [("chain", f"{n:03}", f"{n + 1:03}") for n in range(90)]
    edges += [("star", "hub", f"leaf{n}") for n in range(60)] + [
        ("star", "alone", "alone")
    ]
    edges += [
        ("sparse", str(rng.randrange(90)), str(rng.randrange(90))) for _ in range(50)
    ]
    edges += [("tiny", "～", "\U0001f701"), ("tiny", "hub", "hub")] * 2
    labels = {(graph, node): node for graph, *endpoints in edges for node in endpoints}
    for _ in labels:
        for graph, a, b in edges:
            labels[graph, a] = labels[graph, b] = min(
                labels[graph, a], labels[graph, b]
            )
    sizes = Counter((graph, label) for (graph, _), label in labels.items())
    expected = sorted(
        (*node, label, sizes[node[0], label]) for node, label in labels.items()
    )
    edges_df = make_df(spark, "graph string, a string, b string", edges)
    assert collect_sorted(connected_components(edges_df, scratch)) == expected


def test_long_path_and_star_graph_each_form_one_component(spark, scratch):
    edges_df = spark.range(100_000).selectExpr(
        "stack(2, 'a:chain', string(id), string(id + 1), '', 'x:hub', string(id)) AS (graph, a, b)"
    )
    result_df = (
        connected_components(edges_df, scratch)
        .groupBy("graph", "component", "size")
        .count()
    )
    assert collect_sorted(result_df) == [
        (graph, "0", 100_001, 100_001) for graph in ("", "a:chain")
    ]


def test_earliest_arrivals_handle_long_path_and_high_degree_node(spark, scratch):
    edges_df = spark.range(30_000).selectExpr(
        "stack(2, string(id), string(id + 1), id DIV 7, '70', concat('leaf', id), id)"
        " AS (source, target, time)"
    )
    expected = [(str(n + 1), n // 7, n == 0) for n in range(30_000)]
    expected += [(f"leaf{n}", n, False) for n in range(69 // 7, 30_000)]
    assert collect_sorted(find_earliest_arrivals(edges_df, "0", scratch)) == sorted(
        expected
    )


@pytest.mark.parametrize("slice_edges", [reachability.SLICE_EDGES, 60])
def test_earliest_arrivals_match_iterative_edge_relaxation(
    spark, scratch, monkeypatch, slice_edges
):
    monkeypatch.setattr(reachability, "SLICE_EDGES", slice_edges)
    rng = random.Random(4)
    nodes = ["origin", *map(str, range(60))]
    edges = [(*rng.choices(nodes, k=2), rng.randrange(10)) for _ in range(150)]
    edges += [
        ("origin", "hop0", 1),
        *((f"hop{n}", f"hop{n + 1}", 1 + n // 12) for n in range(100)),
    ]
    edges += [("hop100", "too_early", 0), ("hop3", "origin", 5)]
    arrivals = {"origin": -1}
    for _ in edges:
        for source, target, time in edges:
            if arrivals.get(source, 99) <= time < arrivals.get(target, 99):
                arrivals[target] = time
    direct_targets = {target for source, target, _ in edges if source == "origin"}
    expected = sorted(
        (n, time, n in direct_targets) for n, time in arrivals.items() if n != "origin"
    )
    edges_df = make_df(spark, "source string, target string, time bigint", edges)
    assert (
        collect_sorted(find_earliest_arrivals(edges_df, "origin", scratch)) == expected
    )


def test_decimal_quantiles_distinguish_amounts_beyond_double_precision(spark):
    count, base = 30_000, 10**30
    df = spark.range(count).selectExpr(
        "'k' AS key", "id", f"{base}BD + id + 1 AS amount"
    )
    probabilities = {"median": 0.5, "high": 0.99, "most": 1.0}
    ((_, size, *quantiles),) = collect_sorted(
        decimal_quantiles(df, "key", "amount", probabilities, "id")
    )
    assert size == count and quantiles[-1] == Decimal(base + count)
    for quantile, probability in zip(quantiles, probabilities.values()):
        assert abs(int(quantile) - base - probability * count) <= count / 1000 + 1


def test_pagination_caps_page_size_and_sorts_nulls_as_largest(spark):
    df = spark.range(300).selectExpr("nullif(id, 0) AS n")
    assert page(df, ["n"], limit=500).count() == 100
    assert collect_sorted(page(df, ["-n"], limit=2)) == [(1, None), (2, 299)]
    assert collect_sorted(page(df, ["n"], offset=298)) == [(1, 299), (2, None)]
    with pytest.raises(ValueError):
        page(df, ["n"], offset=-1)
