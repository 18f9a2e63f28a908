"""Tests that polls, lookups, subscriptions and pagination scan only the data they need."""

import re
from contextlib import redirect_stdout
from dataclasses import replace
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter

from chainfold.ingest.heights import lookup_transaction_heights
from chainfold.ingest.indexer import Indexer
from chainfold.operators import reads
from chainfold.operators.intervals import compute_covering_ranges
from chainfold.operators.numbering import NumberedRows
from chainfold.operators.reads import page
from chainfold.sources.node import ParquetSource
from chainfold.storage.results import Results
from chainfold.storage.tiers import CLUSTER_KEY, TieredTable, commit_tiered_tables
from chainfold.streaming.subscriptions import Subscription
from tests.builders import (
    DISCOVERY_LOG,
    FIXED_NOW,
    RULES,
    make_df,
    node,
    make_output,
    collect_sorted,
    make_transfer_log,
)


@pytest.fixture
def scans(spark, settings, monkeypatch) -> list[str]:
    """Record the FileScan plan nodes of every Parquet write and collect."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    file_scans, df_class = [], type(spark.range(1))
    collect = df_class.collect
    parquet = DataFrameWriter.parquet

    def record_scans(df) -> None:
        with redirect_stdout(StringIO()) as plan:
            df.explain()
        file_scans.extend(re.findall("FileScan .*", plan.getvalue()))

    monkeypatch.setattr(df_class, "collect", lambda df: record_scans(df) or collect(df))
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda w, *args, **kwargs: record_scans(w._df) or parquet(w, *args, **kwargs),
    )
    return file_scans


def make_file_backed_node(spark, base_dir, outputs=(), transactions=None):
    """Append outputs and transactions to Parquet and return a node source that reads them."""
    source = node(spark, outputs)
    paths = [str(base_dir / name) for name in ("outputs", "transactions")]
    source.outputs.coalesce(1).write.parquet(paths[0], mode="append")
    if transactions is not None:
        transactions.write.parquet(paths[1], mode="append")
    outputs_df, transactions_df = map(spark.read.parquet, paths)
    files = ParquetSource(transactions_df, paths[1])
    return replace(
        source,
        outputs=outputs_df,
        transactions=transactions_df,
        transaction_files=files,
    )


def make_transactions_df(spark, start: int, stop: int):
    return spark.range(start, stop).selectExpr(
        "concat('tx', id) AS id", "id AS anchr_height"
    )


def test_empty_poll_scans_no_logs_and_late_output_is_indexed(
    spark, store, tmp_path, scans
):
    indexer = Indexer(store, RULES, FIXED_NOW)
    without_logs = [make_output("b", 40, "token"), make_output("d", 950, "beacon")]
    with_logs = [
        make_output("a", 20, "token", DISCOVERY_LOG),
        make_output("c", 900, "beacon", "tick|1"),
    ]
    source = make_file_backed_node(
        spark, tmp_path, with_logs + without_logs, make_transactions_df(spark, 0, 3)
    )
    assert indexer.poll(source).logs == 2
    scans.clear()
    assert indexer.poll(source).logs == 0
    assert scans and not [
        scan for scan in scans if re.search("results|transactions", scan)
    ]

    late_output = make_output("e", 30, "token", make_transfer_log("", "ann", 5))
    source = make_file_backed_node(spark, tmp_path, [late_output])
    scans.clear()
    assert indexer.poll(source).events == {"token_transfer": 1}
    (log_scan,) = (scan for scan in scans if "/outputs]" in scan and "results" in scan)
    assert re.findall(r"ThanOrEqual\(block_height,(\d+)\)", log_scan) == [
        "30",
        "30",
        "40",
        "40",
    ]


def test_covering_ranges_include_all_values_and_skip_largest_gaps(spark):
    values_df = make_df(spark, "n bigint", zip([-5, 1, 2, 3, 9, 500, 501, None]))
    assert compute_covering_ranges(values_df, "n") == [
        (-5, -5),
        (1, 3),
        (9, 9),
        (500, 501),
    ]
    assert compute_covering_ranges(values_df, "n", most=2) == [(-5, 9), (500, 501)]
    assert compute_covering_ranges(values_df.filter("n IS NULL"), "n") == []


def test_small_batch_height_lookup_scans_fraction_of_transactions(
    spark, tmp_path, scans
):
    result_store = Results(spark, str(tmp_path / "kept"))
    tx_ids_df = make_df(spark, "id string", zip(["tx7", "tx7", "tx20001", "missing"]))
    source = make_file_backed_node(
        spark, tmp_path, transactions=make_transactions_df(spark, 0, 20_000)
    )
    old_files = source.transactions.inputFiles()
    assert collect_sorted(
        lookup_transaction_heights(source, tx_ids_df, result_store)
    ) == [("tx7", 7)]

    source = make_file_backed_node(
        spark,
        tmp_path,
        transactions=make_transactions_df(spark, 20_000, 20_010).coalesce(1),
    )
    scans.clear()
    heights_df = lookup_transaction_heights(source, tx_ids_df, result_store)
    assert collect_sorted(heights_df) == [("tx20001", 20001), ("tx7", 7)]
    assert spark.read.parquet(*heights_df.inputFiles()).count() < 20_000 / 4
    (source_scan,) = (
        scan for scan in scans if "Scan parquet" in scan and "/transactions" in scan
    )
    assert "(1 paths)" in source_scan and not any(
        path[-70:] in source_scan for path in old_files
    )

    filtered_source = replace(
        source, transactions=source.transactions.filter("anchr_height < 10")
    )
    assert collect_sorted(
        lookup_transaction_heights(filtered_source, tx_ids_df, result_store)
    ) == [("tx7", 7)]
    updated_df = make_df(spark, "id string, anchr_height bigint", [("tx7", 8)])
    updated_df.write.parquet(source.transaction_files.path, mode="overwrite")
    assert collect_sorted(
        lookup_transaction_heights(
            make_file_backed_node(spark, tmp_path), tx_ids_df, result_store
        )
    ) == [("tx7", 8)]


def test_compaction_merges_small_parts_without_rewriting_large_part(spark, tmp_path):
    result_store = Results(spark, str(tmp_path))
    for start, stop in [(0, 5000), *((5000 + n, 5001 + n) for n in range(9))]:
        table = TieredTable(result_store, "numbers")
        table.add(spark.range(start, stop, numPartitions=1).toDF(CLUSTER_KEY))
        commit_tiered_tables(result_store, [table])
    assert [part.measures["count"] for part in table.parts] == [5000, 4, 4, 1]
    assert table.parts[0].number == 2 and table.read().count() == 5009
    filtered_df = table.between([(10, 11), (5007, 9000)])
    assert (
        collect_sorted(filtered_df) == [(10,), (11,), (5007,), (5008,)]
        and len(filtered_df.inputFiles()) == 3
    )


@pytest.fixture
def notes(spark, store):
    """Return a store whose notes table holds IDs 1 to 30 in three buckets."""
    df = spark.range(30).selectExpr(
        "id + 1 AS indexer_id", "id * 10 AS indexer_block_height"
    )
    store.load("notes", df)
    return store


def test_id_lookup_scans_only_matching_bucket(notes):
    result_df = notes.read_ids("notes", 15, 15)
    assert collect_sorted(result_df, "indexer_block_height") == [(140,)]
    assert {path.split("/")[-2] for path in result_df.inputFiles()} == {
        "indexer_bucket=1"
    }
    assert notes.read_ids("notes", 31, 31).inputFiles() == []


def test_subscription_scans_only_newly_appended_data(spark, notes, tmp_path, scans):
    subscription = Subscription(spark, str(tmp_path / "outbox"), after=28)
    subscription.catch_up(notes, "notes")
    notes.append(
        "notes",
        make_df(spark, "indexer_id bigint, indexer_block_height bigint", [(31, 3)]),
    )
    scans.clear()
    subscription.catch_up(notes, "notes")
    scanned_partitions = {
        path
        for scan in scans
        for path in re.findall(r"indexer_write=\d+/\w+=\d+", scan)
    }
    assert scanned_partitions == {"indexer_write=2/indexer_bucket=0"}
    notes.compact("notes")
    scans.clear()
    subscription.catch_up(notes, "notes")
    assert not scans
    assert collect_sorted(subscription.deliveries(), "indexer_id") == [
        (29,),
        (30,),
        (31,),
    ]


def test_deep_pagination_reads_few_partitions_and_matches_shallow_path(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(4000).selectExpr(
        "nullif(id % 3, 0) AS ordinal", "id", "map(1, id) AS row"
    )
    between = NumberedRows.between
    partition_sizes = []

    def spy_between(numbered_rows, *bounds):
        partition_sizes.extend(numbered_rows._runs.get("", {}).values())
        return between(numbered_rows, *bounds)

    monkeypatch.setattr(NumberedRows, "between", spy_between)
    deep_pages = [
        page(df, ["-ordinal"], offset=offset).collect() for offset in (1950, 3990, 4000)
    ]
    assert [*map(len, deep_pages)] == [100, 10, 0] and max(partition_sizes) < 1950
    monkeypatch.setattr(reads, "SHALLOW_OFFSET", 4000)
    assert deep_pages == [
        page(df, ["-ordinal"], offset=n).collect() for n in (1950, 3990, 4000)
    ]


@pytest.mark.parametrize("order", [["a", "-b"], ["-a", "b"]])
def test_keyset_pagination_resumes_in_sort_order(spark, order):
    values = (None, 1, 2)
    df = make_df(spark, "a bigint, b bigint", [(a, b) for a in values for b in values])
    all_rows = [row[1:] for row in collect_sorted(page(df, order))]
    for index in (0, 2, 4, 6, 8):
        next_page = collect_sorted(page(df, order, after=all_rows[index]))
        assert [row[1:] for row in next_page] == all_rows[index + 1 :]
