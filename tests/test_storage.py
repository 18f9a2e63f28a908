"""Tests for stores, result tables, scratch directories and the database sink."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from chainfold.rules import InvalidRules
from chainfold.storage.results import Results
from chainfold.storage.scratch import CHECKPOINT_DIR_KEY, Scratch, get_checkpoint_dir
from chainfold.storage.store import Store
from tests.builders import make_df, collect_sorted

NOTES_SCHEMA = "indexer_id bigint, indexer_block_height bigint, note string"


@pytest.fixture
def notes(spark, store) -> Store:
    store.load(
        "notes", make_df(spark, NOTES_SCHEMA, [(1, 5, "a"), (2, 6, "b"), (7, 250, "c")])
    )
    return store


def test_empty_table_has_declared_schema(store):
    store.ensure_tables({"ticks": {"price": "decimal(38,6)"}})
    assert store.read("ticks").isEmpty()
    assert store.read("ticks").dtypes[-1] == ("price", "decimal(38,6)")


def test_added_columns_are_null_in_existing_rows(spark, notes, tmp_path):
    files_before = set(tmp_path.rglob("*.parquet"))
    notes.ensure_tables({"notes": {"size": "bigint"}})
    notes.append(
        "notes", make_df(spark, f"{NOTES_SCHEMA}, size bigint", [(8, 7, "d", 4)])
    )
    expected = [("a", None), ("b", None), ("c", None), ("d", 4)]
    assert collect_sorted(notes.read("notes"), "note", "size") == expected
    assert files_before < set(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize(
    "clash", [{"notes": {"note": "bigint"}}, {"contract_logs": {}}]
)
def test_rejected_schema_change_adds_no_tables(notes, clash):
    with pytest.raises(InvalidRules):
        notes.ensure_tables({"fresh": {}, **clash})
    assert list(notes.event_tables) == ["notes"]


def test_update_rewrites_only_affected_buckets_and_retains_old_files(
    spark, notes, tmp_path
):
    snapshot_df = notes.read("notes")
    files_before = set(tmp_path.rglob("*.parquet"))
    updates_df = snapshot_df.filter("indexer_id < 3").selectExpr(
        "* EXCEPT (note)", "note || '!' AS note"
    )
    assert notes.update("notes", updates_df, delete_if="indexer_id = 2") == 2
    notes.append("notes", make_df(spark, NOTES_SCHEMA, [(8, 7, "d")]))
    reopened_store = Store(spark, str(tmp_path / "store"))
    assert collect_sorted(reopened_store.read("notes"), "note") == [
        ("a!",),
        ("c",),
        ("d",),
    ]
    assert collect_sorted(
        reopened_store.read("notes", around={2: (250, 250)}), "note"
    ) == [("c",)]
    assert collect_sorted(snapshot_df, "note") == [("a",), ("b",), ("c",)]
    assert len(reopened_store.superseded_folders()) == 1
    assert files_before < set(tmp_path.rglob("*.parquet"))


def test_read_is_pruned_to_batch_height_range(spark, notes):
    batch_df = make_df(spark, "block_height bigint", [(6,), (9,)])
    pruned_df = notes.read("notes", notes.heights_of(batch_df))
    assert collect_sorted(pruned_df, "note") == [("b",)]
    assert all("/indexer_bucket=0/" in file for file in pruned_df.inputFiles())


def test_update_can_delete_last_row_of_bucket(notes):
    notes.update("notes", notes.read("notes").filter("note = 'c'"), delete_if="true")
    assert collect_sorted(notes.read("notes"), "note") == [("a",), ("b",)]


def test_update_interrupted_before_commit_leaves_table_unchanged(notes, monkeypatch):
    original_write = Store._write

    def write_and_fail(*args):
        original_write(*args)
        raise InterruptedError

    monkeypatch.setattr(Store, "_write", write_and_fail)
    with pytest.raises(InterruptedError):
        notes.update(
            "notes", notes.read("notes").selectExpr("* EXCEPT (note)", "'x' AS note")
        )
    assert collect_sorted(notes.read("notes"), "note") == [("a",), ("b",), ("c",)]


def test_snapshots_before_and_after_append_are_isolated_in_one_query(spark, notes):
    count_before_df = notes.read("notes").groupBy().count()
    notes.append("notes", make_df(spark, NOTES_SCHEMA, [(8, 7, "d")]))
    assert collect_sorted(
        count_before_df.union(notes.read("notes").groupBy().count())
    ) == [(3,), (4,)]


def test_ids_continue_after_loaded_rows_and_second_load_is_noop(spark, notes):
    notes.load("notes", make_df(spark, NOTES_SCHEMA, [(99, 1, "z")]))
    assert notes.reserve_ids({"notes": 2}) == {"notes": 7}
    assert (notes.last_id("notes"), notes.read("notes").count()) == (9, 3)


def test_compaction_merges_files(spark, notes):
    notes.append("notes", make_df(spark, NOTES_SCHEMA, [(8, 7, "d")]))
    rows_before = collect_sorted(notes.read("notes"))
    notes.compact("notes")
    assert collect_sorted(notes.read("notes")) == rows_before
    assert len(notes.read("notes").inputFiles()) == 2


def test_result_store_reads_only_committed_data(spark, tmp_path):
    writer, reader = (Results(spark, str(tmp_path)) for _ in range(2))
    writer.publish("numbers", spark.range(1))
    with pytest.raises(PySparkException):
        writer.write("numbers", spark.range(1).selectExpr("id div id AS id"))
    writer.write("numbers", spark.range(5, 6))
    writer.commit(extend=[writer.write("numbers", spark.range(1, 2))], cursor=4)
    assert (collect_sorted(reader.read("numbers")), reader.progress) == (
        [(0,), (1,)],
        {"cursor": 4},
    )
    writer.publish("numbers", spark.range(9, 10))
    assert collect_sorted(reader.read("numbers")) == [(9,)]
    assert len(reader.superseded_folders()) == 4


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    entries_before = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        assert str(checkpoint_dir) in scratch.stage(spark.range(3)).inputFiles()[0]
    assert set(checkpoint_dir.iterdir()) == entries_before


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
