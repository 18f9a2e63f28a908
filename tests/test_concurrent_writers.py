"""Tests for concurrent appends, repairs and compaction on a single store."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from hypothesis import given, strategies

from chainfold.ingest.indexer import Indexer
from chainfold.storage.files import Folder, StateFile
from chainfold.storage.parts import BucketPart, encode_runs, decode_runs
from chainfold.storage.store import RAW_LOGS, Store
from tests.builders import FIXED_NOW, RULES, make_df, node, make_output, collect_sorted

NOTES_SCHEMA = "indexer_id bigint, indexer_block_height bigint, note string"


def add(store: Store, *rows) -> None:
    store.append("notes", make_df(store.spark, NOTES_SCHEMA, rows))


def exclaim(store: Store) -> None:
    updates_df = store.read("notes").selectExpr(
        "* EXCEPT (note)", "note || '!' AS note"
    )
    store.update("notes", updates_df)


def texts(store: Store) -> list[str]:
    return [
        note for _, note in collect_sorted(store.read("notes"), "indexer_id", "note")
    ]


@pytest.fixture
def other(spark, store) -> Store:
    """Seed the store with two notes in separate parts and return a second writer for it."""
    store.ensure_tables({"notes": {"note": "string"}})
    add(store, (1, 5, "a"))
    add(store, (2, 6, "b"))
    return Store(spark, store.root.path)


@pytest.fixture
def meanwhile(monkeypatch):
    """Register a hook that runs once, after the next write stages its files but before commit."""

    def register_hook(hook) -> None:
        original_write = Store._write
        pending_hooks = [hook]

        def write_with_hook(*args):
            parts = original_write(*args)
            if pending_hooks:
                pending_hooks.pop()()
            return parts

        monkeypatch.setattr(Store, "_write", write_with_hook)

    return register_hook


@pytest.mark.parametrize(
    ("rewrite", "expected"),
    [
        (exclaim, ["a!", "b!", "c"]),
        (lambda store: store.compact("notes"), ["a", "b", "c"]),
    ],
    ids=["update", "compact"],
)
def test_append_during_rewrite_is_preserved(store, other, meanwhile, rewrite, expected):
    pre_commit_notes = []
    meanwhile(lambda: (add(other, (3, 7, "c")), pre_commit_notes.extend(texts(other))))
    rewrite(store)
    assert (pre_commit_notes, texts(other)) == (["a", "b", "c"], expected)


def test_rewrite_during_append_preserves_all_rows(store, other, meanwhile):
    meanwhile(lambda: other.compact("notes"))
    add(store, (3, 7, "c"))
    assert texts(other) == ["a", "b", "c"] and len(store.superseded_folders()) == 2


def test_compaction_retries_after_conflicting_repair(store, other, meanwhile):
    meanwhile(lambda: (exclaim(other), add(other, (3, 7, "c"))))
    store.compact("notes")
    assert (
        texts(store) == ["a!", "b!", "c"] and len(store.read("notes").inputFiles()) == 1
    )


def test_concurrent_indexers_write_batch_exactly_once(spark, store, meanwhile):
    source = node(spark, [make_output("a", 20, "beacon", "tick|1")])
    first, second = (
        Indexer(Store(spark, store.root.path), RULES, FIXED_NOW) for _ in range(2)
    )
    meanwhile(lambda: second.index(source))
    assert first.index(source).logs == 0
    assert collect_sorted(store.read(RAW_LOGS), "id") == [(1,)]
    assert collect_sorted(store.read("ticks"), "indexer_id") == [(1,)]


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(folder.create, f"file{n // 8}", bytes([n])) for n in range(80)
        ]
    successful_writers = [
        n for n, future in enumerate(futures) if not future.exception()
    ]
    assert [folder.read(f"file{n}")[0] for n in range(10)] == successful_writers


def test_conflicting_state_update_retries_on_latest_version(spark, tmp_path):
    def increment_with_conflict(state: dict) -> None:
        (tmp_path / f"{1:012d}.json").write_text('{"n": 10}')
        state["n"] += 1

    state_file = StateFile(spark, str(tmp_path), {"n": 0})
    state_file.update(increment_with_conflict)
    assert state_file.current() == {"n": 11}


@given(
    strategies.sets(
        strategies.tuples(strategies.integers(0, 2), strategies.integers(1, 60))
    )
)
def test_run_encoding_preserves_parts_and_covers_id_ranges(part_keys):
    parts = sorted(
        BucketPart(bucket, write_id, 10 * write_id, 10 * write_id + bucket)
        for bucket, write_id in part_keys
    )
    for part, decoded in zip(parts, decode_runs(encode_runs(parts)), strict=True):
        assert part.folder == decoded.folder
        assert decoded.low <= part.low <= part.high <= decoded.high


def test_run_encoding_compresses_long_append_history():
    assert (
        len(encode_runs([BucketPart(i // 5000, i, i, i) for i in range(10_000)])) < 20
    )
