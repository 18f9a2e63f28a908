"""Test line-chunk deduplication against reference implementations and on injected duplicates."""

import random
from itertools import pairwise

import pytest
from xxhash import xxh64_intdigest

from chainfold.llm import line_dedup
from chainfold.llm.jobs import deduplicated_lines
from chainfold.llm.line_dedup import drop_repeated_chunks, remove_repeated_chunks
from tests.builders import make_df, collect_sorted
from tests.comparison import get_executed_plan
from tests.llm.corpus import EDGE_CASE_ROWS, assert_rows_preserved, documents

parametrize_dedup_modes = pytest.mark.parametrize(
    "exhaustive", [False, True], ids=["minima", "exhaustive"]
)


def reference_exhaustive_dedup(rows, window: int = 2) -> list[tuple]:
    """Remove previously seen windows of non-blank lines, regardless of chunk boundaries."""
    first_occurrences, deduplicated = {}, []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [n for n, line in enumerate(lines) if line.strip()]
        for pos, (start, last) in enumerate(
            zip(nonblank_indices, nonblank_indices[window - 1 :])
        ):
            first_occurrence = first_occurrences.setdefault(
                tuple(lines[start : last + 1]), (doc_id, pos)
            )
            if first_occurrence <= (doc_id, pos - window):
                removed_indices.update(range(start, last + 1))
        remaining_lines = [
            line for n, line in enumerate(lines) if n not in removed_indices
        ]
        deduplicated.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return deduplicated


def reference_chunks(
    lines: list[str], nonblank_indices: list[int], window: int
) -> list[tuple[int, int]]:
    """Return ranges of at most eight non-blank lines, split at local minima of the rolling hash."""
    rolling_hashes = []
    for pos in range(len(nonblank_indices) - window + 1):
        window_indices = nonblank_indices[pos : pos + window]
        window_hash = 0
        for start, stop in pairwise([*window_indices, window_indices[-1] + 1]):
            line_hash = 42
            for line in lines[start:stop]:
                line_hash = xxh64_intdigest(line.encode(), line_hash)
            window_hash = (window_hash << 1 | window_hash >> 63) % 2**64 ^ line_hash
        rolling_hashes.append(window_hash - (window_hash >> 63 << 64))
    interior_indices = range(1, len(rolling_hashes) - 1)
    minima = [
        n + window // 2
        for n in interior_indices
        if rolling_hashes[n - 1] > rolling_hashes[n] <= rolling_hashes[n + 1]
    ]
    boundaries = [0]
    for boundary in [*minima, len(nonblank_indices)]:
        while boundary - boundaries[-1] > 8:
            boundaries.append(boundaries[-1] + 7)
        boundaries.append(boundary)
    return [(start, stop) for start, stop in pairwise(boundaries) if stop - start > 1]


def reference_chunk_dedup(rows, window: int = 2) -> list[tuple]:
    """Remove duplicate chunks, plus adjacent lines that also surround the first occurrence."""
    first_occurrences = {}
    lines_by_doc = {}
    deduplicated = []

    def slice_lines(doc_id: int, start: int, stop: int) -> tuple | None:
        lines, nonblank_indices = lines_by_doc[doc_id]
        in_bounds = 0 <= start and stop <= len(nonblank_indices)
        return (
            tuple(lines[nonblank_indices[start] : nonblank_indices[stop - 1] + 1])
            if in_bounds
            else None
        )

    def matches_source(start: int, stop: int) -> bool:
        candidate = slice_lines(doc_id, start, stop)
        return candidate is not None and candidate == slice_lines(
            source_id, start + offset, stop + offset
        )

    for doc_id, text in sorted(rows):
        lines, removed_indices, duplicates = text.split("\n"), set(), []
        nonblank_indices = [n for n, line in enumerate(lines) if line.strip()]
        lines_by_doc[doc_id] = lines, nonblank_indices
        for start, stop in reference_chunks(lines, nonblank_indices, window):
            source_id, source_start = first_occurrences.setdefault(
                slice_lines(doc_id, start, stop), (doc_id, start)
            )
            if (source_id, source_start) != (doc_id, start):
                duplicates.append((start, stop, source_id, source_start - start))
        for n, (start, stop, source_id, offset) in enumerate(duplicates):
            source_stop = stop + offset if source_id == doc_id else 0
            min_start = max(start - 8 - window, n and duplicates[n - 1][1], source_stop)
            max_stop = min(
                [
                    stop + 8 + window,
                    *(match[0] + 1 for match in duplicates[n + 1 : n + 2]),
                ]
            )
            while start > min_start and matches_source(start - 1, stop):
                start -= 1
            while stop < max_stop and matches_source(start, stop + 1):
                stop += 1
            removed_indices.update(
                range(nonblank_indices[start], nonblank_indices[stop - 1] + 1)
            )
        remaining_lines = [
            line for n, line in enumerate(lines) if n not in removed_indices
        ]
        deduplicated.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return deduplicated


def make_similar_documents() -> list[tuple[int, str]]:
    rng = random.Random(1)
    lines = ["", " ", "a", "A", "a ", "é", "e\u0301", "b\r"]
    return [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(1, 25)))) for n in range(200)
    ]


def make_numbered_lines(prefix: str, count: int) -> list[str]:
    return [f"{prefix} {i}" for i in range(count)]


def test_job_matches_reference_and_runs_entirely_in_jvm(spark, sample, sample_rows):
    result = deduplicated_lines(spark, sample)
    expected = reference_chunk_dedup(
        (row["doc_id"], row["text"]) for row in sample_rows
    )
    assert collect_sorted(result, "doc_id", "text", "n_removed_lines") == expected
    assert any(n_removed for *_, n_removed in expected)
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Python", "Arrow", "Window")
    )


def test_exhaustive_mode_matches_reference(spark, sample, sample_rows):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    result = remove_repeated_chunks(docs, exhaustive=True)
    expected = reference_exhaustive_dedup(
        (row["doc_id"], row["text"]) for row in sample_rows
    )
    assert collect_sorted(result, "doc_id", "text", "n_removed_lines") == expected


@pytest.mark.parametrize("window", [2, 3])
def test_chunking_of_similar_and_blank_lines_matches_reference(spark, window):
    result = remove_repeated_chunks(documents(spark, make_similar_documents()), window)
    expected = reference_chunk_dedup(make_similar_documents(), window)
    assert collect_sorted(result, "doc_id", "text", "n_removed_lines") == expected


@pytest.mark.parametrize("all_collide", [False, True], ids=["hashed", "colliding"])
def test_removes_only_byte_identical_chunks(spark, monkeypatch, all_collide):
    if all_collide:
        monkeypatch.setattr(line_dedup, "_WINDOW_HASH", "0L")
    result = remove_repeated_chunks(
        documents(spark, make_similar_documents()), exhaustive=True
    )
    assert collect_sorted(
        result, "doc_id", "text", "n_removed_lines"
    ) == reference_exhaustive_dedup(make_similar_documents())


def test_preserves_distinct_chunks_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_CHUNK_HASH", "0L")
    rows = [(n, "\n".join(make_numbered_lines(f"text {n}", n))) for n in range(2, 20)]
    assert_rows_preserved(remove_repeated_chunks(documents(spark, rows)), rows)


def test_hash_minima_keep_chunk_boundaries_stable_after_insertions(spark, monkeypatch):
    passage = make_numbered_lines("shared", 60)
    prefixes = [make_numbered_lines(f"head {n}", n) for n in range(7)]
    docs = documents(
        spark, enumerate("\n".join(prefix + passage) for prefix in prefixes)
    )
    assert (
        collect_sorted(remove_repeated_chunks(docs), "n_removed_lines")
        == [(0,)] + [(60,)] * 6
    )
    monkeypatch.setattr(line_dedup, "_IS_MINIMUM", "false")
    assert collect_sorted(remove_repeated_chunks(docs), "n_removed_lines") == [(0,)] * 7


@parametrize_dedup_modes
def test_removes_duplicate_passage_at_any_offset(spark, exhaustive):
    passage = make_numbered_lines("shared", 60)
    texts = [
        [
            *make_numbered_lines(f"head{n}", n),
            *passage,
            *make_numbered_lines(f"tail{n}", 3),
        ]
        for n in range(8)
    ]
    docs = documents(spark, enumerate(map("\n".join, texts)))
    result = remove_repeated_chunks(docs, exhaustive=exhaustive)
    (_, first_text, first_removed_chunks), *later_rows = collect_sorted(
        result, "doc_id", "text", "removed_chunks"
    )
    assert first_text.split("\n") == texts[0] and first_removed_chunks == []
    for doc_id, text, chunks in later_rows:
        removed_indices = {
            start + offset for start, size in chunks for offset in range(size)
        }
        assert [texts[doc_id][i] for i in sorted(removed_indices)] == passage
        assert text.split("\n") == [
            line for n, line in enumerate(texts[doc_id]) if n not in removed_indices
        ]


@pytest.mark.parametrize("window", [2, 3])
def test_fully_removes_short_duplicates_regardless_of_surrounding_lines(spark, window):
    rows, expected = [], []
    for size in range(window, 12):
        for copy_index in range(4):
            prefix = make_numbered_lines(f"head {size} {copy_index}", copy_index)
            suffix = make_numbered_lines(f"tail {size} {copy_index}", 2)
            text = "\n".join(
                [*prefix, *make_numbered_lines(f"shared {size}", size), *suffix]
            )
            expected.append(
                (len(rows), "\n".join(prefix + suffix) if copy_index else text)
            )
            rows.append((len(rows), text))
    result = remove_repeated_chunks(documents(spark, rows), window, exhaustive=True)
    assert collect_sorted(result, "doc_id", "text") == expected


@pytest.mark.parametrize("gap", ["\n", "\n\n"])
def test_removes_short_passage_when_source_document_is_duplicated(spark, gap):
    texts, expected = [], []
    for size in range(2, 10):
        passage = make_numbered_lines(f"shared {size}", size)
        source_text = gap.join(
            [
                *make_numbered_lines(f"head {size}", 5),
                *passage,
                *make_numbered_lines(f"tail {size}", 5),
            ]
        )
        texts += [
            source_text,
            source_text,
            f"before {size}\n{gap.join(passage)}\nafter {size}",
        ]
        expected += [source_text, "", f"before {size}\nafter {size}"]
    result = remove_repeated_chunks(documents(spark, enumerate(texts)), exhaustive=True)
    assert collect_sorted(result, "doc_id", "text") == [*enumerate(expected)]


@pytest.mark.parametrize("window", [2, 5])
def test_removes_all_duplicate_windows_from_overlapping_excerpts(spark, window):
    rng = random.Random(4)
    lines = [
        line + rng.choice(["", "", "\n"]) for line in make_numbered_lines("shared", 400)
    ]
    starts = enumerate(rng.choices(range(400), k=60))
    rows = [
        (n, "\n".join(lines[start : start + rng.randrange(1, 40)]))
        for n, start in starts
    ]
    result = remove_repeated_chunks(documents(spark, rows), window, exhaustive=True)
    assert collect_sorted(
        result, "doc_id", "text", "n_removed_lines"
    ) == reference_exhaustive_dedup(rows, window)


def test_partially_overlapping_passages_share_chunk_boundaries(spark):
    lines = make_numbered_lines("shared", 90)
    rows = [
        (n, "\n".join(passage))
        for n, passage in enumerate([lines, lines[:70], lines[13:]])
    ]
    result = remove_repeated_chunks(documents(spark, rows))
    (_, full_text), *excerpts = collect_sorted(result, "doc_id", "text")
    assert full_text == rows[0][1] and all(text.count("\n") < 8 for _, text in excerpts)


@pytest.mark.parametrize("gap", ["\n", "\n\n"])
def test_preserves_single_line_shared_across_documents(spark, gap):
    rows = [(n, f"before {n}{gap}the same line{gap}after {n}") for n in range(50)]
    assert_rows_preserved(remove_repeated_chunks(documents(spark, rows)), rows)


def test_collapses_long_run_of_identical_lines(spark):
    result = remove_repeated_chunks(documents(spark, [(1, "again\n" * 100_000)]))
    assert result.first()["n_removed_lines"] > 99_980


def test_preserves_edge_case_rows(odd_docs, no_docs):
    assert_rows_preserved(remove_repeated_chunks(odd_docs), EDGE_CASE_ROWS)
    assert_rows_preserved(drop_repeated_chunks(odd_docs), EDGE_CASE_ROWS)
    assert remove_repeated_chunks(no_docs).isEmpty()


def test_filter_drops_emptied_documents_but_keeps_identical_rows(spark):
    text = "\n".join(make_numbered_lines("line", 30))
    rows = [
        (None, text, 1),
        (7, text, 2),
        (7, text, 2),
        (8, text, 3),
        (9, f"{text}\nmore", 4),
    ]
    docs = make_df(spark, "doc_id bigint, text string, size int", rows)
    *first_occurrences, (doc_id, remaining_text, size) = collect_sorted(
        drop_repeated_chunks(docs, length_column="size")
    )
    assert first_occurrences == [(7, text, 2)] * 2
    assert (
        doc_id == 9
        and remaining_text.endswith("more")
        and size == len(remaining_text) < 60
    )


@pytest.mark.parametrize(("size", "exhaustive"), [(16, False), (2, True)])
def test_removes_shared_passage_when_source_row_is_duplicated(spark, size, exhaustive):
    passage = "\n".join(make_numbered_lines("shared", size))
    first_text, second_text = (f"before {n}\n{passage}\nafter {n}" for n in (1, 2))
    docs = documents(spark, [(1, first_text), (1, first_text), (2, second_text)])
    result = remove_repeated_chunks(docs, exhaustive=exhaustive)
    assert collect_sorted(result, "doc_id", "text") == [
        (1, first_text),
        (1, first_text),
        (2, "before 2\nafter 2"),
    ]


def test_scans_corpus_once_for_hashes_and_once_for_texts(spark, sample, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert get_executed_plan(deduplicated_lines(spark, sample)).count("FileScan") == 2
