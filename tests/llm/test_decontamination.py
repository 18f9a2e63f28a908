"""Test spaced-seed search against a brute-force comparison of all alignments."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from chainfold.llm import decontamination
from chainfold.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
    split_short_items,
)
from chainfold.llm.jobs import benchmark_overlaps
from chainfold.llm.rows import pack_documents
from tests.builders import make_df, collect_sorted
from tests.comparison import get_executed_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    generate_text,
)

BENCHMARK_WORDS = [f"word{i}" for i in range(13)]


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def reference_overlaps(
    doc_words: list[str], items: list[list[str]]
) -> tuple[list[int], list[int]]:
    matched_ids, matched_positions = set(), set()
    for item_id, item in enumerate(items):
        for offset in range(-len(item), len(doc_words)):
            matches = [
                n
                for n, word in enumerate(item, offset)
                if n >= 0 and doc_words[n : n + 1] == [word]
            ]
            for start in matches:
                window = [n for n in matches if start <= n < start + 13]
                if len(window) >= min(11, len(item)):
                    matched_ids.add(item_id)
                    matched_positions.update(window)
    return sorted(matched_ids), sorted(matched_positions)


@pytest.mark.parametrize(
    "crowd", [32, 1, 0], ids=["light seeds", "mixed", "heavy seeds"]
)
def test_items_and_spans_match_brute_force_reference(spark, monkeypatch, crowd):
    monkeypatch.setattr(decontamination, "_CROWD", crowd)
    rng = random.Random(2)
    items = [rng.choices("abcdef", k=size) for size in (3, 7, 9, 12, 13, 20, 40)]
    texts = []
    for _ in range(150):
        excerpt = rng.choice(items)[rng.choice((0, 0, 3)) :]
        excerpt = [word if rng.random() > 0.15 else "x" for word in excerpt]
        prefix, suffix = (
            rng.choices("abcdef", k=rng.choice((0, 1, 30))) for _ in range(2)
        )
        texts.append(prefix + excerpt + suffix)
    items += [items[-1][:14] + [*ending] for ending in ("abc", "def")]
    result = find_contamination(
        documents(spark, enumerate(map(" ".join, texts))),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    actual = collect_sorted(
        result, "doc_id", "contaminated", "item_ids", "n_overlap_words", "overlaps"
    )
    assert 30 < sum(row[1] for row in actual) < 120
    for doc_id, contaminated, item_ids, n_words, spans in actual:
        expected_ids, matched_positions = reference_overlaps(texts[doc_id], items)
        span_positions = {
            start + offset for start, size in spans for offset in range(size)
        }
        endpoints = {
            endpoint for start, size in spans for endpoint in (start, start + size - 1)
        }
        assert (contaminated, item_ids, n_words) == (
            bool(matched_positions),
            expected_ids,
            len(span_positions),
        )
        assert endpoints <= set(matched_positions) <= span_positions


def test_shared_prefix_hit_count_does_not_grow_with_item_count(spark):
    def make_prefixed_rows(ids: range) -> list[tuple[int, str]]:
        return [
            (n, " ".join([*BENCHMARK_WORDS, "now", *(f"own{n}x{k}" for k in range(9))]))
            for n in ids
        ]

    docs = documents(spark, make_prefixed_rows(range(1000, 1010)))
    small_benchmark, large_benchmark = (
        make_benchmark_df(spark, make_prefixed_rows(range(count)))
        for count in (40, 120)
    )
    indexes = (
        decontamination._SeedIndex(items, SpacedSeeds())
        for items in (small_benchmark, large_benchmark)
    )
    assert len({index.hits(pack_documents(docs)).count() for index in indexes}) == 1
    actual = collect_sorted(
        find_contamination(docs, small_benchmark), "item_ids", "overlaps"
    )
    assert actual == [([*range(40)], [(0, 14)])] * 10


def test_splits_items_by_minimum_word_count(spark):
    items = make_benchmark_df(
        spark, enumerate([None, "", "A", "one, two", "one two three"])
    )
    searched_ids, skipped_ids = (
        collect_sorted(df, "item_id") for df in split_short_items(items, 3)
    )
    assert (searched_ids, skipped_ids) == ([(4,)], [(0,), (1,), (2,), (3,)])


def test_tolerates_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            "x" if n in positions else word for n, word in enumerate(BENCHMARK_WORDS)
        )
        for positions in substitutions
    ]
    result = find_contamination(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, [(1, " ".join(BENCHMARK_WORDS))]),
    )
    expected = [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    ]
    assert collect_sorted(result, "doc_id", "contaminated") == expected


def test_items_shorter_than_all_masks_require_full_match(spark):
    items = {size: [f"item{size}word{n}" for n in range(size)] for size in range(1, 8)}
    cases = [(BENCHMARK_WORDS[:6], [], [])]
    for size, words in items.items():
        cases += [
            (words, [size], [(0, size)]),
            (["filler"] * 1022 + words + ["filler"], [size], [(1022, size)]),
            ([*words[:-1], "x"], [], []),
        ]
    docs = documents(spark, enumerate(" ".join(words) for words, *_ in cases))
    benchmark_df = make_benchmark_df(
        spark,
        [(n, " ".join(words)) for n, words in {**items, 13: BENCHMARK_WORDS}.items()],
    )
    expected = [(doc_id, *matches) for doc_id, (_, *matches) in enumerate(cases)]
    assert (
        collect_sorted(
            find_contamination(docs, benchmark_df), "doc_id", "item_ids", "overlaps"
        )
        == expected
    )
    clean_ids = [(doc_id,) for doc_id, item_ids, _ in expected if not item_ids]
    assert collect_sorted(drop_contaminated(docs, benchmark_df), "doc_id") == clean_ids


def test_matches_regardless_of_case_punctuation_and_position(spark):
    rows = [
        (offset, "filler " * offset + ",\n".join(BENCHMARK_WORDS).upper())
        for offset in range(1005, 1030)
    ]
    result = find_contamination(
        documents(spark, rows),
        make_benchmark_df(spark, [(1, " ".join(BENCHMARK_WORDS))]),
    )
    assert collect_sorted(result, "doc_id", "overlaps") == [
        (offset, [(offset, 13)]) for offset, _ in rows
    ]


def test_matches_cjk_text_by_character(spark):
    item = "春夏秋冬東西南北上下左右前後"
    docs = documents(spark, [(1, f"一二{item}三")])
    result = find_contamination(docs, make_benchmark_df(spark, [(4, item)]))
    assert collect_sorted(result, "overlaps") == [([(2, 14)],)]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("#######",))


def test_handles_edge_case_documents_and_items(spark, odd_docs, no_docs):
    items = [
        (1, None),
        (2, ""),
        (None, generate_text(7, 30)),
        *[(3, generate_text(5, 30))] * 2,
    ]
    items = make_benchmark_df(spark, [*items, (4, LONG_TEXT[-200:])])
    result = find_contamination(odd_docs, items)
    assert_rows_preserved(result, EDGE_CASE_ROWS)
    expected_contaminated = [(None, []), (5, [3]), (5, [3]), (2**63 - 1, [4])]
    assert (
        collect_sorted(result.filter("contaminated"), "doc_id", "item_ids")
        == expected_contaminated
    )
    clean_rows = [
        row
        for row in EDGE_CASE_ROWS
        if row[1] not in (generate_text(5, 80), generate_text(7, 80), LONG_TEXT)
    ]
    assert_rows_preserved(drop_contaminated(odd_docs, items), clean_rows)
    assert_rows_preserved(
        drop_contaminated(odd_docs, make_benchmark_df(spark, [])), EDGE_CASE_ROWS
    )
    assert find_contamination(no_docs, items).isEmpty()


def test_job_flags_documents_containing_benchmark_items(spark, sample, sample_rows):
    items = pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    exact_match_ids = {
        row["doc_id"]
        for row in sample_rows
        if any(item in row["text"] for item in items)
    }
    result = benchmark_overlaps(spark, sample)
    flagged_ids = {
        doc_id
        for doc_id, contaminated in collect_sorted(result, "doc_id", "contaminated")
        if contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
