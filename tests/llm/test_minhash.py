"""Test MinHash clustering against brute-force pairwise Jaccard similarity."""

import random
import re
from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from xxhash import xxh3_64_intdigest

from chainfold.llm import minhash
from chainfold.llm.jobs import NEAR_DUPLICATE_SIMILARITY, similar_documents
from chainfold.llm.minhash import SimilarityConfig, drop_similar, find_similar_groups
from chainfold.llm.shingle_sets import (
    bottom_sketches,
    count_pairwise_overlaps,
    compare_union_sketches,
)
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    documents,
    generate_text,
)
from tests.llm.test_simhash import reference_connected_components


def reference_shingles(text: str | None, width: int) -> set[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {" ".join(words[start : start + width]) for start in starts}


def brute_force_clusters(
    texts: dict, by: SimilarityConfig = NEAR_DUPLICATE_SIMILARITY
) -> list[tuple]:
    shingles = {
        doc_id: reference_shingles(text, by.shingle_words)
        for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap >= by.threshold * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component_ids = reference_connected_components(shingles, edges)
    return [
        (n, len(shingles[n]), component_ids[n], n == component_ids[n])
        for n in sorted(shingles)
    ]


def mutate_text(text: str, num_changes: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


@pytest.fixture
def searched(monkeypatch) -> list[int]:
    """Record the input row counts of `_per_tile` for the sketch and text comparisons of each pass."""
    original_per_tile = minhash._per_tile
    row_counts = []

    def per_tile_spy(members_df, *args):
        row_counts.append(members_df.count())
        return original_per_tile(members_df, *args)

    monkeypatch.setattr(minhash, "_per_tile", per_tile_spy)
    return row_counts


def test_job_matches_brute_force_clusters(spark, sample, sample_rows):
    texts = {row["doc_id"]: row["text"] for row in sample_rows}
    expected = brute_force_clusters(texts)
    assert any(
        texts[doc_id] != texts[component_id] for doc_id, _, component_id, _ in expected
    )
    result_df = similar_documents(spark, sample)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 3 + ["boolean"]
    assert collect_sorted(result_df) == expected


@pytest.mark.parametrize(
    ("by", "slab"), [(NEAR_DUPLICATE_SIMILARITY, 8000), (SimilarityConfig(), 2**19)]
)
def test_dense_and_chained_clusters_near_threshold(
    spark, scratch, request, monkeypatch, by, slab
):
    request.getfixturevalue("settings")(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    )
    monkeypatch.setattr(minhash, "SLAB_WEIGHT", slab)
    rng, texts = random.Random(1), []
    for num_words in (30, 130, 600):
        base_text = chained_text = generate_text(num_words, num_words)
        texts += [
            mutate_text(base_text, rng.randrange(1, 3 + num_words // 25), rng)
            for _ in range(60)
        ]
        texts += [
            chained_text := mutate_text(chained_text, 1 + num_words // 50, rng)
            for _ in range(30)
        ]
        texts += [
            " ".join(base_text.split()[:length])
            for length in range(5, num_words, num_words // 15)
        ]
    rng.shuffle(texts)
    groups_df = find_similar_groups(documents(spark, enumerate(texts)), scratch, by)
    assert collect_sorted(groups_df) == brute_force_clusters(dict(enumerate(texts)), by)


def test_similarity_threshold_is_inclusive(spark, scratch):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 2))

    shingle_counts = {
        "a": (20, 17),
        "b": (20, 16),
        "c": (2000, 1700),
        "d": (2000, 1699),
    }
    texts = [
        make_text(prefix, count)
        for prefix, pair in shingle_counts.items()
        for count in pair
    ]
    groups_df = find_similar_groups(
        documents(spark, enumerate(texts)), scratch, NEAR_DUPLICATE_SIMILARITY
    )
    assert collect_sorted(groups_df, "doc_id", "component_id") == [
        *enumerate([0, 0, 2, 3, 4, 4, 6, 7])
    ]


def test_work_stays_linear_with_many_duplicates_and_shared_passages(
    spark, scratch, monkeypatch, searched
):
    monkeypatch.setattr(minhash, "SLAB_WEIGHT", 2**14)
    rng = random.Random(2)
    base_text = generate_text(1, 200)
    passage = generate_text(2, 60)
    near_duplicates = [base_text, *(mutate_text(base_text, 4, rng) for _ in range(999))]
    texts_with_passage = [f"{generate_text(10 + n, 40)} {passage}" for n in range(1000)]
    texts = [*near_duplicates, *texts_with_passage, *[generate_text(3, 200)] * 1000]
    groups_df = find_similar_groups(
        documents(spark, enumerate(texts)), scratch, NEAR_DUPLICATE_SIMILARITY
    )
    component_ids = [
        component_id
        for _, component_id in collect_sorted(groups_df, "doc_id", "component_id")
    ]
    assert component_ids == [*[0] * 1000, *range(1000, 2000), *[2000] * 1000]
    assert len(searched) == 2 and max(searched) < 2 * len(near_duplicates)


def test_edge_case_rows_get_shingle_counts_and_component_ids(
    scratch, odd_docs, no_docs
):
    actual = collect_sorted(
        find_similar_groups(odd_docs, scratch, NEAR_DUPLICATE_SIMILARITY).drop(
            "is_first"
        )
    )
    expected = [
        (doc_id, len(reference_shingles(text, 3)), doc_id)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(actual) == Counter(expected)
    assert find_similar_groups(no_docs, scratch).isEmpty()


def test_drop_similar_keeps_one_row_per_cluster(spark, scratch):
    long_id, long_text = EDGE_CASE_ROWS[-1]
    duplicates = [
        (None, "One Two"),
        (7, "one\ttwo "),
        (8, "ONE TWO"),
        (9, f"{long_text} x"),
        (10, ""),
    ]
    deduplicated_df = drop_similar(
        documents(spark, [*duplicates, *EDGE_CASE_ROWS]), scratch
    )
    assert_rows_preserved(
        deduplicated_df,
        [duplicates[1], *duplicates[3:], *{*EDGE_CASE_ROWS} - {(long_id, long_text)}],
    )


@settings(deadline=None)
@given(EDGE_CASE_TEXTS, strategies.integers(1, 4))
def test_bottom_sketch_contains_smallest_shingle_hashes(texts, width):
    sizes, sketches = bottom_sketches(pa.array(["skipped", *texts])[1:], width, 3)
    for text, size, sketch in zip(texts, sizes, sketches, strict=True):
        hashes = [
            xxh3_64_intdigest(shingle.encode())
            for shingle in reference_shingles(text, width)
        ]
        signed_hashes = sorted(np.array(hashes, np.uint64).view(np.int64))
        assert (size, [*sketch]) == (len(hashes), signed_hashes[:3])


def test_union_sketches_sample_union_with_rare_and_frequent_hashes():
    rng = random.Random(3)
    hash_sets = [
        {*rng.sample(range(9), 3), *rng.sample(range(2000), 1 + n % 30)}
        for n in range(150)
    ]
    sketches = [np.array(sorted(hashes)[:16]) for hashes in hash_sets]
    overlaps, union_sizes = compare_union_sketches(
        sketches, np.array([len(hashes) <= 16 for hashes in hash_sets])
    )
    exact_overlaps = count_pairwise_overlaps(
        [np.array([*hashes]) for hashes in hash_sets]
    )
    for a, b in combinations(range(len(hash_sets)), 2):
        union_sample = sorted(hash_sets[a] | hash_sets[b])[: union_sizes[a, b]]
        assert (
            len(union_sample)
            == union_sizes[a, b]
            >= min(16, len(hash_sets[a] | hash_sets[b]))
        )
        assert overlaps[a, b] == len(hash_sets[a] & hash_sets[b] & {*union_sample})
        assert exact_overlaps[a, b] == len(hash_sets[a] & hash_sets[b])


def test_sketch_false_negative_rate_is_below_configured_bound():
    size = NEAR_DUPLICATE_SIMILARITY.sketch_size
    threshold = NEAR_DUPLICATE_SIMILARITY.threshold
    rejected_overlaps = range(NEAR_DUPLICATE_SIMILARITY.least_shared)
    miss_rate = sum(
        comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
        for n in rejected_overlaps
    )
    assert (
        NEAR_DUPLICATE_SIMILARITY.least_shared > size // 2
        and miss_rate < NEAR_DUPLICATE_SIMILARITY.miss_chance
    )
