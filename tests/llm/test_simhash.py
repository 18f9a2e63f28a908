"""Test SimHash fingerprints and clusters against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from chainfold.llm import simhash
from chainfold.llm.jobs import near_duplicates
from chainfold.llm.simhash import (
    drop_near_duplicates,
    label_fingerprints,
    find_near_duplicate_groups,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    generate_text,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
    ]
    return int("".join(majority_bits) or "0", 2)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_job_matches_brute_force_clusters(spark, sample, sample_rows):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in sample_rows
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    assert collect_sorted(near_duplicates(spark, sample)) == expected


@pytest.mark.parametrize(
    ("limit", "expected_rows", "slab_rows"),
    [
        (4, 1, 1024),
        (4, 1, 16),
        (4, 10**7, 50),
        (4, 10**12, 1024),
        (0, 1, 1024),
        (7, 1, 100),
    ],
)
def test_labels_match_brute_force_connected_components(
    spark, scratch, settings, monkeypatch, limit, expected_rows, slab_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    monkeypatch.setattr(simhash, "SLAB_ROWS", slab_rows)
    rng = random.Random(3)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64) for _ in range(200)]
    values += [flip_bits(values[0], rng.randrange(6)) for _ in range(300)]
    for _ in range(300):
        values.append(flip_bits(values[-1], limit + rng.choice((0, 0, 0, 1))))
    values = [value - 2**63 for value in values]
    reference_edges = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= limit
    ]
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(values))
    label_edges = collect_sorted(
        label_fingerprints(fingerprints_df, scratch, limit, expected_rows)
    )
    assert reference_connected_components(
        values, label_edges
    ) == reference_connected_components(values, reference_edges)


def test_large_cluster_is_compared_only_with_outliers(spark, scratch, monkeypatch):
    monkeypatch.setattr(simhash, "SLAB_ROWS", 64)
    original_near_links = simhash._near_links
    row_counts = []

    def near_links_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_near_links(tiles_df, *args)

    monkeypatch.setattr(simhash, "_near_links", near_links_spy)
    # One outlier is within the Hamming distance limit of a single cluster member; the other matches none.
    cluster = range(2**13)
    near_outlier = 0b1111 << 20
    far_outlier = 0b101111 << 40
    fingerprints_df = make_df(
        spark, "fingerprint bigint", zip([*cluster, near_outlier, far_outlier])
    )
    labels = dict(collect_sorted(label_fingerprints(fingerprints_df, scratch, 4, 1)))
    assert {
        fingerprint for fingerprint, label in labels.items() if label != labels[0]
    } == {far_outlier}
    assert len(row_counts) == 2 and sum(row_counts) < 10 * len(cluster)


def test_edge_case_rows_get_fingerprints_and_component_ids(scratch, odd_docs, no_docs):
    blank_component_ids = {1: 1, 2: 1, 3: 1}
    expected = [
        (
            doc_id,
            reference_fingerprint(text),
            blank_component_ids.get(doc_id, doc_id) if text or doc_id else 1,
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    actual = collect_sorted(find_near_duplicate_groups(odd_docs, scratch))
    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id, _ in actual
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert find_near_duplicate_groups(no_docs, scratch).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, scratch):
    text = generate_text(1, 3000)
    duplicates = [
        (None, text),
        *((100 + n, f"{text} {n % 9}".upper()) for n in range(40)),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*duplicates, *EDGE_CASE_ROWS]), scratch
    )
    non_blank_rows = {row for row in EDGE_CASE_ROWS if row[1] and row[1].strip()}
    assert_rows_preserved(deduplicated_df, [duplicates[1], (1, None), *non_blank_rows])
