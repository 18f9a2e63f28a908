"""Test the ranker against reference implementations and held-out labels, and its threshold on synthetic text."""

import zlib
from collections import Counter
from math import log1p, sqrt
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings

from chainfold.llm.jobs import quality_scores
from chainfold.llm.quality_ranking import (
    _fit_newton,
    fit_ranker,
    pairs_from_labels,
    rank_documents,
)
from chainfold.llm.text_features import _BYTE_CLASSES, extract_text_features
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, generate_text

# The fraction of uppercase words increases with the document ID.
GRADED_DOCUMENTS = [
    (n, f"{generate_text(n, 100 - 2 * n)} {generate_text(-n, 2 * n).upper()}")
    for n in range(40)
]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


def features_by_loop(text: str) -> list[float]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    trigrams = [*zip(words, words[1:], words[2:])]
    num_words = len(words) or 1
    length_features = (
        len(words),
        sum(map(len, words)) / num_words,
        len(words) / (len(lines) or 1),
    )
    class_counts = (
        len(data) - len(data.translate(None, byte_class))
        for byte_class in _BYTE_CLASSES.values()
    )
    ratio_features = (
        sum(len(word) <= 3 for word in words) / num_words,
        len({*words}) / num_words,
        max(Counter(words).values(), default=0) / num_words,
        sum(map(eq, words, words[1:])) / num_words,
        (len(trigrams) - len({*trigrams})) / num_words,
        (len(lines) - len({*lines})) / (len(lines) or 1),
        *(count / (len(data) or 1) for count in class_counts),
    )
    return [*map(log1p, length_features), *map(sqrt, ratio_features)]


@pytest.fixture(scope="module")
def ranker(spark):
    pairs = [*((n, n + 10) for n in range(30)), (None, 1), (1, 999), (2, 2)]
    return fit_ranker(
        documents(spark, GRADED_DOCUMENTS),
        make_df(spark, "winner bigint, loser bigint", pairs),
    )


@settings(deadline=None)
@given(EDGE_CASE_TEXTS)
@example([text or "" for _, text in EDGE_CASE_ROWS])
@example(["a b", "c a b", "c", "a b c a b c\f\na\na"])
def test_features_match_reference(texts):
    actual = extract_text_features(pa.array(["skipped", *texts])[1:])
    assert actual == pytest.approx(np.array([*map(features_by_loop, texts)]))


def test_strengths_and_kept_flags_match_gradient_descent(spark, scratch, ranker):
    features = np.array([features_by_loop(text) for _, text in GRADED_DOCUMENTS])
    features = ((features - features.mean(0)) / np.maximum(features.std(0), 0.02)).clip(
        -5, 5
    )
    differences = features[:30] - features[10:]
    weights = np.zeros(features.shape[1])
    for _ in range(50_000):
        # The self-pair has zero gradient but still counts toward the mean.
        misrank_probs = 1 / (1 + np.exp(differences @ weights))
        weights -= 0.3 * (1e-3 * weights - misrank_probs @ differences / 31)
    expected_strengths = features @ weights
    result_df = rank_documents(
        documents(spark, GRADED_DOCUMENTS), ranker, scratch, 0.25
    )
    _, actual_strengths, kept_flags = zip(
        *collect_sorted(result_df, "doc_id", "strength", "kept")
    )
    assert actual_strengths == pytest.approx(expected_strengths.tolist(), abs=1e-3)
    assert [*kept_flags] == (
        expected_strengths >= sorted(expected_strengths)[10]
    ).tolist()


def test_job_is_accurate_on_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    ground_truth = {label["doc_id"]: label["quality"] for label in labels}
    actual = collect_sorted(quality_scores(spark, sample))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in actual
    )
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, is_held_out, *_ in actual
    )
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in actual
        if is_held_out and doc_id in ground_truth
    }
    assert sum(
        ground_truth[doc_id] == predicted for doc_id, predicted in held_out.items()
    ) >= 0.95 * len(held_out)

    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    flipped_labels = [
        (doc_id, quality ^ (doc_id in held_out))
        for doc_id, quality in ground_truth.items()
    ]
    make_labels_df(spark, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted(quality_scores(spark, str(tmp_path))) == actual


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([1.5, -0.5, 0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    fitted_weights = _fit_newton(
        differences * np.where(first_wins, 1, -1)[:, None], 1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.05)


@pytest.mark.parametrize(
    ("share", "rejected"), [(0.0, 0), (0.25, 10), (0.26, 10), (1.0, 40)]
)
def test_quantile_threshold_rejects_lowest_ranked_fraction(
    spark, scratch, ranker, share, rejected
):
    result_df = rank_documents(
        documents(spark, GRADED_DOCUMENTS), ranker, scratch, share
    )
    ranked = collect_sorted(result_df, "strength", "doc_id", "kept")
    assert [kept for *_, kept in ranked] == [False] * rejected + [True] * (
        40 - rejected
    )
    assert min(doc_id for _, doc_id, _ in ranked[:10]) >= 25


def test_pairs_are_capped_and_skip_invalid_labels(spark):
    rows = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (None, 1),
        (300, None),
        (301, 7),
        (1, 0),
    ]
    pairs = collect_sorted(
        pairs_from_labels(make_labels_df(spark, rows * 2), max_pairs=500)
    )
    assert len(pairs) == 500
    assert all(
        1 < winner < 200 and winner % 4 and not loser % 4 for winner, loser in pairs
    )


def test_edge_case_scores_depend_only_on_text(spark, scratch, odd_docs, no_docs):
    labels_df = make_labels_df(spark, [(5, 1), (2**63 - 1, 1), (1, 0), (4, 0)])
    ranker = fit_ranker(odd_docs, pairs_from_labels(labels_df))
    actual = collect_sorted(
        rank_documents(odd_docs, ranker, scratch, labels_df), "doc_id", "score", "kept"
    )
    scores = {doc_id: score for doc_id, score, _ in actual}
    assert len(actual) == len(EDGE_CASE_ROWS) and scores[1] == scores[2]
    assert [kept for doc_id, _, kept in actual if doc_id in (1, 4, 5)] == [
        False
    ] * 2 + [True] * 3
    assert rank_documents(no_docs, ranker, scratch, labels_df).isEmpty()


@pytest.mark.parametrize("rows", [[], [(5, 1)]])
def test_all_documents_tie_and_are_kept_without_preference_pairs(
    spark, scratch, odd_docs, rows
):
    labels_df = make_labels_df(spark, rows)
    ranker = fit_ranker(odd_docs, pairs_from_labels(labels_df))
    for reject_criterion in (labels_df, 0.5):
        result_df = rank_documents(odd_docs, ranker, scratch, reject_criterion)
        assert set(collect_sorted(result_df, "strength", "kept")) == {(0, True)}
