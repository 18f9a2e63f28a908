"""Test language identification on held-out documents and against naive Bayes without hashing."""

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainfold.llm import language_id
from chainfold.llm.jobs import predicted_languages
from chainfold.llm.language_id import (
    NgramHashing,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    generate_text,
)

CYRILLIC = "абвгдеиклмнопрст"


def fit_model(spark, examples, **options):
    return fit_language_model(
        make_df(spark, "lang string, text string", examples), **options
    )


def ngrams(text: str) -> list[str]:
    padded = f"   {re.sub('[^a-z]', ' ', text.lower())} "
    end_offsets = [
        end for end in range(4, len(padded) + 1) if padded[end - 2 : end] != "  "
    ]
    return [padded[end - size : end] for end in end_offsets for size in (1, 2, 3, 4)]


def test_job_is_accurate_on_held_out_documents(spark, sample, sample_rows):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows}
    predictions = collect_sorted(predicted_languages(spark, sample))
    held_out_correct = [
        language == labels[doc_id]
        for doc_id, is_held_out, language, _ in predictions
        if is_held_out
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row[3] <= 1 for row in predictions
    )
    assert len(held_out_correct) > 200 and sum(held_out_correct) >= 0.98 * len(
        held_out_correct
    )


def test_job_does_not_leak_held_out_labels(spark, sample_rows, tmp_path):
    is_held_out = {
        row["doc_id"]: zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2 for row in sample_rows
    }
    # Only held-out rows get this synthetic language, so predicting it would indicate leakage.
    overrides = {"lang": "hidden", "text": generate_text(1, 100, CYRILLIC)}
    rows = [
        row | overrides if is_held_out[row["doc_id"]] else row for row in sample_rows
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    predictions = collect_sorted(
        predicted_languages(spark, str(tmp_path)), "doc_id", "held_out", "lang_pred"
    )
    assert {doc_id: held_out for doc_id, held_out, _ in predictions} == is_held_out
    assert "hidden" not in {language for *_, language in predictions}


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    examples = [("x", "Abba, dab!"), ("x", "cab"), ("y", "dad cad  bad")]
    counts = {label: Counter() for label in "xy"}
    for label, text in examples:
        counts[label].update(ngrams(text))
    vocabulary = {*counts["x"], *counts["y"]}
    docs = documents(spark, enumerate(["ab", "D-ad", "q"]))
    result = identify_language(docs, fit_model(spark, examples))
    for text, language, score in collect_sorted(result, "text", "lang_pred", "score"):
        class_scores = {"x": 2.0, "y": 1.0}
        for label, ngram_counts in counts.items():
            total = ngram_counts.total() + 0.1 * len(vocabulary)
            likelihoods = [
                (ngram_counts[ngram] + 0.1) / total
                for ngram in ngrams(text)
                if ngram in vocabulary
            ]
            class_scores[label] *= math.prod(likelihoods) ** 0.25
        assert language == max(class_scores, key=class_scores.get)
        assert score == pytest.approx(
            class_scores[language] / sum(class_scores.values()), rel=1e-4
        )


def test_windowing_preserves_ngram_counts(monkeypatch):
    def count_buckets() -> Counter:
        batches = NgramHashing().rows([generate_text(1, 300), "", "a"])
        return Counter(
            bucket for batch in batches for bucket in batch.buckets.tolist() if bucket
        )

    expected = count_buckets()
    monkeypatch.setattr(language_id, "_WINDOW_CHARS", 7)
    assert count_buckets() == expected


def test_handles_edge_case_rows_and_does_not_truncate_long_text(
    spark, odd_docs, no_docs
):
    examples = [
        ("la", generate_text(1, 900)),
        ("cy", generate_text(1, 900, CYRILLIC)),
        (None, "x"),
        ("no", None),
    ]
    model = fit_model(spark, examples)
    assert model.languages == ["cy", "la"]
    result = identify_language(odd_docs, model)
    assert_rows_preserved(result, EDGE_CASE_ROWS, "score")
    for text, language, score in collect_sorted(result, "text", "lang_pred", "score"):
        alphabetic = any(map(str.isalpha, text or ""))
        assert (language, score > 0.5) == (
            ("la", True) if alphabetic else ("und", False)
        )
    alphabetic = [row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))]
    assert_rows_preserved(filter_by_language(odd_docs, model), alphabetic)
    assert identify_language(no_docs, model).isEmpty()
    mixed_rows = [
        (1, f"{generate_text(2, 20_000)} {generate_text(2, 40_000, CYRILLIC)}"),
        (2, generate_text(3, 20)),
    ]
    assert_rows_preserved(
        filter_by_language(documents(spark, mixed_rows), model, wanted=["cy"]),
        mixed_rows[:1],
    )


def test_handles_tied_languages_and_empty_model(spark):
    docs = documents(spark, [(1, "same")])
    tied_model = fit_model(spark, [(f"l{i:02}", "same") for i in range(40)] * 2)
    assert collect_sorted(
        identify_language(docs, tied_model), "lang_pred", "score"
    ) == [("l00", 1 / 40)]
    assert filter_by_language(docs, tied_model).isEmpty()
    assert collect_sorted(
        identify_language(docs, fit_model(spark, [])), "lang_pred", "score"
    ) == [("und", 0)]


def test_distinguishes_two_hundred_languages(spark):
    examples = [(f"l{n:03}", f"{chr(0x4E00 + n) * 5} ab") for n in range(200)]
    docs = documents(spark, enumerate(text for _, text in examples))
    predictions = collect_sorted(
        identify_language(docs, fit_model(spark, examples)), "doc_id", "lang_pred"
    )
    assert predictions == [*enumerate(language for language, _ in examples)]


def test_rejects_oversized_model_before_collect(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_CELLS", 20)
    with pytest.raises(ValueError, match="languages"):
        fit_model(spark, [(label, "text") for label in "abc"])
