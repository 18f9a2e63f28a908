"""Test word metrics against reference implementations, and compression bands on synthetic low-quality text."""

import base64
import random
import re
import string
import textwrap
from collections import Counter

import pyarrow.parquet as pq
import pytest
from zstandard import ZstdCompressor

from chainfold.llm.jobs import quality_verdicts
from chainfold.llm.quality_rules import (
    Band,
    QualityRules,
    apply_quality_rules,
    fit_quality_rules,
    build_quality_report,
)
from tests.builders import collect_sorted
from tests.comparison import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    generate_text,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_indices = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(count - 1 for count in Counter(lines).values()),
        len(repeated_indices),
        len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    )


def reference_quality_result(text: str, fitted_rules: QualityRules) -> tuple:
    def compression_ratio(payload: bytes) -> float:
        return len(
            ZstdCompressor(level=3, write_content_size=False).compress(payload)
        ) / len(payload)

    data = text.encode()
    rules = fitted_rules.by_script[
        sum(len(data) / len(text) >= threshold for threshold in (1.25, 1.55, 2.2))
    ]
    chunk_ratios = [
        compression_ratio(data[: start + 1024][-1024:])
        for start in range(0, len(data), 1024)
    ]
    chunk_ratios = chunk_ratios if len(data) >= 1024 else []
    num_outliers = sum(
        not rules.chunk_band.low <= ratio <= rules.chunk_band.high
        for ratio in chunk_ratios
    )
    _, low, high = rules.band(len(data))
    in_range = low <= compression_ratio(
        data
    ) <= high and 100 * num_outliers <= 30 * len(chunk_ratios)
    return (
        compression_ratio(data),
        len(chunk_ratios),
        num_outliers,
        in_range and not reference_base_metrics(text)[-1],
    )


def make_base64_noise(size: int) -> str:
    return textwrap.fill(
        base64.b64encode(random.Random(size).randbytes(size)).decode(), 30
    )


def make_good_texts() -> list[str]:
    return [generate_text(seed, int(60 * 1.012**seed)) for seed in range(400)]


def test_job_matches_reference_metrics_and_keeps_good_documents(
    spark, sample, sample_rows
):
    result_df = quality_verdicts(spark, sample)
    expected = sorted(
        (row["doc_id"], *reference_base_metrics(row["text"])) for row in sample_rows
    )
    assert collect_sorted(result_df, "doc_id", *BASE_METRIC_COLUMNS) == expected
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    good_ids = {label["doc_id"] for label in labels if label["quality"]}
    for doc_id, base_failed, kept in collect_sorted(
        result_df, "doc_id", "base_failed", "kept"
    ):
        assert kept != base_failed if doc_id in good_ids else not (kept and base_failed)


def test_job_matches_reference_results_using_staged_metrics(spark, sample, sample_rows):
    fitted_rules = fit_quality_rules(spark.read.parquet(f"{sample}/documents.parquet"))
    expected = [
        (row["doc_id"], *reference_quality_result(row["text"], fitted_rules))
        for row in sample_rows
    ]
    result_df = quality_verdicts(spark, sample)
    outlier_count_expr = "n_repetitive_chunks + n_incompressible_chunks"
    actual = collect_sorted(
        result_df, "doc_id", "compression_ratio", "n_chunks", outlier_count_expr, "kept"
    )
    assert actual == sorted(expected) and "Python" not in get_executed_plan(result_df)


def test_report_matches_full_result_without_text_column(odd_docs, no_docs, scratch):
    report_df = build_quality_report(odd_docs, scratch)
    expected_df = apply_quality_rules(odd_docs).drop("text")
    assert (report_df.dtypes, collect_sorted(report_df)) == (
        expected_df.dtypes,
        collect_sorted(expected_df),
    )
    assert build_quality_report(no_docs, scratch).isEmpty()


def test_edge_case_metrics_match_reference(spark, no_docs):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "a a a a\n \n \na a a a\n#<b>\x1c|\x85"),
        (9, "x y z x y z q"),
    ]
    result_df = apply_quality_rules(documents(spark, rows))
    assert_rows_preserved(result_df, rows, "n_words", "kept", "reason")
    assert all(
        tuple(metrics) == reference_base_metrics(text)
        for text, *metrics in collect_sorted(result_df, "text", *BASE_METRIC_COLUMNS)
    )
    assert apply_quality_rules(no_docs).isEmpty()


def test_each_rule_reports_its_rejection_reason(spark):
    boilerplate = " ".join(f"{'/catalogue/items/page' * 3}{n}" for n in range(100))
    cases = [
        (None, generate_text(1, 50)),
        (None, generate_text(1, 5000)),
        ("too_few_words", generate_text(1, 49)),
        ("repeated_words", generate_text(1, 30) * 3),
        ("repetitive", boilerplate),
        ("incompressible", make_base64_noise(4000)),
        ("odd_chunks", f"{boilerplate} {make_base64_noise(4000)}"),
    ]
    result_df = apply_quality_rules(
        documents(spark, enumerate(text for _, text in cases))
    )
    expected = [
        (doc_id, reason, reason is None) for doc_id, (reason, _) in enumerate(cases)
    ]
    assert collect_sorted(result_df, "doc_id", "reason", "kept") == expected


def test_boundary_length_selects_next_band():
    rules = QualityRules()
    assert [rules.band(size).from_bytes for size in (0, 1023, 1024, 10**9)] == [
        0,
        512,
        1024,
        65536,
    ]
    with pytest.raises(ValueError):
        QualityRules(bands=(Band(10, 0, 1),))


def test_fitted_bands_keep_prose_and_reject_noise_missed_by_defaults(spark):
    # The low-quality samples are synthetic.
    rng = random.Random(3)
    spam = [
        " ".join(word + rng.choice("*$") * 3 for word in generate_text(1, size).split())
        for size in (600, 5000)
    ]
    random_printable = "".join(rng.choices(string.printable[:94] + " " * 10, k=1000))
    random_letters = "".join(rng.choices(string.ascii_lowercase + " " * 5, k=60_000))
    cases = [
        *((None, text) for text in [*make_good_texts(), generate_text(1, 100_000)]),
        *(("repetitive", text) for text in spam),
        *(("incompressible", text) for text in (random_printable, random_letters)),
        ("odd_chunks", f"{spam[1][:4000]} {random_letters[:2000]}"),
    ]
    docs_df = documents(spark, enumerate(text for _, text in cases))
    assert apply_quality_rules(docs_df, QualityRules()).filter("NOT kept").isEmpty()
    expected = [(doc_id, reason) for doc_id, (reason, _) in enumerate(cases)]
    assert collect_sorted(apply_quality_rules(docs_df), "doc_id", "reason") == expected


@pytest.mark.parametrize("step", [4, 40], ids=["own bands", "too few to fit"])
def test_minority_script_does_not_use_majority_script_bands(spark, step):
    good_texts = make_good_texts()
    boilerplate = " ".join(f"{'catalogueitemspage' * 3}{n}" for n in range(100))
    to_cyrillic, to_cjk = (
        {ord("a") + n: start + n for n in range(26)} for start in (0x430, 0x4E00)
    )
    minority_texts = [
        text.translate(table)
        for table in (to_cyrillic, to_cjk)
        for text in good_texts[::step]
    ]
    docs_df = documents(
        spark,
        enumerate([boilerplate.translate(to_cyrillic), *good_texts, *minority_texts]),
    )
    assert collect_sorted(
        apply_quality_rules(docs_df).filter("NOT kept"), "doc_id"
    ) == [(0,)]


def test_duplicate_spam_does_not_skew_bands_against_prose(spark):
    # The spam sample is synthetic.
    good_texts = make_good_texts()
    spam = generate_text(1, 400).replace(" ", "*** ")
    docs_df = documents(spark, enumerate(good_texts))
    baseline_rules, duplicate_rules, near_duplicate_rules = (
        fit_quality_rules(documents(spark, enumerate(good_texts + spam_texts)))
        for spam_texts in ([spam], [spam] * 500, [f"{spam} {n}" for n in range(500)])
    )
    assert baseline_rules == duplicate_rules
    assert (
        apply_quality_rules(docs_df, near_duplicate_rules).filter("NOT kept").isEmpty()
    )


def test_job_rejects_most_low_quality_documents_that_pass_base_rules(spark, samples):
    labels_df = spark.read.parquet(f"{samples}/sf0.1/labels.parquet")
    base_passed_df = quality_verdicts(spark, f"{samples}/sf0.1").filter(
        "NOT base_failed"
    )
    counts = Counter(
        collect_sorted(base_passed_df.join(labels_df, "doc_id"), "quality", "kept")
    )
    assert (
        counts[0, False] > counts[0, True]
        and counts[1, False] <= counts[1, True] / 1000
    )
