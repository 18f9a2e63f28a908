"""Test groups, links and pair counts against a reference using library-tokenized full texts."""

import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chainfold.llm import spill_runs
from chainfold.llm.alignment import SpillConfig, align_tokenizers
from chainfold.llm.jobs import BYTE_TOKENIZER, PIECE_TOKENIZER, aligned_tokens
from chainfold.llm.pieces import tokenizer_file
from chainfold.llm.token_groups import Aligner, read_source
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, generate_text


def tokenizer_paths() -> list[str]:
    return [*map(tokenizer_file, (BYTE_TOKENIZER, PIECE_TOKENIZER))]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(tokenizer_paths()[0])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=tokenizer_paths()[1])


@cache
def aligner() -> Aligner:
    return Aligner(tuple(map(read_source, tokenizer_paths())))


def groups_by_loop(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    byte_tokenizer, piece_tokenizer = libraries()
    a = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b = piece_tokenizer.encode(text)
    piece_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.encode()
        )
        for piece in (
            piece_tokenizer.id_to_piece(token_id).replace("▁", " ") for token_id in b
        )
    ]
    if (
        b"".join(piece_bytes) != f" {text}".encode()
        or byte_tokenizer.decode(a.ids) != f" {text}"
    ):
        return []
    end_offsets = [
        [*accumulate(map(len, tokens))] for tokens in (a.tokens, piece_bytes)
    ]
    shared_boundaries = {*end_offsets[0]} & {*end_offsets[1]}
    sides = ([[]], [[]])
    for side, ids, side_offsets in zip(sides, (a.ids, b), end_offsets):
        for token_id, end in zip(ids, side_offsets):
            side[-1].append(token_id)
            if end in shared_boundaries:
                side.append([])
    return [*zip(*sides)][:-1]


def written(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def links_of(groups) -> Counter:
    links = Counter()
    for group in groups:
        counts_a, counts_b = (Counter(ids).items() for ids in group)
        links.update(
            {
                (a, b): count_a * count_b
                for a, count_a in counts_a
                for b, count_b in counts_b
            }
        )
    return links


def reference_alignment(rows) -> tuple[list[tuple], list[tuple]]:
    """Return the expected per-document rows and token-pair rows."""
    groups = [groups_by_loop(text) for _, text in rows]
    links = [*map(links_of, groups)]
    counts = Counter(pair for doc_links in links for pair in doc_links)
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    per_document = [
        (
            doc_id,
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            doc_links.total(),
            sum(
                weight
                for pair, weight in doc_links.items()
                if counts[pair] == max_counts[pair[0]]
            ),
            sum(weight * counts[pair] for pair, weight in doc_links.items()),
            written(doc_groups),
        )
        for (doc_id, _), doc_groups, doc_links in zip(rows, groups, links)
    ]
    return per_document, sorted(
        (*p, n, n == max_counts[p[0]]) for p, n in counts.items()
    )


def assert_aligned(spark, scratch, rows, spilling=SpillConfig()) -> None:
    result = align_tokenizers(
        documents(spark, rows), *tokenizer_paths(), scratch, spilling=spilling
    )
    expected_documents, expected_pairs = reference_alignment(rows)
    assert Counter(collect_sorted(result.documents)) == Counter(expected_documents)
    assert collect_sorted(result.pairs) == expected_pairs


def test_job_matches_reference_alignment(spark, sample, sample_rows):
    expected, _ = reference_alignment(
        [(row["doc_id"], row["text"]) for row in sample_rows]
    )
    expected_hashed = [
        (*row, text and sha256(text.encode()).hexdigest()) for *row, text in expected
    ]
    result = aligned_tokens(spark, sample)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 7 + ["string"]
    assert collect_sorted(result) == sorted(expected_hashed)


def test_edge_case_rows_are_aligned_or_have_no_tokens(spark, scratch):
    special_chars_row = (
        6,
        "Zoë's  café\r\n你好 \U0001f701<|endoftext|> <s><0x41>\x00 ",
    )
    assert_aligned(spark, scratch, [*EDGE_CASE_ROWS, special_chars_row])
    assert_aligned(spark, scratch, [(1, None), (2, "a▁b")])
    assert_aligned(spark, scratch, [])


def test_small_spills_and_multiple_merge_passes_do_not_affect_results(
    spark, scratch, request
):
    request.getfixturevalue("settings")(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    )
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 3 else 0, 30)) for doc_id in range(60)
    ]
    assert_aligned(
        spark, scratch, rows, SpillConfig(records=300, radix_bits=1, fan_in=2)
    )


@settings(max_examples=300, deadline=None)
@given(texts=EDGE_CASE_TEXTS)
def test_word_splitting_preserves_groups(texts):
    result = aligner()(pa.array(["skipped", *texts])[1:])
    groups = [*map(groups_by_loop, texts)]
    assert result.groups.to_pylist() == [*map(written, groups)]
    assert result.sizes["n_links"].tolist() == [
        links_of(doc_groups).total() for doc_groups in groups
    ]


def test_billion_link_group_produces_few_weighted_records():
    texts = [
        f"{prefix}{unit * 100_000}"
        for prefix in ("", "x")
        for unit in ("ab", "he", "er", "a")
    ]
    result = aligner()(pa.array(texts))
    expected = [links_of(groups_by_loop(text)).total() for text in texts]
    assert result.sizes["n_links"].tolist() == expected and max(expected) > 10**9
    assert (
        result.records.weights.sum() == sum(expected) and len(result.records.keys) < 200
    )


@given(
    strategies.lists(
        strategies.lists(strategies.tuples(*[strategies.integers(0, 5)] * 3))
    )
)
def test_merge_pair_counts_counts_each_document_once_and_keeps_ties(spills):
    partial_counts = []
    for links in filter(None, spills):
        records = spill_runs.build_records(
            *np.array(links).T, np.ones(len(links), np.int64)
        )
        partial_counts += [
            run.tally for run in spill_runs.spill([records], radix_bits=0)
        ]
    counts = Counter(link[:2] for links in spills for link in {*links})
    expected_is_best = [
        counts[p] == max(counts[q] for q in counts if q[0] == p[0])
        for p in sorted(counts)
    ]
    if counts:
        merged = spill_runs.PairCounts(spill_runs.merge_pair_counts(partial_counts))
        pairs = [divmod(pair, 2**spill_runs.ID_BITS) for pair in merged.pairs.tolist()]
        assert [*zip(pairs, merged.counts)] == sorted(counts.items())
        assert merged.is_best.tolist() == expected_is_best


@pytest.mark.parametrize("wrong", [{"records": 0}, {"radix_bits": 17}, {"fan_in": 1}])
def test_rejects_invalid_spill_config(wrong):
    with pytest.raises(ValueError):
        SpillConfig(**wrong)
