"""Test piecewise encoding and size-balanced batching against whole-text library tokenization."""

from functools import cache
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chainfold.llm import pieces
from chainfold.llm.batches import split_by_size
from chainfold.llm.jobs import BYTE_TOKENIZER, PIECE_TOKENIZER, token_lengths
from chainfold.llm.pieces import (
    sentencepiece_encoder,
    tokenizer_file,
    tokenizers_encoder,
)
from chainfold.llm.token_counts import count_tokens
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    generate_text,
)

TOKENIZER_NAMES = (PIECE_TOKENIZER, BYTE_TOKENIZER, "word_bpe_49k.json")


@cache
def whole_text_encoder(name: str):
    if name == PIECE_TOKENIZER:
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def piece_encoder(name: str):
    encoder_factory = (
        sentencepiece_encoder if name == PIECE_TOKENIZER else tokenizers_encoder
    )
    return encoder_factory(Path(tokenizer_file(name)).read_bytes())


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(max_examples=400, deadline=None)
@given(texts=EDGE_CASE_TEXTS)
def test_piecewise_encoding_matches_whole_text_encoding(name, texts):
    encoded = piece_encoder(name)(pa.array(["skipped", *texts])[1:])
    assert encoded.per_text().to_pylist() == [*map(whole_text_encoder(name), texts)]


@pytest.mark.parametrize("name", TOKENIZER_NAMES[:2])
def test_encodes_characters_at_split_boundaries_and_within_words(name):
    texts = [f"a{char}b {char} {char}.\n{char}" for char in map(chr, range(0x3100))]
    token_ids = piece_encoder(name)(pa.array(texts)).per_text()
    assert token_ids.to_pylist() == [*map(whole_text_encoder(name), texts)]


@pytest.mark.parametrize("name", TOKENIZER_NAMES[:2])
def test_splits_text_into_words_with_bounded_cache(name, monkeypatch):
    monkeypatch.setattr(pieces, "MEMORY_BYTES", 1000)
    for seed in range(5):
        encoded = piece_encoder(name)(pa.array([generate_text(seed, 500)]))
        assert encoded.per_text().to_pylist() == [
            whole_text_encoder(name)(generate_text(seed, 500))
        ]
    assert len(encoded.order) == 500 and len(encoded.ids) < 400


@settings(max_examples=400, deadline=None)
@given(texts=EDGE_CASE_TEXTS)
@example(
    [f"a{char}b {char}{char}  {char}.\n{char}" for char in map(chr, range(0xA000))]
)
def test_splitting_within_words_preserves_tokens(texts):
    with patch.object(pieces, "LONG_PIECE_BYTES", 0):
        token_ids = piece_encoder(PIECE_TOKENIZER)(pa.array(texts)).per_text()
    assert token_ids.to_pylist() == [*map(whole_text_encoder(PIECE_TOKENIZER), texts)]


def test_splits_long_text_without_spaces_into_small_pieces():
    text = "".join(f"春夏秋冬，東西南北{number}。\n" for number in range(3000))
    encoded = piece_encoder(PIECE_TOKENIZER)(pa.array([text]))
    assert encoded.per_text().to_pylist() == [whole_text_encoder(PIECE_TOKENIZER)(text)]
    assert len(encoded.order) > len(text) / 2


@given(strategies.lists(strategies.integers(0, 300)), strategies.integers(1, 200))
def test_batches_cover_all_items_within_size_budget(sizes, budget):
    batches = [
        sizes[start:end] for start, end in split_by_size(np.array(sizes), budget)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch) - max(batch) <= budget for batch in batches)


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_edge_case_token_counts_match_library(name, odd_docs, no_docs):
    result_df = count_tokens(odd_docs, tokenizer_file(name), batch_bytes=500)
    assert_rows_preserved(result_df, EDGE_CASE_ROWS, "n_tokens")
    for text, num_bytes, num_tokens in collect_sorted(
        result_df, "coalesce(text, '')", "n_bytes", "n_tokens"
    ):
        assert (num_bytes, num_tokens) == (
            len(text.encode()),
            len(whole_text_encoder(name)(text)),
        )
    assert count_tokens(no_docs, tokenizer_file(name)).isEmpty()


def test_job_flags_documents_exceeding_context_length(spark, sample, sample_rows):
    expected = []
    for row in sample_rows:
        num_tokens = len(whole_text_encoder(PIECE_TOKENIZER)(row["text"]))
        expected.append(
            (row["doc_id"], len(row["text"].encode()), num_tokens, num_tokens > 4096)
        )
    assert collect_sorted(token_lengths(spark, sample)) == sorted(expected)
