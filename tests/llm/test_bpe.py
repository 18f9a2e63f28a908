"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from chainfold.llm import bpe
from chainfold.llm.jobs import BYTE_TOKENIZER, token_round_trips
from chainfold.llm.pair_index import Merges
from chainfold.llm.pieces import tokenizer_file
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, assert_rows_preserved

TOKENIZER_PATH = tokenizer_file(BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
CODEC = bpe.BpeCodec(Path(TOKENIZER_PATH).read_bytes())


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(EDGE_CASE_TEXTS)
def test_edge_case_texts_match_reference_encoding_and_round_trip(texts):
    ids = CODEC.encode(pa.array(texts))
    assert ids.to_pylist() == [*map(library_ids, texts)]
    assert CODEC.decode(ids).to_pylist() == texts


def test_encodes_repeated_and_random_unicode_characters():
    rng = random.Random(1)
    texts = [char * size for char in "a-=. \n0é" for size in (*range(1, 70), 20_001)]
    texts += [
        "".join(map(chr, rng.choices(range(limit), k=3000)))
        for limit in (128, 800, 0xD800)
    ]
    assert CODEC.encode(pa.array(texts)).to_pylist() == [*map(library_ids, texts)]


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = random.Random(2)
    id_lists = [
        rng.choices(range(limit), k=30) for limit in (256, 60_000) for _ in range(100)
    ]
    tokens_df = make_df(
        spark, "token_ids array<int>", zip([*id_lists, [50256, None, -1], [], None])
    )
    for ids, text in bpe.decode(tokens_df, TOKENIZER_PATH).collect():
        filtered_ids = [
            token_id for token_id in ids or [] if token_id not in (None, -1)
        ]
        assert text == REFERENCE_TOKENIZER.decode(
            filtered_ids, skip_special_tokens=False
        )


def test_edge_case_rows_round_trip(odd_docs, no_docs):
    result = bpe.decode(bpe.encode(odd_docs, TOKENIZER_PATH), TOKENIZER_PATH)
    assert_rows_preserved(result, EDGE_CASE_ROWS, "token_ids", "n_tokens")
    columns = ("text", "token_ids", "n_tokens", "decoded")
    actual = collect_sorted(result, *columns)
    for text, ids, n_tokens, decoded in actual:
        assert (ids, n_tokens, decoded) == (library_ids(text), len(ids), text or "")
    assert collect_sorted(bpe.round_trip(odd_docs, TOKENIZER_PATH), *columns) == actual
    assert bpe.round_trip(no_docs, TOKENIZER_PATH).isEmpty()


def test_rejects_unsupported_tokenizers_and_unordered_merges():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeCodec(Path(tokenizer_file("word_bpe_49k.json")).read_bytes())
    with pytest.raises(ValueError, match="later"):
        Merges(np.array([(2, 0, 3), (0, 1, 2)]))


def test_job_digests_match_reference(spark, sample, sample_rows):
    expected = []
    for row in sample_rows:
        ids = library_ids(row["text"])
        payloads = np.array(ids, "<u4").tobytes(), row["text"].encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted(token_round_trips(spark, sample)) == sorted(expected)
