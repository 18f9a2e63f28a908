"""Test Huffman code optimality by exhaustive search, and token files with write/read round trips."""

import zlib
from itertools import combinations_with_replacement

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import AnalysisException

from chainfold.llm.batches import lengths_to_offsets
from chainfold.llm.huffman import EncodedSequences, HuffmanCode, code_lengths
from chainfold.llm.jobs import stored_tokens
from chainfold.llm.token_files import read_token_files, write_token_files
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.llm.test_bpe import TOKENIZER_PATH, library_ids

SMALL_COUNT_LISTS = strategies.lists(
    strategies.integers(1, 500), min_size=1, max_size=8
)
SKEWED_COUNTS = np.array([0, *(2**power for power in range(40))])


@given(SMALL_COUNT_LISTS, strategies.integers(3, 6))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array([0, *counts]), max_bits).tolist()
    min_total_bits = min(
        np.dot(sorted(counts, reverse=True), candidate)
        for candidate in combinations_with_replacement(
            range(1, max_bits + 1), len(counts)
        )
        if sum(2**-length for length in candidate) <= 1
    )
    assert lengths[0] == 0 and max(lengths) <= max_bits
    assert (
        sum(2**-length for length in lengths[1:]) <= 1
        and np.dot(counts, lengths[1:]) == min_total_bits
    )


def test_codes_are_canonical():
    code = HuffmanCode(np.array([2, 1, 3, 0, 3], np.uint8), block_tokens=2)
    encoded = code.encode(np.array([0, 1, 2, 4]), np.array([0, 4]))
    assert (
        "".join(map(str, np.unpackbits(encoded.data[:2])))
        == "10" + "0" + "110" + "111" + "0" * 7
    )
    assert encoded.checkpoints.tolist() == [0, 3]
    with pytest.raises(ValueError):
        code.encode(np.array([3]), np.array([0, 1]))
    with pytest.raises(ValueError):
        code_lengths(SKEWED_COUNTS, 5)


@pytest.mark.parametrize("max_bits", [6, 13, 24])
def test_sequences_round_trip_and_blocks_decode_independently(max_bits):
    code = HuffmanCode(code_lengths(SKEWED_COUNTS, max_bits), block_tokens=5)
    sequence_strategy = strategies.lists(
        strategies.integers(1, 40), min_size=1, max_size=30
    )

    @settings(deadline=None)
    @given(strategies.lists(sequence_strategy, min_size=1, max_size=5))
    def check_round_trip(sequences):
        token_ids = np.concatenate(sequences)
        lengths = np.array([*map(len, sequences)])
        encoded = code.encode(token_ids, lengths_to_offsets(lengths))
        assert code.decode(encoded, lengths).tolist() == token_ids.tolist()
        for block_index, bit_offset in enumerate(
            encoded.checkpoints[: encoded.block_offsets[1]]
        ):
            expected = sequences[0][5 * block_index : 5 * block_index + 5]
            block = EncodedSequences(
                encoded.data[bit_offset // 8 :],
                np.array([0]),
                np.array([bit_offset % 8]),
                None,
            )
            assert code.decode(block, np.array([len(expected)])).tolist() == expected

    check_round_trip()


def test_job_writes_compressed_files_sorted_by_doc_id(
    spark, sample, sample_rows, settings, tmp_path
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        }
    )
    expected, token_offset = [], 0
    for row in sorted(sample_rows, key=lambda row: row["doc_id"]):
        token_ids = np.array([*library_ids(row["text"]), 0], "<u4")
        expected.append(
            (
                row["doc_id"],
                token_offset,
                len(token_ids),
                zlib.crc32(token_ids.tobytes()),
            )
        )
        token_offset += len(token_ids)
    assert collect_sorted(stored_tokens(spark, sample, str(tmp_path))) == expected

    files = sorted(tmp_path.glob("documents/*.parquet"))
    stored_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == sorted(stored_doc_ids)
    assert 8 * sum(file.stat().st_size for file in files) < 10 * token_offset
    filtered_df = read_token_files(spark, str(tmp_path), f"doc_id = {expected[700][0]}")
    assert collect_sorted(
        filtered_df, "doc_id", "start", "n_tokens", "crc32(token_ids)"
    ) == [expected[700]]


def test_edge_case_rows_are_stored_contiguously(spark, odd_docs, tmp_path):
    write_token_files(odd_docs, str(tmp_path), TOKENIZER_PATH, end_id=70_000)
    rows = collect_sorted(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "token_ids"
    )
    actual = [
        (doc_id, np.frombuffer(token_bytes, "<u4").tolist())
        for _, doc_id, token_bytes in rows
    ]
    expected = [
        (doc_id, [*library_ids(text), 70_000]) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row[1] for row in rows] == [
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        2**63 - 1,
        None,
        None,
    ]
    assert [row[0] for row in rows] == lengths_to_offsets(
        [len(token_ids) for _, token_ids in actual]
    )[:-1].tolist()


def test_empty_corpus_is_readable_and_not_overwritten(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), TOKENIZER_PATH)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(no_docs, str(tmp_path), TOKENIZER_PATH)
