"""Read and write a corpus as Huffman-encoded token ids.

The directory holds three Parquet tables, so it works on any file system Spark supports and
tolerates executor loss like any other write:

``documents``
    One row per document, sorted by ascending ``doc_id`` within and across files: its ``shard``
    (file number), the ``offset`` of its first token in the shard, ``n_tokens``, the encoded
    ``payload`` (most significant bit first, padded to a byte) and ``checkpoints``, the bit offset
    of each block of tokens. Blocks can be decoded independently.
``shards``
    The corpus-wide offset of each shard, as ``first_token``.
``codebook``
    One row: ``block_tokens`` and ``code_lengths`` (one byte per token id), which defines the
    canonical Huffman code. It is written last, so a directory without it is incomplete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chainfold.functions.sql import literal
from chainfold.llm.batches import (
    to_binary_array,
    flat_bytes,
    to_list_array,
    lengths_to_offsets,
    with_computed_columns,
)
from chainfold.llm.huffman import EncodedSequences, HuffmanCode, code_lengths
from chainfold.llm.pieces import (
    TOKEN_BATCH_BYTES,
    load_shared_encoder,
    get_vocabulary_size,
)
from chainfold.llm.rows import DOCUMENT_KEY
from chainfold.operators.grouping import aggregate
from chainfold.operators.joins import lookup
from chainfold.storage.scratch import Scratch

# Huffman coding uses several 64-bit arrays with one entry per token, which should fit in CPU cache.
_ENCODE_BATCH_BYTES = 2**18

# Approximate maximum tokens per shard, and keys sampled per shard to compute the shard bounds.
_SHARD_TOKENS = 2**27
_SAMPLES_PER_SHARD = 32


def write_token_files(
    docs: DataFrame,
    output_path: str,
    tokenizer_path: str,
    end_id: int = 0,
    max_bits: int = 18,
    block_tokens: int = 128,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to a new directory.

    Uses the optimal code of at most ``max_bits`` bits for the corpus-wide token counts. Only those
    counts (one per vocabulary entry) and one key per shard are collected to the driver. Texts are
    tokenized and encoded once, and only encoded documents are shuffled.

    Every row is a document, including duplicates. Null text is treated as empty and yields only
    ``end_id``. Null document ids sort last, and ties are broken by a hash of the text. Empty input
    produces a directory with no documents. Other columns are ignored, and existing files are never
    overwritten.
    """
    if end_id < 0 or block_tokens < 1:
        raise ValueError("end_id cannot be negative, and blocks cannot be empty")
    spark = docs.sparkSession
    vocab_size = max(get_vocabulary_size(tokenizer_path), end_id + 1)
    dtype = np.min_scalar_type(vocab_size - 1)
    with Scratch(spark) as scratch:
        tokenized = scratch.stage(_tokenize(docs, tokenizer_path, end_id, dtype))
        counts = _count_token_ids(tokenized, vocab_size, dtype)
        lengths = code_lengths(counts, max_bits)
        encoded = _encode_token_ids(
            tokenized, HuffmanCode(lengths, block_tokens), dtype
        )
        sorted_docs = _partition_by_bounds(
            encoded, _compute_shard_bounds(tokenized, int(counts.sum()))
        ).selectExpr(
            "key.doc_id",
            "spark_partition_id() AS shard",
            "0L AS offset",
            "* EXCEPT (key)",
        )
        sorted_docs.mapInArrow(_with_offsets, sorted_docs.schema).write.parquet(
            f"{output_path}/documents"
        )

    shard_sizes = aggregate(
        spark.read.parquet(f"{output_path}/documents"),
        ["shard"],
        "sum(n_tokens) AS size",
    )
    shards = shard_sizes.selectExpr(
        "shard", "sum(size) OVER (ORDER BY shard) - size AS first_token"
    )
    shards.write.parquet(f"{output_path}/shards")
    codebook = pa.table(
        {"block_tokens": [block_tokens], "code_lengths": [lengths.tobytes()]}
    )
    spark.createDataFrame(codebook).write.parquet(f"{output_path}/codebook")


def read_token_files(
    spark: SparkSession, input_path: str, where: str = "true"
) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is a binary column of little-endian uint32 values. Pass a predicate on ``doc_id``
    as ``where`` to skip irrelevant files and decode only the matching documents.
    """
    ((block_tokens, lengths),) = spark.read.parquet(f"{input_path}/codebook").collect()
    code = HuffmanCode(np.frombuffer(lengths, np.uint8), block_tokens)

    def decode(rows: pa.StructArray) -> list[pa.Array]:
        n_tokens, checkpoints, payload = rows.flatten()
        blocks = checkpoints.flatten().to_numpy(), lengths_to_offsets(
            checkpoints.value_lengths()
        )
        ids = code.decode(
            EncodedSequences(*flat_bytes(payload), *blocks), n_tokens.to_numpy()
        )
        return [
            to_binary_array(ids.astype("<u4", copy=False), lengths_to_offsets(n_tokens))
        ]

    documents = spark.read.parquet(f"{input_path}/documents").filter(where)
    documents = lookup(
        documents, spark.read.parquet(f"{input_path}/shards"), ["shard"], "inner"
    )
    encoded_expr = "struct(n_tokens, checkpoints, payload)"
    documents = with_computed_columns(
        documents, decode, "token_ids binary", encoded_expr, _ENCODE_BATCH_BYTES
    )
    return documents.selectExpr(
        "doc_id", "first_token + offset AS start", "n_tokens", "token_ids"
    )


def _tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, dtype: np.dtype
) -> DataFrame:
    """Return each row's ``key``, ``n_tokens`` and ``ids`` (``dtype`` values packed as binary)."""
    encoder = load_shared_encoder(docs.sparkSession, tokenizer_path)

    def tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        ids_per_text = encoder.get()(texts).per_text()
        offsets = ids_per_text.offsets.to_numpy()
        ids = np.insert(
            ids_per_text.values.to_numpy().astype(dtype), offsets[1:], end_id
        )
        return np.diff(offsets) + 1, to_binary_array(
            ids, offsets + np.arange(len(offsets))
        )

    keyed_docs = docs.selectExpr(DOCUMENT_KEY, "text")
    schema = "n_tokens bigint, ids binary"
    return with_computed_columns(
        keyed_docs, tokenize, schema, batch_bytes=TOKEN_BATCH_BYTES
    ).drop("text")


def _count_token_ids(
    tokenized: DataFrame, vocab_size: int, dtype: np.dtype
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            np.add.at(counts, flat_bytes(batch["ids"])[0].view(dtype), 1)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    totals = aggregate(partial_counts, ["id"], "sum(count) AS count").toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"]
    return counts


def _compute_shard_bounds(tokenized: DataFrame, n_tokens: int) -> list[str]:
    """Return the JSON start key of each shard after the first, roughly balancing token counts.

    Spark's built-in range partitioning would encode the whole corpus again just to sample its keys.
    """
    parallelism = tokenized.sparkSession.sparkContext.defaultParallelism
    n_shards = max(-(-n_tokens // _SHARD_TOKENS), parallelism)
    sample_interval = max(n_tokens // (n_shards * _SAMPLES_PER_SHARD), 1)
    sample = tokenized.filter(f"pmod(xxhash64(key), {sample_interval}) < n_tokens")
    sample = sample.selectExpr("key", f"ntile({n_shards}) OVER (ORDER BY key) AS shard")
    start_keys = aggregate(sample, ["shard"], "to_json(min(key))").collect()
    return [key for _, key in sorted(start_keys)[1:]]


def _partition_by_bounds(encoded: DataFrame, bounds: list[str]) -> DataFrame:
    """Range-partition rows by binary search over ``bounds`` and sort each partition by key."""
    bounds_type = f"array<{encoded.schema['key'].dataType.simpleString()}>"
    bounds_expr = f"from_json({literal(f'[{', '.join(bounds)}]')}, '{bounds_type}')"
    shard_expr = f"""aggregate(sequence({len(bounds).bit_length()}, 0), 0, (at, bit) ->
        if(get({bounds_expr}, at + shiftleft(1, bit) - 1) <= key, at + shiftleft(1, bit), at))"""
    return encoded.repartitionById(
        len(bounds) + 1, expr(shard_expr)
    ).sortWithinPartitions("key")


def _encode_token_ids(
    tokenized: DataFrame, code: HuffmanCode, dtype: np.dtype
) -> DataFrame:
    def encode(ids: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        data, offsets = flat_bytes(ids)
        offsets = offsets // dtype.itemsize
        encoded = code.encode(data.view(dtype), offsets)
        checkpoints = to_list_array(encoded.checkpoints, encoded.block_offsets)
        return (
            np.diff(offsets),
            checkpoints,
            to_binary_array(encoded.data, encoded.data_offsets),
        )

    schema = "n_tokens bigint, checkpoints array<bigint>, payload binary"
    return with_computed_columns(
        tokenized, encode, schema, "ids", _ENCODE_BATCH_BYTES
    ).drop("ids")


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set ``offset`` to the total token count of the preceding rows in the partition."""
    running_total = 0
    for batch in batches:
        offsets = running_total + lengths_to_offsets(batch["n_tokens"])
        running_total = offsets[-1]
        yield batch.set_column(
            batch.schema.get_field_index("offset"), "offset", offsets[:-1]
        )
