"""Byte-level BPE encoding and decoding (Sennrich, Haddow and Birch, 2016; Radford et al., 2019).

Results match the tokenizers library without added special tokens, truncation or padding. The
library only handles pre-tokenization here; a ``PairIndex`` applies the merges to each partition's
distinct words, a few megabytes at a time. No shuffle is required.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chainfold.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    flat_bytes,
    to_list_array,
    lengths_to_offsets,
    with_computed_columns,
)
from chainfold.llm.pair_index import GAP, Merges, PairIndex
from chainfold.llm.pieces import (
    BYTE_TO_CHAR,
    TOKEN_BATCH_BYTES,
    PieceEncoder,
    get_split_rule,
)

_BYTE_OF_CHARACTER = {character: byte for byte, character in enumerate(BYTE_TO_CHAR)}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize the documents, adding ``token_ids`` and ``n_tokens`` columns.

    A special token string in the text is encoded as that token. Null text is treated as empty and
    yields no ids. Each row is encoded in full and independently: duplicate rows get the same
    result, and empty input returns no rows. When identical pairs overlap, the left merges first.
    """
    codec = _broadcast_codec(docs, tokenizer_path)

    def encode_batch(texts: pa.Array) -> tuple[pa.Array, ...]:
        ids = codec.get().encode(texts)
        return ids, ids.value_lengths()

    schema = "token_ids array<int>, n_tokens bigint"
    return with_computed_columns(
        docs, encode_batch, schema, batch_bytes=TOKEN_BATCH_BYTES
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` text column.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = _broadcast_codec(df, tokenizer_path)
    return with_computed_columns(
        df,
        lambda ids: [codec.get().decode(ids)],
        "decoded string",
        argument="coalesce(token_ids, array())",
    )


def round_trip(docs: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Apply ``encode`` and ``decode`` in a single pass.

    If ``packed`` is set, ``token_ids`` is a binary column of little-endian uint32 values.
    """
    codec = _broadcast_codec(docs, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> tuple[pa.Array, ...]:
        ids = codec.get().encode(texts)
        return (
            pack_ids(ids) if packed else ids,
            ids.value_lengths(),
            codec.get().decode(ids),
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint, decoded string"
    return with_computed_columns(
        docs, round_trip_batch, schema, batch_bytes=TOKEN_BATCH_BYTES
    )


def pack_ids(ids: pa.ListArray) -> pa.Array:
    """Serialize each list of token ids as little-endian uint32 values."""
    return to_binary_array(
        ids.flatten().to_numpy().astype("<u4"), lengths_to_offsets(ids.value_lengths())
    )


class BpeCodec:
    """Encoder and decoder built from a tokenizers file. Only plain byte-level BPE is supported."""

    def __init__(self, source: bytes):
        config = json.loads(source)
        model = config["model"]
        tokenizer = Tokenizer.from_buffer(source)
        added_tokens = tokenizer.get_added_tokens_decoder()
        if (
            model.get("type") != "BPE"
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or tokenizer.normalizer is not None
            or not isinstance(tokenizer.pre_tokenizer, ByteLevel)
            or any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens.values()
            )
        ):
            raise ValueError("the tokenizer is not a plain byte-level BPE")
        self._splitter = tokenizer.pre_tokenizer
        self._pieces = PieceEncoder(get_split_rule(tokenizer), self._encode_pieces)

        vocabulary = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_rules = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        self._merges = Merges(np.array(merge_rules, np.int32).reshape(-1, 3))
        # Indexed by code point. Space is not in the byte-level alphabet, so it delimits words.
        self._symbol_of = np.array(
            [vocabulary.get(chr(code_point), GAP) for code_point in range(512)]
        )
        self._symbol_of[ord(" ")] = GAP

        self._added_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_bytes = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(_BYTE_OF_CHARACTER).encode(
                    "latin-1"
                )
        # Include a trailing empty entry for out-of-vocabulary ids.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._pieces(texts).per_text()

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids into text."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids
        )
        data, offsets = flat_bytes(self._spellings.take(flat_ids))
        texts = to_binary_array(
            data, offsets[lengths_to_offsets(ids.value_lengths())]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        pre_tokenize = self._splitter.pre_tokenize_str
        segments = [" "]
        offsets = [1]
        added_ids_by_position = {}
        position = 1
        for piece in pieces.to_pylist():
            for i, part in enumerate(self._added.split(piece)):
                if i % 2:
                    added_ids_by_position[position] = self._added_ids[part]
                    words = " "
                else:
                    words = " ".join([word for word, _ in pre_tokenize(part)])
                segments.append(f"{words} ")
                position += len(words) + 1
            offsets.append(position)
        symbols = self._symbol_of[
            np.frombuffer("".join(segments).encode("utf-16-le"), "<u2")
        ]
        symbols[[*added_ids_by_position]] = [*added_ids_by_position.values()]
        symbols = PairIndex(self._merges, symbols).merge_all()
        return to_list_array(
            symbols[symbols != GAP], lengths_to_offsets(symbols != GAP)[offsets]
        )


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> WorkerSingleton[BpeCodec]:
    return WorkerSingleton(df.sparkSession, BpeCodec, Path(tokenizer_path).read_bytes())
