"""Tokenize texts by splitting at guaranteed token boundaries and caching each piece's encoding."""

import os
import string
import sys
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chainfold.llm.batches import (
    WorkerSingleton,
    split_by_size,
    to_binary_array,
    flat_bytes,
    to_list_array,
    lengths_to_offsets,
)

# Tokenizer batches are larger than other batches because each one scans the entire piece cache.
TOKEN_BATCH_BYTES = 2**22

# Size limits for each worker's cache of pieces and ids, and for the input to one encode call.
MEMORY_BYTES = 12 * 2**20
_ENCODE_CALL_BYTES = 2**16

# Longer pieces are assumed not to be words and are split further if the tokenizer allows it.
LONG_PIECE_BYTES = 256

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_TO_CHAR = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]

_PUNCTUATION = '.,;:!?)"#$%&*'
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Maps the UTF-8 bytes of a batch of texts to a mask of the bytes before which a split is safe.
SplitRule = Callable[[np.ndarray], np.ndarray]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def get_vocabulary_size(path: str) -> int:
    """Return the tokenizer's maximum token id plus one."""
    if Path(path).suffix == ".model":
        return SentencePieceProcessor(model_file=path).vocab_size()
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


@dataclass(frozen=True)
class EncodedPieces:
    """Dictionary-encoded tokens for a batch of texts.

    ``ids`` holds the token ids of each distinct piece, ``order`` indexes into ``ids`` for each
    piece in the batch, and ``bounds`` holds each text's offsets into ``order``.
    """

    ids: pa.ListArray
    order: np.ndarray
    bounds: np.ndarray

    def offsets(self) -> np.ndarray:
        """Return the starting token offset of each text, followed by the total token count."""
        return lengths_to_offsets(np.diff(self.ids.offsets).take(self.order))[
            self.bounds
        ]

    def per_text(self) -> pa.ListArray:
        """Return the token ids of each text."""
        return to_list_array(self.ids.take(self.order).values, self.offsets())


class PieceEncoder:
    """Splits texts with ``split_rule`` and calls ``encode`` only on pieces that are not cached.

    Words repeat often enough that caching saves most of the work. With ``leading_space``, a space
    is prepended to each non-empty text. Long pieces are split further with ``long_piece_rule``.
    """

    def __init__(
        self,
        split_rule: SplitRule,
        encode: Callable[[pa.StringArray], pa.ListArray],
        leading_space: bool = False,
        long_piece_rule: SplitRule | None = None,
    ):
        self.cuts = split_rule
        self._encode = encode
        self._leading_space = leading_space
        self._inner_cuts = long_piece_rule
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._uses = np.zeros(0)

    def __call__(self, texts: pa.Array) -> EncodedPieces:
        data, offsets = flat_bytes(texts)
        if self._leading_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.append(self.cuts(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        if (
            self._inner_cuts
            and (too_long := np.diff(boundaries) > LONG_PIECE_BYTES).any()
        ):
            is_boundary[:-1] |= np.repeat(
                too_long, np.diff(boundaries)
            ) & self._inner_cuts(data)
            boundaries = np.flatnonzero(is_boundary)

        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode(dict_encoded.dictionary[n_cached:].cast("string"))]
        )
        piece_indices = dict_encoded.indices[n_cached:].to_numpy()
        self._remember(
            dict_encoded.dictionary, ids, np.bincount(piece_indices, minlength=len(ids))
        )
        return EncodedPieces(ids, piece_indices, np.searchsorted(boundaries, offsets))

    def _remember(
        self, pieces: pa.Array, ids: pa.ListArray, frequencies: np.ndarray
    ) -> None:
        """Cache the most frequently used pieces within the size limit, slowly decaying old counts."""
        frequencies = frequencies + np.pad(
            0.99 * self._uses, (0, len(frequencies) - len(self._uses))
        )
        if pieces.nbytes + ids.nbytes > MEMORY_BYTES:
            sizes = np.diff(flat_bytes(pieces)[1]) + 4 * np.diff(ids.offsets) + 8
            ranked = np.argsort(-frequencies, kind="stable")
            retained = ranked[np.cumsum(sizes[ranked]) <= MEMORY_BYTES]
            pieces = pieces.take(retained)
            ids = ids.take(retained)
            frequencies = frequencies[retained]
        self._pieces, self._ids, self._uses = pieces, ids, frequencies


def load_shared_encoder(
    spark: SparkSession, path: str
) -> WorkerSingleton[PieceEncoder]:
    """Load an encoder from a Hugging Face tokenizers ``.json`` or SentencePiece ``.model`` file.

    It produces the same ids as the library does for the full text, without added special tokens,
    truncation or padding. The file is read on the driver and broadcast. Texts are split only for
    tokenizer types where splitting is known not to affect the output.
    """
    builders = {".json": tokenizers_encoder, ".model": sentencepiece_encoder}
    if Path(path).suffix not in builders:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    return WorkerSingleton(spark, builders[Path(path).suffix], Path(path).read_bytes())


def tokenizers_encoder(source: bytes) -> PieceEncoder:
    """Build an encoder from the contents of a Hugging Face tokenizers file."""
    tokenizer = Tokenizer.from_buffer(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    split_rule = get_split_rule(tokenizer)
    tokenize_word = tokenizer.model.tokenize

    # Plain words need no pre-tokenization, so pass them directly to the model.
    def encode(piece: str) -> list[int]:
        if split_rule is _split_between_words and _is_plain_word(piece):
            byte_level_word = piece.encode().decode("latin-1").translate(BYTE_TO_CHAR)
            return [token.id for token in tokenize_word(byte_level_word)]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return PieceEncoder(
        split_rule, _make_batched_encoder(lambda pieces: [*map(encode, pieces)])
    )


def sentencepiece_encoder(source: bytes) -> PieceEncoder:
    """Build an encoder from the contents of a SentencePiece model file."""
    model = SentencePieceProcessor(model_proto=source, num_threads=1)
    if not _words_are_independent(model):
        return PieceEncoder(_no_split, _make_batched_encoder(model.encode))
    space_ids = [model.piece_to_id(SPACE_MARK)]

    # SentencePiece's dummy prefix replaces a piece's leading space. If the piece starts mid-word,
    # the prefix becomes a separate token, which is dropped.
    def encode(pieces: list[str]) -> list[list[int]]:
        encoded = zip(
            pieces, model.encode([piece.removeprefix(" ") for piece in pieces])
        )
        return [
            (ids or space_ids) if piece[0] == " " else ids[1:] for piece, ids in encoded
        ]

    return PieceEncoder(
        _split_before_spaces,
        _make_batched_encoder(encode),
        True,
        _build_token_start_rule(model),
    )


def _build_token_start_rule(model: SentencePieceProcessor) -> SplitRule | None:
    """Build a rule that splits before characters that only start tokens (newlines, ideographs).

    Return None without byte fallback, because a run of unknown characters is then a single token.
    """
    ids = list(range(model.vocab_size()))
    if not any(model.is_byte(ids)):
        return None
    non_initial_chars = {
        SPACE_MARK,
        " ",
        *"".join(token[1:] for token in model.id_to_piece(ids)),
    }
    always_starts_token = np.ones(sys.maxunicode + 1, bool)
    always_starts_token[[*map(ord, non_initial_chars)]] = False

    def find_boundaries(data: np.ndarray) -> np.ndarray:
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_start = data >> 6 != 0b10
        is_start[np.flatnonzero(is_start)] = always_starts_token[code_points]
        return is_start

    return find_boundaries


def get_split_rule(tokenizer: Tokenizer) -> SplitRule:
    """Return a rule for splitting text without changing its tokenization."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_splittable = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(token.content.isalpha() for token in added_tokens)
        and not any(
            {*token.content} & {*string.whitespace, *_PUNCTUATION}
            for token in added_tokens
        )
    )
    return _split_between_words if is_splittable else _no_split


def _words_are_independent(model: SentencePieceProcessor) -> bool:
    """Check that normalization only escapes spaces and prepends one, and no token spans words."""
    probe = f"  a  {''.join(map(chr, range(1, 0xD800)))} "
    tokens = model.id_to_piece(list(range(model.vocab_size())))
    return model.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK) and not any(
        SPACE_MARK in token.lstrip(SPACE_MARK) for token in tokens
    )


def _make_batched_encoder(
    encode: Callable[[list[str]], list[list[int]]],
) -> Callable[[pa.Array], pa.ListArray]:
    def encode_batch(pieces: pa.Array) -> pa.ListArray:
        encoded = encode(pieces.to_numpy(zero_copy_only=False).tolist())
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return to_list_array(ids, lengths_to_offsets([*map(len, encoded)]))

    def encode_all(pieces: pa.Array) -> pa.ListArray:
        batch_ranges = split_by_size(np.diff(flat_bytes(pieces)[1]), _ENCODE_CALL_BYTES)
        return pa.concat_arrays(
            [
                pa.array([], TOKEN_IDS_TYPE),
                *(encode_batch(pieces[start:end]) for start, end in batch_ranges),
            ]
        )

    return encode_all


def _is_plain_word(piece: str) -> bool:
    """Check for an optional space followed by letters in scripts stable across Unicode versions."""
    return piece.removeprefix(" ").isalpha() and (
        piece.isascii() or max(piece) < "\u0500"
    )


def _no_split(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data), bool)


def _split_before_spaces(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) & _after(_ends_non_space_char(data))


def _split_between_words(data: np.ndarray) -> np.ndarray:
    """Flag positions where the byte-level pre-tokenizer always splits, regardless of context.

    These are at the start of whitespace, after a single newline between visible characters, and
    between a Latin letter and punctuation.
    """
    follows_visible = _after(_ends_non_space_char(data))
    is_line_end = (data == ord("\n")) & follows_visible
    is_punctuation = np.logical_or.reduce(
        [data == byte for byte in _PUNCTUATION.encode()]
    )
    # Uppercase and lowercase differ by one bit. Exclude C3 B7 (the division sign), a non-letter.
    lowercased = data | 0x20
    ends_letter = _in_range(lowercased, ord("a"), ord("z")) | _after(data == 0xC3) & (
        lowercased != 0xB7
    )
    return (
        (data == ord(" ")) & follows_visible
        | is_line_end
        | _after(is_line_end) & _in_range(data, ord("!"), ord("~"))
        | is_punctuation & _after(ends_letter)
    )


def _ends_non_space_char(data: np.ndarray) -> np.ndarray:
    """Flag bytes that cannot be the last byte of a whitespace character or ``SPACE_MARK``.

    Outside ASCII, all such characters have a UTF-8 lead byte of C2 or E1 to E3.
    """
    return (data > ord(" ")) & ~_after(
        (data == 0xC2) | _after(_in_range(data, 0xE1, 0xE3))
    )


def _in_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data >= low) & (data <= high)


def _after(mask: np.ndarray) -> np.ndarray:
    return np.append(False, mask)[:-1]
