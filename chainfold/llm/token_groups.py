"""Align the output of two tokenizers into token groups that cover the same byte spans."""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from chainfold.llm.batches import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from chainfold.llm.pieces import (
    BYTE_TO_CHAR,
    SPACE_MARK,
    sentencepiece_encoder,
    tokenizers_encoder,
)
from chainfold.llm.spill_runs import ID_BITS, Records, build_records

# A tokenizer file's suffix and content.
TokenizerSource = tuple[str, bytes]

_CHAR_TO_BYTE = {character: byte for byte, character in enumerate(BYTE_TO_CHAR)}


def read_source(path: str) -> TokenizerSource:
    """Read a byte-level tokenizer's ``.json`` file or a SentencePiece ``.model`` file."""
    if Path(path).suffix not in (".json", ".model"):
        raise ValueError(f"{path} is neither a .json nor a .model file")
    return Path(path).suffix, Path(path).read_bytes()


class AlignmentTokenizer:
    """A tokenizer for space-prefixed text that treats special tokens as plain text."""

    def __init__(self, source: TokenizerSource):
        suffix, content = source
        self._adds_space = suffix == ".model"
        if self._adds_space:
            self.encoder = sentencepiece_encoder(content)
            vocab_bytes = _sentencepiece_vocab_bytes(content)
        else:
            config = json.loads(content)
            non_special_tokens = [
                token for token in config["added_tokens"] if not token["special"]
            ]
            config["added_tokens"] = non_special_tokens
            self.encoder = tokenizers_encoder(json.dumps(config).encode())
            vocab_bytes = _byte_level_vocab_bytes(config)
        self.spellings = pa.array(vocab_bytes, pa.binary())
        self.lengths = np.diff(flat_bytes(self.spellings)[1])

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for binary words, each a space followed by at least one character."""
        texts = pc.binary_slice(words, 1, 2**31) if self._adds_space else words
        return self.encoder(texts).per_text()

    def spells(self, ids: pa.ListArray, words: pa.Array) -> np.ndarray:
        """Return a mask of the words whose tokens decode back to the original bytes."""
        data, offsets = flat_bytes(self.spellings.take(ids.flatten()))
        return np.asarray(pc.equal(to_binary_array(data, offsets[ids.offsets]), words))


@dataclass(frozen=True)
class AlignmentResult:
    """Per-text named counts (``sizes``) and ``groups``, plus the batch's links as ``records``."""

    sizes: dict[str, np.ndarray]
    groups: pa.StringArray
    records: Records


class Aligner:
    """Aligns batches of texts.

    Texts are split into words at positions that are always token boundaries for both tokenizers.
    No group crosses such a boundary, so each distinct word in a batch is encoded, grouped, linked
    and serialized only once.
    """

    def __init__(self, sources: tuple[TokenizerSource, TokenizerSource]):
        self._sides = [*map(AlignmentTokenizer, sources)]
        self._n_ids = max(len(tokenizer.lengths) for tokenizer in self._sides)
        if self._n_ids > 2**ID_BITS:
            raise ValueError(f"a vocabulary can have at most {2**ID_BITS} entries")
        self._labels = pa.array(
            [
                f"{token_id}{delimiter}"
                for delimiter in ",|;"
                for token_id in range(self._n_ids)
            ]
        )

    def __call__(self, texts: pa.Array, document_offset: int = 0) -> AlignmentResult:
        words, word_indices, text_indices = self._words(texts)
        ids = [tokenizer.encode(words) for tokenizer in self._sides]
        is_lossless = np.logical_and(
            *(
                tokenizer.spells(token_ids, words)
                for tokenizer, token_ids in zip(self._sides, ids)
            )
        )
        in_valid_text = ~np.isin(text_indices, text_indices[~is_lossless[word_indices]])
        word_indices, text_indices = (np.cumsum(is_lossless) - 1)[
            word_indices[in_valid_text]
        ], text_indices[in_valid_text]
        text_bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        word_groups = _TokenGroups(
            [token_ids.filter(is_lossless) for token_ids in ids], self._sides
        )

        sizes = {
            name: np.diff(lengths_to_offsets(word_sizes[word_indices])[text_bounds])
            for name, word_sizes in word_groups.sizes()
        }
        data, offsets = flat_bytes(
            word_groups.written(self._labels, self._n_ids).take(word_indices)
        )
        groups = pc.ascii_rtrim(
            to_binary_array(data, offsets[text_bounds]).view(pa.string()), ";"
        )

        a_ids, b_ids, weights, link_bounds = word_groups.links()
        pair_keys, pair_counts = np.unique(
            word_indices * len(texts) + text_indices, return_counts=True
        )
        pair_words, pair_texts = np.divmod(pair_keys, len(texts))
        link_counts = np.diff(link_bounds)[pair_words]
        link_indices = concat_ranges(link_bounds[pair_words], link_counts)
        pair_indices = lengths_to_parent_indices(link_counts)
        documents = document_offset + pair_texts[pair_indices]
        weights = weights[link_indices] * pair_counts[pair_indices]
        return AlignmentResult(
            sizes,
            groups,
            build_records(a_ids[link_indices], b_ids[link_indices], documents, weights),
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct space-prefixed words, and each occurrence's word and text index."""
        data, offsets = flat_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_shared_boundary = np.logical_and(
            *(tokenizer.encoder.cuts(data) for tokenizer in self._sides)
        )
        is_word_boundary = np.append(is_shared_boundary & (data == ord(" ")), True)
        is_word_boundary[offsets[1:][is_nonempty] - 1] = False
        is_word_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_word_boundary)
        encoded = to_binary_array(data, word_offsets).dictionary_encode()
        text_indices = lengths_to_parent_indices(
            np.diff(np.searchsorted(word_offsets, offsets))
        )
        return encoded.dictionary, encoded.indices.to_numpy(), text_indices


class _TokenGroups:
    """Two tokenizations of the same words, split into groups at their shared token boundaries."""

    def __init__(self, ids: list[pa.ListArray], tokenizers: list[AlignmentTokenizer]):
        self._ids = [token_ids.flatten().to_numpy() for token_ids in ids]
        byte_offsets = [
            lengths_to_offsets(tokenizer.lengths[token_ids])
            for tokenizer, token_ids in zip(tokenizers, self._ids)
        ]
        # Compute each group's token offset per tokenizer, and each word's group offset.
        _, *self._before = np.intersect1d(
            *byte_offsets, assume_unique=True, return_indices=True
        )
        self._word_bounds = np.searchsorted(
            self._before[0], lengths_to_offsets(ids[0].value_lengths())
        )
        self._group_of = [
            lengths_to_parent_indices(np.diff(token_offsets))
            for token_offsets in self._before
        ]

    def sizes(self) -> list[tuple[str, np.ndarray]]:
        """Return the token, group and link counts for each word."""
        a_offsets, b_offsets = self._before
        cumulative_counts = {
            "n_a": a_offsets,
            "n_b": b_offsets,
            "n_groups": np.arange(len(a_offsets)),
            "n_links": lengths_to_offsets(np.diff(a_offsets) * np.diff(b_offsets)),
        }
        return [
            (name, np.diff(total[self._word_bounds]))
            for name, total in cumulative_counts.items()
        ]

    def written(self, labels: pa.StringArray, vocab_size: int) -> pa.Array:
        """Serialize each word's groups. ``labels`` has every id suffixed with ``,``, ``|`` and ``;``."""
        (a_offsets, b_offsets), (a_groups, b_groups) = self._before, self._group_of
        label_indices = np.empty(a_offsets[-1] + b_offsets[-1], np.int32)
        label_indices[np.arange(a_offsets[-1]) + b_offsets[a_groups]] = self._ids[0]
        label_indices[np.arange(b_offsets[-1]) + a_offsets[b_groups + 1]] = self._ids[1]
        label_indices[a_offsets[1:] + b_offsets[:-1] - 1] += vocab_size
        label_indices[a_offsets[1:] + b_offsets[1:] - 1] += 2 * vocab_size
        data, offsets = flat_bytes(labels.take(label_indices))
        return to_binary_array(
            data, offsets[(a_offsets + b_offsets)[self._word_bounds]]
        )

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return both ids and the link count of each group's token pairs, plus per-word offsets.

        Ids are deduplicated within each group before pairing, so a long run of one character
        produces only a few pairs.
        """
        (a_keys, a_counts), (b_keys, b_counts) = (
            np.unique(group_indices << ID_BITS | ids, return_counts=True)
            for group_indices, ids in zip(self._group_of, self._ids)
        )
        a_groups = a_keys >> ID_BITS
        b_bounds = lengths_to_offsets(np.bincount(b_keys >> ID_BITS))
        pair_counts = np.diff(b_bounds)[a_groups]
        left = lengths_to_parent_indices(pair_counts)
        right = concat_ranges(b_bounds[a_groups], pair_counts)
        bounds = lengths_to_offsets(pair_counts)[
            np.searchsorted(a_groups, self._word_bounds)
        ]
        mask = 2**ID_BITS - 1
        return (
            a_keys[left] & mask,
            b_keys[right] & mask,
            a_counts[left] * b_counts[right],
            bounds,
        )


def _byte_level_vocab_bytes(config: dict) -> list[bytes]:
    bytes_by_id = {
        token_id: entry.translate(_CHAR_TO_BYTE).encode("latin-1", "replace")
        for entry, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def _sentencepiece_vocab_bytes(content: bytes) -> list[bytes]:
    model = SentencePieceProcessor(model_proto=content)
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(
            model.id_to_piece([*range(model.vocab_size())])
        )
    ]
