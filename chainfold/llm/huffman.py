"""Vectorized canonical, length-limited Huffman coding of token ids."""

from typing import NamedTuple

import numpy as np

from chainfold.llm.batches import lengths_to_offsets

# A code plus a bit offset of up to 7 must fit in 32 bits.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute each id's optimal code length, limited to ``max_bits``. Unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). When counts are tied, the lower
    id never gets a shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    packages = np.zeros(0, np.int64)
    leaf_masks = []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(used_ids))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class EncodedSequences(NamedTuple):
    """Bit-packed sequences of token ids.

    ``data_offsets`` delimits each sequence's slice of ``data``, and ``block_offsets`` delimits its
    slice of ``checkpoints``. A checkpoint is the bit offset of a block within its sequence.
    """

    data: np.ndarray
    data_offsets: np.ndarray
    checkpoints: np.ndarray
    block_offsets: np.ndarray


class HuffmanCode:
    """Canonical Huffman code for the given code lengths, ordered by length and then by id."""

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self._lengths = lengths
        self._block_tokens = block_tokens
        self._bits = int(lengths.max(initial=1))
        ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        spans = 1 << self._bits - lengths[ids].astype(np.int64)
        # Store each code left-aligned in a 64-bit integer.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[ids] = lengths_to_offsets(spans)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._bits)
        # Decoding table: maps each ``_bits``-bit pattern to the id whose code is its prefix.
        self._table = np.zeros(2**self._bits, np.uint32)
        self._table[: spans.sum()] = np.repeat(ids, spans)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedSequences:
        """Encode and byte-align the sequences delimited by ``offsets``, which must be non-empty."""
        bit_widths = self._lengths.take(ids)
        if not bit_widths.all():
            raise ValueError("an id has no code")
        padding = -np.add.reduceat(bit_widths, offsets[:-1], dtype=np.uint8) % 8
        bit_widths[offsets[1:] - 1] += padding
        bit_offsets = lengths_to_offsets(bit_widths)

        # Sum the codes that start in the same 32-bit word; any overflow spills into the next word.
        shifted_codes = self._codes.take(ids) >> (bit_offsets[:-1] & 31).view(np.uint64)
        word_indices = bit_offsets[:-1] >> 5
        sums = np.add.reduceat(
            shifted_codes,
            np.flatnonzero(np.append(True, word_indices[1:] != word_indices[:-1])),
        )
        words = np.zeros(len(sums) + 1, np.uint32)
        words[:-1] = sums >> np.uint64(32)
        words[1:] |= sums.astype(np.uint32)

        seq_indices, block_starts, block_offsets = self._blocks(np.diff(offsets))
        checkpoints = (
            bit_offsets[offsets[seq_indices] + block_starts]
            - bit_offsets[offsets[seq_indices]]
        )
        data = words.astype(">u4").view(np.uint8)
        return EncodedSequences(
            data, bit_offsets[offsets] // 8, checkpoints, block_offsets
        )

    def decode(self, encoded: EncodedSequences, seq_lengths: np.ndarray) -> np.ndarray:
        """Decode sequences of the given lengths, reading one id from every block per step."""
        seq_indices, block_starts, _ = self._blocks(seq_lengths)
        bit_offsets = 8 * encoded.data_offsets[seq_indices] + encoded.checkpoints
        block_sizes = np.minimum(
            seq_lengths[seq_indices] - block_starts, self._block_tokens
        )
        padded = np.append(encoded.data, np.zeros(4, np.uint8))
        words = np.ndarray(len(encoded.data) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )

        # Short blocks read past their end; the extra ids are masked out afterwards.
        decoded = np.empty((block_sizes.max(initial=0), len(bit_offsets)), np.uint32)
        for ids in decoded:
            lookahead = words.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            ids[:] = self._table.take(lookahead >> 32 - self._bits)
            bit_offsets += self._lengths.take(ids)
        return decoded.T[np.arange(len(decoded)) < block_sizes[:, None]]

    def _blocks(
        self, seq_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's sequence index and token offset, and each sequence's block offset."""
        block_counts = -(-seq_lengths // self._block_tokens)
        offsets = lengths_to_offsets(block_counts)
        seq_indices = np.repeat(np.arange(len(seq_lengths)), block_counts)
        return (
            seq_indices,
            (np.arange(len(seq_indices)) - offsets[seq_indices]) * self._block_tokens,
            offsets,
        )
