"""Out-of-core document frequency counting for token pairs, using sorted, compressed spill runs.

A pair packs two token ids into one integer, so pairs sort by first id and then by second. A record
stores how often a pair occurs in a document. Records are spilled in runs, one per radix (the low
bits of the first id). Each run has two Zstandard frames: ``tally`` holds its distinct pairs and
their record counts, and ``postings`` holds those records in the same order.

Counting merges only the tallies, so even a pair that occurs in every document takes one entry per
run. Tally size is bounded by the two vocabularies, regardless of corpus size.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from zstandard import ZstdCompressor, ZstdDecompressor

ID_BITS = 20
DOCUMENT_BITS = 63 - 2 * ID_BITS

# Number of entries buffered per tally during a merge.
_BLOCK_ENTRIES = 4096
_ENTRY_DTYPE = np.dtype(("<i8", 2))


class Records(NamedTuple):
    """Parallel arrays of keys and weights. Each key packs a token pair and a document index."""

    keys: np.ndarray
    weights: np.ndarray


class SpillRun(NamedTuple):
    """Compressed records for one radix partition of a spill."""

    radix: int
    tally: bytes
    postings: bytes


def build_records(
    first_ids: np.ndarray,
    second_ids: np.ndarray,
    doc_indices: np.ndarray,
    weights: np.ndarray,
) -> Records:
    """Sum the weights by token pair and document, and return the records sorted by key."""
    keys = (first_ids << ID_BITS | second_ids) << DOCUMENT_BITS | doc_indices
    order = np.argsort(keys)
    keys = keys[order]
    starts = _starts(keys)
    return Records(keys[starts], np.add.reduceat(weights[order], starts))


def spill(buffered_records: Sequence[Records], radix_bits: int) -> Iterator[SpillRun]:
    """Partition records from distinct documents by radix, then sort and compress each partition."""
    keys, weights = map(np.concatenate, zip(*buffered_records))
    radixes = (keys >> ID_BITS + DOCUMENT_BITS & 2**radix_bits - 1).astype(np.uint16)
    partitions = np.split(
        np.argsort(radixes, kind="stable"), np.cumsum(np.bincount(radixes))
    )
    for radix, indices in enumerate(partitions):
        if len(indices):
            indices = indices[np.argsort(keys[indices], kind="stable")]
            pairs = keys[indices] >> DOCUMENT_BITS
            doc_indices = keys[indices] & 2**DOCUMENT_BITS - 1
            starts = _starts(pairs)
            pair_counts = np.column_stack(
                [pairs[starts], np.diff(starts, append=len(pairs))]
            )
            yield SpillRun(
                radix,
                _pack_pair_counts([pair_counts]),
                _pack_postings(doc_indices, weights[indices]),
            )


def merge_pair_counts(tallies: Iterable[bytes]) -> bytes:
    """Combine sorted tallies with a k-way heap merge, summing the counts for each pair."""

    def iter_entries(tally: bytes) -> Iterator[list[int]]:
        for block in _iter_count_blocks(tally):
            yield from block.tolist()

    grouped = groupby(heapq.merge(*map(iter_entries, tallies)), itemgetter(0))
    pair_counts = (
        (pair, sum(count for _, count in entries)) for pair, entries in grouped
    )
    return _pack_pair_counts(map(np.array, batched(pair_counts, _BLOCK_ENTRIES)))


class PairCounts:
    """Final pair counts for one radix partition.

    Pairs with the same first id are contiguous, and ``is_best`` marks the most frequent of them.
    """

    def __init__(self, tally: bytes):
        self.pairs, self.counts = np.concatenate([*_iter_count_blocks(tally)]).T.copy()
        starts = _starts(self.pairs >> ID_BITS)
        max_counts = np.maximum.reduceat(self.counts, starts)
        self.is_best = self.counts == np.repeat(
            max_counts, np.diff(starts, append=len(self.pairs))
        )

    def contributions(self, tally: bytes, postings: bytes) -> np.ndarray:
        """Aggregate a run's postings by document.

        The result has three rows: document indices, total weights of ``is_best`` pairs, and
        weighted sums of pair counts.
        """
        pairs, lengths = np.concatenate([*_iter_count_blocks(tally)]).T
        pair_indices = np.repeat(np.searchsorted(self.pairs, pairs), lengths)
        doc_indices, weights = _unpack_postings(postings)
        best_weights, weighted_counts = np.zeros((2, doc_indices.max() + 1), np.int64)
        np.add.at(best_weights, doc_indices, weights * self.is_best[pair_indices])
        np.add.at(weighted_counts, doc_indices, weights * self.counts[pair_indices])
        present_docs = np.flatnonzero(weighted_counts)
        return np.stack(
            [present_docs, best_weights[present_docs], weighted_counts[present_docs]]
        )


def _starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each group of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _pack_pair_counts(blocks: Iterable[np.ndarray]) -> bytes:
    """Compress blocks of (pair, count) rows, delta-encoding the pairs."""
    compressor = ZstdCompressor().compressobj()
    chunks = []
    last_pair = 0
    for block in blocks:
        encoded = np.column_stack(
            [np.diff(block[:, 0], prepend=last_pair), block[:, 1]]
        )
        chunks.append(compressor.compress(encoded.astype("<i8").tobytes()))
        last_pair = block[-1, 0]
    return b"".join([*chunks, compressor.flush()])


def _iter_count_blocks(tally: bytes) -> Iterator[np.ndarray]:
    reader = ZstdDecompressor().stream_reader(tally)
    last_pair = 0
    while chunk := reader.read(_BLOCK_ENTRIES * _ENTRY_DTYPE.itemsize):
        deltas, counts = np.frombuffer(chunk, _ENTRY_DTYPE).T
        pairs = last_pair + np.cumsum(deltas)
        last_pair = pairs[-1]
        yield np.column_stack([pairs, counts])


def _pack_postings(doc_indices: np.ndarray, weights: np.ndarray) -> bytes:
    """Compress postings, delta-encoding the document indices.

    Values are split into byte planes first, since nearly all high-order bytes are zero.
    """
    deltas = np.diff(doc_indices, prepend=0) & 2**DOCUMENT_BITS - 1
    values = np.concatenate([deltas, weights]).astype("<i8")
    return ZstdCompressor(level=1).compress(
        values.view(np.uint8).reshape(-1, 8).T.tobytes()
    )


def _unpack_postings(postings: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(
        ZstdDecompressor().decompress(postings), np.uint8
    ).reshape(8, -1)
    deltas, weights = byte_planes.T.copy().view("<i8").reshape(2, -1)
    return np.cumsum(deltas) & 2**DOCUMENT_BITS - 1, weights
