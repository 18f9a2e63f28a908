"""Word shingle sets, bottom-k sketches, and pairwise overlap counts for small groups of either."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from chainfold.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

_HASH_BATCH_SIZE = 2**16
_MATRIX_CELLS = 2**21

# A posting list is long if it contains more than 1 / _LONG_POSTING_LIST_SIZE of all sets.
_LONG_POSTING_LIST_SIZE = 32


def build_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[list[np.ndarray], pa.Array]:
    """Return each text's distinct shingles as dictionary indices, plus the shared dictionary."""
    # Trim first to create a new array: ascii_lower misreads sliced large_string arrays.
    normalised = pc.ascii_lower(pc.ascii_trim_whitespace(texts.cast(pa.large_string())))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(normalised, ""), None, normalised)
    )
    n_words = word_lists.value_lengths().fill_null(0).to_numpy()
    offsets, n_shingles = lengths_to_offsets(n_words), np.maximum(
        n_words - width + 1, n_words > 0
    )
    starts = concat_ranges(offsets[:-1], n_shingles)
    text_indices = lengths_to_parent_indices(n_shingles)
    words = word_lists.flatten()
    ends = offsets[text_indices + 1]
    parts = [
        words.take(pa.array(starts + n, mask=starts + n >= ends)) for n in range(width)
    ]
    separator = pa.scalar(" ", pa.large_string())
    encoded = pc.binary_join_element_wise(
        *parts, separator, null_handling="skip"
    ).dictionary_encode()

    keys = np.sort(text_indices << 32 | encoded.indices.to_numpy())
    keys = keys[np.diff(keys, prepend=-1) > 0]
    offsets, keys = (
        np.searchsorted(keys, np.arange(len(texts) + 1) << 32),
        keys & 2**32 - 1,
    )
    return [keys[start:end] for start, end in pairwise(offsets)], encoded.dictionary


def bottom_sketches(
    texts: pa.Array, width: int, size: int
) -> tuple[list[int], list[np.ndarray]]:
    """Return each text's distinct shingle count and its ``size`` smallest hashes, sorted."""
    sets, shingles = build_shingle_sets(texts, width)
    shingles, hashes = shingles.view(pa.large_binary()), np.empty(
        len(shingles), np.uint64
    )
    for start in range(0, len(shingles), _HASH_BATCH_SIZE):
        batch = shingles.slice(start, _HASH_BATCH_SIZE).to_numpy(zero_copy_only=False)
        hashes[start : start + len(batch)] = np.fromiter(
            map(xxh3_64_intdigest, batch), np.uint64
        )
    hashes = hashes.view(np.int64)
    return [*map(len, sets)], [
        np.sort(hashes[shingle_ids])[:size] for shingle_ids in sets
    ]


def count_pairwise_overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute an upper triangular matrix of set intersection sizes using an inverted index.

    Pairs in short posting lists are enumerated directly. Long lists, typical of large groups of
    near-duplicates, become columns of an incidence matrix, which is multiplied by its transpose to
    count all their pairs at once.
    """
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    set_ids = lengths_to_parent_indices(np.array([*map(len, sets)]))[order]
    lengths = np.unique(values, return_counts=True)[1]
    starts = lengths_to_offsets(lengths)[:-1]
    is_long = lengths > max(len(sets) // _LONG_POSTING_LIST_SIZE, 1)
    overlaps = np.zeros((len(sets), len(sets)), np.int32)

    indices = concat_ranges(starts[~is_long], lengths[~is_long])
    ends = np.repeat(starts + lengths, lengths)
    step = 1
    while len(indices := indices[indices + step < ends[indices]]):
        np.add.at(
            overlaps.ravel(),
            set_ids[indices] * len(sets) + set_ids[indices + step],
            np.int32(1),
        )
        step += 1

    long_lists = np.flatnonzero(is_long)
    batch_size = _MATRIX_CELLS // len(sets)
    for batch in (
        long_lists[i : i + batch_size] for i in range(0, len(long_lists), batch_size)
    ):
        matrix = np.zeros((len(sets), len(batch)), np.float32)
        matrix[
            set_ids[concat_ranges(starts[batch], lengths[batch])],
            lengths_to_parent_indices(lengths[batch]),
        ] = 1
        overlaps += np.triu(matrix @ matrix.T, 1).astype(np.int32)
    return overlaps


def compare_union_sketches(
    sketches: Sequence[np.ndarray], is_complete: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size and union sketch size for each pair of sketches ``i < j``.

    The union sketch contains all values of both sketches up to the lower truncation point. It is a
    uniform sample of the union, so the ratio of the two sizes estimates the Jaccard similarity.
    """
    cutoffs = np.where(
        is_complete, np.iinfo(np.int64).max, [sketch[-1] for sketch in sketches]
    )
    prefix_sizes = np.array(
        [sketch.searchsorted(cutoffs, "right") for sketch in sketches], np.int32
    )
    overlaps = count_pairwise_overlaps(sketches)
    return overlaps, prefix_sizes + prefix_sizes.T - overlaps
