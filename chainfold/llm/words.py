"""Represent the words and lines of a batch of texts as integer arrays.

Words are never materialized as Python objects, so memory use stays a small multiple of the text
size, even for very long texts.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TextSegments:
    """The words or lines of ``n_texts`` texts, in order.

    Each segment has a text index (``owners``), a length in bytes (``sizes``) and an id (``ids``).
    Two segments share an id if they are equal and belong to the same text.
    """

    n_texts: int
    owners: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> Self:
        """Split texts into words on ASCII whitespace."""
        segment_lists = pc.ascii_split_whitespace(texts)
        return cls._of(segment_lists, pc.not_equal(segment_lists.flatten(), ""))

    @classmethod
    def lines(cls, texts: pa.Array) -> Self:
        """Split texts on line feeds, dropping blank lines."""
        segment_lists = pc.split_pattern(texts, "\n")
        return cls._of(
            segment_lists,
            pc.not_equal(pc.ascii_trim_whitespace(segment_lists.flatten()), ""),
        )

    @classmethod
    def _of(cls, segment_lists: pa.ListArray, mask: pa.BooleanArray) -> Self:
        mask = mask.to_numpy(zero_copy_only=False)
        segments = segment_lists.flatten()
        text_indices = np.repeat(
            np.arange(len(segment_lists), dtype=np.int32), segment_lists.value_lengths()
        )[mask]
        ids = _pair_ids(
            text_indices, segments.dictionary_encode().indices.to_numpy()[mask]
        )
        return cls(
            len(segment_lists),
            text_indices,
            pc.binary_length(segments).to_numpy()[mask],
            ids,
        )

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-segment integer ``values`` for each text, or count its segments if omitted."""
        return np.bincount(self.owners, values, self.n_texts).astype(np.int64)

    def frequencies(self) -> np.ndarray:
        """Return the number of times each segment occurs in its text."""
        return np.bincount(self.ids).astype(np.int32)[self.ids]

    def distinct(self) -> np.ndarray:
        """Count the distinct segments in each text."""
        text_index_by_id = np.full(self.ids.max(initial=0) + 1, self.n_texts, np.int32)
        text_index_by_id[self.ids] = self.owners
        return np.bincount(text_index_by_id, minlength=self.n_texts)[: self.n_texts]

    def triples(self) -> tuple[Self, np.ndarray]:
        """Return the segment trigrams within each text and a mask of the segments that start one."""
        same_text = self.owners[:-2] == self.owners[2:]
        ids = _pair_ids(_pair_ids(self.ids[:-2], self.ids[1:-1]), self.ids[2:])
        sizes = self.sizes[:-2] + self.sizes[1:-1] + self.sizes[2:]
        trigrams = TextSegments(
            self.n_texts, self.owners[:-2][same_text], sizes[same_text], ids[same_text]
        )
        return trigrams, np.append(same_text, [False, False])[: len(self.ids)]


def _pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each ``(left, right)`` pair."""
    keys = left.astype(np.int64) << 32
    keys |= right
    order = keys.argsort()
    keys = keys[order]
    ids = np.zeros(len(keys), np.int32)
    ids[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
    return ids
