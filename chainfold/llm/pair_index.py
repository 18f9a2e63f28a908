"""Vectorized byte-pair encoding (BPE) merges over many words, using a pair-to-positions index."""

import heapq

import numpy as np
import pandas as pd

# Sentinel for word boundaries and symbols merged into their predecessor. Never part of a pair.
GAP = -1


class Merges:
    """BPE merge rules in rank order, as rows of (left id, right id, merged id).

    Applying rules to all words in ascending rank order is equivalent to repeatedly merging each
    word's best pair, provided that no rule uses a token produced by a later rule. Trained merge
    tables satisfy this condition; tables that do not are rejected.
    """

    def __init__(self, rules: np.ndarray):
        left, right, merged = rules.T
        ranks = np.arange(len(rules))
        last_producer_rank = np.full(rules.max(initial=0) + 1, -1)
        last_producer_rank[merged] = ranks
        self._pairs = pd.Index(_pack_pair_keys(left, right))
        if (
            np.maximum(last_producer_rank[left], last_producer_rank[right]) >= ranks
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")
        if not self._pairs.is_unique:
            raise ValueError("a pair has more than one merge")
        self.rules = rules

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or -1 if it has no merge rule."""
        return self._pairs.get_indexer(_pack_pair_keys(left, right))


class PairIndex:
    """A linked list of symbols with an index from each merge rank to the positions of its pair.

    Positions are indexed when a pair forms and validated lazily when its rank is applied, so
    entries invalidated by other merges do not need to be found and removed.
    """

    def __init__(self, merges: Merges, symbols: np.ndarray):
        """Index ``symbols``: single-byte token ids with a ``GAP`` before and after every word."""
        self._merges = merges
        self._symbols = symbols.astype(np.int32)
        self._next = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._enter(np.flatnonzero(symbols != GAP).astype(np.int32))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return each token id at its first byte, with ``GAP`` elsewhere."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        return self._symbols

    def _apply(self, rank: int) -> None:
        symbols, next_index = self._symbols, self._next
        left, right, merged = self._merges.rules[rank].tolist()
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (symbols[positions] == left) & (symbols[next_index[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        symbols[positions] = merged
        symbols[next_index[positions]] = GAP
        next_index[positions] = next_index[next_index[positions]]
        self._previous[next_index[positions]] = positions
        self._enter(np.union1d(self._previous[positions], positions))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other position in each run of equal symbols, starting from the left."""
        indices = np.arange(len(positions))
        continues_run = np.append(False, self._next[positions[:-1]] == positions[1:])
        return positions[
            (indices - np.maximum.accumulate(np.where(continues_run, 0, indices))) % 2
            == 0
        ]

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` by merge rank."""
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = np.argsort(ranks)
        ranks = np.append(-1, ranks[order])
        positions = positions[order]
        starts = np.flatnonzero(ranks[1:] != ranks[:-1])
        bounds = [*starts.tolist(), len(positions)]
        for rank, start, end in zip(ranks[starts + 1].tolist(), bounds, bounds[1:]):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[start:end])


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
