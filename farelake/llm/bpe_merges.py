"""Vectorized byte-pair encoding (BPE) merges, using an inverted index of pair positions."""

import heapq
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from farelake.llm.batches import find_run_starts

_DELETED = -1


@dataclass(frozen=True)
class Merges:
    """BPE merge rules. Row ``rank`` of ``table`` holds the left, right and merged token ids."""

    table: np.ndarray
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray

    @classmethod
    def in_order(cls, merges: list[tuple[int, int, int]]) -> "Merges":
        """Build the table. Raise if a merge depends on a later one, since ranks are applied in a single pass."""
        last_rank_by_token = {
            merged_id: rank for rank, (_, _, merged_id) in enumerate(merges)
        }
        if any(
            last_rank_by_token.get(token, -1) >= rank
            for rank, merge in enumerate(merges)
            for token in merge[:2]
        ):
            raise ValueError(
                "the merges are not in the order in which they build on one another"
            )
        table = np.array(merges, np.int64).reshape(-1, 3)
        pair_keys = _encode_pair_keys(table[:, 0], table[:, 1])
        order = np.argsort(pair_keys)
        return cls(table, np.append(pair_keys[order], np.iinfo(np.int64).max), order)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to the sequences concatenated in ``symbols`` and return token ids and updated offsets.

        Ranks are processed in ascending order, each at all of its positions in one step. Only newly created pairs
        are added to the index after a step; stale entries are skipped when they are popped.
        """
        sentinel = len(symbols)
        ids = np.append(symbols, np.int32(_DELETED))
        next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
        prev_pos = np.arange(-1, sentinel, dtype=np.int32)
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = sentinel
        index = _PairIndex(self)
        index.add(np.arange(sentinel, dtype=np.int32), ids[:-1], ids[next_pos[:-1]])
        while index.active:
            rank, positions = index.pop()
            left, right, merged_id = self.table[rank]
            positions = positions[
                (ids[positions] == left) & (ids[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = _drop_overlapping_pairs(np.unique(positions), next_pos)
            right_positions = next_pos[positions]
            ids[positions], ids[right_positions] = merged_id, _DELETED
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            changed = np.concatenate([prev_pos[positions], positions])
            changed = changed[changed != sentinel]
            index.add(changed, ids[changed], ids[next_pos[changed]])
        keep_mask = ids[:-1] != _DELETED
        return ids[:-1][keep_mask], np.concatenate([[0], np.cumsum(keep_mask)])[offsets]


class _PairIndex:
    """Inverted index from merge rank to candidate positions, with a min-heap of pending ranks."""

    def __init__(self, merges: Merges) -> None:
        self._merges = merges
        self._positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []

    def add(self, positions: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        pair_keys = _encode_pair_keys(left, right)
        slots = self._merges.sorted_pairs.searchsorted(pair_keys)
        mergeable = self._merges.sorted_pairs[slots] == pair_keys
        ranks = self._merges.sorted_ranks[slots[mergeable]]
        order = ranks.argsort()
        ranks = ranks[order]
        positions = positions[mergeable][order]
        starts = find_run_starts(ranks)
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self._positions:
                heapq.heappush(self.active, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.active)
        return rank, np.concatenate(self._positions.pop(rank))


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of a repeated symbol, starting from the left."""
    indices = np.arange(len(positions))
    is_run_start = np.concatenate([[True], next_pos[positions[:-1]] != positions[1:]])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
