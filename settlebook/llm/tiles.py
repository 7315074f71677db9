"""MinHash collision counting and pair verification within a tile, a bounded part of a posting list.

Candidate pairs exist only as array indices within a task. A task outputs either the documents that
have a match or the edges that merge two groups, so its output is bounded by the tile size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from settlebook.llm.shingles import COORDINATE_MASK, SimilarityConfig

TILE_KEY = ("entry", "low_block", "high_block")


class Tile:
    """The documents in one or two blocks of the posting list for ``entry``, by ascending set size.

    Each member has its current duplicate ``group`` and the signature ``entries`` it shares with at
    least one other document, ordered rarest first.
    """

    def __init__(
        self,
        entry: int,
        is_one_block: bool,
        members: pa.StructArray,
        similarity: SimilarityConfig,
    ):
        self._members = members
        self._similarity = similarity
        self._is_one_block = is_one_block
        self._ids, self._sizes, self._blocks, self._groups = (
            members.field(name).to_numpy().copy()
            for name in ("doc_id", "size", "block", "group")
        )
        entries, member_indices = _flatten(members.field("entries"))
        cells = member_indices, entries & COORDINATE_MASK
        shape = len(members), similarity.coordinates
        self._signatures = np.zeros(shape, np.int64)
        self._is_shared = np.zeros(shape, bool)
        self._signatures[cells], self._is_shared[cells] = entries, True
        self._is_rarer = np.zeros(shape, bool)
        self._is_rarer[cells] = (
            np.arange(len(entries)) < np.flatnonzero(entries == entry)[member_indices]
        )

    def matches(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member's index with the indices of later members that meet ``min_collisions``.

        Prunes candidates that are too large to be similar, are already in the same group, or also
        share a rarer posting list, since the pair is counted there. Collisions in the longer posting
        lists are checked only for the remaining candidates.
        """
        upper_bounds = np.searchsorted(
            self._sizes * self._similarity.percent, self._sizes * 100, "right"
        )
        for idx in np.flatnonzero(upper_bounds > np.arange(1, len(upper_bounds) + 1)):
            candidate_range = slice(idx + 1, upper_bounds[idx])
            is_candidate = self._groups[candidate_range] != self._groups[idx]
            if not self._is_one_block:
                is_candidate &= self._blocks[candidate_range] != self._blocks[idx]
            candidates = idx + 1 + np.flatnonzero(is_candidate)
            for coordinate in np.flatnonzero(self._is_rarer[idx]):
                if not candidates.size:
                    break
                candidates = candidates[
                    self._signatures[candidates, coordinate]
                    != self._signatures[idx, coordinate]
                ]
            if candidates.size:
                collisions = (
                    self._signatures[candidates] == self._signatures[idx]
                ) & self._is_shared[idx]
                candidates = candidates[
                    collisions.sum(axis=1) >= self._similarity.min_collisions
                ]
            if candidates.size:
                yield idx, candidates

    def matched_seats(self) -> list[tuple[int, int]]:
        """Return ``(doc_id, block)`` for each member that has a match and so needs its full shingle set."""
        has_match = np.zeros(len(self._ids), bool)
        for idx, candidates in self.matches():
            has_match[idx] = has_match[candidates] = True
        return list(
            zip(self._ids[has_match].tolist(), self._blocks[has_match].tolist())
        )

    def confirmed_links(self) -> Iterator[tuple[int, int]]:
        """Yield cycle-free edges between groups, verified by exact Jaccard similarity of ``shingles``."""
        shingles, _ = _flatten(self._members.field("shingles"))
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        shingle_sets = np.split(shingle_ids, self._sizes.cumsum()[:-1])
        in_current_set = np.zeros(len(unique_shingles), bool)
        for idx, candidates in self.matches():
            sizes = self._sizes[candidates]
            in_current_set[shingle_sets[idx]] = True
            in_intersection = in_current_set[
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            ]
            in_current_set[shingle_sets[idx]] = False
            intersection_sizes = np.add.reduceat(
                in_intersection, sizes.cumsum() - sizes, dtype=np.int64
            )
            verified = candidates[
                self._similarity.is_reached(intersection_sizes, self._sizes[idx], sizes)
            ]
            for group in np.unique(self._groups[verified]):
                yield int(self._groups[idx]), int(group)
                self._groups[self._groups == group] = self._groups[idx]


def read_tiles(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Iterator[Tile]:
    """Yield one tile per row of a batch with the ``TILE_KEY`` columns and ``members``."""
    keys = zip(*(batch[name].to_pylist() for name in TILE_KEY))
    for (entry, low_block, high_block), members in zip(keys, batch["members"]):
        yield Tile(entry, low_block == high_block, members.values, similarity)


def _flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the index of each value's parent list."""
    offsets = lists.offsets.to_numpy()
    values = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).to_numpy()
    return values, np.repeat(np.arange(len(lists)), np.diff(offsets))
