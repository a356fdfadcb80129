"""Blocks of shingle sets, stored as an inverted index for compact serialization and fast comparison.

Near-duplicates share most of their shingles. A block stores each shingle once and delta-encodes its
posting list, which compresses to about one bit per shingle per set.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import zstandard

from coinherit.functions.arrays import nonzero_indices
from coinherit.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    find_runs,
)

_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SetBlock:
    """An inverted index over the shingle sets with the given `ids` and `sizes`.

    `holders` concatenates the posting lists of the sorted `shingles`, as indices into `ids`, and `n_holders`
    gives each list's length. Shingles unique to one set may be omitted, but still count towards `sizes`.
    """

    ids: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    n_holders: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        sizes: np.ndarray,
        shingles: np.ndarray,
        holders: np.ndarray,
    ) -> "SetBlock":
        order = np.argsort(shingles)
        starts, n_holders = find_runs(shingles[order])
        return cls(ids, sizes, shingles[order[starts]], n_holders, holders[order])

    def to_bytes(self) -> bytes:
        flat_indices = np.sort(
            lengths_to_segment_ids(self.n_holders) * len(self.ids) + self.holders
        )
        header = [len(self.ids), len(self.shingles)]
        sections = [
            header,
            self.ids,
            self.sizes,
            self.shingles.view(np.int64),
            np.diff(flat_indices, prepend=0),
        ]
        return zstandard.compress(
            np.concatenate(sections).view(np.uint8).reshape(-1, 8).T.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "SetBlock":
        values = (
            np.frombuffer(zstandard.decompress(data), np.uint8)
            .reshape(8, -1)
            .T.ravel()
            .view(np.int64)
        )
        ids, sizes, shingles, deltas = np.split(
            values[2:], np.cumsum(values[[0, 0, 1]])
        )
        shingle_indices, holders = np.divmod(np.cumsum(deltas), len(ids))
        return cls(
            ids, sizes, shingles.view(np.uint64), find_runs(shingle_indices)[1], holders
        )

    def links(
        self, other: "SetBlock", threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the pairs of sets whose Jaccard similarity is at least `threshold`.

        Returns their indices in this block, their indices in `other`, and their similarities. Comparing a
        block with itself returns each pair once.
        """
        numerator, denominator = threshold.as_integer_ratio()
        overlaps = self._common(other)
        is_candidate = overlaps >= other.sizes * numerator // denominator
        left, right = nonzero_indices(
            np.triu(is_candidate, 1) if other is self else is_candidate
        )
        intersection = overlaps[left, right].astype(np.int64)
        union = self.sizes[left] + other.sizes[right] - intersection
        is_match = intersection * denominator >= union * numerator
        return left[is_match], right[is_match], intersection[is_match] / union[is_match]

    def _common(self, other: "SetBlock") -> np.ndarray:
        """Compute all pairwise intersection sizes by matrix multiplication over bounded chunks of shingles."""
        if other is self:
            self_indices = other_indices = np.flatnonzero(self.n_holders > 1)
        else:
            _, self_indices, other_indices = np.intersect1d(
                self.shingles, other.shingles, True, return_indices=True
            )
        overlaps = np.zeros((len(self.ids), len(other.ids)), np.int32)
        chunk_size = max(_MAX_MATRIX_CELLS // max(overlaps.shape), 1)
        for start in range(0, len(self_indices), chunk_size):
            left = self._matrix(self_indices[start : start + chunk_size])
            right = (
                left
                if other is self
                else other._matrix(other_indices[start : start + chunk_size])
            )
            overlaps += (left.T @ right).astype(np.int32)
        return overlaps

    def _matrix(self, indices: np.ndarray) -> np.ndarray:
        """Build the shingle-by-set incidence matrix for the shingles at `indices`."""
        counts = self.n_holders[indices]
        matrix = np.zeros((len(indices), len(self.ids)), np.float32)
        matrix[
            lengths_to_segment_ids(counts),
            self.holders[ranges(lengths_to_offsets(self.n_holders)[indices], counts)],
        ] = 1
        return matrix
