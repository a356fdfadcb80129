"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for sets of word shingles.

Sets are bucketed into bands by size, and each pair is matched in the band of its larger set. Within a
band, the similarity threshold bounds the Hamming distance between the two sets. The shingle domain is
hashed into more than half that many *groups*, so in some group they differ by at most one shingle. Each
group is split into `PARTS` parts, and each subset of all parts but one gives a signature: a hash of the
set's shingles in those parts. Two similar sets therefore always share a signature.

Using more groups than strictly necessary lets each set skip its most frequent signatures, such as
those from boilerplate. See `SignatureScheme.candidates`.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coinherit.functions.arrays import Columns
from coinherit.llm.hashing import Words, mix, window_hashes
from coinherit.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    find_runs,
)
from coinherit.llm.recurrence import KeyOccurrences, DuplicateOccurrences

PARTS = 3
SPARE_GROUPS = 1.5

# A signature's position is bit-packed from its set's size, a flag for whether the set is probing the
# next band, and the signature's index.
_SIZE_SHIFT, _GUEST_SHIFT = 32, 31


@dataclass(frozen=True)
class SignatureScheme:
    """Signatures for matching sets of `width`-word shingles with Jaccard similarity of at least `threshold`."""

    width: int
    threshold: Fraction

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and a threshold above 0 and at most 1"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as one flat array, and the size of each set."""
        words = Words(pc.ascii_lower(texts))
        padding = np.where(
            words.counts > 0, np.maximum(self.width - words.counts, 0), 0
        )
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        shingles, counts = window_hashes(padded, words.counts + padding, self.width)
        for doc_shingles in np.split(shingles, np.cumsum(counts)):
            doc_shingles.sort()
        distinct_idx, _ = find_runs(lengths_to_segment_ids(counts), shingles)
        return shingles[distinct_idx], np.diff(
            np.searchsorted(distinct_idx, lengths_to_offsets(counts))
        )

    def signatures(self, docs: pa.RecordBatch) -> KeyOccurrences:
        """Compute each set's signatures for its own band, and for the next band if it may match a set there."""
        shingles, sizes = self.shingle_sets(docs["text"])
        nonempty_rows = np.flatnonzero(sizes)
        next_band_rows = np.flatnonzero(
            self._largest_partner(sizes) > self._band_top(sizes, 0)
        )
        row = np.concatenate([nonempty_rows, next_band_rows])
        band_offset = np.repeat([0, 1], [len(nonempty_rows), len(next_band_rows)])
        size = sizes[row]
        band_max = self._band_top(sizes[row], band_offset)
        n_parts = PARTS * self._n_groups(band_max)

        elements = shingles[ranges(lengths_to_offsets(sizes)[row], size)]
        part = (elements >> 33).view(np.int64) * np.repeat(n_parts, size) >> 31
        part_sums = np.zeros(n_parts.sum(), np.uint64)
        np.add.at(
            part_sums,
            np.repeat(lengths_to_offsets(n_parts)[:-1], size) + part,
            elements,
        )
        subset_sums = (
            np.repeat(sum(part_sums[i::PARTS] for i in range(PARTS)), PARTS) - part_sums
        )

        signature_idx = ranges(0, n_parts)
        return KeyOccurrences(
            mix(
                subset_sums
                + mix(np.repeat(band_max << _SIZE_SHIFT, n_parts) | signature_idx)
            ),
            np.repeat(docs["doc_id"].to_numpy()[row], n_parts),
            np.repeat(size << _SIZE_SHIFT | band_offset << _GUEST_SHIFT, n_parts)
            | signature_idx,
        )

    def candidates(self, shared: DuplicateOccurrences) -> Columns:
        """Apply prefix filtering to return the `pivot`s under which each set must look for matches.

        A signature's pivot is the first document that has it. All sets order signatures the same way,
        rarest first, so a similar pair only needs to match on the first one it shares. Unshared
        signatures give a lower bound on the pair's distance: the first of a group implies one
        difference, and the last of a group a second. A set's prefix ends once this bound exceeds the
        maximum distance. Most prefixes contain only unique signatures, so most sets have no pivot.
        """
        signature_idx = shared.position & (2**_GUEST_SHIFT - 1)
        band_key = shared.position >> _GUEST_SHIFT
        size = band_key >> 1
        band_max = self._band_top(size, band_key & 1)
        _, n_shared = find_runs(shared.doc_id, band_key)
        segment_ids = lengths_to_segment_ids(n_shared)
        order = np.lexsort((shared.count, segment_ids))
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))

        group_starts, n_in_group = find_runs(segment_ids, signature_idx // PARTS)
        implied_diffs = np.zeros(len(order), np.int64)
        implied_diffs[np.maximum.reduceat(rank, group_starts)] = 1
        implied_diffs[np.minimum.reduceat(rank, group_starts)[n_in_group == PARTS]] = 1
        cumulative_diffs = lengths_to_offsets(implied_diffs)
        remaining_diffs = (
            cumulative_diffs[np.cumsum(n_shared)[segment_ids]] - cumulative_diffs[rank]
        )
        max_distance = self._max_distance(
            size + np.minimum(band_max, self._largest_partner(size))
        )
        prefix_idx = np.flatnonzero(
            2 * self._n_groups(band_max) - remaining_diffs <= max_distance
        )

        prefix_idx = prefix_idx[
            np.lexsort((shared.source_id[prefix_idx], shared.doc_id[prefix_idx]))
        ]
        prefix_idx = prefix_idx[
            find_runs(shared.doc_id[prefix_idx], shared.source_id[prefix_idx])[0]
        ]
        return {
            "pivot": shared.source_id[prefix_idx],
            "doc_id": shared.doc_id[prefix_idx],
            "size": size[prefix_idx],
        }

    @cached_property
    def _tops(self) -> np.ndarray:
        """The maximum set size of each band. Bands are wide enough that similar sets are at most one band apart."""
        upper_bounds = [1]
        while len(upper_bounds) < 2 or upper_bounds[-2] < 2**_GUEST_SHIFT:
            upper_bounds.append(
                math.ceil((upper_bounds[-1] + 1) * Fraction(6, 5) / self.threshold)
            )
        return np.array(upper_bounds)

    def _band_top(self, sizes: np.ndarray, band_offset: np.ndarray | int) -> np.ndarray:
        return self._tops[np.searchsorted(self._tops, sizes) + band_offset]

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def _max_distance(self, total_sizes: np.ndarray) -> np.ndarray:
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return total_sizes * ratio.numerator // ratio.denominator

    def _n_groups(self, band_max: np.ndarray) -> np.ndarray:
        return (
            np.ceil(SPARE_GROUPS * self._max_distance(2 * band_max) / 2).astype(
                np.int64
            )
            + 1
        )
