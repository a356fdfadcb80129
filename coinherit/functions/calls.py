"""Vectorised parsing of the sample columns of VCF records.

A call is one sample's field, such as `0|1`, `0/1:7`, `1` or `./.`; its genotype is the text
before the first colon. A genotype is *called* if it is one allele index, or two separated by `|`
(phased) or `/` (unphased), and no index exceeds the record's number of ALTs. Anything else is
missing. Spark evaluates higher-order array functions one element at a time in interpreted mode,
so this module parses each batch as a single byte buffer instead.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coinherit.functions.arrays import (
    MISSING,
    from_bytes,
    nonzero_indices,
    get_bytes_and_offsets,
)

# Sentinel column index past the end of every record, so it always resolves to the missing call `.`.
NO_COLUMN = np.iinfo(np.int32).max

TAB, COLON, BAR, SLASH, DOT, ZERO = b"\t:|/.0"
_ALLELE_PATTERN = "0|[1-9][0-9]{0,8}"
_GENOTYPE_PATTERN = rf"^(?P<first>{_ALLELE_PATTERN})(?:(?P<joint>[|/])(?P<second>{_ALLELE_PATTERN}))?[:\t]"


@dataclass(frozen=True)
class Genotypes:
    """Records-by-samples matrices of allele indices, where 0 is REF.

    Both alleles of a missing genotype are `MISSING`. A haploid genotype repeats its allele.
    """

    first: np.ndarray
    second: np.ndarray
    diploid: np.ndarray
    phased: np.ndarray
    n_alts: np.ndarray

    def of_samples(self, samples: np.ndarray) -> "Genotypes":
        """Return the genotypes of a subset of samples. Tracked ALTs are recomputed for the subset."""
        return type(self)(
            *(matrix[samples].T for matrix in self._by_sample), self.n_alts
        )

    @cached_property
    def _by_sample(self) -> list[np.ndarray]:
        return [
            matrix.T.copy()
            for matrix in (self.first, self.second, self.diploid, self.phased)
        ]

    @cached_property
    def called(self) -> np.ndarray:
        return self.first != MISSING

    @property
    def ploidy(self) -> np.ndarray:
        """The number of alleles in each genotype: 0, 1 or 2."""
        return self.called.view(np.int8) + self.diploid

    def copies(self, allele: np.ndarray | int) -> np.ndarray:
        """Count the copies of `allele` in each genotype."""
        return (self.first == allele).view(np.int8) + (
            (self.second == allele) & self.diploid
        )

    @cached_property
    def alt_counts(self) -> np.ndarray:
        """The allele counts of ALT 1, 2, ... per record, padded with zeros."""
        rows, multiallelic_counts = self._counts_of_several_alts
        counts = np.zeros((len(self.n_alts), multiallelic_counts.shape[1]), np.int64)
        counts[:, 0] = self.copies(1).sum(axis=1, dtype=np.int32)
        counts[rows] = multiallelic_counts
        return counts

    @cached_property
    def _counts_of_several_alts(self) -> tuple[np.ndarray, np.ndarray]:
        """The row indices and `alt_counts` of the multiallelic records, which are typically few."""
        rows = np.flatnonzero(self.n_alts > 1)
        width = self.n_alts.max() + 1
        alleles = np.maximum(
            np.hstack([self.first[rows], self.second[rows] * self.diploid[rows]]), 0
        )
        bin_indices = alleles + width * np.arange(len(rows))[:, None]
        return (
            rows,
            np.bincount(bin_indices.ravel(), minlength=width * len(rows)).reshape(
                -1, width
            )[:, 1:],
        )

    @cached_property
    def tracked_alt(self) -> np.ndarray:
        """The ALT used for LD, as a column vector: the most frequent, with ties broken by lowest index."""
        rows, counts = self._counts_of_several_alts
        tracked = np.ones((len(self.n_alts), 1), self.first.dtype)
        tracked[rows, 0] = counts.argmax(axis=1) + 1
        return tracked

    @cached_property
    def dosages(self) -> np.ndarray:
        """Copies of the tracked ALT, doubled if haploid; `MISSING` if uncalled or carrying another ALT."""
        in_first = self.first == self.tracked_alt
        in_second = self.second == self.tracked_alt
        known = (in_first | (self.first == 0)) & (in_second | (self.second == 0))
        return mask_unknown(in_first.view(np.int8) + in_second, known)

    def haplotypes(
        self, first_known: np.ndarray, second_known: np.ndarray
    ) -> np.ndarray:
        """Encode alleles as 1 for the tracked ALT and 0 for REF: all first alleles, then all second alleles."""
        has_dosage = self.dosages != MISSING
        haplotype_matrices = [
            mask_unknown(
                (alleles == self.tracked_alt).view(np.int8), known & has_dosage
            )
            for alleles, known in (
                (self.first, first_known),
                (self.second, second_known),
            )
        ]
        return np.hstack(haplotype_matrices)


def mask_unknown(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Return `values` where `known`, else `MISSING`. Relies on `MISSING` having all bits set."""
    return values | (known.view(np.int8) - 1)


class Calls:
    """Selected sample columns of a batch of records.

    `text` holds each record's tab-separated calls. `columns` gives the column indices to select,
    either per record or shared by all records. By default, every column is read.
    """

    def __init__(
        self, text: pa.Array, n_alts: np.ndarray, columns: np.ndarray | None = None
    ):
        # Append a sentinel call `.` to every record; out-of-range columns resolve to it.
        padded = pc.binary_join_element_wise(
            text.cast(pa.string()).fill_null("."), ".", "", "\t"
        )
        self._bytes, record_starts = get_bytes_and_offsets(padded)
        self._starts = np.concatenate([[0], np.flatnonzero(self._bytes == TAB) + 1])
        first_call = np.searchsorted(self._starts, record_starts)
        sentinel_index = np.diff(first_call)[:, None] - 1
        column_indices = np.arange(sentinel_index.max()) if columns is None else columns
        self._chosen = first_call[:-1, None] + np.minimum(
            column_indices, sentinel_index
        )
        self._n_alts = n_alts

    def text(self) -> pa.Array:
        """Return each record's selected calls, verbatim and tab-separated, or null if none are selected."""
        n_records, n_samples = self._chosen.shape
        if n_samples == 0:
            return pa.nulls(n_records, pa.binary())
        data, offsets = get_bytes_and_offsets(self._with_tabs(self._chosen))
        return pc.binary_slice(from_bytes(data, np.diff(offsets[::n_samples])), 0, -1)

    def has_bad_call(self) -> np.ndarray:
        """Flag records with a malformed genotype, one that is neither called nor marked missing by a dot."""
        rows, samples = nonzero_indices(~self.genotypes.called)
        has_dot = pc.match_substring_regex(
            self._with_tabs(self._chosen[rows, samples]), r"^[^:]*\."
        )
        bad_rows = rows[~has_dot.to_numpy(zero_copy_only=False)]
        return np.bincount(bad_rows, minlength=len(self._chosen)) > 0

    @cached_property
    def genotypes(self) -> Genotypes:
        first, second, separator = self._one_digit_alleles()
        multi_digit_rows = np.flatnonzero(self._n_alts > 9)
        if multi_digit_rows.size and first.size:
            dtype = np.min_scalar_type(-int(self._n_alts.max()) - 1)
            first = first.astype(dtype)
            second = second.astype(dtype)
            (
                first[multi_digit_rows],
                second[multi_digit_rows],
                separator[multi_digit_rows],
            ) = self._any_alleles(multi_digit_rows)
        max_allele = self._n_alts[:, None].astype(first.dtype)
        called = (np.minimum(first, second) >= 0) & (
            np.maximum(first, second) <= max_allele
        )
        phased = called & (separator == BAR)
        diploid = phased | (called & (separator == SLASH))
        return Genotypes(
            mask_unknown(first, called),
            mask_unknown(second, called),
            diploid,
            phased,
            self._n_alts,
        )

    def _one_digit_alleles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parse genotypes from the first four bytes of each call, which is enough for up to nine ALTs."""
        starts = self._starts.take(self._chosen)
        last_index = len(self._bytes) - 1
        first, separator, second, terminator = (
            self._bytes[min(offset, last_index) :].take(starts, mode="clip")
            for offset in range(4)
        )
        haploid = (separator == TAB) | (separator == COLON)
        diploid = ((separator == BAR) | (separator == SLASH)) & (
            (terminator == TAB) | (terminator == COLON)
        )
        first, second = first - ZERO, second - ZERO
        np.copyto(second, first, where=haploid)
        valid = (haploid | diploid) & (first <= 9) & (second <= 9)
        return mask_unknown(first.view(np.int8), valid), second.view(np.int8), separator

    def _any_alleles(
        self, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        call_indices = self._chosen[rows]
        matches = pc.extract_regex(
            self._with_tabs(call_indices).cast(pa.string()), _GENOTYPE_PATTERN
        )
        first, separator, second = matches.flatten()
        second = pc.if_else(pc.equal(separator, ""), first, second)

        def to_matrix(values: pa.Array, default: int) -> np.ndarray:
            return (
                values.cast(pa.int32())
                .fill_null(default)
                .to_numpy()
                .reshape(call_indices.shape)
            )

        alleles = np.stack([to_matrix(first, MISSING), to_matrix(second, MISSING)])
        alleles[alleles > self._n_alts[rows, None]] = MISSING
        separator_bytes = np.array([BAR, SLASH, TAB])[
            to_matrix(pc.index_in(separator, pa.array(["|", "/"])), 2)
        ]
        return alleles[0], alleles[1], separator_bytes

    def _with_tabs(self, call_indices: np.ndarray) -> pa.Array:
        """Return the calls at `call_indices`, each with its trailing tab."""
        buffers = [None, pa.py_buffer(self._starts), pa.py_buffer(self._bytes)]
        all_calls = pa.Array.from_buffers(
            pa.large_binary(), len(self._starts) - 1, buffers
        )
        return all_calls.take(call_indices.ravel())
