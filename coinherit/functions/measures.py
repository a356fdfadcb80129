"""Per-record statistics computed from a cohort's genotypes."""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coinherit.functions.arrays import (
    MISSING,
    to_binary_array,
    pack_2bit,
    to_list_array,
)
from coinherit.functions.calls import Genotypes
from coinherit.functions.hardy_weinberg import exact_p_value

# Minimum minor allele frequency (MAF) for a record to count as common.
MIN_COMMON_MAF = Fraction(1, 20)


class Measure(NamedTuple):
    """A per-record column, defined by its SQL type and the function that computes it."""

    kind: str
    of: Callable[[Genotypes], np.ndarray | pa.Array]


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix.sum(axis=1, dtype=np.int32).astype(np.int64)


def _divide_or_nan(numerator: np.ndarray, denominator: np.ndarray | int) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        return numerator / denominator


def _n_dosages(genotypes: Genotypes) -> np.ndarray:
    return _row_sums(genotypes.dosages != MISSING)


def _dosage_sum(genotypes: Genotypes) -> np.ndarray:
    return _row_sums(np.maximum(genotypes.dosages, 0))


def _minor_allele_count(genotypes: Genotypes) -> np.ndarray:
    alt_count = _dosage_sum(genotypes)
    return np.minimum(alt_count, 2 * _n_dosages(genotypes) - alt_count)


def _is_common(genotypes: Genotypes) -> np.ndarray:
    threshold = 2 * _n_dosages(genotypes) * MIN_COMMON_MAF.numerator
    return (threshold > 0) & (
        _minor_allele_count(genotypes) * MIN_COMMON_MAF.denominator >= threshold
    )


def _is_polymorphic(genotypes: Genotypes) -> np.ndarray:
    return sum((genotypes.dosages == dosage).any(axis=1) for dosage in range(3)) > 1


def _n_diploid(genotypes: Genotypes, dosage: int) -> np.ndarray:
    return _row_sums((genotypes.dosages == dosage) & genotypes.diploid)


def _alt_counts(genotypes: Genotypes) -> pa.Array:
    counts = genotypes.alt_counts
    return to_list_array(
        counts[np.arange(counts.shape[1]) < genotypes.n_alts[:, None]], genotypes.n_alts
    )


MEASURES = {
    # Counts of called genotypes and alleles, and allele counts for each ALT and for the tracked ALT.
    "n_called": Measure("bigint", lambda g: _row_sums(g.called)),
    "call_rate": Measure(
        "double", lambda g: _divide_or_nan(_row_sums(g.called), g.called.shape[1])
    ),
    "an": Measure("bigint", lambda g: _row_sums(g.ploidy)),
    "alt_counts": Measure("array<bigint>", _alt_counts),
    "tracked_alt": Measure("int", lambda g: g.tracked_alt[:, 0]),
    "ac": Measure("bigint", lambda g: g.alt_counts.max(axis=1)),
    # Dosages, bit-packed for scoring or encoded as one of `012.` per sample, and their summary statistics.
    "dosages": Measure("binary", lambda g: pack_2bit(g.dosages)),
    "dosage_text": Measure(
        "string", lambda g: to_binary_array(np.frombuffer(b"012.", "u1")[g.dosages])
    ),
    "n_dosages": Measure("bigint", _n_dosages),
    "minor_copies": Measure("bigint", _minor_allele_count),
    "frequency": Measure(
        "double", lambda g: _divide_or_nan(_dosage_sum(g), 2 * _n_dosages(g))
    ),
    "maf": Measure(
        "double", lambda g: _divide_or_nan(_minor_allele_count(g), 2 * _n_dosages(g))
    ),
    "common": Measure("boolean", _is_common),
    "varies": Measure("boolean", _is_polymorphic),
    # Diploid genotype counts by dosage, and the Hardy-Weinberg exact test on those counts.
    "n_hom_ref": Measure("bigint", lambda g: _n_diploid(g, 0)),
    "n_het": Measure("bigint", lambda g: _n_diploid(g, 1)),
    "n_hom_alt": Measure("bigint", lambda g: _n_diploid(g, 2)),
    "hwe_p": Measure(
        "double",
        lambda g: exact_p_value(*(_n_diploid(g, dosage) for dosage in range(3))),
    ),
    # Bit-packed haplotypes, which are only valid if every heterozygous genotype is phased.
    "haplotypes": Measure(
        "binary", lambda g: pack_2bit(g.haplotypes(g.called, g.diploid))
    ),
    "diploid_haplotypes": Measure(
        "binary", lambda g: pack_2bit(g.haplotypes(g.diploid, g.diploid))
    ),
    "phase_known": Measure(
        "boolean", lambda g: ~((g.dosages == 1) & ~g.phased).any(axis=1)
    ),
}
