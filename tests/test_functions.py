"""Unit tests for the functions that run inside tasks, without a Spark session."""

from fractions import Fraction
from itertools import product
from math import factorial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from coinherit.functions.arrays import MISSING, pack_2bit, unpack_2bit
from coinherit.functions.calls import NO_COLUMN, Calls
from coinherit.functions.correlation import PairwiseCorrelation
from coinherit.functions.dprime_bounds import dprime_bounds
from coinherit.functions.hardy_weinberg import exact_p_value
from tests.brute_force import parse_call

settings.register_profile("patient", deadline=None, database=None, derandomize=True)
settings.load_profile("patient")

call_fragments = st.sampled_from(
    ["0", "1", "2", "9", "10", "130", "|", "/", ".", ":", " ", "é"]
)
call_lists = st.lists(st.lists(call_fragments, max_size=4).map("".join), max_size=8)
records = st.lists(
    st.tuples(call_lists, st.sampled_from([1, 2, 9, 10, 200])), min_size=1, max_size=6
)
shapes = array_shapes(min_dims=2, max_dims=2, max_side=12)
dosage_matrices = arrays(np.int8, shapes, elements=st.integers(-1, 2))


def read(rows: list, columns: list[int] | None = None) -> Calls:
    text = pa.array(
        ["\t".join(calls) if calls else None for calls, _ in rows], pa.string()
    )
    column_indices = None if columns is None else np.array(columns, int)
    return Calls(text, np.array([n_alts for _, n_alts in rows]), column_indices)


@settings(max_examples=500)
@given(records, st.lists(st.sampled_from([*range(9), NO_COLUMN]), max_size=10))
def test_call_parsing_matches_regex_reference(rows, columns):
    calls = read(rows, columns)
    actual = calls.genotypes
    for row, (texts, n_alts) in enumerate(rows):
        selected_calls = [
            texts[column] if column < len(texts) else "." for column in columns
        ]
        assert calls.text()[row].as_py() == (
            "\t".join(selected_calls).encode() if columns else None
        )
        for sample, call in enumerate(selected_calls):
            alleles = (actual.first[row, sample], actual.second[row, sample])[
                : actual.ploidy[row, sample]
            ]
            assert (alleles, actual.phased[row, sample]) == parse_call(call, n_alts)


@given(records)
def test_has_bad_call_flags_unparseable_calls_not_marked_missing(rows):
    expected = [
        any(
            not parse_call(call, n_alts)[0] and "." not in call.split(":")[0]
            for call in calls
        )
        for calls, n_alts in rows
    ]
    assert read(rows).has_bad_call().tolist() == expected


@given(dosage_matrices)
def test_2bit_packing_round_trips(dosages):
    unpacked = unpack_2bit(pack_2bit(dosages))
    assert (unpacked[:, : dosages.shape[1]] == dosages).all()
    assert (unpacked[:, dosages.shape[1] :] == MISSING).all()


@given(dosage_matrices)
def test_correlation_matches_pearson_on_pairwise_complete_samples(dosages):
    correlation = PairwiseCorrelation(dosages, dosages)
    for (i, a), (j, b) in product(enumerate(dosages), repeat=2):
        complete = (a != MISSING) & (b != MISSING)
        is_defined = len(set(a[complete])) > 1 and len(set(b[complete])) > 1
        assert (correlation.n[i, j], correlation.defined[i, j]) == (
            complete.sum(),
            is_defined,
        )
        if is_defined:
            assert correlation.r((i, j)) == pytest.approx(
                np.corrcoef(a[complete], b[complete])[0, 1], abs=1e-12
            )


@given(dosage_matrices)
def test_r2_is_invariant_to_allele_coding_sample_order_and_layout(dosages):
    r2 = PairwiseCorrelation(dosages, dosages).r2
    recoded = np.where(dosages == MISSING, dosages, 2 - dosages)
    np.testing.assert_array_equal(r2, r2.T)
    np.testing.assert_array_equal(
        r2, PairwiseCorrelation(recoded[:, ::-1], dosages[:, ::-1]).r2
    )
    np.testing.assert_array_equal(
        r2[:, ::-1].diagonal(),
        PairwiseCorrelation(dosages, dosages[::-1], aligned=True).r2,
    )


@pytest.mark.parametrize("copies", [1, 511, 513, 99_991])
@pytest.mark.parametrize(
    ("a", "b", "threshold"),
    [
        ([0, 1, 1, 2], [0, 0, 1, 1], 0.5),
        ([0, 0, 0, 1, 1, 1], [0, 0, 0, 1, 1, 2], 0.8),
        ([0, 1, 2], [2, 1, 0], 1.0),
    ],
)
def test_r2_threshold_is_exact_for_any_cohort_size(a, b, threshold, copies):
    correlation = PairwiseCorrelation(
        *(np.tile(np.array([dosages], np.int8), copies) for dosages in (a, b))
    )
    assert correlation.r2[0, 0] == pytest.approx(threshold, rel=1e-15)
    assert correlation.reaches(threshold)[0, 0]
    assert not correlation.reaches(threshold + 1e-15)[0, 0]


def test_hardy_weinberg_matches_exact_fractions():
    counts = [triple for triple in product(range(14), repeat=3) if any(triple)] + [
        (400, 30, 70)
    ]

    def weight(ref: int, het: int, alt: int) -> Fraction:
        return Fraction(2**het, factorial(ref) * factorial(het) * factorial(alt))

    def p_value(ref: int, het: int, alt: int) -> float:
        weights = [
            weight(ref - k, het + 2 * k, alt - k)
            for k in range(-(het // 2), min(ref, alt) + 1)
        ]
        return float(
            sum(w for w in weights if w <= weight(ref, het, alt)) / sum(weights)
        )

    np.testing.assert_allclose(
        exact_p_value(*np.array(counts).T),
        [p_value(*triple) for triple in counts],
        rtol=1e-10,
    )
    assert np.isnan(exact_p_value(*np.zeros((3, 1), int)))


@pytest.mark.parametrize(
    "haplotype_shares",
    [(0.6, 0, 0, 0.4), (0.25,) * 4, (0.1, 0.4, 0.5, 0), (0.5, 0.1, 0.05, 0.35)],
)
def test_dprime_bounds_match_genotype_likelihood(haplotype_shares):
    haplotypes = np.random.default_rng(3).choice(4, (2, 80), p=haplotype_shares)
    a = (haplotypes // 2).sum(axis=0)
    b = (haplotypes % 2).sum(axis=0)
    p, q = a.mean() / 2, b.mean() / 2
    d_max = (
        min(p * (1 - q), q * (1 - p))
        if np.cov(a, b)[0, 1] > 0
        else -min(p * q, (1 - p) * (1 - q))
    )

    def likelihood(d: float) -> float:
        haplotype_freqs = np.outer([1 - p, p], [1 - q, q]) + d * np.array(
            [[1, -1], [-1, 1]]
        )
        genotype_probs = np.zeros((3, 3))
        for (i, j), (k, m) in product(np.ndindex(2, 2), repeat=2):
            genotype_probs[i + k, j + m] += (
                haplotype_freqs[i, j] * haplotype_freqs[k, m]
            )
        return genotype_probs[a, b].prod()

    cumulative_likelihood = np.cumsum(
        [likelihood(d_max * percent / 100) for percent in range(101)]
    )
    sums = [[len(a)], [a.sum()], [b.sum()], [a @ b], [((a == 1) & (b == 1)).sum()]]
    expected = np.searchsorted(
        cumulative_likelihood / cumulative_likelihood[-1], [0.05, 0.95]
    )
    np.testing.assert_array_equal(np.ravel(dprime_bounds(*np.array(sums))), expected)
