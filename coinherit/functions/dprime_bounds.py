"""Confidence bounds of |D'| from unphased genotypes, following Gabriel et al. (2002)."""

import numpy as np

# The likelihood is evaluated at D' = 0, 0.01, ..., 1, and the bounds exclude this probability from each tail.
_DPRIME_GRID = np.linspace(0, 1, 101, dtype=np.float32)[:, None]
_TAIL_PROBABILITY = 0.05

_CUMSUM_MATRIX = np.tri(len(_DPRIME_GRID), dtype=np.float32)
_PAIRS_PER_BATCH = 1024


def dprime_bounds(
    n: np.ndarray,
    sum_a: np.ndarray,
    sum_b: np.ndarray,
    sum_ab: np.ndarray,
    n_double_het: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the lower and upper bounds, in percent, for pairs of records from their dosage sums.

    Only samples that are heterozygous at both records have ambiguous phase; the likelihood
    sums over both possible phases for them.
    """
    sums = np.stack([n, sum_a, sum_b, sum_ab, n_double_het]).astype(np.float32)
    batch_starts = range(0, max(len(n), 1), _PAIRS_PER_BATCH)
    lower, upper = np.hstack(
        [
            _compute_bounds(*sums[:, start : start + _PAIRS_PER_BATCH])
            for start in batch_starts
        ]
    )
    return lower, upper


def _compute_bounds(n, sum_a, sum_b, sum_ab, n_double_het) -> np.ndarray:
    n_both = (sum_ab - n_double_het) / 2
    n_only_a = sum_a - n_double_het - n_both
    n_only_b = sum_b - n_double_het - n_both
    n_neither = 2 * (n - n_double_het) - n_both - n_only_a - n_only_b
    p, q = sum_a / (2 * n), sum_b / (2 * n)
    freq_limit = np.where(
        n * sum_ab >= sum_a * sum_b, np.minimum(p, q), np.maximum(p + q - 1, 0)
    )
    freq_both = p * q + _DPRIME_GRID * (freq_limit - p * q)
    freq_both, freq_only_a, freq_only_b, freq_neither = (
        np.maximum(freq, 1e-10)
        for freq in (freq_both, p - freq_both, q - freq_both, 1 - p - q + freq_both)
    )
    log_likelihood = (
        n_both * np.log(freq_both)
        + n_only_a * np.log(freq_only_a)
        + n_only_b * np.log(freq_only_b)
        + n_neither * np.log(freq_neither)
        + n_double_het * np.log(freq_both * freq_neither + freq_only_a * freq_only_b)
    )
    cum_mass = _CUMSUM_MATRIX @ np.exp(
        np.maximum(log_likelihood - log_likelihood.max(axis=0), -50)
    )
    return np.stack(
        [
            (cum_mass < quantile * cum_mass[-1]).sum(axis=0, dtype=np.int8)
            for quantile in (_TAIL_PROBABILITY, 1 - _TAIL_PROBABILITY)
        ]
    )
