"""Exact test of Hardy-Weinberg equilibrium (Wigginton, Cutler and Abecasis 2005)."""

import numpy as np

# Log-probabilities within this tolerance are treated as tied, to allow for rounding error.
_TIE_TOLERANCE = 1e-9


def exact_p_value(
    n_hom_ref: np.ndarray, n_het: np.ndarray, n_hom_alt: np.ndarray
) -> np.ndarray:
    """Return, per record, the total probability of heterozygote counts no more likely than the observed one.

    The result is NaN for a record without genotypes.
    """
    n = n_hom_ref + n_het + n_hom_alt
    n_minor = (2 * np.minimum(n_hom_ref, n_hom_alt) + n_het)[:, None]
    het_counts = n_minor % 2 + 2 * np.arange(n_minor.max() // 2)
    # Each step replaces one homozygote of each kind with two heterozygotes; compute the probability ratio.
    ratio_numerator = np.maximum(n_minor - het_counts, 0) * np.maximum(
        2 * n[:, None] - n_minor - het_counts, 0
    )
    with np.errstate(divide="ignore"):
        log_ratios = np.log(ratio_numerator / ((het_counts + 1) * (het_counts + 2)))
    log_probs = np.hstack([np.zeros((len(n), 1)), np.cumsum(log_ratios, axis=1)])
    observed_log_prob = np.take_along_axis(log_probs, (n_het // 2)[:, None], axis=1)
    weights = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
    p_value = (weights * (log_probs <= observed_log_prob + _TIE_TOLERANCE)).sum(
        axis=1
    ) / weights.sum(axis=1)
    return np.where(n > 0, p_value, np.nan)
