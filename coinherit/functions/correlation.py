"""Pearson correlation of dosage vectors, over the samples that are non-missing in both.

All sums are integers that are exactly representable in floating point, so scores do not depend on
sample order or partitioning, and uncorrelated records score exactly 0.
"""

from fractions import Fraction
from functools import cached_property

import numpy as np

from coinherit.functions.arrays import MISSING

# Up to this many samples, a product of two sums stays below 2**24 and is exact in float32.
_MAX_FLOAT32_SAMPLES = 2048


class PairwiseCorrelation:
    """Sums and correlations between every row of `a` and every row of `b`.

    With `aligned`, each row of `a` is compared only with the corresponding row of `b`.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, aligned: bool = False):
        self._aligned = aligned
        self._exact = np.float32 if a.shape[1] <= _MAX_FLOAT32_SAMPLES else np.float64
        self._shape = (len(a),) if aligned else (len(a), len(b))
        self._a, self._known_a = _values_and_mask(a)
        self._b, self._known_b = _values_and_mask(b)
        self.n = self._sums(self._known_a, self._known_b)
        self.sum_a = self._sums(self._a, self._known_b)
        self.sum_b = self._sums(self._known_a, self._b)
        self.sum_ab = self._sums(self._a, self._b)

    def _sums(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sums = (left * right).sum(axis=1) if self._aligned else left @ right.T
        return np.broadcast_to(sums.astype(self._exact, copy=False), self._shape)

    @cached_property
    def cov(self) -> np.ndarray:
        """The covariance times n squared; `var_a` and `var_b` use the same scaling."""
        return (self.n * self.sum_ab - self.sum_a * self.sum_b).astype(np.float64)

    @cached_property
    def var_a(self) -> np.ndarray:
        return (
            self.n * self._sums(self._a * self._a, self._known_b)
            - self.sum_a * self.sum_a
        )

    @cached_property
    def var_b(self) -> np.ndarray:
        return (
            self.n * self._sums(self._known_a, self._b * self._b)
            - self.sum_b * self.sum_b
        )

    @cached_property
    def r2(self) -> np.ndarray:
        """The squared correlation; NaN where there are no shared samples or either vector is constant."""
        with np.errstate(invalid="ignore"):
            return (
                self.cov
                * self.cov
                / np.multiply(self.var_a, self.var_b, dtype=np.float64)
            )

    def r(self, indices: np.ndarray | tuple) -> np.ndarray:
        """Return the signed correlation at `indices`."""
        return np.sign(self.cov[indices]) * np.sqrt(self.r2[indices])

    @property
    def defined(self) -> np.ndarray:
        return ~np.isnan(self.r2)

    def reaches(self, threshold: float) -> np.ndarray:
        """Return a mask of where r2 is at least `threshold`, treating the threshold as an exact decimal."""
        meets_threshold = self.r2 >= threshold
        exact_threshold = Fraction(str(threshold))
        if self._a.shape[1] ** 4 * exact_threshold.denominator < 2**52:
            return meets_threshold
        # In large cohorts rounding error can flip the comparison, so recheck borderline scores with integers.
        borderline = np.abs(self.r2 - threshold) < 1e-12
        cov, var_a, var_b = (
            moment[borderline].astype(np.int64).astype(object)
            for moment in (self.cov, self.var_a, self.var_b)
        )
        meets_threshold[borderline] = (
            cov * cov * exact_threshold.denominator
            >= var_a * var_b * exact_threshold.numerator
        )
        return meets_threshold


def _values_and_mask(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    known = values != MISSING
    filled = (values * known).astype(np.float32)
    if (known == known[:1]).all():
        # In complete call sets all rows share one mask, which reduces five of the six products to vectors.
        known = known[:1]
    return filled, known.astype(np.float32)
