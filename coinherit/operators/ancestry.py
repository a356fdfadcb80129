"""Population structure inference from common autosomal records.

The records stay distributed. Each pass aggregates them into a matrix with one row per sample, and
only that matrix is processed on the driver.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coinherit.functions.arrays import MISSING, centre_rows, membership, unpack_2bit
from coinherit.functions.genome import is_autosomal
from coinherit.operators.cohorts import SUPERPOPULATIONS
from coinherit.operators.genotypes import CohortCalls, rechunk
from coinherit.parallel.batches import sum_matrices
from coinherit.parallel.scratch import materialize

MAX_PASSES = 200

# Subspace iteration settings: the number of basis vectors, and the relative residual at which
# an eigenvector is considered converged.
BASIS_WIDTH = 64
AXIS_RESIDUAL = 0.005

# A sample's admixture proportions have converged once its mean log-likelihood is provably within
# this tolerance of the maximum.
MIX_TOLERANCE = 0.0002


def _common_dosages(calls: CohortCalls) -> DataFrame:
    return (
        calls.where(is_autosomal())
        .decode("dosages", "common")
        .where("common")
        .drop("common")
    )


def _dosage_chunks(batch: pa.RecordBatch, n_samples: int) -> Iterator[np.ndarray]:
    # Use smaller chunks because the models keep several floating-point copies of each in memory.
    return (
        unpack_2bit(chunk["dosages"], n_samples)
        for chunk in rechunk([batch], 4 * n_samples)
    )


def _matrices_to_long_format(
    calls: CohortCalls, key: str, labels: Sequence, **matrices: np.ndarray
) -> DataFrame:
    """Unpivot samples-by-`labels` matrices into one row per sample and label."""
    sample_idx, label_idx = np.indices((len(calls.samples), len(labels))).reshape(2, -1)
    columns = {"sample_name": calls.names.take(sample_idx), key: labels.take(label_idx)}
    columns |= {
        name: matrix[sample_idx, label_idx] for name, matrix in matrices.items()
    }
    return calls.records.sparkSession.createDataFrame(pa.table(columns))


def principal_components(calls: CohortCalls, n_components: int = 4) -> DataFrame:
    """Compute the top eigenvectors of the standardized sample covariance (Patterson et al. 2006)."""
    records = materialize(_common_dosages(calls))
    n_samples = len(calls.samples)
    n_records = records.count()
    raw_eigenvalues = np.zeros(0)
    eigenvectors = np.zeros((n_samples, 0))
    if n_records and n_samples >= n_components:
        raw_eigenvalues, eigenvectors = _top_eigenvectors(
            records, n_samples, n_components
        )
    component_ids = np.arange(1, len(raw_eigenvalues) + 1, dtype=np.int32)
    eigenvalues = np.broadcast_to(
        raw_eigenvalues / max(n_records, 1), eigenvectors.shape
    )
    return _matrices_to_long_format(
        calls,
        "component",
        component_ids,
        eigenvalue=eigenvalues,
        coordinate=eigenvectors,
    )


def _top_eigenvectors(
    records: DataFrame, n_samples: int, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top eigenpairs by subspace iteration, without building the full covariance matrix."""
    basis_size = min(max(BASIS_WIDTH, 2 * n_components), n_samples)
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((n_samples, basis_size))
    ).Q

    def make_covariance_multiplier(vectors: np.ndarray):
        def multiply_batch(batch):
            for dosages in _dosage_chunks(batch, n_samples):
                centred, mean = centre_rows(dosages)
                standardized = centred / np.sqrt(mean * (1 - mean / 2))
                yield standardized.T @ (standardized @ vectors)

        return multiply_batch

    for _ in range(MAX_PASSES):
        cov_product = sum_matrices(
            records, make_covariance_multiplier(basis), basis.shape
        )
        eigenvalues, rotation = np.linalg.eigh(basis.T @ cov_product)
        eigenvalues = eigenvalues[::-1][:n_components]
        rotation = rotation[:, ::-1][:, :n_components]
        eigenvectors = basis @ rotation
        residuals = np.linalg.norm(
            cov_product @ rotation - eigenvectors * eigenvalues, axis=0
        )
        if (
            residuals <= AXIS_RESIDUAL * np.maximum(eigenvalues, 1e-6 * eigenvalues[0])
        ).all():
            largest_entries = eigenvectors[
                np.abs(eigenvectors).argmax(axis=0), np.arange(n_components)
            ]
            return np.maximum(eigenvalues, 0), eigenvectors * np.sign(largest_entries)
        basis = np.linalg.qr(cov_product).Q
    raise RuntimeError(
        f"the principal components did not settle in {MAX_PASSES} passes"
    )


def _smoothed_frequencies(
    alt_counts: np.ndarray, total_counts: np.ndarray
) -> np.ndarray:
    """Return allele frequencies with Laplace smoothing, so that no allele has zero probability."""
    return (alt_counts + 1) / (total_counts + 2)


def _allele_copies(dosages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the allele counts of the tracked ALT and of REF; both are 0 for a missing dosage."""
    has_dosage = dosages != MISSING
    return (dosages * has_dosage).astype(np.float32), (
        (2 - dosages) * has_dosage
    ).astype(np.float32)


def assign_superpopulations(
    calls: CohortCalls, test_every: int | None = 5
) -> DataFrame:
    """Predict each sample's super-population by maximum likelihood over the allele frequencies.

    Labelled samples whose `line_no` is a multiple of `test_every` are held out as the test set.
    Training samples are scored leave-one-out, so that mislabelled samples can be detected.
    """
    n_samples = len(calls.samples)
    line_no = calls.samples["line_no"].to_numpy()
    held_out = line_no % test_every == 0 if test_every else np.zeros(n_samples, bool)
    label_matrix = membership(
        calls.groups("super_pop", SUPERPOPULATIONS).values(), n_samples
    )
    train_labels = label_matrix * ~held_out[:, None]

    def compute_log_likelihoods(batch):
        for dosages in _dosage_chunks(batch, n_samples):
            alt, ref = _allele_copies(dosages)
            alt_counts = alt @ train_labels
            totals = (alt + ref) @ train_labels
            freqs = _smoothed_frequencies(alt_counts, totals)
            log_likelihoods = alt.T @ np.log(freqs) + ref.T @ np.log1p(-freqs)
            for label, members in enumerate(map(np.flatnonzero, train_labels.T)):
                own_alt = alt[:, members]
                own_ref = ref[:, members]
                freqs = _smoothed_frequencies(
                    alt_counts[:, [label]] - own_alt,
                    totals[:, [label]] - own_alt - own_ref,
                )
                log_likelihoods[members, label] = (
                    own_alt * np.log(freqs) + own_ref * np.log1p(-freqs)
                ).sum(0)
            yield log_likelihoods

    log_likelihoods = sum_matrices(
        _common_dosages(calls), compute_log_likelihoods, train_labels.shape
    )
    best_label = np.where(train_labels.any(axis=0), log_likelihoods, -np.inf).argmax(
        axis=1
    )
    roles = np.where(
        label_matrix.any(axis=1), np.where(held_out, "test", "train"), "unlabelled"
    )
    predicted = pa.array(SUPERPOPULATIONS).take(
        pa.array(best_label, mask=np.full(n_samples, not train_labels.any()))
    )
    result = calls.samples.select(["sample_name", "super_pop"])
    result = result.append_column("sample_role", pa.array(roles)).append_column(
        "predicted", predicted
    )
    return calls.records.sparkSession.createDataFrame(result)


def estimate_admixture(
    calls: CohortCalls, groups: Mapping[str, np.ndarray]
) -> DataFrame:
    """Estimate each sample's maximum-likelihood admixture proportions over a few reference `groups`.

    The log-likelihood is concave in the proportions, so Newton's method converges in a few passes,
    and the directional derivative towards the best single group bounds the optimality gap.
    """
    records = materialize(_common_dosages(calls))
    n_samples = len(calls.samples)
    n_groups = len(groups)
    in_group = membership(groups.values(), n_samples)

    def compute_derivatives(proportions: np.ndarray):
        weights = proportions.T.astype(np.float32)

        def compute_partial_sums(batch):
            for dosages in _dosage_chunks(batch, n_samples):
                alt, ref = _allele_copies(dosages)
                freqs = _smoothed_frequencies(alt @ in_group, (alt + ref) @ in_group)
                p = freqs @ weights
                alt_term, ref_term = alt / p, ref / (1 - p)
                # Proportions sum to 1, so only the differences between group frequencies matter.
                freqs -= freqs.mean(axis=1, keepdims=True)
                freq_products = (freqs[:, :, None] * freqs[:, None, :]).reshape(
                    len(freqs), -1
                )
                yield np.column_stack(
                    [
                        (dosages != MISSING).sum(axis=0),
                        (alt * np.log(p) + ref * np.log1p(-p)).sum(axis=0),
                        (alt_term - ref_term).T @ freqs,
                        (alt_term / p + ref_term / (1 - p)).T @ freq_products,
                    ]
                )

        sums = sum_matrices(
            records,
            compute_partial_sums,
            (n_samples, 2 + n_groups + n_groups * n_groups),
        )
        means = sums / np.maximum(sums[:, :1], 1)
        return (
            means[:, 1],
            means[:, 2 : 2 + n_groups],
            means[:, 2 + n_groups :].reshape(-1, n_groups, n_groups),
        )

    proportions = np.full((n_samples, n_groups), 1 / n_groups)
    best_proportions = proportions.copy()
    best_log_likelihood = np.full(n_samples, -np.inf)
    for _ in range(MAX_PASSES):
        log_likelihood, gradient, neg_hessian = compute_derivatives(proportions)
        unconverged = (
            gradient.max(axis=1) - (gradient * proportions).sum(axis=1) > MIX_TOLERANCE
        )
        if not unconverged.any():
            return _matrices_to_long_format(
                calls, "ancestry", pa.array(groups, pa.string()), proportion=proportions
            )
        overshot = unconverged & (log_likelihood < best_log_likelihood - 1e-6)
        accepted = unconverged & ~overshot
        best_proportions[accepted], best_log_likelihood[accepted] = (
            proportions[accepted],
            log_likelihood[accepted],
        )
        proportions[accepted] = _newton_step(
            proportions[accepted], gradient[accepted], neg_hessian[accepted]
        )
        proportions[overshot] = (proportions[overshot] + best_proportions[overshot]) / 2
    raise RuntimeError(f"the ancestry mixes did not settle in {MAX_PASSES} passes")


def _newton_step(
    proportions: np.ndarray, gradient: np.ndarray, neg_hessian: np.ndarray
) -> np.ndarray:
    """Return the proportions that maximize each sample's quadratic model, trying every subset of groups."""
    n_groups = proportions.shape[1]
    neg_hessian = neg_hessian + 1e-7 * np.eye(n_groups)
    linear_term = gradient + np.matvec(neg_hessian, proportions)
    best_proportions = proportions.copy()
    best_gain = np.zeros(len(proportions))
    for support in map(
        np.flatnonzero, filter(any, product((False, True), repeat=n_groups))
    ):
        kkt_matrix = np.pad(
            neg_hessian[:, support][:, :, support],
            ((0, 0), (0, 1), (0, 1)),
            constant_values=1,
        )
        kkt_matrix[:, -1, -1] = 0
        rhs = np.pad(linear_term[:, support], ((0, 0), (0, 1)), constant_values=1)
        candidate = np.zeros_like(proportions)
        candidate[:, support] = np.linalg.solve(kkt_matrix, rhs[..., None])[:, :-1, 0]
        step = candidate - proportions
        gain = np.vecdot(step, gradient - np.matvec(neg_hessian, step) / 2)
        improved = (candidate >= 0).all(axis=1) & (gain > best_gain)
        best_proportions[improved], best_gain[improved] = (
            candidate[improved],
            gain[improved],
        )
    return best_proportions
