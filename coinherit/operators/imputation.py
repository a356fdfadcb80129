"""Impute missing dosages and phase from neighbouring records in LD.

Both use the same model: a record's dosage is a sparse linear function of the dosages of its most
correlated neighbours, fitted by stagewise regression. Dosages are sums of haplotypes, so the same weights
also predict the difference between a sample's two haplotypes, which is its phase.

Neighbours are selected from all records in the target's window. When a position bin is skewed, only its
targets are split and every part reads the whole bin, so predictions do not depend on partitioning.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import (
    MISSING,
    Batches,
    Columns,
    centre_rows,
    nonzero_indices,
    pack_2bit,
    safe_divide,
    unpack_2bit,
)
from coinherit.functions.calls import mask_unknown
from coinherit.functions.correlation import PairwiseCorrelation
from coinherit.functions.genome import is_autosomal
from coinherit.functions.measures import Measure
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.ld import WINDOW_BP
from coinherit.parallel.batches import map_groups
from coinherit.parallel.scratch import materialize
from coinherit.parallel.tiles import (
    WINDOWS_PER_STRETCH,
    assign_position_bins,
    split_skewed_groups,
)

NEIGHBOURS = 32

# Each step adds `SHRINKAGE` times the least-squares weight of the most predictive neighbour, provided
# that its squared t statistic exceeds the significance threshold `MIN_EVIDENCE`.
STEPS = 16
SHRINKAGE = 0.5
MIN_EVIDENCE = 8

# Maximum number of records and dosages per block when unpacking targets and candidates.
BLOCK_RECORDS = 128
BLOCK_CELLS = 2**22

# Returns a batch's dosages as visible to the model, and a mask of the records eligible as neighbours.
FeatureExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | bool]]

# Takes a batch of targets and `NEIGHBOURS` rows per target, padded with null rows.
Model = Callable[[pa.RecordBatch, pa.RecordBatch], Columns]


def impute_dosages(calls: CohortCalls, hide_every: int | None = None) -> DataFrame:
    """Predict every missing dosage of the common autosomal records.

    If `hide_every` is set, dosages whose position plus panel `line_no` is a multiple of it are held
    out from the model and also predicted (flagged as `hidden`), so that accuracy can be evaluated.
    """
    samples = calls.names
    line_no = calls.samples["line_no"].to_numpy()

    def extract_features(records: pa.RecordBatch) -> tuple[np.ndarray, bool]:
        dosages = _unpack_column(records, "dosages", len(samples))
        if hide_every:
            pos = records["pos"].fill_null(0).to_numpy()[:, None]
            dosages = mask_unknown(dosages, pos % hide_every != -line_no % hide_every)
        return dosages, True

    def predict_dosages(targets: pa.RecordBatch, neighbours: pa.RecordBatch) -> Columns:
        observed = extract_features(targets)[0]
        predictors = _reshape_per_target(
            centre_rows(extract_features(neighbours)[0])[0]
        )
        is_missing = observed == MISSING
        mean = np.where(
            is_missing.all(axis=1, keepdims=True), 1, centre_rows(observed)[1]
        )
        predicted = np.clip(
            mean
            + np.vecmat(_fit_neighbour_weights(observed, predictors)[0], predictors),
            0,
            2,
        )
        is_held_out = (
            unpack_2bit(targets["dosages"], len(samples))[is_missing] != MISSING
        )
        return _cell_keys(targets, samples, is_missing) | {
            "hidden": is_held_out,
            "imputed": predicted[is_missing],
        }

    return _map_neighbourhoods(
        calls, extract_features, predict_dosages, "imputed double"
    )


def infer_phase(calls: CohortCalls, hide_every: int | None = None) -> DataFrame:
    """Predict which haplotype, `alt_slot` 1 or 2, carries the ALT of each unphased heterozygote.

    If `hide_every` is set, the phase at positions that are multiples of it is held out from the
    model and also predicted (flagged as `hidden`).
    """
    samples = calls.names

    def get_phase_signs(records: pa.RecordBatch) -> np.ndarray:
        slots = _unpack_column(records, "alt_slots", len(samples))
        pos = records["pos"].fill_null(0).to_numpy()
        is_visible = (pos % hide_every != 0)[:, None] if hide_every else True
        return ((slots == 1).view(np.int8) - (slots == 2)) * is_visible

    def extract_features(records: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return _unpack_column(records, "dosages", len(samples)), get_phase_signs(
            records
        ).any(axis=1)

    def predict_phase(targets: pa.RecordBatch, neighbours: pa.RecordBatch) -> Columns:
        dosages = extract_features(targets)[0]
        weights, r = _fit_neighbour_weights(
            dosages,
            _reshape_per_target(centre_rows(extract_features(neighbours)[0])[0]),
        )
        # A small correlation term breaks ties for samples homozygous at every neighbour the fit selected.
        phase_scores = np.vecmat(
            weights + 0.1 * r**3, _reshape_per_target(get_phase_signs(neighbours))
        )
        is_unphased = (dosages == 1) & (get_phase_signs(targets) == 0)
        return _cell_keys(targets, samples, is_unphased) | {
            "hidden": unpack_2bit(targets["alt_slots"], len(samples))[is_unphased]
            != MISSING,
            "alt_slot": np.where(phase_scores[is_unphased] >= 0, 1, 2),
        }

    def pack_alt_slots(genotypes):
        slots = 1 + (genotypes.first == 0).view(np.int8)
        return pack_2bit(
            mask_unknown(slots, genotypes.phased & (genotypes.dosages == 1))
        )

    return _map_neighbourhoods(
        calls,
        extract_features,
        predict_phase,
        "alt_slot int",
        alt_slots=Measure("binary", pack_alt_slots),
    )


def _map_neighbourhoods(
    calls: CohortCalls,
    extract_features: FeatureExtractor,
    model: Model,
    prediction_field: str,
    **measures: Measure,
) -> DataFrame:
    """Apply `model` to small batches of common autosomal records and their neighbours."""
    block_size = max(1, min(BLOCK_RECORDS, BLOCK_CELLS // max(len(calls.samples), 1)))
    targets_per_fit = max(
        1, min(BLOCK_RECORDS, BLOCK_CELLS // max(NEIGHBOURS * len(calls.samples), 1))
    )

    def predict_group(batches: Batches) -> Iterator[Columns]:
        buffered_batches = []
        for batch in batches:
            buffered_batches.append(batch)
            if not batch["_target"][-1].as_py():
                break
        targets = pa.concat_batches(
            [batch.filter(batch["_target"]) for batch in buffered_batches]
        )
        if len(targets):
            pool, neighbour_idx = _select_neighbours(
                targets, chain(buffered_batches, batches), extract_features, block_size
            )
            for start in range(0, len(targets), targets_per_fit):
                rows = neighbour_idx[start : start + targets_per_fit].ravel()
                yield model(
                    targets[start : start + targets_per_fit],
                    pool.take(pa.array(rows, mask=rows < 0)),
                )

    columns = ("record_id", "chrom", "pos", "dosages", "common")
    common_df = materialize(
        calls.where(is_autosomal()).decode(*columns, **measures).where("common")
    )
    binned_df = assign_position_bins(
        common_df, WINDOWS_PER_STRETCH * WINDOW_BP, WINDOW_BP, WINDOW_BP
    )
    replicated_df = (
        split_skewed_groups(binned_df, ["chrom", "_stretch"])
        .selectExpr("*", "explode(sequence(0L, _parts - 1)) AS _for_part")
        .withColumn("_target", F.expr("_owned AND _part = _for_part"))
    )
    schema = f"record_id bigint, sample_name string, hidden boolean, {prediction_field}"
    return map_groups(
        replicated_df,
        ["chrom", "_stretch", "_for_part"],
        predict_group,
        schema,
        [F.desc("_target"), "pos"],
    )


def _select_neighbours(
    targets: pa.RecordBatch,
    candidates: Batches,
    extract_features: FeatureExtractor,
    block_size: int,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the pool of selected neighbours and each target's indices into it, padded with -1.

    Candidates are ranked by highest r2, then lowest ID. Records at the target's own position are
    excluded because they are duplicates with the same missing values. Candidates are streamed, and
    only the current top `NEIGHBOURS` per target are retained between batches.
    """
    pool, pos = targets[:0], targets["pos"].to_numpy()
    top_idx = np.full((len(targets), NEIGHBOURS), -1)
    top_r2 = np.zeros((len(targets), NEIGHBOURS))
    for batch in candidates:
        batch_offset = len(pool)
        pool = pa.concat_batches([pool, batch.sort_by("pos")])
        ids = pool["record_id"].to_numpy()
        pool_pos = pool["pos"].to_numpy()
        for block in (
            slice(start, start + block_size)
            for start in range(0, len(targets), block_size)
        ):
            bounds = pos[block].min() - WINDOW_BP, pos[block].max() + WINDOW_BP + 1
            low, high = batch_offset + np.searchsorted(pool_pos[batch_offset:], bounds)
            dosages, _ = extract_features(targets[block])
            for rows in (
                np.arange(start, min(start + block_size, high))
                for start in range(low, high, block_size)
            ):
                candidate_dosages, is_usable = extract_features(pool.take(rows))
                distance = np.abs(pool_pos[rows] - pos[block, None])
                is_eligible = is_usable & (distance > 0) & (distance <= WINDOW_BP)
                r2 = (
                    np.nan_to_num(PairwiseCorrelation(dosages, candidate_dosages).r2)
                    * is_eligible
                )
                candidate_idx = np.hstack([top_idx[block], np.where(r2 > 0, rows, -1)])
                r2 = np.hstack([top_r2[block], r2])
                top_k = np.lexsort((ids[candidate_idx], -r2))[:, :NEIGHBOURS]
                top_idx[block], top_r2[block] = (
                    np.take_along_axis(values, top_k, 1)
                    for values in (candidate_idx, r2)
                )
        retained_idx, top_idx[top_idx >= 0] = np.unique(
            top_idx[top_idx >= 0], return_inverse=True
        )
        pool = pool.take(retained_idx)
    return pool, top_idx


def _unpack_column(records: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    values = unpack_2bit(records[column], width)
    return (
        values if values.shape[1] else np.full((len(records), width), MISSING, np.int8)
    )


def _reshape_per_target(rows: np.ndarray) -> np.ndarray:
    return rows.astype(np.float64).reshape(-1, NEIGHBOURS, rows.shape[1])


def _fit_neighbour_weights(
    dosages: np.ndarray, predictors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's regression weights on its centred neighbours and its correlations with them.

    Both are computed from the samples whose dosage is known at the target.
    """
    rows = np.arange(len(dosages))
    is_known = dosages != MISSING
    response = centre_rows(dosages)[0].astype(np.float64)
    cross_products = np.matvec(predictors, response)
    residual_ss = np.vecdot(response, response)
    gram = (predictors * is_known[:, None, :]) @ predictors.mT
    scale = safe_divide(1.0, np.linalg.diagonal(gram))
    r = safe_divide(cross_products * np.sqrt(scale), np.sqrt(residual_ss)[:, None])
    weights = np.zeros_like(cross_products)
    for _ in range(STEPS):
        gains = cross_products * cross_products * scale
        best = gains.argmax(axis=1)
        is_significant = (
            gains[rows, best] * is_known.sum(axis=1) > MIN_EVIDENCE * residual_ss
        )
        step = (
            SHRINKAGE * cross_products[rows, best] * scale[rows, best] * is_significant
        )
        weights[rows, best] += step
        residual_ss = residual_ss - step * (2 - SHRINKAGE) * cross_products[rows, best]
        cross_products = cross_products - step[:, None] * gram[rows, best]
    return weights, r


def _cell_keys(
    targets: pa.RecordBatch, samples: pa.Array, marked: np.ndarray
) -> Columns:
    rows, columns = nonzero_indices(marked)
    return {
        "record_id": targets["record_id"].take(rows),
        "sample_name": samples.take(columns),
    }
