"""Build an LD reference of approximately independent genomic regions and their correlation matrices.

Minimizing LD between regions is equivalent to maximizing LD within them, which dynamic programming
solves exactly (Privé, 2022). The recurrence is sequential along a chromosome, so it is parallelized over
slices of records. Each slice computes its best total for every combination of entry (the last breakpoint
before it) and exit (the last breakpoint within it). These small tables are chained per chromosome to
choose the entries and exits, and each slice then backtracks to find its own breakpoints.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import (
    Batches,
    Columns,
    to_list_array,
    iter_rows,
    unpack_2bit,
)
from coinherit.functions.correlation import PairwiseCorrelation
from coinherit.functions.genome import is_autosomal
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.ld import LOCATION, WINDOW_BP
from coinherit.parallel.batches import map_groups, map_partitions
from coinherit.parallel.running import Ordered
from coinherit.parallel.scratch import materialize

REGIONS_PER_SLICE = 20

# Scores are summed as fixed-point integers at this scale. Each region incurs a penalty of one unit,
# so ties are broken in favor of the fewest regions.
_UNITS = 2**30
_IMPOSSIBLE = -(2**61)


def partition_into_regions(
    calls: CohortCalls,
    max_records: int = 50,
    min_r2: float = 0.1,
    window_bp: int = WINDOW_BP,
) -> DataFrame:
    """Decode the common autosomal records and assign each a `region_no`, starting at 1 per chromosome.

    A region has at most `max_records` consecutive records, and no two adjacent regions can be merged
    within that limit. The result minimizes the total r2 of cross-region pairs that are within
    `window_bp` and meet `min_r2`.
    """
    columns = (*LOCATION, "tracked_alt", "frequency", "dosages")
    common_records = materialize(
        calls.where(is_autosomal()).decode(*columns, "common").where("common")
    )
    ordered = Ordered.by_columns(common_records, ["chrom"], ["pos", "record_id"])
    ranked = materialize(ordered.sum_before(F.lit(1), "rank"))

    width = REGIONS_PER_SLICE * max_records
    sliced_records = ranked.selectExpr(
        *("chrom", "rank", "pos", "dosages"),
        f"explode(sequence(rank div {width}, (rank + {max_records - 1}) div {width})) AS slice",
    )
    compute_gains = partial(_compute_slice_gains, width, max_records, min_r2, window_bp)
    schema = "chrom string, slice bigint, gains binary, totals binary"
    slices = materialize(
        map_groups(sliced_records, ["chrom", "slice"], compute_gains, schema)
    )
    boundaries = map_groups(
        slices.drop("gains"),
        ["chrom"],
        partial(_resolve_slice_boundaries, max_records),
        "chrom string, slice bigint, entry bigint, exit bigint",
        order=["slice"],
    )
    schema = "chrom string, first_rank bigint, size bigint"
    split_slices = partial(_split_slices_into_regions, width, max_records)
    regions = map_partitions(
        slices.join(boundaries, ["chrom", "slice"]), split_slices, schema
    )
    numbered = Ordered.by_number(
        materialize(regions), ["chrom"], "first_rank"
    ).sum_before(F.lit(1), "before")
    region_assignments = numbered.selectExpr(
        "chrom",
        "before + 1 AS region_no",
        "explode(sequence(first_rank, first_rank + size - 1)) AS rank",
    )
    return ranked.join(region_assignments, ["chrom", "rank"]).select(
        *columns, "region_no"
    )


def compute_correlation_matrices(records: DataFrame) -> DataFrame:
    """Return the ordered `record_ids` and signed `r` matrix of each region from `partition_into_regions`.

    Undefined correlations are null.
    """

    def compute_matrix(batches: Batches) -> Iterator[Columns]:
        region = pa.concat_batches(list(batches))
        dosages = unpack_2bit(region["dosages"])
        size = len(region)
        correlations = pa.array(
            PairwiseCorrelation(dosages, dosages).r(...).ravel(), from_pandas=True
        )
        yield {name: region[name][:1] for name in ("chrom", "region_no")} | {
            "record_ids": to_list_array(region["record_id"], [size]),
            "r": to_list_array(to_list_array(correlations, [size] * size), [size]),
        }

    schema = "chrom string, region_no bigint, record_ids array<bigint>, r array<array<double>>"
    return map_groups(
        records,
        ["chrom", "region_no"],
        compute_matrix,
        schema,
        order=["pos", "record_id"],
    )


def _compute_slice_gains(
    width: int, most: int, min_r2: float, window_bp: int, batches: Batches
) -> Iterator[Columns]:
    """Compute a slice's `gains`: the total within-region LD for each end record and region length."""
    rows = pa.concat_batches(list(batches)).sort_by("rank")
    pos = rows["pos"].to_numpy()
    n_overlap = rows["slice"][0].as_py() * width - rows["rank"][0].as_py()
    if n_overlap >= len(rows):
        return
    r2_by_lag = np.zeros((len(rows), most), np.int64)
    for start in range(0, len(rows), most):
        low = max(start - most, 0)
        end = min(start + most, len(rows))
        scores = PairwiseCorrelation(
            unpack_2bit(rows["dosages"][start:end]),
            unpack_2bit(rows["dosages"][low:end]),
        )
        lag = np.arange(start, end)[:, None] - np.arange(low, end)
        is_linked = scores.reaches(min_r2) & (0 < lag) & (lag < most)
        is_linked &= pos[start:end, None] - pos[low:end] <= window_bp
        r2_by_lag[start + np.nonzero(is_linked)[0], lag[is_linked]] = np.rint(
            scores.r2[is_linked] * _UNITS
        )
    gains = r2_by_lag.cumsum(axis=1)
    for length in range(1, most):
        gains[1:, length] += gains[:-1, length - 1]
    totals = _compute_best_totals(gains[n_overlap:], np.arange(most))[: -most - 1 : -1]
    yield {name: rows[name][:1] for name in ("chrom", "slice")} | {
        "gains": [gains[n_overlap:].tobytes()],
        "totals": [totals.tobytes()],
    }


def _compute_best_totals(gains: np.ndarray, entry_offsets: np.ndarray) -> np.ndarray:
    """Compute the best total up to a breakpoint after each record, with one column per entry offset.

    An entry offset is the number of records between the previous breakpoint and the start of the slice.
    The leading rows represent positions before the slice.
    """
    max_records = gains.shape[1]
    best = np.full((max_records + len(gains), len(entry_offsets)), _IMPOSSIBLE)
    best[max_records - 1 - entry_offsets, np.arange(len(entry_offsets))] = 0
    for row, gains_by_length in enumerate(gains):
        best[max_records + row] = (
            best[row : max_records + row] + gains_by_length[::-1, None]
        ).max(axis=0) - 1
    return best


def _resolve_slice_boundaries(most: int, batches: Batches) -> Iterator[Columns]:
    """For each slice of a chromosome, find the offsets from its start and end back to the last breakpoint."""
    best = np.where(np.arange(most) == 0, 0, _IMPOSSIBLE)
    backpointers = []
    for chrom, totals in iter_rows(batches, "chrom", "totals"):
        candidates = best + np.frombuffer(totals, np.int64).reshape(most, most)
        best = candidates.max(axis=1).clip(_IMPOSSIBLE)
        backpointers.append(candidates.argmax(axis=1))
    offsets = [0]
    for entry_by_exit in reversed(backpointers):
        offsets.append(entry_by_exit[offsets[-1]])
    slice_ids = np.arange(len(backpointers))[::-1]
    yield {
        "chrom": [chrom] * len(slice_ids),
        "slice": slice_ids,
        "entry": offsets[1:],
        "exit": offsets[:-1],
    }


def _split_slices_into_regions(
    width: int, most: int, batches: Batches
) -> Iterator[Columns]:
    columns = ("chrom", "slice", "gains", "entry", "exit")
    for chrom, slice_id, packed_gains, entry_offset, exit_offset in iter_rows(
        batches, *columns
    ):
        gains = np.frombuffer(packed_gains, np.int64).reshape(-1, most)
        best = _compute_best_totals(gains, np.array([entry_offset]))[:, 0]
        breakpoints = [len(gains) - exit_offset]
        while (end := breakpoints[-1]) > 0:
            breakpoints.append(
                end
                - most
                + int(np.argmax(best[end - 1 : end - 1 + most] + gains[end - 1, ::-1]))
            )
        starts = np.array(breakpoints[1:], np.int64)
        sizes = breakpoints[:-1] - starts
        yield {
            "chrom": [chrom] * len(starts),
            "first_rank": slice_id * width + starts,
            "size": sizes,
        }
