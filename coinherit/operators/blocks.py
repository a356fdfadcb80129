"""Haplotype block detection, using the four-gamete test or D' confidence bounds."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinherit.functions.arrays import Batches, Columns, unpack_2bit
from coinherit.functions.dprime_bounds import dprime_bounds
from coinherit.functions.genome import is_autosomal, position_bin
from coinherit.operators.copies import SAME, fold_consecutive_copies, fold_copies
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.ld import WINDOW_BP, pair_columns, pair_schema
from coinherit.parallel.batches import get_ddl_fields, map_partitions
from coinherit.parallel.graphs import cut
from coinherit.parallel.joins import first_per_key
from coinherit.parallel.scratch import materialize
from coinherit.parallel.tiles import Tile, map_nearby_tiles

# Thresholds from Gabriel et al. (2002), in percent.
STRONG_LOWER, STRONG_UPPER = (
    70,
    98,
)  # Minimum lower and upper D' bounds for a pair in strong LD.
RECOMBINED_UPPER = 90  # A pair shows recombination if its upper bound is below this.
STRONG_SHARE = 95  # Minimum percentage of a block's informative (strong or recombined) pairs in strong LD.

# Width, in windows, of the position bins within which overlapping candidate blocks are resolved.
WINDOWS_PER_CONTEST = 64

# Columns of a run: a sequence of consecutive records in one block. The conflict columns identify
# the nearest preceding record that conflicts with the run's first record.
_RUN = (
    *("chrom", "start_bp", "first_record", "end_bp", "last_record", "n_records"),
    *("conflict_bp", "conflict_record", "opens_block", "closed"),
)


def four_gamete_blocks(
    calls: CohortCalls, max_bp: int = WINDOW_BP, min_percent: int = 1
) -> DataFrame:
    """Split common, phased autosomal records into haplotype blocks using the four-gamete test.

    Two records conflict if all four of their allele combinations reach `min_percent` of the
    haplotypes (Wang et al. 2002). A block is extended until the next record conflicts with a record
    in the block, or lies more than `max_bp` after the block's start.
    """
    passthrough_cols = ("chrom", "pos", "record_id", "last_record", "n_records")

    def find_last_conflicts(tile: Tile) -> Columns:
        sums = tile.scores("diploid_haplotypes")
        only_a = sums.sum_a - sums.sum_ab
        only_b = sums.sum_b - sums.sum_ab
        min_gamete_count = reduce(
            np.minimum, [sums.sum_ab, only_a, only_b, sums.n - sums.sum_a - only_b]
        )
        conflicts = (
            tile.paired
            & (min_gamete_count > 0)
            & (100 * min_gamete_count >= min_percent * sums.n)
        )
        last_conflict_idx = len(tile.a) - 1 - conflicts[::-1].argmax(axis=0)
        last_conflict = tile.a.take(
            pa.array(last_conflict_idx, mask=~conflicts.any(axis=0))
        )
        b_columns = {name: tile.b[name] for name in passthrough_cols}
        return b_columns | {
            "conflict_bp": last_conflict["pos"],
            "conflict_record": last_conflict["last_record"],
        }

    columns = (
        "record_id",
        "chrom",
        "pos",
        "diploid_haplotypes",
        "common",
        "phase_known",
    )
    records = materialize(
        calls.where(is_autosomal()).decode(*columns).where("common AND phase_known")
    )
    # Consecutive duplicates always share a block, so collapse them into one row before pairing.
    records = fold_consecutive_copies(records, "diploid_haplotypes").drop("members")
    schema = ", ".join(
        [
            *get_ddl_fields(records, passthrough_cols),
            "conflict_bp bigint, conflict_record bigint",
        ]
    )
    runs = (
        map_nearby_tiles(records, max_bp, find_last_conflicts, schema)
        .groupBy(*passthrough_cols)
        .agg(F.expr("max(struct(conflict_bp, conflict_record)) AS last"))
        .selectExpr(
            "chrom", "pos", "record_id", "pos", "last_record", "n_records", "last.*"
        )
        .selectExpr("*", "false AS opens_block", "false AS closed")
        .toDF(*_RUN)
    )
    blocks = _merge_runs_into_blocks(materialize(runs), max_bp)
    return blocks.select(
        "first_record", "last_record", "chrom", "start_bp", "end_bp", "n_records"
    )


def _merge_runs_into_blocks(runs: DataFrame, max_bp: int) -> DataFrame:
    """Merge runs into blocks, one partition at a time.

    A partition's first block may have started in an earlier partition. However, a record that cannot
    share a block with its immediate predecessor always starts a new one, so block boundaries are
    known from that record on. Runs before it, and the partition's last block, are deferred to the
    next pass.
    """
    partitioned, self_contained = cut(runs, "start_bp", "first_record")
    sorted_runs = partitioned.sortWithinPartitions(
        "chrom", "start_bp", "first_record"
    ).selectExpr("*", f"{self_contained} OR spark_partition_id() = 0 AS nothing_before")
    merged = map_partitions(
        sorted_runs,
        partial(_merge_slice_runs, max_bp),
        ", ".join(get_ddl_fields(runs, runs.columns)),
    )
    if self_contained:
        return merged
    merged = materialize(merged)
    return merged.where("closed").union(
        _merge_runs_into_blocks(merged.where("NOT closed"), max_bp)
    )


def _merge_slice_runs(max_bp: int, batches: Batches) -> Iterator[Columns]:
    if not (batches := list(batches)):
        return
    runs = pa.concat_batches(batches)
    start_bp, first_record, end_bp, last_record, n_records = (
        runs[name].to_numpy() for name in _RUN[1:6]
    )
    conflict_bp, conflict_record = (
        runs[name].fill_null(-(2**63)).to_numpy() for name in _RUN[6:8]
    )
    chrom = runs["chrom"].dictionary_encode().indices.to_numpy()
    opens_block = (
        np.r_[runs["nothing_before"][0].as_py(), chrom[1:] != chrom[:-1]]
        | runs["opens_block"]
    )

    def cannot_merge(row: int, bp: int, record_id: int) -> bool:
        """Return whether the run at `row` cannot share a block with the given earlier record."""
        has_conflict = (conflict_bp[row], conflict_record[row]) >= (bp, record_id)
        return opens_block[row] or start_bp[row] - bp > max_bp or has_conflict

    first_rows = [0]
    closed = np.zeros(len(runs), bool)
    for row in range(1, len(runs)):
        first_row = first_rows[-1]
        if not opens_block[first_row]:
            opens_block[row] = cannot_merge(
                row, end_bp[first_row], last_record[first_row]
            )
            first_rows.append(row)
        elif cannot_merge(row, start_bp[first_row], first_record[first_row]):
            closed[first_row] = opens_block[row] = True
            first_rows.append(row)
    last_rows = np.append(first_rows[1:], len(runs)).astype(np.int64) - 1
    yield {name: runs[name].take(first_rows) for name in _RUN} | {
        "end_bp": end_bp[last_rows],
        "last_record": last_record[last_rows],
        "n_records": np.add.reduceat(n_records, first_rows),
        "opens_block": opens_block[first_rows],
        "closed": closed[first_rows],
    }


def confidence_blocks(calls: CohortCalls, max_bp: int = WINDOW_BP) -> DataFrame:
    """Find haplotype blocks of common autosomal records using the confidence bounds of D'.

    An interval qualifies if its endpoints, and nearly all informative pairs in it, are in strong LD
    (Gabriel et al. 2002). Among overlapping intervals the longest is selected, then the earliest.
    Phase is not used. Duplicate records add no evidence, so they count once in `n_strong` and
    `n_recombined`, but individually in `n_records`. Records outside any block are omitted.
    """
    passthrough_cols = ("record_id", "chrom", "pos", "copies")

    def classify_pairs(tile: Tile) -> Columns:
        scores, pair_mask = tile.scores(), tile.others
        het_a, het_b = (
            (unpack_2bit(side["dosages"]) == 1).astype(np.float32)
            for side in (tile.a, tile.b)
        )
        valid_mask = pair_mask & scores.defined
        sums = (scores.n, scores.sum_a, scores.sum_b, scores.sum_ab, het_a @ het_b.T)
        lower, upper = dprime_bounds(*(matrix[valid_mask] for matrix in sums))
        strong = np.zeros_like(pair_mask)
        recombined = np.zeros_like(pair_mask)
        strong[valid_mask] = (lower >= STRONG_LOWER) & (upper >= STRONG_UPPER)
        recombined[valid_mask] = upper < RECOMBINED_UPPER
        flags = {"strong": strong[pair_mask], "recombined": recombined[pair_mask]}
        return pair_columns(tile, pair_mask, passthrough_cols) | flags

    common_records = fold_copies(
        calls.where(is_autosomal()).decode("record_id", *SAME, "common").where("common")
    )
    schema = (
        f"{pair_schema(common_records, passthrough_cols)}, strong int, recombined int"
    )
    # Cumulative sums over ascending b, then descending a, count the pairs within each interval [a, b].
    window_b_asc = Window.partitionBy("record_a").orderBy("bp_b", "record_b")
    window_a_desc = Window.partitionBy("record_b").orderBy(
        F.desc("bp_a"), F.desc("record_a")
    )
    candidates = (
        map_nearby_tiles(common_records, max_bp, classify_pairs, schema)
        .withColumns(
            {
                f"n_{flag}": F.sum(flag).over(window_b_asc)
                for flag in ("strong", "recombined")
            }
            | {"n_records": F.col("copies_a") + F.sum("copies_b").over(window_b_asc)}
        )
        .withColumns(
            {
                name: F.sum(name).over(window_a_desc)
                for name in ("n_strong", "n_recombined")
            }
        )
        .where(
            f"strong = 1 AND 100 * n_strong >= {STRONG_SHARE} * (n_strong + n_recombined)"
        )
        .selectExpr(
            *("record_a AS first_record", "record_b AS last_record", "chr_a AS chrom"),
            *(
                "bp_a AS start_bp",
                "bp_b AS end_bp",
                "n_records",
                "n_strong",
                "n_recombined",
            ),
        )
    )
    return _select_longest_non_overlapping(candidates, max_bp)


def _select_longest_non_overlapping(candidates: DataFrame, max_bp: int) -> DataFrame:
    """Greedily select candidates by descending length, skipping any that overlap a selected one.

    Candidates near a bin boundary, and those that depend on them, cannot be resolved within that
    bin. They are deferred to the next pass, which shifts the bins by half their width.
    """
    width = WINDOWS_PER_CONTEST * (max_bp + 1)
    columns = candidates.columns
    resolve_partition = partial(_resolve_overlaps, width, max_bp)
    schema = ", ".join([*get_ddl_fields(candidates, columns), "taken boolean"])
    priority = [
        F.expr("start_bp - end_bp"),
        "start_bp",
        F.desc("n_records"),
        "first_record",
    ]
    # Deduplicate by endpoints: however many candidates share them, only the first can be selected.
    candidates = first_per_key(
        candidates, ["chrom", "start_bp", "end_bp"], *priority[2:]
    )
    blocks = []
    for pass_no in count(1):
        offset = pass_no % 2 * (width // 2)
        binned = (
            candidates.withColumn(
                "origin", position_bin(f"start_bp + {offset}", width) * width - offset
            )
            .repartition("chrom", "origin")
            .sortWithinPartitions("chrom", "origin", *priority)
        )
        pass_result = materialize(map_partitions(binned, resolve_partition, schema))
        blocks.append(pass_result.where("taken").select(columns))
        candidates = pass_result.where("NOT taken").select(columns)
        if candidates.isEmpty():
            return reduce(DataFrame.union, blocks)


def _resolve_overlaps(width: int, max_bp: int, batches: Batches) -> Iterator[Columns]:
    """Yield selected (`taken`) and deferred candidates, keeping only one bin's intervals between batches."""
    current_key = None
    for batch in batches:
        chrom = batch["chrom"].dictionary_encode().indices.to_numpy()
        origin = batch["origin"].to_numpy()
        boundaries = (
            np.flatnonzero((chrom[1:] != chrom[:-1]) | (origin[1:] != origin[:-1])) + 1
        )
        for start_idx, end_idx in pairwise([0, *boundaries, len(batch)]):
            rows = batch[start_idx:end_idx]
            if (key := (rows["chrom"][0].as_py(), origin[start_idx])) != current_key:
                current_key = key
                intervals = _IntervalSet(origin[start_idx], width, max_bp)
            selected, deferred = intervals.enter(
                rows["start_bp"].to_numpy(), rows["end_bp"].to_numpy()
            )
            remaining = rows.filter(selected | deferred)
            yield dict(zip(remaining.column_names, remaining.columns)) | {
                "taken": selected[selected | deferred]
            }


class _IntervalSet:
    """The sorted intervals of a bin that are selected or unresolved. Both bin edges start out unresolved.

    Candidates arrive by descending length, so none is longer than a stored interval and each
    overlaps at most two.
    """

    def __init__(self, origin: int, width: int, max_bp: int):
        self._spans = np.array(
            [(low, low + max_bp, False) for low in (origin, origin + width)]
        )

    def enter(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add candidates and return selected and deferred masks, looping per new interval, not per candidate."""
        selected, deferred = np.zeros((2, len(start)), bool)
        rows = np.arange(len(start))
        while True:
            low, high, is_selected = self._spans.T
            first, last = (
                np.searchsorted(high, start[rows]),
                np.searchsorted(low, end[rows], "right") - 1,
            )
            rejected = (first <= last) & (is_selected[first] + is_selected[last] > 0)
            contained = (low[first] <= start[rows]) & (end[rows] <= high[first])
            deferred[rows[contained & ~rejected]] = True
            if not len(pending := np.flatnonzero(~contained & ~rejected)):
                return selected, deferred
            row, first, last = (column[pending[0]] for column in (rows, first, last))
            selected[row], deferred[row] = first > last, first <= last
            endpoints = [
                start[row],
                end[row],
                *self._spans[first : last + 1, :2].ravel(),
            ]
            merged_interval = min(endpoints), max(endpoints), selected[row]
            self._spans = np.vstack(
                [self._spans[:first], merged_interval, self._spans[last + 1 :]]
            )
            rows = rows[pending[1:]]
