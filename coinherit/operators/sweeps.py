"""Selective sweep scan for alleles on unusually long shared haplotypes (Ferrer-Admetlla et al. 2014)."""

from collections import deque
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import Batches, Columns, iter_rows
from coinherit.functions.genome import is_autosomal
from coinherit.functions.measures import Measure
from coinherit.operators.copies import fold_consecutive_copies
from coinherit.operators.genotypes import CohortCalls, rechunk
from coinherit.operators.haplotype_pairs import HaplotypeBlocks
from coinherit.operators.ld import WINDOW_BP
from coinherit.parallel.batches import map_groups
from coinherit.parallel.scratch import materialize
from coinherit.parallel.tiles import WINDOWS_PER_STRETCH, assign_position_bins

_SUM_COLUMNS = ("pairs_ref", "pairs_alt", "reach_ref", "reach_alt")
_POSITION_COLUMNS = ("pos", "n_records", "_owned")


def compute_shared_haplotype_lengths(
    calls: CohortCalls, window_bp: int = WINDOW_BP, n_bins: int = 20
) -> DataFrame:
    """Compute the mean shared haplotype length around each allele of every common autosomal record.

    `length_ref` and `length_alt` are the mean number of records, within `window_bp`, in the matching
    run shared by two carriers of the allele. An unknown allele matches anything. `score` is the log
    of their ratio, and `z` is the score standardized within `n_bins` allele frequency bins.
    """
    blocks = HaplotypeBlocks.of(len(calls.samples))
    decoded = calls.where(is_autosomal()).decode(
        *("record_id", "chrom", "pos", "frequency", "n_dosages", "common"),
        known=Measure("binary", blocks.pack_known),
    )
    records = materialize(decoded.where("common"))
    runs = fold_consecutive_copies(records, "known")
    # Correct for double counting: both directions include the record's own run and each carrier pair.
    length_template = "2 * try_divide(reach_{0}, pairs_{0}) - n_records AS length_{0}"
    length_exprs = map(length_template.format, ("ref", "alt"))
    frequency_bin = f"{n_bins} * bigint(round(2 * n_dosages * frequency)) div (2 * n_dosages) AS bin"
    scores = materialize(
        _sum_shared_lengths(runs.drop("members"), blocks, window_bp)
        .join(runs.select("record_id", "n_records", "members"), "record_id")
        .selectExpr("explode(members) AS record_id", *length_exprs)
        .join(records.selectExpr("record_id", "frequency", frequency_bin), "record_id")
        .withColumn("score", F.expr("ln(length_ref / length_alt)"))
    )
    stddev = F.expr(
        "if(max(score) - min(score) > 1e-12, stddev_pop(score), NULL) AS deviation"
    )
    bin_stats = scores.groupBy("bin").agg(F.avg("score").alias("mean"), stddev)
    return scores.join(F.broadcast(bin_stats), "bin").selectExpr(
        "record_id",
        "frequency",
        "length_ref",
        "length_alt",
        "score",
        "(score - mean) / deviation AS z",
    )


def _sum_shared_lengths(
    runs: DataFrame, blocks: HaplotypeBlocks, window_bp: int
) -> DataFrame:
    """Sum carrier pair counts and match lengths per record and allele, over both scan directions."""

    def scan_matches(batches: Batches) -> Iterator[Columns]:
        """Stream the records in order, tracking each pair's current match length in `lengths`."""
        lengths = np.float32(0)
        window = deque()
        n_in_window = 0
        for chunk in rechunk(batches, 2 * blocks.size):
            same_block = chunk["block_a"][0] == chunk["block_b"][0]
            carrier_masks = (
                (side[:, None] == [[0], [1]]).astype(np.float32)
                for side in blocks.sides(chunk)
            )
            sums = []
            for left, right, (pos, size, owned) in zip(
                *carrier_masks, iter_rows([chunk], *_POSITION_COLUMNS)
            ):
                window.append((pos, size))
                n_in_window += size
                while abs(window[0][0] - pos) > window_bp:
                    n_in_window -= window.popleft()[1]
                lengths = np.minimum(lengths + size, n_in_window) * (
                    left.T @ right[::-1] == 0
                )
                if owned:
                    n_left = left.sum(axis=1)
                    n_right = right.sum(axis=1)
                    totals = np.array(
                        [
                            n_left * n_right,
                            np.vecdot(left @ lengths.astype(np.float64), right),
                        ]
                    )
                    # A block compared with itself counts each pair twice and includes self-pairs.
                    sums.append(
                        (totals - np.outer([1, n_in_window], n_left)) / 2
                        if same_block
                        else totals
                    )
            columns = np.reshape(sums, (-1, len(_SUM_COLUMNS))).T
            yield {"record_id": chunk["record_id"].filter(chunk["_owned"])} | dict(
                zip(_SUM_COLUMNS, columns)
            )

    bin_width = WINDOWS_PER_STRETCH * window_bp + 1
    forward = assign_position_bins(runs, bin_width, before=window_bp).withColumn(
        "onward", F.lit(True)
    )
    backward = assign_position_bins(runs, bin_width, after=window_bp).withColumn(
        "onward", F.lit(False)
    )
    block_pair_rows = blocks.deal(forward.union(backward))
    order = [F.expr(f"if(onward, {name}, ~{name})") for name in ("pos", "record_id")]
    schema = ", ".join(
        ["record_id bigint", *(f"{name} bigint" for name in _SUM_COLUMNS)]
    )
    group_keys = ["chrom", "_stretch", "onward", "block_a", "block_b"]
    partial_sums = map_groups(block_pair_rows, group_keys, scan_matches, schema, order)
    return partial_sums.groupBy("record_id").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
