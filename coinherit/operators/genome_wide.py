"""Genome-wide LD statistics that do not require a SNP list."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import (
    Columns,
    centre_rows,
    nonzero_indices,
    safe_divide,
    normalize_rows,
    unpack_2bit,
)
from coinherit.functions.correlation import PairwiseCorrelation
from coinherit.functions.genome import is_autosomal
from coinherit.operators.copies import fold_copies, with_nodes
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.ld import (
    LOCATION,
    MIN_R2,
    WINDOW_BP,
    pair_columns,
    pair_schema,
)
from coinherit.parallel.batches import get_ddl_fields, map_partitions
from coinherit.parallel.scratch import materialize
from coinherit.parallel.tiles import (
    PairRangeFunction,
    Tile,
    map_group_tiles,
    map_nearby_tiles,
)

# Approximate minimum number of records in each random group used to estimate background LD.
BACKGROUND_GROUP = 128

# Target bucket size and minimum number of hyperplanes for the long-range LSH search.
BUCKET_RECORDS = 1024
MIN_PLANES = 4


def ld_scores(calls: CohortCalls, window_bp: int = WINDOW_BP) -> DataFrame:
    """Sum each common autosomal record's r2 with the common records in its window, including itself.

    `ld_score_adjusted` removes the upward bias of r2 in small samples (Bulik-Sullivan et al. 2015).
    """

    def compute_partial_sums(tile: Tile) -> Columns:
        scores = tile.scores()
        is_valid = tile.paired & scores.defined & (scores.n >= 3)
        r2 = np.where(is_valid, scores.r2, 0)
        adjusted_r2 = r2 - safe_divide(is_valid - r2, scores.n - 2)
        terms = {
            "n_partners": is_valid,
            "ld_score": r2,
            "ld_score_adjusted": adjusted_r2,
        }
        copies_a, copies_b = (
            side.ravel().astype(np.float64) for side in tile.sides("copies")
        )
        is_distinct_pair = tile.others
        return {
            "node": pa.concat_arrays([tile.a["record_id"], tile.b["record_id"]])
        } | {
            name: np.concatenate(
                [term @ copies_b, copies_a @ (term * is_distinct_pair)]
            )
            for name, term in terms.items()
        }

    common_df = materialize(
        calls.where(is_autosomal())
        .decode(*LOCATION, "dosages", "common")
        .where("common")
    )
    nodes_df = fold_copies(common_df)
    score_columns = ("n_partners", "ld_score", "ld_score_adjusted")
    schema = "node bigint, n_partners bigint, ld_score double, ld_score_adjusted double"
    sums_df = (
        map_nearby_tiles(nodes_df, window_bp, compute_partial_sums, schema)
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in score_columns))
    )
    return (
        with_nodes(common_df, nodes_df)
        .join(materialize(sums_df), "node")
        .select(*LOCATION, *score_columns)
    )


def _common_records_per_cohort(
    calls: CohortCalls, groups: Mapping[str, np.ndarray]
) -> DataFrame:
    columns = ("record_id", "chrom", "pos", "dosages")
    return calls.where(is_autosomal()).decode_groups(groups, *columns, only="common")


def decay(
    calls: CohortCalls,
    groups: Mapping[str, np.ndarray],
    bin_bp: int = 5_000,
    below_bp: int = WINDOW_BP,
) -> DataFrame:
    """Compute the mean r2 and linked pair count of common autosomal pairs per cohort and distance bin."""

    def compute_partial_sums(tile: Tile) -> Columns:
        scores = tile.scores()
        is_valid = tile.paired & scores.defined
        (pos_a, pos_b), (copies_a, copies_b) = tile.sides("pos"), tile.sides("copies")
        weights = np.where(
            tile.others, copies_a * copies_b, copies_a * (copies_a - 1) // 2
        )[is_valid]
        bins = (pos_b - pos_a)[is_valid] // bin_bp
        n_pairs = np.bincount(bins, weights)
        nonempty_bins = np.flatnonzero(n_pairs)
        return {
            "cohort": pa.repeat(tile.a["cohort"][0], len(nonempty_bins)),
            "bin_start": nonempty_bins * bin_bp,
            "n_pairs": n_pairs[nonempty_bins],
            "r2_sum": np.bincount(bins, weights * scores.r2[is_valid])[nonempty_bins],
            "n_linked": np.bincount(bins, weights * scores.reaches(MIN_R2)[is_valid])[
                nonempty_bins
            ],
        }

    schema = "cohort string, bin_start bigint, n_pairs bigint, r2_sum double, n_linked bigint"
    nodes_df = fold_copies(_common_records_per_cohort(calls, groups), "cohort")
    return (
        map_nearby_tiles(
            nodes_df, below_bp - 1, compute_partial_sums, schema, ["cohort"]
        )
        .groupBy("cohort", "bin_start")
        .agg(
            F.expr("sum(n_pairs) AS n_pairs"),
            F.expr("sum(r2_sum) / sum(n_pairs) AS mean_r2"),
            F.expr("sum(n_linked) AS n_linked"),
        )
    )


def _distant_pair_ranges(gap_bp: float) -> PairRangeFunction:
    """Return a function that pairs each row with later rows beyond `gap_bp` or on another chromosome.

    The group must be sorted by chromosome and position.
    """

    def get_pair_ranges(group: pa.RecordBatch):
        chrom = group["chrom"].dictionary_encode().indices.to_numpy()
        pos = group["pos"].to_numpy()
        chrom_starts = np.flatnonzero(np.diff(chrom, prepend=-1))
        chrom_runs = zip(chrom_starts, np.split(pos, chrom_starts[1:]))
        range_starts = [
            start + np.searchsorted(run, run + gap_bp, "right")
            for start, run in chrom_runs
        ]
        return np.concatenate(range_starts), np.full(len(group), len(group))

    return get_pair_ranges


def estimate_background_ld(
    calls: CohortCalls,
    groups: Mapping[str, np.ndarray],
    max_error: float = 0.05,
    deviations: float = 4,
) -> DataFrame:
    """Estimate the mean r2 between common records on different autosomes for each cohort.

    Each record is hashed into one random group and all cross-chromosome pairs within a group are
    scored, so every pair has the same sampling probability. Groups are sized so that `deviations`
    standard errors are at most `max_error` of the mean. Since r2 lies between 0 and 1, its variance
    is at most its mean, which is about 1 / n or more for n samples. Scoring
    n * (deviations / max_error) ** 2 pairs is therefore sufficient.
    """

    def compute_partial_sums(tile: Tile) -> Columns:
        scores = tile.scores()
        r2 = scores.r2[tile.paired & scores.defined]
        return {
            "cohort": tile.a["cohort"][:1],
            "n_scored": [len(r2)],
            "r2_sum": [r2.sum()],
        }

    common_df = materialize(_common_records_per_cohort(calls, groups))
    zero_counts_df = common_df.sparkSession.range(1).select(
        F.explode(F.lit(list(groups))), F.lit(0)
    )
    sizes_df = materialize(
        common_df.groupBy("cohort", "chrom")
        .count()
        .drop("chrom")
        .union(zero_counts_df)
        .groupBy("cohort")
        .agg(
            F.expr("sum(count) AS n_records"),
            F.expr("(sum(count) * sum(count) - sum(count * count)) div 2 AS n_pairs"),
        )
    )
    min_pairs = math.ceil(
        max(1, *map(len, groups.values())) * (deviations / max_error) ** 2
    )
    n_groups = (
        f"greatest(1, least(n_records div {BACKGROUND_GROUP}, n_pairs div {min_pairs}))"
    )
    # Safe to broadcast: there is one row per cohort in `groups`, which every task already holds.
    bucketed_df = common_df.join(F.broadcast(sizes_df), "cohort").selectExpr(
        *common_df.columns, f"pmod(xxhash64(record_id), {n_groups}) AS hand"
    )
    schema = "cohort string, n_scored bigint, r2_sum double"
    cross_chrom_ranges = _distant_pair_ranges(math.inf)
    means_df = (
        map_group_tiles(
            bucketed_df,
            ["cohort", "hand"],
            ["chrom", "pos"],
            cross_chrom_ranges,
            compute_partial_sums,
            schema,
        )
        .groupBy("cohort")
        .agg(F.expr("try_divide(sum(r2_sum), sum(n_scored)) AS mean_r2"))
    )
    return sizes_df.join(means_df, "cohort", "left")


def long_range_pairs(
    calls: CohortCalls,
    min_r2: float = 0.9,
    gap_bp: int = WINDOW_BP,
    min_call_percent: int = 95,
    miss_probability: float = 0.005,
    prefilter_ratio: float = 0.5,
) -> DataFrame:
    """Find record pairs in near-perfect LD that are far apart or on different chromosomes.

    Only common autosomal records with a high call rate are considered. Scoring all pairs would be
    quadratic, so random-hyperplane locality-sensitive hashing (Charikar 2002) puts records with
    nearly parallel or opposite dosage vectors in the same bucket, and pairs are only compared within
    buckets. Returned scores are exact; a pair at the threshold is missed with a probability of about
    `miss_probability`. Within a bucket, a pair is only scored if the absolute correlation of its
    mean-imputed dosages is at least `prefilter_ratio` times `min_r2`; 0 disables this prefilter.
    """
    passthrough_columns = ("record_id", "chrom")

    def score_candidates(tile: Tile) -> Columns:
        a = unpack_2bit(tile.a["dosages"])
        b = unpack_2bit(tile.b["dosages"])
        approx_r = (
            normalize_rows(centre_rows(a)[0]) @ normalize_rows(centre_rows(b)[0]).T
        )
        pair_mask = tile.paired & (np.abs(approx_r) >= prefilter_ratio * min_r2)
        rows, columns = nonzero_indices(pair_mask)
        scores = PairwiseCorrelation(a[rows], b[columns], aligned=True)
        pair_mask[rows, columns] = meets_threshold = scores.reaches(min_r2)
        return pair_columns(tile, pair_mask, passthrough_columns) | {
            "r2": scores.r2[meets_threshold]
        }

    eligible_df = materialize(
        calls.where(is_autosomal())
        .decode("record_id", "chrom", "pos", "dosages", "common", "n_dosages")
        .where(f"common AND 100 * n_dosages >= {min_call_percent * len(calls.samples)}")
        .drop("common", "n_dosages")
    )
    bucketed_df = _assign_lsh_buckets(
        eligible_df, math.sqrt(min_r2) * min_call_percent / 100, miss_probability
    )
    schema = f"{pair_schema(eligible_df, passthrough_columns)}, r2 double"
    pairs_df = map_group_tiles(
        bucketed_df,
        ["bucket"],
        ["chrom", "pos"],
        _distant_pair_ranges(gap_bp),
        score_candidates,
        schema,
    )
    return pairs_df.selectExpr(
        "least(record_a, record_b) AS record_a",
        "greatest(record_a, record_b) AS record_b",
        "if(record_a < record_b, chr_a, chr_b) AS chr_a",
        "if(record_a < record_b, chr_b, chr_a) AS chr_b",
        "r2",
    ).distinct()


def _assign_lsh_buckets(
    records: DataFrame, min_cosine: float, miss_probability: float
) -> DataFrame:
    """Replicate each record once per LSH table and add its `bucket` in that table."""
    n_planes = max(
        1 + math.ceil(math.log2(max(records.count() / BUCKET_RECORDS, 1))), MIN_PLANES
    )
    collision_probability = min(1 - math.acos(min_cosine) / math.pi, 0.99) ** n_planes
    n_tables = math.ceil(
        math.log(miss_probability) / math.log1p(-collision_probability)
    )

    def assign_buckets(batches):
        for batch in batches:
            centred, _ = centre_rows(unpack_2bit(batch["dosages"]))
            for table in range(n_tables):
                shape = (centred.shape[1], n_planes)
                sign_bits = (
                    centred
                    @ np.random.default_rng(table).standard_normal(shape, np.float32)
                    > 0
                )
                # Hash relative to the first hyperplane so that anticorrelated records share a bucket.
                bucket = (sign_bits[:, 1:] == sign_bits[:, :1]) @ 2 ** np.arange(
                    n_planes - 1
                )
                yield dict(
                    zip(batch.column_names, batch.columns),
                    bucket=bucket * n_tables + table,
                )

    schema = ", ".join([*get_ddl_fields(records, records.columns), "bucket bigint"])
    return map_partitions(records, assign_buckets, schema)
