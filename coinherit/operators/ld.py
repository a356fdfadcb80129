"""Linkage disequilibrium between records: r2 from dosages, and D and D-prime from haplotypes."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import Columns, nonzero_indices, unpack_2bit
from coinherit.functions.correlation import PairwiseCorrelation
from coinherit.functions.genome import position_bin
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.identifiers import update_ids, update_to_newest
from coinherit.parallel.joins import attach
from coinherit.parallel.scratch import materialize, create_scratch_folder, write_table
from coinherit.parallel.tiles import Kernel, Tile, map_index_tiles, map_nearby_tiles

# Minimum r2 for reporting two variants as linked, and for classifying them as in strong LD.
MIN_R2 = 0.5
STRONG_R2 = 0.8

# Maximum distance between two variants in a windowed comparison, in base pairs.
WINDOW_BP = 100_000

# Maximum number of position ranges a lookup pushes down to the scan. Ranges are coarsened to fit.
MAX_PUSHED_RANGES = 128

LOCATION = ("record_id", "chrom", "pos", "snp_id")
WINDOW_PAIRS = "record_a bigint, record_b bigint, chrom string, bp_a bigint, bp_b bigint, r2 double"

# Output aliases for record columns, which appear in a pair as `<alias>_a` and `<alias>_b`.
_SHORT_NAMES = {
    "record_id": "record",
    "chrom": "chr",
    "pos": "bp",
    "snp_id": "snp",
    "ref_allele": "ref",
    "alt_alleles": "alt",
}


def suffixed_name(column: str, side: str) -> str:
    return f"{_SHORT_NAMES.get(column, column)}_{side}"


def pair_schema(records: DataFrame, carry: Sequence[str]) -> str:
    """Return the DDL schema for the output of `pair_columns`."""
    dtypes = dict(records.dtypes)
    return ", ".join(
        f"{suffixed_name(name, side)} {dtypes[name]}" for side in "ab" for name in carry
    )


def pair_columns(tile: Tile, mask: np.ndarray, carry: Sequence[str]) -> Columns:
    """Return the `carry` columns of both records for each tile cell selected by `mask`."""
    return {
        suffixed_name(name, side): rows[name].take(indices)
        for side, rows, indices in zip("ab", (tile.a, tile.b), nonzero_indices(mask))
        for name in carry
    }


def make_scoring_kernel(
    records: DataFrame, carry: Sequence[str], min_r2: float | None
) -> tuple[Kernel, str]:
    """Return a kernel that emits pairs with their `n`, `r` and `r2`, and its output schema."""

    def kernel(tile: Tile) -> Columns:
        scores = tile.scores()
        mask = tile.paired if min_r2 is None else tile.paired & scores.reaches(min_r2)
        score_columns = {
            "n": scores.n[mask],
            "r": scores.r(mask),
            "r2": scores.r2[mask],
        }
        return pair_columns(tile, mask, carry) | score_columns

    return kernel, f"{pair_schema(records, carry)}, n bigint, r double, r2 double"


def prepare_dosages(
    calls: CohortCalls, carry: Sequence[str] = (), varying: bool = True
) -> DataFrame:
    """Decode the `LOCATION`, `dosages` and `carry` columns of each record for pairwise scoring.

    If `varying` is set, drop records with constant dosages. These are common in small cohorts and
    cannot meet any r2 threshold.
    """
    columns = dict.fromkeys([*LOCATION, "dosages", *carry])
    if not varying:
        return calls.decode(*columns)
    return calls.decode(*columns, "varies").where("varies").drop("varies")


def select_index_records(records: DataFrame, snp_ids: DataFrame) -> DataFrame:
    """Select and checkpoint the decoded records whose full `snp_id` is in `snp_ids`."""
    return materialize(records.join(snp_ids.select("snp_id"), "snp_id", "left_semi"))


def index_and_partners(
    records: DataFrame, snp_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return index and partner records from one scan of the calls; only the dosages are re-read."""
    partners = materialize(records)
    return select_index_records(partners, snp_ids), partners


def index_ld(
    index: DataFrame,
    partners: DataFrame,
    carry: Sequence[str] = LOCATION,
    min_r2: float | None = MIN_R2,
    on: Sequence[str] = ("chrom",),
) -> DataFrame:
    """Compute LD between each decoded index record (a) and every partner (b) with matching `on` keys.

    There is no distance limit. Pairs below `min_r2` are filtered out inside the kernel. If `min_r2`
    is None, all pairs are kept and undefined scores are null. `index` is read twice.
    """
    return map_index_tiles(
        index, partners, on, *make_scoring_kernel(partners, carry, min_r2)
    )


def listed_ld(
    calls: CohortCalls,
    snp_ids: DataFrame,
    carry: Sequence[str] = LOCATION,
    min_r2: float | None = MIN_R2,
    across_chromosomes: bool = False,
    dprime: bool = False,
) -> DataFrame:
    """Compute LD between each record listed in `snp_ids` and every record on its chromosome.

    If `across_chromosomes` is set, compare against all chromosomes. If `dprime` is set, also add
    the columns from `with_dprime`.
    """
    carry = _with_haplotypes(carry, dprime)
    join_keys = () if across_chromosomes else ("chrom",)
    calls = calls.on_listed_chromosomes(snp_ids) if join_keys else calls
    sides = index_and_partners(
        prepare_dosages(calls, carry, varying=min_r2 is not None), snp_ids
    )
    pairs = index_ld(*sides, carry, min_r2, join_keys)
    return with_dprime(pairs) if dprime else pairs


def updated_ld(
    calls: CohortCalls,
    snp_ids: DataFrame,
    merges: DataFrame,
    min_r2: float = MIN_R2,
    dprime: bool = False,
) -> DataFrame:
    """Compute `listed_ld` after a one-hop update of the records' IDs. `snp_ids` is not updated.

    The update is applied to the decoded records, which are far cheaper to shuffle than the calls.
    """
    carry = _with_haplotypes(LOCATION, dprime)
    # A stored table gives Spark accurate size statistics, so a short list does not shuffle every record's ID.
    path = f"{create_scratch_folder(snp_ids.sparkSession, 'sought')}/ids"
    calls = calls.on_listed_chromosomes(
        write_table(with_former_ids(snp_ids, merges, "new_rsid"), path)
    )
    updated = update_ids(prepare_dosages(calls, carry), merges, census=calls.ids).drop(
        "old_id"
    )
    pairs = index_ld(*index_and_partners(updated, snp_ids), carry, min_r2)
    return with_dprime(pairs) if dprime else pairs


def newest_ld(
    calls: CohortCalls,
    snp_ids: DataFrame,
    resolved_merges: DataFrame,
    min_r2: float = MIN_R2,
) -> DataFrame:
    """Compute `listed_ld` with records and `snp_ids` resolved to their latest IDs, so outdated IDs match."""
    latest_ids = update_to_newest(
        snp_ids.select("snp_id"), resolved_merges, spread_by="snp_id"
    )
    calls = calls.on_listed_chromosomes(
        with_former_ids(latest_ids, resolved_merges, "newest_rsid")
    )
    updated = update_to_newest(
        prepare_dosages(calls), resolved_merges, census=calls.ids
    ).drop("old_id", "status")
    return index_ld(*index_and_partners(updated, latest_ids), min_r2=min_r2)


def with_former_ids(
    snp_ids: DataFrame, merges: DataFrame, new_id_column: str
) -> DataFrame:
    """Return `snp_ids` plus the old IDs that `merges` maps to any of them."""
    matching_merges = merges.withColumnRenamed(new_id_column, "snp_id").join(
        snp_ids, "snp_id", "left_semi"
    )
    return snp_ids.select("snp_id").union(matching_merges.select("old_rsid"))


def _with_haplotypes(carry: Sequence[str], wanted: bool) -> Sequence[str]:
    return (*carry, "haplotypes", "phase_known") if wanted else carry


def nearby_ld(
    records: DataFrame,
    carry: Sequence[str],
    min_r2: float | None = MIN_R2,
    window_bp: int = WINDOW_BP,
) -> DataFrame:
    """Compute LD of each decoded record (a) with itself and every later record (b) within `window_bp`."""
    return map_nearby_tiles(
        records, window_bp, *make_scoring_kernel(records, carry, min_r2)
    )


def window_pairs(
    calls: CohortCalls, min_r2: float = MIN_R2, window_bp: int = WINDOW_BP
) -> DataFrame:
    """Return each linked pair of distinct records within `window_bp` once, with the earlier record as a."""
    carry = ("record_id", "chrom", "pos")
    pairs = nearby_ld(
        materialize(prepare_dosages(calls).drop("snp_id")), carry, min_r2, window_bp
    )
    return pairs.where("record_a != record_b").selectExpr(
        "record_a", "record_b", "chr_a AS chrom", "bp_a", "bp_b", "r2"
    )


def look_up_pairs(
    pairs: DataFrame, index: DataFrame, window_bp: int = WINDOW_BP
) -> DataFrame:
    """Look up proxies of the `index` records in a stored `window_pairs` table without reading calls.

    Only the chromosomes and position ranges around the index records are scanned.
    """
    index = materialize(index.selectExpr("record_id AS record_a", "chrom", "pos"))
    both_directions_sql = (
        "stack(2, record_a, bp_a, record_b, bp_b, record_b, bp_b, record_a, bp_a)"
    )
    nearby_pairs = pairs.where(_near_index_predicate(index, window_bp))
    directed_pairs = nearby_pairs.selectExpr(
        f"{both_directions_sql} AS (record_a, bp_a, record_b, bp_b)", "chrom", "r2"
    )
    matched_pairs = attach(
        directed_pairs, index.select("record_a"), ["record_a"], "record_b", "left_semi"
    )
    return matched_pairs.select("record_a", "record_b", "chrom", "bp_a", "bp_b", "r2")


def _near_index_predicate(index: DataFrame, window_bp: int) -> Column:
    """Build a coarse range filter that keeps all pairs with `bp_a` up to `window_bp` before an index record."""
    for bin_width in (10 * window_bp + 1, 1000 * window_bp + 1, 2**62):
        bounds = index.groupBy("chrom", position_bin("pos", bin_width)).agg(
            F.min("pos") - window_bp, F.max("pos")
        )
        if len(ranges := bounds.take(MAX_PUSHED_RANGES + 1)) <= MAX_PUSHED_RANGES:
            predicates = (
                (F.col("chrom") == row.chrom) & F.col("bp_a").between(*row[2:])
                for row in ranges
            )
            return F.col("chrom").isin([row.chrom for row in ranges]) & reduce(
                or_, predicates, F.lit(False)
            )
    return F.lit(True)


def pair_sums(a: str, b: str) -> Column:
    """Compute a per-row struct of `n`, `sum_a`, `sum_b`, `sum_ab` and `r2` from two packed columns."""
    count_fields = ("n", "sum_a", "sum_b", "sum_ab")

    @F.arrow_udf(", ".join([*(f"{name} bigint" for name in count_fields), "r2 double"]))
    def compute_sums(left: pa.Array, right: pa.Array) -> pa.Array:
        scores = PairwiseCorrelation(
            unpack_2bit(left), unpack_2bit(right), aligned=True
        )
        arrays = [
            pa.array(getattr(scores, name).astype(np.int64)) for name in count_fields
        ]
        arrays.append(pa.array(scores.r2, from_pandas=True))
        return pa.StructArray.from_arrays(arrays, [*count_fields, "r2"])

    return compute_sums(
        F.expr(f"nvl2({b}, {a}, NULL)"), F.expr(f"nvl2({a}, {b}, NULL)")
    )


def with_dprime(pairs: DataFrame) -> DataFrame:
    """Replace the `haplotypes` and `phase_known` columns of both sides with `d` and Lewontin's `dprime`.

    Both are null if either record has an unphased heterozygous genotype, since excluding only
    those genotypes would bias the counts.
    """
    output_columns = [
        name
        for name in pairs.columns
        if not name.startswith(("haplotypes", "phase_known"))
    ]
    scaled_d = (
        "if(phase_known_a AND phase_known_b, h.n * h.sum_ab - h.sum_a * h.sum_b, NULL)"
    )
    scaled_d_max = """if(excess >= 0,
        least(h.sum_a * (h.n - h.sum_b), (h.n - h.sum_a) * h.sum_b),
        least(h.sum_a * h.sum_b, (h.n - h.sum_a) * (h.n - h.sum_b)))"""
    return (
        pairs.withColumn("h", pair_sums("haplotypes_a", "haplotypes_b"))
        .withColumn("excess", F.expr(scaled_d))
        .selectExpr(
            *output_columns,
            "try_divide(excess, h.n * h.n) AS d",
            f"try_divide(abs(excess), {scaled_d_max}) AS dprime",
        )
    )
