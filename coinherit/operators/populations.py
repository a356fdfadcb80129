"""Compute LD and allele frequencies for multiple cohorts in a single pass over the calls."""

from collections.abc import Collection, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import (
    MISSING,
    Columns,
    membership,
    pack_2bit,
    safe_divide,
    unpack_2bit,
)
from coinherit.functions.measures import Measure
from coinherit.operators.cohorts import Selector, parse_requests
from coinherit.operators.copies import fold_copies, with_nodes
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.ld import (
    LOCATION,
    MIN_R2,
    STRONG_R2,
    index_and_partners,
    index_ld,
    listed_ld,
    pair_columns,
    pair_schema,
)
from coinherit.parallel.joins import attach
from coinherit.parallel.scratch import materialize
from coinherit.parallel.tiles import Tile, map_index_tiles

SampleGroups = Mapping[str, np.ndarray]

# Maximum number of distinct requested cohorts scored in one pass over the calls.
COHORTS_PER_PASS = 256


def allele_frequencies(calls: CohortCalls, level: str = "pop") -> DataFrame:
    """Compute the count and frequency of the full cohort's tracked ALT per record and `level` label."""
    groups = calls.groups(level)
    labels = pa.array(groups, pa.string())
    group_membership = membership(groups.values(), len(calls.samples))

    def count_alleles(chunks):
        for rows, chunk in chunks:
            genotypes = chunk.genotypes
            yield {
                "record_id": np.repeat(rows["record_id"].to_numpy(), len(labels)),
                level: labels.take(np.tile(np.arange(len(labels)), len(rows))),
                "tracked_alt": np.repeat(genotypes.tracked_alt, len(labels)),
                "an": (genotypes.ploidy @ group_membership).ravel(),
                "ac": (
                    genotypes.copies(genotypes.tracked_alt) @ group_membership
                ).ravel(),
            }

    schema = f"record_id bigint, {level} string, tracked_alt int, an bigint, ac bigint"
    return calls.map(count_alleles, schema, ["record_id"]).selectExpr(
        "*", "try_divide(ac, an) AS af"
    )


def ld_per_cohort(
    calls: CohortCalls,
    groups: SampleGroups,
    snp_ids: DataFrame,
    min_r2: float = MIN_R2,
    chroms: Mapping[str, Collection[str]] | None = None,
) -> DataFrame:
    """Compute `listed_ld` for each `cohort` in `groups`, using that cohort's own tracked ALTs."""
    index, partners = (
        side.decode_groups(groups, *LOCATION, "dosages", only="varies", chroms=chroms)
        for side in (calls.listed(snp_ids), calls.on_listed_chromosomes(snp_ids))
    )
    pairs = index_ld(
        materialize(index),
        partners,
        ("cohort", *LOCATION),
        min_r2,
        on=("cohort", "chrom"),
    )
    return pairs.withColumnRenamed("cohort_a", "cohort").drop("cohort_b")


def ld_per_request(
    calls: CohortCalls, requests: DataFrame, snp_ids: DataFrame, min_r2: float = MIN_R2
) -> DataFrame:
    """Compute `listed_ld` for each request's pooled cohort on the requested chromosomes.

    Requests that select the same labels share a cohort, which is scored once.
    """
    labels_by_level = {
        level: F.lit(list(calls.groups(level))).cast("array<string>")
        for level in ("pop", "super_pop")
    }
    labels = F.when(F.col("selected_by") == "pop", labels_by_level["pop"]).otherwise(
        labels_by_level["super_pop"]
    )
    requests = materialize(
        parse_requests(requests)
        .withColumn("codes", F.array_intersect(labels, "codes"))
        .withColumn("cohort", F.concat_ws("\t", "selected_by", "codes"))
    )
    by_cohort = requests.withColumn("chrom", F.explode_outer("chroms")).groupBy(
        "cohort", "selected_by", "codes"
    )
    requested_chroms = F.expr(
        "if(count(chrom) < count(*), NULL, collect_set(chrom)) AS chroms"
    )
    cohorts = materialize(by_cohort.agg(requested_chroms))
    results, cursor = [], ""
    while cursor is not None:
        page = (
            cohorts.where(F.col("cohort") > cursor)
            .sort("cohort")
            .take(COHORTS_PER_PASS)
        )
        groups = {
            row.cohort: calls.members(Selector(row.selected_by, tuple(row.codes)))
            for row in page
        }
        chroms = {row.cohort: row.chroms for row in page}
        results.append(
            materialize(ld_per_cohort(calls, groups, snp_ids, min_r2, chroms))
        )
        cursor = page[-1].cohort if len(page) == COHORTS_PER_PASS else None
    exploded_requests = requests.selectExpr(
        "cohort", "request_id", "explode_outer(array_distinct(chroms)) AS asked"
    )
    pairs = attach(
        reduce(DataFrame.union, results), exploded_requests, ["cohort"], "record_b"
    )
    requested_pairs = pairs.where("asked IS NULL OR asked = chr_a")
    return requested_pairs.selectExpr(
        "request_id", "* EXCEPT (cohort, request_id, asked)"
    )


def proxy_counts(
    calls: CohortCalls, groups: SampleGroups, snp_ids: DataFrame
) -> DataFrame:
    """Return the frequency and the linked, strong and perfect proxy counts per cohort and index record."""
    thresholds = {"n_proxies": MIN_R2, "n_strong": STRONG_R2, "n_perfect": 1.0}

    def count_proxies(tile: Tile) -> Columns:
        scores, non_self_mask = tile.scores(), tile.others
        counts = {
            name: (scores.reaches(r2) & non_self_mask).sum(axis=1)
            for name, r2 in thresholds.items()
        }
        row_indices = np.flatnonzero(counts["n_proxies"])
        output_columns = {
            "cohort": tile.a["cohort"],
            "node": tile.a["record_id"],
        } | counts
        return {
            name: values.take(row_indices) for name, values in output_columns.items()
        }

    columns = ("record_id", "chrom", "pos", "dosages")
    index = materialize(
        calls.listed(snp_ids).decode_groups(groups, *columns, "snp_id", "frequency")
    )
    deduplicated = fold_copies(index, "cohort")
    partners = calls.on_listed_chromosomes(snp_ids).decode_groups(
        groups, *columns, only="varies"
    )
    schema = ", ".join(
        ["cohort string, node bigint", *(f"{name} bigint" for name in thresholds)]
    )
    counts = materialize(
        map_index_tiles(
            deduplicated, partners, ["cohort", "chrom"], count_proxies, schema
        )
        .groupBy("cohort", "node")
        .agg(*(F.sum(name).alias(name) for name in thresholds))
    )
    joined = attach(
        with_nodes(index, deduplicated, "cohort"),
        counts,
        ["cohort", "node"],
        "record_id",
        "left",
    )
    return joined.select(
        "cohort", "record_id", "snp_id", "frequency", *thresholds
    ).fillna(0, list(thresholds))


def find_shared_proxies(
    calls: CohortCalls, groups: SampleGroups, snp_ids: DataFrame, min_r2: float = MIN_R2
) -> DataFrame:
    """Return proxies that meet `min_r2` in every cohort, with their r2 range and the `weakest` cohort."""
    return (
        ld_per_cohort(calls, groups, snp_ids, min_r2)
        .where("record_a != record_b")
        .groupBy("record_a", "record_b", "snp_a", "snp_b")
        .agg(
            F.count("*").alias("n_cohorts"),
            F.min("r2").alias("min_r2"),
            F.max("r2").alias("max_r2"),
            F.expr("min(struct(r2, cohort)).cohort AS weakest"),
        )
        .where(f"n_cohorts = {len(groups)}")
        .drop("n_cohorts")
    )


def compare_cohort_proxies(
    calls: CohortCalls, groups: SampleGroups, snp_ids: DataFrame, min_r2: float = MIN_R2
) -> DataFrame:
    """Return proxies that meet `min_r2` in either of two cohorts, with an `r2_<cohort>` column for each.

    `holds_in` is `both` or the name of the cohort in which the pair meets `min_r2`.
    """
    first, second = groups
    carry = ("record_id", "snp_id")

    def compare_cohorts(tile: Tile) -> Columns:
        scores = {name: tile.scores(f"dosages_{name}") for name in groups}
        cohort_bitmask = scores[first].reaches(min_r2) + 2 * scores[second].reaches(
            min_r2
        ).view(np.int8)
        mask = tile.others & (cohort_bitmask > 0)
        return (
            pair_columns(tile, mask, carry)
            | {f"r2_{name}": scores[name].r2[mask] for name in groups}
            | {
                "holds_in": pa.array([None, first, second, "both"]).take(
                    cohort_bitmask[mask]
                )
            }
        )

    def make_dosage_measure(members: np.ndarray) -> Measure:
        return Measure(
            "binary", lambda genotypes: pack_2bit(genotypes.of_samples(members).dosages)
        )

    measures = {
        f"dosages_{name}": make_dosage_measure(members)
        for name, members in groups.items()
    }
    decoded = calls.on_listed_chromosomes(snp_ids).decode(*carry, "chrom", **measures)
    index, partners = index_and_partners(decoded, snp_ids)
    schema = f"{pair_schema(index, carry)}, r2_{first} double, r2_{second} double, holds_in string"
    return map_index_tiles(index, partners, ["chrom"], compare_cohorts, schema)


def compute_adjusted_ld(
    calls: CohortCalls, snp_ids: DataFrame, min_r2: float = MIN_R2
) -> DataFrame:
    """Return the pooled cohort's proxies, with r2 recomputed after mean-centering within each `pop`.

    Pooling populations with different allele frequencies creates LD that exists in none of them.
    """
    n_samples = len(calls.samples)
    pop_membership = membership(calls.groups("pop").values(), n_samples).astype(
        np.float64
    )

    @F.arrow_udf("double")
    def compute_adjusted_r2(left: pa.Array, right: pa.Array) -> pa.Array:
        a = unpack_2bit(left, n_samples)
        b = unpack_2bit(right, n_samples)
        both_called = (a != MISSING) & (b != MISSING)
        a = a * both_called
        b = b * both_called
        n = both_called @ pop_membership

        def sum_centered_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return safe_divide(
                n * ((x * y) @ pop_membership)
                - (x @ pop_membership) * (y @ pop_membership),
                n,
            ).sum(axis=1)

        denominator = sum_centered_products(a, a) * sum_centered_products(b, b)
        return pa.array(
            np.minimum(safe_divide(sum_centered_products(a, b) ** 2, denominator), 1),
            mask=denominator == 0,
        )

    return (
        listed_ld(calls, snp_ids, ("record_id", "dosages"), min_r2)
        .where("record_a != record_b")
        .withColumn("r2_adjusted", compute_adjusted_r2("dosages_a", "dosages_b"))
        .selectExpr("record_a", "record_b", "r2 AS r2_pooled", "r2_adjusted")
    )
