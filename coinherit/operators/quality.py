"""Quality control for records, samples and chromosomes."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.genome import is_autosomal, is_single_base
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.ld import LOCATION
from coinherit.parallel.running import Ordered
from coinherit.parallel.scratch import materialize


def compute_variant_quality(calls: CohortCalls) -> DataFrame:
    """Compute call rate, minor allele frequency, genotype counts and Hardy-Weinberg p-value per record."""
    return calls.decode(
        "record_id", "call_rate", "maf", "n_hom_ref", "n_het", "n_hom_alt", "hwe_p"
    )


def compute_sample_quality(calls: CohortCalls) -> DataFrame:
    """Compute missingness, heterozygosity and private variant counts per sample over the autosomes."""

    def compute_flags(rows, genotypes):
        is_het = genotypes.first != genotypes.second
        is_carrier = (genotypes.first > 0) | (genotypes.second > 0)
        return {
            "n_called": genotypes.called,
            "n_missing": ~genotypes.called,
            "n_het": is_het,
            "n_hom_alt": is_carrier & ~is_het,
            "n_private": is_carrier
            & (np.count_nonzero(is_carrier, axis=1, keepdims=True) == 1),
        }

    count_columns = ("n_called", "n_missing", "n_het", "n_hom_alt", "n_private")
    return (
        calls.where(is_autosomal())
        .count_per_sample(compute_flags, count_columns)
        .selectExpr(
            "*",
            "try_divide(n_missing, n_called + n_missing) AS missing_rate",
            "try_divide(n_het, n_called) AS het_rate",
        )
    )


def check_sex(calls: CohortCalls) -> DataFrame:
    """Compare each sample's reported gender with the sex inferred from X ploidy (male if mostly haploid)."""

    def compute_flags(rows, genotypes):
        is_chr_x = (np.asarray(rows["chrom"]) == "X")[:, None]
        x_called = genotypes.called & is_chr_x
        return {
            "x_called": x_called,
            "x_haploid": x_called & ~genotypes.diploid,
            "y_called": genotypes.called & ~is_chr_x,
        }

    count_columns = ("x_called", "x_haploid", "y_called")
    inferred_sex_sql = "CASE WHEN 2 * x_haploid > x_called THEN 'male' WHEN x_called > 0 THEN 'female' END"
    status = r"""CASE WHEN inferred IS NULL OR gender IS NULL THEN 'unknown'
                      WHEN gender RLIKE concat(r'(?i)\A\s*', inferred, r'\s*\z') THEN 'match'
                      WHEN gender RLIKE r'(?i)\A\s*(fe)?male\s*\z' THEN 'mismatch'
                      ELSE 'unknown' END AS status"""
    return (
        calls.where("chrom IN ('X', 'Y')")
        .count_per_sample(compute_flags, count_columns, ["chrom"])
        .withColumn("inferred", F.expr(inferred_sex_sql))
        .selectExpr("sample_name", "gender", *count_columns, "inferred", status)
    )


def summarize_chromosomes(records: DataFrame) -> DataFrame:
    """Compute per-chromosome statistics for checking completeness, sort order and plausibility.

    `n_late` counts out-of-order records, whose position is below that of an earlier record in the same
    file. `ts_tv` is the transition/transversion ratio, about 2 in high-quality whole-genome data.
    """
    is_snp = is_single_base() & F.expr("ref_allele != alt_alleles")
    flagged = records.withColumn("is_snp", is_snp).selectExpr(
        *("file_name", "chrom", "record_id", "pos", "ref_allele", "is_snp"),
        "coalesce(alt_alleles, '.') AS alts",
        "is_snp AND concat(ref_allele, alt_alleles) IN ('AG', 'GA', 'CT', 'TC') AS is_transition",
        "coalesce(snp_id, '.') = '.' AS unnamed",
        "filter_status NOT IN ('.', 'PASS') AS failed",
    )
    agg_exprs = (
        "count(*) AS n_records",
        "count(DISTINCT pos, ref_allele, alts) AS n_sites",
        "min(pos) AS min_pos",
        "max(pos) AS max_pos",
        "count_if(is_snp) AS n_snp",
        "count_if(contains(alts, ',')) AS n_multi",
        "count_if(unnamed) AS n_unnamed",
        "count_if(failed) AS n_failed",
        "count_if(pos < farthest) AS n_late",
        "try_divide(count_if(is_transition), count_if(is_snp AND NOT is_transition)) AS ts_tv",
    )
    return (
        Ordered.by_number(flagged, ["file_name", "chrom"], "record_id")
        .max_before(F.col("pos"), "farthest")
        .groupBy("chrom")
        .agg(*map(F.expr, agg_exprs))
    )


class QualityFilterResult(NamedTuple):
    """Records that pass `apply_quality_filters`, decoded for LD scoring, and the removed samples and records."""

    records: DataFrame
    removed_samples: DataFrame
    removed_records: DataFrame


def apply_quality_filters(
    calls: CohortCalls,
    max_missing_percent: int = 10,
    min_call_percent: int = 95,
    min_maf_percent: int = 1,
) -> QualityFilterResult:
    """Remove samples with high missingness, then records that fail QC in the remaining samples.

    Each removed record is labeled with the first `reason` that applies: `filter`, `not_snp`,
    `call_rate` or `frequency`.
    """
    high_missingness_sql = (
        f"100 * n_missing > {max_missing_percent} * (n_called + n_missing)"
    )
    sample_metrics = materialize(compute_sample_quality(calls))
    calls = calls.with_samples(sample_metrics.where(f"NOT {high_missingness_sql}"))
    reason_sql = f"""CASE
        WHEN NOT filter_status <=> 'PASS' THEN 'filter'
        WHEN single_base IS NOT TRUE THEN 'not_snp'
        WHEN n_dosages = 0 OR 100 * n_dosages < {min_call_percent * len(calls.samples)} THEN 'call_rate'
        WHEN 100 * minor_copies < {min_maf_percent} * 2 * n_dosages THEN 'frequency'
    END AS reason"""
    flagged = materialize(
        calls.with_records(calls.records.withColumn("single_base", is_single_base()))
        .decode(
            *LOCATION,
            "filter_status",
            "single_base",
            "n_dosages",
            "minor_copies",
            "dosages",
        )
        .selectExpr(*LOCATION, "dosages", reason_sql)
    )
    return QualityFilterResult(
        flagged.where("reason IS NULL").drop("reason"),
        sample_metrics.where(high_missingness_sql).select(
            "sample_name", "missing_rate"
        ),
        flagged.where("reason IS NOT NULL").drop("dosages"),
    )
