"""Genome-wide LD analyses that are not restricted to a SNP list."""

from pyspark.sql import DataFrame, SparkSession

from coinherit.operators import (
    blocks,
    genome_wide,
    ld,
    regions,
    segments,
    selection,
    sweeps,
)
from coinherit.operators.cohorts import SUPERPOPULATIONS, Selector
from coinherit.parallel.scratch import run_concurrently, materialize, write_table
from coinherit.queries import sql
from coinherit.queries.defaults import (
    ALL_SUPERPOPULATIONS,
    EUROPEANS,
    resolve_output_folder,
)
from coinherit.study import Study

_BOTH_COMMON = "a.autosomal AND a.common AND b.common"


def ld_window_pairs(
    spark: SparkSession,
    folder: str,
    cohort: Selector = EUROPEANS,
    output: str | None = None,
) -> DataFrame:
    """Precompute all nearby pairs in LD and write them to `output`/pairs for later SNP list lookups."""
    pairs = ld.window_pairs(Study(spark, folder).calls(cohort))
    return write_table(
        pairs,
        f"{resolve_output_folder(spark, output)}/pairs",
        "chrom",
        sort_by=["bp_a"],
    )


LD_WINDOW_PAIRS_SQL = f"""
WITH {sql.cohort(sql.EUR)}, {sql.scores(f"{sql.LATER_PAIR_CONDITION} AND b.pos - a.pos <= 100000")}
SELECT record_a, record_b, chr_a AS chrom, bp_a, bp_b, r2 FROM scores WHERE r2 >= 0.5"""


def ld_table_lookup(
    spark: SparkSession, folder: str, table: str | None = None
) -> DataFrame:
    """Look up the listed SNPs' nearby proxies in the `ld_window_pairs` `table`, building it if omitted."""
    study = Study(spark, folder)
    pairs = (
        spark.read.schema(ld.WINDOW_PAIRS).parquet(table)
        if table
        else ld_window_pairs(spark, folder)
    )
    return ld.look_up_pairs(
        pairs, study.callset.records.join(study.listed, "snp_id", "left_semi")
    )


LD_TABLE_LOOKUP_SQL = f"""
WITH {sql.cohort(sql.EUR)}, {sql.scores(f"{sql.OTHER_INDEX_PAIR_CONDITION} AND abs(b.pos - a.pos) <= 100000")}
SELECT record_a, record_b, chr_a AS chrom, bp_a, bp_b, r2 FROM scores WHERE r2 >= 0.5"""


def ld_decay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute LD decay by distance bin for each super-population."""
    calls = Study(spark, folder).calls(ALL_SUPERPOPULATIONS)
    bins = genome_wide.decay(calls, calls.groups("super_pop", SUPERPOPULATIONS))
    return bins.withColumnRenamed("cohort", "super_pop")


LD_DECAY_SQL = f"""
WITH {sql.cohort(sql.ALL_SUPERPOPULATIONS_FILTER, "super_pop")},
{sql.scores(f"{sql.LATER_PAIR_CONDITION} AND {_BOTH_COMMON} AND b.pos - a.pos < 100000")}
SELECT cohort AS super_pop, (bp_b - bp_a) // 5000 * 5000 AS bin_start, count(*) AS n_pairs,
       avg(r2) AS mean_r2, count(*) FILTER (r2 >= 0.5) AS n_linked
FROM scores WHERE r2 IS NOT NULL GROUP BY ALL"""


def ld_scores(
    spark: SparkSession, folder: str, cohort: Selector = EUROPEANS
) -> DataFrame:
    """Compute the LD score of each common variant, for use in heritability analyses."""
    return genome_wide.ld_scores(Study(spark, folder).calls(cohort))


LD_SCORES_SQL = f"""
WITH {sql.cohort(sql.EUR)},
{sql.scores(f"a.chrom = b.chrom AND {_BOTH_COMMON} AND abs(b.pos - a.pos) <= 100000")}
SELECT record_id, chrom, pos, snp_id, count(r2) AS n_partners, coalesce(sum(r2), 0) AS ld_score,
       coalesce(sum(r2 - (1 - r2) / (n - 2)), 0) AS ld_score_adjusted
FROM records LEFT JOIN scores ON record_a = record_id AND n >= 3
WHERE common AND autosomal GROUP BY ALL"""


def ld_background_level(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each super-population's background LD (noise floor) as the mean r2 of unlinked records."""
    calls = Study(spark, folder).calls(ALL_SUPERPOPULATIONS)
    background_ld = genome_wide.estimate_background_ld(
        calls, calls.groups("super_pop", SUPERPOPULATIONS)
    )
    return background_ld.withColumnRenamed("cohort", "super_pop")


def ld_long_range_search(
    spark: SparkSession, folder: str, cohort: Selector = EUROPEANS
) -> DataFrame:
    """Find near-perfect LD between distant records, which suggests misplaced sequence."""
    return genome_wide.long_range_pairs(Study(spark, folder).calls(cohort))


def ld_reference_panel(
    spark: SparkSession,
    folder: str,
    cohort: Selector = EUROPEANS,
    output: str | None = None,
) -> DataFrame:
    """Build an LD reference panel of approximately independent regions for polygenic scoring.

    Writes the regions' records to `output`/records and their correlation matrices to `output`/matrices.
    Returns each record's sum of r2 within its region.
    """
    output = resolve_output_folder(spark, output)
    records = materialize(
        regions.partition_into_regions(Study(spark, folder).calls(cohort))
    )
    metadata = records.drop("dosages")
    region_records, matrices = run_concurrently(
        spark,
        lambda: write_table(
            metadata, f"{output}/records", "chrom", sort_by=["pos", "record_id"]
        ),
        lambda: write_table(
            regions.compute_correlation_matrices(records), f"{output}/matrices", "chrom"
        ),
    )
    r2_sums = matrices.selectExpr("inline(arrays_zip(record_ids, r))").selectExpr(
        "record_ids AS record_id",
        "aggregate(r, 0D, (total, cell) -> total + coalesce(cell * cell, 0)) AS region_r2",
    )
    return region_records.join(r2_sums, "record_id").select(
        "record_id", "chrom", "pos", "region_no", "region_r2"
    )


def selection_scan(
    spark: SparkSession, folder: str, cohort: Selector = EUROPEANS
) -> DataFrame:
    """Scan for alleles on unusually long shared haplotypes, a signature of recent selection."""
    return sweeps.compute_shared_haplotype_lengths(Study(spark, folder).calls(cohort))


def ld_prune(
    spark: SparkSession, folder: str, cohort: Selector = EUROPEANS
) -> DataFrame:
    """Prune common variants to a subset with no nearby pairs in LD."""
    return selection.prune(Study(spark, folder).calls(cohort))


def ld_components(
    spark: SparkSession, folder: str, cohort: Selector = EUROPEANS
) -> DataFrame:
    """Group all records into the connected components of the strong-LD graph."""
    return selection.find_ld_components(Study(spark, folder).calls(cohort))


def tag_snp_selection(
    spark: SparkSession, folder: str, cohort: Selector = EUROPEANS
) -> DataFrame:
    """Select a small set of tag SNPs that covers every common variant, e.g. for a genotyping array."""
    return selection.select_tags(Study(spark, folder).calls(cohort))


def haplotype_blocks(
    spark: SparkSession, folder: str, cohort: Selector = EUROPEANS
) -> DataFrame:
    """Find haplotype blocks using the four-gamete rule."""
    return blocks.four_gamete_blocks(Study(spark, folder).calls(cohort))


def haplotype_blocks_by_confidence(
    spark: SparkSession, folder: str, cohort: Selector = EUROPEANS
) -> DataFrame:
    """Find haplotype blocks using D-prime confidence intervals. Also supports unphased calls."""
    return blocks.confidence_blocks(Study(spark, folder).calls(cohort))


def shared_haplotype_segments(
    spark: SparkSession, folder: str, cohort: Selector = EUROPEANS
) -> DataFrame:
    """Find all segments of at least 50 common variants and 100,000 bp shared by two cohort haplotypes."""
    return segments.find_shared_segments(Study(spark, folder).calls(cohort))
