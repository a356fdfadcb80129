"""Sample and chromosome selection queries, and VCF export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.callset import column_lines
from coinherit.functions.genome import chromosome_number
from coinherit.operators import cohorts
from coinherit.operators.cohorts import Selector
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.identifiers import flag_listed_ids
from coinherit.parallel.scratch import run_concurrently
from coinherit.plans.fetch import FLANK_BP, fetch_listed, index_vcf
from coinherit.plans.findings import REJECTED_FILES_PATH
from coinherit.plans.rewrite import export_vcf
from coinherit.queries import sql
from coinherit.queries.defaults import EUROPEANS, resolve_output_folder
from coinherit.sources.text import read_lines, write_findings
from coinherit.study import Study


def sample_binding(spark: SparkSession, folder: str) -> DataFrame:
    """Map each VCF column to a sample by name and by panel position, and flag whether the two match."""
    study = Study(spark, folder)
    loaded_df, staged_df = (
        column_lines(study.table(table)).withColumn("origin", F.lit(origin))
        for origin, table in (("loaded", "vcf_headers"), ("staged", "vcf_lines"))
    )
    return cohorts.compare_sample_mappings(
        loaded_df.union(staged_df), study.panel
    ).select(
        *(
            "origin",
            "file_name",
            "sample_idx",
            "sample_name",
            "on_panel",
            "pop",
            "super_pop",
        ),
        *("positional_name", "agrees"),
    )


SAMPLE_BINDING_SQL = f"""
WITH fields AS (
    SELECT origin, file_name, generate_subscripts(titles[10:], 1)::INT - 1 AS sample_idx,
           unnest(titles[10:]) AS sample_name
    FROM (SELECT 'loaded' AS origin, * FROM ({sql.column_lines("vcf_headers")})
          UNION ALL SELECT 'staged', * FROM ({sql.column_lines("vcf_lines")})))
SELECT origin, file_name, sample_idx, sample_name, line_no IS NOT NULL AS on_panel, pop, super_pop,
       positional_name, sample_name IS NOT DISTINCT FROM positional_name AS agrees
FROM fields LEFT JOIN panel USING (sample_name)
LEFT JOIN (SELECT row_number() OVER (ORDER BY line_no) - 1 AS place, sample_name AS positional_name
           FROM panel) ON place = sample_idx"""


def cohort_select(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the samples for each request. Requests that match none are written to `output` as errors."""
    study = Study(spark, folder)
    requests_df = study.table("cohort_requests")
    errors_df = cohorts.request_errors(requests_df, study.panel)
    write_findings(
        errors_df, f"{resolve_output_folder(spark, output)}/request_errors.tsv"
    )
    return cohorts.request_samples(requests_df, study.panel)


COHORT_SELECT_SQL = f"""
WITH {sql.REQUESTS_CTE}
SELECT request_id, sample_name, selected_by, pop, super_pop,
       row_number() OVER (PARTITION BY request_id ORDER BY line_no)::INT AS sample_no
FROM requested"""


def chromosome_select(
    spark: SparkSession, folder: str, chromosomes=(21, 23, 24)
) -> DataFrame:
    """Return the records on `chromosomes` (23 is X, 24 is Y), flagging those that are in a SNP list."""
    study = Study(spark, folder)
    selected_df = cohorts.select_chromosomes(study.callset.records, chromosomes)
    return flag_listed_ids(selected_df, study.listed, "is_index").select(
        "record_id",
        chromosome_number().alias("task_no"),
        *("chrom", "pos", "snp_id", "ref_allele", "alt_alleles", "is_index"),
    )


CHROMOSOME_SELECT_SQL = f"""
WITH {sql.LISTED_SNPS_CTE}
SELECT record_id, task_no, chrom, pos, snp_id, ref_allele, alt_alleles,
       coalesce(snp_id IN (SELECT snp_id FROM listed), false) AS is_index
FROM variants JOIN (VALUES (21, '21'), (23, 'X'), (24, 'Y')) chosen(task_no, chrom) USING (chrom)"""


def filter_samples_by_position(
    spark: SparkSession,
    folder: str,
    cohort: Selector = EUROPEANS,
    output: str | None = None,
) -> DataFrame:
    """Return a cohort's calls, matching VCF columns to samples by panel position.

    Files whose sample count differs from the panel's are rejected and reported in `output`.
    """
    study = Study(spark, folder)
    callset, rejected_df = cohorts.assign_samples_by_position(
        study.callset, study.panel
    )
    calls, _ = run_concurrently(
        spark,
        lambda: CohortCalls.bind(callset, cohort.select(study.panel)),
        lambda: write_findings(
            rejected_df, f"{resolve_output_folder(spark, output)}/{REJECTED_FILES_PATH}"
        ),
    )
    return calls.decode(
        "record_id", "file_name", "chrom", "pos", "snp_id", "calls"
    ).fillna("", ["calls"])


FILTER_SAMPLES_BY_POSITION_SQL = f"""
WITH {sql.LOADED_VARIANTS_CTE},
renamed AS (
    SELECT * REPLACE ((SELECT list(sample_name ORDER BY line_no) FROM panel) AS sample_names)
    FROM loaded WHERE len(loaded.sample_names) = (SELECT count(*) FROM panel)),
{sql.calls(sql.EUR, "renamed")}
SELECT record_id, file_name, chrom, pos, snp_id, coalesce(kept, '') AS calls
FROM renamed LEFT JOIN kept_calls USING (record_id)"""


def vcf_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write position-sorted VCFs that all have the panel's samples, and return their lines."""
    study = Study(spark, folder)
    output = resolve_output_folder(spark, output)
    export_vcf(spark, study.panel, study.callset, output)
    return read_lines(spark, output)


VCF_EXPORT_SQL = f"""
WITH {sql.LOADED_VARIANTS_CTE}, {sql.calls()},
lines AS (
    SELECT *, 1 AS section FROM ({sql.meta_lines("vcf_headers")})
    UNION ALL BY NAME
    SELECT file_name, 2 AS section, concat_ws(chr(9), {sql.FIXED_COLUMN_HEADER},
               (SELECT string_agg(sample_name, chr(9) ORDER BY place) FROM members)) AS line_text
    FROM ({sql.column_lines("vcf_headers")})
    UNION ALL BY NAME
    SELECT file_name, 3 AS section, chrom, pos, ref_allele, record_id,
           coalesce(alt_alleles, '.') AS alts, coalesce(snp_id, '.') AS id,
           concat_ws(chr(9), chrom, pos, id, ref_allele, alts, coalesce(qual, '.'),
                     coalesce(filter_status, '.'), coalesce(info, '.'), coalesce(format_keys, '.'),
                     kept) AS line_text
    FROM loaded LEFT JOIN kept_calls USING (record_id) WHERE sample_names IS NOT NULL)
SELECT file_name,
       row_number() OVER (PARTITION BY file_name
           ORDER BY section, lines.line_no, chrom, pos, ref_allele, alts, id, record_id) AS line_no,
       line_text
FROM lines"""


def vcf_region_fetch(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the calls as block-gzipped, indexed VCFs, and fetch the records around each list's SNPs."""
    study = Study(spark, folder)
    output = resolve_output_folder(spark, output)
    index_vcf(spark, study.callset, output)
    records_df = fetch_listed(spark, study.listed, output).fillna("", ["calls"])
    return records_df.drop("qual", "filter_status", "info", "format_keys")


VCF_REGION_FETCH_SQL = f"""
WITH {sql.LOADED_VARIANTS_CTE}, {sql.LISTED_SNPS_CTE},
written AS (FROM loaded WHERE sample_names IS NOT NULL),
wanted AS (
    SELECT DISTINCT list_name, near.record_id
    FROM listed JOIN written centre USING (snp_id) JOIN written near
    ON near.chrom = centre.chrom AND near.pos <= centre.pos + {FLANK_BP}
       AND near.pos + greatest(length(near.ref_allele), 1) > centre.pos - {FLANK_BP})
SELECT list_name, file_name, chrom, pos, coalesce(snp_id, '.') AS snp_id, ref_allele,
       coalesce(alt_alleles, '.') AS alt_alleles,
       coalesce(array_to_string([coalesce(calls[i + 1], '.') FOR i IN range(len(sample_names))], chr(9)), '')
           AS calls
FROM wanted JOIN written USING (record_id)"""
