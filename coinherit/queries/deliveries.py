"""Validation of newly delivered VCF lines and upserts into the stored data."""

from pyspark.sql import DataFrame, SparkSession

from coinherit.functions.genome import SITE_COLUMNS
from coinherit.operators import deliveries
from coinherit.operators.cohorts import Selector
from coinherit.operators.genotypes import CohortCalls
from coinherit.parallel.scratch import run_concurrently
from coinherit.plans.ingest import validate_vcf
from coinherit.plans.upserts import ReportStore, SiteStore
from coinherit.queries import sql
from coinherit.queries.defaults import EUROPEANS, resolve_output_folder
from coinherit.study import Study


def vcf_header(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leading header lines of each delivered file, stripped and numbered in order."""
    return deliveries.leading_header(Study(spark, folder).table("vcf_lines"))


VCF_HEADER_SQL = f"""
SELECT file_name, row_number() OVER so_far AS header_no, {sql.strip("line_text")} AS line_text
FROM (SELECT DISTINCT * FROM vcf_lines) lines
WINDOW so_far AS (PARTITION BY file_name ORDER BY line_no)
QUALIFY bool_and(starts_with(lines.line_text, '#')) OVER so_far"""


def vcf_validate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the validation error for each invalid delivered line. Quarantine rejected lines in `output`."""
    return validate_vcf(
        spark,
        Study(spark, folder).table("vcf_lines"),
        resolve_output_folder(spark, output),
    )


VCF_VALIDATE_SQL = f"""
WITH {sql.DELIVERED_VARIANTS_CTE},
bad_calls AS (
    SELECT record_id
    FROM (SELECT record_id, alt_alleles, split_part(unnest(calls), ':', 1) AS gt FROM delivered)
    WHERE NOT contains(gt, '.') AND NOT (
        regexp_full_match(gt, '(0|[1-9][0-9]*)([|/](0|[1-9][0-9]*))?')
        AND list_max(try_cast(regexp_extract_all(gt, '[0-9]+') AS DOUBLE[]))
            <= len(string_split(alt_alleles, ','))))
SELECT * FROM (
    SELECT file_name, line_no, reason, true AS rejected FROM checked
    UNION ALL
    SELECT file_name, line_no,
           CASE WHEN pos < lag(pos) OVER (PARTITION BY file_name, chrom ORDER BY line_no)
                THEN 'unsorted' WHEN record_id IN (FROM bad_calls) THEN 'bad_call' END, false
    FROM delivered)
WHERE reason IS NOT NULL"""


def _load_stored_and_delivered_calls(
    study: Study, cohort: Selector | None = None
) -> list[CohortCalls]:
    samples = cohort.select(study.panel) if cohort else study.panel
    return run_concurrently(
        study.spark,
        lambda: study.calls(cohort),
        lambda: CohortCalls.bind(study.delivery, samples),
    )


def variant_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store one record per site in `output`, upsert the delivery, and return each site's outcome."""
    stored, delivered = _load_stored_and_delivered_calls(Study(spark, folder))
    store = SiteStore(spark, resolve_output_folder(spark, output))
    store.load(stored)
    return store.merge(delivered).select(
        *SITE_COLUMNS, "outcome", "snp_id", "file_name", "n_called"
    )


VARIANT_UPSERT_SQL = f"""
WITH {sql.SITE_HISTORY_CTE}, {sql.genotypes(source="sites_after")}
SELECT chrom, pos, ref_allele, alt_alleles,
       CASE WHEN line_no IS NULL THEN 'kept' WHEN known THEN 'updated' ELSE 'inserted' END AS outcome,
       snp_id, file_name, n_called
FROM records"""


def ld_refresh_after_delivery(
    spark: SparkSession,
    folder: str,
    cohort: Selector = EUROPEANS,
    output: str | None = None,
) -> DataFrame:
    """Store the LD report in `output`, refresh it with the delivery, and return each pair's outcome."""
    study = Study(spark, folder)
    stored, delivered = _load_stored_and_delivered_calls(study, cohort)
    store = ReportStore(spark, resolve_output_folder(spark, output), study.listed)
    store.load(stored)
    return store.refresh(delivered)


LD_REFRESH_AFTER_DELIVERY_SQL = f"""
WITH {sql.SITE_HISTORY_CTE},
either AS (FROM sites_before UNION ALL BY NAME FROM delivered),
{sql.genotypes(sql.EUR, "either")}, {sql.scores()},
states AS (SELECT 'before' AS state, record_id, ref_allele, alt_alleles FROM sites_before
           UNION ALL SELECT 'after', record_id, ref_allele, alt_alleles FROM sites_after)
SELECT chr_a AS chrom, bp_a, a.ref_allele AS ref_a, a.alt_alleles AS alt_a,
       bp_b, b.ref_allele AS ref_b, b.alt_alleles AS alt_b,
       max(r2) FILTER (a.state = 'before') AS r2_before, max(r2) FILTER (a.state = 'after') AS r2_after,
       CASE WHEN r2_before IS NULL THEN 'gained' WHEN r2_after IS NULL THEN 'lost' ELSE 'kept' END
           AS outcome
FROM scores JOIN states a ON a.record_id = record_a
JOIN states b ON b.record_id = record_b AND a.state = b.state
WHERE r2 >= 0.5 GROUP BY 1, 2, 3, 4, 5, 6, 7"""


def delivery_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-sample discordance between delivered and stored genotypes, to reveal sample swaps."""
    counts = deliveries.genotype_concordance(
        *_load_stored_and_delivered_calls(Study(spark, folder))
    )
    return counts.selectExpr(
        "sample_name",
        "n_compared",
        "n_discordant",
        "try_divide(n_discordant, n_compared) AS discordance",
    )


DELIVERY_CONCORDANCE_SQL = f"""
WITH {sql.SITE_HISTORY_CTE},
matches AS (
    SELECT sites_before.record_id AS old_id, delivered.record_id AS new_id
    FROM sites_before JOIN delivered USING (chrom, pos, ref_allele, alt_alleles)),
either AS (FROM sites_before WHERE record_id IN (SELECT old_id FROM matches)
           UNION ALL BY NAME FROM delivered),
{sql.genotypes(source="either")},
compared AS (
    SELECT a.sample_name, list_sort([a.a1, a.a2]) IS DISTINCT FROM list_sort([b.a1, b.a2]) AS differ
    FROM matches JOIN genotypes a ON a.record_id = old_id
    JOIN genotypes b ON b.record_id = new_id AND a.sample_name = b.sample_name
    WHERE a.is_called AND b.is_called)
SELECT sample_name, count(differ) AS n_compared, count(*) FILTER (differ) AS n_discordant,
       n_discordant / nullif(n_compared, 0) AS discordance
FROM panel LEFT JOIN compared USING (sample_name) GROUP BY sample_name"""


def delivery_sample_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the best-matching stored sample for each discordant sample in each delivered file."""
    return deliveries.detect_sample_swaps(
        *_load_stored_and_delivered_calls(Study(spark, folder))
    )


DELIVERY_SAMPLE_SWAPS_SQL = f"""
WITH {sql.SITE_HISTORY_CTE},
matches AS (
    SELECT delivered.file_name, sites_before.record_id AS old_id, delivered.record_id AS new_id
    FROM sites_before JOIN delivered USING (chrom, pos, ref_allele, alt_alleles)),
either AS (FROM sites_before WHERE record_id IN (SELECT old_id FROM matches)
           UNION ALL BY NAME FROM delivered),
{sql.genotypes(source="either")},
called AS (
    SELECT record_id, sample_name, list_sort([a1, a2])::VARCHAR AS alleles FROM genotypes WHERE is_called),
fresh AS (SELECT file_name, old_id, sample_name, alleles FROM matches JOIN called ON record_id = new_id),
suspects AS (
    SELECT file_name, a.sample_name, count(*) AS n_compared, avg((a.alleles != b.alleles)::INT) AS discordance
    FROM fresh a JOIN called b ON record_id = old_id AND a.sample_name = b.sample_name
    GROUP BY ALL HAVING 10 * count_if(a.alleles != b.alleles) > n_compared),
candidates AS (
    SELECT suspects.*, b.sample_name AS best_match, count(*) AS match_compared,
           count_if(a.alleles != b.alleles) / count(*) AS match_discordance
    FROM suspects JOIN fresh a USING (file_name, sample_name) JOIN called b ON record_id = old_id
    GROUP BY ALL HAVING 2 * match_compared >= n_compared)
SELECT *, CASE count(*) FILTER (match_discordance <= 0.05) OVER suspect
          WHEN 0 THEN 'unmatched' WHEN 1 THEN 'swapped' ELSE 'ambiguous' END AS status
FROM candidates WINDOW suspect AS (PARTITION BY file_name, sample_name)
QUALIFY 1 = row_number() OVER (suspect ORDER BY match_discordance, match_compared DESC, best_match)"""
