"""Quality control of records, samples and chromosomes."""

from pyspark.sql import DataFrame, SparkSession

from coinherit.operators import quality
from coinherit.operators.cohorts import Selector
from coinherit.operators.ld import index_ld, select_index_records
from coinherit.parallel.scratch import run_concurrently
from coinherit.queries import sql
from coinherit.queries.defaults import EUROPEANS, resolve_output_folder
from coinherit.sources.text import write_tsv
from coinherit.study import Study


def variant_qc(
    spark: SparkSession, folder: str, cohort: Selector = EUROPEANS
) -> DataFrame:
    """Compute each record's call rate, minor allele frequency and Hardy-Weinberg exact test p-value."""
    return quality.compute_variant_quality(Study(spark, folder).calls(cohort))


VARIANT_QC_SQL = f"""
WITH {sql.cohort(sql.EUR)},
counts AS (
    SELECT record_id, avg(is_called::INT) AS call_rate,
           least(avg(dosage), avg(2 - dosage)) / 2 AS maf, count(a2) FILTER (dosage = 0) AS n_hom_ref,
           count(a2) FILTER (dosage = 1) AS n_het, count(a2) FILTER (dosage = 2) AS n_hom_alt
    FROM dosages GROUP BY record_id),
outcomes AS (
    SELECT record_id, shift, (n_het + 2 * shift) * ln(2) - lgamma(n_het + 2 * shift + 1)
           - lgamma(n_hom_ref - shift + 1) - lgamma(n_hom_alt - shift + 1) AS log_odds
    FROM (SELECT *, unnest(range(-(n_het // 2), least(n_hom_ref, n_hom_alt) + 1)) AS shift
          FROM counts WHERE n_hom_ref + n_het + n_hom_alt > 0)),
tests AS (
    SELECT record_id, sum(odds) FILTER (log_odds <= observed + 1e-9) / sum(odds) AS hwe_p
    FROM (SELECT *, exp(log_odds - max(log_odds) OVER same_record) AS odds,
                 max(log_odds) FILTER (shift = 0) OVER same_record AS observed
          FROM outcomes WINDOW same_record AS (PARTITION BY record_id))
    GROUP BY record_id)
SELECT * FROM counts LEFT JOIN tests USING (record_id)"""


def sample_qc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sample's missingness, heterozygosity and private variant count on the autosomes."""
    return quality.compute_sample_quality(Study(spark, folder).calls()).drop(
        "line_no", "super_pop", "gender"
    )


SAMPLE_QC_SQL = f"""
WITH {sql.cohort()},
autosomal AS (
    SELECT *, a1 > 0 OR a2 > 0 AS carrier,
           count(*) FILTER (a1 > 0 OR a2 > 0) OVER (PARTITION BY record_id) AS n_carriers
    FROM genotypes WHERE {sql.AUTOSOMAL_FILTER})
SELECT sample_name, panel.pop, count(a1) AS n_called, count(record_id) - count(a1) AS n_missing,
       count(*) FILTER (a1 != a2) AS n_het,
       count(*) FILTER (a1 > 0 AND a1 = coalesce(a2, a1)) AS n_hom_alt,
       count(*) FILTER (carrier AND n_carriers = 1) AS n_private,
       n_missing / nullif(count(record_id), 0) AS missing_rate, n_het / nullif(n_called, 0) AS het_rate
FROM panel LEFT JOIN autosomal USING (sample_name) GROUP BY sample_name, panel.pop"""


def sex_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sample's reported gender with the ploidy of its X calls to find mislabelled samples."""
    return quality.check_sex(Study(spark, folder).calls())


SEX_CHECK_SQL = f"""
WITH {sql.LOADED_VARIANTS_CTE}, sex_linked AS (FROM loaded WHERE chrom IN ('X', 'Y')),
{sql.genotypes(source="sex_linked")}
SELECT sample_name, gender, count(a1) FILTER (chrom = 'X') AS x_called,
       count(a1) FILTER (chrom = 'X' AND a2 IS NULL) AS x_haploid,
       count(a1) FILTER (chrom = 'Y') AS y_called,
       CASE WHEN x_called > 0 THEN if(x_haploid > x_called / 2, 'male', 'female') END AS inferred,
       CASE inferred || ' ' || lower({sql.strip("gender")})
            WHEN 'male male' THEN 'match' WHEN 'female female' THEN 'match'
            WHEN 'male female' THEN 'mismatch' WHEN 'female male' THEN 'mismatch'
            ELSE 'unknown' END AS status
FROM panel LEFT JOIN genotypes USING (sample_name) GROUP BY sample_name, gender"""


def shard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each loaded chromosome to check completeness, sort order and plausibility."""
    return quality.summarize_chromosomes(Study(spark, folder).callset.records)


SHARD_SUMMARY_SQL = """
WITH flagged AS (
    SELECT *, regexp_full_match(ref_allele || '>' || alt_alleles, 'A>G|G>A|C>T|T>C') AS ts,
           regexp_full_match(ref_allele || '>' || alt_alleles, '[AG]>[CT]|[CT]>[AG]') AS tv,
           pos < max(pos) OVER (PARTITION BY file_name, chrom ORDER BY record_id) AS late
    FROM variants)
SELECT chrom, count(*) AS n_records,
       count(DISTINCT (pos, ref_allele, coalesce(alt_alleles, '.'))) AS n_sites,
       min(pos) AS min_pos, max(pos) AS max_pos, count(*) FILTER (ts OR tv) AS n_snp,
       count(*) FILTER (contains(alt_alleles, ',')) AS n_multi,
       count(*) FILTER (snp_id IS NULL OR snp_id = '.') AS n_unnamed,
       count(*) FILTER (filter_status NOT IN ('.', 'PASS')) AS n_failed, count(*) FILTER (late) AS n_late,
       count(*) FILTER (ts) / nullif(count(*) FILTER (tv), 0) AS ts_tv
FROM flagged GROUP BY chrom"""


def ld_after_qc(
    spark: SparkSession,
    folder: str,
    cohort: Selector = EUROPEANS,
    output: str | None = None,
) -> DataFrame:
    """Compute LD after removing samples and records that fail QC, and list those removed in `output`."""
    study, output = Study(spark, folder), resolve_output_folder(spark, output)
    passing_records, removed_samples, removed_records = quality.apply_quality_filters(
        study.calls(cohort)
    )
    pairs, _, _ = run_concurrently(
        spark,
        lambda: index_ld(
            select_index_records(passing_records, study.listed),
            passing_records,
            ["record_id"],
        ),
        lambda: write_tsv(removed_samples, f"{output}/removed_samples.tsv"),
        lambda: write_tsv(removed_records, f"{output}/removed_records.tsv"),
    )
    return pairs.drop("r")


_RELIABLE = " AND ".join(f"""{side}.filter_status = 'PASS'
    AND 50 * {side}.copies BETWEEN {side}.n_dosages AND 99 * {side}.n_dosages
    AND regexp_full_match({side}.ref_allele || '>' || {side}.alt_alleles, '[ACGT]>[ACGT]')
    AND {side}.n_dosages >= 0.95 * {side}.n_members""" for side in "ab")

LD_AFTER_QC_SQL = f"""
WITH poor AS (
    WITH {sql.cohort(sql.EUR)}
    SELECT sample_name FROM genotypes WHERE {sql.AUTOSOMAL_FILTER}
    GROUP BY sample_name HAVING count(a1) < 0.9 * count(*)),
sound AS (FROM panel WHERE {sql.EUR} AND sample_name NOT IN (FROM poor))
FROM (WITH {sql.LOADED_VARIANTS_CTE}, sized AS (SELECT *, (SELECT count(*) FROM sound) AS n_members FROM loaded),
      {sql.genotypes(source="sized", panel="sound")}, {sql.scores(f"{sql.INDEX_PAIR_CONDITION} AND {_RELIABLE}")}
      SELECT record_a, record_b, n, r2 FROM scores WHERE r2 >= 0.5)"""
