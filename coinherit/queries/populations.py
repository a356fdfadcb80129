"""LD analyses of the listed SNPs across multiple cohorts."""

from pyspark.sql import DataFrame, SparkSession

from coinherit.operators import populations
from coinherit.operators.cohorts import SUPERPOPULATIONS
from coinherit.operators.genotypes import CohortCalls
from coinherit.plans import ld_reports
from coinherit.queries import sql
from coinherit.queries.defaults import (
    ALL_SUPERPOPULATIONS,
    EUROPEANS,
    HAN_CHINESE,
    resolve_output_folder,
)
from coinherit.study import Study


def ld_by_superpopulation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute the LD report for each super-population and write it to `output`."""
    study = Study(spark, folder)
    output = resolve_output_folder(spark, output)
    pairs = ld_reports.ld_by_label(
        spark, study.panel, study.listed, study.callset, output
    )
    return pairs.select(
        "super_pop", "record_a", "record_b", "snp_a", "snp_b", "n", "r2"
    )


LD_BY_SUPERPOPULATION_SQL = f"""
WITH {sql.cohort("super_pop IS NOT NULL", "super_pop")}, {sql.scores()}
SELECT cohort AS super_pop, record_a, record_b, snp_a, snp_b, n, r2 FROM scores WHERE r2 >= 0.5"""


def ld_by_request(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute the LD report for each user request and write it to `output` with a list of errors."""
    study = Study(spark, folder)
    output = resolve_output_folder(spark, output)
    requests = study.table("cohort_requests")
    pairs = ld_reports.process_requests(
        spark, requests, study.panel, study.listed, study.callset, output
    )
    return pairs.select("request_id", "record_a", "record_b", "r2")


LD_BY_REQUEST_SQL = f"""
WITH {sql.REQUESTS_CTE}, {sql.LOADED_VARIANTS_CTE}, {sql.genotypes(cohort="request_id", panel="requested")}, {sql.scores()}
SELECT request_id, record_a, record_b, r2 FROM scores JOIN requests ON request_id = cohort
WHERE r2 >= 0.5 AND (len(chroms) = 0 OR list_contains(chroms, chr_a))"""


def proxy_counts_by_population(spark: SparkSession, folder: str) -> DataFrame:
    """Count each listed SNP's proxies per population, to show where it is well tagged."""
    study = Study(spark, folder)
    calls = study.calls()
    counts = populations.proxy_counts(calls, calls.groups("pop"), study.listed)
    return counts.withColumnRenamed("cohort", "pop")


PROXY_COUNTS_BY_POPULATION_SQL = f"""
WITH {sql.cohort("pop IS NOT NULL", "pop")}, {sql.scores(sql.OTHER_INDEX_PAIR_CONDITION)}
SELECT records.cohort AS pop, record_id, snp_id, frequency, count(*) FILTER (r2 >= 0.5) AS n_proxies,
       count(*) FILTER (r2 >= 0.8) AS n_strong, count(*) FILTER (r2 = 1) AS n_perfect
FROM records LEFT JOIN scores ON scores.cohort = records.cohort AND record_a = record_id
WHERE is_index GROUP BY ALL"""


def ld_population_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each proxy of a listed SNP is in LD in Europeans, Han Chinese, or both."""
    study = Study(spark, folder)
    samples = study.panel.where(EUROPEANS.condition | HAN_CHINESE.condition)
    calls = CohortCalls.bind(study.callset, samples)
    groups = {"eur": calls.members(EUROPEANS), "chb_chs": calls.members(HAN_CHINESE)}
    pairs = populations.compare_cohort_proxies(calls, groups, study.listed)
    return pairs.select(
        "record_a", "record_b", "snp_a", "snp_b", "r2_eur", "r2_chb_chs", "holds_in"
    )


LD_POPULATION_CONTRAST_SQL = f"""
WITH {sql.LOADED_VARIANTS_CTE},
two AS (SELECT 'eur' AS side, * FROM panel WHERE {sql.EUR}
        UNION ALL SELECT 'chb_chs', * FROM panel WHERE {sql.HAN_FILTER}),
{sql.genotypes(cohort="side", panel="two")}, {sql.scores(sql.OTHER_INDEX_PAIR_CONDITION)}
SELECT record_a, record_b, snp_a, snp_b, max(r2) FILTER (cohort = 'eur') AS r2_eur,
       max(r2) FILTER (cohort = 'chb_chs') AS r2_chb_chs,
       if(count(*) FILTER (r2 >= 0.5) = 2, 'both', max(cohort) FILTER (r2 >= 0.5)) AS holds_in
FROM scores GROUP BY record_a, record_b, snp_a, snp_b HAVING max(r2) >= 0.5"""


def ld_shared_proxies(spark: SparkSession, folder: str) -> DataFrame:
    """Find the proxies that are in LD with a listed SNP in all five super-populations."""
    study = Study(spark, folder)
    calls = study.calls(ALL_SUPERPOPULATIONS)
    return populations.find_shared_proxies(
        calls, calls.groups("super_pop", SUPERPOPULATIONS), study.listed
    )


LD_SHARED_PROXIES_SQL = f"""
WITH {sql.cohort(sql.ALL_SUPERPOPULATIONS_FILTER, "super_pop")}, {sql.scores(sql.OTHER_INDEX_PAIR_CONDITION)}
SELECT record_a, record_b, snp_a, snp_b, min(r2) AS min_r2, max(r2) AS max_r2,
       first(cohort ORDER BY r2, cohort) AS weakest
FROM scores WHERE r2 >= 0.5 GROUP BY ALL HAVING count(*) = 5"""


def ld_population_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pooled panel's LD before and after adjusting for population structure."""
    study = Study(spark, folder)
    calls = CohortCalls.bind(study.callset, study.panel.where("pop IS NOT NULL"))
    return populations.compute_adjusted_ld(calls, study.listed)


LD_POPULATION_ADJUSTED_SQL = f"""
WITH {sql.cohort("pop IS NOT NULL")}, {sql.scores(sql.OTHER_INDEX_PAIR_CONDITION)},
remainders AS (
    WITH lists AS (
        SELECT record_id, list(dosage ORDER BY place) AS vector, list(pop ORDER BY place) AS pops
        FROM dosages GROUP BY record_id)
    SELECT record_a, record_b, r2, at_a - avg(at_a) OVER same_pop AS x, at_b - avg(at_b) OVER same_pop AS y
    FROM (SELECT record_a, record_b, r2, unnest(a.pops) AS pop,
                 unnest(a.vector) AS at_a, unnest(b.vector) AS at_b
          FROM scores JOIN lists a ON a.record_id = record_a JOIN lists b ON b.record_id = record_b
          WHERE r2 >= 0.5)
    WHERE at_a + at_b IS NOT NULL WINDOW same_pop AS (PARTITION BY record_a, record_b, pop))
SELECT record_a, record_b, r2 AS r2_pooled,
       sum(x * y) * sum(x * y) / nullif(sum(x * x) * sum(y * y), 0) AS r2_adjusted
FROM remainders GROUP BY ALL"""
