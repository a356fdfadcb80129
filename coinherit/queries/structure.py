"""Queries for population structure and relatedness, both of which bias LD estimates."""

from pyspark.sql import DataFrame, SparkSession

from coinherit.operators import ancestry, relatedness
from coinherit.operators.cohorts import SUPERPOPULATIONS, Selector
from coinherit.operators.ld import listed_ld
from coinherit.parallel.scratch import run_concurrently
from coinherit.queries import sql
from coinherit.queries.defaults import EUROPEANS, resolve_output_folder
from coinherit.sources.text import write_tsv
from coinherit.study import Study


def population_fst(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise Fst (genetic distance) between populations, to decide which can be pooled."""
    return relatedness.compute_pairwise_fst(Study(spark, folder).calls())


POPULATION_FST_SQL = f"""
WITH {sql.cohort()},
shares AS (
    SELECT record_id, pop, count(a1) + count(a2) AS an, sum(a1 + coalesce(a2, 0)) / an AS p
    FROM genotypes WHERE {sql.AUTOSOMAL_FILTER} AND n_alts = 1 GROUP BY record_id, pop HAVING an >= 2),
terms AS (
    SELECT a.pop AS pop_a, b.pop AS pop_b, a.p * (1 - b.p) + b.p * (1 - a.p) AS denominator,
           (a.p - b.p) ^ 2 - a.p * (1 - a.p) / (a.an - 1) - b.p * (1 - b.p) / (b.an - 1) AS numerator
    FROM shares a JOIN shares b USING (record_id))
SELECT pop_a, pop_b, count(numerator) AS n_records, sum(numerator) / nullif(sum(denominator), 0) AS fst
FROM (SELECT DISTINCT a.pop AS pop_a, b.pop AS pop_b FROM panel a JOIN panel b ON a.pop < b.pop)
LEFT JOIN terms USING (pop_a, pop_b) GROUP BY pop_a, pop_b"""


def sample_kinship(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise kinship within each super-population to find duplicate and related samples."""
    return relatedness.compute_kinship(Study(spark, folder).calls())


SAMPLE_KINSHIP_SQL = f"""
WITH {sql.cohort()},
diploid AS (
    SELECT record_id, sample_name, super_pop, a1 + a2 AS g FROM genotypes JOIN panel USING (sample_name)
    WHERE {sql.AUTOSOMAL_FILTER} AND n_alts = 1 AND a2 IS NOT NULL),
shared AS (
    SELECT a.sample_name AS sample_a, b.sample_name AS sample_b, count(*) AS n,
           count(*) FILTER (a.g = 1 AND b.g = 1) AS both_het,
           count(*) FILTER (abs(a.g - b.g) = 2) AS opposite,
           count(*) FILTER (a.g = 1) + count(*) FILTER (b.g = 1) AS hets
    FROM diploid a JOIN diploid b USING (record_id, super_pop)
    WHERE a.sample_name < b.sample_name GROUP BY ALL)
SELECT sample_a, sample_b, coalesce(n, 0) AS n_records, coalesce(both_het, 0) AS n_both_het,
       coalesce(opposite, 0) AS n_opposite, (both_het - 2 * opposite) / nullif(hets, 0) AS kinship,
       CASE WHEN kinship > 0.354 THEN 'duplicate' WHEN kinship > 0.177 THEN 'first'
            WHEN kinship > 0.0884 THEN 'second' WHEN kinship <= 0.0884 THEN 'unrelated' END AS relation
FROM (SELECT a.sample_name AS sample_a, b.sample_name AS sample_b
      FROM panel a JOIN panel b ON a.super_pop = b.super_pop AND a.sample_name < b.sample_name)
LEFT JOIN shared USING (sample_a, sample_b)"""


def unrelated_cohort(
    spark: SparkSession,
    folder: str,
    cohort: Selector = EUROPEANS,
    output: str | None = None,
) -> DataFrame:
    """Compute LD on a largest set of unrelated samples. Write the kept and removed samples to `output`."""
    study, output = Study(spark, folder), resolve_output_folder(spark, output)
    calls = study.calls(cohort)
    unrelated_df, removed_df = relatedness.select_unrelated_samples(calls)
    calls = calls.with_samples(unrelated_df)
    pairs_df, _, _ = run_concurrently(
        spark,
        lambda: listed_ld(calls, study.listed, ["record_id"]),
        lambda: write_tsv(
            unrelated_df.select("line_no", "sample_name"), f"{output}/kept_samples.tsv"
        ),
        lambda: write_tsv(removed_df, f"{output}/removed_samples.tsv"),
    )
    return pairs_df.drop("r").selectExpr("*", f"{len(calls.samples)}L AS cohort_size")


def sample_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Project each sample onto the top four principal components of population structure."""
    return ancestry.principal_components(Study(spark, folder).calls())


def superpopulation_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each sample's super-population from its genotypes, and return it with the panel's label."""
    return ancestry.assign_superpopulations(Study(spark, folder).calls())


def ancestry_proportions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each sample's ancestry proportions across the five super-populations to detect admixture."""
    calls = Study(spark, folder).calls()
    return ancestry.estimate_admixture(
        calls, calls.groups("super_pop", SUPERPOPULATIONS)
    )
