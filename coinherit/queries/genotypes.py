"""Per-record analyses of a cohort's genotype calls."""

from pyspark.sql import DataFrame, SparkSession

from coinherit.operators import alleles, imputation
from coinherit.operators.cohorts import Selector
from coinherit.operators.ld import LOCATION
from coinherit.operators.populations import allele_frequencies
from coinherit.queries import sql
from coinherit.queries.defaults import EUROPEANS, HAN_CHINESE
from coinherit.study import Study


def allele_counts(
    spark: SparkSession, folder: str, cohort: Selector = EUROPEANS
) -> DataFrame:
    """Count each record's called genotypes, called alleles and copies of the ALT allele used for LD."""
    return (
        Study(spark, folder)
        .calls(cohort)
        .decode(*LOCATION, "n_called", "an", "tracked_alt", "ac")
    )


ALLELE_COUNTS_SQL = f"""
WITH {sql.cohort(sql.EUR)}
SELECT record_id, chrom, pos, snp_id, n_called, an, tracked_alt, ac FROM records"""


def genotype_dosage(
    spark: SparkSession, folder: str, cohort: Selector = HAN_CHINESE
) -> DataFrame:
    """Return each record's dosages as one character per sample: 0, 1, 2, or `.` if missing."""
    calls = Study(spark, folder).calls(cohort)
    return calls.decode(
        "record_id", "tracked_alt", "dosage_text", "n_dosages"
    ).selectExpr(
        "record_id",
        "tracked_alt",
        "dosage_text AS dosages",
        f"{len(calls.samples)} - n_dosages AS n_missing",
    )


GENOTYPE_DOSAGE_SQL = f"""
WITH {sql.cohort(sql.HAN_FILTER)}
SELECT record_id, tracked_alt,
       string_agg(coalesce(dosage::VARCHAR, '.'), '' ORDER BY place) AS dosages,
       count(*) - count(dosage) AS n_missing
FROM dosages JOIN tracked USING (record_id) GROUP BY record_id, tracked_alt"""


def multiallelic_split(
    spark: SparkSession, folder: str, cohort: Selector = EUROPEANS
) -> DataFrame:
    """Split each record into one biallelic record per ALT, so that LD can be computed for every allele."""
    return alleles.split_multiallelic(Study(spark, folder).calls(cohort))


MULTIALLELIC_SPLIT_SQL = f"""
WITH {sql.cohort(sql.EUR)}
SELECT record_id, alt_no, variants.chrom, pos, ref_allele,
       string_split(coalesce(alt_alleles, '.'), ',')[alt_no] AS alt_allele,
       string_agg(if(is_called, concat((a1 = alt_no)::INT, if(phased, '|', '/') || (a2 = alt_no)::INT), '.'),
                  chr(9) ORDER BY place) AS genotypes,
       ac
FROM variants JOIN alt_counts USING (record_id) JOIN genotypes USING (record_id) GROUP BY ALL"""


def info_refresh(
    spark: SparkSession, folder: str, cohort: Selector = EUROPEANS
) -> DataFrame:
    """Recompute the INFO fields AC, AF and AN, which become stale when samples are filtered out."""
    return alleles.refresh_info(Study(spark, folder).calls(cohort))


INFO_REFRESH_SQL = f"""
WITH {sql.cohort(sql.EUR)},
counts AS (
    SELECT record_id, an, string_agg(ac, ',' ORDER BY alt_no) AS ac_text,
           string_agg(if(an = 0, '.', printf('%.4f', floor(10000 * ac / an + 0.5) / 10000)), ','
                      ORDER BY alt_no) AS af_text
    FROM alt_counts GROUP BY ALL)
SELECT record_id, an, array_to_string(
    ['AC=' || ac_text, 'AF=' || af_text, 'AN=' || an]
    || [entry FOR entry IN string_split(coalesce(info, ''), ';')
        IF NOT regexp_full_match(entry, '|[.]|A[CFN](=.*)?')], ';') AS info
FROM variants JOIN counts USING (record_id)"""


def allele_frequency_by_population(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each record's allele frequency per population, to show where LD can be measured."""
    return allele_frequencies(Study(spark, folder).calls())


ALLELE_FREQUENCY_BY_POPULATION_SQL = f"""
WITH {sql.cohort()}
SELECT *, ac / nullif(an, 0) AS af FROM (
    SELECT record_id, pop, tracked_alt, count(a1) + count(a2) AS an,
           count(*) FILTER (a1 = tracked_alt) + count(*) FILTER (a2 = tracked_alt) AS ac
    FROM genotypes JOIN tracked USING (record_id) WHERE pop IS NOT NULL GROUP BY ALL)"""


def genotype_impute(
    spark: SparkSession,
    folder: str,
    cohort: Selector = EUROPEANS,
    hide_every: int | None = 50,
) -> DataFrame:
    """Impute missing dosages from LD, masking one in `hide_every` known dosages for validation."""
    return imputation.impute_dosages(Study(spark, folder).calls(cohort), hide_every)


def genotype_phase(
    spark: SparkSession,
    folder: str,
    cohort: Selector = EUROPEANS,
    hide_every: int | None = 20,
) -> DataFrame:
    """Phase unphased heterozygotes, masking one in `hide_every` known phases for validation."""
    return imputation.infer_phase(Study(spark, folder).calls(cohort), hide_every)
