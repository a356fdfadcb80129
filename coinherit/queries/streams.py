"""Streaming queries over a study's tables.

Each processes all available input files and returns its results. Rerunning with the same
`output` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from coinherit.operators.cohorts import Selector
from coinherit.queries import sql
from coinherit.queries.defaults import EUROPEANS, HAN_CHINESE, resolve_output_folder
from coinherit.streaming.ld import IncrementalReportJob, ProxyLookupJob
from coinherit.streaming.records import FilterAndUpdateJob, LineIngestJob
from coinherit.streaming.tables import BestProxiesJob, LatestMergesJob
from coinherit.study import Study

_PAIR = ("record_a", "record_b", "snp_a", "snp_b", "r2")


def stream_vcf_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest a stream of VCF lines, handling duplicates and late-arriving data."""
    study = Study(spark, folder)
    job = LineIngestJob(spark, resolve_output_folder(spark, output), study.panel)
    return job.catch_up(study.stream("vcf_lines")).select(
        "file_name",
        "line_no",
        "chrom",
        "pos",
        "snp_id",
        "ref_allele",
        "alt_alleles",
        "n_called",
    )


STREAM_VCF_INGEST_SQL = f"""
WITH {sql.DELIVERED_VARIANTS_CTE}, {sql.genotypes(source="delivered")}
SELECT file_name, line_no, chrom, pos, snp_id, ref_allele, alt_alleles, n_called FROM records"""


def stream_filter_and_update(
    spark: SparkSession,
    folder: str,
    cohort: Selector = HAN_CHINESE,
    output: str | None = None,
) -> DataFrame:
    """Filter calls to a cohort and update SNP IDs as records arrive."""
    study = Study(spark, folder)
    output = resolve_output_folder(spark, output)
    job = FilterAndUpdateJob(
        spark, output, study.callset.headers, cohort.select(study.panel), study.merges
    )
    records_df = job.catch_up(study.stream("variants"))
    return records_df.select("record_id", "chrom", "pos", "snp_id", "calls").fillna(
        "", ["calls"]
    )


STREAM_FILTER_AND_UPDATE_SQL = f"""
WITH {sql.LOADED_VARIANTS_CTE}, {sql.MERGES_CTE}, {sql.calls(sql.HAN_FILTER)}
SELECT record_id, chrom, pos, coalesce(new_rsid, snp_id) AS snp_id, coalesce(kept, '') AS calls
FROM variants LEFT JOIN kept_calls USING (record_id) LEFT JOIN merges ON old_rsid = snp_id"""


def stream_population_ld(
    spark: SparkSession,
    folder: str,
    cohort: Selector = EUROPEANS,
    output: str | None = None,
) -> DataFrame:
    """Build the LD report incrementally as records arrive."""
    study = Study(spark, folder)
    output = resolve_output_folder(spark, output)
    job = IncrementalReportJob(
        spark, output, study.callset.headers, cohort.select(study.panel), study.listed
    )
    return job.catch_up(study.stream("variants")).select(*_PAIR)


STREAM_POPULATION_LD_SQL = f"""
WITH {sql.cohort(sql.EUR)}, {sql.scores()}
SELECT record_a, record_b, snp_a, snp_b, r2 FROM scores WHERE r2 >= 0.5"""


def stream_snp_list_ld(
    spark: SparkSession,
    folder: str,
    cohort: Selector = HAN_CHINESE,
    output: str | None = None,
) -> DataFrame:
    """Look up the LD proxies of each SNP ID as users submit it."""
    study = Study(spark, folder)
    job = ProxyLookupJob(
        spark, resolve_output_folder(spark, output), study.calls(cohort)
    )
    return job.catch_up(study.stream("snp_lists")).select("list_name", *_PAIR)


STREAM_SNP_LIST_LD_SQL = f"""
WITH {sql.cohort(sql.HAN_FILTER)}, {sql.scores()}
SELECT DISTINCT list_name, record_a, record_b, snp_a, snp_b, r2
FROM scores JOIN listed ON snp_id = snp_a WHERE r2 >= 0.5"""


def stream_merge_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest replacement for each retired rsID, handling out-of-order archive rows."""
    archive_stream = Study(spark, folder).stream("merge_archive")
    return LatestMergesJob(spark, resolve_output_folder(spark, output)).catch_up(
        archive_stream
    )


STREAM_MERGE_UPSERT_SQL = """
SELECT 'rs' || old_num AS old_rsid, 'rs' || new_num AS new_rsid, build_no
FROM merge_archive WHERE old_num != new_num
QUALIFY 1 = row_number() OVER (PARTITION BY old_num
                               ORDER BY build_no DESC NULLS LAST, updated_at DESC NULLS LAST, new_num)"""


def stream_best_proxy(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track the highest-r2 proxy for each study and SNP as LD reports arrive."""
    report_stream = Study(spark, folder).stream("ld_report_lines")
    return BestProxiesJob(spark, resolve_output_folder(spark, output)).catch_up(
        report_stream
    )


STREAM_BEST_PROXY_SQL = f"""
WITH {sql.REPORT_PAIRS_CTE}
SELECT study, snp_a, count(*) OVER (PARTITION BY study, snp_a) AS n_pairs, snp_b, r2, report_name
FROM report_pairs WHERE r2 IS NOT NULL AND snp_a != snp_b AND snp_a != '.' AND snp_b != '.'
QUALIFY 1 = row_number() OVER (PARTITION BY study, snp_a
                               ORDER BY r2 DESC, written_at DESC, snp_b, report_name)"""
