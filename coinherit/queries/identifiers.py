"""Resolution of retired SNP IDs and audits of the impact of replacing them."""

from pyspark.sql import DataFrame, SparkSession

from coinherit.operators import identifiers
from coinherit.queries import sql
from coinherit.study import Study

_BORNE = """
borne AS (
    SELECT DISTINCT record_id, chrom, (chrom, pos, ref_allele, coalesce(alt_alleles, '.')) AS site,
           snp_id AS id_before, coalesce(new_rsid, snp_id) AS id_after
    FROM variants LEFT JOIN merges ON old_rsid = snp_id)"""


def rsid_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Follow each retired ID's merge chain to the latest ID, or report why it cannot be resolved."""
    return identifiers.resolve_merges(Study(spark, folder).merges)


RSID_RESOLVE_SQL = f"WITH RECURSIVE {sql.RESOLVED_IDS_CTE} SELECT * FROM resolved"


def rsid_update_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Update each record to its latest SNP ID without duplicating records."""
    study = Study(spark, folder)
    updated = identifiers.update_to_newest(
        study.callset.records, identifiers.resolve_merges(study.merges)
    )
    return updated.select("record_id", "chrom", "pos", "old_id", "snp_id", "status")


RSID_UPDATE_LATEST_SQL = f"""
WITH RECURSIVE {sql.RESOLVED_IDS_CTE}
SELECT record_id, chrom, pos, variants.snp_id AS old_id, coalesce(newest_rsid, old_id) AS snp_id,
       replace(coalesce(status, 'current'), 'resolved', 'updated') AS status
FROM variants LEFT JOIN resolved ON old_rsid = variants.snp_id"""


def snp_list_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which listed IDs are present in the data before and after the ID update."""
    study = Study(spark, folder)
    return identifiers.audit_lists(study.listed, study.callset.records, study.merges)


SNP_LIST_AUDIT_SQL = f"""
WITH {sql.LISTED_SNPS_CTE}, {sql.MERGES_CTE}, {_BORNE},
counted AS (
    SELECT list_name, snp_id, count(*) AS n_mentions,
           (SELECT count(DISTINCT record_id) FROM borne WHERE id_before = snp_id) AS n_before,
           (SELECT count(DISTINCT record_id) FROM borne WHERE id_after = snp_id) AS n_after,
           snp_id IN (SELECT old_rsid FROM merges) AS retired
    FROM listed GROUP BY list_name, snp_id)
SELECT *, if(n_before > 0, if(n_after > 0, 'found', 'lost'), if(n_after > 0, 'gained', 'absent')) AS status
FROM counted"""


def rsid_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs that map to multiple sites after the update, which makes reports ambiguous."""
    study = Study(spark, folder)
    return identifiers.find_collisions(
        study.callset.records, study.merges, study.listed
    )


RSID_COLLISIONS_SQL = f"""
WITH {sql.LISTED_SNPS_CTE}, {sql.MERGES_CTE}, {_BORNE}
SELECT id_after AS snp_id, count(DISTINCT site) AS n_sites, count(DISTINCT record_id) AS n_records,
       count(DISTINCT chrom) AS n_chroms,
       (SELECT count(DISTINCT site) FROM borne earlier WHERE earlier.id_before = borne.id_after)
           AS n_sites_before,
       id_after IN (SELECT listed.snp_id FROM listed) AS listed
FROM borne WHERE id_after != '.' GROUP BY id_after HAVING n_sites > 1"""


def merge_archive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report data quality issues in the merge archive and the extra rows each would add in a join."""
    study = Study(spark, folder)
    return identifiers.audit_archive(
        study.table("merge_archive"), study.callset.records
    )


MERGE_ARCHIVE_AUDIT_SQL = """
SELECT *, greatest(n_records * (n_rows - n_incomplete - 1), 0) AS extra_rows FROM (
    SELECT old_num, count(*) AS n_rows, count(*) - count(new_num) AS n_incomplete,
           count(DISTINCT new_num) AS n_targets, count(*) FILTER (new_num = old_num) > 0 AS self_merge,
           (SELECT count(*) FROM variants WHERE snp_id = 'rs' || old_num) AS n_records
    FROM merge_archive GROUP BY old_num)
WHERE n_rows > 1 OR n_incomplete > 0 OR self_merge"""
