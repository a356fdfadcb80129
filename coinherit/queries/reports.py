"""Analyses of LD reports from external studies."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.operators import reported
from coinherit.operators.cohorts import Selector
from coinherit.plans.rewrite import reidentify_reports
from coinherit.plans.upserts import ScoreStore
from coinherit.queries import sql
from coinherit.queries.defaults import EUROPEANS, resolve_output_folder
from coinherit.sources.reports import REPORT_COLUMNS
from coinherit.study import Study


def ld_report_reidentify(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replace retired IDs on both sides of each reported pair and write the reports to `output`."""
    study = Study(spark, folder)
    output = resolve_output_folder(spark, output)
    lines = (
        study.table("ld_report_lines")
        .select("report_name", "line_no", "line_text")
        .distinct()
    )
    pairs = reidentify_reports(spark, study.merges, lines, output)
    return pairs.select("report_name", "line_no", *REPORT_COLUMNS, "n_changed")


LD_REPORT_REIDENTIFY_SQL = f"""
WITH {sql.REPORT_PAIRS_CTE}, {sql.MERGES_CTE},
agreed AS (SELECT old_rsid, min(new_rsid) AS id FROM merges GROUP BY 1 HAVING count(DISTINCT new_rsid) = 1)
SELECT report_name, line_no, chr_a, bp_a, coalesce(a.id, p.snp_a) AS snp_a, chr_b, bp_b,
       coalesce(b.id, p.snp_b) AS snp_b, r2,
       if(a.id != p.snp_a, 1, 0) + if(b.id != p.snp_b, 1, 0) AS n_changed
FROM report_pairs p LEFT JOIN agreed a ON a.old_rsid = p.snp_a LEFT JOIN agreed b ON b.old_rsid = p.snp_b"""


def ld_store_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    backfill_before: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Upsert recent reports into `output`, backfill older ones, and return the latest score per study and pair."""
    pairs = Study(spark, folder).report_pairs
    store = ScoreStore(spark, resolve_output_folder(spark, output))
    store.merge(pairs.where(F.col("written_at") >= backfill_before))
    store.merge(pairs.where(F.col("written_at") < backfill_before))
    return store.read().drop("written_at")


LD_STORE_UPSERT_SQL = f"""
WITH {sql.REPORT_PAIRS_CTE}
SELECT study, chr_a, bp_a, snp_a, chr_b, bp_b, snp_b, r2, report_name, line_no
FROM report_pairs WHERE r2 IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY study, chr_a, bp_a, snp_a, chr_b, bp_b, snp_b
                               ORDER BY written_at DESC, report_name DESC, line_no DESC)"""


def ld_report_replication(
    spark: SparkSession, folder: str, cohort: Selector = EUROPEANS
) -> DataFrame:
    """Check which reported pairs replicate in the given cohort."""
    study = Study(spark, folder)
    return reported.check_replication(
        reported.filter_scored_pairs(study.report_pairs), study.calls(cohort)
    )


LD_REPORT_REPLICATION_SQL = f"""
WITH {sql.cohort(sql.EUR)}, {sql.REPORT_PAIRS_CTE},
named AS (SELECT chrom, pos, coalesce(snp_id, '.') AS id, min(record_id) AS found FROM variants GROUP BY ALL),
located AS (
    SELECT report_name, line_no, a.found AS record_a, b.found AS record_b, r2 AS reported_r2
    FROM report_pairs LEFT JOIN named a ON a.chrom = chr_a AND a.pos = bp_a AND a.id = snp_a
    LEFT JOIN named b ON b.chrom = chr_b AND b.pos = bp_b AND b.id = snp_b WHERE r2 IS NOT NULL),
{sql.scores("(a.record_id, b.record_id) IN (SELECT (record_a, record_b) FROM located)")}
SELECT located.*, r2, CASE WHEN record_a + record_b IS NULL THEN 'not_found' WHEN r2 >= 0.5 THEN 'replicated'
                           WHEN r2 < 0.5 THEN 'weaker' ELSE 'undefined' END AS status
FROM located LEFT JOIN scores USING (record_a, record_b)"""


def tagged_variant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct positions tagged by each study's reports at several thresholds."""
    return reported.estimate_tagged_positions(Study(spark, folder).report_pairs)
