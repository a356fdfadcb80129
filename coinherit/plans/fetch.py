"""Write calls as block-gzipped, indexed VCF files and query those files by region."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coinherit.callset import FIELDS, CallSet, column_lines, with_call_text
from coinherit.parallel.intervals import merged, join_overlapping_regions
from coinherit.parallel.joins import attach
from coinherit.parallel.scratch import materialize
from coinherit.plans.findings import run_and_report_dropped
from coinherit.plans.inputs import (
    TableSource,
    VariantSource,
    open_files_with_headers,
    require_arguments,
)
from coinherit.sources.indexed import IDS, LAST_POS_EXPR, IndexedFiles, write_indexed
from coinherit.sources.listing import Paths
from coinherit.sources.snp_lists import read_snp_lists
from coinherit.sources.vcf import sum_text_bytes
from coinherit.sources.vcf_lines import n_calls

FLANK_BP = 50_000


def index_vcf(
    spark: SparkSession, variants: VariantSource, output: str, strict: bool = False
) -> None:
    """Write each input file that has a column header line as an indexed, position-sorted, block-gzipped VCF.

    The output works with any gzip reader. Each record is truncated or padded with `.` to exactly one call
    per sample in the header. `strict` and the reporting of dropped lines behave as in `export_vcf`.
    """
    require_arguments(variants=variants, output=output)
    aligned = _align_calls_to_samples(open_files_with_headers(spark, variants, strict))
    observation = Observation()
    callset = aligned.with_records(
        aligned.records.observe(observation, sum_text_bytes(aligned.records))
    ).materialized()
    run_and_report_dropped(
        callset,
        output,
        lambda: write_indexed(callset, output, observation.get["n_bytes"]),
    )


def _align_calls_to_samples(callset: CallSet) -> CallSet:
    sample_counts_df = materialize(
        column_lines(callset.headers).selectExpr(
            "file_name", "n_fields - 9 AS n_samples"
        )
    )
    records_df = attach(
        with_call_text(callset.records), sample_counts_df, ["file_name"], "record_id"
    )
    aligned_calls_expr = r"""CASE
        WHEN n_samples <= 0 THEN NULL
        WHEN n_calls = n_samples THEN calls
        WHEN n_calls > n_samples THEN substring_index(calls, '\t', n_samples)
        ELSE concat_ws('\t', calls, array_repeat('.', int(n_samples - n_calls)))
    END"""
    records_df = records_df.withColumn("n_calls", n_calls()).withColumn(
        "calls", F.expr(aligned_calls_expr)
    )
    return callset.with_records(records_df.drop("n_calls", "n_samples"))


def fetch_regions(files: IndexedFiles, regions_df: DataFrame) -> DataFrame:
    """Return the records that overlap `regions_df`, with their `file_name`, VCF fields and `calls`.

    A region spans `start` to `stop`, inclusive, on `chrom`. Any other columns are grouping keys and must not
    be null. A record is returned once per group it overlaps, even if the regions overlap each other.
    Only the compressed blocks that the index maps to the regions are read.
    """
    group_keys = [
        name for name in regions_df.columns if name not in ("chrom", "start", "stop")
    ]
    regions_df = merged(regions_df.where("start <= stop"), group_keys)
    # Wrapping the split in a generator stops the optimizer from re-evaluating it for every filter.
    fields_expr = r"explode(array(split(line_text, '\t', 10))) AS fields"
    fields_df = files.lines_near(regions_df).selectExpr("file_name", fields_expr)
    columns = {name: F.get("fields", i) for i, name in enumerate([*FIELDS, "calls"])}
    records_df = fields_df.withColumns(
        columns | {"pos": columns["pos"].try_cast("bigint")}
    ).where("pos IS NOT NULL")
    matched_df = join_overlapping_regions(
        records_df.selectExpr("*", "pos AS start", f"{LAST_POS_EXPR} AS stop"),
        regions_df,
        "pos",
    )
    return matched_df.where("stop_before IS NULL OR pos > stop_before").select(
        *group_keys, "file_name", *columns
    )


def fetch_listed(
    spark: SparkSession,
    snp_lists: TableSource,
    indexed: Paths,
    output: str | None = None,
    flank_bp: int = FLANK_BP,
) -> DataFrame:
    """Fetch the records around each list's SNPs from files written by `index_vcf`.

    Each record whose ID is in a list defines a region extending `flank_bp` on either side. Returns the result
    of `fetch_regions` with `list_name` as the grouping key, also written to a new Parquet table at `output` if set.
    """
    require_arguments(snp_lists=snp_lists, indexed=indexed)
    snp_lists_df = (
        snp_lists
        if isinstance(snp_lists, DataFrame)
        else read_snp_lists(spark, snp_lists)
    )
    files = IndexedFiles(spark, indexed)
    snp_ids_df = materialize(snp_lists_df.select("list_name", "snp_id").distinct())
    positions_df = attach(files.index(IDS), snp_ids_df, ["snp_id"], "pos")
    bound_exprs = f"pos - {flank_bp} AS start", f"pos + {flank_bp} AS stop"
    records_df = fetch_regions(
        files, positions_df.selectExpr("list_name", "chrom", *bound_exprs)
    )
    if not output:
        return records_df
    records_df.write.parquet(output)
    return spark.read.schema(records_df.schema).parquet(output)
