"""Read a study folder, which holds one Parquet table per input type."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from coinherit.callset import CallSet
from coinherit.operators.cohorts import Selector
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.identifiers import merge_table
from coinherit.plans.ingest import is_ingested, read_ingested
from coinherit.sources.merges import read_merge_archive
from coinherit.sources.panel import read_panel
from coinherit.sources.reports import parse_reports
from coinherit.sources.snp_lists import extract_snp_mentions
from coinherit.sources.text import read_lines
from coinherit.sources.vcf import read_vcf
from coinherit.sources.vcf_lines import parse_vcf

SCHEMAS = {
    "variants": (
        "record_id bigint, file_name string, chrom string, pos bigint, snp_id string,"
        " ref_allele string, alt_alleles string, qual string, filter_status string, info string,"
        " format_keys string, calls array<string>"
    ),
    "vcf_headers": "file_name string, line_no bigint, line_text string",
    "vcf_lines": "file_name string, line_no bigint, line_text string, fetched_at timestamp",
    "panel": "sample_name string, line_no bigint, pop string, super_pop string, gender string",
    "cohort_requests": (
        "request_id bigint, populations string, superpopulations string, chromosomes string"
    ),
    "merge_archive": (
        "old_num bigint, new_num bigint, build_no int, flipped int, updated_at timestamp,"
        " remark string"
    ),
    "snp_lists": "list_name string, line_no bigint, line_text string",
    "ld_report_lines": (
        "report_name string, line_no bigint, line_text string, study string, written_at timestamp"
    ),
}


@dataclass(frozen=True)
class StudyFiles:
    """Paths to an ingested store or VCF files, plus supporting text files, used instead of a study folder."""

    variants: str
    panel: str | None = None
    snp_lists: str | None = None
    merge_archive: str | None = None

    def callset(self, spark: SparkSession) -> CallSet:
        """Load the call set. VCF text is materialized in columnar form, since analyses may scan it repeatedly."""
        if is_ingested(spark, self.variants):
            return read_ingested(spark, self.variants)
        return read_vcf(spark, self.variants, tolerant=True).materialized()

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        readers = {
            "panel": read_panel,
            "snp_lists": read_lines,
            "merge_archive": read_merge_archive,
        }
        if name not in readers or not getattr(self, name):
            raise ValueError(
                f"the analysis needs {name}, which is not among the given inputs"
            )
        return readers[name](spark, getattr(self, name)).withColumnRenamed(
            "file_name", "list_name"
        )


class Study:
    """Reads the tables at `<folder>/<name>.parquet`, each a single file or a folder; see `SCHEMAS`."""

    def __init__(self, spark: SparkSession, folder: str | StudyFiles):
        self.spark, self._folder = spark, folder

    def table(self, name: str) -> DataFrame:
        if isinstance(self._folder, StudyFiles):
            return self._folder.table(self.spark, name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a streaming file source."""
        if isinstance(self._folder, StudyFiles):
            raise ValueError("a stream needs a study folder")
        # By default, Spark skips files more than a week older than the newest one.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        # The file source treats a plain path as a folder; a glob also matches a single file.
        pattern = f"{self._folder}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    @cached_property
    def panel(self) -> DataFrame:
        return self.table("panel")

    @cached_property
    def callset(self) -> CallSet:
        """The loaded variants."""
        if isinstance(self._folder, StudyFiles):
            return self._folder.callset(self.spark)
        return CallSet(self.table("variants"), self.table("vcf_headers"))

    @cached_property
    def delivery(self) -> CallSet:
        """Valid records parsed from the newly delivered VCF lines, without deduplication."""
        return parse_vcf(self.table("vcf_lines"))

    @cached_property
    def listed(self) -> DataFrame:
        """Every occurrence of an identifier in the users' SNP lists."""
        return extract_snp_mentions(self.table("snp_lists"))

    @cached_property
    def merges(self) -> DataFrame:
        return merge_table(self.table("merge_archive"))

    @cached_property
    def report_pairs(self) -> DataFrame:
        """Pairs parsed from other studies' LD reports, after deduplicating the lines."""
        return parse_reports(self.table("ld_report_lines").distinct())

    def calls(self, selector: Selector | None = None) -> CohortCalls:
        """Return the loaded variants' calls for the selected samples, defaulting to the whole panel."""
        return CohortCalls.bind(
            self.callset, selector.select(self.panel) if selector else self.panel
        )
