"""Jobs that rewrite VCF files, merge tables and LD reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from coinherit.callset import CallSet
from coinherit.operators.cohorts import Selector, assign_samples_by_position
from coinherit.operators.genotypes import subset_samples
from coinherit.operators.identifiers import merge_table, update_report_ids
from coinherit.operators.patches import patch_ids
from coinherit.parallel.scratch import run_concurrently, materialize
from coinherit.plans.findings import (
    MALFORMED_LINES_PATH,
    REJECTED_FILES_PATH,
    get_findings_path,
    run_and_report_dropped,
)
from coinherit.plans.inputs import (
    Choice,
    TableSource,
    VariantSource,
    open_files_with_headers,
    open_merges,
    open_panel,
    open_for_rewrite,
    require_arguments,
)
from coinherit.sources.listing import Paths
from coinherit.sources.merges import (
    read_merge_archive,
    read_merge_table,
    write_merge_table,
)
from coinherit.sources.reports import (
    find_malformed_lines,
    parse_reports,
    read_report_lines,
    write_reports,
)
from coinherit.sources.text import write_findings
from coinherit.sources.vcf import write_vcf

_POSITION_ORDER = (
    "chrom",
    "pos",
    "ref_allele",
    "coalesce(alt_alleles, '.')",
    "coalesce(snp_id, '.')",
    "record_id",
)


def build_merge_table(spark: SparkSession, archive: Paths, output: str) -> DataFrame:
    """Convert the raw archive of retired SNP IDs into a merge table at `output`, and read it back."""
    require_arguments(archive=archive, output=output)
    # The archive is a single gzip stream, so decompress it once and rebalance for parallel processing.
    merges = merge_table(read_merge_archive(spark, archive)).hint("rebalance")
    return read_merge_table(spark, write_merge_table(merges, output))


def filter_samples(
    spark: SparkSession,
    panel: TableSource,
    variants: VariantSource,
    output: str,
    populations: str | None = None,
    superpopulations: str | None = None,
    by_position: bool = False,
    strict: bool = False,
    chromosomes: Iterable[int | str] | None = None,
    chromosome_map: str | None = None,
) -> CallSet:
    """Write each input VCF with only the selected samples' calls.

    `output` is a folder, a file or a pattern (see `write_vcf`). Samples past the end of a short line
    have no call; with `strict`, lines that do not match their column header are dropped instead. Dropped
    lines are reported in `DROPPED_LINES_PATH`. With `by_position`, the sample names in the files are
    ignored (see `assign_samples_by_position`), and files rejected for their sample count are reported in
    `REJECTED_FILES_PATH`.

    With `chromosomes`, only the files that contain them are read and written. The file-to-chromosome
    mapping is cached in `chromosome_map`, which is stored next to the output by default.
    """
    selector = Selector.parse(populations, superpopulations)
    selection = Choice.of(chromosomes, output, chromosome_map)
    require_arguments(panel=panel, variants=variants, output=output)
    panel, callset = run_concurrently(
        spark,
        lambda: open_panel(spark, panel),
        lambda: open_for_rewrite(spark, variants, strict, selection),
    )
    if by_position:
        callset, rejected_files = assign_samples_by_position(callset, panel)
        write_findings(rejected_files, get_findings_path(output, REJECTED_FILES_PATH))
    subset = subset_samples(callset.sectioned(), selector.select(panel))
    run_and_report_dropped(subset, output, lambda: write_vcf(subset, output))
    return subset


def update_identifiers(
    spark: SparkSession,
    merges: TableSource,
    variants: VariantSource,
    output: str,
    strict: bool = False,
    chromosomes: Iterable[int | str] | None = None,
    chromosome_map: str | None = None,
) -> CallSet:
    """Write each input VCF with retired IDs replaced. Merges are applied once, not transitively.

    See `filter_samples` for `output` and the options.
    """
    require_arguments(merges=merges, variants=variants, output=output)
    merges = open_merges(spark, merges)
    selection = Choice.of(chromosomes, output, chromosome_map)
    updated = patch_ids(open_for_rewrite(spark, variants, strict, selection), merges)
    run_and_report_dropped(updated, output, lambda: write_vcf(updated, output))
    return updated


def extract_chromosomes(
    spark: SparkSession,
    chromosomes: Iterable[int | str],
    variants: VariantSource,
    output: str,
    strict: bool = False,
    chromosome_map: str | None = None,
) -> CallSet:
    """Write the records of the selected chromosomes, unchanged, for each input VCF that contains any.

    Each text file is scanned once to locate its chromosomes. After that, only the relevant byte ranges
    are read, so a whole-genome file does not need to be indexed or sorted. See `filter_samples` for
    `output` and the options.
    """
    require_arguments(chromosomes=chromosomes, variants=variants, output=output)
    callset = open_for_rewrite(
        spark, variants, strict, Choice.of(chromosomes, output, chromosome_map)
    )
    run_and_report_dropped(callset, output, lambda: write_vcf(callset, output))
    return callset


def export_vcf(
    spark: SparkSession,
    panel: TableSource,
    variants: VariantSource,
    output: str,
    compress: bool = False,
    strict: bool = False,
) -> None:
    """Write each input file sorted by position, with all the samples in the panel.

    Files without a column header are skipped, and their records are reported as dropped. See
    `filter_samples` for `output` and `strict`.
    """
    require_arguments(panel=panel, variants=variants, output=output)
    panel = open_panel(spark, panel)
    callset = open_files_with_headers(spark, variants, strict)
    aligned = subset_samples(callset, panel).materialized()
    run_and_report_dropped(
        aligned, output, lambda: write_vcf(aligned, output, _POSITION_ORDER, compress)
    )


def normalize_reports(spark: SparkSession, reports: Paths, output: str) -> DataFrame:
    """Convert space-padded LD reports to tab-separated format, and return their pairs.

    Lines other than pairs, headers and blank lines are reported in `MALFORMED_LINES_PATH`.
    """
    require_arguments(reports=reports, output=output)
    lines = read_report_lines(spark, reports)
    pairs = materialize(parse_reports(lines))
    run_concurrently(
        spark,
        lambda: write_reports(pairs, lines, output, order=("line_no",)),
        lambda: write_findings(
            find_malformed_lines(lines), f"{output}/{MALFORMED_LINES_PATH}"
        ),
    )
    return pairs


def reidentify_reports(
    spark: SparkSession, merges: TableSource, reports: TableSource, output: str
) -> DataFrame:
    """Rewrite LD reports, given as paths or a DataFrame of lines, replacing retired IDs on both sides of a pair."""
    require_arguments(merges=merges, reports=reports, output=output)
    merges = open_merges(spark, merges)
    lines = (
        reports if isinstance(reports, DataFrame) else read_report_lines(spark, reports)
    )
    pairs = materialize(update_report_ids(parse_reports(lines), merges))
    write_reports(pairs, lines, output, order=("line_no",))
    return pairs
