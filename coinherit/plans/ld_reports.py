"""Jobs that compute LD for a SNP list and write the results as reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.callset import CallSet
from coinherit.operators.cohorts import Selector, request_errors, samples_in_files
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.ld import MIN_R2, listed_ld, updated_ld, with_former_ids
from coinherit.operators.populations import ld_per_cohort, ld_per_request
from coinherit.parallel.scratch import run_concurrently, materialize
from coinherit.plans.findings import (
    REPORT_SUFFIX,
    REQUEST_ERRORS_PATH,
    run_and_report_dropped,
)
from coinherit.plans.inputs import (
    Choice,
    TableSource,
    VariantSource,
    open_merges,
    open_panel,
    open_snp_ids,
    open_for_scoring,
    require_arguments,
)
from coinherit.sources.reports import get_report_columns, write_report, write_reports
from coinherit.sources.text import write_findings

CHROMOSOME_REPORT_PATTERN = "chr%s.ld"


def _write_reports_by_key(
    pairs: DataFrame, keys: DataFrame, pattern: str, output: str, **options
) -> DataFrame:
    """Write one report per distinct value in the single-column DataFrame `keys`, and return the pairs."""
    (key_col,) = keys.columns
    pairs, report_name = materialize(pairs), F.format_string(pattern, key_col)
    named_pairs, reports = (
        df.withColumn("report_name", report_name) for df in (pairs, keys.distinct())
    )
    write_reports(named_pairs, reports, output, **options)
    return pairs


def write_pairs(
    pairs: DataFrame,
    chroms: DataFrame,
    output: str,
    pattern: str = CHROMOSOME_REPORT_PATTERN,
    **options,
) -> DataFrame:
    """Write one report per `chrom` in `chroms`, named by `pattern`, or a single one if `output` ends in .ld.

    Returns the report rows. `options` are passed to `write_reports`.
    """
    report_rows = pairs.select(*get_report_columns("dprime" in pairs.columns)).fillna(
        ".", ["snp_a", "snp_b"]
    )
    if str(output).endswith(REPORT_SUFFIX):
        write_report(report_rows := materialize(report_rows), output)
        return report_rows
    return _write_reports_by_key(
        report_rows, chroms.selectExpr("chrom AS chr_a"), pattern, output, **options
    )


def bind_selected_samples(
    callset: CallSet, panel: DataFrame, selector: Selector
) -> CohortCalls:
    calls = CohortCalls.bind(callset, selector.select(panel))
    if not len(calls.samples):
        raise ValueError(f"the selector {','.join(selector.codes)} selects nobody")
    return calls


def calculate_ld(
    spark: SparkSession,
    snp_lists: TableSource,
    variants: VariantSource,
    output: str,
    panel: TableSource | None = None,
    min_r2: float = MIN_R2,
    across_chromosomes: bool = False,
    dprime: bool = False,
    chromosomes: Iterable[int | str] | None = None,
    chromosome_map: str | None = None,
) -> DataFrame:
    """Report the records in LD with each listed SNP, using the samples in `panel` or all samples by default.

    If `output` ends in .ld, a single report is written to that path. Otherwise it is a folder that gets
    one report per input chromosome, or a single `genome.ld` with `across_chromosomes`. `dprime` reports
    D-prime alongside r2. See `filter_samples` for `chromosomes` and `chromosome_map`. Returns the report rows.
    """
    require_arguments(snp_lists=snp_lists, variants=variants, output=output)
    snp_ids = open_snp_ids(spark, snp_lists)
    selection = Choice.of(chromosomes, output, chromosome_map)
    callset = open_for_scoring(
        spark, variants, None if across_chromosomes else snp_ids, selection
    )
    cohort = samples_in_files(callset) if panel is None else open_panel(spark, panel)
    calls = CohortCalls.bind(callset, cohort)

    def write_ld_reports() -> DataFrame:
        pairs = listed_ld(
            calls,
            snp_ids,
            min_r2=min_r2,
            across_chromosomes=across_chromosomes,
            dprime=dprime,
        )
        if not across_chromosomes or str(output).endswith(REPORT_SUFFIX):
            return write_pairs(pairs, callset.ids, output)
        report_rows = pairs.select(
            *get_report_columns(dprime), F.lit("genome").alias("name")
        ).fillna(".", ["snp_b"])
        return _write_reports_by_key(
            report_rows, spark.sql("SELECT 'genome' AS name"), "%s.ld", output
        ).drop("name")

    return run_and_report_dropped(callset, output, write_ld_reports)


def population_ld(
    spark: SparkSession,
    panel: TableSource,
    snp_lists: TableSource,
    variants: VariantSource,
    output: str,
    populations: str | None = None,
    superpopulations: str | None = None,
    merges: TableSource | None = None,
    min_r2: float = MIN_R2,
    dprime: bool = False,
    chromosomes: Iterable[int | str] | None = None,
    chromosome_map: str | None = None,
) -> DataFrame:
    """Filter to a cohort, update IDs if `merges` is given, and report LD per chromosome in a single plan.

    No intermediate VCF is written. See `calculate_ld` for `output`, `dprime`, `chromosomes` and
    `chromosome_map`. Returns the report rows.
    """
    selector = Selector.parse(populations, superpopulations)
    require_arguments(
        panel=panel, snp_lists=snp_lists, variants=variants, output=output
    )
    panel = open_panel(spark, panel)
    snp_ids = open_snp_ids(spark, snp_lists)
    merges = None if merges is None else open_merges(spark, merges)
    lookup_ids = (
        snp_ids if merges is None else with_former_ids(snp_ids, merges, "new_rsid")
    )
    callset = open_for_scoring(
        spark, variants, lookup_ids, Choice.of(chromosomes, output, chromosome_map)
    )
    calls = bind_selected_samples(callset, panel, selector)
    if merges is None:
        pairs = listed_ld(calls, snp_ids, min_r2=min_r2, dprime=dprime)
    else:
        pairs = updated_ld(calls, snp_ids, merges, min_r2, dprime)
    return run_and_report_dropped(
        callset, output, lambda: write_pairs(pairs, callset.ids, output)
    )


def ld_by_label(
    spark: SparkSession,
    panel: TableSource,
    snp_lists: TableSource,
    variants: VariantSource,
    output: str,
    level: str = "super_pop",
    min_r2: float = MIN_R2,
) -> DataFrame:
    """Write `<label>.ld` for each super-population or population, depending on `level`, and return all pairs."""
    require_arguments(
        panel=panel, snp_lists=snp_lists, variants=variants, output=output
    )
    labelled_samples = open_panel(spark, panel).dropna(subset=[level])
    snp_ids = open_snp_ids(spark, snp_lists)
    callset = open_for_scoring(spark, variants, snp_ids)
    calls = CohortCalls.bind(callset, labelled_samples)
    pairs = ld_per_cohort(
        calls, calls.groups(level), snp_ids, min_r2
    ).withColumnRenamed("cohort", level)
    return run_and_report_dropped(
        callset,
        output,
        lambda: _write_reports_by_key(
            pairs, labelled_samples.select(level), "%s.ld", output
        ),
    )


def process_requests(
    spark: SparkSession,
    requests: DataFrame,
    panel: TableSource,
    snp_lists: TableSource,
    variants: VariantSource,
    output: str,
    min_r2: float = MIN_R2,
) -> DataFrame:
    """Write `request<ID>.ld` for each request, and return all pairs.

    Requests with no selector or no matching samples are reported in `REQUEST_ERRORS_PATH` instead.
    """
    require_arguments(
        panel=panel, snp_lists=snp_lists, variants=variants, output=output
    )
    panel, snp_ids = open_panel(spark, panel), open_snp_ids(spark, snp_lists)
    callset = open_for_scoring(spark, variants, snp_ids)
    calls = CohortCalls.bind(callset, panel)
    errors, pairs = run_concurrently(
        spark,
        lambda: write_findings(
            request_errors(requests, panel), f"{output}/{REQUEST_ERRORS_PATH}"
        ),
        lambda: ld_per_request(calls, requests, snp_ids, min_r2),
    )
    valid_requests = requests.select("request_id").join(
        errors, "request_id", "left_anti"
    )
    return run_and_report_dropped(
        callset,
        output,
        lambda: _write_reports_by_key(pairs, valid_requests, "request%s.ld", output),
    )
