"""Select cohorts from the sample panel and map their samples to VCF columns."""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinherit.callset import CallSet, column_lines, rename_samples
from coinherit.functions.genome import chromosome_label, parse_chromosome
from coinherit.functions.text import codes, parse_codes
from coinherit.parallel.joins import attach, fits_broadcast
from coinherit.parallel.scratch import materialize

SUPERPOPULATIONS = ("AFR", "AMR", "EAS", "EUR", "SAS")

# Limit on samples collected to the driver. Every record holds one call per sample, so the sample
# list is never larger than a few records.
MAX_SAMPLES = 2_000_000

# Maximum number of chromosomes in an IN filter pushed down to the scan; above this, use a semi join.
MAX_NAMED_CHROMOSOMES = 1000


@dataclass(frozen=True)
class Selector:
    """A panel filter matching any of the population `codes` at one `level`, `pop` or `super_pop`."""

    level: str
    codes: tuple[str, ...]

    @classmethod
    def parse(
        cls, populations: str | None = None, superpopulations: str | None = None
    ) -> "Selector":
        """Parse comma-separated codes. Super-populations take precedence if both are given."""
        if superpopulations:
            return cls("super_pop", tuple(parse_codes(superpopulations)))
        if populations:
            return cls("pop", tuple(parse_codes(populations)))
        raise ValueError("no selector: give populations or super-populations")

    @property
    def options(self) -> dict[str, str]:
        """Keyword arguments that recreate this selector when passed to `parse` or to a job."""
        return {
            "populations" if self.level == "pop" else "superpopulations": ",".join(
                self.codes
            )
        }

    @property
    def condition(self) -> Column:
        """Predicate for panel rows whose label exactly matches one of the codes."""
        return F.col(self.level).isin(list(self.codes))

    def select(self, panel: DataFrame) -> DataFrame:
        return panel.where(self.condition)


def collect_cohort(cohort: DataFrame) -> pa.Table:
    """Collect a cohort's panel rows to the driver as an Arrow table, in panel order."""
    samples = cohort.limit(MAX_SAMPLES + 1).toArrow()
    if len(samples) > MAX_SAMPLES:
        raise ValueError(f"a cohort can have at most {MAX_SAMPLES} samples")
    return samples.sort_by([("line_no", "ascending"), ("sample_name", "ascending")])


def samples_in_files(callset: CallSet) -> DataFrame:
    """Return an unlabelled cohort of all samples listed in the file headers of `callset`."""
    explode_expr = r"posexplode(split(sample_names, '\t')) AS (line_no, sample_name)"
    samples = column_lines(callset.headers).selectExpr(explode_expr)
    return samples.groupBy("sample_name").agg(F.min("line_no").alias("line_no"))


def select_chromosomes(
    records: DataFrame, chromosomes: Iterable[int | str]
) -> DataFrame:
    """Filter records to the given chromosomes, accepting 23 and 24 as aliases for X and Y."""
    return records.where(
        F.col("chrom").isin([parse_chromosome(code) for code in chromosomes])
    )


def filter_to_chromosomes_of(records: DataFrame, other_df: DataFrame) -> DataFrame:
    """Filter records to the chromosomes present in `other_df`."""
    chroms = other_df.select("chrom").distinct()
    chrom_names = chroms.limit(MAX_NAMED_CHROMOSOMES + 1).toArrow()["chrom"].to_pylist()
    if len(chrom_names) > MAX_NAMED_CHROMOSOMES:
        return attach(records, materialize(chroms), ["chrom"], "record_id", "left_semi")
    return records.where(F.col("chrom").isin(chrom_names))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request into its `selected_by` level, `codes` and `chroms` (empty means all)."""
    by_super_pop = "coalesce(superpopulations, '') != ''"
    selector = F.expr(
        f"if({by_super_pop}, superpopulations, coalesce(populations, ''))"
    )
    return requests.select(
        "request_id",
        F.expr(f"if({by_super_pop}, 'super_pop', 'pop') AS selected_by"),
        codes(selector).alias("codes"),
        F.transform(codes(F.expr("coalesce(chromosomes, '')")), chromosome_label).alias(
            "chroms"
        ),
    )


def request_samples(requests: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the samples selected by each request, numbered from 1 in panel order."""
    requested_codes = parse_requests(requests).selectExpr(
        "request_id", "selected_by", "explode(codes) AS code"
    )
    labels = panel.selectExpr(
        "*", "stack(2, 'pop', pop, 'super_pop', super_pop) AS (selected_by, code)"
    )
    sample_no = F.row_number().over(Window.partitionBy("request_id").orderBy("line_no"))
    return requested_codes.join(labels, ["selected_by", "code"]).select(
        "request_id",
        "sample_name",
        "selected_by",
        "pop",
        "super_pop",
        sample_no.alias("sample_no"),
    )


def request_errors(requests: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the requests that match no samples, with an `error` of `no_selector` or `no_samples`."""
    return (
        parse_requests(requests)
        .join(request_samples(requests, panel), "request_id", "left_anti")
        .selectExpr(
            "request_id", "if(size(codes) = 0, 'no_selector', 'no_samples') AS error"
        )
    )


def compare_sample_mappings(columns: DataFrame, panel: DataFrame) -> DataFrame:
    """Compare name-based and positional panel matches for each sample in `columns` (see `column_lines`)."""
    panel_names_tsv = "\t".join(collect_cohort(panel)["sample_name"].to_pylist())
    positional_name = F.get(F.split(F.lit(panel_names_tsv or None), "\t"), "sample_idx")
    panel_lookup = panel.selectExpr(
        "sample_name", "true AS on_panel", "pop", "super_pop"
    )
    return (
        columns.selectExpr(
            "*", r"posexplode(split(sample_names, '\t')) AS (sample_idx, sample_name)"
        )
        .join(panel_lookup, "sample_name", "left")
        .fillna(False, ["on_panel"])
        .withColumn("positional_name", positional_name)
        .withColumn("agrees", F.expr("sample_name <=> positional_name"))
        .drop("column_line_no", "n_fields", "sample_names")
    )


def assign_samples_by_position(
    callset: CallSet, panel: DataFrame
) -> tuple[CallSet, DataFrame]:
    """Assign the i-th call of every record to the i-th panel sample, ignoring the header's names.

    This is only valid for files with as many sample columns as the panel has rows. Returns the
    call set of those files, and the rejected files with their `n_samples`.
    """
    names = collect_cohort(panel)["sample_name"].to_pylist()
    sample_counts = materialize(
        column_lines(callset.headers).selectExpr(
            "file_name", "greatest(n_fields - 9, 0) AS n_samples"
        )
    )
    valid_files = sample_counts.where(f"n_samples = {len(names)}").select("file_name")
    records = attach(
        callset.records, valid_files, ["file_name"], "record_id", "left_semi"
    )
    # Append a placeholder column so that stripping the line preserves whitespace in the last name.
    headers = rename_samples(callset.headers, [*names, "."]).join(
        valid_files, "file_name"
    )
    renamed = callset.with_records(
        records, in_place=fits_broadcast(valid_files)
    ).with_headers(headers)
    return renamed, sample_counts.where(f"n_samples != {len(names)}")
