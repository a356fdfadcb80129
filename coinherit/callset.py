"""DataFrame representation of VCF data, passed between pipeline stages."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from coinherit.functions.text import strip_carriage_return, strip
from coinherit.parallel.scratch import (
    run_concurrently,
    materialize,
    create_scratch_folder,
    write_table,
)
from coinherit.parallel.sections import Placement, Sections, assign_sections_by_size

# The nine fixed fields of a VCF record, and their names in the column header (#CHROM) line.
FIELDS = (
    "chrom",
    "pos",
    "snp_id",
    "ref_allele",
    "alt_alleles",
    "qual",
    "filter_status",
    "info",
    "format_keys",
)
FIELD_TITLES = ("#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT")

REJECTED_LINE_COLUMNS = ("file_name", "line_no", "reason", "line_text")

RECORD_SCHEMA = (
    "file_name string, chrom string, pos bigint, snp_id string, ref_allele string,"
    " alt_alleles string, qual string, filter_status string, info string, format_keys string,"
    " calls string"
)

# Estimated bytes per line for the short fields, which are not measured individually.
_SHORT_FIELDS_BYTES = 40


@dataclass(frozen=True)
class CallSet:
    """Records from any number of VCF files, with the headers that identify their samples.

    `records` has `file_name`, `record_id` (unique, ascending within a file), the nine `FIELDS`
    and `calls`: the sample fields, as an array or a tab-separated string, or null if there are none.
    Strings are much cheaper to shuffle and transfer to Python, so the library only produces that form.

    `headers` has `file_name`, `line_no` and `line_text`, and may also contain non-header lines.

    For a call set parsed from text, `dropped` returns the rejected data lines with
    `REJECTED_LINE_COLUMNS`, or None if there are known to be none. `sections` describes the extent to
    which the records are still in file order. `census` is a cheaper-to-read DataFrame with the `chrom`
    and `snp_id` of these records, and possibly of others.
    """

    records: DataFrame
    headers: DataFrame
    dropped: Callable[[], DataFrame | None] | None = None
    sections: Sections | None = None
    census: DataFrame | None = None

    @property
    def ids(self) -> DataFrame:
        """The `census` if available, otherwise the records."""
        return self.records if self.census is None else self.census

    def with_records(self, records: DataFrame, in_place: bool = False) -> "CallSet":
        """Return a copy with derived records. Set `in_place` if partitioning and row order are unchanged."""
        sections = self.sections if "section" in records.columns else None
        if sections and not in_place:
            sections = sections.placed(Placement.SCATTERED)
        return replace(self, records=records, sections=sections, census=None)

    def sectioned(self) -> "CallSet":
        """Return the call set with `sections`. If absent, they are assigned by size, which scans the records."""
        if self.sections:
            return self
        long_fields = ("ref_allele", "alt_alleles", "info", "calls")
        length_exprs = (f"coalesce(octet_length({name}), 0)" for name in long_fields)
        n_bytes = F.expr(" + ".join([str(_SHORT_FIELDS_BYTES), *length_exprs]))
        records, sections = assign_sections_by_size(
            with_call_text(self.records), n_bytes
        )
        return replace(self, records=records, sections=sections)

    def with_headers(self, headers: DataFrame) -> "CallSet":
        return replace(self, headers=headers)

    def materialized(self) -> "CallSet":
        """Materialize records and headers, so later scans of IDs or positions can prune the calls column."""
        spark = self.records.sparkSession
        path = f"{create_scratch_folder(spark, 'calls')}/records"
        records, headers = run_concurrently(
            spark,
            lambda: write_table(with_call_text(self.records), path),
            lambda: materialize(self.headers),
        )
        return self.with_records(records).with_headers(headers)


def has_call_arrays(records: DataFrame) -> bool:
    return isinstance(records.schema["calls"].dataType, ArrayType)


def join_calls_sql(
    array_expr: str = "calls", condition: str = "size(calls) > 0"
) -> str:
    """Return SQL that joins an array of calls into one string if `condition` holds, else yields null."""
    joined = rf"if({condition}, array_join({array_expr}, '\t', '.'), NULL)"
    # Repeat the expression so that Spark's subexpression elimination generates a separate method for it.
    # The JIT compiles that small loop quickly; inlined into the scan, it would run much slower for seconds.
    return f"concat({joined}, left({joined}, 0))"


def with_call_text(records: DataFrame) -> DataFrame:
    """Convert `calls` to a tab-separated string if it is an array."""
    return (
        records.withColumn("calls", F.expr(join_calls_sql()))
        if has_call_arrays(records)
        else records
    )


def column_line_candidates(lines: DataFrame) -> DataFrame:
    """Parse every `#CHROM` line into `file_name`, `column_line_no`, `n_fields` and `sample_names`.

    `sample_names` is tab-separated like `calls`, and null for a line without samples.
    """
    return (
        lines.where("startswith(line_text, '#CHROM')")
        .withColumn("titles", strip("line_text"))
        .selectExpr(
            "file_name",
            "line_no AS column_line_no",
            r"size(split(titles, '\t')) AS n_fields",
            r"get(split(titles, '\t', 10), 9) AS sample_names",
        )
    )


def column_lines(lines: DataFrame) -> DataFrame:
    """Return each file's column header line, which is the first of its `column_line_candidates`."""
    first_line = F.expr("min(struct(column_line_no, n_fields, sample_names)) AS line")
    return (
        column_line_candidates(lines)
        .groupBy("file_name")
        .agg(first_line)
        .selectExpr("file_name", "line.*")
    )


def header_lines(lines: DataFrame) -> DataFrame:
    """Return each file's column header line and the preceding `#` lines (`is_meta`), which are stripped."""
    is_meta = F.expr("line_no < column_line_no")
    line_text = F.when(is_meta, strip("line_text")).otherwise(
        strip_carriage_return("line_text")
    )
    column_line_no = F.min(F.expr("if(startswith(line_text, '#CHROM'), line_no, NULL)"))
    return (
        lines.where("startswith(line_text, '#')")
        .withColumn(
            "column_line_no", column_line_no.over(Window.partitionBy("file_name"))
        )
        .where("line_no <= column_line_no")
        .select(
            "file_name",
            "line_no",
            line_text.alias("line_text"),
            is_meta.alias("is_meta"),
        )
        .distinct()
    )


def rename_samples(headers: DataFrame, sample_names: list[str]) -> DataFrame:
    """Return the header lines with every column header line rebuilt to list `sample_names`."""
    column_line = "\t".join([*FIELD_TITLES, *sample_names])
    line_text = F.when(F.col("is_meta"), F.col("line_text")).otherwise(column_line)
    return header_lines(headers).select(
        "file_name", "line_no", line_text.alias("line_text")
    )


def with_column_lines(
    headers: DataFrame, files: DataFrame, sample_names: Sequence[str] = ()
) -> DataFrame:
    """Add a fallback column header line, listing only `sample_names`, for each of `files`."""
    fallback_lines = (
        files.select("file_name")
        .distinct()
        .withColumns(
            {
                "line_no": F.lit(2**63 - 1),
                "line_text": F.lit("\t".join([*FIELD_TITLES, *sample_names])),
            }
        )
    )
    return headers.select(fallback_lines.columns).union(fallback_lines)
