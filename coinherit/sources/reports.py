"""Read and write LD reports, which have a header followed by one scored variant pair per line."""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.functions.genome import chromosome_label
from coinherit.functions.text import split_on_whitespace
from coinherit.sources.listing import Paths
from coinherit.sources.text import (
    read_lines,
    scan_text,
    write_text_file,
    write_text_files,
)

# Report columns. The header line uses the same names in uppercase.
REPORT_COLUMNS = ("chr_a", "bp_a", "snp_a", "chr_b", "bp_b", "snp_b", "r2")
HEADER = "\t".join(REPORT_COLUMNS).upper()

_VARIANT_PATTERN = r"\S++\s++[0-9]{1,18}\s++\S++\s++"
_PAIR_LINE_PATTERN = rf"\A\s*+{_VARIANT_PATTERN}{_VARIANT_PATTERN}\S++\s*+\z"
_SCORE_PATTERN = r"\A[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def _is_pair() -> Column:
    return F.col("line_text").rlike(_PAIR_LINE_PATTERN)


def parse_reports(lines: DataFrame) -> DataFrame:
    """Parse variant pairs from report lines with any whitespace padding, preserving extra input columns.

    Chromosomes 23 and 24 become X and Y. A score that is not a number from 0 to 1, such as `nan`,
    becomes null.
    """
    columns = dict(
        zip(REPORT_COLUMNS, (F.expr(f"tokens[{index}]") for index in range(7)))
    )
    score = columns["r2"].try_cast("double")
    columns["r2"] = F.when(columns["r2"].rlike(_SCORE_PATTERN) & (score <= 1), score)
    for side in "ab":
        columns[f"chr_{side}"] = chromosome_label(columns[f"chr_{side}"])
        columns[f"bp_{side}"] = columns[f"bp_{side}"].try_cast("bigint")
    # Exploding a one-element array stops the optimizer from re-evaluating the split in every filter.
    tokens = F.explode(F.array(split_on_whitespace("line_text")))
    return (
        lines.where(_is_pair())
        .withColumn("tokens", tokens)
        .withColumns(columns)
        .drop("tokens", "line_text")
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the report lines that are not pairs, headers or blank."""
    normalized = F.array_join(split_on_whitespace("line_text"), "\t")
    return lines.where(~_is_pair() & ~normalized.isin("", HEADER))


def read_report_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read raw report lines as `report_name`, `line_no` and `line_text`."""
    return read_lines(spark, paths).selectExpr(
        "file_name AS report_name", "line_no", "line_text"
    )


def get_report_columns(include_dprime: bool) -> tuple[str, ...]:
    return (*REPORT_COLUMNS, "dprime") if include_dprime else REPORT_COLUMNS


def read_reports(
    spark: SparkSession, paths: Paths, include_dprime: bool = False
) -> DataFrame:
    """Read variant pairs from tab-separated reports written by `write_reports`."""
    return parse_report_rows(scan_text(spark, paths), include_dprime)


def parse_report_rows(lines: DataFrame, include_dprime: bool = False) -> DataFrame:
    """Parse variant pairs from tab-separated lines in the format written by `write_reports`."""

    def cast_field(index: int, name: str) -> str:
        field = f"get(fields, {index})"
        if name in ("r2", "dprime"):
            return f"nanvl(try_cast({field} AS double), NULL) AS {name}"
        return f"try_cast({field} AS {'bigint' if name.startswith('bp') else 'string'}) AS {name}"

    fields = lines.selectExpr(r"split(line_text, '\t') AS fields")
    return fields.selectExpr(
        *starmap(cast_field, enumerate(get_report_columns(include_dprime)))
    ).where("bp_a IS NOT NULL")


def write_reports(
    pairs: DataFrame,
    reports: DataFrame,
    folder: str,
    order: Sequence[str] = REPORT_COLUMNS,
    keep_others: bool = False,
) -> None:
    """Write a single TSV file for each `report_name` in `reports`, including reports with no `pairs`.

    Replaces all reports from the previous run, or only those with matching names if `keep_others` is set.
    The output includes `dprime` if `pairs` has that column. `pairs` is evaluated twice.
    """
    lines = _format_report_lines(pairs, reports.select("report_name").distinct())
    file_lines = lines.withColumn("file_name", F.col("report_name"))
    series = None if keep_others else "files"
    write_text_files(file_lines, folder, ["is_pair", *order], series=series)


def write_report(pairs: DataFrame, path: str) -> None:
    """Write all `pairs` to a single report at `path`, in the same format as `write_reports`."""
    write_text_file(
        _format_report_lines(pairs, pairs.sparkSession.range(1)),
        path,
        ["is_pair", *REPORT_COLUMNS],
    )


def _format_report_lines(pairs: DataFrame, reports: DataFrame) -> DataFrame:
    """Return a header line for each row of `reports` and a data line for each pair."""
    columns = get_report_columns("dprime" in pairs.columns)
    field_exprs = (
        f"coalesce(string({name}), '{'nan' if name in ('r2', 'dprime') else '.'}')"
        for name in columns
    )
    rows = pairs.withColumns(
        {
            "is_pair": F.lit(True),
            "line_text": F.concat_ws("\t", *map(F.expr, field_exprs)),
        }
    )
    headers = reports.withColumns(
        {"is_pair": F.lit(False), "line_text": F.lit("\t".join(columns).upper())}
    )
    return headers.unionByName(rows, allowMissingColumns=True)
