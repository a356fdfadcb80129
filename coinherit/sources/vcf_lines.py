"""Parse VCF lines into records and format records as lines, preserving field values verbatim."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinherit.callset import REJECTED_LINE_COLUMNS, FIELDS, CallSet, column_lines
from coinherit.functions.text import strip_carriage_return, parse_unsigned_int
from coinherit.parallel.joins import attach
from coinherit.parallel.scratch import materialize

_SPLIT_COLUMNS = ("comment", "fields", "calls", "n_found")


def split_lines(lines: DataFrame) -> DataFrame:
    """Split `line_text` into columns that replace it. This is the only step that scans the full text.

    A `#` line becomes `comment`. A data line yields the fixed `fields`, the remainder as `calls`, and
    the field count `n_found`. All of these are null for an empty line.
    """
    fixed_fields = r"substring_index(data, '\t', 9)"
    field_count = r"octet_length(data) - octet_length(replace(data, '\t')) + 1"
    is_data = F.expr(r"line_text NOT IN ('', '\r') AND NOT startswith(line_text, '#')")
    return lines.withColumn(
        "data", F.when(is_data, strip_carriage_return("line_text"))
    ).selectExpr(
        "* EXCEPT (line_text, data)",
        "if(startswith(line_text, '#'), line_text, NULL) AS comment",
        rf"split({fixed_fields}, '\t') AS fields",
        f"if({fixed_fields} = data, NULL, string(substr(binary(data), octet_length({fixed_fields}) + 2))) AS calls",
        f"{field_count} AS n_found",
    )


def _parse_and_validate_fields(
    split_df: DataFrame, pos: Column, rejection_rules: str
) -> DataFrame:
    """Add a column per field and the rejection `reason`. POS is numeric in `pos` and verbatim in `pos_text`."""
    field_cols = {
        name: F.expr(f"get(fields, {index})") for index, name in enumerate(FIELDS)
    }
    lines = split_df.withColumns(
        field_cols | {"pos": pos, "pos_text": field_cols["pos"]}
    )
    return lines.withColumn(
        "reason", F.expr(f"CASE WHEN fields IS NULL THEN NULL {rejection_rules} END")
    )


def validate_strict(split_df: DataFrame, line_no_col: str = "line_no") -> DataFrame:
    """Validate split lines that already have their file's `column_line_no` and `n_fields`; see `check_lines`."""
    rejection_rules = f"""
        WHEN column_line_no IS NULL OR {line_no_col} < column_line_no THEN 'no_header'
        WHEN n_fields < 9 OR n_fields != n_found THEN 'field_count'
        WHEN chrom = '' OR ref_allele = '' THEN 'empty_field'
        WHEN pos IS NULL THEN 'bad_pos'"""
    return _parse_and_validate_fields(
        split_df, parse_unsigned_int(F.get("fields", 1)), rejection_rules
    )


def validate_tolerant(split_df: DataFrame) -> DataFrame:
    """Validate like `validate_strict`, but require only eight fields and an integer position."""
    rejection_rules = (
        "WHEN info IS NULL THEN 'field_count' WHEN pos IS NULL THEN 'bad_pos'"
    )
    return _parse_and_validate_fields(
        split_df, F.get("fields", 1).try_cast("bigint"), rejection_rules
    )


def check_lines(split_df: DataFrame, column_headers: DataFrame) -> DataFrame:
    """Return the data lines in `split_df`, validated against their file's column header.

    `column_headers` comes from `column_lines`. The result adds the record fields and `reason`,
    which holds the first validation error, or null for a valid record.
    """
    header_metadata = column_headers.select("file_name", "column_line_no", "n_fields")
    data_lines = split_df.where("fields IS NOT NULL")
    return validate_strict(
        attach(data_lines, header_metadata, ["file_name"], "line_no", "left")
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    records = validated_df.where("fields IS NOT NULL AND reason IS NULL")
    return records.drop("reason", "comment", "fields", "n_found", "n_fields")


def rejected_text() -> Column:
    """Return the reconstructed text of a rejected line, or null for any other line."""
    return F.expr(r"if(reason IS NULL, NULL, concat_ws('\t', fields, calls))")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    rejected_df = validated_df.where("reason IS NOT NULL").withColumn(
        "line_text", rejected_text()
    )
    return rejected_df.drop(*FIELDS, *_SPLIT_COLUMNS, "n_fields")


def parse_vcf(lines: DataFrame, tolerant: bool = False) -> CallSet:
    """Parse numbered VCF lines into a call set, preserving any extra columns of `lines`.

    By default, a line must pass `check_lines`. With `tolerant`, eight fields and an integer
    position are enough, and missing trailing samples have no call.
    """
    split_df = split_lines(lines)
    comments = split_df.where("comment IS NOT NULL").selectExpr(
        "file_name", "line_no", "comment AS line_text"
    )
    headers = materialize(comments)
    validated_df = (
        validate_tolerant(split_df)
        if tolerant
        else check_lines(split_df, column_lines(headers))
    )
    return CallSet(
        get_valid_records(validated_df),
        headers,
        lambda: get_rejected_lines(validated_df).select(*REJECTED_LINE_COLUMNS),
    )


def n_calls() -> Column:
    """Return the number of calls in a record."""
    return F.expr(
        r"coalesce(octet_length(calls) - octet_length(replace(calls, '\t')) + 1L, 0)"
    )


def format_record_line(records: DataFrame) -> Column:
    """Return an expression that formats a row of `records` as a VCF line."""
    pos_sql = "string(pos)"
    if "pos_text" in records.columns:
        pos_sql = f"if(try_cast(pos_text AS bigint) = pos, pos_text, {pos_sql})"
    fields_sql = ", ".join(
        pos_sql if name == "pos" else f"coalesce({name}, '.')" for name in FIELDS
    )
    return F.expr(rf"concat_ws('\t', {fields_sql}, calls)")
