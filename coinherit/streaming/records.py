"""Streaming jobs for VCF lines and variant records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.callset import FIELDS, RECORD_SCHEMA, CallSet, column_lines
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.identifiers import update_ids
from coinherit.parallel.joins import attach
from coinherit.parallel.scratch import run_concurrently, materialize
from coinherit.sources.store import Store, Table
from coinherit.sources.vcf_lines import (
    check_lines,
    format_record_line,
    get_rejected_lines,
    get_valid_records,
    split_lines,
)
from coinherit.streaming.jobs import StoreJob

_LINE_COLUMNS = ("file_name", "line_no", "line_text")
_HEADER_KEY = ["file_name", "column_line_no"]


class LineIngestJob(StoreJob):
    """Ingests numbered VCF lines into a record store, handling out-of-order and duplicate lines.

    Parsing a line requires its file's column header, which may arrive late or be superseded by one
    earlier in the file. Each stored row therefore tracks the header it was parsed with. When a file's
    header changes, its lines are reparsed and the stale rows are filtered out on read.
    """

    TABLES = {
        "headers": Table("file_name string, line_no bigint, line_text string"),
        "records": Table(
            f"line_no bigint, column_line_no bigint, n_called bigint, {RECORD_SCHEMA}",
            "chrom",
        ),
        "quarantine": Table(
            "file_name string, line_no bigint, column_line_no bigint, reason string, line_text string"
        ),
    }

    def __init__(self, spark: SparkSession, folder: str, panel: DataFrame):
        super().__init__(spark, folder)
        self._panel = panel

    def read(self) -> DataFrame:
        """Return the records with their calls and `n_called`, the number of called panel samples."""
        return _read_current_rows(self.store(), "records")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines. Those marked `no_header` may become valid once their header arrives."""
        return _read_current_rows(self.store(), "quarantine")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*_LINE_COLUMNS).dropDuplicates(["file_name", "line_no"])

    def _apply(self, batch: DataFrame, store: Store) -> None:
        previous_headers = column_lines(store.read("headers")).select(_HEADER_KEY)
        store.append("headers", batch.where("startswith(line_text, '#')"))
        headers = store.read("headers")
        column_headers = materialize(column_lines(headers))
        if store.version:
            changed_files = column_headers.join(
                previous_headers, _HEADER_KEY, "left_anti"
            ).select("file_name")
            batch = batch.union(
                _find_lines_to_reparse(store, changed_files, previous_headers)
            )
        validated_df = check_lines(split_lines(batch), column_headers)

        def append_records():
            valid_records = get_valid_records(validated_df).withColumn(
                "all_calls", F.col("calls")
            )
            calls = CohortCalls.bind(CallSet(valid_records, headers), self._panel)
            records_with_counts = calls.decode(
                *_HEADER_KEY, "line_no", *FIELDS, "all_calls", "n_called"
            )
            store.append(
                "records", records_with_counts.withColumnRenamed("all_calls", "calls")
            )

        run_concurrently(
            self.spark,
            append_records,
            lambda: store.append("quarantine", get_rejected_lines(validated_df)),
        )


def _filter_by_header(df: DataFrame, column_headers: DataFrame) -> DataFrame:
    """Keep rows parsed with their file's header in `column_headers`, or without one if none is listed."""
    current_headers = column_headers.select(_HEADER_KEY).toDF("file_name", "current_no")
    joined_df = attach(df, current_headers, ["file_name"], "line_no", "left")
    return joined_df.where("column_line_no <=> current_no").drop(
        "column_line_no", "current_no"
    )


def _read_current_rows(store: Store, table: str) -> DataFrame:
    return _filter_by_header(store.read(table), column_lines(store.read("headers")))


def _find_lines_to_reparse(
    store: Store, changed_files: DataFrame, previous_headers: DataFrame
) -> DataFrame:
    lines = _filter_by_header(store.read("quarantine"), previous_headers).select(
        *_LINE_COLUMNS
    )
    if not previous_headers.join(changed_files, "file_name").isEmpty():
        records = _filter_by_header(store.read("records"), previous_headers)
        lines = lines.union(
            records.select("file_name", "line_no", format_record_line(records))
        )
    return lines.join(changed_files, "file_name", "left_semi")


class FilterAndUpdateJob(StoreJob):
    """A stateless job that filters incoming records' calls to a cohort and updates their SNP IDs."""

    TABLES = {"records": Table(f"record_id bigint, {RECORD_SCHEMA}", "chrom")}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        headers: DataFrame,
        cohort: DataFrame,
        merges: DataFrame,
    ):
        super().__init__(spark, folder)
        self._headers = headers
        self._cohort = cohort
        self._merges = merges

    def read(self) -> DataFrame:
        return self.store().read("records")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        calls = CohortCalls.bind(CallSet(stream, self._headers), self._cohort)
        return calls.decode("record_id", "file_name", *FIELDS, "calls")

    def _apply(self, batch: DataFrame, store: Store) -> None:
        store.append("records", update_ids(batch, self._merges))
