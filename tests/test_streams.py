"""Streaming jobs reach the same final state regardless of row order, batching and interruptions."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from coinherit.queries.catalog import get_analyses, get_sql_statement
from coinherit.streaming.jobs import StoreJob
from coinherit.streaming.records import LineIngestJob
from coinherit.study import SCHEMAS, Study
from tests.compare import assert_same_rows, run_sql
from tests.made_up import write_rows

STREAMED_TABLES = {
    "stream_best_proxy": "ld_report_lines",
    "stream_filter_and_update": "variants",
    "stream_merge_upsert": "merge_archive",
    "stream_population_ld": "variants",
    "stream_snp_list_ld": "snp_lists",
    "stream_vcf_ingest": "vcf_lines",
}


class IncrementalStudy:
    """A study in which one table arrives file by file, each with an mtime a month before the previous file's."""

    def __init__(self, spark, folder, tables: dict, name: str):
        self._spark = spark
        self._name = name
        self._table = STREAMED_TABLES[name]
        self.study = folder / "study"
        self.output = str(folder / "output")
        self._n_files = 0
        for table in SCHEMAS.keys() - {self._table}:
            write_rows(self.study / f"{table}.parquet", table, tables[table])

    def deliver(self, rows: list[dict]):
        self._n_files += 1
        path = self.study / f"{self._table}.parquet" / f"{self._n_files}.parquet"
        write_rows(path, self._table, rows)
        os.utime(path, (0, path.stat().st_mtime - self._n_files * 30 * 86_400))
        return get_analyses()[self._name](
            self._spark, str(self.study), output=self.output
        )

    def check(self, result_df) -> None:
        assert_same_rows(
            result_df.toArrow(), run_sql(get_sql_statement(self._name), str(self.study))
        )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_matches_sql_with_out_of_order_and_replayed_batches(
    spark, tables, tmp_path, monkeypatch, name
):
    def commit_then_fail(self, batch, batch_id, commit=StoreJob._commit):
        commit(self, batch, batch_id)
        raise InterruptedError

    stream = IncrementalStudy(spark, tmp_path, tables, name)
    rows = tables[STREAMED_TABLES[name]]
    stream.deliver(rows[0::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(StoreJob, "_commit", commit_then_fail)
        stream.deliver(rows[1::3])
    stream.check(stream.deliver(rows[2::3]))


def test_lines_are_buffered_and_reprocessed_for_late_column_headers(
    spark, tables, tmp_path
):
    stream = IncrementalStudy(spark, tmp_path, tables, "stream_vcf_ingest")
    lines = tables["vcf_lines"]
    late_headers = [
        row
        for row in lines
        if row["line_text"].startswith("#CHROM") and row["line_no"] <= 18
    ]
    partial_df = stream.deliver([row for row in lines if row not in late_headers])
    assert {row.file_name for row in partial_df.collect()} == {"b0.vcf"}
    stream.check(stream.deliver(late_headers))
    quarantine_df = LineIngestJob(
        spark, stream.output, Study(spark, stream.study).panel
    ).quarantine()
    rejected_sql = f"SELECT file_name, line_no, reason FROM ({get_sql_statement('vcf_validate')}) WHERE rejected"
    assert_same_rows(
        quarantine_df.drop("line_text").toArrow(),
        run_sql(rejected_sql, str(stream.study)),
    )
