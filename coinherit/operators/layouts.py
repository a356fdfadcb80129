"""Map each record's genotype calls to sample names inside Spark tasks.

A file's layout is the tab-separated list of sample names on its column header line. Both the broadcast
and join strategies add two columns to the records: `_calls`, the calls as text, and `_layout`, which
an executor-side lookup function resolves to the matching sample names.
"""

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.callset import (
    join_calls_sql,
    column_line_candidates,
    column_lines,
    has_call_arrays,
    with_call_text,
)
from coinherit.functions.calls import NO_COLUMN
from coinherit.parallel.joins import attach, fits_broadcast

SampleNamesLookup = Callable[[str | None], str | None]

# Concatenating an array of calls costs more than all later steps combined, and Spark prunes columns
# but not array elements. If a cohort falls within a few slices that cover a small enough fraction of
# a common layout, only those slices are concatenated. On small inputs the savings would not offset
# the extra query planning time.
MAX_SLICES = 12
MAX_SLICED_SHARE = 0.75
MAX_SLICED_LAYOUTS = 8
MIN_SLICED_BYTES = 32 * 2**20


class BroadcastLayouts:
    """Broadcast the layouts, for the common case where all distinct layouts fit on each executor."""

    def __init__(self, spark: SparkSession, by_file: dict[str, str | None]):
        self._by_file = by_file
        self._shared = spark.sparkContext.broadcast(by_file)

    def attach(
        self, records: DataFrame, samples: pa.Array
    ) -> tuple[DataFrame, SampleNamesLookup]:
        broadcast_layouts = self._shared
        ranges_by_layout = {}
        if has_call_arrays(records) and _estimated_bytes(records) >= MIN_SLICED_BYTES:
            for layout, _ in Counter(self._by_file.values()).most_common(
                MAX_SLICED_LAYOUTS
            ):
                ranges = _runs(find_columns(samples, layout))
                if ranges and sum(map(len, ranges)) <= MAX_SLICED_SHARE * layout.count(
                    "\t"
                ):
                    ranges_by_layout[layout] = ranges
        sliced_layouts = {
            layout: _slice_layout(layout, ranges)
            for layout, ranges in ranges_by_layout.items()
        }

        def get_sample_names(file_name: str) -> str | None:
            layout = broadcast_layouts.value.get(file_name)
            return sliced_layouts.get(layout, layout)

        text_records = (
            self._join_slices(records, ranges_by_layout)
            if ranges_by_layout
            else with_call_text(records)
        )
        return (
            text_records.selectExpr("*", "file_name AS _layout", "calls AS _calls"),
            get_sample_names,
        )

    def _join_slices(
        self, records: DataFrame, ranges_by_layout: dict[str, list[range]]
    ) -> DataFrame:
        """Concatenate each record's calls into one string, limited to its layout's ranges if it has any."""

        def to_array_literal(ranges: list[range]) -> Column:
            return F.expr(
                f"array({', '.join(f'array({run.start + 1}, {len(run)})' for run in ranges)})"
            )

        ranges_col = to_array_literal([range(NO_COLUMN // 2)])
        for layout, ranges in ranges_by_layout.items():
            files = [
                file_name
                for file_name, file_layout in self._by_file.items()
                if file_layout == layout
            ]
            ranges_col = F.when(
                F.col("file_name").isin(files), to_array_literal(ranges)
            ).otherwise(ranges_col)
        slice_exprs = (
            join_calls_sql(
                f"slice(calls, _runs[{i}][0], _runs[{i}][1])",
                f"size(calls) >= get(_runs, {i})[0]",
            )
            for i in range(max(map(len, ranges_by_layout.values())))
        )
        call_text = F.expr(rf"concat_ws('\t', {', '.join(slice_exprs)}, '.')")
        return records.withColumn("_runs", ranges_col).withColumn("calls", call_text)


class JoinedLayouts:
    """Join each record to its file's layout, which scales to any number of files."""

    def __init__(self, headers: DataFrame):
        self._by_file = column_lines(headers).selectExpr(
            "file_name", "sample_names AS _layout"
        )

    def attach(
        self, records: DataFrame, samples: pa.Array
    ) -> tuple[DataFrame, SampleNamesLookup]:
        text_records = with_call_text(records).selectExpr("*", "calls AS _calls")
        id_column = "record_id" if "record_id" in records.columns else "line_no"
        return (
            attach(text_records, self._by_file, ["file_name"], id_column, "left"),
            lambda layout: layout,
        )


Layouts = BroadcastLayouts | JoinedLayouts


def read_layouts(headers: DataFrame) -> Layouts:
    spark = headers.sparkSession
    candidates = column_line_candidates(headers)
    if fits_broadcast(candidates):
        lines = (
            candidates.toArrow().sort_by([("column_line_no", "descending")]).to_pydict()
        )
        return BroadcastLayouts(
            spark, dict(zip(lines["file_name"], lines["sample_names"]))
        )
    # Files in a large cohort usually share one long layout, so deduplicate by hash to send it only once.
    hashed = column_lines(headers).withColumn("digest", F.sha2("sample_names", 256))
    files = hashed.select("file_name", "digest")
    distinct_layouts = hashed.select("digest", "sample_names").distinct()
    if not (fits_broadcast(files) and fits_broadcast(distinct_layouts)):
        return JoinedLayouts(headers)
    layouts_by_digest = dict(distinct_layouts.collect())
    return BroadcastLayouts(
        spark, {name: layouts_by_digest[digest] for name, digest in files.collect()}
    )


def find_columns(samples: pa.Array, layout: str | None) -> np.ndarray:
    """Return the index of each sample's first column in `layout`, or `NO_COLUMN` if it is absent."""
    file_samples = pa.array([] if layout is None else layout.split("\t"), pa.string())
    return pc.index_in(samples, file_samples).fill_null(NO_COLUMN).to_numpy()


def _estimated_bytes(records: DataFrame) -> int:
    return (
        0
        if records.isStreaming
        else int(records._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )


def _runs(columns: np.ndarray) -> list[range]:
    """Return at most `MAX_SLICES` ascending ranges that cover `columns`, split at the widest gaps."""
    columns = np.unique(columns[columns != NO_COLUMN])
    gaps = np.diff(columns)
    widest_gap_indices = np.argsort(-gaps, kind="stable")[: MAX_SLICES - 1]
    runs = np.split(
        columns, np.sort(widest_gap_indices[gaps[widest_gap_indices] > 2]) + 1
    )
    return [range(run[0], run[-1] + 1) for run in runs if len(run)]


def _slice_layout(layout: str, ranges: list[range]) -> str:
    sample_names = layout.split("\t")
    return "\t".join(sample_names[column] for run in ranges for column in run)
