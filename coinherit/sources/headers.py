"""Read a file's leading `#` header lines without scanning its records."""

import gzip
import io
from collections.abc import Iterator
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from coinherit.parallel.batches import parallelism
from coinherit.sources.direct import are_accessible_via_arrow, map_files, open_file
from coinherit.sources.listing import TextFile, detect_codec

# Batch files into tasks, since opening a file is much cheaper than launching a task.
FILES_PER_TASK = 16


def filter_streamable_files(files: list[TextFile]) -> list[TextFile]:
    """Return the files that `opening_comments` can read: plain or gzipped, and accessible via Arrow."""
    supported = [
        file
        for file in files
        if all(detect_codec(part) in (None, "gz") for part in file.parts)
    ]
    return (
        supported
        if are_accessible_via_arrow(file.parts[0] for file in supported)
        else []
    )


def _iter_lines(paths: list[str]) -> Iterator[bytes]:
    """Yield a file's lines lazily, splitting them the same way as Spark's text reader."""
    for path in paths:
        with open_file(path) as raw_file:
            stream = (
                gzip.GzipFile(fileobj=raw_file) if path.endswith(".gz") else raw_file
            )
            for line in io.TextIOWrapper(stream, "utf-8-sig", "surrogateescape"):
                yield line.removesuffix("\n").encode(errors="surrogateescape")


def opening_comments(spark: SparkSession, files: list[TextFile]) -> DataFrame:
    """Return the consecutive `#` lines at the start of each file as `file_name`, `line_no` and `line_text`.

    Reading stops at the first non-header line, so I/O does not grow with the number of records.
    """

    def read_header(name: str, paths: list[str]):
        lines = list(takewhile(lambda line: line.startswith(b"#"), _iter_lines(paths)))
        yield {
            "file_name": [name] * len(lines),
            "line_no": range(1, len(lines) + 1),
            "line": lines,
        }

    n_tasks = min(len(files) // FILES_PER_TASK + 1, parallelism(spark))
    headers_df = map_files(
        spark,
        files,
        read_header,
        "file_name string, line_no bigint, line binary",
        n_tasks,
    )
    return headers_df.selectExpr("file_name", "line_no", "string(line) AS line_text")
