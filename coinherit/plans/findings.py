"""Paths and writers for reports of rejected input (findings), so that no data is dropped silently."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coinherit.callset import REJECTED_LINE_COLUMNS, CallSet
from coinherit.filesystem import FileSystem
from coinherit.sources.text import write_findings
from coinherit.sources.vcf import is_vcf_path

# Readers skip names that start with an underscore, so these can be stored alongside a job's output.
DROPPED_LINES_PATH = "_findings/dropped_lines.tsv"
MALFORMED_LINES_PATH = "_findings/malformed_lines.tsv"
REJECTED_FILES_PATH = "_findings/refused_files.tsv"
REQUEST_ERRORS_PATH = "_findings/request_errors.tsv"

REPORT_SUFFIX = ".ld"


def _is_folder(output: str) -> bool:
    return not (is_vcf_path(output) or str(output).endswith(REPORT_SUFFIX))


def get_output_folder(output: str) -> str:
    """Return `output` if it is a folder, or its parent folder if it is a file or pattern."""
    return str(output) if _is_folder(output) else str(output).rpartition("/")[0] or "."


def get_findings_path(output: str, relative_path: str) -> str:
    """Resolve a findings path inside the folder `output`, or next to the file `output` and named after it."""
    if _is_folder(output):
        return f"{output}/{relative_path}"
    name = (
        str(output).rpartition("/")[2].replace("{name}", "all").replace("{stem}", "all")
    )
    return get_named_findings_path(get_output_folder(output), name, relative_path)


def get_named_findings_path(folder: str, name: str, relative_path: str) -> str:
    """Resolve a findings path inside `folder`, prefixing the file name with `name`."""
    return f"{folder}/{relative_path.replace('/', f'/{name}.')}"


def write_dropped_lines(
    spark: SparkSession, dropped_df: DataFrame | None, path: str
) -> None:
    """Write dropped lines to `path`. If there are none, reset any existing file to just the header."""
    fs = FileSystem(spark, path)
    if dropped_df is not None and not dropped_df.isEmpty():
        write_findings(dropped_df, path)
    elif fs.exists(path):
        fs.publish(path, "\t".join(REJECTED_LINE_COLUMNS) + "\n")


def run_and_report_dropped[Result](
    callset: CallSet, output: str, action: Callable[[], Result]
) -> Result:
    """Run `action`, then write any input lines that are not valid records to `DROPPED_LINES_PATH`."""
    result = action()
    if callset.dropped:
        write_dropped_lines(
            callset.records.sparkSession,
            callset.dropped(),
            get_findings_path(output, DROPPED_LINES_PATH),
        )
    return result
