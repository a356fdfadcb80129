"""I/O for the archive of retired rsIDs and the merge table derived from it."""

from pyspark.sql import DataFrame, SparkSession

from coinherit.sources.listing import Paths
from coinherit.sources.text import scan_text, write_tsv


def _parse_first_two_fields(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(r"split(line_text, '\t', 3) AS fields").selectExpr(
        "get(fields, 0) AS old", "get(fields, 1) AS new"
    )


def read_merge_archive(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `old_num` and `new_num` from the tab-separated, headerless, usually gzipped archive."""
    return _parse_first_two_fields(scan_text(spark, paths)).selectExpr(
        "try_cast(old AS bigint) AS old_num", "try_cast(new AS bigint) AS new_num"
    )


def read_merge_table(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read a merge table written by `write_merge_table`."""
    return (
        _parse_first_two_fields(scan_text(spark, paths))
        .toDF("old_rsid", "new_rsid")
        .where("old_rsid NOT IN ('', 'old_rsid') AND new_rsid != ''")
    )


def write_merge_table(merges: DataFrame, path: str) -> str:
    """Write `merges` as a single sorted TSV file with a header. The input is evaluated twice."""
    return write_tsv(merges.select("old_rsid", "new_rsid"), path)
