"""Readers for user-supplied lists of index SNPs, given as whitespace-separated IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.functions.text import split_on_whitespace
from coinherit.sources.listing import Paths
from coinherit.sources.text import read_lines, scan_text


def extract_snp_mentions(lines: DataFrame) -> DataFrame:
    """Explode `line_text` into one row per `snp_id`, with its index in the line as `place`. Skips `.` (missing)."""
    tokens = F.posexplode(split_on_whitespace("line_text")).alias("place", "snp_id")
    return lines.select("*", tokens).where("snp_id != '.'").drop("line_text")


def read_snp_ids(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read every `snp_id` in the files, in no particular order."""
    return extract_snp_mentions(scan_text(spark, paths)).select("snp_id")


def read_snp_lists(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read every `snp_id` with its `list_name`, `line_no` and `place`. Use this when order matters."""
    return extract_snp_mentions(
        read_lines(spark, paths).selectExpr(
            "file_name AS list_name", "line_no", "line_text"
        )
    )
