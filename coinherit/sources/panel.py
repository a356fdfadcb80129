"""Reader for the panel file, which maps samples to populations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.operators.cohorts import MAX_SAMPLES
from coinherit.parallel.batches import create_local_dataframe
from coinherit.sources.text import read_small_file

# Accepted header names for each panel column.
_COLUMN_ALIASES = {
    "sample_name": ("sample", "sample_name"),
    "pop": ("pop",),
    "super_pop": ("super_pop",),
    "gender": ("gender",),
}
_OPTIONAL_COLUMNS = {"gender"}


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read one tab-separated panel file, which may be multipart, resolving columns by header name.

    Extra columns are ignored, empty labels become null, and `line_no` increases in row order.
    """
    raw_lines = read_small_file(spark, path, MAX_SAMPLES + 1)
    line_numbers = range(1, len(raw_lines) + 1)
    lines = create_local_dataframe(
        spark,
        "line_no bigint, line_text string",
        line_no=line_numbers,
        line_text=raw_lines,
    )
    header = raw_lines[0].split("\t") if raw_lines else []
    fields = {}
    for name, aliases in _COLUMN_ALIASES.items():
        index = next((header.index(alias) for alias in aliases if alias in header), -1)
        if index < 0 and name not in _OPTIONAL_COLUMNS:
            raise ValueError(f"the panel {path} has no column titled {aliases[0]}")
        field = rf"get(split(line_text, '\t'), {index})"
        fields[name] = F.expr(
            field if name == "sample_name" else f"nullif({field}, '')"
        )
    return (
        lines.where("line_no > 1 AND line_text != ''")
        .withColumns(fields)
        .where("sample_name IS NOT NULL")
        .select("sample_name", "line_no", "pop", "super_pop", "gender")
    )
