"""Direct file I/O inside tasks, for what Spark's readers cannot do: stop early, seek, and copy bytes.

Arrow supports shared mounts, HDFS and the common object stores. Callers first check
`are_accessible_via_arrow`, and fall back to an equivalent Spark scan if it returns False.
"""

from collections.abc import Callable, Iterable
from urllib.parse import quote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from coinherit.filesystem import FileStatus
from coinherit.functions.arrays import Columns, iter_rows
from coinherit.parallel.batches import create_local_dataframe, map_partitions
from coinherit.sources.listing import TextFile

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    scheme, rest = path.split(":", 1)
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _locate(path)
    return filesystem.open_input_file(fs_path)


def create_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _locate(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None)


def are_accessible_via_arrow(parts: Iterable[FileStatus]) -> bool:
    """Return whether Arrow can access `parts`, by checking one file's size per host or bucket against Hadoop."""
    try:
        for part in {
            urlparse(quote(part.path, safe="/:@"))[:2]: part for part in parts
        }.values():
            filesystem, fs_path = _locate(part.path)
            if filesystem.get_file_info(fs_path).size != part.size:
                return False
    except (OSError, pa.ArrowException):
        return False
    return True


def map_files(
    spark: SparkSession,
    files: list[TextFile],
    func: Callable[[str, list[str]], Iterable[Columns]],
    schema: str,
    n_tasks: int,
) -> DataFrame:
    """Distribute `files` round-robin across tasks and call `func` with each file's name and part paths."""
    files_df = create_local_dataframe(
        spark,
        "task int, file_name string, paths array<string>",
        task=[i % n_tasks for i in range(len(files))],
        file_name=[file.name for file in files],
        paths=[[part.path for part in file.parts] for file in files],
    )

    def process_partition(batches):
        for name, paths in iter_rows(batches, "file_name", "paths"):
            yield from func(name, paths)

    return map_partitions(
        files_df.repartitionById(max(n_tasks, 1), "task"), process_partition, schema
    )
