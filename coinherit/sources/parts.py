"""Write part files in parallel and concatenate them into one physical file per logical file."""

import json
import shutil
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby
from posixpath import basename, dirname

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from coinherit.filesystem import FileSystem, FileStatus
from coinherit.parallel.sessions import rebind_to_session, clone_session
from coinherit.sources.direct import (
    are_accessible_via_arrow,
    create_file,
    map_files,
    open_file,
)
from coinherit.sources.listing import (
    PART_ORDER_FILE,
    TextFile,
    decode_stored_name,
    natural_order,
)
from coinherit.sources.splits import Splits

# A task preserves line order without sorting as long as it writes fewer files than this.
MAX_OPEN_FILES = 128

# The first section of a file. It has at most one row per file, which may contain several lines.
HEADER_SECTION = -1

_FILE_PARTITION_EXPR = "concat('-', url_encode(file_name))"
_COPY_BYTES = 8 * 2**20
_MAX_CONCURRENT_CONCATS = 8


@dataclass(frozen=True)
class Arranged:
    """`lines`, with `file_name` and `line_text` columns, already partitioned for writing.

    Each partition holds one contiguous run of lines per file, to be sorted by the `order` columns or,
    if there are none, already in order. Runs are ordered by the position of their `section` in `sections`,
    or by partition ID if `sections` is None. Every line is terminated by `separator`.
    """

    lines: DataFrame
    order: Sequence[str] = ()
    sections: Sequence[int] | None = None
    separator: str = "\n"

    @classmethod
    def by_sorting(
        cls, lines: DataFrame, order: Sequence[str], n_partitions: int | None = None
    ) -> "Arranged":
        """Range-partition `lines`, evaluating it twice. Defaults to the session's shuffle partition count."""
        partition_args = [n_partitions] if n_partitions else []
        return cls(
            lines.repartitionByRange(*partition_args, "file_name", *order), order
        )


def write_parts(
    arranged: Arranged, folder: str, compress: bool = False
) -> list[TextFile]:
    """Write the lines to the new `folder` without a shuffle, producing one part per task and file."""
    lines = arranged.lines
    spark = arranged.lines.sparkSession
    observation = Observation()
    if not arranged.order:
        writer_session = clone_session(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES}
        )
        lines = rebind_to_session(lines, writer_session)
    if arranged.sections is not None:
        runs = F.expr("collect_set(struct(file_name, section, _task)) AS runs")
        lines = lines.withColumn("_task", F.spark_partition_id()).observe(
            observation, runs
        )
    lines = lines.withColumn("file", F.expr(_FILE_PARTITION_EXPR))
    if arranged.order:
        lines = lines.sortWithinPartitions("file", *arranged.order)
    writer = lines.select("file", "line_text").write.partitionBy("file")
    writer.text(
        folder, compression="gzip" if compress else "none", lineSep=arranged.separator
    )

    parts_by_file = defaultdict(list)
    for part in sorted(
        FileSystem(spark, folder).walk(folder),
        key=lambda part: natural_order(part.path),
    ):
        parts_by_file[decode_stored_name(part.path.split("/")[-2])].append(part)
    if arranged.sections is not None and parts_by_file:
        for name, ranks in _rank_tasks(observation.get["runs"], arranged).items():
            parts_by_file[name].sort(key=lambda part: ranks[_task(part)])
    return [TextFile(name, tuple(parts)) for name, parts in parts_by_file.items()]


def _task(part: FileStatus) -> int:
    return int(part.path.rsplit("/part-", 1)[1].partition("-")[0])


def _rank_tasks(runs: list[Row], arranged: Arranged) -> dict[str, dict[int, int]]:
    """Return each task's rank within each file. Raise if the lines were not partitioned as declared."""
    section_rank = {
        section: rank
        for rank, section in enumerate([HEADER_SECTION, *arranged.sections])
    }
    runs = sorted(runs, key=lambda run: (run.file_name, section_rank[run.section]))
    file_tasks = [key for key, _ in groupby((run.file_name, run._task) for run in runs)]
    is_fragmented = len({(run.file_name, run.section) for run in runs}) < len(
        runs
    ) or len(set(file_tasks)) < len(file_tasks)
    open_files = Counter(run._task for run in runs if run.section != HEADER_SECTION)
    if (
        is_fragmented
        or not arranged.order
        and max(open_files.values(), default=0) >= MAX_OPEN_FILES
    ):
        raise RuntimeError(
            "the lines are not arranged in their sections, so their order is lost"
        )
    task_ranks = defaultdict(dict)
    for rank, (name, task) in enumerate(file_tasks):
        task_ranks[name][task] = rank
    return task_ranks


def stage_files(
    arranged: Arranged,
    folder: str,
    filename_fn: Callable[[str], str],
    compress: bool = False,
    force_concat: bool = True,
) -> dict[str, str]:
    """Write the files under the new `folder`, named by `filename_fn`, and return their relative paths.

    Parts are concatenated natively if the file system supports it. Otherwise one task concatenates each
    file or, if `force_concat` is False, multipart files are left as folders.
    """
    spark = arranged.lines.sparkSession
    staged_paths = {}
    fs = FileSystem(spark, folder)
    files = write_parts(arranged, f"{folder}/parts", compress)
    to_finalize, multipart = (
        [file for file in files if (len(file.parts) > 1) == is_multipart]
        for is_multipart in (False, True)
    )
    if not multipart or fs.can_concatenate(folder):
        to_finalize += multipart
    elif not force_concat:
        staged_paths = {
            file.name: _get_path_suffix(2, _stage_as_multipart(fs, file))
            for file in multipart
        }
    elif are_accessible_via_arrow(multipart[0].parts[:1]):
        staged_paths = {
            name: _get_path_suffix(4, path)
            for name, path in _concat_parts_in_tasks(spark, multipart, filename_fn)
        }
    else:
        lines = (
            Splits.of(spark, multipart)
            .scan(arranged.separator)
            .repartition("file_name")
        )
        repartitioned = Arranged(lines, ["line_id"], separator=arranged.separator)
        to_finalize += write_parts(repartitioned, f"{folder}/whole", compress)

    def finalize_file(file: TextFile) -> tuple[str, str]:
        paths = [part.path for part in file.parts]
        target = f"{dirname(paths[0])}/{filename_fn(file.name)}"
        if len(paths) > 1:
            fs.concatenate(paths, target)
        else:
            fs.move(paths[0], target)
        return file.name, _get_path_suffix(3, target)

    with ThreadPoolExecutor(_MAX_CONCURRENT_CONCATS) as pool:
        return staged_paths | dict(pool.map(finalize_file, to_finalize))


def _get_path_suffix(n_components: int, path: str) -> str:
    return "/".join(path.split("/")[-n_components:])


def _stage_as_multipart(fs: FileSystem, file: TextFile) -> str:
    folder = dirname(file.parts[0].path)
    filenames = [basename(part.path) for part in file.parts]
    if filenames != sorted(filenames, key=natural_order):
        fs.write(f"{folder}/{PART_ORDER_FILE}", json.dumps(filenames))
    return folder


def _concat_parts_in_tasks(
    spark: SparkSession, files: list[TextFile], filename_fn: Callable[[str], str]
) -> list[Row]:
    """Stream each file's parts into a single file. Each attempt uses its own folder, so retries are safe."""

    def concat_parts(name: str, paths: list[str]):
        target = f"{dirname(paths[0])}/{uuid.uuid4().hex}/{filename_fn(name)}"
        with create_file(target) as output:
            for path in paths:
                with open_file(path) as part:
                    shutil.copyfileobj(part, output, _COPY_BYTES)
        yield {"file_name": [name], "path": [target]}

    return map_files(
        spark, files, concat_parts, "file_name string, path string", len(files)
    ).collect()
