"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from posixpath import normpath
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from coinherit.filesystem import FileSystem


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder within `spark.checkpoint.dir`, which only a local run may leave unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not (
        current_dir and normpath(urlparse(configured_dir).path or "/") in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="coinherit-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that lasts until the application ends."""
    parent = get_checkpoint_folder(spark)
    return FileSystem(spark, parent).temporary_folder(parent, label)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def write_table(
    frame: DataFrame, path: str, *partition_by: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Write `frame` as a new Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and page skipping, especially for filters on `sort_by`.
    """
    if partition_by:
        frame = frame.hint("rebalance", *partition_by)
    if sort_by:
        frame = frame.sortWithinPartitions(*partition_by, *sort_by)
    frame.write.partitionBy(*partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
