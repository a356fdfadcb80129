"""DataFrame utilities shared by the corpus operators."""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from coinherit.filesystem import FileSystem
from coinherit.llm.ragged import iter_slices
from coinherit.parallel.batches import parallelism
from coinherit.parallel.joins import attach, first_per_key, fits_broadcast
from coinherit.parallel.scratch import create_scratch_folder

SMALL_TABLE_FILES = 4

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of in-progress writes and the original value of the shuffle cleanup setting.
_WRITING: dict[SparkSession, tuple[int, str]] = {}
_COUNTING = threading.Lock()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable per-job shuffle file cleanup, restoring the setting when the last overlapping context exits."""
    with _COUNTING:
        ref_count, original_value = _WRITING.get(spark) or (
            0,
            spark.conf.get(_FREE_SHUFFLES),
        )
        _WRITING[spark] = ref_count + 1, original_value
        spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        with _COUNTING:
            ref_count, original_value = _WRITING.pop(spark)
            if ref_count > 1:
                _WRITING[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_FREE_SHUFFLES, original_value)


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to shared scratch storage and read it back, so that it survives executor loss.

    Upstream shuffle files are cleaned up immediately, which limits a job's disk usage to that of one step.
    """
    return _stored_in(create_scratch_folder(frame.sparkSession, "corpus"), frame)


def _stored_in(folder: str, frame: DataFrame) -> DataFrame:
    spark, path = frame.sparkSession, f"{folder}/rows"
    with freeing_shuffles(spark):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def apply_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `stages` in order, materializing the result of each.

    Each intermediate result is deleted once the next is written, so scratch storage holds at most two at a
    time. The source table of `df` is never modified.
    """
    spark, previous_folder = df.sparkSession, None
    for stage in stages:
        folder = create_scratch_folder(spark, "corpus")
        df = _stored_in(folder, stage(df))
        if previous_folder:
            FileSystem(spark, previous_folder).remove(previous_folder)
        previous_folder = folder
    return df


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed bucket id in `[0, n_buckets)`."""
    return F.pmod(F.xxhash64(*columns), n_buckets)


def spread_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup` with few rows per key, using salting to handle key skew in `df`.

    The salt is derived from the `spread_by` column, and lookup rows are replicated only for the salts
    that occur with their key. `df` is scanned twice, once for just the key and `spread_by` columns.
    """
    salted = df.withColumn(
        "_salt", hash_bucket(parallelism(df.sparkSession), spread_by)
    )
    replicated_lookup = lookup.join(
        salted.select(*keys, "_salt").distinct(), list(keys)
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class SizeBound:
    """Join and output strategies for tables roughly no larger than a materialized table, such as its aggregates.

    A shuffle runs a task and writes a file per partition regardless of row count, and a `spread_join` needs
    four shuffles. If the reference table is `small` enough to broadcast, lookups are broadcast instead and
    results are repartitioned into a few files.
    """

    small: bool

    @classmethod
    def of(cls, table: DataFrame) -> "SizeBound":
        return cls(fits_broadcast(table))

    def gathered(self, result: DataFrame) -> DataFrame:
        """Repartition a small `result` into a few files before writing, without reducing upstream parallelism."""
        return result.repartition(SMALL_TABLE_FILES) if self.small else result

    def join(self, df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        """Inner join on a `key` that is not skewed in `df`."""
        return df.join(F.broadcast(lookup) if self.small else lookup, key)

    def spread_join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join on `keys` that may be skewed in `df`, using a broadcast join if small and a salted join otherwise."""
        if self.small:
            return df.join(F.broadcast(lookup), list(keys), how)
        return spread_join(df, lookup, keys, spread_by, how)


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate an (id, value) table, dropping null ids and keeping the maximum value per id.

    The ids are checked first, so the values are only shuffled if there are duplicates.
    """
    key, value = df.columns
    df = df.where(F.col(key).isNotNull())
    return (
        df.groupBy(key).agg(F.max(value).alias(value))
        if _has_duplicate_keys(df, key)
        else df
    )


def _has_duplicate_keys(df: DataFrame, key: str) -> bool:
    return not df.groupBy(key).count().where("count > 1").isEmpty()


def documents(docs: DataFrame) -> DataFrame:
    """Normalise `docs` to `doc_id` and `text`, for operators whose results reference documents by id.

    Null text becomes an empty string. Rows with a null id are dropped, and duplicate ids are resolved by
    keeping the lexicographically greatest text. Other columns are ignored.
    """
    return deduplicate_by_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    )


def with_ids(docs: DataFrame, ids: DataFrame, how: str = "semi") -> DataFrame:
    """Filter `docs` by a semi join (or "anti" join) on `doc_id` against the materialized table `ids`.

    The texts are shuffled only if `ids` is too large to broadcast.
    """
    return attach(docs, ids.select("doc_id"), ["doc_id"], "doc_id", how)


def drop_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Return the rows that `documents` would keep, with all their columns, excluding any `doc_id` in `dropped`."""
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", F.struct("*").alias("row"))
    remaining = with_ids(rows, materialize(dropped.select("doc_id")), "anti")
    if _has_duplicate_keys(rows, "doc_id"):
        remaining = first_per_key(
            remaining,
            ["doc_id"],
            F.desc("row.text"),
            F.to_json(F.col("row").dropFields("text")),
        )
    return remaining.select("row.*")


def make_arrow_udf(
    function: Callable[..., pa.Array | list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `function` on bounded-size slices of its input columns."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0]):
                yield pa.array(
                    function(*(column[row_slice] for column in columns)), arrow_type
                )

    # Mark as nondeterministic so the optimizer does not duplicate the expensive call in filters and projections.
    return F.arrow_udf(run, spark_type).asNondeterministic()
