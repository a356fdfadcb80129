"""A versioned store of Parquet tables with atomic multi-table commits.

Each transaction writes only new folders, followed by a small versioned manifest listing the folders
in each table. Readers use the latest manifest, so an incomplete transaction is never visible and
can be retried. A store supports one writer at a time.

Upserts are merge-on-read: they append rows, which readers combine by key. Folders are compacted once
the newer ones together reach the size of an older one, so a row is rewritten a logarithmic number of times.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinherit.filesystem import FileSystem
from coinherit.parallel.joins import attach, first_per_key

VERSIONS_FOLDER = "_versions"

# Compaction is not worth the cost for fewer folders than this.
MIN_MERGED_FOLDERS = 4

CombineFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table's schema and optional partition column.

    Upserts also require a non-null `key` and a `combine` function that returns one row per key.
    """

    schema: str
    partition: str | None = None
    key: Sequence[str] = ()
    combine: CombineFunction | None = None


def greatest_by(*expressions: str) -> CombineFunction:
    """Return a function that keeps each key's top row by the SQL `expressions`, descending with nulls last."""
    return lambda df, key: first_per_key(
        df, key, *(F.expr(expr).desc() for expr in expressions)
    )


class Store:
    """A snapshot of the named `tables` under `path`, as of the latest commit."""

    def __init__(self, spark: SparkSession, path: str, **tables: Table):
        self._spark = spark
        self._path = str(path)
        self._tables = tables
        self._files = FileSystem(spark, self._path)
        self._load()

    def _load(self) -> None:
        manifest_paths = self._files.glob(self._path, f"{VERSIONS_FOLDER}/*.json")
        manifest = (
            json.loads(self._files.read(manifest_paths[-1])) if manifest_paths else {}
        )
        self.version = manifest.get("version", 0)
        self._last_batch = manifest.get("last_batch", -1)
        self._folders = {name: [] for name in self._tables} | manifest.get(
            "folders", {}
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch is already committed, as happens when Spark replays it."""
        return batch_id <= self._last_batch

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        table = self._tables[name]
        folders = self._folders[name]
        if not table.key or len(folders) < 2:
            return self._scan(name, folders)
        # The base folder is by far the largest, so shuffle only its rows whose keys have updates.
        base = self._scan(name, folders[:1])
        updates = self._scan(name, folders[1:])
        changed, unchanged = (
            attach(base, updates.select(*table.key), table.key, table.key[0], how)
            for how in ("semi", "anti")
        )
        combined = table.combine(updates.unionByName(changed), table.key)
        return combined.select(base.columns).unionByName(unchanged)

    @contextmanager
    def change(self, batch_id: int = -1) -> Iterator[None]:
        """Open a transaction that commits the block's appends and upserts atomically."""
        try:
            yield
            manifest = {
                "version": self.version + 1,
                "last_batch": max(batch_id, self._last_batch),
                "folders": self._folders,
            }
            manifest_path = (
                f"{self._path}/{VERSIONS_FOLDER}/{manifest['version']:012}.json"
            )
            if self._files.exists(manifest_path):
                raise RuntimeError(
                    f"another job changed {self._path} meanwhile; run this one again"
                )
            self._files.publish(manifest_path, json.dumps(manifest))
        finally:
            self._load()

    def append(self, name: str, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Append `df` to a table and read the new rows back. Shuffles only if `rebalance` is set."""
        table = self._tables[name]
        folder = f"change={uuid.uuid4()}"
        partition_cols = [table.partition] if table.partition else []
        projected_df = df.select(StructType.fromDDL(table.schema).names)
        output_df = (
            projected_df.hint("rebalance", *partition_cols)
            if rebalance
            else projected_df
        )
        writer = output_df.write.partitionBy(*partition_cols)
        writer.parquet(f"{self._path}/{name}/{folder}")
        self._folders[name].append(folder)
        return self._scan(name, [folder])

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert `df` into a keyed table, writing only the new rows unless compaction is due."""
        table = self._tables[name]
        self.append(name, table.combine(df, table.key))
        sizes = [
            self._files.size(f"{self._path}/{name}/{folder}")
            for folder in self._folders[name]
        ]
        for start in range(len(sizes) - MIN_MERGED_FOLDERS + 1):
            if sum(sizes[start + 1 :]) >= sizes[start]:
                return self.compact(name, start)

    def compact(self, name: str, start: int = 0) -> None:
        """Compact the folders from index `start` onward into one, with few files and one row per key."""
        table = self._tables[name]
        df = self._scan(name, self._folders[name][start:])
        del self._folders[name][start:]
        self.append(name, table.combine(df, table.key) if table.key else df)

    def unused_folders(self, name: str) -> list[str]:
        """List folders that were compacted or never committed. They must be deleted manually."""
        existing = {
            path.rsplit("/", 1)[1]
            for path in self._files.glob(self._path, f"{name}/*=*")
        }
        return [
            f"{self._path}/{name}/{folder}"
            for folder in sorted(existing - set(self._folders[name]))
        ]

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        table = self._tables[name]
        root = f"{self._path}/{name}"
        schema = StructType.fromDDL(table.schema)
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", root)
        df = reader.parquet(*(f"{root}/{folder}" for folder in folders)).select(
            schema.names
        )
        return df.fillna("", [table.partition]) if table.partition else df
