"""Exact deduplication using a sharded cuckoo-filter index of live document digests.

Each shard is one row containing a filter (two to four bytes per digest) and the keys with their reference
counts. Lookups read only the filter; the keys are used to rebuild it on overflow. A miss guarantees that a
text is new. A hit may be a false positive, so it is verified against the texts in the digest's content bucket.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.functions.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
)
from coinherit.llm.cuckoo import DIGEST_DTYPE, CuckooFilter
from coinherit.llm.frames import (
    documents,
    hash_bucket,
    spread_join,
    materialize,
    with_ids,
)
from coinherit.llm.layers import Layered
from coinherit.parallel.batches import parallelism

KEYS_PER_SHARD = 2**18
CONTENT_BUCKETS = 256

# Number of batches that a shard's updates are split into. Counts for a digest are pre-aggregated only within
# a batch, so a duplicate group of any size sends at most this many rows to one task.
WAVES = 16

_SHARDS = "shard bigint, slots binary, keys array<struct<digest binary, copies bigint>>"
_CONTENT = "doc_id bigint, text string, digest binary, bucket bigint"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Index `docs` and return `DigestIndex.groups`. Empty input produces no rows."""
    return DigestIndex.empty(docs.sparkSession, docs.count()).insert(docs).groups()


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of a corpus's live documents, keyed by text. Updates return a new index.

    Texts match only if identical, regardless of length, and null text is treated as empty. See
    `frames.documents` for how null ids, duplicate ids and extra columns are handled.

    An update rewrites only the affected shards, and `save` compacts all updates into one table.
    """

    n_shards: int
    _shards: Layered
    _members: Layered
    _content: Layered

    @property
    def shards(self) -> DataFrame:
        return self._shards.rows()

    @property
    def members(self) -> DataFrame:
        return self._members.rows()

    @property
    def content(self) -> DataFrame:
        return self._content.rows()

    @classmethod
    def _of(cls, n_shards: int, shards: DataFrame, content: DataFrame) -> "DigestIndex":
        members = content.select("doc_id", "digest")
        return cls(
            n_shards,
            Layered("shard", shards),
            Layered("doc_id", members),
            Layered("doc_id", content),
        )

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int = 0) -> "DigestIndex":
        """Create an empty index with enough shards for `expected_documents`; beyond that, each shard grows."""
        n_shards = max(
            parallelism(spark), math.ceil(expected_documents / KEYS_PER_SHARD)
        )
        shards, content = (
            spark.createDataFrame([], schema).limit(0) for schema in (_SHARDS, _CONTENT)
        )
        return cls._of(n_shards, shards, content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an index that `save` wrote to `path`."""
        n_shards = spark.read.parquet(f"{path}/layout").first().n_shards
        content = spark.read.schema(_CONTENT).parquet(f"{path}/content")
        shards = spark.read.parquet(f"{path}/shards")
        return cls._of(n_shards, shards, content)

    def save(self, path: str) -> None:
        """Write the index to a new directory, which cannot be loaded until the write completes."""
        self.shards.write.parquet(f"{path}/shards")
        sorted_content = self.content.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "digest"
        )
        sorted_content.write.partitionBy("bucket").parquet(f"{path}/content")
        self.shards.sparkSession.sql(
            f"SELECT {self.n_shards} AS n_shards"
        ).write.parquet(f"{path}/layout")

    def insert(self, docs: DataFrame) -> "DigestIndex":
        """Upsert `docs` by `doc_id`. Their texts are not copied until `save` is called."""
        content = _with_digests(docs)
        members = materialize(content.select("doc_id", "digest"))
        return self._changed(members.select("doc_id"), members, content)

    def delete(self, ids: DataFrame) -> "DigestIndex":
        """Delete the documents whose `doc_id` is in `ids`. A digest is removed once no live document has it."""
        empty_index = self.empty(ids.sparkSession)
        return self._changed(
            ids.select("doc_id").distinct(), empty_index.members, empty_index.content
        )

    def groups(self) -> DataFrame:
        """Return each live `doc_id` with its `digest`, `group_size` and `keep_id` (the largest id with that text)."""
        dupes = (
            self.shards.select(F.inline("keys")).where("copies > 1").select("digest")
        )
        hits = materialize(
            with_ids(
                self.content,
                materialize(spread_join(self.members, dupes, ["digest"], "doc_id")),
            )
        )
        defaults = {
            "keep_id": F.coalesce("keep_id", "doc_id"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
        return self.members.join(
            _verify_matches(hits, hits), "doc_id", "left"
        ).withColumns(defaults)

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `keep_id` and `group_size` for each of `docs` whose text is in the index.

        Only content buckets with a filter hit are read.
        """
        probes = _with_digests(docs)
        digests = probes.select(
            hash_bucket(self.n_shards, "digest").alias("shard"), "digest"
        ).distinct()
        by_shard = (
            self.shards.select("shard", "slots")
            .groupBy("shard")
            .cogroup(digests.groupBy("shard"))
        )
        hits = materialize(by_shard.applyInArrow(_probe_shard, "digest binary"))
        buckets = [
            row[0]
            for row in hits.select(hash_bucket(CONTENT_BUCKETS, "digest"))
            .distinct()
            .collect()
        ]
        content = spread_join(
            self.content.where(F.col("bucket").isin(buckets)),
            hits,
            ["digest"],
            "doc_id",
        )
        return _verify_matches(probes, content)

    def _changed(
        self, removed_ids: DataFrame, members: DataFrame, content: DataFrame
    ) -> "DigestIndex":
        removed = materialize(self.members.join(removed_ids, "doc_id", "left_semi"))
        changes = (
            removed.withColumn("change", F.lit(-1))
            .unionByName(members.withColumn("change", F.lit(1)))
            .withColumns(
                {
                    "shard": hash_bucket(self.n_shards, "digest"),
                    "wave": hash_bucket(WAVES, "doc_id"),
                }
            )
            .groupBy("shard", "wave", "digest")
            .agg(F.sum("change").alias("change"))
            .where("change != 0")
        )
        shard_ids = removed.unionByName(members).select(
            hash_bucket(self.n_shards, "digest").alias("shard")
        )
        affected_shards = self.shards.join(
            shard_ids.distinct(), "shard", "left_semi"
        ).groupBy("shard")
        shards = materialize(
            affected_shards.cogroup(changes.groupBy("shard")).applyInArrow(
                _apply, _SHARDS
            )
        )
        return DigestIndex(
            self.n_shards,
            self._shards.changed(shards, shards),
            self._members.changed(removed, members),
            self._content.changed(removed, content),
        )


def _with_digests(docs: DataFrame) -> DataFrame:
    hashed_docs = documents(docs).withColumn("digest", F.unhex(F.sha2("text", 256)))
    return hashed_docs.withColumn("bucket", hash_bucket(CONTENT_BUCKETS, "digest"))


def _verify_matches(probes: DataFrame, content: DataFrame) -> DataFrame:
    """Return the `probes` with an exact text match in `content`, with the largest matching id and the match count."""
    texts = content.groupBy("digest", F.col("text").alias("stored_text"))
    texts = texts.agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    matched = spread_join(probes, texts, ["digest"], "doc_id")
    # Use BETWEEN because an equality would turn the texts into join keys, which Spark would hash and sort.
    return matched.where("text BETWEEN stored_text AND stored_text").select(
        "doc_id", "keep_id", "group_size"
    )


def _to_digest_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return get_bytes_and_offsets(column)[0].view(DIGEST_DTYPE)


def _probe_shard(shard: pa.Table, probes: pa.Table) -> pa.Table:
    if not len(shard):
        return probes.select(["digest"])[:0]
    hits = CuckooFilter(shard["slots"][0].as_py()).contains(
        _to_digest_array(probes["digest"])
    )
    return probes.select(["digest"]).filter(hits)


def _apply(key: tuple[pa.Scalar], row: pa.Table, changes: pa.Table) -> pa.Table:
    shard = _FilterShard(row)
    digests = _to_digest_array(changes["digest"])
    batch_ids = changes["wave"].to_numpy()
    deltas = changes["change"].to_numpy()
    for batch_id in np.unique(batch_ids):
        shard.change(digests[batch_ids == batch_id], deltas[batch_ids == batch_id])
    return shard.to_row(key[0])


class _FilterShard:
    """A cuckoo filter with its sorted keys and their reference counts."""

    def __init__(self, row: pa.Table):
        digests, ref_counts = row["keys"].combine_chunks().flatten().flatten()
        self.keys = _to_digest_array(digests)
        self.copies = ref_counts.to_numpy().copy()
        self.filter = (
            CuckooFilter(row["slots"][0].as_py())
            if len(row)
            else CuckooFilter.holding(self.keys)
        )

    def change(self, digests: np.ndarray, deltas: np.ndarray) -> None:
        """Add `deltas` (negative for deletions) to the reference counts of distinct `digests`."""
        hits = np.flatnonzero(self.filter.contains(digests))
        positions = np.searchsorted(self.keys, digests[hits]).clip(
            max=len(self.keys) - 1
        )
        confirmed = self.keys[positions] == digests[hits]
        self.copies[positions[confirmed]] += deltas[hits[confirmed]]
        live = self.copies > 0
        self.filter.remove(self.keys[~live])

        new_keys = np.delete(digests, hits[confirmed])
        keys = np.concatenate([self.keys[live], new_keys])
        ref_counts = np.concatenate(
            [self.copies[live], np.delete(deltas, hits[confirmed])]
        )
        order = np.argsort(keys, kind="stable")
        self.keys, self.copies = keys[order], ref_counts[order]
        if not self.filter.add(new_keys):
            self.filter = CuckooFilter.holding(self.keys, 2 * len(self.filter.slots))

    def to_row(self, shard_id: pa.Scalar) -> pa.Table:
        digests = to_binary_array(
            self.keys.view(np.uint8).reshape(-1, DIGEST_DTYPE.itemsize)
        )
        entries = pa.StructArray.from_arrays(
            [digests, self.copies], ["digest", "copies"]
        )
        keys = to_list_array(entries, [len(entries)])
        return pa.table(
            {"shard": [shard_id], "slots": [self.filter.slots.tobytes()], "keys": keys}
        )
