"""An exact Jaccard self-join on word shingles, and the resulting clusters of near duplicates.

Documents with identical shingle sets are deduplicated to one *representative*. PartEnum signatures
assign every similar pair of representatives to a common pivot. Each pivot's members are then compared
in *tiles* of bounded size by a matrix product, so candidate pairs are never materialized as rows.

Documents generated from one template share signatures even if no pair meets the threshold. Counting
the shingles that each shares with any other document prunes them in linear time, without pairwise
comparisons.

Candidates that this count cannot prune, such as copies with scattered edits, must be compared. Their
pivots are merged first, so that each pair is compared once. Each text is then shuffled once more, into
a `SetBlock` that keeps only its shared shingles, and only these compressed blocks are replicated to
the tiles.
"""

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import (
    Batches,
    Columns,
    from_bytes,
    get_bytes_and_offsets,
)
from coinherit.llm.components import connected_components
from coinherit.llm.crowds import merge_pivots
from coinherit.llm.frames import (
    SizeBound,
    make_arrow_udf,
    documents,
    hash_bucket,
    materialize,
    with_ids,
)
from coinherit.llm.partenum import SignatureScheme
from coinherit.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    find_runs,
)
from coinherit.llm.recurrence import (
    KeyOccurrences,
    DuplicateOccurrences,
    map_duplicate_keys,
)
from coinherit.llm.set_blocks import SetBlock
from coinherit.parallel.batches import map_groups, parallelism
from coinherit.parallel.graphs import label_connected_components

# Approximate limits on the shingles and documents per block. A tile holds at most two blocks.
BLOCK_SHINGLES = 2**19
BLOCK_DOCUMENTS = 2048

# An oversized pivot is first compared in random tiles of about this many documents.
SAMPLED_DOCUMENTS = 256

SIGNATURE_BITS = 30

# Bit flags for a member's kind. Two members are compared if the OR of their kinds has both bits set.
_OUTSIDE, _OPEN, _KINDS = 1, 2, 4

_EDGES = "node bigint, other bigint"

_BlockComparator = Callable[[SetBlock, SetBlock, Fraction], Columns]


class JaccardJoin:
    """Links documents whose sets of `width`-word shingles have a similarity of at least `threshold`.

    Texts are split on ASCII whitespace and ASCII-lowercased, and shingles are compared by 64-bit
    hashes. A text with fewer than `width` words is one shingle, and long texts are not truncated.
    Null and blank texts have no shingles and no links. The threshold is inclusive. Null ids,
    duplicate ids and other columns are handled as in `frames.documents`. An empty table gives
    no rows.
    """

    def __init__(self, docs: DataFrame, threshold: float = 0.8, width: int = 5):
        self._scheme = scheme = SignatureScheme(
            width, Fraction(threshold).limit_denominator(10_000)
        )
        docs = documents(docs)
        digest_udf = make_arrow_udf(
            partial(_set_sizes_and_digests, scheme),
            "struct<n_shingles bigint, digest binary>",
        )
        sets = materialize(
            docs.select("doc_id", digest_udf("text").alias("set")).select(
                "doc_id", "set.*"
            )
        )
        self._membership = _with_representatives(sets)

        representatives = self._membership.where("doc_id = representative")
        n_shingles = representatives.agg(F.sum("n_shingles")).first()[0] or 0
        texts = with_ids(
            docs, self._membership.where("NOT doc_id <=> representative"), "anti"
        )
        schema = "pivot bigint, doc_id bigint, size bigint"
        self._members = materialize(
            map_duplicate_keys(
                texts,
                scheme.signatures,
                scheme.candidates,
                schema,
                n_shingles,
                SIGNATURE_BITS,
            )
        )
        candidate_ids = SizeBound.of(self._members).gathered(
            self._members.select("doc_id").distinct()
        )
        self._candidates = with_ids(docs, materialize(candidate_ids))

    def membership(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles` and `representative`, the lowest id with the same set."""
        return self._membership.withColumn(
            "representative", F.coalesce("representative", "doc_id")
        )

    def links(self) -> DataFrame:
        """Return every linked pair of representatives, with `doc_a` < `doc_b`, and its `similarity`."""
        members, _ = self._pivots()
        members = self._within_reach(
            members.withColumn("outside", F.lit(True)), SizeBound.of(members)
        )
        return self._compare(
            members, _similar_pairs, "doc_a bigint, doc_b bigint, similarity double"
        ).distinct()

    def components(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles` and `component_id`, the lowest id in its component.

        Each tile emits only a spanning forest of its links. A pivot that is too large for one tile is
        first compared within random, overlapping tiles, which connects a large cluster of near
        duplicates in linear time. Only the members outside its largest component are then compared
        with the others, after pruning by `_within_reach`.
        """
        members, has_oversized_pivots = self._pivots()
        bound = SizeBound.of(members)
        members = bound.spread_join(members, _tile_counts(members), ["pivot"], "doc_id")
        buckets = (
            hash_bucket(F.col("n_tiles"), "pivot", "doc_id", F.lit(salt))
            for salt in range(2)
        )
        tiles = F.array_distinct(
            F.array(*(F.xxhash64("pivot", bucket) for bucket in buckets))
        )
        tile_assignments = members.select("doc_id", F.explode(tiles).alias("tile"))
        texts = bound.join(self._candidates, tile_assignments, "doc_id")
        forests = map_groups(
            texts, ["tile"], partial(_compare_texts, self._scheme), _EDGES
        )
        roots = connected_components(bound.gathered(forests))

        if has_oversized_pivots:
            unresolved = _multi_component_members(
                materialize(
                    _with_component_ids(members.where("n_tiles > 1"), roots, "doc_id")
                ),
                bound,
            )
            if not unresolved.isEmpty():
                extra_edges = self._compare(
                    self._within_reach(unresolved, bound), _spanning_forest, _EDGES
                )
                roots = connected_components(roots.union(extra_edges))
        labeled = _with_component_ids(self.membership(), roots, "representative")
        return labeled.select("doc_id", "n_shingles", "component_id")

    def _pivots(self) -> tuple[DataFrame, bool]:
        """Return the pivot members and whether any pivot is oversized, in which case pivots are merged."""
        if _tile_counts(self._members).where("n_tiles > 1").isEmpty():
            return self._members, False
        return merge_pivots(self._members), True

    def _within_reach(self, members: DataFrame, bound: SizeBound) -> DataFrame:
        """Filter the materialized `members` to those that may link within their pivot, and add `open`.

        The overlap of two sets cannot exceed the overlap of either with all other members combined.
        This gives an upper bound, `reach`, on the size of a set's matches. A set is `open` if its
        reach is at least its own size, which holds for the smaller set of any link. Pairs in which
        neither set is open can therefore be skipped.
        """
        sets = materialize(bound.gathered(members.select("doc_id", "size").distinct()))
        texts = with_ids(self._candidates, sets)
        n_shingles = sets.agg(F.sum("size")).first()[0] or 0
        extract_keys = partial(_shingle_keys, self._scheme)
        schema = "doc_id bigint, n_shared bigint, shared binary"
        shared = map_duplicate_keys(
            texts,
            extract_keys,
            _mark_shared_shingles,
            schema,
            n_shingles,
            SIGNATURE_BITS,
        )
        numerator, denominator = self._scheme.threshold.as_integer_ratio()
        reach = F.expr(f"n_shared * {numerator + denominator} DIV {numerator} - size")
        reach_columns = {"reach": reach, "open": reach >= F.col("size")}
        members = materialize(members.join(shared, "doc_id").withColumns(reach_columns))
        size_ranges = (
            members.where("open").groupBy("pivot").agg(F.min("size"), F.max("reach"))
        )
        size_ranges = size_ranges.toDF("pivot", "min_size", "max_reach")
        joined = bound.spread_join(members, size_ranges, ["pivot"], "doc_id")
        return materialize(joined.where("reach >= min_size AND size <= max_reach"))

    def _compare(
        self, members: DataFrame, report: _BlockComparator, schema: str
    ) -> DataFrame:
        """Apply `report` to all pairs of a pivot's `members` that include an `outside` and an `open` member."""
        texts = with_ids(self._candidates, members)
        texts = SizeBound.of(members).join(texts, _in_blocks(members), "doc_id")
        block_schema = "pivot bigint, block bigint, n_blocks array<bigint>, sets binary"
        blocks = materialize(
            map_groups(
                texts,
                ["pivot", "block"],
                partial(_serialize_blocks, self._scheme),
                block_schema,
            )
        )
        # Tiles are compute-heavy for their size, so the partition count must not be derived from data size.
        tiles = _assign_tiles(blocks).repartition(
            parallelism(members.sparkSession), "pivot", "tile"
        )
        compare = partial(_compare_blocks, report, self._scheme.threshold)
        return map_groups(tiles, ["pivot", "tile"], compare, schema)


def _with_representatives(sets: DataFrame) -> DataFrame:
    """Add a `representative` to the materialized `sets`, null for empty sets. Only duplicate digests are joined."""
    digest_stats = (
        sets.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id"), F.count("*"))
    )
    duplicates = digest_stats.toDF("digest", "first", "n").where("n > 1").drop("n")
    duplicates = materialize(SizeBound.of(sets).gathered(duplicates))
    joined = SizeBound.of(duplicates).spread_join(
        sets, duplicates, ["digest"], "doc_id", "left"
    )
    representative = (
        "if(n_shingles > 0, coalesce(first, doc_id), NULL) AS representative"
    )
    return materialize(joined.selectExpr("doc_id", "n_shingles", representative))


def _with_component_ids(df: DataFrame, roots: DataFrame, key: str) -> DataFrame:
    roots = roots.toDF(key, "component_id")
    joined = SizeBound.of(roots).spread_join(df, roots, [key], "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", key))


def _n_blocks(max_documents: int, condition: Column | bool = True) -> Column:
    weight = F.expr(
        f"least(greatest(size, {BLOCK_SHINGLES // max_documents}), {BLOCK_SHINGLES})"
    )
    return F.ceil(F.sum(F.when(F.lit(condition), weight).otherwise(0)) / BLOCK_SHINGLES)


def _tile_counts(members: DataFrame) -> DataFrame:
    """Return `n_tiles` per pivot with at least two members: 1 if all fit, else enough to assign each twice."""
    n_blocks = _n_blocks(min(SAMPLED_DOCUMENTS, BLOCK_DOCUMENTS))
    totals = members.groupBy("pivot").agg(
        F.count("*").alias("n"), n_blocks.alias("filled")
    )
    return totals.where("n > 1").selectExpr(
        "pivot", "if(filled > 1, 2 * filled, 1) AS n_tiles"
    )


def _multi_component_members(
    oversized_members: DataFrame, bound: SizeBound
) -> DataFrame:
    """Return the members of pivots with multiple components, flagging those `outside` the largest."""
    component_sizes = (
        oversized_members.groupBy("pivot", "component_id").count().groupBy("pivot")
    )
    largest = component_sizes.agg(
        F.max(F.struct("count", "component_id")).alias("largest"),
        F.count("*").alias("n"),
    )
    members = bound.spread_join(
        oversized_members, largest.where("n > 1"), ["pivot"], "doc_id"
    )
    outside = F.expr("component_id != largest.component_id").alias("outside")
    return materialize(members.select("pivot", "doc_id", "size", outside))


def _in_blocks(members: DataFrame) -> DataFrame:
    """Assign each member a `block` id, with its kind in the low bits, and add its pivot's `n_blocks` per kind."""
    bound = SizeBound.of(members)
    members = members.withColumn(
        "kind", F.expr(f"{_OUTSIDE} * int(outside) + {_OPEN} * int(open)")
    )
    kind = F.col("kind")
    blocks_per_kind = F.array(
        *(_n_blocks(BLOCK_DOCUMENTS, kind == value) for value in range(_KINDS))
    )
    block_counts = members.groupBy("pivot").agg(blocks_per_kind.alias("n_blocks"))
    block = hash_bucket(F.col("n_blocks")[kind], "doc_id") * _KINDS + kind
    joined = bound.spread_join(members, block_counts, ["pivot"], "doc_id")
    return joined.select("pivot", "doc_id", "shared", "n_blocks", block.alias("block"))


def _assign_tiles(blocks: DataFrame) -> DataFrame:
    """Replicate each block's `sets` to every `tile` that pairs it with a block of a compatible kind."""
    return (
        blocks.select("*", F.posexplode("n_blocks").alias("other_kind", "n_other"))
        .where(f"(block % {_KINDS} | other_kind) = {_OUTSIDE | _OPEN} AND n_other > 0")
        .withColumn(
            "other",
            F.expr(f"explode(sequence(other_kind, n_other * {_KINDS} - 1, {_KINDS}))"),
        )
        .selectExpr(
            "pivot",
            "shiftleft(least(block, other), 32) + greatest(block, other) AS tile",
            "sets",
        )
    )


def _shingle_keys(scheme: SignatureScheme, docs: pa.RecordBatch) -> KeyOccurrences:
    shingles, sizes = scheme.shingle_sets(docs["text"])
    return KeyOccurrences(
        shingles, np.repeat(docs["doc_id"].to_numpy(), sizes), ranges(0, sizes)
    )


def _mark_shared_shingles(shared: DuplicateOccurrences) -> Columns:
    """Return the number of shared shingles in each set and a bitmap of their positions."""
    starts, counts = find_runs(shared.doc_id)
    n_bytes = shared.position[starts + counts - 1] // 8 + 1
    bits = np.zeros(8 * n_bytes.sum(), bool)
    bits[np.repeat(8 * lengths_to_offsets(n_bytes)[:-1], counts) + shared.position] = (
        True
    )
    bitmaps = from_bytes(np.packbits(bits), n_bytes)
    return {"doc_id": shared.doc_id[starts], "n_shared": counts, "shared": bitmaps}


def _set_sizes_and_digests(
    scheme: SignatureScheme, texts: pa.Array
) -> list[tuple[int, bytes]]:
    shingles, sizes = scheme.shingle_sets(texts)
    sets = np.split(shingles, np.cumsum(sizes)[:-1])
    return [
        (len(shingle_set), hashlib.sha256(shingle_set).digest()[:16])
        for shingle_set in sets
    ]


def _serialize_blocks(scheme: SignatureScheme, batches: Batches) -> Iterator[Columns]:
    rows = pa.concat_batches(list(batches))
    (shingles, sizes), (bitmaps, offsets) = scheme.shingle_sets(
        rows["text"]
    ), get_bytes_and_offsets(rows["shared"])
    bit_positions = np.flatnonzero(np.unpackbits(bitmaps))
    doc_indices = lengths_to_segment_ids(np.diff(offsets))[bit_positions // 8]
    shared = shingles[
        bit_positions + (lengths_to_offsets(sizes) - 8 * offsets)[doc_indices]
    ]
    sets = SetBlock.of(rows["doc_id"].to_numpy(), sizes, shared, doc_indices)
    yield {name: rows[name][:1] for name in ("pivot", "block", "n_blocks")} | {
        "sets": [sets.to_bytes()]
    }


def _compare_texts(scheme: SignatureScheme, batches: Batches) -> Iterator[Columns]:
    rows = pa.concat_batches(list(batches))
    shingles, sizes = scheme.shingle_sets(rows["text"])
    sets = SetBlock.of(
        rows["doc_id"].to_numpy(), sizes, shingles, lengths_to_segment_ids(sizes)
    )
    yield _spanning_forest(sets, sets, scheme.threshold)


def _compare_blocks(
    report: _BlockComparator, threshold: Fraction, batches: Batches
) -> Iterator[Columns]:
    blocks = [
        SetBlock.from_bytes(data)
        for batch in batches
        for data in batch["sets"].to_pylist()
    ]
    yield report(blocks[0], blocks[-1], threshold)


def _similar_pairs(left: SetBlock, right: SetBlock, threshold: Fraction) -> Columns:
    left_idx, right_idx, similarity = left.links(right, threshold)
    endpoints = left.ids[left_idx], right.ids[right_idx]
    return {
        "doc_a": np.minimum(*endpoints),
        "doc_b": np.maximum(*endpoints),
        "similarity": similarity,
    }


def _spanning_forest(left: SetBlock, right: SetBlock, threshold: Fraction) -> Columns:
    (left_idx, right_idx, _), ids = left.links(right, threshold), np.union1d(
        left.ids, right.ids
    )
    endpoints = (
        np.searchsorted(ids, left.ids)[left_idx],
        np.searchsorted(ids, right.ids)[right_idx],
    )
    roots = ids[label_connected_components(len(ids), *endpoints)]
    return {"node": ids[roots < ids], "other": roots[roots < ids]}
