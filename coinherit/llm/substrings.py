"""Substring deduplication using the compacted De Bruijn graph of the corpus.

Every window of k words is an edge from its first k - 1 words to its last k - 1, identified by its
*source*: the document and position of its first occurrence. Only edges that occur more than once are kept.

1. `_build_walks`: group a document's edges into *walks*, which are runs with consecutive sources.
2. `_find_junctions`: collect the walk endpoints, which are exactly where the graph branches or a text ends.
3. `_find_traversals`: join walks to junctions to compact the edges between two junctions into one
   nonbranching path, which every document traverses either in full or not at all.
4. `_verify_traversals`: read each traversal's words back from the document and hash them. A traversal is
   a duplicate only if an earlier one has the same digest, so a window hash collision removes nothing.

A passage of any length therefore costs a few rows per occurrence rather than one row per word.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import (
    Batches,
    Columns,
    get_bytes_and_offsets,
    to_list_array,
)
from coinherit.llm.frames import make_arrow_udf, documents, spread_join, materialize
from coinherit.llm.hashing import Words, window_hashes
from coinherit.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    find_runs,
    iter_text_blocks,
)
from coinherit.llm.recurrence import (
    KeyOccurrences,
    DuplicateOccurrences,
    map_duplicate_keys,
)
from coinherit.parallel.batches import map_partitions

EDGE_BITS = 38

# Paths are also split at multiples of this many edges, to bound the number of junctions joined to each walk.
STRETCH_EDGES = 512

_BYTES_PER_WORD = 6
_STRETCH = ["source_id", "stretch"]
_CLEANED = "struct<n_words bigint, n_removed bigint, text string, removed array<struct<start int, end int>>>"


def remove_duplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs earlier in the corpus.

    Earlier means a smaller `doc_id`, or an earlier start in the same document. Words are split on
    ASCII whitespace and compared exactly, and windows are evaluated on the original input. Returns one
    row per document with `doc_id`, `n_words`, `n_removed`, the remaining words joined by single spaces
    as `text`, and the `removed` spans as word positions from `start` (inclusive) to `end` (exclusive).

    Null and empty texts have no words, texts shorter than the window lose no words, and long texts are
    not truncated. See `frames.documents` for the handling of null ids, duplicate ids and other columns.
    Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    docs = documents(docs)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    schema = "doc_id bigint, start int, source_id bigint, stretch int, enters int, leaves int"
    walks = materialize(
        map_duplicate_keys(
            docs,
            partial(_edges, window),
            _build_walks,
            schema,
            n_bytes // _BYTES_PER_WORD,
            EDGE_BITS,
        )
    )
    duplicates = _find_duplicate_spans(
        materialize(_verify_traversals(docs, _find_traversals(walks), window))
    )
    cleaned = make_arrow_udf(_remove_spans, _CLEANED)("text", "spans")
    return (
        docs.join(duplicates, "doc_id", "left")
        .select("doc_id", cleaned.alias("c"))
        .select("doc_id", "c.*")
    )


def _edges(window: int, docs: pa.RecordBatch) -> KeyOccurrences:
    words = Words(docs["text"])
    hashes, counts = window_hashes(words.hashes(), words.counts, window)
    return KeyOccurrences(
        hashes, np.repeat(docs["doc_id"].to_numpy(), counts), ranges(0, counts)
    )


def _build_walks(edges: DuplicateOccurrences) -> Columns:
    """Group edges into walks that begin at `start` and match their source from node `enters` to `leaves`."""
    edge_index = np.arange(len(edges.position))
    stretch = edges.source_number // STRETCH_EDGES
    run_starts, n_edges = find_runs(
        edges.doc_id,
        edges.position - edge_index,
        edges.source_id,
        edges.source_number - edge_index,
        stretch,
    )
    return {
        "doc_id": edges.doc_id[run_starts],
        "start": edges.position[run_starts],
        "source_id": edges.source_id[run_starts],
        "stretch": stretch[run_starts],
        "enters": edges.source_number[run_starts],
        "leaves": edges.source_number[run_starts] + n_edges,
    }


def _find_junctions(walks: DataFrame) -> DataFrame:
    """Collect the sorted, distinct walk endpoints for each `source_id` and `stretch`."""
    nodes = walks.select(
        *_STRETCH, F.explode(F.array("enters", "leaves")).alias("node")
    ).distinct()
    return nodes.groupBy(_STRETCH).agg(
        F.sort_array(F.collect_list("node")).alias("junctions")
    )


def _find_traversals(walks: DataFrame) -> DataFrame:
    """Return each document's `paths`: the positions of the first and last node of each path it traverses."""
    junction_indices = "sequence(array_position(junctions, enters), array_position(junctions, leaves) - 1)"
    path_expr = "struct(start - enters + junctions[i - 1] AS start, start - enters + junctions[i] AS end)"
    return (
        spread_join(walks, _find_junctions(walks), _STRETCH, "doc_id")
        .selectExpr(
            "doc_id", f"transform({junction_indices}, i -> {path_expr}) AS paths"
        )
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("paths")).alias("paths"))
    )


def _verify_traversals(
    docs: DataFrame, traversals: DataFrame, window: int
) -> DataFrame:
    """Hash each traversal's text and return one row per document and digest, with all its `starts`."""

    def hash_paths(batches: Batches) -> Iterator[Columns]:
        for batch in iter_text_blocks(batches):
            words, (row, start, end) = Words(batch["text"]), _spans(batch["paths"])
            text, text_offsets = get_bytes_and_offsets(words.joined())
            byte_offsets = lengths_to_offsets(words.sizes + 1)
            first_word = words.offsets[row]
            n_words = end - start + window - 1
            byte_starts = (
                text_offsets[row]
                + byte_offsets[first_word + start]
                - byte_offsets[first_word]
            )
            byte_ends = (
                byte_starts
                + byte_offsets[first_word + start + n_words]
                - byte_offsets[first_word + start]
                - 1
            )
            paths = np.stack(
                [
                    batch["doc_id"].to_numpy()[row],
                    start,
                    n_words,
                    byte_starts,
                    byte_ends,
                ],
                axis=1,
            )
            starts, view = defaultdict(list), memoryview(text)
            for doc_id, position, length, byte_start, byte_end in paths.tolist():
                starts[
                    doc_id,
                    hashlib.sha256(view[byte_start:byte_end]).digest()[:16],
                    length,
                ].append(position)
            yield dict(
                zip(("doc_id", "digest", "n_words"), zip(*starts)),
                starts=list(starts.values()),
            )

    schema = "doc_id bigint, digest binary, n_words int, starts array<int>"
    return map_partitions(docs.join(traversals, "doc_id"), hash_paths, schema)


def _find_duplicate_spans(passages: DataFrame) -> DataFrame:
    """Return each document's duplicate word `spans`: every occurrence of a passage except the first."""
    first_occurrences = passages.groupBy("digest").agg(
        F.min("doc_id").alias("first_id")
    )
    duplicate_starts = (
        "if(doc_id = first_id, array_remove(starts, array_min(starts)), starts)"
    )
    return (
        spread_join(passages, first_occurrences, ["digest"], "doc_id")
        .where("doc_id != first_id OR size(starts) > 1")
        .selectExpr(
            "doc_id",
            f"transform({duplicate_starts}, at -> struct(at AS start, at + n_words AS end)) AS spans",
        )
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def _spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column of spans into arrays of row indices, starts and ends."""
    start, end = (field.to_numpy() for field in column.flatten().flatten())
    return (
        lengths_to_segment_ids(pc.list_value_length(column).fill_null(0).to_numpy()),
        start,
        end,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words, (row, start, end) = Words(texts), _spans(spans)
    coverage_deltas = np.zeros(words.offsets[-1] + 1, np.int64)
    np.add.at(coverage_deltas, words.offsets[row] + start, 1)
    np.add.at(coverage_deltas, words.offsets[row] + end, -1)
    keep_mask = coverage_deltas.cumsum()[:-1] == 0
    removed_indices = np.flatnonzero(~keep_mask)
    removed_rows = lengths_to_segment_ids(words.counts)[removed_indices]
    run_starts, run_lengths = find_runs(
        removed_rows, removed_indices - np.arange(len(removed_indices))
    )
    start = removed_indices[run_starts] - words.offsets[removed_rows[run_starts]]
    merged_spans = pa.StructArray.from_arrays(
        [start, start + run_lengths], ["start", "end"]
    )
    columns = {
        "n_words": words.counts,
        "n_removed": np.bincount(removed_rows, minlength=len(texts)),
        "text": words.joined(keep_mask),
        "removed": to_list_array(
            merged_spans, np.bincount(removed_rows[run_starts], minlength=len(texts))
        ),
    }
    return pa.record_batch(columns).to_struct_array()
