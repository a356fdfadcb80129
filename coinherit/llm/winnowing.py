"""Benchmark decontamination by winnowing.

Each window of words selects its minimum k-gram hash as a fingerprint. Adjacent windows usually select the
same one, so there are few fingerprints. Identical windows always select the same one, so no shared window
is missed. Document fingerprints are joined to benchmark fingerprints. Each hit is then expanded to the
windows that selected it, and those are compared word for word, so hash collisions cause no false positives.

Before the join, a bitmap filter of bounded size discards nearly all fingerprints that cannot match.
Documents are read once and never shuffled, regardless of the size of the benchmark.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinherit.functions.arrays import Batches, Columns, to_list_array
from coinherit.llm.frames import documents, materialize
from coinherit.llm.hashing import mix, window_hashes
from coinherit.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    find_runs,
    iter_text_blocks,
)
from coinherit.llm.terms import Terms
from coinherit.parallel.batches import get_ddl_fields, map_partitions
from coinherit.parallel.joins import attach
from coinherit.parallel.scratch import run_concurrently

# The bitmap filter has roughly this many 64-bit cells per fingerprint, and is capped at 16 MB.
CELLS_PER_FINGERPRINT = 64
MAX_SIEVE_CELLS = 2**21

# A fingerprint row covers the consecutive `width`-word windows in `words`, which begins at position `start`.
_PRINT = "fingerprint bigint, width int, start bigint, words array<string>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find passages in `docs` that match `window` consecutive words of a `benchmark` item.

    Items shorter than the window must match in full. Words are tokenized by `Terms`. Returns one row per
    document: `doc_id`, `n_words`, `n_hit` (the number of words in matching passages), `spans` (those words
    as ascending ranges from `start` inclusive to `end` exclusive) and `item_ids`.

    Texts are not truncated. A null or empty text has no words, and as an item it matches nothing. Rows with
    a null id are dropped. A duplicate `doc_id` keeps the greatest text, while rows that share an `item_id`
    are treated as multiple texts of one item. Other columns are ignored. An empty benchmark matches
    nothing, and empty `docs` gives empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL")
    (id_field,) = get_ddl_fields(items, ["item_id"])
    test_df = materialize(
        map_partitions(
            items, partial(_fingerprint_benchmark, window), f"{id_field}, {_PRINT}"
        )
    )
    passages = _explode_windows(test_df).select("fingerprint", "passage", "item_id")
    texts, bitmap, widths = run_concurrently(
        spark,
        lambda: documents(docs),
        lambda: _build_bitmap_filter(test_df),
        test_df.select("width").distinct().collect,
    )
    scan = partial(
        _fingerprint_documents,
        spark.sparkContext.broadcast(bitmap),
        sorted(row.width for row in widths),
    )
    train_df = materialize(
        map_partitions(texts, scan, f"doc_id bigint, n_words bigint, {_PRINT}")
    )

    fingerprints = train_df.where("fingerprint IS NOT NULL")
    hits = attach(
        fingerprints,
        test_df.select("fingerprint").distinct(),
        ["fingerprint"],
        "doc_id",
        "left_semi",
    )
    matches = attach(
        _explode_windows(hits),
        passages.distinct(),
        ["fingerprint", "passage"],
        "doc_id",
    )
    contamination = _aggregate_per_document(
        matches.selectExpr("doc_id", "item_id", "start", "start + width AS end")
    )
    return (
        train_df.where("fingerprint IS NULL")
        .join(contamination, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def winnow(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Compute the fingerprints of the `width`-word windows in each sequence of word hashes.

    Returns the fingerprints and, for each one, its sequence index, the start of the first window that
    selects it, and the number of consecutive windows that do.
    """
    k = width // 2 + 1
    kgram_hashes, n_kgrams = window_hashes(hashes, counts, k)
    rolling_min = kgram_hashes[: max(len(kgram_hashes) - (width - k), 0)].copy()
    for offset in range(1, width - k + 1):
        np.minimum(
            rolling_min,
            kgram_hashes[offset : offset + len(rolling_min)],
            out=rolling_min,
        )
    n_windows = np.maximum(counts - width + 1, 0)
    min_hashes = rolling_min[ranges(lengths_to_offsets(n_kgrams)[:-1], n_windows)]
    row = lengths_to_segment_ids(n_windows)
    start = ranges(0, n_windows)
    # Split runs every 64 windows: in repetitive text, one hash could be the minimum for any number of them.
    run_starts, run_lengths = find_runs(min_hashes, row, start >> 6)
    return (
        mix(min_hashes[run_starts] + np.uint64(width)).view(np.int64),
        row[run_starts],
        start[run_starts],
        run_lengths,
    )


def _fingerprint_columns(
    terms: Terms,
    width: int,
    fingerprints: tuple[np.ndarray, ...],
    selection: np.ndarray,
) -> Columns:
    fingerprint, row, start, n_windows = (column[selection] for column in fingerprints)
    lengths = n_windows + width - 1
    words = to_list_array(
        terms.spelled(ranges(terms.offsets[row] + start, lengths)), lengths
    )
    widths = np.full(len(row), width)
    return {
        "owner": row,
        "fingerprint": fingerprint,
        "width": widths,
        "start": start,
        "words": words,
    }


def _fingerprint_benchmark(window: int, batches: Batches) -> Iterator[Columns]:
    for block in iter_text_blocks(batches):
        terms = Terms(block["text"])
        hashes = terms.hashes()
        widths = np.minimum(terms.counts, window)
        for width in np.unique(widths[widths > 0]).tolist():
            fingerprints = winnow(hashes, terms.counts, width)
            columns = _fingerprint_columns(
                terms, width, fingerprints, widths[fingerprints[1]] == width
            )
            yield columns | {"item_id": block["item_id"].take(columns["owner"])}


def _build_bitmap_filter(fingerprints: DataFrame) -> np.ndarray:
    """Build a bitmap with a bit set for every fingerprint."""
    cell_index = F.expr(f"shiftright(fingerprint, 6) & {MAX_SIEVE_CELLS - 1}")
    nonzero_cells = (
        fingerprints.groupBy(cell_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(
        min(
            2 ** (len(nonzero_cells) * CELLS_PER_FINGERPRINT).bit_length(),
            MAX_SIEVE_CELLS,
        ),
        np.int64,
    )
    np.bitwise_or.at(
        bitmap, nonzero_cells[0].to_numpy() % len(bitmap), nonzero_cells[1].to_numpy()
    )
    return bitmap


def _fingerprint_documents(
    sieve: Broadcast, widths: list[int], batches: Batches
) -> Iterator[Columns]:
    """Yield a word-count row per document, plus a row per fingerprint that passes the bitmap filter."""
    bitmap = sieve.value
    for block in iter_text_blocks(batches):
        terms = Terms(block["text"])
        null_columns = dict.fromkeys(
            ("fingerprint", "width", "start", "words"), pa.nulls(len(block))
        )
        yield null_columns | {"doc_id": block["doc_id"], "n_words": terms.counts}
        hashes = terms.hashes()
        for width in widths:
            fingerprints = winnow(hashes, terms.counts, width)
            is_candidate = (
                bitmap[(fingerprints[0] >> 6) & (len(bitmap) - 1)]
                >> (fingerprints[0] & 63)
                & 1
            )
            if is_candidate.any():
                columns = _fingerprint_columns(
                    terms, width, fingerprints, np.flatnonzero(is_candidate)
                )
                row = columns["owner"]
                yield columns | {
                    "doc_id": block["doc_id"].take(row),
                    "n_words": terms.counts[row],
                }


def _explode_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window, with its own `start` and its words as `passage`."""
    starts = "sequence(1, size(words) - width + 1)"
    windows = f"transform({starts}, at -> array_join(slice(words, at, width), ' '))"
    exploded = fingerprints.selectExpr(
        "* EXCEPT (words)", f"posexplode({windows}) AS (shift, passage)"
    )
    return exploded.withColumn("start", F.expr("start + shift"))


def _aggregate_per_document(shared: DataFrame) -> DataFrame:
    """Collect each document's matched item ids and merge its overlapping or adjacent windows into spans."""
    intervals = shared.groupBy("doc_id", "start").agg(F.max("end").alias("end"))
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_starts = intervals.withColumn(
        "opens", F.when(F.col("start") <= prev_max_end, None).otherwise(F.col("start"))
    )
    spans = (
        with_span_starts.withColumn("start", F.max("opens").over(window_spec))
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            F.expr("sum(end - start)"),
            F.expr("sort_array(collect_list(struct(start, end)))"),
        )
        .toDF("doc_id", "n_hit", "spans")
    )
    items = shared.groupBy("doc_id").agg(
        F.expr("sort_array(collect_set(item_id)) AS item_ids")
    )
    return spans.join(items, "doc_id")
