"""Best-two-fit bin packing of document pieces into training sequences (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing depends only on the histogram of lengths,
which has at most `capacity` entries regardless of corpus size. From it, whole runs of identical
sequences are planned at once. Spark ranks the pieces of each length and joins them to their placements.
The result is the same as packing the entire corpus sequentially.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.llm.frames import hash_bucket, materialize
from coinherit.parallel.batches import create_local_dataframe, parallelism
from coinherit.parallel.running import Ordered

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, so that no sequence exceeds `capacity`.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises
    `ValueError`. Other columns are preserved, except that existing `sequence_id` and `offset` columns
    are overwritten. Every row gets its own position, including duplicates, and sequences have no gaps.
    An empty table gives no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    counts = np.zeros(capacity + 1, np.int64)
    length = F.col("length")
    length_or_zero = F.when(length.between(1, capacity), length).otherwise(0)
    for size, count in pieces.groupBy(length_or_zero).count().collect():
        counts[size] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length from 1 to {capacity}"
        )
    plan = np.array(list(_plan_placements(counts)), np.int64).reshape(
        -1, len(_PLACEMENT_COLUMNS)
    )
    schema = ", ".join(f"{name} bigint" for name in _PLACEMENT_COLUMNS)
    placements = create_local_dataframe(
        pieces.sparkSession, schema, **dict(zip(_PLACEMENT_COLUMNS, plan.T))
    )

    bucket = hash_bucket(parallelism(pieces.sparkSession), "doc_id", "piece")
    bucketed = pieces.select(
        "length", bucket.alias("_slice"), F.struct("*").alias("row")
    )
    ranked = Ordered(bucketed, ["length"], ["row.doc_id", "row.piece"]).sum_before(
        F.lit(1), "rank"
    )
    return (
        ranked.join(F.broadcast(placements), "length")
        .where("rank >= first_rank AND rank < first_rank + n_pieces")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the pieces' `ids` per `sequence_id`, and list their `doc_ids` and `lengths` in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and its repeat count.

    `counts[n]` is the number of pieces of length n, and the capacity is the last index of `counts`.
    A sequence is filled greedily, longest piece first. Its shortest piece is then replaced by the two
    unpacked pieces that best fill the resulting gap, if they fit more tightly. A pattern is repeated
    until too few pieces of one of its lengths remain, so the number of patterns is bounded by about
    capacity * log(capacity), regardless of the counts.
    """
    remaining = counts.copy()
    while len(lengths := np.flatnonzero(remaining)):
        gap, greedy = len(counts) - 1, Counter()
        while len(lengths := lengths[: np.searchsorted(lengths, gap, "right")]):
            shortest, lengths = int(lengths[-1]), lengths[:-1]
            greedy[shortest] = min(int(remaining[shortest]), gap // shortest)
            gap -= greedy[shortest] * shortest
        pattern = greedy
        if gap and greedy.total() > 1:
            unpacked = remaining.copy()
            unpacked[list(greedy)] -= list(greedy.values())
            if sum(pair := _best_fit_pair(unpacked, gap + shortest)) > shortest:
                pattern = greedy + Counter(pair) - Counter([shortest])
        repeats = 1 + min(
            (remaining[size] - max(n, greedy[size])) // n for size, n in pattern.items()
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, int(repeats)


def _best_fit_pair(counts: np.ndarray, max_total: int) -> tuple[int, ...]:
    """Return the two piece lengths with the largest sum up to `max_total`, or () if no pair fits.

    Ties are broken in favor of the most balanced pair.
    """
    lengths = np.flatnonzero(counts)
    shorter = lengths[: np.searchsorted(lengths, max_total // 2, "right")][::-1]
    longer = lengths[np.searchsorted(lengths, max_total - shorter, "right") - 1]
    totals = np.where((longer > shorter) | (counts[shorter] > 1), shorter + longer, 0)
    return (
        (int(longer[totals.argmax()]), int(shorter[totals.argmax()]))
        if totals.any()
        else ()
    )


def _plan_placements(counts: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield `_PLACEMENT_COLUMNS` rows, each mapping a rank range of one length to sequences and offsets."""
    n_placed, n_sequences = Counter(), 0
    for pattern, repeats in best_two_fit(counts):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            yield length, n_placed[length], n * repeats, n, n_sequences, offset
            n_placed[length] += n * repeats
            offset += n * length
        n_sequences += repeats
