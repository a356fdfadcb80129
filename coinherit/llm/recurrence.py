"""Find the duplicate hashed keys in a corpus, along with their counts and first occurrences.

There is about one key per word, too many to shuffle as rows. Tasks therefore combine equal keys
map-side within each block of documents, and send the deduplicated keys to hash buckets as requests,
packed in compressed bundles of five or six bytes per key. Each bucket responds only for duplicate
keys, and the block joins the responses back to the occurrences it combined. This limits skew: however
frequent a key is, its bucket receives it only once per sender.

When the number of buckets exceeds the fan-out of a single task, routing takes several shuffles, one
per digit of the bucket id, and equal keys are combined again after each.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from coinherit.functions.arrays import Batches, Columns
from coinherit.llm.hashing import mix
from coinherit.llm.ragged import release_memory, find_runs, iter_text_blocks
from coinherit.parallel.batches import (
    BatchFunction,
    map_groups,
    map_partitions,
    parallelism,
)

BLOCK_BYTES = 2**21
KEYS_PER_BUCKET = 2**19
FAN_OUT = 2**14

# Row indices of an occurrence matrix. `_HOME` is the bucket that receives the block's responses, and
# `_NUMBER` is the occurrence's sequence number in its block, which compresses better than its position.
_KEY, _HOME, _DOC, _NUMBER, _COUNT, _SOURCE_DOC, _SOURCE_NUMBER = range(7)

# Row counts of the three matrix types: layout, request and response. A layout holds the document id,
# first sequence number and first position of each run of consecutive positions.
_LAYOUT = 3
_ASKED = _COUNT + 1
_ANSWERED = _SOURCE_NUMBER + 1

# Bundle schema. A bundle stays in its bucket through any intermediate shuffles until step `due`.
_BUNDLES = "bucket int, due int, data binary"


class KeyOccurrences(NamedTuple):
    """Occurrences of 64-bit `hashes`. Each (`doc_id`, `position`) pair is unique."""

    hashes: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray


class DuplicateOccurrences(NamedTuple):
    """Sorted occurrences of duplicate keys, each with the key's corpus-wide `count` and source.

    The source is the key's first occurrence, identified by a document id and a sequence number.
    Consecutive keys of that document have consecutive sequence numbers.
    """

    doc_id: np.ndarray
    position: np.ndarray
    count: np.ndarray
    source_id: np.ndarray
    source_number: np.ndarray


def map_duplicate_keys(
    docs: DataFrame,
    key_fn: Callable[[pa.RecordBatch], KeyOccurrences],
    finalize_fn: Callable[[DuplicateOccurrences], Columns],
    schema: str,
    n_keys: int,
    key_bits: int,
) -> DataFrame:
    """Apply `finalize_fn` to the duplicate keys of `docs`, passing all of a document's in the same call.

    `docs` must have a unique `doc_id` and a `text` column, and `n_keys` is its estimated key count.
    Keys are truncated to `key_bits` bits within a bucket, so hash collisions can cause occasional false
    positives, but there are no false negatives.
    """
    min_buckets = max(
        parallelism(docs.sparkSession), math.ceil(n_keys / KEYS_PER_BUCKET), 2
    )
    digits = math.ceil(math.log(min_buckets, FAN_OUT))
    plan = _ShufflePlan(
        math.ceil(min_buckets ** (1 / digits)), digits, key_bits, key_fn, finalize_fn
    )
    # Sort so that a retried task forms the same blocks as the lost attempt, whose output may be partly in use.
    bundles = map_partitions(docs.sortWithinPartitions("doc_id"), plan.begin, _BUNDLES)
    for step in range(1, 2 * digits):
        bundles = _map_buckets(bundles, partial(plan.relay, step), _BUNDLES)
    return _map_buckets(bundles, plan.end, schema)


def _map_buckets(bundles: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """Apply `function` to each bucket. Round-robin balances a few large buckets better than hashing."""
    n_tasks = parallelism(bundles.sparkSession)
    return map_groups(
        bundles.repartitionById(n_tasks, "bucket"), ["bucket"], function, schema
    )


@dataclass(frozen=True)
class _ShufflePlan:
    """A multi-stage shuffle: `digits` stages route keys to their buckets, and as many route responses back."""

    base: int
    digits: int
    key_bits: int
    keys_of: Callable[[pa.RecordBatch], KeyOccurrences]
    finish: Callable[[DuplicateOccurrences], Columns]

    def begin(self, batches: Batches) -> Iterator[Columns]:
        n_buckets = self.base**self.digits
        for keys in map(self.keys_of, iter_text_blocks(batches, BLOCK_BYTES)):
            if len(keys.hashes):
                home_bucket = int(mix(keys.doc_id[:1])[0]) % n_buckets
                requests = np.ones((_ASKED, len(keys.hashes)), np.int64)
                requests[_KEY], requests[_HOME] = (
                    keys.hashes % (n_buckets << self.key_bits),
                    home_bucket,
                )
                requests[_DOC], requests[_NUMBER] = keys.doc_id, np.arange(
                    len(keys.hashes)
                )
                starts, _ = find_runs(keys.doc_id, keys.position - requests[_NUMBER])
                yield self._hold(
                    0,
                    home_bucket,
                    np.stack([keys.doc_id[starts], starts, keys.position[starts]]),
                )
                yield from self._ask(0, home_bucket, requests)

    def relay(self, step: int, batches: Batches) -> Iterator[Columns]:
        bundles = pa.Table.from_batches(batches)
        bucket = bundles["bucket"][0].as_py()
        is_due = pc.field("due") == step
        yield bundles.filter(~is_due)
        _, requests, responses = _open(bundles.filter(is_due))
        if step < self.digits:
            yield from self._ask(step, bucket, requests)
            return
        if step == self.digits:
            first_seen, requests = _combine_duplicates(requests)
            first_seen = first_seen.compress(first_seen[_COUNT] > 1, axis=1)
            responses = np.vstack([first_seen, first_seen[[_DOC, _NUMBER]]])
        responses = _expand_duplicates(responses, requests)
        yield self._deal(
            step, bucket, responses, responses[_HOME], 2 * self.digits - 1 - step
        )

    def end(self, batches: Batches) -> Iterator[Columns]:
        yield self.finish(
            _build_duplicate_occurrences(*_open(pa.Table.from_batches(batches)))
        )
        release_memory()

    def _ask(self, step: int, bucket: int, requests: np.ndarray) -> Iterator[Columns]:
        first_seen, duplicates = _combine_duplicates(requests)
        yield self._deal(
            step, bucket, first_seen, first_seen[_KEY] >> self.key_bits, step
        )
        if duplicates.size:
            yield self._hold(step, bucket, duplicates)

    def _hold(self, step: int, bucket: int, matrix: np.ndarray) -> Columns:
        """Build a bundle that keeps `matrix` in this bucket until the responses arrive."""
        return {
            "bucket": [bucket],
            "due": [2 * self.digits - step],
            "data": _delta_compress(matrix, [0]),
        }

    def _deal(
        self,
        step: int,
        bucket: int,
        matrix: np.ndarray,
        targets: np.ndarray,
        digit: int,
    ) -> Columns:
        """Route each column to its next bucket: this bucket's id with one digit replaced by the target's."""
        stride = self.base**digit
        values = (targets // stride % self.base).astype(np.uint16)
        order = np.argsort(values, kind="stable")
        starts, _ = find_runs(values[order])
        return {
            "bucket": bucket
            + (values[order[starts]].astype(np.int64) - bucket // stride % self.base)
            * stride,
            "due": np.full(len(starts), step + 1),
            "data": _delta_compress(matrix.take(order, axis=1), starts),
        }


def _combine_duplicates(requests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split `requests` into each key's first occurrence, updated with the total count, and the duplicates."""
    order = np.argsort(requests[_KEY])
    _, sizes = find_runs(requests[_KEY, order])
    repeated = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    starts = np.cumsum(sizes) - sizes
    is_first = np.ones(len(repeated), bool)
    for row in (_DOC, _NUMBER):
        values = np.where(is_first, requests[row, repeated], np.iinfo(np.int64).max)
        is_first &= values == np.repeat(np.minimum.reduceat(values, starts), sizes)
    requests[_COUNT, repeated[is_first]] = np.add.reduceat(
        requests[_COUNT, repeated], starts
    )
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[repeated[~is_first]] = True
    return requests.compress(~is_duplicate, axis=1), requests.compress(
        is_duplicate, axis=1
    )


def _expand_duplicates(responses: np.ndarray, duplicates: np.ndarray) -> np.ndarray:
    """Join `duplicates` to `responses` on key, and append the joined occurrences to `responses`."""
    order = np.argsort(responses[_KEY])
    matches = order[np.searchsorted(responses[_KEY, order], duplicates[_KEY])]
    return np.hstack(
        [
            responses,
            np.vstack([duplicates[:_COUNT], responses[_COUNT:].take(matches, axis=1)]),
        ]
    )


def _build_duplicate_occurrences(
    layout: np.ndarray, duplicates: np.ndarray, responses: np.ndarray
) -> DuplicateOccurrences:
    """Return a home bucket's duplicate occurrences, sorted, with sequence numbers mapped back to positions."""
    occurrences = _expand_duplicates(responses, duplicates)[_DOC:]
    doc_ids = np.unique(layout[0])
    sort_keys, run_keys = (
        np.searchsorted(doc_ids, rows[0]) << 32 | rows[1]
        for rows in (occurrences, layout)
    )
    order = np.argsort(sort_keys)
    run_order = np.argsort(run_keys)
    run = run_order[np.searchsorted(run_keys[run_order], sort_keys[order], "right") - 1]
    doc_id, seq_number, *response_fields = occurrences.take(order, axis=1)
    return DuplicateOccurrences(
        doc_id, seq_number - layout[1, run] + layout[2, run], *response_fields
    )


def _delta_compress(matrix: np.ndarray, starts: np.ndarray | list[int]) -> list[bytes]:
    """Compress each run of columns. Adjacent values are close, so zigzag deltas are stored as byte planes."""
    deltas = np.diff(matrix, prepend=0)
    deltas[:, starts] = matrix[:, starts]
    planes = (
        ((deltas << 1) ^ (deltas >> 63))[..., None].view(np.uint8).transpose(0, 2, 1)
    )
    compress = zstandard.ZstdCompressor(1).compress
    header = bytes([len(matrix)])
    return [
        header + compress(part.tobytes())
        for part in np.split(planes, starts, axis=2)[1:]
    ]


def _open(bundles: pa.Table) -> list[np.ndarray]:
    """Decompress `bundles` into a layout matrix, a request matrix and a response matrix."""
    parts = {
        n_rows: [np.zeros((n_rows, 0), np.int64)]
        for n_rows in (_LAYOUT, _ASKED, _ANSWERED)
    }
    decompress = zstandard.ZstdDecompressor().decompress
    for data in bundles["data"].to_pylist():
        planes = np.frombuffer(decompress(data[1:]), np.uint8).reshape(data[0], 8, -1)
        zigzag = np.stack(np.unstack(planes, axis=1), axis=2).view(np.uint64)[..., 0]
        parts[data[0]].append(
            ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64).cumsum(axis=1)
        )
    return [*map(np.hstack, parts.values())]
