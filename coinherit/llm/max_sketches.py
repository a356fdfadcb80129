"""Exact BM25 search using hashed max-sketches.

A term's *impact* on a document is its BM25 term frequency factor. The index hashes each term of a document
to a few cells of a sketch, and each cell stores the maximum impact hashed to it, rounded up to one byte.
The minimum over a term's cells is therefore an upper bound on its impact, and usually zero if it is absent.

A search looks up the terms of a whole block of queries in each sketch at once, which gives an upper bound
on every score. It then rescores documents exactly in descending order of bound, until the next bound is
below the query's k-th best score. The index is never shuffled, so frequent terms and duplicate documents
cause no task skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import (
    Batches,
    Columns,
    from_bytes,
    nonzero_indices,
    get_bytes_and_offsets,
)
from coinherit.llm.frames import documents, deduplicate_by_id, materialize
from coinherit.llm.hashing import Bags
from coinherit.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    find_runs,
    iter_slices,
    iter_text_blocks,
)
from coinherit.llm.ranking import (
    TopKLists,
    top_k_per_group,
    coalesce_to_parallelism,
    search_in_blocks,
    broadcast_block,
)
from coinherit.llm.terms import Terms
from coinherit.parallel.batches import get_ddl_fields, map_partitions, sum_matrices

# Impacts are fixed-point values in millionths. Sketches quantize them so that 255 steps cover the full range.
IMPACT_SCALE = 10**6
STEP = math.ceil(IMPACT_SCALE / 255)

# A sketch's width is the smallest power of two that gives at least this many cells per distinct term.
CELLS_PER_TERM = 8
N_HASHES = 3

# Limits on the sketch bytes that a task processes at a time, and on the number of lookups in them.
_SKETCH_BYTES = 2**22
_LOOKUPS = 2**22


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 for a corpus of the given size, with `k1` in tenths and `b` in hundredths."""

    n_documents: int
    n_terms: int
    k1: int
    b: int

    def weights(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return inverse document frequencies in thousandths, or 0 for terms that occur in no document."""
        ratios = (
            (2 * self.n_documents + 2) / (2 * doc_freq + 1)
            for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        ) * (doc_freqs > 0)

    def impacts(self, counts: Bags, lengths: np.ndarray) -> np.ndarray:
        relative_lengths = [
            self.b * length * self.n_documents // max(self.n_terms, 1)
            for length in lengths.tolist()
        ]
        norms = np.repeat(
            100 - self.b + np.array(relative_lengths, np.int64), np.diff(counts.offsets)
        )
        return (
            1000
            * IMPACT_SCALE
            * counts.values
            // (1000 * counts.values + self.k1 * norms)
        )


@dataclass(frozen=True)
class SketchIndex:
    """An index with one row per document that has terms: its `sketch`, sorted `terms` and their `impacts`.

    Texts are tokenized by `Terms`, and terms are identified by 64-bit hashes.
    """

    rows: DataFrame
    model: Bm25

    @classmethod
    def build(cls, docs: DataFrame, k1: float = 0.8, b: float = 0.9) -> "SketchIndex":
        """Index each `text` without truncation. `k1` is rounded to tenths and `b` to hundredths.

        Null and empty texts have no terms and are excluded from results and corpus statistics. Rows with a
        null `doc_id` are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other
        columns are ignored.
        """
        texts = documents(docs)
        totals = sum_matrices(texts.select("text"), _corpus_totals, [2])
        model = Bm25(*map(int, totals), round(10 * k1), round(100 * b))
        schema = "doc_id bigint, sketch binary, terms binary, impacts binary"
        return cls(
            materialize(
                map_partitions(
                    texts, partial(_build_index_rows, model, CELLS_PER_TERM), schema
                )
            ),
            model,
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top `k` documents per `query_id` and `text`, with a 1-based `rank`, `doc_id` and `score`.

        A score is the sum of weight times impact over the query's distinct terms. Only positive scores are
        returned, and ties are broken by the smaller id. Queries are preprocessed like documents, so a query
        without terms returns no rows. An empty index or an empty `queries` table gives an empty result.
        """
        if k < 1:
            raise ValueError("k is at least 1")
        queries = deduplicate_by_id(queries.select("query_id", "text"))
        schema = ", ".join(
            [*get_ddl_fields(queries, ["query_id"]), "doc_id bigint", "score bigint"]
        )
        search_block = partial(self._search, k, schema)
        results = search_in_blocks(
            queries, F.octet_length("text"), ["query_id"], search_block
        )
        return results.select("query_id", "rank", "doc_id", "score")

    def _frequencies(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the corpus-wide document frequency of each term hash in the sorted `vocabulary`."""
        broadcast_vocab = self.rows.sparkSession.sparkContext.broadcast(vocabulary)
        terms = self.rows.select("terms")
        return sum_matrices(
            terms,
            lambda batch: _document_frequencies(broadcast_vocab.value, batch),
            [len(vocabulary) + 1],
        )[:-1]

    def _search(self, k: int, schema: str, queries: pa.Table) -> DataFrame:
        bags = _count_terms(Terms(queries["text"].combine_chunks()))
        vocabulary, term_ids = np.unique(bags.features, return_inverse=True)
        weighted_queries = Bags(
            bags.offsets,
            term_ids,
            self.model.weights(self._frequencies(vocabulary))[term_ids],
        )
        load_block = broadcast_block(
            self.rows.sparkSession, (queries["query_id"], vocabulary, weighted_queries)
        )

        def search_partition(batches: Batches) -> Iterator[Columns]:
            query_ids, *terms = load_block()
            search = SketchSearch(*terms, k)
            for batch in batches:
                for row_slice in iter_slices(
                    batch["sketch"], _SKETCH_BYTES, search.documents_at_once
                ):
                    search.take_in(batch[row_slice])
            query_idx, doc_id, score = search.leaders.entries()
            yield {
                "query_id": query_ids.take(query_idx),
                "doc_id": doc_id,
                "score": score,
            }

        partition_top_k = map_partitions(
            coalesce_to_parallelism(self.rows), search_partition, schema
        )
        return top_k_per_group(partition_top_k, ["query_id"], k, "score", "doc_id")


def _corpus_totals(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for block in iter_text_blocks([batch]):
        lengths = Terms(block["text"]).counts
        yield np.array([np.count_nonzero(lengths), lengths.sum()])


def _count_terms(terms: Terms) -> Bags:
    """Return each text's distinct term hashes in ascending order, with their term frequencies."""
    hashes = terms.hashes()
    for start, end in pairwise(terms.offsets.tolist()):
        hashes[start:end].sort()
    run_starts, counts = find_runs(lengths_to_segment_ids(terms.counts), hashes)
    return Bags(np.searchsorted(run_starts, terms.offsets), hashes[run_starts], counts)


def _sketch_indices(
    hashes: np.ndarray, widths: np.ndarray | int
) -> Iterator[np.ndarray]:
    """Compute each term's cell indices by double hashing on the two halves of its hash."""
    base = hashes.view(np.int64)
    stride = (hashes >> 32).view(np.int64) | 1
    return ((base + i * stride) & (widths - 1) for i in range(N_HASHES))


def _build_index_rows(
    model: Bm25, cells_per_term: float, batches: Batches
) -> Iterator[Columns]:
    for block in iter_text_blocks(batches):
        terms = Terms(block["text"])
        counts = _count_terms(terms)
        has_terms = terms.counts > 0
        impacts = model.impacts(counts, terms.counts)
        sizes = np.diff(counts.offsets)[has_terms]
        widths = 1 << np.ceil(np.log2(np.maximum(cells_per_term * sizes, 1))).astype(
            np.int64
        )
        sketches = np.zeros(widths.sum(), np.uint8)
        starts = np.repeat(lengths_to_offsets(widths)[:-1], sizes)
        quantized = (-(-impacts // STEP)).astype(np.uint8)
        for cells in _sketch_indices(counts.features, np.repeat(widths, sizes)):
            np.maximum.at(sketches, starts + cells, quantized)
        yield {
            "doc_id": block["doc_id"].filter(has_terms),
            "sketch": from_bytes(sketches, widths),
            "terms": from_bytes(counts.features, 8 * sizes),
            "impacts": from_bytes(impacts.astype(np.int32), 4 * sizes),
        }


def _document_frequencies(
    vocabulary: np.ndarray, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield partial document frequencies for the sorted `vocabulary`, with a trailing sentinel count of 0."""
    padded = np.append(vocabulary, np.uint64(0))
    prefix_filter = np.zeros(2**20, bool)
    prefix_filter[vocabulary >> 44] = True
    for row_slice in iter_slices(batch["terms"], _SKETCH_BYTES):
        hashes = get_bytes_and_offsets(batch["terms"][row_slice])[0].view(np.uint64)
        hashes = hashes[prefix_filter[(hashes >> 44).view(np.int64)]]
        indices = np.searchsorted(vocabulary, hashes)
        yield np.bincount(indices[padded[indices] == hashes], minlength=len(padded))


class SketchSearch:
    """Per-task search state. A query's features are indices into `vocabulary`, and its values are term weights."""

    def __init__(self, vocabulary: np.ndarray, queries: Bags, k: int):
        self.vocabulary = vocabulary
        self.queries = queries
        self.sizes = np.diff(queries.offsets)
        self.leaders = TopKLists(len(self.sizes), k)
        self.n_rescored = 0
        self.documents_at_once = (
            _LOOKUPS // (len(queries.features) + len(self.sizes) + 1) + 1
        )

    def take_in(self, batch: pa.RecordBatch) -> None:
        """Rescore candidates in rounds of doubling size, pruning those bounded below the query's top-k threshold."""
        bounds = self.bounds(batch["sketch"])
        doc_ids = batch["doc_id"].to_numpy()
        query_idx, doc_idx = nonzero_indices(
            bounds >= np.maximum(self.leaders.bars, 1)[:, None]
        )
        order = np.lexsort((-bounds[query_idx, doc_idx], query_idx))
        query_idx, doc_idx, rank, limit = (
            query_idx[order],
            doc_idx[order],
            ranges(0, find_runs(query_idx)[1]),
            self.leaders.k,
        )
        while len(query_idx):
            in_round = rank < limit
            scores = self._rescore(batch, query_idx[in_round], doc_idx[in_round])
            self.leaders.offer(
                query_idx[in_round][scores > 0],
                doc_ids[doc_idx[in_round]][scores > 0],
                scores[scores > 0],
            )
            pending = ~in_round & (
                bounds[query_idx, doc_idx] >= self.leaders.bars[query_idx]
            )
            query_idx = query_idx[pending]
            doc_idx = doc_idx[pending]
            rank = rank[pending]
            limit = 2 * limit

    def bounds(self, sketches: pa.Array) -> np.ndarray:
        """Return an upper bound on the score of each query-document pair."""
        cells, offsets = get_bytes_and_offsets(sketches)
        widths = np.diff(offsets)
        quantized = np.empty((len(sketches), len(self.vocabulary)), np.uint8)
        for width in np.unique(widths).tolist():
            sketch_matrix = np.lib.stride_tricks.sliding_window_view(cells, width)[
                offsets[:-1][widths == width]
            ]
            cell_values = (
                sketch_matrix.take(indices, axis=1)
                for indices in _sketch_indices(self.vocabulary, width)
            )
            quantized[widths == width] = reduce(np.minimum, cell_values)
        by_term = quantized.T.copy()
        bounds = np.empty((len(self.sizes), len(sketches)), np.int64)
        for query_idx, (terms, weights) in enumerate(self.queries.rows()):
            bounds[query_idx] = weights.astype(np.float64) @ by_term[terms]
        return STEP * bounds

    def _rescore(
        self, batch: pa.RecordBatch, query_idx: np.ndarray, doc_idx: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's exact score by binary searching the document's terms for the query's terms."""
        self.n_rescored += len(query_idx)
        (terms, offsets), impacts = get_bytes_and_offsets(
            batch["terms"]
        ), get_bytes_and_offsets(batch["impacts"])[0].view(np.int32)
        terms = terms.view(np.uint64)
        offsets = offsets.astype(np.int64) // 8
        sizes = self.sizes[query_idx]
        entries = ranges(self.queries.offsets[query_idx], sizes)
        query_terms = self.vocabulary[self.queries.features[entries]]
        pos = np.repeat(offsets[doc_idx], sizes)
        last = np.repeat(offsets[doc_idx + 1] - 1, sizes)
        for bit in reversed(range(int((last - pos).max(initial=0)).bit_length())):
            probe = np.minimum(pos + (1 << bit), last)
            pos = np.where(terms[probe] <= query_terms, probe, pos)
        term_scores = np.where(
            terms[pos] == query_terms, impacts[pos] * self.queries.values[entries], 0
        )
        return np.diff(lengths_to_offsets(term_scores)[lengths_to_offsets(sizes)])
