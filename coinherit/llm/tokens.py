"""Tokenization of documents into chunks of token ids, using a `tokenizers` tokenizer file."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from coinherit.functions.arrays import Batches, Columns, from_bytes
from coinherit.llm.frames import documents
from coinherit.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    release_memory,
    iter_slices,
    iter_text_blocks,
)
from coinherit.parallel.batches import map_partitions

BLOCK_BYTES = 4 * 2**20
REMEMBERED_BYTES = 40 * 2**20

_TEXTS_PER_CALL = 512
_SPACING_PROBES = (
    "It's one  small\tstep,\n\nisn't it ? 12 3 ",
    " a\rb\x0bc\x0cd é ́ New York",
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document in full, append `end_id`, and split the ids into chunks of `max_length`.

    Returns `doc_id`, the zero-based chunk index `piece`, `start` within the document, `length` and the
    `ids` as little-endian uint32 values. Only a document's last chunk can be shorter. A null or empty
    text produces one chunk containing only `end_id`. See `frames.documents` for the handling of null
    ids, duplicate ids and other columns. Executors do not need access to the tokenizer file.
    """
    if max_length < 1:
        raise ValueError("a piece holds at least one token")
    # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves its word cache.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _Encoder(broadcast.value["definition"])
        for batch in iter_text_blocks(batches, BLOCK_BYTES):
            ids, counts = broadcast.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            n_chunks = counts // max_length + 1
            row = lengths_to_segment_ids(n_chunks)
            chunk_index = ranges(0, n_chunks)
            length = np.minimum(counts[row] + 1 - chunk_index * max_length, max_length)
            yield {
                "doc_id": batch["doc_id"].take(row),
                "piece": chunk_index,
                "start": chunk_index * max_length,
                "length": length,
                "ids": from_bytes(
                    ids.astype("<u4", copy=False).view(np.uint8), 4 * length
                ),
            }
            release_memory()

    return map_partitions(
        documents(docs),
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _Encoder:
    """Text encoder that caches token ids per distinct word if the tokenizer simply discards whitespace."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = all(
            self._encode([probe])
            .flatten()
            .equals(self._encode(probe.split()).flatten())
            for probe in _SPACING_PROBES
        )
        self._words, self._ids = pa.array([], pa.string()), self._encode([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            ids = self._encode_column(texts)
            return ids.flatten().to_numpy(), pc.list_value_length(
                ids
            ).to_numpy().astype(np.int64)
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        ids = self._encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        word_offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[word_offsets]
        ).astype(np.int64)

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct `words`, encoding only cache misses and caching them until full."""
        word_indices = pc.index_in(self._words, words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_ids = self._encode_column(words.take(misses))
        ids = pa.concat_arrays([self._ids.filter(word_indices.is_valid()), new_ids])
        if self._words.nbytes + self._ids.nbytes < REMEMBERED_BYTES:
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _encode_column(self, texts: pa.Array) -> pa.Array:
        parts = (
            self._encode(texts[rows].to_pylist())
            for rows in iter_slices(texts, max_rows=_TEXTS_PER_CALL)
        )
        return pa.concat_arrays([self._encode([]), *parts])

    def _encode(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
