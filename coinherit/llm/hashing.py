"""Vectorised hashing of words, word shingles and character n-grams for a batch of texts."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coinherit.functions.arrays import get_bytes_and_offsets, to_list_array
from coinherit.llm.ragged import lengths_to_offsets, ranges, find_runs

# SplitMix64 constants: the increment and the finaliser's multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class Words:
    """A batch of texts tokenised on ASCII whitespace. A null text has no words."""

    def __init__(self, texts: pa.Array):
        # The padding terminates each text's last word and makes it safe to read words eight bytes at a time.
        self._data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts.fill_null(""), "", " " * 8)
        )
        is_word_byte = (self._data != 0x20) & (self._data - 0x09 > 0x0D - 0x09)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.sizes = self._edges[1::2] - self._edges[::2]
        self.offsets = np.searchsorted(self._edges, offsets) // 2
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(
            max(len(self._data) - 7, 0), "<u8", self._data, strides=(1,)
        )
        starts = self._edges[::2]
        acc = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(self.sizes, 8)]
        long_words = np.flatnonzero(self.sizes > 8)
        n_extra_chunks = (self.sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        offset = 8 * ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(self.sizes[word_idx] - offset, 8)]
        )
        np.add.at(acc, word_idx, mix(mix(chunks) + offset.view(np.uint64)))
        return mix(mix(acc) + self.sizes.view(np.uint64))

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, keeping only those selected by `mask` if it is given."""
        indices = np.arange(len(self.sizes)) if mask is None else np.flatnonzero(mask)
        edges = np.append(self._edges, len(self._data)).astype(np.int32)
        words_and_gaps = pa.StringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(self._data)
        )
        counts = np.diff(np.searchsorted(indices, self.offsets))
        return pc.binary_join(
            to_list_array(words_and_gaps.take(2 * indices), counts), " "
        )


def window_hashes(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each sliding window of `width` items within a sequence, and the window count per sequence."""
    n_windows = np.maximum(counts - width + 1, 0)
    acc = hashes[: max(len(hashes) - width + 1, 0)].copy()
    for offset in range(1, width):
        acc *= GOLDEN_RATIO_64
        acc += hashes[offset : offset + len(acc)]
    return mix(acc[ranges(lengths_to_offsets(counts)[:-1], n_windows)]), n_windows


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of `texts` and the length of each text. Texts must not be null."""
    utf32_bytes = str(get_bytes_and_offsets(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy().astype(
        np.int64
    )


def hash_ngrams(
    symbols: np.ndarray, lengths: np.ndarray, orders: range, bits: int
) -> Iterator[np.ndarray]:
    """Yield packed n-gram keys for each order: the sequence index followed by `bits` bits of the n-gram's hash."""
    row_prefixes = np.repeat(np.arange(len(lengths), dtype=np.uint32) << bits, lengths)
    hashes = np.ones(len(symbols), np.uint32)
    for order in range(1, orders.stop):
        last_symbols = symbols[order - 1 :]
        hashes = hashes[: len(last_symbols)]
        hashes = (hashes ^ (hashes >> 15) ^ last_symbols) * _GOLDEN_RATIO_32
        if order in orders:
            start_prefixes = row_prefixes[: len(last_symbols)]
            yield (start_prefixes | hashes >> (32 - bits))[
                start_prefixes == row_prefixes[order - 1 :]
            ]


class Bags(NamedTuple):
    """Sparse vectors in CSR format: row i spans `offsets[i]` to `offsets[i + 1]` of `features` and `values`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def count(cls, keys: Iterable[np.ndarray], n_rows: int, bits: int) -> "Bags":
        """Build count vectors from packed (row, feature) keys, such as those from `hash_ngrams`."""
        sorted_keys = np.concatenate(list(keys))
        sorted_keys.sort()
        starts, counts = find_runs(sorted_keys)
        distinct_keys = sorted_keys[starts].astype(np.int64)
        offsets = np.searchsorted(distinct_keys, np.arange(n_rows + 1) << bits)
        return cls(offsets, distinct_keys & (2**bits - 1), counts.astype(np.float32))

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each row's features and values."""
        for start, end in zip(self.offsets[:-1], self.offsets[1:]):
            yield self.features[start:end], self.values[start:end]
