"""SentencePiece BPE encoding with seeded merge dropout (Provilkov, Emelianenko and Voita, 2020).

A word starts as single characters, with a priority queue of every merge of adjacent symbols that forms
a vocabulary piece. The highest-scoring merge is popped (leftmost on ties) and either applied or dropped,
depending on a keyed hash of its position and piece. The same seed and key always give the same
segmentation regardless of partitioning, and every segmentation decodes to the original text.
"""

import heapq
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from coinherit.functions.arrays import to_list_array
from coinherit.llm.frames import make_arrow_udf
from coinherit.llm.hashing import GOLDEN_RATIO_64, code_points, mix
from coinherit.llm.ragged import lengths_to_offsets, ranges

# Words up to this length use the vectorised path, one merge per word per step; longer words use a heap.
SIDE_BY_SIDE_CHARACTERS = 256

# A queue entry is packed into one integer, which sorts by piece rank, then position, then piece id.
_RANK_SHIFT, _POSITION_SHIFT = 46, 18
_NEVER = np.uint64(2**64 - 2**_RANK_SHIFT)
_MERGED_AWAY = -1

_SPACE_MARK = "▁"
_PROBE = "  The  quick\tbrown ﬁsh,\n12 naïve ｗords 𝒳 unbelievably "

MergeDropoutFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SentencePieceCodec:
    """Encodes and decodes with a BPE model that has byte fallback and does not normalise its input.

    Other models are rejected because they are not lossless. Executors do not need access to the model file.
    """

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        self._unknown = vocab_size = model.get_piece_size()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if vocab_size >= 2 ** _POSITION_SHIFT or not all(
            map(model.is_byte, self._byte_ids.tolist())
        ):
            raise ValueError(
                f"{model_path} needs byte fallback and fewer than {2**_POSITION_SHIFT} pieces"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            n
            for n in range(vocab_size)
            if not any(check(n) for check in special_checks)
        )
        vocab = {model.id_to_piece(n).replace(_SPACE_MARK, " "): n for n in normal_ids}

        surfaces = {n: piece.encode() for piece, n in vocab.items()}
        surfaces |= {n: bytes([byte]) for byte, n in enumerate(self._byte_ids)}
        surfaces |= dict.fromkeys([model.unk_id(), self._unknown], "�".encode())
        self._surfaces = pa.array([surfaces.get(n, b"") for n in range(vocab_size + 1)])

        char_to_id = {ord(piece): n for piece, n in vocab.items() if len(piece) == 1}
        self._character_ids = np.full(max(char_to_id) + 2, self._unknown, np.int32)
        self._character_ids[list(char_to_id)] = list(char_to_id.values())

        self._neighbours = pd.Index(
            {ord(a) << 32 | ord(b) for piece in vocab for a, b in pairwise(piece)}
        )
        merges = {
            vocab[piece[:split]] << _POSITION_SHIFT | vocab[piece[split:]]: n
            for piece, n in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        ranks = np.unique(
            [-model.get_score(n) for n in merges.values()], return_inverse=True
        )[1]
        entries = ranks.astype(np.uint64) << _RANK_SHIFT | np.array(
            list(merges.values()), np.uint64
        )
        self._pairs = pd.Index(list(merges))
        self._entries = np.append(entries, _NEVER)

        if self._encode(0.0, pa.array([_PROBE]), pa.array([0]))[
            0
        ].as_py() != model.encode(_PROBE):
            raise ValueError(
                f"{model_path} is not a BPE model that leaves its input as it is"
            )

    def encode(
        self, text: Column | str, key: Column | str, dropout: float = 0.1, seed: int = 0
    ) -> Column:
        """Encode each whole text to token ids, dropping each merge with probability `dropout`.

        A different `key` (such as the document id) or `seed` (such as the epoch) gives an independent
        sample; null is a valid key. Null text returns null, and empty text returns an empty array.
        Without dropout the ids match SentencePiece's, except that a literal U+2581 is encoded with
        byte fallback, whereas SentencePiece would turn it into a space.

        Rows are processed independently: duplicate rows get identical results, other columns are ignored,
        and an empty DataFrame stays empty.
        """
        if not 0 <= dropout <= 1:
            raise ValueError("dropout is a probability")
        encode_udf = make_arrow_udf(
            lambda texts, keys: self._encode(dropout, texts, keys), "array<int>"
        )
        return encode_udf(text, F.xxhash64(F.lit(seed), key))

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to text. A null array returns null.

        Control ids are skipped. Null or unknown ids and invalid UTF-8 bytes decode to U+FFFD.
        """
        return make_arrow_udf(self._decode, "string")(ids)

    def _encode(self, dropout: float, texts: pa.Array, keys: pa.Array) -> pa.Array:
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        chars, lengths = code_points(prefixed.fill_null(""))
        # Split words at character bigrams that occur in no piece, since no merge can span them.
        bigrams = np.roll(chars, 1).astype(np.int64) << 32 | chars
        offsets = lengths_to_offsets(lengths)
        is_word_start = self._neighbours.get_indexer(bigrams) < 0
        is_word_start[offsets[:-1][lengths > 0]] = True
        bounds = np.append(np.flatnonzero(is_word_start), len(chars))
        words = np.stack([bounds[:-1], bounds[1:]], axis=1)
        is_long = np.diff(bounds) > SIDE_BY_SIDE_CHARACTERS
        seeds = ranges(keys.to_numpy(), lengths).view(np.uint64)

        def should_drop(pos: np.ndarray, piece: np.ndarray) -> np.ndarray:
            return mix(
                seeds[pos] + piece.view(np.uint64) * GOLDEN_RATIO_64
            ) >> 32 < int(dropout * 2**32)

        # Append a sentinel that acts as the neighbour at both ends of every word and never merges.
        symbols = np.append(
            self._character_ids.take(chars, mode="clip"), self._unknown
        ).astype(np.int64)
        self._merge_side_by_side(symbols, words[~is_long], should_drop)
        for start, end in words[is_long].tolist():
            self._merge_by_heap(symbols, start, end, should_drop)

        pos = np.flatnonzero(symbols[:-1] != _MERGED_AWAY)
        is_unknown = symbols[pos] == self._unknown
        token_counts = np.ones(len(pos), np.int64)
        unknown_chars = chars[pos[is_unknown]]
        token_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(symbols[pos].astype(np.int32), token_counts)
        ids[ids == self._unknown] = self._byte_ids[
            list(str(unknown_chars, "utf-32-le").encode())
        ]
        id_offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(pos, offsets)
        ].astype(np.int32)
        return pa.ListArray.from_arrays(id_offsets, ids, mask=texts.is_null())

    def _merge_side_by_side(
        self, symbols: np.ndarray, words: np.ndarray, should_drop: MergeDropoutFn
    ) -> None:
        sentinel = len(symbols) - 1
        prev_pos = np.arange(-1, sentinel)
        next_pos = np.arange(1, sentinel + 2).clip(max=sentinel)
        prev_pos[words[:, 0]] = next_pos[words[:, 1] - 1] = sentinel

        def make_entries(
            pos: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            entries = self._entries[
                self._pairs.get_indexer(left << _POSITION_SHIFT | right)
            ]
            return entries | (pos << _POSITION_SHIFT).view(np.uint64)

        queue = make_entries(np.arange(len(symbols)), symbols, symbols[next_pos])
        while len(words):
            best = np.minimum.reduceat(queue, words.ravel())[::2]
            words = words.compress(best < _NEVER, axis=0)
            best = best[best < _NEVER].view(np.int64)
            pos, piece = (best & (2**_RANK_SHIFT - 1)) >> _POSITION_SHIFT, best & (
                2**_POSITION_SHIFT - 1
            )
            queue[pos] = _NEVER
            applied = np.flatnonzero(~should_drop(pos, piece))
            pos, piece = pos[applied], piece[applied]
            left, removed = prev_pos[pos], next_pos[pos]
            right = next_pos[removed]
            symbols[pos], symbols[removed], queue[removed] = piece, _MERGED_AWAY, _NEVER
            next_pos[pos], prev_pos[right] = right, pos
            queue[left] = make_entries(left, symbols[left], piece)
            queue[pos] = make_entries(pos, piece, symbols[right])

    def _merge_by_heap(
        self, symbols: np.ndarray, start: int, end: int, should_drop: MergeDropoutFn
    ) -> None:
        word = [*symbols[start:end].tolist(), self._unknown]
        heap = []
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))

        def push_candidate(left: int, right: int) -> None:
            if (pair := word[left] << _POSITION_SHIFT | word[right]) in self._pairs:
                rank, piece = divmod(
                    int(self._entries[self._pairs.get_loc(pair)]), 2**_RANK_SHIFT
                )
                if not should_drop(np.array([start + left]), np.array([piece]))[0]:
                    heapq.heappush(heap, (rank, left, right, pair, piece))

        for left in range(len(word) - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, pair, piece = heapq.heappop(heap)
            if word[left] << _POSITION_SHIFT | word[right] == pair:
                word[left], word[right] = piece, _MERGED_AWAY
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        symbols[start:end] = word[:-1]

    def _decode(self, id_lists: pa.Array) -> list[str | None]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        )
        joined = pc.binary_join(
            to_list_array(
                surfaces, pc.list_value_length(id_lists).fill_null(0).to_numpy()
            ),
            b"",
        )
        texts = pc.if_else(id_lists.is_valid(), joined, None).to_pylist()
        return [
            None if text is None else text.removeprefix(b" ").decode(errors="replace")
            for text in texts
        ]
