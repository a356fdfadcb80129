"""Tokenization of texts into normalized terms for search and benchmark matching."""

import numpy as np
import pyarrow as pa

from coinherit.functions.arrays import from_bytes, get_bytes_and_offsets
from coinherit.llm.hashing import Words

# Maps each byte to its normalized form, and separator bytes to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class Terms(Words):
    """Texts split into runs of ASCII letters, digits and non-ASCII characters, with ASCII lowercased."""

    def __init__(self, texts: pa.Array):
        data, offsets = get_bytes_and_offsets(texts.fill_null(""))
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        super().__init__(from_bytes(normalized, np.diff(offsets)).view(pa.string()))

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the term strings at `indices`, which are numbered consecutively across all texts."""
        offsets = np.append(self._edges, len(self._data)).astype(np.int32)
        terms_and_separators = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self._data)
        )
        return terms_and_separators.take(2 * indices)
