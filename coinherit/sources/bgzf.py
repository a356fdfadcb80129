"""Read and write block gzip (BGZF), the standard compression format for VCF files.

A BGZF file is a series of small gzip members that each record their own size. Any gzip reader can
decompress it, and it is splittable: a task can start reading at any block.
"""

import struct
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa

from coinherit.filesystem import FileStatus
from coinherit.sources.direct import are_accessible_via_arrow, open_file

# Maximum uncompressed bytes per block. Leaves headroom so that incompressible data still fits in 64 KiB.
BLOCK_BYTES = 0xFF00

# Each block starts with a gzip header whose BC extra field ends with the block size minus one.
_MAGIC = b"\x1f\x8b\x08\x04"
_EXTRA = b"\x06\x00BC\x02\x00"
_HEADER = "<4sIBB6sH"
_HEADER_BYTES = struct.calcsize(_HEADER)
_UNKNOWN_SYSTEM = 0xFF

_READ_BYTES = 2**20


def compress_block(text: bytes) -> bytes:
    """Compress `text` into a single BGZF block. Empty input produces the EOF marker."""
    body = zlib.compress(text, wbits=-zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(text), len(text)
    )
    return (
        struct.pack(
            _HEADER,
            _MAGIC,
            0,
            0,
            _UNKNOWN_SYSTEM,
            _EXTRA,
            _HEADER_BYTES + len(body) - 1,
        )
        + body
    )


def pack(text: bytes) -> bytes:
    """Compress `text` into as many BGZF blocks as needed."""
    return b"".join(
        compress_block(text[i : i + BLOCK_BYTES])
        for i in range(0, len(text), BLOCK_BYTES)
    )


def _parse_block_size(header: bytes) -> int | None:
    if len(header) < _HEADER_BYTES:
        return None
    magic, *_, extra, bsize = struct.unpack(_HEADER, header)
    return (
        bsize + 1
        if (magic, extra) == (_MAGIC, _EXTRA) and bsize > _HEADER_BYTES
        else None
    )


def is_block_gzipped(part: FileStatus) -> bool:
    """Return whether the file is accessible via Arrow and starts with a BGZF block header."""
    if not are_accessible_via_arrow([part]):
        return False
    with open_file(part.path) as file:
        return _parse_block_size(file.read(_HEADER_BYTES)) is not None


def decompress_blocks(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed text of each block from `start` to `end`, verifying checksums."""
    stream = pa.BufferedInputStream(
        file.get_stream(start, end - start), min(end - start + 1, _READ_BYTES)
    )
    while start < end:
        header = stream.read(_HEADER_BYTES)
        if not (size := _parse_block_size(header)):
            raise zlib.error(f"no block starts at byte {start}")
        yield start, zlib.decompress(
            header + stream.read(size - len(header)), 16 + zlib.MAX_WBITS
        )
        start += size


def _find_next_block(file: pa.NativeFile, start: int) -> int:
    """Return the offset of the first block at or after `start`, or the file size if there is none.

    False matches on the magic bytes fail checksum verification and are skipped.
    """
    buffer = file.read_at(2**16 + len(_MAGIC), start)
    pos = -1
    while (pos := buffer.find(_MAGIC, pos + 1)) >= 0:
        with suppress(zlib.error):
            return next(
                decompress_blocks(
                    file, start + pos, min(start + pos + 2**16, file.size())
                )
            )[0]
    return file.size()


def owned_text(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Yield, in decompressed chunks, the lines that belong to the split from `start` to `end`.

    A line belongs to the split if the preceding newline is in a block that starts within that range.
    The first line of the file belongs to the split that starts at offset 0.
    """
    in_split = start == 0
    for offset, text in decompress_blocks(
        file, 0 if in_split else _find_next_block(file, start), file.size()
    ):
        line_end, newline, rest = text.partition(b"\n")
        if offset < end:
            yield text if in_split else rest
            in_split = in_split or bool(newline)
            continue
        if in_split:
            yield line_end + newline
        if newline or not in_split:
            return
