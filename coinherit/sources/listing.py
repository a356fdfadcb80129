"""Input file discovery. A logical text file is stored as a single file or as a folder of part files."""

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote, unquote_plus

from pyspark.sql import SparkSession

from coinherit.filesystem import FileSystem, FileStatus
from coinherit.sources.outputs import OutputFolder

Paths = str | os.PathLike | Sequence[str | os.PathLike]

# A folder of part files is named with this prefix plus the logical file name. If the parts are not
# in numeric order, the folder also contains a file that lists them in the correct order.
PARTS_FOLDER_PREFIX = "file=-"
PART_ORDER_FILE = "_order.json"

_PART_FILE_PATTERN = re.compile(r"part-\d")
_CODECS = "gz|gzip|bz2|deflate|lz4|snappy|zstd?"

# Names that Spark would treat as hidden, compressed or part of another file.
_RESERVED_NAME_PATTERN = re.compile(
    rf"^[._]|^p(?=art-\d)|^f(?=ile=-)|\.(?=(bgz|{_CODECS})$)"
)


@dataclass(frozen=True)
class TextFile:
    """A logical text file: its `name`, without the .gz extension, and its ordered `parts`."""

    name: str
    parts: tuple[FileStatus, ...]

    @property
    def size(self) -> int:
        return sum(part.size for part in self.parts)

    @property
    def version(self) -> str:
        """A fingerprint that changes whenever the file is rewritten."""
        return f"{self.size}@{max(part.modified for part in self.parts)}"


def detect_codec(part: FileStatus) -> str | None:
    """Return the extension Spark would use to choose the part's compression codec, if any."""
    match = re.search(rf"\.({_CODECS})$", part.path)
    return match and match[1]


def resolve_paths(
    spark: SparkSession, paths: Paths
) -> Iterable[tuple[FileSystem, str]]:
    """Expand paths and globs into files and folders, resolving output folders through their manifests."""
    fs_by_folder = {}
    for pattern in map(str, [paths] if isinstance(paths, str | os.PathLike) else paths):
        folder, _, name = pattern.rpartition("/")
        fs = fs_by_folder[folder] = fs_by_folder.get(folder) or FileSystem(
            spark, pattern
        )
        matches = fs.expand(pattern) or fs.expand(
            OutputFolder(fs, folder or ".").locate(name)
        )
        if not matches:
            raise FileNotFoundError(f"no such input: {pattern}")
        for match in matches:
            contents = (
                OutputFolder(fs, match).contents() if fs.is_folder(match) else [match]
            )
            yield from ((fs, path) for path in contents)


def list_files(spark: SparkSession, paths: Paths) -> list[TextFile]:
    """List the plain or compressed files at `paths`, which may be folders or globs, without opening them."""
    parts_by_location = defaultdict(set)
    fs_by_location = {}
    for fs, path in resolve_paths(spark, paths):
        for part in fs.walk(path):
            folder, filename = part.path.rsplit("/", 1)
            if filename.endswith(".bgz"):
                raise ValueError(
                    f"Spark would not decompress {part.path}; rename it to end in .gz"
                )
            location = folder if _PART_FILE_PATTERN.match(filename) else part.path
            parts_by_location[location].add(part)
            fs_by_location[location] = fs
    text_files, location_by_name = [], {}
    for location in sorted(parts_by_location, key=natural_order):
        name = decode_stored_name(location.rsplit("/", 1)[1])
        if location_by_name.setdefault(name, location) != location:
            raise ValueError(
                f"two inputs are named {name}: {location_by_name[name]} and {location}"
            )
        text_files.append(
            TextFile(
                name,
                _sort_parts(
                    parts_by_location[location], fs_by_location[location], location
                ),
            )
        )
    return text_files


def _sort_parts(
    parts: set[FileStatus], fs: FileSystem, folder: str
) -> tuple[FileStatus, ...]:
    by_filename = {part.path.rsplit("/", 1)[1]: part for part in parts}
    has_order_file = len(parts) > 1 and fs.exists(f"{folder}/{PART_ORDER_FILE}")
    order = (
        json.loads(fs.read(f"{folder}/{PART_ORDER_FILE}"))
        if has_order_file
        else sorted(by_filename, key=natural_order)
    )
    return tuple(by_filename[filename] for filename in order)


def natural_order(path: str) -> str:
    return re.sub(r"\d+", lambda match: match[0].zfill(12), path)


def stored_name(name: str) -> str:
    """Reversibly escape `name` for use as a filename. Ordinary names are unchanged."""
    escaped = quote(name, safe=" +=@()")
    return (
        _RESERVED_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", escaped)
        or "%"
    )


def decode_stored_name(filename: str) -> str:
    if filename.startswith(PARTS_FOLDER_PREFIX):
        return unquote_plus(unquote(filename.removeprefix(PARTS_FOLDER_PREFIX)))
    filename = filename.removesuffix(".gz")
    return "" if filename == "%" else unquote(filename)
