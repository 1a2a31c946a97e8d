"""List and read text files inside Spark tasks, on any filesystem that PyArrow supports.

Spark's built-in readers take their paths from the driver, skip names that start with ``_`` or
``.``, and fail on names with a colon. Here paths come from DataFrame rows and any name is allowed.
"""

import io
import posixpath
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType

# Files with these extensions are decompressed on read, so they are not splittable.
COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|gz|lz4|zst)$"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()
_BLOCK_BYTES = 2**20


def list_entries(
    base_uri: str, path: str, recursive: bool
) -> Iterator[tuple[str, bool]]:
    """Yield each entry under ``path``, relative to ``base_uri``, and whether it is a file."""
    fs, full_path = _resolve_path(base_uri, path)
    for entry in fs.get_file_info(FileSelector(full_path, recursive=recursive)):
        yield posixpath.join(
            path, entry.path.removeprefix(full_path).lstrip("/")
        ), entry.is_file


def file_size(base_uri: str, path: str) -> int | None:
    """Return the file size in bytes, or None if there is no such file."""
    fs, full_path = _resolve_path(base_uri, path)
    entry = fs.get_file_info(full_path)
    return entry.size if entry.type == FileType.File else None


def read_first_line(base_uri: str, path: str) -> str:
    """Return the first line of a file, or an empty string if the file is empty."""
    lines = next(read_line_blocks(base_uri, path, 0, 0), None)
    return "" if lines is None else lines[0][0].as_py().decode(errors="replace")


def read_line_blocks(
    base_uri: str, path: str, start: int, stop: int
) -> Iterator[pa.ListArray]:
    """Yield lines starting in byte range ``(start, stop]``, plus the first line if ``start`` is 0.

    Each block is an array holding one list of roughly 1 MiB of lines, with line endings stripped.
    """
    fs, full_path = _resolve_path(base_uri, path)
    source = fs.open_input_file(full_path) if start else fs.open_input_stream(full_path)
    with io.BufferedReader(source) as stream:
        offset = start and stream.seek(start) + len(stream.readline())
        while offset <= stop:
            block = stream.read(min(stop - offset, _BLOCK_BYTES)) + stream.readline()
            if not block:
                return
            text = block if offset else block.removeprefix(_BYTE_ORDER_MARK)
            text = (
                text.replace(b"\r\n", b"\n").replace(b"\r", b"\n").removesuffix(b"\n")
            )
            yield pc.split_pattern(pa.array([text]), b"\n")
            offset += len(block)


def _resolve_path(base_uri: str, path: str) -> tuple[FileSystem, str]:
    """Resolve ``path`` against ``base_uri``, unless it is absolute or has a URI scheme."""
    if uri_match := re.match(r"(\w+://[^/]*/)(.*)", path, re.DOTALL):
        base_uri, path = uri_match.groups()
    fs, root = _get_filesystem(base_uri)
    return fs, posixpath.join(root, path)


@cache
def _get_filesystem(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(address)
