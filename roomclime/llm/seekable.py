"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

Any zstd tool can decompress the whole file, since the seek table and metadata are skippable frames.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from roomclime.llm.arrays import lengths_to_bounds, run_bounds

# The magic numbers and layouts of the format.
_NOTES_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class CorruptFileError(ValueError):
    """Raised when a file is truncated or its contents are corrupt."""


def write_frames(
    sink: pa.NativeFile, payloads: Iterable[bytes], metadata: bytes, level: int
) -> None:
    """Write one compressed frame per payload, followed by the metadata frame and the seek table."""
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    entries = []
    for payload in payloads:
        frame = compressor.compress(payload)
        sink.write(frame)
        entries.append((len(frame), len(payload), _checksum(payload)))
    frame = _build_skippable_frame(_NOTES_MAGIC, compressor.compress(metadata))
    sink.write(frame)
    entries.append((len(frame), 0, _checksum(b"")))
    footer = _FOOTER.pack(len(entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
    sink.write(
        _build_skippable_frame(
            _TABLE_MAGIC, np.array(entries, _SEEK_ENTRY_DTYPE).tobytes() + footer
        )
    )


class FrameReader:
    """Random-access reader that fetches and decompresses only the requested frames.

    ``sizes`` holds the decompressed size of each data frame, and ``notes`` holds the file metadata.
    """

    def __init__(self, source: pa.NativeFile, name: str):
        self._source, self._name = source, name
        self._decompressor = zstandard.ZstdDecompressor()
        table_stop = source.size() - _FOOTER.size
        n_frames, _, magic = _FOOTER.unpack(self._fetch(table_stop, source.size()))
        if magic != _FOOTER_MAGIC:
            raise CorruptFileError(f"{name} does not end in a seek table")
        seek_table = self._fetch(
            table_stop - n_frames * _SEEK_ENTRY_DTYPE.itemsize, table_stop
        )
        self._entries = np.frombuffer(seek_table, _SEEK_ENTRY_DTYPE)
        self._bounds = lengths_to_bounds(self._entries["stored"]).tolist()
        self.sizes = self._entries["size"][:-1].astype(np.int64)
        metadata = self._fetch(
            self._bounds[-2] + _SKIPPABLE_HEADER.size, self._bounds[-1]
        )
        self.notes = self._decompress(metadata, n_frames - 1)

    def read(self, frame_indices: np.ndarray) -> Iterator[bytes]:
        """Yield the decompressed, checksum-verified payload of each requested frame.

        ``frame_indices`` must be ascending. Consecutive frames are fetched in a single read.
        """
        for run_start, run_stop in pairwise(
            run_bounds(frame_indices - np.arange(len(frame_indices)))
        ):
            run_indices = frame_indices[run_start:run_stop].tolist()
            start = self._bounds[run_indices[0]]
            compressed = self._fetch(start, self._bounds[run_indices[-1] + 1])
            for index in run_indices:
                frame = compressed[
                    self._bounds[index] - start : self._bounds[index + 1] - start
                ]
                payload = self._decompress(frame, index)
                if _checksum(payload) != self._entries["checksum"][index]:
                    raise CorruptFileError(
                        f"frame {index} of {self._name} fails its checksum"
                    )
                yield payload

    def _fetch(self, start: int, stop: int) -> bytes:
        if not 0 <= start <= stop <= self._source.size():
            raise CorruptFileError(f"{self._name} is shorter than its seek table says")
        return self._source.read_at(stop - start, start)

    def _decompress(self, frame: bytes, index: int) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} of {self._name}: {error}") from error


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _checksum(payload: bytes) -> int:
    return xxhash.xxh64_intdigest(payload) & 0xFFFFFFFF
