"""Cached tokenization that produces the same token ids as the ``tokenizers`` library.

Most of a corpus consists of a few frequent words. Each text is split into *pieces* at positions
where the tokenizer is known to start a new pre-token regardless of context. The library encodes
each new piece once, and later occurrences are served from a bounded cache.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from roomclime.llm.arrays import KeyIndex, lengths_to_bounds, concat_ranges
from roomclime.llm.tasks import prepare_tasks, resident
from roomclime.llm.texts import Texts

MAX_CACHED_PIECES = 2_000_000

_CACHED_IDS_PER_PIECE = 8
_PIECES_PER_CALL = 2048

# Normalizers and pre-tokenizers for which the split points of ``Encoder.pieces`` are safe.
_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL_PRETOKENIZER | {"use_regex": False},
]
_KNOWN_SPLIT_CONFIGS = [
    (None, _BYTE_LEVEL_PRETOKENIZER | {"use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS},
        {"type": "Sequence", "pretokenizers": _WORD_LEVEL_PRETOKENIZERS},
    ),
]

# UTF-8 lead bytes of non-ASCII whitespace, such as the no-break space.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file so that executors do not need a local copy."""
    prepare_tasks(spark)
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@dataclass(frozen=True)
class Pieces:
    """Texts split into pieces, with one fingerprint per piece in ``prints``.

    Piece ``p`` is ``texts.data[cuts[p]:cuts[p + 1]]``. ``bounds[i:i + 2]`` holds the start and end
    piece indices of text ``i``.
    """

    texts: Texts
    cuts: np.ndarray
    prints: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class EncodedTexts:
    """Concatenated token ``ids`` for a batch of texts, each terminated by the end id.

    ``bounds[i:i + 2]`` holds the start and end offsets of text ``i``.
    """

    ids: np.ndarray
    bounds: np.ndarray
    pieces: Pieces
    ids_before_piece: np.ndarray


class Encoder:
    """Caching tokenizer wrapper that does not add special tokens, truncate or pad."""

    def __init__(self, tokenizer_json: bytes, capacity: int = MAX_CACHED_PIECES):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )
        self._safe_cuts = _safe_cuts(json.loads(tokenizer_json))
        self._empty_cache(capacity)

    def pieces(self, texts: Texts) -> Pieces:
        """Split texts into pieces that can be encoded independently without changing the ids."""
        data = texts.data
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._safe_cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        # A space stays with the following word, while a newline becomes its own piece.
        after_space, after_newline = (
            is_split[1:] & (data == ord(char)) for char in " \n"
        )
        is_split[1:] &= ~after_space
        is_split[:-1] |= after_space | after_newline
        is_split[texts.bounds] = True
        offsets = np.flatnonzero(is_split)
        fingerprints = texts.fingerprints(offsets[:-1], offsets[1:])
        return Pieces(
            texts, offsets, fingerprints, np.searchsorted(offsets, texts.bounds)
        )

    def count(self, pieces: Pieces, indices: np.ndarray) -> np.ndarray:
        """Return the token count of each piece selected by ``indices``."""
        slots = self._entries(pieces, indices)
        return self._lengths[slots]

    def encode(self, texts: Texts, end_id: int) -> EncodedTexts:
        """Encode each text and append ``end_id`` to its token ids."""
        pieces = self.pieces(texts)
        slots = self._entries(pieces, np.arange(len(pieces.prints)))
        lengths = self._lengths[slots]
        token_offsets = lengths_to_bounds(lengths)
        ids = self._ids[concat_ranges(self._starts[slots], lengths)]
        bounds = token_offsets[pieces.bounds]
        terminated_ids = np.insert(ids, bounds[1:], end_id)
        return EncodedTexts(
            terminated_ids, bounds + np.arange(len(bounds)), pieces, token_offsets
        )

    def _entries(self, pieces: Pieces, indices: np.ndarray) -> np.ndarray:
        """Return the cache slots of the selected pieces, encoding and caching any misses."""
        keys = pieces.prints[indices]
        slots = self._index.find(keys)
        misses = np.flatnonzero(slots == 0)
        new, first, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        capacity = len(self._starts) - 1
        if (
            self._index.size + len(new) > capacity
            or self._used > capacity * _CACHED_IDS_PER_PIECE
        ):
            self._empty_cache(max(capacity, len(new)))
            return self._entries(pieces, indices)
        slots[misses] = self._index.size + 1 + inverse
        new_indices = indices[misses[first]]
        uncached = pieces.texts.slices(
            pieces.cuts[new_indices], pieces.cuts[new_indices + 1]
        )
        for i in range(0, len(new), _PIECES_PER_CALL):
            self._learn(
                new[i : i + _PIECES_PER_CALL], uncached[i : i + _PIECES_PER_CALL]
            )
        return slots

    def _learn(self, fingerprints: np.ndarray, pieces: list[bytes]) -> None:
        strings = [piece.decode(errors="replace") for piece in pieces]
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        bounds = self._used + lengths_to_bounds([len(piece_ids) for piece_ids in ids])
        if bounds[-1] > len(self._ids):
            self._ids = np.append(
                self._ids[: self._used], np.empty(bounds[-1], self.id_type)
            )
        self._ids[self._used : bounds[-1]] = np.fromiter(
            chain.from_iterable(ids), self.id_type
        )
        slots = slice(self._index.size + 1, self._index.size + 1 + len(fingerprints))
        self._starts[slots], self._lengths[slots] = bounds[:-1], np.diff(bounds)
        self._used = bounds[-1]
        self._index.add(fingerprints)

    def _empty_cache(self, capacity: int) -> None:
        self._index = KeyIndex(capacity)
        self._starts = np.zeros(capacity + 1, np.int32)
        self._lengths = np.zeros(capacity + 1, np.int32)
        self._ids = np.zeros(0, self.id_type)
        self._used = 0


def get_encoder(tokenizer_json: bytes) -> Encoder:
    """Return the process-wide encoder, so that its cache is reused across tasks."""
    return resident(Encoder, tokenizer_json)


def checksums(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each slice of ``ids``, serialized as little-endian uint32."""
    ids_u32 = ids.astype("<u4")
    return np.array(
        [zlib.crc32(ids_u32[a:b]) for a, b in pairwise(bounds.tolist())], np.int64
    )


def _safe_cuts(config: dict) -> np.ndarray:
    """Return a mask of byte pairs that mark a safe split, all false for unknown tokenizers."""
    is_safe = np.zeros((256, 256), bool)
    added = config["added_tokens"]
    special = "".join(token["content"] for token in added).encode()
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    plain = not any(token[flag] for token in added for flag in flags) and not {
        *b" \n"
    } & {*special}
    if (
        plain
        and (config["normalizer"], config["pre_tokenizer"]) in _KNOWN_SPLIT_CONFIGS
    ):
        added_starts = {token["content"].encode()[0] for token in added}
        word_starts = (
            {*range(0x21, 0x7F), *range(0xC2, 0xF5)}
            - {*_UNICODE_SPACE_LEAD_BYTES}
            - added_starts
        )
        is_safe[np.ix_([*b" \n"], [*word_starts])] = True
        punctuation = {*string.punctuation.encode()} - {*special}
        is_safe[
            np.ix_([*(string.ascii_letters + string.digits).encode()], [*punctuation])
        ] = True
    return is_safe.ravel()
