"""The words of a batch of texts as NumPy arrays, for use inside tasks.

A batch has far fewer distinct words than words. Whatever is costly per word, such as hashing or tokenizing, is done
once per entry of the batch's vocabulary and then spread over the texts by indexing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Texts are worked on in pieces of about this size, which bounds a task's arrays and keeps them in cache.
CHUNK_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Text ``i`` has the words ``bounds[i]:bounds[i + 1]``; word ``j`` is spelt ``vocabulary[codes[j]]``."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray
    # Byte positions within the batch: of each word's start and end, and of each text's start.
    edges: np.ndarray
    origins: np.ndarray

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every batch."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )[self.codes]


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Cut UTF-8 texts at the given ASCII ``separators``, which include the space. ``lower`` folds A to Z only."""
    table = bytes.maketrans(separators, b" " * len(separators))
    joined = b" ".join([b"", *texts, b""]).translate(table.lower() if lower else table)
    inside = np.frombuffer(joined, np.uint8) != ord(" ")
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    origins = lengths_to_offsets([len(text) + 1 for text in texts])
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(edges[:, 1] - edges[:, 0])),
        pa.py_buffer(joined.translate(None, b" ")),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(edges), buffers
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(edges[:, 0], origins),
        edges,
        origins,
    )


def chunk_texts(
    texts: pa.Array, piece_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """The texts in order, as runs of whole texts of about ``piece_bytes``. Null becomes empty."""
    piece, size = [], 0
    for text in texts.cast(pa.large_binary()):
        piece.append(text.as_py() or b"")
        size += len(piece[-1])
        if size >= piece_bytes:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive word hashes, by the position of its first."""
    count = max(len(hashes) - width + 1, 0)
    mixed = hashes[:count].copy()
    for step in range(1, width):
        mixed *= _HASH_MULTIPLIER
        mixed += hashes[step : step + count]
    return mixed


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of the given lengths begin when laid end to end, followed by their total."""
    starts = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=starts[1:])
    return starts


def gather_runs(
    bounds: np.ndarray, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The positions ``bounds[i]:bounds[i + 1]`` for each ``i`` of ``chosen``, end to end, and each run's length."""
    starts = bounds[chosen]
    lengths = bounds[chosen + 1] - starts
    return concat_ranges(starts, lengths), lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    placed = lengths_to_offsets(lengths)
    found = np.arange(placed[-1])
    found += np.repeat(starts - placed[:-1], lengths)
    return found


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending. Sorting is several times faster on integers than ``np.unique``'s hash table."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
