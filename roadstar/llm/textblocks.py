"""Words of whole texts as numpy arrays, for code that runs inside Arrow tasks.

A text column arrives as one long run of UTF-8 bytes plus offsets.  The helpers
here cut it into blocks of whole texts, find the words of a block without a
Python loop, and give each word a 64-bit hash that depends on its bytes alone,
so the same word has the same hash in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
"""Texts are worked on in blocks of about this size; a longer text is a block of its own."""

SPACES = bytes([0x20, *range(0x09, 0x0E)])
"""Separators of words that keep their punctuation."""

PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
"""Separators of words of letters and digits, once A-Z are lower-cased."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (xor-shift and multiply)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _mixed_range(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


_BYTE_VALUES = _mixed_range(256, 11)


@lru_cache(maxsize=4)
def _place_weights(n: int) -> np.ndarray:
    return _mixed_range(n, 7) | np.uint64(1)


def place_weights(n: int) -> np.ndarray:
    """Odd weights for byte places 0..n-1; the table grows with the longest word."""
    return _place_weights(max(64, 1 << (n - 1).bit_length()))[:n] if n else _place_weights(64)[:0]


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return _LOWER[data]


@dataclass
class Block:
    """Whole texts, one after another: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        part = offsets[first : last + 1]
        yield Block(first, data[part[0] : part[-1]], part - part[0])
        first = last


@dataclass
class Words:
    """Words of a block in order: byte range, hash, and the range of words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text_starts: np.ndarray
    """Text ``i`` has the words ``text_starts[i]`` up to ``text_starts[i + 1]``."""

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.text_starts)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.text_starts) - 1), self.per_text)


def words(block: Block, separators: bytes = SPACES, keep_case: bool = False) -> Words:
    """Find the words between separators, with A-Z lower-cased for the hash unless ``keep_case``."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    data = block.data if keep_case else _LOWER[block.data]
    inside = is_word[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = before[-1] = False
    before[1:] = inside
    edge_start = inside & ~before[:-1]
    inner = block.offsets[1:-1]
    inner = inner[inner < len(data)]
    edge_start[inner] = inside[inner]
    starts = np.flatnonzero(edge_start)
    letters = data[inside]
    after = np.cumsum(inside, dtype=np.int64)
    packed = after[starts] - 1 if len(starts) else starts
    lengths = np.diff(np.append(packed, len(letters)))
    if len(starts):
        places = np.arange(len(letters)) - np.repeat(packed, lengths)
        hashes = np.add.reduceat(_BYTE_VALUES[letters] * place_weights(int(lengths.max()))[places], packed)
        hashes = mix(hashes + lengths.astype(np.uint64))
    else:
        hashes = np.empty(0, np.uint64)
    return Words(starts, starts + lengths, hashes, np.searchsorted(starts, block.offsets))


def hash_word(word: str) -> int:
    """The hash that ``words`` gives a word, for looking one up."""
    data = np.frombuffer(word.encode(), np.uint8)
    found = words(Block(0, data, np.array([0, len(data)])), b"")
    return int(found.hashes[0])


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring values; run ``i`` starts at value ``i``."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i, weight in enumerate(place_weights(size)):
        out += hashes[i : i + n] * weight
    return mix(out)
