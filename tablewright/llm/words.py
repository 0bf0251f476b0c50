"""Vectorized scanning and hashing of the words of many texts at once.

The operators of this package read texts as Arrow batches. A batch is cut into
chunks of bounded size, each chunk is one array of bytes, and words, word hashes
and hashes of word windows are found with whole-array operations. Hashes are
64-bit: equal inputs always agree, different ones collide with odds of 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD1342543DE82EF95


def byte_table(members: bytes) -> np.ndarray:
    """A lookup table over byte values that is true for the given ones."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


#: Words are runs of anything but ASCII white space.
SPACED = ~byte_table(b" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of any character beyond ASCII.
ALPHANUMERIC = byte_table(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _VALUES.copy()
_FOLDED[0x41:0x5B] = _VALUES[0x61:0x7B]


@lru_cache(maxsize=4)
def _cached_powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(x: int) -> np.ndarray:
        out = np.full(size, x, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(base), series(pow(base, -1, 1 << 64))


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64; those for usual chunks are kept."""
    if size <= CHUNK_BYTES + 1:
        up, down = _cached_powers(base, CHUNK_BYTES + 1)
        return up[:size], down[:size]
    return _cached_powers.__wrapped__(base, size)


def ranged_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """One hash per range of ``values``, from differences of a running polynomial sum."""
    up, down = powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@dataclass
class Words:
    """The words of a chunk of texts: their positions in ``data``, and where each text's words begin.

    ``values`` are the hashes of the single bytes or characters.
    """

    data: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """One hash per word; ``fold_case`` reads A-Z as a-z."""
        return self.parts(self.starts, self.ends, _FOLDED[self.data] if fold_case else None)

    def parts(self, starts: np.ndarray, ends: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """One hash per range of bytes or characters; equal to that of a word with the same content."""
        return ranged_hashes(self.values if values is None else values, starts, ends, _BASE)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``width`` consecutive words, and which of them lie within one text."""
        starts = np.arange(max(0, len(hashes) - width + 1))
        text = np.searchsorted(self.first, starts, side="right")
        return ranged_hashes(hashes, starts, starts + width, _WINDOW_BASE), starts + width <= self.first[text]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column end to end, and each row's offset; null reads as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body is not None and body.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def find_words(column: pa.Array, member: np.ndarray = SPACED) -> Words:
    """Find the words of each text in its bytes; ``member`` says which bytes belong to words."""
    data, offsets = text_bytes(column)
    return _scan(data, _VALUES[data], member[data], offsets)


def letter_words(texts: list[str]) -> Words:
    """Find the runs of letters of each text, lower-cased, character by character."""
    texts = [t.lower() for t in texts]
    data = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    return _scan(data, mix(data.astype(np.uint64) + np.uint64(1)), _letters()[data], offsets)


def _scan(data: np.ndarray, values: np.ndarray, member: np.ndarray, offsets: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = member
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edge] |= inside[1:-1][edge]
    ends[edge - 1] |= inside[1:-1][edge - 1]
    starts = np.flatnonzero(begins)
    return Words(data, values, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))
