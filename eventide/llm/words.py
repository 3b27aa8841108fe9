"""Words and word runs of text columns as 64-bit hashes, computed on whole Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  Its hash is a polynomial over its bytes, so a batch is hashed with a few array
operations instead of a loop over words.  Equal words have equal hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000


class Words(NamedTuple):
    """The words of consecutive texts, in order."""

    text: np.ndarray   # index of the text in its chunk
    start: np.ndarray  # byte range in the chunk
    stop: np.ndarray
    hash: np.ndarray   # uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``size`` bytes.

    Yields (index of the first text, bytes, offsets of the texts in them).  Null counts as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def _powers(count: int, base: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _codes(lower: bool) -> np.ndarray:
    code = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        code[65:91] = code[97:123]
    return code


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, letters: bool = False) -> Words:
    """The words of a chunk.

    ``lower`` hashes A-Z as a-z.  With ``letters``, words end at every ASCII character that is not
    a letter or digit, not at spaces only.
    """
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    if letters:
        space[[b for b in range(128) if not chr(b).isalnum()]] = True
    solid = ~space[data]
    begin, end = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begin[borders] = solid[borders]
    end[borders - 1] = solid[borders - 1]
    start, stop = np.flatnonzero(begin), np.flatnonzero(end) + 1
    if not len(start):
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, np.uint64))
    code = _codes(lower)
    length = stop - start
    place = np.flatnonzero(solid)
    value = code[data[place]]
    place -= np.repeat(start, length)
    base, block = 0x9E3779B97F4A7C15, 1 << 16
    value *= _powers(min(int(length.max()), block), base)[place & (block - 1)]
    if length.max() > block:
        value *= _powers(int(length.max()) // block + 1, pow(base, block, 1 << 64))[place >> 16]
    firsts = np.cumsum(length) - length
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(text, start, stop, mix(np.add.reduceat(value, firsts)))


def runs(found: Words, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` successive words of one text, and the index of their first word."""
    count = len(found.hash) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    value = np.full(count, (size + 1) * 0x9E3779B97F4A7C15 + seed & (1 << 64) - 1, np.uint64)
    factor = np.uint64(0xD6E8FEB86659FD93 ^ (seed << 1))
    for k in range(size):
        value *= factor
        value += found.hash[k:k + count]
    first = np.flatnonzero(found.text[:count] == found.text[size - 1:])
    return mix(value[first]), first


def beginnings(data: np.ndarray, found: Words, sizes: tuple[int, ...], lower: bool = False) -> list[np.ndarray]:
    """Hashes of the first bytes of each word, for each of ``sizes``; 0 where a word is shorter."""
    code, value, out = _codes(lower), np.zeros(len(found.hash), np.uint64), []
    for k in range(max(sizes, default=0)):
        value = value * np.uint64(0xD6E8FEB86659FD93) + code[data[np.minimum(found.start + k, len(data) - 1)]]
        if k + 1 in sizes:
            out.append(np.where(found.stop - found.start > k, mix(value ^ np.uint64(k + 1)), np.uint64(0)))
    return out
