"""Words of whole texts as numpy arrays, read straight from Arrow text columns.

Every function works on one Arrow batch at a time, so memory follows the batch
and not the table. Word hashes depend on the word's bytes alone, so they agree
between batches, tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b"\t\n\x0b\x0c\r "

# Odd multiplier of the polynomial word hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    out = values.astype(np.uint64, copy=True)
    out ^= out >> np.uint64(30)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def _grown(powers: np.ndarray, base: int, size: int) -> np.ndarray:
    while len(powers) < size:
        step = np.uint64(pow(base, len(powers), 1 << 64))
        powers = np.concatenate([powers, powers * step])
    return powers


@dataclass(frozen=True)
class Words:
    """Words of a batch of texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def byte_values(separators: bytes, lower: bool) -> np.ndarray:
    """A 64-bit value for each byte: 0 for separators; upper case as lower case if asked."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts) and UTF-8 bytes of a text column; NULL is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, np.uint8)[low:high] if data is not None else np.zeros(0, np.uint8)
    return offsets.astype(np.int64) - low, data


def find_words(offsets: np.ndarray, data: np.ndarray, values: np.ndarray, hashed: bool = True) -> Words:
    """Split texts into maximal runs of bytes whose value is not 0, with a 64-bit hash each."""
    global _powers, _inverses
    coded = values[data]
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(coded, 0, out=inside[1:-1])
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A text may end, and the next begin, without a separator in between.
    joints = offsets[1:-1]
    joints = joints[inside[joints] & inside[joints + 1]]
    begins[joints] = True
    ends[joints] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    first = np.searchsorted(start, offsets)
    if not hashed:
        return Words(first, start, end, np.zeros(0, np.uint64))
    if len(_powers) < len(data):
        _powers = _grown(_powers, _BASE, len(data))
        _inverses = _grown(_inverses, _BASE_INVERSE, len(data))
    coded *= _powers[: len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(coded, out=sums[1:])
    # The sum over a word's bytes, shifted to the same power wherever the word stands.
    return Words(first, start, end, mix((sums[end] - sums[start]) * _inverses[start]))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words, and whether it lies within one text.

    Entry ``i`` belongs to the run that starts at word ``i``; the last ``size - 1``
    words start no run and are left out.
    """
    count = max(0, len(words.hash) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += words.hash[k : k + count]
    last = np.repeat(words.first[1:], np.diff(words.first))[:count]
    return mix(total), np.arange(count) + size <= last


def slices(batch: pa.RecordBatch, text: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """A batch and its texts (or lists of 32-bit ids) in parts of about ``limit`` bytes, or one longer text alone."""
    offsets = text.offsets.to_numpy() * 4 if pa.types.is_list(text.type) else text_buffers(text)[0]
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        yield batch.slice(begin, end - begin), text.slice(begin, end - begin)
        begin = end
