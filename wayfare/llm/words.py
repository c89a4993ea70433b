"""Words of Arrow text columns and their 64-bit hashes, computed in bulk.

Texts are handled as the UTF-8 bytes that Arrow already holds: a table of 256
entries says which bytes belong to words, so no Python string is made for a
word. All hashes are sums of values times powers of an odd number, modulo
2**64, followed by a bijective mix; they depend on content only and are the
same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(separators: Iterable[int]) -> np.ndarray:
    """For each byte, whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


SPACE_SEPARATED = byte_table([0x20, *range(0x09, 0x0E)])
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


def powers(n: int) -> np.ndarray:
    """The first n powers of the base."""
    out = np.full(max(n, 1), _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def segment_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch values[start:end]. Stretches are in order, not empty and don't overlap.

    Works through the stretches in blocks, so temporary memory follows the
    longest stretch and not the whole input.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    if not len(starts):
        return out
    cuts = np.searchsorted(ends, np.arange(ends[0] + CHUNK_BYTES, ends[-1], CHUNK_BYTES))
    table = powers(int((ends - starts).max()))
    for a, b in zip([0, *cuts], [*cuts, len(starts)], strict=True):
        if a == b:
            continue
        lengths = ends[a:b] - starts[a:b]
        first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        within = np.arange(lengths.sum()) - np.repeat(first, lengths)
        picked = values[within + np.repeat(starts[a:b], lengths)]
        out[a:b] = np.add.reduceat(picked * table[within], first)
    return mix(out)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` values, by its first position."""
    out, done, rest = None, 0, width
    part, size = values, 1
    while rest:
        if rest & 1:
            shift = powers(size + 1)[size]
            out = part if out is None else out[: len(part) - done] * shift + part[done:][: len(out)]
            done += size
        rest >>= 1
        if rest:
            part = part[: len(part) - size] * powers(size + 1)[size] + part[size:] if len(part) > size else part[:0]
            size *= 2
            if not len(part):
                return part
    return mix(out)


def rolling_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values, by its first position."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:]) if len(values) > size else values[:0]
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if len(values) > rest else values[:0]


@dataclass
class Words:
    """Words of several texts: text t has the words first[t] to first[t + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, inside: np.ndarray = SPACE_SEPARATED) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, start and end of each word, and the first word of each text."""
    data, offsets = text_bytes(column)
    is_word = np.concatenate((inside[data], [False]))
    starts, ends = is_word.copy(), ~is_word
    starts[1:] &= ~is_word[:-1]
    ends[1:] &= is_word[:-1]
    ends[0] = False
    edges = offsets[1:-1]
    starts[edges] = is_word[edges]
    edges = edges[edges > 0]
    ends[edges] = is_word[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return data, starts, ends, np.searchsorted(starts, offsets)


def hashed_words(column: pa.Array, inside: np.ndarray = SPACE_SEPARATED, lower: bool = False) -> Words:
    """The hashed words of a text column; ``lower`` reads A to Z as a to z."""
    data, starts, ends, first = find_words(column, inside)
    return Words(_segment_bytes(data, starts, ends, _LOWER_VALUES if lower else _BYTE_VALUES), first)


def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A to Z as a to z."""
    return data + (((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each stretch of bytes, as ``hashed_words`` gives it."""
    return _segment_bytes(data, starts, ends, _BYTE_VALUES)


def _segment_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    return segment_hashes(values[data], starts, ends)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end
