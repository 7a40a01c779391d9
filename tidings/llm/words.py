"""Words, word sequences and their 64-bit hashes, computed for whole Arrow batches at once.

Everything works on the UTF-8 bytes of a string column, so a text of any length costs the same
per byte and no Python object is made per word. A null text is an empty text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a single longer text is handled alone.
CHUNK_BYTES = 256 << 10

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Words split at white space only.
SPACED = ~WHITE_SPACE
#: Words of ASCII letters, digits and any other non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_rng = np.random.default_rng(20240229)
_CASED = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _CASED.copy()
_FOLDED[0x41:0x5B] = _CASED[0x61:0x7B]


class _Powers:
    """Powers of an odd number and of its inverse modulo 2^64, extended as longer texts come."""

    def __init__(self, base: int):
        self.bases = (np.uint64(base), np.uint64(pow(base, -1, 2**64)))
        self.tables = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << int(n - 1).bit_length()
            made = []
            for base in self.bases:
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                made.append(np.multiply.accumulate(steps))
            self.tables = tuple(made)
        return self.tables


_BYTE_POWERS = _Powers(0x9E3779B97F4A7C15)
_WORD_POWERS = _Powers(0xD1B54A32D192ED03)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of some texts: byte positions in `data`, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, length: int) -> np.ndarray:
        """Whether `length` consecutive words of one text start at each word."""
        last = np.repeat(self.first[1:], self.counts)
        return np.arange(len(self.starts)) + length <= last


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most `limit` bytes, or of one longer row."""
    a, n = 0, len(offsets) - 1
    while a < n:
        b = int(np.searchsorted(offsets, offsets[a] + limit, "right")) - 1
        b = min(max(b, a + 1), n)
        yield a, b
        a = b


def split(
    data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, fold: bool, cuts: np.ndarray | None = None
) -> Words:
    """Words made of the bytes marked in `kind`; `fold` ignores the case of A-Z. Words are also
    cut before the bytes marked in `cuts`."""
    inside = kind[data]
    texts = offsets[:-1][np.diff(offsets) > 0]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if cuts is not None:
        begins |= cuts & inside
    begins[texts] = inside[texts]
    stops = np.zeros(len(data) + 1, bool)
    stops[1:] = inside
    stops[1:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    up, down = _BYTE_POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _CASED)[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


class Ranges:
    """Hashes of any ranges of `values`, also of two ranges put together; `mix` them before use
    as keys."""

    def __init__(self, values: np.ndarray):
        self.up, self.down = _WORD_POWERS.upto(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]

    def without(self, starts: np.ndarray, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of [starts, ends) with [a, b) taken out."""
        return self.of(starts, a) + self.up[a - starts] * self.of(b, ends)


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words from each word on; positions too near the end are left out."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    return mix(Ranges(hashes).of(starts, starts + length))


def lowest(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every `width` consecutive hashes, the position of the smallest (the leftmost of equals).

    The choice depends on the hashes alone, so equal stretches choose the same place in each."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    low = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:n], low[width - size : width - size + n])
    return (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
