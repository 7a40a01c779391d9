"""Range asymmetric numeral coding of token ids with one static frequency table.

A block codes its ids in `LANES` interleaved streams that advance together, so both directions
are array operations. Every `STRIDE` steps the decoder's state is written down: a reader can
start at any such checkpoint, and several readers can share a block.

Block layout (little endian): magic, ids, words, checkpoints (uint32 each), crc32 of the rest;
then per checkpoint its word offset (uint32) and LANES states (uint64); then the words."""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

LANES = 2048
STRIDE = 256
MAGIC = 0x31534E52
HEAD = struct.Struct("<5I")
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


@dataclass
class Table:
    """Frequencies that add up to a power of two, for the ids that occur."""

    ids: np.ndarray
    freq: np.ndarray

    @staticmethod
    def of_counts(ids: np.ndarray, counts: np.ndarray) -> Table:
        """Scales counts so that every occurring id keeps a frequency of at least 1."""
        order = np.argsort(ids)
        ids, counts = ids[order].astype(np.uint32), counts[order].astype(np.float64)
        if not len(ids):
            return Table(ids, np.zeros(0, np.uint64))
        total = 1 << max(16, int(len(ids) - 1).bit_length() + 3)
        freq = 1 + np.floor(counts / counts.sum() * (total - len(ids))).astype(np.int64)
        freq[np.argmax(freq)] += total - freq.sum()
        return Table(ids, freq.astype(np.uint64))

    @cached_property
    def bits(self) -> np.uint64:
        return np.uint64(int(self.freq.sum()).bit_length() - 1)

    @cached_property
    def below(self) -> np.ndarray:
        return np.cumsum(self.freq, dtype=np.uint64) - self.freq

    @cached_property
    def place(self) -> np.ndarray:
        """Each id's place in the table."""
        places = np.zeros(int(self.ids.max(initial=0)) + 1, np.int64)
        places[self.ids] = np.arange(len(self.ids))
        return places

    @cached_property
    def symbol(self) -> np.ndarray:
        """The place in the table for every slot of the range."""
        return np.repeat(np.arange(len(self.ids)), self.freq.astype(np.int64))


def encode(ids: np.ndarray, table: Table) -> bytes:
    n = len(ids)
    steps = -(-n // LANES)
    at = table.place[ids]
    freq, below = np.ones(steps * LANES, np.uint64), np.zeros(steps * LANES, np.uint64)
    freq[:n], below[:n] = table.freq[at], table.below[at]
    freq, below = freq.reshape(steps, LANES), below.reshape(steps, LANES)
    state = np.full(LANES, LOW)
    words, points, count = [], [], 0
    for step in range(steps - 1, -1, -1):
        live = min(LANES, n - step * LANES)
        x, f = state[:live], freq[step, :live]
        full = x >= f << (np.uint64(63) - table.bits)
        out = x[full]
        words.append(out.astype(np.uint32))
        count += len(out)
        x = np.where(full, x >> WORD, x)
        q = x // f
        state[:live] = (q << table.bits) + (x - q * f) + below[step, :live]
        if step % STRIDE == 0:
            points.append((count, state.copy()))
    body = b"".join(struct.pack("<I", count - c) + s.astype("<u8").tobytes() for c, s in reversed(points))
    body += np.concatenate([np.zeros(0, np.uint32), *reversed(words)]).astype("<u4").tobytes()
    return HEAD.pack(MAGIC, n, count, len(points), zlib.crc32(body)) + body


def decode(block: bytes, table: Table, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from checkpoint `first` up to checkpoint `last` (the end without it)."""
    magic, n, count, points, crc = HEAD.unpack_from(block)
    if magic != MAGIC or zlib.crc32(memoryview(block)[HEAD.size :]) != crc:
        raise ValueError("damaged block of token ids")
    if not n:
        return np.zeros(0, np.uint32)
    size = 4 + 8 * LANES
    at = HEAD.size + first * size
    place = struct.unpack_from("<I", block, at)[0]
    state = np.frombuffer(block, "<u8", LANES, at + 4).astype(np.uint64)
    words = np.frombuffer(block, "<u4", count, HEAD.size + points * size).astype(np.uint64)
    begin, stop = first * STRIDE, -(-n // LANES)
    stop = stop if last is None else min(stop, last * STRIDE)
    out = np.empty((stop - begin, LANES), np.int64)
    mask = (np.uint64(1) << table.bits) - np.uint64(1)
    for step in range(begin, stop):
        live = min(LANES, n - step * LANES)
        x = state[:live]
        slot = x & mask
        s = table.symbol[slot]
        x = table.freq[s] * (x >> table.bits) + slot - table.below[s]
        short = np.flatnonzero(x < LOW)
        x[short] = (x[short] << WORD) | words[place : place + len(short)]
        place += len(short)
        state[:live] = x
        out[step - begin, :live] = s
    return table.ids[out.ravel()[: min(n, stop * LANES) - begin * LANES]]
