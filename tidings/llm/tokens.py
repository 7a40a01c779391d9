"""Token ids of whole texts, computed once per distinct word.

White space never joins a token, so a text's ids are those of its words in turn. Where the
tokenizer keeps letters, digits and punctuation apart, words are cut there too, which leaves fewer
different ones. Each worker remembers the words it has met and hands only new ones to the tokenizer."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from tidings.llm import words as W

#: Words a worker remembers before it starts afresh (about 50 bytes each). It keeps them while it
#: does other work.
REMEMBERED = 1_000_000
#: New words given to the tokenizer at once, whose answers take far more memory than the ids.
LEARNED = 8192

#: Part of the splitting pattern of tokenizers whose tokens hold letters, one digit, or neither.
APART = r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Kinds of ASCII characters; an apostrophe may belong to the letters behind it, and characters
# beyond ASCII may be of any kind.
LETTER, DIGIT, SIGN, OTHER = range(4)
_KIND = np.full(256, OTHER, np.uint8)
_KIND[0x21:0x7F] = SIGN
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
_KIND[0x30:0x3A] = DIGIT
_KIND[0x27] = OTHER
#: Whether a token ends between a kind (row) and the next one (column).
_ENDS = np.zeros((4, 4), bool)
_ENDS[LETTER, [DIGIT, SIGN]] = _ENDS[DIGIT, [LETTER, DIGIT, SIGN]] = _ENDS[SIGN, [LETTER, DIGIT]] = True


def _token_cuts(data: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """The bytes before which a token surely ends."""
    kinds = kind[data]
    cuts = np.zeros(len(data), bool)
    cuts[1:] = _ENDS.ravel()[4 * kinds[:-1] + kinds[1:]]
    return cuts


class _Places:
    """Places of 64-bit hashes in a table with open addressing, looked up for whole arrays."""

    def __init__(self, bits: int = 16):
        self.bits, self.used = bits, 0
        self.keys = np.zeros(1 << bits, np.uint64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash is, or the free place where it belongs."""
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        left = np.arange(len(hashes))
        while len(left):
            held = self.keys[at[left]]
            left = left[(held != 0) & (held != hashes[left])]
            at[left] = (at[left] + 1) & (len(self.keys) - 1)
        return at

    def add(self, hashes: np.ndarray) -> np.ndarray:
        """Puts distinct new hashes in and returns their places."""
        at = self.find(hashes)
        left = np.arange(len(hashes))
        while len(left):  # of several at one place, the last one stays and the others go on
            self.keys[at[left]] = hashes[left]
            left = left[self.keys[at[left]] != hashes[left]]
            at[left] = self.find(hashes[left])
        self.used += len(hashes)
        return at


def load(path: str) -> str:
    """The tokenizer file's content, small and of fixed size, to be sent to the tasks."""
    content = Path(path).read_text(encoding="utf-8")
    if not any(s.get("pattern") == {"Regex": r"\s+"} for s in _normalizers(content)):
        raise ValueError(f"{path}: words can be encoded one by one only if white space is dropped")
    return content


def _normalizers(content: str) -> list[dict]:
    normalizer = json.loads(content).get("normalizer") or {}
    return normalizer.get("normalizers", [normalizer])


def _kinds(content: str) -> np.ndarray | None:
    """The kind of each byte, if the tokenizer keeps letters, digits and signs apart."""
    settings = json.loads(content)
    splitter = settings.get("pre_tokenizer") or {}
    patterns = [s.get("pattern", {}).get("Regex", "") for s in splitter.get("pretokenizers", [splitter])]
    if not any(p.endswith(APART) for p in patterns):
        return None
    kinds = _KIND.copy()
    # Tokens such as <|end|> are found before anything is split.
    whole = np.frombuffer("".join(t["content"] for t in settings.get("added_tokens", [])).encode(), np.uint8)
    kinds[whole[kinds[whole] != LETTER]] = OTHER
    return kinds


class WordEncoder:
    """Encodes a string column to one run of ids and a count per text."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.fold = any(s.get("type") == "Lowercase" for s in _normalizers(content))
        self.kinds = _kinds(content)
        self._forget()

    def _forget(self) -> None:
        """Known words, and where in `ids` the ids of each one lie."""
        self.known = _Places()
        self.begin, self.size = np.zeros(len(self.known.keys), np.int64), np.zeros(len(self.known.keys), np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _make_room(self, n: int) -> None:
        if self.known.used + n > REMEMBERED:
            self._forget()
        old, bits = self.known, self.known.bits
        while 2 * (old.used + n) > 1 << bits:
            bits += 1
        if bits > old.bits:
            filled = np.flatnonzero(old.keys)
            self.known = _Places(bits)
            at = self.known.add(old.keys[filled])
            begin, size = np.zeros(1 << bits, np.int64), np.zeros(1 << bits, np.int32)
            begin[at], size[at] = self.begin[filled], self.size[filled]
            self.begin, self.size = begin, size

    def _learn(self, w: W.Words, hashes: np.ndarray, sample: np.ndarray) -> None:
        """Has the tokenizer encode new words, each given by the place of one example."""
        data = w.data.tobytes()
        spans = zip(w.starts[sample].tolist(), w.ends[sample].tolist(), strict=True)
        made = self.tokenizer.encode_batch_fast(
            [data[a:b].decode("utf-8", "replace") for a, b in spans], add_special_tokens=False
        )
        ids = [e.ids for e in made]
        size = np.fromiter(map(len, ids), np.int32, len(ids))
        total = int(size.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + total, np.uint32)])
        self.ids[self.used : self.used + total] = np.fromiter(chain.from_iterable(ids), np.uint32, total)
        at = self.known.add(hashes)
        self.begin[at], self.size[at] = self.used + np.cumsum(size) - size, size
        self.used += total

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = W.buffers(texts)
        runs, counts = [np.zeros(0, np.uint32)], np.zeros(len(texts), np.int64)
        for a, b in W.chunks(offsets):
            own = data[offsets[a] : offsets[b]]
            cuts = None if self.kinds is None else _token_cuts(own, self.kinds)
            w = W.split(own, offsets[a : b + 1] - offsets[a], W.SPACED, self.fold, cuts)
            # The table's free places are 0, so no hash may be.
            code, distinct = pd.factorize(w.hashes | np.uint64(1))
            self._make_room(len(distinct))
            at = self.known.find(distinct)
            new = np.flatnonzero(self.known.keys[at] == 0)
            if len(new):
                sample = np.empty(len(distinct), np.int64)
                sample[code] = np.arange(len(code))
                for some in np.split(new, range(LEARNED, len(new), LEARNED)):
                    self._learn(w, distinct[some], sample[some])
                at = self.known.find(distinct)
            begin, size = self.begin[at][code], self.size[at][code]
            ends = np.zeros(len(code) + 1, np.int64)
            np.cumsum(size, out=ends[1:])
            place = np.repeat(begin - ends[:-1], size)
            place += np.arange(len(place))
            runs.append(self.ids[place])
            counts[a:b] = np.diff(ends[w.first])
        return np.concatenate(runs), counts


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(content: str) -> WordEncoder:
    """This worker's encoder, which keeps its words from one task to the next."""
    if content not in _ENCODERS:
        # A task has one core; threads of the tokenizer's own would each hold memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS.clear()
        _ENCODERS[content] = WordEncoder(content)
    return _ENCODERS[content]


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and counts after `end_id` is put behind every text."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1
