"""A bidirectional LSTM that tells a page's article from everything around it.

A page is a sequence of text blocks. Each block is a vector of its hashed tag path, its hashed
words and its shape; two recurrent passes, from the top and from the bottom, carry what the rest
of the page looks like to every block. Written in numpy, so tasks need nothing else."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa

from tidings.llm import words as W
from tidings.llm.html_blocks import Block

PATH, NEAR, WORDS, HIDDEN = 320, 128, 16, 16
SIZE = PATH + WORDS + 4

#: Where articles and other parts of pages are commonly found, to learn from: tag and names.
ARTICLE = ["article", "main", "div content", "div post-content", "div entry-content", "section story",
           "div article-body", "div main-text"]
AROUND = ["nav", "nav menu", "div menu", "div breadcrumb", "header", "div header", "footer", "div footer",
          "aside", "aside sidebar", "div sidebar", "div ad", "div advert", "div banner", "div promo",
          "div sponsored", "div cookie-notice", "div notice", "div alert", "div consent", "form",
          "form newsletter", "div subscribe", "div login", "div comments", "section comments", "div comment",
          "div disqus_thread", "div related", "div share", "div social", "div tags", "div pagination"]
AROUND_WORDS = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb comment comments consent cookie footer form "
    "header login menu nav newsletter notice pagination promo related share sidebar social sponsored "
    "subscribe tags title".split()
)
ARTICLE_WORDS = frozenset("article main".split())


@lru_cache(maxsize=50_000)
def _path(path: tuple[str, ...]) -> np.ndarray:
    """The path's elements and their names, near ones apart from far ones."""
    out = np.zeros(PATH, np.float32)
    for depth, element in enumerate(reversed(path)):
        for name in re.split(r"[^a-z0-9]+", element):
            if name:
                out[crc32(name.encode()) % (PATH - NEAR)] = 1
                if depth < 2:
                    out[PATH - NEAR + crc32(name.encode()) % NEAR] = 1
    return out


def features(blocks: Sequence[Block]) -> np.ndarray:
    if not blocks:
        return np.zeros((0, SIZE), np.float32)
    w = W.split(*W.buffers(pa.array([b.text for b in blocks], pa.large_string())), W.ALPHANUMERIC, fold=True)
    owner = np.repeat(np.arange(len(blocks)), w.counts)
    bucket = (w.hashes % np.uint64(WORDS)).astype(np.int64)
    bags = np.bincount(owner * WORDS + bucket, minlength=len(blocks) * WORDS).reshape(-1, WORDS)
    n = w.counts[:, None]
    shape = np.hstack([np.log1p(n) / 4, n > 10, n > 40, np.array([[b.linked] for b in blocks])])
    return np.hstack([np.stack([_path(b.path) for b in blocks]), bags / np.maximum(n, 1), shape]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Labeller:
    """The network: one LSTM per direction and a logistic output over both states."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {"out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {f"x{d}": draw(SIZE, 4 * HIDDEN), f"h{d}": draw(HIDDEN, 4 * HIDDEN)}
            self.p[f"b{d}"] = np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)

    def _pass(self, x: np.ndarray, live: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        steps = range(len(x)) if d == "f" else range(len(x) - 1, -1, -1)
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, trace = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        fed = x @ self.p[f"x{d}"] + self.p[f"b{d}"]
        for t in steps:
            z = fed[t] + h @ self.p[f"h{d}"]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            m = live[t][:, None]
            new = f * c + i * g
            tanh = np.tanh(new)
            trace.append((t, h, c, i, f, o, g, tanh, m))
            h, c = m * o * tanh + (1 - m) * h, m * new + (1 - m) * c
            states[t] = h
        return states, trace

    def logits(self, x: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, list]:
        """x: blocks by pages by features; live: 1 where a page has a block."""
        both = [self._pass(x, live, d) for d in "fb"]
        states = np.concatenate([s for s, _ in both], 2)
        return states @ self.p["out"] + self.p["bias"], [states, *(t for _, t in both)]

    def gradients(self, x: np.ndarray, live: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        z, (states, *traces) = self.logits(x, live)
        dz = (_sigmoid(z) - y) * live / live.sum()
        grad = {"out": np.einsum("tbh,tb->h", states, dz), "bias": np.array([dz.sum()])}
        ds = dz[:, :, None] * self.p["out"]
        for k, (d, trace) in enumerate(zip("fb", traces, strict=True)):
            own = ds[:, :, k * HIDDEN : (k + 1) * HIDDEN]
            wh, gh = self.p[f"h{d}"], np.zeros_like(self.p[f"h{d}"])
            fed = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, c, i, f, o, g, tanh, m in reversed(trace):
                dh = dh + own[t]
                through = dh * m
                new = dc * m + through * o * (1 - tanh**2)
                dgates = [new * g * i * (1 - i), new * c * f * (1 - f), through * tanh * o * (1 - o), new * i * (1 - g**2)]
                fed[t] = np.hstack(dgates)
                gh += h.T @ fed[t]
                dh = dh * (1 - m) + fed[t] @ wh.T
                dc = dc * (1 - m) + new * f
            grad |= {f"h{d}": gh, f"x{d}": np.einsum("tbi,tbj->ij", x, fed, optimize=True), f"b{d}": fed.sum((0, 1))}
        return grad

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 12, rate: float = 0.01) -> None:
        """Adam over batches of pages of similar length."""
        rng = np.random.default_rng(1)
        pages = sorted(pages, key=lambda p: len(p[0]))
        groups = [pages[i : i + 32] for i in range(0, len(pages), 32)]
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            for k in rng.permutation(len(groups)):
                x, live = _padded([p[0] for p in groups[k]])
                y = np.zeros(live.shape, np.float32)
                for j, (_, labels) in enumerate(groups[k]):
                    y[: len(labels), j] = labels
                step += 1
                for name, g in self.gradients(x, live, y).items():
                    g = np.clip(g, -1, 1)
                    first[name] = 0.9 * first[name] + 0.1 * g
                    second[name] = 0.99 * second[name] + 0.01 * g * g
                    move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                    self.p[name] = (self.p[name] - rate * move).astype(np.float32)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which blocks belong to the article."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        a = 0
        while a < len(order):
            # Pages of one batch are padded to the longest, so few long ones go together.
            b = a + 1
            while b < len(order) and (b - a + 1) * len(pages[order[b]]) <= 16_384:
                b += 1
            x, live = _padded([pages[i] for i in order[a:b]])
            z, _ = self.logits(x, live)
            for j, i in enumerate(order[a:b]):
                out[i] = z[: len(pages[i]), j] > 0
            a = b
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), SIZE), np.float32)
    live = np.zeros(x.shape[:2], np.float32)
    for j, page in enumerate(pages):
        x[: len(page), j] = page
        live[: len(page), j] = 1
    return x, live


def taught(page: list[Block]) -> np.ndarray | None:
    """Which blocks lie in the page's marked article, if it has one."""
    names = [[set(re.split(r"[^a-z0-9]+", e)) for e in b.path] for b in page]
    inside = np.array([any(n & ARTICLE_WORDS for n in path) for path in names], bool)
    around = np.array([any(n & AROUND_WORDS for n in path) for path in names], bool)
    return inside & ~around if inside.any() else None


def _varied(page: list[Block], labels: np.ndarray, spare: list[str], rng) -> tuple[list[Block], list[int]]:
    """The page with its article in another element and more parts around and within it."""
    home = ARTICLE[rng.integers(len(ARTICLE))]
    varied: list[Block] = []
    marks: list[int] = []

    def surround(chance: float) -> None:
        while rng.random() < chance:
            element = AROUND[rng.integers(len(AROUND))]
            for _ in range(rng.integers(1, 5)):
                leaf = ("p", "li", "div", "a", "h3", "span")[rng.integers(6)]
                outer = (home,) if rng.random() < 0.2 else ()
                text = spare[rng.integers(len(spare))]
                varied.append(Block(("html", "body", *outer, element, leaf), text, float(leaf == "a")))
                marks.append(0)

    before = None
    for block, label in zip(page, labels, strict=True):
        # Mostly at the article's edges, where they are most easily taken for a part of it.
        surround(0.6 if label != before else 0.04)
        before = label
        path = tuple(home if label and e.split(" ")[0] in ARTICLE_WORDS else e for e in block.path)
        varied.append(block._replace(path=path))
        marks.append(int(label))
    surround(0.6)
    return varied, marks


def lessons(pages: list[list[Block]], variants: int = 5, seed: int = 7) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training pages: those that mark their article, and variants of them filled with text from
    other pages. Very long pages are learnt from by their first 300 blocks."""
    rng = np.random.default_rng(seed)
    marked = [(p[:300], t[:300]) for p in pages if (t := taught(p)) is not None]
    spare = [b.text for p, _ in marked for b in p][:5000]
    out = []
    for page, labels in marked:
        out.append((features(page), labels.astype(np.float32)))
        for _ in range(variants):
            varied, marks = _varied(page, labels, spare, rng)
            out.append((features(varied), np.array(marks, np.float32)))
    return out
