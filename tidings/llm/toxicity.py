"""Toxicity categories predicted by a classifier chain of linear models.

Categories are predicted in a fixed order, and each model sees the probabilities of the ones
before it. While training, those probabilities come from models that haven't seen the document
(out of fold), so a later model learns how far an earlier one can be trusted on new text.

Training uses a sample of labelled documents of bounded size and runs on the driver in seconds.
Scoring goes over all documents where they lie, without a shuffle, and reads whole texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm import words as W

#: Words a model looks at: those whose presence says most about its category.
VOCABULARY = 512
FOLDS = 4
RIDGE = 0.05


@dataclass
class Bags:
    """Distinct word hashes of some texts, one after another, and two figures per text: the
    logarithm of its length and the share of its words that are distinct."""

    hashes: np.ndarray
    begin: np.ndarray
    shape: np.ndarray

    def present(self, vocabulary: np.ndarray) -> np.ndarray:
        """Texts by words of a sorted vocabulary: 1 where the text has the word."""
        found = np.zeros((len(self.begin) - 1, len(vocabulary)), np.float32)
        at = np.searchsorted(vocabulary, self.hashes)
        at[at == len(vocabulary)] = 0
        hit = np.flatnonzero(vocabulary[at] == self.hashes) if len(vocabulary) else []
        found[np.searchsorted(self.begin, hit, "right") - 1, at[hit]] = 1
        return found

    def take(self, rows: np.ndarray) -> Bags:
        pieces = [self.hashes[self.begin[i] : self.begin[i + 1]] for i in rows]
        sizes = np.diff(self.begin)[rows]
        hashes = np.concatenate([self.hashes[:0], *pieces])
        return Bags(hashes, np.append(0, np.cumsum(sizes)), self.shape[rows])


def bags(texts: pa.Array) -> Iterator[tuple[int, int, Bags]]:
    data, offsets = W.buffers(texts)
    for a, b in W.chunks(offsets):
        w = W.split(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], W.ALPHANUMERIC, fold=True)
        own = [np.unique(w.hashes[i:j]) for i, j in zip(w.first[:-1], w.first[1:], strict=True)]
        sizes = np.array([len(x) for x in own], np.int64)
        shape = np.stack([np.log1p(w.counts), sizes / np.maximum(w.counts, 1)], 1).astype(np.float32)
        yield a, b, Bags(np.concatenate(own), np.append(0, np.cumsum(sizes)), shape)


@dataclass
class Linear:
    """Logistic regression on word presence, text shape and earlier probabilities."""

    vocabulary: np.ndarray
    weights: np.ndarray

    @staticmethod
    def fit(texts: Bags, earlier: np.ndarray, y: np.ndarray) -> Linear:
        vocabulary = _telling(texts, y)
        x = _design(texts, vocabulary, earlier)
        w = np.zeros(x.shape[1])
        ridge = np.full(x.shape[1], RIDGE)
        ridge[-1] = 1e-6  # the constant
        for _ in range(12):
            p = _sigmoid(x @ w)
            slope = x.T @ (p - y) + ridge * w
            curve = (x * (p * (1 - p) + 1e-6)[:, None].astype(np.float32)).T @ x
            step = np.linalg.solve(curve + np.diag(ridge), slope)
            w -= step
            if np.abs(step).max() < 1e-4:
                break
        return Linear(vocabulary, w)

    def predict(self, texts: Bags, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(_design(texts, self.vocabulary, earlier) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _design(texts: Bags, vocabulary: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    one = np.ones((len(texts.shape), 1), np.float32)
    # An untrained category says nothing about later ones.
    return np.hstack([texts.present(vocabulary), texts.shape, np.nan_to_num(earlier).astype(np.float32), one])


def _telling(texts: Bags, y: np.ndarray) -> np.ndarray:
    """The words with the highest chi-square of presence against the category."""
    known, place = np.unique(texts.hashes, return_inverse=True)
    positive = np.repeat(y, np.diff(texts.begin))
    all_, with_ = np.bincount(place), np.bincount(place, positive)
    share, n = y.mean(), len(y)
    expected = all_ * share
    spread = expected * (1 - share) * (1 - all_ / n) + 1e-9
    score = np.where(all_ >= 3, (with_ - expected) ** 2 / spread, 0)
    return np.sort(known[np.argsort(-score, kind="stable")[:VOCABULARY]])


def fit_chain(texts: Bags, labels: np.ndarray) -> list[Linear]:
    """One model per column of `labels`, in order, from the texts whose label isn't NaN.

    The model of a column without labels gives NaN for every text."""
    earlier, chain = np.zeros((len(labels), 0)), []
    for y in labels.T:
        known = np.flatnonzero(~np.isnan(y))
        if len(known):
            chain.append(Linear.fit(texts.take(known), earlier[known], y[known]))
        else:
            chain.append(Linear(np.zeros(0, np.uint64), np.full(3 + earlier.shape[1], np.nan)))
        unseen = chain[-1].predict(texts, earlier)
        for k in range(FOLDS):
            out, rest = known[k::FOLDS], np.delete(known, np.s_[k::FOLDS])
            if len(out) and len(rest):
                model = Linear.fit(texts.take(rest), earlier[rest], y[rest])
                unseen[out] = model.predict(texts.take(out), earlier[out])
        earlier = np.column_stack([earlier, unseen])
    return chain


def apply_chain(chain: list[Linear], texts: Bags) -> np.ndarray:
    earlier = np.zeros((len(texts.shape), 0))
    for model in chain:
        earlier = np.column_stack([earlier, model.predict(texts, earlier)])
    return earlier


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 8000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> list[Linear]:
    """Fits a chain on at most `max_rows` labelled documents per category, chosen by the hash of
    their id.

    `labels` has a 0/1 column per category, null where it isn't known. A category without any
    labelled document stays untrained and has no probabilities."""
    marks = [F.max(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(c) for c in categories]
    labelled = labels.join(docs.select(doc_id), doc_id, "left_semi").groupBy(doc_id).agg(*marks)
    order = (F.xxhash64(doc_id), doc_id)
    chosen = [labelled.dropna(subset=[c]).orderBy(*order).limit(max_rows) for c in categories]
    known = reduce(DataFrame.union, chosen).dropDuplicates([doc_id])
    rows = docs.select(doc_id, F.coalesce(text, F.lit("")).alias("_text")).join(F.broadcast(known), doc_id)
    # Collected in a fixed order, so a rerun gives the same model.
    sample = rows.orderBy(F.xxhash64(doc_id), doc_id).mapInArrow(
        _collect(list(categories)), "hashes array<bigint>, shape array<float>, labels array<double>"
    )
    got = sample.toArrow()
    hashes, sizes = got["hashes"].combine_chunks(), got["hashes"].combine_chunks().value_lengths()
    texts = Bags(
        np.asarray(hashes.flatten()).view(np.uint64),
        np.append(0, np.cumsum(np.asarray(sizes).astype(np.int64))),
        np.asarray(got["shape"].combine_chunks().flatten()).reshape(-1, 2),
    )
    return fit_chain(texts, np.asarray(got["labels"].combine_chunks().flatten()).reshape(-1, len(categories)))


def _collect(categories: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.stack([np.asarray(batch.column(c)) for c in categories], 1)
            for a, b, own in bags(batch.column("_text")):
                lists = pa.ListArray.from_arrays(
                    pa.array(own.begin.astype(np.int32)), pa.array(own.hashes.view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [lists, pa.array(list(own.shape)), pa.array(list(labels[a:b]))],
                    names=["hashes", "shape", "labels"],
                )

    return run


def score(docs: DataFrame, chain: list[Linear], categories: Sequence[str], text: str = "text") -> DataFrame:
    """`docs` with a probability `p_<category>` for each category, null if it is untrained.

    A null text is scored as an empty one. Input columns of the added names are replaced."""
    names = [f"p_{c}" for c in categories]
    docs = docs.drop(*names)
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = np.zeros((batch.num_rows, len(names)))
            for a, b, own in bags(batch.column("_text")):
                p[a:b] = apply_chain(sent.value, own)
            columns = [batch.column(c) for c in batch.schema.names if c != "_text"]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array(x, from_pandas=True) for x in p.T)],
                names=[*(c for c in batch.schema.names if c != "_text"), *names],
            )

    schema = docs.select("*", *(F.lit(None).cast("double").alias(n) for n in names)).schema
    return docs.withColumn("_text", F.coalesce(text, F.lit(""))).mapInArrow(run, schema)
