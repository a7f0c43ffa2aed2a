"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text becomes a vector of term weights: its words, and for each word a term for
its form and for how long ago it last occurred, which tells prose from lists,
shouting, decoration and repetition. Weights are damped counts times inverse
document frequency over the whole corpus. A truncated singular value
decomposition of the labelled sample gives the latent space. Every document is
compared with every labelled vector, block by block, and the nearest vote for
their labels with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.labelled import training_texts
from marketlens.llm.words import text_bytes, word_hashes, word_spans

WORD_TERMS = 2048
FORM_TERMS = 2048
TERMS = WORD_TERMS + FORM_TERMS
DIMENSIONS = 48
NEIGHBOURS = 15
BLOCK = 512
MOST_LABELLED = 4000

# Classes of a byte: lower-case letter, capital, digit, full stop or comma, other sign, part of a longer character.
_CLASS = np.full(256, 4, np.int64)
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[[ord(c) for c in ".,;:?'"]] = 3
_CLASS[128:] = 5


def term_counts(text: str | None) -> np.ndarray:
    """How often each of the ``TERMS`` terms occurs in a text."""
    raw = text_bytes(text)
    starts, ends = word_spans(raw)
    if not len(starts):
        return np.zeros(TERMS, np.float32)
    hashes = word_hashes(raw, starts, ends)
    order = np.argsort(hashes, kind="stable")
    gap = np.zeros(len(hashes), np.int64)
    same = hashes[order][1:] == hashes[order][:-1]
    gap[order[1:][same]] = (order[1:] - order[:-1])[same]
    # Words ago that a word last occurred: never, 1, 2 to 3, 4 to 7, ... 64 and more.
    ago = np.minimum(np.frexp(gap.astype(np.float64))[1], 7)
    size = np.minimum(ends - starts, 15) // 2
    form = ((_CLASS[raw[starts]] * 6 + _CLASS[raw[ends - 1]]) * 7 + np.minimum(size, 6)) * 8 + ago
    words = (hashes % np.uint64(WORD_TERMS)).astype(np.int64)
    return np.bincount(np.concatenate((words, WORD_TERMS + form % FORM_TERMS)), minlength=TERMS).astype(np.float32)


def _document_frequency(docs: DataFrame) -> np.ndarray:
    """In how many documents each term occurs, with the number of documents at the end."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total[:TERMS] += term_counts(text) > 0
            total[TERMS] += len(batch)
        yield pd.DataFrame({"term": np.arange(TERMS + 1), "n": total})

    counts = docs.select("text").mapInPandas(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(TERMS + 1)
    for term, n in counts.collect():
        out[term] = n
    return out


class LatentVotes:
    """A fitted space with the labelled vectors in it."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, frequency: np.ndarray):
        self.idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])).astype(np.float32)
        weights = self._weights(counts)
        self.space = self._basis(weights, min(DIMENSIONS, *weights.shape))
        self.vectors = self._unit(weights @ self.space)
        self.labels = labels.astype(np.float32)

    def _weights(self, counts: np.ndarray) -> np.ndarray:
        return self._unit(np.log1p(counts) * self.idf)

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    @staticmethod
    def _basis(weights: np.ndarray, size: int) -> np.ndarray:
        """The leading right singular vectors, by subspace iteration from a fixed start."""
        basis = np.random.default_rng(7).standard_normal((weights.shape[1], size)).astype(np.float32)
        for _ in range(12):
            basis, _ = np.linalg.qr(weights.T @ (weights @ basis))
        return basis

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled vectors.

        Texts without terms are near nothing and get the share of all labels.
        """
        near = self._unit(self._weights(counts) @ self.space) @ self.vectors.T
        size = min(NEIGHBOURS, near.shape[1])
        top = np.argpartition(-near, size - 1, axis=1)[:, :size]
        weight = np.maximum(np.take_along_axis(near, top, axis=1), 0) ** 4
        total = weight.sum(axis=1)
        votes = (weight * self.labels[top]).sum(axis=1)
        return np.where(total > 1e-6, votes / np.maximum(total, 1e-6), self.labels.mean()).clip(0, 1)


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    allowed,
    text: str = "text",
    id_col: str = "doc_id",
    most_labelled: int = MOST_LABELLED,
) -> DataFrame:
    """A score from 0 to 1 for every document row: how likely its label is 1.

    The model is fitted on up to ``most_labelled`` rows of ``labels`` that are
    ``allowed``; term frequencies come from all documents. Null and empty
    texts get the labels' mean; without any labelled row every score is 0.5.
    Only the text is an input of a score.
    """
    sample = training_texts(docs, labels, label, allowed, most_labelled, text, id_col)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.minimum(term_counts(x), 65535).astype(np.uint16).tobytes() for x in batch["text"]]
            yield pd.DataFrame({"counts": found, "label": batch["label"]})

    known = sample.mapInPandas(counted, "counts binary, label int").toPandas()
    model = None
    if len(known):
        rows = np.stack([np.frombuffer(x, np.uint16) for x in known["counts"]]).astype(np.float32)
        model = LatentVotes(rows, known["label"].to_numpy(), _document_frequency(docs.select(F.col(text).alias("text"))))
    # Plain arrays travel, so that executors need no copy of this package.
    shared = docs.sparkSession.sparkContext.broadcast(model and vars(model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = LatentVotes.__new__(LatentVotes)
        vars(model).update(shared.value or {})
        for batch in batches:
            out = np.full(len(batch), 0.5)
            for at in range(0, len(batch) if shared.value else 0, BLOCK):
                part = batch.iloc[at : at + BLOCK]
                out[at : at + BLOCK] = model.score(np.stack([term_counts(x) for x in part]))
            yield pd.Series(out)

    return docs.select(F.col(id_col), score(F.col(text)).alias("score"))
