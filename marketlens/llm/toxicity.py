"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Terms are words and word beginnings, in lower case, so inflected forms meet;
those in too few documents tell little and are left out. The examples stand in
an inverted index whose lists are cut into blocks with the greatest weight of
each. A document first gets an upper bound for every block, then exact cosines with the
most promising ones, then with those others that can still hold one of its
nearest examples. So these are the same as in a full comparison.
They vote with their similarity, and a logistic fit on the examples' own
leave-one-out votes turns votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.labelled import training_texts
from marketlens.llm.words import mix, prefix_sums, text_bytes, word_spans

MOST_LABELLED = 2000
BEGINNINGS = (4, 6)
# A term counts if one document in so many has it, which also bounds the index.
RAREST = 150
NEIGHBOURS = 15
# Examples in a block, and blocks compared before the others are judged by their bounds.
BLOCK = 256
FIRST_BLOCKS = 2
# Weight of the examples' overall share of toxic texts in each vote.
PRIOR = 0.25

_SEPARATORS = np.ones(256, dtype=bool)
_SEPARATORS[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False


def terms(text: str | None) -> np.ndarray:
    """Hashes of a text's words and of the beginnings of its longer words, repeats kept."""
    raw = text_bytes((text or "").lower())
    starts, ends = word_spans(raw, _SEPARATORS)
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums, at = prefix_sums(raw, starts, ends)
    first, last = at[:-1], at[1:]
    found = [sums[last] - sums[first]]
    for size in BEGINNINGS:
        long = last - first > size
        found.append(sums[first[long] + size] - sums[first[long]] + np.uint64(size))
    return mix(np.concatenate(found))


def term_numbers(text: str | None, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the known terms a text has, and how often."""
    found = terms(text)
    at = np.minimum(np.searchsorted(chosen, found), max(len(chosen) - 1, 0))
    hit = chosen[at] == found if len(chosen) else np.zeros(len(found), bool)
    return np.unique(at[hit], return_counts=True)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of ranges given by their starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ExampleIndex:
    """TF-IDF vectors of the labelled examples, by term and block."""

    def __init__(self, examples: list[tuple[np.ndarray, np.ndarray, int, int]], idf: np.ndarray):
        self.idf = idf
        weights = [self.weights(x[0], x[1]) for x in examples]
        # Examples with the same heaviest term share a block where possible.
        order = np.lexsort(([x[3] for x in examples], [x[0][w.argmax()] for x, w in zip(examples, weights)]))
        examples, weights = [examples[i] for i in order], [weights[i] for i in order]
        self.labels = np.array([x[2] for x in examples], np.float64)
        self.ids = np.array([x[3] for x in examples], np.int64)
        numbers = np.concatenate([x[0] for x in examples])
        by_term = np.argsort(numbers, kind="stable")
        self.owners = np.repeat(np.arange(len(examples), dtype=np.int32), [len(x[0]) for x in examples])[by_term]
        self.values = np.concatenate(weights)[by_term]
        # A part of a list for each term and block.
        key = numbers[by_term].astype(np.int64) * len(examples) + self.owners // BLOCK
        self.part_starts = np.flatnonzero(np.diff(key, prepend=-1)).astype(np.int32)
        self.part_sizes = np.diff(self.part_starts, append=len(key)).astype(np.int32)
        self.part_blocks = self.owners[self.part_starts] // BLOCK
        self.part_tops = np.maximum.reduceat(self.values, self.part_starts)
        self.parts = np.bincount(numbers[by_term][self.part_starts], minlength=len(idf))
        self.first_parts = np.cumsum(self.parts) - self.parts
        self.shape = (0.0, 1.0)

    def weights(self, numbers: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Unit-length TF-IDF weights."""
        w = times * self.idf[numbers]
        return (w / np.linalg.norm(w)).astype(np.float32)

    def nearest(self, numbers: np.ndarray, times: np.ndarray, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples of a text given by its terms, and their cosines; ``without`` is left out."""
        sizes = self.parts[numbers]
        part = _spread(self.first_parts[numbers], sizes)
        weight = np.repeat(self.weights(numbers, times), sizes)
        blocks = self.part_blocks[part]
        bounds = np.bincount(blocks, weight * self.part_tops[part], minlength=-(-len(self.ids) // BLOCK))
        cosines = np.zeros(len(self.ids))
        order, least = np.argsort(-bounds, kind="stable"), 0.0
        # The most promising blocks give a limit; all others that may reach it follow at once.
        for blocks_now in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            chosen = np.zeros(len(bounds), dtype=bool)
            chosen[blocks_now] = bounds[blocks_now] * (1 + 1e-6) >= least
            own = part[chosen[blocks]]
            length = self.part_sizes[own]
            at = _spread(self.part_starts[own], length)
            products = np.repeat(weight[chosen[blocks]], length) * self.values[at]
            cosines += np.bincount(self.owners[at], products, minlength=len(cosines))
            if without >= 0:
                cosines[without] = 0
            if len(cosines) > NEIGHBOURS:
                least = np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS]
        best = np.flatnonzero((cosines >= least) & (cosines > 0))
        best = best[np.lexsort((self.ids[best], -cosines[best]))][:NEIGHBOURS]
        return best, cosines[best]

    def vote(self, numbers: np.ndarray, times: np.ndarray, without: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        """Share of toxic labels among the nearest, weighted by cosine, and the evidence for it."""
        best, near = self.nearest(numbers, times, without)
        share = ((near * self.labels[best]).sum() + PRIOR * self.labels.mean()) / (near.sum() + PRIOR)
        return float(share), self.ids[best], near

    def calibrate(self, votes: np.ndarray, labels: np.ndarray) -> None:
        """Fit a logistic curve from votes to labels by Newton steps with a little shrinkage."""
        x = np.stack((np.ones(len(votes)), votes), axis=1)
        w = np.array([-2.0, 4.0])
        shrink = np.array([1e-3, 1e-2])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - labels) + shrink * w
            w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(shrink), slope)
        self.shape = (float(w[0]), float(w[1]))

    def probability(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.shape[0] + self.shape[1] * vote, -30, 30))))


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    allowed,
    text: str = "text",
    id_col: str = "doc_id",
    most_labelled: int = MOST_LABELLED,
) -> DataFrame:
    """For every document row, the probability that its label is 1 and the examples behind it.

    Returns the id, ``score``, and ``evidence``: ids and cosines of the
    nearest labelled examples. The index is built from up to
    ``most_labelled`` allowed rows of ``labels``; document frequencies come
    from all documents. Texts without a term of any example, null and empty ones
    included, get the share of toxic labels among the examples; without any
    labelled row every score is 0.
    """
    sc = docs.sparkSession.sparkContext

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(terms(x), return_counts=True) for x in batch["text"]]
            yield pd.DataFrame({
                "terms": [x.tobytes() for x, _ in found], "times": [n.astype(np.int32).tobytes() for _, n in found],
                "label": batch["label"], "id": batch["id"],
            })

    sample = training_texts(docs, labels, label, allowed, most_labelled, text, id_col)
    rows = sample.mapInPandas(counted, "terms binary, times binary, label int, id bigint").toPandas()
    own = [np.frombuffer(x, np.uint64) for x in rows["terms"]]
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
    shared_terms = sc.broadcast(known)

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(shared_terms.value) + 1, np.int64)
        for batch in batches:
            for x in batch["text"]:
                total[term_numbers(x, shared_terms.value)[0]] += 1
            total[-1] += len(batch)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"term": found, "n": total[found]})

    texts = docs.select(F.col(text).alias("text"))
    counts = texts.mapInPandas(frequencies, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(len(known) + 1)
    n[counts["term"].to_numpy(np.int64)] = counts["n"]
    often = n[:-1] * RAREST >= n[-1]
    idf = np.log(1 + (n[-1] + 1) / (n[:-1][often] + 1))
    chosen = known[often]
    labelled = []
    for x, times, y, i in zip(own, rows["times"], rows["label"], rows["id"]):
        hit = np.isin(x, chosen, assume_unique=True)
        if hit.any():
            labelled.append((np.searchsorted(chosen, x[hit]), np.frombuffer(times, np.int32)[hit], int(y), int(i)))
    index = None
    without = float(rows["label"].mean()) if len(rows) else 0.0
    if labelled:
        index = ExampleIndex(labelled, idf)
        place = {i: at for at, i in enumerate(index.ids.tolist())}
        votes = np.array([index.vote(*x[:2], without=place[x[3]])[0] for x in labelled])
        index.calibrate(votes, np.array([x[2] for x in labelled], np.float64))
    # Plain arrays travel, so that executors need no copy of this package.
    shared = sc.broadcast((chosen, index and vars(index)))

    @F.pandas_udf("score double, evidence array<struct<id:bigint,cosine:double>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        chosen, values = shared.value
        index = ExampleIndex.__new__(ExampleIndex)
        vars(index).update(values or {})
        for batch in batches:
            out = []
            for x in batch:
                numbers, times = term_numbers(x, chosen)
                if values is None or not len(numbers):
                    out.append((without, []))
                    continue
                vote, ids, cosines = index.vote(numbers, times)
                out.append((index.probability(vote), [{"id": int(a), "cosine": float(c)} for a, c in zip(ids[:3], cosines[:3])]))
            yield pd.DataFrame(out, columns=["score", "evidence"])

    return docs.select(F.col(id_col), score(F.col(text)).alias("_s")).select(id_col, "_s.*")
