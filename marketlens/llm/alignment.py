"""Alignment of two tokenizers over the same texts, and how often their tokens stand for each other.

Both tokenizations of a text cover the same bytes. Where tokens of both end at
the same byte the text is cut, and the tokens between two cuts form a group: all
of its tokens on one side are linked to all on the other. The cuts of many
documents are found in lockstep: one pointer into each side per lane, all moved
by one merging step at a time, and lanes that are done are left out. Long
documents are dealt to several lanes.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from marketlens.llm.bpe import SPLIT_PATTERN
from marketlens.llm.kept import Kept

# Tokens of the first side after which a document goes on in another lane, if a cut is there.
LANE = 256
# Code points of text aligned at a time, unless one text is longer.
SLICE = 1 << 19
# Most frequent pairs whose counts are sent to the tasks; all others meet their counts in a join.
MOST_SENT = 1 << 20
SIDE = 1 << 16
# Parts of texts whose ids are remembered before the memory starts anew.
MOST_KNOWN = 1 << 19

_SPLIT = regex.compile(SPLIT_PATTERN)


def lockstep_cuts(ends: np.ndarray, others: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers after which both sides end at the same byte, in order.

    ``ends`` and ``others`` rise strictly over all documents together;
    ``stops`` are numbers of ``ends`` at which both are known to end.
    """
    found, found_other = [], []
    stop = stops
    at = np.concatenate(([0], stops[:-1] + 1))
    other = np.searchsorted(others, np.concatenate(([0], ends[stops[:-1]])), side="right")
    while len(at):
        a, b = ends[at], others[other]
        cut = a == b
        found.append(at[cut])
        found_other.append(other[cut])
        # The side that is behind moves on, both of them at a cut.
        going = ~cut | (at < stop)
        at, other = at + (a <= b), other + (b <= a)
        if not going.all():
            at, other, stop = at[going], other[going], stop[going]
    cuts, other_cuts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (found, found_other))
    return np.sort(cuts), np.sort(other_cuts)


def group_links(sizes: np.ndarray, other_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers of all links, given the sizes of the groups on both sides."""
    links = sizes * other_sizes
    group = np.repeat(np.arange(len(links)), links)
    inside = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
    first, other_first = np.cumsum(sizes) - sizes, np.cumsum(other_sizes) - other_sizes
    return first[group] + inside // other_sizes[group], other_first[group] + inside % other_sizes[group]


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the others follow from code point 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokens:
    """A byte-level BPE tokenizer, given as its file's contents, and the bytes of its tokens."""

    def __init__(self, model: bytes):
        self.tokenizer = tokenizers.Tokenizer.from_str(model.decode("utf-8"))
        self.tokenizer.encode_special_tokens = True
        letters = byte_letters()
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.known: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text with a leading space; each part of the split pattern is merged once and remembered."""
        parts = [_SPLIT.findall(" " + t) for t in texts]
        if len(self.known) > MOST_KNOWN:
            self.known = {}
        new = list(set(chain.from_iterable(parts)).difference(self.known))
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, [x.ids for x in found]))
        return [list(chain.from_iterable(map(self.known.__getitem__, x))) for x in parts]


class PieceTokens:
    """A piece tokenizer with byte fallback and the bytes of its pieces; it adds the leading space itself."""

    def __init__(self, model: bytes):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.tokenizer.id_to_piece(i) for i in range(self.tokenizer.get_piece_size())]
        self.bytes = [
            bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)


class Aligner:
    """Both tokenizers with tables for lengths and for the text of a group."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        self.sides = ByteTokens(byte_model), PieceTokens(piece_model)
        self.lengths = [np.array([len(x) for x in s.bytes], np.int64) for s in self.sides]
        a, b = (len(s.bytes) for s in self.sides)
        # An id of the first side followed by "," or "|", of the second by "," or ";".
        self.written = np.array([f"{i}{sign}" for n, signs in ((a, ",|"), (b, ",;")) for sign in signs for i in range(n)], object)
        self.offsets = np.array([0, a, 2 * a, 2 * a + b])

    def _encoded(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids on both sides; none where either side's bytes are not those of the text."""
        out = []
        for text, *ids in zip(texts, *[s.encode(texts) for s in self.sides]):
            whole = b" " + text.encode("utf-8", "surrogatepass")
            a, b = (np.array(x, np.int64) for x in ids)
            # A byte-level token stands for the bytes it was cut from, so only lost ones can make a difference.
            right = text and self.lengths[0][a].sum() == len(whole) and b"".join(map(self.sides[1].bytes.__getitem__, ids[1])) == whole
            out.append((a, b) if right else (a[:0], b[:0]))
        return out

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, bytes, bytes]]:
        """Per text: tokens on both sides, groups, links, the groups' digest, distinct pairs and their times."""
        encoded = self._encoded(texts)
        sizes = np.array([[len(a), len(b)] for a, b in encoded], np.int64).reshape(-1, 2)
        ids = [np.concatenate([np.zeros(0, np.int64), *[x[side] for x in encoded]]) for side in (0, 1)]
        ends, others = (np.cumsum(lengths[x]) for lengths, x in zip(self.lengths, ids))
        last = np.cumsum(sizes[:, 0])[sizes[:, 0] > 0] - 1
        steps = np.arange(LANE, len(ends), LANE)
        near = np.minimum(np.searchsorted(others, ends[steps]), max(len(others) - 1, 0))
        stops = np.union1d(last, steps[others[near] == ends[steps]] if len(steps) else steps)
        cuts, other_cuts = lockstep_cuts(ends, others, stops) if len(stops) else (stops, stops)
        groups, other_groups = np.diff(cuts, prepend=-1), np.diff(other_cuts, prepend=-1)
        # Ids in the order of the groups' text, each with the sign that follows it.
        place = np.argsort(np.concatenate((np.repeat(2 * np.arange(len(cuts)), groups), np.repeat(2 * np.arange(len(cuts)) + 1, other_groups))), kind="stable")
        signs = np.zeros(len(ids[0]), np.int64), np.full(len(ids[1]), 2)
        signs[0][cuts], signs[1][other_cuts] = 1, 3
        signs = np.concatenate(signs)
        written = self.written[(np.concatenate(ids) + self.offsets[signs])[place]]
        link, other_link = group_links(groups, other_groups)
        pairs = ids[0][link] * SIDE + ids[1][other_link]
        tokens = np.concatenate(([0], np.cumsum(sizes.sum(axis=1))))
        group_ends = np.concatenate(([0], np.searchsorted(cuts, np.cumsum(sizes[:, 0]) - 1, side="right")))
        link_ends = np.concatenate(([0], np.cumsum(groups * other_groups)))[group_ends]
        for i, (a, b) in enumerate(sizes.tolist()):
            if not a:
                yield 0, 0, 0, 0, "", b"", b""
                continue
            text = "".join(written[tokens[i] : tokens[i + 1]])[:-1]
            own, times = np.unique(pairs[link_ends[i] : link_ends[i + 1]].astype(np.uint32), return_counts=True)
            yield (
                a, b, int(group_ends[i + 1] - group_ends[i]), int(link_ends[i + 1] - link_ends[i]),
                hashlib.sha256(text.encode()).hexdigest(), own.tobytes(), times.astype(np.uint32).tobytes(),
            )


def _slices(texts: list[str]) -> Iterator[slice]:
    """Slices of about ``SLICE`` code points."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if texts:
        yield slice(first, len(texts))


def _aligned(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    schema = StructType(
        [
            StructField("row", LongType()), docs.schema["id"], *[StructField(n, LongType()) for n in counts],
            StructField("groups_sha256", StringType()), StructField("pairs", BinaryType()), StructField("times", BinaryType()),
        ]
    )
    models = docs.sparkSession.sparkContext.broadcast([Path(p).read_bytes() for p in (byte_path, piece_path)])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = Aligner(*models.value)
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            for part in _slices(texts):
                columns = zip(*aligner.align(texts[part]))
                own = batch.slice(part.start, part.stop - part.start)
                arrays = [own.column("row"), own.column("id")]
                arrays += [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.string()] + [pa.binary()] * 2)]
                yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return docs.mapInArrow(align, schema)


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each pair: (``pair``, ``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate([np.zeros(0, np.uint32), *waiting]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

        for batch in batches:
            waiting.append(np.frombuffer(b"".join(batch.column("pairs").to_pylist()), np.uint32))
            size += len(waiting[-1])
            # A few ten million pairs are merged at a time, so memory stays bounded.
            if size > 1 << 24:
                yield counted()
                waiting, size = [], 0
        yield counted()

    return aligned.select("pairs").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def _sent_from(counts: DataFrame, most: int) -> int:
    """The lowest power of two such that at most ``most`` pairs have that count or more."""
    power = F.floor(F.log2("n")).cast("int").alias("power")
    sizes = dict(counts.groupBy(power).agg(F.count(F.lit(1))).collect())
    total, least = 0, max(sizes, default=0) + 1
    for p in sorted(sizes, reverse=True):
        total += sizes[p]
        if total > most:
            break
        least = p
    return 2**least


def align_documents(
    docs: DataFrame, byte_path: str, piece_path: str, text: str = "text", id_col: str = "doc_id", most_sent: int = MOST_SENT
) -> DataFrame:
    """Align a byte-level BPE (A) and a piece tokenizer (B) over every document row.

    Returns the id, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``groups_sha256`` (of the groups' ids, ``a1,a2|b1;a3|b2``), ``n_best``
    (links whose pair is in as many documents as any pair of its A id) and
    ``count_sum`` (over links, in how many documents the pair is). Null and
    empty texts, and those that a tokenizer changes, have no tokens: zeros and
    an empty digest. Repeated rows count as documents of their own; an empty
    table gives no rows.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text).alias("text"))
    aligned = Kept(_aligned(rows, byte_path, piece_path), "aligned").rows
    counts = Kept(_pair_counts(aligned), "pairs").rows
    # One number for each id of the first vocabulary.
    most = counts.groupBy(F.floor(F.col("pair") / SIDE).alias("a")).agg(F.max("n").alias("n")).toPandas()
    best = np.zeros(SIDE, np.int64)
    best[most["a"].to_numpy(np.int64)] = most["n"]
    least = _sent_from(counts, most_sent)
    frequent = counts.where(F.col("n") >= least).toPandas().sort_values("pair")
    sc = docs.sparkSession.sparkContext
    sent = sc.broadcast((frequent["pair"].to_numpy(np.uint32), frequent["n"].to_numpy(np.int64)))
    highest = sc.broadcast(best)

    def looked_up(pairs: bytes, times: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs, their times and their counts, 0 for those not sent."""
        own, known, n = np.frombuffer(pairs, np.uint32), *sent.value
        at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
        found = np.where(known[at] == own, n[at], 0) if len(known) else np.zeros(len(own), np.int64)
        return own, np.frombuffer(times, np.uint32).astype(np.int64), found

    @F.pandas_udf(StructType([StructField("best", LongType()), StructField("sum", LongType())]))
    def frequent_links(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        out = []
        for p, t in zip(pairs, times):
            own, often, n = looked_up(p, t)
            out.append((int(often[(n > 0) & (n == highest.value[own >> np.uint32(16)])].sum()), int((often * n).sum())))
        return pd.DataFrame(out, columns=["best", "sum"])

    def rare_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [looked_up(p, t) for p, t in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist())]
            rare = [x[2] == 0 for x in found]
            row = np.repeat(batch.column("row").to_numpy(), [r.sum() for r in rare])
            pair, often = (np.concatenate([np.zeros(0, np.int64), *[x[i][r] for x, r in zip(found, rare)]]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(pair.astype(np.int64)), pa.array(often)], ["row", "pair", "times"])

    rest = aligned.select("row", "pairs", "times").mapInArrow(rare_links, "row bigint, pair bigint, times bigint")
    joined = rest.join(counts.where(F.col("n") < least), "pair")
    highest_of = F.broadcast(docs.sparkSession.createDataFrame(most.astype("int64"), "a bigint, top bigint"))
    rare = joined.withColumn("a", F.floor(F.col("pair") / SIDE)).join(highest_of, "a").groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("best"),
        F.sum(F.col("times") * F.col("n")).alias("sum"),
    )
    out = aligned.withColumn("f", frequent_links("pairs", "times")).drop("pairs", "times").join(rare, "row", "left")
    return out.select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        (F.col("f.best") + F.coalesce("best", F.lit(0))).alias("n_best"),
        (F.col("f.sum") + F.coalesce("sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
