"""Passages that repeat across documents: paragraph MinHash banding, then extension word by word.

Texts are cut into short paragraphs where the words themselves say so, at line
and sentence ends first, thus alike in every text that holds a passage.
Paragraphs that share a band of MinHash values are compared exactly, and equal
or similar ones form a class. Every occurrence but the first of its class is
compared with the first one word by word, beyond both ends of the paragraph, so
that a passage is found to its true ends wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from marketlens.llm import linking
from marketlens.llm.kept import Kept
from marketlens.llm.membership import key_filter, may_be_among, passes
from marketlens.llm.words import byte_set, mix, slices, text_bytes, windows, word_hashes, word_spans

LEAST_WORDS = 16
RUN = 5
# A paragraph ends where no better end stands within this many words before and after.
REACH = 5
# Where the words repeat in a cycle no end is better than others; a paragraph longer than this is cut evenly.
LONGEST = 40
# Paragraphs of similarity 0.8 share one of 3 least values with a probability of 0.992.
BANDS = 3
LEAST_SIMILARITY = 0.8
# Words by which a passage is followed beyond a paragraph, more than most paragraphs have. They are counted
# from a few words inside it, as similar paragraphs may differ at their ends.
INSIDE = 4
BESIDE = 24 + INSIDE
# One word may be changed, added or left out if this many words are alike after it.
ALIKE_AGAIN = 5
# Texts whose paragraphs a task holds at once.
TEXTS_AT_ONCE = 500

_ENDS = byte_set(b".!?")
_SEEDS = mix(np.arange(101, 101 + BANDS, dtype=np.uint64))
_BORDER = np.uint64(1 << 63)


class Paragraphs:
    """The paragraphs of one text: word bounds, content hash, band keys and the words beside them."""

    def __init__(self, text: str | None):
        self.raw = text_bytes(text)
        self.starts, self.ends = word_spans(self.raw)
        self.words = word_hashes(self.raw, self.starts, self.ends)
        self.runs = windows(self.words, RUN)
        bounds = np.concatenate(([0], self._cuts(), [len(self.words)]))
        long = np.flatnonzero(np.diff(bounds) > LONGEST)
        more = [np.arange(bounds[i] + LEAST_WORDS, bounds[i + 1], LEAST_WORDS) for i in long]
        bounds = np.sort(np.concatenate((bounds, *more)))
        whole = np.diff(bounds) >= RUN
        self.first, self.last = bounds[:-1][whole], bounds[1:][whole]
        self.keys = np.zeros((0, BANDS), np.int64)
        if len(self.first):
            # Runs are well-mixed hashes, so a product is enough to order them anew.
            least = np.stack([self._over_runs(np.minimum, (self.runs ^ s) * (s | np.uint64(1))) for s in _SEEDS], axis=1)
            self.keys = mix(least + _SEEDS).view(np.int64)

    def _cuts(self) -> np.ndarray:
        """Word numbers before which a new paragraph begins: at line ends first, then at sentence ends, then anywhere."""
        if len(self.words) < 2:
            return np.zeros(0, np.int64)
        lines = np.cumsum(self.raw == 10)
        last = self.ends[:-1] - 1
        new_line, stop = lines[self.starts[1:]] != lines[last], _ENDS[self.raw[last]]
        rank = mix(self.words[:-1] + (self.words[1:] << np.uint64(1))) >> np.uint64(2)
        rank |= np.where(new_line, np.uint64(0), np.where(stop, _BORDER >> np.uint64(1), _BORDER))
        lowest = np.ones(len(rank), dtype=bool)
        for i in range(1, min(REACH + 1, len(rank))):
            before, after = rank[:-i], rank[i:]
            lowest[i:] &= after < before
            lowest[:-i] &= before <= after
        return np.flatnonzero(lowest) + 1

    def _over_runs(self, function: np.ufunc, runs: np.ndarray) -> np.ndarray:
        """Reduce the runs that lie inside each paragraph."""
        slices = np.stack((self.first, self.last - RUN + 1), axis=1).ravel()
        slices = slices[:-1] if slices[-1] >= len(runs) else slices
        return function.reduceat(runs, slices)[::2]

    def units(self) -> np.ndarray:
        """A hash of the words of each paragraph in their order."""
        begun = np.zeros(len(self.runs), np.int64)
        begun[self.first] = self.first
        place = np.arange(len(self.runs)) - np.maximum.accumulate(begun)
        return mix(self._over_runs(np.add, mix(self.runs + place.astype(np.uint64))))

    def items(self, i: int) -> bytes:
        """Short hashes of the paragraph's runs."""
        return (self.runs[self.first[i] : self.last[i] - RUN + 1] >> np.uint64(32)).astype(np.uint32).tobytes()

    def points(self) -> tuple[np.ndarray, np.ndarray]:
        """First and one-past-last code point of every word."""
        points = np.cumsum((self.raw & 0xC0) != 0x80)
        return points[self.starts] - 1, points[self.ends - 1]

    def beside(self, chosen: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """The words around both ends of the chosen paragraphs, inner ones first: short hashes, then widths in code points."""
        start, end = self.points()
        short = (self.words >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        steps = np.arange(BESIDE)
        back, on = self.first[chosen, None] + INSIDE - 1 - steps, self.last[chosen, None] - INSIDE + steps
        return (
            _packed(short, np.diff(start, append=0), back, back >= 0),
            _packed(short, np.diff(end, prepend=0), on, on < len(short)),
        )


def _packed(short: np.ndarray, widths: np.ndarray, at: np.ndarray, real: np.ndarray) -> list[bytes]:
    at = np.where(real, at, 0)
    # Nothing is followed beyond a word or gap too wide for a byte.
    real = np.logical_and.accumulate(real & (widths[at] < 256), axis=1)
    words, wide = np.where(real, short[at], 0).astype(np.uint16), np.where(real, widths[at], 0).astype(np.uint8)
    return [a.tobytes() + b.tobytes() for a, b in zip(words, wide)]


def _unpacked(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The words and the distances to their far ends, one row per value."""
    rows = np.frombuffer(b"".join(column), np.uint8).reshape(-1, 3 * BESIDE)
    far = np.cumsum(rows[:, 2 * BESIDE :], axis=1, dtype=np.int32)
    return np.ascontiguousarray(rows[:, : 2 * BESIDE]).view(np.uint16), np.pad(far, ((0, 0), (1, 0)))


def _alike(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many words from the first on are equal in each row."""
    differ = (words != others) | (words == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), words.shape[1])


def common_words(words: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far each row of words, and of others, belongs to one passage; one word may differ on the way."""
    same = _alike(words, others)
    best, best_other = same.copy(), same.copy()
    steps = np.arange(words.shape[1])
    for skip, skip_other in ((1, 1), (1, 0), (0, 1)):
        at, at_other = same[:, None] + skip + steps, same[:, None] + skip_other + steps
        a, b = (
            np.where(i < x.shape[1], np.take_along_axis(x, np.minimum(i, x.shape[1] - 1), axis=1), 0)
            for x, i in ((words, at), (others, at_other))
        )
        again = _alike(a, b)
        better = (again >= ALIKE_AGAIN) & (same + skip + again > best)
        best = np.where(better, same + skip + again, best)
        best_other = np.where(better, same + skip_other + again, best_other)
    return best, best_other


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each band key of each batch with how often it occurs there."""
    for batch in batches:
        keys = [np.zeros(0, np.int64), *[Paragraphs(x).keys.ravel() for texts in slices([batch.column("text")]) for x in texts]]
        found, times = np.unique(np.concatenate(keys), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["bucket", "times"])


_PLACE = ["from_word", "to_word", "start", "end"]


def _shared_paragraphs(docs: DataFrame, wanted) -> DataFrame:
    """The paragraphs one of whose band keys is ``wanted``; ``docs`` has ``row``, ``id`` and ``text``."""
    schema = StructType(
        [
            StructField("row", LongType()),
            docs.schema["id"],
            *[StructField(n, IntegerType()) for n in _PLACE],
            StructField("unit", LongType()),
            StructField("bands", ArrayType(LongType())),
            *[StructField(n, BinaryType()) for n in ("items", "before", "after")],
        ]
    )

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(i, TEXTS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, TEXTS_AT_ONCE))
        for batch in parts:
            at, places, lists = [], [np.zeros((5, 0), np.int64)], [[], [], [], []]
            for n, text in enumerate(batch.column("text").to_pylist()):
                p = Paragraphs(text)
                hit = np.flatnonzero(passes(wanted.value, p.keys.ravel()).reshape(-1, BANDS).any(axis=1))
                if not len(hit):
                    continue
                start, end = p.points()
                first, last = p.first[hit], p.last[hit]
                at += [n] * len(hit)
                places.append(np.stack((first, last, start[first], end[last - 1], p.units()[hit].view(np.int64))))
                for own, new in zip(lists, (list(p.keys[hit]), [p.items(i) for i in hit], *p.beside(hit))):
                    own += new
            at, columns = pa.array(at, pa.int32()), np.concatenate(places, axis=1)
            arrays = [batch.column("row").take(at), batch.column("id").take(at)]
            arrays += [pa.array(x.astype(np.int32)) for x in columns[:4]] + [pa.array(columns[4])]
            arrays += [pa.array(lists[0], pa.list_(pa.int64())), *[pa.array(x, pa.binary()) for x in lists[1:]]]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return docs.select("row", "id", "text").mapInArrow(found, schema)


@F.pandas_udf(BinaryType())
def _as_set(runs: pd.Series) -> pd.Series:
    """Sorted 64-bit hashes without repeats."""
    return pd.Series([np.unique(mix(np.frombuffer(x, np.uint32).astype(np.uint64))).tobytes() for x in runs], dtype=object)


def _classes(paragraphs: DataFrame) -> DataFrame:
    """The class of each distinct paragraph that is similar to another one, as (``unit``, ``label``)."""
    keys = paragraphs.select("unit", F.explode("bands").alias("bucket")).distinct()

    def contents(units: DataFrame) -> DataFrame:
        found = paragraphs.groupBy("unit").agg(F.first("items").alias("items")).join(units, "unit")
        return found.select("unit", _as_set("items").alias("items"))

    return linking.components(linking.verified_links(linking.shared_buckets(keys), contents, LEAST_SIMILARITY))


_FOLLOWED = ["back", "back_points", "on", "on_points", "own_back", "own_back_points", "own_on", "own_on_points"]


@F.pandas_udf(StructType([StructField(n, IntegerType()) for n in _FOLLOWED]))
def _followed(before: pd.Series, after: pd.Series, first_before: pd.Series, first_after: pd.Series) -> pd.DataFrame:
    """Words and code points by which a copy (first four) and the first occurrence go on beyond the paragraph.

    Fewer than none where the paragraphs differ at an end.
    """
    out = []
    for own, other in ((before, first_before), (after, first_after)):
        (words, far), (others, other_far) = _unpacked(own), _unpacked(other)
        mine, its = common_words(words, others)
        each = np.arange(len(mine))
        points, other_points = far[each, mine] - far[:, INSIDE], other_far[each, its] - other_far[:, INSIDE]
        out.append((mine - INSIDE, points, its - INSIDE, other_points))
    back, on = out
    return pd.DataFrame(dict(zip(_FOLLOWED, (*back[:2], *on[:2], *back[2:], *on[2:]))))


def _repeated(paragraphs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each paragraph content (``unit``) that stands more than once, its ``class`` and the class's ``first`` occurrence.

    The words around a paragraph are read for first occurrences only.
    """
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row", *_PLACE)
    classed = paragraphs.select("unit", place.alias("place")).join(labels, "unit", "left")
    classes = classed.groupBy(F.coalesce("label", "unit").alias("class")).agg(
        F.count(F.lit(1)).alias("n"), F.min("place").alias("first")
    )
    stands = F.xxhash64("row", "from_word")
    classes = Kept(classes.where("n > 1").select("class", "first.*").withColumn("stands", stands), "classes")
    words = paragraphs.select("row", "from_word", "before", "after").where(may_be_among(classes.rows, "stands", stands))
    firsts = classes.rows.join(words, ["row", "from_word"]).select(
        "class", F.struct("id", "row", *_PLACE, "before", "after").alias("first")
    )
    units = labels.select(F.col("label").alias("class"), "unit")
    return firsts.join(units, "class", "left").select(F.coalesce("unit", "class").alias("unit"), "class", "first")


def _occurrences(paragraphs: Kept, labels: DataFrame) -> DataFrame:
    """Where each repeated class stands, to the true ends, and whether an earlier occurrence makes it a removal."""
    repeated = Kept(_repeated(paragraphs.rows, labels), "repeated").rows
    classes = repeated.where(F.col("unit") == F.col("class")).select("class", F.col("first").dropFields("before", "after").alias("first"))
    copies = linking.join_anew(paragraphs.rows.drop("bands", "items"), repeated, "unit").where(
        (F.col("row") != F.col("first.row")) | (F.col("from_word") != F.col("first.from_word"))
    )
    follow = _followed("before", "after", "first.before", "first.after")
    copies = Kept(
        copies.select("row", "id", *_PLACE, "class", F.struct("first.row", "first.to_word", "first.end").alias("first"),
                      follow.alias("f")), "copies").rows
    paragraphs.remove()
    # A copy never reaches back into its own first occurrence.
    free = F.when(F.col("row") == F.col("first.row"), F.greatest(F.lit(0), F.col("from_word") - F.col("first.to_word")))
    inside = F.coalesce(F.col("f.back") > free, F.lit(False))
    removals = copies.select(
        "row", "id",
        F.when(inside, F.greatest("from_word", "first.to_word")).otherwise(F.col("from_word") - F.col("f.back")).alias("from_word"),
        (F.col("to_word") + F.col("f.on")).alias("to_word"),
        F.when(inside, F.greatest("start", "first.end")).otherwise(F.col("start") - F.col("f.back_points")).alias("start"),
        (F.col("end") + F.col("f.on_points")).alias("end"),
        "class", F.lit(True).alias("removed"),
    )
    furthest = copies.groupBy("class").agg(
        *[F.max(f"f.own_{x}").alias(x) for x in ("back", "back_points", "on", "on_points")]
    )
    firsts = classes.join(furthest, "class").select(
        "first.row", "first.id",
        (F.col("first.from_word") - F.col("back")).alias("from_word"), (F.col("first.to_word") + F.col("on")).alias("to_word"),
        (F.col("first.start") - F.col("back_points")).alias("start"), (F.col("first.end") + F.col("on_points")).alias("end"),
        "class", F.lit(False).alias("removed"),
    )
    return removals.unionByName(firsts)


def repeated_spans(docs: DataFrame, text: str, id_col: str, row: str | None = None) -> DataFrame:
    """Stretches of text that stand more than once in the corpus.

    One row per stretch of at least ``LEAST_WORDS`` words: the document's id
    (and ``row``, if named), ``start`` and ``end`` in code points, ``n_words``,
    the ``passage_id`` of its beginning, and ``removed``: false where the
    passage stands for the first time by document id. Removals of a document
    never overlap each other, but may overlap a first passage that shares
    words with them. Null and short texts have none; repeated rows count as
    documents of their own; an empty table gives no rows.
    """
    # Only the second pass keeps the numbers, so they need not be the same in the first.
    number = F.col(row) if row else F.monotonically_increasing_id()
    rows = docs.select(number.alias("row"), F.col(id_col).alias("id"), F.col(text).alias("text"))
    counted = rows.select("text").mapInArrow(_key_rows, "bucket bigint, times bigint")
    shared = Kept(counted.groupBy("bucket").agg(F.sum("times").alias("n")).where("n > 1").select("bucket"), "keys")
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(shared.rows, "bucket"))
    shared.remove()
    paragraphs = Kept(_shared_paragraphs(rows, wanted), "paragraphs")
    stretches = _occurrences(paragraphs, _classes(paragraphs.rows))
    along = Window.partitionBy("row", "removed").orderBy("from_word", "to_word", "class")
    before = F.max("to_word").over(along.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("from_word") > before, F.lit(True)).cast("int")
    runs = stretches.withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(along))
    spans = runs.groupBy("row", "removed", "run").agg(
        F.min("id").alias("id"), F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max("to_word") - F.min("from_word")).alias("n_words"),
        F.min(F.struct("from_word", "class"))["class"].alias("passage_id"),
    )
    return spans.where(F.col("n_words") >= LEAST_WORDS).select(
        *([F.col("row").alias(row)] if row else []), F.col("id").alias(id_col),
        "start", "end", "n_words", "passage_id", "removed",
    )


def without_repeats(docs: DataFrame, text: str, id_col: str, row: str) -> DataFrame:
    """Cut every repeated passage but its first out of the texts; rows left without a word go.

    ``row`` names a column of unique numbers. Other columns stay as they are.
    """
    spans = repeated_spans(docs, text, id_col, row).where("removed")
    cuts = spans.groupBy(F.col(row).alias("_row")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    whole = F.col(text)
    begins = F.concat(F.array(F.lit(0)), F.col("_cuts.end"))
    ends = F.concat(F.col("_cuts.start"), F.array(F.length(whole)))
    left = F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(whole, a + 1, b - a)), "")
    joined = docs.join(cuts, F.col(row) == F.col("_row"), "left")
    kept = joined.where(F.col("_cuts").isNull() | left.rlike(r"\S"))
    return kept.withColumn(text, F.when(F.col("_cuts").isNull(), whole).otherwise(left)).drop("_row", "_cuts")
