"""Near-duplicate documents by BagMinHash over their word runs, repeats counted.

Every five-word run of a text is an element whose weight is how often it
occurs. Each element owns a Poisson process over time and weight; a text takes
the points below its element's weight, and each signature entry is the time of
its first point. Two texts agree in an entry with the probability of their
weighted Jaccard similarity. Weights are cut into steps of 1, 1, 2, 4, ..., so a
run that occurs a thousand times costs ten processes, not a thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from marketlens.llm import linking
from marketlens.llm.kept import Kept
from marketlens.llm.membership import key_filter, passes
from marketlens.llm.words import mix, numbered, parts, shingles, slices

RUN = 5
LEAST_SIMILARITY = 0.8
# Texts of similarity 0.8 share a band of 5 entries with probability 0.33, one of 24 bands with 0.9999.
BANDS, ROWS = 24, 5

_NEXT = np.uint64(0x9E3779B97F4A7C15)
_SIDE = np.uint64(0xD1342543DE82EF95)


def _processes(elements: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed, rate and covered share of each weight step that a text's elements reach."""
    values, weights = np.unique(elements, return_counts=True)
    seeds, rates, shares = [values], [np.ones(len(values))], [np.ones(len(values))]
    low, step = 1, 1
    while len(values := values[keep := weights > low]):
        weights = weights[keep]
        seeds.append(mix(values + _SIDE * np.full(1, low, np.uint64)))
        rates.append(np.full(len(values), float(step)))
        shares.append(np.minimum(1.0, (weights - low) / step))
        low, step = low + step, low + step
    return np.concatenate(seeds), np.concatenate(rates), np.concatenate(shares)


def bag_minhash(elements: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The signature of a multiset of hashes: first arrival times, infinite without elements."""
    first = np.full(size, np.inf)
    if not len(elements):
        return first
    state, rate, share = _processes(elements)
    time = np.zeros(len(state))
    partial = bool((share < 1).any())
    while len(state):
        state = mix(state + _NEXT)
        time = time - np.log1p(-(state >> np.uint64(11)).astype(np.float64) / (1 << 53)) / rate
        side = mix(state ^ _SIDE)
        entry = ((side & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)
        if partial:
            inside = (side >> np.uint64(32)).astype(np.float64) / (1 << 32) < share
            np.minimum.at(first, entry[inside].astype(np.int64), time[inside])
        else:
            np.minimum.at(first, entry.astype(np.int64), time)
        # A process is done once its time has passed every entry.
        going = time < first.max()
        state, rate, time = state[going], rate[going], time[going]
        if partial:
            share = share[going]
    return first


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a signature."""
    parts = mix(signature.view(np.uint64).reshape(BANDS, ROWS) + np.arange(1, ROWS + 1, dtype=np.uint64) * _SIDE)
    return mix(parts.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _bands(elements: np.ndarray) -> np.ndarray:
    return band_keys(bag_minhash(elements)) if len(elements) else np.zeros(0, np.int64)


@F.arrow_udf(ArrayType(LongType()))
def bands_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in slices(batches):
        yield pa.array([_bands(shingles(x, RUN)) for x in texts], pa.list_(pa.int64()))


def near_duplicate_classes(
    docs: DataFrame, text: str = "text", id_col: str = "doc_id", least: float = LEAST_SIMILARITY
) -> DataFrame:
    """The class of near copies of every document row.

    Returns the id, ``class_id`` (the lowest id in the class), ``class_size``,
    ``is_first`` (true for one row of each class) and ``similarity``: the
    greatest one found to another row, 1 for a text that stands more than
    once, null for a row that is alone. Equal texts are one class whatever
    their length; texts that differ are linked when the multisets of their
    five-word runs have a Jaccard similarity of ``least`` or more. Null texts
    count as empty; repeated rows are members of their own; an empty table
    gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # Two hashes tell texts apart, also among many billions of them.
    hashes = [F.xxhash64(body).alias("h"), F.xxhash64(F.lit(1), body).alias("g")]
    rows = Kept(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), *hashes, bands_of(body).alias("bands")
        ),
        "signatures",
    ).rows
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("first")
    # Copies shrink to one text before any bucket is formed; its first row's number stands for it.
    texts = Kept(rows.groupBy("h", "g").agg(F.min("row").alias("unit"), F.count(F.lit(1)).alias("copies"), first), "texts").rows
    one_each = rows.select(F.col("row").alias("unit"), "bands").join(texts.select("unit"), "unit")
    keys = one_each.select("unit", F.explode("bands").alias("bucket")).distinct()

    def contents(units: DataFrame) -> DataFrame:
        wanted = Kept(texts.select("h", "g", "unit").join(units, "unit"), "wanted").rows
        chosen = docs.sparkSession.sparkContext.broadcast(key_filter(wanted, "h"))

        def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts(batches):
                part = part.filter(pa.array(passes(chosen.value, part.column("h").to_numpy())))
                found = [numbered(shingles(x, RUN)).tobytes() for x in part.column("body").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(found, pa.binary())], ["h", "g", "items"])

        found = docs.select(*hashes, body.alias("body")).mapInArrow(items, "h bigint, g bigint, items binary")
        found = found.groupBy("h", "g").agg(F.first("items").alias("items"))
        return found.join(wanted, ["h", "g"]).select("unit", "items")

    pairs = Kept(linking.verified_pairs(linking.shared_buckets(keys), contents, least), "pairs").rows
    ends = pairs.select("unit", "similarity").unionByName(pairs.select(F.col("centre").alias("unit"), "similarity"))
    nearest = ends.groupBy("unit").agg(F.max("similarity").alias("nearest"))
    linked = linking.components(pairs).join(nearest, "unit")
    texts = texts.join(linked, "unit", "left").withColumn("class", F.coalesce("label", "unit"))
    classes = texts.groupBy("class").agg(F.sum("copies").alias("class_size"), F.min("first").alias("lead"))
    known = linking.join_anew(texts, classes, "class")
    return linking.join_anew(rows.select("row", "id", "h", "g"), known, "h", "g").select(
        F.col("id").alias(id_col), F.col("lead.id").alias("class_id"), "class_size",
        (F.col("row") == F.col("lead.row")).alias("is_first"),
        F.when(F.col("copies") > 1, 1.0).otherwise(F.col("nearest")).alias("similarity"),
    )
