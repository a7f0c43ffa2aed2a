"""From colliding buckets to classes of similar items: choose pairs, verify them, join links to components.

Each member of a bucket is first compared with the bucket's most central
member, the one that shares the most buckets. That joins large groups of copies
at one comparison per member.

Members that this leaves apart may still be similar to each other. They are
found by a prefix filter: the items of each member are put in one order, rare
ones first, and two similar members must then share one of their first few
items. Where these belong to the common part of a family, bitmaps of the items
tell most pairs apart: each differing item changes one bit at most. Both are
exact bounds, so no similar pair is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from marketlens.llm.kept import Kept
from marketlens.llm.membership import key_filter, passes

# Items that more units than this have are common; they come last in the prefix filter.
COMMON = 16
BITMAP_WORDS = 4


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets given as arrays without repeats."""
    both = np.sort(np.concatenate((a, b)))
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    union = len(both) - shared
    return shared / union if union else 1.0


@F.arrow_udf(DoubleType())
def similarity(items: pa.Array, others: pa.Array) -> pa.Array:
    """Exact Jaccard similarity of two columns of sets."""
    pairs = ((np.frombuffer(x.as_buffer(), np.uint64) for x in pair) for pair in zip(items, others))
    return pa.array([overlap(*pair) for pair in pairs], pa.float64())


def leading_items(items: np.ndarray, common: np.ndarray, least: float) -> np.ndarray:
    """The items of which a set of similarity ``least`` must have one among its own leading ones.

    Items outside the ``common`` filter come first.
    """
    known = passes(common, items)
    return np.concatenate((items[~known], items[known]))[: len(items) - math.ceil(least * len(items) - 1e-9) + 1]


def parity_bits(items: np.ndarray) -> np.ndarray:
    """A bitmap in which every item flips one bit; two sets differ in at least as many items as bits."""
    bits = np.bincount((items >> np.uint64(40)).astype(np.int64) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _both(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs (``unit``, ``centre``) with the ``items`` of the one and the ``other`` items."""
    others = items.select(F.col("unit").alias("centre"), F.col("items").alias("other"))
    return pairs.join(items, "unit").join(others, "centre")


def _judged(pairs: DataFrame, items: DataFrame) -> Kept:
    """Add the similarity of each pair."""
    return Kept(_both(pairs, items).select(*pairs.columns, similarity("items", "other").alias("similarity")), "judged")


def _common_items(items: DataFrame) -> np.ndarray:
    """A filter of the items that more than ``COMMON`` units have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column("items").to_pylist()), np.int64)
            values, times = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(times)], ["item", "times"])

    counted = items.select("items").mapInArrow(count, "item bigint, times bigint").groupBy("item").agg(F.sum("times").alias("n"))
    found = Kept(counted.where(F.col("n") > COMMON).select("item"), "common")
    common = key_filter(found.rows, "item")
    found.remove()
    return common


def _undecided(members: DataFrame, items: DataFrame, least: float) -> DataFrame:
    """The pairs that share a centre, stand in different groups and may be similar.

    ``members`` has ``centre``, ``unit`` and ``group``, the component so far.
    """
    groups = members.groupBy("centre").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    mixed = Kept(members.join(groups.where("low < high").select("centre"), "centre"), "mixed").rows
    items = items.join(mixed.select("unit").distinct(), "unit")
    common = items.sparkSession.sparkContext.broadcast(_common_items(items))
    words = [f"w{i}" for i in range(BITMAP_WORDS)]

    @F.pandas_udf(StructType([StructField("first", ArrayType(LongType())), *[StructField(w, LongType()) for w in words]]))
    def outline(items: pd.Series) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in items]
        first = pd.Series([leading_items(x, common.value, least).view(np.int64) for x in sets], dtype=object)
        bits = np.array([parity_bits(x) for x in sets]).reshape(-1, BITMAP_WORDS)
        return pd.DataFrame({"first": first} | {w: bits[:, i] for i, w in enumerate(words)})

    size = (F.length("items") / 8).cast("int").alias("n")
    # Were it deterministic, Spark would run it a second time to filter rows before the explode.
    outlines = items.select("unit", size, outline.asNondeterministic()("items").alias("o")).select("unit", "n", "o.*")
    spread = mixed.join(outlines, "unit").select(
        "centre", "unit", "group", "n", *words, F.posexplode("first").alias("at", "item")
    )
    spread = Kept(spread, "leading").rows
    # Two sets of sizes n and m are similar from an overlap of need * (n + m) on; of the items
    # before the first shared one, neither set may have more than that leaves over.
    need = least / (1 + least)
    shorter = spread.where(F.col("at") <= F.col("n") - F.ceil(2 * need * F.col("n") - 1e-9))
    longer = spread.select("centre", "item", *[F.col(c).alias(f"other_{c}") for c in ("unit", "group", "n", "at", *words)])
    both = F.col("n") + F.col("other_n")
    overlap_needed = F.ceil(need * both - 1e-9)
    differing = sum((F.bit_count(F.col(w).bitwiseXOR(F.col(f"other_{w}"))) for w in words), F.lit(0))
    possible = (
        (F.col("group") != F.col("other_group"))
        & ((F.col("n") < F.col("other_n")) | ((F.col("n") == F.col("other_n")) & (F.col("unit") < F.col("other_unit"))))
        & (F.col("at") <= F.col("n") - overlap_needed)
        & (F.col("other_at") <= F.col("other_n") - overlap_needed)
        & (differing <= both - 2 * overlap_needed)
    )
    same = (shorter["centre"] == longer["centre"]) & (shorter["item"] == longer["item"])
    pairs = shorter.join(longer, same & possible)
    return pairs.select("unit", F.col("other_unit").alias("centre")).distinct()


def shared_buckets(keys: DataFrame) -> DataFrame:
    """Of (``bucket``, ``unit``) rows, those whose bucket holds several units."""
    sizes = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return keys.join(sizes, "bucket")


def verified_pairs(shared: DataFrame, contents: Callable[[DataFrame], DataFrame], least: float) -> DataFrame:
    """Pairs (``unit``, ``centre``, ``similarity``) that join all similar units of each bucket.

    ``shared`` has ``bucket``, ``unit`` and the bucket's ``size``;
    ``contents`` takes the distinct units and returns ``unit`` and ``items``
    (sorted 64-bit hashes as bytes). Pairs have a Jaccard similarity of
    ``least`` or more over those items. Two similar units of a bucket are in one
    component of the pairs, though not always paired themselves.
    """
    shared = Kept(shared, "buckets")
    weights = shared.rows.groupBy("unit").agg(F.sum("size").alias("weight"))
    items = Kept(contents(weights.select("unit")), "items")
    ranked = shared.rows.select("bucket", "unit").join(weights, "unit")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("weight", "unit"))["unit"].alias("centre"))
    placed = shared.rows.join(centres, "bucket").where("unit <> centre")
    # A bucket of two has no pair but the one with its centre.
    placed = placed.groupBy("unit", "centre").agg(F.max(F.col("size") > 2).alias("crowd"))
    judged = _judged(placed, items.rows)
    shared.remove()
    found = judged.rows.where(F.col("similarity") >= least).select("unit", "centre", "similarity")
    labels = components(found)
    members = judged.rows.where("crowd").join(labels, "unit", "left").select(
        "centre", "unit", F.coalesce("label", "unit").alias("group")
    )
    more = _judged(_undecided(members, items.rows, least), items.rows)
    items.remove()
    return found.unionByName(more.rows.where(F.col("similarity") >= least))


def verified_links(shared: DataFrame, contents: Callable[[DataFrame], DataFrame], least: float) -> DataFrame:
    """The pairs of ``verified_pairs`` as links (``unit``, ``centre``)."""
    return verified_pairs(shared, contents, least).select("unit", "centre")


def components(links: DataFrame) -> DataFrame:
    """The lowest unit of each linked unit's component, as (``unit``, ``label``).

    Labels fall to the lowest among neighbours and then jump to their own
    label's label, so the rounds grow with the logarithm of a chain's length.
    """
    back = links.select(F.col("centre").alias("unit"), F.col("unit").alias("centre"))
    edges = Kept(links.select("unit", "centre").unionByName(back).distinct(), "edges")
    nearest = edges.rows.groupBy("unit").agg(F.min("centre").alias("near"))
    labels = Kept(nearest.select("unit", F.least("unit", "near").alias("label"), F.lit(True).alias("fell")), "labels")
    while not labels.rows.where("fell").isEmpty():
        now = labels.rows.select("unit", "label")
        there = now.select(F.col("unit").alias("centre"), F.col("label").alias("there"))
        near = edges.rows.join(there, "centre").groupBy("unit").agg(F.min("there").alias("near"))
        lower = now.join(near, "unit").select("unit", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        up = now.select(F.col("unit").alias("label"), F.col("label").alias("up"))
        fallen = lower.join(up, "label").select("unit", "old", F.least("label", "up").alias("label"))
        before, labels = labels, Kept(fallen.select("unit", "label", (F.col("label") < F.col("old")).alias("fell")), "labels")
        before.remove()
    edges.remove()
    return labels.rows.select("unit", "label")


def join_anew(members: DataFrame, classes: DataFrame, *on: str) -> DataFrame:
    """Join each member to its one row of ``classes`` by whole-number columns.

    ``classes`` comes out of a grouping by these, and a join that reused this
    layout would hold a hot class in one task. By keys of its own both sides
    are dealt anew, so adaptive execution can split the hot class.
    """
    keys = [f"_{c}" for c in on]
    for key, c in zip(keys, on):
        members, classes = (x.withColumn(key, F.bitwise_not(F.col(c))) for x in (members, classes))
    return members.join(classes.drop(*on), keys).drop(*keys)
