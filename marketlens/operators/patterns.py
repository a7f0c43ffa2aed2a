"""Frequent itemsets and association rules, over all baskets or separately per group.

Global mining uses Spark's parallel FP-growth. Mining every group with its own
support threshold in one job is done level by level (Apriori): each level
extends the frequent k-itemsets found in a basket by a larger frequent item of
the same basket, counts the candidates per (group, itemset) with a partial
aggregate, and keeps those reaching the group's own minimum count. Every
level is checkpointed, so the plan never grows and a lost executor only
repeats one level. Hot groups need no special care: counting is a
map-side-combined aggregation, and no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


def _min_count(n_baskets, min_support: float):
    """``ceil(min_support * n)`` in double arithmetic, as FP-growth computes it."""
    return F.ceil(F.lit(float(min_support)) * n_baskets.cast("double")).cast("long")


def fit_fpgrowth(baskets: DataFrame, items: str = "items", min_support: float = 0.03,
                 min_confidence: float = 0.3, partitions: int | None = None):
    """Fit FP-growth on ``baskets[items]`` (arrays without repeated items)."""
    fp = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=min_confidence)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    return fp.fit(baskets.select(F.array_distinct(F.col(items)).alias(items)))


def frequent_itemsets(baskets: DataFrame, items: str = "items", min_support: float = 0.03,
                      model=None) -> DataFrame:
    """Itemsets contained in at least ``ceil(min_support * baskets)`` baskets, with counts."""
    model = model or fit_fpgrowth(baskets, items, min_support)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def association_rules(baskets: DataFrame, items: str = "items", min_support: float = 0.03,
                      min_confidence: float = 0.3, model=None) -> DataFrame:
    """Rules ``X => y`` with one consequent: confidence, support and lift."""
    model = model or fit_fpgrowth(baskets, items, min_support, min_confidence)
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.element_at("consequent", 1).alias("consequent"),
        F.col("confidence").cast("double"),
        F.col("support").cast("double"),
        F.col("lift").cast("double"),
    )


def grouped_frequent_itemsets(
    baskets: DataFrame,
    group: str,
    basket_id: str,
    items: str = "items",
    min_support: float = 0.03,
    max_length: int | None = None,
) -> DataFrame:
    """Frequent itemsets mined separately in every group, support relative to the group.

    ``baskets`` has one row per basket: ``group``, ``basket_id`` and an array
    of distinct ``items``. Empty baskets count towards the group size.
    Returns ``(group, items, freq)`` with items sorted.
    """
    baskets = cut_lineage(baskets)
    sized = baskets.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    thresholds = cut_lineage(sized.select(group, _min_count(F.col("_n"), min_support).alias("_min")))

    occ = baskets.select(group, basket_id, F.explode(F.array_distinct(items)).alias("item"))
    counts1 = occ.groupBy(group, "item").agg(F.count(F.lit(1)).alias("freq"))
    f1 = cut_lineage(
        counts1.join(thresholds, group).where(F.col("freq") >= F.col("_min")).select(group, "item", "freq")
    )
    levels = [f1.select(group, F.array("item").alias("items"), "freq")]

    # Each basket keeps only its frequent items, sorted; larger itemsets are
    # built from these alone.
    kept = occ.join(f1.select(group, "item"), [group, "item"], "left_semi")
    fitems = kept.groupBy(group, basket_id).agg(F.array_sort(F.collect_list("item")).alias("_f"))
    current = cut_lineage(
        fitems.select(group, basket_id, "_f", F.posexplode("_f").alias("_pos", "_last")).select(
            group, basket_id, "_f", F.array("_last").alias("items"), "_pos"
        )
    )
    k = 1
    while max_length is None or k < max_length:
        cand = current.select(
            group,
            basket_id,
            "_f",
            "items",
            F.posexplode(F.slice("_f", F.col("_pos") + 2, F.lit(1 << 30))).alias("_off", "_next"),
            "_pos",
        ).select(
            group,
            basket_id,
            "_f",
            F.concat("items", F.array("_next")).alias("items"),
            (F.col("_pos") + F.col("_off") + 1).alias("_pos"),
        )
        counts = cand.groupBy(group, "items").agg(F.count(F.lit(1)).alias("freq"))
        frequent = cut_lineage(
            counts.join(thresholds, group).where(F.col("freq") >= F.col("_min")).select(group, "items", "freq")
        )
        if frequent.isEmpty():
            break
        levels.append(frequent)
        current = cut_lineage(cand.join(frequent.select(group, "items"), [group, "items"], "left_semi"))
        k += 1
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out


def rules_from_itemsets(itemsets: DataFrame, min_confidence: float = 0.3,
                        group: str | None = None) -> DataFrame:
    """Single-consequent rules from a complete table of frequent itemsets.

    For every itemset ``S`` of two or more items and every ``y`` in ``S``,
    ``X = S - {y}`` is itself frequent (downward closure), so its count is
    found by an equi-join on ``(group, X)``.
    """
    keys = [group] if group else []
    multi = itemsets.where(F.size("items") >= 2)
    split = multi.select(*keys, "items", "freq", F.explode("items").alias("consequent")).select(
        *keys,
        F.array_remove("items", F.col("consequent")).alias("antecedent"),
        "consequent",
        F.col("freq").alias("_joint"),
    )
    base = itemsets.select(*keys, F.col("items").alias("antecedent"), F.col("freq").alias("_ante"))
    joined = split.join(base, [*keys, "antecedent"])
    return joined.select(
        *keys,
        "antecedent",
        "consequent",
        (F.col("_joint").cast("double") / F.col("_ante")).alias("confidence"),
    ).where(F.col("confidence") >= F.lit(float(min_confidence)))
