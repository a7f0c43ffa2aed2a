"""Regularised gradient boosting with histogram splits, built from Spark aggregations.

Squared loss: gradient ``g = prediction - label`` and hessian ``h = 1``.
Every feature is cut at up to ``bins - 1`` approximate quantiles. For each
tree level the per-(node, feature, bin) sums of ``g`` and ``h`` are one
partial aggregate over the rows; the best split of every node maximises

    gain = (GL^2 / (HL + lambda) + GR^2 / (HR + lambda) - G^2 / (H + lambda)) / 2 - gamma

and is chosen on that small histogram. A leaf's value is
``-G / (H + lambda)``, scaled by the learning rate. Trees are kept as
(node -> feature, cut) tables and walked level by level inside one
expression, so scoring is a projection. The row state is checkpointed after
every tree, which keeps each tree's plan at most ``depth`` projections deep.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


@dataclass
class BoostedTrees:
    """Fitted model: base score, learning rate and, per tree, its splits and leaf values."""

    base: float
    rate: float
    trees: list[tuple[dict[int, tuple[int, float]], dict[int, float]]] = field(default_factory=list)
    train_loss: list[float] = field(default_factory=list)

    def score(self, df: DataFrame, features: str = "features", out: str = "score") -> DataFrame:
        """Add the model's real-valued output for an ``array<double>`` feature column.

        Each tree is walked with ``aggregate`` over its levels, looking the
        split of the current node up in literal arrays indexed by node id.
        """
        total = F.lit(self.base)
        feats = F.col(features)
        for splits, leaves in self.trees:
            depth = max((_depth(n) for n in splits), default=-1) + 1
            size = 2 ** (depth + 1) - 1
            feat = F.array(*[F.lit(splits[n][0] if n in splits else -1) for n in range(size)])
            cut = F.array(*[F.lit(float(splits[n][1]) if n in splits else 0.0) for n in range(size)])
            vals = F.array(*[F.lit(float(leaves.get(n, 0.0))) for n in range(size)])

            def step(node, _i, feat=feat, cut=cut):
                j = F.element_at(feat, node + 1)
                right = F.when(F.element_at(feats, j + 1) > F.element_at(cut, node + 1), 1).otherwise(0)
                return F.when(j >= 0, node * 2 + 1 + right).otherwise(node)

            leaf = F.aggregate(F.sequence(F.lit(1), F.lit(max(depth, 1))), F.lit(0), lambda acc, i: step(acc, i))
            total = total + F.lit(self.rate) * F.element_at(vals, leaf + 1)
        return df.withColumn(out, total)


def _depth(n: int) -> int:
    d = 0
    while n > 0:
        n = (n - 1) // 2
        d += 1
    return d


def quantile_cuts(df: DataFrame, features: str, n_features: int, bins: int) -> list[list[float]]:
    """Up to ``bins - 1`` distinct approximate-quantile cut points per feature."""
    cols = [F.element_at(features, j + 1).alias(f"_f{j}") for j in range(n_features)]
    wide = df.select(*cols)
    probs = [i / bins for i in range(1, bins)]
    qs = wide.approxQuantile([f"_f{j}" for j in range(n_features)], probs, 0.001)
    return [sorted(set(q)) for q in qs]


def _bin_expr(features: str, cuts: list[list[float]]) -> Column:
    bins = []
    for j, cj in enumerate(cuts):
        x = F.element_at(features, j + 1)
        b = F.lit(0)
        for c in cj:
            b = b + F.when(x > F.lit(c), 1).otherwise(0)
        bins.append(b)
    return F.array(*bins)


def fit_regularized_boosting(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    n_features: int | None = None,
    trees: int = 10,
    depth: int = 5,
    bins: int = 36,
    lam: float = 1.0,
    rate: float = 0.3,
    gamma: float = 0.0,
    min_child_weight: float = 1.0,
    base: float = 0.5,
) -> BoostedTrees:
    """Fit the boosted trees on ``train`` (``features array<double>``, numeric ``label``)."""
    if n_features is None:
        n_features = train.select(F.size(features)).first()[0]
    cuts = quantile_cuts(train, features, n_features, bins)
    state = cut_lineage(
        train.select(F.col(label).cast("double").alias("_y"), _bin_expr(features, cuts).alias("_b"),
                     F.lit(base).alias("_p"))
    )
    model = BoostedTrees(base, rate)
    lam_c = F.lit(lam)
    for _ in range(trees):
        rows = state.withColumn("_node", F.lit(0)).withColumn("_g", F.col("_p") - F.col("_y"))
        splits: dict[int, tuple[int, float]] = {}
        active = [0]
        for _level in range(depth):
            if not active:
                break
            live = rows.where(F.col("_node").isin(active))
            hist = live.select("_node", "_g", F.posexplode("_b").alias("_f", "_bin")).groupBy(
                "_node", "_f", "_bin"
            ).agg(F.sum("_g").alias("G"), F.count(F.lit(1)).cast("double").alias("H"))
            w = Window.partitionBy("_node", "_f").orderBy("_bin")
            tot = Window.partitionBy("_node", "_f")
            cand = hist.select(
                "_node", "_f", "_bin",
                F.sum("G").over(w).alias("GL"), F.sum("H").over(w).alias("HL"),
                F.sum("G").over(tot).alias("Gt"), F.sum("H").over(tot).alias("Ht"),
            ).withColumn("GR", F.col("Gt") - F.col("GL")).withColumn("HR", F.col("Ht") - F.col("HL"))
            gain = (
                F.pow("GL", 2) / (F.col("HL") + lam_c)
                + F.pow("GR", 2) / (F.col("HR") + lam_c)
                - F.pow("Gt", 2) / (F.col("Ht") + lam_c)
            ) / 2.0 - F.lit(gamma)
            cand = cand.withColumn("gain", gain).where(
                (F.col("HL") >= min_child_weight) & (F.col("HR") >= min_child_weight) & (F.col("gain") > 0)
            )
            best_w = Window.partitionBy("_node").orderBy(F.desc("gain"), "_f", "_bin")
            best = cand.withColumn("_r", F.row_number().over(best_w)).where("_r = 1").collect()
            level_splits = {}
            for r in best:
                j, b = int(r["_f"]), int(r["_bin"])
                if b < len(cuts[j]):
                    level_splits[int(r["_node"])] = (j, b)
            if not level_splits:
                break
            node = F.col("_node")
            for n, (j, b) in level_splits.items():
                go = F.when(F.element_at("_b", j + 1) <= F.lit(b), F.lit(2 * n + 1)).otherwise(F.lit(2 * n + 2))
                node = F.when(F.col("_node") == n, go).otherwise(node)
            rows = rows.withColumn("_node", node)
            for n, (j, b) in level_splits.items():
                splits[n] = (j, float(cuts[j][b]))
            active = [c for n in level_splits for c in (2 * n + 1, 2 * n + 2)]
        leaf_rows = rows.groupBy("_node").agg(F.sum("_g").alias("G"), F.count(F.lit(1)).alias("H")).collect()
        leaves = {int(r["_node"]): -float(r["G"]) / (float(r["H"]) + lam) for r in leaf_rows}
        model.trees.append((splits, leaves))
        value = F.lit(0.0)
        for n, v in leaves.items():
            value = F.when(F.col("_node") == n, F.lit(v)).otherwise(value)
        state = cut_lineage(rows.withColumn("_p", F.col("_p") + F.lit(rate) * value).select("_y", "_b", "_p"))
        loss = state.agg(F.avg(F.pow(F.col("_y") - F.col("_p"), 2))).first()[0]
        model.train_loss.append(float(loss))
    return model
