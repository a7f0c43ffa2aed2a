"""Clustering: grouped one-dimensional k-means and Euclidean k-means on vectors.

``grouped_kmeans_1d`` runs Lloyd's algorithm separately in every group, all
groups at once. Points are first reduced to a histogram of distinct values
per group (a partial aggregate, so a hot group costs no more than its number
of distinct values). Each round joins the histogram with one row of centres
per group and recomputes the centres with conditional sums, checkpointing
every few rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import cut_lineage

CHECKPOINT_EVERY = 5


def _assign(v: Column, centres: Sequence[Column]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    dist = [F.abs(v - c) for c in centres]
    expr = None
    for i in range(len(centres) - 1):
        best = dist[i]
        cond = None
        for j in range(i + 1, len(centres)):
            c = best <= dist[j]
            cond = c if cond is None else cond & c
        for j in range(i):
            cond = cond & (dist[i] < dist[j])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    last = len(centres) - 1
    return F.lit(last) if expr is None else expr.otherwise(F.lit(last))


def _starts(lo: Column, hi: Column, k: int) -> list[Column]:
    """Fixed starting centres: min, evenly spaced values, max (for k = 3: (min + max) / 2)."""
    if k == 1:
        return [lo.cast("double")]
    out = [lo if i == 0 else hi if i == k - 1 else lo + (hi - lo) * F.lit(i / (k - 1)) for i in range(k)]
    if k == 3:
        out[1] = (lo + hi) / F.lit(2.0)
    return [c.cast("double") for c in out]


def _moved(hist: DataFrame, names: Sequence[str], *keys: str) -> DataFrame:
    """One round: assign the counted values to the centres beside them and take the means."""
    nearest = hist.withColumn("_a", _assign(F.col("_v"), [F.col(n) for n in names]))
    means = []
    for i, n in enumerate(names):
        hit = F.col("_a") == i
        total = F.sum(F.when(hit, F.col("_v") * F.col("_n")))
        # A centre without points stays.
        means.append(F.coalesce(total / F.sum(F.when(hit, F.col("_n"))), F.first(n)).alias(n))
    return nearest.groupBy(*keys).agg(*means)


def grouped_kmeans_1d(
    points: DataFrame, group: str | None, value: str, k: int = 3, rounds: int = 20
) -> DataFrame:
    """Per group, k-means on ``value`` from fixed starts; returns centres and point counts.

    Starts are ``min``, evenly spaced values, and ``max`` (for k = 3: min,
    (min + max) / 2, max). Each round assigns every point to its nearest
    centre (ties to the lower centre) and moves each centre to the mean of
    its points; a centre without points stays. Returns one row per group:
    ``group, points, c0 .. c{k-1}``. Without a group the centres are a few
    numbers that travel inside the expression, so no key holds all rows.
    """
    keys = [group] if group else []
    names = [f"c{i}" for i in range(k)]
    counted = points.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_v"))
    hist = cut_lineage(counted.agg(F.count(F.lit(1)).alias("_n")))
    starts = [s.alias(n) for s, n in zip(_starts(F.min("_v"), F.max("_v"), k), names)]
    first = hist.groupBy(*keys).agg(F.sum("_n").alias("points"), *starts)
    if not group:
        row = first.first()
        if row["points"] is None:
            return first.limit(0)
        centres = [row[n] for n in names]
        for _ in range(rounds):
            beside = hist.select("*", *[F.lit(c).alias(n) for c, n in zip(centres, names)])
            centres, before = list(_moved(beside, names).first()), centres
            if centres == before:
                break
        schema = f"points bigint, {', '.join(f'{n} double' for n in names)}"
        return points.sparkSession.createDataFrame([(row["points"], *centres)], schema)
    sizes = cut_lineage(first)
    centres = sizes.drop("points")
    for first_round in range(0, rounds, CHECKPOINT_EVERY):
        for _ in range(min(CHECKPOINT_EVERY, rounds - first_round)):
            before, centres = centres, _moved(hist.join(centres, group), names, group)
        old = before.select(group, *[F.col(n).alias(f"_{n}") for n in names])
        moved = F.array(*names) != F.array(*[f"_{n}" for n in names])
        both = cut_lineage(centres.join(old, group).select(group, *names, moved.alias("_moved")))
        centres = both.drop("_moved")
        # Once no centre moves, further rounds change nothing.
        if both.where("_moved").isEmpty():
            break
    return sizes.select(group, "points").join(centres, group)


def hot_thresholds(points: DataFrame, group: str | None, value: str, k: int = 3, rounds: int = 20) -> DataFrame:
    """Per group, the largest final 1-D k-means centre, floored at 0: the 'hot' threshold."""
    centres = grouped_kmeans_1d(points, group, value, k, rounds)
    top = F.greatest(*[F.col(f"c{i}") for i in range(k)])
    gcols = [group] if group else []
    return centres.select(
        *gcols, F.col("points").cast("long"), F.greatest(top, F.lit(0.0)).alias("threshold")
    )


def kmeans_1d_oracle_sql(points_sql: str, rounds: int = 20) -> str:
    """DuckDB SQL computing the same thresholds over ``points_sql`` (columns g, v)."""
    return f"""
WITH RECURSIVE pts AS ({points_sql}),
it(g, r, c0, c1, c2) AS (
  SELECT g, 0, min(v)::DOUBLE, ((min(v) + max(v)) / 2)::DOUBLE, max(v)::DOUBLE FROM pts GROUP BY g
  UNION ALL
  SELECT g, r + 1,
         coalesce(sum(v) FILTER (WHERE a = 0) / count(*) FILTER (WHERE a = 0), any_value(c0)),
         coalesce(sum(v) FILTER (WHERE a = 1) / count(*) FILTER (WHERE a = 1), any_value(c1)),
         coalesce(sum(v) FILTER (WHERE a = 2) / count(*) FILTER (WHERE a = 2), any_value(c2))
  FROM (
    SELECT it.g, it.r, it.c0, it.c1, it.c2, p.v,
           CASE WHEN abs(p.v - it.c0) <= abs(p.v - it.c1) AND abs(p.v - it.c0) <= abs(p.v - it.c2) THEN 0
                WHEN abs(p.v - it.c1) <= abs(p.v - it.c2) THEN 1 ELSE 2 END AS a
    FROM it JOIN pts p ON p.g = it.g WHERE it.r < {rounds}
  ) GROUP BY g, r
)
SELECT g, greatest(greatest(c0, c1, c2), 0.0) AS threshold FROM it WHERE r = {rounds}
"""


# --- Euclidean k-means on vectors ------------------------------------------


def kmeans_fit(points: DataFrame, features: str = "features", k: int = 3, iters: int = 20,
               seed: int = 1, tol: float = 0.0) -> KMeansModel:
    """Euclidean k-means (k-means|| start) on an array<double> or vector column."""
    df = points
    if dict(points.dtypes)[features].startswith("array"):
        df = points.withColumn(features, array_to_vector(features))
    km = KMeans(k=k, maxIter=iters, seed=seed, tol=tol, featuresCol=features)
    return km.fit(df)


def centre_distances(features: Column, centres: Sequence[Sequence[float]]) -> list[Column]:
    """Squared Euclidean distance of an array<double> column to every centre."""
    out = []
    for c in centres:
        terms = [F.pow(F.element_at(features, i + 1) - F.lit(float(x)), 2) for i, x in enumerate(c)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        out.append(total)
    return out


def kmeans_assign(points: DataFrame, centres: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """Nearest centre (ties to the lower index) and its squared distance, per row.

    Centres are model-sized, so they travel inside the expression.
    """
    d = centre_distances(F.col(features), centres)
    best = d[0]
    cluster = F.lit(0)
    for i in range(1, len(d)):
        closer = d[i] < best
        cluster = F.when(closer, F.lit(i)).otherwise(cluster)
        best = F.when(closer, d[i]).otherwise(best)
    return points.withColumn("cluster", cluster.cast("int")).withColumn("distance2", best)


def kmeans_cost(assigned: DataFrame) -> float:
    """Within-cluster sum of squared distances of an assigned table."""
    return float(assigned.agg(F.sum("distance2")).first()[0] or 0.0)
