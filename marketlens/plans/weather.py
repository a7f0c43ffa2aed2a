"""Weather jobs: correlations, small tree ensembles and k-means over station readings.

Examples for the tree models are the five readings of every row with a
next-day rain label, missing readings as 0: the same rows a LIBSVM export of
the table holds, built here directly from the table.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import clustering, metrics, supervised
from marketlens.operators.relational import drop_repeats, split_by_key
from marketlens.session import cut_lineage, scratch_path, table

READINGS = ["temp_c", "humidity", "pressure_hpa", "wind_ms", "precip_mm"]
POINT_READINGS = ["temp_c", "humidity", "pressure_hpa"]
PAIRS = [("humidity", "precip_mm"), ("temp_c", "humidity")]
SPLIT_SEED = 12345
KMEANS_SEED = 7


def distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per obs_id (rows sharing an obs_id are copies)."""
    return drop_repeats(table(spark, root, "weather_obs"), "obs_id")


def weather_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson and Spearman correlation of each reading pair over rows having both values."""
    needed = table(spark, root, "weather_obs").select("obs_id", *sorted({c for pair in PAIRS for c in pair}))
    obs = cut_lineage(drop_repeats(needed, "obs_id"))
    parts = [
        metrics.correlations(obs, x, y).select(F.lit(f"{x}~{y}").alias("pair"), "n", "pearson", "spearman")
        for x, y in PAIRS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _corr_sql(x: str, y: str) -> str:
    return f"""
SELECT '{x}~{y}' AS pair, count(*) AS n,
       CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0
            THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END AS pearson,
       CASE WHEN stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
            THEN covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS spearman
FROM (
  SELECT {x}, {y}, rank() OVER (ORDER BY {x}) + (count(*) OVER (PARTITION BY {x}) - 1) / 2.0 AS rx,
         rank() OVER (ORDER BY {y}) + (count(*) OVER (PARTITION BY {y}) - 1) / 2.0 AS ry
  FROM (SELECT DISTINCT ON (obs_id) * FROM weather_obs) WHERE {x} IS NOT NULL AND {y} IS NOT NULL
)"""


WEATHER_CORRELATIONS_SQL = " UNION ALL ".join(_corr_sql(x, y) for x, y in PAIRS)


def rain_examples(spark: SparkSession, root: str) -> DataFrame:
    """Labelled examples: next-day rain and the five readings, missing ones as 0."""
    obs = table(spark, root, "weather_obs").where(F.col("rain_next_day").isNotNull())
    feats = F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in READINGS])
    return obs.select("obs_id", F.col("rain_next_day").cast("double").alias("label"), feats.alias("features"))


def _split_examples(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    ex = split_by_key(rain_examples(spark, root), ["obs_id"], (0.7, 0.3), SPLIT_SEED)
    ex = ex.withColumn("vector", array_to_vector("features"))
    return ex.where("split = 'train'"), ex.where("split = 'test'")


def fit_rain_classifier(spark: SparkSession, root: str):
    """Three-tree gini forest (depth 5, 32 bins) on the 70 % side; returns the model and the 30 % side."""
    train, test = _split_examples(spark, root)
    model = supervised.forest_classifier(train, trees=3, depth=5, bins=32, seed=supervised.SEED)
    return model, test


def weather_forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out error of the three-tree rain classifier."""
    model, test = fit_rain_classifier(spark, root)
    return metrics.classification_error(model.transform(test)).select("test_rows", "errors", "error_rate")


def fit_rain_regressor(spark: SparkSession, root: str):
    """Three-tree regression forest (depth 4, 32 bins) on the 70 % side; returns the model and the 30 % side."""
    train, test = _split_examples(spark, root)
    return supervised.forest_regressor(train, trees=3, depth=4, bins=32, subset="auto"), test


def weather_forest_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out MSE of the three-tree regression forest on the rain label."""
    model, test = fit_rain_regressor(spark, root)
    scored = model.transform(test)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse")
    )


def describe_trees(spark: SparkSession, root: str) -> DataFrame:
    """Node table of the three-tree rain classifier."""
    model, _ = fit_rain_classifier(spark, root)
    return supervised.describe_trees(spark, model)


def describe_regression_trees(spark: SparkSession, root: str) -> DataFrame:
    """Node table of the three-tree rain regressor."""
    model, _ = fit_rain_regressor(spark, root)
    return supervised.describe_trees(spark, model)


def weather_points(spark: SparkSession, root: str) -> DataFrame:
    """Complete (temp, humidity, pressure) readings as 3-D points, one per obs_id."""
    obs = distinct_readings(spark, root).where(
        F.col("temp_c").isNotNull() & F.col("humidity").isNotNull() & F.col("pressure_hpa").isNotNull()
    )
    return obs.select("obs_id", F.array(*[F.col(c) for c in POINT_READINGS]).alias("features"))


def fit_weather_kmeans(spark: SparkSession, root: str) -> tuple[KMeansModel, DataFrame]:
    """k = 3 Euclidean k-means on the weather points (at most 20 rounds)."""
    points = weather_points(spark, root).cache()
    return clustering.kmeans_fit(points, "features", k=3, iters=20, seed=KMEANS_SEED), points


def weather_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Every point's nearest final centre and its squared distance to it."""
    model, points = fit_weather_kmeans(spark, root)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return clustering.kmeans_assign(points, centres).select("obs_id", "cluster", "distance2")


def weather_kmeans_report(spark: SparkSession, root: str) -> dict:
    """The three centres and the cost (sum of squared distances to the nearest centre)."""
    model, points = fit_weather_kmeans(spark, root)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = clustering.kmeans_assign(points, centres)
    return {"centres": centres, "cost": clustering.kmeans_cost(assigned), "rounds": model.summary.numIter}


def kmeans_model_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save the weather clustering model, load it back and label every point with both copies."""
    model, points = fit_weather_kmeans(spark, root)
    target = path or scratch_path(spark, "weather-kmeans")
    model.write().overwrite().save(target)
    reloaded = KMeansModel.load(target)
    vec = points.withColumn("vector", array_to_vector("features"))
    first = model.setFeaturesCol("vector").setPredictionCol("cluster").transform(vec)
    both = reloaded.setFeaturesCol("vector").setPredictionCol("cluster_reloaded").transform(first)
    return both.select("obs_id", F.col("cluster").cast("int"), F.col("cluster_reloaded").cast("int"))
