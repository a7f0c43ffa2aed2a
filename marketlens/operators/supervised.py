"""Supervised learners and the node table of fitted tree ensembles.

Learners are ``pyspark.ml`` estimators configured as the scoring jobs need
them. ``describe_trees`` reads the ensemble's saved node data back as a
DataFrame, so the node table never passes through the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassifier,
    LinearSVC,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import scratch_path

SEED = 12345


def _rows_for_bins(train: DataFrame, bins: int) -> DataFrame:
    """``train`` repeated as a whole until it has a row for every bin.

    Tree learners allow no more bins than rows, but need one for each code of
    a category. Equal copies of all rows leave the best splits as they are.
    """
    rows = train.count()
    copies = -(-bins // rows) if rows else 1
    return train.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_copy") if copies > 1 else train


def forest_classifier(train: DataFrame, features: str = "vector", label: str = "label", trees: int = 30,
                      depth: int = 5, bins: int = 32, seed: int = SEED, subset: str = "auto"):
    """Binary random forest with gini impurity."""
    rf = RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth,
                                maxBins=bins, impurity="gini", featureSubsetStrategy=subset, seed=seed)
    return rf.fit(_rows_for_bins(train, bins))


def forest_regressor(train: DataFrame, features: str = "vector", label: str = "label", trees: int = 50,
                     depth: int = 8, bins: int = 32, seed: int = SEED, subset: str = "onethird"):
    """Random forest of variance-impurity regression trees."""
    rf = RandomForestRegressor(featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth,
                               maxBins=bins, impurity="variance", featureSubsetStrategy=subset, seed=seed)
    return rf.fit(_rows_for_bins(train, bins))


def gbt_classifier(train: DataFrame, features: str = "vector", label: str = "label", iters: int = 3,
                   depth: int = 5, bins: int = 32, seed: int = SEED):
    """Log-loss gradient-boosted trees."""
    gbt = GBTClassifier(featuresCol=features, labelCol=label, maxIter=iters, maxDepth=depth, maxBins=bins,
                        lossType="logistic", seed=seed)
    return gbt.fit(_rows_for_bins(train, bins))


def gbt_regressor(train: DataFrame, features: str = "vector", label: str = "label", iters: int = 30,
                  depth: int = 5, bins: int = 32, seed: int = SEED):
    """Squared-error gradient-boosted regression trees."""
    gbt = GBTRegressor(featuresCol=features, labelCol=label, maxIter=iters, maxDepth=depth, maxBins=bins,
                       lossType="squared", seed=seed)
    return gbt.fit(_rows_for_bins(train, bins))


def linear_svm(train: DataFrame, features: str = "vector", label: str = "label", iters: int = 100,
               reg: float = 0.01):
    """Hinge-loss linear classifier without intercept."""
    svm = LinearSVC(featuresCol=features, labelCol=label, maxIter=iters, regParam=reg, fitIntercept=False)
    return svm.fit(train)


def positive_probability(column: str = "probability") -> F.Column:
    """Probability of class 1 from a classifier's probability vector."""
    return vector_to_array(column).getItem(1)


def raw_margin(column: str = "rawPrediction") -> F.Column:
    """Raw margin ``w . x`` of a linear classifier (the class-1 raw prediction)."""
    return vector_to_array(column).getItem(1)


def describe_trees(spark: SparkSession, model, path: str | None = None) -> DataFrame:
    """The splits and leaves of a fitted tree ensemble, one row per node.

    A leaf's ``prediction`` is what the tree adds to the ensemble's mean: the
    value of a regression tree, the share of class 1 in a classification tree.
    The mean over the trees is a forest's regression value, or its probability
    of class 1, which it predicts above 0.5.

    The model is saved to ``path`` (a new folder by default) and its node
    data read back; node depth comes from walking down from the roots one
    level per join, which takes at most the model's depth in rounds.
    """
    target = path or scratch_path(spark, "tree-model")
    model.write().overwrite().save(target)
    data = spark.read.parquet(f"{target}/data")
    stats = F.col("nodeData.impurityStats")
    votes = isinstance(model, (RandomForestClassificationModel, DecisionTreeClassificationModel))
    value = stats[1] / F.aggregate(stats, F.lit(0.0), lambda a, b: a + b) if votes else F.col("nodeData.prediction")
    tree_col = "treeID" if "treeID" in data.columns else None
    nodes = data.select(
        (F.col(tree_col) if tree_col else F.lit(0)).cast("int").alias("tree"),
        F.col("nodeData.id").alias("node_id"),
        value.alias("prediction"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("cut"),
        F.col("nodeData.split.numCategories").alias("ncat"),
    ).cache()
    children = nodes.select("tree", F.explode(F.array("left", "right")).alias("node_id")).where("node_id >= 0")
    level = nodes.join(children, ["tree", "node_id"], "left_anti").select("tree", "node_id", F.lit(0).alias("depth"))
    depths = level
    while True:
        nxt = (
            level.join(nodes, ["tree", "node_id"])
            .select("tree", F.explode(F.array("left", "right")).alias("node_id"), (F.col("depth") + 1).alias("depth"))
            .where("node_id >= 0")
        )
        nxt = nxt.cache()
        if nxt.isEmpty():
            break
        depths = depths.unionByName(nxt)
        level = nxt
    leaf = F.col("left") < 0
    out = nodes.join(depths, ["tree", "node_id"]).select(
        "tree",
        F.col("node_id").cast("int"),
        F.col("depth").cast("int"),
        leaf.alias("is_leaf"),
        F.when(~leaf, F.col("feature")).cast("int").alias("feature"),
        F.when(~leaf & (F.col("ncat") < 0), F.element_at("cut", 1)).alias("threshold"),
        F.when(~leaf, F.col("left")).cast("int").alias("left_child"),
        F.when(~leaf, F.col("right")).cast("int").alias("right_child"),
        F.when(leaf, F.col("prediction")).alias("prediction"),
    )
    return out
