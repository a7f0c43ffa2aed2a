"""Hot-item detection and the keyword schemes built on it.

Per merchant, item sales are clustered by a three-centre one-dimensional
k-means; items reaching the largest centre are "hot". Three keyword schemes
follow: TF-IDF terms of hot item names, hot TF-IDF terms of all sold names,
and terms of the items whose corpus weight is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import segment
from marketlens.operators import text as txt
from marketlens.operators.clustering import hot_thresholds, kmeans_1d_oracle_sql
from marketlens.plans.baskets import ITEM_SALES_SQL, distinct_lines, item_sales
from marketlens.plans.reviews import lexicon_pattern
from marketlens.session import cut_lineage, scratch_path, table
from marketlens.sources.files import write_text

ROUNDING = 6
_SCALE = 10.0**ROUNDING


def _scaled(weight: str) -> F.Column:
    """Weight rounded to 6 decimals, as an exact integer-valued double of micro-units."""
    return F.round(F.round(F.col(weight), ROUNDING) * F.lit(_SCALE))


def hot_item_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant, the k = 3 k-means threshold on item sales and the number of points."""
    return hot_thresholds(item_sales(spark, root), "merchant_id", "sold")


HOT_ITEM_THRESHOLDS_SQL = f"""
WITH t AS ({kmeans_1d_oracle_sql("SELECT merchant_id AS g, sold AS v FROM (" + ITEM_SALES_SQL + ")")}),
n AS (SELECT merchant_id, count(*) AS points FROM ({ITEM_SALES_SQL}) GROUP BY merchant_id)
SELECT n.merchant_id, n.points, t.threshold FROM n JOIN t ON t.g = n.merchant_id
"""


def hot_items(spark: SparkSession, root: str) -> DataFrame:
    """Item sales rows whose units reach their merchant's hot threshold."""
    sales = cut_lineage(item_sales(spark, root))
    thresholds = hot_thresholds(sales, "merchant_id", "sold").select("merchant_id", "threshold")
    return (
        sales.join(thresholds, "merchant_id")
        .where(F.col("sold") >= F.col("threshold"))
        .select("merchant_id", "item_name", "sold", "threshold")
    )


HOT_ITEMS_SQL = f"""
WITH s AS ({ITEM_SALES_SQL}),
t AS ({kmeans_1d_oracle_sql("SELECT merchant_id AS g, sold AS v FROM (" + ITEM_SALES_SQL + ")")})
SELECT s.merchant_id, s.item_name, s.sold, t.threshold FROM s JOIN t ON t.g = s.merchant_id
WHERE s.sold >= t.threshold
"""


def _name_docs(df: DataFrame, pattern: str) -> DataFrame:
    return df.select("merchant_id", "item_name", segment("item_name", pattern).alias("tokens"))


def hot_item_keywords(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Distinct non-zero TF-IDF (term, weight) pairs over the hot item names; also written as text."""
    docs = _name_docs(hot_items(spark, root), lexicon_pattern(spark, root))
    pairs = cut_lineage(txt.corpus_tfidf_pairs(docs, ["merchant_id", "item_name"]))
    write_text(pairs, out_path or scratch_path(spark, "hot-item-keywords"), sep="\t")
    return pairs


def hot_terms(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF term weights of all sold item names whose rounded weight is in the top cluster."""
    docs = _name_docs(cut_lineage(item_sales(spark, root)), lexicon_pattern(spark, root))
    pairs = txt.corpus_tfidf_pairs(docs, ["merchant_id", "item_name"]).withColumn("_w6", _scaled("weight"))
    pairs = cut_lineage(pairs)
    top = hot_thresholds(pairs, None, "_w6").first()
    # Without any weight nothing is hot.
    threshold = top["threshold"] if top else float("inf")
    return pairs.where(F.col("_w6") >= F.lit(threshold)).select("term", "weight")


def item_corpus_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per item id: occurrences over all orders, orders containing it, and total weighted by IDF."""
    lines = distinct_lines(spark, root, ["item_id"])
    n_orders = table(spark, root, "order_lines").select("order_id").distinct().count()
    return txt.item_corpus_weights(lines, "order_id", "item_id", n_orders)


ITEM_CORPUS_WEIGHTS_SQL = """
WITH d AS (SELECT DISTINCT ON (order_id, line_no) order_id, item_id FROM order_lines),
n AS (SELECT count(DISTINCT order_id) AS n FROM order_lines)
SELECT item_id, count(*) AS total, count(DISTINCT order_id) AS df,
       count(*) * ln((n.n + 1) / (count(DISTINCT order_id) + 1)) AS weight
FROM d, n GROUP BY item_id, n.n
"""


def denoised_hot_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Terms in the names of items whose corpus weight is hot: hot items containing each, and occurrences."""
    weights = item_corpus_weights(spark, root).withColumn("_w6", _scaled("weight"))
    weights = cut_lineage(weights)
    top = hot_thresholds(weights, None, "_w6").first()
    # Without any weight nothing is hot.
    threshold = top["threshold"] if top else float("inf")
    hot = weights.where(F.col("_w6") >= F.lit(threshold)).select("item_id")
    goods = table(spark, root, "goods").where(F.col("item_name").isNotNull()).select("item_id", "item_name")
    named = hot.join(goods, "item_id")
    pattern = lexicon_pattern(spark, root)
    terms = txt.explode_terms(named.select("item_id", segment("item_name", pattern).alias("tokens")))
    return terms.groupBy("term").agg(
        F.count_distinct("item_id").alias("items"), F.count(F.lit(1)).alias("occurrences")
    )
