"""Order-line jobs: item lists, baskets, basket mining, item sales and rankings.

``order_lines`` may repeat a line (rows equal in order_id and line_no are
copies); every job that sums quantities removes those repeats first, while
jobs that build sets of names need not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import patterns
from marketlens.operators.relational import drop_repeats, limit_groups, top_k_per_group
from marketlens.session import cut_lineage, scratch_path, table

MIN_SUPPORT = 0.03
MIN_CONFIDENCE = 0.3
RULE_SEPARATOR = "\x01"


def distinct_lines(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Order lines (keys plus ``columns``) with repeated (order_id, line_no) rows removed."""
    return drop_repeats(table(spark, root, "order_lines"), ["order_id", "line_no"], columns)


def item_names(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue names: (item_id, item_name) for items that have one."""
    goods = table(spark, root, "goods")
    return goods.where(F.col("item_name").isNotNull()).select("item_id", "item_name")


def order_item_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per order, its line items sorted ascending, repeats kept.

    Repeated lines are removed inside the same aggregation that builds the
    list (one shuffle on order_id): copies of a line are identical, so
    distinct (line_no, item_id) pairs are exactly the order's lines. The set
    is built in the map-side partial aggregate, so copies never reach the
    shuffle, however many there are of one order.
    """
    lines = table(spark, root, "order_lines")
    per_order = lines.groupBy("order_id").agg(F.collect_set(F.struct("line_no", "item_id")).alias("_lines"))
    items = F.array_sort(F.transform("_lines", lambda x: x["item_id"]))
    return per_order.select(
        "order_id", items.alias("items"), F.size("_lines").cast("int").alias("n_lines")
    )


ORDER_ITEM_LISTS_SQL = """
WITH d AS (SELECT DISTINCT order_id, line_no, item_id FROM order_lines)
SELECT order_id, list_sort(list(item_id)) AS items, CAST(count(*) AS INTEGER) AS n_lines
FROM d GROUP BY order_id
"""


def order_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Per order, its merchant and the sorted set of distinct item names on its lines."""
    lines = table(spark, root, "order_lines").select("order_id", "merchant_id", "item_id")
    named = lines.join(item_names(spark, root), "item_id", "left")
    return named.groupBy("order_id").agg(
        F.min("merchant_id").alias("merchant_id"),
        F.array_sort(F.collect_set("item_name")).alias("items"),
    )


ORDER_BASKETS_SQL = """
SELECT l.order_id, min(l.merchant_id) AS merchant_id,
       coalesce(list_sort(list_distinct(list(g.item_name) FILTER (WHERE g.item_name IS NOT NULL))), []) AS items
FROM order_lines l LEFT JOIN goods g ON l.item_id = g.item_id
GROUP BY l.order_id
"""

_BASKETS_CTE = """
WITH b AS (
  SELECT l.order_id, min(l.merchant_id) AS merchant_id,
         coalesce(list_sort(list_distinct(list(g.item_name) FILTER (WHERE g.item_name IS NOT NULL))), []) AS items
  FROM order_lines l LEFT JOIN goods g ON l.item_id = g.item_id
  GROUP BY l.order_id
),
subsets AS (
  SELECT merchant_id, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items
  FROM (SELECT merchant_id, items, unnest(range(1, (1 << len(items))::BIGINT)) AS m FROM b WHERE len(items) > 0)
)
"""

FREQUENT_ITEMSETS_SQL = _BASKETS_CTE + """
SELECT items, count(*) AS freq FROM subsets GROUP BY items
HAVING count(*) >= (SELECT ceil(0.03 * count(*)) FROM b)
"""

ASSOCIATION_RULES_SQL = _BASKETS_CTE + """,
n AS (SELECT count(*) AS n FROM b),
f AS (SELECT items, count(*) AS freq FROM subsets GROUP BY items
      HAVING count(*) >= (SELECT ceil(0.03 * n) FROM n)),
r AS (SELECT list_filter(f.items, lambda x: x <> y) AS antecedent, y AS consequent, f.freq AS joint
      FROM (SELECT items, freq, unnest(items) AS y FROM f WHERE len(items) >= 2) f)
SELECT r.antecedent, r.consequent, r.joint / a.freq AS confidence, r.joint / n.n AS support,
       (r.joint / a.freq) / (c.freq / n.n) AS lift
FROM r JOIN f a ON a.items = r.antecedent JOIN f c ON c.items = [r.consequent], n
WHERE r.joint / a.freq >= 0.3
"""

MERCHANT_FREQUENT_ITEMSETS_SQL = _BASKETS_CTE + """,
n AS (SELECT merchant_id, count(*) AS n FROM b GROUP BY merchant_id)
SELECT s.merchant_id, s.items, count(*) AS freq FROM subsets s JOIN n USING (merchant_id)
GROUP BY s.merchant_id, s.items, n.n HAVING count(*) >= ceil(0.03 * n.n)
"""

MERCHANT_ASSOCIATION_RULES_SQL = _BASKETS_CTE + """,
n AS (SELECT merchant_id, count(*) AS n FROM b GROUP BY merchant_id),
f AS (SELECT s.merchant_id, s.items, count(*) AS freq FROM subsets s JOIN n USING (merchant_id)
      GROUP BY s.merchant_id, s.items, n.n HAVING count(*) >= ceil(0.03 * n.n)),
r AS (SELECT merchant_id, list_filter(items, lambda x: x <> y) AS antecedent, y AS consequent, freq AS joint
      FROM (SELECT merchant_id, items, freq, unnest(items) AS y FROM f WHERE len(items) >= 2))
SELECT r.merchant_id, r.antecedent, r.consequent, r.joint / a.freq AS confidence
FROM r JOIN f a ON a.merchant_id = r.merchant_id AND a.items = r.antecedent
WHERE r.joint / a.freq >= 0.3
"""


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Item-name sets found in at least ``ceil(min_support * N)`` of all order baskets."""
    return patterns.frequent_itemsets(order_baskets(spark, root), "items", min_support)


def association_rules(
    spark: SparkSession, root: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Single-consequent rules over all baskets with confidence, support and lift."""
    return patterns.association_rules(order_baskets(spark, root), "items", min_support, min_confidence)


def merchant_frequent_itemsets(spark: SparkSession, root: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent item-name sets of every merchant, support relative to that merchant's baskets."""
    baskets = order_baskets(spark, root)
    found = patterns.grouped_frequent_itemsets(baskets, "merchant_id", "order_id", "items", min_support)
    return found.select("merchant_id", "items", "freq")


def merchant_rules(
    spark: SparkSession, root: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Association rules mined separately within every merchant."""
    itemsets = merchant_frequent_itemsets(spark, root, min_support)
    rules = patterns.rules_from_itemsets(itemsets, min_confidence, group="merchant_id")
    return rules.select("merchant_id", "antecedent", "consequent", "confidence")


def rule_lines(rules: DataFrame, sep: str = RULE_SEPARATOR) -> DataFrame:
    """Rules as text: ``merchant, [a, b], consequent, confidence`` joined by ``sep``."""
    ante = F.concat(F.lit("["), F.array_join("antecedent", ", "), F.lit("]"))
    line = F.concat_ws(sep, "merchant_id", ante, "consequent", F.col("confidence").cast("string"))
    return rules.select("merchant_id", line.alias("value"))


def write_merchant_rules(rules: DataFrame, path: str, sep: str = RULE_SEPARATOR) -> None:
    """Write rules as delimited lines with one output folder per merchant."""
    lines = rule_lines(rules, sep).repartition("merchant_id")
    lines.write.mode("overwrite").partitionBy("merchant_id").text(path)


def merchant_association_rules(
    spark: SparkSession,
    root: str,
    out_path: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Per-merchant rules, also written as Ctrl-A text with one folder per merchant.

    Without ``out_path`` the text goes to a new folder under the shared
    checkpoint location.
    """
    rules = cut_lineage(merchant_rules(spark, root, min_support, min_confidence))
    write_merchant_rules(rules, out_path or scratch_path(spark, "merchant-rules"))
    return rules


def suggest_items(baskets: DataFrame, itemsets: DataFrame, rules: DataFrame) -> DataFrame:
    """Items that a merchant's rules suggest for each basket, with the greatest confidence.

    A rule can only apply to baskets that hold the rarest item of its
    antecedent, so it is looked up by that item alone and then tested whole.
    ``baskets`` has ``order_id``, ``merchant_id`` and ``items``; ``itemsets``
    and ``rules`` are those mined within each merchant.
    """
    single = itemsets.where(F.size("items") == 1).select("merchant_id", F.col("items")[0].alias("item"), "freq")
    numbered = rules.withColumn("_rule", F.struct("antecedent", "consequent"))
    rarest = (
        numbered.select("merchant_id", "_rule", "confidence", F.explode("antecedent").alias("item"))
        .join(single, ["merchant_id", "item"])
        .groupBy("merchant_id", "_rule", "confidence")
        .agg(F.min(F.struct("freq", "item"))["item"].alias("item"))
    )
    held = baskets.select("order_id", "merchant_id", "items", F.explode("items").alias("item"))
    fits = (F.size(F.array_except("_rule.antecedent", "items")) == 0) & ~F.array_contains("items", F.col("_rule.consequent"))
    return held.join(rarest, ["merchant_id", "item"]).where(fits).groupBy(
        "order_id", F.col("_rule.consequent").alias("item_name")
    ).agg(F.min("merchant_id").alias("merchant_id"), F.max("confidence").alias("confidence")).select(
        "order_id", "merchant_id", "item_name", "confidence"
    )


def merchant_basket_suggestions(
    spark: SparkSession, root: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Further items for every order, from its merchant's rules and what is already in the basket."""
    baskets = cut_lineage(order_baskets(spark, root))
    found = patterns.grouped_frequent_itemsets(baskets, "merchant_id", "order_id", "items", min_support)
    rules = patterns.rules_from_itemsets(found, min_confidence, group="merchant_id")
    return suggest_items(baskets, found, rules)


MERCHANT_BASKET_SUGGESTIONS_SQL = MERCHANT_ASSOCIATION_RULES_SQL.replace("SELECT r.merchant_id, r.antecedent", """,
rules AS (SELECT r.merchant_id, r.antecedent""", 1).replace("r.joint / a.freq >= 0.3\n", """r.joint / a.freq >= 0.3)
SELECT b.order_id, b.merchant_id, rules.consequent AS item_name, max(rules.confidence) AS confidence
FROM b JOIN rules ON b.merchant_id = rules.merchant_id AND list_has_all(b.items, rules.antecedent)
WHERE NOT list_contains(b.items, rules.consequent) GROUP BY ALL
""", 1)


def item_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per merchant and exact item name.

    Quantities are summed per (merchant, item) before the catalogue join, so
    the join sees one row per sold item instead of one per line.
    """
    lines = distinct_lines(spark, root, ["merchant_id", "item_id", "qty"])
    per_item = lines.groupBy("merchant_id", "item_id").agg(
        F.sum(F.coalesce(F.col("qty"), F.lit(0))).alias("_units")
    )
    named = per_item.join(item_names(spark, root), "item_id")
    return named.groupBy("merchant_id", "item_name").agg(F.sum("_units").cast("double").alias("sold"))


ITEM_SALES_SQL = """
WITH d AS (SELECT DISTINCT ON (order_id, line_no) * FROM order_lines)
SELECT d.merchant_id, g.item_name, CAST(sum(coalesce(d.qty, 0)) AS DOUBLE) AS sold
FROM d JOIN goods g ON d.item_id = g.item_id
WHERE g.item_name IS NOT NULL
GROUP BY d.merchant_id, g.item_name
"""


def top_items_per_merchant(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each merchant's ``k`` best-selling items by units, ties by item id."""
    units = distinct_lines(spark, root, ["merchant_id", "item_id", "qty"]).groupBy("merchant_id", "item_id").agg(
        F.sum(F.coalesce(F.col("qty"), F.lit(0))).cast("long").alias("units")
    )
    ranked = top_k_per_group(units, "merchant_id", [F.desc("units"), F.asc("item_id")], k)
    return ranked.select("merchant_id", F.col("rank").cast("int"), "item_id", "units")


TOP_ITEMS_PER_MERCHANT_SQL = """
WITH d AS (SELECT DISTINCT ON (order_id, line_no) * FROM order_lines),
u AS (SELECT merchant_id, item_id, CAST(sum(coalesce(qty, 0)) AS BIGINT) AS units FROM d GROUP BY ALL)
SELECT merchant_id, CAST(rank AS INTEGER) AS rank, item_id, units FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY units DESC, item_id) AS rank FROM u)
WHERE rank <= 10
"""


def limit_merchants(spark: SparkSession, root: str, n: int = 49) -> DataFrame:
    """All order lines of the first ``n`` merchants in merchant-id order."""
    return limit_groups(table(spark, root, "order_lines"), "merchant_id", n)


LIMIT_MERCHANTS_SQL = """
SELECT * FROM order_lines
WHERE merchant_id IN (SELECT DISTINCT merchant_id FROM order_lines ORDER BY merchant_id LIMIT 49)
"""
