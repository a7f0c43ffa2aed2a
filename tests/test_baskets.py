import itertools
import math

import pytest
from table_checks import assert_same, bag
from pyspark.sql import functions as F

from marketlens.operators import patterns
from marketlens.plans import baskets, hotitems

ORACLE = [
    (baskets.order_item_lists, baskets.ORDER_ITEM_LISTS_SQL),
    (baskets.order_baskets, baskets.ORDER_BASKETS_SQL),
    (baskets.frequent_itemsets, baskets.FREQUENT_ITEMSETS_SQL),
    (baskets.association_rules, baskets.ASSOCIATION_RULES_SQL),
    (baskets.merchant_frequent_itemsets, baskets.MERCHANT_FREQUENT_ITEMSETS_SQL),
    (baskets.merchant_rules, baskets.MERCHANT_ASSOCIATION_RULES_SQL),
    (baskets.item_sales, baskets.ITEM_SALES_SQL),
    (baskets.top_items_per_merchant, baskets.TOP_ITEMS_PER_MERCHANT_SQL),
    (baskets.limit_merchants, baskets.LIMIT_MERCHANTS_SQL),
    (hotitems.hot_item_thresholds, hotitems.HOT_ITEM_THRESHOLDS_SQL),
    (hotitems.hot_items, hotitems.HOT_ITEMS_SQL),
    (hotitems.item_corpus_weights, hotitems.ITEM_CORPUS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
def test_basket_jobs_match_reference_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", ORACLE[:2] + ORACLE[6:], ids=[j.__name__ for j, _ in ORACLE[:2] + ORACLE[6:]])
def test_basket_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _brute_itemsets(baskets_, min_support):
    need = math.ceil(min_support * len(baskets_))
    counts = {}
    for b in baskets_:
        for k in range(1, len(b) + 1):
            for s in itertools.combinations(sorted(set(b)), k):
                counts[s] = counts.get(s, 0) + 1
    return {s: c for s, c in counts.items() if c >= need}


def test_small_example_gives_seven_itemsets_and_nine_rules(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a", "b", "c"],), (["a", "d"],), ([],)], "items array<string>")
    sets = patterns.frequent_itemsets(df, "items", 0.5)
    rules = patterns.association_rules(df, "items", 0.5, 0.3)
    assert sets.count() == 7
    assert rules.count() == 9
    got = {tuple(r["items"]): r["freq"] for r in sets.collect()}
    assert got == _brute_itemsets([["a", "b", "c"], ["a", "b", "c"], ["a", "d"], []], 0.5)


def test_grouped_miner_equals_fpgrowth_per_group(spark):
    # Made-up baskets: group g2 has few baskets so every subset is frequent.
    rows = [("g1", i, b) for i, b in enumerate([["x", "y"], ["x", "y", "z"], ["x"], ["y", "z"], [], ["x", "z"]])]
    rows += [("g2", 100 + i, b) for i, b in enumerate([["p", "q", "r", "s"], ["q"]])]
    df = spark.createDataFrame(rows, "g string, bid int, items array<string>")
    mined = patterns.grouped_frequent_itemsets(df, "g", "bid", "items", 0.3)
    got = {(r["g"], tuple(r["items"])): r["freq"] for r in mined.collect()}
    want = {}
    for g in ("g1", "g2"):
        bs = [r[2] for r in rows if r[0] == g]
        for s, c in _brute_itemsets(bs, 0.3).items():
            want[(g, s)] = c
        fp = patterns.frequent_itemsets(df.where(F.col("g") == g), "items", 0.3)
        assert {tuple(r["items"]): r["freq"] for r in fp.collect()} == {s: c for (gg, s), c in want.items() if gg == g}
    assert got == want
    rules = patterns.rules_from_itemsets(mined, 0.3, group="g")
    for r in rules.collect():
        joint = want[(r["g"], tuple(sorted(r["antecedent"] + [r["consequent"]])))]
        assert r["confidence"] == pytest.approx(joint / want[(r["g"], tuple(r["antecedent"]))])


def test_merchant_rules_written_per_merchant(spark, sf, tmp_path):
    out = str(tmp_path / "rules")
    rules = baskets.merchant_association_rules(spark, sf, out)
    text = spark.read.text(out)
    assert text.count() == rules.count()
    line = text.first()["value"]
    merchant, ante, cons, conf = line.split("\x01")
    assert ante.startswith("[") and ante.endswith("]")
    parts = {p.split("=")[1] for p in text.select(F.input_file_name()).distinct().rdd.map(lambda r: r[0].split("/")[-2]).collect()}
    assert parts == {r["merchant_id"] for r in rules.select("merchant_id").distinct().collect()}
    assert merchant in parts


def test_item_lists_keep_repeats_and_baskets_drop_them(spark, sf):
    lists = baskets.order_item_lists(spark, sf)
    assert lists.where(F.size("items") != F.col("n_lines")).count() == 0
    b = baskets.order_baskets(spark, sf)
    assert b.where(F.size("items") != F.size(F.array_distinct("items"))).count() == 0


def test_limit_all_merchants_returns_input(spark, sf):
    lines = spark.read.parquet(f"{sf}/order_lines.parquet")
    assert bag(baskets.limit_merchants(spark, sf, 10_000).collect()) == bag(lines.collect())


def test_order_lines_deduplicated_before_shuffle(spark, sf):
    plan = baskets.order_item_lists(spark, sf)._jdf.queryExecution().executedPlan().toString()
    below_exchange = plan.split("Exchange hashpartitioning")[1]
    assert "partial_collect_set" in below_exchange


def test_suggestions_match_reference_sql(spark, sf):
    assert_same(baskets.merchant_basket_suggestions(spark, sf), sf, baskets.MERCHANT_BASKET_SUGGESTIONS_SQL)


def test_suggestions_take_the_greatest_confidence(spark):
    held = spark.createDataFrame(
        [(1, "m", ["a", "c"]), (2, "m", ["a"]), (3, "m", []), (4, "other", ["a"])], "order_id int, merchant_id string, items array<string>"
    )
    itemsets = spark.createDataFrame([("m", ["a"], 9), ("m", ["b"], 5), ("m", ["c"], 4)], "merchant_id string, items array<string>, freq bigint")
    rules = spark.createDataFrame(
        [("m", ["a"], "b", 0.5), ("m", ["a", "c"], "b", 0.8), ("m", ["a"], "c", 0.4)],
        "merchant_id string, antecedent array<string>, consequent string, confidence double",
    )
    got = sorted(map(tuple, baskets.suggest_items(held, itemsets, rules).collect()))
    assert got == [(1, "m", "b", 0.8), (2, "m", "b", 0.5), (2, "m", "c", 0.4)]
