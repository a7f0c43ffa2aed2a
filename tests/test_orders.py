import pytest
from table_checks import assert_same, bag, duck_rows, write_tables
from pyspark.sql import functions as F

from marketlens.plans import orders

ORACLE = [
    (orders.order_snapshot_merge, orders.ORDER_SNAPSHOT_MERGE_SQL),
    (orders.daily_merchant_order_report, orders.DAILY_MERCHANT_ORDER_REPORT_SQL),
    (orders.filter_orders, orders.FILTER_ORDERS_SQL),
    (orders.merchant_order_rows_sql, orders.MERCHANT_ORDER_ROWS_SQL),
    (orders.distinct_buyers_per_merchant, orders.DISTINCT_BUYERS_PER_MERCHANT_SQL),
    (orders.order_history, orders.ORDER_HISTORY_SQL),
    (orders.buyer_retention, orders.BUYER_RETENTION_SQL),
    (orders.daily_purchase_counts, orders.DAILY_PURCHASE_COUNTS_SQL),
    (orders.member_value_scores, orders.MEMBER_VALUE_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE, ids=[j.__name__ for j, _ in ORACLE])
def test_order_jobs_match_reference_sql(spark, sf, odd, job, sql):
    assert_same(job(spark, sf), sf, sql)
    assert_same(job(spark, odd), odd, sql)


ORDER_SCHEMA = (
    "order_id bigint, system_id string, merchant_id string, merchant_type string, member_id bigint, "
    "status string, trade_time timestamp_ntz, updated_at timestamp_ntz, pay_amount double, remark string"
)


def _feed_rows():
    import datetime as dt

    t = dt.datetime
    # Made-up order versions: a late refund moves order 1 out of SUCCESS, order 2 has a
    # lower-case status and a trailing-space status, order 3 lacks a trade time.
    return [
        (1, "pos", "m1", "a", 10, "WAIT_PAY", t(2015, 1, 1, 10), t(2015, 1, 1, 10), None, None),
        (1, "pos", "m1", "a", 10, "SUCCESS", t(2015, 1, 1, 10), t(2015, 1, 1, 11), 5.0, None),
        (1, "pos", "m1", "a", 10, "SUCCESS", t(2015, 1, 1, 10), t(2015, 1, 1, 11), 5.0, None),
        (1, "pos", "m1", "a", 10, "CLOSED", t(2015, 1, 1, 10), t(2016, 2, 1, 9), 5.0, None),
        (2, "app", "m1", None, None, "success", t(2015, 10, 15, 23, 59), t(2015, 10, 16), 1.0, "备注"),
        (2, "app", "m1", None, None, "SUCCESS ", t(2015, 10, 15, 23, 59), t(2015, 10, 17), 1.0, "备注"),
        (3, "wx", "m2", "b", 11, "SUCCESS", None, t(2015, 3, 1), 2.0, None),
        (4, "wx", "m2", None, None, "REFUND", t(2015, 10, 15, 23, 59, 59), t(2015, 10, 20), 2.0, None),
        (5, "wx", "m2", None, 12, "PARTIAL_REFUND", t(2015, 1, 1, 0, 0), t(2015, 1, 2), 2.0, None),
        (6, "wx", "m2", None, 12, "SUCCESS", t(2014, 12, 31, 23, 59, 59), t(2015, 1, 2), 2.0, None),
    ]


def test_report_on_odd_feed(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), trade_orders=(_feed_rows(), ORDER_SCHEMA))
    assert_same(orders.daily_merchant_order_report(spark, root), root, orders.DAILY_MERCHANT_ORDER_REPORT_SQL)
    got = {tuple(r) for r in orders.daily_merchant_order_report(spark, root).collect()}
    import datetime as dt

    assert got == {("wx", "m2", None, dt.date(2015, 10, 15), 1), ("wx", "m2", None, dt.date(2015, 1, 1), 1)}
    buyers = {r["merchant_id"]: r for r in orders.distinct_buyers_per_merchant(spark, root).collect()}
    assert (buyers["m1"]["orders"], buyers["m1"]["buyers"], buyers["m1"]["guest_orders"]) == (2, 1, 1)
    assert orders.order_snapshot_merge(spark, root).count() == 6


def test_report_filter_reaches_scan(spark, sf):
    plan = orders.filter_orders(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "trade_time" in plan.split("PushedFilters")[1][:400]


def test_snapshot_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    feed = spark.createDataFrame(_feed_rows(), ORDER_SCHEMA)
    a, b = feed.where("order_id % 2 = 0"), feed.where("order_id % 2 = 1")
    p1, p2 = str(tmp_path / "one"), str(tmp_path / "two")
    orders.merge_order_batch(spark, p1, a)
    orders.merge_order_batch(spark, p1, b)
    orders.merge_order_batch(spark, p2, b)
    orders.merge_order_batch(spark, p2, a)
    orders.merge_order_batch(spark, p2, b)  # the same batch again
    one = bag(orders.read_current_orders(spark, p1).collect())
    two = bag(orders.read_current_orders(spark, p2).collect())
    direct = bag(orders.current_orders(feed).select(*orders.ORDER_COLUMNS).collect())
    assert one == two == direct


def test_approx_buyers_within_bound(spark, sf):
    got = {(r[0], r[1]): r[2] for r in orders.approx_distinct_buyers_daily(spark, sf).collect()}
    exact = duck_rows(
        sf,
        "SELECT merchant_id, CAST(trade_time AS DATE), count(DISTINCT member_id) FROM trade_orders "
        "WHERE trade_time IS NOT NULL GROUP BY ALL",
    )
    assert len(got) == len(exact)
    ok = sum(abs(got[(m, d)] - n) <= max(1, 0.06 * n) for m, d, n in exact)
    assert ok >= 0.99 * len(exact)


def test_merchant_rows_sql_counts_and_exact_text(spark, sf):
    orders_df = orders.order_snapshot_merge(spark, sf)
    rows, n = orders.merchant_order_rows(spark, orders_df, "1000000001")
    assert rows.count() == n > 0
    _, none = orders.merchant_order_rows(spark, orders_df, " 1000000001")
    assert none == 0
    assert orders_df.where(F.col("merchant_id") == "1000000001").count() == n


def test_changes_are_merged_and_compacted(spark, tmp_path):
    feed = spark.createDataFrame(_feed_rows(), ORDER_SCHEMA)
    path = str(tmp_path / "orders")
    ids = [r[0] for r in feed.select("order_id").distinct().collect()]
    for i in ids:
        written = orders.merge_order_batch(spark, path, feed.where(F.col("order_id").eqNullSafe(i)), compact_every=2)
        assert spark.read.parquet(written).count() == 1
    assert len(list((tmp_path / "orders").glob("base=*"))) == len(ids) // 2
    want = orders.current_orders(feed).select(*orders.ORDER_COLUMNS)
    assert bag(orders.read_current_orders(spark, path).collect()) == bag(want.collect())


def test_history_does_not_depend_on_arrival(spark, sf):
    feed = spark.read.parquet(f"{sf}/trade_orders.parquet")
    late = feed.orderBy(F.desc("updated_at")).unionByName(feed.limit(500))
    columns = ["order_id", "updated_at", "valid_to"]
    history = orders.version_history(feed)
    assert bag(history.select(columns).collect()) == bag(orders.version_history(late).select(columns).collect())
    current = history.where("valid_to is null").select(orders.ORDER_COLUMNS)
    assert bag(current.collect()) == bag(orders.current_orders(feed).select(orders.ORDER_COLUMNS).collect())


def test_only_written_days_are_replaced(spark, tmp_path):
    path, schema = str(tmp_path / "counts"), "dt string, member_id bigint, num bigint"
    orders.write_days(spark.createDataFrame([("20150101", 1, 1), ("20150102", 1, 2)], schema), path)
    orders.write_days(spark.createDataFrame([("20150102", 2, 3)], schema), path)
    got = spark.read.parquet(path).select(F.col("dt").cast("string"), "member_id", "num").collect()
    assert sorted(map(tuple, got)) == [("20150101", 1, 1), ("20150102", 2, 3)]


def test_member_scores_share_ties_and_start_at_one(spark, tmp_path):
    import datetime as dt

    day = dt.datetime(2015, 3, 1)
    members = [1, 2, 3, 4, 4] + [5] * 7
    rows = [(i, "pos", "m", None, m, "SUCCESS", day, day, None, None) for i, m in enumerate(members)]
    root = write_tables(spark, str(tmp_path), trade_orders=(rows + rows[:2], ORDER_SCHEMA))
    got = {r["member_id"]: r for r in orders.member_value_scores(spark, root).collect()}
    assert [got[m]["frequency"] for m in range(1, 6)] == [1, 1, 1, 4, 5]
    assert {(r["recency"], r["monetary"], r["amount"]) for r in got.values()} == {(1, 1, 0.0)}
    empty = write_tables(spark, str(tmp_path / "none"), trade_orders=([], ORDER_SCHEMA))
    assert orders.member_value_scores(spark, empty).count() == 0
