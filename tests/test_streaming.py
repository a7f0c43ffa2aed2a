import os

import pytest
from table_checks import assert_same, bag
from pyspark.sql import functions as F

from marketlens.plans import orders
from marketlens.streaming.order_report import run_incremental_report


def _stage_feed(spark, sf, folder, order_col, parts):
    """Cut the feed into ``parts`` files, one per arrival batch, in ``folder``."""
    feed = spark.read.parquet(f"{sf}/trade_orders.parquet")
    staged = feed.withColumn("_b", F.pmod(F.xxhash64(order_col), F.lit(parts)))
    os.makedirs(folder)
    for b in range(parts):
        part_dir = f"{folder}-stage{b}"
        staged.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(part_dir)
        part = next(f for f in os.listdir(part_dir) if f.endswith(".parquet"))
        os.rename(os.path.join(part_dir, part), os.path.join(folder, f"batch{b}.parquet"))
    return feed.schema


@pytest.mark.parametrize("method", ["merge", "keyed_state"])
def test_stream_in_any_order_equals_batch_report(spark, sf, tmp_path, method):
    results = []
    for run, key in enumerate([F.col("updated_at"), F.col("order_id") * -1]):
        src = str(tmp_path / f"src{run}")
        schema = _stage_feed(spark, sf, src, key, 4)
        os.rename(os.path.join(src, "batch3.parquet"), str(tmp_path / f"late{run}.parquet"))
        report, ckpt = str(tmp_path / f"report{run}"), str(tmp_path / f"ckpt{run}")
        args = (orders.REPORT_STATUSES, orders.REPORT_START, orders.REPORT_END)
        run_incremental_report(spark, src, schema, report, ckpt, *args, glob="*.parquet", files_per_batch=1,
                               method=method)
        # A restart picks up only the newly arrived files.
        os.rename(str(tmp_path / f"late{run}.parquet"), os.path.join(src, "batch3.parquet"))
        out = run_incremental_report(spark, src, schema, report, ckpt, *args, glob="*.parquet", files_per_batch=1,
                                     method=method)
        if method == "merge":
            # Each run removes the state versions it wrote that no replay can
            # need; the restart keeps what the first run left.
            (layout,) = os.listdir(os.path.join(report, "_orders"))
            assert layout.startswith("buckets=")
            versions = os.path.join(report, "_orders", layout)
            kept = sorted(n for n in os.listdir(versions) if n.startswith("batch="))
            assert kept == ["batch=1", "batch=2", "batch=3"]
        results.append(bag(out.collect()))
    assert results[0] == results[1]
    assert_same(spark.createDataFrame(results[0], orders.daily_merchant_order_report(spark, sf).schema), sf,
                orders.DAILY_MERCHANT_ORDER_REPORT_SQL)


def test_registered_stream_job(spark, odd):
    assert_same(orders.order_report_incremental(spark, odd), odd, orders.DAILY_MERCHANT_ORDER_REPORT_SQL)


@pytest.mark.parametrize("method", ["merge", "keyed_state"])
def test_replayed_batch_is_not_counted_twice(spark, sf, tmp_path, method):
    src = str(tmp_path / "src")
    schema = _stage_feed(spark, sf, src, F.col("order_id"), 3)
    report, ckpt = str(tmp_path / "report"), str(tmp_path / "ckpt")
    args = (orders.REPORT_STATUSES, orders.REPORT_START, orders.REPORT_END)
    first = bag(run_incremental_report(spark, src, schema, report, ckpt, *args, glob="*.parquet",
                                       files_per_batch=1, method=method).collect())
    # A stop after the last batch wrote its output but before Spark recorded
    # its commit: the restart runs that batch again over the same files.
    commits = os.path.join(ckpt, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    again = bag(run_incremental_report(spark, src, schema, report, ckpt, *args, glob="*.parquet",
                                       files_per_batch=1, method=method).collect())
    assert again == first
    assert_same(spark.createDataFrame(first, orders.daily_merchant_order_report(spark, sf).schema), sf,
                orders.DAILY_MERCHANT_ORDER_REPORT_SQL)


@pytest.mark.parametrize("method", ["merge", "keyed_state"])
def test_rows_without_order_id_are_one_order(spark, sf, tmp_path, method):
    import datetime as dt

    schema = spark.read.parquet(f"{sf}/trade_orders.parquet").schema

    def row(order_id, status, day, minute, merchant="m1"):
        trade = dt.datetime(2015, 3, day, 10, 0)
        return (order_id, "s1", merchant, "t1", 7, status, trade, trade + dt.timedelta(minutes=minute), 1.0, None)

    # Made-up orders for the test, in two arrival batches. The null-id order
    # is settled first, then moved to another merchant and day by a later
    # version, and one id-less row is an older version arriving last.
    batches = [
        [row(None, "SUCCESS", 1, 1), row(1, "SUCCESS", 2, 1), row(2, "REFUND", 2, 1)],
        [row(None, "SUCCESS", 5, 9, "m2"), row(None, "SUCCESS", 1, 0), row(1, "CLOSED", 2, 5), row(2, "REFUND", 2, 1)],
    ]
    src = str(tmp_path / "src")
    os.makedirs(src)
    for i, rows in enumerate(batches):
        out = str(tmp_path / f"stage{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
        part = next(f for f in os.listdir(out) if f.endswith(".parquet"))
        os.rename(os.path.join(out, part), os.path.join(src, f"b{i}.parquet"))
    whole = str(tmp_path / "whole")
    spark.createDataFrame([r for b in batches for r in b], schema).write.parquet(f"{whole}/trade_orders.parquet")
    args = (orders.REPORT_STATUSES, orders.REPORT_START, orders.REPORT_END)
    got = run_incremental_report(spark, src, schema, str(tmp_path / "report"), str(tmp_path / "ckpt"), *args,
                                 glob="*.parquet", files_per_batch=1, method=method)
    assert bag(got.collect()) == bag(orders.daily_merchant_order_report(spark, whole).collect())
    assert bag(got.collect()) == bag([("s1", "m2", "t1", dt.date(2015, 3, 5), 1), ("s1", "m1", "t1", dt.date(2015, 3, 2), 1)])


def test_merge_state_is_joined_without_shuffling_it(spark, sf, tmp_path):
    from marketlens.streaming.order_report import VERSION_FIELDS, _join_state

    src, report = str(tmp_path / "src"), str(tmp_path / "report")
    schema = _stage_feed(spark, sf, src, F.col("order_id"), 1)
    args = (orders.REPORT_STATUSES, orders.REPORT_START, orders.REPORT_END)
    run_incremental_report(spark, src, schema, report, str(tmp_path / "ckpt"), *args, glob="*.parquet",
                           state_buckets=4)
    feed = spark.read.parquet(f"{sf}/trade_orders.parquet")
    newest = feed.groupBy("order_id").agg(F.max(F.struct(*[F.col(c) for c in VERSION_FIELDS])).alias("new"))
    joined = _join_state(spark, newest, "merge_plan_check", f"{report}/_orders/buckets=4/batch=0", 4)
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == newest.count()
    finally:
        spark.sql("DROP TABLE IF EXISTS merge_plan_check")
    # Spark reads buckets as such only where that spares the join a shuffle.
    assert "Bucketed: true" in plan


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_a_table_stored_as_a_file_or_a_folder(spark, sf, tmp_path, parts):
    root = tmp_path / "tables"
    feed = spark.read.parquet(f"{sf}/trade_orders.parquet")
    if parts > 1:
        feed.repartition(parts).write.parquet(str(root / "trade_orders.parquet"))
    else:
        feed.coalesce(1).write.parquet(str(tmp_path / "one"))
        part = next(f for f in os.listdir(tmp_path / "one") if f.endswith(".parquet"))
        root.mkdir()
        os.rename(tmp_path / "one" / part, root / "trade_orders.parquet")
    streamed = bag(orders.order_report_incremental(spark, str(root)).collect())
    assert streamed
    assert streamed == bag(orders.daily_merchant_order_report(spark, sf).collect())
