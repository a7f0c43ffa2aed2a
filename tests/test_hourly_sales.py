import os

from table_checks import assert_same
from pyspark.sql import functions as F

from marketlens.plans import orders
from marketlens.streaming.hourly_sales import read_hourly_sales, run_hourly_sales


def test_registered_job_matches_sql(spark, sf, odd):
    for root in (sf, odd):
        assert_same(orders.merchant_hourly_sales(spark, root), root, orders.MERCHANT_HOURLY_SALES_SQL)


def _arrive(spark, root, name, key, folder, parts):
    """Write the table in ``parts`` files whose names begin with ``.``, so that a stream doesn't see them yet."""
    os.makedirs(folder)
    rows = spark.read.parquet(f"{root}/{name}.parquet").withColumn("_b", F.pmod(F.xxhash64(*key), F.lit(parts)))
    for b in range(parts):
        stage = f"{folder}-{b}"
        rows.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(stage)
        part = next(f for f in os.listdir(stage) if f.endswith(".parquet"))
        os.rename(f"{stage}/{part}", f"{folder}/.{b}.parquet")
    return rows.drop("_b").schema


def test_separate_arrivals_and_a_restart_give_the_same_hours(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    folders = {"trade_orders": ["order_id", "updated_at"], "order_lines": ["order_id", "line_no"]}
    schemas = {n: _arrive(spark, root, n, key, str(tmp_path / n), 3) for n, key in folders.items()}
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")

    def run():
        feeds = [spark.readStream.schema(schemas[n]).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / n)) for n in folders]
        return run_hourly_sales(*feeds, out, progress, orders.REPORT_STATUSES, merge_every=2)

    # Lines come before their orders first, then late versions and lines.
    for shown in ({"order_lines": [0, 1]}, {"trade_orders": [0, 1, 2], "order_lines": [2]}):
        for name, parts in shown.items():
            for b in parts:
                os.rename(tmp_path / name / f".{b}.parquet", tmp_path / name / f"{b}.parquet")
        result = run()
    assert_same(result, root, orders.MERCHANT_HOURLY_SALES_SQL)
    # Nothing new arrived, so a further run changes nothing.
    assert_same(run(), root, orders.MERCHANT_HOURLY_SALES_SQL)
    assert any(f.startswith("base=") for f in os.listdir(f"{out}/_state"))
    assert read_hourly_sales(spark, str(tmp_path / "none")) is None
