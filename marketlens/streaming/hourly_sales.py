"""Hourly sales per merchant, kept current while orders and their lines stream in separately.

One streaming query reads both feeds, so one checkpoint records what was
consumed. Each micro-batch is reduced to the newest version of its orders and
one row per order line and written as ``_state/batch=N`` under the output
folder. Only the batch's own orders are then looked up in the earlier changes:
what they added to their hours before is taken off, what they add now is put
on, and the result is written as ``batch=N``. Every few batches the changes
are merged into ``_state/base=N``, from which later batches start.

A line may come long before or after its order, and a late version may move or
remove an order's sales. Re-running batch N rewrites the same folders from the
same inputs, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import cut_lineage, latest_partition

KEYS = ["merchant_id", "sales_hour"]
SUMS = ["orders", "units", "amount"]
MERGE_EVERY = 16
# Sales are kept as decimals, so that taking an order off leaves no rounding error behind.
MONEY = "decimal(38,10)"


def sales_changes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Both feeds as one: order versions have no ``line_no``, order lines no ``version``."""
    version = F.struct("updated_at", "status", "merchant_id", "trade_time")
    units = F.coalesce("qty", F.lit(0)).cast("long")
    line = F.struct(units.alias("units"), (units * F.col("unit_price").cast("decimal(18,6)")).cast(MONEY).alias("amount"))
    return orders.select("order_id", version.alias("version")).unionByName(
        lines.select("order_id", "line_no", line.alias("line")), allowMissingColumns=True
    ).select("order_id", "line_no", "version", "line")


def merge_changes(changes: DataFrame) -> DataFrame:
    """The newest version of every order and one row per order line."""
    return changes.groupBy("order_id", "line_no").agg(F.max("version").alias("version"), F.max("line").alias("line"))


def hourly_sales(changes: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Orders, units and amount per merchant and hour of trade, from merged changes."""
    orders = changes.groupBy("order_id").agg(
        F.max("version").alias("v"), F.count("line").alias("lines"),
        F.sum("line.units").alias("units"), F.sum("line.amount").cast(MONEY).alias("amount"),
    )
    sold = orders.where(F.col("v.status").isin(list(statuses)) & F.col("v.trade_time").isNotNull() & (F.col("lines") > 0))
    hour = F.expr("v.trade_time - make_dt_interval(0, 0, minute(v.trade_time), extract(SECOND FROM v.trade_time))")
    return sold.groupBy(F.col("v.merchant_id").alias("merchant_id"), hour.alias("sales_hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("amount").cast(MONEY).alias("amount")
    )


def read_hourly_sales(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed version of the table, or None before the first batch."""
    last = latest_partition(spark, path, "batch")
    if last is None:
        return None
    return spark.read.parquet(f"{path}/batch={last}").select(*KEYS, "orders", "units", F.col("amount").cast("double"))


def _earlier_changes(spark: SparkSession, state: str, batch_id: int) -> DataFrame | None:
    base = latest_partition(spark, state, "base", before=batch_id)
    folders = [] if base is None else [f"{state}/base={base}"]
    folders += [f"{state}/batch={n}" for n in range(0 if base is None else base + 1, batch_id)]
    return reduce(DataFrame.unionByName, [spark.read.parquet(f) for f in folders]) if folders else None


def _fold(path: str, statuses: Sequence[str], merge_every: int):
    state = f"{path}/_state"

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_changes(batch).write.mode("overwrite").parquet(f"{state}/batch={batch_id}")
        new = spark.read.parquet(f"{state}/batch={batch_id}")
        earlier = _earlier_changes(spark, state, batch_id)
        if earlier is None:
            sales = hourly_sales(new, statuses)
        else:
            known = cut_lineage(merge_changes(earlier.join(new.select("order_id").distinct(), "order_id", "left_semi")))
            off = hourly_sales(known, statuses).select(*KEYS, *[(-F.col(c)).alias(c) for c in SUMS])
            on = hourly_sales(merge_changes(known.unionByName(new)), statuses)
            held = spark.read.parquet(f"{path}/batch={batch_id - 1}")
            sales = held.unionByName(off).unionByName(on).groupBy(*KEYS).agg(
                F.sum("orders").alias("orders"), F.sum("units").alias("units"), F.sum("amount").cast(MONEY).alias("amount")
            ).where("orders > 0")
        sales.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            whole = new if earlier is None else merge_changes(earlier.unionByName(new))
            whole.write.mode("overwrite").parquet(f"{state}/base={batch_id}")

    return fold


def run_hourly_sales(
    orders: DataFrame,
    lines: DataFrame,
    path: str,
    checkpoint_path: str,
    statuses: Sequence[str],
    merge_every: int = MERGE_EVERY,
) -> DataFrame | None:
    """Consume all that the two streams now hold and return the updated table.

    With the same ``path`` and ``checkpoint_path`` a later call resumes from
    the saved progress and reads only what is new.
    """
    path = path.rstrip("/")
    query = (
        sales_changes(orders, lines).writeStream.foreachBatch(_fold(path, statuses, merge_every))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_hourly_sales(orders.sparkSession, path)
