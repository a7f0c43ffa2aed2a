"""Order warehouse jobs over the ``trade_orders`` change feed.

The feed holds one row per version of an order (plus exact repeats). The
current-orders table keeps the newest version of each order; the daily
merchant order report counts settled and refunded orders per selling system,
merchant, merchant type and trade day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.relational import drop_repeats, filter_status_window, latest_versions, ordered_prefix
from marketlens.session import cut_lineage, fs_path, latest_partition, scratch_path, table

ORDER_COLUMNS = [
    "order_id",
    "system_id",
    "merchant_id",
    "merchant_type",
    "member_id",
    "status",
    "trade_time",
    "updated_at",
    "pay_amount",
    "remark",
]
REPORT_STATUSES = ("SUCCESS", "REFUND", "PARTIAL_REFUND")
REPORT_START = "2015-01-01"
REPORT_END = "2015-10-15"
REPORT_KEYS = ["system_id", "merchant_id", "merchant_type"]
BUSIEST_MERCHANT = "1000000001"
COMPACT_EVERY = 16
FILES_PER_DAY = 4


def current_orders(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Newest version (greatest ``updated_at``) of every order in the feed.

    ``columns`` limits the carried columns, so a report that needs five
    fields does not shuffle remarks and amounts.
    """
    cols = list(columns) if columns is not None else [c for c in feed.columns if c != "order_id"]
    latest = latest_versions(feed, "order_id", "updated_at", cols)
    wanted = [c for c in feed.columns if c == "order_id" or c in cols or c == "updated_at"]
    return latest.select(*wanted)


def merge_order_batch(spark: SparkSession, table_path: str, batch: DataFrame, compact_every: int = COMPACT_EVERY) -> str:
    """Upsert one feed batch into the current-orders table stored at ``table_path``.

    A merge writes the newest version of the batch's own orders only, as a
    change folder ``version=N``; reading merges the changes. After every
    ``compact_every`` changes the merged table is written as ``base=N``, which
    later reads start from. A folder counts only once Spark's job commit has
    finished, so a stopped run can simply be re-run. The greatest
    ``updated_at`` per order wins, which makes merging idempotent and
    independent of batch order. Returns the written change folder.
    """
    path = table_path.rstrip("/")
    number = _latest_version(spark, path) + 1
    target = f"{path}/version={number:08d}"
    current_orders(batch.select(*ORDER_COLUMNS)).write.mode("overwrite").parquet(target)
    if number - (latest_partition(spark, path, "base") or 0) >= compact_every:
        merged = read_current_orders(spark, path).select(*ORDER_COLUMNS)
        merged.write.mode("overwrite").parquet(f"{path}/base={number:08d}")
    return target


def _latest_version(spark: SparkSession, table_path: str) -> int:
    return latest_partition(spark, table_path, "version") or 0


def read_current_orders(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current-orders table as of its newest committed change, or None if there is none."""
    path = table_path.rstrip("/")
    last = _latest_version(spark, path)
    if last == 0:
        return None
    base = latest_partition(spark, path, "base") or 0
    folders = [f"{path}/base={base:08d}"] if base else []
    folders += [f"{path}/version={v:08d}" for v in range(base + 1, last + 1)]
    # Each folder is named in full, so Spark takes none of them for a partition column.
    parts = [spark.read.parquet(f) for f in folders]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged if len(parts) == 1 else current_orders(merged)


def daily_order_counts(
    orders: DataFrame,
    keys: Sequence[str] = REPORT_KEYS,
    statuses: Sequence[str] = REPORT_STATUSES,
    start: str = REPORT_START,
    end: str = REPORT_END,
    time_col: str = "trade_time",
) -> DataFrame:
    """Orders per ``keys`` and trade day, for exact statuses inside ``[start, end]``."""
    kept = filter_status_window(orders, statuses, start, end, time_col=time_col)
    return kept.groupBy(*keys, F.to_date(time_col).alias("stat_date")).agg(
        F.count(F.lit(1)).alias("order_amount")
    )


# --- jobs over the warehouse tables ---------------------------------------


def order_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current-orders table: the newest version of every order in the feed."""
    return current_orders(table(spark, root, "trade_orders")).select(*ORDER_COLUMNS)


ORDER_SNAPSHOT_MERGE_SQL = """
SELECT order_id, system_id, merchant_id, merchant_type, member_id, status,
       trade_time, updated_at, pay_amount, remark
FROM trade_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
"""


def daily_merchant_order_report(
    spark: SparkSession,
    root: str,
    statuses: Sequence[str] = REPORT_STATUSES,
    start: str = REPORT_START,
    end: str = REPORT_END,
) -> DataFrame:
    """Daily count of qualifying current orders per system, merchant and merchant type."""
    feed = table(spark, root, "trade_orders")
    orders = current_orders(feed, [*REPORT_KEYS, "status", "trade_time"])
    return daily_order_counts(orders, REPORT_KEYS, statuses, start, end).select(
        *REPORT_KEYS, "stat_date", "order_amount"
    )


def write_daily_merchant_order_report(
    spark: SparkSession,
    root: str,
    out_path: str,
    statuses: Sequence[str] = REPORT_STATUSES,
    start: str = REPORT_START,
    end: str = REPORT_END,
) -> DataFrame:
    """Run the report for the given statuses and window and write it as parquet at ``out_path``."""
    report = daily_merchant_order_report(spark, root, statuses, start, end)
    report.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


DAILY_MERCHANT_ORDER_REPORT_SQL = """
WITH latest AS (
  SELECT * FROM trade_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT system_id, merchant_id, merchant_type, CAST(trade_time AS DATE) AS stat_date,
       count(*) AS order_amount
FROM latest
WHERE status IN ('SUCCESS', 'REFUND', 'PARTIAL_REFUND')
  AND trade_time IS NOT NULL
  AND CAST(trade_time AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2015-10-15'
GROUP BY system_id, merchant_id, merchant_type, CAST(trade_time AS DATE)
"""


def filter_orders(
    spark: SparkSession,
    root: str,
    statuses: Sequence[str] = REPORT_STATUSES,
    start: str = REPORT_START,
    end: str = REPORT_END,
) -> DataFrame:
    """Every feed row in the given statuses whose trade day lies in ``[start, end]``."""
    feed = table(spark, root, "trade_orders")
    return filter_status_window(feed, statuses, start, end).select(*ORDER_COLUMNS)


FILTER_ORDERS_SQL = """
SELECT order_id, system_id, merchant_id, merchant_type, member_id, status,
       trade_time, updated_at, pay_amount, remark
FROM trade_orders
WHERE status IN ('SUCCESS', 'REFUND', 'PARTIAL_REFUND')
  AND CAST(trade_time AS DATE) BETWEEN DATE '2015-01-01' AND DATE '2015-10-15'
"""


def merchant_order_rows(
    spark: SparkSession, orders: DataFrame, merchant_id: str, view: str = "current_orders"
) -> tuple[DataFrame, int]:
    """Register ``orders`` for SQL and select one merchant's rows; returns rows and their count."""
    orders.createOrReplaceTempView(view)
    rows = spark.sql(
        f"SELECT * FROM {view} WHERE merchant_id = :merchant", args={"merchant": merchant_id}
    )
    return rows, rows.count()


def merchant_order_rows_sql(spark: SparkSession, root: str, merchant_id: str = BUSIEST_MERCHANT) -> DataFrame:
    """One merchant's current orders, selected in SQL over the registered current-orders table."""
    orders = order_snapshot_merge(spark, root)
    orders.createOrReplaceTempView("current_orders")
    return spark.sql(
        "SELECT * FROM current_orders WHERE merchant_id = :merchant", args={"merchant": merchant_id}
    )


MERCHANT_ORDER_ROWS_SQL = """
SELECT order_id, system_id, merchant_id, merchant_type, member_id, status,
       trade_time, updated_at, pay_amount, remark
FROM trade_orders
WHERE merchant_id = '1000000001'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
"""


def distinct_buyers_per_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Current orders, distinct buyers and guest orders per merchant."""
    feed = table(spark, root, "trade_orders")
    orders = current_orders(feed, ["merchant_id", "member_id"])
    return orders.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("member_id").alias("buyers"),
        F.count_if(F.col("member_id").isNull()).alias("guest_orders"),
    )


DISTINCT_BUYERS_PER_MERCHANT_SQL = """
WITH latest AS (
  SELECT * FROM trade_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT merchant_id, count(*) AS orders, count(DISTINCT member_id) AS buyers,
       count(*) FILTER (WHERE member_id IS NULL) AS guest_orders
FROM latest GROUP BY merchant_id
"""


def approx_distinct_buyers_daily(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per merchant and trade day over the whole feed.

    Versions and repeats share the order's member, so no de-duplication is
    needed; each group keeps a fixed-size sketch, whatever its row count.
    """
    feed = table(spark, root, "trade_orders").where(F.col("trade_time").isNotNull())
    return feed.groupBy("merchant_id", F.to_date("trade_time").alias("trade_date")).agg(
        F.approx_count_distinct("member_id", rsd).alias("buyers_approx")
    )


def version_history(feed: DataFrame) -> DataFrame:
    """Every version of every order with ``valid_to``, when the order's next version replaced it.

    Rows equal in (order_id, updated_at) are copies. The feed is dealt out by
    order once, which serves both the removal of copies and the search for the
    next version; an order has few versions.
    """
    versions = feed.repartition("order_id").dropDuplicates(["order_id", "updated_at"])
    later = Window.partitionBy("order_id").orderBy("updated_at")
    return versions.withColumn("valid_to", F.lead("updated_at").over(later))


def order_history(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The history table: for any moment, which version of each order was in force.

    A version holds from ``updated_at`` up to, not including, ``valid_to``
    (null: still in force). The table is written as parquet to ``out_path``,
    by default a new folder under the shared checkpoint location.
    """
    target = out_path or scratch_path(spark, "order-history")
    history = version_history(table(spark, root, "trade_orders").select(*ORDER_COLUMNS))
    history.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


ORDER_HISTORY_SQL = """
SELECT order_id, system_id, merchant_id, merchant_type, member_id, status, trade_time, updated_at, pay_amount, remark,
       lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to
FROM (SELECT DISTINCT ON (order_id, updated_at) * FROM trade_orders)
"""


def settled_member_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders of known members that were settled or refunded, with a known trade time."""
    orders = current_orders(table(spark, root, "trade_orders"), ["merchant_id", "member_id", "status", "trade_time"])
    known = F.col("trade_time").isNotNull() & F.col("member_id").isNotNull()
    return orders.where(F.col("status").isin(list(REPORT_STATUSES)) & known)


def buyer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant, how many of the buyers won in one month ordered again in each later month.

    A buyer's months at a merchant form one small set, built by a partial
    aggregate. Buyers with the same months are counted together before the
    sets are spread out to cohorts, so a large merchant costs no more than its
    number of different sets.
    """
    month = F.trunc("trade_time", "month")
    months = settled_member_orders(spark, root).groupBy("merchant_id", "member_id").agg(
        F.array_sort(F.collect_set(month)).alias("months")
    )
    alike = months.groupBy("merchant_id", "months").agg(F.count(F.lit(1)).alias("n"))
    return alike.select(
        "merchant_id", F.get("months", F.lit(0)).alias("cohort_month"), F.explode("months").alias("order_month"), "n"
    ).groupBy("merchant_id", "cohort_month", "order_month").agg(F.sum("n").alias("buyers"))


_SETTLED_SQL = """
WITH settled AS (
  SELECT * FROM (SELECT * FROM trade_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
  WHERE status IN ('SUCCESS', 'REFUND', 'PARTIAL_REFUND') AND trade_time IS NOT NULL AND member_id IS NOT NULL
)"""

BUYER_RETENTION_SQL = _SETTLED_SQL + """, m AS (
  SELECT DISTINCT merchant_id, member_id, CAST(date_trunc('month', trade_time) AS DATE) AS order_month FROM settled
), c AS (
  SELECT *, min(order_month) OVER (PARTITION BY merchant_id, member_id) AS cohort_month FROM m
)
SELECT merchant_id, cohort_month, order_month, count(*) AS buyers FROM c GROUP BY ALL
"""


def daily_purchase_counts(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Units of each item that each member bought per day, written partitioned by day (``dt``).

    ``max_num`` is the greatest count among the member's items of that day.
    An existing table at ``out_path`` keeps the days that this run has no rows
    for. By default a new folder under the shared checkpoint location is used.
    """
    bought = settled_member_orders(spark, root).select("order_id", "member_id", F.date_format("trade_time", "yyyyMMdd").alias("dt"))
    lines = drop_repeats(table(spark, root, "order_lines"), ["order_id", "line_no"], ["item_id", "qty"])
    counts = bought.join(lines, "order_id").groupBy("dt", "member_id", "item_id").agg(
        F.sum(F.coalesce("qty", F.lit(0))).cast("long").alias("num")
    )
    whole = counts.withColumn("max_num", F.max("num").over(Window.partitionBy("dt", "member_id")))
    target = out_path or scratch_path(spark, "purchase-counts")
    write_days(whole, target)
    schema = "member_id bigint, item_id bigint, num bigint, max_num bigint, dt string"
    return spark.read.schema(schema).parquet(target).select("dt", "member_id", "item_id", "num", "max_num")


def write_days(counts: DataFrame, path: str) -> None:
    """Write rows partitioned by ``dt``, replacing only the days that they belong to.

    Rows are dealt out by day and member, so a day is written by several tasks but not by all.
    """
    spread = F.pmod(F.xxhash64("member_id"), F.lit(FILES_PER_DAY))
    counts.repartition("dt", spread).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "dt"
    ).parquet(path)


DAILY_PURCHASE_COUNTS_SQL = _SETTLED_SQL + """, n AS (
  SELECT strftime(trade_time, '%Y%m%d') AS dt, member_id, item_id, CAST(sum(coalesce(qty, 0)) AS BIGINT) AS num
  FROM settled JOIN (SELECT DISTINCT ON (order_id, line_no) order_id, item_id, qty FROM order_lines) USING (order_id)
  GROUP BY ALL
)
SELECT *, max(num) OVER (PARTITION BY dt, member_id) AS max_num FROM n
"""


def fifths(df: DataFrame, column: str) -> F.Column:
    """The score of ``column``: 1 plus the whole fifths of all rows with a smaller value, so 1 to 5.

    The score only rises with the value, so the least value of each score says
    it all: rows are counted by value and compared with four literals.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranked = ordered_prefix(counts, ["value"], "n", "smaller")
    rows = df.count()
    starts = ranked.agg(
        *[F.min(F.when(F.col("smaller") * 5 >= F.lit(step * rows), F.col("value"))).alias(str(step)) for step in range(1, 5)]
    ).first()
    score = F.lit(1)
    for start in starts:
        if start is not None:
            score += (F.col(column) >= F.lit(start)).cast("int")
    return score


def member_value_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every buyer's last day, orders and amount spent, each scored from 1 to 5 against all buyers.

    Only current orders with status ``SUCCESS``, a known member and a known
    trade time count; refunded orders bring no value.
    """
    feed = table(spark, root, "trade_orders")
    orders = current_orders(feed, ["member_id", "status", "trade_time", "pay_amount"])
    paid = orders.where((F.col("status") == "SUCCESS") & F.col("trade_time").isNotNull() & F.col("member_id").isNotNull())
    members = cut_lineage(
        paid.groupBy("member_id").agg(
            F.unix_date(F.to_date(F.max("trade_time"))).alias("day"),
            F.count(F.lit(1)).alias("orders"),
            F.round(F.sum(F.coalesce("pay_amount", F.lit(0.0))), 2).alias("amount"),
        )
    )
    return members.select(
        "member_id", F.date_from_unix_date("day").alias("last_day"), "orders", "amount",
        fifths(members, "day").alias("recency"),
        fifths(members, "orders").alias("frequency"),
        fifths(members, "amount").alias("monetary"),
    )


MEMBER_VALUE_SCORES_SQL = """
WITH m AS (
  SELECT member_id, CAST(max(trade_time) AS DATE) AS last_day, count(*) AS orders,
         round(sum(coalesce(pay_amount, 0)), 2) AS amount
  FROM (SELECT * FROM trade_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
  WHERE status = 'SUCCESS' AND trade_time IS NOT NULL AND member_id IS NOT NULL
  GROUP BY member_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency,
       1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS monetary
FROM m
"""


def order_report_incremental(
    spark: SparkSession,
    root: str,
    report_path: str | None = None,
    checkpoint_path: str | None = None,
    statuses: Sequence[str] = REPORT_STATUSES,
    start: str = REPORT_START,
    end: str = REPORT_END,
) -> DataFrame:
    """The daily merchant order report maintained from ``trade_orders`` read as a stream.

    With the same ``report_path`` and ``checkpoint_path`` a later call picks
    up newly arrived feed files and updates only what they change.
    """
    from marketlens.streaming.order_report import run_incremental_report

    schema = table(spark, root, "trade_orders").schema
    # A stream reads folders: the table's own where it is one, else its parent's single file.
    fs, feed = fs_path(spark, f"{root}/trade_orders.parquet")
    is_folder = fs.getFileStatus(feed).isDirectory()
    report = run_incremental_report(
        spark,
        f"{root}/trade_orders.parquet" if is_folder else root,
        schema,
        report_path or scratch_path(spark, "order-report"),
        checkpoint_path or scratch_path(spark, "order-report-progress"),
        statuses,
        start,
        end,
        glob=None if is_folder else "trade_orders.parquet",
    )
    return report if report is not None else daily_merchant_order_report(spark, root).limit(0)


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """The parquet table ``name`` read as a stream of files, whether it is a folder or a single file."""
    fs, path = fs_path(spark, f"{root}/{name}.parquet")
    reader = spark.readStream.schema(table(spark, root, name).schema).option("maxFilesPerTrigger", files_per_batch)
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(f"{root}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def merchant_hourly_sales(
    spark: SparkSession, root: str, out_path: str | None = None, checkpoint_path: str | None = None
) -> DataFrame:
    """Orders, units and sales value per merchant and hour, from orders and lines that arrive as separate streams.

    With the same ``out_path`` and ``checkpoint_path`` a later call updates
    only the hours that newly arrived files change.
    """
    from marketlens.streaming.hourly_sales import run_hourly_sales

    return run_hourly_sales(
        table_stream(spark, root, "trade_orders"),
        table_stream(spark, root, "order_lines"),
        out_path or scratch_path(spark, "hourly-sales"),
        checkpoint_path or scratch_path(spark, "hourly-sales-progress"),
        REPORT_STATUSES,
    )


MERCHANT_HOURLY_SALES_SQL = """
SELECT o.merchant_id, date_trunc('hour', trade_time) AS sales_hour, count(DISTINCT order_id) AS orders,
       CAST(sum(coalesce(qty, 0)) AS BIGINT) AS units, sum(coalesce(qty, 0) * unit_price) AS amount
FROM (SELECT * FROM trade_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1) o
JOIN (SELECT DISTINCT ON (order_id, line_no) order_id, qty, unit_price FROM order_lines) USING (order_id)
WHERE status IN ('SUCCESS', 'REFUND', 'PARTIAL_REFUND') AND trade_time IS NOT NULL
GROUP BY ALL
"""
