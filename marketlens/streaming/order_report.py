"""The daily merchant order report, kept current while order versions stream in.

The feed is read with ``readStream``; Spark's checkpoint records which files
each micro-batch consumed, so a restart replays exactly the batches whose
commit was not recorded. Two ways keep the per-order state:

``merge`` (default, JVM only)
    ``foreachBatch`` reduces the batch to the newest version per order (one
    partially aggregated shuffle), full-outer-joins it with the previous
    version of the current-orders table on ``order_id`` and writes the new
    version as ``_orders/buckets=B/batch=N`` under the report folder,
    bucketed by ``order_id``, so the next batch reads it without shuffling
    it; only the batch's own orders are exchanged. Orders whose
    newest version changed emit ``-1`` for the group and day they were
    counted in and ``+1`` for the new one; the summed deltas are folded into
    the previous report version and written as ``batch=N``. Every batch
    still reads and rewrites the whole state, so it suits large triggers
    (``files_per_batch``) on large tables.

``keyed_state``
    ``applyInPandasWithState`` keyed by ``order_id`` keeps the newest
    version per order in Spark's state store and emits the same deltas. Its
    cost grows with the orders in a batch, not with the table, but each
    order passes through Python; it suits frequent small batches. For very
    many orders run it with the RocksDB state store provider
    (``spark.sql.streaming.stateStore.providerClass``).

Either way newer versions replace older ones whatever their arrival order,
repeats change nothing and no lateness limit applies. Re-running batch N
rewrites the same ``batch=N`` folders from the same inputs, so nothing is
counted twice.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.storagelevel import StorageLevel

from marketlens.operators.relational import day_between
from marketlens.session import fs_path, latest_partition

# The per-order function travels to executors by value, so they need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS = ["system_id", "merchant_id", "merchant_type", "stat_date"]

DELTA_SCHEMA = T.StructType(
    [
        T.StructField("system_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_type", T.StringType()),
        T.StructField("stat_date", T.DateType()),
        T.StructField("delta", T.LongType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("counted", T.BooleanType()),
        T.StructField("system_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_type", T.StringType()),
        T.StructField("stat_date", T.DateType()),
    ]
)


def _version_micros(col: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})")


def prepare_versions(feed: DataFrame, statuses: Sequence[str], start: str, end: str) -> DataFrame:
    """Per feed row: order, version time, report group, day and whether it qualifies."""
    qualifies = F.col("status").isin(list(statuses)) & day_between(feed, "trade_time", start, end)
    return feed.select(
        "order_id",
        _version_micros("updated_at").alias("version"),
        F.coalesce(qualifies, F.lit(False)).alias("qualifies"),
        "system_id",
        "merchant_id",
        "merchant_type",
        F.to_date("trade_time").alias("stat_date"),
    )


_DELTA_COLUMNS = [f.name for f in DELTA_SCHEMA.fields]


def _order_deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Report deltas for one order when a newer version than the one held arrives.

    Input rows are ``(order_id, version, qualifies, system_id, merchant_id,
    merchant_type, stat_date)``; an order has a handful of rows, so plain
    tuples are cheaper here than pandas indexing.
    """
    newest = None
    for pdf in batches:
        for row in pdf.itertuples(index=False, name=None):
            if newest is None or row[1] > newest[1]:
                newest = row
    if newest is None:
        return
    held = state.get if state.exists else None
    if held is not None and held[0] >= newest[1]:
        return
    out = []
    if held is not None and held[1]:
        out.append((held[2], held[3], held[4], held[5], -1))
    counted = bool(newest[2])
    if counted:
        out.append((newest[3], newest[4], newest[5], newest[6], 1))
    state.update((int(newest[1]), counted, newest[3], newest[4], newest[5], newest[6] if counted else None))
    if out:
        yield pd.DataFrame.from_records(out, columns=_DELTA_COLUMNS)


def read_report(spark: SparkSession, report_path: str) -> DataFrame | None:
    """The newest committed version of the incrementally kept report."""
    b = latest_partition(spark, report_path, "batch")
    if b is None:
        return None
    return spark.read.parquet(f"{report_path.rstrip('/')}/batch={b}").select(*KEYS, "order_amount")


def _fold(report_path: str):
    def fold(deltas: DataFrame, batch_id: int) -> None:
        spark = deltas.sparkSession
        change = deltas.groupBy(*KEYS).agg(F.sum("delta").alias("order_amount"))
        prev_id = latest_partition(spark, report_path, "batch", before=batch_id)
        if prev_id is not None:
            prev = spark.read.parquet(f"{report_path.rstrip('/')}/batch={prev_id}").select(*KEYS, "order_amount")
            change = prev.unionByName(change)
        merged = change.groupBy(*KEYS).agg(F.sum("order_amount").alias("order_amount")).where("order_amount != 0")
        merged.write.mode("overwrite").parquet(f"{report_path.rstrip('/')}/batch={batch_id}")

    return fold


# Fields compared to pick an order's newest version: the version time first,
# the rest only break ties, in the same order as the batch report.
VERSION_FIELDS = ["updated_at", "system_id", "merchant_id", "merchant_type", "status", "trade_time"]


def _counted(v: str, statuses: Sequence[str], start: str, end: str) -> F.Column:
    """Whether the version struct ``v`` qualifies for the report (null struct: no)."""
    trade = F.col(f"{v}.trade_time")
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    ok = F.col(f"{v}.status").isin(list(statuses)) & F.to_date(trade).between(lo, hi)
    return F.coalesce(F.col(v).isNotNull() & ok, F.lit(False))


def _placed(v: str, sign: int) -> list[F.Column]:
    return [
        F.col(f"{v}.system_id").alias("system_id"),
        F.col(f"{v}.merchant_id").alias("merchant_id"),
        F.col(f"{v}.merchant_type").alias("merchant_type"),
        F.to_date(F.col(f"{v}.trade_time")).alias("stat_date"),
        F.lit(sign).cast("long").alias("delta"),
    ]


def _state_buckets(spark: SparkSession, state_path: str, wanted: int | None) -> int:
    """The bucket count of the current-orders table: fixed by its first version."""
    fs, root = fs_path(spark, state_path)
    if fs.exists(root):
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("buckets=") and name[8:].isdigit():
                return int(name[8:])
    return wanted or int(spark.conf.get("spark.sql.shuffle.partitions"))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _join_state(spark: SparkSession, newest: DataFrame, name: str, path: str, buckets: int) -> DataFrame:
    """``(order_id, old, new)``: the state version at ``path`` full-outer-joined with the batch's newest versions.

    Registered under ``name`` with its bucketing, the state version is joined
    without shuffling it: only the batch's orders are exchanged. The caller
    drops the registration.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} (order_id {newest.schema['order_id'].dataType.simpleString()}, "
        f"v {newest.schema['new'].dataType.simpleString()}) USING parquet "
        f"CLUSTERED BY (order_id) INTO {buckets} BUCKETS LOCATION {_sql_text(path)}"
    )
    held = spark.table(name).select("order_id", F.col("v").alias("old"))
    known = F.col("order_id").isNotNull()
    joined = held.where(known).join(newest.where(known), "order_id", "full_outer")
    # Rows without an order id are one order, as in the batch report. An
    # equi-join never matches nulls, so that order (at most one row per
    # side) is paired with a null-safe join of its own.
    h, n = held.where(~known).alias("h"), newest.where(~known).alias("n")
    unknown = h.join(n, F.col("h.order_id").eqNullSafe(F.col("n.order_id")), "full_outer").select(
        F.lit(None).cast(newest.schema["order_id"].dataType).alias("order_id"), "old", "new"
    )
    return joined.unionByName(unknown)


def _fold_merge(report_path: str, statuses: Sequence[str], start: str, end: str, state_buckets: int | None):
    root = report_path.rstrip("/")
    state_path = f"{root}/_orders"
    # Catalog names under which state versions are registered while a batch
    # runs; the registrations are dropped afterwards, the folders stay.
    table_prefix = "marketlens_orders_" + hashlib.md5(state_path.encode()).hexdigest()[:16]
    written: list[int] = []

    def fold(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        buckets = _state_buckets(spark, state_path, state_buckets)
        versions = f"{state_path}/buckets={buckets}"
        version = F.struct(*[F.col(c) for c in VERSION_FIELDS])
        newest = batch.groupBy("order_id").agg(F.max(version).alias("new"))
        prev_id = latest_partition(spark, versions, "batch", before=batch_id)
        prev_name, new_name = f"{table_prefix}_{prev_id}", f"{table_prefix}_{batch_id}"
        if prev_id is None:
            joined = newest.select("order_id", F.lit(None).cast(newest.schema["new"].dataType).alias("old"), "new")
        else:
            joined = _join_state(spark, newest, prev_name, f"{versions}/batch={prev_id}", buckets)
        joined = joined.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            spark.sql(f"DROP TABLE IF EXISTS {new_name}")
            (
                joined.select("order_id", F.greatest("old", "new").alias("v"))
                .write.bucketBy(buckets, "order_id")
                .mode("overwrite")
                .option("path", f"{versions}/batch={batch_id}")
                .saveAsTable(new_name)
            )
            changed = joined.where(F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new") > F.col("old"))))
            deltas = changed.where(_counted("old", statuses, start, end)).select(*_placed("old", -1)).unionByName(
                changed.where(_counted("new", statuses, start, end)).select(*_placed("new", 1))
            )
            _fold(report_path)(deltas, batch_id)
        finally:
            joined.unpersist()
            spark.sql(f"DROP TABLE IF EXISTS {prev_name}")
            spark.sql(f"DROP TABLE IF EXISTS {new_name}")
        # A replay of this batch reads state ``prev_id``; versions this run
        # wrote before that are no longer needed by anything.
        fs, _ = fs_path(spark, versions)
        for old_id in [b for b in written if prev_id is not None and b < prev_id]:
            fs.delete(fs_path(spark, f"{versions}/batch={old_id}")[1], True)
            written.remove(old_id)
        written.append(batch_id)

    return fold


def run_incremental_report(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    report_path: str,
    checkpoint_path: str,
    statuses: Sequence[str],
    start: str,
    end: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    method: str = "merge",
    state_buckets: int | None = None,
) -> DataFrame | None:
    """Consume every feed file now in ``source_dir`` and return the updated report.

    Restarting with the same ``checkpoint_path`` and ``report_path`` resumes
    from the saved progress and processes only files it has not committed.
    ``method`` is ``merge`` or ``keyed_state`` (see the module notes); one
    report folder must always be kept with the same method. ``state_buckets``
    sizes the merged current-orders table (default: the session's shuffle
    partitions); it is fixed when the first version is written.
    """
    if method not in ("merge", "keyed_state"):
        raise ValueError(f"unknown method {method!r}")
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    feed = reader.parquet(source_dir)
    if method == "merge":
        stream, fold = feed.select("order_id", *VERSION_FIELDS), _fold_merge(report_path, statuses, start, end, state_buckets)
    else:
        stream = prepare_versions(feed, statuses, start, end).groupBy("order_id").applyInPandasWithState(
            _order_deltas, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
        )
        fold = _fold(report_path)
    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_report(spark, report_path)
