"""Relational building blocks: versions, filters, keyed splits, ranking, global order.

All of these are declarative DataFrame plans. Where an ordering over the whole
table is needed (consecutive indices, ranks, cumulative counts), the work is
split into value-range buckets so that no window ever runs in a single task.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(names: str | Iterable[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def drop_repeats(df: DataFrame, keys: str | Iterable[str], columns: Sequence[str] | None = None,
                 by_key: bool = False) -> DataFrame:
    """One row per key, for tables whose rows equal in ``keys`` are exact copies.

    Because such rows are identical, ``distinct`` over the key and the wanted
    ``columns`` removes exactly the copies. It plans as a hash aggregate with
    map-side combine; ``dropDuplicates`` would need ``first()`` buffers over
    string columns, which fall back to a sort-based aggregate. With
    ``by_key`` the rows are first hash-partitioned on the key alone, so later
    per-key aggregations (say, per document and term) need no new shuffle.
    """
    keys = _cols(keys)
    cols = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    out = df.select(*keys, *cols)
    if by_key:
        out = out.repartition(*keys)
    return out.distinct()


def latest_versions(
    df: DataFrame,
    key: str | Iterable[str],
    version: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The row with the greatest ``version`` per ``key``.

    Written as one hash aggregate of ``max(struct(version, ...))``: the
    partial aggregate keeps one candidate per key and map task, so only
    surviving versions are shuffled, and the struct comparison is exact and
    deterministic (ties on ``version`` fall to the remaining fields).
    """
    keys = _cols(key)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    rest = [c for c in columns if c not in keys and c != version]
    packed = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in rest]))
    out = df.groupBy(*keys).agg(packed.alias("_latest"))
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [version, *rest]])


def _time_literal(dtype: T.DataType, day: _dt.date) -> Column:
    text = day.strftime("%Y-%m-%d 00:00:00")
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(f"TIMESTAMP_NTZ'{text}'")
    if isinstance(dtype, T.DateType):
        return F.expr(f"DATE'{day.isoformat()}'")
    return F.expr(f"TIMESTAMP'{text}'")


def _as_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def day_between(df: DataFrame, time_col: str, start: str | _dt.date, end: str | _dt.date) -> Column:
    """``to_date(time_col) BETWEEN start AND end`` as a half-open range on the raw column.

    Bounding the raw timestamp (instead of a derived date) lets the predicate
    reach the parquet scan as a pushed filter.
    """
    lo, hi = _as_date(start), _as_date(end) + _dt.timedelta(days=1)
    dtype = df.schema[time_col].dataType
    c = F.col(time_col)
    return (c >= _time_literal(dtype, lo)) & (c < _time_literal(dtype, hi))


def filter_status_window(
    df: DataFrame,
    statuses: Sequence[str],
    start: str | _dt.date,
    end: str | _dt.date,
    status_col: str = "status",
    time_col: str = "trade_time",
) -> DataFrame:
    """Rows in the given statuses (exact match) whose day lies in ``[start, end]``."""
    return df.where(F.col(status_col).isin(list(statuses)) & day_between(df, time_col, start, end))


def top_k_per_group(
    df: DataFrame,
    keys: str | Iterable[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k without gaps.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a hot group sends only ``k`` rows per map task.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def limit_groups(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows of the first ``n`` distinct ``key`` values in key order."""
    first = df.select(key).distinct().orderBy(key).limit(n)
    return df.join(first, on=key, how="left_semi").select(*df.columns)


def key_fraction(keys: Sequence[str | Column], seed: int) -> Column:
    """A uniform number in [0, 1) that depends only on the key values and seed."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), *cols)
    scale = float(1 << 53)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(scale)


def split_by_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = 111,
    labels: Sequence[str] = ("train", "test"),
    out: str = "split",
) -> DataFrame:
    """Label each row with a side of a seeded split decided by its key alone.

    Unlike ``randomSplit`` the answer does not depend on partitioning or task
    retries, so recomputation after a lost executor gives the same sides.
    """
    total = float(sum(weights))
    u = key_fraction(keys, seed)
    expr = None
    acc = 0.0
    for w, label in zip(weights[:-1], labels[:-1]):
        acc += w / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(labels[-1]) if expr is None else expr.otherwise(F.lit(labels[-1]))
    return df.withColumn(out, expr)


def _bucket_column(df: DataFrame, col: str, buckets: int) -> tuple[DataFrame, Column]:
    """Value-range bucket of ``col`` from approximate quantiles; nulls go to bucket 0.

    Returns the frame with a helper column, and the bucket expression.
    """
    if buckets <= 1:
        return df, F.lit(0)
    probs = [i / buckets for i in range(1, buckets)]
    # The error shrinks with the buckets, or more of them would bring no finer ranges.
    bounds = sorted(set(df.approxQuantile(col, probs, min(0.001, 0.2 / buckets))))
    if not bounds:
        return df, F.lit(0)
    from pyspark.ml.feature import Bucketizer

    # Bucketizer puts x in [b_i, b_i+1); nudging each bound up keeps ties of
    # a bound in the lower bucket.
    splits = [float("-inf"), *[float(b) for b in bounds], float("inf")]
    splits = [splits[0]] + [math.nextafter(b, math.inf) for b in splits[1:-1]] + [splits[-1]]
    staged = df.withColumn("_bval", F.coalesce(F.col(col).cast("double"), F.lit(float("-inf"))))
    out = Bucketizer(splits=splits, inputCol="_bval", outputCol="_bidx").transform(staged).drop("_bval")
    return out, F.col("_bidx").cast("int")


def _default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def ordered_prefix(
    df: DataFrame,
    order_cols: Sequence[str],
    weight: str | None = None,
    out: str = "prefix",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (or the row count) over all rows before each row.

    The global order is cut into value-range buckets of the first order
    column; each bucket is ranked by its own window task and shifted by the
    totals of the buckets below it, which are a few numbers per bucket. With
    unique order keys and no weight this is a consecutive 0-based index.
    """
    from marketlens.session import cut_lineage

    buckets = buckets or _default_buckets(df)
    # Three passes read the input (quantiles, bucket totals, the ranking), so
    # it is materialised once rather than recomputed by each.
    df = cut_lineage(df)
    df, b = _bucket_column(df, order_cols[0], buckets)
    staged = df.withColumn("_bucket", b).drop("_bidx")
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c) for c in order_cols])
    if weight is None:
        within = F.row_number().over(w) - 1
        totals = staged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_t"))
    else:
        within = F.coalesce(
            F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )
        totals = staged.groupBy("_bucket").agg(F.sum(weight).alias("_t"))
    sizes = {r["_bucket"]: r["_t"] or 0 for r in totals.collect()}
    offsets, acc = [], 0
    for i in range(max(sizes, default=0) + 1):
        offsets.append(acc)
        acc += sizes.get(i, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_bucket") + 1)
    return staged.withColumn(out, offset + within).drop("_bucket")


def index_rows(df: DataFrame, order_by: str | Sequence[str], out: str = "doc_index") -> DataFrame:
    """Consecutive 0-based row numbers in ``order_by`` order (keys must be unique)."""
    return ordered_prefix(df, _cols(order_by), None, out).withColumn(out, F.col(out).cast("long"))


def run_sql(spark, text: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Register ``tables`` under their names and run ``text`` with named parameters ``:name``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})


def join_predictions(actual: DataFrame, predicted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Actual and predicted values side by side; unscored pairs drop out, repeated keys multiply."""
    return actual.join(predicted, list(keys), "inner")
