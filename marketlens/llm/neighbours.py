"""Pair every row with the row that follows it in a global order, without a single-task window."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOWEST = -(1 << 63)


def with_next(rows: DataFrame, key: str, values: dict[str, str], buckets: int | None = None) -> DataFrame:
    """Add, for each ``new: column`` of ``values``, that column's value in the next row by falling ``key``.

    The last row is followed by the first. Null keys come last, rows with the
    same key follow each other by the hash of their values. The order is cut
    into ranges of the key; each range is one window group that also gets a
    copy of the first row of the range after it, so every row moves once.
    Only the ranges' bounds pass through the driver.
    """
    spark = rows.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(key).cast("long"), F.lit(LOWEST))
    keys = rows.select(order.alias("k"))
    bounds = keys.stat.approxQuantile("k", [i / buckets for i in range(1, buckets)], 0.2 / buckets)
    bounds = np.unique(np.array(bounds, dtype=np.float64)).astype(np.int64)

    @F.pandas_udf("int")
    def bucket(k: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, k.to_numpy(), side="left").astype(np.int32))

    tops = dict(keys.groupBy(bucket("k").alias("b")).agg(F.max("k")).collect())
    if not tops:
        return rows.select("*", *[F.lit(None).cast(rows.schema[c].dataType).alias(n) for n, c in values.items()])
    falling = sorted(tops, reverse=True)
    # The first row of a range is also needed at the end of the range before it.
    visits = {tops[b]: falling[i - 1] for i, b in enumerate(falling)}
    firsts = np.array(sorted(visits), dtype=np.int64)
    before = np.array([visits[k] for k in firsts.tolist()], dtype=np.int32)

    @F.pandas_udf("array<int>")
    def places(k: pd.Series) -> pd.Series:
        k = k.to_numpy()
        own = np.searchsorted(bounds, k, side="left")
        at = np.minimum(np.searchsorted(firsts, k), len(firsts) - 1)
        guest = firsts[at] == k
        return pd.Series([[a, before[i]] if g else [a] for a, i, g in zip(own, at, guest)])

    group = Window.partitionBy("_place").orderBy(
        "_guest", F.desc("_order"), F.xxhash64(*[F.col(c) for c in values.values()])
    )
    return (
        rows.withColumn("_order", order)
        .select("*", F.posexplode(places("_order")).alias("_guest", "_place"))
        .select("*", *[F.lead(c).over(group).alias(n) for n, c in values.items()])
        .where("_guest = 0")
        .drop("_order", "_guest", "_place")
    )
