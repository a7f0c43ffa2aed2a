"""Deal documents into shards that all hold the corpus mixture.

Proportional stratified interleaving: rows are shuffled by a seeded hash
within their source, each gets its fractional rank there, and the order by
fractional rank is cut into equal shards. Any stretch of that order holds
every source in proportion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _unit(h: Column) -> Column:
    """A 64-bit hash as a number from 0 up to 1."""
    return F.shiftrightunsigned(h, 11) / F.lit(float(1 << 53))


def _ranked(rows: DataFrame, groups: list[str], order: list[str], slices: int, out: str, total: str) -> DataFrame:
    """Rank rows within ``groups`` by ``order``, whose first column is spread evenly over 0 to 1.

    A group of any size is cut into slices of that range, each ranked by its
    own task and shifted by the sizes of the slices before it.
    """
    cut = rows.withColumn("_slice", F.floor(F.col(order[0]) * slices).cast("int"))
    keys = [*groups, "_slice"]
    sizes = cut.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # One row per slice of a group: never more rows in a window group than there are slices.
    below = Window.partitionBy(*groups or [F.lit(0)]).orderBy("_slice")
    sizes = sizes.select(
        *[F.col(k).alias(f"_{k}_") for k in keys],
        (F.sum("_n").over(below) - F.col("_n")).alias("_below"),
        F.sum("_n").over(Window.partitionBy(*groups or [F.lit(0)])).alias(total),
    )
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    joined = cut.withColumn("_within", within).join(sizes, [F.col(k) == F.col(f"_{k}_") for k in keys])
    return joined.withColumn(out, F.col("_below") + F.col("_within") - 1).drop(
        "_within", "_below", "_slice", *[f"_{k}_" for k in keys]
    )


def assign_shards(
    rows: DataFrame, shards: int, source: str = "source", seed: int = 17, slices: int | None = None
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0) to every row.

    Shard sizes differ by one row at most and each source is spread over the
    shards in proportion. Rows without a source form a stratum of their own;
    equal rows keep separate slots; fewer rows than shards leave shards empty.
    The columns ``shard`` and ``slot`` of the input, if any, are replaced.
    """
    slices = slices or 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    packed = rows.select(F.struct(*names).alias("_row"))
    mixed = packed.select(
        "_row",
        F.xxhash64(f"_row.{source}").alias("_source"),
        _unit(F.xxhash64(F.lit(seed), "_row")).alias("_u"),
    )
    ranked = _ranked(mixed, ["_source"], ["_u"], slices, "_rank", "_of")
    # Each source starts at an offset of its own, or all one-row sources would meet in the middle.
    phase = _unit(F.xxhash64(F.lit(seed), F.lit("phase"), "_source"))
    placed = ranked.select("_row", "_u", ((F.col("_rank") + phase) / F.col("_of")).alias("_share"))
    dealt = _ranked(placed, [], ["_share", "_u"], slices, "_at", "_all")
    shard = F.expr(f"(_at * {shards}) div _all")
    first = F.expr(f"(shard * _all + {shards - 1}) div {shards}")
    return (
        dealt.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("_at") - first).cast("long"))
        .select("_row.*", "shard", "slot")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write each shard as a folder ``shard=N`` whose rows follow their slots."""
    assigned.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
