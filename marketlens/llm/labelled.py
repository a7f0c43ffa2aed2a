"""The labelled rows a classifier may learn from, as a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: str, parts: int) -> Column:
    """The part of a fixed split that an id falls into: the CRC-32 of its decimal text modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % parts


def training_texts(
    docs: DataFrame, labels: DataFrame, label: str, allowed: Column, most: int, text: str, id_col: str
) -> DataFrame:
    """Up to ``most`` labelled rows as (``text``, ``label`` 0 or 1), the same ones on every run.

    Only rows of ``labels`` that are ``allowed`` count; rows without a label,
    an id or a text are left out. The sample is a uniform one by hashed id,
    so the model costs the same whatever the size of the corpus.
    """
    chosen = (
        labels.where(allowed & F.col(label).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.max(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(most)
    )
    # At most ``most`` short rows.
    found = docs.select(id_col, F.col(text).alias("_text")).join(F.broadcast(chosen), id_col)
    return found.where(F.col("_text").isNotNull()).select(
        F.col("_text").alias("text"), F.col("_label").alias("label"), F.col(id_col).alias("id")
    )
