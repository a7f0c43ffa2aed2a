"""A fixed-size filter for large sets of 64-bit keys, to drop most rows before a join.

Each key sets two bits. A key that is in the set always passes; others pass
rarely while the set is small for the filter. The join that follows settles
the rest, so a full filter costs time but never changes a result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits per key aimed at, and the bounds of the filter: 8 KB to 32 MB.
SPARE = 16
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 28
# Bits that a task puts together before they are sent.
PAGE = 1 << 16


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of keys, built by Spark in pages of bits."""
    wanted = SPARE * keys.count()
    bits = LEAST_BITS
    while bits < min(wanted, MOST_BITS):
        bits *= 2

    def page(rows: pd.DataFrame) -> pd.DataFrame:
        marked = np.zeros(PAGE, dtype=np.uint8)
        marked[rows["slot"].to_numpy() % PAGE] = 1
        return pd.DataFrame({"page": rows["page"].iloc[:1], "bits": [np.packbits(marked, bitorder="little").tobytes()]})

    key = F.col(column)
    slots = F.explode(F.array(*[x.bitwiseAND(F.lit(bits - 1)) for x in (key, F.shiftrightunsigned(key, 32))])).alias("slot")
    paged = keys.where(key.isNotNull()).select(slots).select("slot", F.floor(F.col("slot") / PAGE).alias("page"))
    out = np.zeros((bits // PAGE, PAGE // 64), dtype=np.uint64)
    pages = paged.groupBy("page").applyInPandas(page, "page bigint, bits binary").toArrow()
    for number, found in zip(pages["page"].to_pylist(), pages["bits"]):
        out[number] = np.frombuffer(found.as_buffer(), np.uint64)
    return out.ravel()


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the filter's set."""
    keys = keys.astype(np.uint64)
    found = np.ones(len(keys), dtype=bool)
    for part in (keys, keys >> np.uint64(32)):
        slot = part & np.uint64(64 * len(bits) - 1)
        found &= (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
    return found


def may_be_among(keys: DataFrame, column: str, key: Column) -> Column:
    """False for most values of ``key`` that the column of ``keys`` lacks, true for all that it has."""
    sent = keys.sparkSession.sparkContext.broadcast(key_filter(keys, column))

    @F.pandas_udf("boolean")
    def may_be(values: pd.Series) -> pd.Series:
        return pd.Series(passes(sent.value, values.to_numpy()))

    return may_be(key)
