"""Wide-column store cells as a table: key-range scans with chosen cells decoded.

Cells are rows ``(row_key, family, qualifier, value binary, cell_ts)``. A scan
keeps keys in ``[start, stop)`` (compared as text, pushed to the parquet
scan), takes the newest version of each cell and pivots the chosen cells
into columns with one aggregation per row key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decode_utf8(value: F.Column) -> F.Column:
    """Bytes as text, or null when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def scan_key_range(
    cells: DataFrame,
    start: str | None,
    stop: str | None,
    columns: Sequence[tuple[str, str]],
) -> DataFrame:
    """One row per row key in ``[start, stop)`` with any cell; chosen cells decoded as text.

    A bound that is None leaves that end of the range open.
    ``columns`` lists ``(family, qualifier)`` pairs; each becomes a string
    column named after the qualifier, holding the newest version (ties to the
    greater bytes), or null if absent or not valid UTF-8.
    """
    in_range = cells if start is None else cells.where(F.col("row_key") >= F.lit(start))
    in_range = in_range if stop is None else in_range.where(F.col("row_key") < F.lit(stop))
    aggs = []
    for family, qualifier in columns:
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        newest = F.max(F.when(hit, F.struct("cell_ts", "value")))
        aggs.append(decode_utf8(newest["value"]).alias(qualifier))
    return in_range.groupBy("row_key").agg(*aggs)
