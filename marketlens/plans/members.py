"""Member-store jobs: profile rows read from a row-key range of the cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import table
from marketlens.sources.cells import scan_key_range

PROFILE_CELLS = [("info", "id"), ("info", "level"), ("info", "city")]


def member_key_range_scan(spark: SparkSession, root: str, start: str | None = "100", stop: str | None = "200") -> DataFrame:
    """Members whose row key lies in ``[start, stop)`` (None: open), with id, level and city decoded."""
    rows = scan_key_range(table(spark, root, "member_cells"), start, stop, PROFILE_CELLS)
    return rows.select(
        "row_key",
        F.col("id").try_cast("long").alias("member_id"),
        "level",
        "city",
    )


MEMBER_KEY_RANGE_SCAN_SQL = """
WITH r AS (SELECT * FROM member_cells WHERE row_key >= '100' AND row_key < '200'),
newest AS (
  SELECT row_key, qualifier, arg_max(value, (cell_ts, value)) AS value
  FROM r WHERE family = 'info' AND qualifier IN ('id', 'level', 'city')
  GROUP BY row_key, qualifier
),
txt AS (SELECT row_key, qualifier, CASE WHEN try(decode(value)) IS NOT NULL THEN decode(value) END AS v FROM newest)
SELECT k.row_key,
       TRY_CAST(max(v) FILTER (WHERE qualifier = 'id') AS BIGINT) AS member_id,
       max(v) FILTER (WHERE qualifier = 'level') AS level,
       max(v) FILTER (WHERE qualifier = 'city') AS city
FROM (SELECT DISTINCT row_key FROM r) k LEFT JOIN txt USING (row_key)
GROUP BY k.row_key
"""
