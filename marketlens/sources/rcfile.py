"""Hive-format RCFile tables with text cells, through the session's table catalog.

RCFile is a Hive storage format, so both writing and reading need a session
built with Hive support (``enableHiveSupport()``); any metastore works,
including an embedded one private to the process. Cells use the columnar
text SerDe, so every value reads back as the text that was written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_SERDE = "org.apache.hadoop.hive.serde2.columnar.ColumnarSerDe"


def require_catalog(spark: SparkSession) -> None:
    """Fail with a clear message when the session has no Hive table catalog."""
    impl = spark.conf.get("spark.sql.catalogImplementation", "in-memory")
    if impl != "hive":
        raise RuntimeError(
            "RCFile tables need a SparkSession created with enableHiveSupport(); "
            f"this session's catalog is '{impl}'"
        )


def write_rcfile_table(spark: SparkSession, df: DataFrame, table_name: str, location: str) -> None:
    """Store ``df`` (string columns) as an external RCFile table with text cells at ``location``."""
    require_catalog(spark)
    cols = ", ".join(f"`{c}` STRING" for c in df.columns)
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    spark.sql(
        f"CREATE EXTERNAL TABLE {table_name} ({cols}) ROW FORMAT SERDE '{TEXT_SERDE}' "
        f"STORED AS RCFILE LOCATION '{location}'"
    )
    df.select(*[F.col(c).cast("string") for c in df.columns]).write.insertInto(table_name, overwrite=True)


def read_rcfile(spark: SparkSession, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of an RCFile table as string columns."""
    require_catalog(spark)
    df = spark.table(table_name)
    return df.select(*(columns or df.columns))


def read_merchant_baskets(spark: SparkSession, table_name: str, merchant_col: str = "merchant_id") -> DataFrame:
    """Merchant baskets from a table whose first cell is the merchant and the rest one item each.

    Items are the non-null item cells in column order; the merchant id is
    never taken as an item.
    """
    df = read_rcfile(spark, table_name)
    items = [c for c in df.columns if c != merchant_col]
    arr = F.filter(F.array(*[F.col(c) for c in items]), lambda x: x.isNotNull())
    return df.select(F.col(merchant_col).alias("merchant_id"), arr.alias("items"))
