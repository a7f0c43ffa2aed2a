"""Search-index documents exported as JSON lines, loaded as a table and queried in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.files import read_documents

GOODS_DOCUMENT_SCHEMA = "id string, merchant_id string, item_name string, category string, list_price double"


def merchant_documents(spark: SparkSession, path: str, merchant_id: str,
                       schema: str = GOODS_DOCUMENT_SCHEMA, view: str = "goods_documents") -> DataFrame:
    """The documents of one merchant from exported JSON lines at ``path``."""
    read_documents(spark, path, schema).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} WHERE merchant_id = :merchant", args={"merchant": merchant_id})
