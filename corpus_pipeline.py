"""The training-corpus pipeline: from raw documents to packed token windows.

``STAGES`` names the steps in order. Each takes the session, the documents its
predecessor kept and the warehouse folder, and returns a DataFrame that is
written before the next step reads it. All but the last return documents with
the columns they came with. A null text counts as empty, repeated rows as
documents of their own, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import credentials, jobs, neardup, packing, passages, repetition
from marketlens.session import scratch_path, table



def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a row number that stays the same however often they are read, and its column's name."""
    row = "_row_number"
    while row in docs.columns:
        row += "_"
    path = scratch_path(spark, "documents")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), row


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are long enough and do not mostly repeat themselves; null and empty ones go."""
    return docs.where(repetition.is_kept(F.col("text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every class of near copies; of equal rows the first one stays."""
    docs, row = _numbered(spark, docs)
    others = neardup.near_duplicate_classes(docs, id_col=row).where(~F.col("is_first"))
    return docs.join(others.select(row), row, "left_anti").drop(row)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has; documents left without a word go."""
    docs, row = _numbered(spark, docs)
    return passages.without_repeats(docs, "text", "doc_id", row).drop(row)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that look live; texts without any stay as they are."""
    return credentials.mask_credentials(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token windows of the remaining documents, one row per piece."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to shared storage and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
