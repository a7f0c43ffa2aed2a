"""File sources and sinks: text lines, delimited records, baskets, vectors, LIBSVM, JSON.

Readers take explicit schemas and fail fast on malformed input, so a bad
field stops the job instead of turning into a silent null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.text import java_split


def read_lines(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """One row per line (``value``); optionally the file each line came from (``path``)."""
    df = spark.read.text(path)
    if with_path:
        df = df.select(F.col("_metadata.file_path").alias("path"), "value")
    return df


def read_tree(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every text file under ``root`` (recursively) as ``(path, value)`` lines."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(root).select(F.col("_metadata.file_path").alias("path"), "value")


def read_numbered_lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every text line under ``root`` as ``(path, line_no, line)``; ``path`` is relative to ``root``.

    Files are read in parallel splits. A line's number is the number of
    lines in the earlier splits of its file plus its position inside its own
    split; positions come from the scan order (row ids are consecutive within
    a split), so no window over lines and no per-file task is needed. The
    scan is materialised once so the row ids cannot change between passes.
    """
    from urllib.parse import urlparse

    from marketlens.session import cut_lineage

    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    base = urlparse(root).path.rstrip("/") + "/"
    full = F.col("_metadata.file_path")
    rel = F.expr(f"substring(_metadata.file_path, instr(_metadata.file_path, '{base}') + {len(base)})")
    scanned = cut_lineage(
        reader.text(root).select(
            rel.alias("path"),
            full.alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
            F.col("value").alias("line"),
        )
    )
    blocks = scanned.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    # One row per file split: earlier splits of the same file give the offset.
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = scanned.join(offsets, ["_file", "_block"])
    line_no = F.col("_off") + (F.col("_seq") - F.col("_first")) + 1
    return numbered.select("path", line_no.cast("long").alias("line_no"), "line")


def read_partition(spark: SparkSession, root: str, column: str, value: str, fmt: str = "parquet") -> DataFrame:
    """One partition of a ``column=value`` directory layout; other partitions are never listed into the scan."""
    return spark.read.format(fmt).load(root).where(F.col(column) == F.lit(value))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    """Headerless delimited records with a fixed schema; malformed lines fail the read."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("quote", "")
        .csv(path)
    )


def read_baskets(spark: SparkSession, path: str, sep: str = ",", item_type: str = "string") -> DataFrame:
    """Ragged basket lines to ``items`` arrays, split with Java's trailing-empty rule."""
    items = java_split("value", sep)
    if item_type != "string":
        items = items.cast(f"array<{item_type}>")
    return spark.read.text(path).select(items.alias("items"))


def read_vectors(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """Lines of separated numbers to dense ``features array<double>``; a non-number fails the read."""
    def number(x: Column) -> Column:
        v = x.try_cast("double")
        return F.when(v.isNull(), F.raise_error(F.concat(F.lit("not a number: "), x))).otherwise(v)

    return spark.read.text(path).select(F.transform(java_split("value", sep), number).alias("features"))


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """LIBSVM examples (1-based indices) to ``label double, features array<double>``."""
    df = spark.read.format("libsvm").option("numFeatures", str(num_features)).load(path)
    return df.select(F.col("label").cast("double"), vector_to_array("features").alias("features"))


def read_documents(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON-lines documents (one per line) with a fixed schema; absent fields are null."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def _joined(cols: Sequence[Column], sep: str) -> Column:
    """One text line per row; a null value is an empty field, so later fields keep their place."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def write_text(df: DataFrame, path: str, columns: Sequence[str] | None = None, sep: str = ",",
               single_file: bool = False) -> None:
    """Write rows as text lines (``columns`` joined by ``sep``).

    Parts are written in parallel; ``single_file`` funnels the output through
    one task and should only be asked for when the result is known to be small.
    """
    cols = list(columns or df.columns)
    line = _joined([F.col(c) for c in cols], sep)
    out = df.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\x01", partition_by: Sequence[str] = ()) -> None:
    """Write delimited text, one folder per value of ``partition_by``; arrays as ``[a, b]``."""
    cols = []
    for f in df.schema.fields:
        if f.name in partition_by:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.ArrayType):
            c = F.concat(F.lit("["), F.array_join(c.cast("array<string>"), ", "), F.lit("]"))
        cols.append(c)
    out = df.select(*partition_by, _joined(cols, sep).alias("value"))
    out.write.mode("overwrite").partitionBy(*partition_by).text(path)


def read_jdbc(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Result of ``query`` on an external SQL engine as a distributed table.

    With a numeric ``partition_column`` and bounds, the query is read by
    ``partitions`` parallel range queries instead of one cursor.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    return reader.load()
