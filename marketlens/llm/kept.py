"""Intermediate tables written to the shared folder, so that a lost executor repeats one step only."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import fs_path, scratch_path, shuffle_files_removed


class Kept:
    """A DataFrame written as Parquet and read back as ``rows``.

    ``remove`` deletes the folder that this object has written, once nothing
    reads it any more; long chains of steps then need little disk.
    """

    def __init__(self, df: DataFrame, name: str = "step"):
        self.spark = df.sparkSession
        self.path = scratch_path(self.spark, name)
        with shuffle_files_removed(self.spark):
            df.write.parquet(self.path)
        self.rows = self.spark.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        fs, path = fs_path(self.spark, self.path)
        fs.delete(path, True)
