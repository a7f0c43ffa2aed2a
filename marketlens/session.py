"""Session-level helpers: table loading, shared scratch and checkpoint folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load the parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder used for checkpoints and job scratch output.

    The cluster names it in ``spark.checkpoint.dir``; that setting always
    wins. Only a local-mode session without the setting gets a fresh
    temporary folder, since a machine-local folder is useless to executors
    on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for job output."""
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query in the block as soon as the query has ended.

    Otherwise they stay on disk until the driver collects its garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used between rounds of iterative jobs so that plans stay small and a lost
    executor only costs the current round.
    """
    checkpoint_root(df.sparkSession)
    with shuffle_files_removed(df.sparkSession):
        return df.checkpoint(eager=True)


def fs_path(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path as a Hadoop ``Path``."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def latest_partition(spark: SparkSession, path: str, column: str, before: int | None = None) -> int | None:
    """The greatest committed ``column=N`` folder under ``path`` (below ``before`` if given).

    Only the folder listing is read, never the data. A folder counts once its
    write job has committed: it holds ``_SUCCESS``, or part files and no
    ``_temporary`` folder.
    """
    fs, root = fs_path(spark, path)
    if not fs.exists(root):
        return None
    prefix = f"{column}="
    best = None
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit()):
            continue
        n = int(name[len(prefix):])
        if (before is not None and n >= before) or (best is not None and n <= best):
            continue
        names = {c.getPath().getName() for c in fs.listStatus(st.getPath())}
        if "_SUCCESS" in names or ("_temporary" not in names and any(x.startswith("part-") for x in names)):
            best = n
    return best
