"""Shared scratch space for tables that jobs write and read back.

Jobs that materialise intermediate tables or keep streaming checkpoints place
them under the folder the cluster names in ``spark.checkpoint.dir``.  On a
cluster that folder must be shared storage, so nothing here falls back to a
machine-local folder there; only a local session without the setting gets a
fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Folders handed out by this process; only these may be removed again.
_made: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, created for local sessions when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
        if conf_dir:
            sc.setCheckpointDir(conf_dir)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for intermediate tables")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path under the shared root."""
    path = f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def write_table(df: DataFrame, purpose: str = "table") -> str:
    """Write ``df`` as Parquet into a new folder under the shared root and return its path."""
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return path


def materialize(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Write ``df`` as Parquet under the shared root and read it back.

    This cuts lineage at a point that survives executor loss, and lets a
    result computed once be scanned by several later stages.
    """
    return df.sparkSession.read.parquet(write_table(df, purpose))


def discard(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that nothing reads any more.

    Only folders that :func:`new_folder` handed out in this process are
    removed; any other path is refused.
    """
    if path not in _made:
        raise ValueError(f"not a folder made by this run: {path}")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _made.discard(path)
