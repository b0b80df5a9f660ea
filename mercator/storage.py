"""Where jobs store the tables they write.

Jobs write results they reuse (cleaned bars, model tables, answers) and the
snapshots they publish under the cluster's shared checkpoint folder,
the one named by ``spark.checkpoint.dir``.  Every write goes to a fresh
sub-folder, so concurrent or repeated runs never overwrite each other and a
written table is a lineage cut: a lost executor recomputes from the stored
files, not from the raw input.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    A local-mode session without one (a single machine, where every task sees
    the same disk) gets a fresh scratch folder; on a cluster the setting is
    required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one written table of this run."""
    return f"{shared_dir(spark)}/tables/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, spark: SparkSession, name: str, partitions: int | None = None, codec: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the stored copy.

    ``partitions`` optionally coalesces small results so the table is not
    stored as many tiny files.  ``codec`` names a compression other than the
    session's, for large tables that are read once or twice.
    """
    path = new_table_path(spark, name)
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("errorifexists").parquet(path, compression=codec)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
