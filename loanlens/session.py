"""Session helpers: a configured SparkSession and shared output folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "loanlens", driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs expect (AQE on, UTC, no UI).

    ``driver_memory`` applies when this call starts the JVM; model searches
    hold several fitted forests in the driver at once.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it, so that every
    executor sees them and lineage can be cut by writing instead of caching.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_shared_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        spark.sparkContext.setCheckpointDir(fallback)
        path = spark.sparkContext.getCheckpointDir()
    return path


def materialized(df, work_dir: str | None, name: str):
    """``df`` written as Parquet to ``work_dir/name`` and read back, or ``df``
    itself when ``work_dir`` is None.

    Every later reader then scans the written table instead of recomputing
    the plan behind it, and lineage is cut there, so a lost executor
    recomputes from the table.
    """
    if work_dir is None:
        return df
    path = os.path.join(work_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself earlier in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
