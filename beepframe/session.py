"""Spark session settings the jobs are written for."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "beepframe", shuffle_partitions: int = 8) -> SparkSession:
    """A session with adaptive execution, UTC session time and the UI off.

    Adaptive execution turns sort-merge joins into broadcast joins only after
    measuring the real size of a side, splits skewed join partitions, and
    coalesces small shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster this is the shared location named by ``spark.checkpoint.dir``.
    Only a local-mode session without one (a test or a laptop run) gets a
    private temporary folder. A remote (Connect) session must name one.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        return base
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        base = tempfile.mkdtemp(prefix="beepframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job state (stream progress, staged tables) under the checkpoint folder."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{name}-{os.urandom(6).hex()}")


def checkpointed(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    One job computes and stores the rows; later plans read the files with
    column pruning instead of recomputing the lineage. The files live in the
    shared checkpoint folder, so a lost executor does not lose them, unlike
    a cache or a local checkpoint.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    fs, p = _fs_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def rename_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder in one step; fails if ``target`` exists."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs_path(spark, target)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    files.rename(jvm.org.apache.hadoop.fs.Path(source), p, options)
