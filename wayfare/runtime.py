"""Session-level helpers: the shared work folder and reliable checkpoints."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints and the job's intermediate tables live there, so a
    lost executor never takes state with it. The setting is read from the
    session. On a cluster a missing setting is an error; a session in local
    mode, which has no other machine, gets a temporary folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="wayfare-work-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the checkpoint root for one run's outputs."""
    return posixpath.join(checkpoint_root(spark), "wayfare", *parts, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint.

    Used between rounds of iterative algorithms and before reusing a result
    whose recomputation would not be deterministic.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read back.

    For tables that several later steps read, each with its own columns.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitioned(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` exchanged by ``keys`` into as many partitions as the session sets.

    For rows that are sorted or counted next. Adaptive execution merges the
    partitions of its own exchanges by their compressed size, and such rows can take
    ten times that in memory, so tasks on a large table spill. A stated number is kept.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


# Session settings the jobs are designed around on a large cluster. Adaptive
# execution splits a join partition that a hot key (a hub station, a frequent
# rider, the centre of a giant component) makes much larger than the others,
# and coalesces small shuffle partitions after selective filters.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def apply_recommended_settings(spark: SparkSession, overwrite: bool = False) -> dict[str, str]:
    """Apply ``RECOMMENDED_SETTINGS`` to the session, leaving settings the
    session already has unless ``overwrite``; returns what was set."""
    applied = {}
    for key, value in RECOMMENDED_SETTINGS.items():
        if overwrite or spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            applied[key] = value
    return applied
