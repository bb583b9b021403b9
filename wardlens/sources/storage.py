"""Where jobs keep what they write: result tables, staged days, stream state.

Everything goes under the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor sees it and a lost executor does
not lose it.  Only a local-mode session without that setting gets a fresh
private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster session must set it; a local session without it gets a new
    temporary folder, which also becomes its RDD checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="wardlens-")
        sc.setCheckpointDir(root + "/rdd")
        _LOCAL_ROOTS[app] = root
    return _LOCAL_ROOTS[app]


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for a job's tables."""
    return "/".join([shared_dir(spark), "wardlens", *parts])


def new_output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder that no other run uses."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def resumable_path(spark: SparkSession, folder: str, *parts: str) -> str:
    """A path that only runs over the same files of ``folder`` share, so that a run finds what an earlier one left.

    Files count as the same if their names, sizes and times of change agree.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    top = jvm.org.apache.hadoop.fs.Path(folder)
    files, state = top.getFileSystem(conf).listFiles(top, True), []
    while files.hasNext():
        file = files.next()
        state.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return output_path(spark, *parts, hashlib.sha256("\n".join([folder, *sorted(state)]).encode()).hexdigest()[:32])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: the data survives the loss of any executor.

    Spark deletes shuffle files once the driver's JVM has collected the plans
    that wrote them, which may take half an hour.  Jobs of many passes would
    fill the disks until then, so each pass asks for a collection.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    df.sparkSession.sparkContext._jvm.System.gc()
    return stored


def store_rows(df: DataFrame) -> DataFrame:
    """:func:`cut_lineage` into a compressed table, whose size joins know beforehand."""
    spark = df.sparkSession
    path = new_output_path(spark, "steps")
    df.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)
