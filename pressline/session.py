"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables, quarantines or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``, so every executor can read what another wrote.
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.resource import ResourceProfile, ResourceProfileBuilder, TaskResourceRequests
from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", app: str = "pressline", shuffle_partitions: int = 8, warehouse: str | None = None
) -> SparkSession:
    """A local session configured as the jobs expect (UTC, AQE on, no UI).

    ``warehouse`` sets where the session catalog keeps managed tables (Spark's default is
    ``spark-warehouse`` in the working directory).
    """
    builder = SparkSession.builder
    if warehouse:
        builder = builder.config("spark.sql.warehouse.dir", warehouse)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")



def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, quarantines and checkpoints written by the jobs.

    It is the session's checkpoint folder.  When none is set and Spark runs locally, a
    fresh folder is created and registered as the checkpoint folder; on a cluster an
    unset ``spark.checkpoint.dir`` is an error, because a machine-local folder would not
    be visible to the executors.
    """
    try:
        sc = spark.sparkContext
    except PySparkNotImplementedError:  # Spark Connect: the server owns the checkpoint folder
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="pressline-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def one_per_executor(spark: SparkSession) -> ResourceProfile | None:
    """A profile for tasks with large values, of which an executor can hold one at a time.

    Each task asks for more than half of an executor's cores, so no two run side by side.  None
    where Spark has no such profiles (a local session, Spark Connect) or the cores aren't known.
    """
    try:
        sc = spark.sparkContext
    except PySparkNotImplementedError:
        return None
    conf = sc.getConf()
    if sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        return None
    if conf.contains("spark.executor.cores"):
        cores = int(conf.get("spark.executor.cores"))
    elif conf.contains("spark.default.parallelism"):
        return None
    else:  # the default parallelism is the number of all cores; the driver is listed with the executors
        cores = sc.defaultParallelism // max(1, sc._jsc.sc().getExecutorMemoryStatus().size() - 1)
    return ResourceProfileBuilder().require(TaskResourceRequests().cpus(cores // 2 + 1)).build


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared work folder."""
    base = work_dir(spark)
    path = f"{base.rstrip('/')}/runs/{job}/{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path
