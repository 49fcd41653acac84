"""Spark session settings and the shared scratch folder.

Jobs that write (published parts, ledgers, streaming checkpoints) need a folder every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; only a local
session without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shardpress",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder. A local session
    without either gets a new temporary folder; a cluster session without one is an error,
    because a machine-local folder would not be seen by the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="shardpress-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/shardpress/{purpose}-{uuid.uuid4().hex}"


DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared scratch folder and return the written table.

    Later uses read the same rows, however often they are read and whichever executors are
    lost meanwhile, because nothing has to be computed again. For the same reason the shuffle
    files behind the table are of no more use, and are removed as soon as it is written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    before = spark.conf.get(DROP_SHUFFLE_FILES, "false")
    spark.conf.set(DROP_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str | None:
    """The filesystem path of a ``file:`` URI or plain path, None for remote URIs."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return None
    return os.path.abspath(path)


_SHIPPED: dict[str, str] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers, as ``--py-files`` would.

    Only stages that run Python on executors (Arrow-batched pandas functions) need it. The
    archive is built once per driver process and added once per Spark context.
    """
    import zipfile

    context_id = spark.sparkContext.applicationId
    if context_id in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="shardpress-pyfiles-"), "shardpress.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED[context_id] = archive
