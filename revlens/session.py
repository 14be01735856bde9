"""Table access and shared working folders.

Jobs read their inputs as Parquet tables under one base folder, one file or
folder per table (``<base>/<name>.parquet``). Intermediate results that must
survive executor loss (lineage cuts, streaming checkpoints, exported folders)
go under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Whether Spark removes a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def _is_local_master(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is ``spark.checkpoint.dir`` when the session names one (or the folder an
    application registered with ``setCheckpointDir``). A local session without
    either gets a fresh temporary folder, registered as the checkpoint folder
    and kept for the life of the SparkContext; on a cluster the setting is
    required, because a machine-local folder would not survive the loss of
    that machine.
    """
    sc = spark.sparkContext
    registered = sc._jsc.sc().getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if not registered.isDefined():
            sc.setCheckpointDir(configured)
        return configured
    key = sc.applicationId
    if key in _LOCAL_DIRS:
        return _LOCAL_DIRS[key]
    if registered.isDefined():
        path = registered.get()
        return path[len("file:"):] if path.startswith("file:") else path
    if not _is_local_master(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors"
        )
    # The setting itself cannot change at run time; the folder is registered
    # as the checkpoint folder and remembered for later calls.
    local = tempfile.mkdtemp(prefix="revlens-")
    sc.setCheckpointDir(local)
    _LOCAL_DIRS[key] = local
    return local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), "runs", f"{label}-{uuid.uuid4().hex}")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``, in any file system that Spark knows; none if it is missing."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is in the machines' own file system, where plain file access works, and not in HDFS or an object store."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage.

    Used by iterative plans so that each round starts from stored data rather
    than from an ever longer plan; a lost executor then recomputes one round
    at most.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Like ``cut_lineage``, but later reads load only the columns they need, and the
    shuffle files behind the table are removed once it is written, so that a job of
    many steps does not keep them all on the executors' disks.
    """
    spark = df.sparkSession
    path = os.path.join(new_run_dir(spark, label), "table.parquet")
    kept = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, kept)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``revlens`` importable on Python workers of a local session.

    Steps that run Python on executors (the HTML pass) unpickle functions by
    module name. In a local session the package is zipped once per
    SparkContext and shipped with ``addPyFile``, so workers find it whatever
    their working directory. On a cluster the package is part of the job's
    deployment (``spark-submit --py-files`` or an installed wheel) and nothing
    is shipped from the driver.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not _is_local_master(spark):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="revlens-pkg-"), "revlens.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
