"""Spark session defaults and shared storage locations."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "talentscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ANSI mode stays on: every text-to-number conversion in the library goes
    through explicit ``try_*`` parsing, so malformed values become NULL rather
    than failing the job.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_library(spark: SparkSession) -> None:
    """Send this library to the executors once per application, so that it needn't be installed there."""
    context = spark.sparkContext
    if not getattr(context, "_ships_talentscope", False):
        package = os.path.dirname(os.path.abspath(__file__))
        context.addPyFile(shutil.make_archive(os.path.join(tempfile.mkdtemp(), "talentscope"), "zip",
                                              os.path.dirname(package), os.path.basename(package)))
        context._ships_talentscope = True


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of managed tables (``spark.sql.warehouse.dir``)."""
    path = spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage. When it is unset (a
    local session, as in tests) a folder under the warehouse is used and set
    on the context so that ``DataFrame.checkpoint()`` works.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = os.path.join(warehouse_dir(spark), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_location(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), kind, uuid.uuid4().hex)


def _hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(sc._jsc.hadoopConfiguration())


def folder_entries(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder on the file system Spark writes to ([] when it does not exist).

    Paths resolve as Spark's own reader and writer resolve them, so a folder
    under a shared ``hdfs://`` or object-store checkpoint root is listed there
    rather than on the driver's local disk.
    """
    p, fs = _hadoop_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system Spark writes to."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))
