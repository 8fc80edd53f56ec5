"""Spark session settings and the shared work folder.

Jobs that cut lineage or publish tables need a folder every executor can reach.
That folder is the cluster's ``spark.checkpoint.dir``; it is read from the
session, never invented by library code.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; all are ordinary Spark options.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "erario",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    ``SparkContext.setCheckpointDir`` appends a random sub-folder, so the
    configured value is preferred; the context's folder is the fallback.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no executors elsewhere: a local folder is shared.
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="run-")
            spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app] + "/rdd")
        root = _LOCAL_ROOTS[app]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder if not done yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package() -> None:
    """Send this package's code to Python workers inside the pickled functions.

    Python UDFs and the dBASE source run on executors; pickling the package by
    value means the workers need no installed copy of it.
    """
    import erario
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(erario)
