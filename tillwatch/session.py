"""Session settings and the shared work folder.

All jobs compute in UTC: dates, hours and day partitions are UTC by contract, so
every job pins ``spark.sql.session.timeZone``. Jobs that write intermediate or
published tables put them under the folder the cluster names in
``spark.checkpoint.dir``; only a local-mode session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_FALLBACK_ROOT: dict[int, str] = {}


def build_session(app: str = "tillwatch", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, adaptive execution, no UI).

    ``shuffle_partitions`` defaults to 8 for a local master and is left to the
    cluster's setting otherwise; adaptive execution coalesces small partitions
    and splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions is None and master and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). A local-mode
    session without one gets a fresh temporary folder, registered as its checkpoint
    dir; a cluster session without one is an error, because a machine-local folder
    is not visible to the executors.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        _ensure_context_checkpoint(spark, conf)
        return conf.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(spark.sparkContext)
    if key not in _FALLBACK_ROOT:
        _FALLBACK_ROOT[key] = tempfile.mkdtemp(prefix="tillwatch-")
    root = _FALLBACK_ROOT[key]
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def _ensure_context_checkpoint(spark: SparkSession, path: str) -> None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(path.rstrip("/") + "/checkpoints")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
