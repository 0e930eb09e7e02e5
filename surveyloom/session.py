"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Folders made for local sessions whose settings cannot be changed at runtime.
_LOCAL_DIRS: dict[int, str] = {}


def build_session(master: str = "local[*]", app: str = "surveyloom", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with settings this library relies on.

    Adaptive execution re-plans joins and coalesces partitions at runtime, splits
    skewed join partitions, and turns joins with a small measured side into
    broadcast joins.  ANSI mode stays on; the library uses ``try_*`` functions
    where a NULL result is wanted.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting names storage that every executor can reach, and
    this function only reads it.  When it is unset and Spark runs in local mode
    (tests, a laptop), a fresh folder is created and recorded in the setting.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None) or _LOCAL_DIRS.get(id(spark))
    if not current:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="surveyloom-")
        try:
            spark.conf.set(CHECKPOINT_KEY, current)
        except Exception:
            _LOCAL_DIRS[id(spark)] = current
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(current, "rdd-checkpoints"))
    return current


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder for one run's outputs, unique within the shared work folder."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def landed(spark: SparkSession, frame: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, which cuts its lineage."""
    path = new_run_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
