"""Spark session settings and the shared folder jobs write into."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-free timestamps read as written, adaptive
# execution (runtime broadcast of small sides, skew splitting, partition
# coalescing), checkpoints removed once unused, and no web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app: str = "agora",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their outputs, stream progress and lineage cuts below it, so an
    executor lost mid-job never takes written state with it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    try:
        return shared_dir(spark)
    except RuntimeError:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback


def output_path(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/agora/{job}/{uuid.uuid4().hex}"


def progress_path(spark: SparkSession, job: str, source: str) -> str:
    """The folder under the shared folder where ``job`` keeps its progress over ``source``, the same in every run."""
    return f"{shared_dir(spark)}/agora/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain file APIs can use the path."""
    return path[5:] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _children(spark: SparkSession, path: str) -> list:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return list(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under ``path``, through the Hadoop file system of the session."""
    return [s.getPath().toString() for s in _children(spark, path) if s.isDirectory()]


def child_files(spark: SparkSession, path: str) -> list[str]:
    """The files directly under ``path``, through the Hadoop file system of the session."""
    return [s.getPath().toString() for s in _children(spark, path) if not s.isDirectory()]
