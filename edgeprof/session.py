"""Session helpers: building a session and finding shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes: ANSI semantics, UTC session
# time, adaptive execution with skew handling for the hot-model groups.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "edgeprof",
                  shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session. Only when it is unset on a local
    master (tests, notebooks) is a private folder chosen and recorded, so that
    later calls in the same session agree.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="edgeprof-ckpt-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job's outputs, under the checkpoint dir.

    Every run gets its own folder, so no run ever replaces another's files.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/edgeprof-out/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python code can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers.

    Jobs with pandas functions call this once per application: the package
    folder is zipped into a fresh folder under the checkpoint folder and
    added with ``addPyFile``, which Spark copies to every executor. When the
    checkpoint folder is a remote file system (not a mounted path), the
    package must come with the application instead -- installed on the
    workers or passed with ``--py-files`` -- and nothing is zipped.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    folder_uri = run_folder(spark, "package")
    if not is_local_path(folder_uri):
        _SHIPPED.add(app)
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    ensure_dir(folder_uri)
    target = os.path.join(local_path(folder_uri), "edgeprof.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED.add(app)
