"""Where jobs keep their tables, and small file-system helpers.

Tables, checkpoints and write history live under a *storage root*.  On a
cluster that must be a shared folder every executor sees; when the caller
does not name one, :func:`default_root` uses the session's
``spark.checkpoint.dir`` (the cluster's shared scratch area).
"""

from __future__ import annotations

import hashlib
import re
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    It must name storage every executor and a restarted driver can reach;
    jobs refuse to fall back to a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError("set spark.checkpoint.dir to a shared folder, or pass a storage root explicitly")
    return configured.rstrip("/")


def slug(text: str) -> str:
    """A short, folder-safe, stable name for ``text``."""
    base = re.sub(r"[^A-Za-z0-9]+", "_", text).strip("_")[-40:]
    digest = hashlib.sha1(text.encode()).hexdigest()[:10]
    return f"{base}_{digest}"


def default_root(spark: SparkSession, *parts: str) -> str:
    """A folder for this application's job outputs under the shared checkpoint folder."""
    app = spark.sparkContext.applicationId
    return "/".join([checkpoint_dir(spark), f"tierline-{slug(app)}", *[slug(p) for p in parts]])


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a completed Spark write (a ``_SUCCESS`` marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create folder ``path`` (and parents) if missing, so a stream can watch it before data lands."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file holding ``text``; fails if the file already exists."""
    fs, hpath = hadoop_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def modified_at(spark: SparkSession, path: str) -> datetime:
    """When a file was last written, by the clock of its file system."""
    fs, hpath = hadoop_path(spark, path)
    return datetime.fromtimestamp(fs.getFileStatus(hpath).getModificationTime() / 1000, timezone.utc)
