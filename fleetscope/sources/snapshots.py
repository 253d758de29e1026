"""Tables published as snapshots: each run writes a fresh folder and marks it ready.

A new snapshot replaces the previous one for readers without deleting
anything: readers take the newest ready snapshot, so a run that fails halfway
is never read, and a rerun writes a snapshot of its own.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

READY_MARKER = "_READY"
PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


_last_stamp_ns = 0
_stamp_lock = threading.Lock()


def _next_stamp_ns() -> int:
    """Wall-clock nanoseconds, strictly increasing within this process.

    One clock read gives both the second and its fraction, so a name never
    pairs one second with the next second's fraction; and a clock that steps
    back cannot make a later snapshot sort before an earlier one.
    """
    global _last_stamp_ns
    with _stamp_lock:
        _last_stamp_ns = max(time.time_ns(), _last_stamp_ns + 1)
        return _last_stamp_ns


def new_snapshot(root: str) -> str:
    """A fresh snapshot folder name under ``root``; later snapshots sort after earlier ones."""
    ns = _next_stamp_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(ns // 10**9))
    return f"{root.rstrip('/')}/{PREFIX}{stamp}-{ns % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def mark_ready(spark: SparkSession, snapshot: str) -> None:
    fs, path = _fs(spark, f"{snapshot}/{READY_MARKER}")
    fs.create(path, False).close()


def _newest_first(spark: SparkSession, root: str) -> Iterator[str]:
    """The ready snapshots under ``root``, the newest first."""
    fs, path = _fs(spark, root.rstrip("/"))
    if not fs.exists(path):
        return
    names = sorted(
        (status.getPath().toString() for status in fs.listStatus(path)
         if status.isDirectory() and status.getPath().getName().startswith(PREFIX)),
        reverse=True,
    )
    for name in names:
        marker_fs, marker = _fs(spark, f"{name}/{READY_MARKER}")
        if marker_fs.exists(marker):
            yield name


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest ready snapshot under ``root``, or None if there is none."""
    return next(_newest_first(spark, root), None)


def ready_snapshots(spark: SparkSession, root: str) -> list[str]:
    """All ready snapshots under ``root``, the oldest first."""
    return list(_newest_first(spark, root))[::-1]
