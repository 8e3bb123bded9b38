"""Directory and commit marker utilities for any Hadoop-compatible file system."""

import json
import tempfile
import uuid

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_FINISHED.json"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def create(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified path, including the scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """List the direct child names that start with ``prefix``; empty if ``path`` does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if name.startswith(prefix))


def mark_finished(spark: SparkSession, folder: str, note: dict) -> None:
    """Write a directory's commit marker. Call this last: readers only use committed directories."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{_COMMIT_MARKER}")
    stream = fs.create(marker_path)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()


def read_commit_metadata(spark: SparkSession, folder: str) -> dict | None:
    """Return a directory's commit metadata, or None if the marker is missing or truncated."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{_COMMIT_MARKER}")
    if not fs.exists(marker_path):
        return None
    stream = fs.open(marker_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path that every executor can reach, under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting unset.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{tempfile.mkdtemp(prefix='rollbook-')}/{purpose}"
