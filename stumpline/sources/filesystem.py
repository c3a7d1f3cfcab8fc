"""File and directory operations on any Spark-accessible storage, via the Hadoop FileSystem API.

There is deliberately no delete operation: the library only adds or moves files.
"""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def address(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as Spark would resolve it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_children(
    spark: SparkSession, folder: str, prefix: str | tuple[str, ...] = ""
) -> list[str]:
    """Return sorted entry names starting with ``prefix``, or ``[]`` if ``folder`` doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def folder_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a directory's total size in bytes and its file count, including subdirectories."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def new_staging_path(path: str) -> str:
    """Return a unique staging path for ``path``, under a sibling ``_staging`` directory."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_staging/{name}-{uuid.uuid4().hex}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parents. Never overwrites the target."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")
    # If a concurrent job created the target after the check, Hadoop has moved the source into it.
    if fs.isDirectory(target_path) and exists(
        spark, f"{target}/{source_path.getName()}"
    ):
        raise FileExistsError(target)


def replace_with_backup(spark: SparkSession, source: str, target: str) -> None:
    """Like :func:`move`, but first back up any existing target to a sibling ``_earlier`` directory."""
    if exists(spark, target):
        parent, _, name = target.rpartition("/")
        move(spark, target, f"{parent}/_earlier/{name}-{uuid.uuid4().hex}")
    move(spark, source, target)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
