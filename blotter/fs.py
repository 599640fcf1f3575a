"""File-system calls through Hadoop's FileSystem, so they work on HDFS and object stores too."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of its file system, so that every machine reads it alike."""
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, and those above it where they are missing."""
    fs, p = _fs_and_path(spark, path)
    if not fs.mkdirs(p):
        raise OSError(f"cannot make folder {path}")


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Rename a file or folder; ``new`` must not exist."""
    fs, p = _fs_and_path(spark, old)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new)
    if fs.exists(target) or not fs.rename(p, target):
        raise OSError(f"cannot rename {old} to {new}")


def can_concat(spark: SparkSession, path: str) -> bool:
    """True when the file system of ``path`` has :func:`concat`."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.hasPathCapability(p, "fs.capability.paths.concat"))


def concat(spark: SparkSession, path: str, others: list[str]) -> None:
    """Append files of the same folder to the file at ``path`` without copying them, as HDFS can."""
    fs, p = _fs_and_path(spark, path)
    if others:
        gateway = spark.sparkContext._gateway
        paths = gateway.new_array(gateway.jvm.org.apache.hadoop.fs.Path, len(others))
        for i, other in enumerate(others):
            paths[i] = gateway.jvm.org.apache.hadoop.fs.Path(other)
        fs.concat(p, paths)
