"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import hashlib
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk(spark: SparkSession, path: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield the relative path, size and modification time of every file at or under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    folders = [("", hadoop_path)]
    while folders:
        prefix, folder = folders.pop()
        for status in fs.listStatus(folder):
            child = status.getPath()
            if status.isDirectory():
                folders.append((f"{prefix}{child.getName()}/", child))
            else:
                yield prefix + child.getName(), status.getLen(), status.getModificationTime()


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when any file at or under ``path`` is added, removed, renamed or rewritten."""
    return f"{path}: {hashlib.sha256(repr(sorted(walk(spark, path))).encode()).hexdigest()}"


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _write(fs: JavaObject, hadoop_path: JavaObject, text: str, overwrite: bool) -> None:
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".pending")
    _write(fs, temp_path, text, overwrite=False)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


def fill_empty_output(spark: SparkSession, folder: str, text: str) -> None:
    """Write ``text`` to the zero-byte part file that Spark creates when the first write task has no rows."""
    fs, first_part_glob = resolve_hadoop_path(spark, f"{folder}/part-00000-*")
    for status in fs.globStatus(first_part_glob):
        if status.getLen() == 0:
            _write(fs, status.getPath(), text, overwrite=True)
