"""File-system helpers over the Hadoop FileSystem API of the session, so the
same code works on local disks, HDFS and object stores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    is_dir: bool
    size: int
    modified_ms: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[FileEntry]:
    """Direct children of a folder; an absent folder lists as empty."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [FileEntry(str(s.getPath().toString()), bool(s.isDirectory()),
                      int(s.getLen()), int(s.getModificationTime()))
            for s in fs.listStatus(p)]


def list_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """All files below a folder, recursively."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        s = it.next()
        out.append(FileEntry(str(s.getPath().toString()), False, int(s.getLen()),
                             int(s.getModificationTime())))
    return out


def delete(spark: SparkSession, path: str, recursive: bool = False) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, recursive))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path (scheme and authority included)."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, replacing one of the same name."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
