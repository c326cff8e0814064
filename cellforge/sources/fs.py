"""File-system steps through Hadoop's FileSystem API.

Staging, cell files and the versioned store change whole directories at a
time.  These helpers use the same FileSystem implementation Spark itself uses
for the path (HDFS, object stores, local disk), so a rename is as atomic as
the underlying store makes it.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that appears under its name only when complete."""
    part = sibling(path, "incoming")
    fs, p = _jvm_path(spark, part)
    out = fs.create(p, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    rename(spark, part, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _jvm_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file only if none exists (atomically); False if it did."""
    fs, p = _jvm_path(spark, path)
    return bool(fs.createNewFile(p))


def delete_file_own(spark: SparkSession, path: str) -> None:
    """Delete a single file this process created itself in the same run."""
    fs, p = _jvm_path(spark, path)
    if fs.exists(p) and fs.isFile(p):
        fs.delete(p, False)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _jvm_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; the parent of ``dst`` is created first."""
    fs, s = _jvm_path(spark, src)
    _, d = _jvm_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a directory this process created itself in the same run."""
    fs, p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty if it is missing)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries (files and folders) directly under ``path``."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one visible data file."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def sibling(path: str, tag: str) -> str:
    """A fresh hidden path next to ``path``, used to write before swapping in.

    The name starts with ``_`` and holds no ``=``, so Spark's readers skip it
    and partition discovery never mistakes it for a partition directory.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, f"_{tag}-{name.replace('=', '-')}-{uuid.uuid4().hex[:10]}")


class DirectorySwap:
    """Replace directories as a unit, undoing completed steps on failure.

    Each ``replace(new, target)`` moves the current ``target`` aside (if any)
    and moves ``new`` into its place; ``rollback()`` puts every target back as
    it was.  The old copies are never deleted: they stay beside their target
    under a hidden name (``_replaced-...``, ``_removed-...``) that Spark's
    readers skip, for recovery until a retention job clears them.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._done: list[tuple[str, str, str | None]] = []

    def replace(self, new: str, target: str) -> None:
        aside = None
        if exists(self.spark, target):
            aside = sibling(target, "replaced")
            rename(self.spark, target, aside)
        try:
            if new is not None:
                rename(self.spark, new, target)
        except Exception:
            if aside is not None:
                rename(self.spark, aside, target)
            raise
        self._done.append((new, target, aside))

    def remove(self, target: str) -> None:
        """Take ``target`` away (it comes back on rollback)."""
        if not exists(self.spark, target):
            return
        aside = sibling(target, "removed")
        rename(self.spark, target, aside)
        self._done.append((None, target, aside))

    def rollback(self) -> None:
        for new, target, aside in reversed(self._done):
            if new is not None and exists(self.spark, target):
                rename(self.spark, target, new)
            if aside is not None:
                rename(self.spark, aside, target)
        self._done.clear()

    def commit(self) -> list[str]:
        """Finish the swap; returns where the old copies were kept."""
        kept = [aside for _new, _target, aside in self._done if aside is not None]
        self._done.clear()
        return kept
