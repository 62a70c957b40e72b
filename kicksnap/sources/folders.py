"""Folder listing through the cluster's file system (any Hadoop-supported store)."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def numbered_subfolders(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers N of the subfolders ``name=N`` of ``folder`` that hold a finished write
    (a ``_SUCCESS`` marker), in ascending order; [] when ``folder`` does not exist."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    found = []
    prefix = f"{name}="
    for status in fs.listStatus(hpath):
        child = status.getPath().getName()
        if status.isDirectory() and child.startswith(prefix) and child[len(prefix):].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(child[len(prefix):]))
    return sorted(found)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in ``folder``; [] when it or the folder that should hold it does not exist."""
    fs, hpath = _fs_path(spark, folder)
    parent = hpath.getParent()
    if not (fs.exists(parent) and fs.getFileStatus(parent).isDirectory() and fs.exists(hpath)):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()]


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a file with ``text``.  Raises FileExistsError if there is one: of several writers that
    try the same name, one succeeds."""
    fs, hpath = _fs_path(spark, path)
    try:
        stream = fs.create(hpath, False)
    except Py4JJavaError as error:
        if fs.exists(hpath):
            raise FileExistsError(path) from error
        raise
    stream.write(bytearray(text.encode()))
    stream.close()


def read_file(spark: SparkSession, path: str) -> tuple[str, float]:
    """A small file's text, and when it was last changed, in seconds since 1970."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text, fs.getFileStatus(hpath).getModificationTime() / 1000


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in this run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)
