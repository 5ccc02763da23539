"""Folder listing on any Hadoop-compatible file system (local, HDFS, object stores).

Listing goes through the session's Hadoop configuration on the Spark driver;
only folder names travel, never data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names an existing folder."""
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def numbered_folders(spark: SparkSession, root: str, prefix: str, completed_only: bool = True) -> list[int]:
    """Numbers ``n`` of the sub-folders ``<root>/<prefix><n>``, ascending.

    With ``completed_only`` only folders whose write finished (they hold a
    ``_SUCCESS`` marker) count; otherwise every such folder does, including
    ones left behind by an interrupted write.
    """
    fs, hroot = _filesystem(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        number = name[len(prefix):]
        if status.isDirectory() and name.startswith(prefix) and number.isdigit():
            if not completed_only or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(number))
    return sorted(found)


def completed_numbered_folders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers of the sub-folders ``<root>/<prefix><n>`` whose write completed, ascending."""
    return numbered_folders(spark, root, prefix, completed_only=True)


def numbered_files(spark: SparkSession, folder: str) -> list[int]:
    """The files in ``folder`` whose name is a number, as numbers, ascending."""
    fs, hpath = _filesystem(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isFile()]
    return sorted(int(name) for name in names if name.isdigit())
