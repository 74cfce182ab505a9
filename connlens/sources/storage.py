"""Small file-system checks through Hadoop's FileSystem, so they work on any
storage Spark can read (local, HDFS, S3, ...)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when a table folder exists and holds at least one committed file."""
    if not path_exists(spark, path):
        return False
    fs, hpath = _fs_and_path(spark, path)
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def complete_folders(spark: SparkSession, folder: str) -> list[str]:
    """The subfolders whose write has ended, as its ``_SUCCESS`` file shows."""
    fs, pattern = _fs_and_path(spark, f"{folder}/*/_SUCCESS")
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(pattern) or [])
