"""What is stored in a folder, seen through Spark's own file systems."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

STATUS = re.compile(r"path=(.*?); isDirectory=\w+;.*?(?:length=(\d+);.*?)?modification_time=(\d+)")


def _listed(spark: SparkSession, pattern: str) -> list[tuple[str, str, str]]:
    """Path, length and modification time of the files that match a pattern."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(STATUS.search(status.toString()).groups("") for status in found or [])


def fingerprint(spark: SparkSession, table: str) -> str:
    """A text that changes when the files of a table do: a single file or all
    files directly in a folder."""
    files = _listed(spark, table) + _listed(spark, f"{table}/*")
    return hashlib.sha256(repr(files).encode()).hexdigest()[:32]


def finished_writes(spark: SparkSession, folder: str) -> list[str]:
    """The subfolders that Spark has written completely."""
    return [path.removesuffix("/_SUCCESS") for path, _, _ in _listed(spark, f"{folder}/*/_SUCCESS")]
