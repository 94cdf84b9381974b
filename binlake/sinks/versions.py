"""Versions of a folder's content, of which one counts.

A version is a sub-folder that is written in full and then switched to. The switch creates one empty file, whose name holds
its number and the sub-folder; the highest number counts. Creating a file is a single step on every file system, so readers
see the old version or the new one and never part of either. One writer at a time may switch a folder. Earlier versions stay
for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

MARKS = "_versions"


def new_version(root: str, prefix: str) -> str:
    """A path under ``root`` for the next version."""
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def _marks(spark: SparkSession, root: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{MARKS}")
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(f.getPath().getName() for f in fs.listStatus(where)) if fs.exists(where) else []
    return fs, where, names


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the version that counts; None before the first switch."""
    names = _marks(spark, root)[2]
    return f"{root.rstrip('/')}/{names[-1].split('.', 1)[1]}" if names else None


def switch(spark: SparkSession, root: str, version: str) -> None:
    """Make a complete version under ``root`` the one that counts."""
    fs, where, names = _marks(spark, root)
    number = int(names[-1].split(".")[0]) + 1 if names else 1
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(where, f"{number:012d}.{version.rsplit('/', 1)[1]}")
    if not fs.createNewFile(path):
        raise RuntimeError(f"another writer has switched {root}")
