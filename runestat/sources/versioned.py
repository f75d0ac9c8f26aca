"""Stored tables that are replaced whole, one committed version at a time.

A table is a folder of versions ``v=00000000``, ``v=00000001``, ... each a
complete Parquet snapshot; the record-state and count tables keep their bases
this way.  A version counts once Spark's committer has
written its ``_SUCCESS`` marker, so a job that stops part-way leaves no
visible half-written state; running it again rewrites the same version from
the same inputs.  Readers take the newest committed version.

Folders are listed through the Hadoop FileSystem of the path, so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d{8})$")


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of the table at ``root`` that were written completely, ascending."""
    fs, hroot, jvm = filesystem(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(m.group(1)))
    return sorted(found)


def latest_version(spark: SparkSession, root: str, through: int | None = None) -> int | None:
    """The newest version, of those up to ``through`` if given; null when there is none."""
    versions = [v for v in committed_versions(spark, root) if through is None or v <= through]
    return versions[-1] if versions else None


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    fs, _, jvm = filesystem(spark, root)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(version_path(root, version), "_SUCCESS")))


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as ``version`` of the table, replacing any unfinished attempt."""
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path


def add_version(spark: SparkSession, root: str, save: Callable[[str], None]) -> None:
    """Have ``save`` write a folder under a number that no earlier attempt took, then mark it complete.

    For what isn't written by one Spark job, such as a fitted pipeline.
    """
    fs, hroot, jvm = filesystem(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(hroot)] if fs.exists(hroot) else []
    path = version_path(root, max((int(m[1]) for m in map(_VERSION.match, names) if m), default=-1) + 1)
    save(path)
    fs.create(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"), False).close()


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


def committed_batches(spark: SparkSession, parent: str) -> list[int]:
    """Numbers ``b`` of the completely written ``<parent>/batch=<b>`` folders, ascending."""
    fs, hpath, jvm = filesystem(spark, parent)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)
