"""Stored tables that are built once and reused.

A table counts as complete when its folder holds Spark's ``_SUCCESS`` commit
marker and its schema has the expected columns; otherwise it is rebuilt and
overwritten. Writing to the shared folder also cuts the lineage: later jobs
read the stored files, so a lost executor does not force a recompute of the
whole feature pipeline.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kiln.session import fresh_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> bool:
    """True when ``path`` holds a committed Parquet table with at least ``columns``."""
    if not exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        return False
    if columns:
        have = set(spark.read.parquet(path).columns)
        return all(c in have for c in columns)
    return True


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                columns: Sequence[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Return the stored table at ``path``, building and writing it first when it is
    missing or incomplete."""
    if not is_complete(spark, path, columns):
        df = build()
        if partitions:
            df = df.repartition(partitions)
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fingerprint(spark: SparkSession, folder: str) -> str:
    """A short digest of the names, sizes and change times of a folder's tables.

    As part of a stored table's path it makes changed inputs lead to a new table.
    """
    fs, p = _fs(spark, folder)
    tables = [(s.getPath().getName(), s.getModificationTime(), fs.getContentSummary(s.getPath()).getLength()) for s in fs.listStatus(p)]
    return hashlib.sha1(repr((folder, sorted(tables))).encode()).hexdigest()[:12]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and return it read back.

    Later steps then start from files that every executor can read: nothing is
    computed twice, and a lost executor costs only its own running tasks.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header (replacing earlier output) and return it read back."""
    df.write.mode("overwrite").option("header", "true").csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", "true").csv(path)
