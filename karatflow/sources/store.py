"""Stored tables: versions of whole order books, tables for later jobs, and intermediate results.

Nothing is ever overwritten.  Replacing books appends their new rows as a version and then appends the version's
number for each of those books to a log.  Readers take the rows of each book's latest logged version, so a job
that stops half-way leaves the table as it was, and a book without rows in its latest version is empty.  Now and then
all books are written again as one version, so readers open a bounded number of folders.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64
MERGED_EVERY = 50  # versions
_MADE: list[str] = []


def book_bucket(batch_id, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(batch_id), F.lit(buckets)).cast("int")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists on the file system that its path names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, as Spark resolves it: without a scheme, the cluster's default one."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString()


def replace_groups(spark: SparkSession, rows: DataFrame, groups: DataFrame, path: str, key: str = "batch_id",
                   merged_every: int = MERGED_EVERY) -> None:
    """Let ``rows`` be all that the table at ``path`` holds of the ``groups`` (values of ``key``); others are kept.

    Running again with the same input gives the same table.  After every ``merged_every`` versions, the latest rows
    of all groups are written once more as one version.  Folders of versions that no group needs any more are not
    read again; they are left for the storage's own clean-up, as running queries may still read them.
    """
    log = os.path.join(path, "log")
    number = 1 + (spark.read.parquet(log).agg(F.max("number")).first()[0] if exists(spark, log) else 0)
    _add_version(rows, groups, path, key, number)
    if number % merged_every == 0:
        _add_version(read_groups(spark, path, key), spark.read.parquet(log), path, key, number + 1)


def _add_version(rows: DataFrame, groups: DataFrame, path: str, key: str, number: int) -> None:
    version = f"v{uuid.uuid4().hex}"
    rows.write.parquet(os.path.join(path, "rows", f"version={version}"))
    logged = groups.select(key).distinct().select(key, F.lit(number).cast("bigint").alias("number"), F.lit(version).alias("version"))
    logged.write.mode("append").parquet(os.path.join(path, "log"))


def read_groups(spark: SparkSession, path: str, key: str = "batch_id") -> DataFrame:
    """The latest rows of every group in a table that :func:`replace_groups` keeps."""
    latest = spark.read.parquet(os.path.join(path, "log")).groupBy(key).agg(F.max_by("version", "number").alias("version"))
    rows = os.path.join(path, "rows")
    live = [os.path.join(rows, f"version={r['version']}") for r in latest.select("version").distinct().collect()]  # bounded by merging
    return spark.read.option("basePath", rows).parquet(*(live or [rows])).join(latest, [key, "version"]).drop("version")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the session's shared checkpoint folder."""
    from karatflow.session import ensure_checkpoint_dir

    return os.path.join(ensure_checkpoint_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def save_table(df: DataFrame, path: str | None, name: str) -> DataFrame:
    """Write a table for later jobs to ``path``, which must not exist yet (or a new shared folder); read it back."""
    path = path or scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, but stores columnar, compressed
    data, which is much cheaper for wide rows.  Each call uses a new folder;
    :func:`remove_intermediates` removes them when their results are no longer read.
    """
    path = intermediate_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def intermediate_path(spark: SparkSession, name: str) -> str:
    """A new shared folder for an intermediate result, which :func:`remove_intermediates` removes."""
    path = scratch_path(spark, f"materialized/{name}")
    _MADE.append(path)
    return path


def intermediates() -> list[str]:
    """Folders of the intermediate results this process has stored and not removed, in order."""
    return list(_MADE)


def remove_intermediates(spark: SparkSession, only: list[str] | None = None) -> int:
    """Remove the intermediate results this process has stored so far, or ``only`` some of them; returns how many.

    Call it once the jobs' results are written: results that are still to be computed read them.
    """
    removed = 0
    for path in [p for p in intermediates() if only is None or p in only]:
        _MADE.remove(path)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        removed += bool(folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True))
    return removed
