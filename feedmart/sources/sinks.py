"""Writing the warehouse layers.

Three write patterns cover every layer:

* ``append_partitioned`` lands rows into a table folder partitioned by a day
  column (raw by ``ingest_date``, quarantine likewise). Spark's commit protocol
  publishes a task's file only when the task succeeds, so a lost executor
  never leaves half a file behind.
* ``replace_partitions`` overwrites only the partitions present in the
  written rows (dynamic partition overwrite), which makes a rerun of one day
  or one snapshot date idempotent and leaves other dates untouched.
* ``publish_version`` replaces a table as a whole: the new content is written
  to a fresh version folder and becomes current only once its commit marker
  exists, so readers see either the old or the new table, never a mix.
  ``current_version`` finds the newest committed version. Versions lie in a
  hidden subfolder, which readers of the table folder itself pass over.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedmart.sources.tables import _fs

VERSIONS = "_versions"


def append_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _versions(spark: SparkSession, table_root: str) -> list[str]:
    fs, root = _fs(spark, f"{table_root.rstrip('/')}/{VERSIONS}")
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            names.append(name)
    return sorted(names)


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest committed version of a versioned table, or None."""
    names = _versions(spark, table_root)
    return f"{table_root.rstrip('/')}/{VERSIONS}/{names[-1]}" if names else None


def publish_version(
    df: DataFrame, table_root: str, sort_within: list[str] | None = None, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as the new current version of the table at ``table_root``; return its path.

    Version names start with a zero-padded millisecond clock, so they sort in
    publication order.
    """
    path = f"{table_root.rstrip('/')}/{VERSIONS}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
