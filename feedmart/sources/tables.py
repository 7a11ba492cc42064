"""Reading warehouse tables with explicit schemas.

A *tables folder* holds one Parquet table per name, either as
``<folder>/<name>.parquet`` (an export from an earlier system) or as a
directory ``<folder>/<name>`` written by this package. ``Warehouse`` combines
a read-only seed folder of the first kind with a writable root of the second,
so a first run can start from tables loaded elsewhere without copying them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedmart import schemas


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a fixed schema (no inference, no file sampling).

    Partition folders that are not part of ``schema`` (such as a load batch
    id) are dropped, so every reader of a layer sees the same columns.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def table_path(root: str, name: str) -> str:
    """Location of an exported table ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read exported table ``name`` from the tables folder ``root``."""
    return read_parquet(spark, table_path(root, name), schemas.TABLES[name])


@dataclass(frozen=True)
class Warehouse:
    """Writable warehouse root plus an optional read-only seed folder.

    ``read`` returns the seed table followed by everything this package has
    written under ``root``; both parts are read with the layer's schema, so
    extra bookkeeping columns written alongside (for example the landing
    document id of raw rows) stay out of the result.
    """

    root: str
    seed: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def read_seed(self, spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The seed folder's table ``name``, or None when there is none."""
        if self.seed is None or not path_exists(spark, table_path(self.seed, name)):
            return None
        return read_parquet(spark, table_path(self.seed, name), schema or schemas.TABLES[name])

    def read(self, spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or schemas.TABLES[name]
        parts = []
        if self.seed is not None and path_exists(spark, table_path(self.seed, name)):
            parts.append(read_parquet(spark, table_path(self.seed, name), schema))
        if path_exists(spark, self.path(name)):
            parts.append(read_parquet(spark, self.path(name), schema))
        if not parts:
            return spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, parts)
