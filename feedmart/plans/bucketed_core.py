"""Core stored by article, so that loads and corrections leave most of it alone.

The table is bucketed by ``news_id``: a load joins new items to the loaded articles where
these lie, and only the new items are shuffled. The buckets are spread over partition
folders (``slot``), and an article lies in one slot. Corrections rewrite only the slots
that hold a changed row; Spark swaps a slot's files when all new ones are written, so an
article's changes appear together, and other slots keep their files.

Choose ``buckets`` so that one bucket fits a task, and no fewer than the session's shuffle
partitions; ``slots`` has to divide it. Both are fixed when the table is first written.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.operators import harmonise, revise
from feedmart.session import work_dir
from feedmart.sources.tables import path_exists
from feedmart.sources.taxonomy import Taxonomy

# Only the session's setting counts for tables of the catalog: "dynamic" replaces the slots written, not the table.
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back, so that changing the tables it came from doesn't change it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class BucketedCore:
    spark: SparkSession
    table: str
    buckets: int
    slots: int

    @classmethod
    def open(cls, spark: SparkSession, path: str, base: DataFrame | None = None, buckets: int = 64, slots: int = 16) -> BucketedCore:
        """The core table in folder ``path``, known to this session; a new one starts with the rows of ``base``."""
        if buckets % slots:
            raise ValueError("the number of slots has to divide the number of buckets")
        core = cls(spark, f"core_{uuid.uuid4().hex[:12]}", buckets, slots)
        new = not path_exists(spark, path)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CORE.fields)
        spark.sql(
            f"CREATE TABLE {core.table} ({columns}, slot INT) USING parquet PARTITIONED BY (slot) "
            f"CLUSTERED BY (news_id) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        if not new:
            spark.catalog.recoverPartitions(core.table)
        elif base is not None:
            core.append(base)
        return core

    def slot(self):
        """An article's slot; it follows from the bucket, so each bucket lies in one slot."""
        return F.pmod(F.hash("news_id"), F.lit(self.slots))

    def rows(self) -> DataFrame:
        return self.spark.table(self.table).select(*harmonise.CORE_COLUMNS)

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        dealt = rows.select(*harmonise.CORE_COLUMNS).repartition(self.buckets, "news_id").withColumn("slot", self.slot())
        before = self.spark.conf.get(OVERWRITE_MODE)
        self.spark.conf.set(OVERWRITE_MODE, "dynamic")
        try:
            dealt.write.insertInto(self.table, overwrite)
        finally:
            self.spark.conf.set(OVERWRITE_MODE, before)
        self.spark.catalog.refreshTable(self.table)

    def append(self, rows: DataFrame) -> None:
        self._insert(rows, overwrite=False)

    def rewrite(self, rows: DataFrame, changed: DataFrame) -> None:
        """Replace the slots that hold an article of ``changed`` by their part of ``rows``, the whole new core.

        Both must not depend on this table any more. Each of these slots has to keep at least one row.
        """
        slots = changed.select(self.slot().alias("slot")).distinct()
        self._insert(rows.withColumn("slot", self.slot()).join(F.broadcast(slots), "slot", "left_semi"), overwrite=True)


def load(core: BucketedCore, raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Append the articles of ``raw`` that core doesn't hold yet; return the appended rows."""
    delta = _stored(harmonise.core_delta(raw, core.rows(), taxonomy), "core-delta")
    core.append(delta)
    return delta


def merge_revisions(core: BucketedCore, raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Bring loaded articles up to date with later edits; return the whole core with ``revised`` marking changed rows."""
    merged = _stored(revise.with_revisions(core.rows(), raw, taxonomy), "core-revised")
    core.rewrite(merged, merged.where("revised"))
    return merged


def recategorise(core: BucketedCore, raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """File loaded articles under their current categories; return what was added and removed."""
    changes = _stored(revise.category_changes(core.rows(), raw, taxonomy), "category-changes")
    keys = ["news_id", "category_id"]
    added = changes.where("change = 'added'").select(keys)
    firsts = harmonise.keep_first(harmonise.core_candidates(raw, taxonomy).join(added, keys, "left_semi"), keys)
    kept = core.rows().join(changes.where("change = 'removed'").select(keys), keys, "left_anti")
    core.rewrite(_stored(kept.unionByName(firsts), "core-recategorised"), changes)
    return changes
