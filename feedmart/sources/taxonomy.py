"""The four taxonomy tables and their size-checked broadcast.

The taxonomy maps each publisher's own section labels onto one shared list of
categories. It is small and does not grow with the article volume, which is
exactly what makes a broadcast join the right plan — but only as long as that
stays true. ``Taxonomy.load`` therefore counts all four tables in one job and
broadcasts a table only when it is under ``max_broadcast_rows``; above the
bound the joins fall back to the planner's shuffled strategies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.sources.tables import read_table

# Upper bound on the rows of a taxonomy table that is still shipped to every
# executor. Label tables hold well under a kilobyte per row.
MAX_BROADCAST_ROWS = 200_000

TAXONOMY_TABLES = ("categories", "sources", "source_categories", "categories_relationship")


# Row counts already proven in this process, keyed by the files they were
# counted from (path, length and modification time of each). A rewritten
# file changes the key, so a stale count is never reused.
_COUNTED: dict[tuple, int] = {}


def _file_key(df: DataFrame) -> tuple | None:
    files = sorted(df.inputFiles())
    if not files:
        return None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    key = []
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        key.append((f, int(status.getLen()), int(status.getModificationTime())))
    return (df.semanticHash(), tuple(key))


def _row_counts(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row count of each frame, counting all unknown ones together in one job."""
    keys = {name: _file_key(df) for name, df in frames.items()}
    counts = {name: _COUNTED[k] for name, k in keys.items() if k is not None and k in _COUNTED}
    todo = [name for name in frames if name not in counts]
    if todo:
        parts = [frames[n].agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("table_name"), "n") for n in todo]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        for row in union.collect():
            counts[row["table_name"]] = int(row["n"])
            if keys[row["table_name"]] is not None:
                _COUNTED[keys[row["table_name"]]] = int(row["n"])
    return counts


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, which is counted first."""
    return F.broadcast(df) if _row_counts({"table": df})["table"] <= max_rows else df


@dataclass(frozen=True)
class Taxonomy:
    categories: DataFrame
    sources: DataFrame
    source_categories: DataFrame
    categories_relationship: DataFrame
    row_counts: dict[str, int]
    max_broadcast_rows: int = MAX_BROADCAST_ROWS

    @classmethod
    def from_frames(
        cls,
        categories: DataFrame,
        sources: DataFrame,
        source_categories: DataFrame,
        categories_relationship: DataFrame,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> "Taxonomy":
        frames = {
            "categories": categories.select(*schemas.CATEGORIES.fieldNames()),
            "sources": sources.select(*schemas.SOURCES.fieldNames()),
            "source_categories": source_categories.select(*schemas.SOURCE_CATEGORIES.fieldNames()),
            "categories_relationship": categories_relationship.select(
                *schemas.CATEGORIES_RELATIONSHIP.fieldNames()
            ),
        }
        return cls(row_counts=_row_counts(frames), max_broadcast_rows=max_broadcast_rows, **frames)

    @classmethod
    def load(cls, spark: SparkSession, root: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> "Taxonomy":
        return cls.from_frames(*(read_table(spark, root, n) for n in TAXONOMY_TABLES), max_broadcast_rows=max_broadcast_rows)

    def replace(self, **frames: DataFrame) -> "Taxonomy":
        """A taxonomy with some tables swapped (for example a bridge with a new link)."""
        current = {n: getattr(self, n) for n in TAXONOMY_TABLES}
        current.update(frames)
        return Taxonomy.from_frames(*(current[n] for n in TAXONOMY_TABLES), max_broadcast_rows=self.max_broadcast_rows)

    def small(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Table ``name`` (or a frame derived from it) with a broadcast hint if its count allows."""
        df = getattr(self, name) if df is None else df
        return F.broadcast(df) if self.row_counts[name] <= self.max_broadcast_rows else df

    def label_map(self, label_ids: bool = True) -> DataFrame:
        """``label, source_category_id, category_id``: every label id with each category linked to it.

        Labels without a link are absent; a label linked to two categories
        gives two rows. Both inputs are taxonomy tables, so this stays small.
        Without ``label_ids`` each label text has one row per category, however
        many publishers own a label of that text.
        """
        sc = self.small("source_categories").select("source_category_id", "label")
        bridge = self.small("categories_relationship")
        joined = sc.join(bridge, "source_category_id", "inner").select("label", "source_category_id", "category_id")
        if not label_ids:
            joined = joined.select("label", "category_id").distinct()
        bound = max(self.row_counts["source_categories"], self.row_counts["categories_relationship"])
        return F.broadcast(joined) if bound <= self.max_broadcast_rows else joined
