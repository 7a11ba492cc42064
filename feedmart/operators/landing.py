"""Statistics of the raw landing layer: re-polls, revisions, lateness and freshness.

The raw layer keeps every landed row, so these reports answer operational
questions about the feeds themselves: how much polling is wasted on items
already landed, which articles were edited, how late or early items arrive
and how fresh each publisher's data is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import pub_day, wall_micros

ITEM_COLUMNS = ["guid", "source_name", "link", "title", "category", "pub_date"]


def raw_dedupe_compaction(raw: DataFrame) -> DataFrame:
    """One row per distinct item (six columns, NULL equal to NULL) with its first landing day and copies.

    ``groupBy`` treats NULLs as equal keys, which is exactly item identity here.
    """
    return raw.groupBy(*ITEM_COLUMNS).agg(
        F.min("ingest_date").alias("ingest_date"), F.count(F.lit(1)).alias("copies")
    )


def repoll_rate_by_source(raw: DataFrame) -> DataFrame:
    """Per publisher spelling: rows, distinct items, repeated rows and the share of repeats."""
    items = raw.groupBy(*ITEM_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_source = items.groupBy("source_name").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_items")
    )
    return per_source.select(
        "source_name",
        "rows",
        "distinct_items",
        (F.col("rows") - F.col("distinct_items")).alias("repeat_rows"),
        ((F.col("rows") - F.col("distinct_items")) / F.col("rows")).alias("repoll_rate"),
    )


def article_revisions(raw: DataFrame) -> DataFrame:
    """Articles whose rows carry two or more versions of (title, link, pub_date)."""
    versions = raw.where(F.col("guid").isNotNull()).groupBy("guid", "title", "link", "pub_date").agg(F.lit(1).alias("_one"))
    per_guid = versions.groupBy("guid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("pub_date").alias("first_pub_date"),
        F.max("pub_date").alias("last_pub_date"),
    )
    return per_guid.where(F.col("versions") >= 2)


def whole_hours(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` (both wall-clock), rounded down."""
    return F.floor((wall_micros(end) - wall_micros(start)) / 3_600_000_000)


def lag_days(raw: DataFrame) -> Column:
    """Days from the publication day to the landing day (negative when dated in the future)."""
    return F.date_diff(F.col("ingest_date"), pub_day(F.col("pub_date")))


def late_arrivals(raw: DataFrame, min_days: int = 5) -> DataFrame:
    """Per publisher spelling and landing day: rows landed ``min_days`` or more after publication."""
    late = raw.where(F.col("pub_date").isNotNull()).withColumn("_lag", lag_days(raw)).where(F.col("_lag") >= min_days)
    return late.groupBy("source_name", "ingest_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("guid").alias("late_articles"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


def future_dated_items(raw: DataFrame) -> DataFrame:
    """Raw rows dated on a later day than they were landed, with whole hours past that landing day."""
    ahead = raw.where(F.col("pub_date").isNotNull() & (pub_day(F.col("pub_date")) > F.col("ingest_date")))
    next_midnight = F.date_add("ingest_date", 1).cast("timestamp_ntz")
    lead = whole_hours(next_midnight, F.col("pub_date"))
    return ahead.select("guid", "source_name", "category", "pub_date", "ingest_date", lead.cast("bigint").alias("lead_hours"))


def new_articles_per_ingest_day(raw: DataFrame) -> DataFrame:
    """How many never-seen articles each landing day brought, per publisher spelling.

    A guid's first landing is its least ``ingest_date``; its publisher there is
    the least spelling among its rows that day, NULL only if all are NULL.
    """
    firsts = raw.where(F.col("guid").isNotNull()).groupBy("guid").agg(
        F.min(F.struct("ingest_date", F.col("source_name").isNull().alias("_missing"), "source_name")).alias("_first")
    )
    return firsts.groupBy(
        F.col("_first.ingest_date").alias("ingest_date"), F.col("_first.source_name").alias("source_name")
    ).agg(F.count(F.lit(1)).alias("new_articles"))


def freshness_by_source(raw: DataFrame, core: DataFrame, sources: DataFrame, as_of: Column) -> DataFrame:
    """Per registered publisher: latest landing day, latest raw and core publication times up to ``as_of``."""
    raw_last = raw.groupBy(F.col("source_name").alias("_name")).agg(
        F.max("ingest_date").alias("last_ingest_date"),
        F.max(F.when(F.col("pub_date") <= as_of, F.col("pub_date"))).alias("last_raw_pub_date"),
    )
    core_last = core.where(F.col("pub_date") <= as_of).groupBy("source_id").agg(
        F.max("pub_date").alias("last_core_pub_date")
    )
    out = (
        sources.select("source_id", "source_name")
        .join(raw_last, F.col("source_name") == F.col("_name"), "left")
        .join(core_last, "source_id", "left")
    )
    hours = whole_hours(F.col("last_core_pub_date"), as_of)
    return out.select(
        "source_id",
        "source_name",
        "last_ingest_date",
        "last_raw_pub_date",
        "last_core_pub_date",
        hours.cast("bigint").alias("core_lag_hours"),
    )


def publisher_staleness(core: DataFrame, sources: DataFrame, as_of: Column, hours: int) -> DataFrame:
    """Publishers whose newest article up to ``as_of`` is more than ``hours`` old, or that have none."""
    newest = core.where(F.col("pub_date") <= as_of).groupBy("source_id").agg(F.max("pub_date").alias("last_pub_date"))
    silent = sources.join(newest, "source_id", "left").where(
        F.col("last_pub_date").isNull() | (F.col("last_pub_date") < as_of - F.make_dt_interval(hours=F.lit(hours)))
    )
    return silent.select("source_id", "source_name", "last_pub_date", whole_hours(F.col("last_pub_date"), as_of).alias("hours_silent"))
