"""Dated mart snapshots: history backfill and the comparison of two runs.

``mart_history`` computes the mart as it would have been published at the
end of every day D of a range, in one pass over core instead of one scan per
day. For snapshot D the rows taken are those published before D + 1 day and
the run instant is D 23:59:59, so:

* an all-time distinct count at D counts the articles whose *first* day (per
  category, per category and publisher, per category and weekday) is on or
  before D — a running sum over first-appearance days;
* the daily counts are final once their day has passed, so the mean and the
  busiest day at D are running aggregates over the days up to D;
* a row is in D's trailing day when it is dated D (up to 23:59:59) or exactly
  at 23:59:59 of the day before, so each row joins at most two windows.

Only the small per-day tables (categories x days, pairs x days) are then
expanded to every day of the range and walked with running windows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import iso_weekday, pub_day
from feedmart.operators.metrics import WEEKDAYS
from feedmart.plans.mart import category_mart
from feedmart.schemas import MART_COLUMNS
from feedmart.sources import sinks
from feedmart.sources.tables import path_exists
from feedmart.sources.taxonomy import Taxonomy


def _day(value) -> Column:
    return F.lit(str(value)).cast("date")


def _days(start, end) -> Column:
    return F.sequence(_day(start), _day(end), F.expr("INTERVAL 1 DAY"))


def _first_days(df: DataFrame, keys: list[str], start) -> DataFrame:
    """Articles counted by the day they first appear per ``keys``, earlier days folded into ``start``."""
    first = df.groupBy(*keys, "news_id").agg(F.min("day").alias("first_day"))
    return first.groupBy(*keys, F.greatest(F.col("first_day"), _day(start)).alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("n")
    )


def _running(df: DataFrame, keys: list[str], value: str, name: str) -> Column:
    w = Window.partitionBy(*keys).orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(F.coalesce(F.col(value), F.lit(0))).over(w).alias(name)


def mart_history(core: DataFrame, taxonomy: Taxonomy, start, end) -> DataFrame:
    """One end-of-day mart per day from ``start`` to ``end``, with a leading ``snapshot_date`` column."""
    categories = taxonomy.small("categories").select("category_id", "category_name")
    sources = taxonomy.small("sources").select("source_id", "source_name")
    rows = (
        core.join(categories.select("category_id"), "category_id", "left_semi")
        .select(
            "category_id",
            "source_id",
            "news_id",
            "pub_date",
            pub_day(F.col("pub_date")).alias("day"),
            iso_weekday(F.col("pub_date")).alias("dow"),
        )
        .where(F.col("day") <= _day(end))
    )

    # All-time totals: running sums of first appearances.
    cat_first = _first_days(rows, ["category_id"], start)
    pair_first = _first_days(rows, ["category_id", "source_id"], start)
    dow_first = _first_days(rows, ["category_id", "dow"], start)

    # Daily counts for the mean and the busiest day, folded into start when earlier.
    daily = rows.groupBy("category_id", "day").agg(F.count_distinct("news_id").alias("n"))
    daily_buckets = daily.groupBy("category_id", F.greatest(F.col("day"), _day(start)).alias("snapshot_date")).agg(
        F.sum("n").alias("day_sum"),
        F.count(F.lit(1)).alias("day_count"),
        F.max(F.struct(F.col("n"), (-F.unix_date("day")).alias("neg_day"))).alias("best"),
    )

    # Trailing-day membership: the row's own day, and the next one when dated at 23:59:59 or later.
    end_of_day = F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL '23:59:59' HOUR TO SECOND")
    windows = F.concat(
        F.when(F.col("pub_date") <= end_of_day, F.array(F.col("day"))).otherwise(F.array().cast("array<date>")),
        F.when(F.col("pub_date") >= end_of_day, F.array(F.date_add("day", 1))).otherwise(F.array().cast("array<date>")),
    )
    member = rows.select("category_id", "source_id", "news_id", F.explode(windows).alias("snapshot_date")).where(
        F.col("snapshot_date").between(_day(start), _day(end))
    )
    cat_last = member.groupBy("category_id", "snapshot_date").agg(F.count_distinct("news_id").alias("last"))
    pair_last = member.groupBy("category_id", "source_id", "snapshot_date").agg(F.count_distinct("news_id").alias("pair_last"))

    # Category measures per day of the range.
    cat_grid = categories.select("category_id", F.explode(_days(start, end)).alias("snapshot_date"))
    dow_wide = dow_first.groupBy("category_id", "snapshot_date").agg(
        *[F.sum(F.when(F.col("dow") == i + 1, F.col("n"))).alias(f"w{i + 1}") for i in range(7)]
    )
    keys = ["category_id", "snapshot_date"]
    cat = (
        cat_grid.join(cat_first.withColumnRenamed("n", "first_n"), keys, "left")
        .join(daily_buckets, keys, "left")
        .join(dow_wide, keys, "left")
        .join(cat_last, keys, "left")
    )
    w_all = Window.partitionBy("category_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.max("best").over(w_all)
    cat = cat.select(
        "category_id",
        "snapshot_date",
        _running(cat, ["category_id"], "first_n", "number_of_news_by_category"),
        F.when(F.col("last") > 0, F.col("last")).alias("number_of_news_by_category_last_day"),
        F.round(F.sum("day_sum").over(w_all) / F.sum("day_count").over(w_all)).alias("avg_number_of_news_by_category_per_day"),
        F.date_from_unix_date(-best["neg_day"]).alias("day_with_max_number_of_news_by_category"),
        *[_running(cat, ["category_id"], f"w{i + 1}", f"news_count_{d}") for i, d in enumerate(WEEKDAYS)],
    )

    # Pair measures per day of the range, for every pair that ever appears.
    pairs = pair_first.select("category_id", "source_id").distinct()
    pair_grid = pairs.select("category_id", "source_id", F.explode(_days(start, end)).alias("snapshot_date"))
    pkeys = ["category_id", "source_id", "snapshot_date"]
    pair = pair_grid.join(pair_first, pkeys, "left").join(pair_last, pkeys, "left")
    pair = pair.select(
        *pkeys,
        _running(pair, ["category_id", "source_id"], "n", "number_of_news_by_category_and_source"),
        F.when(F.col("pair_last") > 0, F.col("pair_last")).alias("number_of_news_by_category_and_source_last_day"),
    ).where(F.col("number_of_news_by_category_and_source") > 0)

    out = pair.join(sources, "source_id").join(cat, ["category_id", "snapshot_date"]).join(categories, "category_id")
    ints = set(MART_COLUMNS[3:8]) | {c for c in MART_COLUMNS if c.startswith("news_count_")}
    cols = [F.col(c).cast("int").alias(c) if c in ints else F.col(c) for c in MART_COLUMNS]
    return out.select("snapshot_date", *cols)


def extend_history(core: DataFrame, taxonomy: Taxonomy, path: str, start: str, end: str) -> None:
    """Add the days after the last stored snapshot, or from ``start`` on if there is none, up to ``end``.

    Stored days are neither read for this nor written again; a second run adds nothing.
    """
    spark = core.sparkSession
    if path_exists(spark, path):
        last = spark.read.schema("snapshot_date date").parquet(path).agg(F.max("snapshot_date")).first()[0]
        start = str(last + _dt.timedelta(days=1)) if last else start
    if start <= end:
        sinks.append_partitioned(mart_history(core, taxonomy, start, end).repartition("snapshot_date"), path, ["snapshot_date"])


def mart_snapshot_diff(core: DataFrame, taxonomy: Taxonomy, old_as_of: Column, new_as_of: Column) -> DataFrame:
    """How each (category, publisher) row changed between the marts of two run instants."""
    measures = [
        "number_of_news_by_category",
        "number_of_news_by_category_and_source",
        "number_of_news_by_category_last_day",
        "number_of_news_by_category_and_source_last_day",
    ]
    old = category_mart(core, taxonomy, old_as_of).select("category_id", "source_name", *[F.col(m).alias(f"old_{m}") for m in measures])
    new = category_mart(core, taxonomy, new_as_of).select("category_id", "source_name", *[F.col(m).alias(f"new_{m}") for m in measures])
    both = old.withColumn("_old", F.lit(True)).join(new.withColumn("_new", F.lit(True)), ["category_id", "source_name"], "full")
    changed = F.lit(False)
    for m in measures:
        changed = changed | ~F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}"))
    status = (
        F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(changed, "changed").otherwise("same")
    )

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return both.select(
        "category_id",
        "source_name",
        status.alias("status"),
        (zero("new_number_of_news_by_category_and_source") - zero("old_number_of_news_by_category_and_source")).alias("delta_total"),
        (
            zero("new_number_of_news_by_category_and_source_last_day") - zero("old_number_of_news_by_category_and_source_last_day")
        ).alias("delta_last_day"),
    )
