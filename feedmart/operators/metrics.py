"""Publication statistics over core: counts per category, publisher, day and weekday.

Every count is of *distinct* article ids, so repeated rows and second versions
of an article never inflate it. ``count_distinct`` is planned by Spark as an
aggregate on (keys, news_id) followed by a count, so the big shuffle is keyed
on the article id and stays balanced even though there are only a dozen
categories. Results of these operators are small (categories x days at most),
so windows over them are cheap.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import in_last_day, iso_weekday, pub_day, week_start

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def _distinct_articles(df: DataFrame, keys: list[Column | str], name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count_distinct("news_id").alias(name))


def count_by_category(core: DataFrame) -> DataFrame:
    return _distinct_articles(core, ["category_id"])


def count_by_category_source(core: DataFrame) -> DataFrame:
    return _distinct_articles(core, ["category_id", "source_id"])


def last_day_filter(core: DataFrame, as_of: Column) -> DataFrame:
    """Core rows in the trailing day ending at ``as_of``, both bounds included."""
    return core.where(in_last_day(F.col("pub_date"), as_of))


def last_day_by_category(core: DataFrame, as_of: Column) -> DataFrame:
    return _distinct_articles(last_day_filter(core, as_of), ["category_id"])


def last_day_by_category_source(core: DataFrame, as_of: Column) -> DataFrame:
    return _distinct_articles(last_day_filter(core, as_of), ["category_id", "source_id"])


def daily_counts(core: DataFrame) -> DataFrame:
    """Distinct articles per category and publication day (active days only)."""
    return _distinct_articles(core, ["category_id", pub_day(F.col("pub_date")).alias("day")])


def avg_per_day(daily: DataFrame) -> DataFrame:
    """Mean of the daily counts over active days, rounded half away from zero."""
    return daily.groupBy("category_id").agg(
        F.round(F.avg("n")).cast("int").alias("avg_per_day"),
        F.count(F.lit(1)).alias("active_days"),
    )


def peak_day(daily: DataFrame) -> DataFrame:
    """Busiest day per category; the earliest day wins a tie."""
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("day").alias("day")))
    return daily.groupBy("category_id").agg(best.alias("_best")).select(
        "category_id", F.col("_best.day").alias("peak_day"), (-F.col("_best.neg_n")).alias("peak_count")
    )


def rank_days(daily: DataFrame) -> DataFrame:
    """Number each category's days from busiest to quietest, ties to the earlier day."""
    w = Window.partitionBy("category_id").orderBy(F.col("n").desc(), F.col("day").asc())
    return daily.select(
        "category_id", "day", F.col("n").alias("news_count"), F.row_number().over(w).alias("row_num")
    )


def weekday_counts(core: DataFrame) -> DataFrame:
    return _distinct_articles(core, ["category_id", iso_weekday(F.col("pub_date")).alias("iso_dow")])


def weekday_pivot(counts: DataFrame, key: str = "category_id", prefix: str = "news_count_", dtype: str = "int") -> DataFrame:
    """Seven zero-filled weekday columns from (key, iso_dow, n) rows."""
    cols = [
        F.coalesce(F.sum(F.when(F.col("iso_dow") == i + 1, F.col("n"))), F.lit(0)).cast(dtype).alias(prefix + day)
        for i, day in enumerate(WEEKDAYS)
    ]
    return counts.groupBy(key).agg(*cols)


def hourly_profile(core: DataFrame) -> DataFrame:
    return _distinct_articles(
        core,
        ["category_id", iso_weekday(F.col("pub_date")).alias("iso_dow"), F.hour("pub_date").alias("hour")],
    )


def _calendar(categories: DataFrame, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Every (category_id, day) from start to end inclusive, generated per category row."""
    days = F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"), F.expr("INTERVAL 1 DAY"))
    return categories.select("category_id", F.explode(days).alias("day"))


def daily_series_filled(core: DataFrame, categories: DataFrame, start, end) -> DataFrame:
    """Gap-free daily counts per category over [start, end], zero on empty days."""
    lo, hi = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    in_range = core.where(pub_day(F.col("pub_date")).between(lo, hi))
    counts = daily_counts(in_range)
    grid = _calendar(categories, start, end)
    return grid.join(counts, ["category_id", "day"], "left").select(
        "category_id", "day", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def rolling_7day_counts(core: DataFrame, categories: DataFrame, start, end) -> DataFrame:
    """Per category and day: distinct articles that day and over the trailing seven days.

    Each (category, article, day) is fanned out to the seven windows that
    contain it, then counted distinct per window end, so an article dated on
    several days of one window counts once.
    """
    lo, hi = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    days = core.select("category_id", "news_id", pub_day(F.col("pub_date")).alias("day")).where(
        F.col("day").between(F.date_sub(lo, 6), hi)
    )
    days = days.distinct()
    per_day = days.where(F.col("day") >= lo).groupBy("category_id", "day").agg(F.count(F.lit(1)).alias("n_day"))
    fanned = days.select(
        "category_id", "news_id", F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), 6))).alias("end_day")
    ).where(F.col("end_day").between(lo, hi))
    window = fanned.groupBy("category_id", F.col("end_day").alias("day")).agg(F.count_distinct("news_id").alias("n_7d"))
    grid = _calendar(categories, start, end)
    return (
        grid.join(per_day, ["category_id", "day"], "left")
        .join(window, ["category_id", "day"], "left")
        .select(
            "category_id",
            "day",
            F.coalesce("n_day", F.lit(0)).cast("bigint").alias("n_day"),
            F.coalesce("n_7d", F.lit(0)).cast("bigint").alias("n_7d"),
        )
    )


def burst_days(daily: DataFrame, min_active_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Days whose count exceeds the category's mean plus ``threshold`` population standard deviations."""
    stats = daily.groupBy("category_id").agg(
        F.avg("n").alias("mean"), F.stddev_pop("n").alias("sd"), F.count(F.lit(1)).alias("active_days")
    )
    return (
        daily.join(stats, "category_id")
        .where((F.col("active_days") >= min_active_days) & (F.col("n") > F.col("mean") + threshold * F.col("sd")))
        .select("category_id", "day", "n", "mean", ((F.col("n") - F.col("mean")) / F.col("sd")).alias("z"))
    )


def weekly_category_growth(core: DataFrame) -> DataFrame:
    """Distinct articles per category and ISO week, with the week before and the relative change."""
    weekly = _distinct_articles(core, ["category_id", week_start(F.col("pub_date")).alias("week_start")])
    prev = weekly.select(
        "category_id", F.date_add("week_start", 7).alias("week_start"), F.col("n").alias("prev_n")
    )
    joined = weekly.join(prev, ["category_id", "week_start"], "left").withColumn(
        "prev_n", F.coalesce("prev_n", F.lit(0)).cast("bigint")
    )
    return joined.select(
        "category_id",
        "week_start",
        "n",
        "prev_n",
        F.when(F.col("prev_n") > 0, F.col("n") / F.col("prev_n") - 1).alias("growth"),
    )


def registered_only(core: DataFrame, categories: DataFrame | None = None, sources: DataFrame | None = None) -> DataFrame:
    """Core rows whose category and/or publisher exist in the given dimensions."""
    if categories is not None:
        core = core.join(categories.select("category_id"), "category_id", "left_semi")
    if sources is not None:
        core = core.join(sources.select("source_id"), "source_id", "left_semi")
    return core


def source_daily_counts(core: DataFrame, sources: DataFrame) -> DataFrame:
    rows = registered_only(core, sources=sources)
    counts = rows.groupBy("source_id", pub_day(F.col("pub_date")).alias("day")).agg(
        F.count_distinct("news_id").alias("articles"),
        F.count_distinct("news_id", "category_id").alias("category_rows"),
    )
    return counts.join(sources.select("source_id", "source_name"), "source_id").select(
        "source_id", "source_name", "day", "articles", "category_rows"
    )


def source_weekday_profile(core: DataFrame, sources: DataFrame) -> DataFrame:
    rows = registered_only(core, sources=sources)
    counts = _distinct_articles(rows, ["source_id", iso_weekday(F.col("pub_date")).alias("iso_dow")])
    pivot = weekday_pivot(counts, key="source_id", prefix="", dtype="bigint")
    return pivot.join(sources.select("source_id", "source_name"), "source_id").select(
        "source_id", "source_name", *WEEKDAYS
    )


def category_share_by_source(core: DataFrame, categories: DataFrame, sources: DataFrame) -> DataFrame:
    rows = registered_only(core, categories, sources)
    pair = count_by_category_source(rows)
    per_cat = _distinct_articles(rows, ["category_id"], "cat_n")
    per_src = _distinct_articles(rows, ["source_id"], "src_n")
    return (
        pair.join(per_cat, "category_id")
        .join(per_src, "source_id")
        .join(categories.select("category_id", "category_name"), "category_id")
        .join(sources.select("source_id", "source_name"), "source_id")
        .select(
            "category_id",
            "category_name",
            "source_id",
            "source_name",
            "n",
            (F.col("n") / F.col("cat_n")).alias("share_of_category"),
            (F.col("n") / F.col("src_n")).alias("share_of_source"),
        )
    )


def top_categories_per_source(core: DataFrame, categories: DataFrame, sources: DataFrame, k: int = 3) -> DataFrame:
    """Each publisher's ``k`` largest categories by distinct articles, ties to the lower id."""
    pair = count_by_category_source(registered_only(core, categories, sources))
    w = Window.partitionBy("source_id").orderBy(F.col("n").desc(), F.col("category_id").asc())
    ranked = pair.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.join(categories.select("category_id", "category_name"), "category_id").select(
        "source_id", "rank", "category_id", "category_name", "n"
    )


def category_fanout(core: DataFrame) -> DataFrame:
    """Articles filed under two or more categories, with their sorted category ids."""
    per_article = core.groupBy("news_id").agg(F.array_sort(F.collect_set("category_id")).alias("category_ids"))
    return per_article.select(
        "news_id", F.size("category_ids").cast("bigint").alias("n_categories"), "category_ids"
    ).where(F.col("n_categories") >= 2)
