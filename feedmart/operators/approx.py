"""Approximate statistics for previews and monitoring of very large tables.

Distinct counts use HyperLogLog registers of a fixed size per group, built in each
task before the shuffle, so the cost does not depend on how many distinct articles a
group holds, and the estimate does not depend on row order or repeated rows. Stored as
one sketch per category and day, they answer any period without reading core. Quantiles use
``percentile_approx`` with a rank error far inside the required 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.dates import pub_day
from feedmart.operators.landing import lag_days

# Standard error of the distinct counts, which do not depend on the order of the rows.
RELATIVE_ERROR = 0.01

# A stored sketch has 2 to this power registers, for a standard error of about 0.8%.
SKETCH_BITS = 14


def _approx_articles(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.approx_count_distinct("news_id", RELATIVE_ERROR).cast("double").alias("approx_n")
    )


def approx_distinct_articles_by_day(core: DataFrame) -> DataFrame:
    return _approx_articles(core, ["category_id", pub_day(F.col("pub_date")).alias("day")])


def approx_category_totals(core: DataFrame) -> DataFrame:
    return _approx_articles(core, ["category_id", "source_id"])


def daily_sketches(core: DataFrame) -> DataFrame:
    """(day, category_id, sketch): a mergeable summary of the distinct articles of each category and day."""
    sketch = F.hll_sketch_agg("news_id", F.lit(SKETCH_BITS)).alias("sketch")
    return core.where("pub_date is not null").groupBy(pub_day(F.col("pub_date")).alias("day"), "category_id").agg(sketch)


def articles_in_periods(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct articles per period (first_day, last_day) and category, from stored sketches alone.

    A row without a category covers all categories and counts an article filed under several once.
    """
    within = sketches.join(F.broadcast(periods), F.col("day").between(F.col("first_day"), F.col("last_day")))
    merged = lambda *keys: within.groupBy("first_day", "last_day", *keys).agg(F.hll_union_agg("sketch").alias("sketch"))
    overall = merged().withColumn("category_id", F.lit(None).cast("bigint"))
    counts = merged("category_id").unionByName(overall)
    return counts.select("first_day", "last_day", "category_id", F.hll_sketch_estimate("sketch").cast("double").alias("approx_n"))


def approx_top_labels(raw: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Labels holding at least ``min_share`` of the labelled raw rows, with their row counts.

    Label cardinality is small, so per-label counts combined map-side are
    already a single cheap pass; the share threshold is applied to that small
    result (a window over all labels, one row each).
    """
    counts = raw.where(F.col("category").isNotNull()).groupBy(F.col("category").alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    with_total = counts.withColumn("_total", F.sum("rows").over(Window.partitionBy()))
    return with_total.where(F.col("rows") >= F.lit(min_share) * F.col("_total")).select(
        "label", F.col("rows").cast("double").alias("approx_rows")
    )


def ingest_lag_quantiles(raw: DataFrame, sources: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of landing lag in days per registered publisher."""
    names = sources.select(F.col("source_name").alias("_name")).distinct()
    rows = raw.where(F.col("pub_date").isNotNull()).join(names, F.col("source_name") == F.col("_name"), "left_semi")
    q = F.percentile_approx(lag_days(rows), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("source_name").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "source_name",
        "rows",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )
