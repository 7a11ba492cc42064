"""Data-quality checks that run as Spark jobs and return their violations.

Parquet tables enforce neither keys nor NOT NULL, so each constraint of the
warehouse becomes a job: duplicate keys, orphaned references, missing
required values and over-long texts. The loading rules get the same
treatment: every raw row that harmonisation cannot load is given the *first*
rule it breaks, which drives the quarantine, the unmapped-label report and
the per-day streaming counters alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.sources.taxonomy import Taxonomy

# Load failures in the order they are checked; a row gets the first that applies.
REASONS = ["null_guid", "null_pub_date", "unknown_source", "null_label", "unknown_label", "no_category"]

PRIMARY_KEYS = {
    "core_data": ["news_id", "category_id"],
    "categories": ["category_id"],
    "sources": ["source_id"],
    "source_categories": ["source_category_id"],
    "categories_relationship": ["category_id", "source_category_id"],
}

REQUIRED_COLUMNS = {
    "raw_data": ["guid", "pub_date"],
    "core_data": ["news_id", "category_id", "source_id", "pub_date"],
    "categories": ["category_id", "category_name"],
    "sources": ["source_id", "source_name", "url_rss"],
    "source_categories": ["source_category_id", "source_id", "label"],
    "categories_relationship": ["category_id", "source_category_id"],
}

TEXT_COLUMNS = {
    "raw_data": ["guid", "source_name", "link", "title", "category"],
    "core_data": ["news_id", "link", "title"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_text(columns: list[str]) -> Column:
    """Key values as text joined by '|', NULL parts spelled 'NULL'."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns])


def duplicate_keys(tables: dict[str, DataFrame], keys: dict[str, list[str]] = PRIMARY_KEYS) -> DataFrame:
    """(table_name, key_value, n) for every key value held by two or more rows."""
    found = []
    for name, cols in keys.items():
        counted = tables[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        found.append(counted.select(F.lit(name).alias("table_name"), key_text(cols).alias("key_value"), "n"))
    return _union(found)


def orphan_rows(core: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """(table_name, column_name, value, n): non-NULL references missing from their parent."""
    refs = [
        ("core_data", core, "category_id", taxonomy.small("categories"), "category_id"),
        ("core_data", core, "source_id", taxonomy.small("sources"), "source_id"),
        ("categories_relationship", taxonomy.categories_relationship, "category_id", taxonomy.small("categories"), "category_id"),
        (
            "categories_relationship",
            taxonomy.categories_relationship,
            "source_category_id",
            taxonomy.small("source_categories"),
            "source_category_id",
        ),
    ]
    found = []
    for table, child, column, parent, parent_key in refs:
        ids = parent.select(F.col(parent_key).alias("_parent_id"))
        missing = child.where(F.col(column).isNotNull()).join(ids, F.col(column) == F.col("_parent_id"), "left_anti")
        found.append(
            missing.groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "n")
        )
    return _union(found)


def _per_column(df: DataFrame, table: str, columns: list[str], measures) -> DataFrame:
    """One aggregation over ``df``, reshaped into one row per column."""
    aggs = []
    for i, c in enumerate(columns):
        for j, (name, fn) in enumerate(measures):
            aggs.append(fn(F.col(c)).alias(f"m{i}_{j}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                *[F.col(f"m{i}_{j}").alias(name) for j, (name, _) in enumerate(measures)],
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def null_violations(tables: dict[str, DataFrame], required: dict[str, list[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """(table_name, column_name, n): NULL count of every required column, zeros included."""
    measures = [("n", lambda c: F.count_if(c.isNull()).cast("bigint"))]
    return _union([_per_column(tables[t], t, cols, measures) for t, cols in required.items()])


def length_violations(tables: dict[str, DataFrame], limit: int = 100, columns: dict[str, list[str]] = TEXT_COLUMNS) -> DataFrame:
    """(table_name, column_name, n, max_length): values longer than ``limit`` characters.

    Lengths count Unicode code points, so 100 Cyrillic letters pass.
    """
    measures = [
        ("n", lambda c: F.count_if(F.char_length(c) > limit).cast("bigint")),
        ("max_length", lambda c: F.max(F.char_length(c)).cast("int")),
    ]
    return _union([_per_column(tables[t], t, cols, measures) for t, cols in columns.items()])


def label_status(taxonomy: Taxonomy) -> DataFrame:
    """``_label, _mapped``: every label text and whether any of its ids links to a category."""
    linked = taxonomy.small("categories_relationship").select("source_category_id").distinct().withColumn("_linked", F.lit(True))
    labels = taxonomy.small("source_categories").join(linked, "source_category_id", "left")
    status = labels.groupBy(F.col("label").alias("_label")).agg(
        F.coalesce(F.max("_linked"), F.lit(False)).alias("_mapped")
    )
    return F.broadcast(status) if taxonomy.row_counts["source_categories"] <= taxonomy.max_broadcast_rows else status


def with_load_failure(raw: DataFrame, taxonomy: Taxonomy, check_ids: bool = True) -> DataFrame:
    """Raw rows plus ``reason``: the first loading rule they break, NULL for loadable rows."""
    names = taxonomy.small("sources").select(F.col("source_name").alias("_source")).distinct().withColumn("_known", F.lit(True))
    flagged = raw.join(names, raw["source_name"] == names["_source"], "left").join(
        label_status(taxonomy), raw["category"] == F.col("_label"), "left"
    )
    rules = [(F.col("guid").isNull(), "null_guid"), (F.col("pub_date").isNull(), "null_pub_date")] if check_ids else []
    rules += [
        (F.col("_known").isNull(), "unknown_source"),
        (F.col("category").isNull(), "null_label"),
        (F.col("_mapped").isNull(), "unknown_label"),
        (~F.col("_mapped"), "no_category"),
    ]
    reason = F.when(*rules[0])
    for condition, name in rules[1:]:
        reason = reason.when(condition, name)
    return flagged.select(*raw.columns, reason.alias("reason"))


def raw_quarantine(raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Raw rows that cannot be loaded, each with its first failing rule."""
    return with_load_failure(raw, taxonomy).where(F.col("reason").isNotNull())


def unmapped_labels(raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Rows category harmonisation drops, counted by publisher, label and reason."""
    failed = with_load_failure(raw, taxonomy, check_ids=False).where(F.col("reason").isNotNull())
    return failed.groupBy("source_name", "category", "reason").agg(F.count(F.lit(1)).alias("n"))


def quality_by_ingest_day(raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per landing day: all rows, rows failing at each rule, and loadable rows."""
    flagged = with_load_failure(raw, taxonomy)
    counts = [F.count_if(F.col("reason") == r).cast("bigint").alias(r) for r in REASONS]
    return flagged.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"), *counts, F.count_if(F.col("reason").isNull()).cast("bigint").alias("loadable")
    )


def taxonomy_conflicts(taxonomy: Taxonomy) -> DataFrame:
    """Labels that map to nothing, belong to an unknown publisher, or share text with a differently mapped label."""
    sc = taxonomy.small("source_categories")
    bridge = taxonomy.small("categories_relationship")
    linked = sc.join(bridge, "source_category_id", "left").groupBy("source_category_id", "source_id", "label").agg(
        F.array_sort(F.collect_set("category_id")).alias("cats")
    )
    no_category = linked.where(F.size("cats") == 0).select("source_category_id", F.lit("no_category").alias("issue"), "source_id", "label")
    known = taxonomy.small("sources").select("source_id")
    unknown_source = sc.join(known, "source_id", "left_anti").select(
        "source_category_id", F.lit("unknown_source").alias("issue"), "source_id", "label"
    )
    sets_per_text = linked.groupBy("label").agg(F.count_distinct("cats").alias("n_sets"))
    ambiguous = linked.join(sets_per_text.where(F.col("n_sets") > 1), "label").select(
        "source_category_id", F.lit("ambiguous_text").alias("issue"), "source_id", "label"
    )
    return no_category.unionByName(unknown_source).unionByName(ambiguous)


def label_usage(raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Per publisher spelling and label as written: rows, distinct articles and whether the label maps."""
    counted = raw.groupBy("source_name", "category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("guid").alias("articles")
    )
    status = label_status(taxonomy)
    return counted.join(status, counted["category"] == status["_label"], "left").select(
        "source_name", "category", "rows", "articles", F.coalesce("_mapped", F.lit(False)).alias("mapped")
    )


def taxonomy_map(taxonomy: Taxonomy) -> DataFrame:
    """The resolved map from publisher label to shared category, with names."""
    cats = taxonomy.small("categories").select("category_id", "category_name")
    sc = taxonomy.small("source_categories")
    names = taxonomy.small("sources").select("source_id", "source_name")
    return (
        taxonomy.small("categories_relationship")
        .join(cats, "category_id")
        .join(sc, "source_category_id")
        .join(names, "source_id", "left")
        .select("source_category_id", "category_id", "source_id", "source_name", "label", "category_name")
    )


def taxonomy_report(taxonomy: Taxonomy) -> DataFrame:
    """All key, NOT NULL and reference violations inside the taxonomy, as (check, table_name, detail, n)."""
    tables = {n: getattr(taxonomy, n) for n in ("categories", "sources", "source_categories", "categories_relationship")}
    keys = {k: v for k, v in PRIMARY_KEYS.items() if k in tables}
    dup = duplicate_keys(tables, keys).select(F.lit("duplicate_key").alias("check"), "table_name", F.col("key_value").alias("detail"), "n")
    required = {k: v for k, v in REQUIRED_COLUMNS.items() if k in tables}
    nulls = null_violations(tables, required).where(F.col("n") > 0).select(
        F.lit("null_value").alias("check"), "table_name", F.col("column_name").alias("detail"), "n"
    )
    refs = [
        ("categories_relationship", "category_id", "categories", "category_id"),
        ("categories_relationship", "source_category_id", "source_categories", "source_category_id"),
        ("source_categories", "source_id", "sources", "source_id"),
    ]
    orphans = []
    for table, column, parent, key in refs:
        ids = taxonomy.small(parent).select(F.col(key).alias("_pk"))
        missing = getattr(taxonomy, table).where(F.col(column).isNotNull()).join(ids, F.col(column) == F.col("_pk"), "left_anti")
        orphans.append(
            missing.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit("orphan").alias("check"), F.lit(table).alias("table_name"), F.concat_ws("=", F.lit(column), "value").alias("detail"), "n"
            )
        )
    return _union([dup, nulls, *orphans])
