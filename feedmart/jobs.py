"""Runnable jobs: each reads a tables folder and returns one result DataFrame.

Every function here takes ``(spark, root)`` — ``root`` is a folder holding the
warehouse tables as ``<name>.parquet`` — plus keyword parameters whose
defaults describe the bundled reporting period (articles published
2025-09-01 .. 2025-11-30, reported at noon on the last day). They wire table
reads to the operators in ``feedmart.operators`` and ``feedmart.plans``; all
of the work happens in those Spark plans.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart import schemas
from feedmart.functions.dates import as_of_literal
from feedmart.operators import approx, classify, harmonise, landing, metrics, quality, revise, stories, words
from feedmart.plans import bucketed_core
from feedmart.plans import load as load_plan
from feedmart.plans import mart as mart_plan
from feedmart.plans import refresh as refresh_plan
from feedmart.plans import snapshots as snapshot_plan
from feedmart.plans.bucketed_core import BucketedCore
from feedmart.session import work_dir
from feedmart.sources import rss, sinks
from feedmart.sources.tables import Warehouse, read_parquet, read_table
from feedmart.sources.taxonomy import TAXONOMY_TABLES, Taxonomy

_LOG = logging.getLogger(__name__)

REPORT_AS_OF = "2025-11-30 12:00:00"
PREVIOUS_AS_OF = "2025-11-29 12:00:00"
BACKFILL_START = "2025-11-01"
HISTORY_LOADED = "2025-11-20"
PERIOD_START = "2025-09-01"
PERIOD_END = "2025-11-30"


def _core(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "core_data")


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_data")


# --- core statistics ---------------------------------------------------------


def count_by_category(spark: SparkSession, root: str) -> DataFrame:
    return metrics.count_by_category(_core(spark, root))


def count_by_category_source(spark: SparkSession, root: str) -> DataFrame:
    return metrics.count_by_category_source(_core(spark, root))


def last_day_filter(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return metrics.last_day_filter(_core(spark, root), as_of_literal(as_of))


def last_day_by_category(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return metrics.last_day_by_category(_core(spark, root), as_of_literal(as_of))


def last_day_by_category_source(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    return metrics.last_day_by_category_source(_core(spark, root), as_of_literal(as_of))


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_counts(_core(spark, root))


def avg_per_day(spark: SparkSession, root: str) -> DataFrame:
    return metrics.avg_per_day(metrics.daily_counts(_core(spark, root)))


def peak_day(spark: SparkSession, root: str) -> DataFrame:
    return metrics.peak_day(metrics.daily_counts(_core(spark, root)))


def rank_days(spark: SparkSession, root: str) -> DataFrame:
    return metrics.rank_days(metrics.daily_counts(_core(spark, root)))


def weekday_counts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.weekday_counts(_core(spark, root))


def weekday_pivot(spark: SparkSession, root: str) -> DataFrame:
    return metrics.weekday_pivot(metrics.weekday_counts(_core(spark, root)))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return metrics.hourly_profile(_core(spark, root))


def daily_series_filled(spark: SparkSession, root: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    categories = read_table(spark, root, "categories")
    return metrics.daily_series_filled(_core(spark, root), categories, start, end)


def rolling_7day_counts(spark: SparkSession, root: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    categories = read_table(spark, root, "categories")
    return metrics.rolling_7day_counts(_core(spark, root), categories, start, end)


def burst_days(spark: SparkSession, root: str) -> DataFrame:
    return metrics.burst_days(metrics.daily_counts(_core(spark, root)))


def weekly_category_growth(spark: SparkSession, root: str) -> DataFrame:
    return metrics.weekly_category_growth(_core(spark, root))


def source_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    tax = Taxonomy.load(spark, root)
    return metrics.source_daily_counts(_core(spark, root), tax.small("sources"))


def source_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    tax = Taxonomy.load(spark, root)
    return metrics.source_weekday_profile(_core(spark, root), tax.small("sources"))


def category_share_by_source(spark: SparkSession, root: str) -> DataFrame:
    tax = Taxonomy.load(spark, root)
    return metrics.category_share_by_source(_core(spark, root), tax.small("categories"), tax.small("sources"))


def top_categories_per_source(spark: SparkSession, root: str) -> DataFrame:
    tax = Taxonomy.load(spark, root)
    return metrics.top_categories_per_source(_core(spark, root), tax.small("categories"), tax.small("sources"))


def category_fanout(spark: SparkSession, root: str) -> DataFrame:
    return metrics.category_fanout(_core(spark, root))


def category_mart(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The flagship mart over the tables in ``root`` for the run instant ``as_of``."""
    return mart_plan.category_mart(_core(spark, root), Taxonomy.load(spark, root), as_of_literal(as_of))


# --- harmonisation and loading -----------------------------------------------


def match_labels(spark: SparkSession, root: str) -> DataFrame:
    return harmonise.match_labels(_raw(spark, root), Taxonomy.load(spark, root))


def resolve_source(spark: SparkSession, root: str) -> DataFrame:
    return harmonise.resolve_source(_raw(spark, root), Taxonomy.load(spark, root))


def harmonised_items(spark: SparkSession, root: str) -> DataFrame:
    return harmonise.harmonised_items(_raw(spark, root), Taxonomy.load(spark, root))


def unseen_items(spark: SparkSession, root: str) -> DataFrame:
    return harmonise.unseen_items(_raw(spark, root), _core(spark, root))


def loaded_ids(spark: SparkSession, root: str) -> DataFrame:
    return harmonise.loaded_ids(_core(spark, root))


def dedupe_candidates(spark: SparkSession, root: str) -> DataFrame:
    candidates = harmonise.core_candidates(_raw(spark, root), Taxonomy.load(spark, root))
    return harmonise.dedupe_candidates(candidates)


def core_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return harmonise.key_conflicts(_raw(spark, root), _core(spark, root), Taxonomy.load(spark, root))


def core_load(spark: SparkSession, root: str, core_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Append unseen harmonised articles to a core layer based on ``root``'s core; return the appended rows.

    ``core_dir`` holds the batches this job appends (a fresh folder by
    default); ``root``'s core table is the base they extend.
    """
    core_dir = core_dir or work_dir(spark, "core_data")
    return load_plan.load_core(spark, _raw(spark, root), Taxonomy.load(spark, root), core_dir, _core(spark, root), strict)


def core_full_rebuild(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild core from all raw rows and publish it as a new table version."""
    out = out or work_dir(spark, "core_rebuilt")
    return load_plan.rebuild_core(spark, _raw(spark, root), Taxonomy.load(spark, root), out)


def core_rebuild_dated_taxonomy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild core with the label links that were in force when each article landed; publish and return it."""
    history = read_table(spark, root, "link_history")
    rebuilt = harmonise.core_of_dated_links(_raw(spark, root), Taxonomy.load(spark, root), history).repartition("loaded_on", "news_id")
    version = sinks.publish_version(rebuilt, out or work_dir(spark, "core_dated"))
    return read_parquet(spark, version, schemas.extended(schemas.CORE, ("loaded_on", T.DateType())))


def core_repair(spark: SparkSession, root: str, out: str | None = None, report_out: str | None = None) -> DataFrame:
    """Publish a repaired core and store how many rows were removed for each reason; return the repaired rows."""
    core_repair_report(spark, root, report_out)
    return load_plan.repair_core(_core(spark, root), Taxonomy.load(spark, root), out or work_dir(spark, "core_repaired"))


def core_repair_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store, and return, how many rows a core repair removes for each reason."""
    out = out or work_dir(spark, "core_repair_report")
    report = harmonise.core_repair_report(_core(spark, root), Taxonomy.load(spark, root))
    report.write.parquet(out)
    return spark.read.schema(report.schema).parquet(out)


def _bucketed_core(spark: SparkSession, root: str, core_dir: str | None) -> BucketedCore:
    return BucketedCore.open(spark, core_dir or work_dir(spark, "core_bucketed"), _core(spark, root))


def core_bucketed_load(spark: SparkSession, root: str, core_dir: str | None = None) -> DataFrame:
    """The incremental load into a core bucketed by article, whose loaded ids are not shuffled; return the appended rows."""
    return bucketed_core.load(_bucketed_core(spark, root, core_dir), _raw(spark, root), Taxonomy.load(spark, root))


def core_revision_merge(spark: SparkSession, root: str, core_dir: str | None = None) -> DataFrame:
    """Apply publishers' later edits to loaded articles; return the whole core with the changed rows marked."""
    return bucketed_core.merge_revisions(_bucketed_core(spark, root, core_dir), _raw(spark, root), Taxonomy.load(spark, root))


def core_recategorise(spark: SparkSession, root: str, core_dir: str | None = None) -> DataFrame:
    """File loaded articles under the categories that raw and the taxonomy give them now; return the changes."""
    return bucketed_core.recategorise(_bucketed_core(spark, root, core_dir), _raw(spark, root), Taxonomy.load(spark, root))


def core_spelling_recovery(spark: SparkSession, root: str, core_dir: str | None = None) -> DataFrame:
    """Append articles whose publisher or label is spelled differently from the registry; return the appended rows."""
    core_dir = core_dir or work_dir(spark, "core_data")
    core = load_plan.read_core_layer(spark, core_dir, _core(spark, root))
    found = revise.respelled_items(_raw(spark, root), core, Taxonomy.load(spark, root))
    return load_plan.read_batch(spark, core_dir, load_plan.append_core(found, core_dir))


def order_core(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Core rows by publisher id then newest first, numbered; core is rewritten sorted the same way."""
    out = out or work_dir(spark, "core_sorted")
    return load_plan.order_core(spark, _core(spark, root), out)



# --- data quality ------------------------------------------------------------


def _all_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = ("raw_data", "core_data", *TAXONOMY_TABLES)
    return {n: read_table(spark, root, n) for n in names}


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(_all_tables(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows(_core(spark, root), Taxonomy.load(spark, root))


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_violations(_all_tables(spark, root))


def length_violations(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    return quality.length_violations(_all_tables(spark, root), limit)


def unmapped_labels(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmapped_labels(_raw(spark, root), Taxonomy.load(spark, root))


def raw_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split off unloadable raw rows into a quarantine table by landing day; return the stored rows."""
    out = out or work_dir(spark, "raw_quarantine")
    rows = quality.raw_quarantine(_raw(spark, root), Taxonomy.load(spark, root))
    sinks.replace_partitions(rows, out, ["ingest_date"])
    schema = schemas.extended(schemas.RAW, ("reason", T.StringType()))
    return read_parquet(spark, out, schema)


def taxonomy_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.taxonomy_conflicts(Taxonomy.load(spark, root))


def label_usage(spark: SparkSession, root: str) -> DataFrame:
    return quality.label_usage(_raw(spark, root), Taxonomy.load(spark, root))


def taxonomy_load(spark: SparkSession, root: str) -> DataFrame:
    """The resolved label-to-category map; violations inside the taxonomy are logged as warnings."""
    tax = Taxonomy.load(spark, root)
    problems = quality.taxonomy_report(tax).collect()
    for row in problems:
        _LOG.warning("taxonomy %s in %s: %s (%d rows)", row["check"], row["table_name"], row["detail"], row["n"])
    return quality.taxonomy_map(tax)


# --- landing statistics --------------------------------------------------------


def raw_dedupe_compaction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compact raw into one row per item, published as a new raw version by landing day."""
    out = out or work_dir(spark, "raw_compacted")
    version = sinks.publish_version(landing.raw_dedupe_compaction(_raw(spark, root)), out, partition_by=["ingest_date"])
    schema = schemas.extended(schemas.RAW, ("copies", T.LongType()))
    return read_parquet(spark, version, schema)


def repoll_rate_by_source(spark: SparkSession, root: str) -> DataFrame:
    return landing.repoll_rate_by_source(_raw(spark, root))


def article_revisions(spark: SparkSession, root: str) -> DataFrame:
    return landing.article_revisions(_raw(spark, root))


def late_arrivals(spark: SparkSession, root: str, min_days: int = 5) -> DataFrame:
    return landing.late_arrivals(_raw(spark, root), min_days)


def future_dated_items(spark: SparkSession, root: str) -> DataFrame:
    return landing.future_dated_items(_raw(spark, root))


def new_articles_per_ingest_day(spark: SparkSession, root: str) -> DataFrame:
    return landing.new_articles_per_ingest_day(_raw(spark, root))


def freshness_by_source(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    tax = Taxonomy.load(spark, root)
    return landing.freshness_by_source(_raw(spark, root), _core(spark, root), tax.small("sources"), as_of_literal(as_of))


def publisher_staleness_alerts(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF, hours: int = 24) -> DataFrame:
    """Registered publishers without an article in the ``hours`` before ``as_of``."""
    return landing.publisher_staleness(_core(spark, root), read_table(spark, root, "sources"), as_of_literal(as_of), hours)


# --- RSS ingestion and the scheduled run ----------------------------------------


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_documents")


def rss_items(spark: SparkSession, root: str, warehouse: str | None = None, zone: str = "UTC") -> DataFrame:
    """Parse ``root``'s feed documents, land the items in a raw layer and quarantine unreadable documents.

    Returns the landed item rows (one per item and category) with their document id.
    """
    wh = Warehouse(warehouse or work_dir(spark, "warehouse"))
    landed = refresh_plan.land_documents(spark, _docs(spark, root), wh, zone)
    return landed.select("doc_id", "guid", "source_name", "link", "title", "category", "pub_date")


def rss_corrupt_documents(spark: SparkSession, root: str) -> DataFrame:
    return rss.document_status(_docs(spark, root))


def rss_pub_date_parse(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    return rss.pub_date_items(_docs(spark, root), zone)


def feed_item_stats(spark: SparkSession, root: str) -> DataFrame:
    return rss.feed_item_stats(_docs(spark, root))


def rss_files_ingest(
    spark: SparkSession, root: str, folder: str | None = None, zone: str = "UTC", unreadable_out: str | None = None
) -> DataFrame:
    """Save ``root``'s feed documents as files by publisher folder, then ingest that folder tree.

    Files that are no readable feeds are listed with the reason in a table of their own.
    """
    folder = folder or work_dir(spark, "feeds")
    rss.save_documents(_docs(spark, root), folder)
    rows, unreadable = rss.rss_file_items(spark, folder, zone)
    unreadable.write.mode("append").parquet(unreadable_out or work_dir(spark, "unreadable_feeds"))
    return rows


def raw_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append ``root``'s raw rows unchanged to an empty raw table stored by landing day; read it back."""
    out = out or work_dir(spark, "raw_data")
    sinks.append_partitioned(_raw(spark, root), out, ["ingest_date"])
    return read_parquet(spark, out, schemas.RAW)


def daily_refresh(spark: SparkSession, root: str, warehouse: str | None = None, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The scheduled run over a warehouse seeded from ``root``; returns the published mart snapshot."""
    wh = Warehouse(warehouse or work_dir(spark, "warehouse"), seed=root)
    return refresh_plan.daily_refresh(spark, wh, Taxonomy.load(spark, root), as_of)


# --- mart snapshots --------------------------------------------------------------


def mart_snapshot_write(
    spark: SparkSession, root: str, out: str | None = None, runs: tuple[str, ...] = (PREVIOUS_AS_OF, REPORT_AS_OF, REPORT_AS_OF)
) -> DataFrame:
    """Write the mart of each run instant in ``runs`` as its date's snapshot; return the whole snapshot table.

    Repeating a run instant replaces that date's snapshot, so the table holds
    one snapshot per distinct date.
    """
    out = out or work_dir(spark, "mart_data")
    core, tax = _core(spark, root), Taxonomy.load(spark, root)
    for run in runs:
        as_of = as_of_literal(run)
        refresh_plan.write_snapshot(mart_plan.category_mart(core, tax, as_of), out, F.to_date(as_of))
    refresh_plan.register_snapshots(spark, "mart_snapshots_" + out.rstrip("/").rsplit("/", 1)[-1].replace("-", "_"), out)
    return refresh_plan.read_snapshots(spark, out)


def mart_history_backfill(
    spark: SparkSession, root: str, out: str | None = None, start: str = BACKFILL_START, end: str = PERIOD_END
) -> DataFrame:
    """End-of-day mart snapshots for every day from ``start`` to ``end``, written by snapshot date."""
    out = out or work_dir(spark, "mart_history")
    history = snapshot_plan.mart_history(_core(spark, root), Taxonomy.load(spark, root), start, end)
    sinks.replace_partitions(history, out, ["snapshot_date"])
    return refresh_plan.read_snapshots(spark, out).where(F.col("snapshot_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def mart_history_incremental(
    spark: SparkSession, root: str, out: str | None = None, start: str = BACKFILL_START, loaded: str = HISTORY_LOADED, end: str = PERIOD_END
) -> DataFrame:
    """Keep a history of daily marts over two runs: one up to ``loaded``, and one up to ``end`` after a core load.

    The second run leaves the days of the first as they are stored. Returns the whole history.
    """
    out = out or work_dir(spark, "mart_history")
    core, taxonomy = _core(spark, root), Taxonomy.load(spark, root)
    snapshot_plan.extend_history(core, taxonomy, out, start, loaded)
    grown = core.unionByName(core_load(spark, root))
    snapshot_plan.extend_history(grown, taxonomy, out, start, end)
    return refresh_plan.read_snapshots(spark, out)


def mart_snapshot_diff(spark: SparkSession, root: str, old_as_of: str = PREVIOUS_AS_OF, new_as_of: str = REPORT_AS_OF) -> DataFrame:
    return snapshot_plan.mart_snapshot_diff(
        _core(spark, root), Taxonomy.load(spark, root), as_of_literal(old_as_of), as_of_literal(new_as_of)
    )


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten headline words that rise most in each category on each day, compared with the week before."""
    return words.trending_words(_core(spark, root))


# --- approximate statistics -------------------------------------------------------


def approx_distinct_articles_by_day(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_articles_by_day(_core(spark, root))


def distinct_articles_any_period(
    spark: SparkSession, root: str, first_month: str = "2025-05-01", months: int = 7, out: str | None = None
) -> DataFrame:
    """Distinct articles per category in every run of whole months, from one stored sketch per category and day."""
    out = out or work_dir(spark, "article_sketches")
    sinks.replace_partitions(approx.daily_sketches(_core(spark, root)).repartition("day"), out, ["day"])
    sketches = spark.read.schema("category_id bigint, sketch binary, day date").parquet(out)
    month = spark.range(months).select(F.add_months(F.lit(first_month).cast("date"), F.col("id").cast("int")).alias("first_day"))
    last = month.select(F.last_day("first_day").alias("last_day"))
    return approx.articles_in_periods(sketches, month.join(last, F.col("first_day") <= F.col("last_day")))


def approx_category_totals(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_category_totals(_core(spark, root))


def approx_top_labels(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_labels(_raw(spark, root))


def ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.ingest_lag_quantiles(_raw(spark, root), Taxonomy.load(spark, root).small("sources"))


# --- stories ------------------------------------------------------------------------


def cross_publisher_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return stories.cross_publisher_duplicates(_core(spark, root), Taxonomy.load(spark, root).small("sources"))


def story_first_publisher(spark: SparkSession, root: str) -> DataFrame:
    return stories.story_first_publisher(_core(spark, root), Taxonomy.load(spark, root).small("sources"))


def story_threads(spark: SparkSession, root: str) -> DataFrame:
    return stories.story_threads(spark, _raw(spark, root))


def near_duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    return stories.near_duplicate_titles(_core(spark, root))


# --- learned categories and forecasts -------------------------------------------------


def category_from_title(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Classify unmappable raw items by headline; the model is stored, and beside it its held-out accuracy."""
    tax = Taxonomy.load(spark, root)
    examples = classify.training_examples(_core(spark, root), tax.small("categories"))
    accuracy = classify.held_out_accuracy(examples)
    model_dir = model_dir or work_dir(spark, "title_model")
    model = classify.fit_title_model(examples, model_dir)
    measured = spark.range(1).select(F.current_timestamp().alias("trained_at"), F.lit(accuracy).alias("held_out_accuracy"))
    measured.write.mode("append").parquet(f"{model_dir}_accuracy")
    return classify.category_from_title(model, _raw(spark, root), tax)


def label_mapping_suggestions(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    tax = Taxonomy.load(spark, root)
    examples = classify.training_examples(_core(spark, root), tax.small("categories"))
    model = classify.fit_title_model(examples, model_dir)
    return classify.label_mapping_suggestions(model, _raw(spark, root), tax)


def daily_volume_forecast(spark: SparkSession, root: str, history_end: str = PERIOD_END) -> DataFrame:
    tax = Taxonomy.load(spark, root)
    return classify.daily_volume_forecast(_core(spark, root), tax.small("categories").select("category_id", "category_name"), history_end)
