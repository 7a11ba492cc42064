"""Category harmonisation: from raw feed rows to one core row per article and category.

The rules, applied in order:

* a row needs a non-NULL ``guid`` (the article id) and ``pub_date``;
* ``source_name`` must equal a registered publisher name exactly;
* ``category`` must equal the label text of *any* publisher's section label
  exactly (labels are shared between publishers; nothing is trimmed or
  case-folded), and every shared category linked to a matching label applies;
* articles whose id is already in core are skipped, so a rerun adds nothing;
* per (article, category) the first version wins, ordered by ``pub_date``,
  ``source_id``, ``link``, ``title``, all ascending with NULLs last.

The taxonomy lookups are broadcast hash joins behind a row-count check. The
anti-join against loaded ids and the keep-first step shuffle on the article
key, and both pre-aggregate map-side, so an id repeated in a third of all
rows still reaches its reducer as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.sources.taxonomy import Taxonomy, broadcast_if_small

RAW_COLUMNS = ["guid", "source_name", "link", "title", "category", "pub_date", "ingest_date"]
CORE_COLUMNS = ["news_id", "category_id", "source_id", "pub_date", "link", "title"]
ORDER_COLUMNS = ["pub_date", "source_id", "link", "title"]
ROWS_PER_TASK = 250_000
STORED_BYTES_PER_TASK = 4 << 20


def match_labels(raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Attach ``source_category_id`` by exact label text, whoever owns the label.

    One row per raw row and matching label id; NULL or unknown labels give no row.
    """
    labels = taxonomy.small("source_categories").select("source_category_id", F.col("label").alias("_label"))
    return raw.join(labels, raw["category"] == labels["_label"], "inner").drop("_label")


def resolve_source(raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Replace the publisher name by its registered id, dropping unknown publishers."""
    sources = taxonomy.small("sources").select(F.col("source_name").alias("_source_name"), "source_id")
    joined = raw.join(sources, raw["source_name"] == sources["_source_name"], "inner")
    cols = [c if c != "source_name" else "source_id" for c in raw.columns]
    return joined.select(*cols)


def harmonised_items(raw: DataFrame, taxonomy: Taxonomy, label_ids: bool = True) -> DataFrame:
    """Every raw row mapped to shared categories: one row per matching label id and linked category.

    No id, date or repeat filtering happens here; rows whose labels link to no
    category vanish. Without ``label_ids`` a row comes once per category, also
    when several publishers own its label.
    """
    labels = taxonomy.label_map(label_ids).withColumnRenamed("label", "_label")
    matched = raw.join(labels, raw["category"] == labels["_label"], "inner")
    ids = ["source_category_id"] if label_ids else []
    return resolve_source(matched, taxonomy).select("guid", "source_id", "category_id", *ids, "pub_date", "link", "title", "ingest_date")


def loaded_ids(core: DataFrame) -> DataFrame:
    """Distinct article ids present in core (exact comparison)."""
    return core.select("news_id").distinct()


def unseen_items(raw: DataFrame, core: DataFrame) -> DataFrame:
    """Raw rows whose non-NULL ``guid`` is not yet a core ``news_id``.

    A NULL guid is dropped explicitly: an anti-join would otherwise keep it.
    """
    ids = loaded_ids(core).withColumnRenamed("news_id", "_loaded_id")
    return raw.where(F.col("guid").isNotNull()).join(ids, F.col("guid") == F.col("_loaded_id"), "left_anti")


def loadable(raw: DataFrame) -> DataFrame:
    """Raw rows that carry the two values core requires."""
    return raw.where(F.col("guid").isNotNull() & F.col("pub_date").isNotNull())


def core_candidates(raw: DataFrame, taxonomy: Taxonomy, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows harmonised and projected onto core columns (plus any ``keep`` columns)."""
    items = harmonised_items(loadable(raw), taxonomy, label_ids=False)
    return items.select(F.col("guid").alias("news_id"), "category_id", "source_id", "pub_date", "link", "title", *keep)


def version_order(*columns: str) -> Column:
    """Sort key for keep-first: ascending values with NULLs last, as one comparable struct."""
    fields = []
    for c in columns:
        fields += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.struct(*fields)


def _tasks(rows: DataFrame) -> list[int]:
    """How many tasks many rows need so that none sorts more than ``ROWS_PER_TASK``; nothing for few rows."""
    return _at_least(-(-rows.count() // ROWS_PER_TASK), rows.sparkSession)


def tasks_by_size(stored: DataFrame) -> list[int]:
    """The same for rows made from ``stored`` ones, by the size of their files, so that nothing is read just to be counted.

    The size per task leaves room for rows that compress well or are filed under several categories.
    """
    size = stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return _at_least(-(-size // STORED_BYTES_PER_TASK), stored.sparkSession)


def _at_least(tasks: int, spark: SparkSession) -> list[int]:
    """``tasks`` if they are many, and then no fewer than the session's shuffle partitions.

    Spark then joins what was chosen in these tasks instead of dealing it into fewer, larger ones.
    """
    return [max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))] if tasks > spark.sparkContext.defaultParallelism else []


def keep_first(
    rows: DataFrame, keys: list[str], order: list[str] = ORDER_COLUMNS, count_versions: bool = False, tasks: list[int] | None = None
) -> DataFrame:
    """One row per ``keys``: the least row by ``order`` (ascending, NULLs last).

    Implemented as ``min`` over an ordering struct, an aggregate, instead of a
    window, so a hot key never has to be sorted in one task. The aggregate sorts
    whole rows, so these are dealt into as many tasks as their number asks for,
    whatever the session's shuffle partitions: first by key and origin, those of a
    hot key into as many as there are splits, then what is left by the first key.
    With ``count_versions`` the rows are first made distinct and ``versions``
    counts the distinct rows each key had. Rows are counted to find the number
    of tasks unless the caller gives it as ``tasks``.
    """
    value_cols = [c for c in rows.columns if c not in keys]
    rest = [c for c in value_cols if c not in order]
    packed = F.struct(version_order(*order).alias("o"), *[F.col(c) for c in rest])
    tasks = _tasks(rows) if tasks is None else tasks
    deal = lambda df: df.withColumn("_split", F.spark_partition_id()).repartition(*tasks, *keys, "_split")
    source = deal(rows)
    if count_versions:
        source = deal(source.distinct().drop("_split").repartition(*tasks, *rows.columns).distinct())
    parts = source.groupBy(*keys, "_split").agg(F.min(packed).alias("_first"), F.count(F.lit(1)).alias("versions"))
    picked = parts.repartition(*tasks, keys[0]).groupBy(*keys).agg(F.min("_first").alias("_first"), F.sum("versions").alias("versions"))
    out = [F.col(k) for k in keys] + [F.col(f"_first.o.{c}" if c in order else f"_first.{c}").alias(c) for c in value_cols]
    if count_versions:
        out.append(F.col("versions"))
    return picked.select(*out).select(*rows.columns, *(["versions"] if count_versions else []))


def dedupe_candidates(candidates: DataFrame) -> DataFrame:
    """Keep-first per (news_id, category_id), with the number of distinct versions seen."""
    return keep_first(candidates.select(*CORE_COLUMNS), ["news_id", "category_id"], count_versions=True)


def core_delta(raw: DataFrame, core: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Rows an incremental load appends to core: harmonised, unseen, one per article and category."""
    firsts = keep_first(core_candidates(raw, taxonomy), ["news_id", "category_id"])
    return firsts.join(loaded_ids(core), "news_id", "left_anti")


def key_conflicts(raw: DataFrame, core: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Keys a strict load rejects: (news_id, category_id) with two or more distinct candidate tuples."""
    versions = core_candidates(raw, taxonomy).distinct().groupBy("news_id", "category_id").agg(F.count(F.lit(1)).alias("versions"))
    return versions.where(F.col("versions") > 1).join(loaded_ids(core), "news_id", "left_anti")


def first_landing(candidates: DataFrame, tasks: list[int] | None = None) -> DataFrame:
    """One row per article and category, of those that the article's earliest landing day offers.

    Loading landing days one after another in ascending order loads an article
    in the first day that offers a candidate for it and never again; this gives
    the same rows in one set-based pass. Versions are chosen before days are
    compared, so only one row per article and category is left for that.
    ``tasks`` is as for ``keep_first``.
    """
    dated = candidates.where(F.col("ingest_date").isNotNull())
    firsts = keep_first(dated, ["news_id", "category_id"], order=["ingest_date", *ORDER_COLUMNS], tasks=tasks)
    first_day = F.min("ingest_date").over(Window.partitionBy("news_id"))
    return firsts.withColumn("_first_day", first_day).where(F.col("ingest_date") == F.col("_first_day")).drop("_first_day")


def core_of_dated_links(raw: DataFrame, taxonomy: Taxonomy, link_history: DataFrame) -> DataFrame:
    """Core from all of raw, each article filed by the label links in force on the day it first could be loaded.

    ``link_history`` links a label to a category from ``valid_from`` until the day before ``valid_to``, or without
    end. The result has that day as ``loaded_on``; later rows and links never change an article.
    """
    links = broadcast_if_small(link_history).select("source_category_id", "category_id", "valid_from", "valid_to")
    labels = taxonomy.small("source_categories").select("source_category_id", F.col("label").alias("_label"))
    dated = broadcast_if_small(labels.join(links, "source_category_id"))
    in_force = (F.col("ingest_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("ingest_date") < F.col("valid_to")))
    filed = resolve_source(loadable(raw), taxonomy).join(dated, (F.col("category") == F.col("_label")) & in_force)
    first = first_landing(filed.select(F.col("guid").alias("news_id"), *CORE_COLUMNS[1:], "ingest_date"))
    return first.withColumnRenamed("ingest_date", "loaded_on")


def core_repair(core: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Core rows with orphans removed and one version kept per (news_id, category_id)."""
    valid = core.join(taxonomy.small("categories").select("category_id"), "category_id", "left_semi").join(
        taxonomy.small("sources").select("source_id"), "source_id", "left_semi"
    )
    return keep_first(valid.select(*CORE_COLUMNS), ["news_id", "category_id"])


REPAIR_REASONS = ["orphan_category", "orphan_source", "exact_repeat", "other_version"]


def core_repair_report(core: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Rows that ``core_repair`` removes, by the first reason that applies; always one row per reason.

    Equal rows are counted before they are shuffled by article, so many copies of one cost little.
    """
    categories = taxonomy.small("categories", taxonomy.categories.select(F.col("category_id").alias("_category")).distinct())
    sources = taxonomy.small("sources", taxonomy.sources.select(F.col("source_id").alias("_source")).distinct())
    known = core.join(categories, F.col("category_id") == F.col("_category"), "left").join(sources, F.col("source_id") == F.col("_source"), "left")
    orphan = F.when(F.col("_category").isNull(), "orphan_category").when(F.col("_source").isNull(), "orphan_source")
    rows = known.withColumn("orphan", orphan).groupBy("orphan", *CORE_COLUMNS).agg(F.count("*").alias("n"))
    keys = rows.groupBy("orphan", "news_id", "category_id").agg(F.sum("n").alias("n"), F.count("*").alias("versions"))
    of = lambda reason: F.when(F.col("orphan") == reason, F.col("n"))
    valid = lambda removed: F.when(F.col("orphan").isNull(), removed)
    removed = [of("orphan_category"), of("orphan_source"), valid(F.col("n") - F.col("versions")), valid(F.col("versions") - 1)]
    totals = keys.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(reason) for reason, c in zip(REPAIR_REASONS, removed)])
    return totals.unpivot([], REPAIR_REASONS, "reason", "rows_removed")
