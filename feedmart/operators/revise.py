"""Differences between core as loaded and what raw and the taxonomy say now.

An incremental load never touches a loaded article. These operators find what has
changed since: edited headlines, links and times, and categories that no longer fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import wall_micros
from feedmart.functions.text import title_key
from feedmart.operators import harmonise
from feedmart.sources.taxonomy import Taxonomy

EDITED = ["pub_date", "link", "title"]


def _latest_first() -> Column:
    """Sort key of an item's raw rows: latest landing, then latest publication, then least link and title; NULLs last."""
    return F.struct(
        (-F.unix_date("ingest_date")).alias("landed"),
        F.col("pub_date").isNull().alias("undated"),
        (-wall_micros(F.col("pub_date"))).alias("age"),
        harmonise.version_order("link", "title").alias("text"),
    )


def current_versions(raw: DataFrame) -> DataFrame:
    """(guid, source_name, current): the newest version of each publisher's item."""
    newest = F.min_by(F.struct(*EDITED), _latest_first()).alias("current")
    return raw.where("guid is not null and source_name is not null").groupBy("guid", "source_name").agg(newest)


def with_revisions(core: DataFrame, raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Every core row with the values of its item's newest version, and ``revised`` where they differ from before.

    A value that the newest version lacks stays as it is, as do rows without an item of their publisher in raw.
    """
    sources = taxonomy.small("sources").select("source_id", "source_name")
    current = current_versions(raw).join(sources, "source_name").select(F.col("guid").alias("news_id"), "source_id", "current")
    both = core.join(current, ["news_id", "source_id"], "left")
    value = {c: F.coalesce(F.col(f"current.{c}"), F.col(c)) for c in EDITED}
    same = value["pub_date"].eqNullSafe(F.col("pub_date")) & value["link"].eqNullSafe(F.col("link")) & value["title"].eqNullSafe(F.col("title"))
    return both.select("news_id", "category_id", "source_id", *[v.alias(c) for c, v in value.items()], (~same).alias("revised"))


def category_changes(core: DataFrame, raw: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """(news_id, category_id, change): categories that loaded articles gain ('added') or lose ('removed').

    Articles that no raw row can be filed by keep their categories. An article's categories
    are gathered as sets, which the taxonomy bounds, so one shuffle by article is enough.
    """
    now = harmonise.core_candidates(raw, taxonomy).select("news_id", F.col("category_id").alias("now"), F.lit(None).cast("bigint").alias("old"))
    old = core.select("news_id", F.lit(None).cast("bigint").alias("now"), F.col("category_id").alias("old"))
    sets = now.unionByName(old).groupBy("news_id").agg(F.collect_set("now").alias("now"), F.collect_set("old").alias("old"))
    sets = sets.where((F.size("now") > 0) & (F.size("old") > 0))
    change = lambda ids, name: F.transform(ids, lambda c: F.struct(c.alias("category_id"), F.lit(name).alias("change")))
    changes = F.concat(change(F.array_except("now", "old"), "added"), change(F.array_except("old", "now"), "removed"))
    return sets.select("news_id", F.inline(changes))


def _publisher_key(name: Column) -> Column:
    return F.regexp_replace(title_key(name), r"^www\.", "")


def respelled_items(raw: DataFrame, core: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Core rows for articles that miss core only because their publisher or label is spelled differently.

    Articles that a load takes as they are written are left to it, so spelling is compared only for the few that remain.
    """
    as_written = harmonise.core_candidates(raw, taxonomy).select("news_id").distinct()
    left = harmonise.unseen_items(harmonise.loadable(raw), core).join(as_written, F.col("guid") == F.col("news_id"), "left_anti")
    sources = taxonomy.small("sources", taxonomy.sources.select("source_id", _publisher_key(F.col("source_name")).alias("publisher")))
    labels = taxonomy.small("source_categories", taxonomy.source_categories.select("source_category_id", title_key(F.col("label")).alias("label_key")))
    links = taxonomy.small("categories_relationship")
    keyed = left.withColumns({"publisher": _publisher_key(F.col("source_name")), "label_key": title_key(F.col("category"))})
    found = keyed.join(sources, "publisher").join(labels, "label_key").join(links, "source_category_id")
    return harmonise.keep_first(found.select(F.col("guid").alias("news_id"), *harmonise.CORE_COLUMNS[1:]), ["news_id", "category_id"])
