"""Explicit schemas of the warehouse layers.

Every reader in the package applies one of these, so a file written by an
older tool with extra or reordered columns still reads the same way and no
job pays for schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW = _struct(
    ("guid", _S),
    ("source_name", _S),
    ("link", _S),
    ("title", _S),
    ("category", _S),
    ("pub_date", _TS),
    ("ingest_date", _D),
)

CORE = _struct(
    ("news_id", _S),
    ("category_id", _L),
    ("source_id", _L),
    ("pub_date", _TS),
    ("link", _S),
    ("title", _S),
)

FEED_DOCUMENTS = _struct(
    ("doc_id", _L),
    ("source_name", _S),
    ("fetched_at", _TS),
    ("xml", _S),
)

CATEGORIES = _struct(("category_id", _L), ("category_name", _S))

SOURCES = _struct(("source_id", _L), ("source_name", _S), ("url_rss", _S))

SOURCE_CATEGORIES = _struct(("source_category_id", _L), ("source_id", _L), ("label", _S))

CATEGORIES_RELATIONSHIP = _struct(("category_id", _L), ("source_category_id", _L))

LINK_HISTORY = _struct(
    ("link_id", _L),
    ("category_id", _L),
    ("source_category_id", _L),
    ("valid_from", _D),
    ("valid_to", _D),
)

MART = _struct(
    ("category_id", _L),
    ("category_name", _S),
    ("source_name", _S),
    ("number_of_news_by_category", _I),
    ("number_of_news_by_category_and_source", _I),
    ("number_of_news_by_category_last_day", _I),
    ("number_of_news_by_category_and_source_last_day", _I),
    ("avg_number_of_news_by_category_per_day", _I),
    ("day_with_max_number_of_news_by_category", _D),
    ("news_count_monday", _I),
    ("news_count_tuesday", _I),
    ("news_count_wednesday", _I),
    ("news_count_thursday", _I),
    ("news_count_friday", _I),
    ("news_count_saturday", _I),
    ("news_count_sunday", _I),
)

MART_COLUMNS = [f.name for f in MART.fields]

TABLES: dict[str, T.StructType] = {
    "raw_data": RAW,
    "core_data": CORE,
    "feed_documents": FEED_DOCUMENTS,
    "categories": CATEGORIES,
    "sources": SOURCES,
    "source_categories": SOURCE_CATEGORIES,
    "categories_relationship": CATEGORIES_RELATIONSHIP,
    "link_history": LINK_HISTORY,
    "mart_data": MART,
}


def extended(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """A copy of ``schema`` with extra nullable columns appended (the original is left unchanged)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, dtype, True) for name, dtype in fields])
