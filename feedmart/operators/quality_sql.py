"""Reference SQL (DuckDB dialect) for the data-quality checks and landing statistics."""

FIRST_FAILURE = """
known AS (SELECT DISTINCT source_name FROM sources),
status AS (
  SELECT sc.label, bool_or(cr.source_category_id IS NOT NULL) AS mapped
  FROM source_categories sc LEFT JOIN categories_relationship cr USING (source_category_id)
  GROUP BY sc.label
),
flagged AS (
  SELECT r.*,
    CASE
      WHEN r.guid IS NULL THEN 'null_guid'
      WHEN r.pub_date IS NULL THEN 'null_pub_date'
      WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.source_name = r.source_name) THEN 'unknown_source'
      WHEN r.category IS NULL THEN 'null_label'
      WHEN NOT EXISTS (SELECT 1 FROM status s WHERE s.label = r.category) THEN 'unknown_label'
      WHEN NOT (SELECT mapped FROM status s WHERE s.label = r.category) THEN 'no_category'
    END AS reason
  FROM raw_data r
)
"""

RAW_QUARANTINE_SQL = f"""
WITH {FIRST_FAILURE}
SELECT guid, source_name, link, title, category, pub_date, ingest_date, reason FROM flagged WHERE reason IS NOT NULL
"""

UNMAPPED_LABELS_SQL = """
WITH known AS (SELECT DISTINCT source_name FROM sources),
status AS (
  SELECT sc.label, bool_or(cr.source_category_id IS NOT NULL) AS mapped
  FROM source_categories sc LEFT JOIN categories_relationship cr USING (source_category_id)
  GROUP BY sc.label
),
flagged AS (
  SELECT r.source_name, r.category,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.source_name = r.source_name) THEN 'unknown_source'
      WHEN r.category IS NULL THEN 'null_label'
      WHEN NOT EXISTS (SELECT 1 FROM status s WHERE s.label = r.category) THEN 'unknown_label'
      WHEN NOT (SELECT mapped FROM status s WHERE s.label = r.category) THEN 'no_category'
    END AS reason
  FROM raw_data r
)
SELECT source_name, category, reason, count(*)::BIGINT AS n FROM flagged WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""

QUALITY_BY_INGEST_DAY_SQL = f"""
WITH {FIRST_FAILURE}
SELECT ingest_date, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE reason = 'null_guid')::BIGINT AS null_guid,
  count(*) FILTER (WHERE reason = 'null_pub_date')::BIGINT AS null_pub_date,
  count(*) FILTER (WHERE reason = 'unknown_source')::BIGINT AS unknown_source,
  count(*) FILTER (WHERE reason = 'null_label')::BIGINT AS null_label,
  count(*) FILTER (WHERE reason = 'unknown_label')::BIGINT AS unknown_label,
  count(*) FILTER (WHERE reason = 'no_category')::BIGINT AS no_category,
  count(*) FILTER (WHERE reason IS NULL)::BIGINT AS loadable
FROM flagged GROUP BY ingest_date
"""

DUPLICATE_KEYS_SQL = """
SELECT 'core_data' AS table_name,
       coalesce(news_id, 'NULL') || '|' || coalesce(category_id::VARCHAR, 'NULL') AS key_value, count(*)::BIGINT AS n
FROM core_data GROUP BY news_id, category_id HAVING count(*) > 1
UNION ALL
SELECT 'categories', coalesce(category_id::VARCHAR, 'NULL'), count(*) FROM categories GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT 'sources', coalesce(source_id::VARCHAR, 'NULL'), count(*) FROM sources GROUP BY source_id HAVING count(*) > 1
UNION ALL
SELECT 'source_categories', coalesce(source_category_id::VARCHAR, 'NULL'), count(*)
FROM source_categories GROUP BY source_category_id HAVING count(*) > 1
UNION ALL
SELECT 'categories_relationship',
       coalesce(category_id::VARCHAR, 'NULL') || '|' || coalesce(source_category_id::VARCHAR, 'NULL'), count(*)
FROM categories_relationship GROUP BY category_id, source_category_id HAVING count(*) > 1
"""

ORPHAN_ROWS_SQL = """
SELECT 'core_data' AS table_name, 'category_id' AS column_name, category_id AS value, count(*)::BIGINT AS n
FROM core_data WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
GROUP BY category_id
UNION ALL
SELECT 'core_data', 'source_id', source_id, count(*) FROM core_data
WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM sources WHERE source_id IS NOT NULL) GROUP BY source_id
UNION ALL
SELECT 'categories_relationship', 'category_id', category_id, count(*) FROM categories_relationship
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
GROUP BY category_id
UNION ALL
SELECT 'categories_relationship', 'source_category_id', source_category_id, count(*) FROM categories_relationship
WHERE source_category_id IS NOT NULL
  AND source_category_id NOT IN (SELECT source_category_id FROM source_categories WHERE source_category_id IS NOT NULL)
GROUP BY source_category_id
"""

NULL_VIOLATIONS_SQL = """
SELECT 'raw_data' AS table_name, 'guid' AS column_name, count(*) FILTER (WHERE guid IS NULL)::BIGINT AS n FROM raw_data
UNION ALL SELECT 'raw_data', 'pub_date', count(*) FILTER (WHERE pub_date IS NULL) FROM raw_data
UNION ALL SELECT 'core_data', 'news_id', count(*) FILTER (WHERE news_id IS NULL) FROM core_data
UNION ALL SELECT 'core_data', 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM core_data
UNION ALL SELECT 'core_data', 'source_id', count(*) FILTER (WHERE source_id IS NULL) FROM core_data
UNION ALL SELECT 'core_data', 'pub_date', count(*) FILTER (WHERE pub_date IS NULL) FROM core_data
UNION ALL SELECT 'categories', 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM categories
UNION ALL SELECT 'categories', 'category_name', count(*) FILTER (WHERE category_name IS NULL) FROM categories
UNION ALL SELECT 'sources', 'source_id', count(*) FILTER (WHERE source_id IS NULL) FROM sources
UNION ALL SELECT 'sources', 'source_name', count(*) FILTER (WHERE source_name IS NULL) FROM sources
UNION ALL SELECT 'sources', 'url_rss', count(*) FILTER (WHERE url_rss IS NULL) FROM sources
UNION ALL SELECT 'source_categories', 'source_category_id', count(*) FILTER (WHERE source_category_id IS NULL) FROM source_categories
UNION ALL SELECT 'source_categories', 'source_id', count(*) FILTER (WHERE source_id IS NULL) FROM source_categories
UNION ALL SELECT 'source_categories', 'label', count(*) FILTER (WHERE label IS NULL) FROM source_categories
UNION ALL SELECT 'categories_relationship', 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM categories_relationship
UNION ALL SELECT 'categories_relationship', 'source_category_id', count(*) FILTER (WHERE source_category_id IS NULL)
FROM categories_relationship
"""

LENGTH_VIOLATIONS_SQL = """
SELECT 'raw_data' AS table_name, 'guid' AS column_name, count(*) FILTER (WHERE length(guid) > {limit})::BIGINT AS n,
       max(length(guid))::INTEGER AS max_length FROM raw_data
UNION ALL SELECT 'raw_data', 'source_name', count(*) FILTER (WHERE length(source_name) > {limit}), max(length(source_name)) FROM raw_data
UNION ALL SELECT 'raw_data', 'link', count(*) FILTER (WHERE length(link) > {limit}), max(length(link)) FROM raw_data
UNION ALL SELECT 'raw_data', 'title', count(*) FILTER (WHERE length(title) > {limit}), max(length(title)) FROM raw_data
UNION ALL SELECT 'raw_data', 'category', count(*) FILTER (WHERE length(category) > {limit}), max(length(category)) FROM raw_data
UNION ALL SELECT 'core_data', 'news_id', count(*) FILTER (WHERE length(news_id) > {limit}), max(length(news_id)) FROM core_data
UNION ALL SELECT 'core_data', 'link', count(*) FILTER (WHERE length(link) > {limit}), max(length(link)) FROM core_data
UNION ALL SELECT 'core_data', 'title', count(*) FILTER (WHERE length(title) > {limit}), max(length(title)) FROM core_data
"""

TAXONOMY_CONFLICTS_SQL = """
WITH linked AS (
  SELECT sc.source_category_id, sc.source_id, sc.label,
         coalesce(list_sort(list(cr.category_id) FILTER (WHERE cr.category_id IS NOT NULL)), []) AS cats
  FROM source_categories sc LEFT JOIN categories_relationship cr USING (source_category_id)
  GROUP BY 1, 2, 3
)
SELECT source_category_id, 'no_category' AS issue, source_id, label FROM linked WHERE len(cats) = 0
UNION ALL
SELECT source_category_id, 'unknown_source', source_id, label FROM source_categories
WHERE source_id NOT IN (SELECT source_id FROM sources)
UNION ALL
SELECT a.source_category_id, 'ambiguous_text', a.source_id, a.label FROM linked a
WHERE EXISTS (SELECT 1 FROM linked b WHERE b.label = a.label AND b.source_category_id <> a.source_category_id
              AND b.cats IS DISTINCT FROM a.cats)
"""

LABEL_USAGE_SQL = """
WITH status AS (
  SELECT sc.label, bool_or(cr.source_category_id IS NOT NULL) AS mapped
  FROM source_categories sc LEFT JOIN categories_relationship cr USING (source_category_id)
  GROUP BY sc.label
)
SELECT r.source_name, r.category, count(*)::BIGINT AS rows, count(DISTINCT r.guid)::BIGINT AS articles,
       coalesce(any_value(s.mapped), false) AS mapped
FROM raw_data r LEFT JOIN status s ON s.label = r.category
GROUP BY r.source_name, r.category
"""

RAW_DEDUPE_COMPACTION_SQL = """
SELECT guid, source_name, link, title, category, pub_date, min(ingest_date) AS ingest_date, count(*)::BIGINT AS copies
FROM raw_data GROUP BY ALL
"""

REPOLL_RATE_BY_SOURCE_SQL = """
WITH items AS (
  SELECT source_name, count(*) AS copies FROM raw_data
  GROUP BY guid, source_name, link, title, category, pub_date
)
SELECT source_name, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_items,
       (sum(copies) - count(*))::BIGINT AS repeat_rows, (sum(copies) - count(*)) / sum(copies) AS repoll_rate
FROM items GROUP BY source_name
"""

ARTICLE_REVISIONS_SQL = """
WITH v AS (SELECT DISTINCT guid, title, link, pub_date FROM raw_data WHERE guid IS NOT NULL)
SELECT guid, count(*)::BIGINT AS versions, min(pub_date) AS first_pub_date, max(pub_date) AS last_pub_date
FROM v GROUP BY guid HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
WITH l AS (
  SELECT *, (ingest_date - pub_date::DATE) AS lag FROM raw_data WHERE pub_date IS NOT NULL
)
SELECT source_name, ingest_date, count(*)::BIGINT AS late_rows, count(DISTINCT guid)::BIGINT AS late_articles,
       max(lag)::INTEGER AS max_lag_days
FROM l WHERE lag >= {min_days} GROUP BY source_name, ingest_date
"""

FUTURE_DATED_ITEMS_SQL = """
SELECT guid, source_name, category, pub_date, ingest_date,
       floor((epoch(pub_date) - epoch((ingest_date + 1)::TIMESTAMP)) / 3600)::BIGINT AS lead_hours
FROM raw_data WHERE pub_date IS NOT NULL AND pub_date::DATE > ingest_date
"""

NEW_ARTICLES_PER_INGEST_DAY_SQL = """
WITH f AS (
  SELECT guid, min(ingest_date) AS d FROM raw_data WHERE guid IS NOT NULL GROUP BY guid
), p AS (
  SELECT f.guid, f.d, min(r.source_name) AS source_name
  FROM f JOIN raw_data r ON r.guid = f.guid AND r.ingest_date = f.d GROUP BY f.guid, f.d
)
SELECT d AS ingest_date, source_name, count(*)::BIGINT AS new_articles FROM p GROUP BY d, source_name
"""

FRESHNESS_BY_SOURCE_SQL = """
SELECT s.source_id, s.source_name,
  (SELECT max(ingest_date) FROM raw_data r WHERE r.source_name = s.source_name) AS last_ingest_date,
  (SELECT max(pub_date) FROM raw_data r WHERE r.source_name = s.source_name AND r.pub_date <= TIMESTAMP '{as_of}')
    AS last_raw_pub_date,
  (SELECT max(pub_date) FROM core_data c WHERE c.source_id = s.source_id AND c.pub_date <= TIMESTAMP '{as_of}')
    AS last_core_pub_date,
  floor((epoch(TIMESTAMP '{as_of}') - epoch((SELECT max(pub_date) FROM core_data c
    WHERE c.source_id = s.source_id AND c.pub_date <= TIMESTAMP '{as_of}'))) / 3600)::BIGINT
    AS core_lag_hours
FROM sources s
"""

PUBLISHER_STALENESS_SQL = """
WITH newest AS (
  SELECT source_id, max(pub_date) AS last_pub_date FROM core_data
  WHERE pub_date <= TIMESTAMP '2025-11-30 12:00:00' GROUP BY source_id
)
SELECT s.source_id, s.source_name, n.last_pub_date,
  CAST(floor(epoch(TIMESTAMP '2025-11-30 12:00:00' - n.last_pub_date) / 3600) AS BIGINT) AS hours_silent
FROM sources s LEFT JOIN newest n ON n.source_id = s.source_id
WHERE n.last_pub_date IS NULL OR n.last_pub_date < TIMESTAMP '2025-11-29 12:00:00'
"""
