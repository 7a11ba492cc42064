"""Reference SQL (DuckDB dialect) for harmonisation and loading.

``CANDIDATES`` is the shared definition of a load candidate: a raw row with
an id and a date, a registered publisher and a label text that some
publisher's label links to a category.
"""

CANDIDATES = """
lm AS (
  SELECT sc.label, sc.source_category_id, cr.category_id
  FROM source_categories sc JOIN categories_relationship cr USING (source_category_id)
), cand AS (
  SELECT r.guid AS news_id, lm.category_id, s.source_id, r.pub_date, r.link, r.title, r.ingest_date
  FROM raw_data r
  JOIN sources s ON r.source_name = s.source_name
  JOIN lm ON r.category = lm.label
  WHERE r.guid IS NOT NULL AND r.pub_date IS NOT NULL
)
"""

KEEP_FIRST_ORDER = (
    "pub_date ASC NULLS LAST, source_id ASC NULLS LAST, link ASC NULLS LAST, title ASC NULLS LAST"
)

MATCH_LABELS_SQL = """
SELECT r.*, sc.source_category_id FROM raw_data r JOIN source_categories sc ON r.category = sc.label
"""

RESOLVE_SOURCE_SQL = """
SELECT r.guid, s.source_id, r.link, r.title, r.category, r.pub_date, r.ingest_date
FROM raw_data r JOIN sources s ON r.source_name = s.source_name
"""

HARMONISED_ITEMS_SQL = """
SELECT r.guid, s.source_id, cr.category_id, sc.source_category_id, r.pub_date, r.link, r.title, r.ingest_date
FROM raw_data r
JOIN sources s ON r.source_name = s.source_name
JOIN source_categories sc ON r.category = sc.label
JOIN categories_relationship cr ON cr.source_category_id = sc.source_category_id
"""

UNSEEN_ITEMS_SQL = """
SELECT * FROM raw_data r
WHERE r.guid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM core_data c WHERE c.news_id = r.guid)
"""

LOADED_IDS_SQL = "SELECT DISTINCT news_id FROM core_data"

CORE_LOAD_SQL = f"""
WITH {CANDIDATES}, fresh AS (
  SELECT DISTINCT news_id, category_id, source_id, pub_date, link, title FROM cand
  WHERE NOT EXISTS (SELECT 1 FROM core_data c WHERE c.news_id = cand.news_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY news_id, category_id ORDER BY {KEEP_FIRST_ORDER}) AS rn FROM fresh
)
SELECT news_id, category_id, source_id, pub_date, link, title FROM ranked WHERE rn = 1
"""

CORE_FULL_REBUILD_SQL = f"""
WITH {CANDIDATES}, fresh AS (
  SELECT DISTINCT news_id, category_id, source_id, pub_date, link, title FROM cand
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY news_id, category_id ORDER BY {KEEP_FIRST_ORDER}) AS rn FROM fresh
)
SELECT news_id, category_id, source_id, pub_date, link, title FROM ranked WHERE rn = 1
"""

DEDUPE_CANDIDATES_SQL = f"""
WITH {CANDIDATES}, fresh AS (
  SELECT DISTINCT news_id, category_id, source_id, pub_date, link, title FROM cand
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY news_id, category_id ORDER BY {KEEP_FIRST_ORDER}) AS rn,
         count(*) OVER (PARTITION BY news_id, category_id) AS versions
  FROM fresh
)
SELECT news_id, category_id, source_id, pub_date, link, title, versions::BIGINT AS versions
FROM ranked WHERE rn = 1
"""

CORE_KEY_CONFLICTS_SQL = f"""
WITH {CANDIDATES}, fresh AS (
  SELECT DISTINCT news_id, category_id, source_id, pub_date, link, title FROM cand
  WHERE NOT EXISTS (SELECT 1 FROM core_data c WHERE c.news_id = cand.news_id)
)
SELECT news_id, category_id, count(*)::BIGINT AS versions FROM fresh
GROUP BY news_id, category_id HAVING count(*) > 1
"""

CORE_REPAIR_SQL = f"""
WITH fresh AS (
  SELECT DISTINCT * FROM core_data
  WHERE category_id IN (SELECT category_id FROM categories) AND source_id IN (SELECT source_id FROM sources)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY news_id, category_id ORDER BY {KEEP_FIRST_ORDER}) AS rn FROM fresh
)
SELECT news_id, category_id, source_id, pub_date, link, title FROM ranked WHERE rn = 1
"""

TAXONOMY_LOAD_SQL = """
SELECT cr.source_category_id, cr.category_id, sc.source_id, s.source_name, sc.label, c.category_name
FROM categories_relationship cr
JOIN categories c USING (category_id)
JOIN source_categories sc USING (source_category_id)
LEFT JOIN sources s ON s.source_id = sc.source_id
"""

CORE_REPAIR_REPORT_SQL = """
WITH valid AS (
  SELECT * FROM core_data
  WHERE category_id IN (SELECT category_id FROM categories) AND source_id IN (SELECT source_id FROM sources)
), versions AS (SELECT DISTINCT * FROM valid), counts AS (
  SELECT
    (SELECT count(*) FROM core_data) AS all_rows,
    (SELECT count(*) FROM core_data WHERE category_id IN (SELECT category_id FROM categories)) AS in_category,
    (SELECT count(*) FROM valid) AS valid_rows,
    (SELECT count(*) FROM versions) AS distinct_rows,
    (SELECT count(*) FROM (SELECT DISTINCT news_id, category_id FROM versions)) AS kept_rows
)
SELECT 'orphan_category' AS reason, all_rows - in_category AS rows_removed FROM counts
UNION ALL SELECT 'orphan_source', in_category - valid_rows FROM counts
UNION ALL SELECT 'exact_repeat', valid_rows - distinct_rows FROM counts
UNION ALL SELECT 'other_version', distinct_rows - kept_rows FROM counts
"""

CORE_OF_DATED_LINKS_SQL = f"""
WITH cand AS (
  SELECT r.guid AS news_id, h.category_id, s.source_id, r.pub_date, r.link, r.title, r.ingest_date
  FROM raw_data r
  JOIN sources s ON r.source_name = s.source_name
  JOIN source_categories l ON r.category = l.label
  JOIN link_history h ON h.source_category_id = l.source_category_id
    AND r.ingest_date >= h.valid_from AND (h.valid_to IS NULL OR r.ingest_date < h.valid_to)
  WHERE r.guid IS NOT NULL AND r.pub_date IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY news_id, category_id ORDER BY {KEEP_FIRST_ORDER}) AS rn FROM cand
  WHERE ingest_date = (SELECT min(ingest_date) FROM cand c WHERE c.news_id = cand.news_id)
)
SELECT news_id, category_id, source_id, pub_date, link, title, ingest_date AS loaded_on FROM ranked WHERE rn = 1
"""
