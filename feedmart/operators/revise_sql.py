"""Reference SQL (DuckDB) for changes to loaded articles."""

from __future__ import annotations

from feedmart.operators.harmonise_sql import CORE_FULL_REBUILD_SQL, KEEP_FIRST_ORDER

CORE_REVISION_MERGE_SQL = """
WITH current AS (
  SELECT r.guid, s.source_id, r.pub_date, r.link, r.title, row_number() OVER (
    PARTITION BY r.guid, s.source_id
    ORDER BY r.ingest_date DESC, r.pub_date DESC NULLS LAST, r.link ASC NULLS LAST, r.title ASC NULLS LAST) AS rn
  FROM raw_data r JOIN sources s ON s.source_name = r.source_name WHERE r.guid IS NOT NULL
)
SELECT c.news_id, c.category_id, c.source_id, coalesce(n.pub_date, c.pub_date) AS pub_date,
  coalesce(n.link, c.link) AS link, coalesce(n.title, c.title) AS title,
  coalesce(n.pub_date, c.pub_date) IS DISTINCT FROM c.pub_date OR coalesce(n.link, c.link) IS DISTINCT FROM c.link
    OR coalesce(n.title, c.title) IS DISTINCT FROM c.title AS revised
FROM core_data c LEFT JOIN current n ON n.rn = 1 AND n.guid = c.news_id AND n.source_id = c.source_id
"""

CORE_RECATEGORISE_SQL = f"""
WITH now AS (SELECT news_id, category_id FROM ({CORE_FULL_REBUILD_SQL})),
old AS (SELECT DISTINCT news_id, category_id FROM core_data)
SELECT news_id, category_id, 'added' AS change FROM now
WHERE news_id IN (SELECT news_id FROM old) AND (news_id, category_id) NOT IN (SELECT (news_id, category_id) FROM old WHERE news_id IS NOT NULL)
UNION ALL
SELECT news_id, category_id, 'removed' FROM old
WHERE news_id IN (SELECT news_id FROM now) AND (news_id, category_id) NOT IN (SELECT (news_id, category_id) FROM now)
"""

_KEY = r"trim(regexp_replace(lower(nfc_normalize({0})), '[\s\x{{00A0}}\x{{1680}}\x{{2000}}-\x{{200B}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{2060}}\x{{3000}}\x{{FEFF}}]+', ' ', 'g'))"
_PUBLISHER = r"regexp_replace(" + _KEY + r", '^www\.', '')"

CORE_SPELLING_RECOVERY_SQL = f"""
WITH written AS (SELECT news_id FROM ({CORE_FULL_REBUILD_SQL})),
found AS (
  SELECT DISTINCT r.guid AS news_id, b.category_id, s.source_id, r.pub_date, r.link, r.title
  FROM raw_data r
  JOIN sources s ON {_PUBLISHER.format("s.source_name")} = {_PUBLISHER.format("r.source_name")}
  JOIN source_categories l ON {_KEY.format("l.label")} = {_KEY.format("r.category")}
  JOIN categories_relationship b USING (source_category_id)
  WHERE r.guid IS NOT NULL AND r.pub_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM core_data c WHERE c.news_id = r.guid)
    AND NOT EXISTS (SELECT 1 FROM written w WHERE w.news_id = r.guid)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY news_id, category_id ORDER BY {KEEP_FIRST_ORDER}) AS rn FROM found
)
SELECT news_id, category_id, source_id, pub_date, link, title FROM ranked WHERE rn = 1
"""
