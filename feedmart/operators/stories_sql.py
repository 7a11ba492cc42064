"""Reference SQL (DuckDB dialect) for shared headlines.

``TITLE_KEY`` restates the headline key: NFC, lower case, every run of
Unicode white space (plus zero-width space, word joiner and zero-width
no-break space) collapsed to one space, trimmed.
"""

TITLE_KEY = (
    "trim(regexp_replace(lower(nfc_normalize(title)), "
    "'[\\s\\x{0B}\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200B}\\x{2028}\\x{2029}\\x{202F}\\x{205F}"
    "\\x{2060}\\x{3000}\\x{FEFF}]+', ' ', 'g'), ' ')"
)

CROSS_PUBLISHER_DUPLICATES_SQL = f"""
WITH k AS (
  SELECT news_id, source_id, {TITLE_KEY} AS title_key FROM core_data
  WHERE title IS NOT NULL AND source_id IN (SELECT source_id FROM sources)
)
SELECT title_key, count(DISTINCT source_id)::BIGINT AS n_publishers, count(DISTINCT news_id)::BIGINT AS n_articles,
       list_sort(list(DISTINCT source_id)) AS source_ids
FROM k GROUP BY title_key HAVING count(DISTINCT source_id) >= 2
"""

STORY_FIRST_PUBLISHER_SQL = f"""
WITH k AS (
  SELECT news_id, source_id, pub_date, {TITLE_KEY} AS title_key FROM core_data
  WHERE title IS NOT NULL AND source_id IN (SELECT source_id FROM sources)
), f AS (
  SELECT title_key, min(pub_date) AS first_pub_date, count(DISTINCT source_id) AS n FROM k GROUP BY title_key
  HAVING count(DISTINCT source_id) >= 2
)
SELECT f.title_key, min(k.source_id) AS first_source_id, any_value(s.source_name) AS first_source_name,
       f.first_pub_date, f.n::BIGINT AS n_publishers
FROM f JOIN k ON k.title_key = f.title_key AND k.pub_date = f.first_pub_date
JOIN sources s ON s.source_id = (SELECT min(k2.source_id) FROM k k2 WHERE k2.title_key = f.title_key AND k2.pub_date = f.first_pub_date)
GROUP BY f.title_key, f.first_pub_date, f.n
"""

APPROX_TOP_LABELS_EXACT_SQL = """
SELECT category AS label, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM raw_data WHERE category IS NOT NULL GROUP BY category
"""
