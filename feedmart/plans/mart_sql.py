"""Reference SQL (DuckDB dialect) for the category mart, written per column.

Each measure is its own grouped subquery, as a reader would state the mart's
definition; the Spark plan in ``mart`` computes the same numbers from one
scan. ``{as_of}`` is the run instant.
"""

CATEGORY_MART_SQL = """
WITH c AS (SELECT * FROM core_data WHERE category_id IN (SELECT category_id FROM categories)),
w AS (
  SELECT * FROM c WHERE pub_date BETWEEN TIMESTAMP '{as_of}' - INTERVAL 1 DAY AND TIMESTAMP '{as_of}'
),
cat_total AS (SELECT category_id, count(DISTINCT news_id) AS n FROM c GROUP BY 1),
cat_last AS (SELECT category_id, count(DISTINCT news_id) AS n FROM w GROUP BY 1),
pair_total AS (SELECT category_id, source_id, count(DISTINCT news_id) AS n FROM c GROUP BY 1, 2),
pair_last AS (SELECT category_id, source_id, count(DISTINCT news_id) AS n FROM w GROUP BY 1, 2),
daily AS (SELECT category_id, pub_date::DATE AS day, count(DISTINCT news_id) AS n FROM c GROUP BY 1, 2),
day_stats AS (
  SELECT category_id, round(avg(n))::INTEGER AS avg_n, first(day ORDER BY n DESC, day ASC) AS peak
  FROM daily GROUP BY 1
),
dow AS (SELECT category_id, isodow(pub_date) AS d, count(DISTINCT news_id) AS n FROM c GROUP BY 1, 2),
dow_p AS (
  SELECT category_id,
    coalesce(sum(n) FILTER (WHERE d = 1), 0) AS mo, coalesce(sum(n) FILTER (WHERE d = 2), 0) AS tu,
    coalesce(sum(n) FILTER (WHERE d = 3), 0) AS we, coalesce(sum(n) FILTER (WHERE d = 4), 0) AS th,
    coalesce(sum(n) FILTER (WHERE d = 5), 0) AS fr, coalesce(sum(n) FILTER (WHERE d = 6), 0) AS sa,
    coalesce(sum(n) FILTER (WHERE d = 7), 0) AS su
  FROM dow GROUP BY 1
)
SELECT p.category_id, cat.category_name, s.source_name,
  t.n::INTEGER AS number_of_news_by_category,
  p.n::INTEGER AS number_of_news_by_category_and_source,
  l.n::INTEGER AS number_of_news_by_category_last_day,
  pl.n::INTEGER AS number_of_news_by_category_and_source_last_day,
  ds.avg_n AS avg_number_of_news_by_category_per_day,
  ds.peak AS day_with_max_number_of_news_by_category,
  dp.mo::INTEGER AS news_count_monday, dp.tu::INTEGER AS news_count_tuesday,
  dp.we::INTEGER AS news_count_wednesday, dp.th::INTEGER AS news_count_thursday,
  dp.fr::INTEGER AS news_count_friday, dp.sa::INTEGER AS news_count_saturday,
  dp.su::INTEGER AS news_count_sunday
FROM pair_total p
JOIN sources s ON s.source_id = p.source_id
JOIN categories cat ON cat.category_id = p.category_id
JOIN cat_total t ON t.category_id = p.category_id
LEFT JOIN cat_last l ON l.category_id = p.category_id
LEFT JOIN pair_last pl ON pl.category_id = p.category_id AND pl.source_id = p.source_id
JOIN day_stats ds ON ds.category_id = p.category_id
JOIN dow_p dp ON dp.category_id = p.category_id
"""


MART_SNAPSHOT_WRITE_SQL = (
    "SELECT DATE '{previous_date}' AS snapshot_date, * FROM (" + CATEGORY_MART_SQL.replace("{as_of}", "{previous_as_of}") + ")"
    " UNION ALL "
    "SELECT DATE '{report_date}' AS snapshot_date, * FROM (" + CATEGORY_MART_SQL + ")"
)

MART_SNAPSHOT_DIFF_SQL = (
    "WITH o AS (" + CATEGORY_MART_SQL.replace("{as_of}", "{previous_as_of}") + "), n AS (" + CATEGORY_MART_SQL + ")"
    """
SELECT coalesce(n.category_id, o.category_id) AS category_id, coalesce(n.source_name, o.source_name) AS source_name,
  CASE WHEN o.category_id IS NULL THEN 'added' WHEN n.category_id IS NULL THEN 'removed'
       WHEN o.number_of_news_by_category IS DISTINCT FROM n.number_of_news_by_category
         OR o.number_of_news_by_category_and_source IS DISTINCT FROM n.number_of_news_by_category_and_source
         OR o.number_of_news_by_category_last_day IS DISTINCT FROM n.number_of_news_by_category_last_day
         OR o.number_of_news_by_category_and_source_last_day IS DISTINCT FROM n.number_of_news_by_category_and_source_last_day
       THEN 'changed' ELSE 'same' END AS status,
  (coalesce(n.number_of_news_by_category_and_source, 0) - coalesce(o.number_of_news_by_category_and_source, 0))::BIGINT
    AS delta_total,
  (coalesce(n.number_of_news_by_category_and_source_last_day, 0)
    - coalesce(o.number_of_news_by_category_and_source_last_day, 0))::BIGINT AS delta_last_day
FROM o FULL JOIN n ON o.category_id = n.category_id AND o.source_name = n.source_name
"""
)

# One end-of-day mart per day D of [start, end] over the rows dated up to D.
MART_HISTORY_BACKFILL_SQL = """
WITH days AS (SELECT g.d::DATE AS d FROM generate_series(DATE '{backfill_start}', DATE '{end}', INTERVAL 1 DAY) AS g(d)),
c AS (
  SELECT days.d, core_data.* FROM days JOIN core_data ON core_data.pub_date::DATE <= days.d
  WHERE core_data.category_id IN (SELECT category_id FROM categories)
),
w AS (SELECT * FROM c WHERE pub_date BETWEEN d::TIMESTAMP - INTERVAL 1 SECOND AND d::TIMESTAMP + INTERVAL '23:59:59'),
cat_total AS (SELECT d, category_id, count(DISTINCT news_id) AS n FROM c GROUP BY 1, 2),
cat_last AS (SELECT d, category_id, count(DISTINCT news_id) AS n FROM w GROUP BY 1, 2),
pair_total AS (SELECT d, category_id, source_id, count(DISTINCT news_id) AS n FROM c GROUP BY 1, 2, 3),
pair_last AS (SELECT d, category_id, source_id, count(DISTINCT news_id) AS n FROM w GROUP BY 1, 2, 3),
daily AS (SELECT d, category_id, pub_date::DATE AS day, count(DISTINCT news_id) AS n FROM c GROUP BY 1, 2, 3),
day_stats AS (
  SELECT d, category_id, round(avg(n))::INTEGER AS avg_n, first(day ORDER BY n DESC, day ASC) AS peak
  FROM daily GROUP BY 1, 2
),
dow AS (SELECT d, category_id, isodow(pub_date) AS wd, count(DISTINCT news_id) AS n FROM c GROUP BY 1, 2, 3),
dow_p AS (
  SELECT d, category_id,
    coalesce(sum(n) FILTER (WHERE wd = 1), 0) AS mo, coalesce(sum(n) FILTER (WHERE wd = 2), 0) AS tu,
    coalesce(sum(n) FILTER (WHERE wd = 3), 0) AS we, coalesce(sum(n) FILTER (WHERE wd = 4), 0) AS th,
    coalesce(sum(n) FILTER (WHERE wd = 5), 0) AS fr, coalesce(sum(n) FILTER (WHERE wd = 6), 0) AS sa,
    coalesce(sum(n) FILTER (WHERE wd = 7), 0) AS su
  FROM dow GROUP BY 1, 2
)
SELECT p.d AS snapshot_date, p.category_id, cat.category_name, s.source_name,
  t.n::INTEGER AS number_of_news_by_category,
  p.n::INTEGER AS number_of_news_by_category_and_source,
  l.n::INTEGER AS number_of_news_by_category_last_day,
  pl.n::INTEGER AS number_of_news_by_category_and_source_last_day,
  ds.avg_n AS avg_number_of_news_by_category_per_day,
  ds.peak AS day_with_max_number_of_news_by_category,
  dp.mo::INTEGER AS news_count_monday, dp.tu::INTEGER AS news_count_tuesday,
  dp.we::INTEGER AS news_count_wednesday, dp.th::INTEGER AS news_count_thursday,
  dp.fr::INTEGER AS news_count_friday, dp.sa::INTEGER AS news_count_saturday,
  dp.su::INTEGER AS news_count_sunday
FROM pair_total p
JOIN sources s ON s.source_id = p.source_id
JOIN categories cat ON cat.category_id = p.category_id
JOIN cat_total t ON t.d = p.d AND t.category_id = p.category_id
LEFT JOIN cat_last l ON l.d = p.d AND l.category_id = p.category_id
LEFT JOIN pair_last pl ON pl.d = p.d AND pl.category_id = p.category_id AND pl.source_id = p.source_id
JOIN day_stats ds ON ds.d = p.d AND ds.category_id = p.category_id
JOIN dow_p dp ON dp.d = p.d AND dp.category_id = p.category_id
"""
