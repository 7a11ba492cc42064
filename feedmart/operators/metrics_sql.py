"""Reference SQL (DuckDB dialect) for the core statistics in ``metrics``.

Each constant states, over views named like the warehouse tables, what the
matching operator returns. Tests run both and compare the results as
multisets; ``{as_of}``, ``{start}`` and ``{end}`` are filled in with the same
parameters the job used.
"""

COUNT_BY_CATEGORY_SQL = """
SELECT category_id, count(DISTINCT news_id)::BIGINT AS n FROM core_data GROUP BY category_id
"""

COUNT_BY_CATEGORY_SOURCE_SQL = """
SELECT category_id, source_id, count(DISTINCT news_id)::BIGINT AS n
FROM core_data GROUP BY category_id, source_id
"""

LAST_DAY_FILTER_SQL = """
SELECT * FROM core_data
WHERE pub_date BETWEEN TIMESTAMP '{as_of}' - INTERVAL 1 DAY AND TIMESTAMP '{as_of}'
"""

LAST_DAY_BY_CATEGORY_SQL = """
SELECT category_id, count(DISTINCT news_id)::BIGINT AS n FROM core_data
WHERE pub_date BETWEEN TIMESTAMP '{as_of}' - INTERVAL 1 DAY AND TIMESTAMP '{as_of}'
GROUP BY category_id
"""

LAST_DAY_BY_CATEGORY_SOURCE_SQL = """
SELECT category_id, source_id, count(DISTINCT news_id)::BIGINT AS n FROM core_data
WHERE pub_date BETWEEN TIMESTAMP '{as_of}' - INTERVAL 1 DAY AND TIMESTAMP '{as_of}'
GROUP BY category_id, source_id
"""

DAILY_COUNTS_SQL = """
SELECT category_id, pub_date::DATE AS day, count(DISTINCT news_id)::BIGINT AS n
FROM core_data GROUP BY category_id, pub_date::DATE
"""

AVG_PER_DAY_SQL = """
WITH d AS (
  SELECT category_id, pub_date::DATE AS day, count(DISTINCT news_id) AS n
  FROM core_data GROUP BY category_id, pub_date::DATE
)
SELECT category_id, round(avg(n))::INTEGER AS avg_per_day, count(*)::BIGINT AS active_days
FROM d GROUP BY category_id
"""

PEAK_DAY_SQL = """
WITH d AS (
  SELECT category_id, pub_date::DATE AS day, count(DISTINCT news_id) AS n
  FROM core_data GROUP BY category_id, pub_date::DATE
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY n DESC, day ASC) AS rn FROM d
)
SELECT category_id, day AS peak_day, n::BIGINT AS peak_count FROM r WHERE rn = 1
"""

RANK_DAYS_SQL = """
WITH d AS (
  SELECT category_id, pub_date::DATE AS day, count(DISTINCT news_id) AS n
  FROM core_data GROUP BY category_id, pub_date::DATE
)
SELECT category_id, day, n::BIGINT AS news_count,
       (row_number() OVER (PARTITION BY category_id ORDER BY n DESC, day ASC))::INTEGER AS row_num
FROM d
"""

WEEKDAY_COUNTS_SQL = """
SELECT category_id, isodow(pub_date)::INTEGER AS iso_dow, count(DISTINCT news_id)::BIGINT AS n
FROM core_data GROUP BY category_id, isodow(pub_date)
"""

WEEKDAY_PIVOT_SQL = """
WITH w AS (
  SELECT category_id, isodow(pub_date) AS dow, count(DISTINCT news_id) AS n
  FROM core_data GROUP BY category_id, isodow(pub_date)
)
SELECT category_id,
  coalesce(sum(n) FILTER (WHERE dow = 1), 0)::INTEGER AS news_count_monday,
  coalesce(sum(n) FILTER (WHERE dow = 2), 0)::INTEGER AS news_count_tuesday,
  coalesce(sum(n) FILTER (WHERE dow = 3), 0)::INTEGER AS news_count_wednesday,
  coalesce(sum(n) FILTER (WHERE dow = 4), 0)::INTEGER AS news_count_thursday,
  coalesce(sum(n) FILTER (WHERE dow = 5), 0)::INTEGER AS news_count_friday,
  coalesce(sum(n) FILTER (WHERE dow = 6), 0)::INTEGER AS news_count_saturday,
  coalesce(sum(n) FILTER (WHERE dow = 7), 0)::INTEGER AS news_count_sunday
FROM w GROUP BY category_id
"""

HOURLY_PROFILE_SQL = """
SELECT category_id, isodow(pub_date)::INTEGER AS iso_dow, hour(pub_date)::INTEGER AS hour,
       count(DISTINCT news_id)::BIGINT AS n
FROM core_data GROUP BY 1, 2, 3
"""

DAILY_SERIES_FILLED_SQL = """
WITH grid AS (
  SELECT c.category_id, g.day::DATE AS day
  FROM categories c, generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) AS g(day)
), d AS (
  SELECT category_id, pub_date::DATE AS day, count(DISTINCT news_id) AS n
  FROM core_data GROUP BY 1, 2
)
SELECT grid.category_id, grid.day, coalesce(d.n, 0)::BIGINT AS n
FROM grid LEFT JOIN d USING (category_id, day)
"""

ROLLING_7DAY_COUNTS_SQL = """
WITH grid AS (
  SELECT c.category_id, g.day::DATE AS day
  FROM categories c, generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) AS g(day)
), a AS (SELECT DISTINCT category_id, news_id, pub_date::DATE AS day FROM core_data)
SELECT grid.category_id, grid.day,
  (SELECT count(DISTINCT news_id) FROM a WHERE a.category_id = grid.category_id AND a.day = grid.day)::BIGINT AS n_day,
  (SELECT count(DISTINCT news_id) FROM a WHERE a.category_id = grid.category_id
     AND a.day BETWEEN grid.day - 6 AND grid.day)::BIGINT AS n_7d
FROM grid
"""

BURST_DAYS_SQL = """
WITH d AS (
  SELECT category_id, pub_date::DATE AS day, count(DISTINCT news_id) AS n
  FROM core_data GROUP BY 1, 2
), s AS (
  SELECT category_id, avg(n) AS mean, stddev_pop(n) AS sd, count(*) AS k FROM d GROUP BY 1
)
SELECT d.category_id, d.day, d.n::BIGINT AS n, s.mean, (d.n - s.mean) / s.sd AS z
FROM d JOIN s USING (category_id)
WHERE s.k >= 7 AND d.n > s.mean + 3 * s.sd
"""

WEEKLY_CATEGORY_GROWTH_SQL = """
WITH w AS (
  SELECT category_id, date_trunc('week', pub_date)::DATE AS week_start, count(DISTINCT news_id) AS n
  FROM core_data GROUP BY 1, 2
)
SELECT a.category_id, a.week_start, a.n::BIGINT AS n, coalesce(b.n, 0)::BIGINT AS prev_n,
       CASE WHEN coalesce(b.n, 0) > 0 THEN a.n / b.n - 1 END AS growth
FROM w a LEFT JOIN w b ON a.category_id = b.category_id AND b.week_start = a.week_start - 7
"""

SOURCE_DAILY_COUNTS_SQL = """
SELECT c.source_id, s.source_name, c.pub_date::DATE AS day,
       count(DISTINCT c.news_id)::BIGINT AS articles,
       count(DISTINCT (c.news_id, c.category_id))::BIGINT AS category_rows
FROM core_data c JOIN sources s USING (source_id)
GROUP BY 1, 2, 3
"""

SOURCE_WEEKDAY_PROFILE_SQL = """
WITH w AS (
  SELECT source_id, isodow(pub_date) AS dow, count(DISTINCT news_id) AS n
  FROM core_data WHERE source_id IN (SELECT source_id FROM sources) GROUP BY 1, 2
)
SELECT w.source_id, s.source_name,
  coalesce(sum(n) FILTER (WHERE dow = 1), 0)::BIGINT AS monday,
  coalesce(sum(n) FILTER (WHERE dow = 2), 0)::BIGINT AS tuesday,
  coalesce(sum(n) FILTER (WHERE dow = 3), 0)::BIGINT AS wednesday,
  coalesce(sum(n) FILTER (WHERE dow = 4), 0)::BIGINT AS thursday,
  coalesce(sum(n) FILTER (WHERE dow = 5), 0)::BIGINT AS friday,
  coalesce(sum(n) FILTER (WHERE dow = 6), 0)::BIGINT AS saturday,
  coalesce(sum(n) FILTER (WHERE dow = 7), 0)::BIGINT AS sunday
FROM w JOIN sources s USING (source_id) GROUP BY 1, 2
"""

CATEGORY_SHARE_BY_SOURCE_SQL = """
WITH c AS (
  SELECT * FROM core_data
  WHERE category_id IN (SELECT category_id FROM categories) AND source_id IN (SELECT source_id FROM sources)
), p AS (SELECT category_id, source_id, count(DISTINCT news_id) AS n FROM c GROUP BY 1, 2),
k AS (SELECT category_id, count(DISTINCT news_id) AS n FROM c GROUP BY 1),
s AS (SELECT source_id, count(DISTINCT news_id) AS n FROM c GROUP BY 1)
SELECT p.category_id, cat.category_name, p.source_id, src.source_name, p.n::BIGINT AS n,
       p.n / k.n AS share_of_category, p.n / s.n AS share_of_source
FROM p JOIN k USING (category_id) JOIN s USING (source_id)
JOIN categories cat USING (category_id) JOIN sources src USING (source_id)
"""

TOP_CATEGORIES_PER_SOURCE_SQL = """
WITH c AS (
  SELECT * FROM core_data
  WHERE category_id IN (SELECT category_id FROM categories) AND source_id IN (SELECT source_id FROM sources)
), p AS (SELECT source_id, category_id, count(DISTINCT news_id) AS n FROM c GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY n DESC, category_id) AS rk FROM p)
SELECT r.source_id, rk::INTEGER AS rank, r.category_id, cat.category_name, r.n::BIGINT AS n
FROM r JOIN categories cat USING (category_id) WHERE rk <= 3
"""

CATEGORY_FANOUT_SQL = """
SELECT news_id, count(DISTINCT category_id)::BIGINT AS n_categories,
       list_sort(list(DISTINCT category_id)) AS category_ids
FROM core_data GROUP BY news_id HAVING count(DISTINCT category_id) >= 2
"""
