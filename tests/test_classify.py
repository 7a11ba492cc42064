"""Headline classifier, label suggestions and the volume forecast."""

from __future__ import annotations

import tempfile

from pyspark.ml import PipelineModel

from feedmart import jobs
from feedmart.operators import classify
from feedmart.sources.tables import read_table
from feedmart.sources.taxonomy import Taxonomy

from table_checks import data_dir, duck_views

TARGETS_SQL = """
WITH status AS (
  SELECT sc.label, bool_or(cr.source_category_id IS NOT NULL) AS mapped
  FROM source_categories sc LEFT JOIN categories_relationship cr USING (source_category_id) GROUP BY sc.label
)
SELECT DISTINCT r.guid FROM raw_data r LEFT JOIN status s ON s.label = r.category
WHERE r.guid IS NOT NULL AND r.title IS NOT NULL AND r.source_name IN (SELECT source_name FROM sources)
  AND (r.category IS NULL OR s.label IS NULL OR NOT s.mapped)
"""

FORECAST_SQL = """
WITH daily AS (
  SELECT category_id, pub_date::DATE AS day, count(DISTINCT news_id) AS n
  FROM core_data WHERE pub_date::DATE <= DATE '2025-11-30' GROUP BY 1, 2
), grid AS (
  SELECT category_id, unnest(generate_series(min(day), DATE '2025-11-30', INTERVAL 1 DAY))::DATE AS day
  FROM daily GROUP BY 1
), profile AS (
  SELECT g.category_id, isodow(g.day) AS dow,
    sum(coalesce(n, 0) * w) / sum(w) AS forecast_n
  FROM (SELECT *, pow(0.5, floor((DATE '2025-11-30' - day) / 7) / 2.0) AS w FROM grid) g LEFT JOIN daily USING (category_id, day)
  GROUP BY 1, 2
), ahead AS (
  SELECT category_id, (DATE '2025-11-30' + i::INTEGER)::DATE AS forecast_date FROM categories, range(1, 8) t(i)
)
SELECT a.category_id, a.forecast_date, coalesce(p.forecast_n, 0)
FROM ahead a LEFT JOIN profile p ON p.category_id = a.category_id AND p.dow = isodow(a.forecast_date)
"""


def test_headline_model_meets_quality_law(spark):
    root = data_dir("sf0.01")
    tax = Taxonomy.load(spark, root)
    examples = classify.training_examples(read_table(spark, root, "core_data"), tax.categories)
    assert classify.held_out_accuracy(examples) >= 0.7


def test_category_from_title_covers_every_target_and_stores_the_model(spark):
    root = data_dir("odd")
    model_dir = tempfile.mkdtemp() + "/model"
    got = jobs.category_from_title(spark, root, model_dir=model_dir).collect()
    want = {r[0] for r in duck_views(root).execute(TARGETS_SQL).fetchall()}
    assert sorted(r["guid"] for r in got) == sorted(want)
    ids = {r[0] for r in duck_views(root).execute("SELECT category_id FROM categories").fetchall()}
    assert all(r["predicted_category_id"] in ids and 0.0 <= r["score"] <= 1.0 for r in got)
    assert PipelineModel.load(model_dir) is not None


def test_label_suggestions_cover_unmapped_labels(spark):
    root = data_dir("sf0.01")
    got = jobs.label_mapping_suggestions(spark, root).collect()
    labels = {r["label"] for r in got}
    unmapped = {
        r[0]
        for r in duck_views(root)
        .execute(
            "WITH status AS (SELECT sc.label, bool_or(cr.source_category_id IS NOT NULL) AS mapped "
            "FROM source_categories sc LEFT JOIN categories_relationship cr USING (source_category_id) GROUP BY sc.label) "
            "SELECT DISTINCT r.category FROM raw_data r LEFT JOIN status s ON s.label = r.category "
            "WHERE r.title IS NOT NULL AND r.category IS NOT NULL "
            "AND r.source_name IN (SELECT source_name FROM sources) AND (s.label IS NULL OR NOT s.mapped)"
        )
        .fetchall()
    }
    assert labels == unmapped
    assert all(0 < r["share"] <= 1 for r in got)


def test_forecast_weighs_recent_weeks_more(spark):
    root = data_dir("sf0.01")
    got = {(r["category_id"], r["forecast_date"]): r["forecast_n"] for r in jobs.daily_volume_forecast(spark, root).collect()}
    want = {(r[0], r[1]): r[2] for r in duck_views(root).execute(FORECAST_SQL).fetchall()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
