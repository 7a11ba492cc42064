"""Core statistics and the category mart against their reference SQL."""

from __future__ import annotations

import pytest

from feedmart import jobs
from feedmart.operators import harmonise_sql, metrics_sql
from feedmart.plans import mart_sql

from table_checks import assert_same, data_dir

PARAMS = {"as_of": jobs.REPORT_AS_OF, "start": jobs.PERIOD_START, "end": jobs.PERIOD_END}

CASES = [
    (jobs.count_by_category, metrics_sql.COUNT_BY_CATEGORY_SQL),
    (jobs.count_by_category_source, metrics_sql.COUNT_BY_CATEGORY_SOURCE_SQL),
    (jobs.last_day_filter, metrics_sql.LAST_DAY_FILTER_SQL),
    (jobs.last_day_by_category, metrics_sql.LAST_DAY_BY_CATEGORY_SQL),
    (jobs.last_day_by_category_source, metrics_sql.LAST_DAY_BY_CATEGORY_SOURCE_SQL),
    (jobs.daily_counts, metrics_sql.DAILY_COUNTS_SQL),
    (jobs.avg_per_day, metrics_sql.AVG_PER_DAY_SQL),
    (jobs.peak_day, metrics_sql.PEAK_DAY_SQL),
    (jobs.rank_days, metrics_sql.RANK_DAYS_SQL),
    (jobs.weekday_counts, metrics_sql.WEEKDAY_COUNTS_SQL),
    (jobs.weekday_pivot, metrics_sql.WEEKDAY_PIVOT_SQL),
    (jobs.hourly_profile, metrics_sql.HOURLY_PROFILE_SQL),
    (jobs.daily_series_filled, metrics_sql.DAILY_SERIES_FILLED_SQL),
    (jobs.rolling_7day_counts, metrics_sql.ROLLING_7DAY_COUNTS_SQL),
    (jobs.burst_days, metrics_sql.BURST_DAYS_SQL),
    (jobs.weekly_category_growth, metrics_sql.WEEKLY_CATEGORY_GROWTH_SQL),
    (jobs.source_daily_counts, metrics_sql.SOURCE_DAILY_COUNTS_SQL),
    (jobs.source_weekday_profile, metrics_sql.SOURCE_WEEKDAY_PROFILE_SQL),
    (jobs.category_share_by_source, metrics_sql.CATEGORY_SHARE_BY_SOURCE_SQL),
    (jobs.top_categories_per_source, metrics_sql.TOP_CATEGORIES_PER_SOURCE_SQL),
    (jobs.category_fanout, metrics_sql.CATEGORY_FANOUT_SQL),
    (jobs.category_mart, mart_sql.CATEGORY_MART_SQL),
    (jobs.match_labels, harmonise_sql.MATCH_LABELS_SQL),
    (jobs.resolve_source, harmonise_sql.RESOLVE_SOURCE_SQL),
    (jobs.harmonised_items, harmonise_sql.HARMONISED_ITEMS_SQL),
    (jobs.unseen_items, harmonise_sql.UNSEEN_ITEMS_SQL),
    (jobs.loaded_ids, harmonise_sql.LOADED_IDS_SQL),
    (jobs.dedupe_candidates, harmonise_sql.DEDUPE_CANDIDATES_SQL),
    (jobs.core_key_conflicts, harmonise_sql.CORE_KEY_CONFLICTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    root = data_dir(scale)
    assert_same(job(spark, root), sql.format(**PARAMS), root)
