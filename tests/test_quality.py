"""Quality checks and landing statistics against their reference SQL."""

from __future__ import annotations

import pytest

from feedmart import jobs
from feedmart.operators import harmonise_sql, quality_sql

from table_checks import assert_same, data_dir

PARAMS = {"as_of": jobs.REPORT_AS_OF, "limit": 100, "min_days": 5}

CASES = [
    (jobs.duplicate_keys, quality_sql.DUPLICATE_KEYS_SQL),
    (jobs.orphan_rows, quality_sql.ORPHAN_ROWS_SQL),
    (jobs.null_violations, quality_sql.NULL_VIOLATIONS_SQL),
    (jobs.length_violations, quality_sql.LENGTH_VIOLATIONS_SQL),
    (jobs.unmapped_labels, quality_sql.UNMAPPED_LABELS_SQL),
    (jobs.raw_quarantine, quality_sql.RAW_QUARANTINE_SQL),
    (jobs.taxonomy_conflicts, quality_sql.TAXONOMY_CONFLICTS_SQL),
    (jobs.label_usage, quality_sql.LABEL_USAGE_SQL),
    (jobs.taxonomy_load, harmonise_sql.TAXONOMY_LOAD_SQL),
    (jobs.raw_dedupe_compaction, quality_sql.RAW_DEDUPE_COMPACTION_SQL),
    (jobs.repoll_rate_by_source, quality_sql.REPOLL_RATE_BY_SOURCE_SQL),
    (jobs.article_revisions, quality_sql.ARTICLE_REVISIONS_SQL),
    (jobs.late_arrivals, quality_sql.LATE_ARRIVALS_SQL),
    (jobs.future_dated_items, quality_sql.FUTURE_DATED_ITEMS_SQL),
    (jobs.new_articles_per_ingest_day, quality_sql.NEW_ARTICLES_PER_INGEST_DAY_SQL),
    (jobs.freshness_by_source, quality_sql.FRESHNESS_BY_SOURCE_SQL),
    (jobs.publisher_staleness_alerts, quality_sql.PUBLISHER_STALENESS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    root = data_dir(scale)
    assert_same(job(spark, root), sql.format(**PARAMS), root)
