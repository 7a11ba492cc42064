"""Mart snapshots, history backfill and diff against their reference SQL."""

from __future__ import annotations

import tempfile

import pytest

from feedmart import jobs
from feedmart.plans import mart_sql

from table_checks import assert_same, data_dir

PARAMS = {
    "as_of": jobs.REPORT_AS_OF,
    "previous_as_of": jobs.PREVIOUS_AS_OF,
    "previous_date": jobs.PREVIOUS_AS_OF[:10],
    "report_date": jobs.REPORT_AS_OF[:10],
    "backfill_start": jobs.BACKFILL_START,
    "end": jobs.PERIOD_END,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_write_keeps_one_snapshot_per_date(spark, scale):
    root = data_dir(scale)
    out = tempfile.mkdtemp(prefix="mart-") + "/mart"
    assert_same(jobs.mart_snapshot_write(spark, root, out=out), mart_sql.MART_SNAPSHOT_WRITE_SQL.format(**PARAMS), root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_diff(spark, scale):
    root = data_dir(scale)
    assert_same(jobs.mart_snapshot_diff(spark, root), mart_sql.MART_SNAPSHOT_DIFF_SQL.format(**PARAMS), root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_backfill(spark, scale):
    root = data_dir(scale)
    out = tempfile.mkdtemp(prefix="hist-") + "/mart"
    assert_same(jobs.mart_history_backfill(spark, root, out=out), mart_sql.MART_HISTORY_BACKFILL_SQL.format(**PARAMS), root)
