"""Loading core: reference SQL, idempotent reruns, strict mode, ordering and repair."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from feedmart import jobs, schemas
from feedmart.operators import harmonise_sql
from feedmart.sources.tables import read_table
from feedmart.sources.taxonomy import Taxonomy

from table_checks import assert_same, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_core_load_matches_sql_and_rerun_adds_nothing(spark, scale):
    root = data_dir(scale)
    core_dir = tempfile.mkdtemp(prefix="core-") + "/core"
    appended = jobs.core_load(spark, root, core_dir=core_dir)
    assert_same(appended, harmonise_sql.CORE_LOAD_SQL, root)
    again = jobs.core_load(spark, root, core_dir=core_dir)
    assert again.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_full_rebuild_and_repair(spark, scale):
    root = data_dir(scale)
    assert_same(jobs.core_full_rebuild(spark, root), harmonise_sql.CORE_FULL_REBUILD_SQL, root)
    assert_same(jobs.core_repair(spark, root), harmonise_sql.CORE_REPAIR_SQL, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repair_report_counts_each_removal(spark, scale):
    root = data_dir(scale)
    report = jobs.core_repair_report(spark, root)
    assert_same(report, harmonise_sql.CORE_REPAIR_REPORT_SQL, root)
    removed = sum(r["rows_removed"] for r in report.collect())
    assert removed == read_table(spark, root, "core_data").count() - jobs.core_repair(spark, root).count()


def test_order_core_numbers_rows_in_order(spark):
    root = data_dir("sf0.01")
    rows = jobs.order_core(spark, root).collect()
    assert [r["row_pos"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["source_id"], -r["pub_date"].timestamp()) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == read_table(spark, root, "core_data").count()


def _shared_label_taxonomy(spark) -> Taxonomy:
    """Two publishers own the label News; both file it under category 1, one also under 2."""
    return Taxonomy.from_frames(
        spark.createDataFrame([(1, "World"), (2, "Economy")], "category_id long, category_name string"),
        spark.createDataFrame([(1, "Paper", ""), (2, "Wire", "")], "source_id long, source_name string, url_rss string"),
        spark.createDataFrame([(1, 1, "News"), (2, 2, "News"), (3, 2, None)], "source_category_id long, source_id long, label string"),
        spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 2)], "source_category_id long, category_id long"),
    )


def _raw_rows(spark, rows):
    at = lambda day: None if day is None else dt.datetime(2025, 11, day)
    full = [(guid, source, link, "t", label, at(day), dt.date(2025, 11, 20)) for guid, source, link, label, day in rows]
    return spark.createDataFrame(full, schemas.RAW)
