"""Core stored by article: loads without a shuffle of loaded ids, and corrections that leave other files alone."""

from __future__ import annotations

import re

import pytest

from feedmart import jobs
from feedmart.operators import harmonise, harmonise_sql, revise_sql
from feedmart.plans.bucketed_core import BucketedCore
from feedmart.sources.tables import read_table
from feedmart.sources.taxonomy import Taxonomy

from table_checks import assert_same, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_matches_sql_and_rerun_adds_nothing(spark, scale, tmp_path):
    root, core_dir = data_dir(scale), f"{tmp_path}/core"
    assert_same(jobs.core_bucketed_load(spark, root, core_dir), harmonise_sql.CORE_LOAD_SQL, root)
    assert jobs.core_bucketed_load(spark, root, core_dir).count() == 0


def test_a_load_does_not_shuffle_loaded_ids(spark, tmp_path):
    root = data_dir("sf0.01")
    core = BucketedCore.open(spark, f"{tmp_path}/core", read_table(spark, root, "core_data"))
    delta = harmonise.core_delta(read_table(spark, root, "raw_data"), core.rows(), Taxonomy.load(spark, root))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = delta._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    depth = lambda line: re.search(r"[A-Z]", line).start()
    lines = [line for line in plan.splitlines() if re.search("[A-Z]", line)]
    scan = next(i for i, line in enumerate(lines) if f"FileScan parquet spark_catalog.default.{core.table}" in line)
    above, level = [], depth(lines[scan])
    for line in reversed(lines[:scan]):
        if depth(line) < level:
            above.append(line)
            level = depth(line)
    join = next(i for i, line in enumerate(above) if "Join" in line)
    assert not any("Exchange" in line for line in above[:join]), plan


def _files(core: BucketedCore) -> set[str]:
    return {r[0] for r in core.spark.table(core.table).select("_metadata.file_path").distinct().collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_revisions(spark, scale, tmp_path):
    root, core_dir = data_dir(scale), f"{tmp_path}/core"
    merged = jobs.core_revision_merge(spark, root, core_dir)
    assert_same(merged, revise_sql.CORE_REVISION_MERGE_SQL, root)
    files = _files(BucketedCore.open(spark, core_dir))
    again = jobs.core_revision_merge(spark, root, core_dir)
    assert again.where("revised").count() == 0 and again.drop("revised").exceptAll(merged.drop("revised")).count() == 0
    assert merged.where("revised").count() > 0 and _files(BucketedCore.open(spark, core_dir)) == files


def test_only_touched_slots_are_rewritten(spark, tmp_path):
    root, core_dir = data_dir("sf0.01"), f"{tmp_path}/core"
    core = BucketedCore.open(spark, core_dir, read_table(spark, root, "core_data"))
    before, rows = _files(core), core.rows().collect()
    whole = spark.createDataFrame(rows, core.rows().schema)
    core.rewrite(whole, whole.limit(1))
    after = _files(core)
    assert len(before - after) == len(after - before) == core.buckets // core.slots
    assert core.rows().count() == len(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recategorise(spark, scale, tmp_path):
    root, core_dir = data_dir(scale), f"{tmp_path}/core"
    changes = jobs.core_recategorise(spark, root, core_dir)
    assert_same(changes, revise_sql.CORE_RECATEGORISE_SQL, root)
    assert changes.count() > 0 and jobs.core_recategorise(spark, root, core_dir).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spelling_recovery(spark, scale, tmp_path):
    root, core_dir = data_dir(scale), f"{tmp_path}/core"
    found = jobs.core_spelling_recovery(spark, root, core_dir)
    assert_same(found, revise_sql.CORE_SPELLING_RECOVERY_SQL, root)
    assert found.count() > 0 and jobs.core_spelling_recovery(spark, root, core_dir).count() == 0
