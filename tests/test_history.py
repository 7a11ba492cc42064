"""What a history keeps: earlier snapshots, dated label links, daily sketches and trending words."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from feedmart import jobs
from feedmart.operators import approx, harmonise_sql, words
from feedmart.plans import mart_sql
from feedmart.sources.tables import read_table

from table_checks import assert_same, data_dir, duck_views


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trending_words(spark, scale):
    root = data_dir(scale)
    assert_same(jobs.trending_words(spark, root), words.TRENDING_WORDS_SQL, root)


def test_trending_words_over_days_without_articles_and_ties(spark):
    at = lambda day: dt.datetime(2025, 9, day, 12)
    rows = [("a", 1, at(1), "Zug Ärger"), ("b", 1, at(1), "zug"), ("b", 1, at(1), "ZUG zug"), ("c", 1, at(8), "Zug"), ("d", 1, at(9), "zug ärger"), ("e", 1, at(9), None)]
    core = spark.createDataFrame(rows, "news_id string, category_id long, pub_date timestamp_ntz, title string")
    got = [tuple(r)[1:] for r in words.trending_words(core).orderBy("day", "position").collect()]
    day = lambda d: dt.date(2025, 9, d)
    assert got == [(day(1), 1, "zug", 2, 0), (day(1), 2, "ärger", 1, 0), (day(8), 1, "zug", 1, 2), (day(9), 1, "ärger", 1, 0), (day(9), 2, "zug", 1, 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_core_of_dated_links(spark, scale):
    root = data_dir(scale)
    assert_same(jobs.core_rebuild_dated_taxonomy(spark, root), harmonise_sql.CORE_OF_DATED_LINKS_SQL, root)


def test_history_grows_without_touching_earlier_days(spark, tmp_path):
    root, out = data_dir("sf0.01"), f"{tmp_path}/history"
    history = jobs.mart_history_incremental(spark, root, out)
    con = duck_views(root)
    con.execute(f"CREATE TABLE grown AS SELECT * FROM core_data UNION ALL SELECT * FROM ({harmonise_sql.CORE_LOAD_SQL})")
    days = lambda start, end: mart_sql.MART_HISTORY_BACKFILL_SQL.replace("{backfill_start}", start).replace("{end}", end)
    second = days("2025-11-21", "2025-11-30").replace("core_data", "grown")
    grown = con.execute("SELECT * FROM grown").df()
    assert_same(history, f"SELECT * FROM ({days('2025-11-01', '2025-11-20')}) UNION ALL SELECT * FROM ({second})", root, {"grown": grown})
    files = lambda: sorted(spark.read.parquet(out).inputFiles())
    before = files()
    assert jobs.mart_history_incremental(spark, root, out).count() == history.count() and files() == before


def test_sketches_answer_any_period(spark):
    root = data_dir("sf0.1")
    core = read_table(spark, root, "core_data")
    rng = random.Random(5)
    starts = [dt.date(2025, 5, 1) + dt.timedelta(days=rng.randrange(200)) for _ in range(50)]
    periods = spark.createDataFrame([(d, d + dt.timedelta(days=rng.randrange(60))) for d in starts], "first_day date, last_day date").distinct()
    got = approx.articles_in_periods(approx.daily_sketches(core), periods).toPandas()
    dated = core.join(F.broadcast(periods), F.to_date("pub_date").between(F.col("first_day"), F.col("last_day")))
    exact = dated.cube("first_day", "last_day", "category_id").agg(F.count_distinct("news_id").alias("n")).where("first_day is not null and last_day is not null")
    both = got.merge(exact.toPandas(), on=["first_day", "last_day", "category_id"], how="outer")
    assert len(both) == len(got) and both.notna()[["approx_n", "n"]].all(axis=None)
    assert ((both["approx_n"] - both["n"]).abs() <= 0.05 * both["n"]).all()
    assert jobs.distinct_articles_any_period(spark, data_dir("odd")).select("first_day", "last_day").distinct().count() == 28
