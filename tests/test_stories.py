"""Shared headlines, story threads, near-duplicates and approximate statistics."""

from __future__ import annotations

import itertools
import re
import unicodedata

import pytest

from feedmart import jobs
from feedmart.operators import metrics_sql, stories_sql

from table_checks import assert_same, data_dir, duck_views


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shared_headlines_match_sql(spark, scale):
    root = data_dir(scale)
    assert_same(jobs.cross_publisher_duplicates(spark, root), stories_sql.CROSS_PUBLISHER_DUPLICATES_SQL, root)
    assert_same(jobs.story_first_publisher(spark, root), stories_sql.STORY_FIRST_PUBLISHER_SQL, root)


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def _py_key(title):
    t = unicodedata.normalize("NFC", title).lower()
    return re.sub(r"[\s​⁠﻿]+", " ", t).strip(" ")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_story_threads_match_union_find(spark, scale):
    root = data_dir(scale)
    rows = duck_views(root).execute("SELECT guid, link, title FROM raw_data WHERE guid IS NOT NULL AND guid <> ''").fetchall()
    edges, nodes = [], set()
    for guid, link, title in rows:
        nodes.add(("G", guid))
        if link is not None:
            edges.append((("G", guid), ("L", link)))
        if title is not None and _py_key(title) != "":
            edges.append((("G", guid), ("T", _py_key(title))))
    find = _components(edges)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n[1])
    want = {}
    for group in members.values():
        least = min(group, key=lambda g: g.encode("utf-8"))
        for g in group:
            want[g] = (least, len(group))
    got = {r["guid"]: (r["thread_id"], r["thread_size"]) for r in jobs.story_threads(spark, root).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_duplicates_are_exact_and_found_for_most_headlines(spark, scale):
    root = data_dir(scale)
    got = jobs.near_duplicate_titles(spark, root).collect()
    for r in got:
        a, b = set(r["title_key_a"].split()), set(r["title_key_b"].split())
        assert abs(r["jaccard_distance"] - (1 - len(a & b) / len(a | b))) < 1e-9 and r["jaccard_distance"] <= 0.4 + 1e-9
        assert r["source_id_a"] != r["source_id_b"] and r["title_key_a"] != r["title_key_b"]
    rows = duck_views(root).execute("SELECT DISTINCT title, source_id FROM core_data WHERE title IS NOT NULL AND source_id IS NOT NULL").fetchall()
    keys = {}
    for title, source in rows:
        if _py_key(title):
            keys.setdefault(_py_key(title), set()).add(source)
    want = set()
    heads = [(k, set(k.split()), s) for k, s in keys.items()]
    for (ka, a, sa), (kb, b, sb) in itertools.combinations(heads, 2):
        if len(a & b) >= 0.6 * len(a | b) and len(sa | sb) > 1:
            want |= {ka, kb}
    found = [r["title_key_a"] for r in got]
    assert len(found) == len(set(found)) and set(found) <= want
    assert len(found) >= 0.9 * len(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, scale):
    root = data_dir(scale)
    con = duck_views(root)
    exact = {(r[0], r[1]): r[2] for r in con.execute(metrics_sql.DAILY_COUNTS_SQL).fetchall()}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_articles_by_day(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (0.05 * n if n >= 100 else 5)
    exact = {(r[0], r[1]): r[2] for r in con.execute(metrics_sql.COUNT_BY_CATEGORY_SOURCE_SQL).fetchall()}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_category_totals(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (0.05 * n if n >= 100 else 5)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_labels_and_lag_quantiles(spark, scale):
    root = data_dir(scale)
    con = duck_views(root)
    labels = {r[0]: (r[1], r[2]) for r in con.execute(stories_sql.APPROX_TOP_LABELS_EXACT_SQL).fetchall()}
    got = {r[0]: r[1] for r in jobs.approx_top_labels(spark, root).collect()}
    for label, (rows, share) in labels.items():
        if share >= 0.02:
            assert label in got and abs(got[label] - rows) <= 0.05 * rows
        if share < 0.01:
            assert label not in got
    lags = con.execute(
        "SELECT r.source_name, (r.ingest_date - r.pub_date::DATE) AS lag FROM raw_data r "
        "WHERE r.pub_date IS NOT NULL AND r.source_name IN (SELECT source_name FROM sources)"
    ).fetchall()
    by_source = {}
    for s, lag in lags:
        by_source.setdefault(s, []).append(lag)
    for r in jobs.ingest_lag_quantiles(spark, root).collect():
        values = sorted(by_source[r["source_name"]])
        assert r["rows"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = values[max(0, int((q - 0.01) * len(values)))], values[min(len(values) - 1, int((q + 0.01) * len(values)))]
            assert lo <= v <= hi
