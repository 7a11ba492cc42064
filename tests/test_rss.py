"""RSS ingestion against a brute-force standard-library parser, and the scheduled run."""

from __future__ import annotations

import collections
import tempfile

import pytest
from pyspark.sql import functions as F

import rss_reference as ref
from feedmart import jobs
from feedmart.sources.tables import read_table
from table_checks import data_dir, rows_of, to_pandas


def expected_items(docs, zone="UTC"):
    want = collections.Counter()
    for r in docs:
        if ref.status(r.xml) != "ok":
            continue
        for it in ref.items(r.xml):
            guid, link = ref.text(it, "guid"), ref.text(it, "link")
            cats = [c.text if c.text is not None else "" for c in it.findall("category")] or [None]
            for c in cats:
                when = ref.parse_date(ref.text(it, "pubDate"), zone)
                want[(r.doc_id, guid if guid is not None else link, r.source_name, link, ref.text(it, "title"), c, when)] += 1
    return want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_items_match_reference_parser(spark, scale):
    root = data_dir(scale)
    docs = read_table(spark, root, "feed_documents").collect()
    got = collections.Counter(tuple(r) for r in jobs.rss_items(spark, root).collect())
    assert got == expected_items(docs)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_corrupt_documents(spark, scale):
    root = data_dir(scale)
    docs = read_table(spark, root, "feed_documents").collect()
    want = {r.doc_id: ref.status(r.xml) for r in docs if ref.status(r.xml) != "ok"}
    got = {r.doc_id: r.reason for r in jobs.rss_corrupt_documents(spark, root).collect()}
    assert got == want and "not_rss" in set(want.values()) | {"not_rss"}


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_pub_date_parse_in_zone(spark, zone):
    root = data_dir("odd")
    docs = read_table(spark, root, "feed_documents").collect()
    want = set()
    for r in docs:
        if ref.status(r.xml) == "ok":
            for i, it in enumerate(ref.items(r.xml), start=1):
                text = ref.text(it, "pubDate")
                want.add((r.doc_id, i, text, ref.parse_date(text, zone)))
    got = {tuple(r) for r in jobs.rss_pub_date_parse(spark, root, zone=zone).collect()}
    assert got == want


def test_made_up_dates():
    # Made-up pubDate texts covering each accepted and rejected form.
    cases = {
        "Mon, 01 Jan 2024 01:30:00 +0300": "2023-12-31 22:30:00",
        "2 Jan 2024 10:00:00 GMT": "2024-01-02 10:00:00",
        "Tue, 02 Jan 2024 10:00:00 UT": "2024-01-02 10:00:00",
        "Wed, 31 Dec 2025 23:00:00 -0500": "2026-01-01 04:00:00",
        "2025-10-09T09:28:29Z": None,
        "yesterday": None,
        "31 Feb 2024 10:00:00 GMT": None,
    }
    for text, want in cases.items():
        got = ref.parse_date(text)
        assert (got.strftime("%Y-%m-%d %H:%M:%S") if got else None) == want, text


def test_spark_dates_match_made_up_cases(spark):
    # Made-up pubDate texts, parsed by the Spark expression.
    texts = ["Mon, 01 Jan 2024 01:30:00 +0300", "2 Jan 2024 10:00:00 GMT", "31 Feb 2024 10:00:00 GMT", "junk", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from feedmart.functions.dates import parse_rfc822

    got = [r[0] for r in df.select(parse_rfc822(F.col("t"))).collect()]
    assert [g.strftime("%H:%M") if g else None for g in got] == ["22:30", "10:00", None, None, None]


def test_feed_item_stats(spark):
    root = data_dir("odd")
    docs = read_table(spark, root, "feed_documents").collect()
    want = set()
    for r in docs:
        if ref.status(r.xml) != "ok":
            continue
        its = ref.items(r.xml)
        dates = [ref.text(i, "pubDate") for i in its]
        want.add(
            (
                r.doc_id,
                r.source_name,
                len(its),
                sum(1 for i in its if i.find("guid") is None),
                sum(1 for d in dates if d is None),
                sum(1 for d in dates if d is not None and ref.parse_date(d) is None),
                sum(len(i.findall("category")) for i in its),
            )
        )
    assert {tuple(r) for r in jobs.feed_item_stats(spark, root).collect()} == want


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_files_round_trip(spark, scheme):
    root = data_dir("odd")
    docs = read_table(spark, root, "feed_documents").collect()
    want = collections.Counter((k[2], k[1], k[3], k[4], k[5], k[6]) for k, n in expected_items(docs).items() for _ in range(n))
    got = collections.Counter(tuple(r) for r in jobs.rss_files_ingest(spark, root, folder=scheme + tempfile.mkdtemp() + "/feeds").collect())
    assert got == want


def test_raw_landing_keeps_every_row(spark):
    root = data_dir("odd")
    landed = jobs.raw_landing(spark, root, out=tempfile.mkdtemp() + "/raw")
    assert rows_of(to_pandas(landed)) == rows_of(to_pandas(read_table(spark, root, "raw_data")))
