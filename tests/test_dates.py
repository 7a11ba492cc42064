"""Wall-clock arithmetic, in a session time zone whose clocks change."""

from __future__ import annotations

import datetime as dt

from feedmart.functions.dates import wall_micros
from feedmart.operators.landing import whole_hours


def test_hours_and_order_ignore_clock_changes_and_keep_fractions(spark):
    at = dt.datetime
    rows = [
        (at(2025, 9, 1, 10, 0, 0, 500_000), at(2025, 9, 1, 11), 0),
        (at(2025, 9, 1, 10), at(2025, 9, 1, 11), 1),
        (at(2025, 9, 1, 11), at(2025, 9, 1, 10, 30), -1),
        (at(2025, 3, 9, 1, 30), at(2025, 3, 9, 4, 30), 3),
        (at(2025, 3, 9, 2, 45), at(2025, 3, 9, 3, 30), 0),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, hours int")
    for r in df.select("*", whole_hours(df["a"], df["b"]).alias("got"), wall_micros(df["a"]).alias("us")).collect():
        assert r["got"] == r["hours"] and r["us"] == (r["a"] - at(1970, 1, 1)) // dt.timedelta(microseconds=1)
