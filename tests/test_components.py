"""Connected components on long chains, repeated edges and empty graphs, and threads built on them."""

from __future__ import annotations
from feedmart.operators.components import connected_components


def test_chain_loops_and_repeats(spark):
    chain = [(i, i + 1) for i in range(1, 1000)] + [(5, 5), (7, 6), (2000, 2001), (2000, 2001)]
    got = dict(connected_components(spark.createDataFrame(chain, "node long, to long")).collect())
    assert got == {i: 1 for i in range(1, 1001)} | {2000: 2000, 2001: 2000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "node long, to long")).count() == 0
