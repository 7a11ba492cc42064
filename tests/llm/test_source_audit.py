"""Term statistics per source against reference SQL, on whole tables and on odd rows."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from feedmart.llm import source_audit

from table_checks import assert_same, data_dir

DOC = "doc_id long, text string, lang string, source string, rank string, value string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_divergence_matches_sql(spark, scale):
    root = data_dir(scale)
    assert_same(source_audit.source_audit_report(spark, root), source_audit.SOURCE_AUDIT_SQL, root)


def test_terms_of_all_lengths_are_counted_once():
    rng = random.Random(4)
    letters = ["a", "B", "c", "é", "字"]
    texts = ["".join(rng.choice(letters) if rng.random() < 0.97 else " " for _ in range(rng.choice([0, 5, 60, 400]))) for _ in range(200)]
    batch = pa.RecordBatch.from_pydict({"text": texts + ["", None], "lang": ["x"] * 202, "source": ["s"] * 202})
    got = {}
    for out in source_audit._count_terms([batch]):
        for row in out.to_pylist():
            n, docs = got.get(row["term"], (0, 0))
            got[row["term"]] = (n + row["n"], docs + row["docs"])
    split = [t.translate(str.maketrans("B", "b")).split(" ") for t in texts]
    want = {w: (sum(s.count(w) for s in split), sum(w in s for s in split)) for w in {w for s in split for w in s if w}}
    assert got == want


def test_odd_documents(spark, tmp_path):
    texts = [None, "", "x" * 70 + " one", "ONE two", "1 2 3"]
    rows = [(i, texts[i % 5], [None, "en"][i % 2], ["a", None, "b"][i % 3], None, None) for i in range(400)]
    rows += [(None, "one", "quiet", "c", None, None), (None, None, "quiet", "d", None, None)]
    spark.createDataFrame(rows, DOC).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in source_audit.source_divergence(docs).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tmp_path}/documents.parquet/*.parquet')")
    assert got == sorted(con.execute(source_audit.SOURCE_AUDIT_SQL).fetchall())
    assert ("quiet", "c", "pair", "d", 0, 1) in got and {r[1] for r in got if r[0] == ""} == {"", "a", "b"}
    assert source_audit.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_huge_counts():
    counts, total = np.array([3, 10**15 - 1, 10**15]), np.array([10**15])
    assert source_audit.shares(counts, total).tolist() == [1 + 10**9 * c // 10**15 for c in counts.tolist()]
