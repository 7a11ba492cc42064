"""How the sources of a language differ in the words they use.

Each source's smoothed term distribution is compared with that of every other
source of its language and with the language as a whole. Terms are counted inside
the tasks, in slices of texts. A term of up to eight bytes is one 64-bit word and
one of up to sixteen bytes two; these are radix-sorted by 16-bit digits, and equal
neighbours are counted as runs. Longer terms are sorted as byte strings, apart by
length. Spark adds the counts up and deals each language's vocabulary into blocks
of terms, so that no task holds more than the sources times one block.

All arithmetic is on integers. A share is one more than the rounded-down number of
billionths that a term has of all counted occurrences, each count raised by five.

Defined cases: null texts, languages and sources are empty strings; every row is one
document, repeated rows too; sources without any kept term still take part; an empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.arrow_text import filled, stage, text_slices

MIN_DOCS = 30
TOP_TERMS = 50
ADDED = 5
BLOCK_TERMS = 256

COUNTS = "lang string, source string, term string, n long, docs long"
DIVERGENCE = "lang string, source string, part string, item string, value long"


def _folding() -> np.ndarray:
    """What each byte becomes: letters in lower case, bytes beyond ASCII as they are, all others 0."""
    byte = np.arange(256)
    upper, lower = (byte >= 65) & (byte <= 90), (byte >= 97) & (byte <= 122)
    return np.where(upper, byte + 32, np.where(lower | (byte >= 128), byte, 0)).astype(np.uint8)


FOLDING = _folding()


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The folded bytes of all texts and each term's row, start and end."""
    texts = pc.cast(texts, pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    folded = FOLDING[data]
    inside = np.concatenate(([False], folded > 0, [False]))
    cut = np.zeros(len(folded) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return folded, np.searchsorted(offsets[1:], start, side="right"), start, end


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by 64-bit words, sorted by one 16-bit digit after another."""
    order = np.arange(len(words[0]))
    for word in words:
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def sorted_buckets(folded: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per bucket of lengths: the terms' indices, equal terms together in their old order, and where a term differs from the last."""
    length = end - start
    padded = np.concatenate((folded, np.zeros(16, np.uint8)))
    at = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    mask = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    for low, n_words in ((0, 1), (8, 2)):
        some = np.flatnonzero((length > low) & (length <= low + 8))
        if len(some):
            words = [at[start[some] + 8 * i] & mask[np.minimum(length[some] - 8 * i, 8)] for i in range(n_words)]
            order = radix_order(words)
            differs = np.any([word[order][1:] != word[order][:-1] for word in words], axis=0)
            yield some[order], np.concatenate(([True], differs))
    width = 16
    while width < length.max(initial=0):
        some = np.flatnonzero((length > width) & (length <= 2 * width))
        width *= 2
        if len(some):
            long_terms = np.array([folded[a:b].tobytes() for a, b in zip(start[some], end[some])], f"S{width}")
            order = np.argsort(long_terms, kind="stable")
            yield some[order], np.concatenate(([True], long_terms[order][1:] != long_terms[order][:-1]))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, slice by slice."""
    for batch in text_slices(batches):
        lang, source = (filled(batch, c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        by_group = np.argsort(group, kind="stable")
        folded, row, start, end = terms(filled(batch).take(pa.array(by_group)))
        group = group[by_group]
        for index, new_term in sorted_buckets(folded, start, end):
            rows = row[index]
            new_group = np.concatenate(([True], group[rows][1:] != group[rows][:-1]))
            new_row = np.concatenate(([True], rows[1:] != rows[:-1]))
            first = np.flatnonzero(new_term | new_group)
            n = np.diff(np.append(first, len(index)))
            docs = np.add.reduceat((new_term | new_row).astype(np.int64), first)
            texts = pa.array([folded[a:b].tobytes() for a, b in zip(start[index[first]], end[index[first]])], pa.binary())
            of = group[rows[first]]
            names = [lang.dictionary.take(pa.array(of // len(source.dictionary))), source.dictionary.take(pa.array(of % len(source.dictionary)))]
            yield pa.RecordBatch.from_arrays([*names, texts.cast(pa.string()), pa.array(n), pa.array(docs)], names=["lang", "source", "term", "n", "docs"])


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * counts / totals), three decimal digits at a time so that no product overflows."""
    share, rest = np.zeros_like(counts), counts
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // totals, rest * 1000 % totals
    return share + 1


def _compare_block(counts: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """One block of a language's terms: how far each two sources are apart, and each source's most overused terms."""
    sources = sources.sort_values("source", ignore_index=True)
    term, names = pd.factorize(counts["term"], sort=True)
    count = np.zeros((len(sources), len(names)), np.int64)
    count[pd.Index(sources["source"]).get_indexer(counts["source"]), term] = counts["n"]
    added = ADDED * sources["vocabulary"].to_numpy()
    share = shares(count + ADDED, (sources["n"].to_numpy() + added)[:, None])
    overall = shares(count.sum(axis=0) + ADDED, sources["n"].sum() + added[:1])
    found = []
    for i, source in enumerate(sources["source"]):
        apart = np.delete(np.abs(share - share[i]).sum(axis=1), i)
        found.append(pd.DataFrame({"source": source, "part": "pair", "item": sources["source"].drop(i), "value": apart}))
        more = np.where(count[i] > 0, share[i] - overall, 0)
        top = np.argsort(-more, kind="stable")[:TOP_TERMS]
        top = top[more[top] > 0]
        found.append(pd.DataFrame({"source": source, "part": "term", "item": np.asarray(names, object)[top], "value": more[top]}))
    return pd.concat(found, ignore_index=True).assign(lang=sources["lang"].iloc[0])[["lang", "source", "part", "item", "value"]]


def source_divergence(docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank: distances to the language's other sources, and its most overused terms."""
    texts = docs.select("text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    counts = texts.mapInArrow(_count_terms, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = stage(counts, "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= MIN_DOCS).select("lang", "term")
    counts = stage(counts.join(kept, ["lang", "term"], "left_semi").select("lang", "source", "term", "n"), "kept-terms")

    vocabulary = counts.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("vocabulary"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    sources = stage(sources.fillna(0, ["n", "vocabulary"]), "sources")
    blocks = lambda vocabulary: 1 + F.floor(vocabulary / BLOCK_TERMS)
    dealt = counts.join(vocabulary, "lang").withColumn("block", F.pmod(F.xxhash64("term"), blocks(F.col("vocabulary"))))
    everywhere = sources.withColumn("block", F.explode(F.sequence(F.lit(0), blocks(F.col("vocabulary")) - 1)))
    compared = dealt.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInPandas(_compare_block, DIVERGENCE)

    found = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def source_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of the documents differ from each other, and in which terms from their language."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))


SOURCE_AUDIT_SQL = r"""
WITH docs AS (
    SELECT doc_id, COALESCE(lang, '') AS lang, COALESCE(source, '') AS source,
           regexp_extract_all(
               translate(COALESCE(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM (SELECT row_number() OVER () AS doc_id, text, lang, source FROM documents)
),
words AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
vocabulary AS (SELECT lang, count(term) AS v FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN kept USING (lang) GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (
    SELECT lang, source, v, COALESCE(sum(n), 0) AS total
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN vocabulary USING (lang) LEFT JOIN counts USING (lang, source)
    GROUP BY ALL
),
shares AS (
    SELECT g.lang, g.source, k.term, COALESCE(c.n, 0) AS n,
           1 + (1000000000::HUGEINT * (COALESCE(c.n, 0) + 5)) // (total + 5 * v)::HUGEINT AS p
    FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
),
overall AS (
    SELECT lang, term, 1 + (1000000000::HUGEINT * (sum(n) + 5)::HUGEINT) // (any_value(total) + 5 * any_value(v))::HUGEINT AS q
    FROM shares JOIN (SELECT lang, any_value(v) AS v, sum(total) AS total FROM groups GROUP BY lang) USING (lang)
    GROUP BY lang, term
),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, COALESCE(f, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (
        SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS f
        FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL
    ) d ON d.lang = a.lang AND d.source = a.source AND d.other = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares JOIN overall USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
WHERE part = 'pair' OR rank <= 50
"""
