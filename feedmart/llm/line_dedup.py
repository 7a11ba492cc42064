"""Removal of lines that an earlier document already holds.

Line keys are kept as in a log-structured merge tree: documents arrive in batches
of ascending id; a batch is joined against the sorted runs of keys seen so far,
and the keys that no run holds are written as a run of their own, each with the
smallest document that holds it. When a level has enough runs they are merged
into one run of the next level, so a batch meets few runs however many came
before it.

Only keys of 96 bits, positions and document ids travel through the key joins.
Frequent lines are pre-aggregated before they are shuffled, and a line finds out
whether it stays by its key and document together, so no join meets a hot key.

Keys are the lines without white space at their ends and in lower case (ASCII).
Lines with shorter keys always stay.

Defined cases: a null or empty text is one empty line; the null document id comes
after all others; rows that repeat an id count as one document; repeated lines
inside a document all stay or all go; other columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.arrow_text import stage

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_KEY = 10
BATCHES = 4
FANOUT = 2
LAST = 2**63 - 1
KEY = ["key_a", "key_b"]


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)


@dataclass
class KeyRuns:
    """Runs of (key, owner), by level; no key is in two runs."""

    levels: list[list[DataFrame]] = field(default_factory=list)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add the keys of a batch that no run holds, with the smallest document of each."""
        new = lines.groupBy(*KEY).agg(F.min("owner").alias("owner"))
        for run in self.runs():
            new = new.join(run.hint("merge"), KEY, "left_anti")
        self._put(new, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(stage(run.sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(self.levels[level]) == FANOUT:
            merged = self.levels[level][0]
            for other in self.levels[level][1:]:
                merged = merged.unionByName(other)
            self.levels[level] = []
            self._put(merged.repartition(*KEY), level + 1)


def dedup_lines(docs: DataFrame, min_key: int = MIN_KEY, batches: int = BATCHES) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and the counts ``n_lines`` and ``n_dropped``."""
    docs = docs.drop("n_lines", "n_dropped")
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("owner")
    version = F.xxhash64("text").alias("version")
    long_line = lambda line: F.char_length(line_key(line)) >= min_key
    keys = F.transform(
        lines_of(F.col("text")),
        lambda line, at: F.when(
            long_line(line),
            F.struct(
                at.alias("at"), F.xxhash64(line_key(line)).alias("key_a"), F.hash(line_key(line)).alias("key_b")
            ),
        ),
    )
    lines = stage(docs.select(owner, version, F.inline(F.filter(keys, lambda k: k.isNotNull()))), "line-keys")

    cuts = lines.agg(F.percentile_approx("owner", [i / batches for i in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    runs = KeyRuns()
    for low, high in zip(edges, edges[1:]):
        batch = lines if low is None else lines.where(F.col("owner") > low)
        runs.add(batch if high is None else batch.where(F.col("owner") <= high))

    gone = lines
    for run in runs.runs():
        gone = gone.join(run.hint("merge"), [*KEY, "owner"], "left_anti")
    gone = gone.groupBy("owner", "version").agg(F.array_sort(F.collect_set("at")).alias("gone"))

    marked = docs.withColumns({"_owner": owner, "_version": version, "_lines": lines_of(F.col("text"))}).join(
        gone.withColumnsRenamed({"owner": "_owner", "version": "_version"}), ["_owner", "_version"], "left"
    )
    return marked.select(
        *[_kept_text().alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _kept_text() -> Column:
    """``_lines`` without those at the sorted positions ``gone``: the runs between them."""
    lines = F.col("_lines")
    starts = F.concat(F.array(F.lit(0)), F.transform("gone", lambda g: g + 1))
    ends = F.concat(F.col("gone"), F.array(F.size(lines)))
    runs = F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    kept = F.transform(F.filter(runs, lambda r: r["b"] > r["a"]), lambda r: F.slice(lines, r["a"] + 1, r["b"] - r["a"]))
    return F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(kept), "\n"))


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines and dropped lines of every document, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))
