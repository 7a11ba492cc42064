"""Quality rules on repetition, from a suffix array of each text's words.

The suffixes of a text are sorted by prefix doubling; the longest common prefix
of neighbours in that order gives, for every position, the longest passage that
starts there and occurs again. Passages of a few words or more are united into
spans, and a document is rejected when the spans cover too much of it or when a
single repeated passage makes up too much of it.

All work happens inside Arrow batches, without a shuffle. A slice of many short
texts is sorted as one array in which words of different texts never compare
equal. Memory is bounded by the slice, or by the longest single text.

Defined cases: null and empty texts have no words and are rejected as too
short; repeated rows are judged one by one; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.arrow_text import filled, text_slices, words

SYMBOLS = r"[#*$%&|<>]"
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_long_repeat_words long, longest_repeat long"
)


@dataclass(frozen=True)
class Limits:
    """Rejection limits; fractions are of the document's words.

    Long passages are part of the repeated windows, and one pasted twice covers
    twice its length. So ``max_passage_share`` stays below ``max_window_share``,
    and ``max_longest_share`` below half of ``max_passage_share``; otherwise the
    stricter rules could never decide.
    """

    min_words: int = 10
    window: int = 5
    max_window_share: float = 0.20
    passage: int = 12
    max_passage_share: float = 0.15
    max_longest: int = 50
    max_longest_share: float = 0.05


def suffix_order(word: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort all suffixes by prefix doubling.

    ``word`` holds codes that differ between texts and ``end`` the end of each
    position's text. Returns the suffix array and, for each power of two, ranks
    that are equal exactly where that many words are equal.
    """
    n = len(word)
    order = np.argsort(word, kind="stable")
    in_order = word[order]
    fresh = np.concatenate(([True], in_order[1:] != in_order[:-1]))
    first = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = first
    levels = [rank.astype(np.int32)]
    open_ = ~(fresh & np.append(fresh[1:], True))
    active, step = order[open_], 1
    while len(active):
        ahead = active + step
        inside = ahead < end[active]
        key = rank[active] * (n + 1) + np.where(inside, rank[np.where(inside, ahead, 0)] + 1, 0)
        by = np.argsort(key, kind="stable")
        active, key = active[by], key[by]
        old = rank[active]
        at = np.arange(len(active))
        group = np.maximum.accumulate(np.where(np.concatenate(([True], old[1:] != old[:-1])), at, 0))
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        order[old + at - group] = active
        rank[active] = old + np.maximum.accumulate(np.where(fresh, at, 0)) - group
        levels.append(rank.astype(np.int32))
        active = active[~(fresh & np.append(fresh[1:], True))]
        step *= 2
    return order, levels


def longest_repeats(word: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest passage from there that its text holds elsewhere too."""
    n = len(word)
    longest = np.zeros(n + 1, np.int64)
    if n < 2:
        return longest[:n]
    order, levels = suffix_order(word, end)
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        inside = np.flatnonzero((i < end[a]) & (j < end[b]))
        same = inside[levels[level][i[inside]] == levels[level][j[inside]]]
        common[same] += 1 << level
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest[:n]


def covered(longest: np.ndarray, at_least: int) -> np.ndarray:
    """Which words lie in the union of all repeated passages of ``at_least`` words."""
    starts = np.flatnonzero(longest >= at_least)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + longest[starts], -1)
    return np.cumsum(change[:-1]) > 0


def measure(texts: pa.Array, limits: Limits) -> dict[str, np.ndarray]:
    """The measures of ``MEASURES`` for each text."""
    n = len(texts)
    row, code, distinct = words(texts)
    count = lambda rows, weights=None: np.bincount(rows, weights, minlength=n).astype(np.int64)
    n_words = count(row)
    end = np.cumsum(n_words)[row] if len(row) else row
    longest = longest_repeats(row.astype(np.int64) * (len(distinct) + 1) + code, end)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, row, longest)

    lines = pc.split_pattern(texts, "\n")
    line_row = pc.list_parent_indices(lines).to_numpy(zero_copy_only=False)
    encoded = pc.list_flatten(lines).dictionary_encode()
    has_word = pc.match_substring_regex(encoded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    line_code = encoded.indices.to_numpy(zero_copy_only=False)
    real = has_word[line_code]
    line_row, line_code = line_row[real].astype(np.int64), line_code[real]
    kinds = np.unique(line_row * (len(has_word) + 1) + line_code) // (len(has_word) + 1)
    return {
        "n_words": n_words,
        "word_chars": count(row, pc.utf8_length(distinct).to_numpy(zero_copy_only=False)[code]),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False).astype(np.int64),
        "n_dup_lines": count(line_row) - count(kinds),
        "n_repeat_words": count(row[covered(longest, limits.window)]),
        "n_long_repeat_words": count(row[covered(longest, limits.passage)]),
        "longest_repeat": most,
    }


def with_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``docs`` with a struct ``quality`` of its measures and verdicts; columns named alike are replaced."""
    docs = docs.drop("quality")
    fields = docs.schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            measures = measure(filled(batch), limits)
            struct = pa.StructArray.from_arrays([pa.array(v) for v in measures.values()], names=list(measures))
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], names=[*fields, "quality"])

    schema = docs.limit(0).withColumn("quality", F.lit(None).cast(f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")).schema
    q = F.col("quality")
    share = lambda part, most: q[part] > F.lit(most) * q["n_words"]
    failed = (q["n_words"] < limits.min_words) | share("n_repeat_words", limits.max_window_share)
    repetitive = share("n_long_repeat_words", limits.max_passage_share) | (
        (q["longest_repeat"] > limits.max_longest) & share("longest_repeat", limits.max_longest_share)
    )
    return docs.mapInArrow(run, schema).withColumn(
        "quality", q.withField("base_failed", failed).withField("kept", ~failed & ~repetitive)
    )


def keep_good(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    return with_quality(docs, limits).where("quality.kept").select(docs.columns)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    extra = ["n_long_repeat_words", "longest_repeat"]
    return with_quality(docs).select("doc_id", *[f"quality.{c}" for c in columns + extra])
