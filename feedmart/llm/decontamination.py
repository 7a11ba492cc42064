"""Training passages that copy benchmark items, also edited or paraphrased ones.

Every word n-gram of an item is a seed, so a copy is found as long as ``GRAM``
words in a row are left of it anywhere. Where a document holds a seed, the passage
around it is aligned with the item by Smith-Waterman on words, which allows for
replaced, added and dropped words. The score is relative to that of an exact copy.
Passages with too few of the item's words to reach the least score, such as those
that share a common phrase, are left out before the alignment.

Items are the fixed query set. They are taken in blocks of at most ``BLOCK`` and
sent to the tasks that scan the documents; documents are never shuffled.

Defined cases: null and empty texts hold nothing; items of fewer than ``GRAM``
words cannot be told from ordinary text and match nothing; repeated items and rows
are each reported; without items or documents the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.arrow_text import filled, text_slices, words

GRAM = 4
BLOCK = 20_000
SLACK = 8
MATCH, MISS, GAP = 2, -1, 1
MIN_SCORE = 0.5
PAIRS_AT_ONCE = 2_000
LEAKS = "doc_id long, item_id long, score double, first_word long, last_word long"


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each word, in lower case and without punctuation around it."""
    row, code, distinct = words(pc.utf8_lower(texts))
    bare = pc.replace_substring_regex(distinct, r"^[^\pL\pN]+|[^\pL\pN]+$", "")
    value = pd.util.hash_array(bare.to_numpy(zero_copy_only=False), categorize=False)[code]
    solid = pc.not_equal(bare, "").to_numpy(zero_copy_only=False)[code]
    return row[solid], value[solid]


def grams(row: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of the n-gram at each word, and 0 where its text ends too soon."""
    n = len(word)
    value = np.zeros(n, np.uint64)
    if n < GRAM:
        return value
    last = n - GRAM + 1
    for i in range(GRAM):
        value[:last] = value[:last] * np.uint64(0x9E3779B97F4A7C15) + (word[i : i + last] ^ (word[i : i + last] >> np.uint64(29)))
    value[last:] = 0
    value[:last][row[:last] != row[GRAM - 1 :]] = 0
    return value


class Items:
    """A block of benchmark items, with their n-grams sorted as seeds."""

    def __init__(self, ids: list[int], texts: list[str | None]) -> None:
        self.ids = np.array(ids, np.int64)
        self.row, self.word = hashed_words(pa.array([t or "" for t in texts], pa.string()))
        self.length = np.bincount(self.row, minlength=len(ids))
        self.start = np.cumsum(self.length) - self.length
        self.gram = grams(self.row, self.word)
        seeds = np.flatnonzero(self.gram)
        self.seeds = seeds[np.argsort(self.gram[seeds], kind="stable")]

    def find(self, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``gram``, place in the items) of all equal seeds."""
        keys = self.gram[self.seeds]
        low, high = np.searchsorted(keys, gram, "left"), np.searchsorted(keys, gram, "right")
        hit = np.flatnonzero((high > low) & (gram != 0))
        times = (high - low)[hit]
        offset = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
        return np.repeat(hit, times), self.seeds[np.repeat(low[hit], times) + offset]


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local score of each row of ``items`` in the same row of ``passages``, and where it ends. 0 is padding."""
    slope = GAP * np.arange(passages.shape[1] + 1)
    above = np.zeros((len(items), passages.shape[1] + 1), np.int64)
    best, end = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    for i in range(items.shape[1]):
        word = items[:, i : i + 1]
        step = np.where((passages == word) & (word != 0), MATCH, MISS)
        here = np.maximum(above - GAP, 0)
        here[:, 1:] = np.maximum(here[:, 1:], above[:, :-1] + step)
        here = np.maximum.accumulate(here + slope, axis=1) - slope
        top = here.max(axis=1)
        end = np.where(top > best, here.argmax(axis=1), end)
        best = np.maximum(best, top)
        above = here
    return best, end


def can_reach(items: np.ndarray, passages: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Which rows of ``passages`` hold enough words of the same row of ``items`` for the least score. 0 is padding."""
    pair = np.arange(len(items), dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    shared = np.isin(items + pair, passages + pair) & (items != 0)
    return shared.sum(axis=1) >= MIN_SCORE * length


def _leaks(items: Items, docs: np.ndarray, row: np.ndarray, word: np.ndarray) -> pd.DataFrame:
    size = np.bincount(row, minlength=len(docs))
    begin = np.cumsum(size) - size
    place, seed = items.find(grams(row, word))
    item = items.row[seed]
    expected = place - begin[row[place]] - (seed - items.start[item])
    hits = pd.DataFrame({"row": row[place], "item": item, "at": expected // SLACK}).drop_duplicates()
    found = []
    for first in range(0, len(hits), PAIRS_AT_ONCE):
        part = hits.iloc[first : first + PAIRS_AT_ONCE]
        r, i = part["row"].to_numpy(), part["item"].to_numpy()
        start = part["at"].to_numpy() * SLACK - SLACK
        cut = lambda values, base, low, count, width: np.where(
            (low[:, None] + np.arange(width) >= 0) & (low[:, None] + np.arange(width) < count[:, None]),
            values[np.clip(base[:, None] + low[:, None] + np.arange(width), 0, len(values) - 1)],
            np.uint64(0),
        )
        longest = int(items.length[i].max())
        own = cut(items.word, items.start[i], np.zeros(len(i), np.int64), items.length[i], longest)
        passages = cut(word, begin[r], start, size[r], longest + 3 * SLACK)
        able = can_reach(own, passages, items.length[i])
        r, i, start = r[able], i[able], start[able]
        best, end = align(own[able], passages[able])
        score = best / (MATCH * items.length[i])
        last = start + end - 1
        frame = {"doc_id": docs[r], "item_id": items.ids[i], "score": score, "last_word": last}
        frame["first_word"] = np.maximum(last - items.length[i] + 1, 0)
        found.append(pd.DataFrame(frame)[score >= MIN_SCORE])
    return pd.concat(found) if found else pd.DataFrame(columns=["doc_id", "item_id", "score", "first_word", "last_word"])


def _leaks_of_block(docs: DataFrame, items: Items) -> DataFrame:
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = _leaks(items, batch["doc_id"].to_numpy(zero_copy_only=False), *hashed_words(filled(batch)))
            arrays = [
                pa.array(found[c].to_numpy(), t)
                for c, t in (("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64()))
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "item_id", "score", "first_word", "last_word"])

    return docs.mapInArrow(scan, LEAKS)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item that it copies: the best score and the words of the document that align."""
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    numbered = benchmark.select(F.col("item_id").cast("long"), "text")
    n = numbered.count()
    blocks = max(1, -(-n // BLOCK))
    parts = []
    for k in range(blocks):
        rows = numbered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        parts.append(_leaks_of_block(docs, Items([-1 if r[0] is None else r[0] for r in rows], [r[1] for r in rows])))
    found = reduce(DataFrame.unionByName, parts)
    best = F.max_by(F.struct("score", "first_word", "last_word"), F.struct("score", "first_word"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("b")).select("doc_id", "item_id", "b.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that copy no benchmark item."""
    leaks = benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def decontamination_report(spark: SparkSession, root: str) -> DataFrame:
    """All passages of the documents that copy a benchmark item."""
    return benchmark_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
