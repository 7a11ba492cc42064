"""Sets of word shingles, and exact linking of the similar ones without comparing all pairs.

Documents with equal sets form one class. ``link_similar`` takes lists of classes, any two
similar ones of which share a list, and joins classes of a Jaccard similarity of at least
``percent`` into groups. In each list one class leads, and the others are described by the
shingles in which they differ from it. Two sets reach the similarity exactly when they
differ in few enough shingles for their sizes, so each class has some slack: what its size
allows less what it differs from the leader.

* Classes that share no difference are as far apart as both are from the leader together.
  All that can be linked this way are linked by way of the class with the most slack.
* Classes of different groups that do share differences must share a certain number, which
  follows from their slack. Most classes could share too few with any other and are done;
  the rest meet again in a list for each of their rarest differences, under a new leader.

A leader is never in the lists that follow from it, so the lists shrink until none mixes
groups. Short lists have no leader: their members are compared pair by pair, once for all
lists that they share. A pair is first judged by small sketches, which never differ in more
bits than the sets do in shingles; whole sets are fetched only for the few pairs left. Groups
of edited copies thus cost about as much as they have members, also where the similarity of
their members lies just below the limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.arrow_text import filled, stage, text_slices, words
from feedmart.operators.components import connected_components

SHINGLE = 5
MEMBERS_PER_COPY = 1000
# Under a leader each member costs as many rows as it has differences, often some hundred; pair by pair, half the list.
SHORT_LIST = 200
SKETCH_WORDS = 32
ROWS_PER_SKETCHING = 1000
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random permutation of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array, k: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle, in order of row and hash."""
    row, code, distinct = words(pc.ascii_lower(texts))
    if not len(row):
        return row.astype(np.int64), np.zeros(0, np.uint64)
    word = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)[code]
    size = np.bincount(row, minlength=len(texts))
    end = np.cumsum(size)[row]
    at = np.arange(len(row))
    start = np.flatnonzero((at + k <= end) | ((size[row] < k) & (at == end - size[row])))
    value = np.zeros(len(start), np.uint64)
    for i in range(k):
        inside = start + i < end[start]
        next_word = np.where(inside, word[np.minimum(start + i, len(word) - 1)], np.uint64(i))
        value = mixed(value * MIX + next_word + np.uint64(1))
    row = row[start].astype(np.int64)
    by = np.lexsort((value, row))
    row, value = row[by], value[by]
    new = np.concatenate(([True], (row[1:] != row[:-1]) | (value[1:] != value[:-1])))
    return row[new], value[new]


def sizes_and_classes(row: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of shingles and a hash of its set."""
    size = np.bincount(row, minlength=n).astype(np.int64)
    starts = np.cumsum(size) - size
    total = np.zeros(n, np.uint64)
    some = size > 0
    if some.any():
        total[some] = np.add.reduceat(mixed(value + MIX), starts[some])
    return size, mixed(total + size.astype(np.uint64) * MIX).view(np.int64)


def first_of_each(kind: np.ndarray) -> np.ndarray:
    """Marks the first of equal values."""
    first = np.zeros(len(kind), bool)
    first[np.unique(kind, return_index=True)[1]] = True
    return first


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        row, value = shingle_sets(filled(batch))
        size, kind = sizes_and_classes(row, value, batch.num_rows)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(size))), pa.int32()), pa.array(value.view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(kind), lists], names=["kind", "shingles"])


def sets_of(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """(kind, shingles) for each row (kind, first_id) of ``kinds``; rows without an id are searched too.

    The ids are stored first: Spark then knows their size, and moves no texts while it can send the ids to them.
    """
    ids = stage(kinds.where("first_id is not null").select(F.col("first_id").alias("doc_id")).distinct(), "first-ids")
    texts = docs.join(ids, "doc_id", "left_semi").select("text")
    texts = texts.unionByName(docs.where("doc_id is null").select("text"))
    sets = texts.mapInArrow(_sets, "kind long, shingles array<long>")
    return sets.join(kinds.select("kind"), "kind", "left_semi").dropDuplicates(["kind"])


def sketches(row: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """Per set, for each of some fixed parts of all shingles, one bit: whether it holds an odd number of them.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    bits = 64 * SKETCH_WORDS
    part = row * bits + (value % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(part, minlength=n * bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(n, SKETCH_WORDS)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_SKETCHING):
            rows = batch.slice(start, ROWS_PER_SKETCHING)
            row = pc.list_parent_indices(rows["shingles"]).to_numpy(zero_copy_only=False).astype(np.int64)
            value = pc.list_flatten(rows["shingles"]).to_numpy(zero_copy_only=False).view(np.uint64)
            found = sketches(row, value, rows.num_rows)
            ends = pa.array(np.arange(rows.num_rows + 1) * SKETCH_WORDS, pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*rows.schema.names, "sketch"])


def shared_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(kind, n, shingles, rank, sketch): each set's size and those of its shingles that another set holds too.

    Sets that share too few for any similar one are left out. The lower the rank, the better a class leads.
    """
    each = sets.select("kind", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    alike = Window.partitionBy("shingle").orderBy("kind")
    each = each.withColumns({"one": F.lag("kind").over(alike), "next": F.lead("kind").over(alike)})
    shared = each.where("one is not null or next is not null").groupBy("kind", "n").agg(F.collect_list("shingle").alias("shingles"))
    rank = F.struct(F.col("n") - F.size("shingles"), F.xxhash64("kind")).alias("rank")
    shared = shared.where(100 * F.size("shingles") >= percent * F.col("n"))
    sketched = shared.mapInArrow(_sketch, "kind long, n int, shingles array<long>, sketch array<long>")
    return stage(sketched.select("*", rank), "shared-sets")


def _differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` with each one's slack, and those differences from its leader that it can share.

    A leader stands here for the shingles that it shares with any other set. A large group's leader is copied.
    """
    groups = members.groupBy("leader").agg(F.ceil(F.count("*") / MEMBERS_PER_COPY).alias("copies"))
    leaders = groups.join(sets.select(F.col("kind").alias("leader"), F.col("shingles").alias("led")), "leader")
    leaders = leaders.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")
    spread = members.join(groups, "leader").withColumn("copy", F.pmod(F.xxhash64("kind"), F.col("copies"))).drop("copies")
    both = spread.join(sets.select("kind", "n", "shingles"), "kind").join(leaders, ["leader", "copy"])
    missing = F.array_except("led", "shingles")
    differ = F.col("n").cast("long") - F.size("led") + 2 * F.size("missing")
    slack = (100 - percent) * F.col("n") - (100 + percent) * differ
    differing = F.concat(F.array_except("shingles", "led"), "missing")
    return both.withColumn("missing", missing).select("leader", "kind", "label", slack.alias("slack"), differing.alias("differing"))


def _with_partners(members: DataFrame, percent: int) -> DataFrame:
    """Members that may be similar to one of another group, with the differences they share with others, rarest first.

    ``needed`` is how many of these a similar member shares at least.
    """
    groups = members.groupBy("leader", "label").agg(F.max("slack").alias("slack"))
    best = groups.groupBy("leader").agg(F.max(F.struct("slack", "label")).alias("best"))
    second = groups.join(best, "leader").where("label <> best.label").groupBy("leader").agg(F.first("best").alias("best"), F.max("slack").alias("second"))
    rival = F.when(F.col("label") == F.col("best.label"), F.col("second")).otherwise(F.col("best.slack"))
    needed = F.greatest(F.ceil(-(F.col("slack") + rival) / (2 * (100 + percent))), F.lit(1))
    members = members.join(second, "leader").withColumn("needed", needed).drop("best", "second").where(F.size("differing") >= F.col("needed"))
    each = members.select("leader", "kind", "label", "slack", "needed", F.explode("differing").alias("shingle"))
    held = each.groupBy("leader", "shingle").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
    shared = each.join(held.where("low <> high").select("leader", "shingle", "n"), ["leader", "shingle"])
    rarest = F.transform(F.array_sort(F.collect_list(F.struct("n", "shingle"))), lambda s: s["shingle"])
    members = shared.groupBy("leader", "kind", "label", "slack", "needed").agg(rarest.alias("differing"))
    return members.where(F.size("differing") >= F.col("needed"))


def _may_be_similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` but for those whose sketches already differ in too many bits."""
    one = sets.select("kind", "n", (F.col("n") - F.size("shingles")).alias("own"), "sketch")
    other = one.select(*[F.col(c).alias("to" if c == "kind" else f"{c}_to") for c in one.columns])
    bits = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("sketch_to")[i])) for i in range(SKETCH_WORDS)), F.col("own") + F.col("own_to"))
    near = (100 + percent) * bits <= (100 - percent) * (F.col("n") + F.col("n_to"))
    return pairs.join(one, "kind").join(other, "to").where(near).select(pairs.columns)


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose classes ``kind`` and ``to`` have similar enough sets."""
    pairs = stage(_may_be_similar(pairs, sets, percent), "near-sketches")
    other = sets.select(F.col("kind").alias("to"), F.col("n").alias("n_to"), F.col("shingles").alias("shingles_to"))
    common = F.size(F.array_intersect("shingles", "shingles_to"))
    near = 100 * common >= percent * (F.col("n") + F.col("n_to") - common)
    return pairs.join(sets.select("kind", "n", "shingles"), "kind").join(other, "to").where(near).select(pairs.columns)


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after joining the groups that ``links`` (label, to_label) connect."""
    links = stage(links.distinct(), "links")
    if links.isEmpty():
        return labels
    groups = connected_components(links.withColumnsRenamed({"label": "node", "to_label": "to"})).withColumnRenamed("node", "label")
    return stage(labels.join(groups, "label", "left").select("kind", F.coalesce("component", "label").alias("label")), "labels")


def _pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes of different groups that share a list, unless their sizes or slack rule them out."""
    other = lists.select("key", *[F.col(c).alias(f"to_{c}") for c in ("kind", "label", "size", "slack", "differ")])
    sizes = 100 * F.least("size", "to_size") >= percent * F.greatest("size", "to_size")
    may_share = -(F.col("slack") + F.col("to_slack")) <= 2 * (100 + percent) * F.least("differ", "to_differ")
    pairs = lists.join(other, "key").where(F.expr("kind < to_kind and label <> to_label") & sizes & may_share)
    return pairs.select("kind", "label", F.col("to_kind").alias("to"), "to_label").distinct()


def link_similar(lists: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """(kind, label) for all of ``labels``, where similar classes that share a list (key, kind) have equal labels.

    ``sets`` come from ``shared_sets``; ``labels`` names the groups known so far.
    """
    known = sets.select("kind", F.col("n").alias("size"), "rank")
    lists = lists.select("key", "kind", F.lit(0).alias("slack"), F.lit(0).alias("differ"))
    while True:
        named = lists.join(known, "kind").join(labels, "kind")
        leaders = named.groupBy("key").agg(
            F.min_by("kind", "rank").alias("leader"),
            F.count("*").alias("n"),
            F.bit_xor("kind").alias("members"),
            F.bit_xor(F.xxhash64("kind")).alias("members_too"),
            F.min("label").alias("low"),
            F.max("label").alias("high"),
        )
        leaders = leaders.where("low <> high").dropDuplicates(["n", "members", "members_too"])
        named = stage(named.join(leaders.select("key", "leader", F.col("n").alias("listed")), "key"), "mixed-lists")
        short, named = named.where(F.col("listed") <= SHORT_LIST), named.where(F.col("listed") > SHORT_LIST)
        labels = _joined(labels, similar(_pairs(short, percent), sets, percent).select("label", "to_label"))
        if named.isEmpty():
            return labels
        named = named.drop("label").join(labels, "kind")
        members = stage(_differences(named.select("leader", "kind", "label").distinct(), sets, percent), "set-differences")
        top = members.groupBy("leader").agg(F.max(F.struct("slack", "label")).alias("top"))
        near = members.select("leader", "label", "slack").join(top, "leader").where("slack + top.slack >= 0 and label <> top.label")
        labels = _joined(labels, near.select("label", F.col("top.label").alias("to_label")))
        members = members.drop("label").join(labels, "kind")
        members = _with_partners(stage(_with_partners(members, percent), "shared-differences"), percent)
        rarest = F.slice("differing", 1, (F.size("differing") - F.col("needed") + 1).cast("int"))
        each = members.select("leader", "kind", "slack", F.size("differing").alias("differ"), F.explode(rarest).alias("shingle"))
        lists = stage(each.select(F.xxhash64("leader", "shingle").alias("key"), "kind", "slack", "differ"), "difference-lists")


def components(marks: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest document of its group, for all ``marks`` (doc_id, n_shingles, kind)."""
    named = marks.select("doc_id", "n_shingles", "kind").join(labels, "kind", "left").withColumn("label", F.coalesce("label", "kind"))
    smallest = named.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return named.join(smallest, "label", "left").select("doc_id", "n_shingles", own.alias("component_id"))
