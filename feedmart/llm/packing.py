"""Packing of documents into training sequences by a grouping genetic algorithm.

A solution is a list of sequences, each holding some documents. Crossover takes
whole well-filled sequences from one parent into the other, dissolves those of
the other that share a document with them, and puts the displaced documents
where they fit best. Sequences that are exactly full are settled and take no
further part.

Pieces are dealt evenly into blocks of a fixed size. Each block is evolved on
several islands, which differ in their random choices; after every epoch an
island's best solution moves to the next island of its block. The sequences that
a block leaves ill filled are gathered from all blocks and packed again, until
one block holds them. Work grows in proportion to the number of pieces, and no
task sees more than a block.

Defined cases: null and empty texts are documents of one end id; documents longer
than a sequence are cut, others never; repeated rows are packed one by one; an
empty table gives no sequences.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.arrow_text import SLICE_BYTES, filled, stage, text_slices
from feedmart.llm.token_ids import encoder, with_end

CAPACITY = 2048
BLOCK = 8192
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 100
ILL_FILLED = 0.98

Groups = list[list[int]]


def best_fit(sizes: list[int], items: list[int], groups: Groups, capacity: int) -> Groups:
    """Put each of ``items``, largest first, into the fullest group with room, or a new one."""
    groups = [list(g) for g in groups]
    by_room: dict[int, list[int]] = {}
    rooms = 0
    for k, group in enumerate(groups):
        room = capacity - sum(sizes[i] for i in group)
        by_room.setdefault(room, []).append(k)
        rooms |= 1 << room
    for item in sorted(items, key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            groups[k].append(item)
        else:
            room, k = capacity, len(groups)
            groups.append([item])
        by_room.setdefault(room - size, []).append(k)
        rooms |= 1 << (room - size)
    return groups


def fitness(sizes: list[int], groups: Groups) -> tuple[int, int]:
    """Smaller is better: fewer groups first, then fuller ones."""
    return len(groups), -sum(sum(sizes[i] for i in g) ** 2 for g in groups)


def cross(sizes: list[int], giver: Groups, taker: Groups, capacity: int, rng: random.Random) -> Groups:
    """``taker`` with some of the better-filled groups of ``giver`` injected whole."""
    ranked = sorted(giver, key=lambda g: sum(sizes[i] for i in g), reverse=True)
    injected = [g for g in ranked[: (len(ranked) + 1) // 2] if rng.random() < 0.5]
    moved = {i for g in injected for i in g}
    untouched = [g for g in taker if moved.isdisjoint(g)]
    displaced = [i for g in taker if not moved.isdisjoint(g) for i in g if i not in moved]
    return best_fit(sizes, displaced, injected + untouched, capacity)


def evolve(sizes: list[int], elites: list[Groups], capacity: int, seed: int, generations: int = GENERATIONS) -> Groups:
    """The best solution after some generations from ``elites``, or from best fit where there are none."""
    rng = random.Random(seed)
    start = elites or [best_fit(sizes, list(range(len(sizes))), [], capacity)]
    best = min(start, key=lambda g: fitness(sizes, g))
    full = [g for g in best if sum(sizes[i] for i in g) == capacity]
    settled = {i for g in full for i in g}
    items = [i for i in range(len(sizes)) if i not in settled]
    least = -(-sum(sizes[i] for i in items) // capacity)
    population = [[g for g in best if settled.isdisjoint(g)]]
    if len(population[0]) == least:
        return best
    for elite in start:
        if elite is not best:
            free = [g for g in elite if settled.isdisjoint(g)]
            kept = {i for g in free for i in g}
            population.append(best_fit(sizes, [i for i in items if i not in kept], free, capacity))
    while len(population) < 4:
        early = set(rng.sample(items, len(items) // 2))
        half = best_fit(sizes, sorted(early), [], capacity)
        population.append(best_fit(sizes, [i for i in items if i not in early], half, capacity))
    ranked = [(fitness(sizes, groups), groups) for groups in population]
    for _ in range(generations):
        if min(len(groups) for _, groups in ranked) == least:
            break
        (_, giver), (_, taker) = rng.sample(ranked, 2)
        child = cross(sizes, giver, taker, capacity, rng)
        ranked.append((fitness(sizes, child), child))
        ranked.remove(max(ranked, key=lambda r: r[0]))
    return full + min(ranked, key=lambda r: r[0])[1]


def _groups(homes: Iterable[int]) -> Groups:
    groups: dict[int, list[int]] = {}
    for item, home in enumerate(homes):
        groups.setdefault(home, []).append(item)
    return list(groups.values())


def _evolve_islands(capacity: int, epoch: int):
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            homes, counts = [], []
            for sizes, own, guest, block, island in zip(
                frame["sizes"], frame["homes"], frame["guest"], frame["block"], frame["island"]
            ):
                elites = [_groups(h) for h in (own, guest) if h is not None]
                groups = evolve([int(s) for s in sizes], elites, capacity, hash((block, island, epoch)))
                home = np.zeros(len(sizes), np.int32)
                for k, group in enumerate(groups):
                    home[group] = k
                homes.append(home)
                counts.append(len(groups))
            yield frame.assign(homes=homes, n_groups=counts)

    return run


def pack_blocks(pieces: DataFrame, blocks: int, capacity: int) -> DataFrame:
    """Pack rows (piece_key, length) in so many blocks: piece_key, length, block, home within the block."""
    state = "block long, island int, keys array<long>, sizes array<int>, homes array<int>, guest array<int>, n_groups int"
    none = F.lit(None).cast("array<int>")
    islands = (
        pieces.groupBy(F.pmod(F.xxhash64("piece_key"), F.lit(blocks)).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("length", "piece_key"))).alias("items"))
        .select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "items")
        .select("block", "island", F.col("items.piece_key").alias("keys"), F.col("items.length").alias("sizes"))
        .withColumns({"homes": none, "guest": none, "n_groups": F.lit(0)})
    )
    ring = Window.partitionBy("block").orderBy("island")
    for epoch in range(EPOCHS):
        if epoch:
            last = F.last("homes").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            islands = islands.withColumn("guest", F.coalesce(F.lag("homes").over(ring), last))
        islands = islands.mapInPandas(_evolve_islands(capacity, epoch), state)
    best = islands.groupBy("block").agg(F.min_by(F.struct("keys", "sizes", "homes"), F.struct("n_groups", "island")).alias("b"))
    rows = best.select("block", F.explode(F.arrays_zip("b.keys", "b.sizes", "b.homes")).alias("r"))
    return rows.select(F.col("r.keys").alias("piece_key"), F.col("r.sizes").alias("length"), "block", F.col("r.homes").alias("home"))


def pack(pieces: DataFrame, capacity: int = CAPACITY, block: int = BLOCK) -> DataFrame:
    """Rows with an int ``length`` of at most ``capacity``, with sequence_id and a gapless offset within it."""
    keyed = stage(pieces.withColumn("piece_key", F.monotonically_increasing_id()), "pieces")
    todo, done, level = keyed.select("piece_key", "length"), [], 0
    n = todo.count()
    while True:
        blocks = max(1, -(-n // block))
        packed = pack_blocks(todo, blocks, capacity).withColumn("level", F.lit(level))
        sequence = Window.partitionBy("block", "home")
        packed = stage(packed.withColumn("held", F.sum("length").over(sequence)), f"packed-{level}")
        if blocks == 1:
            done.append(packed)
            break
        well = F.col("held") >= ILL_FILLED * capacity
        left = packed.where(~well).select("piece_key", "length")
        left_n = left.count()
        if left_n > 0.7 * n:
            done.append(packed)
            break
        done.append(packed.where(well))
        todo, n, level = left, left_n, level + 1
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    before = F.sum("length").over(Window.partitionBy("level", "block", "home").orderBy("piece_key")) - F.col("length")
    number = (F.shiftleft(F.col("level").cast("long"), 56) + F.shiftleft("block", 20) + F.col("home")).cast("long")
    placed = placed.select("piece_key", number.alias("sequence_id"), before.cast("long").alias("offset"))
    return keyed.drop("sequence_id", "offset").join(placed, "piece_key").drop("piece_key")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length, checksum, and its ids where asked for."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["tokens"] * keep_ids

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=2 * SLICE_BYTES):
            ids, sizes = with_end(*encoder(tokenizer, spaces=False).encode(filled(batch)))
            pieces = -(-sizes // capacity)
            rows = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[rows] - start, capacity)
            ends = np.cumsum(length)
            sums = [zlib.crc32(ids[a:b].astype("<u4", copy=False)) for a, b in zip(ends - length, ends)]
            columns = [
                batch["doc_id"].take(pa.array(rows)),
                pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()),
                pa.array(length, pa.int32()),
                pa.array(sums, pa.int64()),
            ]
            if keep_ids:
                offsets = pa.array(np.concatenate(([0], ends)), pa.int32())
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids.view(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, piece int, start long, length int, ids_crc32 long" + ", tokens array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["tokens"])).alias("tokens"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents and place each piece in a sequence."""
    packed = pack(token_pieces(docs, tokenizer, capacity), capacity)
    columns = ["doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset"]
    return packed.select(*columns)


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
