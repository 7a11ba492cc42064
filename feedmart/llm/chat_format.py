"""Chat training examples in which conversations share their common beginnings.

Conversations are sorted by their turns, so those that begin alike stand together,
and neighbours are merged into prefix trees. A tree is written depth first as one
run of token ids, in which a shared turn occurs once. Each token has the position
it would have in its own conversation, and each turn lists the intervals that it
may attend to: its ancestors and itself. An interval marks what
an assistant says; it is empty for other roles.

A tree is closed at a fixed size and the next one repeats the turns it needs, so a
beginning that a third of all conversations share needs no large task.

Turns are marked by control strings. Where a text holds such a string, or one that
other chat templates use, a backslash is put after its first character; reading
takes one away again.

Defined cases: null roles and texts are empty; rows without a turn number come
first in their conversation, rows with equal numbers follow in order of role and
text, and repeated rows are all kept; rows without conv_id form one conversation;
an empty table gives no trees.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.token_ids import encoder
from feedmart.session import work_dir

START, SEPARATOR, END = "<|start|>", "<|text|>", "<|end|>"
CONTROL = r"(?=\||/?s>|/?INST\])"
TREE_TOKENS = 32_768
TREES_PER_FILE = 64
INTERVAL = "struct<start:int,end:int>"
TREE = (
    "input_ids array<int>, position_ids array<int>, "
    f"turns array<struct<start:int,end:int,loss:{INTERVAL},attends:array<{INTERVAL}>>>, "
    "conversations array<struct<conv_id:bigint,last_turn:int>>"
)
_INTERVAL = pa.struct({"start": pa.int32(), "end": pa.int32()})
_TURN = pa.struct({"start": pa.int32(), "end": pa.int32(), "loss": _INTERVAL, "attends": pa.list_(_INTERVAL)})
_TREE = pa.schema(
    {
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "turns": pa.list_(_TURN),
        "conversations": pa.list_(pa.struct({"conv_id": pa.int64(), "last_turn": pa.int32()})),
    }
)
SUMMARY = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    return re.sub(r"([<\[])(\\*)" + CONTROL, r"\1\\\2", text)


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + CONTROL, r"\1\2", text)


class Tree:
    """One prefix tree while it grows; ``path`` leads to the conversation added last."""

    def __init__(self) -> None:
        self.ids: list[np.ndarray] = []
        self.positions: list[np.ndarray] = []
        self.size = 0
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], parts: list[list[np.ndarray]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn, (opening, text, closing) in zip(turns[shared:], parts[shared:]):
            parent = self.turns[self.path[-1][1]]["attends"] if self.path else []
            position = sum(i["end"] - i["start"] for i in parent)
            start, size = self.size, len(opening) + len(text) + len(closing)
            attends = [dict(i) for i in parent]
            if attends and attends[-1]["end"] == start:
                attends[-1]["end"] = start + size
            else:
                attends.append({"start": start, "end": start + size})
            begin = start + len(opening)
            loss = {"start": begin, "end": begin + len(text) * (turn[0] == "assistant")}
            self.path.append((turn, len(self.turns)))
            self.turns.append({"start": start, "end": start + size, "loss": loss, "attends": attends})
            self.ids += [opening, text, closing]
            self.positions.append(np.arange(position, position + size))
            self.size += size
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})

    def batch(self) -> pa.RecordBatch:
        flat = lambda arrays: np.concatenate(arrays).astype(np.int32)
        columns = [flat(self.ids)], [flat(self.positions)], [self.turns], [self.conversations]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _TREE)], schema=_TREE)


def few_rows(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """At most ``n`` rows at a time, since nested values take many times their size as Python objects."""
    for batch in batches:
        for first in range(0, batch.num_rows, n):
            yield batch.slice(first, n)


def conversation_trees(conversations: DataFrame, tokenizer: str, tree_tokens: int = TREE_TOKENS) -> DataFrame:
    """One row per prefix tree, from rows conv_id, turn, role and text."""

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, tree = encoder(tokenizer, spaces=True).encode, Tree()
        for part in few_rows(batches, 200):
            turns = [[(t["role"], t["text"]) for t in row] for row in part["turns"].to_pylist()]
            texts = [s for row in turns for role, text in row for s in (START + escape(role) + SEPARATOR, escape(text), END)]
            ids, sizes = encode(pa.array(texts, pa.string()))
            runs = iter(np.split(ids, np.cumsum(sizes)[:-1]))
            for conv_id, row in zip(part["conv_id"].to_pylist(), turns):
                tree.add(conv_id, row, [[next(runs) for _ in range(3)] for _ in row])
                if tree.size >= tree_tokens:
                    yield tree.batch()
                    tree = Tree()
        if tree.conversations:
            yield tree.batch()

    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    turns = conversations.select(F.col("conv_id").cast("long"), F.struct("turn", text("role"), text("text")).alias("t"))
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = rows.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(grow, TREE)


def stored_trees(trees: DataFrame) -> DataFrame:
    """``trees`` written to shared storage and read back.

    A file holds few trees: Spark unpacks thousands of rows of a file at once, which would be gigabytes of token ids.
    """
    path = work_dir(trees.sparkSession, "chat-trees")
    trees.write.option("maxRecordsPerFile", TREES_PER_FILE).parquet(path)
    return trees.sparkSession.read.schema(trees.schema).parquet(path)


def read_conversations(trees: DataFrame, tokenizer: str) -> DataFrame:
    """What each conversation says according to its tree: digests of its turns and of the text under the mask."""
    mark = re.compile(f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*){re.escape(END)}", re.DOTALL)
    names, kinds = zip(*(c.split() for c in SUMMARY.split(", ")))
    types = [pa.int64() if kind == "long" else pa.string() for kind in kinds]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(tokenizer, spaces=True).tokenizer.decode
        for tree in few_rows(batches, 1):
            ids, turns, conversations = (tree[c][0] for c in ("input_ids", "turns", "conversations"))
            ids, turns, conversations = ids.values.to_numpy(), turns.as_py(), conversations.as_py()
            text = lambda span: decode(ids[span["start"] : span["end"]].tolist(), skip_special_tokens=False)
            place = {turn["start"]: k for k, turn in enumerate(turns)}
            said = []
            for turn in turns:
                whole = text(turn)
                role, content = map(unescape, mark.fullmatch(whole).groups())
                said.append((role, content, unescape(text(turn["loss"])), len(whole)))
            rows = []
            for conversation in conversations:
                path = []
                for interval in turns[conversation["last_turn"]]["attends"]:
                    at = interval["start"]
                    while at < interval["end"]:
                        path.append(said[place[at]])
                        at = turns[place[at]]["end"]
                digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
                loss = "".join(p[2] for p in path)
                all_turns = "".join(f"{p[0]}\n{p[1]}\n" for p in path)
                rows.append((conversation["conv_id"], len(path), digest(all_turns), len(loss), digest(loss), sum(p[3] for p in path)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return trees.select("input_ids", "turns", "conversations").mapInArrow(read, SUMMARY)
