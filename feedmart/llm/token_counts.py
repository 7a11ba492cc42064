"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A SentencePiece encoder works on a text as one sequence, which is slow and takes
much memory for a huge text. Such a text is cut into chunks that overlap. Both
chunks around a cut are encoded with character offsets, and they are spliced
where both have a token boundary that no vocabulary piece can span: merges never
cross such a place, so the tokens on either side are those of the whole text.
Where the overlap holds no such place, it is doubled and the chunk encoded again.

Counting happens inside Arrow batches, without a shuffle. Defined cases: null and
empty texts have no tokens; repeated rows are counted one by one; other columns
pass through, and ``n_bytes`` and ``n_tokens`` replace columns named alike.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.arrow_text import filled, text_slices

CHUNK = 50_000
OVERLAP = 200


class ChunkedCounter:
    """Counts tokens with a SentencePiece model file."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.pieces = {p.replace("▁", " ") for p in pieces}
        self.longest = max(map(len, self.pieces))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        short = iter(self.model.encode([t for t in texts if len(t) <= self.chunk], num_threads=1))
        return [len(next(short)) if len(t) <= self.chunk else self._count_huge(t) for t in texts]

    def stable(self, text: str, at: int) -> bool:
        """Whether no vocabulary piece can hold the characters on both sides of ``at``."""
        reach = range(1, self.longest)
        return not any(
            text[at - left : at + right] in self.pieces
            for left in reach
            if left <= at
            for right in range(1, self.longest - left + 1)
        )

    def _boundaries(self, text: str, start: int, end: int) -> list[int]:
        """Where tokens begin in the whole text's positions, for its part from ``start`` to ``end``."""
        part = text[start:end]
        offsets, byte = [], 0
        at_byte = np.cumsum([0, *(len(c.encode()) for c in part)]) if not part.isascii() else None
        for piece in self.model.encode(part, out_type="proto").pieces:
            byte = piece.begin
            offsets.append(start + (byte if at_byte is None else int(np.searchsorted(at_byte, byte))))
        return offsets

    def _count_huge(self, text: str) -> int:
        total, begin, splice = 0, 0, 0
        tokens = self._boundaries(text, 0, self.chunk + self.overlap)
        while True:
            cut, overlap = begin + self.chunk, self.overlap
            if cut + overlap >= len(text):
                tokens = self._boundaries(text, begin, len(text))
                return total + len(tokens) - bisect_left(tokens, splice)
            while True:
                after = self._boundaries(text, cut, cut + self.chunk + self.overlap)
                inside = set(tokens[bisect_left(tokens, cut + 1) : bisect_left(tokens, cut + overlap)])
                common = (t for t in after[1 : bisect_left(after, cut + overlap)] if t in inside)
                place = next((t for t in common if self.stable(text, t)), None)
                if place is not None:
                    break
                overlap *= 2
                if cut + overlap >= len(text):
                    tokens = self._boundaries(text, begin, len(text))
                    return total + len(tokens) - bisect_left(tokens, splice)
                tokens = self._boundaries(text, begin, cut + overlap)
            total += bisect_left(tokens, place) - bisect_left(tokens, splice)
            begin, splice, tokens = cut, place, after


_counters: dict[str, ChunkedCounter] = {}


def with_token_counts(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with the UTF-8 size and number of tokens of ``text``."""
    docs = docs.drop("n_bytes", "n_tokens")
    names = [*docs.columns, "n_bytes", "n_tokens"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(model) or _counters.setdefault(model, ChunkedCounter(model))
        for batch in text_slices(batches):
            texts = filled(batch)
            sizes = pc.cast(pc.binary_length(texts), pa.int64())
            counts = pa.array(counter.count(texts.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, sizes, counts], names=names)

    schema = docs.limit(0).withColumns({c: F.lit(None).cast("long") for c in names[-2:]}).schema
    return docs.mapInArrow(run, schema)


def token_count_report(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
