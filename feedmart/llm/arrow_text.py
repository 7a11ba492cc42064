"""Arrow helpers shared by the text operators: bounded slices, words, and staged tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedmart.session import work_dir

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold about ``limit`` bytes together; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.cast(pc.binary_length(batch[column]), pa.int64()), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def filled(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The texts of a batch with nulls as empty strings."""
    return pc.fill_null(batch[column], "")


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: each word's row, its code, and the distinct words by code."""
    lists = pc.ascii_split_whitespace(texts)
    rows = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    encoded = pc.list_flatten(lists).dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    empty = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if empty >= 0:
        rows, codes = rows[codes != empty], codes[codes != empty]
    return rows, codes, encoded.dictionary


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back, so that a lost executor costs no recomputation."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
