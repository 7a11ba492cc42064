"""Token-id files: Parquet with one list of ids per document, in document order.

Ids are dictionary encoded, which packs them into two bytes at most, and the
counters beside them are delta encoded. Row groups and pages are kept small and
carry statistics, so a reader that wants some documents, or only their sizes,
skips the rest of the ids.

The texts, not the much larger id lists, are sorted into ranges of document ids;
each range is encoded and written as one file. Where a document starts in the
stream of all ids follows from the sizes alone: a running sum inside each file
plus the totals of the files before it.

Defined cases: null and empty texts hold only the end id; a null document id
comes first; rows that repeat an id are kept one by one, in order of their text;
an empty table gives files without rows; other columns are not stored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.arrow_text import SLICE_BYTES, filled, text_slices
from feedmart.llm.token_ids import encoder, with_end
from feedmart.session import work_dir

ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
SCHEMA = "shard int, row long, doc_id long, n_tokens long, tokens array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``text`` with the tokenizer file, end each document with ``end_id`` and write ``path``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, row = encoder(tokenizer, spaces=True).encode, 0
        for batch in text_slices(batches, limit=2 * SLICE_BYTES):
            ids, sizes = with_end(*encode(filled(batch)), end_id)
            ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view(np.int32)))
            rows = pa.array(np.arange(row, row + batch.num_rows))
            row += batch.num_rows
            columns = [batch["shard"], rows, batch["doc_id"], pa.array(sizes), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["shard", "row", "doc_id", "n_tokens", "tokens"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    shards = ordered.sortWithinPartitions("doc_id", "text").withColumn("shard", F.spark_partition_id())
    (
        shards.mapInArrow(run, SCHEMA)
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.enable.dictionary", "true")
        .option("compression", "snappy")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; choose columns and documents to read only their pages."""
    return spark.read.schema(SCHEMA).parquet(path)


def with_starts(stored: DataFrame) -> DataFrame:
    """Rows of token files with ``start``, the number of ids of all documents before each one."""
    totals = stored.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("shard", F.coalesce(before, F.lit(0)).alias("offset"))
    inside = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("row")) - F.col("n_tokens")
    return stored.withColumn("inside", inside).join(offsets, "shard").withColumn("start", F.col("offset") + F.col("inside"))


def with_checksums(stored: DataFrame) -> DataFrame:
    """Rows of token files with the CRC-32 of their ids as little-endian 32-bit integers, instead of the ids."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            ends = lists.offsets.to_numpy()
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
            kept = [batch[c] for c in ("shard", "row", "doc_id", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, sums], names=["shard", "row", "doc_id", "n_tokens", "ids_crc32"])

    return stored.mapInArrow(run, SCHEMA.replace("tokens array<int>", "ids_crc32 long"))


def token_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and describe each from what the files hold."""
    path = work_dir(spark, "token-files")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    stored = read_token_files(spark, path)
    sums = with_checksums(stored).select("shard", "row", "ids_crc32")
    starts = with_starts(stored.drop("tokens"))
    return starts.join(sums, ["shard", "row"]).select("doc_id", "start", "n_tokens", "ids_crc32")
