"""Tokenised corpora as files: documents in id order, their token ids in coded blocks.

Each part file holds the blocks of one range of document ids. A block holds whole
documents, and a row beside it tells which, so one block is enough to read them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlens.llm.token_codec import decode_ids, encode_ids
from crmlens.llm.words import cached_encoder
from crmlens.session import ship_code

# Ids after which a block is closed. Larger blocks are coded a little better and take more memory.
BLOCK_IDS = 400_000

_SHARD_SCHEMA = "part int, first long, n_ids long, doc_ids array<long>, sizes array<long>, block binary"


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    vocabulary: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write the token ids of every text to ``path``, in ascending id order, ``end_id`` after each.

    A null or empty text is ``end_id`` alone. Repeated rows are all written, a null id comes first,
    and other columns are left out. ``path`` must be a new folder; a lost task is written again.
    """
    ship_code(docs.sparkSession)
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, part = cached_encoder(tokenizer), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        first, waiting, held = 0, [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x[1] for x in waiting), "<u4")
            columns = [[part], [first], [ids.size], [[x[0] for x in waiting]], [[len(x[1]) // 4 for x in waiting]]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            return pa.record_batch(
                [*arrays, pa.array([encode_ids(ids, vocabulary)], pa.binary())],
                ["part", "first", "n_ids", "doc_ids", "sizes", "block"],
            )

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1)), strict=True):
                waiting.append((doc_id, ids + end))
                held += len(waiting[-1][1]) // 4
                if held >= block_ids:
                    yield block()
                    first, waiting, held = first + held, [], 0
        if waiting:
            yield block()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(encode, _SHARD_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` per document of ``write_token_shards``'s files.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit
    integers. A damaged block fails the read.
    """
    ship_code(spark)
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, doc_ids, sizes, block = (batch.column(k)[row] for k in range(4))
                data = decode_ids(block.as_py()).tobytes()
                ends = np.cumsum(np.array(sizes.as_py(), np.int64))
                starts = np.concatenate([[0], ends[:-1]])
                ids = pa.array([data[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())
                yield pa.record_batch(
                    [doc_ids.values, pa.array(starts + first.as_py()), pa.array(ends - starts), ids],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    # One row per part file: its number is bounded by the writing job's partitions.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    placed = shards.join(F.broadcast(offsets), "part").select(
        (F.col("first") + F.col("offset")).alias("first"), "doc_ids", "sizes", "block"
    )
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
