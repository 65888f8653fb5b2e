"""Packing documents into sequences of fixed length.

Every task packs what it has read with best-fit decreasing. A lower bound from
dual feasible functions tells whether fewer sequences were possible for those
pieces. If so, the pieces of its sequences with gaps are dealt out anew, over ever
fewer tasks, and packed again; a task that met its bound gives only its emptiest
ones. This ends when the count meets the bound of all pieces, when a round saves no
sequence, or when one task has seen all that is left. Full sequences never move.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlens.llm.samples import small_batches
from crmlens.llm.words import cached_encoder
from crmlens.session import fresh_dir, ship_code

# Tokens that a task packs at once; with their ids in memory, four bytes each.
POOL_TOKENS = 6_000_000
# A gap up to this part of a sequence isn't worth moving its pieces.
SLACK = 0.01
# The part of its room that a task gives up for exchange though its own pieces can't do with fewer sequences.
CERTIFIED_ROOM = 0.95

# Words whose ids a task keeps. Pieces take much memory beside them, so these are fewer than where texts are only encoded.
_WORDS = 300_000
# Rows handed on at once.
_ROWS = 500

_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, open boolean"


def sequences_needed(counts: np.ndarray) -> int:
    """A lower bound on the sequences for ``counts[s]`` pieces of each size ``s``; the last index is the capacity.

    For each threshold k, pieces larger than the capacity less k count as a full
    sequence and pieces smaller than k as nothing. Each such measure is dual
    feasible: a sequence never holds more than one capacity of it.
    """
    capacity = counts.size - 1
    number, mass = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(capacity // 2 + 1)
    below = np.where(k > 0, mass[k - 1], 0)
    large = number[-1] - number[capacity - k]
    return int(np.max(-(-(large * capacity + mass[capacity - k] - below) // capacity), initial=0))


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For pieces of ``sizes``: the sequence of each and its offset there.

    The longest piece goes first, each into the sequence that it fills best.
    Bit ``c`` of a mask says that a sequence with room ``c`` is there, so the
    best fit is found without a search.
    """
    sequence, offset = np.zeros(sizes.size, np.int64), np.zeros(sizes.size, np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = used = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = mask >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                mask ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        sequence[item], offset[item] = chosen, capacity - room
        if room > size:
            rooms[room - size].append(chosen)
            mask |= 1 << (room - size)
    return sequence, offset


def _pack(pieces: list[tuple], capacity: int, first_sequence: int) -> pa.RecordBatch:
    """Places of ``pieces`` of (doc_id, piece, start, length, ids), with their numbers for their ids; ``open`` marks those to deal out again."""
    sizes = np.array([p[3] for p in pieces], np.int64)
    sequence, offset = best_fit_decreasing(sizes, capacity)
    filled = np.bincount(sequence, sizes).astype(np.int64)
    gaps = capacity - filled
    loose = gaps > capacity * SLACK
    if filled.size == sequences_needed(np.bincount(sizes, minlength=capacity + 1)):
        # These pieces need so many sequences, so only what other tasks have left can save any. The emptiest hold most of the room for that.
        emptiest = np.argsort(-gaps, kind="stable")
        given = np.cumsum(gaps[emptiest]) - gaps[emptiest]
        loose[emptiest[given >= CERTIFIED_ROOM * gaps.sum()]] = False
    ids, piece, start, length, _ = zip(*pieces, strict=True)
    columns = [
        pa.array(ids, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
        pa.array(np.arange(len(pieces))), pa.array(sequence + first_sequence), pa.array(offset), pa.array(loose[sequence]),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset", "open"])


def _rows(pieces: list[tuple], placed: pa.RecordBatch, chosen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The placed rows of the ``chosen`` pieces, with their ids. These are large, so few rows are held at a time."""
    for at in range(0, chosen.size, _ROWS):
        some = chosen[at : at + _ROWS]
        columns = placed.take(pa.array(some)).columns
        columns[4] = pa.array([pieces[k][4] for k in some], pa.binary())
        yield pa.record_batch(columns, placed.schema.names)


def _packed(pieces: Iterator[tuple], capacity: int, round_number: int) -> Iterator[pa.RecordBatch]:
    """Pack a task's pieces pool by pool; pieces left with gaps join the next pool."""
    following = (round_number << 56) + (TaskContext.get().partitionId() << 32)
    pool, held = [], 0
    for piece in pieces:
        pool.append(piece)
        held += piece[3]
        if held >= POOL_TOKENS:
            done = _pack(pool, capacity, following)
            following += len(pool)
            loose = done.column(7).to_numpy(zero_copy_only=False)
            yield from _rows(pool, done, np.flatnonzero(~loose))
            pool = [pool[k] for k in np.flatnonzero(loose)]
            held = sum(p[3] for p in pool)
            if held >= POOL_TOKENS // 2:  # pieces that leave gaps whatever is done
                yield from _rows(pool, _pack(pool, capacity, following), np.arange(len(pool)))
                following += len(pool)
                pool, held = [], 0
    if pool:
        yield from _rows(pool, _pack(pool, capacity, following), np.arange(len(pool)))
    pool = None
    pa.default_memory_pool().release_unused()


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[tuple]:
    encoder, end = cached_encoder(tokenizer, _WORDS), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = encoder.encode(text.as_py()) + end
            size = len(ids) // 4
            ends = range(size % capacity or capacity, size + 1, capacity)
            for piece, stop in enumerate(ends):
                start = max(0, stop - capacity)
                yield doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place the tokens of all documents in as few sequences of ``capacity`` tokens as can be found.

    Returns one row per piece: ``(doc_id, piece, start, length, ids, sequence_id, offset)``. Only a
    document longer than a sequence is cut, and then its first piece is the short one. ``end_id``
    follows each document, so null and empty texts are one token long. Repeated rows are packed as
    often as they occur, and other columns are left out. The pieces are kept in the shared folder, so
    that reading the result twice gives one packing.
    """
    spark = docs.sparkSession
    ship_code(spark)
    small_batches(spark)
    folder = fresh_dir(spark, "packing")

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(_cut(batches, tokenizer, end_id, capacity), capacity, 0)

    def next_round(batches: Iterator[pa.RecordBatch], round_number: int) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        return _packed(rows, capacity, round_number)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts.mapInArrow(first_round, _SCHEMA).write.parquet(f"{folder}/0")
    placed = spark.read.schema(_SCHEMA).parquet(f"{folder}/0")
    closed, tasks = placed.where(~F.col("open")), None
    # At most one row per length up to the capacity.
    lengths = placed.groupBy("length").count().collect()
    needed = sequences_needed(np.bincount([r[0] for r in lengths], [r[1] for r in lengths], capacity + 1).astype(np.int64))
    before = None
    for round_number in itertools.count(1):
        loose = placed.where("open")
        tokens = loose.agg(F.sum("length")).first()[0]
        # Every sequence has one piece at offset 0.
        used = closed.unionByName(loose).where("offset = 0").count()
        if not tokens or used <= needed or tasks == 1 or used == before:
            break
        before = used
        fewer = -(-tokens // POOL_TOKENS)
        tasks = fewer if tasks is None else min(fewer, -(-tasks // 2))
        columns = loose.select("doc_id", "piece", "start", "length", "ids")
        again = columns.repartition(tasks, "doc_id", "piece", "start", F.crc32("ids"))
        step = functools.partial(next_round, round_number=round_number)
        again.mapInArrow(step, _SCHEMA).write.parquet(f"{folder}/{round_number}")
        placed = spark.read.schema(_SCHEMA).parquet(f"{folder}/{round_number}")
        closed = closed.unionByName(placed.where(~F.col("open")))
    return closed.unionByName(placed.where("open")).drop("open")
