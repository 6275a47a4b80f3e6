"""Compact rows for numpy tasks: unsigned arrays as bytes, and fixed-size count tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Text bytes that a task gathers before it emits a block's rows.
BLOCK_BYTES = 24 << 20


def pack(values) -> bytes:
    """Unsigned integers as bytes of the narrowest type that holds them all."""
    values = np.asarray(values)
    kind = np.min_scalar_type(int(values.max()) if values.size else 0)
    return kind.char.encode() + values.astype(kind).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=chr(data[0]), offset=1)


def pack_ids(ids: np.ndarray) -> bytes:
    """Sorted 64-bit ids as the first one and the steps between them."""
    return ids[:1].astype(np.int64).tobytes() + pack(np.diff(ids).astype(np.uint64))


def unpack_ids(data: bytes) -> np.ndarray:
    return np.cumsum(np.concatenate([np.frombuffer(data[:8], np.int64), unpack(data[8:]).astype(np.int64)]))


def deal(ids: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """Where the ids of each group are, in ascending order; an id's group is the same everywhere.

    Partial results for many ids, made in many tasks, meet this way as one row
    for each task and group instead of one for each id.
    """
    group = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(groups)
    order = np.lexsort((ids, group))
    ends = np.searchsorted(group[order], np.arange(groups + 1))
    for g in np.flatnonzero(np.diff(ends)):
        yield int(g), order[ends[g]:ends[g + 1]]


def blocks(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, list]]:
    """Ids and texts (first and second column) in blocks of about ``limit`` text bytes
    and at most 65,000 rows; rows without an id are left out, a null text is empty."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                if key is not None:
                    ids.append(key)
                    texts.append(text or "")
                    size += len(texts[-1])
            if size >= limit or len(ids) >= 64_000:
                yield np.array(ids, np.int64), texts
                ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, np.int64), texts


def group_count(spark: SparkSession) -> int:
    """How many groups to deal packed rows into: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def summed_table(docs: DataFrame, count, length: int, pieces: int = 64) -> np.ndarray:
    """Add up count tables of fixed ``length``, one from each task, and bring the sum to the driver.

    ``count(batches)`` returns a task's table. The size does not depend on the
    data, so the result is small enough to send to every task.
    """
    step = -(-length // pieces)

    def tables(batches):
        table = np.asarray(count(batches), np.uint64)
        parts = [table[i:i + step] for i in range(0, length, step)]
        yield pa.record_batch({"piece": pa.array(range(len(parts)), pa.int32()),
                               "counts": pa.array([pack(p) for p in parts], pa.binary())})

    def add(rows: Iterator[pa.RecordBatch]):
        total, piece = np.zeros(0, np.uint64), None
        for batch in rows:
            for piece, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = unpack(data)
                total = total + part if total.size else part.astype(np.uint64)
        if piece is not None:
            yield pa.record_batch({"piece": pa.array([piece], pa.int32()),
                                   "counts": pa.array([pack(total)], pa.binary())})

    rows = (docs.mapInArrow(tables, "piece int, counts binary")
            .groupBy("piece").applyInArrow(lambda t: _whole(add(iter(t.to_batches()))), "piece int, counts binary")
            .collect())
    out = np.zeros(length, np.uint64)
    for piece, data in rows:
        part = unpack(data)
        out[piece * step:piece * step + part.size] = part
    return out


def _whole(batches) -> pa.Table:
    return pa.Table.from_batches(list(batches))
