"""Short codes for vectors: the nearest entry of a codebook for each part of a vector.

Vectors are sorted along a Hilbert curve and stored in flat blocks with the
lowest and highest value and the sum of every component. An entry that is
farther from a block's box than another entry's farthest corner can't be the
nearest of any vector in it, so each block compares its vectors with a short
list of entries, or adds its stored sums if only one is left. All arithmetic is
on whole numbers, so results don't depend on how the work is split.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.packing import group_count
from ledgerlight.session import fresh_dir
from ledgerlight.sources.tables import read_table

#: Components are cut to multiples of 1 / SCALE, and may not reach LIMIT in size: squared distances then fit 64 bits.
SCALE, LIMIT = 1024, 1 << 17
#: Vectors in a block.
BLOCK = 128
#: Components that place a vector on the Hilbert curve, and the bits of each.
CURVE_AXES, CURVE_BITS = 15, 4


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of coordinates below ``2 ** bits``.

    Coordinates are rotated and reflected from the highest bit down, then
    Gray-coded, and their bits are interleaved.
    """
    x = points.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    level = top
    while level > 1:
        low = level - 1
        for axis in range(len(x)):
            on = (x[axis] & level) != 0
            swap = np.where(on, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(on, low, swap)
            x[axis] ^= swap
        level >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    level = top
    while level > 1:
        flip ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= flip
    keys = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            keys = keys << 1 | (x[axis] >> bit & 1)
    return keys


def _whole_numbers(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(rows * SCALE).astype(np.int64).reshape(len(column), -1)


def _placed(batches, low: np.ndarray, high: np.ndarray):
    """Each vector as whole numbers, with its key on the curve."""
    for batch in batches:
        rows = _whole_numbers(batch.column(2))
        axes = np.linspace(0, rows.shape[1] - 1, min(CURVE_AXES, rows.shape[1])).astype(int)
        share = (rows[:, axes] - low[axes]) / np.maximum(high - low, 1)[axes]
        keys = hilbert_keys(np.clip(share * 2 ** CURVE_BITS, 0, 2 ** CURVE_BITS - 1).astype(np.int64), CURVE_BITS)
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(keys),
                               pa.array([row.tobytes() for row in rows.astype("<i4")], pa.binary())],
                              names=["id", "label", "curve", "vector"])


def _blocks(batches):
    """Neighbours on the curve as one row, with the box around them and their sum."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            data = b"".join(part.column(3).to_pylist())
            rows = np.frombuffer(data, "<i4").reshape(part.num_rows, -1).astype(np.int64)
            ends = pa.array([0, part.num_rows], pa.int32())
            yield pa.record_batch(
                [pa.ListArray.from_arrays(ends, part.column(0)), pa.ListArray.from_arrays(ends, part.column(1)),
                 *(pa.array([one], pa.binary()) for one in (
                     data, rows.min(axis=0).tobytes(), rows.max(axis=0).tobytes(), rows.sum(axis=0).tobytes()))],
                names=["ids", "labels", "vectors", "low", "high", "total"])


def short_list(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Indexes of the entries that may be nearest to some point of the box."""
    below, above = low - book, book - high
    near = np.maximum(np.maximum(below, above), 0)
    far = np.maximum(np.abs(below), np.abs(above))
    return np.flatnonzero((near * near).sum(axis=1) <= (far * far).sum(axis=1).min())


def nearest_entries(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest entry (the first of equals) and the squared distance."""
    size = max(np.abs(rows).max(initial=0), np.abs(book).max(initial=0))
    # Doubles hold whole numbers below 2 ** 53 exactly, and multiply far faster than 64-bit integers.
    kind = np.float64 if 4 * max(1, rows.shape[1]) * int(size) ** 2 < 1 << 53 else np.int64
    a, b = rows.astype(kind), book.astype(kind)
    apart = (b * b).sum(axis=1) - 2 * (a @ b.T)
    best = apart.argmin(axis=1)
    return best, (apart[np.arange(len(a)), best] + (a * a).sum(axis=1)).astype(np.int64)


def _stored(batches, books: list[np.ndarray]):
    """Each block's row, its vectors and, for each part, its columns and its short list."""
    ends = np.cumsum([0, *(book.shape[1] for book in books)])
    for batch in batches:
        for k in range(batch.num_rows):
            data, low, high, total = (np.frombuffer(batch[name][k].as_py(), kind) for name, kind in (
                ("vectors", "<i4"), ("low", np.int64), ("high", np.int64), ("total", np.int64)))
            parts = [(slice(a, b), short_list(low[a:b], high[a:b], book)) for a, b, book in zip(ends, ends[1:], books)]
            yield batch, k, data.reshape(-1, ends[-1]).astype(np.int64), total, parts


def _sums(batches, books: list[np.ndarray]):
    """For each part and entry, how many vectors are nearest to it, and their sum."""
    count = [np.zeros(len(book), np.int64) for book in books]
    total = [np.zeros(book.shape, np.int64) for book in books]
    for _, _, rows, stored, parts in _stored(batches, books):
        for p, (own, near) in enumerate(parts):
            if len(near) == 1:
                count[p][near[0]] += len(rows)
                total[p][near[0]] += stored[own]
            else:
                entry = near[nearest_entries(rows[:, own], books[p][near])[0]]
                count[p] += np.bincount(entry, minlength=len(books[p]))
                np.add.at(total[p], entry, rows[:, own])
    for p, book in enumerate(books):
        used = np.flatnonzero(count[p])
        yield pa.record_batch([pa.array(np.full(len(used), p), pa.int32()), pa.array(used, pa.int32()),
                               pa.array(count[p][used]), pa.array(total[p][used].tolist(), pa.list_(pa.int64()))],
                              names=["part", "entry", "n", "total"])


def _codes(batches, books: list[np.ndarray]):
    digits = max(2, len(f"{max(map(len, books)) - 1:x}"))
    for batch, k, rows, _, parts in _stored(batches, books):
        found = []
        for p, (own, near) in enumerate(parts):
            entry, apart = nearest_entries(rows[:, own], books[p][near])
            found.append((near[entry].tolist(), apart))
        code = ["".join(f"{entry:0{digits}x}" for entry in entries) for entries in zip(*(entry for entry, _ in found))]
        yield pa.record_batch([batch["ids"][k].values, batch["labels"][k].values, pa.array(code, pa.string()),
                               pa.array(sum(apart for _, apart in found))], names=["id", "label", "code", "error"])


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """``id``, ``label``, ``code`` and ``error`` of every usable vector, and the codebooks, one for each part.

    A code has two hexadecimal digits for each part (more if there are over 256
    entries). The error is the squared distance between the vector and the
    entries, in units of ``1 / SCALE ** 2``. Codebooks start from the vectors
    with the smallest ids and move to the mean of their vectors ``rounds``
    times. Vectors that are null, empty, of another length than most, or hold
    null or non-finite components take no part; nor do those with a component
    of ``LIMIT`` or more in size, whose error 64 bits can't hold. Null and
    repeated ids keep their rows. Without usable vectors there are no codebooks.
    """
    spark = vectors.sparkSession
    label = vectors.schema[label_col].dataType.simpleString()
    key = vectors.schema[id_col].dataType.simpleString()
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    usable = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"), vector.alias("vector"))
    usable = usable.where(F.size("vector") > 0).where(F.forall("vector", lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False))))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], f"id {key}, label {label}, code string, error long"), []
    usable = usable.where(F.size("vector") == length["n"])
    first = usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    start = _whole_numbers(first.column(0).combine_chunks())
    ends = [length["n"] * p // parts for p in range(parts + 1)]
    books = [start[:, a:b] for a, b in zip(ends, ends[1:])]

    path = fresh_dir(spark, "vector-blocks")
    (usable.mapInArrow(partial(_placed, low=start.min(axis=0), high=start.max(axis=0)),
                       f"id {key}, label {label}, curve long, vector binary")
     .repartitionByRange(group_count(spark), "curve", "id").sortWithinPartitions("curve", "id")
     .mapInArrow(_blocks, f"ids array<{key}>, labels array<{label}>, vectors binary, low binary, high binary, total binary")
     .write.parquet(path))
    blocks = spark.read.parquet(path)
    for _ in range(rounds):
        sums = (blocks.select("vectors", "low", "high", "total")
                .mapInArrow(partial(_sums, books=books), "part int, entry int, n long, total array<long>")
                .groupBy("part", "entry")
                .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(max(
                    book.shape[1] for book in books))]).alias("total")).collect())
        books = [book.copy() for book in books]
        for row in sums:
            width = books[row["part"]].shape[1]
            books[row["part"]][row["entry"]] = [total // row["n"] for total in row["total"][:width]]
    return blocks.mapInArrow(partial(_codes, books=books), f"id {key}, label {label}, code string, error long"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable vector, the error of all vectors with its label, and a digest of the codebooks."""
    found, books = vector_codes(read_table(spark, data_dir, "embeddings"))
    path = fresh_dir(spark, "vector-codes")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    entries = ",".join(str(x) for book in books for entry in book.tolist() for x in entry)
    by_label = found.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (found.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error",
                    F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256")))
