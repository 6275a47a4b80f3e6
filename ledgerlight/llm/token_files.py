"""Token ids in compressed files, in document order.

The files form a Parquet folder, so Spark commits them whole on any shared
store. Each row is a shard of about a million ids: the documents in it, their
token counts, and the ids as patched frame-of-reference blocks. A block keeps
its smallest id and packs the differences at the width that a chosen
percentile of them needs; wider ones go to a list of exceptions. An index of
block starts lets a reader unpack any block alone.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.llm.packing import pack, unpack
from ledgerlight.llm.pretokens import default_tokenizer, library_ids
from ledgerlight.session import fresh_dir
from ledgerlight.sources.tables import read_table

BLOCK, SHARD = 256, 1 << 20
_SHARDS = ("part int, seq int, before long, n_ids long, docs binary, doc_ids binary, smallest binary, width binary, "
           "block_start binary, packed binary, exception_block binary, exception_at binary, exception binary")


def pack_blocks(ids: np.ndarray, percentile: float = 98) -> dict[str, bytes]:
    """Compress unsigned 32-bit integers; the parts are those that ``unpack_blocks`` takes."""
    rows = -(-len(ids) // BLOCK)
    table = np.full(rows * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    table[:len(ids)] = ids
    table = table.reshape(rows, BLOCK)
    smallest = table.min(axis=1, initial=2**32 - 1)
    table = table - smallest[:, None]
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    width = np.searchsorted(2 ** np.arange(32, dtype=np.uint64), np.partition(table, rank, axis=1)[:, rank], "right")
    block, at = np.nonzero(table >> np.minimum(width, 31)[:, None].astype(np.uint32) * (width < 32)[:, None])
    start = np.concatenate([[0], np.cumsum(width * (BLOCK // 8))])
    packed = np.zeros(start[-1], np.uint8)
    for bits in np.unique(width[width > 0]):
        own = np.flatnonzero(width == bits)
        single = np.unpackbits(table[own].astype("<u4").view(np.uint8).reshape(len(own), BLOCK, 4), axis=2,
                               bitorder="little")[:, :, :bits]
        packed[start[own][:, None] + np.arange(bits * BLOCK // 8)] = np.packbits(
            single.reshape(len(own), -1), axis=1, bitorder="little")
    return {"smallest": pack(smallest), "width": pack(width), "block_start": pack(start), "packed": packed.tobytes(),
            "exception_block": pack(block), "exception_at": pack(at), "exception": pack(table[block, at])}


def unpack_blocks(parts: dict[str, bytes], count: int) -> np.ndarray:
    """The first ``count`` integers given to ``pack_blocks``."""
    width, start = unpack(parts["width"]), unpack(parts["block_start"])
    packed = np.frombuffer(parts["packed"], np.uint8)
    table = np.zeros((len(width), BLOCK), np.uint32)
    for bits in np.unique(width[width > 0]):
        own = np.flatnonzero(width == bits)
        data = packed[start[own].astype(np.int64)[:, None] + np.arange(int(bits) * BLOCK // 8)]
        single = np.zeros((len(own), BLOCK, 32), np.uint8)
        single[:, :, :bits] = np.unpackbits(data, axis=1, bitorder="little").reshape(len(own), BLOCK, bits)
        table[own] = np.packbits(single, axis=2, bitorder="little").view("<u4")[:, :, 0]
    table[unpack(parts["exception_block"]), unpack(parts["exception_at"])] = unpack(parts["exception"])
    return (table + unpack(parts["smallest"]).astype(np.uint32)[:, None]).reshape(-1)[:count]


def _shards(batches, path: str, end_id: int):
    """A partition's documents, in their order, as shards."""
    tokenizer, part = library_ids(path), TaskContext.get().partitionId()
    docs, tokens, size, seq, before = [], [], 0, 0, 0
    end = np.array([end_id], "<u4").tobytes()

    def shard():
        ids = np.frombuffer(b"".join(tokens), "<u4")
        row = {"part": part, "seq": seq, "before": before, "n_ids": len(ids),
               "docs": pack([len(data) // 4 for data in tokens]), "doc_ids": np.array(docs, np.int64).tobytes(),
               } | pack_blocks(ids)
        return pa.RecordBatch.from_pylist([row], schema=pa.schema(
            [(name, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind])
             for name, kind in (field.split() for field in _SHARDS.split(", "))]))

    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            piece = batch.slice(start, 64)
            keys = piece.column(0).to_pylist()
            coded = tokenizer.texts([text or "" for text in piece.column(1).to_pylist()])
            for key, data in zip(keys, coded):
                docs.append(key)
                tokens.append(data + end)
                size += len(tokens[-1]) // 4
            if size >= SHARD:
                yield shard()
                docs, tokens, seq, before, size = [], [], seq + 1, before + size, 0
    if docs:
        yield shard()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write every text's ids, each text followed by ``end_id``, to ``path`` in ascending id order.

    A null text has only its end id. Rows without an id are left out; rows that
    share an id follow each other.
    """
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
     .where("id IS NOT NULL").repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(partial(_shards, path=tokenizer, end_id=end_id), _SHARDS)
     .write.parquet(path))


def _documents(batches):
    for batch in batches:
        for row in batch.to_pylist():
            lengths = unpack(row["docs"]).astype(np.int64)
            data = unpack_blocks(row, row["n_ids"]).astype("<u4").tobytes()
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids = [data[4 * a:4 * b] for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([pa.array(np.frombuffer(row["doc_ids"], np.int64)),
                                   pa.array(row["start"] + ends[:-1]), pa.array(ids, pa.binary())],
                                  names=["id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: ``id``, ``start`` (ids of all documents before it) and its ``ids``.

    Only one figure for each written partition is brought together to find the starts.
    """
    shards = spark.read.schema(_SHARDS).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")))
    return (shards.join(parts, "part").withColumn("start", F.col("part_start") + F.col("before"))
            .drop("part_start").mapInArrow(_documents, "id long, start long, ids binary"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the tokens of all documents, read the files back, and report each document's place and checksum."""
    path = fresh_dir(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer or default_tokenizer())
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
