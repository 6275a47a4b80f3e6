"""Nearest neighbours by cosine through an inverted multi-index.

Both halves of the vectors have a codebook of their own, and every vector lies
in the cell of its two nearest centroids. A query visits cells by the sum of
its distances to both centroids, through a heap, until the cells hold the
wanted share of all vectors; their entries are ranked on the original vectors.
"""

from __future__ import annotations

import heapq
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.llm.packing import group_count
from ledgerlight.sources.tables import read_table

_CODED = "vec_id long, first int, second int, vector binary, is_query boolean"


def _matrix(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors as rows, and which rows of the column they are."""
    column = column.cast(pa.list_(pa.float64()))
    length = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    if size is None:
        size = int(np.bincount(length).argmax()) if len(length) else 0
    own = np.flatnonzero((length == size) & (length > 0))
    rows = pc.list_flatten(column.take(pa.array(own))).to_numpy(zero_copy_only=False).reshape(len(own), size)
    good = np.isfinite(rows).all(axis=1) & (rows != 0).any(axis=1)
    return rows[good], own[good]


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _distances(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (rows * rows).sum(axis=1)[:, None] - 2 * rows @ book.T + (book * book).sum(axis=1)


def _codebook(rows: np.ndarray, centroids: int, rounds: int = 12) -> np.ndarray:
    """k-means; an empty centroid stays where it was."""
    book = rows[np.linspace(0, len(rows) - 1, min(centroids, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        near = _distances(rows, book).argmin(axis=1)
        for k in np.unique(near):
            book[k] = rows[near == k].mean(axis=0)
    return book


def _coded(batches, books: tuple[np.ndarray, np.ndarray]):
    half, size = books[0].shape[1], books[0].shape[1] + books[1].shape[1]
    for batch in batches:
        rows, own = _matrix(batch.column(1), size)
        unit = _unit(rows) if len(rows) else rows
        at = pa.array(own)
        yield pa.record_batch(
            [batch.column(0).take(at), pa.array(_distances(unit[:, :half], books[0]).argmin(axis=1), pa.int32()),
             pa.array(_distances(unit[:, half:], books[1]).argmin(axis=1), pa.int32()),
             pa.array([row.tobytes() for row in rows], pa.binary()), batch.column(2).take(at)],
            names=["vec_id", "first", "second", "vector", "is_query"])


def visited_cells(one: np.ndarray, two: np.ndarray, held: np.ndarray, wanted: float) -> np.ndarray:
    """Cells (a table of booleans) by rising ``one[a] + two[b]`` until they hold ``wanted`` vectors."""
    a_order, b_order = np.argsort(one), np.argsort(two)
    seen, found = np.zeros(held.shape, bool), 0
    heap = [(one[a_order[0]] + two[b_order[0]], 0, 0)]
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        a, b = a_order[i], b_order[j]
        seen[a, b] = True
        found += held[a, b]
        if j + 1 < len(b_order):
            heapq.heappush(heap, (one[a] + two[b_order[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a_order):
            heapq.heappush(heap, (one[a_order[i + 1]] + two[b], i + 1, 0))
    return seen


def _visits(batches, books, held: np.ndarray, wanted: float, blocks: np.ndarray, starts: np.ndarray):
    """A query's row for each block of entries it visits, with the second centroids wanted there."""
    half = books[0].shape[1]
    for batch in batches:
        for key, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            unit = _unit(np.frombuffer(vector)[None])
            seen = visited_cells(_distances(unit[:, :half], books[0])[0], _distances(unit[:, half:], books[1])[0],
                                 held, wanted)
            rows = [(int(starts[a]) + block, True, key, vector, None, np.packbits(seen[a]).tobytes())
                    for a in np.flatnonzero((seen & (held > 0)).any(axis=1)) for block in range(blocks[a])]
            kinds = [pa.int32(), pa.bool_(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                  names=["block", "asks", "id", "vector", "second", "wanted"])


def _ranked(batches, k: int):
    """Each query's nearest ``k`` of every block it visits, ties to the smaller id.

    Rows come block by block, entries before queries, so that a task holds the
    entries of one block and a batch of its queries at a time.
    """
    at, parts, entries = None, [], None
    for batch in batches:
        block, asks = (batch[name].to_numpy(zero_copy_only=False) for name in ("block", "asks"))
        cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(block)]):
            if start == end:
                continue
            if block[start] != at:
                at, parts, entries = block[start], [], None
            part = batch.slice(start, end - start)
            if not asks[start]:
                parts.append(part)
            elif parts or entries:
                entries = entries or _entries(parts)
                parts = []
                yield _nearest_entries(part, *entries, k)


def _entries(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """Ids, second centroids, vectors and their lengths."""
    table = pa.Table.from_batches(parts)
    rows = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(len(table), -1)
    return table["id"].to_numpy(), table["second"].to_numpy(), rows, np.sqrt((rows * rows).sum(axis=1))


def _nearest_entries(queries: pa.RecordBatch, ids: np.ndarray, second: np.ndarray, rows: np.ndarray, norms: np.ndarray,
                     k: int) -> pa.RecordBatch:
    found = []
    for key, vector, wanted in zip(*(queries[name].to_pylist() for name in ("id", "vector", "wanted"))):
        query = np.frombuffer(vector)
        own = np.flatnonzero((np.unpackbits(np.frombuffer(wanted, np.uint8))[second] == 1) & (ids != key))
        score = (rows[own] @ query) / norms[own] / np.sqrt((query * query).sum())
        if len(own) > k:
            own = own[score >= np.partition(score, -k)[-k] - 1e-9]
        # Equal vectors get equal scores only if each row is summed alone.
        score = (rows[own] * query).sum(axis=1) / (norms[own] * np.sqrt((query * query).sum()))
        best = np.lexsort((ids[own], -score))[:k]
        found += zip([key] * len(best), ids[own][best].tolist(), score[best].tolist())
    columns = list(zip(*found)) or [(), (), ()]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                           names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            share: float = 0.6, centroids: int = 64, sample_rows: int = 20_000, block_rows: int = 20_000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` entries found nearest to each query.

    All rows are entries; those that meet ``is_query`` are queries too, and
    never find themselves. ``share`` of all vectors, and at least ``k`` others, are
    ranked for a query: 1 gives exact results, and the less the vectors cluster,
    the more it takes.
    Codebooks of ``centroids`` for each half are fitted on at most
    ``sample_rows`` vectors, picked by a hash of their ids. Rows without an id,
    and vectors that are null, zero, of another length than most, or hold null
    or non-finite components, take no part. Equal scores rank by smaller id.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"),
                             F.coalesce(is_query, F.lit(False)).alias("is_query")).where("vec_id IS NOT NULL")
    usable = vectors.where(F.size("embedding") > 1).where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    rows, _ = _matrix(sample.column(0).combine_chunks())
    if not len(rows):
        return empty
    half = rows.shape[1] // 2
    unit = _unit(rows)
    books = _codebook(unit[:, :half], centroids), _codebook(unit[:, half:], centroids)
    coded = vectors.mapInArrow(partial(_coded, books=books), _CODED)

    held = np.zeros((len(books[0]), len(books[1])), np.int64)
    for row in coded.groupBy("first", "second").count().collect():
        held[row["first"], row["second"]] = row["count"]
    # A first centroid's entries are dealt to blocks of bounded size, numbered from the centroid's first one.
    blocks = -(-held.sum(axis=1) // block_rows)
    starts = np.cumsum(blocks) - blocks
    of, start = (F.get(F.lit(values.tolist()), F.col("first")) for values in (np.maximum(blocks, 1), starts))
    entries = coded.select((start + F.pmod(F.xxhash64("vec_id"), of)).cast("int").alias("block"), F.lit(False).alias("asks"),
                           F.col("vec_id").alias("id"), "vector", "second", F.lit(None).cast("binary").alias("wanted"))
    # Small tables need more than the share: k others and the query itself.
    wanted = max(share * held.sum(), k + 1)
    groups = group_count(spark)
    queries = (coded.where("is_query").select("vec_id", "vector").repartition(groups, "vec_id")
               .mapInArrow(partial(_visits, books=books, held=held, wanted=wanted, blocks=blocks, starts=starts),
                           "block int, asks boolean, id long, vector binary, second int, wanted binary"))
    # Entries stay where they are, however many queries come to them.
    found = (entries.unionByName(queries).repartition(max(groups, int(blocks.sum())), "block")
             .sortWithinPartitions("block", "asks")
             .mapInArrow(partial(_ranked, k=k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, among all others."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
