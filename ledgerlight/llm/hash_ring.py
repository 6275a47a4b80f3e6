"""Even shards from a consistent-hash ring with bounded loads.

Every shard owns many places of a ring, and a row belongs to the first owned
place at or after the hash of its id. A shard takes no more rows than its share;
those beyond it go on clockwise to the next shard with room. How many rows go
where follows from the number of rows at each place of the ring, a table of
fixed size, so that no shard's rows ever meet in one task.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators.cumulative import cumulative_sum
from ledgerlight.session import fresh_dir
from ledgerlight.sources.tables import read_table

#: Places on the ring; rows are counted and numbered at each.
PLACES = 1 << 14


def ring_owners(shards: int, virtual: int) -> list[tuple[int, int]]:
    """The owned places of the ring in order, each with its shard.

    A further shard takes places only from the ring's free ones.
    """
    owner: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual):
            name = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            owner.setdefault(int.from_bytes(name) % PLACES, shard)
    return sorted(owner.items())


def ring_moves(held: Mapping[int, int], owners: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int]]:
    """``(place, first, shard, slot)``: rows of a place from number ``first`` on go to ``shard``, from ``slot`` on.

    All rows first ask the shard they belong to, then those left ask the next
    one clockwise, and so on. No row gives way to one that came from further off.
    """
    left, moves = list(room), []
    places = [place for place, _ in owners]
    waiting = [(place, 0, held[place], bisect_left(places, place)) for place in sorted(held)]
    while waiting:
        further = []
        for place, first, count, at in waiting:
            shard = owners[at % len(owners)][1]
            taken = min(count, left[shard])
            if taken:
                moves.append((place, first, shard, room[shard] - left[shard]))
                left[shard] -= taken
            if count > taken:
                further.append((place, first + taken, count - taken, at + 1))
        waiting = further
    return moves


def shard_rows(docs: DataFrame, shards: int, slack: float = 0.0, virtual: int = 64, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (from 0, without gaps) of every row.

    Without ``slack`` the shards' row counts differ by one at most. With it, a
    shard may hold that fraction more than the mean, and fewer rows move when
    shards are added. ``size`` is the text's length in UTF-8 and 16 bytes for the
    row; a null text has no bytes. Rows without an id and rows that share one
    start at the same place, and are spread from there like all others.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "ring-rows")
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    key = F.col(f"`{id_col}`")
    (docs.select(key.alias("id"), (F.octet_length(text) + F.lit(16).cast("long")).alias("size"),
                 F.crc32(text.cast("binary")).alias("text_crc32"),
                 F.pmod(F.xxhash64(key), F.lit(PLACES)).cast("int").alias("place"))
     .write.parquet(path))
    rows = spark.read.schema(
        f"id {docs.schema[id_col].dataType.simpleString()}, size long, text_crc32 long, place int").parquet(path)
    held = {row["place"]: row["count"] for row in rows.groupBy("place").count().collect()}
    total = sum(held.values())
    room = [max(total // shards + (shard < total % shards), int((1 + slack) * total / shards)) for shard in range(shards)]
    moves = [dict(zip(("place", "first", "shard", "slot"), move))
             for move in ring_moves(held, ring_owners(shards, virtual), room)]
    ranges = (spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(moves)), "array<struct<place int, first long, shard int, slot long>>")))
        .groupBy("place").agg(F.sort_array(F.collect_list(F.struct("first", "shard", "slot"))).alias("ranges")))
    numbered = cumulative_sum(rows, ["place"], ["id", "text_crc32", "size"], F.lit(1).cast("long"), "number")
    own = F.element_at(F.filter("ranges", lambda part: part["first"] <= F.col("number")), -1)
    # One row for each place of the ring at most.
    return (numbered.join(F.broadcast(ranges), "place").withColumn("own", own)
            .select("id", "size", "text_crc32", "own.shard", (F.col("own.slot") + F.col("number") - F.col("own.first")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with row counts that differ by one at most."""
    return shard_rows(read_table(spark, data_dir, "documents"), shards).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
