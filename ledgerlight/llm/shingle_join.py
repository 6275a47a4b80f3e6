"""Documents joined by the Jaccard similarity of their word shingles.

Overlaps are entries of a sparse product: the table of documents by shingles
times its transpose. Size bounds say which part of it is worth computing. Two
similar sets share one of their rarest shingles, so only documents that do,
directly or through others, are multiplied with each other, in tiles of bounded
size. Equal sets are multiplied once.

How rare a shingle is comes from counting all of them once. Most documents have
more shingles of their own than a linked one may have, and go no further; and
the rarest shared ones of the others are those of their near copies, not those of
a passage that unlike documents have in common.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.graphs import connected_components
from ledgerlight.llm.packing import blocks, deal, group_count, pack, unpack
from ledgerlight.llm.word_runs import LOWER, run_hashes, word_hashes
from ledgerlight.session import fresh_dir
from ledgerlight.sources.tables import read_table

#: Text bytes in a block; its shingles take many times as much memory.
BLOCK_BYTES = 8 << 20
#: Documents of a block from which on a shingle is sent once with their number, not once for each.
COMMON = 8
#: Documents on one side of a tile, and rows and shingles multiplied at a time.
TILE, ROWS, COLUMNS = 3000, 512, 2048
#: Size steps in a class; a step is the largest ratio between the sizes of linked sets.
STEPS = 2

_INCIDENCE = ("grp int, block long, held binary, hashes binary, common binary, times binary, "
              "ids binary, sizes binary, sets binary")
_REPEATED = ("block long, held binary, hashes binary, common binary, levels binary, ids binary, sizes binary, "
             "sets binary, own_held binary, own_hashes binary")
_PREFIXES = "grp int, ids binary, sizes binary, sets binary, hashes binary, doc binary, a binary, b binary"


def shingle_set(text: str, length: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of words; a shorter text is one run."""
    words = word_hashes(text.encode().translate(LOWER).split())
    return np.unique(run_hashes(words, min(length, max(1, len(words)))))


def size_classes(size: int, percent: int) -> list[int]:
    """Classes of sizes that a set is in; linked sets share one.

    That is its own class and, for a set within a step of the border, the one below.
    """
    step = math.log(size + 0.5) / math.log(100 / percent) if percent < 100 else size
    own = int(step // STEPS)
    return [own, own - 1] if step - own * STEPS < 1 + 1e-6 else [own]


def _stars(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a document and the smallest one that shares a hash with it; where each hash first is."""
    order = np.lexsort((doc, hashes))
    hashes, doc = hashes[order], doc[order]
    first = np.concatenate([[True], hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    least = doc[first][np.cumsum(first) - 1] if len(hashes) else doc
    pairs = np.unique(np.stack([doc, least])[:, doc != least], axis=1)
    return pairs[0], pairs[1], order[first]


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    names = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(names, columns)})


def _incidence(batches, length: int, groups: int):
    """For each block and group, its documents' shingles; one more row has the documents and the common shingles."""
    for number, (ids, texts) in enumerate(blocks(batches, BLOCK_BYTES)):
        # In a function of its own, so that nothing of a block is left when the next one is read.
        yield from _block_rows(TaskContext.get().partitionId() << 32 | number, ids, texts, length, groups).to_batches()


def _block_rows(block: int, ids: np.ndarray, texts: list[str], length: int, groups: int) -> pa.Table:
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [shingle_set(texts[k], length) for k in order]
    sizes, digests = list(map(len, sets)), [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
    first = {digest: k for k, digest in reversed(list(enumerate(digests)))}
    sent = [k for k, digest in enumerate(digests) if first[digest] == k]
    hashes = np.concatenate([np.zeros(0, np.uint64), *(sets[k] for k in sent)])
    doc = np.repeat(np.array(sent, np.int32), [sizes[k] for k in sent])
    del sets

    # A value that is also so many places further on is there more often than that.
    ascending = np.sort(hashes)
    common = np.unique(ascending[COMMON:][ascending[COMMON:] == ascending[:-COMMON]])
    times = np.searchsorted(ascending, common, "right") - np.searchsorted(ascending, common)
    del ascending
    some = np.zeros(len(hashes), bool)
    if len(common):
        some = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes

    def held(at: np.ndarray) -> bytes:
        return pack(np.bincount(doc[at], minlength=len(ids)))

    rows = [(block % groups, block, held(some), _narrow(hashes[some]), None, None,
             ids.tobytes(), pack(sizes), b"".join(digests))]
    group, common_group = (((values >> np.uint64(20)) % np.uint64(groups)).astype(np.int32) for values in (hashes, common))
    group[some] = groups
    order = np.argsort(group, kind="stable").astype(np.int32)
    ends = np.concatenate([[0], np.cumsum(np.bincount(group, minlength=groups + 1))])
    for g in range(groups):
        at, shared = order[ends[g]:ends[g + 1]], common_group == g
        rows.append((g, block, held(at), _narrow(hashes[at]), _narrow(common[shared]), pack(times[shared]), None, None, None))
    return _table(_INCIDENCE, rows)


def _frequencies(group: pa.Table) -> pa.Table:
    """The shingles that several documents have, by block and document, with a byte that grows with their number."""
    whole = group.to_pylist()
    rows = [row for row in whole if row["ids"] is None]
    hashes = [_wide(row[name]) for row in rows for name in ("hashes", "common")]
    weights = [w for row, own in zip(rows, hashes[::2]) for w in (np.ones(len(own), np.int64), unpack(row["times"]))]
    _, code = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_inverse=True)
    count = np.zeros(code.max(initial=-1) + 1, np.int64)
    np.add.at(count, code, np.concatenate([np.zeros(0, np.int64), *weights]))
    level = np.where(count < 128, count, 128 + np.log2(np.maximum(count, 1))).astype(np.uint8)[code]
    levels = np.split(level, np.cumsum(list(map(len, hashes)))[:-1]) if rows else []
    found = [(row["block"], None, None, None, None, row["ids"], row["sizes"], row["sets"], row["held"], row["hashes"])
             for row in whole if row["ids"] is not None]
    for k, row in enumerate(rows):
        own, held = levels[2 * k] > 1, unpack(row["held"])
        doc = np.repeat(np.arange(len(held)), held)[own]
        found.append((row["block"], pack(np.bincount(doc, minlength=len(held))),
                      _narrow(hashes[2 * k][own]) + levels[2 * k][own].tobytes(), row["common"], levels[2 * k + 1].tobytes(), None, None, None, None, None))
    return _table(_REPEATED, found)


def _prefixes(group: pa.Table, percent: int, groups: int) -> pa.Table:
    """For each block: its documents, links inside it, and the rarest shared shingles by group.

    Only documents that share enough of their shingles with others have any.
    """
    rows = group.to_pylist()
    whole = next(row for row in rows if row["ids"] is not None)
    ids, sizes = np.frombuffer(whole["ids"], np.int64), unpack(whole["sizes"]).astype(np.int64)
    replies = [row for row in rows if row["ids"] is None]
    hashes, levels, doc = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)]
    for row in replies:
        held = unpack(row["held"])
        size = int(held.sum(dtype=np.int64))
        hashes.append(_wide(row["hashes"][:6 * size]))
        levels.append(np.frombuffer(row["hashes"], np.uint8, size, 6 * size))
        doc.append(np.repeat(np.arange(len(held)), held))
    common = np.concatenate([np.zeros(0, np.uint64), *(_wide(row["common"]) for row in replies)])
    common_levels = np.frombuffer(b"".join(row["levels"] for row in replies), np.uint8)
    order, own, held = np.argsort(common), _wide(whole["own_hashes"]), unpack(whole["own_held"])
    hashes.append(own)
    levels.append(common_levels[order][np.searchsorted(common[order], own)])
    doc.append(np.repeat(np.arange(len(held)), held))
    hashes, levels, doc = map(np.concatenate, (hashes, levels, doc))

    # A set that is similar enough shares all but so many of its shingles, and one of its rarest so many and one.
    shared = np.bincount(doc, minlength=len(ids))
    wanted = sizes + percent * sizes // -100 + 1 - (sizes - shared)
    order = np.lexsort((levels.astype(np.uint64) << np.uint64(56) | hashes >> np.uint64(8), doc))
    hashes, doc = hashes[order], doc[order]
    kept = np.arange(len(doc)) - (np.cumsum(shared) - shared)[doc] < wanted[doc]
    hashes, doc = hashes[kept], doc[kept]
    # Under size classes, so that only sets of similar size meet.
    classes = {size: size_classes(size, percent) for size in np.unique(sizes[doc]).tolist()}
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for which in (0, 1):
        scale = np.array([classes[size][which] if len(classes[size]) > which else -9 for size in sizes[doc].tolist()], np.int64)
        at = scale > -9
        parts.append((hashes[at] ^ scale[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), doc[at]))
    hashes, doc = (np.concatenate(column) for column in zip(*parts))
    a, b, own = _stars(hashes, doc)
    hashes, doc = hashes[own], doc[own]
    found = [(-1, whole["ids"], whole["sizes"], whole["sets"], b"", b"", ids[a].tobytes(), ids[b].tobytes())]
    group = (hashes >> np.uint64(20)) % np.uint64(groups)
    for g in np.unique(group):
        at = group == g
        here, local = np.unique(doc[at], return_inverse=True)
        found.append((int(g), ids[here].tobytes(), b"", b"", hashes[at].tobytes(), pack(local), b"", b""))
    return _table(_PREFIXES, found)


def _documents(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ids, sets = np.frombuffer(row["ids"], np.int64), row["sets"]
            yield pa.record_batch([pa.array(ids), pa.array(unpack(row["sizes"]).astype(np.int64)),
                                   pa.array([sets[k:k + 16] for k in range(0, len(sets), 16)], pa.binary())],
                                  names=["id", "size", "set"])


def _near(batches):
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.record_batch([pa.array(np.frombuffer(row[c], np.int64)) for c in "ab"], names=["a", "b"])


def _shared(group: pa.Table, groups: int) -> pa.Table:
    """Links between documents that share a rare shingle, dealt by document."""
    ids = [np.frombuffer(i, np.int64)[unpack(d)] for i, d in zip(group["ids"].to_pylist(), group["doc"].to_pylist())]
    a, b, _ = _stars(np.frombuffer(b"".join(group["hashes"].to_pylist()), np.uint64), np.concatenate(ids))
    rows = [(number, a[at].tobytes(), b[at].tobytes()) for number, at in deal(a, groups)]
    columns = list(zip(*rows)) or [()] * 3
    return pa.table({name: pa.array(column, pa.binary() if k else pa.int32())
                     for k, (name, column) in enumerate(zip(("grp", "a", "b"), columns))})


def _distinct(group: pa.Table) -> pa.Table:
    """Each link once, whatever number of shingles made it."""
    pairs = np.stack([np.frombuffer(b"".join(group[name].to_pylist()), np.int64) for name in "ab"])
    a, b = np.unique(pairs, axis=1)
    return pa.table({"a": a, "b": b})


def _narrow(hashes: np.ndarray) -> bytes:
    """The upper 48 bits of each hash: enough to tell the shingles of two documents apart."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _wide(data: bytes) -> np.ndarray:
    table = np.zeros((len(data) // 6, 8), np.uint8)
    table[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return table.view("<u8")[:, 0]


def _sets(batches, length: int):
    for batch in batches:
        sets = [_narrow(shingle_set(text, length)) for text in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column("id"), pa.array(sets, pa.binary()), batch.column("places")],
                              names=["id", "shingles", "places"])


def similar_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one of those it is linked with, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    _, code, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = held > 1
    column = np.cumsum(shared) - 1
    own = shared[code]
    row, code = row[own], column[code[own]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    width = int(shared.sum())
    for start in range(0, width, COLUMNS):
        a, b = np.searchsorted(code, [start, start + COLUMNS])
        table = np.zeros((len(sets), min(COLUMNS, width - start)), np.float32)
        table[row[a:b], code[a:b] - start] = 1
        used = np.unique(row[a:b])
        part = table[used]
        for first in range(0, len(used), ROWS):
            overlap[np.ix_(used[first:first + ROWS], used)] += part[first:first + ROWS] @ part.T
    label = np.full(len(sets), -1)
    for k in range(len(sets)):
        if label[k] < 0:
            label[k], queue = k, [k]
            while queue:
                at = queue.pop()
                linked = 100 * overlap[at].astype(np.int64) >= percent * (sizes[at] + sizes - overlap[at].astype(np.int64))
                new = np.flatnonzero(linked & (label < 0))
                label[new] = k
                queue += new.tolist()
    return label


def _linked(group: pa.Table, percent: int) -> pa.Table:
    ids = group["id"].to_numpy()
    order = np.argsort(ids)
    sets = group["shingles"].to_pylist()
    label = similar_rows([_wide(sets[k]) for k in order], percent)
    ids = ids[order]
    own = label != np.arange(len(ids))
    return pa.table({"a": ids[own], "b": ids[label[own]]})


def shingle_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5,
                       percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id``, the smallest id linked to it directly or through others.

    Words are what white space separates, with A-Z in lower case. Two documents
    are linked if ``percent`` of the shingles that either has are in both. Null
    and wordless texts have no shingles and no links. Rows without an id are
    left out, and rows that share one are linked and keep their own sizes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    path, groups = fresh_dir(spark, "shingles"), group_count(spark)
    (docs.mapInArrow(partial(_incidence, length=length, groups=groups), _INCIDENCE)
     .groupBy("grp").applyInArrow(_frequencies, _REPEATED)
     .groupBy("block").applyInArrow(lambda block: _prefixes(block, percent, groups), _PREFIXES).write.parquet(path))
    staged = spark.read.schema(_PREFIXES).parquet(path)
    known = staged.where("grp = -1").select("ids", "sizes", "sets").mapInArrow(_documents, "id long, size long, set binary")
    near = (staged.where("grp = -1").select("a", "b").mapInArrow(_near, "a long, b long")
            .unionByName(staged.where("grp >= 0").select("grp", "ids", "hashes", "doc").groupBy("grp")
                         .applyInArrow(lambda group: _shared(group, groups), "grp int, a binary, b binary")
                         .groupBy("grp").applyInArrow(_distinct, "a long, b long")))
    candidates = connected_components(near)

    # One document stands for all with its set of shingles.
    first = known.where("size > 0").groupBy("set").agg(F.min("id").alias("first"), F.max("size").alias("size"))
    copies = known.select("id", "set").join(first, "set").select(F.col("id").alias("a"), F.col("first").alias("b")).where("a <> b")
    # The same classes as in size_classes.
    step = F.log(F.col("size") + 0.5) / math.log(100 / percent) if percent < 100 else F.col("size").cast("double")
    own = F.floor(step / STEPS)
    scales = F.when(step - own * STEPS < 1 + 1e-6, F.array(own, own - 1)).otherwise(F.array(own))
    rows = (candidates.join(first.select(F.col("first").alias("id"), scales.alias("scales")), "id")
            .select("id", "component", F.explode("scales").alias("scale")))
    parts = rows.groupBy("component", "scale").agg(F.count("*").alias("n"), F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    rows = (rows.join(parts.where("n > 1"), ["component", "scale"])
            .groupBy("id").agg(F.collect_list(F.struct("component", "scale", "parts")).alias("places")))
    sets = (docs.where("text IS NOT NULL").join(rows, "id").select("id", "text", "places")
            .mapInArrow(partial(_sets, length=length),
                        "id long, shingles binary, places array<struct<component: long, scale: long, parts: int>>"))
    # Tile (i, j) multiplies part i of a class with part j, so a document is in as many tiles as there are parts.
    tiled = (sets.select("id", "shingles", F.explode("places").alias("at")).select("id", "shingles", "at.*")
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    links = (tiled.groupBy("component", "scale", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .applyInArrow(lambda tile: _linked(tile, percent), "a long, b long"))
    components = connected_components(links.unionByName(copies))
    return (known.join(components, "id", "left")
            .select("id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return shingle_components(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
