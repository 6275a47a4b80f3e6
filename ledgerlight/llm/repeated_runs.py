"""Long runs of words that an earlier document has too.

Every word starts a suffix. Suffixes are dealt to groups by their first word,
or by a longer prefix where many start alike, so that each group's tree fits in
memory. As only repeats of a fixed length matter, trees end at that depth:
sorted, equal hashes of that many words are one node, and the documents below a
node repeat its words.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.packing import blocks, deal, group_count, pack, pack_ids, summed_table, unpack, unpack_ids
from ledgerlight.llm.word_runs import run_hashes, word_hashes
from ledgerlight.sources.tables import read_table

#: Lengths of prefixes that are tried before the whole run, and slots for counting each.
PREFIXES, SLOTS = (1, 3), 1 << 16
#: Text bytes in a block; a task needs about twenty times as much.
BLOCK_BYTES = 10 << 20
#: Suffixes that a group has on average at most; a task holds one group at a time.
GROUP_SUFFIXES = 2_000_000
_SUFFIXES = "grp int, done boolean, base long, ids binary, counts binary, codes binary"


def _codes(words: np.ndarray, length: int) -> np.ndarray:
    """56 bits for each run; its group adds some from the prefix."""
    return run_hashes(words, length) >> np.uint64(8)


def _prefix_slots(words: np.ndarray, length: int) -> list[np.ndarray]:
    count = max(0, len(words) - length + 1)
    return [run_hashes(words, size)[:count] % np.uint64(SLOTS) for size in PREFIXES]


def _counts(batches, length: int) -> np.ndarray:
    table = np.zeros(len(PREFIXES) * SLOTS, np.int64)
    for _, texts in blocks(batches, 4 << 20):
        found = [_prefix_slots(word_hashes(text.encode().split()), length) for text in texts]
        for k, slots in enumerate(zip(*found)):
            table[k * SLOTS:(k + 1) * SLOTS] += np.bincount(np.concatenate(slots).astype(np.int64), minlength=SLOTS)
    return table


def _narrow(codes: np.ndarray) -> bytes:
    return codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def _wide(data: bytes) -> np.ndarray:
    table = np.zeros((len(data) // 7, 8), np.uint8)
    table[:, :7] = np.frombuffer(data, np.uint8).reshape(-1, 7)
    return table.view("<u8")[:, 0]


def _row(group: int, done: bool, ids: np.ndarray, doc: np.ndarray, codes: np.ndarray) -> tuple:
    """Codes that are sorted by document, with the documents and how many each has."""
    here, counts = np.unique(doc, return_counts=True)
    return group, done, int(ids[0]), pack((ids[here] - ids[0]).astype(np.uint64)), pack(counts), _narrow(codes)


def _suffixes(batches, length: int, groups: int, split: list[np.ndarray]):
    """A block's distinct suffixes by group, and repeats that show within the block."""
    for ids, texts in blocks(batches, BLOCK_BYTES):
        order = np.argsort(ids, kind="stable")
        ids, words = ids[order], [word_hashes(texts[k].encode().split()) for k in order]
        codes = [_codes(own, length) for own in words]
        doc = np.repeat(np.arange(len(ids)), [len(own) for own in codes])
        slots = [np.concatenate(own) for own in zip(*[_prefix_slots(own, length) for own in words])]
        codes = np.concatenate(codes)
        if not len(codes):
            continue
        group = codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        for level, many in reversed(list(enumerate(split))):
            group = np.where(many[slots[level]], group, slots[level] * np.uint64(2654435761) + np.uint64(level))
        group = (group % np.uint64(groups)).astype(np.int64)
        # The first document with a suffix speaks for the block.
        _, first, code = np.unique(codes, return_index=True, return_inverse=True)
        rows, later = [], np.flatnonzero(ids[doc] != ids[doc[first]][code])
        if len(later):
            rows.append(_row(int(ids[0] % groups), True, ids, doc[later], codes[later]))
        first = np.sort(first)
        first = first[np.argsort(group[first], kind="stable")]
        ends = np.searchsorted(group[first], np.arange(groups + 1))
        rows += [_row(g, False, ids, doc[first[a:b]], codes[first[a:b]])
                 for g, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
        kinds = [pa.int32(), pa.bool_(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                              names=[field.split()[0] for field in _SUFFIXES.split(", ")])


def _repeats(group: pa.Table, groups: int) -> pa.Table:
    """The codes of each document that an earlier one has, dealt by document."""
    ids, codes, done = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    for row in group.select(["done", "base", "ids", "counts", "codes"]).to_pylist():
        ids.append(np.repeat(unpack(row["ids"]).astype(np.int64) + row["base"], unpack(row["counts"])))
        codes.append(_wide(row["codes"]))
        done.append(np.full(len(codes[-1]), row["done"]))
    ids, codes, done = map(np.concatenate, (ids, codes, done))
    asked = np.flatnonzero(~done)
    order = asked[np.lexsort((ids[asked], codes[asked]))]
    node = codes[order]
    start = np.concatenate([[True], node[1:] != node[:-1]])[:len(node)]
    least = ids[order][start][np.cumsum(start) - 1] if len(node) else ids[order]
    found = np.concatenate([order[ids[order] != least], np.flatnonzero(done)])
    ids, codes = ids[found], codes[found]
    rows = []
    for number, at in deal(ids, groups):
        own, counts = np.unique(ids[at], return_counts=True)
        rows.append((number, pack_ids(own), pack(counts), _narrow(codes[at])))
    columns = list(zip(*rows)) or [()] * 4
    return pa.table({name: pa.array(column, pa.binary() if k else pa.int32())
                     for k, (name, column) in enumerate(zip(("grp", "ids", "counts", "codes"), columns))})


def _gathered(group: pa.Table) -> pa.Table:
    """One row for each document, with its repeated codes."""
    rows = list(zip(*(group[name].to_pylist() for name in ("ids", "counts", "codes"))))
    ids = np.concatenate([np.repeat(unpack_ids(own), unpack(counts)) for own, counts, _ in rows])
    order = np.argsort(ids, kind="stable")
    codes = np.concatenate([_wide(data) for *_, data in rows])[order]
    owners, at = np.unique(ids[order], return_index=True)
    return pa.table({"id": owners, "codes": pa.array([_narrow(own) for own in np.split(codes, at[1:])], pa.binary())})


def _kept(batches, length: int):
    for batch in batches:
        rows = []
        for text, repeats in zip(batch.column("text").to_pylist(), batch.column("codes").to_pylist()):
            words = (text or "").encode().split()
            removed = np.zeros(len(words), bool)
            if repeats:
                starts = np.isin(_codes(word_hashes(words), length), _wide(repeats))
                edges = np.zeros(len(words) + 1, np.int64)
                edges[:len(starts)] += starts
                edges[length:length + len(starts)] -= starts
                removed = np.cumsum(edges)[:-1] > 0
            kept = [word for word, gone in zip(words, removed.tolist()) if not gone]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.record_batch([batch.column("id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                               pa.array(columns[2], pa.string())], names=["id", "n_words", "n_removed", "kept"])


def drop_repeated_runs(docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single spaces.

    Words are what white space separates, unchanged. A word goes if it lies in
    a run of ``length`` words that is also in a document with a smaller id,
    whatever is removed there. Null texts have no words. Rows without an id are
    left out; rows that share an id do not remove each other's words.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.where("id IS NOT NULL")
    counts = summed_table(docs, partial(_counts, length=length), len(PREFIXES) * SLOTS)
    groups = max(group_count(docs.sparkSession), -(-int(counts.sum()) // len(PREFIXES) // GROUP_SUFFIXES))
    # A prefix that starts more suffixes than this is too short to be a group's key.
    most = counts.sum() / len(PREFIXES) / groups / 8
    split = [part > most for part in np.split(counts, len(PREFIXES))]
    repeats = (docs.mapInArrow(partial(_suffixes, length=length, groups=groups, split=split), _SUFFIXES)
               .repartition(groups, "grp").groupBy("grp").applyInArrow(lambda group: _repeats(group, groups),
                                            "grp int, ids binary, counts binary, codes binary")
               .groupBy("grp").applyInArrow(_gathered, "id long, codes binary"))
    return docs.join(repeats, "id", "left").select("id", "text", "codes").mapInArrow(
        partial(_kept, length=length), "id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    kept = drop_repeated_runs(read_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
