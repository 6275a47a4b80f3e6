"""Token counts of documents without their ids.

Texts are cut into pre-tokens. Each block of documents sends every distinct
pre-token once, with the documents that hold it and how often, to the group
the pre-token belongs to. There it is tokenised once, and its number of pieces
weighs those frequencies; what is left to shuffle is a partial sum per document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.packing import blocks, deal, group_count, pack, pack_ids, unpack, unpack_ids
from ledgerlight.llm.pretokens import default_tokenizer, library_ids, units
from ledgerlight.sources.tables import read_table

_FREQUENCIES = "grp int, ids binary, n_bytes binary, tokens array<string>, held binary, doc binary, times binary"


def _frequencies(batches, groups: int):
    """One row for each group and block: its pre-tokens and their frequencies by document."""
    import xxhash

    for ids, texts in blocks(batches):
        cut = [units(text) for text in texts]
        tokens = list(dict.fromkeys(token for part in cut for token in part))
        code = dict(zip(tokens, range(len(tokens))))
        codes = np.fromiter((code[token] for part in cut for token in part), np.int64)
        doc = np.repeat(np.arange(len(ids)), [len(part) for part in cut])
        pairs, times = np.unique(codes * len(ids) + doc, return_counts=True)
        codes, doc = pairs // len(ids), pairs % len(ids)
        held = np.bincount(codes, minlength=len(tokens))
        group = np.fromiter((xxhash.xxh32_intdigest(token) for token in tokens), np.int64, len(tokens))
        # What much of a block holds may be held by much of the corpus: each block sends it elsewhere.
        group[held > max(16, len(ids) // 8)] += int(ids[0])
        group %= groups
        of = group[codes]
        order = np.argsort(of, kind="stable")
        ends = np.searchsorted(of[order], np.arange(groups + 1))
        by_group = np.argsort(group, kind="stable")
        token_ends = np.searchsorted(group[by_group], np.arange(groups + 1))
        rows = [(int(ids[0] % groups), ids.tobytes(), pack([len(text.encode()) for text in texts]), [], b"", b"", b"")]
        for g in range(groups):
            at, own = order[ends[g]:ends[g + 1]], by_group[token_ends[g]:token_ends[g + 1]]
            if at.size:
                here, local = np.unique(doc[at], return_inverse=True)
                rows.append((g, ids[here].tobytes(), b"", [tokens[t] for t in own],
                             pack(held[own]), pack(local), pack(times[at])))
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.binary(), pa.binary(), pa.binary()]
    names = ["grp", "ids", "n_bytes", "tokens", "held", "doc", "times"]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _weighed(batches, path: str, groups: int):
    """Partial sums per document, frequency times pieces, dealt by document."""
    known: dict[str, int] = {}
    tokenizer = library_ids(path)
    parts, size = [], 0
    for batch in batches:
        for row in range(batch.num_rows):
            ids, n_bytes, tokens, held, doc, times = (batch.column(c)[row].as_py() for c in range(1, 7))
            ids = np.frombuffer(ids, np.int64)
            sums = np.zeros((2, len(ids)), np.int64)
            if n_bytes:
                sums[0] = unpack(n_bytes)
            else:
                new = [token for token in tokens if token not in known]
                if len(known) + len(new) > 1_000_000:
                    known, new = {}, tokens
                known.update(zip(new, [len(ids) // 4 for ids in tokenizer.encode(new)]))
                pieces = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
                np.add.at(sums[1], unpack(doc), np.repeat(pieces, unpack(held)) * unpack(times).astype(np.int64))
            parts.append((ids, sums))
            size += len(ids)
            if size > 2_000_000:
                yield from _dealt(parts, groups)
                parts, size = [], 0
    if parts:
        yield from _dealt(parts, groups)


def _total(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    ids, own = np.unique(np.concatenate([ids for ids, _ in parts]), return_inverse=True)
    sums = np.zeros((2, len(ids)), np.int64)
    np.add.at(sums, (slice(None), own), np.concatenate([part for _, part in parts], axis=1))
    return ids, sums


def _dealt(parts: list[tuple[np.ndarray, np.ndarray]], groups: int):
    ids, sums = _total(parts)
    for group, at in deal(ids, groups):
        yield pa.record_batch([pa.array([group], pa.int32()), *(
            pa.array([data], pa.binary()) for data in (pack_ids(ids[at]), pack(sums[0, at]), pack(sums[1, at])))],
            names=["grp", "ids", "n_bytes", "n_tokens"])


def _summed(group: pa.Table) -> pa.Table:
    rows = zip(*(group[name].to_pylist() for name in ("ids", "n_bytes", "n_tokens")))
    ids, sums = _total([(unpack_ids(a), np.stack([unpack(b), unpack(c)]).astype(np.int64)) for a, b, c in rows])
    return pa.table({"id": ids, "n_bytes": sums[0], "n_tokens": sums[1]})


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every text: ``id``, ``n_bytes``, ``n_tokens``.

    Tokens are those of the tokenizer file's own library without added special
    tokens. A null text counts as empty. Rows without an id are left out; rows
    that share an id count as one document.
    """
    groups = group_count(docs.sparkSession)
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return (narrow.mapInArrow(partial(_frequencies, groups=groups), _FREQUENCIES)
            .repartition(groups, "grp")
            .mapInArrow(partial(_weighed, path=tokenizer, groups=groups), "grp int, ids binary, n_bytes binary, n_tokens binary")
            .groupBy("grp").applyInArrow(_summed, "id long, n_bytes long, n_tokens long"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    counts = token_counts(read_table(spark, data_dir, "documents"), tokenizer or default_tokenizer())
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                         (F.col("n_tokens") > limit).alias("over_limit"))
