"""Which tokens of two tokenizers stand for the same text, and how usual each link is.

A byte-level tokenizer (A) and a sentencepiece model (B) read every text. Where
tokens of both end, a group of tokens ends; tokens that share bytes are linked.
A link's count is the number of documents that hold it anywhere in the corpus.

Counting spills to the shared folder: each block of documents writes its
pair-document records as one sorted, compressed run for each radix of the A id.
The runs' pairs are merged through a heap, which gives each pair's count and,
since A ids come in order, each A id's highest one. Reading the records again
then adds those counts up for each document.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.merges import Vocabulary
from ledgerlight.llm.packing import group_count, pack, unpack
from ledgerlight.llm.pretokens import default_tokenizer, fast_encoder
from ledgerlight.session import fresh_dir
from ledgerlight.sources.tables import read_table

#: Text bytes and rows in a block, and the records that one task reads again at a time.
BLOCK_BYTES, BLOCK_ROWS, SLICE_RECORDS = 8 << 20, 1 << 15, 20_000_000
#: Neither tokenizer joins a space to the character before it, unless that is white space too.
_INNER = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")
_RUN = "radix int, block long, pairs binary, records binary, n_records long"


def units(text: str) -> list[str]:
    """A space and the text, cut where no token of either tokenizer can cross."""
    text = " " + text
    return _CUT.split(text) if _INNER.search(text) else [" " + word for word in text[1:].split(" ")]


def squeeze(*arrays: np.ndarray) -> bytes:
    """Unsigned arrays as one zstandard frame."""
    import zstandard

    parts = [pack(values) for values in arrays]
    return zstandard.compress(np.array([len(parts), *map(len, parts)], "<i8").tobytes() + b"".join(parts), 1)


def unsqueeze(data: bytes) -> list[np.ndarray]:
    import zstandard

    data = zstandard.decompress(data)
    count = int.from_bytes(data[:8], "little")
    ends = np.cumsum([8 * (count + 1), *np.frombuffer(data, "<i8", count, 8)])
    return [unpack(data[a:b]) for a, b in zip(ends, ends[1:])]


class Aligner:
    """Tokens of both tokenizers for texts that begin with a space, matched by the bytes they stand for."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor

        self.a = fast_encoder(path_a, special=False)
        data = Vocabulary(path_a).bytes
        self.a_size = np.zeros(max(data) + 1, np.int64)
        self.a_size[list(data)] = list(map(len, data.values()))
        self.b = SentencePieceProcessor(model_file=path_b)
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.b_size = np.array(list(map(len, self.b_bytes)))
        self.names = list(map(str, range(max(len(self.a_size), len(self.b_size)))))

    def tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None]:
        """Ids and byte ends by A and by B for each text; None if the tokens' bytes are not the text's."""
        texts = ["x" + text for text in texts]  # B then adds its space before the x
        found = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            a, data = self.a(text).astype(np.int64), text.encode()
            a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
            same = a_ends[-1] == len(data) and b" " + data == b"".join(map(self.b_bytes.__getitem__, b))
            own_a, own_b = a_ends > 1, b_ends > 2
            found.append((a[own_a], a_ends[own_a] - 1, np.array(b)[own_b], b_ends[own_b] - 2) if same else None)
        return found

    def links(self, distinct: list[str]):
        """For each unit its figures (A tokens, B tokens, groups, links; -1 without tokens) and its groups' text,
        and for each link its A and B id, in the order of the units."""
        figures, groups, linked = np.zeros((len(distinct), 4), np.int64), [], []
        for part, found in self._chunks(distinct):
            at = len(groups)
            if found is None:
                groups.append("")
                figures[at] = -1
                continue
            a, a_ends, b, b_ends = found
            ends = np.cumsum([len(unit.encode()) for unit in part])
            # Between two neighbouring ends of any tokens lies exactly one pair that overlaps.
            cuts = np.union1d(a_ends, b_ends)
            linked.append(np.stack([a[np.searchsorted(a_ends, cuts)], b[np.searchsorted(b_ends, cuts)]]))
            both = np.intersect1d(a_ends, b_ends, assume_unique=True)
            a_to, b_to = np.searchsorted(a_ends, both) + 1, np.searchsorted(b_ends, both) + 1
            until = [np.searchsorted(kind, ends, "right") for kind in (a_ends, b_ends, both, cuts)]
            figures[at:at + len(part)] = np.diff(np.stack(until, axis=1), axis=0, prepend=0)
            a_names, b_names = ([self.names[i] for i in ids.tolist()] for ids in (a, b))
            a_to, b_to = a_to.tolist(), b_to.tolist()
            texts = [",".join(a_names[i:j]) + "|" + ",".join(b_names[k:m])
                     for i, j, k, m in zip([0, *a_to], a_to, [0, *b_to], b_to)]
            groups += [";".join(texts[i:j]) for i, j in zip([0, *until[2].tolist()], until[2].tolist())]
        return figures, groups, np.concatenate(linked, axis=1) if linked else np.zeros((2, 0), np.int64)

    def _chunks(self, distinct: list[str]):
        """Units joined to texts of some length, since a call for each costs more than its tokens.

        A unit that ends in white space ends a text, as it does in its document.
        """
        parts, part, size = [], [], 0
        for unit in distinct:
            part.append(unit)
            size += len(unit)
            if size > 20_000 or unit[-1].isspace():
                parts.append(part)
                part, size = [], 0
        parts += [part] if part else []
        for start in range(0, len(parts), 64):
            some = parts[start:start + 64]
            for part, found in zip(some, self.tokens(["".join(part) for part in some])):
                if found is None and len(part) > 1:
                    yield from (([unit], own) for unit in part for own in self.tokens([unit]))
                else:
                    yield part, found


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def _blocks(batches):
    ids, texts, size = [], [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            ids.append(part.column(0))
            texts += [text or "" for text in part.column(1).to_pylist()]
            size = sum(map(len, texts[-part.num_rows:])) + size
            if size >= BLOCK_BYTES or len(texts) >= BLOCK_ROWS:
                yield pa.concat_arrays(ids), texts
                ids, texts, size = [], [], 0
    if texts:
        yield pa.concat_arrays(ids), texts


def _expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _spilled(batches, paths: tuple[str, str], radixes: int, id_type: pa.DataType):
    """A run of pairs and records for each radix and block; radix -1 holds the block's documents."""
    tool = aligner(*paths)
    for number, (ids, texts) in enumerate(_blocks(batches)):
        block = TaskContext.get().partitionId() << 32 | number
        cut = [units(text) if text else [] for text in texts]
        code = {unit: k for k, unit in enumerate(dict.fromkeys(unit for own in cut for unit in own))}
        figures, names, links = tool.links(list(code))
        codes = [list(map(code.__getitem__, own)) for own in cut]
        lossy = set(np.flatnonzero(figures[:, 0] < 0).tolist())
        if lossy:
            codes = [[] if lossy.intersection(own) else own for own in codes]
        digests = [hashlib.sha256(";".join([names[u] for u in own]).encode()).hexdigest() if own else "" for own in codes]
        flat = np.fromiter((u for own in codes for u in own), np.int64)
        doc = np.repeat(np.arange(len(texts)), list(map(len, codes)))
        totals = np.zeros((len(texts), 4), np.int64)
        np.add.at(totals, doc, figures[flat])
        yield _row(radix=-1, block=block, ids=ids, figures=totals.tobytes(), groups=digests, id_type=id_type)

        # Pairs by radix, A id and B id; records by pair and document.
        pairs, own = np.unique(links[0] << 32 | links[1], return_inverse=True)
        radix = (pairs >> 32) % radixes
        order = np.argsort(radix, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        n_links = np.maximum(figures[:, 3], 0)
        starts = np.cumsum(n_links) - n_links
        at = _expand(starts[flat], n_links[flat])
        records, times = np.unique(place[own[at]] * len(texts) + np.repeat(doc, n_links[flat]), return_counts=True)
        held = np.bincount(records // len(texts), minlength=len(pairs))
        pairs, doc = pairs[order], records % len(texts)
        pair_ends = np.searchsorted(radix[order], np.arange(radixes + 1))
        ends = np.concatenate([[0], np.cumsum(held)])[pair_ends]
        for r in np.flatnonzero(np.diff(ends)):
            # Pairs of lossy documents alone have no records.
            mine, some = slice(*pair_ends[r:r + 2]), slice(*ends[r:r + 2])
            kept = held[mine] > 0
            yield _row(radix=int(r), block=block, pairs=_packed_pairs(pairs[mine][kept], held[mine][kept]),
                       records=squeeze(doc[some], times[some]), n_records=int(ends[r + 1] - ends[r]), id_type=id_type)


def _row(id_type: pa.DataType, ids: pa.Array | None = None, **values) -> pa.RecordBatch:
    names = {"radix": pa.int32(), "block": pa.int64(), "pairs": pa.binary(), "records": pa.binary(),
             "n_records": pa.int64(), "ids": pa.list_(id_type), "figures": pa.binary(), "groups": pa.list_(pa.string())}
    listed = None if ids is None else pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
    return pa.record_batch([listed if name == "ids" and listed is not None else pa.array([values.get(name)], kind)
                            for name, kind in names.items()], names=list(names))


def _packed_pairs(pairs: np.ndarray, *more: np.ndarray) -> bytes:
    a = pairs >> 32
    return squeeze(np.diff(a, prepend=0), pairs & 0xFFFFFFFF, *more)


def _unpacked_pairs(data: bytes) -> list[np.ndarray]:
    a, b, *more = unsqueeze(data)
    return [np.cumsum(a.astype(np.int64)) << 32 | b.astype(np.int64), *more]


def _merged(group: pa.Table) -> pa.Table:
    """The sorted runs of a radix as one, each pair with the sum of its counts."""
    runs = [_unpacked_pairs(data)[:2] for data in group["pairs"].to_pylist()]
    merged = heapq.merge(*(zip(pairs.tolist(), held.tolist()) for pairs, held in runs))
    found = [(pair, sum(n for _, n in same)) for pair, same in groupby(merged, itemgetter(0))]
    pairs, counts = (np.array(column, np.int64) for column in zip(*found))
    firsts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(counts, firsts), np.diff(firsts, append=len(pairs)))
    return pa.table({"radix": group["radix"][:1], "pairs": pa.array(
        [_packed_pairs(pairs, counts, (counts == highest).astype(np.uint8))], pa.binary())})


def _contributions(runs: pa.Table, counted: pa.Table) -> pa.Table:
    """For each block, its documents' sums over the pairs of this radix."""
    rows = []
    if runs.num_rows and counted.num_rows:
        known, counts, best = _unpacked_pairs(counted["pairs"][0].as_py())
        for block, pairs, records in zip(*(runs[name].to_pylist() for name in ("block", "pairs", "records"))):
            pairs, held = _unpacked_pairs(pairs)
            doc, times = (values.astype(np.int64) for values in unsqueeze(records))
            at = np.repeat(np.searchsorted(known, pairs), held)
            sums = np.zeros((2, int(doc.max()) + 1), np.int64)
            np.add.at(sums[0], doc, times * best[at])
            np.add.at(sums[1], doc, times * counts[at].astype(np.int64))
            rows.append((block, pack(sums[0]), pack(sums[1])))
    block, n_best, count_sum = zip(*rows) if rows else ([], [], [])
    return pa.table({"block": pa.array(block, pa.int64()), "n_best": pa.array(n_best, pa.binary()),
                     "count_sum": pa.array(count_sum, pa.binary())})


def _summed(group: pa.Table) -> pa.Table:
    """A block's documents, each with the sums of all radixes."""
    whole = group["ids"].is_valid().to_pylist().index(True)
    ids = group["ids"][whole].values
    sums = np.zeros((2, len(ids)), np.int64)
    for k, name in enumerate(("n_best", "count_sum")):
        for data in group[name].drop_null().to_pylist():
            part = unpack(data)
            sums[k, :len(part)] += part.astype(np.int64)
    figures = np.frombuffer(group["figures"][whole].as_py(), np.int64).reshape(-1, 4)
    return pa.table([ids, *map(pa.array, figures.T.copy()), pa.array(sums[0]), pa.array(sums[1]),
                     group["groups"][whole].values],
                    names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def token_links(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Tokens, groups and links of every text, and how usual its links are in the whole corpus.

    Returns ``id``, the numbers of A tokens (``n_a``), B tokens (``n_b``), groups
    and links, ``n_best`` (links that no other of their A id exceeds in count),
    ``count_sum`` (the links' counts added up) and ``groups_sha256``, a digest of
    the groups' ids. Texts are read with a space before them and without special
    tokens, whose strings are plain text. Texts that are null or empty, or that a
    tokenizer doesn't give back byte for byte, have no tokens: their figures are 0
    and their digest is empty. Null and repeated ids keep their rows.
    """
    spark = docs.sparkSession
    radixes, path = group_count(spark), fresh_dir(spark, "token-links")
    key = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    id_type = spark.range(0).select(F.lit(None).cast(key).alias("id")).toArrow().schema.field("id").type
    schema = f"{_RUN}, ids array<{key}>, figures binary, groups array<string>"
    (narrow.mapInArrow(partial(_spilled, paths=(tokenizer_a, tokenizer_b), radixes=radixes, id_type=id_type), schema)
     .write.parquet(path))
    stored = spark.read.schema(schema).parquet(path)
    runs, blocks = stored.where("radix >= 0"), stored.where("radix < 0")

    # Merged in two steps, no task holds more runs than about the root of their number.
    fan = max(1, int(blocks.count() ** 0.5))
    counted = fresh_dir(spark, "token-link-counts")
    (runs.select("radix", "pairs", F.pmod(F.xxhash64("block"), F.lit(fan)).alias("step"))
     .groupBy("radix", "step").applyInArrow(_merged, "radix int, pairs binary")
     .groupBy("radix").applyInArrow(_merged, "radix int, pairs binary").write.parquet(counted))
    counts = spark.read.schema("radix int, pairs binary").parquet(counted)

    # A radix with many records is read in slices, each beside a copy of the radix's counts.
    slices = runs.groupBy("radix").agg(F.ceil(F.sum("n_records") / SLICE_RECORDS).cast("int").alias("slices"))
    sliced = (runs.join(slices, "radix").withColumn("slice", F.pmod(F.xxhash64("block"), F.col("slices")).cast("int"))
              .select("radix", "slice", "block", "pairs", "records"))
    copied = counts.join(slices, "radix").select(
        "radix", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "pairs")
    sums = (sliced.groupBy("radix", "slice").cogroup(copied.groupBy("radix", "slice"))
            .applyInArrow(_contributions, "block long, n_best binary, count_sum binary"))
    whole = blocks.select("block", "ids", "figures", "groups")
    return (whole.unionByName(sums, allowMissingColumns=True).groupBy("block")
            .applyInArrow(_summed, f"id {key}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                   "count_sum long, groups_sha256 string"))


def document_token_links(spark: SparkSession, data_dir: str, tokenizer_a: str | None = None,
                         tokenizer_b: str | None = None) -> DataFrame:
    """How every document's byte-level tokens line up with its sentencepiece tokens."""
    path_b = tokenizer_b or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = token_links(read_table(spark, data_dir, "documents"), tokenizer_a or default_tokenizer(), path_b)
    return found.withColumnRenamed("id", "doc_id")
