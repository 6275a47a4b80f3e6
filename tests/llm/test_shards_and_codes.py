"""Hash-ring shards and vector codes against plain computations, on small rows that the test makes up."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from ledgerlight.llm.hash_ring import document_shards, ring_moves, ring_owners, shard_rows
from ledgerlight.llm.vector_codes import embedding_codes, hilbert_keys, nearest_entries, short_list

TEXTS = [None, "", "é世", "same", "same", "x" * 300_000]


def test_shards_of_documents(spark, tmp_path):
    rows = [(i * 7 - 50, TEXTS[i % 6] if i < 60 else f"text {i}", "clash", 1) for i in range(1003)]
    spark.createDataFrame(rows, "doc_id long, text string, place string, slot int").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet"))
    got = document_shards(spark, str(tmp_path)).collect()
    sizes = {i: (len((text or "").encode()) + 16, zlib.crc32((text or "").encode())) for i, text, *_ in rows}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in got} == sizes and len(got) == len(rows)
    held = Counter(r.shard for r in got)
    assert set(held) == set(range(40)) and max(held.values()) - min(held.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, k) for s, n in held.items() for k in range(n)}
    assert {(r.law, r.grown_shard) for r in got} == {("rows", None)}
    again = document_shards(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in got}


def test_shards_of_null_and_repeated_ids(spark):
    rows = [(None, "a")] * 40 + [(5, "b")] * 50 + [(k, "c") for k in range(10)]
    got = shard_rows(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    assert sorted(Counter(r.shard for r in got).values()) == [33, 33, 34]
    assert len({(r.shard, r.slot) for r in got}) == 100
    assert Counter(r.id for r in got) == Counter(i for i, _ in rows)
    assert shard_rows(spark.createDataFrame([], "doc_id long, text string"), 3).count() == 0


@pytest.mark.parametrize("slack, most", [(0.0, 0.25), (0.25, 0.06)])
def test_a_further_shard_moves_few_rows(slack, most):
    rng = np.random.default_rng(1)
    held = dict(Counter(rng.integers(0, 1 << 14, 100_000).tolist()))

    def shard_of(shards):
        room = [int((1 + slack) * 100_000 / shards) + 1] * shards
        found = {}
        for place, first, shard, _ in sorted(ring_moves(held, ring_owners(shards, 64), room)):
            for number in range(first, held[place]):
                found[place, number] = shard
        assert max(Counter(found.values()).values()) <= room[0]
        return found
    before, after = shard_of(40), shard_of(41)
    assert len(before) == 100_000
    assert sum(before[row] != after[row] for row in before) < most * 100_000


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for axes, bits in ((2, 4), (3, 3), (5, 1)):
        points = np.array(list(product(range(2 ** bits), repeat=axes)))
        keys = hilbert_keys(points, bits)
        assert sorted(keys) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_short_lists_hold_every_nearest_entry():
    rng = np.random.default_rng(2)
    for _ in range(200):
        rows, book = rng.integers(-9, 9, (20, 3)), rng.integers(-20, 20, (12, 3))
        near = short_list(rows.min(axis=0), rows.max(axis=0), book)
        apart = ((rows[:, None] - book) ** 2).sum(axis=2)
        entry, error = nearest_entries(rows, book[near])
        assert near[entry].tolist() == apart.argmin(axis=1).tolist() and error.tolist() == apart.min(axis=1).tolist()


def plain_codes(rows, entries=256, rounds=4):
    """Codes and errors by the definition, with Python's own integers."""
    whole = {i: [int(np.floor(1024 * x)) for x in vector] for i, vector in rows}
    step = len(next(iter(whole.values()))) // 4
    books = [[whole[i][p * step:(p + 1) * step] for i in sorted(whole)[:entries]] for p in range(4)]

    def assign():
        return {(i, p): min((sum((a - b) ** 2 for a, b in zip(v[p * step:], entry)), k) for k, entry in enumerate(books[p]))
                for i, v in whole.items() for p in range(4)}
    for _ in range(rounds):
        near = assign()
        for p in range(4):
            for k in range(len(books[p])):
                own = [whole[i][p * step:(p + 1) * step] for i in whole if near[i, p][1] == k]
                if own:
                    books[p][k] = [sum(column) // len(own) for column in zip(*own)]
    near = assign()
    return {i: ("".join(f"{near[i, p][1]:02x}" for p in range(4)), sum(near[i, p][0] for p in range(4))) for i in whole}


@pytest.mark.parametrize("scale", [1.0, 30_000.0])
def test_codes(spark, tmp_path, scale):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 12))
    rows = [(k * 3, (scale * (centres[k % 8] + rng.normal(size=12) * .05)).tolist()) for k in range(300)]
    rows += [(2000 + k, [scale * .5] * 12) for k in range(100)]
    odd = [(-1, None), (-2, []), (-3, [None] * 12), (-4, [float("nan")] * 12), (-5, [float("inf")] * 12), (-6, [1.0] * 4)]
    table = [(i, vector, None if i % 5 == 0 else i % 2, "clash") for i, vector in rows + odd]
    spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, code string").repartition(4).write.parquet(
        str(tmp_path / "embeddings.parquet"))
    got = embedding_codes(spark, str(tmp_path)).collect()
    want = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(want)
    by_label = Counter()
    for i, (_, error) in want.items():
        by_label[None if i % 5 == 0 else i % 2] += error
    assert all(r.label_error == by_label[None if r.vec_id % 5 == 0 else r.vec_id % 2] for r in got)
    assert len({r.codebooks_sha256 for r in got}) == 1


def test_codes_of_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    assert embedding_codes(spark, str(tmp_path)).count() == 0
