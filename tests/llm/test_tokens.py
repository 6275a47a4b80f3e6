"""Token counts, BPE by prefixes and token files against the tokenizer's own library."""

import hashlib
import random
import zlib
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlight.llm.bpe import decode, encode, prefix_bpe
from ledgerlight.llm.pretokens import default_tokenizer, fast_encoder, load_tokenizer, units
from ledgerlight.llm.token_counts import token_counts
from ledgerlight.llm.token_files import pack_blocks, read_token_files, unpack_blocks, write_token_files

PARTS = ["the", " the", "ing", "don't", " ", "  ", "\n", "\t\n ", "  ", " ", "\x1c", "é", "世界", "😀", "42", "aaaa",
         "!!", ".,", "<|endoftext|>", "|>", "x" * 70]


def texts() -> list[str | None]:
    rng = random.Random(5)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(150)]
    return [None, "", " ", *made, made[0], made[0], "the aaaa " * 40_000]


@pytest.fixture(scope="module")
def library():
    return load_tokenizer(default_tokenizer())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 - 5, text, "clash") for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)


@pytest.fixture(scope="module")
def expected(library):
    return {i * 7 - 5: (text or "", library.encode(text or "", add_special_tokens=False).ids)
            for i, text in enumerate(texts())}


def test_units_join_to_the_text():
    for text in texts()[1:]:
        assert "".join(units(text)) == text


def test_counts(docs, expected):
    got = {r.id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, default_tokenizer()).collect()}
    assert got == {i: (len(text.encode()), len(ids)) for i, (text, ids) in expected.items()}


def test_encode_and_decode(docs, expected):
    path = default_tokenizer()
    coded = encode(docs, path)
    for row in coded.select("id", "ids", decode("ids", path).alias("text")).collect():
        text, ids = expected[row.id]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == text


def test_null_and_repeated_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (1, None)], "doc_id long, text string")
    assert sorted((r.id or 0, len(r.ids)) for r in encode(docs, default_tokenizer()).collect()) == [(0, 4), (1, 0), (1, 4)]
    assert token_counts(docs, default_tokenizer()).collect() == [(1, 1, 1)]


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("aeinst '\n.é1"), max_size=40))
def test_prefix_encoding_equals_merging(text):
    path = default_tokenizer()
    assert prefix_bpe(path)[0].encode(text) == load_cached(path).encode(text, add_special_tokens=False).ids


load_cached = lru_cache(load_tokenizer)


def test_token_files(spark, docs, expected, tmp_path):
    write_token_files(docs, str(tmp_path / "files"), default_tokenizer())
    got = {r.id: (r.start, zlib.crc32(r.ids)) for r in read_token_files(spark, str(tmp_path / "files")).collect()}
    start, want = 0, {}
    for i in sorted(expected):
        ids = np.array([*expected[i][1], 0], "<u4")
        want[i] = (start, zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == want


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 2**32 - 1)), max_size=700), st.sampled_from([0, 50, 98, 100]))
def test_blocks_round_trip(values, percentile):
    parts = pack_blocks(np.array(values, np.uint32), percentile)
    assert unpack_blocks(parts, len(values)).tolist() == values


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode(docs, default_tokenizer()).count() == token_counts(docs, default_tokenizer()).count() == 0
    write_token_files(docs, str(tmp_path / "none"), default_tokenizer())
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_digest_of_ids_is_that_of_their_bytes(spark):
    from pyspark.sql import functions as F

    row = encode(spark.createDataFrame([(1, "the end")], "doc_id long, text string"), default_tokenizer()).select(
        F.sha2("ids", 256)).first()
    ids = load_tokenizer(default_tokenizer()).encode("the end").ids
    assert row[0] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aeinst '\n.\t é1\x1c\x85  世<|endoftext|>"), max_size=60))
def test_fast_encoder_equals_the_library(text):
    path = default_tokenizer()
    assert fast_cached(path)(text).tolist() == load_cached(path).encode(text, add_special_tokens=False).ids


fast_cached = lru_cache(fast_encoder)


@pytest.mark.parametrize("part", ["x", " ", "\n", "世", "!", "1", "ab "])
def test_fast_encoder_on_long_runs(part):
    path = default_tokenizer()
    text = part * 300_000
    assert fast_cached(path)(text).tolist() == load_cached(path).encode(text, add_special_tokens=False).ids
