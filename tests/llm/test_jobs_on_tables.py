"""Whole jobs on small tables with nulls and repeated rows, against plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import data_dir
from ledgerlight.llm.benchmark_leaks import find_leaks
from ledgerlight.llm.bpe import document_bpe_round_trip
from ledgerlight.llm.repeated_runs import documents_without_repeats
from ledgerlight.llm.secret_scan import document_secrets
from ledgerlight.llm.shingle_join import near_duplicate_documents
from ledgerlight.llm.token_counts import document_token_counts
from ledgerlight.llm.toxicity import document_toxicity
from ledgerlight.llm.vector_search import embedding_neighbours

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = [("assign", re.compile(r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    table = pq.read_table(os.path.join(data_dir("odd"), "documents.parquet"), columns=["doc_id", "text"])
    return {key: text or "" for key, text in zip(*(column.to_pylist() for column in table.columns))}


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeats_that_earlier_documents_have(spark, texts):
    words, least = {key: WORD.findall(text) for key, text in texts.items()}, {}
    for key in sorted(words, reverse=True):
        least |= {tuple(words[key][k:k + 13]): key for k in range(len(words[key]) - 12)}
    want = {}
    for key, own in words.items():
        gone = {j for k in range(len(own) - 12) if least[tuple(own[k:k + 13])] < key for j in range(k, k + 13)}
        want[key] = len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone).encode())
    got = documents_without_repeats(spark, data_dir("odd")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want


def test_secrets_of_every_kind(spark, texts):
    want = {}
    for key, text in texts.items():
        spans = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern, group, size) in enumerate(BASE)
                       for m in pattern.finditer(text) if len(m[group]) >= size)
        counts = [sum(k == kind for _, k, _ in spans) for kind in range(3)]
        want[key] = *counts, sha(",".join(span for *_, span in spans).encode())
    got = document_secrets(spark, data_dir("odd")).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in got} == want


def test_groups_of_near_copies(spark, texts):
    sets, holders = {}, defaultdict(set)
    for key, text in texts.items():
        own = WORD.findall(text.translate({k: k + 32 for k in range(65, 91)}))
        sets[key] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
        for shingle in sets[key]:
            holders[shingle].add(key)
    group = {key: key for key in sets}

    def root(key):
        while group[key] != key:
            key = group[key]
        return key
    for a, own in sets.items():
        for b in {b for shingle in own for b in holders[shingle] if b > a}:
            if 100 * len(own & sets[b]) >= 80 * len(own | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    got = near_duplicate_documents(spark, data_dir("odd")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {key: (len(own), root(key)) for key, own in sets.items()}


def test_tokens_of_documents(spark, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    ids = {key: library.encode(text, add_special_tokens=False).ids for key, text in texts.items()}
    got = document_token_counts(spark, data_dir("odd")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in got} == {
        key: (len(texts[key].encode()), len(own), len(own) > 1024) for key, own in ids.items()}
    got = document_bpe_round_trip(spark, data_dir("odd")).collect()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got} == {
        key: (len(own), sha(np.array(own, "<u4").tobytes()), sha(library.decode(own, skip_special_tokens=False).encode()))
        for key, own in ids.items()}


def test_toxicity_holds_out_a_third(spark, texts):
    got = document_toxicity(spark, data_dir("odd")).collect()
    assert {r.doc_id: r.held_out for r in got} == {key: zlib.crc32(str(key).encode()) % 3 == 1 for key in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)


def test_neighbours_are_found(spark):
    table = pq.read_table(os.path.join(data_dir("sf0.1"), "embeddings.parquet"), columns=["vec_id", "embedding"])
    rows = {key: vector for key, vector in zip(*(column.to_pylist() for column in table.columns))
            if vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector)}
    ids, x = np.array(list(rows)), np.array(list(rows.values()), float)
    x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    want = set()
    for q in np.flatnonzero(ids % 50 == 0):
        score = np.where(ids == ids[q], -9, (x * x[q]).sum(axis=1))
        want |= {(int(ids[q]), int(v)) for v in ids[np.lexsort((ids, -score))[:5]]}
    got = {(r.query_id, r.vec_id) for r in embedding_neighbours(spark, data_dir("sf0.1")).collect()}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def test_leaks_of_edited_items_are_found(spark):
    # Made-up items, each in a document of its own with a few words changed or left out.
    rng = random.Random(8)
    items = {k: [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(15, 90))] for k in range(300)}
    rows, alike = [], set()
    for key, item in items.items():
        edited = list(item)
        for _ in range(rng.randint(0, 2)):
            edited[rng.choice([0, 1, len(item) - 2, len(item) - 1, rng.randrange(len(item))])] = "changed"
        a, b = ({tuple(own[k:k + 5]) for k in range(len(own) - 4)} for own in (item, edited))
        if len(a & b) >= 0.8 * len(a | b):
            alike.add(key)
        rows.append((key, " ".join([f"v{k}" for k in range(30)] + edited + [f"u{k}" for k in range(30)])))
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [(key, " ".join(item)) for key, item in items.items()], "item_id long, text string")).collect()
    got = {r.id for r in found if r.id == r.item_id}
    assert len(alike) > 150 and len(got & alike) >= 0.95 * len(alike)
    assert len(got) == len(found)


def test_pipeline(spark, texts):
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), data_dir("odd")).count() == 0, name
    rows = corpus_pipeline.run(spark, data_dir("odd")).collect()
    kept = {r.doc_id for r in rows}
    assert len(kept) == len(rows) and len(texts) / 2 < len(kept) < len(texts)
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)
    harmless = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, data_dir("odd")).select("doc_id").collect()}
    assert kept <= harmless
