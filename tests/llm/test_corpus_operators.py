"""Operators on whole corpora against brute force, on small texts that the test makes up."""

import math
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_boilerplate, drop_near_copies
from ledgerlight.llm import repeated_runs, shingle_join
from ledgerlight.llm.benchmark_leaks import find_leaks
from ledgerlight.llm.repeated_runs import drop_repeated_runs
from ledgerlight.llm.secret_scan import scan_secrets
from ledgerlight.llm.shingle_join import shingle_components, size_classes
from ledgerlight.llm.site_lines import drop_site_lines
from ledgerlight.llm.toxicity import fit_toxicity, toxicity
from ledgerlight.llm.vector_search import nearest

SCHEMA = "doc_id long, text string, source string, id long, codes string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus() -> list[tuple]:
    rng = random.Random(3)
    def prose(n):
        return [rng.choice("abcdefghij") + str(rng.randint(0, 60)) for _ in range(n)]
    base, passage = prose(120), prose(20)
    texts = [None, "", " \n", "one two", "one two", "ONE two", " ".join(base), " ".join(base)]
    for k in range(12):
        near = base.copy()
        for at in rng.sample(range(120), k % 4):
            near[at] = f"new{k}"
        texts += [" ".join(near), " ".join(prose(30) + passage + prose(30)), "\n".join(prose(40))]
    texts.append(" ".join(prose(30_000) + passage))
    rng.shuffle(texts)
    return [(3 * k - 20, text, f"site{k % 2}" if k % 9 else None, 0, "clash") for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(4)


def test_repeated_runs(docs):
    first, want = {}, {}
    rows = sorted((i, words(text)) for i, text, *_ in corpus())
    for i, own in rows:
        gone = [False] * len(own)
        for at in range(len(own) - 12):
            if first.setdefault(tuple(own[at:at + 13]), i) != i:
                gone[at:at + 13] = [True] * 13
        want[i] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g))
    assert {r.id: (r.n_words, r.n_removed, r.kept) for r in drop_repeated_runs(docs).collect()} == want


def test_groups_of_suffixes_grow_in_number_not_in_size(docs, monkeypatch):
    want = sorted(map(tuple, drop_repeated_runs(docs).collect()))
    monkeypatch.setattr(repeated_runs, "GROUP_SUFFIXES", 1000)
    result = drop_repeated_runs(docs)
    suffixes = sum(max(0, len(words(text)) - 12) for _, text, *_ in corpus())
    plan = result._jdf.queryExecution().analyzed().toString()
    assert int(re.search(r"RepartitionByExpression \[grp#\d+\], (\d+)", plan)[1]) == -(-suffixes // 1000)
    assert sorted(map(tuple, result.collect())) == want


def test_shingle_components(docs):
    sets = {}
    for i, text, *_ in corpus():
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    least[a] = least[b] = min(least[a], least[b])
    got = {r.id: (r.n_shingles, r.component_id) for r in shingle_components(docs).collect()}
    assert got == {i: (len(own), least[i]) for i, own in sets.items()}


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_sets_of_similar_size_share_a_class(percent):
    for size in range(1, 400):
        for other in range(-(-percent * size // 100), size + 1):
            assert set(size_classes(size, percent)) & set(size_classes(other, percent))


def test_shingling_keeps_nothing_of_earlier_blocks(monkeypatch):
    def texts(blocks):
        for b in range(blocks):
            ids = range(b * 250, b * 250 + 250)
            words = [" ".join(f"{i * 700 + k:06x}" for k in range(700)) for i in ids]
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(words)], names=["id", "text"])

    def peak(blocks):
        tracemalloc.start()
        try:
            rows = sum(batch.num_rows for batch in shingle_join._incidence(texts(blocks), length=5, groups=4))
            return rows, tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(shingle_join, "BLOCK_BYTES", 1 << 20)
    monkeypatch.setattr(shingle_join.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    peak(1)  # what is set up once doesn't count
    rows, most = peak(4)
    assert rows == 4 * 5
    assert most < 12 << 20


def test_site_lines(spark):
    rows = [("a", f"menu \nown {k}\n") for k in range(30)] + [("b", "menu\nx"), (None, "menu"), ("a", None), ("a", "menu")]
    got = drop_site_lines(spark.createDataFrame(rows, "site string, text string"), "site")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [("a", f"own {k}\n", 1) for k in range(30)] + [("b", "menu\nx", 0), (None, "menu", 0), ("a", None, 0), ("a", "", 1)],
        key=repr)


def test_lines_of_small_sites(spark):
    article = "\n".join(f"line {k} of an article" for k in range(20))
    rows = [("two", "menu\nown 1"), ("two", "menu\nown 2"), ("same", "menu\nx"), ("same", "menu\nx"),
            ("edited", article + "\nMonday"), ("edited", article + "\nFriday"),
            ("four", "menu\na\nb"), ("four", "menu\na\nc"), ("four", "menu\na\nd"), ("four", "menu\ne"), ("one", "menu")]
    got = drop_site_lines(spark.createDataFrame(rows, "site string, text string"), "site").select("site", "text").collect()
    assert sorted(map(tuple, got)) == sorted(
        [("two", "own 1"), ("two", "own 2"), ("four", "b"), ("four", "c"), ("four", "d"), ("four", "e")]
        + [row for row in rows if row[0] in ("same", "edited", "one")])


def test_one_rule_for_sites_of_all_sizes(spark):
    rng = random.Random(9)
    rows, want = [], []
    for pages in (2, 3, 4, 5, 8, 13, 20, 39, 60, 100):
        site = [[line for k, line in enumerate(["home", "about", "licence", "contact"]) if rng.random() < (1, .8, .2, .05)[k]]
                + [f"own text {pages} {k} {part}" for part in range(3)] for k in range(pages)]
        site[-1] = site[0][:-1] + ["edited"]  # a near copy

        def common(counted):
            n, z, found = len(counted), 1.96, set()
            for line in {line for page in counted for line in page}:
                share = (times := sum(line in page for page in counted)) / n
                low = (share + z * z / 2 / n - z * math.sqrt(share * (1 - share) / n + z * z / 4 / n**2)) / (1 + z * z / n)
                found |= {line} if times > 1 and low > 0.05 else set()
            return found
        first = common(site)
        often = common([page for page in site if len("".join(set(page) - first)) >= 0.1 * len("".join(page))])
        for page in site:
            kept = [line for line in page if line not in often]
            rows.append((f"site{pages}", "\n".join(page), "clash"))
            want.append((f"site{pages}", "\n".join(kept), len(page) - len(kept)))
    table = spark.createDataFrame(rows, "site string, text string, boilerplate string").repartition(3)
    got = drop_site_lines(table, "site").select("site", "text", "dropped_lines").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_copies_are_not_boilerplate(spark):
    rng = random.Random(5)
    def prose(n):
        return [" ".join(f"w{rng.randint(0, 9999)}" for _ in range(10)) for _ in range(n)]
    text = prose(30)
    # Of 70 pages with one menu, 20 hold the same text and 10 more hold it with one line changed.
    pages = [prose(3) for _ in range(40)] + [text] * 20 + [text[:k] + prose(1) + text[k + 1:] for k in range(10)]
    rows = [(k, "\n".join(["menu", *page]), "site", 0) for k, page in enumerate(pages)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    kept = drop_near_copies(spark, drop_boilerplate(spark, docs, ""), "").collect()
    assert {r.doc_id: r.text for r in kept} == {k: "\n".join(page) for k, page in enumerate(pages[:41])}


def test_secrets(spark):
    # Made-up credentials: a copied example, one that a single owner has, and a random-looking string.
    random_looking = "aB3" * 9
    texts = [("é password = 'hunter22'", "x"), ("Token:hunter22", "y"), ("AKIA" + "Z" * 16 + " secret=token: abcdefgh", "y"),
             ("0" * 30 + " " + random_looking, "y"), (None, "x"), ("nothing", None)]
    rows = [(k, text, owner) for k, (text, owner) in enumerate(texts)]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, owner string"), "doc_id", "owner")
    got = {r.id: [(s.kind, s.start, s.end, s.live) for s in r.spans] for r in found.collect()}
    assert got == {0: [("assign", 2, 22, False)], 1: [("assign", 0, 14, False)], 2: [("access", 0, 20, True)],
                   3: [("hex", 0, 30, True), ("random", 31, 58, True)], 4: [], 5: []}


def test_leaks(spark):
    rng = random.Random(1)
    item = [f"w{rng.randint(0, 999)}" for _ in range(40)]
    edited = item[:-1] + ["other"]
    filler = [f"v{k}" for k in range(50)]
    rows = [(1, " ".join(filler + item + filler)), (2, " ".join(filler + edited)), (3, " ".join(filler + item[:20])),
            (4, None), (5, ""), (6, ", ".join(item).upper()), (None, " ".join(item))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.id, r.item_id, r.start) for r in found} == {(1, 7, 50), (2, 7, 50), (6, 7, 0)}


def test_leaks_in_documents_shorter_than_the_item(spark):
    item = [f"w{k}" for k in range(38)]
    rows = [(1, " ".join(item[:-1])), (2, " ".join(item[1:])), (3, " ".join(item[:20])), (4, " ".join(item))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item[:-1] + ["x", "y"]))], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.id, r.item_id, r.start, r.n_words, round(r.similarity, 3)) for r in found} == {
        (1, 7, 0, 37, 0.971), (2, 7, 0, 37, 0.971), (4, 7, 0, 38, 1.0),
        (1, 8, 0, 37, 0.943), (2, 8, 0, 37, 0.889), (4, 8, 0, 38, 0.917)}


def test_leaks_of_short_items(spark):
    rows = [(1, "a b c d e f g h c d"), (2, "C, d"), (3, "d c b a x y"), (4, "z")]
    items = spark.createDataFrame([(5, "c d"), (6, "e f g h"), (7, "z"), (8, "a b c d e")], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.id, r.item_id, r.start, r.n_words, r.similarity) for r in found} == {
        (1, 5, 2, 2, 1.0), (1, 6, 4, 4, 1.0), (1, 8, 0, 5, 1.0), (2, 5, 0, 2, 1.0), (4, 7, 0, 1, 1.0)}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdefghiklmnop", k=rng.randint(3, 9))) for _ in range(300)]
    rows = [(k, " ".join(rng.choices(plain, k=60) + ["wretchedword", "nastyterm"] * (k % 4 == 0)), int(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame(rows + [(900, None, None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    scored = table.select("doc_id", "toxic", toxicity("text", model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.7) == bool(r.toxic) for r in scored if 300 <= r.doc_id < 900]) > 0.95
    assert fit_toxicity(table, table.where("false").select("doc_id", "toxic")).share == 0


def test_nearest_is_exact_when_all_cells_are_visited(spark):
    rng = np.random.default_rng(4)
    rows = [(k, rng.normal(size=6).tolist()) for k in range(90)] + [(k, [1.0] * 6) for k in range(90, 110)]
    odd = [(200, None), (201, [0.0] * 6), (202, [None] * 6), (203, [float("nan")] * 6), (204, [1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id") % 10 == 0, k=5, share=1.0, centroids=4, block_rows=7).collect()
    x, want = np.array([v for _, v in rows]), set()
    for q in range(0, 110, 10):
        score = (x * x[q]).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((x[q] * x[q]).sum()))
        score[q] = -9
        want |= {(q, r + 1, int(v)) for r, v in enumerate(np.lexsort((np.arange(110), -score))[:5])}
    assert {(r.query_id, r["rank"], r.vec_id) for r in got} == want


@pytest.mark.parametrize("size", range(3, 9))
def test_nearest_finds_enough_in_small_tables(spark, size):
    rows = [(k, np.random.default_rng(k).normal(size=6).tolist()) for k in range(size)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, F.lit(True), k=5).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {k: min(5, size - 1) for k in range(size)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, embedding array<double>")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (drop_repeated_runs(none), shingle_components(none), drop_site_lines(none, "source"),
                   scan_secrets(none, "doc_id", "source"), find_leaks(none, items), nearest(none, F.lit(True), id_col="doc_id")):
        assert result.count() == 0
