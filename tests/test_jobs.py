"""The job-board crawl jobs against a plain Python pass over the same stored
pages: latest fetch per url, next-link chains from each search, and record
counts and positions. Both sides use the same page reader, so this checks
the Spark composition around it."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from ledgerlight.functions.markup import find_all, parse
from ledgerlight.plans import jobs

from conftest import data_dir


def _python_crawl(directory):
    pages = pq.read_table(f"{directory}/job_pages.parquet").to_pylist()
    latest = {}
    for p in pages:
        key = (p["fetched_at"], p["page_id"])
        if p["url"] not in latest or key > latest[p["url"]][0]:
            latest[p["url"]] = (key, p)
    parsed = {}
    for url, (_, p) in latest.items():
        root = parse(p["html"])
        nxt = jobs.PAGE_FIELDS["next_href"].read(root)
        parsed[url] = {
            "next": None if nxt is None else jobs.ORIGIN + nxt,
            "cards": len(find_all(root, jobs.CARD)),
        }
    return parsed


def _python_chains(directory, parsed):
    searches = pq.read_table(f"{directory}/job_searches.parquet").to_pylist()
    out = {}
    for s in searches:
        url = (f"{jobs.ORIGIN}/jobs?q={s['position']}&l={s['location']}{jobs.SEARCH_SUFFIX}")
        chain, seen = [], set()
        while url in parsed and url not in seen:
            chain.append(url)
            seen.add(url)
            url = parsed[url]["next"]
        out[s["search_id"]] = chain
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def crawl(request):
    directory = data_dir(request.param)
    parsed = _python_crawl(directory)
    return directory, parsed, _python_chains(directory, parsed)


def test_follow_next_links_matches_python_walk(spark, crawl):
    directory, _, chains = crawl
    got = sorted(tuple(r) for r in jobs.follow_next_links(spark, directory).collect())
    want = sorted((sid, i, u) for sid, chain in chains.items()
                  for i, u in enumerate(chain, start=1))
    assert got == want


def test_record_count_and_positions(spark, crawl):
    directory, parsed, chains = crawl
    counts = {r.search_id: r.records for r in jobs.job_record_count(spark, directory).collect()}
    assert counts == {sid: sum(parsed[u]["cards"] for u in chain) for sid, chain in chains.items()}
    listings = jobs.job_listings(spark, directory)
    per_search = {r.search_id: r["count"] for r in listings.groupBy("search_id").count().collect()}
    assert per_search == {sid: n for sid, n in counts.items() if n}
    at = {r.search_id for r in jobs.job_record_at(spark, directory, i=3).collect()}
    assert at == {sid for sid, n in counts.items() if n > 3}


def test_listings_dedup_keeps_earliest_per_url(spark, crawl):
    directory, _, _ = crawl
    rows = [r.asDict() for r in jobs.job_listings(spark, directory).collect()]
    first = {}
    for r in rows:
        if r["JobUrl"]:
            pos = (r["search_id"], r["page_no"], r["card_no"])
            first[r["JobUrl"]] = min(first.get(r["JobUrl"], pos), pos)
    want = sorted([(r["search_id"], r["page_no"], r["card_no"]) for r in rows if not r["JobUrl"]]
                  + list(first.values()))
    got = sorted((r.search_id, r.page_no, r.card_no)
                 for r in jobs.job_listings_dedup(spark, directory).collect())
    assert got == want


def test_search_export_round_trip(spark, crawl, tmp_path):
    directory, _, _ = crawl
    out = str(tmp_path / "export")
    got = sorted(map(tuple, jobs.job_search_export(spark, directory, path=out).collect()))
    want = sorted(map(tuple, jobs.job_listings(spark, directory)
                      .select(*jobs.RECORD_FIELDS).collect()))
    assert got == want
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == ",".join(jobs.RECORD_FIELDS)


def test_page_limit_and_url_encoding(spark, crawl):
    directory, _, chains = crawl
    got = sorted(tuple(r) for r in jobs.follow_next_links(spark, directory, max_pages=2).collect())
    want = sorted((sid, i, u) for sid, chain in chains.items()
                  for i, u in enumerate(chain[:2], start=1))
    assert got == want
    plain = {r.search_id: r.url for r in jobs.search_urls(spark, directory).collect()}
    encoded = {r.search_id: r.url for r in jobs.search_urls(spark, directory, encode=True).collect()}
    assert set(plain) == set(encoded)
    assert all(" " not in u for u in encoded.values())
