"""Following next links agrees with a plain Python walk, on chains with a
cycle, a missing page, a self link, shared tails and an unstored start."""

from __future__ import annotations

import pytest

from ledgerlight.operators.links import follow_chains

EDGES = {
    "s1": "p2", "p2": "p3", "p3": "p4",          # ends at a page without a link
    "s2": "q2", "q2": "q3", "q3": "s2",          # cycle back to the start
    "s3": "r2", "r2": "missing",                 # next page not stored
    "s4": "s4",                                  # links to itself
    "s5": "p3",                                  # joins another chain's tail
    "L0": "L1", "L1": "L2", "L2": "L3", "L3": "L4", "L4": "L5", "L5": "L6",
    "L6": "L7", "L7": "L8", "L8": "L9", "L9": "L3",   # long chain ending in a loop
}
STORED = {"s1", "p2", "p3", "p4", "s2", "q2", "q3", "s3", "r2", "s4", "s5"} | {
    f"L{i}" for i in range(10)}
STARTS = ["s1", "s2", "s3", "s4", "s5", "not-stored", "s1", "L0", "L5"]


def _walk(start):
    if start not in STORED:
        return []
    out, seen, url = [], set(), start
    while url is not None and url in STORED and url not in seen:
        out.append(url)
        seen.add(url)
        url = EDGES.get(url)
    return out


@pytest.mark.parametrize("hop", [1, 2, 4, 16])
def test_follow_chains_matches_python_walk(spark, hop):
    starts = spark.createDataFrame([(s,) for s in STARTS], "start_url string")
    edges = spark.createDataFrame(list(EDGES.items()), "url string, next_url string")
    stored = spark.createDataFrame([(u,) for u in STORED], "url string")
    got = sorted(tuple(r) for r in follow_chains(starts, edges, stored, hop=hop,
                                                           checkpoint_every=2).collect())
    want = sorted((s, i, u) for s in set(STARTS) for i, u in enumerate(_walk(s), start=1))
    assert got == want


@pytest.mark.parametrize("hop", [1, 4])
def test_follow_chains_respects_page_limit(spark, hop):
    starts = spark.createDataFrame([("s1",)], "start_url string")
    edges = spark.createDataFrame(list(EDGES.items()), "url string, next_url string")
    stored = spark.createDataFrame([(u,) for u in STORED], "url string")
    got = sorted(tuple(r) for r in follow_chains(starts, edges, stored, max_pages=2, hop=hop).collect())
    assert got == [("s1", 1, "s1"), ("s1", 2, "p2")]
