"""Price periods, the crawl's open pages, gross drivers and unreadable counts against plain computations."""

import datetime as dt
import os

import numpy as np
import pytest

from conftest import data_dir
from ledgerlight.plans import film_models, jobs, panel_quality


def test_crawl_todo(spark):
    directory = data_dir("odd")
    stored = {r.url for r in jobs.crawl(spark, directory).select("url").collect()}
    needed = [(r.search_id, r.url, "search") for r in jobs.search_urls(spark, directory).collect()]
    following = {r.url: r.next_url for r in jobs.listing_next_links(spark, directory).collect()}
    needed += [(r.search_id, following[r.url], "next") for r in jobs.follow_next_links(spark, directory).collect() if r.url in following]
    needed += [(r.search_id, r.JobUrl, "job") for r in jobs.job_listings(spark, directory).collect() if r.JobUrl]
    want = {url: (min((kind for _, u, kind in needed if u == url), key=["search", "next", "job"].index),
                  len({search for search, u, _ in needed if u == url})) for url in {u for _, u, _ in needed} - stored}
    assert {r.url: (r.kind, r.searches) for r in jobs.crawl_todo(spark, directory).collect()} == want


def test_own_correlations_are_those_of_the_remainders():
    rng = np.random.default_rng(7)
    table = rng.normal(size=(60, 4)) @ rng.normal(size=(4, 4))
    got = film_models.own_correlations(np.cov(table.T, bias=True), 60)
    for i in range(3):
        rest = np.column_stack([np.ones(60), *(table[:, k] for k in range(3) if k != i)])
        left = [table[:, c] - rest @ np.linalg.lstsq(rest, table[:, c], rcond=None)[0] for c in (i, 3)]
        assert got[i] == pytest.approx((np.corrcoef(table[:, i], table[:, 3])[0, 1], np.corrcoef(*left)[0, 1]))
    table[:, 0], table[:, 1] = 5, table[:, 2] * 3  # a constant, and one that another explains
    got = film_models.own_correlations(np.cov(table.T, bias=True), 60)
    assert got[0] == (None, None) and got[1][1] is got[2][1] is None and got[1][0] == pytest.approx(got[2][0])
    assert film_models.own_correlations(np.full((4, 4), np.nan), 60) == [(None, None)] * 3


def test_unreadable_counts_are_set_aside(spark, tmp_path):
    # Made-up figures, one of them not a number.
    schema = "iso_code string, continent string, location string, date timestamp_ntz, {}"
    day = dt.datetime(2021, 5, 1)
    spark.createDataFrame([("A", "X", " Here ", day, "12"), ("A", "X", "Here", day, "7 or 8")], schema.format("new_deaths string")
                          ).write.parquet(str(tmp_path / "covid_deaths.parquet"))
    spark.createDataFrame([("A", "X", "Here", day, "")], schema.format("new_vaccinations string")).write.parquet(
        str(tmp_path / "covid_vaccinations.parquet"))
    got = panel_quality.clean_panel(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in got] == [("Here", day.date(), "A", "X", 12, 0)]
    bad = spark.read.parquet(os.path.join(tmp_path, "out", "unreadable")).collect()
    assert [tuple(r) for r in bad] == [("covid_deaths", "Here", day.date(), "new_deaths", "7 or 8")]
