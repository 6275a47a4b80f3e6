"""Medians, the repeat-sales index, film forecasts and job reports against plain computations."""

import datetime as dt
import math
import random
import re
from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlight.operators.medians import group_medians
from ledgerlight.plans import film_models, films, housing_prices, job_market, jobs
from ledgerlight.plans.housing_prices import index_levels, repeat_sales_index


def test_medians_of_groups(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["hot"] * 8 + ["b", None]), rng.choice([None, 1.5, 2.0, 7.0, rng.random()]), rng.randrange(9))
            for _ in range(501)] + [("empty", None, None)]
    got = group_medians(spark.createDataFrame(rows, "k string, x double, n int"), ["k"], {"x": "mx", "n": "mn"}, "rows")
    want = {}
    for key in {k for k, *_ in rows}:
        own = [r for r in rows if r[0] == key]
        want[key] = (len(own), *(median(v) if v else None for v in ([r[i] for r in own if r[i] is not None] for i in (1, 2))))
    assert {r.k: tuple(r[1:]) for r in got.collect()} == want


def test_levels_solve_the_least_squares_problem():
    rng = np.random.default_rng(5)
    first, second = rng.integers(2000, 2006, (2, 40))
    first, second = first[first != second], second[first != second]
    change, weight = rng.normal(size=len(first)), rng.integers(1, 9, len(first)).astype(float)
    years = sorted({*first.tolist(), *second.tolist()})
    design = np.array([[int(b == y) - int(a == y) for y in years[1:]] for a, b in zip(first, second)], float)
    want = np.linalg.lstsq(design * np.sqrt(weight)[:, None], change * np.sqrt(weight), rcond=None)[0]
    apart = np.array([2010, 2011])  # linked with each other only
    got = index_levels(np.append(first, apart[0]), np.append(second, apart[1]), np.append(change, 1), np.append(weight, 1))
    assert [got[y] for y in years] == pytest.approx([0, *want]) and got[2010] is got[2011] is None


def test_repeat_sales_index(spark, tmp_path):
    level = {2001: 0.0, 2002: 0.1, 2003: 0.4}
    rows = [(10 * parcel + k, f"p{parcel}", "1 A ST, X", dt.datetime(year, 5, 1), (100.0 + parcel) * math.exp(level[year]), "r")
            for parcel in range(9) for k, year in enumerate(sorted(level)) if (parcel + k) % 4]
    rows += [(900, "once", None, dt.datetime(1999, 1, 1), 5.0, "r"), (901, "p0", None, dt.datetime(2003, 6, 1), math.inf, "r"),
             (902, "p0", None, dt.datetime(2003, 7, 1), 0.0, "r")]
    schema = "UniqueID long, ParcelID string, PropertyAddress string, SaleDate timestamp_ntz, SalePrice double, LegalReference string"
    table = spark.createDataFrame(rows, schema)
    table.write.parquet(str(tmp_path / "housing_sales.parquet"))
    got = {r.year: r.price_index for r in repeat_sales_index(spark, str(tmp_path)).collect()}
    assert got == pytest.approx({year: 100 * math.exp(b) for year, b in level.items()})
    table.where("ParcelID = 'once'").write.parquet(str(tmp_path / "none" / "housing_sales.parquet"))
    assert repeat_sales_index(spark, str(tmp_path / "none")).count() == 0


def test_sales_by_city_add_up(spark):
    directory = data_dir("odd")
    total = housing_prices.housing_city_prices(spark, directory).agg(F.sum("sales")).first()[0]
    assert total == housing_prices.distinct_sales(housing_prices.sales(spark, directory)).count()


def test_forecast_beats_the_median_and_ignores_later_gross(spark):
    prepared = films.prepared(spark, data_dir("sf0.1"))
    got = film_models.gross_forecast(prepared).select("gross", "predicted_gross").collect()
    usual = median(r.gross for r in prepared.where("year <= 2015").select("gross").collect())
    def error(pairs):
        return np.mean([abs(math.log1p(a) - math.log1p(b)) for a, b in pairs])
    assert error(got) <= 0.6 * error([(r.gross, usual) for r in got])
    changed = prepared.withColumn("gross", F.when(F.col("year") > 2015, F.lit(1)).otherwise(F.col("gross")))
    again = film_models.gross_forecast(changed).select("predicted_gross").collect()
    assert sorted(r[0] for r in again) == pytest.approx(sorted(r.predicted_gross for r in got))


def test_forecast_from_few_or_odd_films(spark):
    table = films.movies(spark, data_dir("sf0.001"))
    film = table.where(F.col("budget") > 0).na.drop().limit(1).checkpoint()
    later = film.withColumn("year", F.lit(2018)).withColumns({"votes": F.lit(math.inf), "budget": F.lit(math.inf)})
    for earlier in (film.where("false"), film.withColumn("year", F.lit(2000))):
        found = film_models.gross_forecast(films.prepare(earlier.unionByName(later))).collect()
        assert len(found) == 1 and 0 <= found[0].predicted_gross < math.inf


@pytest.mark.parametrize("text, want", [
    ("$20.50 an hour", (20.5, 20.5, "hour")), ("$90,000 - $70,000.5 A  YEAR", (70000.5, 90000.0, "year")), ("$5 a day", None),
    ("$20 a hour", None), ("20 an hour", None), ("", None), (None, None), ("Up to $20 an hour", None)])
def test_pay_texts(spark, text, want):
    row = spark.createDataFrame([(text,)], "s string").select(job_market.read_pay(F.col("s")).alias("pay")).first()
    assert (row.pay and tuple(row.pay)) == want


def test_job_reports(spark):
    directory = data_dir("odd")
    position = {r.search_id: r.position.strip() for r in jobs.searches(spark, directory).collect()}
    records = sorted(jobs.job_listings(spark, directory).collect(), key=lambda r: (r.search_id, r.page_no, r.card_no))
    pay, asked, words = {}, defaultdict(set), {}
    for k, r in enumerate(records):
        pay.setdefault((position[r.search_id], r.JobUrl or k), r.Salary)
        if r.JobUrl and r.Description:
            asked[position[r.search_id]].add(r.JobUrl)
            words[r.JobUrl] = {w.lower() for w in re.findall(r"[^\W\d_]+", r.Description)}
    periods = defaultdict(int)
    for (name, _), salary in pay.items():
        periods[name, "hour" if "hour" in salary else "year" if "year" in salary else "none"] += 1
    got = job_market.job_pay_report(spark, directory).collect()
    assert {(r.position, r.period): r.postings for r in got} == periods
    shares = {(name, word): sum(word in words[url] for url in urls) / len(urls)
              for name, urls in asked.items() for word in set().union(*(words[url] for url in urls))}
    found = job_market.job_term_demand(spark, directory).collect()
    assert {(r.position, r.term): r.share for r in found} == pytest.approx(shares)
    assert {r.term: r.overall_share for r in found} == pytest.approx(
        {word: sum(word in own for own in words.values()) / len(words) for _, word in shares})
