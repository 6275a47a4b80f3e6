"""Small hand-made cases with known answers, one group per workload. Each
test writes its own tiny tables and runs the real jobs over them."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from ledgerlight.functions.text import first_year, parts_from_right, split_first_comma
from ledgerlight.operators import stats
from ledgerlight.plans import films, housing, jobs, panel
from ledgerlight.sources.tables import MOVIES_SCHEMA

DEATHS = ("iso_code string, continent string, location string, date timestamp_ntz, "
          "population double, total_cases double, new_cases double, total_deaths string, "
          "new_deaths string")
VACCINATIONS = ("iso_code string, continent string, location string, date timestamp_ntz, "
                "new_vaccinations string, total_vaccinations string")


def _day(i: int) -> dt.datetime:
    return dt.datetime(2021, 1, 1) + dt.timedelta(days=i)


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))


# --- panels ----------------------------------------------------------------

@pytest.fixture
def panel_tables(spark, tmp_path):
    deaths = [("KK", "Asia", "Kakaka", _day(i), 200.0, 1.0, 0.0, td, "0")
              for i, td in enumerate(["9", "10", "9", "10", "10"])]
    deaths.append(("LL", "Asia", "Lokaka", _day(0), 50.0, 0.0, 0.0, "1", "1"))
    deaths.append(("MM", "Asia", "Mirkaka", _day(0), 10.0, 1.0, 1.0, "0", "0"))
    deaths.append(("MM", "Asia", "Mirkaka", _day(1), 10.0, 1.0, 1.0, "0", "0"))
    vacc = [("KK", "Asia", "Kakaka", _day(i), v, None)
            for i, v in enumerate([None, "9", None, "10", "-4"])]
    vacc += [("MM", "Asia", "Mirkaka", _day(0), "1", None), ("MM", "Asia", "Mirkaka", _day(0), "2", None)]
    _write(spark, tmp_path, "covid_deaths", deaths, DEATHS)
    _write(spark, tmp_path, "covid_vaccinations", vacc, VACCINATIONS)
    return str(tmp_path)


def test_running_doses_and_two_dose_coverage(spark, panel_tables):
    running = [(r.location, r.date, r.VaxDoseRollingCount)
               for r in panel.doses_running(spark, panel_tables).collect()]
    kakaka = [t for loc, _, t in running if loc == "Kakaka"]
    assert kakaka == [None, 9, 9, 19, 15]
    same_day = [t for loc, d, t in running if loc == "Mirkaka" and d == _day(0)]
    assert same_day == [3, 3]
    cov = {r.Location: r for r in panel.two_dose_coverage(spark, panel_tables).collect()}
    assert cov["Kakaka"].TotalDoses == 19
    assert cov["Kakaka"].PercentageWith2Doses == 4.5


def test_peak_and_zero_denominator(spark, panel_tables):
    peaks = {r.location: r.TotalDeathCount for r in panel.peak_death_rate(spark, panel_tables).collect()}
    assert peaks["Kakaka"] == 10
    pct = {r.Location: r.DeathPercentage
           for r in panel.death_percentage_daily(spark, panel_tables).collect()}
    assert pct["Lokaka"] is None


# --- housing ---------------------------------------------------------------

ADDRESSES = [
    ("1 OAK ST, AVON, TN", ("1 OAK ST", " AVON, TN"), ("1 OAK ST", " AVON", " TN")),
    ("1 OAK ST, AVON", ("1 OAK ST", " AVON"), (None, "1 OAK ST", " AVON")),
    ("1 OAK ST", ("1 OAK ST", None), (None, None, "1 OAK ST")),
    ("1 ST. JO RD, AVON, TN", ("1 ST. JO RD", " AVON, TN"), (" JO RD", " AVON", " TN")),
    ("1 N. ST. JO RD, AVON, TN", ("1 N. ST. JO RD", " AVON, TN"), (None, None, None)),
    ("1 OAK ST,,TN", ("1 OAK ST", ",TN"), ("1 OAK ST", None, "TN")),
    (None, (None, None), (None, None, None)),
]


def test_address_splits(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in ADDRESSES], "a string")
    first, rest = split_first_comma("a")
    got = df.select(first, rest, *parts_from_right("a")).collect()
    assert [tuple(r) for r in got] == [f + p for _, f, p in ADDRESSES]


def test_fill_recode_and_duplicates(spark):
    rows = spark.createDataFrame(
        [(1, "p", None), (2, "p", "a"), (3, "p", "b"), (4, "q", None), (5, None, None), (6, None, "c")],
        "UniqueID long, ParcelID string, PropertyAddress string")
    filled = dict((r.UniqueID, r.PropertyAddress) for r in housing.fill_address(rows).collect())
    assert [filled[i] for i in range(1, 7)] == ["a", "a", "b", None, None, "c"]

    flags = spark.createDataFrame([(i, v) for i, v in enumerate(["Y", "y ", "N", "Yes", "?", None])],
                                  "i int, SoldAsVacant string")
    got = [r.SoldAsVacant for r in housing.recode_vacant(flags).orderBy("i").collect()]
    assert got == ["Yes", "Yes", "No", "Yes", "?", None]


def test_duplicate_sales_numbered_by_id(spark, tmp_path):
    base = ("P1", "LAND", "1 OAK ST, AVON", dt.datetime(2015, 1, 1), 100.0, "REF")
    rows = [(i, *base) for i in (7, 3, 9)] + [(1, "P2", "LAND", None, dt.datetime(2015, 1, 1), 5.0, "R")]
    _write(spark, tmp_path, "housing_sales", rows,
           "UniqueID long, ParcelID string, LandUse string, PropertyAddress string, "
           "SaleDate timestamp_ntz, SalePrice double, LegalReference string")
    got = sorted((r.UniqueID, r.row_num) for r in housing.housing_duplicate_rows(spark, str(tmp_path)).collect())
    assert got == [(7, 2), (9, 3)]


# --- films -----------------------------------------------------------------

def test_correlation_and_fit_golden(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)], "x double, y double")
    assert stats.pearson_matrix(df, ["x", "y"]).collect()[0].y == pytest.approx(0.774597, abs=1e-6)
    assert stats.spearman_matrix(df, ["x", "y"]).collect()[0].y == pytest.approx(0.737865, abs=1e-6)
    assert stats.kendall_matrix(df, ["x", "y"]).collect()[0].y == pytest.approx(0.670820, abs=1e-6)
    fit = stats.linear_fit_stats(df, "x", "y").first()
    assert (fit.slope, fit.intercept, fit.r2) == pytest.approx((0.6, 2.2, 0.6))


def test_constant_or_single_row_gives_null(spark):
    const = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (3.0, 3.0)], "x double, y double")
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    for df in (const, single):
        for fn in (stats.pearson_matrix, stats.spearman_matrix, stats.kendall_matrix):
            assert fn(df, ["x", "y"]).collect()[0].y is None


def test_degenerate_fit_gives_null_not_error(spark):
    for rows in ([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], [(1.0, 2.0)]):
        df = spark.createDataFrame(rows, "x double, y double")
        assert all(p.fit is None and p.lo is None for p in stats.fitted_points(df, "x", "y").collect())
        assert stats.linear_fit_stats(df, "x", "y").first().slope is None


def test_missing_fraction_years_and_complete_rows(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (2.0,)], "v double")
    assert stats.column_profile(df).first().null_fraction == 0.5
    assert stats.drop_incomplete(df).count() == 2
    years = spark.createDataFrame([("June 13, 1980 (X)",), ("12345",), ("TBA",)], "s string")
    assert [r[0] for r in years.select(first_year("s")).collect()] == [1980, 1234, None]


def test_film_preparation_truncates_and_orders(spark, tmp_path):
    rows = [("A", "R", "Drama", 1990, "May 1, 1991 (US)", 7.0, 10.0, "d", "w", "s", "US", 2.7, 10.9, "C", 90.0),
            ("B", "R", "Drama", 1990, "May 1, 1992 (US)", 7.0, 10.0, "d", "w", "s", "US", 1.2, None, "C", 90.0)]
    _write(spark, tmp_path, "movies", rows, MOVIES_SCHEMA)
    got = [tuple(r) for r in films.film_prepare(spark, str(tmp_path)).collect()]
    assert got == [("A", 1990, "May 1, 1991 (US)", 2, 10, "C", 1991)]


# --- product pages ---------------------------------------------------------


# --- job pages -------------------------------------------------------------

def _card(title, href, salary=True, snippet="\none\ntwo\n", cls="x tapItem y"):
    sal = '<div class="metadata salary-snippet-container">$5 an hour</div>' if salary else ""
    link = f' href="{href}"' if href else ""
    return (f'<a class="{cls}"{link}><span title="T">{title}</span>'
            f'<span class="companyName">Co</span><div class="companyLocation">Here</div>{sal}'
            f'<div class="job-snippet">{snippet}</div><span class="date">1 day ago</span></a>')


def test_job_records_golden(spark, tmp_path):
    origin = jobs.ORIGIN
    first = f"{origin}/jobs?q=dev&l=avon{jobs.SEARCH_SUFFIX}"
    page2 = f"{origin}/p2"
    # Made-up job board pages for the test.
    listing1 = ("<html>" + _card("A &amp; <b>B</b>", "/v/1") + _card("Odd", "/v/9", cls="tapItemX")
                + '<a aria-label="Next" href="/p2">Next</a></html>')
    listing2 = ("<html>" + _card("C", None, salary=False) + _card("A &amp; <b>B</b>", "/v/1")
                + '<a aria-label="Next" href="/jobs?q=dev&amp;l=avon' + jobs.SEARCH_SUFFIX.replace("&", "&amp;")
                + '">Next</a></html>')
    detail = '<div class="jobsearch-jobDescriptionText">\nAbout A\nmore\n</div>'
    unreached = "<html>" + _card("Z", "/v/1") + "</html>"
    t = dt.datetime(2026, 2, 1, 9)
    pages_rows = [(1, first, t, 200, listing1), (2, page2, t, 200, listing2),
                  (3, f"{origin}/v/1", t, 200, detail), (4, f"{origin}/lost", t, 200, unreached)]
    _write(spark, tmp_path, "job_pages", pages_rows,
           "page_id long, url string, fetched_at timestamp_ntz, status int, html string")
    _write(spark, tmp_path, "job_searches", [(1, "dev", "avon", t)],
           "search_id long, position string, location string, requested_at timestamp_ntz")
    got = [r.asDict() for r in jobs.job_listings(spark, str(tmp_path))
           .orderBy("page_no", "card_no").collect()]
    assert [(r["page_no"], r["JobTitle"]) for r in got] == [(1, "A & B"), (2, "C"), (2, "A & B")]
    a = got[0]
    assert (a["Summary"], a["Description"], a["Salary"]) == ("one. two", "About A. more", "$5 an hour")
    assert a["JobUrl"] == f"{origin}/v/1" and a["ExtractDate"] == "2026-02-01"
    c = got[1]
    assert (c["Salary"], c["JobUrl"], c["Description"]) == ("", "", "")
