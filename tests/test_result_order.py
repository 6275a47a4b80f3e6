"""Jobs that sort their result return its rows in that order."""

from __future__ import annotations

import pytest

from ledgerlight.plans import films, housing, panel

from conftest import data_dir

RISING = [
    (panel.deaths_browse, ["location", "date"]),
    (panel.vaccinations_browse, ["location", "date"]),
    (panel.panel_base, ["location", "date"]),
    (panel.cases_deaths_series, ["Location", "date"]),
    (panel.death_percentage_daily, ["Location", "date"]),
    (panel.case_fatality_daily, ["date"]),
    (panel.infection_rate_daily, ["date"]),
    (panel.global_daily, ["date"]),
    (panel.doses_daily, ["location", "date"]),
    (panel.doses_running, ["location", "date"]),
    (panel.reported_vaccinations, ["continent", "location", "date"]),
    (panel.two_dose_coverage, ["Location"]),
    (housing.vacant_flag_counts, ["n"]),
    (films.film_corr_pairs, ["corr"]),
    (films.film_corr_strong_pairs, ["corr"]),
]
FALLING = [
    (panel.infection_by_location, "PercentPopulationInfected"),
    (panel.infection_by_location_date, "PercentPopulationInfected"),
    (panel.peak_infection_rate, "PercentPopulationInfected"),
    (panel.peak_death_rate, "PercentPopulationDeseased"),
    (panel.region_peak_deaths, "TotalDeathCount"),
    (panel.region_total_deaths, "TotalDeathCount"),
    (films.film_prepare, "gross"),
]


@pytest.mark.parametrize("job, columns", RISING, ids=lambda x: getattr(x, "__name__", ""))
def test_rising(spark, job, columns):
    keys = [tuple((row[c] is not None, row[c]) for c in columns)
            for row in job(spark, data_dir("sf0.001")).select(*columns).collect()]
    assert len(set(keys)) > 1
    assert keys == sorted(keys)


@pytest.mark.parametrize("job, column", FALLING, ids=lambda x: getattr(x, "__name__", ""))
def test_falling_with_nulls_last(spark, job, column):
    keys = [(row[0] is None, -(row[0] or 0)) for row in job(spark, data_dir("sf0.001")).select(column).collect()]
    assert len(set(keys)) > 1
    assert keys == sorted(keys)


def test_location_search_finds_and_sorts(spark):
    rows = panel.location_name_search(spark, data_dir("sf0.001"), "kaka").collect()
    assert rows and all("kaka" in row.location.lower() for row in rows)
    keys = [(row.location, row.date) for row in rows]
    assert keys == sorted(keys)
