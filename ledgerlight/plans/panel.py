"""Daily epidemic panel: rates, peaks, running dose totals and dashboard extracts.

Inputs are two daily panels keyed by (location, date): ``covid_deaths`` and
``covid_vaccinations``. Country rows carry a continent; roll-up rows (World,
continents, income groups) have a NULL continent and repeat the people of the
countries, so country sums always filter on ``continent IS NOT NULL``.

Counts stored as text are read with ``text_to_long``: white space ignored,
``''`` as 0, anything else that is not an integer as NULL. Divisions never
fail: a zero or missing denominator gives NULL.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.numeric import half_toward_zero, percent
from ledgerlight.functions.text import equals_loosely, in_loosely, text_to_long
from ledgerlight.session import fresh_dir
from ledgerlight.sources.tables import read_table

# The country the single-country reports look at when none is given.
DEFAULT_LOCATION = "Kakaka"
# Roll-up rows the peak-deaths report covers: the world and six continents.
WORLD_AND_CONTINENTS = ("World", "North America", "South America", "Asia",
                        "Europe", "Africa", "Oceania")
# Roll-up rows left out of the regional death totals.
NOT_REGIONS = ("World", "European Union", "International")


def _country():
    return F.col("continent").isNotNull()


def _rollup():
    return F.col("continent").isNull()


def deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "covid_deaths")


def vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "covid_vaccinations")


def _by_location_date(df: DataFrame, location: str = "location") -> DataFrame:
    return df.orderBy(F.col(location).asc_nulls_first(), F.col("date").asc_nulls_first())


# --- browsing --------------------------------------------------------------

def deaths_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deaths panel unchanged, ordered by location and date."""
    return _by_location_date(deaths(spark, data_dir))


def vaccinations_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vaccinations panel unchanged, ordered by location and date."""
    return _by_location_date(vaccinations(spark, data_dir))


def panel_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country rows reduced to the six columns the analysis starts from."""
    return _by_location_date(
        deaths(spark, data_dir).filter(_country())
        .select("location", "date", "total_cases", "new_cases", "total_deaths", "population"))


def cases_deaths_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country rows with population, cumulative cases and cumulative deaths."""
    return _by_location_date(
        deaths(spark, data_dir).filter(_country())
        .select(F.col("location").alias("Location"), "date", "population",
                "total_cases", "total_deaths"), "Location")


def location_name_search(spark: SparkSession, data_dir: str,
                         fragment: str = "states") -> DataFrame:
    """Panel rows whose location contains ``fragment``, ignoring case."""
    hit = F.contains(F.lower(F.col("location")), F.lit(fragment.lower()))
    return _by_location_date(
        deaths(spark, data_dir).filter(hit)
        .select("location", "date", "continent", "total_cases", "new_cases"))


# --- daily rates -----------------------------------------------------------

def death_percentage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day, cumulative deaths as a percentage of cumulative cases."""
    d = deaths(spark, data_dir).filter(_country())
    return _by_location_date(d.select(
        F.col("location").alias("Location"), "date", "total_cases", "total_deaths",
        percent(text_to_long("total_deaths"), "total_cases").alias("DeathPercentage")),
        "Location")


def case_fatality_daily(spark: SparkSession, data_dir: str,
                        loc: str = DEFAULT_LOCATION) -> DataFrame:
    """For one country, each day's deaths as a percentage of cases, to 2 places."""
    d = deaths(spark, data_dir).filter(_country() & equals_loosely("location", loc))
    return d.select(
        "location", "date", "total_cases", "total_deaths",
        F.round(percent(text_to_long("total_deaths"), "total_cases"), 2).alias("DeathsToCases"),
    ).orderBy("date")


def infection_rate_daily(spark: SparkSession, data_dir: str,
                         loc: str = DEFAULT_LOCATION) -> DataFrame:
    """For one country, each day's cumulative cases as a percentage of population."""
    d = deaths(spark, data_dir).filter(_country() & equals_loosely("location", loc))
    return d.select(
        "location", "date", "total_cases", "population",
        F.round(percent("total_cases", "population"), 2).alias("CasesToPopulation"),
    ).orderBy("date")


# --- peaks and totals ------------------------------------------------------

def peak_infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the highest case count and its share of the population."""
    g = (deaths(spark, data_dir).filter(_country())
         .groupBy("location", "population")
         .agg(F.max("total_cases").alias("TotalInfectionCount")))
    return (g.withColumn("PercentPopulationInfected", percent("TotalInfectionCount", "population"))
            .orderBy(F.col("PercentPopulationInfected").desc_nulls_last()))


def peak_death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the highest death count (read as an integer) and its share."""
    g = (deaths(spark, data_dir).filter(_country())
         .groupBy("location", "population")
         .agg(F.max(text_to_long("total_deaths")).alias("TotalDeathCount")))
    return (g.withColumn("PercentPopulationDeseased", percent("TotalDeathCount", "population"))
            .orderBy(F.col("PercentPopulationDeseased").desc_nulls_last()))


def region_peak_deaths(spark: SparkSession, data_dir: str,
                       regions: Sequence[str] = WORLD_AND_CONTINENTS) -> DataFrame:
    """Highest cumulative deaths of the listed roll-up regions."""
    d = deaths(spark, data_dir).filter(_rollup() & in_loosely("location", regions))
    return (d.groupBy("location").agg(F.max(text_to_long("total_deaths")).alias("TotalDeathCount"))
            .orderBy(F.col("TotalDeathCount").desc_nulls_last()))


def global_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, new cases and deaths summed over countries, and their ratio."""
    g = (deaths(spark, data_dir).filter(_country()).groupBy("date")
         .agg(F.sum("new_cases").alias("total_cases"),
              F.sum(text_to_long("new_deaths")).alias("total_deaths")))
    return (g.withColumn("DeathPercentage", percent("total_deaths", "total_cases"))
            .orderBy("date"))


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: new cases and deaths over all country rows, and their ratio."""
    g = (deaths(spark, data_dir).filter(_country())
         .agg(F.sum("new_cases").alias("total_cases"),
              F.sum(text_to_long("new_deaths")).alias("total_deaths")))
    return g.withColumn("DeathPercentage", percent("total_deaths", "total_cases"))


def global_totals_check(spark: SparkSession, data_dir: str,
                        total_label: str = "World") -> DataFrame:
    """Country-summed totals beside the totals on the world roll-up rows, in one pass."""
    world = _rollup() & equals_loosely("location", total_label)
    deaths_n = text_to_long("new_deaths")
    g = deaths(spark, data_dir).agg(
        F.sum(F.when(_country(), F.col("new_cases"))).alias("country_cases"),
        F.sum(F.when(_country(), deaths_n)).alias("country_deaths"),
        F.sum(F.when(world, F.col("new_cases"))).alias("world_cases"),
        F.sum(F.when(world, deaths_n)).alias("world_deaths"))
    return g.select(
        "country_cases", "country_deaths",
        percent("country_deaths", "country_cases").alias("country_death_percentage"),
        "world_cases", "world_deaths",
        percent("world_deaths", "world_cases").alias("world_death_percentage"))


def region_total_deaths(spark: SparkSession, data_dir: str,
                        exclude: Sequence[str] = NOT_REGIONS) -> DataFrame:
    """Total deaths per roll-up region, leaving out the listed aggregates."""
    d = deaths(spark, data_dir).filter(_rollup() & ~in_loosely("location", exclude))
    return (d.groupBy("location").agg(F.sum(text_to_long("new_deaths")).alias("TotalDeathCount"))
            .orderBy(F.col("TotalDeathCount").desc_nulls_last()))


def infection_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location (roll-ups included), highest case count and infected share."""
    g = (deaths(spark, data_dir).groupBy("location", "population")
         .agg(F.max("total_cases").alias("HighestInfectionCount"),
              F.max(percent("total_cases", "population")).alias("PercentPopulationInfected")))
    return (g.select(F.col("location").alias("Location"), F.col("population").alias("Population"),
                     "HighestInfectionCount", "PercentPopulationInfected")
            .orderBy(F.col("PercentPopulationInfected").desc_nulls_last()))


def infection_by_location_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and day (roll-ups included), case count and infected share."""
    g = (deaths(spark, data_dir).groupBy("location", "population", "date")
         .agg(F.max("total_cases").alias("HighestInfectionCount"),
              F.max(percent("total_cases", "population")).alias("PercentPopulationInfected")))
    return (g.select(F.col("location").alias("Location"), F.col("population").alias("Population"),
                     "date", "HighestInfectionCount", "PercentPopulationInfected")
            .orderBy(F.col("PercentPopulationInfected").desc_nulls_last()))


# --- joined panels and running dose totals ---------------------------------

def joined_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country rows of the deaths panel joined to the same day's vaccinations."""
    d = deaths(spark, data_dir).filter(_country()).select("continent", "location", "date", "population")
    v = vaccinations(spark, data_dir).select("location", "date", "new_vaccinations",
                                             "total_vaccinations")
    return d.join(v, ["location", "date"], "inner")


def with_running_doses(joined: DataFrame, out: str = "VaxDoseRollingCount") -> DataFrame:
    """Add the per-location running total of doses (same-date rows share it).

    A location has about one row a day, so its rows fit one window.
    """
    frame = (Window.partitionBy("location").orderBy("date")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.withColumn(out, F.sum(text_to_long("new_vaccinations")).over(frame))


def doses_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country days joined to the same day's new vaccination doses."""
    j = joined_doses(spark, data_dir)
    return _by_location_date(j.select("continent", "location", "date", "population",
                                      "new_vaccinations"))


def _doses_running_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    r = with_running_doses(joined_doses(spark, data_dir))
    return r.select("continent", "location", "date", "population", "new_vaccinations",
                    "VaxDoseRollingCount")


def doses_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined country days with a running total of vaccine doses per location."""
    return _by_location_date(_doses_running_rows(spark, data_dir))


def _coverage(rows: DataFrame, running: str) -> DataFrame:
    g = (rows.groupBy("continent", "location", "population")
         .agg(F.max(running).alias("TotalDoses")))
    return g.select(
        F.col("continent").alias("Continent"), F.col("location").alias("Location"),
        F.col("population").alias("Population"), "TotalDoses",
        F.round(percent(half_toward_zero("TotalDoses"), "population"), 4)
        .alias("PercentageWith2Doses"),
    ).orderBy("Location")


def two_dose_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, total doses and the share of people two doses each would cover.

    Only the running totals are needed, not the rows beside them, so the
    joined rows collapse once to one step per (location, date, continent,
    population). A RANGE frame over that compact calendar gives every step
    its location's running total (same-date steps are peers and share it),
    and the maximum per country follows directly: one join, no join-back.
    """
    j = joined_doses(spark, data_dir)
    steps = (j.groupBy("location", "date", "continent", "population")
             .agg(F.sum(text_to_long("new_vaccinations")).alias("_step")))
    frame = (Window.partitionBy("location").orderBy("date")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return _coverage(steps.withColumn("VaxDoseRollingCount", F.sum("_step").over(frame)),
                     "VaxDoseRollingCount")


STAGING_COLUMNS = ("Continent STRING, Location STRING, Date TIMESTAMP_NTZ, "
                   "Population DOUBLE, New_Vaccinations DOUBLE, TotalDosesRollingCount BIGINT")


def two_dose_coverage_staged(spark: SparkSession, data_dir: str,
                             table: str = "PercentPopulationVaccinated",
                             location: str | None = None) -> DataFrame:
    """Two-dose coverage computed through a typed, recreated staging table.

    The staging table is dropped if present, created empty with declared
    types under the shared folder, filled by position, and the coverage is
    aggregated from what was stored.
    """
    from ledgerlight.sources.staging import insert_by_position, recreate_table
    from ledgerlight.functions.text import text_to_double

    path = location or fresh_dir(spark, "staging-" + table.lower())
    recreate_table(spark, table, STAGING_COLUMNS, path)
    rows = with_running_doses(joined_doses(spark, data_dir), "TotalDosesRollingCount")
    insert_by_position(rows.select(
        "continent", "location", "date", "population",
        text_to_double("new_vaccinations").alias("new_vaccinations"),
        "TotalDosesRollingCount"), table)
    stored = spark.table(table).select(
        F.col("Continent").alias("continent"), F.col("Location").alias("location"),
        F.col("Population").alias("population"), "TotalDosesRollingCount")
    return _coverage(stored, "TotalDosesRollingCount")


def doses_running_view(spark: SparkSession, data_dir: str,
                       name: str = "RollingCountDosesGiven") -> DataFrame:
    """Publish the joined rows with running dose totals as a named view."""
    from ledgerlight.sources.staging import replace_view

    return replace_view(spark, name, _doses_running_rows(spark, data_dir))


def reported_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day, the reported cumulative vaccinations (greatest text)."""
    g = (joined_doses(spark, data_dir)
         .groupBy("continent", "location", "date", "population")
         .agg(F.max("total_vaccinations").alias("RollingPeopleVaccinated")))
    return g.orderBy("continent", "location", "date")


def vaccinated_percent_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined country days with running doses as a percentage of population."""
    r = _doses_running_rows(spark, data_dir)
    return r.select(
        F.col("continent").alias("Continent"), F.col("location").alias("Location"),
        F.col("date").alias("Date"), F.col("population").alias("Population"),
        F.col("new_vaccinations").alias("New_Vaccinations"),
        F.col("VaxDoseRollingCount").alias("RollingPeopleVaccinated"),
        percent("VaxDoseRollingCount", "population").alias("PercentPeopleVaccinated"))


# --- dashboard export ------------------------------------------------------

DASHBOARD_EXTRACTS = {
    "global_totals": global_totals,
    "region_total_deaths": region_total_deaths,
    "infection_by_location": infection_by_location,
    "infection_by_location_date": infection_by_location_date,
    "reported_vaccinations": reported_vaccinations,
    "vaccinated_percent_daily": vaccinated_percent_daily,
    "cases_deaths_series": cases_deaths_series,
}


def dashboard_extract_export(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write each dashboard extract as its own Parquet table for a reporting tool.

    Returns one row per extract with its name, stored row count and path,
    counted from the tables as written.
    """
    base = out_dir or fresh_dir(spark, "dashboard")
    summaries = []
    for name, job in DASHBOARD_EXTRACTS.items():
        path = f"{base}/{name}"
        job(spark, data_dir).write.mode("overwrite").parquet(path)
        summaries.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("extract"), "rows", F.lit(path).alias("path")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


# --- the same results in SQL -----------------------------------------------
# Integer read of a count stored as text, as SQL: blank is 0, bad text NULL.
_INT = ("(CASE WHEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '' THEN 0 "
        "WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '-?[0-9]+') "
        "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS BIGINT) END)")
_PCT = "(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0) * 100)"

DEATHS_BROWSE_SQL = "SELECT * FROM covid_deaths"
VACCINATIONS_BROWSE_SQL = "SELECT * FROM covid_vaccinations"
PANEL_BASE_SQL = ("SELECT location, date, total_cases, new_cases, total_deaths, population "
                  "FROM covid_deaths WHERE continent IS NOT NULL")
CASES_DEATHS_SERIES_SQL = ("SELECT location AS Location, date, population, total_cases, "
                           "total_deaths FROM covid_deaths WHERE continent IS NOT NULL")
LOCATION_NAME_SEARCH_SQL = ("SELECT location, date, continent, total_cases, new_cases "
                            "FROM covid_deaths WHERE contains(lower(location), 'states')")
DEATH_PERCENTAGE_DAILY_SQL = (
    "SELECT location AS Location, date, total_cases, total_deaths, "
    + _PCT.format(a=_INT.format(c="total_deaths"), b="total_cases")
    + " AS DeathPercentage FROM covid_deaths WHERE continent IS NOT NULL")
CASE_FATALITY_DAILY_SQL = (
    "SELECT location, date, total_cases, total_deaths, round("
    + _PCT.format(a=_INT.format(c="total_deaths"), b="total_cases")
    + ", 2) AS DeathsToCases FROM covid_deaths WHERE continent IS NOT NULL "
    f"AND lower(rtrim(location)) = '{DEFAULT_LOCATION.lower()}'")
INFECTION_RATE_DAILY_SQL = (
    "SELECT location, date, total_cases, population, round("
    + _PCT.format(a="total_cases", b="population")
    + ", 2) AS CasesToPopulation FROM covid_deaths WHERE continent IS NOT NULL "
    f"AND lower(rtrim(location)) = '{DEFAULT_LOCATION.lower()}'")
PEAK_INFECTION_RATE_SQL = (
    "SELECT location, population, max(total_cases) AS TotalInfectionCount, "
    + _PCT.format(a="max(total_cases)", b="population")
    + " AS PercentPopulationInfected FROM covid_deaths WHERE continent IS NOT NULL "
    "GROUP BY location, population")
PEAK_DEATH_RATE_SQL = (
    "SELECT location, population, max(" + _INT.format(c="total_deaths") + ") AS TotalDeathCount, "
    + _PCT.format(a="max(" + _INT.format(c="total_deaths") + ")", b="population")
    + " AS PercentPopulationDeseased FROM covid_deaths WHERE continent IS NOT NULL "
    "GROUP BY location, population")
REGION_PEAK_DEATHS_SQL = (
    "SELECT location, max(" + _INT.format(c="total_deaths") + ") AS TotalDeathCount "
    "FROM covid_deaths WHERE continent IS NULL AND lower(rtrim(location)) IN "
    "('world', 'north america', 'south america', 'asia', 'europe', 'africa', 'oceania') "
    "GROUP BY location")
GLOBAL_DAILY_SQL = (
    "SELECT date, total_cases, total_deaths, "
    + _PCT.format(a="total_deaths", b="total_cases") + " AS DeathPercentage FROM ("
    "SELECT date, sum(new_cases) AS total_cases, CAST(sum("
    + _INT.format(c="new_deaths") + ") AS BIGINT) AS total_deaths "
    "FROM covid_deaths WHERE continent IS NOT NULL GROUP BY date)")
GLOBAL_TOTALS_SQL = (
    "SELECT total_cases, total_deaths, "
    + _PCT.format(a="total_deaths", b="total_cases") + " AS DeathPercentage FROM ("
    "SELECT sum(new_cases) AS total_cases, CAST(sum(" + _INT.format(c="new_deaths")
    + ") AS BIGINT) AS total_deaths FROM covid_deaths WHERE continent IS NOT NULL)")
GLOBAL_TOTALS_CHECK_SQL = (
    "SELECT country_cases, country_deaths, "
    + _PCT.format(a="country_deaths", b="country_cases") + " AS country_death_percentage, "
    "world_cases, world_deaths, "
    + _PCT.format(a="world_deaths", b="world_cases") + " AS world_death_percentage FROM ("
    "SELECT sum(CASE WHEN continent IS NOT NULL THEN new_cases END) AS country_cases, "
    "CAST(sum(CASE WHEN continent IS NOT NULL THEN " + _INT.format(c="new_deaths")
    + " END) AS BIGINT) AS country_deaths, "
    "sum(CASE WHEN continent IS NULL AND lower(rtrim(location)) = 'world' THEN new_cases END) "
    "AS world_cases, CAST(sum(CASE WHEN continent IS NULL AND lower(rtrim(location)) = 'world' "
    "THEN " + _INT.format(c="new_deaths") + " END) AS BIGINT) AS world_deaths FROM covid_deaths)")
REGION_TOTAL_DEATHS_SQL = (
    "SELECT location, CAST(sum(" + _INT.format(c="new_deaths") + ") AS BIGINT) AS TotalDeathCount "
    "FROM covid_deaths WHERE continent IS NULL AND lower(rtrim(location)) NOT IN "
    "('world', 'european union', 'international') GROUP BY location")
INFECTION_BY_LOCATION_SQL = (
    "SELECT location AS Location, population AS Population, "
    "max(total_cases) AS HighestInfectionCount, max("
    + _PCT.format(a="total_cases", b="population") + ") AS PercentPopulationInfected "
    "FROM covid_deaths GROUP BY location, population")
INFECTION_BY_LOCATION_DATE_SQL = (
    "SELECT location AS Location, population AS Population, date, "
    "max(total_cases) AS HighestInfectionCount, max("
    + _PCT.format(a="total_cases", b="population") + ") AS PercentPopulationInfected "
    "FROM covid_deaths GROUP BY location, population, date")

_JOINED = ("SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations, "
           "v.total_vaccinations FROM covid_deaths d JOIN covid_vaccinations v "
           "ON d.location = v.location AND d.date = v.date WHERE d.continent IS NOT NULL")
_RUNNING = ("SELECT continent, location, date, population, new_vaccinations, CAST(sum("
            + _INT.format(c="new_vaccinations")
            + ") OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS VaxDoseRollingCount "
            "FROM (" + _JOINED + ")")

DOSES_DAILY_SQL = ("SELECT continent, location, date, population, new_vaccinations FROM ("
                   + _JOINED + ")")
DOSES_RUNNING_SQL = _RUNNING
DOSES_RUNNING_VIEW_SQL = _RUNNING
TWO_DOSE_COVERAGE_SQL = (
    "SELECT continent AS Continent, location AS Location, population AS Population, "
    "max(VaxDoseRollingCount) AS TotalDoses, round("
    + _PCT.format(a="(max(VaxDoseRollingCount) // 2)", b="population")
    + ", 4) AS PercentageWith2Doses FROM (" + _RUNNING + ") "
    "GROUP BY continent, location, population")
TWO_DOSE_COVERAGE_STAGED_SQL = TWO_DOSE_COVERAGE_SQL
REPORTED_VACCINATIONS_SQL = (
    "SELECT continent, location, date, population, max(total_vaccinations) "
    "AS RollingPeopleVaccinated FROM (" + _JOINED + ") "
    "GROUP BY continent, location, date, population")
VACCINATED_PERCENT_DAILY_SQL = (
    "SELECT continent AS Continent, location AS Location, date AS Date, "
    "population AS Population, new_vaccinations AS New_Vaccinations, "
    "VaxDoseRollingCount AS RollingPeopleVaccinated, "
    + _PCT.format(a="VaxDoseRollingCount", b="population")
    + " AS PercentPeopleVaccinated FROM (" + _RUNNING + ")")
