"""Trends in the daily panels: averages over calendar weeks, and how deadly cases were as vaccination rose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.numeric import percent, ratio
from ledgerlight.functions.text import text_to_long
from ledgerlight.operators.stats import as_number
from ledgerlight.plans.panel import deaths
from ledgerlight.plans.panel_quality import CLEAN_PANEL_SQL, clean_panel

#: Calendar days in the average.
WEEK = 7


def cases_week_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day, new cases and deaths a day over the last seven calendar days.

    Many countries report once a week. Days without a row or a figure count as
    0, and the first six days of a country have no average yet.
    """
    d = deaths(spark, data_dir).where("continent IS NOT NULL AND date IS NOT NULL").dropDuplicates(["location", "date"])
    days = d.groupBy("location", F.to_date("date").alias("day")).agg(
        F.sum(as_number(d, "new_cases")).alias("cases"), F.sum(text_to_long("new_deaths")).alias("deaths"),
        F.max(as_number(d, "population")).alias("population"))
    days = days.withColumn("number", F.unix_date("day"))
    calendar = Window.partitionBy("location").orderBy("number")
    week = calendar.rangeBetween(1 - WEEK, Window.currentRow)
    whole = F.col("number") - F.first("number").over(calendar.rowsBetween(Window.unboundedPreceding, 0)) >= WEEK - 1

    def average(name: str):
        return F.when(whole, F.coalesce(F.sum(name).over(week), F.lit(0)) / WEEK)
    return (days.select("location", "day", average("cases").alias("cases_week_avg"), average("deaths").alias("deaths_week_avg"),
                        "population")
            .select("location", "day", "cases_week_avg", "deaths_week_avg",
                    (ratio("cases_week_avg", "population") * 1_000_000).alias("cases_per_million")))


def fatality_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per case of all countries' days, by the share of people fully vaccinated at the time.

    Bands are ten percent wide and named by their lower end. A day without a
    vaccination figure takes the country's latest earlier one, or 0.
    """
    whole = Window.partitionBy("location")
    so_far = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vaccinated = F.coalesce(F.last("people_fully_vaccinated", True).over(so_far), F.lit(0)).cast("double")
    days = (clean_panel(spark, data_dir)
            .select("continent", "new_cases", "new_deaths", vaccinated.alias("vaccinated"), F.max("population").over(whole).alias("people"))
            .where("continent IS NOT NULL AND people > 0"))
    return (days.groupBy((F.floor(F.col("vaccinated") * 10 / F.col("people")) * 10).try_cast("int").alias("coverage_band"))
            .agg(F.count(F.lit(1)).alias("country_days"), F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"))
            .withColumn("death_percentage", percent("deaths", "cases")))


# --- the same results in SQL -----------------------------------------------
FATALITY_BY_COVERAGE_SQL = (
    "WITH d AS (SELECT *, max(population) OVER (PARTITION BY location) AS people, coalesce(last_value(people_fully_vaccinated "
    "IGNORE NULLS) OVER (PARTITION BY location ORDER BY day ROWS UNBOUNDED PRECEDING), 0) AS vaccinated FROM (" + CLEAN_PANEL_SQL + ")) "
    "SELECT CAST(floor(CAST(vaccinated AS DOUBLE) * 10 / people) * 10 AS INTEGER) AS coverage_band, count(*) AS country_days, "
    "sum(new_cases) AS cases, CAST(sum(new_deaths) AS BIGINT) AS deaths, CASE WHEN sum(new_cases) <> 0 "
    "THEN sum(new_deaths) / sum(new_cases) * 100 END AS death_percentage FROM d WHERE continent IS NOT NULL AND people > 0 GROUP BY 1")
CASES_WEEK_AVERAGE_SQL = (
    "WITH d AS (SELECT location, CAST(date AS DATE) AS day, sum(CASE WHEN NOT isnan(new_cases) THEN new_cases END) AS cases, "
    "sum(CASE WHEN trim(new_deaths) = '' THEN 0 WHEN regexp_full_match(trim(new_deaths), '-?[0-9]+') "
    "THEN CAST(trim(new_deaths) AS BIGINT) END) AS deaths, max(CASE WHEN NOT isnan(population) THEN population END) AS population "
    "FROM (SELECT DISTINCT ON (location, date) * FROM covid_deaths WHERE continent IS NOT NULL) GROUP BY ALL), "
    "w AS (SELECT *, day - min(day) OVER (PARTITION BY location) >= 6 AS whole, "
    "coalesce(sum(cases) OVER week, 0) / 7 AS c, coalesce(sum(deaths) OVER week, 0) / 7 AS e FROM d "
    "WINDOW week AS (PARTITION BY location ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)) "
    "SELECT location, day, CASE WHEN whole THEN c END AS cases_week_avg, CASE WHEN whole THEN e END AS deaths_week_avg, "
    "CASE WHEN whole AND population <> 0 THEN c / population * 1000000 END AS cases_per_million FROM w")
