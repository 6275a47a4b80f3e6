"""Checks of the daily panels before anything is computed from them, and one clean panel of both.

Both panels are first reduced to one row per location and date, with a flag for
each broken rule; gaps and falling totals then need only that location's calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight.functions.text import strip_space, text_to_long
from ledgerlight.operators.stats import as_number
from ledgerlight.plans.panel import deaths, vaccinations
from ledgerlight.session import fresh_dir

#: Text columns that name things; every other text column holds a count.
NAMES = ("iso_code", "continent", "location")
#: Counts that are stored as numbers.
NUMBERS = ("total_cases", "new_cases", "new_tests", "total_tests")


def count_columns(panel: DataFrame) -> tuple[list[str], list[str]]:
    """The panel's counts that are stored as text, and those that are numbers."""
    texts = [f.name for f in panel.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in NAMES]
    return texts, [name for name in NUMBERS if name in panel.columns]


def _any(tests: list[Column]) -> Column:
    """Whether a test holds for some row of the group; NULL counts as no."""
    return F.max(F.greatest(F.lit(False), *[F.coalesce(test, F.lit(False)) for test in tests]))


def broken_rules(panel: DataFrame) -> DataFrame:
    """``location``, ``day`` and ``rule`` of every day that breaks a rule within one panel.

    ``repeated``: several rows for one date. ``missing``: no row on a day between
    the location's first and last. ``unreadable``: text that isn't a whole
    number. ``negative``: a count below 0. ``fell``: fewer total cases than at the
    latest earlier date that has a figure.
    """
    texts, numbers = count_columns(panel)
    text = {name: strip_space(name) for name in texts}
    total = as_number(panel, "total_cases") if "total_cases" in numbers else F.lit(None).cast("double")
    dates = panel.where("date IS NOT NULL").groupBy("location", "date").agg(
        (F.count(F.lit(1)) > 1).alias("repeated"),
        _any([~text[name].rlike("^(-?[0-9]+)?$") for name in texts]).alias("unreadable"),
        # As text, since a readable count may exceed 64 bits.
        _any([text[name].rlike("^-0*[1-9][0-9]*$") for name in texts]
             + [as_number(panel, name) < 0 for name in numbers]).alias("negative"),
        F.max(total).alias("total"))
    calendar = Window.partitionBy("location").orderBy("date")
    day = F.to_date("date")
    dates = dates.select(
        "location", day.alias("day"), "repeated", "unreadable", "negative",
        (F.col("total") < F.last("total", True).over(calendar.rowsBetween(Window.unboundedPreceding, -1))).alias("fell"),
        F.lead(day).over(calendar).alias("next"))
    rules = F.array_compact(F.array(*[F.when(F.col(rule), F.lit(rule)) for rule in ("repeated", "unreadable", "negative", "fell")]))
    broken = dates.select("location", "day", F.explode(rules).alias("rule"))
    gaps = dates.where(F.datediff("next", "day") > 1).select(
        "location", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"), F.lit("missing").alias("rule"))
    return broken.unionByName(gaps).distinct()


def panel_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule that a location's day breaks in either panel, each listed once.

    Besides the rules within a panel, ``unmatched`` lists vaccination days
    without a row of the same location and date in the deaths panel.
    """
    d, v = deaths(spark, data_dir), vaccinations(spark, data_dir)
    unmatched = (v.select("location", "date").join(d.select("location", "date"), ["location", "date"], "left_anti")
                 .select("location", F.to_date("date").alias("day"), F.lit("unmatched").alias("rule")).distinct())
    found = broken_rules(v).unionByName(unmatched).withColumn("panel", F.lit("vaccinations"))
    return (broken_rules(d).withColumn("panel", F.lit("deaths")).unionByName(found)
            .select("panel", "location", "day", "rule"))


def clean_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both panels as one table with a row per location and day, and numbers as numbers.

    Repeated rows become one, with the greatest value of each column. The table
    is written to ``clean`` under ``out_dir`` (a fresh folder by default), and
    counts that can't be read to ``unreadable``, with their table, location, day,
    column and text.
    """
    path = out_dir or fresh_dir(spark, "clean-panel")
    typed, unreadable = [], []
    for name, panel in (("covid_deaths", deaths(spark, data_dir)), ("covid_vaccinations", vaccinations(spark, data_dir))):
        texts, _ = count_columns(panel)
        keys = {"location": strip_space("location"), "day": F.to_date("date")}
        values = {c: text_to_long(c) if c in texts else F.col(c) if c in NAMES else as_number(panel, c)
                  for c in panel.columns if c not in ("location", "date")}
        typed.append(panel.select(*[column.alias(c) for c, column in (keys | values).items()]))
        unreadable.append(panel.select(
            F.lit(name).alias("source_table"), *[column.alias(c) for c, column in keys.items()],
            F.inline(F.filter(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"), text_to_long(c).alias("value"))
                                        for c in texts]), lambda cell: cell["text"].isNotNull() & cell["value"].isNull()))).drop("value"))
    unreadable[0].unionByName(unreadable[1]).write.parquet(f"{path}/unreadable")
    both = typed[0].unionByName(typed[1], allowMissingColumns=True)
    columns = [c for c in both.columns if c not in ("location", "day")]
    both.groupBy("location", "day").agg(*[F.max(c).alias(c) for c in columns]).write.parquet(f"{path}/clean")
    return spark.read.parquet(f"{path}/clean")


# --- the same results in SQL -----------------------------------------------
def _audit_sql(panel: str, texts: tuple[str, ...], numbers: tuple[str, ...]) -> str:
    table = f"covid_{panel}"
    bad = " OR ".join(f"NOT regexp_full_match(trim({c}), '(-?[0-9]+)?')" for c in texts)
    below = " OR ".join([f"regexp_full_match(trim({c}), '-0*[1-9][0-9]*')" for c in texts]
                        + [f"({c} < 0 AND NOT isnan({c}))" for c in numbers])
    each = f"SELECT DISTINCT '{panel}' AS panel, location, CAST(date AS DATE) AS day, "
    return (f"{each}'repeated' AS rule FROM (SELECT location, date FROM {table} GROUP BY ALL HAVING count(*) > 1) "
            f"UNION ALL {each}'unreadable' FROM {table} WHERE {bad} UNION ALL {each}'negative' FROM {table} WHERE {below} "
            f"UNION ALL SELECT '{panel}', location, day, 'missing' FROM (SELECT location, CAST(unnest(generate_series("
            f"min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS day FROM {table} GROUP BY location) "
            f"WHERE (location, day) NOT IN (SELECT (location, CAST(date AS DATE)) FROM {table})")


PANEL_QUALITY_AUDIT_SQL = (
    _audit_sql("deaths", ("total_deaths", "new_deaths", "icu_patients", "hosp_patients"), ("total_cases", "new_cases"))
    + " UNION ALL "
    + _audit_sql("vaccinations", ("new_vaccinations", "total_vaccinations", "people_vaccinated", "people_fully_vaccinated"),
                 ("new_tests", "total_tests"))
    + " UNION ALL SELECT DISTINCT 'deaths', location, CAST(date AS DATE), 'fell' FROM covid_deaths d WHERE total_cases < "
      "(SELECT arg_max(e.total_cases, e.date) FROM covid_deaths e WHERE e.location = d.location AND e.date < d.date "
      "AND e.total_cases IS NOT NULL AND NOT isnan(e.total_cases))"
    + " UNION ALL SELECT DISTINCT 'vaccinations', v.location, CAST(v.date AS DATE), 'unmatched' FROM covid_vaccinations v "
      "ANTI JOIN covid_deaths d ON v.location = d.location AND v.date = d.date")


def _count_sql(column: str) -> str:
    text = f"trim({column})"
    return (f"max(CASE WHEN {text} = '' THEN 0 WHEN regexp_full_match({text}, '-?[0-9]+') "
            f"THEN TRY_CAST({text} AS BIGINT) END) AS {column}")


_NUMBER_SQL = "max(CASE WHEN NOT isnan({c}) THEN {c} END) AS {c}"
CLEAN_PANEL_SQL = (
    "SELECT trim(location) AS location, CAST(date AS DATE) AS day, max(iso_code) AS iso_code, max(continent) AS continent, "
    + ", ".join(_count_sql(c) if c in ("total_deaths", "new_deaths", "icu_patients", "hosp_patients", "new_vaccinations",
                                       "total_vaccinations", "people_vaccinated", "people_fully_vaccinated")
                else _NUMBER_SQL.format(c=c) for c in (
        "population", "total_cases", "new_cases", "total_deaths", "new_deaths", "new_cases_per_million", "reproduction_rate",
        "icu_patients", "hosp_patients", "new_tests", "total_tests", "new_vaccinations", "total_vaccinations",
        "people_vaccinated", "people_fully_vaccinated", "positive_rate"))
    + " FROM (SELECT * FROM covid_deaths UNION ALL BY NAME SELECT * FROM covid_vaccinations) GROUP BY ALL")
