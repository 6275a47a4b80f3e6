"""Film catalogue study: missing-value profile, preparation, correlation of the
numeric features, the budget-gross regression line and the top-k reports.

Preparation keeps complete rows only (no NULL anywhere, no NaN in a double),
truncates budget and gross to whole numbers and reads the release year out
of the free-text release column. The statistics run on the prepared rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.text import first_year
from ledgerlight.operators import stats
from ledgerlight.session import fresh_dir
from ledgerlight.sources.tables import MOVIES_SCHEMA, read_table

# Numeric features of the correlation study, in matrix order.
FEATURES = ("year", "score", "votes", "budget", "gross", "runtime", "yearcorrect")
STRONG_BOUND = 0.5


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies", declared=True)


def prepare(df: DataFrame) -> DataFrame:
    """Complete rows, budget and gross truncated to bigint, ``yearcorrect`` added.

    An amount that 64 bits can't hold, an infinite one included, becomes NULL.
    """
    complete = stats.drop_incomplete(df)
    return complete.withColumns({
        "budget": F.col("budget").try_cast("long"),
        "gross": F.col("gross").try_cast("long"),
        "yearcorrect": first_year("released"),
    })


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(movies(spark, data_dir))


def movie_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and missing fraction of every film column."""
    return stats.column_profile(movies(spark, data_dir))


def film_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared films, highest gross first."""
    return (prepared(spark, data_dir)
            .select("name", "year", "released", "budget", "gross", "company", "yearcorrect")
            .orderBy(F.col("gross").desc()))


def top_grossing_films(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` highest-grossing prepared films, ranked from 1."""
    order = [F.col("gross").desc(), F.col("name").asc(), F.col("year").asc(),
             F.col("company").asc()]
    top = prepared(spark, data_dir).orderBy(*order).limit(n)
    # The window runs over the n rows left after the distributed top-n.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "name", "year", "budget", "gross", "company")


def top_companies(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` greatest distinct company names, in binary order."""
    return (prepared(spark, data_dir).select("company").distinct()
            .orderBy(F.col("company").desc()).limit(n))


def film_corr_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the numeric features (the heatmap's data)."""
    return stats.pearson_matrix(prepared(spark, data_dir), FEATURES)


def film_corr_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation matrix of the numeric features."""
    return stats.spearman_matrix(prepared(spark, data_dir), FEATURES)


def film_corr_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Kendall tau-b matrix of the numeric features."""
    return stats.kendall_matrix(prepared(spark, data_dir), FEATURES)


def film_corr_kendall_binned(spark: SparkSession, data_dir: str, bins: int = 64) -> DataFrame:
    """Approximate Kendall matrix over quantile bins, for very large tables."""
    return stats.kendall_binned_matrix(prepared(spark, data_dir), FEATURES, bins)


def film_corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered feature pair with its Pearson correlation, lowest first."""
    return stats.matrix_pairs(film_corr_pearson(spark, data_dir), FEATURES)


def strong_pairs(pairs: DataFrame, bound: float = STRONG_BOUND) -> DataFrame:
    return pairs.filter(F.col("corr") > bound).orderBy(F.col("corr").asc_nulls_last())


def film_corr_strong_pairs(spark: SparkSession, data_dir: str,
                           bound: float = STRONG_BOUND) -> DataFrame:
    """Feature pairs whose signed Pearson correlation exceeds ``bound``."""
    return strong_pairs(film_corr_pairs(spark, data_dir), bound)


def budget_gross_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least-squares line of gross on budget."""
    s = stats.linear_fit_stats(prepared(spark, data_dir), "budget", "gross")
    return s.select("slope", "intercept", "r2", "n")


def budget_gross_fitted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's budget and gross with the fitted gross and a 95% band."""
    return stats.fitted_points(prepared(spark, data_dir), "budget", "gross")


def film_correlation_study(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """The whole film analysis; returns the strongly correlated pairs.

    Its other results are tables in ``out_dir``, which must not hold any of
    them yet (a fresh folder by default): ``profile_raw`` and
    ``profile_complete``, the missing-value profiles before and after
    incomplete rows go; ``prepared`` films; the ``pearson`` matrix; and all
    ``pairs`` of features.
    """
    base = out_dir or fresh_dir(spark, "film-study")

    def stored(name: str, result: DataFrame) -> DataFrame:
        result.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    stored("profile_raw", movie_column_profile(spark, data_dir))
    stored("profile_complete", stats.column_profile(stats.drop_incomplete(movies(spark, data_dir))))
    stored("prepared", film_prepare(spark, data_dir))
    pearson = stored("pearson", film_corr_pearson(spark, data_dir))
    return strong_pairs(stored("pairs", stats.matrix_pairs(pearson, FEATURES)))


# --- the same results in SQL -----------------------------------------------
_COMPLETE = " AND ".join(
    f"{f.name} IS NOT NULL" + (f" AND NOT isnan({f.name})" if f.dataType.simpleString() == "double"
                              else "")
    for f in MOVIES_SCHEMA.fields)
_PREPARED = ("SELECT * REPLACE (CAST(trunc(budget) AS BIGINT) AS budget, "
             "CAST(trunc(gross) AS BIGINT) AS gross), "
             "CAST(nullif(regexp_extract(released, '[0-9]{4}'), '') AS INTEGER) AS yearcorrect "
             "FROM movies WHERE " + _COMPLETE)

MOVIE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS dtype, "
    f"avg(CASE WHEN {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else "")
    + " THEN 1.0 ELSE 0.0 END) AS null_fraction FROM movies"
    for f in MOVIES_SCHEMA.fields)
FILM_PREPARE_SQL = ("SELECT name, year, released, budget, gross, company, yearcorrect FROM ("
                    + _PREPARED + ")")
TOP_GROSSING_FILMS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY gross DESC, name, year, company) AS INTEGER) AS rank, "
    "name, year, budget, gross, company FROM (" + _PREPARED + ") "
    "ORDER BY gross DESC, name, year, company LIMIT 5")
TOP_COMPANIES_SQL = ("SELECT DISTINCT company FROM (" + _PREPARED + ") "
                     "ORDER BY company DESC LIMIT 5")
_PEARSON_CELL = ("CASE WHEN isnan(corr({b}, {a})) THEN NULL ELSE corr({b}, {a}) END")
FILM_CORR_PEARSON_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS feature, "
    + ", ".join((f"CASE WHEN var_pop({a}) > 0 THEN 1.0 END" if a == b
                 else _PEARSON_CELL.format(a=f"CAST({a} AS DOUBLE)", b=f"CAST({b} AS DOUBLE)"))
                + f" AS {b}" for b in FEATURES)
    + " FROM (" + _PREPARED + ")" for a in FEATURES)
FILM_CORR_PAIRS_SQL = (
    "SELECT feature AS feature_a, name AS feature_b, value AS corr FROM ("
    + FILM_CORR_PEARSON_SQL + ") UNPIVOT INCLUDE NULLS (value FOR name IN ("
    + ", ".join(FEATURES) + "))")
FILM_CORR_STRONG_PAIRS_SQL = ("SELECT * FROM (" + FILM_CORR_PAIRS_SQL + ") WHERE corr > 0.5")
FILM_CORRELATION_STUDY_SQL = FILM_CORR_STRONG_PAIRS_SQL
BUDGET_GROSS_FIT_SQL = (
    "SELECT CASE WHEN regr_count(gross, budget) >= 2 AND regr_sxx(gross, budget) > 0 "
    "THEN regr_slope(gross, budget) END AS slope, "
    "CASE WHEN regr_count(gross, budget) >= 2 AND regr_sxx(gross, budget) > 0 "
    "THEN regr_intercept(gross, budget) END AS intercept, "
    "CASE WHEN regr_sxx(gross, budget) > 0 AND regr_syy(gross, budget) > 0 "
    "THEN regr_r2(gross, budget) END AS r2, regr_count(gross, budget) AS n FROM ("
    "SELECT CAST(budget AS DOUBLE) AS budget, CAST(gross AS DOUBLE) AS gross FROM ("
    + _PREPARED + "))")

# Rank statistics stated by brute force: window ranks for Spearman, and every
# row pair for Kendall, over the rows where both features are present.
_PAIR_ROWS = ("SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM (" + _PREPARED
              + ") WHERE {a} IS NOT NULL AND {b} IS NOT NULL")
_SPEARMAN_CELL = (
    "(SELECT CASE WHEN isnan(corr(rx, ry)) THEN NULL ELSE corr(rx, ry) END FROM ("
    "SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx, "
    "rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM ("
    + _PAIR_ROWS + ")))")
_KENDALL_CELL = (
    "(SELECT CASE WHEN (count(*) - sum(CASE WHEN p.x = q.x THEN 1 ELSE 0 END)) "
    "* (count(*) - sum(CASE WHEN p.y = q.y THEN 1 ELSE 0 END)) > 0 "
    "THEN sum(sign(p.x - q.x) * sign(p.y - q.y)) / sqrt(CAST((count(*) - "
    "sum(CASE WHEN p.x = q.x THEN 1 ELSE 0 END)) AS DOUBLE) * (count(*) - "
    "sum(CASE WHEN p.y = q.y THEN 1 ELSE 0 END))) END "
    "FROM (SELECT row_number() OVER () AS id, * FROM (" + _PAIR_ROWS + ")) p "
    "JOIN (SELECT row_number() OVER () AS id, * FROM (" + _PAIR_ROWS + ")) q ON p.id < q.id)")
_DIAGONAL_CELL = ("(SELECT CASE WHEN min({a}) < max({a}) THEN 1.0 END FROM (" + _PREPARED + "))")


def _matrix_sql(cell: str) -> str:
    rows = []
    for a in FEATURES:
        cells = []
        for b in FEATURES:
            sql = (_DIAGONAL_CELL.replace("{a}", a) if a == b
                   else cell.replace("{a}", a).replace("{b}", b))
            cells.append(f"{sql} AS {b}")
        rows.append(f"SELECT '{a}' AS feature, " + ", ".join(cells))
    return " UNION ALL ".join(rows)


FILM_CORR_SPEARMAN_SQL = _matrix_sql(_SPEARMAN_CELL)
FILM_CORR_KENDALL_SQL = _matrix_sql(_KENDALL_CELL)
BUDGET_GROSS_FITTED_POINTS_SQL = (
    "WITH p AS (" + _PREPARED + "), "
    "s AS (SELECT regr_count(gross, budget) AS n, regr_sxx(gross, budget) AS sxx, "
    "regr_syy(gross, budget) AS syy, regr_sxy(gross, budget) AS sxy, "
    "regr_avgx(gross, budget) AS mx, regr_avgy(gross, budget) AS my FROM p), "
    "f AS (SELECT CAST(budget AS DOUBLE) AS x, CAST(gross AS DOUBLE) AS y, n, sxx, syy, sxy, mx, "
    "CASE WHEN n >= 2 AND sxx > 0 THEN (my - sxy / sxx * mx) + sxy / sxx * CAST(budget AS DOUBLE) "
    "END AS fit FROM p, s) "
    "SELECT x, y, fit, "
    "CASE WHEN n >= 3 AND sxx > 0 THEN fit - 1.96 * sqrt(greatest((syy - sxy * sxy / sxx) / (n - 2), 0)) "
    "* sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) END AS lo, "
    "CASE WHEN n >= 3 AND sxx > 0 THEN fit + 1.96 * sqrt(greatest((syy - sxy * sxy / sxx) / (n - 2), 0)) "
    "* sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) END AS hi FROM f")
