"""What goes with a film's gross revenue, and forecasts of it learned from earlier films."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.plans.films import prepared

#: Last year of the films that the model learns from.
LAST_TRAINING_YEAR = 2015
#: Money and votes span many orders of magnitude, so their logarithms are used.
AMOUNTS, NUMBERS, LABELS = ("budget", "votes"), ("score", "runtime", "year"), ("genre", "rating")
#: Hash buckets for genre and rating, and the weight against large coefficients.
BUCKETS, PENALTY = 64, 0.001
#: Largest forecast, as the logarithm of a 64-bit amount.
_TOP = 43.0


def _finite(name: str, top: float) -> Column:
    """The value as a double, within bounds, so that an odd one can't upset a sum."""
    return F.greatest(F.lit(-top), F.least(F.lit(top), F.coalesce(F.col(name).cast("double"), F.lit(0.0))))


def _with_features(films: DataFrame) -> DataFrame:
    return films.withColumns(
        {f"x_{name}": F.log1p(F.greatest(F.lit(0.0), _finite(name, 1e18))) for name in AMOUNTS}
        | {f"x_{name}": _finite(name, 1e4) for name in NUMBERS})


def gross_forecast(films: DataFrame, last_year: int = LAST_TRAINING_YEAR) -> DataFrame:
    """``films`` after ``last_year`` with ``predicted_gross``, learned from the films up to that year.

    A linear model of the gross's logarithm over the logarithms of budget and
    votes, and over score, runtime, year, genre and rating, is fitted in one
    pass over the earlier films. The gross of later films is never read.
    Without earlier films the forecast is 0.
    """
    train = _with_features(films.where(F.col("year") <= last_year).where("gross >= 0")).withColumn("label", F.log1p("gross"))
    later = films.where(F.col("year") > last_year)
    if train.isEmpty():
        return later.withColumn("predicted_gross", F.lit(0.0))
    inputs = [f"x_{name}" for name in (*AMOUNTS, *NUMBERS)]
    model = Pipeline(stages=[
        FeatureHasher(inputCols=list(LABELS), outputCol="x_labels", numFeatures=BUCKETS),
        VectorAssembler(inputCols=[*inputs, "x_labels"], outputCol="features"),
        LinearRegression(solver="normal", regParam=PENALTY, predictionCol="x_forecast"),
    ]).fit(train)
    forecast = F.expm1(F.greatest(F.lit(0.0), F.least(F.lit(_TOP), F.nanvl("x_forecast", F.lit(0.0)))))
    return model.transform(_with_features(later)).withColumn("predicted_gross", forecast).select(*films.columns, "predicted_gross")


def film_gross_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gross of each prepared film after 2015, beside what earlier films let one expect."""
    return gross_forecast(prepared(spark, data_dir)).select("name", "year", "gross", "predicted_gross")


#: Features whose own part in the gross is told apart.
DRIVERS = ("year", "score", "votes", "budget", "runtime")


def own_correlations(covariance: np.ndarray, rows: int) -> list[tuple[float | None, float | None]]:
    """For each variable but the last, its correlation with the last one, plain and with the others held fixed.

    The second is the correlation of what is left of both after a least-squares
    fit on the other variables; NULL if nothing is left, or from too few rows.
    """
    last, found = len(covariance) - 1, []
    spread = np.sqrt(np.diag(covariance))
    with np.errstate(all="ignore"):
        matrix = covariance / np.outer(spread, spread)
    constant = spread == 0
    for i in range(last):
        plain = matrix[i, last]
        own = None
        rest = [k for k in range(last) if k != i and not constant[k]]
        pair = [i, last]
        if rows >= last + 2 and not constant[pair].any() and np.isfinite(covariance).all():
            left = matrix[np.ix_(pair, pair)] - matrix[np.ix_(pair, rest)] @ np.linalg.pinv(
                matrix[np.ix_(rest, rest)], rcond=1e-10) @ matrix[np.ix_(rest, pair)]
            if min(left[0, 0], left[1, 1]) > 1e-9:
                own = float(np.clip(left[0, 1] / np.sqrt(left[0, 0] * left[1, 1]), -1, 1))
        found.append((float(np.clip(plain, -1, 1)) if np.isfinite(plain) and rows > 1 else None, own))
    return found


def gross_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film feature's correlation with gross, and the part that other features don't explain.

    One aggregate gives the covariances; the rest is arithmetic on that small table.
    """
    names = [*DRIVERS, "gross"]
    # An amount too large to hold counts as infinite, which leaves its correlations undefined.
    films = prepared(spark, data_dir).select(*[F.coalesce(F.col(c).cast("double"), F.lit(float("inf"))).alias(c) for c in names])
    count, *sums = films.agg(F.count(F.lit(1)), *[F.covar_pop(a, b) for a in names for b in names]).first()
    covariance = np.array([np.nan if value is None else value for value in sums], float).reshape(len(names), -1)
    return spark.createDataFrame([(name, *pair) for name, pair in zip(DRIVERS, own_correlations(covariance, count))],
                                 "feature string, corr double, partial_corr double")
