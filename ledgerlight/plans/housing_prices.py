"""What property sells for: a price index from repeated sales and medians by city.

All jobs take each sale once, with its address filled from other sales of the parcel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlight.functions.text import split_first_comma, strip_space
from ledgerlight.operators.cumulative import previous_value
from ledgerlight.operators.medians import group_medians
from ledgerlight.plans.housing import CLEAN_HOUSING_DEDUP_SQL, SALE_KEYS, distinct_sales, sales


def _finite(price: Column) -> Column:
    return F.abs(price) < float("inf")


def city() -> Column:
    """City of the property address in upper case; NULL when missing or empty."""
    name = F.upper(strip_space(split_first_comma("PropertyAddress")[1]))
    return F.when(name != "", name)


def _distinct(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return distinct_sales(sales(spark, data_dir).select("UniqueID", *SALE_KEYS, *more))


def housing_city_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and exact median price per city and year, with the change on the year before."""
    sold = _distinct(spark, data_dir).select(city().alias("city"), F.year("SaleDate").alias("year"), "SalePrice")
    found = group_medians(sold, ["city", "year"], {"SalePrice": "median_price"}, "sales")
    before = F.lag(F.struct("year", "median_price")).over(Window.partitionBy("city").orderBy("year"))
    last = F.when(before["year"] == F.col("year") - 1, before["median_price"])
    change = F.when(last != 0, (F.col("median_price") / last - 1) * 100)
    return found.select("city", "year", "sales", "median_price", change.alias("change_percent"))


def index_levels(first: np.ndarray, second: np.ndarray, change: np.ndarray, weight: np.ndarray) -> dict[int, float | None]:
    """The level of each year that fits the mean ``change`` between pairs of years best, by weighted least squares.

    The earliest year's level is 0. A year that no chain of pairs links to it has none.
    """
    years, place = np.unique(np.concatenate([first, second]), return_inverse=True)
    a, b = place[:len(first)], place[len(first):]
    normal, right = np.zeros((len(years), len(years))), np.zeros(len(years))
    for i, j, sign in ((a, b, -1), (b, a, 1)):
        np.add.at(normal, (i, i), weight)
        np.add.at(normal, (i, j), -weight)
        np.add.at(right, i, sign * weight * change)
    linked = np.arange(len(years)) == 0
    while True:
        wider = linked | (normal[linked] != 0).any(axis=0)
        if (wider == linked).all():
            break
        linked = wider
    own = np.flatnonzero(linked)[1:]
    level = dict(zip(years[own].tolist(), np.linalg.solve(normal[np.ix_(own, own)], right[own]).tolist()))
    return {year: 0.0 if year == years[0] else level.get(year) for year in years.tolist()}


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level of each year, 100 in the first, from parcels that were sold again in another year.

    Each parcel is compared with itself, so a changing mix of homes has no
    effect. Only a count and a sum for each pair of years leave the cluster.
    """
    sold = _distinct(spark, data_dir).where(_finite(F.col("SalePrice")) & (F.col("SalePrice") > 0)).select(
        "ParcelID", "SaleDate", "UniqueID", F.struct(F.year("SaleDate").alias("year"), F.log("SalePrice").alias("price")).alias("sale"))
    pairs = previous_value(sold, ["ParcelID"], ["SaleDate", "UniqueID"], "sale", "earlier").where("earlier.year <> sale.year")
    sums = (pairs.groupBy(F.col("earlier.year").alias("first"), F.col("sale.year").alias("second"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg(F.col("sale.price") - F.col("earlier.price")).alias("change"))
            .collect())
    schema = "year int, price_index double, pairs bigint"
    if not sums:
        return spark.createDataFrame([], schema)
    first, second, pairs, change = (np.array(column) for column in zip(*sums))
    counts = {year: int(pairs[(first == year) | (second == year)].sum()) for year in {*first.tolist(), *second.tolist()}}
    levels = index_levels(first, second, change, pairs.astype(float))
    return spark.createDataFrame([(year, None if level is None else 100 * float(np.exp(level)), counts[year])
                                  for year, level in levels.items()], schema)


# --- the same results in SQL -----------------------------------------------
_SOLD = ("SELECT k.UniqueID, nullif(upper(trim(k.PropertyAddressCITY)), '') AS city, h.LandUse, h.SalePrice, h.SaleDate "
         "FROM (" + CLEAN_HOUSING_DEDUP_SQL + ") k JOIN housing_sales h USING (UniqueID)")
HOUSING_CITY_PRICES_SQL = (
    "WITH m AS (SELECT city, CAST(year(SaleDate) AS INTEGER) AS year, count(*) AS sales, median(SalePrice) AS median_price "
    "FROM (" + _SOLD + ") GROUP BY ALL) SELECT m.*, CASE WHEN b.median_price <> 0 "
    "THEN (m.median_price / b.median_price - 1) * 100 END AS change_percent "
    "FROM m LEFT JOIN m b ON m.city IS NOT DISTINCT FROM b.city AND m.year = b.year + 1")
