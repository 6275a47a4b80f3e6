"""Property sales cleaning: dates, address fill, address splits, flag recode,
repeated sales, and a cell-level check of what the cleaning changed.

Every step is a column expression or a small aggregate over an immutable
DataFrame rather than an in-place update, so the whole job is one scan and
one write, and steps can be run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.functions.text import lower_rtrim, parts_from_right, split_first_comma
from ledgerlight.operators.cells import cell_text, changed_cells, table_to_cells
from ledgerlight.operators.fill import fill_from_peers, keep_first_of_groups, number_within_groups, repeated_rows
from ledgerlight.session import fresh_dir
from ledgerlight.sources.tables import read_table

# Columns that identify one sale when a sale was entered twice.
SALE_KEYS = ("ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference")
CLEAN_COLUMNS = ("UniqueID", "ParcelID", "SaleDateConverted", "PropertyAddressONLY",
                 "PropertyAddressCITY", "OwnerAddressONLY", "OwnerAddressCITY",
                 "OwnerAddressSTATE", "SoldAsVacant")


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_sales")


# --- single steps ----------------------------------------------------------

def add_sale_date(df: DataFrame) -> DataFrame:
    return df.withColumn("SaleDateConverted", F.to_date("SaleDate"))


def fill_address(df: DataFrame) -> DataFrame:
    return fill_from_peers(df, "ParcelID", "UniqueID", "PropertyAddress")


def add_property_split(df: DataFrame) -> DataFrame:
    street, city = split_first_comma("PropertyAddress")
    return df.withColumns({"PropertyAddressONLY": street, "PropertyAddressCITY": city})


def add_owner_split(df: DataFrame) -> DataFrame:
    street, city, state = parts_from_right("OwnerAddress")
    return df.withColumns({"OwnerAddressONLY": street, "OwnerAddressCITY": city,
                           "OwnerAddressSTATE": state})


def recode_vacant(df: DataFrame) -> DataFrame:
    flag = F.col("SoldAsVacant")
    key = lower_rtrim(flag)
    return df.withColumn("SoldAsVacant",
                         F.when(key == "y", "Yes").when(key == "n", "No").otherwise(flag))


def distinct_sales(df: DataFrame) -> DataFrame:
    """Each sale once, at its lowest id, with the address filled."""
    return keep_first_of_groups(fill_address(df), SALE_KEYS, "UniqueID")


def cleaned_sales(df: DataFrame) -> DataFrame:
    """All cleaning steps in order, then the three source columns dropped."""
    out = add_sale_date(df)
    out = fill_address(out)
    out = add_owner_split(add_property_split(out))
    out = recode_vacant(out)
    return out.drop("SaleDate", "OwnerAddress", "PropertyAddress")


# --- jobs ------------------------------------------------------------------

def clean_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale date as a true date beside the original timestamp."""
    return add_sale_date(sales(spark, data_dir)).select(
        "UniqueID", "ParcelID", "SaleDate", "SaleDateConverted")


def address_fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale lacking an address beside every other sale of its parcel.

    Only sales without an address start a pair, and the join is on the
    parcel, so the result is the list the fill chooses from. Adaptive
    execution splits a parcel with very many sales across tasks.
    """
    h = sales(spark, data_dir).select("UniqueID", "ParcelID", "PropertyAddress")
    new = h.filter(F.col("PropertyAddress").isNull() & F.col("ParcelID").isNotNull())
    ref = h.filter(F.col("ParcelID").isNotNull())
    pairs = ref.alias("r").join(
        new.alias("n"),
        (F.col("r.ParcelID") == F.col("n.ParcelID")) & (F.col("r.UniqueID") != F.col("n.UniqueID")))
    return pairs.select(
        F.col("r.UniqueID").alias("ref_UniqueID"), F.col("r.ParcelID").alias("ref_ParcelID"),
        F.col("r.PropertyAddress").alias("ref_PropertyAddress"),
        F.col("n.UniqueID").alias("new_UniqueID"), F.col("n.ParcelID").alias("new_ParcelID"),
        F.col("n.PropertyAddress").alias("new_PropertyAddress"),
        F.col("r.PropertyAddress").alias("Input"))


def fill_property_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing addresses filled from the lowest-id sale of the same parcel."""
    return fill_address(sales(spark, data_dir)).select("UniqueID", "ParcelID", "PropertyAddress")


def split_property_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored property address split at its first comma."""
    return add_property_split(sales(spark, data_dir)).select(
        "UniqueID", "PropertyAddress", "PropertyAddressONLY", "PropertyAddressCITY")


def split_owner_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The owner address split into street, city and state from the right."""
    return add_owner_split(sales(spark, data_dir)).select(
        "UniqueID", "OwnerAddress", "OwnerAddressONLY", "OwnerAddressCITY", "OwnerAddressSTATE")


def vacant_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each stored sold-as-vacant value occurs (the NULL group counts 0)."""
    return (sales(spark, data_dir).groupBy("SoldAsVacant")
            .agg(F.count("SoldAsVacant").alias("n")).orderBy("n"))


def normalize_vacant_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y and N (any case, trailing blanks) recoded to Yes and No."""
    return recode_vacant(sales(spark, data_dir)).select("UniqueID", "SoldAsVacant")


def housing_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales repeating an earlier sale's parcel, address, price, date and reference.

    Most sales are unique, so only those of repeated groups are numbered.
    """
    h = sales(spark, data_dir).select("UniqueID", *SALE_KEYS)
    numbered = number_within_groups(repeated_rows(h, SALE_KEYS), SALE_KEYS, "UniqueID")
    return numbered.filter(F.col("row_num") > 1)


def _write_and_read(spark: SparkSession, df: DataFrame, label: str,
                    out_dir: str | None) -> DataFrame:
    path = out_dir or fresh_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_housing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full cleaning job, written as a cleaned table and read back."""
    raw = sales(spark, data_dir)
    stored = _write_and_read(spark, cleaned_sales(raw), "clean-housing", out_dir)
    return stored.select(*CLEAN_COLUMNS)


def clean_housing_dedup(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """The cleaned table without repeated sales, keeping the lowest id of each."""
    raw = sales(spark, data_dir)
    kept = distinct_sales(add_sale_date(raw))
    out = recode_vacant(add_owner_split(add_property_split(kept)))
    out = out.drop("SaleDate", "OwnerAddress", "PropertyAddress")
    return _write_and_read(spark, out, "clean-housing-dedup", out_dir).select(*CLEAN_COLUMNS)


def housing_clean_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that differ between the raw and the cleaned sales tables.

    Each sale carries its raw cells through the cleaning and is compared with them.
    """
    raw = sales(spark, data_dir)
    before = F.struct(*[cell_text(raw, c).alias(c) for c in raw.columns if c != "UniqueID"])
    diff = changed_cells(cleaned_sales(raw.withColumn("_raw", before)), "UniqueID", "_raw", "raw_value", "clean_value")
    return diff.select("UniqueID", "column_name", "raw_value", "clean_value")


def housing_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table as addressed text cells, one per sale and column."""
    return table_to_cells(sales(spark, data_dir), "UniqueID")


# --- the same results in SQL -----------------------------------------------
_FILLED = ("SELECT h.*, coalesce(h.PropertyAddress, d.addr) AS FilledAddress FROM housing_sales h "
           "LEFT JOIN (SELECT ParcelID, arg_min(PropertyAddress, UniqueID) AS addr "
           "FROM housing_sales WHERE PropertyAddress IS NOT NULL AND ParcelID IS NOT NULL "
           "GROUP BY ParcelID) d ON h.ParcelID = d.ParcelID")
_OWNER_PARTS = ("string_split(replace(OwnerAddress, ',', '.'), '.')")
_OWNER = ("CASE WHEN len(p) <= 4 AND len(p) - {k} >= 1 THEN nullif(p[len(p) - {k}], '') END")
_CLEAN_SELECT = (
    "SELECT UniqueID, ParcelID, CAST(SaleDate AS DATE) AS SaleDateConverted, "
    "CASE WHEN strpos(FilledAddress, ',') > 0 THEN substr(FilledAddress, 1, "
    "strpos(FilledAddress, ',') - 1) ELSE FilledAddress END AS PropertyAddressONLY, "
    "CASE WHEN strpos(FilledAddress, ',') > 0 THEN substr(FilledAddress, "
    "strpos(FilledAddress, ',') + 1) END AS PropertyAddressCITY, "
    + _OWNER.format(k=2) + " AS OwnerAddressONLY, " + _OWNER.format(k=1) + " AS OwnerAddressCITY, "
    + _OWNER.format(k=0) + " AS OwnerAddressSTATE, "
    "CASE WHEN lower(rtrim(SoldAsVacant)) = 'y' THEN 'Yes' "
    "WHEN lower(rtrim(SoldAsVacant)) = 'n' THEN 'No' ELSE SoldAsVacant END AS SoldAsVacant ")

CLEAN_SALE_DATE_SQL = ("SELECT UniqueID, ParcelID, SaleDate, CAST(SaleDate AS DATE) "
                       "AS SaleDateConverted FROM housing_sales")
ADDRESS_FILL_CANDIDATES_SQL = (
    "SELECT r.UniqueID AS ref_UniqueID, r.ParcelID AS ref_ParcelID, "
    "r.PropertyAddress AS ref_PropertyAddress, n.UniqueID AS new_UniqueID, "
    "n.ParcelID AS new_ParcelID, n.PropertyAddress AS new_PropertyAddress, "
    "r.PropertyAddress AS Input "
    "FROM housing_sales r JOIN housing_sales n ON r.ParcelID = n.ParcelID "
    "AND r.UniqueID <> n.UniqueID WHERE n.PropertyAddress IS NULL")
FILL_PROPERTY_ADDRESS_SQL = ("SELECT UniqueID, ParcelID, FilledAddress AS PropertyAddress "
                             "FROM (" + _FILLED + ")")
SPLIT_PROPERTY_ADDRESS_SQL = (
    "SELECT UniqueID, PropertyAddress, CASE WHEN strpos(PropertyAddress, ',') > 0 "
    "THEN substr(PropertyAddress, 1, strpos(PropertyAddress, ',') - 1) ELSE PropertyAddress END "
    "AS PropertyAddressONLY, CASE WHEN strpos(PropertyAddress, ',') > 0 THEN "
    "substr(PropertyAddress, strpos(PropertyAddress, ',') + 1) END AS PropertyAddressCITY "
    "FROM housing_sales")
SPLIT_OWNER_ADDRESS_SQL = (
    "SELECT UniqueID, OwnerAddress, " + _OWNER.format(k=2) + " AS OwnerAddressONLY, "
    + _OWNER.format(k=1) + " AS OwnerAddressCITY, " + _OWNER.format(k=0)
    + " AS OwnerAddressSTATE FROM (SELECT *, " + _OWNER_PARTS + " AS p FROM housing_sales)")
VACANT_FLAG_COUNTS_SQL = ("SELECT SoldAsVacant, count(SoldAsVacant) AS n FROM housing_sales "
                          "GROUP BY SoldAsVacant")
NORMALIZE_VACANT_FLAG_SQL = (
    "SELECT UniqueID, CASE WHEN lower(rtrim(SoldAsVacant)) = 'y' THEN 'Yes' "
    "WHEN lower(rtrim(SoldAsVacant)) = 'n' THEN 'No' ELSE SoldAsVacant END AS SoldAsVacant "
    "FROM housing_sales")
HOUSING_DUPLICATE_ROWS_SQL = (
    "SELECT * FROM (SELECT UniqueID, ParcelID, PropertyAddress, SalePrice, SaleDate, "
    "LegalReference, CAST(row_number() OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, "
    "SaleDate, LegalReference ORDER BY UniqueID) AS INTEGER) AS row_num FROM housing_sales) "
    "WHERE row_num > 1")
CLEAN_HOUSING_SQL = (_CLEAN_SELECT + "FROM (SELECT *, " + _OWNER_PARTS + " AS p FROM ("
                     + _FILLED + "))")
CLEAN_HOUSING_DEDUP_SQL = (
    _CLEAN_SELECT + "FROM (SELECT *, " + _OWNER_PARTS + " AS p FROM (" + _FILLED + ") f "
    "WHERE UniqueID = (SELECT min(g.UniqueID) FROM (" + _FILLED + ") g "
    "WHERE g.ParcelID IS NOT DISTINCT FROM f.ParcelID "
    "AND g.FilledAddress IS NOT DISTINCT FROM f.FilledAddress "
    "AND g.SalePrice IS NOT DISTINCT FROM f.SalePrice "
    "AND g.SaleDate IS NOT DISTINCT FROM f.SaleDate "
    "AND g.LegalReference IS NOT DISTINCT FROM f.LegalReference))")

# Columns of the sales table as delivered; the diff below states its result
# column by column. Cells compare as text (timestamps as yyyy-MM-dd HH:mm:ss).
_SALES_COLUMNS = ("ParcelID", "LandUse", "PropertyAddress", "SaleDate", "SalePrice",
                  "LegalReference", "SoldAsVacant", "OwnerName", "OwnerAddress", "Acreage",
                  "TaxDistrict", "LandValue", "BuildingValue", "TotalValue", "YearBuilt",
                  "Bedrooms", "FullBath", "HalfBath")
_DROPPED = ("PropertyAddress", "SaleDate", "OwnerAddress")
_ADDED = ("SaleDateConverted", "PropertyAddressONLY", "PropertyAddressCITY", "OwnerAddressONLY",
          "OwnerAddressCITY", "OwnerAddressSTATE")
_KEPT = tuple(c for c in _SALES_COLUMNS if c not in _DROPPED and c != "SoldAsVacant"
              and c != "ParcelID")


def _cell_sql(table: str, column: str) -> str:
    if column == "SaleDate":
        return f"strftime({table}.{column}, '%Y-%m-%d %H:%M:%S')"
    if column == "SaleDateConverted":
        return f"strftime({table}.{column}, '%Y-%m-%d')"
    return f"CAST({table}.{column} AS VARCHAR)"


_CLEANED_TABLE = ("SELECT c.*, " + ", ".join(f"r.{k}" for k in _KEPT) + " FROM ("
                  + CLEAN_HOUSING_SQL + ") c JOIN housing_sales r USING (UniqueID)")
HOUSING_CLEAN_DIFF_SQL = " UNION ALL ".join(
    [f"SELECT r.UniqueID, '{c}' AS column_name, {_cell_sql('r', c)} AS raw_value, "
     f"CAST(NULL AS VARCHAR) AS clean_value FROM housing_sales r WHERE r.{c} IS NOT NULL"
     for c in _DROPPED]
    + [f"SELECT k.UniqueID, '{c}' AS column_name, CAST(NULL AS VARCHAR) AS raw_value, "
       f"{_cell_sql('k', c)} AS clean_value FROM ({_CLEANED_TABLE}) k WHERE k.{c} IS NOT NULL"
       for c in _ADDED]
    + [f"SELECT r.UniqueID, '{c}' AS column_name, {_cell_sql('r', c)} AS raw_value, "
       f"{_cell_sql('k', c)} AS clean_value FROM housing_sales r JOIN ({_CLEANED_TABLE}) k "
       f"USING (UniqueID) WHERE {_cell_sql('r', c)} IS DISTINCT FROM {_cell_sql('k', c)}"
       for c in ("ParcelID", "SoldAsVacant") + _KEPT])
