"""Worksheet comparison: two versions of a sheet, stored one row per cell.

Cells are matched by position (row 1, the header, included). A cell that is
not stored, or stored with a NULL value, is empty; ``''`` is a value. A
difference is a position where the texts, the strike flags or the emptiness
differ. Differences are classified ``presence`` (one side empty), then
``strike``, then ``value``, and shown as a five-line report text. All of it
is one full outer join on the position key plus column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators.cells import (align_by_key, align_cells, classify_diff, diff_cells, grid_extent,
                                         keyed_rows, report_text)
from ledgerlight.session import fresh_dir
from ledgerlight.sources.tables import read_table

DIFF_COLUMNS = ("row_no", "col_no", "a_value", "b_value", "a_struck", "b_struck")


def _sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sheet_a"), read_table(spark, data_dir, "sheet_b")


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = _sheets(spark, data_dir)
    return classify_diff(diff_cells(align_cells(a, b)))


def sheet_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of both sheets paired by position."""
    a, b = _sheets(spark, data_dir)
    return align_cells(a, b)


def sheet_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled extent of each sheet and the larger of the two."""
    a, b = _sheets(spark, data_dir)
    b_extent = grid_extent(b, "b").select(F.struct("*")).scalar()
    both = grid_extent(a, "a").select("a_rows", "a_cols", b_extent["b_rows"].alias("b_rows"),
                                      b_extent["b_cols"].alias("b_cols"))
    return both.select("a_rows", "a_cols", "b_rows", "b_cols",
                       F.greatest("a_rows", "b_rows").alias("max_row"),
                       F.greatest("a_cols", "b_cols").alias("max_col"))


def sheet_diff_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions where the sheets differ in text, strikethrough or emptiness."""
    a, b = _sheets(spark, data_dir)
    return diff_cells(align_cells(a, b)).select(*DIFF_COLUMNS)


def sheet_diff_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each difference labelled presence, strike or value, with the struck side."""
    return _classified(spark, data_dir).select(*DIFF_COLUMNS, "kind", "struck_side")


def sheet_diff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report text of each differing cell, with its kind."""
    return _classified(spark, data_dir).select("row_no", "col_no",
                                               report_text().alias("report"), "kind")


def sheet_diff_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of differing cells."""
    a, b = _sheets(spark, data_dir)
    return diff_cells(align_cells(a, b)).agg(F.count(F.lit(1)).alias("differences"))


def sheet_gap_analysis(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """The whole comparison: rewrite the report table and announce the count.

    The report table at ``out_dir`` (a fresh folder by default) is replaced,
    and so is the view ``sheet_gap_report``, which always shows the latest
    report. The returned rows are read back from the table, and the message
    ``'<n> cells contain different data.'`` is printed.
    """
    path = out_dir or fresh_dir(spark, "gap-report")
    report = _classified(spark, data_dir).select(
        "row_no", "col_no", report_text().alias("report"), "kind", "struck_side")
    report.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.createOrReplaceTempView("sheet_gap_report")
    print(gap_message(stored))
    return stored


def gap_message(report: DataFrame) -> str:
    """The closing message of the comparison."""
    return f"{report.count()} cells contain different data."


def sheet_account_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cells that differ between rows with the same account (column 1), wherever the rows stand.

    Rows without an account, and accounts on several rows of a sheet, can't be
    matched. They are written to ``out_dir`` (a fresh folder by default), and the
    view ``sheet_rows_set_aside`` shows the latest such table.
    """
    a, b = _sheets(spark, data_dir)
    rows, path = keyed_rows(a, b), out_dir or fresh_dir(spark, "sheet-rows-set-aside")
    rows.where("kind IS NULL").select("sheet", "row_no", "account").write.parquet(path)
    spark.read.schema("sheet string, row_no long, account string").parquet(path).createOrReplaceTempView("sheet_rows_set_aside")
    return diff_cells(align_by_key(a, b, rows)).select(
        "account", "col_no", "kind", "a_value", "b_value", "a_struck", "b_struck")


def sheet_diff_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences inside the extent the original comparison visits: up to the
    last filled row of column 2 and the widest filled column of either sheet."""
    a, b = _sheets(spark, data_dir)
    filled = (a.select("row_no", "col_no", "value").unionByName(b.select("row_no", "col_no", "value"))
              .filter(F.col("value").isNotNull()))
    bounds = filled.agg(
        F.coalesce(F.max(F.when(F.col("col_no") == 2, F.col("row_no"))), F.lit(0)).alias("_last_row"),
        F.coalesce(F.max("col_no"), F.lit(0)).alias("_last_col"))
    classified = classify_diff(diff_cells(align_cells(a, b)))
    limit = bounds.select(F.struct("*")).scalar()
    inside = classified.filter(
        (F.col("row_no") <= limit["_last_row"]) & (F.col("col_no") <= limit["_last_col"]))
    return inside.select(*DIFF_COLUMNS, "kind", "struck_side")


# --- the same results in SQL -----------------------------------------------
_ALIGNED = (
    "SELECT coalesce(a.row_no, b.row_no) AS row_no, coalesce(a.col_no, b.col_no) AS col_no, "
    "a.value AS a_value, coalesce(a.struck, false) AS a_struck, b.value AS b_value, "
    "coalesce(b.struck, false) AS b_struck FROM (SELECT DISTINCT ON (row_no, col_no) * "
    "FROM sheet_a) a FULL JOIN (SELECT DISTINCT ON (row_no, col_no) * FROM sheet_b) b "
    "ON a.row_no = b.row_no AND a.col_no = b.col_no")
_DIFF = ("SELECT * FROM (" + _ALIGNED + ") WHERE coalesce(a_value, '') <> coalesce(b_value, '') "
         "OR a_struck <> b_struck OR (a_value IS NULL) <> (b_value IS NULL)")
_KIND = ("CASE WHEN (a_value IS NULL) <> (b_value IS NULL) THEN 'presence' "
         "WHEN a_struck <> b_struck THEN 'strike' ELSE 'value' END")
_SIDE = "CASE WHEN a_struck AND NOT b_struck THEN 'A' WHEN b_struck AND NOT a_struck THEN 'B' END"
_REPORT = ("'Sheet A:' || chr(10) || coalesce(a_value, '') || chr(10) || '--------------' "
           "|| chr(10) || 'Sheet B:' || chr(10) || coalesce(b_value, '')")

SHEET_ALIGN_SQL = ("SELECT row_no, col_no, a_value, a_struck, b_value, b_struck FROM ("
                   + _ALIGNED + ")")
SHEET_EXTENT_SQL = (
    "SELECT a_rows, a_cols, b_rows, b_cols, greatest(a_rows, b_rows) AS max_row, "
    "greatest(a_cols, b_cols) AS max_col FROM "
    "(SELECT coalesce(max(row_no), 0) AS a_rows, coalesce(max(col_no), 0) AS a_cols "
    "FROM sheet_a WHERE value IS NOT NULL), "
    "(SELECT coalesce(max(row_no), 0) AS b_rows, coalesce(max(col_no), 0) AS b_cols "
    "FROM sheet_b WHERE value IS NOT NULL)")
SHEET_DIFF_CELLS_SQL = ("SELECT row_no, col_no, a_value, b_value, a_struck, b_struck FROM ("
                        + _DIFF + ")")
SHEET_DIFF_CLASSIFY_SQL = ("SELECT row_no, col_no, a_value, b_value, a_struck, b_struck, "
                           + _KIND + " AS kind, " + _SIDE + " AS struck_side FROM (" + _DIFF + ")")
SHEET_DIFF_REPORT_SQL = ("SELECT row_no, col_no, " + _REPORT + " AS report, " + _KIND
                         + " AS kind FROM (" + _DIFF + ")")
SHEET_DIFF_COUNT_SQL = "SELECT count(*) AS differences FROM (" + _DIFF + ")"
SHEET_GAP_ANALYSIS_SQL = ("SELECT row_no, col_no, " + _REPORT + " AS report, " + _KIND
                          + " AS kind, " + _SIDE + " AS struck_side FROM (" + _DIFF + ")")
SHEET_DIFF_CLIPPED_SQL = (
    "SELECT row_no, col_no, a_value, b_value, a_struck, b_struck, " + _KIND + " AS kind, "
    + _SIDE + " AS struck_side FROM (" + _DIFF + ") d, (SELECT coalesce(max(CASE WHEN col_no = 2 "
    "THEN row_no END), 0) AS last_row, coalesce(max(col_no), 0) AS last_col FROM "
    "(SELECT * FROM sheet_a UNION ALL SELECT * FROM sheet_b) WHERE value IS NOT NULL) e "
    "WHERE d.row_no <= e.last_row AND d.col_no <= e.last_col")
_CELLS = "SELECT DISTINCT 'a' AS sheet, * FROM sheet_a UNION ALL SELECT DISTINCT 'b' AS sheet, * FROM sheet_b"
SHEET_ACCOUNT_CHANGES_SQL = (
    "WITH c AS (" + _CELLS + "), k AS (SELECT sheet, row_no, max(value) FILTER (col_no = 1) AS account FROM c GROUP BY ALL), "
    "n AS (SELECT account, count(*) FILTER (sheet = 'a') AS na, count(*) FILTER (sheet = 'b') AS nb FROM k "
    "WHERE account <> '' GROUP BY account HAVING na <= 1 AND nb <= 1) SELECT * FROM (SELECT account, col_no, "
    "CASE WHEN na = 0 THEN 'added' WHEN nb = 0 THEN 'removed' ELSE 'changed' END AS kind, "
    "max(value) FILTER (sheet = 'a') AS a_value, max(value) FILTER (sheet = 'b') AS b_value, "
    "coalesce(bool_or(struck) FILTER (sheet = 'a'), false) AS a_struck, "
    "coalesce(bool_or(struck) FILTER (sheet = 'b'), false) AS b_struck "
    "FROM c JOIN k USING (sheet, row_no) JOIN n USING (account) GROUP BY account, col_no, na, nb) "
    "WHERE a_value IS DISTINCT FROM b_value OR a_struck <> b_struck")
