"""Cell-level comparison on small hand-built sheets and keyed tables."""

from __future__ import annotations

import datetime as dt

from ledgerlight.operators.cells import (align_cells, classify_diff, compare_tables, diff_cells,
                                         grid_extent, table_to_cells)

GRID = "row_no long, col_no int, value string, struck boolean"


def test_sheet_differences_are_classified(spark):
    a = spark.createDataFrame([
        (1, 1, "Name", False), (1, 2, "Price", False),
        (2, 1, "Mug", False), (2, 2, "12", False),
        (3, 1, "Cup", True), (3, 2, "", False),
        (4, 1, "Bowl", False), (4, 1, "Bowl", False),   # a stored copy
        (5, 1, None, None),
    ], GRID)
    b = spark.createDataFrame([
        (1, 1, "Name", False), (1, 2, "Price", None),
        (2, 1, "Mug", False), (2, 2, "13", False),
        (3, 1, "Cup", False), (3, 2, None, False),
        (6, 3, "new", False),
    ], GRID)
    got = {(r.row_no, r.col_no): (r.kind, r.struck_side)
           for r in classify_diff(diff_cells(align_cells(a, b))).collect()}
    assert got == {
        (2, 2): ("value", None),
        (3, 1): ("strike", "A"),
        (3, 2): ("presence", None),
        (4, 1): ("presence", None),
        (6, 3): ("presence", None),
    }


def test_grid_extent_ignores_empty_cells(spark):
    g = spark.createDataFrame([(1, 1, "x", False), (9, 7, None, False), (3, 2, "", False)], GRID)
    row = grid_extent(g, "g").first()
    assert (row.g_rows, row.g_cols) == (3, 2)
    empty = grid_extent(spark.createDataFrame([], GRID), "g").first()
    assert (empty.g_rows, empty.g_cols) == (0, 0)


def test_compare_tables_matches_by_key_and_column(spark):
    left = spark.createDataFrame(
        [(1, "a", 1.5, dt.date(2020, 1, 2)), (2, None, 2.0, None), (3, "c", None, None)],
        "id int, s string, x double, d date")
    right = spark.createDataFrame(
        [(1, "a", 1.5, "2020-01-02"), (2, "b", 2.0, None), (4, "d", 4.0, None)],
        "id int, s string, x double, d string")
    got = sorted((r.id, r.column_name, r.left_value, r.right_value)
                 for r in compare_tables(left, right, "id").collect())
    assert got == [
        (2, "s", None, "b"),
        (3, "s", "c", None),
        (4, "s", None, "d"),
        (4, "x", None, "4.0"),
    ]


def test_table_to_cells_numbers_columns_in_order(spark):
    df = spark.createDataFrame([(7, "a", None)], "id int, s string, n long")
    got = [tuple(r) for r in table_to_cells(df, "id").orderBy("col_no").collect()]
    assert got == [(7, 1, "s", "a"), (7, 2, "n", None)]
