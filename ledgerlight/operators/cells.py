"""Tables as addressed text cells, and cell-level comparison of two tables.

Two shapes are supported:

* keyed tables (one row per id): ``table_to_cells`` and ``compare_tables``
  join whole rows by id first and only then unfold them into cells, so the
  shuffle carries rows, not one record per cell;
* stored cell grids (one row per (row_no, col_no), as a worksheet is saved):
  ``align_cells`` pairs two grids by position and ``diff_cells`` keeps the
  positions that differ in text, strike flag or emptiness; ``keyed_rows`` and
  ``align_by_key`` pair rows by the text of a key cell instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lines of the per-cell report text: label, value, separator, label, value.
REPORT_SEPARATOR = "-" * 14


def cell_text(df: DataFrame, name: str) -> Column:
    """A cell as text: dates yyyy-MM-dd, timestamps yyyy-MM-dd HH:mm:ss,
    other values by Spark's cast to string (doubles read back exactly)."""
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def table_to_cells(df: DataFrame, row_key: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (row, column) other than the key: ``row_key, col_no,
    column_name, value``; ``col_no`` counts the columns in table order from 1."""
    cols = [c for c in (columns or df.columns) if c != row_key]
    cells = F.array(*[
        F.struct(F.lit(i).alias("col_no"), F.lit(c).alias("column_name"),
                 cell_text(df, c).alias("value"))
        for i, c in enumerate(cols, start=1)])
    return df.select(F.col(row_key), F.inline(cells))


def compare_tables(left: DataFrame, right: DataFrame, key: str,
                   left_name: str = "left_value",
                   right_name: str = "right_value") -> DataFrame:
    """Cells of two keyed tables that differ, matched by key and column name.

    Every column of either table except the key takes part; a column missing
    from one side reads as NULL there. Texts compare exactly, and NULL equals
    only NULL.
    """
    names = list(dict.fromkeys([c for c in left.columns + right.columns if c != key]))
    lsel = [cell_text(left, c).alias(f"_l{i}") for i, c in enumerate(names) if c in left.columns]
    rsel = [cell_text(right, c).alias(f"_r{i}") for i, c in enumerate(names) if c in right.columns]
    joined = left.select(key, *lsel).join(right.select(key, *rsel), key, "full_outer")
    null = F.lit(None).cast("string")
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col(f"_l{i}") if c in left.columns else null).alias(left_name),
                 (F.col(f"_r{i}") if c in right.columns else null).alias(right_name))
        for i, c in enumerate(names)])
    return (joined.select(key, F.inline(cells))
            .filter(~F.col(left_name).eqNullSafe(F.col(right_name))))


def changed_cells(df: DataFrame, key: str, before: str, left_name: str = "left_value",
                  right_name: str = "right_value") -> DataFrame:
    """Cells of ``df`` that differ from what the struct column ``before`` holds as text.

    This is ``compare_tables`` for a table that carries its earlier state in
    each row, so no join is needed. A column missing from one side reads as NULL.
    """
    old = df.schema[before].dataType.names
    new = [c for c in df.columns if c not in (key, before)]
    null = F.lit(None).cast("string")
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col(before)[c] if c in old else null).alias(left_name),
                 (cell_text(df, c) if c in new else null).alias(right_name))
        for c in dict.fromkeys(old + new)])
    return (df.select(key, F.inline(cells))
            .filter(~F.col(left_name).eqNullSafe(F.col(right_name))))


def _one_per_position(grid: DataFrame) -> DataFrame:
    # Rows equal in position are copies, so keeping any one of them is exact.
    return grid.dropDuplicates(["row_no", "col_no"])


def align_cells(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pair two stored grids by (row_no, col_no); an absent cell has a NULL
    value, and a NULL or missing strike flag is false."""
    left = _one_per_position(a).select("row_no", "col_no", F.col("value").alias("a_value"),
                                       F.col("struck").alias("_as"))
    right = _one_per_position(b).select("row_no", "col_no", F.col("value").alias("b_value"),
                                        F.col("struck").alias("_bs"))
    j = left.join(right, ["row_no", "col_no"], "full_outer")
    return j.select("row_no", "col_no", "a_value",
                    F.coalesce("_as", F.lit(False)).alias("a_struck"),
                    "b_value", F.coalesce("_bs", F.lit(False)).alias("b_struck"))


def diff_cells(aligned: DataFrame) -> DataFrame:
    """Positions whose texts differ (an empty cell's text is ''), whose strike
    flags differ, or where exactly one side is empty."""
    a_empty, b_empty = F.col("a_value").isNull(), F.col("b_value").isNull()
    differs = ((F.coalesce("a_value", F.lit("")) != F.coalesce("b_value", F.lit("")))
               | (F.col("a_struck") != F.col("b_struck"))
               | (a_empty != b_empty))
    return aligned.filter(differs)


def classify_diff(diff: DataFrame) -> DataFrame:
    """Add ``kind`` (presence, then strike, then value) and ``struck_side``."""
    one_empty = F.col("a_value").isNull() != F.col("b_value").isNull()
    kind = (F.when(one_empty, "presence")
            .when(F.col("a_struck") != F.col("b_struck"), "strike")
            .otherwise("value"))
    side = (F.when(F.col("a_struck") & ~F.col("b_struck"), "A")
            .when(F.col("b_struck") & ~F.col("a_struck"), "B"))
    return diff.withColumn("kind", kind).withColumn("struck_side", side)


def report_text() -> Column:
    """The five-line report of one differing cell."""
    return F.concat_ws("\n", F.lit("Sheet A:"), F.coalesce("a_value", F.lit("")),
                       F.lit(REPORT_SEPARATOR), F.lit("Sheet B:"),
                       F.coalesce("b_value", F.lit("")))


def grid_extent(grid: DataFrame, prefix: str) -> DataFrame:
    """One row: the largest row and column of a filled (non-NULL) cell, or 0."""
    filled = grid.filter(F.col("value").isNotNull())
    return filled.agg(
        F.coalesce(F.max("row_no"), F.lit(0).cast("long")).alias(f"{prefix}_rows"),
        F.coalesce(F.max("col_no"), F.lit(0)).alias(f"{prefix}_cols"))


def keyed_rows(a: DataFrame, b: DataFrame, key_col_no: int = 1) -> DataFrame:
    """Every row of both grids with the text of its key cell, and whether that names the row.

    Returns ``sheet`` (``a`` or ``b``), ``row_no``, ``account`` and ``kind``:
    ``added`` if only ``b`` has the key, ``removed`` if only ``a`` has it, else
    ``changed``. The kind is NULL if the key is missing, empty or on several rows
    of a grid.
    """
    key = F.max(F.when(F.col("col_no") == key_col_no, F.col("value")))
    rows = (a.withColumn("sheet", F.lit("a")).unionByName(b.withColumn("sheet", F.lit("b")))
            .groupBy("sheet", "row_no").agg(key.alias("account")))
    in_a, in_b = (F.count_if(F.col("sheet") == side) for side in ("a", "b"))
    kind = (F.when((in_a > 1) | (in_b > 1), None).when(in_a == 0, "added").when(in_b == 0, "removed")
            .otherwise("changed"))
    kinds = rows.where("account <> ''").groupBy("account").agg(kind.alias("kind"))
    named = rows.where("account <> ''").join(kinds, "account")
    return named.unionByName(rows.where("coalesce(account, '') = ''"), allowMissingColumns=True).select(
        "sheet", "row_no", "account", "kind")


def align_by_key(a: DataFrame, b: DataFrame, rows: DataFrame) -> DataFrame:
    """Pair the cells of two grids by (account, col_no), wherever their rows stand.

    ``rows`` comes from ``keyed_rows``; rows without a kind are left out. A key
    names one row of each grid, so each group holds two cells at most.
    """
    cells = (_one_per_position(a).withColumn("sheet", F.lit("a"))
             .unionByName(_one_per_position(b).withColumn("sheet", F.lit("b"))))
    paired = cells.join(rows.where("kind IS NOT NULL"), ["sheet", "row_no"]).groupBy("account", "col_no", "kind")

    def side(sheet: str, name: str) -> Column:
        return F.max(F.when(F.col("sheet") == sheet, F.col(name)))
    return paired.agg(side("a", "value").alias("a_value"), side("b", "value").alias("b_value"),
                      F.coalesce(side("a", "struck"), F.lit(False)).alias("a_struck"),
                      F.coalesce(side("b", "struck"), F.lit(False)).alias("b_struck"))
