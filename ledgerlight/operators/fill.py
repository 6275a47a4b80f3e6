"""Filling missing values from other rows of the same key, and finding
repeated records, without self-joins that grow with the square of a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.cumulative import cumulative_sum


def fill_from_peers(df: DataFrame, key: str, id_col: str, value: str) -> DataFrame:
    """Fill a NULL ``value`` from the row with the lowest ``id_col`` among rows
    with the same non-NULL ``key`` whose ``value`` is present.

    Present values never change and a row whose key is NULL is left alone, so
    applying the fill twice changes nothing more. The donor of each key is a
    partially aggregated ``min_by``: one row per key crosses the network, and
    only rows that need a value are joined to it.
    """
    donors = (df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
              .groupBy(key).agg(F.min_by(value, id_col).alias("_donor")))
    present = df.filter(F.col(value).isNotNull())
    missing = (df.filter(F.col(value).isNull())
               .join(donors, key, "left")
               .withColumn(value, F.col("_donor"))
               .drop("_donor"))
    return present.unionByName(missing.select(*df.columns))


def keep_first_of_groups(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """The row with the lowest ``id_col`` among rows with equal ``keys``
    (NULLs equal; ``id_col`` is unique, and rows without an id never win).

    One ``min_by`` aggregate over whole rows: each task keeps one candidate
    per group before the shuffle, so a group of any size sends one row per
    task, and no second pass joins the winners back.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    firsts = (df.filter(F.col(id_col).isNotNull()).groupBy(*keys)
              .agg(F.min_by(row, F.col(id_col)).alias("_row")))
    return firsts.select("_row.*")


def repeated_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose ``keys`` (NULLs equal) another row has too."""
    groups = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
              .select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])
    return df.join(groups, same, "left_semi")


def number_within_groups(df: DataFrame, keys: Sequence[str], id_col: str,
                         out: str = "row_num") -> DataFrame:
    """Number the rows of each group of equal ``keys`` (NULLs equal) 1, 2, ...
    by ascending ``id_col``. A group of any size is numbered across tasks."""
    numbered = cumulative_sum(df, keys, [id_col], F.lit(1).cast("long"), "_before")
    return numbered.withColumn(out, (F.col("_before") + 1).cast("int")).drop("_before")
