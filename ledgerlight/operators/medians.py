"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.cumulative import cumulative_sum


def group_medians(df: DataFrame, keys: Sequence[str], medians: Mapping[str, str], count_col: str) -> DataFrame:
    """One row per group of equal ``keys`` (NULLs equal): its rows as ``count_col``, and exact medians.

    ``medians`` maps value columns to result columns. A median is the middle of
    the values that are present, or the mean of the middle two, and NULL if
    there are none. Equal values collapse to one row with a count before the
    shuffle, and the counts are summed over range partitions, so no task ever
    holds a group.
    """
    names = list(medians)
    by = [F.col(f"`{k}`").alias(f"k{i}") for i, k in enumerate(keys)]
    groups = [f"k{i}" for i in range(len(keys))]
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_col))
    values = F.array(*[F.struct(F.lit(i).alias("which"), F.col(f"`{name}`").cast("double").alias("value"))
                       for i, name in enumerate(names)])
    counted = (df.select(*by, F.inline(values)).where("value IS NOT NULL")
               .groupBy(*groups, "which", "value").agg(F.count(F.lit(1)).alias("n")))
    placed = cumulative_sum(counted, [*groups, "which"], ["value"], "n", "before")
    totals = placed.groupBy(*groups, "which").agg(F.sum("n").alias("total")).select(
        *[F.col(g).alias(f"t_{g}") for g in [*groups, "which"]], "total")
    same = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"t_{g}")) for g in [*groups, "which"]])
    last = F.col("before") + F.col("n") - 1
    lower, upper = F.expr("(total - 1) div 2"), F.expr("total div 2")
    middle = (placed.join(totals, same).where((F.col("before") <= upper) & (last >= lower))
              .groupBy(*groups, "which").agg(((F.min("value") + F.max("value")) / 2).alias("median")))
    wide = middle.groupBy(*groups).agg(*[
        F.max(F.when(F.col("which") == i, F.col("median"))).alias(f"m{i}") for i in range(len(names))])
    wide = wide.select(*[F.col(g).alias(f"w_{g}") for g in groups], *[f"m{i}" for i in range(len(names))])
    joined = sizes.join(wide, reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"w_{g}")) for g in groups]), "left")
    return joined.select(*[F.col(g).alias(k) for g, k in zip(groups, keys)], count_col,
                         *[F.col(f"m{i}").alias(medians[name]) for i, name in enumerate(names)])
