"""Running totals and cumulative sums that stay balanced under skew.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task; when one key holds a large share of the table that task becomes the
job. The two operators here avoid it:

* ``running_total`` first collapses rows to one per (key, time) with a
  partially aggregated ``groupBy``, runs the window over that compact
  calendar, and joins the totals back. Only the calendar of a key, never its
  rows, meets in one task.
* ``cumulative_sum`` ranks rows inside a group of any size: it range-
  partitions on (group, order), sums inside each range partition, and adds
  the totals of the earlier partitions of the same group. A hot group is cut
  across as many tasks as its rows fill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.session import ensure_checkpoint_dir


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str],
                  right_prefix: str) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[right_prefix + c])
        cond = term if cond is None else cond & term
    return cond


def running_total(df: DataFrame, partition_cols: Sequence[str], order_col: str,
                  value: Column, out: str) -> DataFrame:
    """Add ``out``: per partition key, the sum of ``value`` over all rows whose
    ``order_col`` is at or before this row's.

    Rows with the same order value share a total (a RANGE frame), the total
    is NULL until the first non-NULL value, and later NULLs carry it over.
    """
    keys = [*partition_cols, order_col]
    per_step = (df.select(*keys, value.alias("_v"))
                .groupBy(*keys).agg(F.sum("_v").alias("_step")))
    frame = (Window.partitionBy(*partition_cols).orderBy(order_col)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    totals = per_step.select(*[F.col(k).alias("_r_" + k) for k in keys],
                             F.sum("_step").over(frame).alias(out))
    joined = df.join(totals, _null_safe_on(df, totals, keys, "_r_"), "left")
    return joined.drop(*["_r_" + k for k in keys])


def cumulative_sum(df: DataFrame, group_cols: Sequence[str],
                   order_cols: Sequence[Column | str], weight: Column | str,
                   out: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the rows of the same group that
    come strictly before this row in ``order_cols`` (0 for the first row).

    Rows whose order keys tie are placed in an unspecified but consistent
    order among themselves.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    w = F.col(weight) if isinstance(weight, str) else weight
    # Range bounds are sampled, so two evaluations of the repartition could
    # cut differently; a reliable checkpoint pins one cut for both uses below
    # and also ends the lineage here.
    ensure_checkpoint_dir(spark)
    ranged = (df.withColumn("_w", w)
              .repartitionByRange(parts, *[F.col(g) for g in group_cols], *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    inside = (Window.partitionBy("_pid", *group_cols).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    earlier = (Window.partitionBy(*group_cols).orderBy("_pid")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (ranged.groupBy("_pid", *group_cols).agg(F.sum("_w").alias("_part"))
               .select(*[F.col(c).alias("_o_" + c) for c in ("_pid", *group_cols)],
                       F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_offset")))
    joined = local.join(offsets, _null_safe_on(local, offsets, ["_pid", *group_cols], "_o_"))
    return (joined.withColumn(out, F.col("_local") + F.col("_offset"))
            .drop("_w", "_pid", "_local", "_offset",
                  *["_o_" + c for c in ("_pid", *group_cols)]))


def previous_value(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   value: str, out: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the row just before this one in its group,
    by ``order_cols`` (NULL for a group's first row).

    Like ``cumulative_sum``, rows are range-partitioned on (group, order), so
    a hot group spans many tasks. Inside a partition a window ``lag`` does the
    work; the first row of a group in a partition takes the last value of
    that group in the nearest earlier partition, from a small table of one
    row per (partition, group).
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) for c in order_cols]
    ensure_checkpoint_dir(spark)
    ranged = (df.repartitionByRange(parts, *[F.col(g) for g in group_cols], *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    inside = Window.partitionBy("_pid", *group_cols).orderBy(*order)
    local = ranged.withColumn("_prev", F.lag(F.struct(F.col(value).alias("v"))).over(inside))
    key = F.struct(*order)
    lasts = (ranged.groupBy("_pid", *group_cols)
             .agg(F.max_by(F.col(value), key).alias("_last")))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid")
    carried = lasts.select(*[F.col(c).alias("_c_" + c) for c in ("_pid", *group_cols)],
                           F.lag("_last").over(earlier).alias("_carry"))
    joined = local.join(carried, _null_safe_on(local, carried, ["_pid", *group_cols], "_c_"))
    prev = F.when(F.col("_prev").isNotNull(), F.col("_prev.v")).otherwise(F.col("_carry"))
    return (joined.withColumn(out, prev)
            .drop("_pid", "_prev", "_carry", *["_c_" + c for c in ("_pid", *group_cols)]))
