"""Column profiles, correlation matrices and a least-squares line.

Design notes:

* Pearson needs only sums, so the whole matrix is one aggregate with partial
  aggregation: one row per task crosses the network.
* Spearman and Kendall need ranks. Rows are unfolded into one record per
  feature pair (only where both values are present, so missing values are
  skipped pair by pair) and collapsed to distinct (pair, x, y) cells with a
  count. Average ranks come from a distributed cumulative sum over the
  distinct values; nothing is ranked inside a single task.
* Kendall's tau-b is exact. The concordant-pair count is a dominance count,
  computed level by level over the bits of each y's dense rank: at level l,
  cells whose ranks agree above bit l and differ at bit l are compared, and
  for each cell on the high side the weight of low-side cells with a smaller
  x is one cumulative sum. Work is (cells x bits), not rows squared.
* Results never fail or become NaN: constant columns and tiny samples give
  NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlight.operators.cumulative import cumulative_sum
from ledgerlight.session import ensure_checkpoint_dir

_FLOATS = (T.DoubleType, T.FloatType)


def missing(df: DataFrame, name: str) -> Column:
    """True where the value is NULL, or NaN for a floating-point column."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, _FLOATS):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def as_number(df: DataFrame, name: str) -> Column:
    """The column as a double, with NaN turned into NULL."""
    c = F.col(f"`{name}`").cast("double")
    if isinstance(df.schema[name].dataType, _FLOATS):
        return F.when(~F.isnan(c), c)
    return c


def column_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: name, Spark type and missing fraction.

    One aggregate scans the table once for all columns; an empty table gives
    NULL fractions.
    """
    fields = df.schema.fields
    row = df.agg(*[F.avg(missing(df, f.name).cast("double")).alias(f"_m{i}")
                   for i, f in enumerate(fields)])
    cells = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("dtype"),
                 F.col(f"_m{i}").alias("null_fraction"))
        for i, f in enumerate(fields)])
    return row.select(F.inline(cells))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any floating column."""
    keep = None
    for f in df.schema.fields:
        ok = ~missing(df, f.name)
        keep = ok if keep is None else keep & ok
    return df if keep is None else df.filter(keep)


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _wide_rows(cell_sql, features: Sequence[str]) -> Column:
    """``inline`` of one row per feature (``feature, f1 .. fk``) in matrix
    order, where ``cell_sql(i, j)`` is the SQL of entry (i, j)."""
    rows = []
    for i, a in enumerate(features):
        cells = ", ".join(f"{_text(b)}, CAST({cell_sql(i, j)} AS DOUBLE)"
                          for j, b in enumerate(features))
        rows.append(f"named_struct('_pos', {i}, 'feature', {_text(a)}, {cells})")
    return F.expr(f"inline(array({', '.join(rows)}))")


def _matrix_from_entries(entries: DataFrame, features: Sequence[str]) -> DataFrame:
    """Wide matrix from (feature_a, feature_b, value) entries of i <= j.

    The at most k(k+1)/2 entries are folded into one map by a single
    aggregate and the k rows are read out of it; no pivot, no sort exchange.
    """
    folded = entries.agg(F.expr(
        "map_from_entries(collect_list(struct(array(feature_a, feature_b), value)))"
    ).alias("_m"))

    def cell(i: int, j: int) -> str:
        a, b = (features[i], features[j]) if i <= j else (features[j], features[i])
        return f"_m[array({_text(a)}, {_text(b)})]"

    return _ordered(folded.select(_wide_rows(cell, features)), features)


def _ordered(wide: DataFrame, features: Sequence[str]) -> DataFrame:
    # One input row gives one partition; sorting inside it keeps matrix order
    # without a range exchange.
    return (wide.coalesce(1).sortWithinPartitions("_pos")
            .select("feature", *[F.col(_ident(f)) for f in features]))


def pearson_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson's r for every pair of ``features``, over rows where both are
    present. One aggregate computes all pairs, and the matrix rows are read
    straight out of its single result row."""
    nums = df.select(*[as_number(df, f).alias(f) for f in features])
    k = len(features)
    aggs = []
    for i in range(k):
        for j in range(i, k):
            a, b = _ident(features[i]), _ident(features[j])
            aggs += [f"regr_sxy({b}, {a}) AS _xy_{i}_{j}", f"regr_sxx({b}, {a}) AS _xx_{i}_{j}",
                     f"regr_syy({b}, {a}) AS _yy_{i}_{j}"]
    row = nums.selectExpr(*[f"{_ident(f)}" for f in features]).agg(*[F.expr(e) for e in aggs])

    def cell(i: int, j: int) -> str:
        i, j = min(i, j), max(i, j)
        xx, yy, xy = f"_xx_{i}_{j}", f"_yy_{i}_{j}", f"_xy_{i}_{j}"
        if i == j:
            return f"CASE WHEN {xx} > 0 THEN 1.0 END"
        return (f"CASE WHEN {xx} > 0 AND {yy} > 0 THEN "
                f"least(1.0, greatest(-1.0, {xy} / sqrt({xx} * {yy}))) END")

    return _ordered(row.select(_wide_rows(cell, features)), features)


def _pairs(features: Sequence[str]) -> list[tuple[int, str, str]]:
    k = len(features)
    out = []
    for i in range(k):
        for j in range(i + 1, k):
            out.append((len(out), features[i], features[j]))
    return out


def pair_cells(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Distinct (pair, x, y) with their row count ``c``, over rows where both
    values of the pair are present."""
    nums = df.select(*[as_number(df, f).alias(f) for f in features])
    unfolded = F.array(*[F.struct(F.lit(p).alias("pair"), F.col(a).alias("x"), F.col(b).alias("y"))
                         for p, a, b in _pairs(features)])
    rows = nums.select(F.inline(unfolded)).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return rows.groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("c"))


def _diagonal(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """1 for a feature with two or more distinct present values, else NULL."""
    nums = df.select(*[as_number(df, f).alias(f) for f in features])
    row = nums.agg(*[(F.min(f) < F.max(f)).alias(f"_v{i}") for i, f in enumerate(features)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature_a"), F.lit(f).alias("feature_b"),
                 F.when(F.col(f"_v{i}"), F.lit(1.0)).alias("value"))
        for i, f in enumerate(features)])))


def _average_ranks(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pair, x, rx) and (pair, y, ry): average rank of each distinct value
    within its pair. Both sides are ranked by one cumulative sum, grouped by
    (pair, side), so a single range-partitioned pass serves the two."""
    counts = (cells.groupBy("pair", "x").agg(F.sum("c").alias("_n"))
              .select("pair", F.lit(0).alias("side"), F.col("x").alias("value"), "_n")
              .unionByName(cells.groupBy("pair", "y").agg(F.sum("c").alias("_n"))
                           .select("pair", F.lit(1).alias("side"), F.col("y").alias("value"), "_n")))
    before = cumulative_sum(counts, ["pair", "side"], ["value"], "_n", "_before")
    ranks = before.select("pair", "side", "value",
                          (F.col("_before") + (F.col("_n") + 1) / 2.0).alias("rank"))
    rx = ranks.filter(F.col("side") == 0).select("pair", F.col("value").alias("x"),
                                                  F.col("rank").alias("rx"))
    ry = ranks.filter(F.col("side") == 1).select("pair", F.col("value").alias("y"),
                                                  F.col("rank").alias("ry"))
    return rx, ry


def spearman_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Spearman's rho: Pearson's r of average ranks, pair by pair."""
    cells = _pinned(pair_cells(df, features))
    rx, ry = _average_ranks(cells)
    ranked = cells.join(rx, ["pair", "x"]).join(ry, ["pair", "y"])
    c, x, y = F.col("c").cast("double"), F.col("rx"), F.col("ry")
    sums = ranked.groupBy("pair").agg(
        F.sum(c).alias("n"), F.sum(c * x).alias("sx"), F.sum(c * y).alias("sy"),
        F.sum(c * x * x).alias("sxx"), F.sum(c * y * y).alias("syy"), F.sum(c * x * y).alias("sxy"))
    # A side with one distinct value is constant: its correlation is NULL.
    spread = (rx.groupBy("pair").agg(F.count(F.lit(1)).alias("dx"))
              .join(ry.groupBy("pair").agg(F.count(F.lit(1)).alias("dy")), "pair"))
    sums = sums.join(spread, "pair").filter((F.col("dx") > 1) & (F.col("dy") > 1))
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    vy = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    r = F.when((vx > 0) & (vy > 0),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(vx * vy))))
    values = sums.select("pair", r.alias("value"))
    return _assemble(df, features, values)


def _assemble(df: DataFrame, features: Sequence[str], values: DataFrame) -> DataFrame:
    pairs = _pairs(features)
    first = F.array(*[F.lit(a) for _, a, _ in pairs])
    second = F.array(*[F.lit(b) for _, _, b in pairs])
    named = values.select(F.element_at(first, F.col("pair") + 1).alias("feature_a"),
                          F.element_at(second, F.col("pair") + 1).alias("feature_b"), "value")
    entries = named.unionByName(_diagonal(df, features))
    return _matrix_from_entries(entries, features)


def _tie_pairs(counts: Column) -> Column:
    """Ordered pairs of rows within a group: exact beyond 64 bits."""
    n = counts.cast("decimal(20,0)")
    return n * (n - 1)


def _pinned(cells: DataFrame) -> DataFrame:
    """The cells written once to the shared folder: every statistic below
    reads them several times, and they are already collapsed from the rows."""
    ensure_checkpoint_dir(cells.sparkSession)
    return cells.checkpoint()


def kendall_values(cells: DataFrame) -> DataFrame:
    """(pair, value): exact Kendall tau-b of each pair from its (x, y, c) cells."""
    cells = _pinned(cells)
    per_pair = cells.groupBy("pair").agg(
        F.sum("c").alias("n"), F.sum(_tie_pairs(F.col("c"))).alias("txy"))
    tx = (cells.groupBy("pair", "x").agg(F.sum("c").alias("cx"))
          .groupBy("pair").agg(F.sum(_tie_pairs(F.col("cx"))).alias("tx")))
    y_counts = cells.groupBy("pair", "y").agg(F.sum("c").alias("cy"))
    ty = y_counts.groupBy("pair").agg(F.sum(_tie_pairs(F.col("cy"))).alias("ty"))

    # Dense rank of y within each pair (from 0), and how many bits each
    # pair's ranks need: the binary length of its largest rank.
    y_rank = cumulative_sum(y_counts.select("pair", "y"), ["pair"], ["y"],
                            F.lit(1).cast("long"), "ry")
    bits = (y_counts.groupBy("pair").agg(F.count(F.lit(1)).alias("_d"))
            .select("pair", F.greatest(F.lit(1), F.length(F.bin(F.col("_d") - 1))).alias("_bits")))

    ranked = (cells.join(y_rank, ["pair", "y"]).join(bits, "pair")
              .select("pair", "x", "ry", "c", "_bits"))
    levels = ranked.select(
        "pair", "x", "c", F.explode(F.sequence(F.lit(0), F.col("_bits") - 1)).alias("level"), "ry")
    levels = levels.select(
        "pair", "x", "c", "level",
        F.expr("shiftright(ry, level + 1)").alias("prefix"),
        F.expr("shiftright(ry, level) & 1").alias("bit"))
    # High-side cells sort before low-side cells of the same x, so the sum of
    # low-side weight before a high-side cell counts only strictly smaller x.
    summed = cumulative_sum(levels, ["pair", "level", "prefix"],
                            ["x", F.col("bit").desc()],
                            F.when(F.col("bit") == 0, F.col("c")).otherwise(F.lit(0)).cast("long"),
                            "below")
    concordant = (summed.filter(F.col("bit") == 1)
                  .groupBy("pair").agg(F.sum(F.col("c").cast("decimal(20,0)") * F.col("below")).alias("conc")))

    stats = (per_pair.join(tx, "pair").join(ty, "pair").join(concordant, "pair", "left")
             .withColumn("conc", F.coalesce("conc", F.lit(0))))
    # Ties are counted as ordered pairs, and so are all others: each concordant one counts four times in s.
    n0 = _tie_pairs(F.col("n"))
    s = 4 * F.col("conc") - (n0 - F.col("tx")) + (F.col("ty") - F.col("txy"))
    den = (n0 - F.col("tx")).cast("double") * (n0 - F.col("ty")).cast("double")
    tau = F.when((F.col("n") >= 2) & (den > 0),
                 F.least(F.lit(1.0), F.greatest(F.lit(-1.0), s.cast("double") / F.sqrt(den))))
    return stats.select("pair", tau.alias("value"))


def kendall_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Exact Kendall tau-b for every pair of ``features``."""
    return _assemble(df, features, kendall_values(pair_cells(df, features)))


def quantile_binned(df: DataFrame, features: Sequence[str], bins: int = 64,
                    accuracy: int = 10000) -> DataFrame:
    """Each feature replaced by its quantile bin (0 .. bins-1); NULL stays NULL.

    Bin edges come from one ``percentile_approx`` aggregate, used as a scalar
    subquery: Spark runs it once and hands the edges to every task.
    """
    nums = df.select(*[as_number(df, f).alias(f) for f in features])
    qs = [i / bins for i in range(1, bins)]
    edges = nums.agg(F.struct(*[F.percentile_approx(f, qs, accuracy).alias(f"e{i}")
                                for i, f in enumerate(features)])).scalar()
    with_edges = nums.withColumn("_edges", edges)
    return with_edges.select(*[
        F.when(F.col(f).isNotNull(), _bin_of(F.col(f"_edges.e{i}"), F.col(f))).alias(f)
        for i, f in enumerate(features)])


def _bin_of(edges: Column, value: Column) -> Column:
    """How many bin edges lie strictly below ``value``."""
    return F.size(F.filter(edges, lambda e: e < value)).cast("double")


def kendall_binned_matrix(df: DataFrame, features: Sequence[str], bins: int = 64) -> DataFrame:
    """Approximate Kendall tau-b over quantile bins: at most bins^2 cells per
    pair, so the cost no longer grows with the number of distinct values."""
    binned = quantile_binned(df, features, bins)
    return _assemble(binned, features, kendall_values(pair_cells(binned, features)))


def matrix_pairs(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """The matrix as (feature_a, feature_b, corr), both orders and the diagonal,
    sorted by corr ascending with NULLs last."""
    long = matrix.unpivot("feature", list(features), "feature_b", "corr")
    return (long.select(F.col("feature").alias("feature_a"), "feature_b", "corr")
            .orderBy(F.col("corr").asc_nulls_last()))


def linear_fit_stats(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row of least-squares statistics of ``y`` on ``x`` over complete pairs."""
    xs, ys = as_number(df, x), as_number(df, y)
    s = df.select(xs.alias("_x"), ys.alias("_y")).agg(
        F.regr_count("_y", "_x").alias("n"), F.regr_sxx("_y", "_x").alias("sxx"),
        F.regr_syy("_y", "_x").alias("syy"), F.regr_sxy("_y", "_x").alias("sxy"),
        F.regr_avgx("_y", "_x").alias("mean_x"), F.regr_avgy("_y", "_x").alias("mean_y"))
    slope = F.when((F.col("n") >= 2) & (F.col("sxx") > 0), F.col("sxy") / F.col("sxx"))
    return s.select("*", slope.alias("slope")).select(
        "*", (F.col("mean_y") - F.col("slope") * F.col("mean_x")).alias("intercept"),
        F.when((F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"))


def fitted_points(df: DataFrame, x: str, y: str, z: float = 1.96) -> DataFrame:
    """Each row's x and y with the fitted y and a ``z``-sigma confidence band.

    The one-row fit is a scalar subquery: computed once, read by every task.
    """
    fit_row = linear_fit_stats(df, x, y)
    fit_stats = fit_row.select(F.struct(*fit_row.columns)).scalar()
    pts = (df.select(as_number(df, x).alias("x"), as_number(df, y).alias("y"))
           .withColumn("_fit", fit_stats))
    s = {c: F.col(f"_fit.{c}") for c in fit_row.columns}
    fit = s["intercept"] + s["slope"] * F.col("x")
    s2 = (s["syy"] - s["sxy"] * s["sxy"] / s["sxx"]) / (s["n"] - 2)
    se = F.sqrt(F.greatest(s2, F.lit(0.0))) * F.sqrt(
        1.0 / s["n"] + (F.col("x") - s["mean_x"]) ** 2 / s["sxx"])
    band_ok = (s["n"] >= 3) & (s["sxx"] > 0)
    return pts.select("x", "y", fit.alias("fit"),
                      F.when(band_ok, fit - z * se).alias("lo"),
                      F.when(band_ok, fit + z * se).alias("hi"))
