"""Correlation matrices, the regression fit and the column profile against
plain Python formulas on small rows with ties, NULLs, NaNs and a constant
column."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlight.operators import stats

FEATURES = ("a", "b", "c", "k")


def _rows():
    rnd = random.Random(11)
    rows = []
    for _ in range(120):
        a = rnd.choice([1.0, 2.0, 2.0, 3.0, 4.0, 5.0, None])
        b = None if a is None else a * 2 + rnd.choice([-1.0, 0.0, 1.0])
        c = rnd.choice([float("nan"), 1.0, 7.0, 3.5, 3.5, -2.0])
        rows.append((a, b, c, 4.0))
    rows.append((None, None, None, None))
    return rows


def _present(rows, i, j):
    out = []
    for r in rows:
        x, y = r[i], r[j]
        if x is None or y is None or (isinstance(x, float) and math.isnan(x)) \
                or (isinstance(y, float) and math.isnan(y)):
            continue
        out.append((x, y))
    return out


def _pearson(pairs):
    if len(pairs) < 2:
        return None
    x = np.array([p[0] for p in pairs])
    y = np.array([p[1] for p in pairs])
    if x.std() == 0 or y.std() == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def _avg_ranks(values):
    order = sorted(set(values))
    ranks, start = {}, 0
    counts = {v: values.count(v) for v in order}
    for v in order:
        ranks[v] = start + (counts[v] + 1) / 2
        start += counts[v]
    return [ranks[v] for v in values]


def _spearman(pairs):
    if len(pairs) < 2:
        return None
    rx = _avg_ranks([p[0] for p in pairs])
    ry = _avg_ranks([p[1] for p in pairs])
    return _pearson(list(zip(rx, ry)))


def _kendall_b(pairs):
    n = len(pairs)
    conc = disc = tx = ty = 0
    for (x1, y1), (x2, y2) in itertools.combinations(pairs, 2):
        dx, dy = x1 - x2, y1 - y2
        if dx == 0 and dy == 0:
            continue
        if dx == 0:
            tx += 1
        elif dy == 0:
            ty += 1
        elif dx * dy > 0:
            conc += 1
        else:
            disc += 1
    n0 = n * (n - 1) / 2
    den = (conc + disc + tx) * (conc + disc + ty)
    if n < 2 or den == 0:
        return None
    return (conc - disc) / math.sqrt(den)


def _check(matrix, rows, fn):
    got = {r.feature: r for r in matrix.collect()}
    assert list(got) == list(FEATURES)
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES):
            value = getattr(got[a], b)
            if i == j:
                distinct = {x for x, _ in _present(rows, i, i)}
                assert value == (1.0 if len(distinct) > 1 else None)
                continue
            want = fn(_present(rows, i, j))
            if want is None:
                assert value is None, (a, b)
            else:
                assert value == pytest.approx(want, abs=1e-9), (a, b)


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_rows(), "a double, b double, c double, k double")


def test_pearson_matrix(frame):
    _check(stats.pearson_matrix(frame, FEATURES), _rows(), _pearson)


def test_spearman_matrix(frame):
    _check(stats.spearman_matrix(frame, FEATURES), _rows(), _spearman)


def test_kendall_matrix_is_exact_tau_b(frame):
    _check(stats.kendall_matrix(frame, FEATURES), _rows(), _kendall_b)


def test_kendall_of_four_billion_equal_rows_a_cell(spark):
    many = 4_000_000_000
    cells = spark.createDataFrame([(0, 1.0, 1.0, many), (0, 2.0, 2.0, many), (0, 3.0, 1.0, many)],
                                  "pair int, x double, y double, c long")
    # Pairs between cells: one concordant, one discordant, one tied in y.
    assert stats.kendall_values(cells).first().value == pytest.approx(0.0, abs=1e-12)
    rising = cells.where("x < 3")
    assert stats.kendall_values(rising).first().value == pytest.approx(1.0, abs=1e-12)


def test_kendall_binned_is_close_to_exact(frame):
    exact = {r.feature: r for r in stats.kendall_matrix(frame, FEATURES).collect()}
    binned = {r.feature: r for r in stats.kendall_binned_matrix(frame, FEATURES, bins=64).collect()}
    for a in FEATURES:
        for b in FEATURES:
            e, g = getattr(exact[a], b), getattr(binned[a], b)
            assert (e is None and g is None) or g == pytest.approx(e, abs=0.05)


def test_linear_fit_matches_numpy(frame):
    row = stats.linear_fit_stats(frame, "a", "b").first()
    pairs = _present(_rows(), 0, 1)
    slope, intercept = np.polyfit([p[0] for p in pairs], [p[1] for p in pairs], 1)
    assert row.n == len(pairs)
    assert row.slope == pytest.approx(slope)
    assert row.intercept == pytest.approx(intercept)


def test_fitted_points_band_contains_fit(frame):
    pts = stats.fitted_points(frame, "a", "b").collect()
    assert len(pts) == len(_rows())
    for p in pts:
        if p.x is not None:
            assert p.lo <= p.fit <= p.hi


def test_column_profile_counts_nan_as_missing(frame):
    prof = {r.column_name: r for r in stats.column_profile(frame).collect()}
    rows = _rows()
    n_c = sum(1 for r in rows if r[2] is None or math.isnan(r[2]))
    assert prof["c"].null_fraction == pytest.approx(n_c / len(rows))
    assert prof["k"].dtype == "double"


PAIRS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 9).map(float)),
                           st.one_of(st.none(), st.integers(0, 4).map(float))),
                 min_size=2, max_size=50)


@settings(max_examples=6, deadline=None)
@given(PAIRS)
def test_rank_correlations_on_random_pairs(spark, pairs):
    df = spark.createDataFrame(pairs, "x double, y double")
    present = [(x, y) for x, y in pairs if x is not None and y is not None]
    for fn, ref in ((stats.kendall_matrix, _kendall_b), (stats.spearman_matrix, _spearman)):
        got = fn(df, ["x", "y"]).collect()[0].y
        want = ref(present)
        assert (got is None and want is None) or got == pytest.approx(want, abs=1e-9), fn.__name__
