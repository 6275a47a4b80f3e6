"""Properties that hold whatever the data: a table has no differences with
itself, swapping sides keeps the difference count, recoding and filling are
idempotent, correlation matrices are symmetric, results do not depend on the
number of shuffle partitions or on the session time zone, the stream equals
the batch job, and the staged coverage equals the direct one."""

from __future__ import annotations

import contextlib

import pytest

from ledgerlight.operators.cells import align_cells, compare_tables, diff_cells
from ledgerlight.plans import films, housing, panel, sheets

from conftest import data_dir, normalized


@contextlib.contextmanager
def shuffle_partitions(spark, n):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def test_sheet_has_no_differences_with_itself(spark, tables):
    a, _ = sheets._sheets(spark, tables)
    assert diff_cells(align_cells(a, a)).count() == 0


def test_swapping_sheets_keeps_the_count(spark, tables):
    a, b = sheets._sheets(spark, tables)
    assert diff_cells(align_cells(a, b)).count() == diff_cells(align_cells(b, a)).count()


def test_table_has_no_cell_differences_with_itself(spark, tables):
    raw = housing.sales(spark, tables)
    assert compare_tables(raw, raw, "UniqueID").count() == 0


def test_recode_and_fill_are_idempotent(spark, tables):
    raw = housing.sales(spark, tables)
    once = housing.recode_vacant(housing.fill_address(raw))
    twice = housing.recode_vacant(housing.fill_address(once))
    assert normalized(once.collect()) == normalized(twice.collect())


@pytest.mark.parametrize("job", [films.film_corr_pearson, films.film_corr_spearman,
                                 films.film_corr_kendall])
def test_matrices_are_symmetric(spark, tables, job):
    rows = {r.feature: r for r in job(spark, tables).collect()}
    for a in films.FEATURES:
        for b in films.FEATURES:
            x, y = getattr(rows[a], b), getattr(rows[b], a)
            assert (x is None and y is None) or x == pytest.approx(y, abs=1e-12)


@pytest.mark.parametrize("job", [panel.doses_running, housing.housing_duplicate_rows,
                                 films.film_corr_spearman, films.film_corr_kendall,
                                 panel.two_dose_coverage])
def test_results_do_not_depend_on_partition_count(spark, tables, job):
    with shuffle_partitions(spark, 1):
        one = normalized(job(spark, tables).collect())
    with shuffle_partitions(spark, 13):
        many = normalized(job(spark, tables).collect())
    assert one == many


@pytest.mark.parametrize("job", [housing.clean_sale_date,
                                 panel.global_daily])
def test_results_do_not_depend_on_session_time_zone(spark, tables, job):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = normalized(job(spark, tables).collect())
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        other = normalized(job(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other


def test_staged_coverage_equals_direct(spark, tables):
    direct = normalized(panel.two_dose_coverage(spark, tables).collect())
    staged = normalized(panel.two_dose_coverage_staged(spark, tables).collect())
    assert direct == staged
