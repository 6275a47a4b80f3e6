"""Every job that has an SQL statement of its result beside it returns the
same rows as that SQL run in DuckDB over the same tables.

A job module states that SQL as ``<JOB NAME>_SQL`` next to the job function
``<job name>``; this test pairs them up by that name.
"""

from __future__ import annotations

import pytest

from ledgerlight.plans import films, housing, housing_prices, jobs, panel, panel_quality, panel_trends, sheets

from conftest import assert_same_rows, data_dir, duck_rows

MODULES = (panel, panel_quality, panel_trends, housing, housing_prices, sheets, films, jobs)


def _pairs():
    out = []
    for module in MODULES:
        for name in sorted(vars(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[:-len("_SQL")].lower(), None)
                if callable(job) and job.__module__ == module.__name__:
                    out.append(pytest.param(job, getattr(module, name),
                                            id=f"{module.__name__.rsplit('.', 1)[-1]}.{job.__name__}"))
    return out


PAIRS = _pairs()


def test_every_module_states_sql():
    for module in MODULES:
        assert any(p.values[0].__module__ == module.__name__ for p in PAIRS), module.__name__


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_its_sql(spark, job, sql, tables):
    directory = data_dir(tables)
    got = job(spark, directory).collect()
    want = duck_rows(directory, sql)
    assert_same_rows(got, want)
