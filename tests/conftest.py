"""Shared fixtures: one local session for the whole run, the test tables, and
row comparison helpers.

``TEST_DATA_DIR`` names the folder that holds the generated tables
(``sf0.001``, ``sf0.01``, ``sf0.1`` and the small ``odd`` copy with NULLs,
repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from ledgerlight.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    path = os.path.join(DATA_ROOT, name)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = build_session(master="local[*]", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": str(shared),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want) -> None:
    """Order-free row comparison; floats agree to nine significant digits."""
    a = sorted((tuple(_norm_exact(x) for x in r) for r in got), key=lambda t: repr(_coarse(t)))
    b = sorted((tuple(_norm_exact(x) for x in r) for r in want), key=lambda t: repr(_coarse(t)))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)


def _norm_exact(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_exact(x) for x in v)
    return v


def duck_rows(directory: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every table of ``directory`` as a view."""
    con = duckdb.connect()
    for f in os.listdir(directory):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM '{directory}/{f}'")
    try:
        return con.sql(sql).fetchall()
    finally:
        con.close()
