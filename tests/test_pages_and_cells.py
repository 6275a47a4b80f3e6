"""Jobs without an SQL statement of their result, checked against plain
Python over the same tables: product prices and price ranges, price drops,
page headings, the raw-versus-clean cell diff, the table-as-cells view and
the dashboard extract export."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re

import pyarrow.parquet as pq
import pytest

from ledgerlight.functions.markup import Field, Select, parse
from ledgerlight.plans import housing, pages, panel

from conftest import data_dir

TABLE_SETS = ["sf0.01", "odd"]
_PRICE = re.compile(r"^[0-9]+(\.[0-9]{0,2})?$")


def _strip(text):
    return None if text is None else text.strip()


def _observations(directory):
    rows = pq.read_table(f"{directory}/product_pages.parquet").to_pylist()
    out = {}
    for r in rows:
        root = parse(r["html"])
        title = _strip(Field(Select(id="productTitle")).read(root))
        price = _strip(Field(Select(id="price")).read(root))
        out[r["snapshot_id"]] = {
            "url": r["url"], "fetched_at": r["fetched_at"], "ProductName": title,
            "Price": None if price is None else price[1:],
            "DateScraped": r["fetched_at"].date(),
        }
    return out


def _parsed(price):
    if price is None:
        return None
    plain = price.replace(",", "")
    return decimal.Decimal(plain).quantize(decimal.Decimal("0.01")) if _PRICE.match(plain) else None


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_page_headings(spark, tables):
    directory = data_dir(tables)
    want = []
    for r in pq.read_table(f"{directory}/pages.parquet").to_pylist():
        root = parse(r["html"])
        want.append((r["page_id"], r["url"], _strip(Field(Select(tag="title")).read(root)),
                     _strip(Field(Select(tag="h1")).read(root))))
    got = [tuple(r) for r in pages.page_headings(spark, directory).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _text(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d")
    return str(v)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_housing_clean_diff(spark, tables, tmp_path):
    directory = data_dir(tables)
    raw = {r["UniqueID"]: r.asDict() for r in housing.sales(spark, directory).collect()}
    # The cleaned table as written keeps every remaining column.
    written = str(tmp_path / "clean")
    housing.clean_housing(spark, directory, out_dir=written)
    clean = {r["UniqueID"]: r.asDict() for r in spark.read.parquet(written).collect()}
    columns = [c for c in dict.fromkeys(
        list(next(iter(raw.values()))) + list(next(iter(clean.values())))) if c != "UniqueID"]
    want = set()
    for uid in set(raw) | set(clean):
        a, b = raw.get(uid, {}), clean.get(uid, {})
        for c in columns:
            left, right = _text(a.get(c)), _text(b.get(c))
            if isinstance(a.get(c), float) and isinstance(b.get(c), float):
                if a[c] == b[c]:
                    continue
            if left != right:
                want.add((uid, c))
    got = {(r.UniqueID, r.column_name) for r in housing.housing_clean_diff(spark, directory).collect()}
    assert got == want


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_housing_to_cells(spark, tables):
    directory = data_dir(tables)
    table = pq.read_table(f"{directory}/housing_sales.parquet")
    names = [n for n in table.column_names if n != "UniqueID"]
    cells = {(r.UniqueID, r.col_no): r for r in housing.housing_to_cells(spark, directory).collect()}
    rows = table.to_pylist()
    assert len(cells) == len(rows) * len(names)
    for row in rows:
        for i, name in enumerate(names, start=1):
            cell = cells[(row["UniqueID"], i)]
            assert cell.column_name == name
            v = row[name]
            if v is None or (isinstance(v, float) and v != v):
                assert cell.value is None or cell.value == "NaN"
            elif isinstance(v, float):
                assert float(cell.value) == v
            else:
                assert cell.value == _text(v)


def test_dashboard_extract_export(spark, tmp_path):
    directory = data_dir("sf0.01")
    out = str(tmp_path / "dashboard")
    summary = {r.extract: r for r in panel.dashboard_extract_export(spark, directory, out).collect()}
    assert set(summary) == set(panel.DASHBOARD_EXTRACTS)
    for name, job in panel.DASHBOARD_EXTRACTS.items():
        assert os.path.isdir(summary[name].path)
        assert summary[name].rows == job(spark, directory).count()
