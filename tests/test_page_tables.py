"""Page jobs give the same rows for a table that is one file or a folder, and keep what a page says."""

import datetime as dt

import pytest

from ledgerlight.functions.markup import parse, Select, find_all
from ledgerlight.sources.tables import PRODUCT_PAGES_SCHEMA
from ledgerlight.streaming.prices import stream_price_alerts, stream_price_log

# Made up for the test: an empty title, an empty price, a missing element and a price on offer.
PAGES = ["<h1 id=productTitle> </h1><b id=price>$5.00</b>", "<h1 id=productTitle>Mug</h1><b id=price></b>",
         "<h1 id=productTitle>Pan</h1>", "<![foo[x]]><h1 id=productTitle>Cup</h1><b id=price>$9.50</b>"]


@pytest.fixture(params=["file", "folder"])
def pages(request, spark, tmp_path):
    rows = [(k, f"https://shop.example/dp/{k}", dt.datetime(2026, 3, 1 + k), html) for k, html in enumerate(PAGES)]
    table = spark.createDataFrame(rows + rows[-1:], PRODUCT_PAGES_SCHEMA)
    if request.param == "folder":
        table.repartition(3).write.parquet(f"{tmp_path}/product_pages.parquet")
    else:
        table.toPandas().to_parquet(f"{tmp_path}/product_pages.parquet", coerce_timestamps="us")
    return str(tmp_path)


def test_alerts(spark, pages):
    assert {r.snapshot_id for r in stream_price_alerts(spark, pages, bound=9).collect()} == {0}
    assert stream_price_alerts(spark, pages, bound=1).collect() == []


def test_a_malformed_section_does_not_hide_the_rest():
    assert len(find_all(parse("<p>a</p><![foo[x]]><h1>t</h1>"), Select(tag="h1"))) == 1
