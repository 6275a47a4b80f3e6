"""The streaming price log and alerts: one row per distinct snapshot however
often and however late it arrives, and a restart from the checkpoint neither
loses nor repeats rows."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlight.streaming import prices


def _page(title: str | None, price: str | None) -> str:
    # Made-up product page for the test.
    parts = ["<html><body>"]
    if title is not None:
        parts.append(f'<span id="productTitle">\n  {title}  \n</span>')
    if price is not None:
        parts.append(f'<span id="price"> {price} </span>')
    parts.append("</body></html>")
    return "".join(parts)


def _snap(i: int, title, price, day: int):
    return (i, f"https://shop.example.org/item/dp/P{i % 3}", dt.datetime(2026, 3, day, 8, 0),
            _page(title, price))


FIRST = [_snap(1, "Mug", "$12.50", 1), _snap(2, "Cup", "$9.99", 1), _snap(2, "Cup", "$9.99", 1),
         _snap(3, "Bowl", "DN$ 5.00", 2)]
SECOND = [_snap(1, "Mug", "$12.50", 1), _snap(4, "Plate", "$1,299.00", 3),
          _snap(5, None, "$3", 3), _snap(6, "Jar", None, 4), _snap(7, "Tray", "$9.999", 4)]


def _land(folder, name, rows):
    table = pa.table({
        "snapshot_id": pa.array([r[0] for r in rows], pa.int64()),
        "url": pa.array([r[1] for r in rows], pa.string()),
        "fetched_at": pa.array([r[2] for r in rows], pa.timestamp("us")),
        "html": pa.array([r[3] for r in rows], pa.string()),
    })
    pq.write_table(table, str(folder / name))


def _run_log(spark, landing, log, ckpt, spread=None):
    stream = prices.snapshot_stream(spark, str(landing), spread=spread)
    q = prices.start_price_log(stream, log, ckpt, trigger=None)
    q.awaitTermination()


def _run_alerts(spark, landing, out, ckpt):
    q = prices.start_price_alerts(prices.snapshot_stream(spark, str(landing)), out, ckpt,
                                  trigger=None)
    q.awaitTermination()


@pytest.mark.parametrize("spread", [None, 3])
def test_price_log_is_exactly_once_across_restart(spark, tmp_path, spread):
    landing = tmp_path / "landing"
    landing.mkdir()
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    _land(landing, "part-1.parquet", FIRST)
    _run_log(spark, landing, log, ckpt, spread)
    first = sorted(tuple(r) for r in prices.read_price_log(spark, log).collect())
    assert [r[0] for r in first] == [1, 2, 3]

    _land(landing, "part-2.parquet", SECOND)
    _run_log(spark, landing, log, ckpt, spread)
    _run_log(spark, landing, log, ckpt, spread)   # nothing new: no rows added
    got = sorted(tuple(r) for r in prices.read_price_log(spark, log).collect())
    assert got == [
        (1, "Mug", "12.50", dt.date(2026, 3, 1)),
        (2, "Cup", "9.99", dt.date(2026, 3, 1)),
        (3, "Bowl", "N$ 5.00", dt.date(2026, 3, 2)),
        (4, "Plate", "1,299.00", dt.date(2026, 3, 3)),
        (5, None, "3", dt.date(2026, 3, 3)),
        (6, "Jar", None, dt.date(2026, 3, 4)),
        (7, "Tray", "9.999", dt.date(2026, 3, 4)),
    ]


def test_price_alerts_only_for_parsed_prices_below_bound(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    _land(landing, "part-1.parquet", FIRST)
    _run_alerts(spark, landing, out, ckpt)
    _land(landing, "part-2.parquet", SECOND)
    _run_alerts(spark, landing, out, ckpt)
    got = sorted((r.snapshot_id, r.ProductName, str(r.price)) for r in spark.read.parquet(out).collect())
    assert got == [(2, "Cup", "9.99"), (5, None, "3.00")]
