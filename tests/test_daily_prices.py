"""The table of daily prices is the same for any order of arrival and across restarts."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlight.streaming import daily_prices

# Made-up snapshots; some lack a price or a product code, and every tenth comes twice.
RNG = random.Random(8)
SNAPSHOTS = [(k, f"https://shop.example.org/{'dp' if k % 11 else 'other'}/P{k % 3}?ref=x",
              dt.datetime(2026, 3, 1 + RNG.randrange(4), RNG.randrange(3)),
              "gone" if k % 7 == 0 else f'<span id="price"> ${RNG.randrange(1, 40)}.50 </span>') for k in range(120)]
SNAPSHOTS += SNAPSHOTS[::10]


def expected():
    days = defaultdict(list)
    for k, url, at, html in set(SNAPSHOTS):
        if "/dp/" in url and "$" in html:
            price = Decimal(html.split("$")[1].split()[0])
            days[url.split("/dp/")[1].split("?")[0], at.date()].append((at, k, price))
    rows = {}
    for key, found in days.items():
        prices = [price for *_, price in sorted(found)]
        rows[key] = (len(prices), prices[0], min(prices), max(prices), prices[-1])
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_late_snapshots_correct_their_day(spark, tmp_path, seed):
    arrivals = random.Random(seed).sample(SNAPSHOTS, len(SNAPSHOTS))
    (tmp_path / "landing").mkdir()
    stream = daily_prices.snapshot_stream(spark, str(tmp_path / "landing"))
    for part in range(3):
        rows = arrivals[part::3]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.string(), pa.timestamp("us"), pa.string()))]
        pq.write_table(pa.table(columns, names=["snapshot_id", "url", "fetched_at", "html"]),
                       str(tmp_path / "landing" / f"{part}.parquet"))
        for _ in range(1 + (part == 1)):  # stopped after each part, and once started without new files
            daily_prices.start_daily_prices(stream, str(tmp_path / "table"), str(tmp_path / "state"), None).awaitTermination()
    got = daily_prices.read_daily_prices(spark, str(tmp_path / "table")).collect()
    assert len(got) == len(expected())
    assert {(r.product_code, r.day): tuple(r[2:]) for r in got} == expected()
