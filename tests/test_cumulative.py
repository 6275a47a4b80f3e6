"""Running totals, cumulative sums and group numbering against a plain Python
computation over small rows, with one hot key holding most rows, NULL keys,
NULL values and ties in the order column."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlight.operators.cumulative import cumulative_sum, previous_value, running_total
from ledgerlight.operators.fill import fill_from_peers, keep_first_of_groups, number_within_groups


def _rows():
    rnd = random.Random(7)
    rows = []
    rid = 0
    for key, n in (("hot", 400), ("cold", 12), (None, 9), ("one", 1)):
        for _ in range(n):
            rid += 1
            t = rnd.randint(1, 40)
            v = rnd.choice([None, 1, 2, 5, -3])
            rows.append((rid, key, t, v))
    return rows


def test_running_total_matches_range_frame(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k string, t int, v int")
    got = {r.id: r.total for r in running_total(df, ["k"], "t", F.col("v"), "total").collect()}
    for rid, k, t, _ in rows:
        vals = [v for (_, k2, t2, v) in rows if k2 == k and t2 <= t and v is not None]
        want = sum(vals) if vals else None
        assert got[rid] == want, (rid, k, t)
    assert len(got) == len(rows)


def test_cumulative_sum_counts_strictly_earlier_rows(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k string, t int, v int")
    out = cumulative_sum(df, ["k"], ["t", "id"], F.coalesce(F.col("v"), F.lit(0)).cast("long"),
                         "before", num_partitions=5).collect()
    got = {r.id: r.before for r in out}
    assert len(got) == len(rows)
    for rid, k, t, _ in rows:
        want = sum(v or 0 for (i2, k2, t2, v) in rows if k2 == k and (t2, i2) < (t, rid))
        assert got[rid] == want, (rid, k, t)


def test_number_within_groups_numbers_by_id(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k string, t int, v int")
    got = {r.id: r.row_num for r in number_within_groups(df, ["k", "v"], "id").collect()}
    for rid, k, _, v in rows:
        want = 1 + sum(1 for (i2, k2, _, v2) in rows if k2 == k and v2 == v and i2 < rid)
        assert got[rid] == want


def test_fill_from_peers_takes_lowest_donor_and_is_idempotent(spark):
    rows = [
        (1, "p1", None), (2, "p1", "b st"), (3, "p1", "a st"), (4, "p1", None),
        (5, "p2", None), (6, None, None), (7, None, "x st"), (8, "p3", "c st"),
    ]
    df = spark.createDataFrame(rows, "id int, parcel string, addr string")
    once = fill_from_peers(df, "parcel", "id", "addr")
    got = dict((r.id, r.addr) for r in once.collect())
    assert got == {1: "b st", 2: "b st", 3: "a st", 4: "b st", 5: None, 6: None,
                   7: "x st", 8: "c st"}
    twice = dict((r.id, r.addr) for r in fill_from_peers(once, "parcel", "id", "addr").collect())
    assert twice == got


def test_keep_first_of_groups_treats_nulls_as_equal(spark):
    rows = [(1, "a", None), (2, "a", None), (3, "a", 1), (4, None, None), (5, None, None)]
    df = spark.createDataFrame(rows, "id int, k1 string, k2 int")
    kept = sorted(r.id for r in keep_first_of_groups(df, ["k1", "k2"], "id").collect())
    assert kept == [1, 3, 4]


def test_previous_value_across_range_partitions(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k string, t int, v int")
    out = previous_value(df, ["k"], ["t", "id"], "v", "prev", num_partitions=7).collect()
    got = {r.id: r.prev for r in out}
    assert len(got) == len(rows)
    for rid, k, t, _ in rows:
        earlier = [(t2, i2, v2) for (i2, k2, t2, v2) in rows if k2 == k and (t2, i2) < (t, rid)]
        want = max(earlier)[2] if earlier else None
        assert got[rid] == want, (rid, k, t)


def test_one_hot_group_is_split_across_tasks(spark):
    # A single group holding every row: a per-group window would put it in
    # one task; the range-partitioned operators spread it.
    df = spark.range(10000).select(F.lit("hot").alias("k"), F.col("id"),
                                   (F.col("id") % 7).alias("v"))
    for out in (cumulative_sum(df, ["k"], ["id"], F.col("v"), "before", num_partitions=8),
                previous_value(df, ["k"], ["id"], "v", "prev", num_partitions=8)):
        tasks = out.select(F.spark_partition_id().alias("p")).distinct().count()
        assert tasks >= 4
    rows = {r.id: r.before for r in
            cumulative_sum(df, ["k"], ["id"], F.col("v"), "before", num_partitions=8).collect()}
    assert rows[9999] == sum(i % 7 for i in range(9999))


ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 6),
                          st.one_of(st.none(), st.integers(-5, 5))),
                min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(ROWS, st.integers(1, 9))
def test_operators_on_random_rows(spark, rows, parts):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, t int, v int")
    before = {r.id: r.before for r in cumulative_sum(
        df, ["k"], ["t", "id"], F.coalesce(F.col("v"), F.lit(0)).cast("long"), "before",
        num_partitions=parts).collect()}
    prev = {r.id: r.prev for r in previous_value(df, ["k"], ["t", "id"], "v", "prev",
                                                 num_partitions=parts).collect()}
    total = {r.id: r.total for r in running_total(df, ["k"], "t", F.col("v"), "total").collect()}
    for i, k, t, _ in data:
        same = [(t2, i2, v2) for (i2, k2, t2, v2) in data if k2 == k]
        earlier = sorted(x for x in same if (x[0], x[1]) < (t, i))
        assert before[i] == sum(v or 0 for _, _, v in earlier)
        assert prev[i] == (earlier[-1][2] if earlier else None)
        upto = [v for t2, _, v in same if t2 <= t and v is not None]
        assert total[i] == (sum(upto) if upto else None)
