import datetime as dt
import random

from pyspark.sql import functions as F

from procurelake.operators import numbering


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 20)}"
        out.append((key, t0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5)), i, rnd.random() < 0.3))
    return out


SCHEMA = "k string, ts timestamp_ntz, pos bigint, flag boolean"


def test_number_within_groups_is_a_permutation(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = numbering.number_within_groups(df, ["k"], ["pos"], salt_cols=["pos"], buckets=16).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append(r.row_no)
    for k, nums in by_key.items():
        assert sorted(nums) == list(range(1, len(nums) + 1))


def test_top_n_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = numbering.top_n_within_groups(df, ["k"], [F.col("ts").desc(), F.col("pos")], 7, salt_cols=["pos"],
                                        buckets=16).collect()
    want = {}
    for r in sorted(rows, key=lambda r: (r[0], -r[1].timestamp(), r[2])):
        want.setdefault(r[0], [])
        if len(want[r[0]]) < 7:
            want[r[0]].append(r[2])
    have = {}
    for r in sorted(got, key=lambda r: (r.k, r["rank"])):
        have.setdefault(r.k, []).append(r.pos)
    assert have == want


def test_running_count_matches_prefix_sums(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.pos: r.n for r in numbering.running_count(df, ["k"], ["pos"], F.col("flag"), "n", bucket_width=64).collect()}
    seen = {}
    for k, _, pos, flag in sorted(rows, key=lambda r: (r[0], r[2])):
        assert got[pos] == seen.get(k, 0)
        seen[k] = seen.get(k, 0) + int(flag)


def test_previous_in_order_across_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.pos: r.prev for r in numbering.previous_in_order(df, ["k"], "ts", "pos", "prev", bucket_seconds=3600).collect()}
    last = {}
    for k, ts, pos, _ in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        assert got[pos] == last.get(k)
        last[k] = ts


def test_running_counts_in_one_pass(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.pos: (r.a, r.b) for r in numbering.running_counts(
        df, ["k"], ["pos"], {"a": F.col("flag"), "b": ~F.col("flag")}, bucket_width=64).collect()}
    seen = {}
    for k, _, pos, flag in sorted(rows, key=lambda r: (r[0], r[2])):
        a, b = seen.get(k, (0, 0))
        a, b = a + int(flag), b + int(not flag)
        seen[k] = (a, b)
        assert got[pos] == (a, b)
