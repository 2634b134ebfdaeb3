"""Skew-safe running aggregates give the same answer with one bucket and with many."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators import over, prefix, running, windows

SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                       T.StructField("ts", T.LongType()), T.StructField("vc", T.IntegerType())])


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        sid = "hot" if rnd.random() < 0.4 else f"s{rnd.randint(0, 9)}"
        vc = None if rnd.random() < 0.1 else rnd.randint(-5, 40)
        rows.append((1000 + i * 3 + rnd.randint(0, 2), sid, rnd.randint(0, 5000) * 10, vc))
    return rows


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def specs():
    return {"s": ("sum", F.col("vc")), "c": ("count", F.col("vc")), "lo": ("min", F.col("vc")),
            "hi": ("max", F.col("vc")), "f": ("first", F.col("ts")), "u": ("union", F.col("vc")),
            "best": ("max", F.when(F.col("vc").isNotNull(), F.struct("vc", (-F.col("seq")).alias("n"))))}


def _collect(df, cols):
    out = {}
    for r in df.collect():
        d = r.asDict(recursive=True)
        if "u" in d and d["u"] is not None:
            d["u"] = sorted(d["u"])
        out[d["seq"]] = tuple(d[c] for c in cols)
    return out


@pytest.mark.parametrize("keys", [["id"], []])
@pytest.mark.parametrize("order", [["seq"], ["ts", "seq"]])
@pytest.mark.parametrize("exclusive", [False, True])
def test_buckets_do_not_change_results(readings, keys, order, exclusive):
    cols = list(specs())
    one = prefix.running(readings, keys, order, specs(), exclusive=exclusive)
    many = prefix.running(readings, keys, order, specs(), exclusive=exclusive, rows_per_bucket=37)
    assert _collect(one, cols) == _collect(many, cols)


def test_capped_range_count_keeps_results_and_bounds_hot_table(readings, monkeypatch):
    # With at most 4 ranges, each range holds about 150 rows, not 5; keys
    # above that size count as hot, so the hot-key table stays within 4 rows.
    monkeypatch.setattr(prefix, "MAX_BUCKETS", 4)
    staged, nb, per_bucket = prefix.global_buckets(readings, "seq", 5)
    assert nb <= 4 and per_bucket == 150
    cols = list(specs())
    one = prefix.running(readings, ["id"], ["ts", "seq"], specs())
    capped = prefix.running(readings, ["id"], ["ts", "seq"], specs(), rows_per_bucket=5)
    assert _collect(one, cols) == _collect(capped, cols)


def test_running_sum_matches_brute_force(readings):
    got = _collect(prefix.running(readings, ["id"], ["seq"], {"s": ("sum", F.col("vc"))},
                                  rows_per_bucket=50), ["s"])
    acc = {}
    for seq, sid, ts, vc in sorted(_rows()):
        if vc is not None:
            acc[sid] = acc.get(sid, 0) + vc
        assert got[seq] == (acc.get(sid),)


def test_previous_and_next_row(readings):
    rows = sorted(_rows(), key=lambda r: (r[1], r[2], r[0]))
    prev_want, next_want = {}, {}
    for a, b in zip(rows, rows[1:]):
        if a[1] == b[1]:
            prev_want[b[0]] = a[0]
            next_want[a[0]] = b[0]
    for bucket in (10**9, 41):
        p = prefix.previous_row(readings, ["id"], ["ts", "seq"], ["seq"], rows_per_bucket=bucket)
        n = prefix.next_row(p, ["id"], ["ts", "seq"], ["seq"], rows_per_bucket=bucket)
        for r in n.collect():
            assert (r["prev"]["seq"] if r["prev"] else None) == prev_want.get(r["seq"])
            assert (r["next"]["seq"] if r["next"] else None) == next_want.get(r["seq"])


def test_running_top_k_many_buckets(readings):
    want = {}
    tops = {}
    for seq, sid, ts, vc in sorted(_rows()):
        if vc is not None:
            tops.setdefault(sid, []).append(vc)
        want[seq] = sorted(tops.get(sid, []), reverse=True)[:3]
    for bucket in (10**9, 29):
        got = running.running_top_k(readings, ["id"], "seq", "vc", 3, out="t", rows_per_bucket=bucket)
        assert {r["seq"]: list(r["t"]) for r in got.collect()} == want


def test_sessions_many_buckets(readings):
    one = windows.sessionize(readings, ["id"], "ts", "seq", F.col("ts") + 500)
    many = windows.sessionize(readings, ["id"], "ts", "seq", F.col("ts") + 500, rows_per_bucket=33)
    a = {r["seq"]: r["session"] for r in one.collect()}
    b = {r["seq"]: r["session"] for r in many.collect()}
    assert a == b


def test_following_rows_bounded(spark):
    df = spark.createDataFrame([("k", i, i * 10) for i in range(1, 8)], "key string, pos long, v long")
    runs = {r["pos"]: [x["v"] for x in r["run"]]
            for r in prefix.following_rows(df, ["key"], "pos", 3, ["v"]).collect()}
    assert runs[1] == [10, 20, 30]
    assert runs[6] == [60, 70]
    assert runs[7] == [70]


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
def test_frames_cross_block_borders(spark, size):
    rows = [("a", i, None if i == 4 else i) for i in range(1, 12)] + [("b", 1, 5), (None, 1, 6), (None, 2, 7)]
    df = spark.createDataFrame(rows, "key string, pos long, v long")
    for n in (1, 2, 4):
        want = {(k, p): [v for k2, p2, v in rows if k2 == k and p <= p2 < p + n] for k, p, _ in rows}
        got = prefix.following_rows(df, ["key"], "pos", n, ["v"], rows_per_block=size).collect()
        assert len(got) == len(rows) and {(r["key"], r["pos"]): [x["v"] for x in r["run"]] for r in got} == want
        slid = windows.count_slide(df, ["key"], "pos", n, "v", rows_per_bucket=size).collect()
        frames = {(k, p): [v for k2, p2, v in rows if k2 == k and p - n < p2 <= p] for k, p, _ in rows}
        known = {at: [v for v in frame if v is not None] for at, frame in frames.items()}
        assert {(r["key"], r["pos"]): (r["n"], r["vc_sum"]) for r in slid} == \
            {at: (len(frame), sum(known[at]) if known[at] else None) for at, frame in frames.items()}


@pytest.mark.parametrize("size", [3, 1000])
def test_interval_sums_match_brute_force(spark, size):
    rows = [(i, "ab"[i % 7 == 0], (i * i * 37) % 400, None if i % 3 == 0 else i - 20) for i in range(60)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc long")
    got = {r["seq"]: r["vc_sum"] for r in over.range_interval_sum(df, ["id"], "ts", "vc", 25, rows_per_bucket=size).collect()}
    for seq, key, t, _ in rows:
        frame = [v for _, k, at, v in rows if k == key and t - 25 <= at <= t and v is not None]
        assert got[seq] == (sum(frame) if frame else None)
