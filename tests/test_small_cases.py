"""Small hand-built inputs with known answers, including boundary cases."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.time import MILLI, event_time
from tideline.operators import alerts, lateness, over, patterns, prefix, windows
from tideline.plans import logins

SENSOR = "seq long, id string, ts long, vc int"


def _sensors(spark, rows):
    return spark.createDataFrame(rows, SENSOR)


def test_running_sum_keeps_first_ts(spark):
    rows = [(1, "s1", 1, 10), (2, "s1", 2, 30), (3, "s1", 3, 30), (4, "s1", 4, 20), (5, "s2", 1, 100),
            (6, "s1", 5, 40), (7, "s2", 2, 200)]
    out = prefix.running(_sensors(spark, rows), ["id"], ["seq"],
                         {"s": ("sum", F.col("vc")), "t": ("first", F.col("ts"))})
    got = {r["seq"]: (r["s"], r["t"]) for r in out.collect()}
    assert [got[i][0] for i in (1, 2, 3, 4, 6)] == [10, 40, 70, 90, 130]
    assert {got[i][1] for i in (1, 2, 3, 4, 6)} == {1}
    assert [got[5][0], got[7][0]] == [100, 300]
    total = prefix.running(_sensors(spark, rows), [], ["seq"], {"s": ("sum", F.col("vc"))})
    assert [r["s"] for r in total.orderBy("seq").collect()] == [10, 40, 70, 90, 190, 230, 430]


def test_range_frames_share_equal_times(spark):
    rows = [(1, "s1", 1000, 10), (2, "s1", 2000, 20), (3, "s1", 2000, 40), (4, "s1", 5000, 50)]
    df = _sensors(spark, rows)
    unb = over.range_running_sum(df, ["id"], "ts", "vc")
    assert [r["vc_sum"] for r in unb.orderBy("seq").collect()] == [10, 70, 70, 120]
    iv = over.range_interval_sum(df, ["id"], "ts", "vc", 2000, rows_per_bucket=2)
    assert [r["vc_sum"] for r in iv.orderBy("seq").collect()] == [10, 70, 70, 50]


def test_tumble_hop_and_session_windows(spark):
    rows = [(1, "s1", 1000, 10), (2, "s1", 2000, 20), (3, "s2", 3000, 30), (4, "s1", 4001, 40),
            (5, "s1", 5000, 50), (6, "s2", 6000, 60)]
    df = _sensors(spark, rows).withColumn("et", event_time("ts", MILLI))
    tum = windows.window_aggregate(df, ["id"], "et", "5 seconds", [F.sum("vc").alias("v")])
    got = {(r["id"], r["w_start"].second): r["v"] for r in tum.collect()}
    assert got == {("s1", 0): 70, ("s1", 5): 50, ("s2", 0): 30, ("s2", 5): 60}
    sess = windows.sessionize(_sensors(spark, rows), ["id"], "ts", "seq", F.col("ts") + 2000)
    s1 = [r["session"] for r in sess.where("id = 's1'").orderBy("ts").collect()]
    assert s1 == [1, 1, 2, 2]
    exact = _sensors(spark, [(1, "a", 0, 1), (2, "a", 2000, 1), (3, "a", 4001, 1)])
    labels = windows.sessionize(exact, ["id"], "ts", "seq", F.col("ts") + 2000)
    assert [r["session"] for r in labels.orderBy("ts").collect()] == [1, 1, 2]


def test_count_windows(spark):
    rows = [(i, "s1", i, i * 10) for i in range(1, 8)]
    df = _sensors(spark, rows)
    tumble = windows.count_tumble(df, ["id"], "seq", 3, [F.sum("vc").alias("v")])
    assert sorted((r["first_seq"], r["v"]) for r in tumble.collect()) == [(1, 60), (4, 150)]
    slide = windows.count_slide(df, ["id"], "seq", 3, "vc", rows_per_bucket=2)
    assert [(r["n"], r["vc_sum"]) for r in slide.orderBy("seq").collect()][:4] == \
        [(1, 10), (2, 30), (3, 60), (3, 90)]


def test_watermark_replay(spark):
    rows = [(1, "a", 10_000, 1), (2, "a", 20_000, 1), (3, "a", 16_999, 1), (4, "a", 17_000, 1)]
    wm = lateness.flag_late(lateness.with_watermark_replay(_sensors(spark, rows), "seq", "ts", 3000), "ts")
    got = [(r["watermark"], r["is_late"]) for r in wm.orderBy("seq").collect()]
    assert got == [(None, False), (6999, False), (16999, True), (16999, False)]


def test_rising_alert_resets_on_drop(spark):
    rows = [(1, "a", 0, 10), (2, "a", 1000, 12), (3, "a", 2000, 11), (4, "a", 6000, 11),
            (5, "a", 7001, 15), (6, "a", 7002, None)]
    out = alerts.rising_alerts(_sensors(spark, rows), ["id"], "ts", "seq", "vc", 5000)
    assert sorted(r["alert_ts"] for r in out.collect()) == [7000, 12001]


def test_all_runs_and_every_later(spark):
    df = spark.createDataFrame(
        [(1, 1, True, False), (1, 2, False, True), (1, 3, True, False), (1, 4, True, False),
         (1, 5, False, True), (1, 6, False, False)],
        "user_id long, seq long, f boolean, s boolean").withColumn("ts", F.col("seq"))
    runs = patterns.all_runs(df, ["user_id"], ["ts", "seq"], "f", 1, ["seq"])
    assert runs.count() == 6
    pairs = patterns.every_later(df, ["user_id"], ["ts", "seq"], "f", "s", ["seq"])
    assert sorted((r["a_row"]["seq"], r["b_row"]["seq"]) for r in pairs.collect()) == \
        [(1, 2), (1, 5), (3, 5), (4, 5)]


def _rising_brute(rows, delay):
    """Direct replay of the rising-level timer, one sensor at a time."""
    out = []
    for sid in sorted({r[1] for r in rows}):
        seq_rows = sorted((ts, seq, vc) for seq, s, ts, vc in rows if s == sid and vc is not None)
        deadline, prev = None, None
        for ts, _, vc in seq_rows:
            if deadline is not None and deadline < ts:
                out.append((sid, deadline))
                deadline = None
            if deadline is None or vc < prev:
                deadline = ts + delay
            prev = vc
        if deadline is not None:
            out.append((sid, deadline))
    return sorted(out)


def test_rising_alert_long_runs_match_direct_replay(spark):
    import random

    rnd = random.Random(3)
    rows, level, ts = [], 50, 0
    for i in range(400):
        sid = "hot" if i % 4 else f"s{i % 3}"
        ts += rnd.choice([0, 700, 1500, 2600, 6000])
        level += rnd.choice([0, 0, 1, 2, 3, -1]) if rnd.random() < 0.95 else -10
        rows.append((i + 1, sid, ts, None if rnd.random() < 0.05 else level))
    df = _sensors(spark, rows)
    want = _rising_brute(rows, 5000)
    for long_rows in (10_000, 4, 1):
        got = sorted((r["id"], r["alert_ts"]) for r in
                     alerts.rising_alerts(df, ["id"], "ts", "seq", "vc", 5000, runs_per_group=3,
                                          long_run_rows=long_rows).collect())
        assert got == want, long_rows


def test_greedy_loop_skips_other_rows_only_between_its_fails(spark, tmp_path):
    """Rows in time order: f f s f x s f s, made up for the test."""
    kinds = ["fail", "fail", "success", "fail", None, "success", "fail", "success"]
    rows = [(i, 1, "10.0.0.1", kind, 100 + i) for i, kind in enumerate(kinds)]
    spark.createDataFrame(rows, "seq long, user_id long, ip string, event_type string, ts long").write.parquet(str(tmp_path / "login_log.parquet"))
    got = logins.pattern_greedy(spark, str(tmp_path)).select("first_seq", "last_fail_seq", "success_seq", "n_fails")
    assert sorted(map(tuple, got.collect())) == [(0, 1, 2, 2), (1, 6, 7, 3), (3, 6, 7, 2)]
