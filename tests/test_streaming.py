"""Streaming forms equal the batch jobs, also after a stop and restart from the checkpoint."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from tideline.plans import marketing, orders, traffic, words
from tideline.sinks import keyed_table
from tideline.sources.tables import SCHEMAS, read_table
from tideline.streaming import jobs


def _split_files(spark, df, order, folder, parts):
    """Write ``df`` as ``parts`` files in arrival order; returns their folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(paths, n, into):
    """Make the first ``n`` part folders visible to the stream (as files of one folder)."""
    os.makedirs(into, exist_ok=True)
    for p in paths[:n]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(into, os.path.basename(p) + f)):
                os.link(os.path.join(p, f), os.path.join(into, os.path.basename(p) + f))


def _stream(spark, name, folder):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", "1").parquet(folder)


def _same(a, b):
    cols = a.columns
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


@pytest.fixture()
def base():
    return data_dir("sf0.01")


def test_hot_items_stream_restart(spark, base, tmp_path):
    df = read_table(spark, base, "behavior_log")
    parts = _split_files(spark, df, "seq", str(tmp_path / "parts"), 4)
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    _stage(parts, 2, src)
    jobs.hot_item_counts_stream(_stream(spark, "behavior_log", src), table, ckpt)
    _stage(parts, 4, src)
    jobs.hot_item_counts_stream(_stream(spark, "behavior_log", src), table, ckpt)
    _same(jobs.hot_items_from_counts(spark, table), traffic.hot_items_frame(df))


def test_accumulated_behaviors_stream(spark, base, tmp_path):
    df = read_table(spark, base, "marketing_log")
    parts = _split_files(spark, df, "seq", str(tmp_path / "parts"), 3)
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ckpt")
    _stage(parts, 1, src)
    jobs.accumulated_behaviors_stream(_stream(spark, "marketing_log", src), table, ckpt)
    _stage(parts, 3, src)
    jobs.accumulated_behaviors_stream(_stream(spark, "marketing_log", src), table, ckpt)
    _same(keyed_table.current(spark, table).select("user_id", "behaviors", "n"),
          marketing.accumulated_behaviors_frame(df))


def test_word_count_exactly_once_after_restart(spark, base, tmp_path):
    df = read_table(spark, base, "text_lines")
    parts = _split_files(spark, df, "line_id", str(tmp_path / "parts"), 3)
    src, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _stage(parts, 2, src)
    jobs.word_count_records_stream(_stream(spark, "text_lines", src), sink, ckpt)
    _stage(parts, 3, src)
    jobs.word_count_records_stream(_stream(spark, "text_lines", src), sink, ckpt)
    recs = spark.read.parquet(sink)
    assert recs.groupBy("value").count().where("count > 1").count() == 0
    _same(jobs.word_counts_from_records(spark, sink), words.word_count_frame(df))


def test_word_count_batches_exactly_once_after_restart(spark, base, tmp_path):
    df = read_table(spark, base, "text_lines")
    parts = _split_files(spark, df, "line_id", str(tmp_path / "parts"), 3)
    src, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    state = str(tmp_path / "state")
    _stage(parts, 1, src)
    jobs.word_count_records_batches(_stream(spark, "text_lines", src), sink, state, ckpt)
    _stage(parts, 3, src)
    jobs.word_count_records_batches(_stream(spark, "text_lines", src), sink, state, ckpt)
    recs = spark.read.parquet(sink)
    assert recs.groupBy("value").count().where("count > 1").count() == 0
    _same(jobs.word_counts_from_records(spark, sink), words.word_count_frame(df))


def test_word_count_stream(spark, base, tmp_path):
    df = read_table(spark, base, "text_lines")
    parts = _split_files(spark, df, "line_id", str(tmp_path / "parts"), 3)
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ckpt")
    _stage(parts, 3, src)
    jobs.word_count_stream(_stream(spark, "text_lines", src), table, ckpt)
    _same(keyed_table.current(spark, table), words.word_count_frame(df))


def test_sensor_fan_out(spark, base, tmp_path):
    df = read_table(spark, base, "sensor_reading")
    parts = _split_files(spark, df, "seq", str(tmp_path / "parts"), 3)
    src = str(tmp_path / "in")
    _stage(parts, 3, src)
    detail, totals = str(tmp_path / "detail"), str(tmp_path / "totals")
    jobs.sensor_fan_out_streams(_stream(spark, "sensor_reading", src), detail, totals, str(tmp_path / "ck"))
    assert spark.read.parquet(detail).count() == df.count()
    want = df.dropDuplicates(["seq"]).groupBy("id").agg(F.sum("vc").alias("vc_sum"))
    _same(keyed_table.current(spark, totals), want)


def test_interval_join_stream(spark, base, tmp_path):
    o, r = read_table(spark, base, "order_log"), read_table(spark, base, "receipt_log")
    po = _split_files(spark, o, "seq", str(tmp_path / "po"), 2)
    pr = _split_files(spark, r, "seq", str(tmp_path / "pr"), 2)
    so, sr = str(tmp_path / "o"), str(tmp_path / "r")
    _stage(po, 2, so)
    _stage(pr, 2, sr)
    sink = str(tmp_path / "j")
    jobs.receipt_interval_join_stream(_stream(spark, "order_log", so), _stream(spark, "receipt_log", sr),
                                      sink, str(tmp_path / "ck"))
    _same(spark.read.parquet(sink), orders.receipt_interval_join(spark, base))


def test_event_time_timers_stream(spark, base, tmp_path):
    from tideline.plans import sensors
    from tideline.streaming import timers

    df = read_table(spark, base, "sensor_reading")
    parts = _split_files(spark, df, "seq", str(tmp_path / "parts"), 2)
    src = str(tmp_path / "in")
    _stage(parts, 2, src)
    last = df.agg(F.max("ts")).collect()[0][0]
    timers.closing_row(spark, last + 10 * 86_400_000).coalesce(1).write.parquet(str(tmp_path / "end"))
    _stage([str(tmp_path / "end")], 1, src)
    sink = str(tmp_path / "alerts")
    timers.level_timer_alerts(_stream(spark, "sensor_reading", src), sink, str(tmp_path / "ck"))
    got = spark.read.parquet(sink).where("id != '__end__'")
    _same(got, sensors.event_timer_alert(spark, base))


def test_ad_click_blacklist_stream_restart(spark, base, tmp_path):
    from tideline.plans import ads

    df = read_table(spark, base, "ad_click_log")
    parts = _split_files(spark, df, "seq", str(tmp_path / "parts"), 3)
    src, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _stage(parts, 2, src)
    jobs.ad_click_blacklist_stream(_stream(spark, "ad_click_log", src), sink, ckpt)
    _stage(parts, 3, src)
    jobs.ad_click_blacklist_stream(_stream(spark, "ad_click_log", src), sink, ckpt)
    want = ads.ad_click_blacklist_frame(df.where(F.col("ts").isNotNull()))
    _same(spark.read.parquet(sink), want)
    assert spark.read.parquet(sink).where("blacklisted").count() > 0


def test_fail_bursts_stream_restart(spark, base, tmp_path):
    from tideline.plans import logins

    df = read_table(spark, base, "login_log")
    parts = _split_files(spark, df, "seq", str(tmp_path / "parts"), 3)
    src, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _stage(parts, 2, src)
    jobs.fail_bursts_stream(_stream(spark, "login_log", src), sink, ckpt)
    # A fail far in the future moves the watermark past every burst; alone, it is no burst.
    last = df.agg(F.max("ts")).collect()[0][0]
    end = spark.createDataFrame([(None, -1, None, "fail", last + 40 * 86_400)],
                                "seq long, user_id long, ip string, event_type string, ts long")
    end.coalesce(1).write.parquet(str(tmp_path / "end"))
    _stage(parts, 3, src)
    _stage([str(tmp_path / "end")], 1, src)
    jobs.fail_bursts_stream(_stream(spark, "login_log", src), sink, ckpt)
    want = logins.login_fail_burst_sessions(spark, base).drop("success_seq", "success_ts")
    _same(spark.read.parquet(sink), want)
    assert want.count() > 0


def test_channel_installs_stream(spark, base, tmp_path):
    df = read_table(spark, base, "marketing_log")
    parts = _split_files(spark, df, "seq", str(tmp_path / "parts"), 2)
    src, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _stage(parts, 2, src)
    # A far-future install closes every hour; its own hour stays open and is not written.
    last = df.agg(F.max("ts")).collect()[0][0]
    end = spark.createDataFrame([(None, -1, "install", "__end__", last + 40 * 86_400_000)],
                                "seq long, user_id long, behavior string, channel string, ts long")
    end.coalesce(1).write.parquet(str(tmp_path / "end"))
    _stage([str(tmp_path / "end")], 1, src)
    jobs.channel_installs_stream(_stream(spark, "marketing_log", src), sink, ckpt)
    _same(spark.read.parquet(sink), marketing.hourly_channel_installs(spark, base))


def test_province_top_ads_stream_restart(spark, base, tmp_path):
    from tideline.plans import ads

    df = read_table(spark, base, "ad_click_log")
    parts = _split_files(spark, df, "seq", str(tmp_path / "parts"), 3)
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    _stage(parts, 1, src)
    jobs.province_ad_counts_stream(_stream(spark, "ad_click_log", src), table, ckpt)
    _stage(parts, 3, src)
    jobs.province_ad_counts_stream(_stream(spark, "ad_click_log", src), table, ckpt)
    _same(jobs.province_top_ads_from_counts(spark, table), ads.province_top_ads(spark, base))


def test_rows_far_behind_still_count(spark, tmp_path):
    """Three micro-batches; in the last one a row comes 41 hours after newer ones."""
    from tideline.plans import sensors

    t = 1_772_500_000
    late = t - 41 * 3600
    behavior = [(1, 1, 7, 1, "pv", late), (2, 2, 7, 1, "pv", t), (3, 3, 8, 1, "pv", t + 5), (4, 1, 7, 1, "pv", late + 60)]
    sensor = [(1, "a", late * 1000, 3), (2, "a", t * 1000, 7), (3, "b", t * 1000, 1), (4, "a", late * 1000 + 9, 7)]
    pays = [(1, 10, "pay", "x1", t), (2, 11, "pay", "x2", t + 60), (3, 12, "pay", "x3", late)]
    receipts = [(1, "x1", "card", t + 2), (2, "x2", "card", t + 61), (3, "x3", "card", late + 3)]
    tables = {"behavior_log": (behavior, [1, 2, 1]), "sensor_reading": (sensor, [1, 2, 1]),
              "order_log": (pays, [1, 1, 1]), "receipt_log": (receipts, [1, 1, 1])}
    base = str(tmp_path / "base")
    for name, (rows, _) in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    out = lambda name: str(tmp_path / "out" / name)
    for batch in range(3):
        for name, (rows, sizes) in tables.items():
            own = rows[sum(sizes[:batch]):sum(sizes[:batch + 1])]
            spark.createDataFrame(own, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        read = lambda name: _stream(spark, name, str(tmp_path / name))
        jobs.hot_item_counts_stream(read("behavior_log"), out("hot"), out("hot-ck"))
        jobs.visit_totals_stream(read("behavior_log"), out("visits"), out("visits-ck"))
        jobs.hourly_page_views_stream(read("behavior_log"), out("hourly"), out("hourly-ck"))
        jobs.sensor_fan_out_streams(read("sensor_reading"), out("detail"), out("totals"), out("fan-ck"))
        jobs.hourly_levels_stream(read("sensor_reading"), out("levels"), out("levels-ck"))
        jobs.receipt_interval_join_stream(read("order_log"), read("receipt_log"), out("joined"), out("joined-ck"))
        jobs.payment_match_stream(read("order_log"), read("receipt_log"), out("matched"), out("matched-ck"))
    _same(jobs.hot_items_from_counts(spark, out("hot")), traffic.hot_items(spark, base))
    assert {r["name"]: r["n"] for r in keyed_table.current(spark, out("visits")).collect()} == {"pv": 4, "uv": 3}
    _same(keyed_table.current(spark, out("hourly")), traffic.hourly_page_views(spark, base))
    assert {r["id"]: r["vc_sum"] for r in keyed_table.current(spark, out("totals")).collect()} == {"a": 17, "b": 1}
    _same(keyed_table.current(spark, out("levels")), sensors.tumble_window(spark, base))
    _same(spark.read.parquet(out("joined")), orders.receipt_interval_join(spark, base))
    _same(spark.read.parquet(out("matched")), orders.payment_reconciliation(spark, base))


def test_late_and_routed_readings_are_written(spark, base, tmp_path):
    from tideline.plans import sensors

    rows = read_table(spark, base, "sensor_reading").select("seq").distinct().count()
    late = sensors.late_side_output(spark, base, root=str(tmp_path / "late"))
    both = spark.read.parquet(str(tmp_path / "late" / "readings"))
    assert 0 < late.count() == both.where("late = 'true'").count() and both.select("seq").distinct().count() == both.count() == rows
    sensors.split_routes(spark, base, root=str(tmp_path / "routes"))
    assert {p.name for p in (tmp_path / "routes" / "readings").glob("route=*")} == {"route=main", "route=fault", "route=other"}
    assert spark.read.parquet(str(tmp_path / "routes" / "readings")).count() == rows
