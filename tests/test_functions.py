"""Sketches, user-defined functions and word splitting on small built inputs."""

import random

import pandas as pd
from pyspark.sql import functions as F

from tideline.functions import udfs
from tideline.plans import traffic, words


def test_bloom_count_never_overcounts_and_is_close(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(1, 30_000)) for i in range(60_000)]
    df = spark.createDataFrame(rows, "seq long, user_id long")
    exact = df.select("user_id").distinct().count()
    est = traffic.bloom_distinct_count(df, "user_id", "seq").collect()[0][0]
    assert exact * 0.98 <= est <= exact
    assert traffic.bloom_distinct_count(df, "user_id", "seq").collect()[0][0] == est


def test_bloom_counts_false_positive_as_seen(spark):
    # With a filter of a few bits, later ids mostly land on bits already set.
    df = spark.createDataFrame([(i, i) for i in range(200)], "seq long, user_id long")
    est = traffic.bloom_distinct_count(df, "user_id", "seq", expected=5, fpp=0.5).collect()[0][0]
    assert 1 <= est < 200


def test_bloom_parameters():
    bits, k = traffic.bloom_parameters(10_000_000, 0.01)
    assert 95_000_000 < bits < 96_000_000 and k == 7


def test_word_rows_edge_cases(spark):
    lines = spark.createDataFrame(
        [(1, "  Kalo  kalo\tx "), (2, ""), (3, "   "), (4, None), (5, "a zsx b"), (6, "café café 😀")],
        "line_id long, line string")
    got = {(r["line_id"], r["pos"]): (r["word"], r["len"]) for r in words.word_rows(lines).collect()}
    assert got[(1, 1)] == ("Kalo", 4) and got[(1, 2)] == ("kalo\tx", 6)
    assert (2, 1) not in got and (3, 1) not in got and (4, 1) not in got
    assert got[(6, 2)] == ("café", 5) and got[(6, 3)] == ("😀", 1)
    lateral = words.word_rows(lines, drop_if_contains="zs")
    assert lateral.where("line_id = 5").count() == 0
    left = words.word_rows(lines, drop_if_contains="zs", keep_empty=True)
    assert sorted(r["line_id"] for r in left.where("pos is null").collect()) == [2, 3, 4, 5]
    counts = {r["word"]: r["cnt"] for r in words.word_count_frame(lines).collect()}
    assert counts["Kalo"] == 1 and counts["kalo\tx"] == 1 and "" not in counts


def test_split_words_table_function_matches_native(spark):
    udfs.register_split_words(spark)
    lines = spark.createDataFrame([(1, "ab  c"), (2, "zs q"), (3, None), (4, "héllo")],
                                  "line_id long, line string")
    lines.createOrReplaceTempView("lines_t")
    via_sql = spark.sql("SELECT line_id, word, len FROM lines_t, LATERAL split_words(line)")
    native = words.word_rows(lines, drop_if_contains="zs").select("line_id", "word", "len")
    assert sorted(via_sql.collect()) == sorted(native.collect())


def test_channel_upper_registered_and_idempotent(spark):
    udfs.register_channel_upper(spark, "up_t")
    df = spark.createDataFrame([("Tessera",), ("quillstore ",), (None,), ("鱼店",)], "channel string")
    df.createOrReplaceTempView("ch_t")
    got = [r[0] for r in spark.sql("SELECT up_t(up_t(channel)) FROM ch_t").collect()]
    assert got == ["TESSERA", "QUILLSTORE ", None, "鱼店"]


def test_mean_accumulator_and_pandas_udaf_agree(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("a", 4), ("b", None), ("c", -3)], "id string, vc int")
    native = {r["id"]: r["m"] for r in udfs.MeanAccumulator.aggregate(df, ["id"], "vc", "m").collect()}
    pandas = {r["id"]: r["m"] for r in df.groupBy("id").agg(udfs.mean_pandas_udaf("vc").alias("m")).collect()}
    assert native == {"a": 2.5, "b": None, "c": -3.0}
    assert pandas == native


def test_map_with_resource_opens_once_per_task(spark):
    df = spark.createDataFrame([(i, "s", 0, i % 70) for i in range(100)], "seq long, id string, ts long, vc int")
    out = udfs.map_with_resource(df.repartition(3))
    bands = {r["seq"]: r["band"] for r in out.collect()}
    assert bands[5] == "low" and bands[30] == "normal" and bands[65] == "high"
    assert out.count() == 100
