"""Line parsing, partitioning, scalar helpers and two-stage counts."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions import scalar
from tideline.operators import grouping, partitioning
from tideline.sources import text

SENSOR = T.StructType([T.StructField("id", T.StringType()), T.StructField("ts", T.LongType()),
                       T.StructField("vc", T.IntegerType())])


def test_parse_delimited_by_position(spark, tmp_path):
    p = tmp_path / "lines.txt"
    p.write_text("ws-1,1000,5\nws-2,2000,\nws-1,3000,7\n")
    rows = text.parse_delimited(text.read_lines(spark, str(p)), SENSOR).collect()
    assert [tuple(r) for r in rows] == [("ws-1", 1000, 5), ("ws-2", 2000, None), ("ws-1", 3000, 7)]


def test_parse_delimited_fails_fast_on_bad_field(spark):
    lines = spark.createDataFrame([("ws-1,notanumber,5",)], "line string")
    with pytest.raises(Exception):
        text.parse_delimited(lines, SENSOR).collect()
    lenient = text.parse_delimited(lines, SENSOR, mode="PERMISSIVE").collect()
    assert lenient[0]["ts"] is None


def test_sql_over_frames(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "id string, vc int")
    out = text.sql_over(spark, "SELECT id, sum(vc) AS s FROM {t} GROUP BY id", t=df)
    assert sorted(tuple(r) for r in out.collect()) == [("a", 3), ("b", 5)]


def test_partitioning_keeps_rows_and_is_stable(spark):
    df = spark.range(1000).withColumnRenamed("id", "seq")
    a = partitioning.pseudo_random(df, 7).withColumn("p", F.spark_partition_id())
    b = partitioning.pseudo_random(df, 7).withColumn("p", F.spark_partition_id())
    assert a.count() == 1000
    assert sorted(a.collect()) == sorted(b.collect())
    assert partitioning.even(df, 5).rdd.getNumPartitions() == 5
    keyed = partitioning.by_key(df.withColumn("k", F.col("seq") % 3), ["k"], 4)
    assert keyed.groupBy(F.spark_partition_id(), "k").count().groupBy("k").count().where("count > 1").count() == 0


def test_scalar_helpers(spark):
    df = spark.createDataFrame([("a.b", None, 3, '{"id": "x"}')], "s string, n string, v int, j string")
    r = df.select(scalar.split_fields("s", ".").alias("parts"), scalar.upper_or_null("n").alias("u"),
                  scalar.equals_null_safe("n", F.lit(None)).alias("eq"), scalar.square("v").alias("sq"),
                  scalar.ratio("v", F.lit(0)).alias("r"), scalar.json_field("j", "$.id").alias("id"),
                  scalar.top_values(F.array(F.lit(1), F.lit(5), F.lit(3)), 2).alias("top"),
                  scalar.element_or_null(F.array(F.lit(1)), 3).alias("e")).collect()[0]
    assert r["parts"] == ["a", "b"] and r["u"] is None and r["eq"] is True and r["sq"] == 9
    assert r["r"] is None and r["id"] == "x" and r["top"] == [5, 3] and r["e"] is None


def test_two_stage_count_matches_plain(spark):
    df = spark.createDataFrame([("hot", i % 50) for i in range(300)] + [("cold", 1), ("cold", 1)],
                               "k string, rid long")
    plain = {r["k"]: r["n"] for r in df.groupBy("k").count().withColumnRenamed("count", "n").collect()}
    staged = {r["k"]: r["n"] for r in grouping.two_stage_count(df, ["k"], "rid").collect()}
    assert staged == plain
    distinct = {r["k"]: r["n"] for r in grouping.two_stage_count(df, ["k"], "rid", distinct=True).collect()}
    assert distinct == {"hot": 50, "cold": 1}
