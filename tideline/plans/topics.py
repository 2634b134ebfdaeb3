"""Sensor readings through message topics.

Records are JSON objects in the record ``value``; fields that are null are
left out of the JSON. Readers parse with a declared schema, so a missing
field reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path
from ..sources import topics
from ..sources.tables import read_table

SENSOR_JSON = T.StructType([T.StructField("id", T.StringType()), T.StructField("ts", T.LongType()),
                            T.StructField("vc", T.IntegerType())])
ROUTED_JSON = T.StructType([*SENSOR_JSON.fields, T.StructField("seq", T.LongType())])


def routed_records(readings: DataFrame) -> DataFrame:
    """One record per reading on the topic named after its sensor; key = seq."""
    return topics.to_records(readings, F.to_json(F.struct("id", "ts", "vc", "seq")), F.col("id"),
                             key=F.col("seq"), keep=["seq"])


def read_routed(records: DataFrame) -> DataFrame:
    """All topics read back, one row per (topic, seq): repeats from at-least-once delivery drop out."""
    parsed = records.select("topic", F.from_json(topics.value_text(records), ROUTED_JSON).alias("r"))
    return parsed.select("topic", "r.seq", "r.ts", "r.vc").dropDuplicates(["topic", "seq"])


def sensor_routed_topics(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish each reading as JSON to the topic named after its sensor, then read all topics back."""
    root = root or scratch_path(spark, "routed-topics")
    readings = read_table(spark, base_dir, "sensor_reading")
    topics.write_record_folder(routed_records(readings), root, order=["seq"])
    return read_routed(topics.read_record_folder(spark, root))


SENSOR_ROUTED_TOPICS_SQL = "SELECT DISTINCT id AS topic, seq, ts, vc FROM sensor_reading"


def sensor_json_records(records: DataFrame) -> DataFrame:
    """Parse JSON sensor records with the declared schema (id, ts, vc)."""
    return records.select(F.from_json(topics.value_text(records), SENSOR_JSON).alias("r"),
                          "offset").select("r.*", "offset")


def copy_sensor_topic(records: DataFrame, out_topic: str, partitions: int) -> DataFrame:
    """Records for the output topic: every parsed row as JSON, round-robin over ``partitions``."""
    rows = sensor_json_records(records)
    return topics.to_records(rows, F.to_json(F.struct("id", "ts", "vc")), out_topic,
                             partition=F.pmod(F.col("offset"), F.lit(partitions)), keep=["offset"])


def value_id(records: DataFrame) -> DataFrame:
    """The record key as a number and the ``id`` field of the JSON value (null when absent)."""
    return records.select(F.col("key").cast("string").cast("long").alias("seq"),
                          F.get_json_object(topics.value_text(records), "$.id").alias("id"))


def lines_from_records(records: DataFrame) -> DataFrame:
    """Text lines from records whose key is the line number and whose value is the line."""
    return records.select(F.col("key").cast("string").cast("long").alias("line_id"),
                          F.col("value").cast("string").alias("line"))
