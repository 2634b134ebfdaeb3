"""Message topics: reading and writing records in the shape of Spark's Kafka source.

A record is ``key`` and ``value`` (binary), ``topic``, ``partition``,
``offset`` and ``timestamp``. Jobs only see DataFrames of that shape, so the
same parsing and shaping code runs against a Kafka cluster
(:func:`kafka_read_options`, :func:`kafka_write`) or against a folder of
records on shared storage, which is what runs where no broker is reachable
(:func:`write_record_folder`, :func:`read_record_folder`).

Delivery through Spark's Kafka sink is at least once; readers drop repeats
by a record key that the writer makes deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import prefix

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType())])


def kafka_read_options(servers: str, topic: str, group_id: str | None = None,
                       starting: str = "latest", committed_only: bool = True) -> dict[str, str]:
    """Options for ``spark.read(Stream).format("kafka")``.

    ``starting="latest"`` reads from the offsets present when the query
    starts; ``committed_only`` reads only committed transactional records.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting,
            "kafka.isolation.level": "read_committed" if committed_only else "read_uncommitted"}
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def kafka_write(records: DataFrame, servers: str, topic: str | None = None) -> None:
    """Write records (``key``, ``value`` and optionally ``topic``/``partition``) to Kafka."""
    w = records.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        w = w.option("topic", topic)
    w.save()


def to_records(df: DataFrame, value: Column, topic: Column | str, key: Column | None = None,
               partition: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Shape rows as records: UTF-8 ``key``/``value``, a ``topic`` column and optional ``partition``.

    ``keep`` carries extra columns along (for example an arrival number used
    to number offsets); writers drop them.
    """
    t = F.lit(topic) if isinstance(topic, str) else topic
    cols = [F.encode(key.cast("string"), "UTF-8").alias("key") if key is not None
            else F.lit(None).cast("binary").alias("key"),
            F.encode(value, "UTF-8").alias("value"), t.alias("topic")]
    if partition is not None:
        cols.append(partition.cast("int").alias("partition"))
    return df.select(*cols, *keep)


def write_record_folder(records: DataFrame, path: str, order: Sequence[str],
                        partitions: int = 1, mode: str = "append") -> None:
    """Append records to a folder, numbering offsets per (topic, partition) in ``order``.

    ``order`` names numeric columns carried along with the records (for
    example the arrival number). Rows without a ``partition`` column go to
    partition 0 unless ``partitions > 1``; then they are spread by a hash of
    the key.
    """
    recs = records
    if "partition" not in recs.columns:
        part = (F.pmod(F.xxhash64("key"), F.lit(partitions)) if partitions > 1 else F.lit(0))
        recs = recs.withColumn("partition", part.cast("int"))
    recs = prefix.row_position(recs, ["topic", "partition"], list(order), "_o")
    recs = recs.withColumn("offset", F.col("_o") - 1).withColumn("timestamp", F.current_timestamp())
    recs.select([f.name for f in RECORD_SCHEMA.fields]).write.mode(mode).parquet(path)


def read_record_folder(spark: SparkSession, path: str, stream: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Records from a folder, as a batch or as a stream."""
    if not stream:
        return spark.read.schema(RECORD_SCHEMA).parquet(path)
    r = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def value_text(records: DataFrame) -> Column:
    return F.col("value").cast("string")
