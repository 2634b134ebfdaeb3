"""Jobs that keep sensor totals in keyed stores, copy sensor tables between
declared CSV tables and catalogs, and feed several sinks from one read.

Every keyed store keeps only the last write per key, so the jobs reduce
the running rows to the latest row per sensor before writing: one write
per key and batch instead of one per reading, and a replay writes the same
values again. The stores here are keyed tables on the shared checkpoint
storage (:mod:`tideline.sinks.keyed_table`). Rows for search indexes and
database tables reach them in batches through a data source with commit and
abort (:mod:`tideline.sinks.store_source`), which also writes to real stores.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import prefix
from ..session import scratch_path
from ..sinks import keyed_table
from ..sinks.store_source import SEARCH_INDEX, upsert_through_store
from ..sources.tables import read_table
from .sensors import readings

TOTAL_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("ts", T.LongType()),
                             T.StructField("vc", T.LongType())])


def sensor_running_rows(df: DataFrame) -> DataFrame:
    """Per sensor in arrival order: (id, seq, ts of the first reading, running sum of vc)."""
    out = prefix.running(df, ["id"], ["seq"], {"vc_run": ("sum", F.col("vc")),
                                               "first_ts": ("first", F.col("ts"))})
    return out.select("id", "seq", F.col("first_ts").alias("ts"), F.col("vc_run").alias("vc"))


def sensor_latest_totals(df: DataFrame) -> DataFrame:
    """The last running row of each sensor: what a last-write-wins store ends up holding.

    Computed as one aggregate per sensor (first ``ts`` in ``seq`` order,
    total of ``vc``), combined map-side, so the hot sensor is no burden.
    """
    return df.groupBy("id").agg(F.min_by("ts", "seq").alias("ts"),
                                F.sum("vc").alias("vc"), F.max("seq").alias("seq"))


def _as_json(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").alias("key"), F.to_json(F.struct("id", "ts", "vc")).alias("value"),
                     "seq")


def _decode(store: DataFrame) -> DataFrame:
    return store.select(F.from_json("value", TOTAL_SCHEMA).alias("r")).select("r.*")


def sensor_total_kv_store(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each sensor's running total as one JSON string value per sensor key (last write wins)."""
    root = root or scratch_path(spark, "sensor-kv")
    updates = _as_json(sensor_latest_totals(readings(spark, base_dir)))
    keyed_table.upsert(spark, root, updates, ["key"], order=["seq"])
    return _decode(keyed_table.current(spark, root))


FINAL_SENSOR_TOTALS = """
SELECT id, arg_min(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc
FROM (SELECT DISTINCT ON (seq) * FROM sensor_reading) GROUP BY id
"""
SENSOR_TOTAL_KV_STORE_SQL = FINAL_SENSOR_TOTALS


def sensor_total_hash(spark: SparkSession, base_dir: str, hash_name: str = "sensor_totals",
                      root: str | None = None) -> DataFrame:
    """Each sensor's running total as field ``id`` of one named hash."""
    root = root or scratch_path(spark, "sensor-hash")
    updates = _as_json(sensor_latest_totals(readings(spark, base_dir))).select(
        F.lit(hash_name).alias("hash"), F.col("key").alias("field"), "value", "seq")
    keyed_table.upsert(spark, root, updates, ["hash", "field"], order=["seq"])
    return _decode(keyed_table.current(spark, root).where(F.col("hash") == hash_name))


SENSOR_TOTAL_HASH_SQL = FINAL_SENSOR_TOTALS


def sensor_total_history_set(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Per sensor, the set of every distinct running total it has reached."""
    root = root or scratch_path(spark, "sensor-set")
    running = sensor_running_rows(readings(spark, base_dir)).where(F.col("vc").isNotNull())
    members = running.select("id", F.col("vc").alias("vc_running")).distinct()
    keyed_table.upsert(spark, root, members, ["id", "vc_running"])
    return keyed_table.current(spark, root).select("id", "vc_running")


SENSOR_TOTAL_HISTORY_SET_SQL = """
WITH sr AS (SELECT DISTINCT ON (seq) * FROM sensor_reading),
r AS (SELECT id, sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS s FROM sr)
SELECT DISTINCT id, CAST(s AS BIGINT) AS vc_running FROM r WHERE s IS NOT NULL
"""


def sensor_total_search_index(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each sensor's latest running total as a document whose id is the sensor id, sent in bounded bulk requests."""
    root = root or scratch_path(spark, "sensor-index")
    docs = sensor_latest_totals(readings(spark, base_dir)).select(
        F.col("id").alias("_id"), F.to_json(F.struct("id", "ts", "vc")).alias("_source"))
    index = upsert_through_store(spark, docs, root, ["_id"], batching=SEARCH_INDEX)
    return index.select(F.from_json("_source", TOTAL_SCHEMA).alias("r")).select("r.*")


SENSOR_TOTAL_SEARCH_INDEX_SQL = FINAL_SENSOR_TOTALS


def sensor_total_jdbc_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Sensor totals in a table keyed by id; on conflict only ``vc`` changes, ``ts`` stays."""
    root = root or scratch_path(spark, "sensor-upsert")
    rows = sensor_latest_totals(readings(spark, base_dir)).select("id", "ts", "vc")
    return upsert_through_store(spark, rows, root, ["id"], update_cols=["vc"]).select("id", "ts", "vc")


SENSOR_TOTAL_JDBC_UPSERT_SQL = FINAL_SENSOR_TOTALS


def sensor_total_jdbc_replace(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Sensor totals in a table keyed by id; a write replaces the whole row."""
    root = root or scratch_path(spark, "sensor-replace")
    rows = sensor_latest_totals(readings(spark, base_dir)).select("id", "ts", "vc")
    return upsert_through_store(spark, rows, root, ["id"]).select("id", "ts", "vc")


SENSOR_TOTAL_JDBC_REPLACE_SQL = FINAL_SENSOR_TOTALS


# -------------------------------------------------------- declared tables

SENSOR_CSV_DDL = "id STRING, ts BIGINT, vc INT"


def declare_csv_table(spark: SparkSession, name: str, path: str, ddl: str = SENSOR_CSV_DDL) -> None:
    """Declare a headerless, unquoted CSV table over ``path`` (empty field = null)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING csv OPTIONS (path '{path}', header 'false', "
              f"quote '', nullValue '', mode 'FAILFAST')")


def csv_filter_copy(spark: SparkSession, source: str, target: str, sensor_id: str) -> None:
    """Insert the rows of one sensor from CSV table ``source`` into CSV table ``target``."""
    spark.sql(f"INSERT INTO {target} SELECT id, ts, vc FROM {source} WHERE id = :sid",
              args={"sid": sensor_id})


def sensor_csv_filter_copy(spark: SparkSession, base_dir: str, sensor_id: str = "ws-hot-0001",
                           root: str | None = None) -> DataFrame:
    """Copy one sensor's rows between two declared CSV tables and read the target back."""
    root = root or scratch_path(spark, "sensor-csv")
    src, dst = os.path.join(root, "source"), os.path.join(root, "target")
    (read_table(spark, base_dir, "sensor_reading").select("id", "ts", "vc")
     .write.mode("overwrite").option("header", "false").option("quote", "").option("nullValue", "")
     .option("emptyValue", "").csv(src))
    suffix = os.path.basename(root).replace("-", "_")
    declare_csv_table(spark, f"sensor_src_{suffix}", src)
    declare_csv_table(spark, f"sensor_dst_{suffix}", dst)
    csv_filter_copy(spark, f"sensor_src_{suffix}", f"sensor_dst_{suffix}", sensor_id)
    return spark.read.schema(SENSOR_CSV_DDL).option("header", "false").csv(dst)


SENSOR_CSV_FILTER_COPY_SQL = "SELECT id, ts, vc FROM sensor_reading WHERE id = 'ws-hot-0001'"


def register_in_catalog(spark: SparkSession, df: DataFrame, database: str, table: str,
                        root: str) -> None:
    """Write ``df`` under ``root`` and register it as ``database.table`` (external, Parquet).

    The data and the database folder live on shared storage, so the table
    outlives the session; with a persistent (Hive) metastore configured the
    catalog entry does too. A table that is already there is left as it is,
    and the call fails.
    """
    data = os.path.join(root, table)
    df.write.mode("overwrite").parquet(data)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{os.path.join(root, 'db')}'")
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE {database}.{table} ({cols}) USING parquet LOCATION '{data}'")


def catalog_queries(spark: SparkSession, database: str, table: str) -> tuple[DataFrame, DataFrame]:
    """The table by qualified name, and by short name with ``database`` made current."""
    qualified = spark.sql(f"SELECT * FROM {database}.{table}")
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        short = spark.sql(f"SELECT * FROM {table}")
        short.schema  # resolve the name while the database is current
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return qualified, short


def catalog_table_query(spark: SparkSession, base_dir: str, database: str = "sensors",
                        table: str | None = None, root: str | None = None) -> DataFrame:
    """Register the sensor table in a named database and query it by qualified and by short name.

    The rows are those of the qualified name; the job fails if the short name gives others.
    ``table`` defaults to a new name, so that no table of the catalog is replaced.
    """
    root = root or scratch_path(spark, "catalog")
    table = table or f"sensor_reading_{uuid.uuid4().hex[:12]}"
    register_in_catalog(spark, read_table(spark, base_dir, "sensor_reading"), database, table, root)
    by_name = [df.select("seq", "id", "ts", "vc") for df in catalog_queries(spark, database, table)]
    digests = [df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first() for df in by_name]
    if digests[0] != digests[1]:
        raise RuntimeError(f"{table} and {database}.{table} name different tables")
    return by_name[0]


CATALOG_TABLE_QUERY_SQL = "SELECT seq, id, ts, vc FROM sensor_reading"
