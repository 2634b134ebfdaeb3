"""Declared schemas of the platform's raw event logs and how to read them.

Schemas are always given, never inferred: a file that does not fit fails the
read instead of silently changing column types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S = T.LongType(), T.IntegerType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Event logs. Times are epoch numbers as the devices send them:
# seconds in web logs, milliseconds in sensor, marketing and cube rows.
SCHEMAS: dict[str, T.StructType] = {
    "behavior_log": _schema(("seq", L), ("user_id", L), ("item_id", L),
                            ("category_id", I), ("behavior", S), ("ts", L)),
    "ad_click_log": _schema(("seq", L), ("user_id", L), ("ad_id", L),
                            ("province", S), ("city", S), ("ts", L)),
    "login_log": _schema(("seq", L), ("user_id", L), ("ip", S),
                         ("event_type", S), ("ts", L)),
    "order_log": _schema(("seq", L), ("order_id", L), ("event_type", S),
                         ("tx_id", S), ("ts", L)),
    "receipt_log": _schema(("seq", L), ("tx_id", S), ("pay_channel", S), ("ts", L)),
    "sensor_reading": _schema(("seq", L), ("id", S), ("ts", L), ("vc", I)),
    "marketing_log": _schema(("seq", L), ("user_id", L), ("behavior", S),
                             ("channel", S), ("ts", L)),
    "text_lines": _schema(("line_id", L), ("line", S)),
    "cube_fact": _schema(("seq", L), ("a", S), ("b", S), ("c", S), ("d", S),
                         ("ts", L), ("score", I)),
    "rule_switch": _schema(("seq", L), ("ts", L), ("switch_value", S)),
    # Catalogs and amounts (in cents) that go with the logs.
    "sensor_site": _schema(("id", S), ("site", S), ("alarm_level", I)),
    "order_amount": _schema(("order_id", L), ("amount", L)),
    "receipt_amount": _schema(("seq", L), ("amount", L)),
    "reading_clock": _schema(("seq", L), ("proc_ts", L)),
}

# Time unit of each log's ``ts`` column: 1 for seconds, 1000 for milliseconds.
TS_UNIT = {
    "behavior_log": 1, "ad_click_log": 1, "login_log": 1, "order_log": 1,
    "receipt_log": 1, "sensor_reading": 1000, "marketing_log": 1000,
    "cube_fact": 1000, "rule_switch": 1000,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (one Parquet dataset per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one log from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of log ``name`` as a stream, schema declared."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
