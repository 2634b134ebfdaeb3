"""App-marketing jobs: channel counts, a registered scalar function and
per-user behaviour history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import udfs
from ..sources.tables import read_table


def channel_behavior_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per (channel, behaviour) exactly as given; null is a group of its own."""
    m = read_table(spark, base_dir, "marketing_log")
    return m.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("cnt"))


CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel, behavior, count(*) AS cnt FROM marketing_log GROUP BY channel, behavior
"""


def channel_upper(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper-case channel names through a function registered for SQL."""
    udfs.register_channel_upper(spark, "channel_upper")
    m = read_table(spark, base_dir, "marketing_log")
    return spark.sql("SELECT seq, channel_upper(channel) AS channel_upper FROM {m}", m=m)


CHANNEL_UPPER_SQL = "SELECT seq, upper(channel) AS channel_upper FROM marketing_log"


def accumulated_behaviors_frame(m: DataFrame) -> DataFrame:
    """Per user, all behaviours in arrival order (nulls skipped, repeats kept)."""
    hist = m.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("seq", "behavior"))).alias("_h"))
    behaviors = F.transform(F.filter("_h", lambda r: r["behavior"].isNotNull()), lambda r: r["behavior"])
    return hist.select("user_id", behaviors.alias("behaviors"),
                       F.size(behaviors).cast("int").alias("n"))


def accumulated_behaviors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user the list of all marketing behaviours seen so far."""
    return accumulated_behaviors_frame(read_table(spark, base_dir, "marketing_log"))


ACCUMULATED_BEHAVIORS_SQL = """
SELECT user_id, coalesce(list(behavior ORDER BY seq) FILTER (WHERE behavior IS NOT NULL), []) AS behaviors,
       CAST(count(behavior) AS INTEGER) AS n
FROM marketing_log GROUP BY user_id
"""


# ------------------------------------------------------------ net installs

def hourly_channel_installs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installs, uninstalls and net installs per channel and UTC hour (an app-store funnel).

    Channels are counted exactly as given (case and spaces matter; null is
    a channel of its own). Only hours with an install or uninstall on the
    channel appear. A plain keyed count that combines before the shuffle.
    """
    from ..functions.time import MILLI, event_time, floor_to

    hour = 3_600_000
    m = read_table(spark, base_dir, "marketing_log").where(
        F.col("behavior").isin("install", "uninstall") & F.col("ts").isNotNull())
    agg = m.groupBy("channel", floor_to("ts", hour).alias("_h")).agg(
        F.count(F.when(F.col("behavior") == "install", 1)).alias("installs"),
        F.count(F.when(F.col("behavior") == "uninstall", 1)).alias("uninstalls"))
    return agg.select("channel", event_time("_h", MILLI).alias("w_start"),
                      event_time(F.col("_h") + F.lit(hour), MILLI).alias("w_end"),
                      "installs", "uninstalls",
                      (F.col("installs") - F.col("uninstalls")).alias("net_installs"))


HOURLY_CHANNEL_INSTALLS_SQL = """
SELECT channel, make_timestamp((ts - ts % 3600000) * 1000) AS w_start,
       make_timestamp((ts - ts % 3600000 + 3600000) * 1000) AS w_end,
       count(*) FILTER (WHERE behavior = 'install') AS installs,
       count(*) FILTER (WHERE behavior = 'uninstall') AS uninstalls,
       count(*) FILTER (WHERE behavior = 'install') - count(*) FILTER (WHERE behavior = 'uninstall')
         AS net_installs
FROM marketing_log WHERE behavior IN ('install', 'uninstall') AND ts IS NOT NULL
GROUP BY channel, ts - ts % 3600000
"""
