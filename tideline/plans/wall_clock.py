"""Jobs that go by the time at which readings were handled, not by when they were measured.

The job's wall clock was recorded with every reading (``reading_clock``), so windows
and timers can be computed again and always give the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import MILLI, event_time
from ..operators import partitioning, prefix, windows
from ..operators.dedup import one_per_seq
from ..session import scratch_path
from ..sources.tables import read_table
from .sensors import DEDUP


def clock_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each reading was handled, one row per ``seq``."""
    return one_per_seq(read_table(spark, base_dir, "reading_clock"))


def handled_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with ``proc_ts``, the recorded clock when they were handled; readings without one are left out.

    Both tables are dealt by ``seq`` once, which serves to drop copies and to join.
    """
    measured, clock = read_table(spark, base_dir, "sensor_reading"), read_table(spark, base_dir, "reading_clock")
    tasks = partitioning.task_count(measured, held=4)  # both tables, to drop copies and to join
    return one_per_seq(measured.repartition(tasks, "seq")).join(one_per_seq(clock.repartition(tasks, "seq")), "seq")


def processing_time_window(spark: SparkSession, base_dir: str, size: int = 5, slide: int = 2, gap: int = 3) -> DataFrame:
    """Per sensor totals in tumbling, sliding and session windows over the recorded clock (seconds).

    Readings handled at the same instant are added up first, so that an outage, after
    which hours of readings share one instant, leaves one row per sensor. A session ends
    ``gap`` seconds after its last instant; one that comes exactly then still belongs to it.
    These sums are written once and read for each kind of window, instead of joining and adding up again.
    """
    instants = handled_readings(spark, base_dir).groupBy("id", "proc_ts").agg(
        F.count(F.lit(1)).alias("n"), F.sum("vc").alias("vc_sum"))
    path = f"{scratch_path(spark, 'handled-instants')}/data"
    instants.write.parquet(path)
    instants = spark.read.schema(instants.schema).parquet(path)
    totals = [F.sum("n").alias("n"), F.sum("vc_sum").alias("vc_sum")]
    timed = instants.withColumn("at", event_time("proc_ts", MILLI))
    tumbling = windows.window_aggregate(timed, ["id"], "at", f"{size} seconds", totals)
    sliding = windows.window_aggregate(timed, ["id"], "at", f"{size} seconds", totals, f"{slide} seconds")
    end = F.col("proc_ts") + gap * 1000
    sessions = windows.sessionize(instants.withColumn("one", F.lit(0)), ["id"], "proc_ts", "one", end) \
        .groupBy("id", "session").agg(event_time(F.min("proc_ts"), MILLI).alias("w_start"), event_time(F.max(end), MILLI).alias("w_end"), *totals) \
        .drop("session")
    kinds = {"tumbling": tumbling, "sliding": sliding, "session": sessions}
    first, *rest = [df.select(F.lit(kind).alias("kind"), "id", "w_start", "w_end", "n", "vc_sum") for kind, df in kinds.items()]
    for df in rest:
        first = first.unionByName(df)
    return first


PROCESSING_TIME_WINDOW_SQL = f"""
WITH {DEDUP},
h AS (SELECT sr.*, proc_ts FROM sr JOIN reading_clock USING (seq)),
w AS (SELECT 'tumbling' AS kind, id, vc, proc_ts - proc_ts % 5000 AS s, proc_ts - proc_ts % 5000 + 5000 AS e FROM h
      UNION ALL
      SELECT 'sliding', id, vc, s, s + 5000 FROM (
          SELECT id, vc, unnest([proc_ts - proc_ts % 2000 - 2000 * k FOR k IN [0, 1, 2]]) AS s, proc_ts FROM h)
      WHERE proc_ts < s + 5000
      UNION ALL
      SELECT 'session', id, vc, min(proc_ts) OVER one, max(proc_ts) OVER one + 3000 FROM (
          SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY proc_ts, seq) AS session FROM (
              SELECT *, CASE WHEN proc_ts - lag(proc_ts) OVER (PARTITION BY id ORDER BY proc_ts, seq) <= 3000
                             THEN 0 ELSE 1 END AS starts FROM h))
      WINDOW one AS (PARTITION BY id, session))
SELECT kind, id, make_timestamp(s * 1000) AS w_start, make_timestamp(e * 1000) AS w_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM w GROUP BY kind, id, s, e
"""


def first_tick_from(due: DataFrame, ticks: DataFrame, at: str, tick: str) -> DataFrame:
    """Each distinct instant ``at`` of ``due`` with the first ``tick`` at or after it (null if the clock ended before).

    Both are laid in one order, where every due time looks for the next tick. The order is cut
    into ranges, so neither side needs one task or a broadcast.
    """
    both = due.select(F.col(at).alias("_t"), F.lit(0).alias("_tick")).distinct().unionByName(
        ticks.select(F.col(tick).alias("_t"), F.lit(1).alias("_tick")).distinct())
    found = prefix.next_row(both, [], ["_t", "_tick"], ["_t"], name="_next", where=F.col("_tick") == 1)
    return found.where("_tick = 0").select(F.col("_t").alias(at), F.col("_next")["_t"].alias(tick))


def processing_timer_alert(spark: SparkSession, base_dir: str, level: int = 20, delay_ms: int = 5000) -> DataFrame:
    """Alerts that a reading above ``level`` raises five seconds of wall-clock time after it was handled.

    A sensor has one timer per due time, however many readings set it (``n``). It goes off when
    the recorded clock first shows that time or a later one; ``fired_at`` is null if it never did.
    """
    timers = handled_readings(spark, base_dir).where(F.col("vc") > level) \
        .groupBy("id", (F.col("proc_ts") + delay_ms).alias("due_at")) \
        .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n"))
    ticks = clock_rows(spark, base_dir).select(F.col("proc_ts").alias("fired_at"))
    return timers.join(first_tick_from(timers, ticks, "due_at", "fired_at"), "due_at") \
        .select("id", "first_seq", "n", "due_at", "fired_at")


PROCESSING_TIMER_ALERT_SQL = f"""
WITH {DEDUP},
timers AS (SELECT id, proc_ts + 5000 AS due_at, min(seq) AS first_seq, count(*) AS n
           FROM sr JOIN reading_clock USING (seq) WHERE vc > 20 GROUP BY id, proc_ts),
ticks AS (SELECT DISTINCT proc_ts AS fired_at FROM reading_clock)
SELECT id, first_seq, n, due_at, fired_at FROM timers ASOF LEFT JOIN ticks ON due_at <= fired_at
"""
