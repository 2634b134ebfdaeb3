"""Water-level sensor jobs: running aggregates, OVER windows, time and count
windows, lateness, alerts and control rules.

``sensor_reading`` is delivered at least once: rows sharing ``seq`` are
copies and count once. ``ts`` is epoch milliseconds; ``vc`` is the water
level (null on some rows, -1 for a fault).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import MILLI, event_time
from ..operators import alerts, joins, lateness, over, patterns, prefix, ranking, running, windows
from ..operators.dedup import one_per_seq
from ..session import scratch_path
from ..sources.tables import read_table

HOUR_MS = 3_600_000
DEDUP = "sr AS (SELECT DISTINCT ON (seq) * FROM sensor_reading)"


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor readings, one row per ``seq``."""
    return one_per_seq(read_table(spark, base_dir, "sensor_reading"))


def _et(df: DataFrame) -> DataFrame:
    return df.withColumn("et", event_time("ts", MILLI))


# ------------------------------------------------------------ OVER windows

def over_rows_unbounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum per sensor in event-time order (ROWS UNBOUNDED PRECEDING)."""
    df = readings(spark, base_dir)
    out = prefix.running(df, ["id"], ["ts", "seq"], {"vc_sum": ("sum", F.col("vc"))})
    return out.select("seq", "id", "ts", "vc_sum")


OVER_ROWS_UNBOUNDED_SQL = f"""
WITH {DEDUP}
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum FROM sr
"""


def over_rows_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of each reading and the one before it in event-time order (ROWS 1 PRECEDING)."""
    df = prefix.previous_row(readings(spark, base_dir), ["id"], ["ts", "seq"], ["vc"])
    cur, prev = F.col("vc").cast("long"), F.col("prev")["vc"].cast("long")
    vc_sum = F.when(cur.isNull(), prev).when(prev.isNull(), cur).otherwise(cur + prev)
    return df.select("seq", "id", "ts", vc_sum.alias("vc_sum"))


OVER_ROWS_BOUNDED_SQL = f"""
WITH {DEDUP}
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts, seq
       ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum FROM sr
"""


def over_range_unbounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum by event time where readings at one instant share a result."""
    out = over.range_running_sum(readings(spark, base_dir), ["id"], "ts", "vc")
    return out.select("seq", "id", "ts", "vc_sum")


OVER_RANGE_UNBOUNDED_SQL = f"""
WITH {DEDUP}
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum FROM sr
"""


def over_range_interval(spark: SparkSession, base_dir: str, width_ms: int = HOUR_MS) -> DataFrame:
    """Sum over the readings of the last hour up to each reading, bounds inclusive."""
    out = over.range_interval_sum(readings(spark, base_dir), ["id"], "ts", "vc", width_ms)
    return out.select("seq", "id", "ts", "vc_sum")


OVER_RANGE_INTERVAL_SQL = f"""
WITH {DEDUP}
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY ts
       RANGE BETWEEN 3600000 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum FROM sr
"""


def over_named_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum and maximum sharing one window definition (key, order, frame)."""
    shared = {"vc_sum": ("sum", F.col("vc")), "vc_max": ("max", F.col("vc"))}
    out = prefix.running(readings(spark, base_dir), ["id"], ["ts", "seq"], shared)
    return out.select("seq", "id", "ts", "vc_sum", "vc_max")


OVER_NAMED_WINDOW_SQL = f"""
WITH {DEDUP}
SELECT seq, id, ts, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum, max(vc) OVER w AS vc_max FROM sr
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# --------------------------------------------------- running per arrival

def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor in arrival order: running sum; ``ts`` stays the first reading's."""
    out = prefix.running(readings(spark, base_dir), ["id"], ["seq"],
                         {"vc_sum": ("sum", F.col("vc")), "first_ts": ("first", F.col("ts"))})
    return out.select("seq", "id", F.col("first_ts").alias("ts"), "vc_sum")


RUNNING_SQL_WINDOW = "WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

RUNNING_SUM_SQL = f"""
WITH {DEDUP}
SELECT seq, id, first_value(ts) OVER w AS ts, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum FROM sr
{RUNNING_SQL_WINDOW}
"""


def running_min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor in arrival order: lowest and highest level so far."""
    out = prefix.running(readings(spark, base_dir), ["id"], ["seq"],
                         {"vc_min": ("min", F.col("vc")), "vc_max": ("max", F.col("vc")),
                          "first_ts": ("first", F.col("ts"))})
    return out.select("seq", "id", F.col("first_ts").alias("ts"), "vc_min", "vc_max")


RUNNING_MIN_MAX_SQL = f"""
WITH {DEDUP}
SELECT seq, id, first_value(ts) OVER w AS ts, min(vc) OVER w AS vc_min, max(vc) OVER w AS vc_max
FROM sr {RUNNING_SQL_WINDOW}
"""


def running_arg_extreme(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor in arrival order: the whole reading with the highest level so far.

    The running maximum is taken over ``(vc, -seq)`` so the earliest reading
    wins ties; null levels never win.
    """
    best = F.when(F.col("vc").isNotNull(),
                  F.struct("vc", (-F.col("seq")).alias("neg_seq"), "seq", "ts"))
    out = prefix.running(readings(spark, base_dir), ["id"], ["seq"], {"best": ("max", best)})
    return out.select("seq", "id", F.col("best.seq").alias("max_seq"),
                      F.col("best.ts").alias("max_ts"), F.col("best.vc").alias("max_vc"))


RUNNING_ARG_EXTREME_SQL = f"""
WITH {DEDUP},
a AS (SELECT seq, id, ts, vc, max(vc) OVER w AS mx FROM sr {RUNNING_SQL_WINDOW}),
b AS (SELECT *, min(CASE WHEN vc = mx THEN seq END) OVER (PARTITION BY id, mx) AS max_seq FROM a)
SELECT b.seq, b.id, b.max_seq, s.ts AS max_ts, b.mx AS max_vc
FROM b LEFT JOIN sr s ON s.seq = b.max_seq
"""


def running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold readings into an accumulator of the same shape that keeps the highest level.

    The fold is associative (first ``ts``, greatest ``vc``), so it runs as
    running aggregates; readings with a null level are skipped.
    """
    df = readings(spark, base_dir).where(F.col("vc").isNotNull())
    out = prefix.running(df, ["id"], ["seq"], {"first_ts": ("first", F.col("ts")),
                                               "acc_vc": ("max", F.col("vc"))})
    return out.select("seq", "id", F.col("first_ts").alias("ts"), F.col("acc_vc").alias("vc"))


RUNNING_REDUCE_SQL = f"""
WITH {DEDUP}
SELECT seq, id, first_value(ts) OVER w AS ts, max(vc) OVER w AS vc
FROM sr WHERE vc IS NOT NULL {RUNNING_SQL_WINDOW}
"""


def running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """One running total over all sensors in arrival order, without a single partition."""
    out = prefix.running(readings(spark, base_dir), [], ["seq"], {"total": ("sum", F.col("vc"))})
    return out.select("seq", "total")


RUNNING_TOTAL_SQL = f"""
WITH {DEDUP}
SELECT seq, CAST(sum(vc) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS BIGINT) AS total FROM sr
"""


def running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor in arrival order: mean level so far (sum and count as the state)."""
    out = prefix.running(readings(spark, base_dir), ["id"], ["seq"],
                         {"_s": ("sum", F.col("vc")), "_c": ("count", F.col("vc"))})
    return out.select("seq", "id", F.when(F.col("_c") > 0, F.col("_s") / F.col("_c"))
                      .cast("double").alias("vc_avg"))


RUNNING_AVG_SQL = f"""
WITH {DEDUP}
SELECT seq, id, avg(vc) OVER w AS vc_avg FROM sr {RUNNING_SQL_WINDOW}
"""


def running_distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor in arrival order: the distinct levels seen so far, ascending.

    Levels are a small domain, so the running set stays small.
    """
    out = prefix.running(readings(spark, base_dir), ["id"], ["seq"], {"_set": ("union", F.col("vc"))})
    return out.select("seq", "id", F.array_sort("_set").alias("vcs"))


RUNNING_DISTINCT_VALUES_SQL = f"""
WITH {DEDUP}
SELECT seq, id, list_sort(list_distinct(list(vc) OVER w)) AS vcs FROM sr {RUNNING_SQL_WINDOW}
"""


def aggregate_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-sensor total as a changelog of withdrawals and additions."""
    out = running.changelog(readings(spark, base_dir), ["id"], "seq", "vc")
    return out.select("seq", "is_add", "id", "vc_sum")


AGGREGATE_CHANGELOG_SQL = f"""
WITH {DEDUP},
r AS (SELECT seq, id, sum(vc) OVER w AS s,
             sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old,
             row_number() OVER (PARTITION BY id ORDER BY seq) AS n
      FROM sr {RUNNING_SQL_WINDOW})
SELECT seq, true AS is_add, id, CAST(s AS BIGINT) AS vc_sum FROM r WHERE n = 1 OR old IS DISTINCT FROM s
UNION ALL
SELECT seq, false, id, CAST(old AS BIGINT) FROM r WHERE n > 1 AND old IS DISTINCT FROM s
"""


def running_top_k(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Per sensor in arrival order: the three highest levels so far, repeats kept."""
    df = readings(spark, base_dir).select("seq", "id", "vc")
    out = running.running_top_k(df, ["id"], "seq", "vc", k, out="top3")
    return out.select("seq", "id", "top3")


RUNNING_TOP_K_SQL = f"""
WITH {DEDUP}
SELECT seq, id, list_slice(list_reverse_sort(list_filter(list(vc) OVER w, lambda x: x IS NOT NULL)), 1, 3) AS top3
FROM sr {RUNNING_SQL_WINDOW}
"""


def table_aggregate_top2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor the two highest levels with their rank (several rows per group).

    A group-limited ``row_number``: each task keeps two rows per sensor
    before the shuffle, so the hot sensor costs nothing extra.
    """
    df = readings(spark, base_dir).where(F.col("vc").isNotNull())
    top = ranking.top_n(df, ["id"], [F.col("vc").desc(), F.col("seq")], 2, rank="rnk")
    return top.select("id", F.col("rnk").cast("int").alias("rnk"), "vc")


TABLE_AGGREGATE_TOP2_SQL = f"""
WITH {DEDUP}
SELECT id, CAST(rnk AS INTEGER) AS rnk, vc FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC, seq) AS rnk
  FROM sr WHERE vc IS NOT NULL) WHERE rnk <= 2
"""


def sensor_mean_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor mean level from a mergeable (64-bit sum, count) accumulator."""
    from ..functions.udfs import MeanAccumulator

    return MeanAccumulator.aggregate(readings(spark, base_dir), ["id"], "vc", "vc_avg")


SENSOR_MEAN_LEVEL_SQL = f"""
WITH {DEDUP}
SELECT id, avg(vc) AS vc_avg FROM sr GROUP BY id
"""


# ---------------------------------------------------------- time windows

def _totals():
    return [F.count(F.lit(1)).alias("n"), F.sum("vc").alias("vc_sum")]


def tumble_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor totals in one-hour tumbling event-time windows."""
    return windows.window_aggregate(_et(readings(spark, base_dir)), ["id"], "et", "1 hour", _totals())


def _hour_cols(size_h: int = 1, start: str = "ts - ts % 3600000"):
    return (f"make_timestamp(({start}) * 1000) AS w_start, "
            f"make_timestamp(({start} + {size_h} * 3600000) * 1000) AS w_end")


TUMBLE_WINDOW_SQL = f"""
WITH {DEDUP}
SELECT id, make_timestamp((ts - ts % 3600000) * 1000) AS w_start,
       make_timestamp((ts - ts % 3600000 + 3600000) * 1000) AS w_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM sr GROUP BY id, ts - ts % 3600000
"""


def hop_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor totals in two-hour windows sliding by one hour."""
    return windows.window_aggregate(_et(readings(spark, base_dir)), ["id"], "et", "2 hours",
                                    _totals(), slide="1 hour")


HOP_WINDOW_SQL = f"""
WITH {DEDUP},
w AS (SELECT id, vc, ts - ts % 3600000 - h * 3600000 AS s FROM sr, (VALUES (0), (1)) AS hops(h))
SELECT id, make_timestamp(s * 1000) AS w_start, make_timestamp((s + 7200000) * 1000) AS w_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM w GROUP BY id, s
"""


def _sessions(df: DataFrame, reach, gap_end) -> DataFrame:
    labelled = windows.sessionize(df.withColumn("_end", reach), ["id"], "ts", "seq",
                                  F.col("_end"))
    return (labelled.groupBy("id", "session")
            .agg(F.min("ts").alias("_s"), F.max(gap_end).alias("_e"),
                 F.count(F.lit(1)).alias("n"), F.sum("vc").alias("vc_sum")))


def session_window(spark: SparkSession, base_dir: str, gap_ms: int = 30 * 60_000) -> DataFrame:
    """Per sensor sessions split where readings are more than 30 minutes apart."""
    s = _sessions(readings(spark, base_dir), F.col("ts") + gap_ms, F.col("ts") + gap_ms)
    return s.select("id", event_time("_s", MILLI).alias("s_start"),
                    event_time("_e", MILLI).alias("s_end"), "n", "vc_sum")


SESSION_WINDOW_SQL = f"""
WITH {DEDUP},
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 1800000
                     THEN 0 ELSE 1 END AS st FROM sr),
s AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, make_timestamp(min(ts) * 1000) AS s_start, make_timestamp((max(ts) + 1800000) * 1000) AS s_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM s GROUP BY id, sid
"""


def session_dynamic_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor sessions where each reading keeps the session open ``vc`` minutes (at least 1)."""
    gap = F.when(F.col("vc") >= 1, F.col("vc").cast("long") * 60_000).otherwise(F.lit(60_000))
    df = readings(spark, base_dir).withColumn("_gap_end", F.col("ts") + gap)
    s = _sessions(df, F.col("_gap_end"), F.col("_gap_end"))
    return s.select("id", event_time("_s", MILLI).alias("s_start"),
                    event_time("_e", MILLI).alias("s_end"), "n")


SESSION_DYNAMIC_GAP_SQL = f"""
WITH {DEDUP},
e AS (SELECT *, ts + CASE WHEN vc >= 1 THEN vc * 60000 ELSE 60000 END AS en FROM sr),
g AS (SELECT *, CASE WHEN ts <= max(en) OVER (PARTITION BY id ORDER BY ts, seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS st FROM e),
s AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, make_timestamp(min(ts) * 1000) AS s_start, make_timestamp(max(en) * 1000) AS s_end,
       count(*) AS n
FROM s GROUP BY id, sid
"""


def window_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals over all sensors per one-hour window, with no key."""
    return windows.window_aggregate(_et(readings(spark, base_dir)), [], "et", "1 hour",
                                    [*_totals(), F.count_distinct("id").alias("n_sensors")])


WINDOW_ALL_SQL = f"""
WITH {DEDUP}
SELECT make_timestamp((ts - ts % 3600000) * 1000) AS w_start,
       make_timestamp((ts - ts % 3600000 + 3600000) * 1000) AS w_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum, count(DISTINCT id) AS n_sensors
FROM sr GROUP BY ts - ts % 3600000
"""


def count_window_tumble(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Per sensor totals over every three consecutive readings; a short tail never fires."""
    out = windows.count_tumble(readings(spark, base_dir), ["id"], "seq", n,
                               [F.sum("vc").alias("vc_sum")])
    return out.select("id", "first_seq", "last_seq", "vc_sum")


COUNT_WINDOW_TUMBLE_SQL = f"""
WITH {DEDUP},
p AS (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 3 AS g FROM sr)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM p GROUP BY id, g HAVING count(*) = 3
"""


def count_window_slide(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Per sensor, at every reading, the total over it and the two readings before it."""
    out = windows.count_slide(readings(spark, base_dir), ["id"], "seq", n, "vc")
    return out.select("id", "seq", "n", "vc_sum")


COUNT_WINDOW_SLIDE_SQL = f"""
WITH {DEDUP}
SELECT id, seq, CAST(count(*) OVER w AS INTEGER) AS n, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum
FROM sr WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def window_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor highest level in each one-hour window, with the window bounds."""
    df = _et(readings(spark, base_dir).where(F.col("vc").isNotNull()))
    return windows.window_aggregate(df, ["id"], "et", "1 hour", [F.max("vc").alias("vc_max")])


WINDOW_REDUCE_SQL = f"""
WITH {DEDUP}
SELECT id, make_timestamp((ts - ts % 3600000) * 1000) AS w_start,
       make_timestamp((ts - ts % 3600000 + 3600000) * 1000) AS w_end, max(vc) AS vc_max
FROM sr WHERE vc IS NOT NULL GROUP BY id, ts - ts % 3600000
"""


def window_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor mean level per one-hour window from an incremental (sum, count) accumulator."""
    from ..functions.udfs import MeanAccumulator

    df = _et(readings(spark, base_dir).where(F.col("vc").isNotNull()))
    acc = MeanAccumulator.partial("vc")
    out = windows.window_aggregate(df, ["id"], "et", "1 hour", acc)
    return out.select("id", "w_start", "w_end", MeanAccumulator.finish().alias("vc_avg"))


WINDOW_AGGREGATE_SQL = f"""
WITH {DEDUP}
SELECT id, make_timestamp((ts - ts % 3600000) * 1000) AS w_start,
       make_timestamp((ts - ts % 3600000 + 3600000) * 1000) AS w_end, avg(vc) AS vc_avg
FROM sr WHERE vc IS NOT NULL GROUP BY id, ts - ts % 3600000
"""


def window_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and hour, all readings of the window in time order for whole-window logic.

    The window's rows are gathered as one array, so its size is the
    window's size; nulls are kept by collecting structs.
    """
    df = _et(readings(spark, base_dir))
    out = windows.window_aggregate(df, ["id"], "et", "1 hour",
                                   [F.sort_array(F.collect_list(F.struct("ts", "seq", "vc"))).alias("_r")])
    return out.select("id", "w_start", "w_end",
                      F.transform("_r", lambda r: r["seq"]).alias("seqs"),
                      F.transform("_r", lambda r: r["vc"]).alias("vcs"),
                      F.size("_r").alias("n"))


WINDOW_PROCESS_SQL = f"""
WITH {DEDUP}
SELECT id, make_timestamp((ts - ts % 3600000) * 1000) AS w_start,
       make_timestamp((ts - ts % 3600000 + 3600000) * 1000) AS w_end,
       list(seq ORDER BY ts, seq) AS seqs, list(vc ORDER BY ts, seq) AS vcs, CAST(count(*) AS INTEGER) AS n
FROM sr GROUP BY id, ts - ts % 3600000
"""


def union_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union without repeats of per-window totals over all sensors and per sensor."""
    df = _et(readings(spark, base_dir))
    agg = [F.sum("vc").alias("vc_sum")]
    per_sensor = windows.window_aggregate(df, ["id"], "et", "1 hour", agg)
    overall = windows.window_aggregate(df, [], "et", "1 hour", agg).withColumn(
        "id", F.lit(None).cast("string"))
    cols = ["w_start", "w_end", "id", "vc_sum"]
    return overall.select(*cols).union(per_sensor.select(*cols)).distinct()


UNION_DISTINCT_SQL = f"""
WITH {DEDUP}
SELECT make_timestamp((ts - ts % 3600000) * 1000) AS w_start,
       make_timestamp((ts - ts % 3600000 + 3600000) * 1000) AS w_end,
       CAST(NULL AS VARCHAR) AS id, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM sr GROUP BY ts - ts % 3600000
UNION
SELECT make_timestamp((ts - ts % 3600000) * 1000), make_timestamp((ts - ts % 3600000 + 3600000) * 1000),
       id, CAST(sum(vc) AS BIGINT) FROM sr GROUP BY id, ts - ts % 3600000
"""


# ---------------------------------------------------------------- lateness

def lateness_audit(spark: SparkSession, base_dir: str, delay_ms: int = 3000) -> DataFrame:
    """Replay the watermark row by row and flag readings that arrive behind it."""
    wm = lateness.with_watermark_replay(readings(spark, base_dir), "seq", "ts", delay_ms)
    return lateness.flag_late(wm, "ts").select("seq", "id", "ts", "watermark", "is_late")


LATENESS_AUDIT_SQL = f"""
WITH {DEDUP},
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS watermark FROM sr)
SELECT seq, id, ts, watermark, coalesce(ts <= watermark, false) AS is_late FROM m
"""


def _late_split(spark: SparkSession, base_dir: str, delay_ms: int, lateness_ms: int,
                size_ms: int) -> DataFrame:
    wm = lateness.with_watermark_replay(readings(spark, base_dir), "seq", "ts", delay_ms)
    return lateness.window_closing(wm, "ts", size_ms, lateness_ms)


def allowed_lateness(spark: SparkSession, base_dir: str, delay_ms: int = 1_800_000,
                     lateness_ms: int = 7_200_000, size_ms: int = HOUR_MS) -> DataFrame:
    """Hourly per-sensor totals that accept readings up to two hours after the window closed."""
    kept = _late_split(spark, base_dir, delay_ms, lateness_ms, size_ms).where(~F.col("is_dropped"))
    out = kept.groupBy("id", "w_start_n", "w_end_n").agg(*_totals())
    return out.select("id", event_time("w_start_n", MILLI).alias("w_start"),
                      event_time("w_end_n", MILLI).alias("w_end"), "n", "vc_sum")


_LATE_ROWS_CTE = f"""
WITH {DEDUP},
m AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1800001 AS wm,
             ts - ts % 3600000 AS ws FROM sr),
f AS (SELECT *, coalesce(wm >= ws + 3600000 - 1 + 7200000, false) AS dropped FROM m)
"""

ALLOWED_LATENESS_SQL = _LATE_ROWS_CTE + """
SELECT id, make_timestamp(ws * 1000) AS w_start, make_timestamp((ws + 3600000) * 1000) AS w_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM f WHERE NOT dropped GROUP BY id, ws
"""


def late_side_output(spark: SparkSession, base_dir: str, delay_ms: int = 1_800_000,
                     lateness_ms: int = 7_200_000, size_ms: int = HOUR_MS, root: str | None = None) -> DataFrame:
    """Readings whose window had closed for good, written to an output of their own.

    ``root`` must not hold outputs yet. Its folder ``late=false`` gets the
    readings that still count and ``late=true`` the others, which are read back.
    """
    root = root or scratch_path(spark, "late-readings")
    split = _late_split(spark, base_dir, delay_ms, lateness_ms, size_ms).select(
        "seq", "id", "ts", event_time("w_start_n", MILLI).alias("w_start"),
        F.coalesce("is_dropped", F.lit(False)).alias("late"))
    split.write.partitionBy("late").parquet(f"{root}/readings")
    return spark.read.schema(split.schema).parquet(f"{root}/readings").where("late").drop("late")


LATE_SIDE_OUTPUT_SQL = _LATE_ROWS_CTE + """
SELECT seq, id, ts, make_timestamp(ws * 1000) AS w_start FROM f WHERE dropped
"""


# ------------------------------------------------------------------ alerts

def consecutive_threshold(spark: SparkSession, base_dir: str, threshold: int = 10) -> DataFrame:
    """Alert when a reading and the sensor's previous reading are both above 10."""
    out = alerts.consecutive_above(readings(spark, base_dir), ["id"], "seq", "vc", threshold)
    return out.select("id", "seq", "prev_vc", "vc")


CONSECUTIVE_THRESHOLD_SQL = f"""
WITH {DEDUP},
p AS (SELECT id, seq, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev_vc FROM sr)
SELECT id, seq, prev_vc, vc FROM p WHERE vc > 10 AND prev_vc > 10
"""


def event_timer_alert(spark: SparkSession, base_dir: str, level: int = 20,
                      delay_ms: int = 5000) -> DataFrame:
    """Alerts five event-time seconds after readings above 20; one per sensor and instant."""
    return alerts.event_timers(read_table(spark, base_dir, "sensor_reading"), ["id"], "ts",
                               F.col("vc") > level, delay_ms)


EVENT_TIMER_ALERT_SQL = """
SELECT DISTINCT id, ts + 5000 AS fire_ts FROM sensor_reading WHERE vc > 20
"""


def rising_alert(spark: SparkSession, base_dir: str, delay_ms: int = 5000) -> DataFrame:
    """Alert when a sensor's level has not dropped for five event-time seconds."""
    return alerts.rising_alerts(readings(spark, base_dir), ["id"], "ts", "seq", "vc", delay_ms)


# ------------------------------------------------------ rules and routing

def rule_logic(switch_value) -> F.Column:
    """The processing rule a switch value turns on: '1', '2', '3' or 'default'."""
    return (F.when(switch_value.isin("1", "2", "3"), switch_value)
            .otherwise(F.lit("default")))


def broadcast_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag each reading with the rule the control stream had switched on at its time."""
    rules = read_table(spark, base_dir, "rule_switch").select(
        F.col("seq").alias("rule_seq"), F.col("ts").alias("rule_ts"), "switch_value")
    tagged = joins.as_of_join(readings(spark, base_dir), rules, "ts", "rule_ts", "rule_seq")
    return tagged.select("seq", "id", "ts", "switch_value",
                         rule_logic(F.col("switch_value")).alias("logic"))


BROADCAST_RULES_SQL = f"""
WITH {DEDUP},
rules AS (SELECT DISTINCT ON (ts) ts, switch_value FROM rule_switch ORDER BY ts, seq DESC)
SELECT s.seq, s.id, s.ts, r.switch_value,
       CASE WHEN r.switch_value IN ('1', '2', '3') THEN r.switch_value ELSE 'default' END AS logic
FROM sr s ASOF LEFT JOIN rules r ON s.ts >= r.ts
"""


def route_of(hot_id: str = "ws-hot-0001"):
    """First matching route wins: 'main' for the hot sensor, 'fault' for level -1, else 'other'."""
    return (F.when(F.col("id") == hot_id, F.lit("main"))
            .when(F.col("vc") == -1, F.lit("fault"))
            .otherwise(F.lit("other")))


def split_routes_frame(df: DataFrame, hot_id: str = "ws-hot-0001") -> DataFrame:
    return df.withColumn("route", route_of(hot_id))


def write_routes(routed: DataFrame, path: str) -> None:
    """Write each route to its own output folder (``route=<name>``) below ``path``, which must not exist."""
    routed.write.partitionBy("route").parquet(path)


def split_routes(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write each reading to exactly one output, main, fault or other, and read them back."""
    root = root or scratch_path(spark, "routes")
    routed = split_routes_frame(readings(spark, base_dir))
    write_routes(routed, f"{root}/readings")
    return spark.read.schema(routed.schema).parquet(f"{root}/readings").select("seq", "id", "route")


SPLIT_ROUTES_SQL = f"""
WITH {DEDUP}
SELECT seq, id, CASE WHEN id = 'ws-hot-0001' THEN 'main' WHEN vc = -1 THEN 'fault' ELSE 'other' END AS route
FROM sr
"""


def map_with_resource(spark: SparkSession, base_dir: str) -> DataFrame:
    """A row mapping that opens a resource once per task before its rows and closes it after."""
    from ..functions.udfs import map_with_resource as mapper

    return mapper(readings(spark, base_dir))


# ------------------------------------------------------------ daily report

FAULT = -1


def sensor_daily_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and UTC day: readings, faults, missing values and the level range and mean.

    Copies sharing ``seq`` count once; ``vc = -1`` is a fault and null a
    missing value, and neither enters the level statistics. Readings
    without ``ts`` have no day and are left out. Plain aggregates, combined
    map-side, so the hot sensor costs one partial row per task and day.
    """
    from ..functions.time import utc_date

    df = readings(spark, base_dir).where(F.col("ts").isNotNull())
    level = F.when(F.col("vc") != F.lit(FAULT), F.col("vc"))
    return df.groupBy("id", utc_date("ts", MILLI).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("vc") == F.lit(FAULT), 1)).alias("faults"),
        F.count(F.when(F.col("vc").isNull(), 1)).alias("missing"),
        F.min(level).alias("min_level"), F.max(level).alias("max_level"),
        F.avg(level).alias("mean_level"))


SENSOR_DAILY_LEVELS_SQL = f"""
WITH {DEDUP}
SELECT id, CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE vc = -1) AS faults, count(*) FILTER (WHERE vc IS NULL) AS missing,
       min(vc) FILTER (WHERE vc <> -1) AS min_level, max(vc) FILTER (WHERE vc <> -1) AS max_level,
       avg(vc) FILTER (WHERE vc <> -1) AS mean_level
FROM sr WHERE ts IS NOT NULL GROUP BY ALL
"""


# ------------------------------------------------------ valid levels in time

def valid_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with a level: neither missing nor a fault."""
    return readings(spark, base_dir).where(F.col("vc") != -1)


def sensor_alarm_episodes(spark: SparkSession, base_dir: str, default_level: int = 20) -> DataFrame:
    """Each stretch of readings above the alarm level of the sensor's site.

    A reading at or below the level ends the stretch, so the running number of
    such readings tells stretches apart; it is computed without putting a busy
    sensor into one task.
    """
    sites = read_table(spark, base_dir, "sensor_site")
    levels = valid_readings(spark, base_dir).join(sites, "id", "left") \
        .withColumn("alarm_level", F.coalesce("alarm_level", F.lit(default_level)))
    above = F.col("vc") > F.col("alarm_level")
    numbered = prefix.running(levels, ["id"], ["ts", "seq"], {"episode": ("count", F.when(~above, 1))})
    return numbered.where(above).groupBy("id", "site", "alarm_level", "episode").agg(
        F.min_by("seq", F.struct("ts", "seq")).alias("first_seq"), F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n"), F.max("vc").alias("vc_peak")) \
        .select("first_seq", "id", "site", "alarm_level", "start_ts", "end_ts", "n", "vc_peak")


SENSOR_ALARM_EPISODES_SQL = f"""
WITH {DEDUP},
l AS (SELECT sr.*, site, coalesce(alarm_level, 20) AS lvl FROM sr LEFT JOIN sensor_site s ON s.id = sr.id WHERE vc <> -1),
e AS (SELECT *, count(*) FILTER (WHERE vc <= lvl) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS k FROM l)
SELECT arg_min(seq, (ts, seq)) AS first_seq, id, site, lvl AS alarm_level, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS n, max(vc) AS vc_peak
FROM e WHERE vc > lvl GROUP BY id, site, lvl, k
"""


def sensor_hourly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """A level for every full hour between a sensor's first and last valid reading.

    Each reading holds until the next one of its sensor and yields the hours in
    between, so gaps are filled without a table of all hours and sensors.
    """
    held = prefix.next_row(valid_readings(spark, base_dir), ["id"], ["ts", "seq"], ["ts"], name="later")
    until = F.coalesce(F.col("later.ts") - 1, F.col("ts"))
    hours = patterns.ascending_range(F.ceil(F.col("ts") / HOUR_MS), F.floor(until / HOUR_MS))
    return held.select("id", "ts", "vc", F.explode(hours).alias("hour")).select(
        "id", event_time(F.col("hour") * HOUR_MS, MILLI).alias("t"), "vc",
        (F.col("hour") * HOUR_MS - F.col("ts")).alias("age_ms"))


SENSOR_HOURLY_SERIES_SQL = f"""
WITH {DEDUP}, v AS (SELECT id, ts, arg_max(vc, seq) AS vc FROM sr WHERE vc <> -1 GROUP BY id, ts),
b AS (SELECT id, min(ts) AS lo, max(ts) AS hi FROM v GROUP BY id),
h AS (SELECT id, unnest(generate_series((lo + 3599999) // 3600000, hi // 3600000)) * 3600000 AS t FROM b)
SELECT h.id, make_timestamp(h.t * 1000) AS t, v.vc, h.t - v.ts AS age_ms FROM h ASOF JOIN v ON h.id = v.id AND h.t >= v.ts
"""
