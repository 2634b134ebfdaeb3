"""Shop-traffic jobs over the user behaviour log.

Page views are rows whose ``behavior`` is exactly ``pv``. The log is
delivered at least once, so rows sharing ``seq`` are one event; rows re-sent
with a new ``seq`` are separate events. ``ts`` is in epoch seconds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import SECOND, event_time, utc_date
from ..operators import partitioning, prefix, ranking, windows
from ..operators.dedup import one_per_seq
from ..sources.tables import read_table

PV = "pv"
KNOWN_BEHAVIORS = ("pv", "cart", "fav", "buy")


def page_view_rows(behavior: DataFrame, *, need_ts: bool = True) -> DataFrame:
    """Page-view rows; with ``need_ts`` rows without an event time are left out."""
    cond = F.col("behavior") == PV
    if need_ts:
        cond = cond & F.col("ts").isNotNull()
    return behavior.where(cond)


# ---------------------------------------------------------------- hot items

def hot_items_frame(behavior: DataFrame, size: str = "2 hours", slide: str = "1 hour",
                    k: int = 3) -> DataFrame:
    """Top ``k`` items by page views per sliding window, ties broken by item id.

    Plan: filter and prune at the scan, deal each view to its windows by
    (item, window) in one shuffle, count there without redelivered copies (a copy
    has the same item and time, so it comes to the same task), then a
    group-limited ``row_number`` per window end. A popular item is spread over
    as many tasks as it has windows.
    """
    views = page_view_rows(behavior).select(
        "seq", "item_id", F.window(event_time("ts", SECOND), size, slide)["end"].alias("w_end"))
    counts = partitioning.in_small_tasks(views, ["item_id", "w_end"]) \
        .groupBy("item_id", "w_end").agg(F.count_distinct("seq").alias("item_count"))
    top = ranking.top_n(counts, ["w_end"], [F.col("item_count").desc(), F.col("item_id")], k)
    return top.select("w_end", "item_id", "item_count", "rk")


def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three items by page views in 2-hour windows sliding by 1 hour."""
    return hot_items_frame(read_table(spark, base_dir, "behavior_log"))


HOT_ITEMS_SQL = """
WITH pv AS (
  SELECT DISTINCT ON (seq) seq, item_id, ts FROM behavior_log
  WHERE behavior = 'pv' AND ts IS NOT NULL),
w AS (SELECT (ts // 3600 + h) * 3600 AS w_end_s, item_id
      FROM pv, (VALUES (1), (2)) AS hops(h)),
c AS (SELECT w_end_s, item_id, count(*) AS item_count FROM w GROUP BY w_end_s, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY w_end_s
                                   ORDER BY item_count DESC, item_id) AS rk FROM c)
SELECT make_timestamp(w_end_s * 1000000) AS w_end, item_id, item_count, rk
FROM r WHERE rk <= 3
"""


# --------------------------------------------------------------- page views

def page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total number of page views (one per ``seq``; rows without ``ts`` count)."""
    pv = page_view_rows(read_table(spark, base_dir, "behavior_log"), need_ts=False)
    return pv.agg(F.count_distinct("seq").alias("pv_count"))


PAGE_VIEWS_SQL = """
SELECT count(DISTINCT seq) AS pv_count FROM behavior_log WHERE behavior = 'pv'
"""


def page_view_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every page view in arrival order, the number of page views so far."""
    pv = one_per_seq(page_view_rows(read_table(spark, base_dir, "behavior_log"),
                                    need_ts=False).select("seq"))
    return prefix.row_position(pv, [], ["seq"], "pv_count").select("seq", "pv_count")


PAGE_VIEW_RUNNING_COUNT_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS pv_count
FROM (SELECT DISTINCT seq FROM behavior_log WHERE behavior = 'pv')
"""


def unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct users with at least one page view."""
    pv = page_view_rows(read_table(spark, base_dir, "behavior_log"), need_ts=False)
    return pv.agg(F.count_distinct("user_id").alias("uv"))


UNIQUE_VISITORS_SQL = """
SELECT count(DISTINCT user_id) AS uv FROM behavior_log WHERE behavior = 'pv'
"""


def unique_visitors_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visitor count each time a user views a page for the first time."""
    pv = page_view_rows(read_table(spark, base_dir, "behavior_log"), need_ts=False)
    first = pv.groupBy("user_id").agg(F.min("seq").alias("seq"))
    return prefix.row_position(first, [], ["seq"], "uv").select("seq", "user_id", "uv")


UNIQUE_VISITORS_GROWTH_SQL = """
SELECT seq, user_id, row_number() OVER (ORDER BY seq) AS uv
FROM (SELECT user_id, min(seq) AS seq FROM behavior_log WHERE behavior = 'pv' GROUP BY user_id)
"""


# Membership filter sized for ten million ids at a 1% false-positive rate.
BLOOM_EXPECTED_IDS = 10_000_000
BLOOM_FPP = 0.01


def bloom_parameters(expected: int = BLOOM_EXPECTED_IDS, fpp: float = BLOOM_FPP) -> tuple[int, int]:
    """Bit count and hash count of a Bloom filter for ``expected`` ids at ``fpp``."""
    bits = int(math.ceil(-expected * math.log(fpp) / (math.log(2) ** 2)))
    hashes = max(1, int(round(bits / expected * math.log(2))))
    return bits, hashes


def bloom_distinct_count(ids: DataFrame, id_col: str, order_col: str,
                         expected: int = BLOOM_EXPECTED_IDS, fpp: float = BLOOM_FPP) -> DataFrame:
    """Count ids the way a sequential Bloom filter does, without a sequential pass.

    Inserting ids in ``order_col`` order, an id is counted when at least one
    of its bits was still clear. Every id's first insert sets its bits, so a
    bit is set before an id exactly when some id first seen earlier hashes
    to it. An id is therefore counted iff it is the earliest id on at least
    one of its bits: explode the bit positions, keep the earliest id per bit
    and count the distinct winners. The count never exceeds the exact one.
    """
    bits, k = bloom_parameters(expected, fpp)
    first = ids.groupBy(id_col).agg(F.min(order_col).alias("_first"))
    h1 = F.pmod(F.xxhash64(F.col(id_col)), F.lit(bits))
    h2 = F.pmod(F.xxhash64(F.col(id_col), F.lit("bloom")), F.lit(bits))
    positions = F.transform(F.sequence(F.lit(1), F.lit(k)),
                            lambda i: F.pmod(h1 + i.cast("long") * h2, F.lit(bits)))
    per_bit = (first.select(id_col, "_first", F.explode(positions).alias("_bit"))
               .groupBy("_bit").agg(F.min_by(F.col(id_col), F.struct("_first", id_col)).alias("_w")))
    return per_bit.agg(F.count_distinct("_w").alias("uv_estimate"))


def unique_visitors_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct page-view users through a membership filter that never overcounts."""
    pv = page_view_rows(read_table(spark, base_dir, "behavior_log"), need_ts=False)
    return bloom_distinct_count(pv, "user_id", "seq")


# ------------------------------------------------------------ hourly views

def hourly_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per one-hour event-time window."""
    pv = one_per_seq(page_view_rows(read_table(spark, base_dir, "behavior_log")).select("seq", "ts"))
    return windows.window_aggregate(pv.withColumn("et", event_time("ts")), [], "et", "1 hour",
                                    [F.count(F.lit(1)).alias("pv_count")])


HOURLY_PAGE_VIEWS_SQL = """
SELECT make_timestamp((ts // 3600) * 3600000000) AS w_start,
       make_timestamp((ts // 3600 + 1) * 3600000000) AS w_end, count(*) AS pv_count
FROM (SELECT DISTINCT ON (seq) seq, ts FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL)
GROUP BY ts // 3600
"""


def hourly_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct page-view users per one-hour window."""
    pv = page_view_rows(read_table(spark, base_dir, "behavior_log")).select("user_id", "ts")
    return windows.window_aggregate(pv.withColumn("et", event_time("ts")), [], "et", "1 hour",
                                    [F.count_distinct("user_id").alias("uv")])


HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((ts // 3600) * 3600000000) AS w_start,
       make_timestamp((ts // 3600 + 1) * 3600000000) AS w_end, count(DISTINCT user_id) AS uv
FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL
GROUP BY ts // 3600
"""


def hourly_unique_visitors_approx(spark: SparkSession, base_dir: str,
                                  lg_k: int = 14) -> DataFrame:
    """Distinct page-view users per hour from mergeable HyperLogLog sketches.

    Each task builds a sketch per window and the sketches are merged after
    the shuffle, so state per window is a few kilobytes however many users
    it has.
    """
    pv = page_view_rows(read_table(spark, base_dir, "behavior_log")).select("user_id", "ts")
    sketched = windows.window_aggregate(
        pv.withColumn("et", event_time("ts")), [], "et", "1 hour",
        [F.hll_sketch_agg("user_id", lg_k).alias("sketch")])
    return sketched.select("w_start", "w_end",
                           F.hll_sketch_estimate("sketch").alias("uv_estimate"))


def cumulative_daily_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views since midnight (UTC), reported at the end of every hour.

    Rows are first counted per (day, hour), so the cumulating step runs on at
    most 24 rows per day instead of copying every row into up to 24 windows.
    """
    pv = one_per_seq(page_view_rows(read_table(spark, base_dir, "behavior_log")).select("seq", "ts"))
    hourly = (pv.groupBy((F.col("ts") - F.pmod("ts", F.lit(86_400))).alias("day"),
                         F.floor(F.pmod("ts", F.lit(86_400)) / 3600).cast("int").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n")))
    days = hourly.select("day").distinct().select(
        "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    filled = days.join(hourly, ["day", "hour"], "left")
    from pyspark.sql import Window

    w = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    cum = filled.withColumn("pv_count", F.sum(F.coalesce("n", F.lit(0))).over(w).cast("long"))
    return cum.where(F.col("pv_count") > 0).select(
        event_time("day").alias("w_start"),
        event_time(F.col("day") + (F.col("hour") + 1) * 3600).alias("w_end"), "pv_count")


CUMULATIVE_DAILY_PAGE_VIEWS_SQL = """
WITH pv AS (SELECT DISTINCT ON (seq) seq, ts FROM behavior_log
            WHERE behavior = 'pv' AND ts IS NOT NULL),
ends AS (SELECT DISTINCT (ts // 86400) * 86400 AS d, k FROM pv, range(1, 25) AS r(k))
SELECT make_timestamp(d * 1000000) AS w_start, make_timestamp((d + k * 3600) * 1000000) AS w_end,
       count(*) AS pv_count
FROM ends JOIN pv ON pv.ts >= ends.d AND pv.ts < ends.d + ends.k * 3600
GROUP BY d, k
"""


def item_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per item, one per ``seq``, on a log with a very hot item.

    After the copies are dropped (a shuffle on ``seq``, which spreads the hot
    item evenly), each task counts its rows per item before the shuffle on
    ``item_id``, so the hot item reaches the final stage as one partial count
    per task.
    """
    rows = one_per_seq(read_table(spark, base_dir, "behavior_log").select("seq", "item_id"))
    return rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


ITEM_EVENT_COUNTS_SQL = """
SELECT item_id, count(DISTINCT seq) AS n FROM behavior_log GROUP BY item_id
"""


def hourly_lateness_report(spark: SparkSession, base_dir: str,
                           allowance_s: int = 3) -> DataFrame:
    """Rows per event-time hour and how many of them arrived behind the watermark.

    The watermark trails the largest event time seen so far (in arrival
    order) by the allowance plus 1 ms; with times in whole seconds a row is
    late when it is ``allowance_s + 1`` seconds or more below that maximum.
    """
    rows = one_per_seq(read_table(spark, base_dir, "behavior_log")
                       .where(F.col("ts").isNotNull()).select("seq", "ts"))
    seen = prefix.running(rows, [], ["seq"], {"max_before": ("max", F.col("ts"))}, exclusive=True)
    late = F.col("max_before").isNotNull() & (F.col("ts") * 1000 <= F.col("max_before") * 1000
                                              - allowance_s * 1000 - 1)
    return (seen.groupBy((F.col("ts") - F.pmod("ts", F.lit(3600))).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("n_late"))
            .select(event_time("w").alias("w_start"), "n_rows", "n_late"))


HOURLY_LATENESS_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, ts FROM behavior_log WHERE ts IS NOT NULL),
m AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM r)
SELECT make_timestamp((ts // 3600) * 3600000000) AS w_start, count(*) AS n_rows,
       sum(CASE WHEN mb IS NOT NULL AND ts <= mb - 4 THEN 1 ELSE 0 END)::BIGINT AS n_late
FROM m GROUP BY ts // 3600
"""


# --------------------------------------------------------------- ingestion

def validate_behavior(behavior: DataFrame) -> DataFrame:
    """Add ``reason``: null for a valid row, else ``null_ts`` or ``bad_behavior``."""
    return behavior.withColumn(
        "reason",
        F.when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(~F.coalesce(F.col("behavior").isin(*KNOWN_BEHAVIORS), F.lit(False)),
              F.lit("bad_behavior")))


def ingest_behavior_log(behavior: DataFrame, out_path: str) -> tuple[str, str]:
    """Write the clean table (partitioned by ``event_date``) and the quarantine in one pass.

    Copies are dropped once (one shuffle on ``seq``), then every delivery is
    written under ``outcome=clean`` or ``outcome=quarantine``. The write
    overwrites its target, so a rerun over the same input leaves both
    outputs unchanged. Returns the clean and quarantine folders.
    """
    checked = validate_behavior(one_per_seq(behavior))
    rows = checked.select(
        "seq", "user_id", "item_id", "category_id", "behavior", "ts", "reason",
        event_time("ts").alias("et"), utc_date("ts").alias("event_date"),
        F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"))
    (rows.sortWithinPartitions("outcome", "event_date").write.mode("overwrite")
     .partitionBy("outcome", "event_date").parquet(out_path))
    return f"{out_path}/outcome=clean", f"{out_path}/outcome=quarantine"


def behavior_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the raw behaviour log, drop redelivered copies, write clean and quarantine tables.

    Returns the clean table as written.
    """
    from ..session import scratch_path

    clean, _ = ingest_behavior_log(read_table(spark, base_dir, "behavior_log"),
                                   scratch_path(spark, "behavior-ingest"))
    return spark.read.parquet(clean).select(
        "seq", "user_id", "item_id", "category_id", "behavior", "et", "event_date")


BEHAVIOR_LOG_INGEST_SQL = """
SELECT DISTINCT ON (seq) seq, user_id, item_id, category_id, behavior,
       make_timestamp(ts * 1000000) AS et, CAST(make_timestamp(ts * 1000000) AS DATE) AS event_date
FROM behavior_log WHERE ts IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
"""


# ----------------------------------------------------------- activity union

def user_activity_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """All user activity from four logs as one stream of (source, seq, user_id, et)."""
    parts = [("behavior_log", "behavior", 1), ("ad_click_log", "ad_click", 1),
             ("login_log", "login", 1), ("marketing_log", "marketing", 1000)]
    frames = [read_table(spark, base_dir, t).select(
        F.lit(src).alias("source"), "seq", "user_id", event_time("ts", unit).alias("et"))
        for t, src, unit in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


USER_ACTIVITY_UNION_SQL = """
SELECT 'behavior' AS source, seq, user_id, make_timestamp(ts * 1000000) AS et FROM behavior_log
UNION ALL SELECT 'ad_click', seq, user_id, make_timestamp(ts * 1000000) FROM ad_click_log
UNION ALL SELECT 'login', seq, user_id, make_timestamp(ts * 1000000) FROM login_log
UNION ALL SELECT 'marketing', seq, user_id, make_timestamp(ts * 1000) FROM marketing_log
"""


# ------------------------------------------------------ SQL into a keyed table

HOT_ITEMS_BY_SQL = """
WITH pv AS (SELECT seq, item_id, window(et, '2 hours', '1 hour') AS w FROM {source}
            WHERE behavior = 'pv' AND ts IS NOT NULL),
dealt AS (SELECT /*+ REPARTITION({tasks}, item_id, w_end) */ seq, item_id, w_end
          FROM (SELECT seq, item_id, w.end AS w_end FROM pv)),
c AS (SELECT w_end, item_id, count(DISTINCT seq) AS item_count FROM dealt GROUP BY w_end, item_id)
SELECT w_end, CAST(rk AS BIGINT) AS rk, item_id, item_count FROM (
  SELECT *, row_number() OVER (PARTITION BY w_end ORDER BY item_count DESC, item_id) AS rk FROM c)
WHERE rk <= 3
"""


def hot_items_to_keyed_table(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Hot items as SQL over a declared source, upserted into a table keyed by (w_end, rk).

    The source is the behaviour log with its declared schema and a computed
    event time. Each result row replaces the row with the same key, so
    running the job again leaves the table unchanged.
    """
    from ..session import scratch_path
    from ..sinks import keyed_table

    root = root or scratch_path(spark, "hot-items-table")
    source = read_table(spark, base_dir, "behavior_log").withColumn("et", event_time("ts"))
    tasks = partitioning.task_count(page_view_rows(source), held=2)  # once for each of its windows
    result = spark.sql(HOT_ITEMS_BY_SQL, source=source, tasks=tasks)
    keyed_table.upsert(spark, root, result, ["w_end", "rk"])
    return keyed_table.current(spark, root).select("w_end", "rk", "item_id", "item_count")


HOT_ITEMS_TO_KEYED_TABLE_SQL = HOT_ITEMS_SQL


# ------------------------------------------------------- category funnel

def category_daily_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop funnel per category and UTC day: events of each kind and distinct viewers and buyers.

    Copies sharing ``seq`` count once; rows without ``ts`` or with an unknown
    behaviour are left out. A category is a function of the item, so a row
    whose ``category_id`` is missing takes its item's category from the
    other rows; items never seen with one stay in the null category.

    Only rows without a category are joined with the item-to-category table.
    One shuffle by user and category then drops the copies and sums up each user's
    day, which leaves one row per user, category and day to be counted.
    """
    log = read_table(spark, base_dir, "behavior_log")
    rows = log.where(F.col("ts").isNotNull() & F.col("behavior").isin(*KNOWN_BEHAVIORS)).select(
        "seq", "user_id", "item_id", "category_id", "behavior", utc_date("ts").alias("day"))
    item_category = (log.where(F.col("category_id").isNotNull() & F.col("item_id").isNotNull())
                     .groupBy("item_id").agg(F.max("category_id").alias("_item_category")))
    found = (rows.where(F.col("category_id").isNull()).join(item_category, "item_id", "left")
             .withColumn("category_id", F.col("_item_category")))
    fields = ["seq", "user_id", "category_id", "behavior", "day"]
    filled = rows.where(F.col("category_id").isNotNull()).select(fields).unionByName(found.select(fields))
    dealt = filled.repartition(partitioning.task_count(rows), "user_id", "category_id")
    per_user = one_per_seq(dealt).groupBy("category_id", "day", "user_id").agg(
        *[F.count_if(F.col("behavior") == b).alias(b) for b in KNOWN_BEHAVIORS])
    known = F.col("user_id").isNotNull()
    return per_user.groupBy("category_id", "day").agg(
        *[F.sum(b).alias(b) for b in KNOWN_BEHAVIORS],
        F.count_if(known & (F.col("pv") > 0)).alias("pv_users"), F.count_if(known & (F.col("buy") > 0)).alias("buy_users"))


CATEGORY_DAILY_FUNNEL_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, user_id, item_id, category_id, behavior, ts FROM behavior_log
           WHERE ts IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')),
ic AS (SELECT item_id, max(category_id) AS c FROM behavior_log
       WHERE category_id IS NOT NULL AND item_id IS NOT NULL GROUP BY item_id),
f AS (SELECT r.*, coalesce(r.category_id, ic.c) AS cat FROM r LEFT JOIN ic USING (item_id))
SELECT cat AS category_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS pv_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buy_users
FROM f GROUP BY ALL
"""


# ------------------------------------------------- items and buyers over time

def related_items(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per item, the ``k`` items most strongly viewed together with it.

    A basket is what one user viewed on one UTC day. The score is the squared
    number of shared baskets over the product of both items' baskets. Each pair
    of a basket is made once, for the item with the lower id, and counted before
    the shuffle; the counts are then turned round for the other item. Every
    basket counts, so the work follows the number of pairs viewed together.
    """
    views = read_table(spark, base_dir, "behavior_log").where((F.col("behavior") == "pv") & F.col("ts").isNotNull()) \
        .select("user_id", utc_date("ts").alias("day"), "item_id").distinct()
    sizes = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    items = views.join(sizes, "item_id")
    a, b = items.alias("a"), items.alias("b")
    scored = a.join(b, (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.day") == F.col("b.day"))
                    & (F.col("a.item_id") < F.col("b.item_id"))) \
        .groupBy(F.col("a.item_id").alias("low"), F.col("b.item_id").alias("high")) \
        .agg(F.count(F.lit(1)).alias("n_both"), F.max(F.col("a.n") * F.col("b.n")).alias("n_product")) \
        .withColumn("score", F.col("n_both") * F.col("n_both") / F.col("n_product"))
    ends = F.array(F.struct(F.col("low").alias("item_id"), F.col("high").alias("related_id")),
                   F.struct(F.col("high").alias("item_id"), F.col("low").alias("related_id")))
    return ranking.top_n(scored.select("n_both", "score", F.inline(ends)), ["item_id"],
                         [F.col("score").desc(), F.col("related_id")], k) \
        .select("item_id", "rk", "related_id", "n_both", "score")


RELATED_ITEMS_SQL = """
WITH v AS (SELECT DISTINCT user_id, ts // 86400 AS d, item_id FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL),
n AS (SELECT item_id, count(*) AS n FROM v GROUP BY item_id),
p AS (SELECT a.item_id, b.item_id AS related_id, count(*) AS n_both
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.d = b.d AND a.item_id <> b.item_id GROUP BY ALL),
s AS (SELECT p.*, CAST(n_both * n_both AS DOUBLE) / (x.n * y.n) AS score
      FROM p JOIN n x ON x.item_id = p.item_id JOIN n y ON y.item_id = p.related_id),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, related_id) AS rk FROM s)
SELECT item_id, rk, related_id, n_both, score FROM r WHERE rk <= 10
"""


def repeat_purchase_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users who first bought on a day, how many buy on that and each later day.

    Purchases are reduced to one row per user and day first, so a busy buyer has
    at most as many rows as there are days.
    """
    days = read_table(spark, base_dir, "behavior_log").where((F.col("behavior") == "buy") & F.col("ts").isNotNull()) \
        .select("user_id", utc_date("ts").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    buyers = days.withColumn("cohort_day", first) \
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.count(F.lit(1)).alias("buyers"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_day"))
    return buyers.withColumn("cohort_size", size).select(
        "cohort_day", "days_later", "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("share"))


REPEAT_PURCHASE_COHORTS_SQL = """
WITH b AS (SELECT DISTINCT user_id, ts // 86400 AS d FROM behavior_log WHERE behavior = 'buy' AND ts IS NOT NULL),
f AS (SELECT user_id, min(d) AS c FROM b GROUP BY user_id), s AS (SELECT c, count(*) AS n FROM f GROUP BY c)
SELECT CAST(make_timestamp(f.c * 86400000000) AS DATE) AS cohort_day, CAST(b.d - f.c AS INTEGER) AS days_later,
       s.n AS cohort_size, count(*) AS buyers, count(*) / s.n AS share
FROM b JOIN f ON f.user_id = b.user_id JOIN s ON s.c = f.c GROUP BY f.c, b.d, s.n
"""
