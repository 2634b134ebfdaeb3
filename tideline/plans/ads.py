"""Ad-click fraud control."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_date
from ..operators import prefix, ranking
from ..operators.dedup import one_per_seq
from ..sources.tables import read_table


def ad_click_blacklist_frame(clicks: DataFrame, limit: int = 100) -> DataFrame:
    """Number each user's clicks on an ad per UTC day in arrival order, up to ``limit``.

    Click ``limit`` carries the blacklist alert; later clicks that day are
    silent. Only the first ``limit`` clicks of a group are ever ranked:
    Spark applies the limit per task before the shuffle, so a click bot's
    group costs ``limit`` rows per task instead of all its clicks.
    """
    day = clicks.withColumn("click_day", utc_date("ts"))
    top = ranking.top_n(day, ["user_id", "ad_id", "click_day"], [F.col("seq")], limit,
                        rank="click_count")
    return top.select("user_id", "ad_id", "click_day", "click_count",
                      (F.col("click_count") == limit).alias("blacklisted"), "seq", "ts")


def ad_click_blacklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, ad and day: counts for clicks 1 to 100, one alert at the 100th."""
    return ad_click_blacklist_frame(read_table(spark, base_dir, "ad_click_log"))


AD_CLICK_BLACKLIST_SQL = """
WITH c AS (SELECT user_id, ad_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS click_day, seq, ts,
                  row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY seq) AS click_count
           FROM ad_click_log)
SELECT user_id, ad_id, click_day, click_count, click_count = 100 AS blacklisted, seq, ts
FROM c WHERE click_count <= 100
"""


# ------------------------------------------------------- regional top ads

def province_top_ads(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads per province and UTC hour.

    Province names are compared trimmed and lower-cased, so spelling
    variants of one province count together; a missing province is a group
    of its own. Clicks without ``ts`` have no hour and are left out. Ties in
    clicks go to the lower ``ad_id``. Counts combine map-side per
    (province, hour, ad); the group-limited rank then sends at most ``k``
    rows per task and group to the final stage.
    """
    from ..functions.time import SECOND, event_time, floor_to

    hour = 3600
    clicks = read_table(spark, base_dir, "ad_click_log").where(F.col("ts").isNotNull())
    counts = clicks.groupBy(F.lower(F.trim("province")).alias("province"),
                            floor_to("ts", hour).alias("_h"), "ad_id").agg(
        F.count(F.lit(1)).alias("clicks"))
    top = ranking.top_n(counts, ["province", "_h"], [F.col("clicks").desc(), F.col("ad_id")], k)
    return top.select("province", event_time("_h", SECOND).alias("w_start"),
                      event_time(F.col("_h") + F.lit(hour), SECOND).alias("w_end"),
                      "ad_id", "clicks", "rk")


PROVINCE_TOP_ADS_SQL = """
WITH c AS (SELECT lower(trim(province)) AS province, ts - ts % 3600 AS h, ad_id, count(*) AS clicks
           FROM ad_click_log WHERE ts IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY province, h ORDER BY clicks DESC, ad_id) AS rk FROM c)
SELECT province, make_timestamp(h * 1000000) AS w_start, make_timestamp((h + 3600) * 1000000) AS w_end,
       ad_id, clicks, rk
FROM r WHERE rk <= 3
"""


# ------------------------------------------------- purchases credited to ads

def ad_purchase_attribution(spark: SparkSession, base_dir: str, within_s: int = 86_400) -> DataFrame:
    """Every purchase with the last ad its buyer clicked in the ``within_s`` seconds up to it.

    Clicks and purchases of a user are put in one order of time, in which the
    last click so far is a running maximum. Users with very many clicks are
    split like any hot key, and no pair of a click and a purchase is ever made.
    """
    buys = one_per_seq(read_table(spark, base_dir, "behavior_log")
                       .where((F.col("behavior") == "buy") & F.col("ts").isNotNull())
                       .select("seq", "user_id", "item_id", "ts"))
    clicks = read_table(spark, base_dir, "ad_click_log").where(F.col("ts").isNotNull()) \
        .select("seq", "user_id", "ad_id", "ts")
    rows = clicks.withColumn("is_buy", F.lit(0)).unionByName(
        buys.withColumn("is_buy", F.lit(1)), allowMissingColumns=True)
    click = F.when(F.col("is_buy") == 0, F.struct("ts", "seq", "ad_id"))
    credited = prefix.running(rows, ["user_id"], ["ts", "is_buy", "seq"], {"click": ("max", click)}) \
        .where("is_buy = 1") \
        .withColumn("click", F.when(F.col("click.ts") >= F.col("ts") - within_s, F.col("click")))
    return credited.select("seq", "user_id", "item_id", F.col("ts").alias("buy_ts"),
                           F.col("click.seq").alias("click_seq"), "click.ad_id",
                           F.col("click.ts").alias("click_ts"))


AD_PURCHASE_ATTRIBUTION_SQL = """
WITH b AS (SELECT DISTINCT seq, user_id, item_id, ts FROM behavior_log WHERE behavior = 'buy' AND ts IS NOT NULL),
m AS (SELECT b.seq, b.user_id, b.item_id, b.ts AS buy_ts,
             max(CASE WHEN c.seq IS NOT NULL THEN {'ts': c.ts, 'seq': c.seq, 'ad_id': c.ad_id} END) AS k
      FROM b LEFT JOIN ad_click_log c ON c.user_id = b.user_id AND c.ts BETWEEN b.ts - 86400 AND b.ts GROUP BY ALL)
SELECT seq, user_id, item_id, buy_ts, k.seq AS click_seq, k.ad_id AS ad_id, k.ts AS click_ts FROM m
"""
