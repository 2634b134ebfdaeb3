"""Order and payment jobs: reconciliation with the provider's receipts,
session-based order status, timeout patterns and anomaly classification.

Only ``event_type`` exactly ``create`` or ``pay`` takes part (``PAY`` does
not). ``ts`` is epoch seconds; ``tx_id`` links a pay to its receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import event_time
from ..operators import joins, prefix, windows
from ..sources.tables import read_table

PAY_TIMEOUT_S = 45 * 60
SESSION_GAP_S = 15 * 60


def order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates and pays with an event time."""
    return (read_table(spark, base_dir, "order_log")
            .where(F.col("event_type").isin("create", "pay") & F.col("ts").isNotNull()))


def pays(spark: SparkSession, base_dir: str, need_ts: bool = False) -> DataFrame:
    cond = (F.col("event_type") == "pay") & F.col("tx_id").isNotNull()
    if need_ts:
        cond = cond & F.col("ts").isNotNull()
    return read_table(spark, base_dir, "order_log").where(cond)


# ---------------------------------------------------------- reconciliation

def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pay matched to every receipt with the same ``tx_id``; unmatched rows give nothing."""
    p = pays(spark, base_dir).select("tx_id", "order_id", F.col("seq").alias("pay_seq"),
                                     F.col("ts").alias("pay_ts"))
    r = read_table(spark, base_dir, "receipt_log").select(
        "tx_id", F.col("seq").alias("receipt_seq"), F.col("ts").alias("receipt_ts"), "pay_channel")
    return p.join(r, "tx_id").select("tx_id", "order_id", "pay_seq", "receipt_seq",
                                     "pay_ts", "receipt_ts", "pay_channel")


PAYMENT_RECONCILIATION_SQL = """
SELECT p.tx_id, p.order_id, p.seq AS pay_seq, r.seq AS receipt_seq, p.ts AS pay_ts,
       r.ts AS receipt_ts, r.pay_channel
FROM order_log p JOIN receipt_log r ON r.tx_id = p.tx_id WHERE p.event_type = 'pay'
"""


def _pay_receipt_sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    p = pays(spark, base_dir, need_ts=True).select(
        "tx_id", F.col("seq").alias("pay_seq"), F.col("ts").alias("pay_ts"))
    r = read_table(spark, base_dir, "receipt_log").select(
        "tx_id", F.col("seq").alias("receipt_seq"), F.col("ts").alias("receipt_ts"))
    return p, r


def receipt_window_join(spark: SparkSession, base_dir: str, size_s: int = 5) -> DataFrame:
    """Pays and receipts of one transaction in the same five-second window."""
    p, r = _pay_receipt_sides(spark, base_dir)
    j = joins.window_join(p, r, "tx_id", "pay_ts", "receipt_ts", size_s)
    return j.select("tx_id", "pay_seq", "receipt_seq", event_time("w_start_n").alias("w_start"))


RECEIPT_WINDOW_JOIN_SQL = """
SELECT p.tx_id, p.seq AS pay_seq, r.seq AS receipt_seq, make_timestamp((p.ts - p.ts % 5) * 1000000) AS w_start
FROM order_log p JOIN receipt_log r ON r.tx_id = p.tx_id AND r.ts - r.ts % 5 = p.ts - p.ts % 5
WHERE p.event_type = 'pay' AND p.ts IS NOT NULL
"""


def receipt_interval_join(spark: SparkSession, base_dir: str, bound_s: int = 5) -> DataFrame:
    """Pays and receipts of one transaction at most five seconds apart (bounds inclusive)."""
    p, r = _pay_receipt_sides(spark, base_dir)
    j = joins.interval_join(p, r, "tx_id", "pay_ts", "receipt_ts", -bound_s, bound_s)
    return j.select(F.col("l.tx_id").alias("tx_id"), "pay_seq", "receipt_seq", "pay_ts", "receipt_ts")


RECEIPT_INTERVAL_JOIN_SQL = """
SELECT p.tx_id, p.seq AS pay_seq, r.seq AS receipt_seq, p.ts AS pay_ts, r.ts AS receipt_ts
FROM order_log p JOIN receipt_log r ON r.tx_id = p.tx_id AND r.ts BETWEEN p.ts - 5 AND p.ts + 5
WHERE p.event_type = 'pay' AND p.ts IS NOT NULL
"""


def payment_events_co_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pays and receipts, two record types, mapped to one shape and unioned."""
    p = read_table(spark, base_dir, "order_log").where(F.col("event_type") == "pay").select(
        F.lit("pay").alias("source"), "seq", "tx_id", "ts")
    r = read_table(spark, base_dir, "receipt_log").select(
        F.lit("receipt").alias("source"), "seq", "tx_id", "ts")
    return p.unionByName(r)


PAYMENT_EVENTS_CO_MAP_SQL = """
SELECT 'pay' AS source, seq, tx_id, ts FROM order_log WHERE event_type = 'pay'
UNION ALL SELECT 'receipt', seq, tx_id, ts FROM receipt_log
"""


# ---------------------------------------------------------- order status

def order_status_session(spark: SparkSession, base_dir: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Classify each order's 15-minute activity sessions as paid, late or orphan."""
    ev = order_events(spark, base_dir)
    labelled = windows.sessionize(ev, ["order_id"], "ts", "seq", F.col("ts") + gap_s)
    sess = labelled.groupBy("order_id", "session").agg(
        F.min("ts").alias("_s"), F.max("ts").alias("_last"),
        F.max(F.when(F.col("event_type") == "create", 1).otherwise(0)).alias("_creates"),
        F.max(F.when(F.col("event_type") == "pay", 1).otherwise(0)).alias("_pays"))
    first_create = (ev.where(F.col("event_type") == "create")
                    .groupBy("order_id").agg(F.min("ts").alias("_first_create")))
    out = sess.where(F.col("_pays") == 1).join(first_create, "order_id", "left")
    status = (F.when(F.col("_creates") == 1, F.lit("paid"))
              .when(F.col("_first_create") < F.col("_s"), F.lit("late"))
              .otherwise(F.lit("orphan")))
    return out.select("order_id", event_time("_s").alias("session_start"),
                      event_time(F.col("_last") + gap_s).alias("session_end"), status.alias("status"))


ORDER_STATUS_SESSION_SQL = """
WITH e AS (SELECT * FROM order_log WHERE event_type IN ('create', 'pay') AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY order_id ORDER BY ts, seq) <= 900
                     THEN 0 ELSE 1 END AS st FROM e),
s AS (SELECT *, sum(st) OVER (PARTITION BY order_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g),
a AS (SELECT order_id, sid, min(ts) AS s0, max(ts) AS s1, bool_or(event_type = 'create') AS hc,
             bool_or(event_type = 'pay') AS hp FROM s GROUP BY order_id, sid),
fc AS (SELECT order_id, min(ts) AS c0 FROM e WHERE event_type = 'create' GROUP BY order_id)
SELECT a.order_id, make_timestamp(s0 * 1000000) AS session_start,
       make_timestamp((s1 + 900) * 1000000) AS session_end,
       CASE WHEN hc THEN 'paid' WHEN fc.c0 < s0 THEN 'late' ELSE 'orphan' END AS status
FROM a LEFT JOIN fc ON fc.order_id = a.order_id WHERE hp
"""


# ------------------------------------------------------ timeout patterns

def order_timeout_outputs(ev: DataFrame, timeout_s: int = PAY_TIMEOUT_S) -> tuple[DataFrame, DataFrame]:
    """Timed-out creates and lone pays of each order, as two outputs.

    Per order in ``(ts, seq)`` order, a create immediately followed by a pay
    less than ``timeout_s`` later is a paid pair and silent. Other pays are
    lone. Other creates time out, except one whose next row is a create
    less than ``timeout_s`` later.
    """
    ev = ev.withColumn("_is_pay", F.col("event_type") == "pay")
    nx = prefix.next_row(ev, ["order_id"], ["ts", "seq"], ["ts", "_is_pay"], name="nx")
    nx = prefix.previous_row(nx, ["order_id"], ["ts", "seq"], ["ts", "_is_pay"], name="pv")
    close_next = F.col("nx.ts") - F.col("ts") < timeout_s
    close_prev = F.col("ts") - F.col("pv.ts") < timeout_s
    create_paid = ~F.col("_is_pay") & F.coalesce(F.col("nx._is_pay") & close_next, F.lit(False))
    pay_paired = F.col("_is_pay") & F.coalesce(~F.col("pv._is_pay") & close_prev, F.lit(False))
    create_renewed = ~F.col("_is_pay") & F.coalesce(~F.col("nx._is_pay") & close_next, F.lit(False))
    cols = ["order_id", "seq", "ts"]
    timeouts = nx.where(~F.col("_is_pay") & ~create_paid & ~create_renewed).select(
        *cols, F.lit("timeout").alias("kind"))
    lone = nx.where(F.col("_is_pay") & ~pay_paired).select(*cols, F.lit("lone_pay").alias("kind"))
    return timeouts, lone


def order_timeout_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates not paid within 45 minutes and pays no create immediately precedes."""
    timeouts, lone = order_timeout_outputs(order_events(spark, base_dir))
    return timeouts.unionByName(lone)


TIMEOUT_CTE = """e AS (SELECT *, event_type = 'pay' AS ip FROM order_log
           WHERE event_type IN ('create', 'pay') AND ts IS NOT NULL),
n AS (SELECT *, lead(ip) OVER w AS nip, lead(ts) OVER w AS nts, lag(ip) OVER w AS pip, lag(ts) OVER w AS pts
      FROM e WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)),
k AS (SELECT order_id, seq, ts,
             CASE WHEN NOT ip AND NOT coalesce(nip AND nts - ts < 2700, false)
                       AND NOT coalesce(NOT nip AND nts - ts < 2700, false) THEN 'timeout'
                  WHEN ip AND NOT coalesce(NOT pip AND ts - pts < 2700, false) THEN 'lone_pay' END AS kind
      FROM n)"""

ORDER_TIMEOUT_PATTERN_SQL = f"""
WITH {TIMEOUT_CTE}
SELECT order_id, seq, ts, kind FROM k WHERE kind IS NOT NULL
"""


def order_anomaly_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lone pay is late when its order had a timed-out create at or before it, else orphan.

    Decided by event time only, so the result does not depend on which log
    is read first.
    """
    timeouts, lone = order_timeout_outputs(order_events(spark, base_dir))
    first_timeout = timeouts.groupBy("order_id").agg(F.min("ts").alias("_t0"))
    out = lone.join(first_timeout, "order_id", "left")
    status = F.when(F.col("_t0") <= F.col("ts"), F.lit("late")).otherwise(F.lit("orphan"))
    return out.select("order_id", F.col("seq").alias("pay_seq"), F.col("ts").alias("pay_ts"),
                      status.alias("status"))


ORDER_ANOMALY_CLASSIFY_SQL = f"""
WITH {TIMEOUT_CTE},
t AS (SELECT order_id, min(ts) AS t0 FROM k WHERE kind = 'timeout' GROUP BY order_id)
SELECT k.order_id, k.seq AS pay_seq, k.ts AS pay_ts,
       CASE WHEN t.t0 <= k.ts THEN 'late' ELSE 'orphan' END AS status
FROM k LEFT JOIN t ON t.order_id = k.order_id WHERE k.kind = 'lone_pay'
"""


# ------------------------------------------------------ payment delays

def order_payment_delay_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per UTC day and payment-delay band, a view of how fast orders get paid.

    Per order the first create and the first pay (by event time) are
    compared: ``within_15m`` (at most 15 minutes), ``15m_to_45m``,
    ``after_45m`` (the pay came after the timeout), ``pay_before_create``
    (event times out of order) and ``unpaid``; the day is the create's. An
    order with pays but no create is ``no_create``, dated by its first pay.
    One keyed aggregation per order (combined map-side) and a small count.
    """
    from ..functions.time import utc_date

    ev = order_events(spark, base_dir)
    per_order = ev.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("created"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("paid"))
    delay = F.col("paid") - F.col("created")
    band = (F.when(F.col("created").isNull(), F.lit("no_create"))
            .when(F.col("paid").isNull(), F.lit("unpaid"))
            .when(delay < 0, F.lit("pay_before_create"))
            .when(delay <= 15 * 60, F.lit("within_15m"))
            .when(delay <= PAY_TIMEOUT_S, F.lit("15m_to_45m"))
            .otherwise(F.lit("after_45m")))
    day = utc_date(F.coalesce(F.col("created"), F.col("paid")))
    return (per_order.groupBy(day.alias("day"), band.alias("band"))
            .agg(F.count(F.lit(1)).alias("orders")))


ORDER_PAYMENT_DELAY_BANDS_SQL = """
WITH o AS (SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS created,
                  min(ts) FILTER (WHERE event_type = 'pay') AS paid
           FROM order_log WHERE event_type IN ('create', 'pay') AND ts IS NOT NULL GROUP BY order_id)
SELECT CAST(make_timestamp(coalesce(created, paid) * 1000000) AS DATE) AS day,
       CASE WHEN created IS NULL THEN 'no_create' WHEN paid IS NULL THEN 'unpaid'
            WHEN paid < created THEN 'pay_before_create' WHEN paid - created <= 900 THEN 'within_15m'
            WHEN paid - created <= 2700 THEN '15m_to_45m' ELSE 'after_45m' END AS band,
       count(*) AS orders
FROM o GROUP BY ALL
"""


# ------------------------------------------------------------ money received

def payment_value_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, the amount due, the amount received by its payments, and how they compare.

    A payment or receipt that is sent again counts once: payments by order and
    transaction, receipts by transaction. ``order_amount`` and
    ``receipt_amount`` give the cents per order and per receipt.
    """
    payments = pays(spark, base_dir).select("order_id", "tx_id").distinct()
    values = read_table(spark, base_dir, "receipt_log").select("seq", "tx_id") \
        .join(read_table(spark, base_dir, "receipt_amount").where(F.col("amount").isNotNull()), "seq") \
        .groupBy("tx_id").agg(F.min_by("amount", "seq").alias("value"))
    received = payments.join(values, "tx_id", "left").groupBy("order_id") \
        .agg(F.sum("value").alias("amount_received"), F.lit(True).alias("paid"))
    due = read_table(spark, base_dir, "order_amount").select("order_id", F.col("amount").alias("amount_due"))
    status = F.when(F.col("paid").isNull(), "unpaid") \
        .when(F.col("amount_received").isNull(), "no_receipt") \
        .when(F.col("amount_due").isNull(), "no_amount") \
        .when(F.col("amount_received") < F.col("amount_due"), "under") \
        .when(F.col("amount_received") > F.col("amount_due"), "over").otherwise("settled")
    return due.join(received, "order_id", "full").select(
        "order_id", "amount_due", "amount_received", status.alias("status"))


PAYMENT_VALUE_RECONCILIATION_SQL = """
WITH p AS (SELECT DISTINCT order_id, tx_id FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL),
v AS (SELECT r.tx_id, arg_min(a.amount, r.seq) AS value FROM receipt_log r JOIN receipt_amount a ON a.seq = r.seq
      WHERE a.amount IS NOT NULL GROUP BY r.tx_id),
g AS (SELECT p.order_id, CAST(sum(v.value) AS BIGINT) AS got FROM p LEFT JOIN v ON v.tx_id = p.tx_id GROUP BY p.order_id)
SELECT coalesce(o.order_id, g.order_id) AS order_id, o.amount AS amount_due, g.got AS amount_received,
       CASE WHEN g.order_id IS NULL THEN 'unpaid' WHEN got IS NULL THEN 'no_receipt' WHEN o.amount IS NULL THEN 'no_amount'
            WHEN got < o.amount THEN 'under' WHEN got > o.amount THEN 'over' ELSE 'settled' END AS status
FROM order_amount o FULL JOIN g ON g.order_id = o.order_id
"""
