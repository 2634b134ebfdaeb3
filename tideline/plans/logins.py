"""Login-security jobs and event patterns over the login log.

``fail`` and ``success`` mean ``event_type`` exactly those texts; other
values (``FAIL``, null) match neither but keep their place in the order.
Patterns order a user's rows by ``(ts, seq)``; the arrival-order job orders
them by ``seq``. ``ts`` is epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import floor_to
from ..operators import components, patterns, prefix
from ..sources.tables import read_table

KEY = ["user_id"]
ET_ORDER = ["ts", "seq"]
FIELDS = ["seq", "ts"]


def login_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login attempts with ``is_fail`` / ``is_success`` flags."""
    df = read_table(spark, base_dir, "login_log")
    return (df.withColumn("is_fail", F.coalesce(F.col("event_type") == "fail", F.lit(False)))
            .withColumn("is_success", F.coalesce(F.col("event_type") == "success", F.lit(False))))


ROWS_CTE = """r AS (SELECT *, coalesce(event_type = 'fail', false) AS f,
                   coalesce(event_type = 'success', false) AS s,
                   row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS p FROM login_log),
fl AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS q FROM r WHERE f)"""


# ------------------------------------------------------------ login alerts

def _adjacent_fails(df: DataFrame, order: list[str], max_gap: int, strict: bool) -> DataFrame:
    steps = patterns.strict_sequence(df, KEY, order, ["is_fail", "is_fail"], FIELDS)
    gap = F.col("m")[1]["ts"] - F.col("m")[0]["ts"]
    ok = (F.abs(gap) < max_gap) if strict else (gap <= max_gap)
    return steps.where(ok).select(
        *KEY, F.col("m")[0]["seq"].alias("first_seq"), F.col("m")[1]["seq"].alias("second_seq"),
        F.col("m")[0]["ts"].alias("first_ts"), F.col("m")[1]["ts"].alias("second_ts"))


def login_fail_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two fails adjacent in arrival order and less than two seconds apart."""
    return _adjacent_fails(login_rows(spark, base_dir), ["seq"], 2, strict=True)


LOGIN_FAIL_ARRIVAL_SQL = """
WITH a AS (SELECT *, lag(event_type) OVER w AS pe, lag(seq) OVER w AS pseq, lag(ts) OVER w AS pts
           FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, pseq AS first_seq, seq AS second_seq, pts AS first_ts, ts AS second_ts
FROM a WHERE event_type = 'fail' AND pe = 'fail' AND abs(ts - pts) < 2
"""


def login_fail_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two fails adjacent in event-time order and at most two seconds apart."""
    return _adjacent_fails(login_rows(spark, base_dir), ET_ORDER, 2, strict=False)


LOGIN_FAIL_PATTERN_SQL = """
WITH a AS (SELECT *, lag(event_type) OVER w AS pe, lag(seq) OVER w AS pseq, lag(ts) OVER w AS pts
           FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, pseq AS first_seq, seq AS second_seq, pts AS first_ts, ts AS second_ts
FROM a WHERE event_type = 'fail' AND pe = 'fail' AND ts - pts <= 2
"""


# ---------------------------------------------------------------- patterns

def pattern_single(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failed login as a one-step match."""
    return login_rows(spark, base_dir).where("is_fail").select("user_id", "seq", "ts")


PATTERN_SINGLE_SQL = "SELECT user_id, seq, ts FROM login_log WHERE event_type = 'fail'"


def pattern_and_or(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that are fails (A) or come from 10.0.0.0/8 (B), with both flags and A AND B."""
    df = login_rows(spark, base_dir).withColumn(
        "is_internal", F.coalesce(F.col("ip").startswith("10."), F.lit(False)))
    return df.where(F.col("is_fail") | F.col("is_internal")).select(
        "user_id", "seq", "is_fail", "is_internal",
        (F.col("is_fail") & F.col("is_internal")).alias("both"))


PATTERN_AND_OR_SQL = """
WITH a AS (SELECT user_id, seq, coalesce(event_type = 'fail', false) AS is_fail,
                  coalesce(starts_with(ip, '10.'), false) AS is_internal FROM login_log)
SELECT user_id, seq, is_fail, is_internal, is_fail AND is_internal AS both FROM a
WHERE is_fail OR is_internal
"""


def pattern_times(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Every run of three fails of a user, skipping other rows; runs overlap."""
    runs = patterns.fixed_runs(login_rows(spark, base_dir), KEY, ET_ORDER, "is_fail", n, FIELDS)
    return runs.select("user_id", *[F.col("m")[i]["seq"].alias(f"seq{i + 1}") for i in range(n)])


PATTERN_TIMES_SQL = f"""
WITH {ROWS_CTE}
SELECT a.user_id, a.seq AS seq1, b.seq AS seq2, c.seq AS seq3
FROM fl a JOIN fl b ON b.user_id = a.user_id AND b.q = a.q + 1
          JOIN fl c ON c.user_id = a.user_id AND c.q = a.q + 2
"""


def pattern_one_or_more(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run of one or more fails: every start and every length."""
    runs = patterns.all_runs(login_rows(spark, base_dir), KEY, ET_ORDER, "is_fail", 1, FIELDS)
    return runs.select("user_id", F.col("first.seq").alias("first_seq"),
                       F.col("last.seq").alias("last_seq"), "n")


PATTERN_ONE_OR_MORE_SQL = f"""
WITH {ROWS_CTE}
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, CAST(b.q - a.q + 1 AS INTEGER) AS n
FROM fl a JOIN fl b ON b.user_id = a.user_id AND b.q >= a.q
"""


def pattern_until(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of two or more fails that end before the user's next success."""
    df = prefix.running(login_rows(spark, base_dir), KEY, ET_ORDER,
                        {"_seg": ("count", F.when(F.col("is_success"), F.lit(1)))})
    runs = patterns.all_runs(df, KEY, ET_ORDER, "is_fail", 2, FIELDS, segment="_seg")
    return runs.select("user_id", F.col("first.seq").alias("first_seq"),
                       F.col("last.seq").alias("last_seq"), "n")


PATTERN_UNTIL_SQL = """
WITH r AS (SELECT *, coalesce(event_type = 'fail', false) AS f,
                  sum(CASE WHEN event_type = 'success' THEN 1 ELSE 0 END)
                    OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS g
           FROM login_log),
fl AS (SELECT *, row_number() OVER (PARTITION BY user_id, g ORDER BY ts, seq) AS q FROM r WHERE f)
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, CAST(b.q - a.q + 1 AS INTEGER) AS n
FROM fl a JOIN fl b ON b.user_id = a.user_id AND b.g = a.g AND b.q >= a.q + 1
"""


def pattern_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fail immediately followed by a success."""
    m = patterns.strict_sequence(login_rows(spark, base_dir), KEY, ET_ORDER,
                                 ["is_fail", "is_success"], FIELDS)
    return m.select("user_id", F.col("m")[0]["seq"].alias("fail_seq"),
                    F.col("m")[1]["seq"].alias("success_seq"))


PATTERN_NEXT_SQL = f"""
WITH {ROWS_CTE}
SELECT a.user_id, a.seq AS fail_seq, b.seq AS success_seq
FROM r a JOIN r b ON b.user_id = a.user_id AND b.p = a.p + 1 WHERE a.f AND b.s
"""


def _first_success(df: DataFrame) -> DataFrame:
    return patterns.with_first_later(df, KEY, ET_ORDER, F.col("is_success"), FIELDS, "succ")


FIRST_SUCCESS_CTE = """fs AS (SELECT f.user_id, f.seq AS fail_seq, f.ts AS fail_ts, f.p,
                        arg_min(s.seq, s.p) AS success_seq, arg_min(s.ts, s.p) AS success_ts
                 FROM r f LEFT JOIN r s ON s.user_id = f.user_id AND s.p > f.p AND s.s
                 WHERE f.f GROUP BY f.user_id, f.seq, f.ts, f.p)"""


def pattern_followed_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fail with the user's first later success, whatever lies between."""
    df = _first_success(login_rows(spark, base_dir)).where("is_fail and succ is not null")
    return df.select("user_id", F.col("seq").alias("fail_seq"), F.col("succ.seq").alias("success_seq"))


PATTERN_FOLLOWED_BY_SQL = f"""
WITH {ROWS_CTE}, {FIRST_SUCCESS_CTE}
SELECT user_id, fail_seq, success_seq FROM fs WHERE success_seq IS NOT NULL
"""


def pattern_followed_by_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fail with every later success of the user."""
    pairs = patterns.every_later(login_rows(spark, base_dir), KEY, ET_ORDER, "is_fail",
                                 "is_success", FIELDS)
    return pairs.select("user_id", F.col("a_row.seq").alias("fail_seq"),
                        F.col("b_row.seq").alias("success_seq"))


PATTERN_FOLLOWED_BY_ANY_SQL = f"""
WITH {ROWS_CTE}
SELECT a.user_id, a.seq AS fail_seq, b.seq AS success_seq
FROM r a JOIN r b ON b.user_id = a.user_id AND b.p > a.p WHERE a.f AND b.s
"""


def pattern_not_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fail whose next row exists and is not a fail, with the first later success."""
    df = prefix.next_row(login_rows(spark, base_dir), KEY, ET_ORDER, ["is_fail"], name="nxt")
    df = _first_success(df)
    keep = F.col("is_fail") & F.col("nxt").isNotNull() & ~F.col("nxt.is_fail") & F.col("succ").isNotNull()
    return df.where(keep).select("user_id", F.col("seq").alias("fail_seq"),
                                 F.col("succ.seq").alias("success_seq"))


PATTERN_NOT_NEXT_SQL = f"""
WITH {ROWS_CTE}, {FIRST_SUCCESS_CTE}
SELECT fs.user_id, fs.fail_seq, fs.success_seq
FROM fs JOIN r n ON n.user_id = fs.user_id AND n.p = fs.p + 1
WHERE NOT n.f AND fs.success_seq IS NOT NULL
"""


def pattern_not_followed_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fail followed by a success with no other fail in between."""
    df = patterns.with_first_later(login_rows(spark, base_dir), KEY, ET_ORDER,
                                   F.col("is_fail") | F.col("is_success"),
                                   [*FIELDS, "is_success"], "nxt")
    return df.where(F.col("is_fail") & F.coalesce(F.col("nxt.is_success"), F.lit(False))).select(
        "user_id", F.col("seq").alias("fail_seq"), F.col("nxt.seq").alias("success_seq"))


PATTERN_NOT_FOLLOWED_BY_SQL = f"""
WITH {ROWS_CTE}, {FIRST_SUCCESS_CTE}
SELECT fs.user_id, fs.fail_seq, fs.success_seq FROM fs
WHERE fs.success_seq IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM r x JOIN r s ON s.user_id = x.user_id AND s.seq = fs.success_seq
  WHERE x.user_id = fs.user_id AND x.f AND x.p > fs.p AND x.p < s.p)
"""


def pattern_consecutive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two fails strictly adjacent in event-time order."""
    m = patterns.strict_sequence(login_rows(spark, base_dir), KEY, ET_ORDER,
                                 ["is_fail", "is_fail"], FIELDS)
    return m.select("user_id", F.col("m")[0]["seq"].alias("seq1"), F.col("m")[1]["seq"].alias("seq2"))


PATTERN_CONSECUTIVE_SQL = f"""
WITH {ROWS_CTE}
SELECT a.user_id, a.seq AS seq1, b.seq AS seq2
FROM r a JOIN r b ON b.user_id = a.user_id AND b.p = a.p + 1 WHERE a.f AND b.f
"""


def pattern_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ordered pair of a user's fails, adjacent or not."""
    runs = patterns.all_runs(login_rows(spark, base_dir), KEY, ET_ORDER, "is_fail", 2, FIELDS)
    return runs.select("user_id", F.col("first.seq").alias("seq1"), F.col("last.seq").alias("seq2"))


PATTERN_COMBINATIONS_SQL = f"""
WITH {ROWS_CTE}
SELECT a.user_id, a.seq AS seq1, b.seq AS seq2
FROM fl a JOIN fl b ON b.user_id = a.user_id AND b.q > a.q
"""


def pattern_optional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each success alone, and with the fail directly before it when there is one."""
    df = login_rows(spark, base_dir)
    alone = df.where("is_success").select("user_id", F.lit(None).cast("long").alias("fail_seq"),
                                          F.col("seq").alias("success_seq"))
    pairs = patterns.strict_sequence(df, KEY, ET_ORDER, ["is_fail", "is_success"], FIELDS).select(
        "user_id", F.col("m")[0]["seq"].alias("fail_seq"), F.col("m")[1]["seq"].alias("success_seq"))
    return alone.unionByName(pairs)


PATTERN_OPTIONAL_SQL = f"""
WITH {ROWS_CTE}
SELECT user_id, CAST(NULL AS BIGINT) AS fail_seq, seq AS success_seq FROM r WHERE s
UNION ALL
SELECT a.user_id, a.seq, b.seq FROM r a JOIN r b ON b.user_id = a.user_id AND b.p = a.p + 1
WHERE a.f AND b.s
"""


def pattern_greedy(spark: SparkSession, base_dir: str, lo: int = 2, hi: int = 3) -> DataFrame:
    """A loop of two or three fails, then a success as the very next row.

    Between the fails of a loop, rows of other kinds are skipped; after its last fail they
    are not. The loop takes every fail it meets, so from one start there is at most one
    match per length: those whose last fail is directly followed by a success.
    """
    df = prefix.next_row(login_rows(spark, base_dir), KEY, ET_ORDER, ["seq", "is_success"], name="after")
    found = None
    for n in range(lo, hi + 1):
        runs = patterns.fixed_runs(df, KEY, ET_ORDER, "is_fail", n, ["seq", "after"])
        last = F.col("m")[n - 1]
        runs = runs.where(last["after"]["is_success"]).select(
            "user_id", F.col("m")[0]["seq"].alias("first_seq"), last["seq"].alias("last_fail_seq"),
            last["after"]["seq"].alias("success_seq"), F.lit(n).alias("n_fails"))
        found = runs if found is None else found.unionByName(runs)
    return found


PATTERN_GREEDY_SQL = f"""
WITH {ROWS_CTE}
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_fail_seq, s.seq AS success_seq, CAST(b.q - a.q + 1 AS INTEGER) AS n_fails
FROM fl a JOIN fl b ON b.user_id = a.user_id AND b.q - a.q BETWEEN 1 AND 2
          JOIN r s ON s.user_id = b.user_id AND s.p = b.p + 1 AND s.s
"""


def pattern_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two back-to-back repetitions of (fail, then immediately success)."""
    m = patterns.strict_sequence(login_rows(spark, base_dir), KEY, ET_ORDER,
                                 ["is_fail", "is_success", "is_fail", "is_success"], FIELDS)
    return m.select("user_id", *[F.col("m")[i]["seq"].alias(f"seq{i + 1}") for i in range(4)])


PATTERN_GROUP_SQL = f"""
WITH {ROWS_CTE}
SELECT a.user_id, a.seq AS seq1, b.seq AS seq2, c.seq AS seq3, d.seq AS seq4
FROM r a JOIN r b ON b.user_id = a.user_id AND b.p = a.p + 1
         JOIN r c ON c.user_id = a.user_id AND c.p = a.p + 2
         JOIN r d ON d.user_id = a.user_id AND d.p = a.p + 3
WHERE a.f AND b.s AND c.f AND d.s
"""


def pattern_within(spark: SparkSession, base_dir: str, within_s: int = 5) -> DataFrame:
    """A fail with the first later success when it comes less than five seconds later."""
    df = _first_success(login_rows(spark, base_dir))
    ok = F.col("is_fail") & (F.col("succ.ts") - F.col("ts") < within_s)
    return df.where(ok).select("user_id", F.col("seq").alias("fail_seq"),
                               F.col("succ.seq").alias("success_seq"))


PATTERN_WITHIN_SQL = f"""
WITH {ROWS_CTE}, {FIRST_SUCCESS_CTE}
SELECT user_id, fail_seq, success_seq FROM fs WHERE success_ts - fail_ts < 5
"""


def pattern_timeout_outputs(spark: SparkSession, base_dir: str,
                            within_s: int = 60) -> tuple[DataFrame, DataFrame]:
    """Matches (a success within 60 s) and timed-out fails, as two outputs."""
    df = _first_success(login_rows(spark, base_dir)).where("is_fail")
    matched = F.coalesce(F.col("succ.ts") - F.col("ts") < within_s, F.lit(False))
    matches = df.where(matched).select("user_id", F.col("seq").alias("fail_seq"),
                                       F.col("succ.seq").alias("success_seq"),
                                       F.lit("match").alias("status"))
    timeouts = df.where(~matched).select("user_id", F.col("seq").alias("fail_seq"),
                                         F.lit(None).cast("long").alias("success_seq"),
                                         F.lit("timeout").alias("status"))
    return matches, timeouts


def pattern_timeouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fail as 'match' (a success within 60 s) or 'timeout'."""
    matches, timeouts = pattern_timeout_outputs(spark, base_dir)
    return matches.unionByName(timeouts)


PATTERN_TIMEOUTS_SQL = f"""
WITH {ROWS_CTE}, {FIRST_SUCCESS_CTE}
SELECT user_id, fail_seq, CASE WHEN success_ts - fail_ts < 60 THEN success_seq END AS success_seq,
       CASE WHEN success_ts - fail_ts < 60 THEN 'match' ELSE 'timeout' END AS status FROM fs
"""


def pattern_flat_select(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Each three-fail match as three rows, one per event."""
    runs = patterns.fixed_runs(login_rows(spark, base_dir), KEY, ET_ORDER, "is_fail", n, FIELDS)
    return runs.select("user_id", F.col("m")[0]["seq"].alias("match_seq"),
                       F.posexplode("m").alias("p", "e")).select(
        "user_id", "match_seq", (F.col("p") + 1).cast("int").alias("pos"),
        F.col("e.seq").alias("seq"), F.col("e.ts").alias("ts"))


PATTERN_FLAT_SELECT_SQL = f"""
WITH {ROWS_CTE},
m AS (SELECT a.user_id, a.seq AS match_seq, a.q FROM fl a
      JOIN fl c ON c.user_id = a.user_id AND c.q = a.q + 2)
SELECT m.user_id, m.match_seq, CAST(k + 1 AS INTEGER) AS pos, e.seq, e.ts
FROM m, range(3) AS t(k) JOIN fl e ON e.user_id = m.user_id AND e.q = m.q + k
"""


def pattern_skip_past_last(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Runs of three fails that never share an event."""
    runs = patterns.disjoint_runs(login_rows(spark, base_dir), KEY, ET_ORDER, "is_fail", n, FIELDS)
    return runs.select("user_id", *[F.col("m")[i]["seq"].alias(f"seq{i + 1}") for i in range(n)])


PATTERN_SKIP_PAST_LAST_SQL = f"""
WITH {ROWS_CTE}
SELECT a.user_id, a.seq AS seq1, b.seq AS seq2, c.seq AS seq3
FROM fl a JOIN fl b ON b.user_id = a.user_id AND b.q = a.q + 1
          JOIN fl c ON c.user_id = a.user_id AND c.q = a.q + 2
WHERE (a.q - 1) % 3 = 0
"""


# ------------------------------------------------------------ fail bursts

def login_fail_burst_sessions(spark: SparkSession, base_dir: str, gap: int = 10) -> DataFrame:
    """Bursts of failed logins per user and the success that ends each, if any.

    A burst is a session of a user's ``fail`` rows in event time: a fail at
    most ``gap`` seconds after the previous one continues it. Bursts of at
    least two fails are reported with their first and last fail, the count,
    and the user's next ``success`` after the last fail (by ``(ts, seq)``)
    when it comes within ``gap`` seconds; else the success columns are null.
    Rows without ``ts`` cannot be placed in time and are left out.

    Both steps are range-split scans (next success, running session number),
    so a user with a very long burst is not gathered into one task, and the
    per-burst aggregates combine before the shuffle.
    """
    from ..operators import windows

    rows = login_rows(spark, base_dir).where(F.col("ts").isNotNull())
    marked = prefix.next_row(rows.where(F.col("is_fail") | F.col("is_success")), KEY, ET_ORDER,
                             FIELDS, name="next_ok", where=F.col("is_success"))
    fails = marked.where("is_fail")
    bursts = windows.sessionize(fails, KEY, "ts", "seq", F.col("ts") + F.lit(gap), name="burst")
    agg = bursts.groupBy(*KEY, "burst").agg(
        F.min(F.struct("ts", "seq")).alias("first"),
        F.max(F.struct("ts", "seq", "next_ok")).alias("last"),
        F.count(F.lit(1)).alias("n_fails"))
    ok = F.col("last.next_ok")
    ends = ok.isNotNull() & (ok["ts"] <= F.col("last.ts") + F.lit(gap))
    return agg.where(F.col("n_fails") >= 2).select(
        *KEY,
        F.col("first.seq").alias("first_seq"), F.col("first.ts").alias("first_ts"),
        F.col("last.seq").alias("last_seq"), F.col("last.ts").alias("last_ts"),
        F.col("n_fails"),
        F.when(ends, ok["seq"]).alias("success_seq"), F.when(ends, ok["ts"]).alias("success_ts"))


LOGIN_FAIL_BURST_SESSIONS_SQL = """
WITH f AS (SELECT user_id, seq, ts,
                  lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS pts
           FROM login_log WHERE event_type = 'fail' AND ts IS NOT NULL),
b AS (SELECT *, sum(CASE WHEN pts IS NULL OR ts > pts + 10 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY ts, seq) AS burst FROM f),
g AS (SELECT user_id, burst, arg_min(seq, (ts, seq)) AS first_seq, min(ts) AS first_ts,
             arg_max(seq, (ts, seq)) AS last_seq, max(ts) AS last_ts, count(*) AS n_fails
      FROM b GROUP BY user_id, burst HAVING count(*) >= 2),
s AS (SELECT g.user_id, g.burst, arg_min(x.seq, (x.ts, x.seq)) AS success_seq,
             min(x.ts) AS success_ts
      FROM g JOIN login_log x ON x.user_id = g.user_id AND x.event_type = 'success'
           AND x.ts IS NOT NULL AND (x.ts > g.last_ts OR (x.ts = g.last_ts AND x.seq > g.last_seq))
      GROUP BY g.user_id, g.burst)
SELECT g.user_id, first_seq, first_ts, last_seq, last_ts, n_fails,
       CASE WHEN success_ts <= last_ts + 10 THEN success_seq END AS success_seq,
       CASE WHEN success_ts <= last_ts + 10 THEN success_ts END AS success_ts
FROM g LEFT JOIN s ON s.user_id = g.user_id AND s.burst = g.burst
"""


# ----------------------------------------------------------- linked accounts

def linked_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of users connected, over any number of steps, by an address used in the same hour.

    Every user of an address and hour is linked to the least one there, which
    connects the same users as all their pairs would.
    """
    rows = read_table(spark, base_dir, "login_log")
    users = rows.select("user_id").distinct()
    seen = rows.where(F.col("ip").isNotNull() & F.col("ts").isNotNull()) \
        .select("user_id", "ip", floor_to("ts", 3600).alias("hour")).distinct()
    least = seen.groupBy("ip", "hour").agg(F.min("user_id").alias("least_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    roots = components.connected_components(seen.join(least, ["ip", "hour"]), "user_id", "least_id")
    grouped = users.join(roots.withColumnRenamed("node", "user_id"), "user_id", "left") \
        .select("user_id", F.coalesce("root", "user_id").alias("group_id"))
    return grouped.join(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id") \
        .select("user_id", "group_id", "group_size")
