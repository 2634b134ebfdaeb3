"""Structured Streaming forms of the jobs.

Every query keeps its progress and state in a checkpoint folder, so a stop
and restart continues where it left off. Keyed results are merged into
keyed tables (:mod:`tideline.sinks.keyed_table`) in ``foreachBatch`` with
the micro-batch id as the table version: a batch that runs again after a
failure rewrites the same version, so results are exactly once.

Late rows: jobs whose results are updated in place count every row however
late it arrives, and keep their state for good. Their ``late`` argument bounds
the state instead, at the price of rows that come later than that. Jobs that
write a window once, when it is complete, need such a bound; theirs defaults to
30 hours.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import MILLI, SECOND, event_time
from ..operators import ranking
from ..plans.words import words_of
from ..sinks import keyed_table
from .runner import ensure_rocksdb_state, run_available

LATE_ALLOWANCE = "30 hours"


def _one_per_seq(rows: DataFrame, late: str | None) -> DataFrame:
    """Drop copies of a delivery, among all rows or, with ``late``, among those within the watermark of ``et``."""
    if late is None:
        return rows.dropDuplicates(["seq"])
    return rows.withWatermark("et", late).dropDuplicatesWithinWatermark(["seq"])


def _upsert_each_batch(root: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_table.upsert(batch.sparkSession, root, batch, keys, version=batch_id)
    return write


# ---------------------------------------------------------------- hot items

def hot_item_counts_stream(behavior: DataFrame, table_root: str, checkpoint: str,
                           size: str = "2 hours", slide: str = "1 hour",
                           late: str | None = None) -> StreamingQuery:
    """Keep page-view counts per (window, item) in a keyed table, updated per micro-batch.

    Copies of a delivery are dropped; the windowed count runs in ``update`` mode, so every changed count is merged as soon
    as its batch completes.
    """
    pv = _one_per_seq(behavior.where((F.col("behavior") == "pv") & F.col("ts").isNotNull())
                      .select("seq", "item_id", event_time("ts", SECOND).alias("et")), late)
    counts = (pv.groupBy(F.window("et", size, slide).alias("w"), "item_id")
              .agg(F.count(F.lit(1)).alias("item_count"))
              .select(F.col("w.end").alias("w_end"), "item_id", "item_count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        _upsert_each_batch(table_root, ["w_end", "item_id"]))
    return run_available(writer, checkpoint)


def hot_items_from_counts(spark: SparkSession, table_root: str, k: int = 3) -> DataFrame:
    """Top ``k`` items per window from the keyed count table."""
    counts = keyed_table.current(spark, table_root)
    top = ranking.top_n(counts, ["w_end"], [F.col("item_count").desc(), F.col("item_id")], k)
    return top.select("w_end", "item_id", "item_count", "rk")


# -------------------------------------------------------- visits and levels

def visit_totals_stream(behavior: DataFrame, table_root: str, checkpoint: str) -> StreamingQuery:
    """Keep the number of page views (``pv``) and of distinct visitors (``uv``) in a keyed table: name, n."""
    pv = behavior.where(F.col("behavior") == "pv")
    seen = pv.select(F.explode(F.array(
        F.struct(F.lit("pv").alias("name"), F.col("seq").alias("id")),
        F.struct(F.lit("uv").alias("name"), F.col("user_id").alias("id")))).alias("v")).select("v.*")
    totals = seen.where("id is not null").dropDuplicates(["name", "id"]).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return run_available(totals.writeStream.outputMode("update").foreachBatch(_upsert_each_batch(table_root, ["name"])),
                         checkpoint)


def hourly_page_views_stream(behavior: DataFrame, table_root: str, checkpoint: str) -> StreamingQuery:
    """Keep page views per UTC hour in a keyed table: w_start, w_end, pv_count."""
    pv = behavior.where((F.col("behavior") == "pv") & F.col("ts").isNotNull()).withColumn("et", event_time("ts", SECOND))
    counts = _one_per_seq(pv, None).groupBy(F.window("et", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("pv_count")) \
        .select(F.col("w.start").alias("w_start"), F.col("w.end").alias("w_end"), "pv_count")
    return run_available(counts.writeStream.outputMode("update").foreachBatch(_upsert_each_batch(table_root, ["w_start"])),
                         checkpoint)


def hourly_levels_stream(readings: DataFrame, table_root: str, checkpoint: str) -> StreamingQuery:
    """Keep each sensor's hourly number of readings and sum of levels in a keyed table."""
    rows = _one_per_seq(readings.withColumn("et", event_time("ts", MILLI)), None)
    totals = rows.groupBy("id", F.window("et", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("vc").alias("vc_sum")) \
        .select("id", F.col("w.start").alias("w_start"), F.col("w.end").alias("w_end"), "n", "vc_sum")
    return run_available(totals.writeStream.outputMode("update").foreachBatch(_upsert_each_batch(table_root, ["id", "w_start"])),
                         checkpoint)


# ------------------------------------------------------------- word counts

def word_count_stream(lines: DataFrame, table_root: str, checkpoint: str,
                      line_col: str = "line") -> StreamingQuery:
    """Running count per word, kept up to date in a keyed table."""
    counts = (lines.select(F.explode(words_of(line_col)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))
    writer = counts.writeStream.outputMode("update").foreachBatch(_upsert_each_batch(table_root, ["word"]))
    return run_available(writer, checkpoint)


class RunningWordCount:
    """Per word: a count in value state; emits ``word_<count>`` for each occurrence in line order."""

    @staticmethod
    def processor():
        from pyspark.sql.streaming.stateful_processor import StatefulProcessor

        class _Counter(StatefulProcessor):
            def init(self, handle) -> None:
                self.count = handle.getValueState("count", T.StructType([T.StructField("n", T.LongType())]))

            def handleInputRows(self, key, rows, timerValues):
                seen = self.count.get()[0] if self.count.exists() else 0
                pdf = pd.concat(list(rows), ignore_index=True).sort_values(["line_id", "pos"])
                counts = seen + pd.Series(range(1, len(pdf) + 1), dtype="int64")
                self.count.update((int(seen + len(pdf)),))
                yield pd.DataFrame({"key": [key[0]] * len(pdf),
                                    "value": [f"{key[0]}_{n}" for n in counts],
                                    "line_id": pdf["line_id"].to_numpy(),
                                    "pos": pdf["pos"].to_numpy()})

            def close(self) -> None:
                pass

        return _Counter()


RECORD_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
                              T.StructField("line_id", T.LongType()), T.StructField("pos", T.IntegerType())])


def word_count_records_stream(lines: DataFrame, sink_path: str, checkpoint: str) -> StreamingQuery:
    """Publish ``(word, word_<running count>)`` records for each word of each line.

    Counts live in ``transformWithStateInPandas`` value state and the
    records go to the file sink, whose commit log makes them exactly once
    for readers of committed data, also across a stop and restart. Lines
    must arrive in line order (one source file or topic partition at a time).
    """
    ensure_rocksdb_state(lines.sparkSession)
    occ = lines.select("line_id", F.posexplode(words_of("line")).alias("_p", "word")).select(
        "line_id", (F.col("_p") + 1).cast("int").alias("pos"), "word")
    records = occ.groupBy("word").transformWithStateInPandas(
        statefulProcessor=RunningWordCount.processor(), outputStructType=RECORD_SCHEMA,
        outputMode="Append", timeMode="None")
    writer = records.writeStream.format("parquet").outputMode("append").option("path", sink_path)
    return run_available(writer, checkpoint)


def word_count_records_batches(lines: DataFrame, sink_path: str, state_root: str,
                               checkpoint: str) -> StreamingQuery:
    """The same records as :func:`word_count_records_stream`, with JVM-side state.

    Each micro-batch numbers its word occurrences in line order (a
    skew-safe running count per word), adds the counts reached before the
    batch (a keyed table versioned by batch id), writes its records to its
    own folder and then the new counts as the next version. A batch that
    runs again after a failure starts from the same earlier version and
    overwrites its own folder with the same records, so every
    ``(word, count)`` is published exactly once.
    """
    from ..operators import prefix

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        occ = batch.select("line_id", F.posexplode(words_of("line")).alias("_p", "word")).select(
            "line_id", (F.col("_p") + 1).cast("int").alias("pos"), "word")
        numbered = prefix.running(occ, ["word"], ["line_id", "pos"], {"_k": ("count", F.lit(1))})
        seen = keyed_table.before(spark, state_root, batch_id)
        if seen is not None:
            numbered = numbered.join(seen.withColumnRenamed("n", "_seen"), "word", "left")
        else:
            numbered = numbered.withColumn("_seen", F.lit(None).cast("long"))
        counted = numbered.withColumn("_n", F.coalesce("_seen", F.lit(0)) + F.col("_k"))
        records = counted.select(F.col("word").alias("key"),
                                 F.concat_ws("_", "word", F.col("_n").cast("string")).alias("value"),
                                 "line_id", "pos")
        records.write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id}")
        totals = counted.groupBy("word").agg(F.max("_n").alias("n"))
        keyed_table.upsert(spark, state_root, totals, ["word"], version=batch_id)

    return run_available(lines.writeStream.foreachBatch(per_batch), checkpoint)


def word_counts_from_records(spark: SparkSession, sink_path: str) -> DataFrame:
    """Read the published records back (committed files only) and keep each word's largest count."""
    recs = spark.read.parquet(sink_path)
    n = F.element_at(F.split("value", "_"), -1).cast("long")
    return recs.groupBy(F.col("key").alias("word")).agg(F.max(n).alias("cnt"))


# ------------------------------------------------------ per-user history

def accumulated_behaviors_stream(marketing: DataFrame, table_root: str, checkpoint: str) -> StreamingQuery:
    """Per user, all behaviours so far; the list is aggregation state in the checkpoint."""
    hist = marketing.groupBy("user_id").agg(
        F.collect_list(F.struct("seq", "behavior")).alias("_h"))
    shaped = hist.select("user_id", F.transform(F.filter(F.sort_array("_h"), lambda r: r["behavior"].isNotNull()),
                                                lambda r: r["behavior"]).alias("behaviors"))
    shaped = shaped.withColumn("n", F.size("behaviors").cast("int"))
    writer = shaped.writeStream.outputMode("update").foreachBatch(_upsert_each_batch(table_root, ["user_id"]))
    return run_available(writer, checkpoint)


# ---------------------------------------------------------------- fan-out

def sensor_fan_out_streams(readings: DataFrame, detail_path: str, totals_root: str,
                           checkpoint_root: str, late: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """One read of the sensor stream feeding a detail sink and a per-sensor totals sink.

    The two sinks are two queries with their own checkpoints, so each
    restarts on its own. Totals drop copies of a delivery before summing.
    """
    detail = readings.select("id", "ts", "vc").writeStream.format("parquet").option("path", detail_path)
    q1 = run_available(detail, f"{checkpoint_root}/detail")
    totals = (_one_per_seq(readings.withColumn("et", event_time("ts", MILLI)), late)
              .groupBy("id").agg(F.sum("vc").alias("vc_sum")))
    q2 = run_available(totals.writeStream.outputMode("update")
                       .foreachBatch(_upsert_each_batch(totals_root, ["id"])), f"{checkpoint_root}/totals")
    return q1, q2


# ------------------------------------------------------------------ joins

def receipt_interval_join_stream(pays: DataFrame, receipts: DataFrame, sink_path: str, checkpoint: str,
                                 bound_s: int = 5, late: str | None = None) -> StreamingQuery:
    """Stream-stream interval join of pays and receipts; with ``late``, watermarks bound the join state."""
    p = (pays.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & F.col("ts").isNotNull())
         .select(F.col("tx_id").alias("p_tx"), F.col("seq").alias("pay_seq"), F.col("ts").alias("pay_ts"),
                 event_time("ts").alias("p_et")))
    r = (receipts.select(F.col("tx_id").alias("r_tx"), F.col("seq").alias("receipt_seq"),
                         F.col("ts").alias("receipt_ts"), event_time("ts").alias("r_et")))
    if late is not None:
        p, r = p.withWatermark("p_et", late), r.withWatermark("r_et", late)
    cond = ((F.col("p_tx") == F.col("r_tx"))
            & (F.col("r_et") >= F.col("p_et") - F.expr(f"INTERVAL {bound_s} SECONDS"))
            & (F.col("r_et") <= F.col("p_et") + F.expr(f"INTERVAL {bound_s} SECONDS")))
    joined = p.join(r, cond, "inner").select(F.col("p_tx").alias("tx_id"), "pay_seq", "receipt_seq",
                                             "pay_ts", "receipt_ts")
    return run_available(joined.writeStream.format("parquet").option("path", sink_path), checkpoint)


def payment_match_stream(pays: DataFrame, receipts: DataFrame, sink_path: str, checkpoint: str) -> StreamingQuery:
    """Match every pay with every receipt of its ``tx_id``; either side waits without limit for the other."""
    p = pays.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull()).select(
        F.col("tx_id").alias("p_tx"), "order_id", F.col("seq").alias("pay_seq"), F.col("ts").alias("pay_ts"))
    r = receipts.select("tx_id", F.col("seq").alias("receipt_seq"), F.col("ts").alias("receipt_ts"), "pay_channel")
    matched = p.join(r, F.col("p_tx") == F.col("tx_id")).select(
        "tx_id", "order_id", "pay_seq", "receipt_seq", "pay_ts", "receipt_ts", "pay_channel")
    return run_available(matched.writeStream.format("parquet").option("path", sink_path), checkpoint)


# ------------------------------------------------------- click blacklist

BLACKLIST_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("ad_id", T.LongType()),
    T.StructField("click_day", T.DateType()), T.StructField("click_count", T.LongType()),
    T.StructField("blacklisted", T.BooleanType()), T.StructField("seq", T.LongType()),
    T.StructField("ts", T.LongType())])


def _blacklist_processor(limit: int, late_ms: int):
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor

    class _Blacklist(StatefulProcessor):
        def init(self, handle) -> None:
            self.handle = handle
            self.count = handle.getValueState("count", T.StructType([T.StructField("n", T.LongType())]))

        def handleInputRows(self, key, rows, timerValues):
            seen = self.count.get()[0] if self.count.exists() else 0
            if not self.count.exists():
                # Forget the group once its day is past the lateness allowance.
                day_end = (key[2] - pd.Timestamp(0).date()).days * 86_400_000 + 86_400_000
                self.handle.registerTimer(day_end + late_ms)
            pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq")
            take = pdf.iloc[: max(0, limit - seen)]
            self.count.update((int(seen + len(pdf)),))
            if take.empty:
                return
            counts = pd.Series(range(seen + 1, seen + len(take) + 1), dtype="int64")
            yield pd.DataFrame({"user_id": [key[0]] * len(take), "ad_id": [key[1]] * len(take),
                                "click_day": [key[2]] * len(take), "click_count": counts,
                                "blacklisted": counts == limit,
                                "seq": take["seq"].to_numpy(), "ts": take["ts"].to_numpy()})

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            self.count.clear()
            return iter([])

        def close(self) -> None:
            pass

    return _Blacklist()


def ad_click_blacklist_stream(clicks: DataFrame, sink_path: str, checkpoint: str, limit: int = 100,
                              late: str = LATE_ALLOWANCE, late_ms: int = 30 * 3_600_000) -> StreamingQuery:
    """Per user, ad and UTC day: click counts 1 to ``limit - 1``, an alert at ``limit``, then silence.

    The count of each (user, ad, day) lives in value state; clicks of a
    micro-batch are numbered in arrival (``seq``) order after those already
    counted, so clicks must arrive in ``seq`` order across batches. A group
    past ``limit`` emits nothing more. Its state is cleared by an event-time
    timer once the watermark (``late`` behind the newest click) passes the
    end of its day plus ``late_ms``. Clicks without ``ts`` have no day and
    are left out.
    """
    ensure_rocksdb_state(clicks.sparkSession)
    rows = (clicks.where(F.col("ts").isNotNull())
            .select("user_id", "ad_id", F.date_from_unix_date(F.floor(F.col("ts") / 86_400).cast("int"))
                    .alias("click_day"), "seq", "ts", event_time("ts", SECOND).alias("et"))
            .withWatermark("et", late))
    out = rows.groupBy("user_id", "ad_id", "click_day").transformWithStateInPandas(
        statefulProcessor=_blacklist_processor(limit, late_ms), outputStructType=BLACKLIST_SCHEMA,
        outputMode="Append", timeMode="EventTime")
    writer = out.writeStream.format("parquet").outputMode("append").option("path", sink_path)
    return run_available(writer, checkpoint)


# ------------------------------------------------------------ fail bursts

def fail_bursts_stream(logins: DataFrame, sink_path: str, checkpoint: str, gap_s: int = 10,
                       late: str = LATE_ALLOWANCE) -> StreamingQuery:
    """Bursts of two or more failed logins per user, as session windows on the stream.

    A fail at most ``gap_s`` seconds after the previous one continues the
    burst; ``ts`` is whole seconds, so a window gap of ``gap_s`` seconds
    plus one millisecond makes a fail exactly ``gap_s`` later join. A burst
    is written once the watermark (``late`` behind the newest fail) passes
    its end. The success that ends a burst comes from the batch job
    ``plans.logins.login_fail_burst_sessions``.
    """
    fails = (logins.where((F.col("event_type") == "fail") & F.col("ts").isNotNull())
             .withColumn("et", event_time("ts", SECOND)).withWatermark("et", late))
    bursts = fails.groupBy("user_id", F.session_window("et", f"{gap_s * 1000 + 1} milliseconds")).agg(
        F.min(F.struct("ts", "seq")).alias("first"), F.max(F.struct("ts", "seq")).alias("last"),
        F.count(F.lit(1)).alias("n_fails"))
    out = bursts.where(F.col("n_fails") >= 2).select(
        "user_id", F.col("first.seq").alias("first_seq"), F.col("first.ts").alias("first_ts"),
        F.col("last.seq").alias("last_seq"), F.col("last.ts").alias("last_ts"), "n_fails")
    writer = out.writeStream.format("parquet").outputMode("append").option("path", sink_path)
    return run_available(writer, checkpoint)


# ---------------------------------------------------------- net installs

def channel_installs_stream(marketing: DataFrame, sink_path: str, checkpoint: str,
                            late: str = LATE_ALLOWANCE) -> StreamingQuery:
    """Installs, uninstalls and net installs per channel and UTC hour, on the stream.

    A tumbling event-time window per channel (``ts`` in milliseconds); each
    hour is written once the watermark passes its end, so rows up to
    ``late`` behind the newest one still count.
    """
    rows = (marketing.where(F.col("behavior").isin("install", "uninstall") & F.col("ts").isNotNull())
            .withColumn("et", event_time("ts", MILLI)).withWatermark("et", late))
    agg = rows.groupBy("channel", F.window("et", "1 hour").alias("w")).agg(
        F.count(F.when(F.col("behavior") == "install", 1)).alias("installs"),
        F.count(F.when(F.col("behavior") == "uninstall", 1)).alias("uninstalls"))
    out = agg.select("channel", F.col("w.start").alias("w_start"), F.col("w.end").alias("w_end"),
                     "installs", "uninstalls", (F.col("installs") - F.col("uninstalls")).alias("net_installs"))
    writer = out.writeStream.format("parquet").outputMode("append").option("path", sink_path)
    return run_available(writer, checkpoint)


# ------------------------------------------------------- regional top ads

def province_ad_counts_stream(clicks: DataFrame, table_root: str, checkpoint: str,
                              late: str | None = None) -> StreamingQuery:
    """Keep click counts per (province, hour, ad) in a keyed table, updated per micro-batch.

    Provinces are compared trimmed and lower-cased. The hourly count runs in
    ``update`` mode, so each changed count is merged when its batch
    completes; :func:`province_top_ads_from_counts` ranks the table.
    """
    rows = (clicks.where(F.col("ts").isNotNull())
            .select(F.lower(F.trim("province")).alias("province"), "ad_id",
                    event_time("ts", SECOND).alias("et")))
    if late is not None:
        rows = rows.withWatermark("et", late)
    counts = (rows.groupBy("province", F.window("et", "1 hour").alias("w"), "ad_id")
              .agg(F.count(F.lit(1)).alias("clicks"))
              .select("province", F.col("w.start").alias("w_start"), F.col("w.end").alias("w_end"),
                      "ad_id", "clicks"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        _upsert_each_batch(table_root, ["province", "w_start", "ad_id"]))
    return run_available(writer, checkpoint)


def province_top_ads_from_counts(spark: SparkSession, table_root: str, k: int = 3) -> DataFrame:
    """Top ``k`` ads per province and hour from the keyed count table (ties to the lower ad id)."""
    counts = keyed_table.current(spark, table_root)
    top = ranking.top_n(counts, ["province", "w_start"], [F.col("clicks").desc(), F.col("ad_id")], k)
    return top.select("province", "w_start", "w_end", "ad_id", "clicks", "rk")
