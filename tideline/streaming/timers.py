"""Keyed timers on streams with ``transformWithStateInPandas``.

- Event-time timers: a row meeting the condition registers a timer at its
  time plus a delay; the timer fires once the watermark passes it, and
  timers for the same key and instant are one timer.
- Processing-time timers: the same, on the wall clock of the micro-batch.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import MILLI, event_time
from .runner import ensure_rocksdb_state, run_available

ALERT_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("fire_ts", T.LongType())])


def _timer_processor(level: int, delay_ms: int, event_time_mode: bool):
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor

    class _Timers(StatefulProcessor):
        def init(self, handle) -> None:
            self.handle = handle

        def handleInputRows(self, key, rows, timerValues):
            for pdf in rows:
                hits = pdf[pdf["vc"].fillna(level) > level]
                if event_time_mode:
                    for t in set(int(x) + delay_ms for x in hits["ts"]):
                        self.handle.registerTimer(t)
                elif len(hits):
                    self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + delay_ms)
            return iter([])

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            yield pd.DataFrame({"id": [key[0]], "fire_ts": [expiredTimerInfo.getExpiryTimeInMs()]})

        def close(self) -> None:
            pass

    return _Timers()


def level_timer_alerts(readings: DataFrame, sink_path: str, checkpoint: str, level: int = 20,
                       delay_ms: int = 5000, late: str = "30 hours",
                       event_time_mode: bool = True) -> StreamingQuery:
    """Alerts ``delay_ms`` after readings above ``level``, as a stream into Parquet files.

    In event-time mode the input gets a watermark of ``late`` on ``ts``
    (milliseconds); timers fire when the watermark passes them.
    """
    ensure_rocksdb_state(readings.sparkSession)
    rows = readings.select("id", "ts", "vc")
    mode = "EventTime" if event_time_mode else "ProcessingTime"
    if event_time_mode:
        rows = rows.withColumn("et", event_time("ts", MILLI)).withWatermark("et", late)
    alerts = rows.groupBy("id").transformWithStateInPandas(
        statefulProcessor=_timer_processor(level, delay_ms, event_time_mode),
        outputStructType=ALERT_SCHEMA, outputMode="Append", timeMode=mode)
    writer = alerts.writeStream.format("parquet").option("path", sink_path)
    return run_available(writer, checkpoint)


def closing_row(spark, ts_ms: int, key: str = "__end__") -> DataFrame:
    """A reading far in the future that moves the watermark past every pending timer.

    Write it after the real input to close all windows and fire all timers;
    drop ``key`` from the output.
    """
    return spark.createDataFrame([(None, key, ts_ms, None)], "seq long, id string, ts long, vc int")
