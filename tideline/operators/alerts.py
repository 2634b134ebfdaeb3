"""Keyed alerts: thresholds over consecutive rows and event-time timers."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root
from . import prefix


def consecutive_above(df: DataFrame, keys: Sequence[str], seq: str, value: str,
                      threshold: int) -> DataFrame:
    """Rows whose ``value`` and the previous row's (in ``seq`` order) both exceed ``threshold``.

    Adds ``prev_<value>``. Null is never above the threshold.
    """
    prev = prefix.previous_row(df, keys, [seq], [value], name="_prev")
    prev_col = f"prev_{value}"
    out = prev.withColumn(prev_col, F.col("_prev")[value]).drop("_prev")
    return out.where((F.col(value) > threshold) & (F.col(prev_col) > threshold))


def event_timers(df: DataFrame, keys: Sequence[str], ts: str, condition, delay: int,
                 name: str = "fire_ts") -> DataFrame:
    """Timers set by rows meeting ``condition`` at ``ts + delay``; one per key and instant.

    In a batch run all timers fire by the end of input.
    """
    return (df.where(F.coalesce(condition, F.lit(False)))
            .select(*keys, (F.col(ts) + F.lit(delay)).alias(name)).distinct())


def _rising_scan(delay: int, ts: str, keys: Sequence[str]):
    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_run", ts], kind="stable")
        runs = pdf["_run"].to_numpy()
        times = pdf[ts].to_numpy()
        nexts = pdf["_next_first"].to_numpy(dtype="float64", na_value=float("nan"))
        fired = []
        deadline = None
        for i in range(len(times)):
            if i == 0 or runs[i] != runs[i - 1]:
                deadline = int(times[i]) + delay
            elif times[i] > deadline:
                fired.append(deadline)
                deadline = int(times[i]) + delay
            last_of_run = i == len(times) - 1 or runs[i + 1] != runs[i]
            if last_of_run and (nexts[i] != nexts[i] or nexts[i] > deadline):
                fired.append(deadline)
        out = {k: pd.Series([pdf[k].iloc[0]] * len(fired), dtype=pdf[k].dtype) for k in keys}
        out["alert_ts"] = pd.Series(fired, dtype="int64")
        return pd.DataFrame(out)
    return scan


def _chain_alerts(long_rows: DataFrame, keys: list[str], ts: str, seq: str,
                  delay: int) -> DataFrame:
    """The rising-level timer over long runs, without walking a run in one task.

    Within a run the fired deadlines follow a chain: the first row, then
    the first row later than that row's deadline, and so on. Each row's
    successor is found by one range-split scan (a deadline is placed among
    the row times; the next row time after it is the successor). Successor
    pointers are then doubled (2, 4, 8, ... steps) with one join per level,
    and the chain is expanded back down from each run's first row, again
    one join per level. Every level is checkpointed so lineage stays short.
    """
    rk = [*keys, "_run"]
    pos = prefix.row_position(long_rows, rk, [ts, seq], name="_p").checkpoint()
    data = pos.select(*rk, F.col(ts).alias("_t"), F.lit(0).alias("_kind"), "_p")
    deadlines = pos.select(*rk, (F.col(ts) + F.lit(delay)).alias("_t"), F.lit(1).alias("_kind"), "_p")
    placed = prefix.next_row(data.unionByName(deadlines), rk, ["_t", "_kind", "_p"], ["_p"],
                             name="_nx", where=F.col("_kind") == 0)
    level = (placed.where(F.col("_kind") == 1)
             .select(*rk, "_p", F.col("_nx")["_p"].alias("_to")).checkpoint())
    levels = [level]
    while level.where(F.col("_to").isNotNull()).limit(1).count() > 0:
        a, b = level.alias("a"), level.alias("b")
        cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in rk] + [F.col("a._to") == F.col("b._p")]
        level = (a.join(b, cond, "left")
                 .select(*[F.col(f"a.{k}") for k in rk], F.col("a._p"), F.col("b._to")).checkpoint())
        levels.append(level)
    chain = pos.where(F.col("_p") == 1).select(*rk, "_p")
    for jump in reversed(levels[:-1]):
        step = (chain.join(jump, [*rk, "_p"]).where(F.col("_to").isNotNull())
                .select(*rk, F.col("_to").alias("_p")))
        chain = chain.unionByName(step).checkpoint()
    facts = pos.select(*rk, "_p", ts, "_next_first").join(levels[0], [*rk, "_p"])
    on_chain = chain.join(facts, [*rk, "_p"])
    deadline = F.col(ts) + F.lit(delay)
    fires = (F.col("_to").isNotNull() | F.col("_next_first").isNull()
             | (F.col("_next_first") > deadline))
    return on_chain.where(fires).select(*keys, deadline.cast("long").alias("alert_ts"))


def rising_alerts(df: DataFrame, keys: Sequence[str], ts: str, seq: str, value: str,
                  delay: int, runs_per_group: int = 256, long_run_rows: int = 10_000) -> DataFrame:
    """Alert when a key's value has not dropped for ``delay`` since a timer was set.

    Rows run in ``(ts, seq)`` order; null values are skipped. The first row
    sets a deadline ``ts + delay``; a strict drop sets it again from the
    dropping row; a row arriving after the deadline fires it and sets a new
    one; a deadline left at the end fires. Drops cut a key into runs (an
    associative scan). Runs are independent once each knows the first time
    of the next run. Runs of at most ``long_run_rows`` rows are walked
    ``runs_per_group`` at a time in one ``applyInPandas`` call, so a group
    holds a bounded number of rows and a hot key is spread over many
    groups. Longer runs go through :func:`_chain_alerts`, which never puts
    a run in one task.
    """
    keys = list(keys)
    checkpoint_root(df.sparkSession)
    rows = df.where(F.col(value).isNotNull()).select(*keys, ts, seq, value)
    prev = prefix.previous_row(rows, keys, [ts, seq], [value], name="_prev")
    starts = prev.withColumn("_cut", F.when(F.col("_prev").isNull()
                                            | (F.col(value) < F.col("_prev")[value]), 1).otherwise(0))
    # The labelled rows feed several passes below; materialise them once.
    runs = (prefix.running(starts, keys, [ts, seq], {"_run": ("sum", F.col("_cut"))})
            .select(*keys, "_run", ts, seq).checkpoint())
    stats = runs.groupBy(*keys, "_run").agg(F.min(ts).alias("_first"), F.count(F.lit(1)).alias("_len"))
    nexts = prefix.next_row(stats, keys, ["_run"], ["_first"], name="_nx")
    nexts = nexts.select(*keys, "_run", "_len", F.col("_nx")["_first"].alias("_next_first"))
    staged = runs.join(nexts, [*keys, "_run"], "left")
    short = (staged.where(F.col("_len") <= long_run_rows).select(*keys, "_run", ts, "_next_first")
             .withColumn("_grp", F.floor(F.col("_run") / F.lit(runs_per_group))))
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("alert_ts", T.LongType(), False)])
    out = short.groupBy(*keys, "_grp").applyInPandas(_rising_scan(delay, ts, keys), schema)
    if stats.where(F.col("_len") > long_run_rows).limit(1).count() > 0:
        long_rows = staged.where(F.col("_len") > long_run_rows).select(*keys, "_run", ts, seq, "_next_first")
        out = out.unionByName(_chain_alerts(long_rows, keys, ts, seq, delay))
    return out
