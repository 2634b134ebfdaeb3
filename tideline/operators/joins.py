"""Stream joins expressed as DataFrame joins.

- Window join: both sides get the same epoch-aligned window; equi-join on
  key and window.
- Interval join: equi-join on key with a range condition on time, which
  Spark plans as a sort-merge join with a post-filter (and on streams uses
  to evict state once both watermarks pass).
- As-of join to a control table: every control row is valid from its time
  until the next one and is found by time slot, an equi-join that is sent to
  every task if the table's checked size allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators import prefix

# Largest control table that is shipped to every task.
MAX_BROADCAST_ROWS = 100_000


def window_join(left: DataFrame, right: DataFrame, key: str, lt: str, rt: str,
                size: int) -> DataFrame:
    """Inner join of rows with equal ``key`` whose times fall in the same tumbling window.

    Times are epoch numbers; adds ``w_start_n`` (the window start).
    """
    lw = left.withColumn("w_start_n", F.col(lt) - F.pmod(F.col(lt), F.lit(size)))
    rw = right.withColumn("w_start_n", F.col(rt) - F.pmod(F.col(rt), F.lit(size)))
    return lw.join(rw, [key, "w_start_n"], "inner")


def interval_join(left: DataFrame, right: DataFrame, key: str, lt: str, rt: str,
                  lower: int, upper: int) -> DataFrame:
    """Inner join with ``left.lt + lower <= right.rt <= left.lt + upper`` (both inclusive)."""
    l, r = left.alias("l"), right.alias("r")
    cond = ((F.col(f"l.{key}") == F.col(f"r.{key}"))
            & (F.col(f"r.{rt}") >= F.col(f"l.{lt}") + F.lit(lower))
            & (F.col(f"r.{rt}") <= F.col(f"l.{lt}") + F.lit(upper)))
    return l.join(r, cond, "inner")


def validity_ranges(control: DataFrame, t: str, seq: str, small: bool = False) -> DataFrame:
    """Give each control row the range ``[valid_from, valid_to)`` in which it is in force.

    Rows are ordered by ``(t, seq)``; a row is replaced by the next one, so of
    two rows at the same time the lower ``seq`` is in force for no time at
    all. The last row has no end. With ``small`` (the caller has checked the
    row count) one ordered window does it; otherwise the next row comes from
    the range-split scan in :mod:`prefix`, so a large control table is not
    pulled into one task.
    """
    if small:
        nxt = F.lead(t).over(Window.orderBy(F.col(t), F.col(seq)))
        return control.withColumn("valid_from", F.col(t)).withColumn("valid_to", nxt)
    nxt = prefix.next_row(control, [], [t, seq], [t], name="_next_ctl")
    return (nxt.withColumn("valid_from", F.col(t))
            .withColumn("valid_to", F.col("_next_ctl")[t]).drop("_next_ctl"))


def as_of_join(df: DataFrame, control: DataFrame, t: str, ct: str, cseq: str,
               max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join each row to the control row in force at ``df.t``.

    The control row in force is the one with the largest ``(ct, cseq)``
    among those with ``ct <= t``. Control columns are null when none is.

    The time of the control table is cut into as many equal slots as it has
    rows, and each control row is listed in the slots in which it is in force,
    at most two entries a row on average. Rows look up their slot in a hash
    table instead of meeting every control row.
    """
    n, first, last = control.agg(F.count(F.lit(1)), F.min(ct), F.max(ct)).first()
    first, last = first or 0, last or 0
    width = max(1, -(-(last - first + 1) // max(n, 1)))

    def slot(at: Column) -> Column:
        return F.floor((at - F.lit(first)) / F.lit(width))

    last_slot = F.lit((last - first) // width)
    ranges = validity_ranges(control, ct, cseq, small=n <= max_broadcast_rows).where(
        F.col("valid_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
    listed = ranges.withColumn("_slot", F.explode(F.sequence(
        slot(F.col("valid_from")), F.coalesce(slot(F.col("valid_to") - 1), last_slot))))
    if n <= max_broadcast_rows:
        listed = F.broadcast(listed)
    d, c = df.withColumn("_slot", F.least(slot(F.col(t)), last_slot)).alias("d"), listed.alias("c")
    in_force = ((F.col("d._slot") == F.col("c._slot")) & (F.col(f"d.{t}") >= F.col("c.valid_from"))
                & (F.col("c.valid_to").isNull() | (F.col(f"d.{t}") < F.col("c.valid_to"))))
    return d.join(c, in_force, "left").drop("_slot")
