"""Event patterns over keyed, ordered rows.

Rows of a key are taken in ``(ts, seq)`` order. Conditions are boolean
columns. Every pattern is built from three skew-safe pieces:

- positions: rows numbered per key (:func:`.prefix.row_position`);
- the closest later row meeting a condition (:func:`.prefix.next_row`);
- a bounded run of the next ``n`` rows (:func:`.prefix.following_rows`).

Patterns whose output is all pairs of a key (every start and length, every
later partner) enumerate partners by position arithmetic and an equi-join on
(key, position), never a cross join: the work is the size of the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import prefix


def ascending_range(start: Column, stop: Column) -> Column:
    """``[start, ..., stop]`` counting up, or an empty array when ``start > stop``."""
    return F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<long>"))


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              name: str = "_pos") -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order``."""
    return prefix.row_position(df, keys, order, name)


def strict_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    steps: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Matches of ``len(steps)`` strictly adjacent rows, the i-th meeting boolean column ``steps[i]``.

    Output: ``keys`` and ``m``, the array of matched rows (``fields``).
    Matches may overlap.
    """
    n = len(steps)
    cols = list(dict.fromkeys([*fields, *steps]))
    pos = positions(df, keys, order)
    runs = prefix.following_rows(pos, keys, "_pos", n, cols, name="m")
    ok = F.size("m") == n
    for i, step in enumerate(steps):
        ok = ok & F.coalesce(F.col("m")[i][step], F.lit(False))
    return runs.where(ok).select(*keys, "m")


def fixed_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], cond: str, n: int,
               fields: Sequence[str]) -> DataFrame:
    """Every run of ``n`` rows meeting ``cond``, skipping other rows; runs may overlap.

    Output: ``keys`` and ``m`` (array of ``n`` rows of ``fields``).
    """
    only = df.where(F.col(cond))
    pos = positions(only, keys, order)
    runs = prefix.following_rows(pos, keys, "_pos", n, fields, name="m")
    return runs.where(F.size("m") == n).select(*keys, "m")


def disjoint_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], cond: str, n: int,
                  fields: Sequence[str]) -> DataFrame:
    """Runs of ``n`` rows meeting ``cond`` that never share a row.

    After a match, matching resumes past its last row, so runs are rows
    1..n, n+1..2n, ... of the condition's rows; a short tail gives nothing.
    """
    only = positions(df.where(F.col(cond)), keys, order)
    grouped = (only.groupBy(*keys, F.floor((F.col("_pos") - 1) / F.lit(n)).alias("_g"))
               .agg(F.sort_array(F.collect_list(F.struct("_pos", *fields))).alias("m")))
    return grouped.where(F.size("m") == n).select(*keys, "m")


def all_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], cond: str,
             min_len: int, fields: Sequence[str], segment: str | None = None) -> DataFrame:
    """Every run ``f_i .. f_j`` of consecutive rows meeting ``cond`` with length >= ``min_len``.

    Rows not meeting ``cond`` are skipped. With ``segment``, runs stay
    inside one value of that column. Output: ``keys``, ``first`` and
    ``last`` (structs of ``fields``) and ``n``. The output has one row per
    (start, length), so it is quadratic in a key's matching rows by nature;
    it is produced by an equi-join on position.
    """
    group = [*keys] + ([segment] if segment else [])
    only = positions(df.where(F.col(cond)), group, order)
    counts = only.groupBy(*group).agg(F.max("_pos").alias("_m"))
    starts = (only.join(counts, group)
              .select(*group, F.struct(*fields).alias("first"), F.col("_pos").alias("_i"),
                      F.explode(ascending_range(F.col("_pos") + F.lit(min_len - 1),
                                                F.col("_m"))).alias("_j")))
    ends = only.select(*group, F.col("_pos").alias("_j"), F.struct(*fields).alias("last"))
    return (starts.join(ends, [*group, "_j"])
            .select(*keys, "first", "last", (F.col("_j") - F.col("_i") + 1).cast("int").alias("n")))


def with_first_later(df: DataFrame, keys: Sequence[str], order: Sequence[str], cond: Column,
                     fields: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the first later row of the key meeting ``cond`` (struct of ``fields``)."""
    return prefix.next_row(df, keys, order, fields, name=name, where=cond)


def every_later(df: DataFrame, keys: Sequence[str], order: Sequence[str], a: str, b: str,
                fields: Sequence[str]) -> DataFrame:
    """Every pair of a row meeting ``a`` and a later row meeting ``b``.

    Rows meeting ``b`` are numbered per key; each ``a`` row counts the ``b``
    rows before it and is joined to the ones after it by number.
    Output: ``keys``, ``a_row`` and ``b_row`` (structs of ``fields``).
    """
    counted = prefix.running(df, keys, order,
                             {"_b_before": ("count", F.when(F.col(b), F.lit(1)))},
                             exclusive=True)
    bs = positions(df.where(F.col(b)), keys, order, "_r")
    totals = bs.groupBy(*keys).agg(F.max("_r").alias("_nb"))
    a_rows = (counted.where(F.col(a)).join(totals, list(keys))
              .select(*keys, F.struct(*fields).alias("a_row"),
                      F.explode(ascending_range(F.col("_b_before") + 1, F.col("_nb"))).alias("_r")))
    b_rows = bs.select(*keys, "_r", F.struct(*fields).alias("b_row"))
    return a_rows.join(b_rows, [*keys, "_r"]).select(*keys, "a_row", "b_row")
