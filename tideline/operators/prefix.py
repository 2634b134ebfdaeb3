"""Ordered running aggregates that stay parallel on hot keys and without keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, and an un-keyed running total sends the whole table to one task.
Both break when one sensor or user holds a third of the rows. This module
computes the same running values in three steps:

1. Cut the order column into ranges of about ``rows_per_bucket`` rows
   (``_gb``, the global bucket). One pass over that column gives the row count
   and the cuts, from a mergeable quantile sketch. A key whose row count
   exceeds the bucket size gets buckets of its own (``_kb``), cut by its own
   row counts; small keys keep one bucket, so the partial table stays close
   to one row per key.
2. Aggregate each (key, bucket) and run an exclusive prefix over the buckets
   of a key. That table has one row per (key, bucket).
3. Run the window inside each (key, bucket) and combine it with the prefix
   of the earlier buckets.

Only associative aggregates are accepted (sum, count, min, max, first value,
max over structs for arg-max with tie-breaks, and set union for columns with
a small value domain). With one bucket the plan
is a single window, as a user would write it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Values that the quantile sketch keeps per level, and the ranges that it can
# tell apart; with more rows, ranges grow instead. Both keep what a task sends
# to the sketch, and the per-range prefix table, small at any input size.
SKETCH_SIZE = 4096
MAX_BUCKETS = 4096

KINDS = ("sum", "count", "min", "max", "first", "union")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_buckets(df: DataFrame, order_col: str, rows_per_bucket: int,
                   sample: DataFrame | None = None) -> tuple[DataFrame, int, int]:
    """Add ``_gb``: the quantile range of ``order_col`` each row falls in.

    Returns the frame, the number of buckets and the rows per bucket
    actually used: above :data:`MAX_BUCKETS` ranges, ranges grow beyond
    ``rows_per_bucket``. Rows with equal ``order_col`` always share a
    bucket. ``sample`` is the frame used to size and cut the ranges
    (defaults to ``df``); only its ``order_col`` is read.
    """
    src = (sample if sample is not None else df).select(F.col(order_col).cast("double").alias("_o"))
    sketch = src.agg(F.kll_sketch_agg_double("_o", F.lit(SKETCH_SIZE)).alias("sketch")) \
        .select("sketch", F.kll_sketch_get_n_double("sketch").alias("n")).first()
    n = sketch["n"] or 0
    nb = min(MAX_BUCKETS, max(1, math.ceil(n / rows_per_bucket)))
    per_bucket = max(rows_per_bucket, math.ceil(n / nb))
    if nb == 1:
        return df.withColumn("_gb", F.lit(0)), 1, per_bucket
    ranks = F.lit([i / nb for i in range(1, nb)])
    cuts = sorted(set(df.sparkSession.createDataFrame([(sketch["sketch"],)], "sketch binary")
                      .select(F.kll_sketch_get_quantile_double("sketch", ranks)).first()[0]))
    from pyspark.ml.feature import Bucketizer

    splits = [-math.inf] + [float(c) for c in cuts] + [math.inf]
    tmp = "_gb_order"
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol="_gbd", handleInvalid="keep") \
        .transform(df.withColumn(tmp, F.col(order_col).cast("double")))
    out = out.withColumn("_gb", F.col("_gbd").cast("int")).drop("_gbd", tmp)
    return out, len(splits) - 1, per_bucket


def key_buckets(df: DataFrame, keys: Sequence[str], nb: int,
                rows_per_bucket: int) -> DataFrame:
    """Add ``_kb``: the bucket of a row within its key (needs ``_gb``).

    A new bucket begins wherever the key's own earlier ranges add up to
    another ``rows_per_bucket`` rows, so a bucket holds less than that plus one
    range, also if the key's rows cluster in time. Only ranges beyond a key's
    first bucket are joined, on (key, range), which splits hot keys as well.
    """
    if nb == 1 or not keys:
        return df.withColumn("_kb", F.col("_gb"))
    earlier = Window.partitionBy(*keys).orderBy("_gb").rowsBetween(Window.unboundedPreceding, -1)
    later = (df.groupBy(*keys, "_gb").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_before", F.sum("_n").over(earlier))
             .where(F.col("_before") >= rows_per_bucket)
             .select(*keys, "_gb", F.floor(F.col("_before") / rows_per_bucket).cast("int").alias("_kb")))
    return df.join(later, [*keys, "_gb"], "left").fillna(0, ["_kb"])


def _partial(kind: str, c: Column, order: list[Column]) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "count":
        return F.count(c)
    if kind == "min":
        return F.min(c)
    if kind == "max":
        return F.max(c)
    if kind == "first":
        return F.min_by(c, F.struct(*order))
    if kind == "union":
        return F.collect_set(c)
    raise ValueError(f"unsupported running aggregate {kind!r}; use one of {KINDS}")


def _window_agg(kind: str, c: Column, w) -> Column:
    if kind == "sum":
        return F.sum(c).over(w)
    if kind == "count":
        return F.count(c).over(w)
    if kind == "min":
        return F.min(c).over(w)
    if kind == "max":
        return F.max(c).over(w)
    if kind == "first":
        return F.first(c, ignorenulls=False).over(w)
    if kind == "union":
        return F.collect_set(c).over(w)
    raise ValueError(kind)


def _prefix_of_partials(kind: str, c: Column, w) -> Column:
    if kind in ("sum", "count"):
        return F.sum(c).over(w)
    if kind == "min":
        return F.min(c).over(w)
    if kind == "max":
        return F.max(c).over(w)
    if kind == "first":
        return F.first(c, ignorenulls=False).over(w)
    if kind == "union":
        return F.array_distinct(F.flatten(F.collect_list(c).over(w)))
    raise ValueError(kind)


def _combine(kind: str, before: Column, within: Column, has_before: Column) -> Column:
    if kind == "sum":
        return (F.when(before.isNull(), within).when(within.isNull(), before)
                .otherwise(before + within))
    if kind == "count":
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "min":
        return F.least(before, within)
    if kind == "max":
        return F.greatest(before, within)
    if kind == "first":
        return F.when(has_before, before).otherwise(within)
    if kind == "union":
        return F.when(before.isNull(), within).otherwise(F.array_union(before, within))
    raise ValueError(kind)


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            specs: dict[str, tuple[str, str | Column]], *, exclusive: bool = False,
            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add one running-aggregate column per entry of ``specs``.

    ``specs`` maps an output name to ``(kind, column)``. The frame runs over
    the rows of the same ``keys`` (all rows when ``keys`` is empty) in
    ``order``, up to and including the current row, or up to the row before
    it when ``exclusive``. ``order[0]`` must be numeric; it cuts the buckets.
    Rows must be unique in ``keys + order`` for the result to be defined.
    """
    keys = list(keys)
    order_cols = [F.col(o) for o in order]
    staged, nb, per_bucket = global_buckets(df, order[0], rows_per_bucket)
    staged = key_buckets(staged, keys, nb, per_bucket)
    end = -1 if exclusive else 0
    w_in = (Window.partitionBy(*keys, "_kb").orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, end))
    names = list(specs)
    within = {name: _window_agg(kind, _col(c), w_in) for name, (kind, c) in specs.items()}
    if nb == 1:
        out = staged
        for name in names:
            out = out.withColumn(name, within[name])
        return out.drop("_gb", "_kb")

    parts = staged.groupBy(*keys, "_kb").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[_partial(kind, _col(c), order_cols).alias(f"_p_{name}")
          for name, (kind, c) in specs.items()])
    w_b = Window.partitionBy(*keys).orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(
        *keys, "_kb", F.coalesce(F.sum("_rows").over(w_b), F.lit(0)).alias("_rows_before"),
        *[_prefix_of_partials(specs[n][0], F.col(f"_p_{n}"), w_b).alias(f"_b_{n}") for n in names])
    if not keys:
        before = F.broadcast(before)  # one row per bucket: bounded by nb
    out = staged.join(before, [*keys, "_kb"], "left")
    has_before = F.col("_rows_before") > 0
    for name in names:
        kind = specs[name][0]
        out = out.withColumn(name, _combine(kind, F.col(f"_b_{name}"), within[name], has_before))
    return out.drop("_gb", "_kb", "_rows_before", *[f"_b_{n}" for n in names])


def row_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "pos",
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` within ``keys`` (or over all rows)."""
    return running(df, keys, order, {name: ("count", F.lit(1))},
                   rows_per_bucket=rows_per_bucket)


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 fields: Sequence[str], name: str = "prev",
                 where: Column | None = None,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``name``: a struct of ``fields`` of the closest earlier row in ``order``.

    The earlier row is the one with the greatest order values, which makes it
    an associative running maximum over a struct, so hot keys stay split.
    With ``where``, only rows meeting that condition are candidates (for
    example "the last earlier failure"). Null when there is none.
    """
    payload = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(f) for f in fields])
    if where is not None:
        payload = F.when(where, payload)
    out = running(df, keys, order, {"_prev_s": ("max", payload)}, exclusive=True,
                  rows_per_bucket=rows_per_bucket)
    return out.withColumn(name, F.when(
        F.col("_prev_s").isNotNull(),
        F.struct(*[F.col("_prev_s")[f].alias(f) for f in fields]))).drop("_prev_s")


def next_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             fields: Sequence[str], name: str = "next",
             where: Column | None = None,
             rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``name``: a struct of ``fields`` of the closest later row in ``order``.

    Runs :func:`previous_row` over the reversed order; the order columns
    must be numeric so they can be negated.
    """
    rev = [f"_neg_{o}" for o in order]
    staged = df
    for o, r in zip(order, rev):
        staged = staged.withColumn(r, -F.col(o))
    payload = F.struct(*[F.col(r).alias(f"_o{i}") for i, r in enumerate(rev)],
                       *[F.col(f) for f in fields])
    if where is not None:
        payload = F.when(where, payload)
    out = running(staged, keys, rev, {"_next_s": ("max", payload)}, exclusive=True,
                  rows_per_bucket=rows_per_bucket)
    return out.withColumn(name, F.when(
        F.col("_next_s").isNotNull(),
        F.struct(*[F.col("_next_s")[f].alias(f) for f in fields]))).drop("_next_s", *rev)


def position_blocks(df: DataFrame, pos: str, before: int = 0, after: int = 0,
                    rows_per_block: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Cut the rows of a key into blocks of positions, so that no task holds a whole hot key.

    ``pos`` numbers the rows 1, 2, ... without gaps. Adds ``_block`` and
    ``_own``. Each block also holds copies of the ``before`` rows ahead of it
    and the ``after`` rows behind it, with ``_own`` false, so a frame of that
    width never leaves its block; all other rows stay single.
    """
    size = max(rows_per_block, before, after)
    block = F.floor((F.col(pos) - 1) / F.lit(size))
    place = F.pmod(F.col(pos) - 1, F.lit(size))
    single, none = F.array(block), F.array().cast("array<bigint>")
    blocks = F.concat(single,
                      F.when((place < after) & (block > 0), F.array(block - 1)).otherwise(none),
                      F.when(place >= size - before, F.array(block + 1)).otherwise(none))
    return df.withColumn("_block", F.explode(blocks)).withColumn("_own", F.col("_block") == block)


def following_rows(df: DataFrame, keys: Sequence[str], pos: str, n: int,
                   fields: Sequence[str], name: str = "run",
                   rows_per_block: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One row per start position with an array of the ``n`` rows from it on.

    ``pos`` numbers the rows of a key 1, 2, ... without gaps. The array is in
    position order and shorter than ``n`` near the end of a key; the output
    has ``keys``, ``pos`` (the start) and ``name``.
    """
    blocks = position_blocks(df.select(*keys, pos, *[f for f in fields if f not in (*keys, pos)]), pos,
                             after=n - 1, rows_per_block=rows_per_block)
    frame = Window.partitionBy(*keys, "_block").orderBy(pos).rowsBetween(0, n - 1)
    return (blocks.withColumn(name, F.collect_list(F.struct(*[F.col(f) for f in fields])).over(frame))
            .where("_own").select(*keys, pos, name))
