"""Per-row running results that are not plain associative aggregates.

``running_top_k`` keeps the ``k`` largest values seen so far. A running
``collect_list`` would be quadratic, so rows are scanned per (key, bucket)
in ``applyInPandas`` with a ``k``-value heap, starting from the top ``k`` of
the key's earlier buckets (computed with Spark, ``k`` values per bucket).
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import prefix


def _scan_top_k(k: int, seq: str, value: str, out: str):
    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(seq, kind="stable")
        start = pdf["_before"].iloc[0]
        heap: list[int] = []
        if start is not None and not (isinstance(start, float) and pd.isna(start)):
            for v in list(start):
                heapq.heappush(heap, int(v))
        result = []
        for v in pdf[value].tolist():
            if v is not None and not pd.isna(v):
                v = int(v)
                if len(heap) < k:
                    heapq.heappush(heap, v)
                elif v > heap[0]:
                    heapq.heapreplace(heap, v)
            result.append(sorted(heap, reverse=True))
        kept = pdf.drop(columns=["_before", "_kb"]).reset_index(drop=True)
        kept[out] = pd.Series(result, dtype=object)
        return kept
    return scan


def running_top_k(df: DataFrame, keys: Sequence[str], seq: str, value: str, k: int = 3,
                  out: str = "top", rows_per_bucket: int = prefix.DEFAULT_ROWS_PER_BUCKET
                  ) -> DataFrame:
    """Add ``out``: the ``k`` greatest non-null ``value`` so far per key in ``seq`` order.

    Equal values from different rows count separately; the array is in
    descending order and shorter than ``k`` until ``k`` values exist.
    """
    keys = list(keys)
    staged, nb, per_bucket = prefix.global_buckets(df, seq, rows_per_bucket)
    staged = prefix.key_buckets(staged, keys, nb, per_bucket)
    vtype = df.schema[value].dataType
    if nb > 1:
        w_top = Window.partitionBy(*keys, "_kb").orderBy(F.col(value).desc())
        tops = (staged.where(F.col(value).isNotNull())
                .withColumn("_r", F.row_number().over(w_top)).where(F.col("_r") <= k)
                .groupBy(*keys, "_kb").agg(F.collect_list(value).alias("_top")))
        w_b = Window.partitionBy(*keys).orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1)
        before = tops.select(*keys, "_kb", F.slice(F.sort_array(
            F.flatten(F.collect_list("_top").over(w_b)), asc=False), 1, k).alias("_before"))
        staged = staged.join(before, [*keys, "_kb"], "left")
    else:
        staged = staged.withColumn("_before", F.lit(None).cast(T.ArrayType(vtype)))
    staged = staged.drop("_gb")
    fields = [f for f in staged.schema.fields if f.name not in ("_before", "_kb")]
    schema = T.StructType(fields + [T.StructField(out, T.ArrayType(vtype), False)])
    return (staged.groupBy(*keys, "_kb")
            .applyInPandas(_scan_top_k(k, seq, value, out), schema))


def changelog(df: DataFrame, keys: Sequence[str], seq: str, value: str, out: str = "vc_sum",
              rows_per_bucket: int = prefix.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """A running sum as a retract/add changelog.

    A key's first row adds its total. A later row that changes the total
    withdraws the old one (``is_add`` false) and adds the new one; a row
    that leaves it unchanged emits nothing. Replaying the changelog leaves
    one row per key with its final total. ``value`` holds integers, so the
    old total is the new one without the row's own value.
    """
    ran = prefix.running(df, keys, [seq], {out: ("sum", F.col(value)),
                                          "_n": ("count", F.lit(1)),
                                          "_n_values": ("count", F.col(value))},
                         rows_per_bucket=rows_per_bucket)
    first = F.col("_n") == 1
    old = F.when(F.col(value).isNull(), F.col(out)) \
        .when(F.col("_n_values") > 1, F.col(out) - F.col(value))
    changed = ~old.eqNullSafe(F.col(out))
    events = F.when(first, F.array(F.struct(F.lit(True).alias("is_add"), F.col(out).alias("v")))) \
        .when(changed, F.array(F.struct(F.lit(False).alias("is_add"), old.alias("v")),
                               F.struct(F.lit(True).alias("is_add"), F.col(out).alias("v"))))
    return (ran.where(first | changed)
            .select(seq, *keys, F.inline(events))
            .withColumnRenamed("v", out))
