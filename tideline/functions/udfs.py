"""User-defined functions, and the built-in forms preferred on hot paths.

- ``channel_upper``: a scalar function registered for SQL and written in SQL.
- ``split_words``: a table function giving ``(word, len)`` rows per line, and
  none for lines containing ``zs``; :func:`word_rows` is the native form.
- :class:`MeanAccumulator`: an aggregate with its own accumulator written as
  mergeable partial aggregates, so it combines map-side before the shuffle.
  :func:`mean_pandas_udaf` is the same mean as a grouped pandas aggregate,
  which cannot merge partial results (batch only, whole group in one task).
- :func:`map_with_resource`: a row mapping that opens a resource once per
  task, before its rows, and closes it after them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def register_channel_upper(spark: SparkSession, name: str = "channel_upper") -> None:
    """Register the upper-case function for SQL under ``name``: the full Unicode mapping, without a Python worker."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(x STRING) RETURNS STRING RETURN upper(x)")


class MeanAccumulator:
    """Mean as an accumulator ``(sum, count)``: create (0, 0), add a value,
    merge by adding, finish with ``sum / count``. The sum is kept in 64 bits;
    nulls are skipped; no values gives null.
    """

    SUM, COUNT = "_acc_sum", "_acc_n"

    @classmethod
    def partial(cls, value: str) -> list[Column]:
        return [F.sum(F.col(value).cast("long")).alias(cls.SUM), F.count(value).alias(cls.COUNT)]

    @classmethod
    def finish(cls) -> Column:
        return F.when(F.col(cls.COUNT) > 0, F.col(cls.SUM) / F.col(cls.COUNT)).cast("double")

    @classmethod
    def aggregate(cls, df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
        return df.groupBy(*keys).agg(*cls.partial(value)).select(*keys, cls.finish().alias(out))


@pandas_udf(T.DoubleType())
def mean_pandas_udaf(v: pd.Series) -> float:
    """Mean of the non-null values of a group (grouped pandas aggregate)."""
    v = v.dropna()
    return float(v.astype("int64").sum()) / len(v) if len(v) else None


# Table function: one (word, len) row per space-separated word of a line,
# none when the line contains "zs".
SPLIT_WORDS_RETURN = "word: string, len: int"


def make_split_words_udtf():
    """Build the ``split_words`` Python table function (needs an active session)."""
    from pyspark.sql.functions import udtf

    @udtf(returnType=SPLIT_WORDS_RETURN)
    class SplitWords:
        def eval(self, line: str):
            if line is None or "zs" in line:
                return
            for word in line.split(" "):
                if word:
                    yield word, len(word)

    return SplitWords


def register_split_words(spark: SparkSession, name: str = "split_words") -> None:
    """Register ``split_words`` so SQL can use ``LATERAL split_words(line)``."""
    spark.udtf.register(name, make_split_words_udtf())


class LevelBands:
    """A per-task resource: water-level band limits, loaded once when opened."""

    def __init__(self, low: int = 10, high: int = 60):
        self.low, self.high = low, high
        self.opened = True

    def band(self, vc: pd.Series) -> pd.Series:
        out = pd.Series(["normal"] * len(vc), index=vc.index, dtype=object)
        out[vc < self.low] = "low"
        out[vc > self.high] = "high"
        out[vc.isna()] = None
        return out

    def close(self) -> None:
        self.opened = False


def map_with_resource(df: DataFrame,
                      open_resource: Callable[[], LevelBands] = LevelBands) -> DataFrame:
    """Map readings to (seq, id, vc, vc_squared, band) with a resource opened once per task.

    ``open_resource`` runs on the executor at the start of each task, the
    resource is used for all of the task's Arrow batches and is closed when
    the task's rows are done (also when it fails).
    """
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                           T.StructField("vc", T.IntegerType()),
                           T.StructField("vc_squared", T.LongType()),
                           T.StructField("band", T.StringType())])

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for pdf in batches:
                vc = pdf["vc"].astype("Int64")
                yield pd.DataFrame({"seq": pdf["seq"], "id": pdf["id"], "vc": pdf["vc"].astype("Int32"),
                                    "vc_squared": vc * vc, "band": resource.band(vc)})
        finally:
            resource.close()

    return df.select("seq", "id", "vc").mapInPandas(per_task, schema)
