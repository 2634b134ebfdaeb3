"""Line sources: plain text files, delimited lines parsed by position, and
SQL over a registered (batch or streaming) frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Text files as one row per line in column ``line`` (a stream with ``stream=True``)."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path).withColumnRenamed("value", "line")


def parse_delimited(lines: DataFrame, schema: T.StructType, line_col: str = "line",
                    sep: str = ",", mode: str = "FAILFAST") -> DataFrame:
    """Typed records from delimited lines, fields taken by position.

    ``mode="FAILFAST"`` fails the job on a field that does not fit its type;
    ``"PERMISSIVE"`` turns such fields into nulls. Runs on batch and
    streaming frames alike.
    """
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv(F.col(line_col), ddl, {"sep": sep, "mode": mode})
    return lines.select(parsed.alias("_r")).select("_r.*")


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over frames passed by name (``{name}`` in ``query``), batch or streaming.

    Nothing is registered globally, so concurrent jobs cannot clash on view names.
    """
    return spark.sql(query, **frames)


def register_view(df: DataFrame, name: str) -> None:
    """Register ``df`` (batch or streaming) as a temporary view for SQL by name."""
    df.createOrReplaceTempView(name)
