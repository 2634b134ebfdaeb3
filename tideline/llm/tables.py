"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.session import scratch_path

#: Removes a job's shuffle files once its result is written.
_CLEAN = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder for checkpoints and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks only, and nothing is computed twice. The
    files that the job shuffled are removed at once, as nothing reads them again.
    """
    spark = df.sparkSession
    path = f"{scratch_path(spark, name)}/data"
    before = spark.conf.get(_CLEAN, None)
    spark.conf.set(_CLEAN, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_CLEAN) if before is None else spark.conf.set(_CLEAN, before)
    return spark.read.schema(df.schema).parquet(path)
