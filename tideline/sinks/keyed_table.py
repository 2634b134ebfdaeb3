"""A keyed table on shared storage: upserts by primary key, written by Spark.

Keyed stores (key-value stores, hashes, sets, search indexes, database
tables with a primary key) all end up as "one row per key, the latest write
wins" or "only some columns change on conflict". This module keeps such a
table as versioned Parquet folders under one root:

- an upsert first reduces the updates to the latest row per key (in
  ``order``), so each key is written once per batch however many running
  rows it had;
- the new version is the old rows whose key did not change plus the new
  rows (``replace``), or the old rows with only ``update_cols`` taken from
  the new ones (``update``);
- each version is a new folder, written completely before it becomes
  current, so a failed write leaves the previous version intact and a
  replay of the same input gives the same content.

External stores get the same reduced rows through the writers in
:mod:`tideline.sinks.clients`.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last row of each key in ``order`` (last write wins), one aggregate per key."""
    others = [c for c in df.columns if c not in keys]
    last = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(*keys).agg(last.alias("_last")).select(*keys, "_last.*")


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def current(spark: SparkSession, root: str) -> DataFrame | None:
    """The table's current content, or None before the first write."""
    vs = _versions(spark, root)
    if not vs:
        return None
    return spark.read.parquet(os.path.join(root, f"{VERSION_PREFIX}{vs[-1]}"))


def before(spark: SparkSession, root: str, version: int) -> DataFrame | None:
    """The content as of the latest version below ``version`` (None when there is none)."""
    vs = [v for v in _versions(spark, root) if v < version]
    return spark.read.parquet(os.path.join(root, f"{VERSION_PREFIX}{vs[-1]}")) if vs else None


def upsert(spark: SparkSession, root: str, updates: DataFrame, keys: Sequence[str],
           order: Sequence[str] | None = None, update_cols: Sequence[str] | None = None,
           version: int | None = None) -> int:
    """Merge ``updates`` into the keyed table at ``root``; returns the new version number.

    With ``order``, updates are first reduced to the latest row per key.
    With ``update_cols``, an existing key keeps its other columns and only
    ``update_cols`` change (insert-or-update); otherwise the whole row is
    replaced. With ``version`` (a micro-batch id), the merge starts from the
    latest version below it and writes exactly that version, so a batch
    that is run again after a failure produces the same table.
    """
    keys = list(keys)
    new = latest_per_key(updates, keys, order) if order else updates
    vs = _versions(spark, root)
    if version is not None:
        vs = [v for v in vs if v < version]
    old = (spark.read.parquet(os.path.join(root, f"{VERSION_PREFIX}{vs[-1]}")) if vs else None)
    if old is None:
        merged = new
    elif update_cols:
        kept = [c for c in new.columns if c not in keys and c not in update_cols]
        o, n = old.alias("o"), new.alias("n")
        in_old, in_new = _present("o", keys), _present("n", keys)
        merged = o.join(n, keys, "full_outer").select(
            *keys,
            *[F.when(in_old, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in kept],
            *[F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in update_cols])
    else:
        merged = old.join(new.select(*keys), keys, "left_anti").unionByName(new)
    if version is None:
        version = (vs[-1] + 1) if vs else 0
    merged.write.mode("overwrite").parquet(os.path.join(root, f"{VERSION_PREFIX}{version}"))
    return version


def _present(alias: str, keys: Sequence[str]):
    """True when the joined row has a match on the ``alias`` side."""
    marker = None
    for k in keys:
        c = F.col(f"{alias}.{k}").isNotNull()
        marker = c if marker is None else marker | c
    return marker
