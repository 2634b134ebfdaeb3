"""Placement of documents in shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose size
is prime. Shards take turns, each claiming its next free slot, until the table is
full. A key then finds its shard by one look into the table. All shards get
almost the same number of slots, and when one joins or leaves, few keys move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.tables import read
from tideline.session import scratch_path

SLOTS = 65_537


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard of each slot, as its position in ``shards``. ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and no more than the slots")
    if slots < 2 or any(slots % i == 0 for i in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime, or a shard may never reach some of them")
    turns = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        turns.append([int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1])
    owner, free = [-1] * slots, slots
    while free:
        for shard, turn in enumerate(turns):
            while owner[turn[0]] >= 0:
                turn[0] = (turn[0] + turn[1]) % slots
            owner[turn[0]] = shard
            free -= 1
            if not free:
                break
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` and ``shard``; columns of these names are replaced.

    Equal keys share a shard, in every run. Null keys share one, too. The table
    that is sent to all tasks has ``slots`` rows, however many documents there are.
    """
    table = docs.sparkSession.createDataFrame(
        [(i, shards[owner]) for i, owner in enumerate(fill_table(shards, slots))], "slot int, shard string")
    placed = docs.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*(c for c in placed.columns if c != "slot"), "slot", "shard")


def write_shards(docs: DataFrame, path: str, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Move ``docs`` into a folder for each shard below ``path``, which must not exist, and return them read back.

    A shard gets as many files as its size calls for: Spark splits large shards
    among tasks and lets small ones share a task. Empty shards have no folder.
    The result has the columns of ``docs`` and ``shard``.
    """
    placed = assign_shards(docs, shards, key, slots).drop("slot")
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all ``documents`` into 64 shards; doc_id and shard as the written files have them."""
    path = f"{scratch_path(spark, 'document-shards')}/data"
    return write_shards(read(spark, base_dir, "documents"), path, [f"shard-{i:03d}" for i in range(64)]).select("doc_id", "shard")
