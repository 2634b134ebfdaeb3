"""Mixing documents of several sources to target weights.

A document may belong to several sources. Documents with the same sources form a
pattern, and only the patterns' sizes in words enter the plan: a min-cost flow
sends words from patterns to the quotas of their sources, where every further
use of a pattern costs more than the one before. The plan says how often each
pattern is used; seeded hashes pick the documents of its last, partial use.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm import text as tx
from tideline.llm.tables import kept, read

MOST_USES = 3
#: Documents of a pattern among which the last words are chosen one by one.
LAST_DOCS = 500
#: Orders in which these are tried.
ORDERS = 32


def count_words(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the words of the text; a null text has none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(tx.word_edges(data, offsets)[2]) for _, offsets, data in tx.byte_slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(batch.num_columns)),
                 pa.array(np.concatenate(sizes) if sizes else [], pa.int64())], names=[*batch.schema.names, "size"])

    rest = docs.drop("size")
    return rest.mapInArrow(count, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), "size long"]))


def targets(sizes: Sequence[int], weights: Sequence[float], most_uses: int = MOST_USES) -> list[float]:
    """Share the sum of ``sizes`` by weight; what a source can't fill is shared among the others."""
    out, rest = [0.0] * len(sizes), float(sum(sizes))
    free = [i for i, size in enumerate(sizes) if size]
    while free:
        unit = rest / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > most_uses * sizes[i]]
        for i in full or free:
            out[i] = float(most_uses * sizes[i]) if full else unit * weights[i]
            rest -= out[i]
        free = [i for i in free if i not in set(full)] if full else []
    return out


def route(capacities: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int],
          most_uses: int = MOST_USES) -> list[int]:
    """Words taken of each pattern by the cheapest flow that fills the quotas as far as possible.

    Use number i of a pattern costs i a word, so documents are repeated only
    where no fresh ones can fill the quota.
    """
    n, m = len(capacities), len(quotas)
    source, sink = n + m, n + m + 1
    heads: list[list[int]] = [[] for _ in range(n + m + 2)]
    arcs: list[list[int]] = []

    def arc(a: int, b: int, room: int, cost: int) -> None:
        for start, end, free, price in ((a, b, room, cost), (b, a, 0, -cost)):
            heads[start].append(len(arcs))
            arcs.append([end, free, price])

    for p in range(n):
        for use in range(most_uses):
            arc(source, p, capacities[p], use)
        for s in members[p]:
            arc(p, n + s, most_uses * capacities[p], 0)
    for s in range(m):
        arc(n + s, sink, quotas[s], 0)
    while True:
        cost, via, queue, waiting = {source: 0}, {}, deque([source]), {source}
        while queue:
            at = queue.popleft()
            waiting.discard(at)
            for i in heads[at]:
                end, free, price = arcs[i]
                if free and cost[at] + price < cost.get(end, 1 << 60):
                    cost[end], via[end] = cost[at] + price, i
                    if end not in waiting:
                        waiting.add(end)
                        queue.append(end)
        if sink not in cost:
            break
        path, at = [], sink
        while at != source:
            path.append(via[at])
            at = arcs[via[at] ^ 1][0]
        moved = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= moved
            arcs[i ^ 1][1] += moved
    return [sum(arcs[i][1] for i in heads[p] if arcs[i][0] == source) for p in range(n)]


def mix(docs: DataFrame, sources: str = "source", weight: Callable[[int, str | None], float] = lambda i, name: i % 3 + 1,
        most_uses: int = MOST_USES, seed: int = 0) -> DataFrame:
    """``docs`` with the number of ``uses`` that bring each source to its target.

    ``sources`` names a string column or an array of strings. ``weight(i, name)``
    gives the weight of the i-th source by code point, null last. The targets
    share the words of all documents; none exceeds ``most_uses`` times its
    source. Added columns: size (words), source_size and target (of the
    document's source, or the sum over its sources), uses, and taken (words
    taken, repeats counted). No document is used more than ``most_uses`` times.

    Documents without words are never used. Repeated rows are chosen together.
    Reruns with the same seed agree. There is one row per set of sources in the
    plan; such sets are a matter of how sources are set up, not of corpus size.
    """
    column = F.col(sources)
    names = column if docs.schema[sources].dataType.typeName() == "array" else F.array(column)
    marked = F.array_sort(F.array_distinct(F.transform(names, lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("")))))
    sized = count_words(docs).withColumns({
        "_pattern": F.xxhash64(marked), "_members": marked, "_key": F.xxhash64("doc_id", "text", F.lit(seed))})
    small = kept(sized.select("_pattern", "_members", "_key", "size"), "sizes")
    patterns = small.groupBy("_pattern").agg(
        F.first("_members").alias("members"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    patterns.sort(key=lambda p: p["members"])
    known = sorted({s for p in patterns for s in p["members"]}, key=lambda s: (not s, s))
    number = {s: i for i, s in enumerate(known)}
    source_sizes = [0] * len(known)
    for p in patterns:
        for s in p["members"]:
            source_sizes[number[s]] += p["size"]
    wanted = targets(source_sizes, [weight(i, s[1:] if s else None) for i, s in enumerate(known)], most_uses)
    taken = route([p["size"] for p in patterns], [[number[s] for s in p["members"]] for p in patterns],
                  [round(t) for t in wanted], most_uses)
    plan = [(p["_pattern"], sum(source_sizes[number[s]] for s in p["members"]), sum(wanted[number[s]] for s in p["members"]),
             words // max(p["size"], 1), words % max(p["size"], 1), max(1, min(1 << 20, p["n"] // LAST_DOCS)))
            for p, words in zip(patterns, taken)]
    # One row per set of sources, which the driver already holds.
    plan = F.broadcast(docs.sparkSession.createDataFrame(
        plan, "_pattern long, source_size long, target double, _full long, _rest long, _parts long"))
    part = ((F.pmod("_key", F.lit(1 << 31)) * F.col("_parts")) / (1 << 31)).cast("long")

    sums = small.join(plan, "_pattern").withColumn("_part", part).groupBy("_pattern", "_rest", "_part").agg(F.sum("size").alias("size"))
    so_far = F.sum("size").over(Window.partitionBy("_pattern").orderBy("_part"))
    last = kept(sums.withColumn("_until", so_far).where("_until > _rest and _until - size <= _rest").select(
        "_pattern", F.col("_part").alias("_last"), (F.col("_rest") - F.col("_until") + F.col("size")).alias("_gap")), "last-parts")
    candidates = small.join(plan, "_pattern").withColumn("_part", part).join(last, "_pattern").where("_part = _last") \
        .groupBy("_pattern", "_gap", "_key").agg(F.sum("size").alias("size"))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        """Take documents wherever they still fit, in the seeded order that leaves the fewest words."""
        rows = rows[rows["size"] > 0].sort_values("_key")
        sizes, best, least = rows["size"].tolist(), [], None
        for order in range(ORDERS):
            gap, chosen = int(rows["_gap"].iloc[0]) if sizes else 0, []
            for i in np.random.default_rng(order).permutation(len(sizes)):
                if sizes[i] <= gap:
                    chosen.append(i)
                    gap -= sizes[i]
            if least is None or gap < least:
                best, least = chosen, gap
        return rows.iloc[best][["_pattern", "_key"]]

    chosen = kept(candidates.groupBy("_pattern").applyInPandas(fill, "_pattern long, _key long"), "last-documents") \
        .select("_pattern", "_key", F.lit(1).alias("_chosen"))
    uses = F.when(F.col("size") == 0, 0).otherwise(
        F.col("_full") + F.when(F.col("_part") < F.coalesce("_last", F.lit(0)), 1).otherwise(F.coalesce("_chosen", F.lit(0))))
    added = ["size", "source_size", "target", "uses", "taken"]
    return sized.drop(*added[1:]).join(plan, "_pattern").withColumn("_part", part).join(last, "_pattern", "left") \
        .join(chosen, ["_pattern", "_key"], "left").withColumn("uses", uses.cast("long")) \
        .withColumn("taken", F.col("uses") * F.col("size")).select(*(c for c in docs.columns if c not in added), *added)


def take_mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix uses it, columns as in ``docs``."""
    return mix(docs).where("uses > 0").withColumn("_use", F.explode(F.sequence(F.lit(1), F.col("uses").cast("int")))).select(docs.columns)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of all ``documents``, with sources weighing 1, 2, 3 and so on in turn."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken", "uses")
