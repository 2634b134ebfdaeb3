"""Approximate search for the largest inner products through a graph of near neighbours.

The graph is built by NN-descent: a neighbour of a neighbour is likely a neighbour.
In each round, every node introduces the nodes it is linked with to each other, and
all keep their best. Queries then walk the graph: from the best nodes found so far to
their neighbours, until nearly all of the best have been visited.

Nodes are numbered in blocks. A block is one task's work: it borrows the vectors that
its nodes are linked with, each once, and compares them in matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.tables import kept, read

#: Nodes of a block, as a power of two.
BLOCK_BITS = 12
#: Links that a node keeps, and links to it that it answers.
LINKS = 32
#: Building ends once less than this share of the links changes, or after so many rounds.
SETTLED = 0.06
ROUNDS = 8
#: The best nodes that a query keeps and visits.
BEAM = 256
#: The nodes that a query visits at once while it knows fewer than that.
FIRST_VISITS = 8
#: The walk ends once no more than this share of all those nodes is left to visit.
STRAGGLERS = 0.005

_NODES = "node long, v array<double>, ids array<long>, small binary"
_LINKS = "node long, other long, score float"
_PACKETS = "block long, node array<long>, small binary, worst array<float>, n_met array<long>, met array<long>"


def _matrix(small: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(small), np.float16).reshape(len(small), -1).astype(np.float32)


def _best(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores of each row."""
    n = min(n, scores.shape[1])
    return np.argpartition(-scores, n - 1, axis=1)[:, :n] if n else np.zeros((len(scores), 0), np.int64)


def _number(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    """Number the vectors of a task, and add short forms of them."""
    first = TaskContext.get().partitionId() << 40
    for batch in batches:
        small = (np.stack(batch.column("v").to_numpy(zero_copy_only=False)) / scale).astype(np.float16)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(first, first + len(batch))), batch.column("v"), batch.column("ids"),
             pa.array([x.tobytes() for x in small], pa.binary())], ["node", "v", "ids", "small"])
        first += len(batch)


def _without_gaps(nodes: DataFrame) -> DataFrame:
    """Number the nodes on from task to task, so that blocks are full however many tasks there were."""
    sizes = {r["task"]: r["count"] for r in nodes.groupBy(F.shiftright("node", 40).alias("task")).count().collect()}
    before = np.cumsum([0, *(sizes.get(task, 0) for task in range(max(sizes, default=0)))])
    return nodes.withColumn("node", F.get(F.lit(before), F.shiftright("node", 40).cast("int")) + F.col("node").bitwiseAND((1 << 40) - 1))


def _link_all(held: pd.DataFrame) -> pd.DataFrame:
    """Link each node of a group with the best of the others."""
    nodes, vectors = held["node"].to_numpy(), _matrix(held["small"])
    parts = []
    for start in range(0, len(nodes), 512):
        scores = vectors[start:start + 512] @ vectors.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        near = _best(scores, min(LINKS, len(nodes) - 1))
        parts.append(pd.DataFrame({"node": np.repeat(nodes[start:start + 512], near.shape[1]), "other": nodes[near.ravel()],
                                   "score": np.take_along_axis(scores, near, 1).ravel()}))
    return pd.concat(parts)


def _block_of(node: str | Column) -> Column:
    return F.shiftright(node, BLOCK_BITS)


def _lend(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """Pack nodes for the blocks that need them: one row for many vectors. Only its own block learns whom a node has met."""
    for batch in batches:
        for start in range(0, len(batch), 4096):
            part = batch.iloc[start:start + 4096]
            node, small, met = part["node"].to_numpy(), part["small"].to_numpy(), part["met"].to_numpy()
            worst = part["worst"].fillna(-np.inf).to_numpy(np.float32)
            sizes = np.array([len(m) for m in met])
            rows = np.arange(len(part))
            # Each pair of a block and a node once, by block.
            blocks = np.concatenate([node, *met]) >> bits
            blocks, places = np.divmod(np.unique(blocks * len(part) + np.concatenate([rows, np.repeat(rows, sizes)])), len(part))
            packets = []
            for at in np.split(np.arange(len(blocks)), np.flatnonzero(np.diff(blocks)) + 1):
                block, there = blocks[at[0]], places[at]
                own = node[there] >> bits == block
                packets.append((block, node[there], b"".join(small[there]), worst[there], np.where(own, sizes[there], -1),
                                np.concatenate([np.zeros(0, np.int64), *met[there[own]]])))
            yield pd.DataFrame(packets, columns=["block", "node", "small", "worst", "n_met", "met"])


def _unpack(packets: pd.DataFrame) -> pd.DataFrame:
    """The nodes of a block's packets: node, small, worst, met (None: lent by another block)."""
    parts = []
    for node, small, worst, sizes, met in zip(packets["node"], packets["small"], packets["worst"], packets["n_met"], packets["met"]):
        width = len(small) // len(node)
        lists = np.full(len(node), None, object)
        ends = np.cumsum(sizes.clip(min=0))
        for i in np.flatnonzero(sizes >= 0):
            lists[i] = met[ends[i] - sizes[i]:ends[i]]
        parts.append(pd.DataFrame({"node": node, "small": [small[i:i + width] for i in range(0, len(small), width)], "worst": worst, "met": lists}))
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"node": [], "small": [], "worst": [], "met": []})


def _hoods(nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """Per block packets of its nodes with those they are linked with, either way, and the vectors of all these.

    A node lends its vector to the blocks of the nodes it is linked with. Of the links to it,
    it answers ``LINKS``, so that a node that many are linked with is not sent everywhere.
    """
    own = graph.select("node", F.lit(None).cast("binary").alias("small"), "near", F.lit(None).cast("long").alias("back"))
    links = graph.select(F.explode("near.other").alias("node"), F.col("node").alias("back"))
    rows = own.unionByName(nodes.select("node", "small"), allowMissingColumns=True).unionByName(links, allowMissingColumns=True)
    # A node's vector and its own links come first, then the links to it in a mixed order.
    turn = Window.partitionBy("node").orderBy(F.when(F.col("back").isNotNull(), F.xxhash64("back", "node")).asc_nulls_first())
    known = rows.withColumn("n", F.row_number().over(turn)).where(F.col("n") <= LINKS + 2).groupBy("node").agg(
        F.first("small", ignorenulls=True).alias("small"), F.first("near", ignorenulls=True).alias("near"), F.collect_list("back").alias("back"))
    met = F.array_union(F.coalesce("near.other", F.array().cast("array<long>")), "back")
    bits = BLOCK_BITS
    return known.select("node", "small", F.when(F.size("near") == LINKS, F.array_min("near.score")).alias("worst"), met.alias("met")) \
        .mapInPandas(lambda batches: _lend(batches, bits), _PACKETS)


def _met(hood: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted nodes, their vectors, and for the block's own nodes their number and places of those they met and that are here (-1: none)."""
    nodes = hood["node"].to_numpy()
    own = np.flatnonzero(hood["met"].notna())
    met = hood["met"].iloc[own].tolist()
    sizes = np.array([len(m) for m in met], np.int64)
    places = np.full((len(own), int(sizes.max(initial=0))), -1)
    others = np.concatenate([*met, np.zeros(0, np.int64)])
    found = np.searchsorted(nodes, others).clip(max=len(nodes) - 1)
    places[np.arange(places.shape[1]) < sizes[:, None]] = np.where(nodes[found] == others, found, -1)
    return nodes, _matrix(hood["small"]), nodes[own], places


def _introduce(hood: pd.DataFrame) -> pd.DataFrame:
    """Pairs of nodes that have a common neighbour in the block and are better than what one of them has."""
    hood = hood.sort_values("node")
    nodes, vectors, _, places = _met(hood)
    worst = hood["worst"].fillna(-np.inf).to_numpy(np.float32)
    width = len(nodes)
    found, scores = [], []
    for start in range(0, len(places), 256):
        rows = places[start:start + 256]
        own = vectors[rows]
        all_scores = own @ own.transpose(0, 2, 1)
        better = all_scores > worst[rows][:, :, None]
        better &= (rows >= 0)[:, :, None] & (rows >= 0)[:, None, :] & ~np.eye(rows.shape[1], dtype=bool)
        group, a, b = np.nonzero(better)
        pair, first = np.unique(rows[group, a] * width + rows[group, b], return_index=True)
        found.append(pair)
        scores.append(all_scores[group, a, b][first])
    pair, first = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_index=True)
    score = np.concatenate([*scores, np.zeros(0, np.float32)])[first]
    order = np.lexsort((-score, pair // width))
    node = (pair // width)[order]
    rank = np.arange(len(node)) - np.searchsorted(node, node)
    order = order[rank < LINKS]
    return pd.DataFrame({"node": nodes[pair[order] // width], "other": nodes[pair[order] % width], "score": score[order]})


def _best_links(links: DataFrame) -> DataFrame:
    """The ``LINKS`` best links of each node, and how many of them are new: node, near (score, other), new."""
    best = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    return links.repartition("node").groupBy("node", "other").agg(F.max("score").alias("score"), F.min("new").alias("new")) \
        .withColumn("n", F.row_number().over(best)).where(F.col("n") <= LINKS) \
        .groupBy("node").agg(F.collect_list(F.struct("score", "other")).alias("near"), F.sum("new").alias("new"))


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """The best links of each node found by rounds of introductions: node, near (score, other)."""
    small = nodes.select("node", "small")
    blocks = (nodes.count() >> BLOCK_BITS) + 1
    # Neighbours in order resemble each other; a second, mixed order links distant blocks.
    started = small.groupBy(_block_of("node")).applyInPandas(_link_all, _LINKS)
    if blocks > 1:
        started = started.unionByName(small.groupBy(F.pmod(F.xxhash64("node"), F.lit(blocks))).applyInPandas(_link_all, _LINKS))
    graph = kept(_best_links(started.withColumn("new", F.lit(1))), "graph")
    for _ in range(ROUNDS):
        proposed = _hoods(nodes, graph).groupBy("block").applyInPandas(lambda packets: _introduce(_unpack(packets)), _LINKS)
        held = graph.select("node", F.explode("near").alias("x")).select("node", "x.other", "x.score", F.lit(0).alias("new"))
        graph = kept(_best_links(proposed.withColumn("new", F.lit(1)).unionByName(held)), "graph")
        new, total = graph.agg(F.sum("new"), F.sum(F.size("near"))).first()
        if (new or 0) <= SETTLED * (total or 0):
            break
    return graph


def _visit(asking: pd.DataFrame, hood: pd.DataFrame) -> pd.DataFrame:
    """Scores of the neighbours of the nodes that each query visits in one block, if its pool has a place for them."""
    parts = []
    if len(asking) and len(hood):
        nodes, vectors, own, places = _met(hood.sort_values("node"))
        least = asking["least"].fillna(-np.inf).to_numpy(np.float32)
        for query, small, visits, worst in zip(asking["query"], _matrix(asking["small"]), asking["visits"], least):
            seen = np.unique(places[np.searchsorted(own, visits)])
            seen = seen[seen >= 0]
            scores = vectors[seen] @ small
            best = _best(scores[None], BEAM)[0]
            best = best[scores[best] >= worst]
            parts.append(pd.DataFrame({"query": query, "node": nodes[seen[best]], "score": scores[best]}))
    return pd.concat(parts) if parts else pd.DataFrame({"query": [], "node": [], "score": []})


def walk(nodes: DataFrame, graph: DataFrame, starts: DataFrame) -> DataFrame:
    """The ``BEAM`` best nodes that each query reaches from itself: query, node, score. ``starts`` names nodes (query).

    What a block finds for a query has to beat the worst of its pool. Until the pool is full and has
    such a limit, only the best few are visited, so that a query does not bring home the best
    of every block, whose number grows with the table.
    """
    hoods = kept(_hoods(nodes, graph), "neighbourhoods")
    small = kept(starts.join(nodes.select(F.col("node").alias("query"), "small"), "query"), "askers")
    itself = F.struct(F.lit(float("inf")).cast("float").alias("score"), F.col("query").alias("node"), F.lit(False).alias("visited"))
    linked = F.transform("near", lambda x: F.struct(x.score.alias("score"), x.other.alias("node"), F.lit(False).alias("visited")))
    pool = starts.join(graph.select(F.col("node").alias("query"), "near"), "query", "left") \
        .select("query", F.sort_array(F.concat(F.array(itself), F.coalesce(linked, F.array())), asc=False).alias("pool"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    while True:
        unvisited = F.filter("pool", lambda x: ~x.visited).node
        full = F.size("pool") == BEAM
        known = pool.select("query", "pool", F.when(full, F.array_min("pool.score")).alias("least"),
                            F.when(full, unvisited).otherwise(F.slice(unvisited, 1, FIRST_VISITS)).alias("now"))
        asking = known.join(small, "query").withColumn("block", F.explode(F.array_distinct(F.transform("now", _block_of)))) \
            .select("block", "query", "small", "least", F.filter("now", lambda x: _block_of(x) == F.col("block")).alias("visits"))
        found = asking.groupBy("block").cogroup(hoods.groupBy("block")).applyInPandas(
            lambda asks, packets: _visit(asks, _unpack(packets)) if len(asks) else _visit(asks, asks), "query long, node long, score float")
        held = known.select("query", "now", F.explode("pool").alias("x")) \
            .select("query", "x.node", "x.score", (F.col("x.visited") | F.array_contains("now", F.col("x.node"))).alias("visited"))
        pool = kept(held.unionByName(found.withColumn("visited", F.lit(False))).repartition("query")
                    .groupBy("query", "node").agg(F.max("score").alias("score"), F.max("visited").alias("visited"))
                    .withColumn("n", F.row_number().over(best)).where(F.col("n") <= BEAM)
                    .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "node", "visited")), asc=False).alias("pool")), "pool")
        left, total = pool.agg(F.sum(F.size(unvisited)), F.sum(F.size("pool"))).first()
        if (left or 0) <= STRAGGLERS * (total or 0):
            return pool.select("query", F.explode("pool").alias("x")).select("query", "x.node", "x.score")


def approximate_nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """About the ``k`` largest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    Scores are exact, in double precision; ties go to the smaller vec_id. Fewer than
    ``k`` other vectors are all returned if the walk reaches them. Vectors that are
    null, zero or hold a null or non-finite component take no part, nor do rows without
    a vec_id or with another number of components than most. Equal vectors are one node
    of the graph, whatever their number.
    """
    whole = F.transform("embedding", lambda x: x.cast("double"))
    limit = float(np.finfo(np.float64).max)
    usable = F.coalesce(F.forall(whole, lambda x: x.isNotNull() & (F.abs(x) <= limit)) & F.exists(whole, lambda x: x != 0), F.lit(False))
    rows = vectors.where(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    shape = rows.groupBy(F.size("v").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.max(F.array_max(F.transform("v", F.abs))).alias("top")) \
        .orderBy(F.desc("n"), "width").first()
    if shape is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    rows = rows.where(F.size("v") == shape["width"])
    smallest = Window.partitionBy("v").orderBy("vec_id")
    different = rows.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1) \
        .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    signs = F.transform(F.slice("v", 1, 16), lambda x: x > 0)
    scale = float(shape["top"])
    nodes = _without_gaps(kept(different.repartitionByRange(signs).sortWithinPartitions(signs)
                               .mapInArrow(lambda batches: _number(batches, scale), _NODES), "nodes"))
    queries = kept(rows.where("asks").select("vec_id", "v").join(nodes.select("v", "node"), "v").select("vec_id", "node"), "queries")
    pool = walk(nodes, neighbour_graph(nodes), queries.select(F.col("node").alias("query")).distinct())
    other = nodes.select("node", F.col("v").alias("w"), "ids")
    scored = pool.select("query", "node").join(other, "node").join(nodes.select(F.col("node").alias("query"), "v"), "query") \
        .select("query", "ids", F.aggregate(F.zip_with("v", "w", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b).alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    listed = scored.select("query", F.explode("ids").alias("vec_id"), "score").withColumn("n", F.row_number().over(best)) \
        .where(F.col("n") <= k + 1).drop("n")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return queries.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(listed, "query") \
        .where("query_id <> vec_id").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def approximate_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every twentieth vector of ``embeddings``, about the 20 best matches among all others."""
    return approximate_nearest(read(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
