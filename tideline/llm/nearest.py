"""Exact search for the vectors with the largest inner products.

Queries and data are both indexed by cover trees: a node has a centre and a
covering radius that holds all vectors below it. For a group of queries and a
data node, centre and radii bound every score between them from above. Data nodes
are visited from the highest bound on, and the search of a group ends as soon as
no node can beat the worst of the scores that its queries already hold.

Vectors lie in blocks, and each block of queries meets each block of data in a
task of its own; the best of all blocks are merged at the end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.tables import kept, read

LEAF = 48
FANOUT = 16
BLOCK = 4096


class Node(NamedTuple):
    """A ball of vectors; ``rows`` of a leaf, ``children`` of any other node."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Nest the vectors in balls around some of them.

    The centres of a level are chosen from far to near, until they cover all
    vectors with half the radius of the ball above or there are ``FANOUT`` of
    them; in many dimensions, halving at once would leave each vector alone.
    Equal vectors share a leaf, whatever their number.
    """
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    distance = np.sqrt(((own - own[0]) ** 2).sum(1))
    radius = float(distance.max())
    if len(rows) <= LEAF or radius == 0:
        return Node(own[0], radius, rows, [])
    owner = np.zeros(len(rows), np.int64)
    count = 1
    while distance.max() > radius / 2 and count < FANOUT:
        to_new = np.sqrt(((own - own[distance.argmax()]) ** 2).sum(1))
        nearer = to_new < distance
        owner[nearer], distance[nearer] = count, to_new[nearer]
        count += 1
    children = [cover_tree(points, rows[owner == i]) for i in np.unique(owner)]
    return Node(own[0], radius, rows, children)


def _groups(node: Node) -> Iterator[Node]:
    """Nodes of at most LEAF queries, or of equal ones."""
    if len(node.rows) <= LEAF or not node.children:
        yield node
    else:
        for child in node.children:
            yield from _groups(child)


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray,
           k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its row, the ids of its ``k`` best data vectors other than itself, and their scores.

    Vectors hold integers. Ties go to the smaller id.
    """
    exact = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * max(queries.shape[1], 1) < 2.0 ** 52
    score_type = np.float64 if exact else np.int64
    tree, norms = cover_tree(data), np.sqrt((data ** 2).sum(1))
    top = float(norms.max())
    for group in _groups(cover_tree(queries)):
        own = queries[group.rows].astype(score_type)
        best = np.full((len(own), 0), 0, score_type)
        best_ids = np.zeros((len(own), 0), np.int64)
        centre_norm = float(np.sqrt((group.centre ** 2).sum()))

        def bound(node: Node) -> float:
            high = float(group.centre @ node.centre) + centre_norm * node.radius + group.radius * top
            return high + 1e-9 * (centre_norm + group.radius) * top + 1e-6

        heap, order = [(-bound(tree), 0, tree)], 1
        worst = -np.inf
        while heap:
            batch = []
            while heap and sum(map(len, batch)) < 8 * LEAF and -heap[0][0] >= worst:
                node = heapq.heappop(heap)[2]
                if node.children:
                    for child in node.children:
                        if (high := bound(child)) >= worst:
                            heapq.heappush(heap, (-high, order, child))
                            order += 1
                else:
                    batch.append(node.rows)
            if not batch:
                break
            rows = np.concatenate(batch)
            scores = own @ data[rows].astype(score_type).T
            all_ids = np.concatenate([best_ids, np.broadcast_to(ids[rows], scores.shape)], 1)
            all_scores = np.concatenate([best, scores], 1)
            rank = np.lexsort((all_ids, -all_scores, all_ids == query_ids[group.rows][:, None]), axis=1)[:, :k + 1]
            best, best_ids = np.take_along_axis(all_scores, rank, 1), np.take_along_axis(all_ids, rank, 1)
            valid = best_ids != query_ids[group.rows][:, None]
            if (valid.sum(1) >= k).all():
                worst = float(best[:, k - 1].min())
        for i, row in enumerate(group.rows):
            held = np.flatnonzero(best_ids[i] != query_ids[row])[:k]
            yield row, best_ids[i][held], best[i][held]


def _by_norm(vectors: pd.DataFrame, scale: int) -> Iterator[tuple[pd.DataFrame, bool]]:
    """Vectors whose scores fit 64 bits, and the others; with whether they are those others."""
    with np.errstate(over="ignore"):
        long = np.sqrt(((np.stack(vectors["v"]) * scale) ** 2).sum(1)) >= 2.0 ** 31 - 2.0 ** 20
    for which in (False, True):
        if (long == which).any():
            yield vectors[long == which], which


def search_long(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int,
                scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """As :func:`search`, for unscaled vectors whose scores need more than 64 bits on the way.

    Every pair is scored in whole numbers of any size. Scores end at 2**63 - 1 on both sides of zero.
    """
    whole = np.vectorize(lambda x: int(np.floor(x * scale)) if abs(x) < 2.0 ** 53 else int(x) * scale, otypes=[object])
    columns = whole(data).T
    for row, query in enumerate(queries):
        scores = np.clip(whole(query) @ columns, 1 - 2 ** 63, 2 ** 63 - 1).astype(np.int64)
        rank = np.lexsort((ids, -scores))
        rank = rank[ids[rank] != query_ids[row]][:k]
        yield row, ids[rank], scores[rank]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, block: int = BLOCK) -> DataFrame:
    """The ``k`` best matches of each query among all other vectors: query_id, rank, vec_id, score.

    Components are turned into ``floor(scale * x)``, and the score is the integer
    inner product. Ties go to the smaller vec_id. Fewer than ``k`` other vectors
    are all returned. Vectors that are null or hold a null or non-finite
    component take no part, nor do rows without a vec_id or vectors whose length
    differs from the query's. Rows that repeat a vec_id are one vector. Vectors
    of a norm of 2**31 or more after scaling are few in real data; they are
    compared with all others instead of through the trees.
    """
    whole = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.coalesce(F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    points = kept(vectors.where(F.col("vec_id").isNotNull() & usable & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"),
        F.size("embedding").alias("width"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .dropDuplicates(["vec_id"]), "vectors")
    sizes = points.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("asking")).first()
    parts, query_parts = (max(1, -(-sizes[c] // block)) for c in ("all", "asking"))
    spread = F.xxhash64("vec_id")
    data = points.withColumn("part", F.pmod(spread, F.lit(parts))) \
        .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))
    queries = points.where("asks").withColumn("query_part", F.pmod(spread, F.lit(query_parts)).cast("int")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def match(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})
        if left.empty or right.empty:
            return empty
        found = []
        for asking, long_query in _by_norm(left, scale):
            for others, long_data in _by_norm(right, scale):
                pair = np.stack(asking["v"]), asking["vec_id"].to_numpy(), np.stack(others["v"]), others["vec_id"].to_numpy()
                hits = search_long(*pair, k, scale) if long_query or long_data else \
                    search(np.floor(pair[0] * scale), pair[1], np.floor(pair[2] * scale), pair[3], k)
                found += [(pair[1][row], ids, scores.astype(np.int64)) for row, ids, scores in hits]
        return pd.DataFrame({"query_id": np.repeat([query for query, _, _ in found], [len(ids) for _, ids, _ in found]),
                             "vec_id": np.concatenate([ids for _, ids, _ in found]),
                             "score": np.concatenate([scores for _, _, scores in found])})

    keys = ["query_part", "part", "width"]
    matches = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(match, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every twentieth vector of ``embeddings``, the 20 best matches among all others."""
    return nearest(read(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
