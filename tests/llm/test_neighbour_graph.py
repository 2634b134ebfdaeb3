import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tideline.llm import neighbour_graph


def table(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in vectors], "vec_id long, embedding array<float>")


def slow(vectors, k):
    """All pairs in double precision, ties to the smaller id."""
    rows = []
    for q, v in vectors:
        if q % 20 == 0:
            scored = sorted((-float(np.dot(np.float32(v).astype(float), np.float32(w).astype(float))), i) for i, w in vectors if i != q)
            rows += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return rows


def test_walk_over_many_blocks_finds_nine_in_ten(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "BLOCK_BITS", 7)
    rng = np.random.default_rng(4)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 12)))]
    got = neighbour_graph.approximate_nearest(table(spark, vectors), F.col("vec_id") % 20 == 0).collect()
    want = {(r[0], r[2]): r[3] for r in slow(vectors, 20)}
    assert len(got) == len(want)
    hits = [r for r in got if (r["query_id"], r["vec_id"]) in want]
    assert len(hits) >= 0.9 * len(want)
    assert all(abs(r["score"] - want[r["query_id"], r["vec_id"]]) < 1e-9 for r in hits)


def test_blocks_are_full_however_many_tasks_number_the_nodes(spark, monkeypatch):
    """A block for each of many small tasks would borrow nearly every vector of the table."""
    numbers, build = [], neighbour_graph.neighbour_graph

    def seen(nodes):
        numbers.extend(r["node"] for r in nodes.collect())
        return build(nodes)

    monkeypatch.setattr(neighbour_graph, "neighbour_graph", seen)
    many = {"spark.sql.shuffle.partitions": "23", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in many}
    vectors = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(5).normal(size=(200, 8)))]
    try:
        for key, value in many.items():
            spark.conf.set(key, value)
        got = neighbour_graph.approximate_nearest(table(spark, vectors), F.col("vec_id") % 20 == 0).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(numbers) == list(range(200))
    assert [tuple(r)[:3] for r in sorted(got)] == [r[:3] for r in slow(vectors, 20)]


def test_long_vectors_that_all_others_are_linked_with(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "BLOCK_BITS", 6)
    rows = np.random.default_rng(6).normal(size=(600, 8))
    rows[::100] *= 20
    vectors = [(i, v.tolist()) for i, v in enumerate(rows)]
    got = neighbour_graph.approximate_nearest(table(spark, vectors), F.col("vec_id") % 20 == 0).collect()
    want = {(r[0], r[2]) for r in slow(vectors, 20)}
    assert len(got) == len(want)
    assert len(want & {(r["query_id"], r["vec_id"]) for r in got}) >= 0.9 * len(want)


def test_copies_and_rows_that_take_no_part(spark):
    """Hundreds of equal vectors: the ones with the smallest ids are the nearest."""
    copies = [(i, [1.0, 2.0, 0.5]) for i in range(0, 300)]
    others = [(1000 + i, [0.1 * i, 1.0, -1.0]) for i in range(30)]
    odd = [(2000, None), (2020, [0.0, 0.0, 0.0]), (2040, [1.0, None, 1.0]), (2060, [float("nan"), 1.0, 1.0]), (2080, [float("inf"), 1.0, 1.0]),
           (None, [1.0, 1.0, 1.0]), (2100, []), (2120, [1.0])]
    got = neighbour_graph.approximate_nearest(table(spark, copies + others + odd), F.col("vec_id") % 20 == 0)
    assert [tuple(r)[:3] for r in sorted(got.collect())] == [r[:3] for r in slow(copies + others, 20)]


def test_few_vectors_and_none(spark):
    few = [(0, [1.0, 0.0]), (1, [0.5, 1.0]), (20, [0.2, 0.1])]
    got = neighbour_graph.approximate_nearest(table(spark, few), F.col("vec_id") % 20 == 0)
    assert [tuple(r)[:3] for r in sorted(got.collect())] == [r[:3] for r in slow(few, 20)]
    for vectors in ([], [(0, [1.0, 2.0])]):
        assert neighbour_graph.approximate_nearest(table(spark, vectors), F.lit(True)).count() == 0


def test_a_visit_brings_home_only_what_has_a_place_in_the_pool():
    vectors = np.array([[1, 0], [0.9, 0], [0.4, 1], [0.7, 1]], np.float16)
    hood = pd.DataFrame({"node": range(4), "small": [v.tobytes() for v in vectors], "met": [np.array([1, 2, 3]), None, None, None]})
    asking = pd.DataFrame({"query": [8, 9], "small": [vectors[0].tobytes()] * 2, "visits": [[0], [0]], "least": [0.6, None]})
    found = neighbour_graph._visit(asking, hood)
    assert sorted(zip(found["query"], found["node"])) == [(8, 1), (8, 3), (9, 1), (9, 2), (9, 3)]
