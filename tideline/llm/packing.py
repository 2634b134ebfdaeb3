"""Packing of token pieces into training sequences of fixed length.

How many pieces there are of each length says all that a packing needs. The plan
is therefore made from that table, which never has more rows than a sequence has
tokens, and only then are the pieces dealt to the places planned for their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.encoding import encoder
from tideline.llm.tables import kept, read

#: Parts in which the pieces of one length are counted, so that a very common length is shared out.
PARTS = 256


def _cutter(path: str, end_id: int, capacity: int, columns: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, rows, piece, start, length, crc = 0, [], [], [], [], []
            for encoded in encoder(path).encode(batch.column("text")):
                bounds = encoded.bounds.tolist()
                for first, last in zip(bounds, bounds[1:]):
                    ids = np.append(encoded.ids[first:last], end_id).astype("<u4")
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        piece.append(i)
                        start.append(a)
                        length.append(b - a)
                        crc.append(zlib.crc32(ids[a:b]))
                    row += 1
            whole = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(whole.column(i) for i in range(columns)), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                names=[*batch.schema.names[:columns], "piece", "start", "length", "ids_crc32"])

    return cut


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of the pieces of every document.

    A document is its token ids and ``end_id``. Only one longer than ``capacity``
    is cut, into full pieces after a first one with the rest.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _cutter(tokenizer, end_id, capacity, 1),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def _complement(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``."""
    if gap == 0:
        return ()
    if left[gap]:
        return (gap,)
    have = left > 0
    small = np.arange(1, gap // 2 + 1)
    pairs = small[have[small] & have[gap - small] & ((gap - small != small) | (left[small] > 1))]
    if len(pairs):
        return (gap - int(pairs[0]), int(pairs[0]))
    for first in np.flatnonzero(have[:gap])[::-1]:
        rest = gap - int(first)
        if 3 * first < gap:
            break
        left[first] -= 1
        small = np.arange(1, rest // 2 + 1)
        small = small[rest - small <= first]
        pairs = small[(left[small] > 0) & (left[rest - small] > 0) & ((rest - small != small) | (left[small] > 1))]
        left[first] += 1
        if len(pairs):
            return (int(first), rest - int(pairs[0]), int(pairs[0]))
    return None


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """How to combine ``counts[length]`` pieces: pairs of lengths and how many sequences have them.

    From the longest length down, one, two or three lengths that exactly fill
    the gap are taken as often as the counts allow. What has no exact complement
    goes best-fit into the sequence with the least sufficient gap.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1
            fill = _complement(left, capacity - length)
            left[length] += 1
            if fill is None:
                break
            used = (length, *fill)
            times = min(int(left[x]) // used.count(x) for x in set(used))
            for x in used:
                left[x] -= times
            plan.append((used, times))
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        while left[length]:
            gap = min((g for g, held in open_by_gap.items() if g >= length and held), default=None)
            if gap is None:
                used, times = (), int(left[length])
                fit = capacity // length
                times = max(1, times // fit) if times >= fit else 1
                used, gap = (length,) * min(fit, int(left[length])), capacity
                left[length] -= times * len(used)
            else:
                held, n = open_by_gap[gap].pop()
                times = min(n, int(left[length]))
                if times < n:
                    open_by_gap[gap].append((held, n - times))
                used = (*held, length)
                left[length] -= times
            open_by_gap.setdefault(capacity - sum(used), []).append((used, times))
    return plan + [x for held in open_by_gap.values() for x in held]


def _placer(plan: list[tuple[tuple[int, ...], int]], columns: int):
    """Rank r of a length goes to the r-th place planned for it."""
    places: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for used, times in plan:
        offset = 0
        for length in used:
            places.setdefault(length, []).append((times, sequence, offset))
            offset += length
        sequence += times
    length = np.array([k for k, v in places.items() for _ in v], np.int64)
    times, first, offset = (np.array([x[i] for v in places.values() for x in v], np.int64) for i in range(3))
    order = np.argsort(length, kind="stable")
    length, times, first, offset = length[order], times[order], first[order], offset[order]
    before = np.cumsum(times) - times
    of_length = np.zeros(max(places, default=0) + 2, np.int64)
    of_length[length[::-1]] = before[::-1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = of_length[batch.column("length").to_numpy()] + batch.column("rank").to_numpy()
            at = np.searchsorted(before, own, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(columns)), pa.array(first[at] + own - before[at]), pa.array(offset[at])],
                names=[*batch.schema.names[:columns], "sequence_id", "offset"])

    return place


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence each goes to, and where in it.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``). Sequences are
    filled without gaps from offset 0. An empty table gives an empty result.
    """
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).cast("int"))
    per_part = parted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counted = kept(per_part, "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = parted.withColumn("own", F.row_number().over(own)).join(before, ["length", "part"]) \
        .select(*pieces.columns, (F.col("own") - 1 + F.col("before")).alias("rank"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), "sequence_id long, offset long"])
    return ranked.mapInArrow(_placer(plan_sequences(counts), len(pieces.columns)), schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Every document as pieces placed in sequences of at most ``capacity`` tokens.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. A null
    text is empty and has the end id alone. Repeated rows are packed each for
    itself. ``tokenizer`` defaults to the byte-level file in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(kept(token_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 1,024 tokens."""
    return pack_documents(read(spark, base_dir, "documents"))
