"""The tree of all beginnings that conversations share.

Conversations are cut into shards. In a shard, every (position, turn) has a bitset
of the conversations that hold this turn there. Walking down from the root, the
bitset of a node and those of the next turns give its children, its members and
the conversations that end at it. Nodes that several shards found are then merged
by the digest of their turns, so that no opening, however common, needs one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.tables import kept

#: Different conversations of a shard, and the turns at which a shard is closed earlier.
SHARD = 4096
SHARD_TURNS = 200_000
#: Conversation ids that are joined to one text before the digest of a list.
IDS_AT_ONCE = 10_000
ROOT = bytes(16)

_NODES = "shard long, node binary, parent binary, depth long, conv_id long, n_convs long, last_size long, ends boolean"


def _node_below(parent: bytes, turn: bytes) -> bytes:
    return hashlib.md5(parent + turn).digest()


def shard_nodes(turns: list[list[bytes]], sizes: list[list[int]], first_ids: list[int],
                copies: list[int]) -> Iterator[tuple[bytes, bytes | None, int, int, int, int, bool]]:
    """The nodes of a shard of different conversations, parents first.

    Each is (node, parent, depth, smallest conversation, conversations, size of its last turn, whether one ends at it).
    """
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for row, own in enumerate(turns):
        bit = 1 << row
        ending[len(own)] = ending.get(len(own), 0) | bit
        for place in enumerate(own):
            postings[place] = postings.get(place, 0) | bit
    stack = [(ROOT, None, 0, (1 << len(turns)) - 1, 0)]
    while stack:
        node, parent, depth, members, size = stack.pop()
        rows, left = [], members
        while left:
            low = left & -left
            rows.append(low.bit_length() - 1)
            left ^= low
        ends = members & ending.get(depth, 0)
        yield node, parent, depth, min(first_ids[r] for r in rows), sum(copies[r] for r in rows), size, ends != 0
        left = members & ~ends
        while left:
            row = (left & -left).bit_length() - 1
            turn = turns[row][depth]
            child = members & postings[depth, turn]
            stack.append((_node_below(node, turn), node, depth + 1, child, sizes[row][depth]))
            left &= ~child


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def close(held: list[dict]) -> pa.RecordBatch:
        found = [*zip(*shard_nodes(*([row[c] for row in held] for c in ("turns", "sizes", "conv_id", "copies"))))]
        # A shard is named after its first conversation, which is in no other.
        shard = int.from_bytes(held[0]["tail"][:8], "little", signed=True)
        kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 4, pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([shard] * len(found[0]), pa.int64()), *map(pa.array, found, kinds)],
                                          [part.split()[0] for part in _NODES.split(", ")])

    held, turns = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            held.append(row)
            turns += len(row["turns"])
            if len(held) == SHARD or turns >= SHARD_TURNS:
                yield close(held)
                held, turns = [], 0
    if held:
        yield close(held)


def _below(nodes: pd.DataFrame) -> pd.DataFrame:
    """Sums over the subtrees of one shard's nodes."""
    nodes = nodes.sort_values("depth", ascending=False, kind="stable")
    place = pd.Series(np.arange(len(nodes)), index=nodes["node"])
    parents = place.reindex(nodes["parent"]).fillna(-1).astype(int).to_numpy()
    sums = nodes[["n_leaves", "saved_tokens"]].to_numpy().copy()
    starts = np.flatnonzero(np.diff(nodes["depth"].to_numpy(), prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(nodes)]):
        if parents[start] >= 0:
            np.add.at(sums, parents[start:stop], sums[start:stop])
    return pd.DataFrame({"node": nodes["node"].to_numpy(), "n_leaves": sums[:, 0], "saved_tokens": sums[:, 1]})


def prefix_tree(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the tree, and where each conversation ends.

    ``turns`` needs conv_id, turn (order in the conversation), role and text. A row
    without a turn number adds no turn, but makes its conversation known, so that one
    without turns ends at the root. Null roles and texts are empty; turns of equal
    number go by role, then by a digest of the text; rows without a conv_id take no
    part. Conversations with equal turns are members of the same nodes. The turns of
    one conversation are handled as a whole.

    Nodes: node, parent, conv_id (smallest member), depth, parent_conv_id, n_convs
    (members), n_children, n_leaves (childless nodes at or below it), saved_tokens
    (characters of repeated turns at or below it). Ends: node, conv_id. Without
    conversations both are empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    whole = kept(turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.when(F.col("turn").isNotNull(), F.struct("turn", role.alias("role"), key.alias("key"), F.length(text).alias("size"))).alias("t"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
        .select("conv_id", F.col("t.key").alias("turns"), F.col("t.size").cast("array<long>").alias("sizes")), "conversations")
    tail = F.aggregate("turns", F.lit(ROOT), lambda node, turn: F.unhex(F.md5(F.concat(node, turn))))
    ends = whole.select(tail.alias("node"), "conv_id")
    different = whole.groupBy(tail.alias("tail")).agg(
        F.min_by(F.struct("turns", "sizes"), "conv_id").alias("own"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    parts = kept(different.select("tail", "own.*", "conv_id", "copies").repartitionByRange("turns").sortWithinPartitions("turns")
                 .mapInArrow(_shards, _NODES), "shards")
    merged = parts.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("last_size").alias("last_size"),
        F.min("shard").alias("shard"))
    children = merged.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = kept(merged.join(children, "node", "left").fillna(0, ["n_children"]), "nodes")
    # Each node counts in one of its shards; what lies below it is then summed over all shards that hold it.
    own = nodes.select("node", "shard", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("last_size")).alias("saved_tokens"))
    valued = parts.select("shard", "node", "parent", "depth").join(own, ["shard", "node"], "left") \
        .fillna(0, ["n_leaves", "saved_tokens"])
    sums = valued.groupBy("shard").applyInPandas(_below, "node binary, n_leaves long, saved_tokens long") \
        .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(sums, "node").join(above, "parent", "left").select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return tree, ends


def list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, ascending and joined by commas: columns node, ends_sha256.

    The ids are joined in parallel; only the joined texts of a node meet in one task, which holds one of them at a time.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("node").to_numpy(zero_copy_only=False)
            ids = batch.column("conv_id").to_numpy()
            cuts = np.union1d(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), np.arange(0, len(ids), IDS_AT_ONCE))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[cuts], pa.binary()), pa.array(ids[cuts]),
                 pa.array([",".join(map(str, own.tolist())) for own in np.split(ids, cuts[1:])])], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["node"] != node:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = row["node"], hashlib.sha256()
                else:
                    state.update(b",")
                state.update(row["ids"].encode())
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in done], _DIGESTS)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], _DIGESTS)

    parts = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id") \
        .mapInArrow(joined, "node binary, first long, ids string")
    return parts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


_DIGESTS = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])


def tree_with_digests(turns: DataFrame) -> DataFrame:
    """The nodes of ``prefix_tree`` with a digest of the conversations that end at each, in place of the nodes' own keys."""
    tree, ends = prefix_tree(turns)
    nothing = hashlib.sha256().hexdigest()
    return tree.join(list_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
