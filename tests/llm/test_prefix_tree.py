import hashlib
import random
from collections import defaultdict

from tideline.llm import prefix_tree


def slow_tree(conversations):
    """All nodes by direct replay; ``conversations`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node],
                     sum(not children[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows)


def rows_of(df):
    return sorted(map(tuple, df.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                                       "ends_sha256").collect()), key=lambda r: (r[0], r[1]))


def test_tree_equals_direct_replay_over_many_shards(spark, monkeypatch):
    """Made-up turns from a small vocabulary, so that beginnings, whole conversations and single turns repeat."""
    monkeypatch.setattr(prefix_tree, "SHARD", 7)
    monkeypatch.setattr(prefix_tree, "IDS_AT_ONCE", 5)
    rng = random.Random(5)
    conversations = {i: [(rng.choice(["user", ""]), rng.choice(["hi", "", "é🙂", "why"])) for _ in range(rng.choice([0, 1, 2, 3, 9]))]
                     for i in range(150)}
    conversations |= {i: [("user", "hi"), ("bot", "hello")] for i in range(1000, 1060)}
    rows = [(c, t, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None) for c in conversations] + [(None, 1, "user", "lost")]
    rng.shuffle(rows)
    got = prefix_tree.tree_with_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert rows_of(got) == slow_tree(conversations)


def test_tree_of_one_long_conversation_and_of_none(spark):
    rows = [(1, t, "user", str(t)) for t in range(3000)]
    schema = "conv_id long, turn long, role string, text string"
    got = rows_of(prefix_tree.tree_with_digests(spark.createDataFrame(rows, schema)))
    assert [r[1] for r in got] == list(range(3001)) and {r[5] for r in got} == {1}
    assert prefix_tree.tree_with_digests(spark.createDataFrame([], schema)).count() == 0
