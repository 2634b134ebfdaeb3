"""Groups of linked users equal those of a plain union-find over all rows."""

import pytest

from conftest import data_dir, duck
from tideline.operators.components import connected_components
from tideline.plans import logins


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_equal_union_find(spark, folder):
    base = data_dir(folder)
    rows = duck("SELECT user_id, ip, ts // 3600 AS hour FROM login_log", base)
    root = {u: u for u in rows.user_id.unique()}

    def find(u):
        while root[u] != u:
            u = root[u]
        return u

    for _, users in rows.dropna().groupby(["ip", "hour"]).user_id:
        for u in users:
            low, high = sorted((find(u), find(users.iloc[0])))
            root[high] = low
    groups = {u: find(u) for u in root}
    sizes = {g: list(groups.values()).count(g) for g in set(groups.values())}
    got = {r.user_id: (r.group_id, r.group_size) for r in logins.linked_accounts(spark, base).collect()}
    assert got == {u: (g, sizes[g]) for u, g in groups.items()}


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 60).selectExpr("id AS a", "id + 1 AS b")
    assert {(r.node, r.root) for r in connected_components(chain, "a", "b").collect()} == {(i, 1) for i in range(1, 61)}
