"""As-of join to a control table: broadcast and bucketed forms against a brute-force lookup."""

import pytest
from pyspark.sql import functions as F

from tideline.operators import joins


def _brute(events, control):
    out = []
    for seq, t in events:
        best = None
        for ct, cseq, flag in control:
            if ct <= t and (best is None or (ct, cseq) > best[:2]):
                best = (ct, cseq, flag)
        out.append((seq, t, None if best is None else best[2]))
    return sorted(out)


@pytest.mark.parametrize("limit", [1_000, 0])
def test_as_of_join_matches_brute_force(spark, limit):
    # Odd rows: two control rows at the same time, an event before the first
    # control row, events exactly on a switch time and after the last one.
    events = [(1, 5), (2, 10), (3, 10), (4, 11), (5, 35), (6, 3_700_000), (7, 99)]
    control = [(10, 1, "a"), (10, 2, "b"), (30, 3, "c"), (3_600_500, 4, "d"), (40, 5, "e")]
    ev = spark.createDataFrame(events, "seq long, t long")
    ctl = spark.createDataFrame(control, "ct long, cseq long, flag string")
    got = joins.as_of_join(ev, ctl, "t", "ct", "cseq", max_broadcast_rows=limit)
    rows = sorted((r.seq, r.t, r.flag) for r in got.select("seq", "t", "flag").collect())
    assert rows == _brute(events, control)


@pytest.mark.parametrize("small", [True, False])
def test_validity_ranges_chain(spark, small):
    ctl = spark.createDataFrame([(10, 1), (10, 2), (30, 3)], "ct long, cseq long")
    got = sorted(tuple(r) for r in joins.validity_ranges(ctl, "ct", "cseq", small=small)
                 .select("cseq", "valid_from", "valid_to").collect())
    assert got == [(1, 10, 10), (2, 10, 30), (3, 30, None)]
