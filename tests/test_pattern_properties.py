"""Event patterns against brute force on random login sequences, and independence from partitioning."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tideline.operators import patterns

KEY, ORDER, FIELDS = ["user_id"], ["ts", "seq"], ["seq", "ts"]

# Random login rows: few users and seconds so ties in ts, runs and gaps are common.
events = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["fail", "success", "FAIL", None]), st.integers(0, 12)),
    min_size=0, max_size=30)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows, parts):
    data = [(i + 1, u, e, t) for i, (u, e, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, user_id long, event_type string, ts long")
    return (df.repartition(parts)
            .withColumn("is_fail", F.coalesce(F.col("event_type") == "fail", F.lit(False)))
            .withColumn("is_success", F.coalesce(F.col("event_type") == "success", F.lit(False))))


def _ordered(rows):
    """Per user, (seq, ts, event_type) in (ts, seq) order."""
    out = {}
    for i, (u, e, t) in enumerate(rows):
        out.setdefault(u, []).append((t, i + 1, e))
    return {u: [(s, t, e) for t, s, e in sorted(v)] for u, v in out.items()}


def _fixed_runs_brute(rows, n):
    got = []
    for u, seq_rows in _ordered(rows).items():
        fails = [s for s, _, e in seq_rows if e == "fail"]
        got += [(u, *fails[i:i + n]) for i in range(len(fails) - n + 1)]
    return sorted(got)


def _adjacent_fails_brute(rows, gap):
    got = []
    for u, seq_rows in _ordered(rows).items():
        for (s1, t1, e1), (s2, t2, e2) in zip(seq_rows, seq_rows[1:]):
            if e1 == "fail" and e2 == "fail" and t2 - t1 <= gap:
                got.append((u, s1, s2))
    return sorted(got)


def _every_later_brute(rows):
    got = []
    for u, seq_rows in _ordered(rows).items():
        for i, (s1, _, e1) in enumerate(seq_rows):
            if e1 == "fail":
                got += [(u, s1, s2) for s2, _, e2 in seq_rows[i + 1:] if e2 == "success"]
    return sorted(got)


@pytest.mark.parametrize("parts", [1, 5])
@SETTINGS
@given(rows=events)
def test_fixed_runs_match_brute_force(spark, parts, rows):
    runs = patterns.fixed_runs(_frame(spark, rows, parts), KEY, ORDER, "is_fail", 3, FIELDS)
    got = sorted((r["user_id"], *[x["seq"] for x in r["m"]]) for r in runs.collect())
    assert got == _fixed_runs_brute(rows, 3)


@pytest.mark.parametrize("parts", [1, 5])
@SETTINGS
@given(rows=events)
def test_adjacent_fails_match_brute_force(spark, parts, rows):
    steps = patterns.strict_sequence(_frame(spark, rows, parts), KEY, ORDER, ["is_fail", "is_fail"], FIELDS)
    close = steps.where(F.col("m")[1]["ts"] - F.col("m")[0]["ts"] <= 2)
    got = sorted((r["user_id"], r["m"][0]["seq"], r["m"][1]["seq"]) for r in close.collect())
    assert got == _adjacent_fails_brute(rows, 2)


@pytest.mark.parametrize("parts", [1, 5])
@SETTINGS
@given(rows=events)
def test_every_later_match_brute_force(spark, parts, rows):
    pairs = patterns.every_later(_frame(spark, rows, parts), KEY, ORDER, "is_fail", "is_success", FIELDS)
    got = sorted((r["user_id"], r["a_row"]["seq"], r["b_row"]["seq"]) for r in pairs.collect())
    assert got == _every_later_brute(rows)


def _sessions_brute(rows, gap):
    """Per user, (seq, session number) with a new session after a gap above ``gap``."""
    out = {}
    for u, seq_rows in _ordered(rows).items():
        n, reach = 0, None
        for s, t, _ in seq_rows:
            if reach is None or t > reach:
                n += 1
            reach = t + gap if reach is None else max(reach, t + gap)
            out[s] = (u, n)
    return out


@pytest.mark.parametrize("parts", [1, 5])
@SETTINGS
@given(rows=events)
def test_sessions_match_brute_force(spark, parts, rows):
    from tideline.operators import windows

    labelled = windows.sessionize(_frame(spark, rows, parts), KEY, "ts", "seq", F.col("ts") + 3,
                                  rows_per_bucket=4)
    got = {r["seq"]: (r["user_id"], r["session"]) for r in labelled.collect()}
    assert got == _sessions_brute(rows, 3)
