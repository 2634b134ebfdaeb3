"""Keyed tables and store writers: last write wins, partial updates, replays change nothing."""

import json
import os
import sys
import uuid

from pyspark import cloudpickle

from tideline.sinks import clients, keyed_table


def test_latest_per_key_and_replay(spark, tmp_path):
    rows = [("a", 1, 10), ("a", 2, 30), ("b", 1, 5), ("a", 3, 60)]
    df = spark.createDataFrame(rows, "id string, seq long, vc long")
    root = str(tmp_path / "kv")
    keyed_table.upsert(spark, root, df, ["id"], order=["seq"])
    first = sorted(keyed_table.current(spark, root).collect())
    keyed_table.upsert(spark, root, df, ["id"], order=["seq"])
    assert sorted(keyed_table.current(spark, root).collect()) == first
    assert {r["id"]: r["vc"] for r in first} == {"a": 60, "b": 5}


def test_update_only_some_columns(spark, tmp_path):
    root = str(tmp_path / "t")
    keyed_table.upsert(spark, root, spark.createDataFrame([("a", 1, 10)], "id string, ts long, vc long"), ["id"])
    keyed_table.upsert(spark, root, spark.createDataFrame([("a", 9, 99), ("b", 2, 7)], "id string, ts long, vc long"),
                       ["id"], update_cols=["vc"])
    got = {r["id"]: (r["ts"], r["vc"]) for r in keyed_table.current(spark, root).collect()}
    assert got == {"a": (1, 99), "b": (2, 7)}


def test_batch_versions_rewrite_on_retry(spark, tmp_path):
    root = str(tmp_path / "v")
    one = spark.createDataFrame([("a", 1)], "k string, n long")
    two = spark.createDataFrame([("a", 2), ("b", 1)], "k string, n long")
    keyed_table.upsert(spark, root, one, ["k"], version=0)
    keyed_table.upsert(spark, root, two, ["k"], version=1)
    keyed_table.upsert(spark, root, two, ["k"], version=1)
    assert sorted(tuple(r) for r in keyed_table.current(spark, root).collect()) == [("a", 2), ("b", 1)]


class FileLog:
    """A stand-in store client that appends every call to a file (made up for the test)."""

    def __init__(self, folder, fail_first=False):
        self.path = os.path.join(folder, uuid.uuid4().hex)
        self.fail_first = fail_first
        self.calls = 0

    def _log(self, rec):
        with open(self.path, "a") as f:
            f.write(json.dumps(rec) + "\n")

    def pipeline(self):
        outer = self

        class Pipe:
            def __init__(self):
                self.ops = []

            def set(self, k, v):
                self.ops.append(["set", k, v])

            def hset(self, h, k, v):
                self.ops.append(["hset", h, k, v])

            def sadd(self, k, v):
                self.ops.append(["sadd", k, v])

            def execute(self):
                outer.calls += 1
                if outer.fail_first and outer.calls == 1:
                    raise ConnectionError("made-up transient failure")
                outer._log({"batch": self.ops})

        return Pipe()

    def bulk(self, actions):
        self._log({"bulk": actions})

    def close(self):
        self._log({"closed": True})


# The stand-in client runs inside Spark's Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _read(folder):
    out = []
    for f in os.listdir(folder):
        with open(os.path.join(folder, f)) as fh:
            out += [json.loads(line) for line in fh]
    return out


def test_key_value_writer_batches_and_retries(spark, tmp_path):
    folder = str(tmp_path / "log")
    os.makedirs(folder)
    df = spark.createDataFrame([(f"k{i}", f"v{i}") for i in range(10)], "k string, v string").coalesce(1)
    clients.write_key_values(df, "k", "v", lambda: FileLog(folder, fail_first=True), batch_rows=4)
    recs = _read(folder)
    batches = [r["batch"] for r in recs if "batch" in r]
    assert [len(b) for b in batches] == [4, 4, 2]
    assert any("closed" in r for r in recs)
    clients.write_key_values(df, "k", "v", lambda: FileLog(folder), hash_name="totals")
    assert any(op[0] == "hset" and op[1] == "totals" for r in _read(folder) if "batch" in r for op in r["batch"])


def test_search_writer_flushes_every_three_actions(spark, tmp_path):
    folder = str(tmp_path / "idx")
    os.makedirs(folder)
    df = spark.createDataFrame([(f"s{i}", i, None) for i in range(7)], "id string, ts long, vc long").coalesce(1)
    clients.write_search_documents(df, "id", "sensors", lambda: FileLog(folder))
    bulks = [r["bulk"] for r in _read(folder) if "bulk" in r]
    assert [len(b) for b in bulks] == [3, 3, 1]
    assert bulks[0][0]["_id"] == "s0" and "vc" not in bulks[0][0]["_source"]


def test_upsert_statements():
    assert clients.upsert_statement("t", ["id", "ts", "vc"], ["id"], ["vc"]) == \
        "INSERT INTO t (id, ts, vc) VALUES (%s, %s, %s) ON DUPLICATE KEY UPDATE vc = VALUES(vc)"
    assert clients.upsert_statement("t", ["id", "ts", "vc"], ["id"], None).startswith("REPLACE INTO t")
    assert "ON CONFLICT (id) DO UPDATE SET vc = excluded.vc" in \
        clients.upsert_statement("t", ["id", "ts", "vc"], ["id"], ["vc"], dialect="ansi")
