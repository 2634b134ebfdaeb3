"""The store data source: batch sizes, flush times, attempts, commit, abort and replays."""

import glob
import json
import os
import sys
import time
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import Row

from tideline.sinks import keyed_table
from tideline.sinks.store_source import Batching, DatabaseRows, StagedFiles, _Writer, register_store, upsert_through_store

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sent(folder):
    return [[json.loads(line) for line in open(path)] for path in glob.glob(f"{folder}/sent/*.json")]


def test_batches_are_bounded_and_rows_arrive_once(spark, tmp_path):
    register_store(spark, "bounded", StagedFiles, Batching(rows=7))
    spark.range(50).repartition(3).write.format("bounded").mode("append").option("folder", str(tmp_path)).save()
    files = sent(tmp_path)
    assert sorted(line["row"]["id"] for lines in files for line in lines) == list(range(50))
    sizes = [n for lines in files for n in Counter(line["batch"] for line in lines).values()]
    assert max(sizes) == 7 and not os.listdir(tmp_path / "open")


class Unsteady(StagedFiles):
    """Made up for the test: fails ``fails`` times on every batch, after writing half of it."""

    def send(self, batch):
        tried = self.tried = getattr(self, "tried", 0) + 1
        if tried <= int(self.options_fails):
            self.path and open(self.path, "ab").write(b'{"half')
            raise OSError("store is busy")
        self.tried = 0
        super().send(batch)

    def __init__(self, options):
        super().__init__(options)
        self.options_fails = options["fails"]


def test_a_batch_gets_three_attempts(spark, tmp_path):
    register_store(spark, "unsteady", Unsteady, Batching(rows=10, attempts=3, pause=0.0))
    write = spark.range(30).coalesce(2).write.format("unsteady").mode("append")
    write.option("folder", str(tmp_path / "two")).option("fails", "2").save()
    assert sorted(line["row"]["id"] for lines in sent(tmp_path / "two") for line in lines) == list(range(30))
    with pytest.raises(Exception, match="store is busy"):
        write.option("folder", str(tmp_path / "three")).option("fails", "3").save()
    assert not sent(tmp_path / "three")


class FailsLate(StagedFiles):
    """Made up for the test: refuses rows from 90 on."""

    def send(self, batch):
        if any(row["id"] >= 90 for row in batch):
            raise OSError("disk full")
        super().send(batch)


def test_one_failed_task_keeps_everything_hidden(spark, tmp_path):
    register_store(spark, "fails_late", FailsLate, Batching(rows=5, attempts=1))
    with pytest.raises(Exception, match="disk full"):
        spark.range(0, 100, 1, 4).write.format("fails_late").mode("append").option("folder", str(tmp_path)).save()
    assert not sent(tmp_path)


def test_partial_batches_leave_after_the_flush_time(tmp_path):
    def slow_rows():
        for i in range(4):
            time.sleep(0.06)
            yield Row(id=i)

    message = _Writer(StagedFiles, {"folder": str(tmp_path)}, Batching(rows=1000, seconds=0.1)).write(slow_rows())
    assert message.batches == 2


def test_replay_changes_nothing_and_updates_keep_other_columns(spark, tmp_path):
    root = str(tmp_path / "store")
    first = spark.createDataFrame([("a", 1, 10), ("b", 2, None), ("é\n\"", 3, 5)], "id string, ts long, vc long")
    for _ in range(2):
        got = upsert_through_store(spark, first, root, ["id"], update_cols=["vc"])
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, first.collect()))
    upsert_through_store(spark, spark.createDataFrame([("a", 9, 11)], first.schema), root, ["id"], update_cols=["vc"])
    assert {r["id"]: (r["ts"], r["vc"]) for r in keyed_table.current(spark, root).collect()}["a"] == (1, 11)
    empty = upsert_through_store(spark, first.limit(0), str(tmp_path / "none"), ["id"])
    assert empty.count() == 0


class Connection:
    """Made up for the test: records statements and fails the first one."""

    def __init__(self):
        self.log, self.failed = [], False

    def cursor(self):
        return self

    def executemany(self, statement, rows):
        self.log.append((statement, rows))
        if not self.failed:
            self.failed = True
            raise OSError("gone away")

    def commit(self):
        self.log.append("commit")

    def rollback(self):
        self.log.append("rollback")

    def close(self):
        self.log.append("close")


def test_database_rows_roll_back_and_try_again():
    connection = Connection()
    connect = lambda options: DatabaseRows(connection, "totals", ["id", "vc"], ["id"], ["vc"], "postgres")
    _Writer(connect, {}, Batching(rows=2, pause=0.0)).write(iter([Row(vc=1, id="a"), Row(vc=2, id="b"), Row(vc=3, id="c")]))
    upsert = "INSERT INTO totals (id, vc) VALUES (?, ?) ON CONFLICT (id) DO UPDATE SET vc = excluded.vc"
    two, one = (upsert, [("a", 1), ("b", 2)]), (upsert, [("c", 3)])
    assert connection.log == [two, "rollback", two, "commit", one, "commit", "close"]
