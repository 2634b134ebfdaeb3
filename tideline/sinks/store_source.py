"""Writing rows to keyed stores as a Spark data source with commit and abort.

``register_store`` makes a store available as ``df.write.format(name)``. Each task
opens one connection on its executor and sends bounded batches, each with several
attempts. What the tasks sent becomes visible when all of them are done, and never if
one fails for good. What finished tasks sent is then taken back.

A store is a class with the methods of :class:`StagedFiles`, the store that comes with
the library: it keeps batches as JSON lines in a folder that all tasks can open, from
where :func:`upsert_through_store` merges them into a keyed table. :class:`DatabaseRows`
sends the same batches to any DB-API connection.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from . import keyed_table
from .clients import _retry, batches, upsert_statement


@dataclass(frozen=True)
class Batching:
    """When a batch is sent, and how often it is tried."""

    rows: int = 16_384
    seconds: float | None = 3.0
    size: int | None = None
    attempts: int = 3
    pause: float = 0.5


#: Database tables: large batches, sent after three seconds at the latest.
DATABASE = Batching()
#: Search indexes: a bulk request of at most 1,000 documents or 1 MiB, after two seconds at the latest.
SEARCH_INDEX = Batching(rows=1000, seconds=2.0, size=1 << 20)


@dataclass
class Sent(WriterCommitMessage):
    """What one task sent: the store's receipt and the number of batches."""

    receipt: str | None
    batches: int


class _Writer(DataSourceWriter):
    def __init__(self, connect: Callable[[dict], object], options: dict, batching: Batching) -> None:
        self.connect, self.options, self.batching = connect, options, batching

    def write(self, rows: Iterator[Row]) -> Sent:
        rule, store, sent = self.batching, self.connect(self.options), 0
        try:
            records = (row.asDict(recursive=True) for row in rows)
            measure = (lambda r: len(json.dumps(r, default=str))) if rule.size else None
            for batch in batches(records, rule.rows, rule.seconds, measure, rule.size):
                _retry(lambda batch=batch: store.send(batch), rule.attempts, rule.pause)
                sent += 1
            return Sent(store.finish(), sent)
        except BaseException:
            store.discard([store.finish()])
            raise

    def commit(self, messages: list[Sent | None]) -> None:
        self.connect(self.options).publish([m.receipt for m in messages if m and m.receipt])

    def abort(self, messages: list[Sent | None]) -> None:
        self.connect(self.options).discard([m.receipt for m in messages if m and m.receipt])


def register_store(spark: SparkSession, name: str, connect: Callable[[dict], object], batching: Batching = DATABASE) -> None:
    """Make ``df.write.format(name).mode("append")`` send rows to the store that ``connect(options)`` opens."""

    class Store(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
            if overwrite:
                raise ValueError("a keyed store is changed by key; write with mode('append')")
            return _Writer(connect, dict(self.options), batching)

    spark.dataSource.register(Store)


class StagedFiles:
    """Batches as JSON lines: one file per task, moved to ``folder``/sent once all tasks are done.

    Each line is ``{"batch": number, "row": {...}}``. A batch that failed half-way is cut off before it is sent again.
    """

    def __init__(self, options: dict) -> None:
        self.folder = options["folder"].removeprefix("file:")
        self.path: str | None = None
        self.number = self.size = 0

    def send(self, batch: list[dict]) -> None:
        if self.path is None:
            os.makedirs(os.path.join(self.folder, "open"), exist_ok=True)
            self.path = os.path.join(self.folder, "open", f"{uuid.uuid4().hex}.json")
        lines = "".join(json.dumps({"batch": self.number, "row": row}) + "\n" for row in batch).encode()
        with open(self.path, "ab") as out:
            out.truncate(self.size)
            out.write(lines)
        self.size += len(lines)
        self.number += 1

    def finish(self) -> str | None:
        return self.path

    def publish(self, receipts: Sequence[str]) -> None:
        sent = os.path.join(self.folder, "sent")
        os.makedirs(sent, exist_ok=True)
        for path in receipts:
            if os.path.exists(path):
                os.replace(path, os.path.join(sent, os.path.basename(path)))

    def discard(self, receipts: Sequence[str | None]) -> None:
        for path in receipts:
            if path and os.path.exists(path):
                os.remove(path)


class DatabaseRows:
    """Upserts through a DB-API connection, one transaction per batch.

    Rows are keyed, so a repeated batch changes nothing; there is nothing to publish or take back.
    """

    def __init__(self, connection: object, table: str, columns: Sequence[str], keys: Sequence[str],
                 update_cols: Sequence[str] | None = None, dialect: str = "mysql") -> None:
        self.connection, self.columns = connection, list(columns)
        self.statement = upsert_statement(table, columns, keys, update_cols, dialect)

    def send(self, batch: list[dict]) -> None:
        try:
            self.connection.cursor().executemany(self.statement, [tuple(row[c] for c in self.columns) for row in batch])
            self.connection.commit()
        except Exception:
            self.connection.rollback()
            raise

    def finish(self) -> None:
        self.connection.close()

    def publish(self, receipts: Sequence[str]) -> None:
        self.connection.close()

    discard = publish


def upsert_through_store(spark: SparkSession, rows: DataFrame, root: str, keys: Sequence[str],
                         update_cols: Sequence[str] | None = None, batching: Batching = DATABASE,
                         connect: Callable[[dict], object] = StagedFiles) -> DataFrame:
    """Send ``rows``, one per key, in batches and merge what arrived into the keyed table at ``root``; returns that table.

    The batches lie in a new folder below ``root``, so that a repeated call merges equal rows again and changes nothing.
    """
    name = "tideline_staged_rows"
    folder = f"{root.rstrip('/')}/batches-{uuid.uuid4().hex}"
    register_store(spark, name, connect, batching)
    rows.write.format(name).mode("append").option("folder", folder).save()
    read = spark.read.schema(StructType().add("batch", "long").add("row", rows.schema))
    keyed_table.upsert(spark, root, read.json(f"{folder}/sent").select("row.*"), keys, update_cols=update_cols)
    return keyed_table.current(spark, root)
