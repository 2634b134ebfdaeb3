"""Writers from Spark partitions to external keyed stores.

Each writer runs inside ``foreachPartition``: it opens one client per task
through a factory (so connections are made on the executors, never pickled
from the driver), sends the task's rows in bounded batches, retries a failed
batch, and closes the client. Rows should first be reduced to the latest
row per key (:func:`tideline.sinks.keyed_table.latest_per_key`), which makes
every write idempotent: replaying a batch leaves the store unchanged.

Clients are duck-typed so any library can be plugged in:

- key-value store: ``pipeline()`` returning an object with ``set``,
  ``hset``, ``sadd`` and ``execute`` (the shape of common Redis clients);
- search index: ``bulk(actions)`` taking a list of index actions;
- database: a DB-API 2 connection (``cursor().executemany``, ``commit``).

Hosts and credentials are the caller's; nothing is hard-coded.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame

# Database batches: rows per batch, seconds before a partial batch is sent,
# attempts per batch.
JDBC_BATCH_ROWS = 16_384
JDBC_BATCH_SECONDS = 3.0
JDBC_RETRIES = 3

# Search-index bulk requests: actions, bytes and seconds before a flush.
BULK_ACTIONS = 3
BULK_BYTES = 1024 * 1024
BULK_SECONDS = 2.0


def _retry(fn: Callable[[], None], attempts: int, pause: float = 0.5) -> None:
    for i in range(attempts):
        try:
            fn()
            return
        except Exception:
            if i == attempts - 1:
                raise
            time.sleep(pause * (2 ** i))


def batches(rows: Iterable, max_rows: int, max_seconds: float | None = None,
            size_of: Callable[[object], int] | None = None,
            max_bytes: int | None = None) -> Iterator[list]:
    """Group ``rows`` into batches bounded by count, age and (optionally) bytes."""
    buf, nbytes, started = [], 0, time.monotonic()
    for r in rows:
        buf.append(r)
        nbytes += size_of(r) if size_of else 0
        full = len(buf) >= max_rows or (max_bytes is not None and nbytes >= max_bytes)
        old = max_seconds is not None and time.monotonic() - started >= max_seconds
        if full or old:
            yield buf
            buf, nbytes, started = [], 0, time.monotonic()
    if buf:
        yield buf


def write_key_values(df: DataFrame, key: str, value: str, client_factory: Callable[[], object],
                     hash_name: str | None = None, as_set: bool = False,
                     batch_rows: int = 1000, retries: int = 3) -> None:
    """Write ``(key, value)`` rows: ``SET key value``, ``HSET hash_name key value`` or ``SADD key value``."""

    def per_task(rows):
        client = client_factory()
        try:
            for batch in batches(((r[key], r[value]) for r in rows), batch_rows):
                def send(batch=batch):
                    pipe = client.pipeline()
                    for k, v in batch:
                        if as_set:
                            pipe.sadd(k, v)
                        elif hash_name is not None:
                            pipe.hset(hash_name, k, v)
                        else:
                            pipe.set(k, v)
                    pipe.execute()
                _retry(send, retries)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.select(key, value).foreachPartition(per_task)


def write_search_documents(df: DataFrame, doc_id: str, index: str,
                           client_factory: Callable[[], object],
                           max_actions: int = BULK_ACTIONS, max_bytes: int = BULK_BYTES,
                           max_seconds: float = BULK_SECONDS, retries: int = 3) -> None:
    """Index every row as a JSON document with id ``doc_id`` in bulk requests."""
    cols = df.columns

    def per_task(rows):
        client = client_factory()
        try:
            actions = ({"_index": index, "_id": r[doc_id],
                        "_source": {c: r[c] for c in cols if r[c] is not None}} for r in rows)
            for batch in batches(actions, max_actions, max_seconds,
                                 size_of=lambda a: len(json.dumps(a["_source"])), max_bytes=max_bytes):
                _retry(lambda batch=batch: client.bulk(batch), retries)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.foreachPartition(per_task)


def upsert_statement(table: str, cols: Sequence[str], keys: Sequence[str],
                     update_cols: Sequence[str] | None, dialect: str = "mysql") -> str:
    """Parameterised insert that updates ``update_cols`` (or replaces the row) on a key conflict."""
    marks = ", ".join(["%s"] * len(cols)) if dialect == "mysql" else ", ".join(["?"] * len(cols))
    names = ", ".join(cols)
    if update_cols is None:
        if dialect == "mysql":
            return f"REPLACE INTO {table} ({names}) VALUES ({marks})"
        update_cols = [c for c in cols if c not in keys]
    if dialect == "mysql":
        sets = ", ".join(f"{c} = VALUES({c})" for c in update_cols)
        return f"INSERT INTO {table} ({names}) VALUES ({marks}) ON DUPLICATE KEY UPDATE {sets}"
    sets = ", ".join(f"{c} = excluded.{c}" for c in update_cols)
    return (f"INSERT INTO {table} ({names}) VALUES ({marks}) "
            f"ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {sets}")


def write_jdbc_upsert(df: DataFrame, table: str, keys: Sequence[str],
                      connect: Callable[[], object], update_cols: Sequence[str] | None = None,
                      dialect: str = "mysql", batch_rows: int = JDBC_BATCH_ROWS,
                      batch_seconds: float = JDBC_BATCH_SECONDS, retries: int = JDBC_RETRIES) -> None:
    """Upsert rows into ``table`` with primary key ``keys``.

    ``update_cols`` set: insert new keys, and for existing keys change only
    those columns. ``update_cols`` None: replace the whole row. Batches of up
    to ``batch_rows`` rows or ``batch_seconds``, each committed with
    ``retries`` attempts.
    """
    cols = df.columns
    sql = upsert_statement(table, cols, keys, update_cols, dialect)

    def per_task(rows):
        conn = connect()
        try:
            for batch in batches((tuple(r[c] for c in cols) for r in rows), batch_rows, batch_seconds):
                def send(batch=batch):
                    cur = conn.cursor()
                    cur.executemany(sql, batch)
                    conn.commit()
                _retry(send, retries)
        finally:
            conn.close()

    df.foreachPartition(per_task)
