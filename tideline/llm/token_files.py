"""Token ids in compressed files with random access to single documents.

Documents are written in ascending doc_id order, in shards. Each shard is
compressed by Re-Pair: the most frequent pairs of neighbouring ids are replaced
by new symbols, again and again, until no pair is frequent. A shard stores its
rules and the expanded length of each symbol, so the ids of one document are
found and decoded without reading the others.

One row of the written dataset is one shard, and Spark commits it like any other
output, so the files can lie in any store that Spark writes to:

- ``part``, ``shard``: position in the order of shards;
- ``n_ids``: ids in the shard, expanded;
- ``doc_ids``; ``sizes``: each document's ids; ``symbols``: where its symbols begin, and their end;
- ``payload``: the symbols as little-endian integers of ``width`` bytes;
- ``rules``: two symbols per rule; rule ``i`` defines symbol ``first_rule + i``;
- ``lengths``: expanded length of each rule's symbol.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm import text as tx
from tideline.llm.encoding import encoder
from tideline.llm.tables import read
from tideline.session import scratch_path

SHARD_IDS = 4_000_000
_SCHEMA = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("sizes", pa.list_(pa.int64())), ("symbols", pa.list_(pa.int64())), ("width", pa.int32()), ("payload", pa.binary()),
    ("first_rule", pa.int32()), ("rules", pa.list_(pa.int32())), ("lengths", pa.list_(pa.int64()))])
_SPARK_SCHEMA = ("part int, shard int, n_ids long, doc_ids array<long>, sizes array<long>, symbols array<long>, width int, "
                 "payload binary, first_rule int, rules array<int>, lengths array<long>")


def compress(ids: np.ndarray, bounds: np.ndarray, vocabulary: int, least: int = 32,
             rounds: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over one shard: the symbols, each document's bounds among them, and the rules.

    Every round replaces the most frequent pairs at once. Pairs never cross from
    one document to the next. New symbols end at 65,535 while the vocabulary
    lies below, so that a symbol takes two bytes.
    """
    most = (1 << 16) - vocabulary if vocabulary < 1 << 16 else 1 << 16
    symbols, bounds, rules = ids.astype(np.int64), bounds.copy(), np.zeros((0, 2), np.int64)
    for _ in range(rounds):
        room = most - len(rules)
        if room <= 0 or len(symbols) < 2:
            break
        pairs = symbols[:-1] << 20 | symbols[1:]
        last = bounds[1:-1]
        pairs[last[(last > 0) & (last < len(symbols))] - 1] = -1
        slots = (pairs * 0x9E3779B1 >> 12) & 0xFFFFF
        often = np.flatnonzero((np.bincount(slots, minlength=1 << 20) >= least)[slots])
        often = often[pairs[often] >= 0]
        distinct, counts = np.unique(pairs[often], return_counts=True)
        chosen = np.argsort(-counts, kind="stable")[:min(room, max(256, most // 4))]
        chosen = np.sort(distinct[chosen[counts[chosen] >= least]])
        if not len(chosen):
            break
        rank = np.minimum(np.searchsorted(chosen, pairs[often]), len(chosen) - 1)
        hit = chosen[rank] == pairs[often]
        at, rank = often[hit], rank[hit]
        first_of_run = np.ones(len(at), bool)
        first_of_run[1:] = at[1:] != at[:-1] + 1
        run_start = np.maximum.accumulate(np.where(first_of_run, np.arange(len(at)), 0))
        every_other = (np.arange(len(at)) - run_start) % 2 == 0
        at, rank = at[every_other], rank[every_other]
        symbols[at] = vocabulary + len(rules) + rank
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        bounds -= np.searchsorted(at + 1, bounds)
        symbols = symbols[stay]
        rules = np.concatenate([rules, np.column_stack([chosen >> 20, chosen & 0xFFFFF])])
    return symbols, bounds, rules


def expansions(rules: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of every symbol: where they begin, how many they are, and all of them in a row."""
    ids = [[i] for i in range(0)]
    for left, right in rules.tolist():
        ids.append((ids[left - first_rule] if left >= first_rule else [left])
                   + (ids[right - first_rule] if right >= first_rule else [right]))
    sizes = np.concatenate([np.ones(first_rule, np.int64), np.fromiter(map(len, ids), np.int64, len(ids))])
    flat = np.concatenate([np.arange(first_rule), np.fromiter((x for own in ids for x in own), np.int64, int(sizes[first_rule:].sum()))])
    return np.cumsum(sizes) - sizes, sizes, flat


def _writer(path: str, end_id: int, shard_ids: int):
    def shard_row(part: int, shard: int, doc_ids: list, parts: list[np.ndarray], vocabulary: int) -> pa.RecordBatch:
        sizes = np.array([len(p) for p in parts], np.int64)
        ids = np.concatenate(parts)
        symbols, bounds, rules = compress(ids, np.concatenate([[0], np.cumsum(sizes)]), vocabulary)
        width = 2 if vocabulary + len(rules) <= 1 << 16 else 4
        _, lengths, _ = expansions(rules, vocabulary)
        return pa.RecordBatch.from_pylist([{
            "part": part, "shard": shard, "n_ids": len(ids), "doc_ids": doc_ids, "sizes": sizes, "symbols": bounds,
            "width": width, "payload": symbols.astype(f"<u{width}").tobytes(), "first_rule": vocabulary,
            "rules": rules.ravel(), "lengths": lengths[vocabulary:]}], schema=_SCHEMA)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, shard, held, doc_ids, parts = TaskContext.get().partitionId(), 0, 0, [], []
        vocabulary = encoder(path).tokenizer.get_vocab_size()
        for batch in batches:
            names, row = batch.column("doc_id").to_pylist(), 0
            for encoded in encoder(path).encode(batch.column("text")):
                bounds = encoded.bounds.tolist()
                for first, last in zip(bounds, bounds[1:]):
                    doc_ids.append(names[row])
                    parts.append(np.append(encoded.ids[first:last], np.int32(end_id)))
                    held += len(parts[-1])
                    row += 1
                    if held >= shard_ids:
                        yield shard_row(part, shard, doc_ids, parts, vocabulary)
                        shard, held, doc_ids, parts = shard + 1, 0, [], []
        if parts:
            yield shard_row(part, shard, doc_ids, parts, vocabulary)

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, shard_ids: int = SHARD_IDS) -> None:
    """Encode every text, end it with ``end_id`` and write the shards to ``path``, which must not exist.

    Documents come in ascending doc_id order, nulls first; rows with the same
    doc_id follow the order of their text's hash. A null text is empty. Other
    columns are ignored.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(_writer(tokenizer, end_id, shard_ids), _SPARK_SCHEMA).write.parquet(path)


def decode_document(shard: dict, i: int, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` up to ``last`` (by default all) of document ``i`` of a shard.

    The stored lengths tell where the ids of each symbol begin, so only rules
    that reach into the wanted range are expanded.
    """
    vocabulary, rules = shard["first_rule"], np.reshape(shard["rules"], (-1, 2)).astype(np.int64)
    lengths = np.append(np.asarray(shard["lengths"], np.int64), 1)

    def size(symbols: np.ndarray) -> np.ndarray:
        return lengths[np.where(symbols < vocabulary, len(rules), symbols - vocabulary)]

    symbols = np.frombuffer(shard["payload"], f"<u{shard['width']}")[shard["symbols"][i]:shard["symbols"][i + 1]].astype(np.int64)
    at = np.cumsum(size(symbols)) - size(symbols)
    first, last, _ = slice(first, last).indices(int(size(symbols).sum()))
    ids = np.zeros(max(last - first, 0), np.int32)
    while len(symbols):
        wanted = (at < last) & (at + size(symbols) > first)
        symbols, at = symbols[wanted], at[wanted]
        plain = symbols < vocabulary
        ids[at[plain] - first] = symbols[plain]
        left, right = rules[symbols[~plain] - vocabulary].T
        symbols, at = np.concatenate([left, right]), np.concatenate([at[~plain], at[~plain] + size(left)])
    return ids


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard = {name: batch.column(name)[row] for name in batch.schema.names}
            plain = lambda name: shard[name].values.to_numpy()
            starts, sizes, flat = expansions(plain("rules").reshape(-1, 2).astype(np.int64), shard["first_rule"].as_py())
            symbols = np.frombuffer(shard["payload"].as_buffer(), f"<u{shard['width'].as_py()}")
            ids = flat[tx.runs_at(starts[symbols], sizes[symbols])].astype("<u4")
            ends = np.cumsum(plain("sizes"))
            firsts = ends - plain("sizes")
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, shard[k].as_py(), np.int32)) for k in ("part", "shard")]
                + [shard["doc_ids"].values, pa.array(firsts), pa.array(ends - firsts),
                   pa.array([zlib.crc32(ids[a:b]) for a, b in zip(firsts.tolist(), ends.tolist())], pa.int64())],
                names=["part", "shard", "doc_id", "first", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of written shards: doc_id, start (ids before it), n_tokens and ids_crc32, from the decoded ids."""
    shards = spark.read.schema(_SPARK_SCHEMA).parquet(path)
    in_parts = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    over_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(over_parts), F.lit(0)).alias("parts_before"))
    before = shards.select("part", "shard", F.coalesce(F.sum("n_ids").over(in_parts), F.lit(0)).alias("before")) \
        .join(parts, "part").select("part", "shard", (F.col("before") + F.col("parts_before")).alias("before"))
    docs = shards.mapInArrow(_reader, "part int, shard int, doc_id long, first long, n_tokens long, ids_crc32 long")
    return docs.join(before, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` as token files, read back: start, length and checksum of each document's ids."""
    path = f"{scratch_path(spark, 'token-files')}/data"
    write_token_files(read(spark, base_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path)
