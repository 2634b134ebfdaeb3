"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

A document is its set of distinct five-word shingles. Each set is sketched by
rounds of hashed bin placement: in every round each shingle falls into one bin
with one value, and a bin keeps its first round's least value. Most bins fill in
the first rounds; whatever is left is filled by rounds that send every shingle
to one given bin, so every coordinate gets a value. Two sketches agree in a
share of coordinates that is concentrated around the sets' similarity.

Documents whose sketches agree in a whole band meet in a bucket. Inside a
bucket the full shingle sets are compared, so no pair below the limit is linked.
At similarity 0.75 a pair misses all 32 bands of 4 coordinates once in 200,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import text as tx
from tideline.llm.components import connected_components
from tideline.llm.tables import kept, read

BANDS, BAND_ROWS = 32, 4
BINS = BANDS * BAND_ROWS
_BIN_BITS, _ROUND_BITS = 7, 8
_BIN_SHIFT = np.uint64(64 - _BIN_BITS)
_ROUND_SHIFT = np.uint64(64 - _BIN_BITS - _ROUND_BITS)
_VALUE = np.uint64((1 << (64 - _BIN_BITS - _ROUND_BITS)) - 1)
_SEEDS = tx.stream(3, 2 * BINS)
_BIN_STARTS = np.arange(BINS, dtype=np.uint64) << _BIN_SHIFT
_BAND_WEIGHTS = tx.stream(5, BAND_ROWS) | np.uint64(1)
#: Sets of a bucket that one task compares with as many others.
BLOCK = 256


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The filled bins of a non-empty shingle set."""
    out = np.zeros(BINS, np.uint64)
    empty = np.ones(BINS, bool)
    done = 0
    while done < BINS and empty.any():
        rounds = min(BINS - done, max(1, -(-7 * BINS // len(shingles))))
        placed = tx.mix(shingles[None, :] ^ _SEEDS[done:done + rounds, None])
        numbers = np.arange(done, done + rounds, dtype=np.uint64)[:, None] << _ROUND_SHIFT
        keys = np.sort(((placed >> _BIN_SHIFT << _BIN_SHIFT) | numbers | (placed & _VALUE)).ravel())
        first = keys[np.minimum(np.searchsorted(keys, _BIN_STARTS), len(keys) - 1)]
        fill = empty & (first >> _BIN_SHIFT << _BIN_SHIFT == _BIN_STARTS)
        out[fill] = first[fill]
        empty &= ~fill
        done += rounds
    for b in np.flatnonzero(empty):
        out[b] = tx.mix(shingles ^ _SEEDS[BINS + b]).min()
    return out


def _signer(shingle_words: int):
    schema = pa.schema([("doc_id", pa.int64()), ("text_id", pa.int64()), ("set_id", pa.int64()),
                        ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            ids, sizes, sketches = [], [], []
            for _, offsets, data in tx.byte_slices(batch.column("text")):
                for own in tx.shingle_sets(tx.hash_words(data, offsets), shingle_words):
                    sizes.append(len(own))
                    if len(own):
                        ids.append(int(tx.mix(own + np.uint64(len(own))).sum(dtype=np.uint64).astype(np.int64)))
                        sketches.append(sketch(own))
                    else:
                        ids.append(None)
            filled = np.array(sizes, np.int64) > 0
            bands = np.zeros((0, BANDS), np.uint64)
            if sketches:
                rows = np.array(sketches).reshape(-1, BANDS, BAND_ROWS)
                bands = tx.mix((rows * _BAND_WEIGHTS).sum(2, dtype=np.uint64) + numbers)
            ends = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), pa.array(ids, pa.int64()),
                 pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64)))], schema=schema)

    return sign


def _linker(shingle_words: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links_of(ids: list[int], sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each set of a block with the least set it is connected to there."""
        ids, firsts = np.unique(np.array(ids, np.int64), return_index=True)
        sets = [sets[i] for i in firsts]
        n = len(sets)
        sizes = np.array([len(s) for s in sets])
        if n < 2:
            return ids[:0], ids[:0]
        owner = np.repeat(np.arange(n), sizes)
        values = np.concatenate(sets)
        order = np.argsort(values)
        values, owner = values[order], owner[order]
        fresh = np.concatenate([[True], values[1:] != values[:-1]])
        column = np.cumsum(fresh) - 1
        common = np.bincount(column)[column] > 1
        owner, column = owner[common], column[common]
        _, column = np.unique(column, return_inverse=True)
        shared = np.zeros((n, n), np.float32)
        width = 8192
        cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + width + 1, width))
        for start, stop in zip(cuts, cuts[1:]):
            block = np.zeros((n, width), np.float32)
            block[owner[start:stop], column[start:stop] % width] = 1
            shared += block @ block.T
        linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        np.fill_diagonal(linked, True)
        label = np.arange(n)
        while True:
            least = np.where(linked, label[None, :], n).min(1)
            if (least == label).all():
                break
            label = least
        moved = label != np.arange(n)
        return ids[moved], ids[label[moved]]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches come sorted by block; a block may go on in the next batch."""
        current, ids, sets = None, [], []
        for batch in batches:
            found_a, found_b = [], []
            blocks, set_ids = batch.column("block").to_pylist(), batch.column("set_id").to_pylist()
            row = 0
            for _, offsets, data in tx.byte_slices(batch.column("text")):
                for own in tx.shingle_sets(tx.hash_words(data, offsets), shingle_words):
                    if blocks[row] != current:
                        for out, part in zip((found_a, found_b), links_of(ids, sets) if len(ids) > 1 else ((), ())):
                            out.extend(part)
                        current, ids, sets = blocks[row], [], []
                    ids.append(set_ids[row])
                    sets.append(own)
                    row += 1
            yield pa.RecordBatch.from_arrays([pa.array(found_a, pa.int64()), pa.array(found_b, pa.int64())],
                                             schema=schema)
        if len(ids) > 1:
            a, b = links_of(ids, sets)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=schema)

    return link


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document with its group: doc_id, n_shingles, component_id, kept.

    Documents are linked when their shingle sets have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest doc_id reachable by
    links, and ``kept`` marks the document that has it.

    Equal sets are joined first, by their hash, so thousands of exact copies
    count as one set. Large buckets are compared in blocks of about 256 sets,
    each block with each other, so that no task holds a whole bucket.

    A null, empty or blank text has no shingles and is linked with nothing.
    Repeated rows are copies of each other and share their group; all of them
    are marked as kept if one is. A null doc_id is never a component_id unless
    the whole group lacks ids; its row is then kept. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"),
                        F.xxhash64("text").alias("text_id"))
    signed = kept(texts.mapInArrow(
        _signer(shingle_words),
        "doc_id long, text_id long, set_id long, n_shingles long, bands array<long>"), "signed")
    sets = kept(signed.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_id", "bands")).alias("first"))
        .select("set_id", "first.*"), "sets")

    placed = sets.select("set_id", F.explode("bands").alias("bucket"))
    buckets = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("who")) \
        .where("n > 1").groupBy("n", "who").agg(F.min("bucket").alias("bucket"))
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    members = placed.join(kept(buckets, "buckets"), "bucket") \
        .withColumn("mine", F.pmod(F.xxhash64("set_id"), parts).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))) \
        .select("set_id", F.xxhash64("bucket", F.least("mine", "other"), F.greatest("mine", "other")).alias("block"))
    members = kept(members, "members")
    wanted = sets.join(members.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "doc_id", "text_id")
    wanted_texts = texts.alias("t").join(
        wanted.hint("merge").alias("w"), (F.col("t.text_id") == F.col("w.text_id")) & F.col("t.doc_id").eqNullSafe(F.col("w.doc_id"))) \
        .select("set_id", "text")
    links = members.hint("merge").join(wanted_texts, "set_id").repartition("block").sortWithinPartitions("block") \
        .select("block", "set_id", "text").mapInArrow(_linker(shingle_words, percent), "a long, b long")
    roots = connected_components(links, "a", "b")

    rooted = sets.join(roots, sets.set_id == roots.node, "left") \
        .select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    least = kept(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "components")
    groups = kept(rooted.join(least, "root").select("set_id", "component_id"), "groups")
    return signed.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns unchanged.

    Of rows that share the kept doc_id one stays. Rows without a doc_id are
    dropped only as copies of a document that has one.
    """
    groups = near_duplicate_groups(docs, shingle_words, percent)
    # Only ids that lose a row are joined: far fewer than those that stay.
    changed = kept(groups.groupBy(F.col("doc_id").alias("_id")).agg(F.count_if("kept").alias("_n")).where("_n != 1"), "changed")
    marked = docs.join(changed, docs.doc_id.eqNullSafe(F.col("_id")), "left")
    repeated = marked.where("_n > 1 and _id is not null").select(docs.columns).dropDuplicates(["doc_id"])
    return marked.where("_n is null or (_n > 1 and _id is null)").select(docs.columns).unionByName(repeated)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicate_groups(read(spark, base_dir, "documents"))
