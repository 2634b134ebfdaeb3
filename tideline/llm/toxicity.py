"""Toxicity scores by sparse logistic regression over hashed words.

Features are the single words, word pairs and skip-pairs (two words with one
between them) that a text has, hashed into a fixed number of buckets. The
weights are learned by the follow-the-regularised-leader (FTRL-proximal) rule:
each bucket has its own learning rate, and L1 keeps buckets at zero until they
have proved useful. What is left is a short list that is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import text as tx
from tideline.llm.tables import read

BUCKET_BITS = 22
_SHIFT = np.uint64(64 - BUCKET_BITS)
_PAIR, _SKIP = (tx.stream(7, 2) | np.uint64(1))


class ToxicityModel(NamedTuple):
    """``weights[bucket]`` for every bucket, mostly zero, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: np.ndarray) -> list[np.ndarray]:
    """Buckets of the words, pairs and skip-pairs, each as long as there are such."""
    return [(words * _PAIR) >> _SHIFT,
            tx.mix(words[:-1] * _PAIR + words[1:]) >> _SHIFT,
            tx.mix(words[:-2] * _SKIP + words[2:]) >> _SHIFT]


def _texts_words(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, offsets, data in tx.byte_slices(texts):
        words = tx.hash_words(_letters_only(data), offsets)
        for start, stop in zip(words.bounds, words.bounds[1:]):
            yield words.hashes[start:stop]


_PLAIN = np.arange(256, dtype=np.uint8)
for _byte in range(128):
    if not chr(_byte).isalnum():
        _PLAIN[_byte] = 0x20


def _letters_only(data: np.ndarray) -> np.ndarray:
    """ASCII punctuation turned into spaces, so that a word and the same word before a comma are one."""
    return _PLAIN[data]


def _trainer(passes: int, alpha: float, beta: float, l1: float, l2: float, least_docs: int):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples: list[np.ndarray] = []
        labels: list[int] = []
        for batch in batches:
            labels += batch.column("label").to_pylist()
            examples += [np.unique(np.concatenate(_features(w))).astype(np.int64) for w in _texts_words(batch.column("text"))]
        if not labels:
            return
        seen = np.bincount(np.concatenate(examples), minlength=1 << BUCKET_BITS)
        examples = [x[seen[x] >= least_docs] for x in examples]
        toxic = sum(labels)
        bias = float(np.log((toxic + 1) / (len(labels) - toxic + 1)))
        weight_of = (1.0, max(1.0, (len(labels) - toxic) / max(toxic, 1)))
        z = np.zeros(1 << BUCKET_BITS)
        n = np.zeros(1 << BUCKET_BITS)
        for step in range(passes):
            for i in np.random.default_rng(step).permutation(len(labels)):
                at = examples[i]
                own_z, own_n = z[at], n[at]
                rate = (beta + np.sqrt(own_n)) / alpha + l2
                weights = np.where(np.abs(own_z) > l1, (np.sign(own_z) * l1 - own_z) / rate, 0.0)
                gradient = 1 / (1 + np.exp(-np.clip(bias + weights.sum(), -35, 35))) - labels[i]
                gradient *= weight_of[labels[i]]
                grown = own_n + gradient * gradient
                z[at] += gradient - (np.sqrt(grown) - np.sqrt(own_n)) / alpha * weights
                n[at] = grown
        weights = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"bucket": np.append(used, -1), "weight": np.append(weights[used], bias)})

    return train


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 8000, passes: int = 10, alpha: float = 2.0,
                   beta: float = 1.0, l1: float = 20.0, l2: float = 0.001, least_docs: int = 4) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents, up to half of them toxic.

    ``labels`` has doc_id and toxic (0 or 1); other values and null ids are left
    out. A toxic document counts as much as all clean ones per toxic one, and
    buckets that fewer than ``least_docs`` sample texts use are ignored. The documents with the smallest id hashes are taken, so reruns agree.
    The updates follow one another, so they run in one task, whose work the
    bound on the sample limits. Without labels the model scores every text 0.5.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("long").alias("label")) \
        .dropDuplicates(["doc_id"])
    parts = [usable.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for kind in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id").select("text", "label")
    learned = sample.repartition(1).sortWithinPartitions(F.xxhash64("text")).mapInArrow(
        _trainer(passes, alpha, beta, l1, l2, least_docs), "bucket long, weight double").toPandas()
    bias = float(learned.loc[learned.bucket == -1, "weight"].sum())
    learned = learned[learned.bucket >= 0].sort_values("bucket")
    return ToxicityModel(learned.bucket.to_numpy(), learned.weight.to_numpy(), bias)


def _scorer(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[model.buckets] = model.weights
        for batch in batches:
            sums = []
            for _, offsets, data in tx.byte_slices(batch.column("text")):
                words = tx.hash_words(_letters_only(data), offsets)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
                hits = []
                for gap, found in enumerate(_features(words.hashes)):
                    at = np.flatnonzero(table[found])
                    at = at[owner[at] == owner[at + gap]]
                    hits.append(owner[at].astype(np.int64) << BUCKET_BITS | found[at].astype(np.int64))
                hits = np.unique(np.concatenate(hits))
                sums.append(np.bincount(hits >> BUCKET_BITS, table[hits & ((1 << BUCKET_BITS) - 1)], len(offsets) - 1))
            logit = np.concatenate(sums) + model.bias if sums else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(batch.num_columns)), pa.array(1 / (1 + np.exp(-np.clip(logit, -35, 35))))],
                names=[*batch.schema.names, "toxicity"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability from 0 to 1 that a text is toxic.

    Whole texts are scored. A null or empty text gets the model's base rate.
    Other columns pass unchanged; one named ``toxicity`` is replaced.
    """
    rest = docs.drop("toxicity")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), "toxicity double"])
    return rest.mapInArrow(_scorer(model), schema)


def held_out() -> Column:
    """Whether a document is kept from training: a third of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, by a model learned from the labels of two thirds of them."""
    docs = read(spark, base_dir, "documents")
    model = learn_toxicity(docs, read(spark, base_dir, "labels").where(~held_out()))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
