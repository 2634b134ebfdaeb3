"""Language of documents and of the spans inside them.

The script of a word narrows the languages it can belong to. A model of short
byte sequences, learned from labelled documents, scores the word in each of
them, and a Viterbi pass over the words finds the labels with the best total
score, where every change of language costs a penalty. Mixed text thus falls
into spans instead of single odd words.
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

BUCKET_BITS = 16
#: Texts whose words are labelled together, which bounds the memory of a task.
ROWS = 4000
#: Code points of the letters of each script. Ranges include both ends.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x2AF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFC)],
    "syriac": [(0x700, 0x74F)],
    "thaana": [(0x780, 0x7BF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "gurmukhi": [(0xA00, 0xA7F)],
    "gujarati": [(0xA80, 0xAFF)],
    "oriya": [(0xB00, 0xB7F)],
    "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)],
    "kannada": [(0xC80, 0xCFF)],
    "malayalam": [(0xD00, 0xD7F)],
    "sinhala": [(0xD80, 0xDFF)],
    "thai": [(0xE00, 0xE7F)],
    "lao": [(0xE80, 0xEFF)],
    "tibetan": [(0xF00, 0xFFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF), (0x2D00, 0x2D2F)],
    "ethiopic": [(0x1200, 0x139F), (0x2D80, 0x2DDF)],
    "khmer": [(0x1780, 0x17FF)],
    "mongolian": [(0x1800, 0x18AF)],
    "tifinagh": [(0x2D30, 0x2D7F)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "han": [(0x2E80, 0x2FDF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
    "kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
}
#: Number of the script of letters outside all ranges.
OTHER_SCRIPT = len(SCRIPTS) + 1


def _scripts_by_first_bytes() -> np.ndarray:
    """Script number by the first two bytes of a letter in UTF-8, which tell blocks of 64 letters apart; 0 for none."""
    table = np.zeros((256, 256), np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            for point in {*range(first, last + 1, 1 if first < 0x800 else 64), last}:
                lead = chr(point).encode("utf-8", "surrogatepass")
                table[lead[0], lead[1] if len(lead) > 1 else slice(None)] = number
    return table.ravel()


_SCRIPT_OF = _scripts_by_first_bytes()


def _letter_scripts(data: np.ndarray) -> np.ndarray:
    """Script number of the letter that begins at each byte, or 0."""
    pair = data.astype(np.uint16) << np.uint16(8)
    pair[:-1] |= data[1:]
    return _SCRIPT_OF[pair]


_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[0x41:0x5B] += 32
_LOWER[tx.SPACES] = 32


class LanguageModel(NamedTuple):
    """``scores[bucket, language]``: log of a sequence's share; ``scripts[script, language]``: whether it is used.

    ``usual[language]`` and ``chance[language]``: mean score a byte of unseen text in it, and of random bytes.
    """

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray
    usual: np.ndarray
    chance: np.ndarray


def _sequence_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the four bytes around each byte: one before it, itself and two after."""
    low = np.full(len(data) + 3, 32, np.uint32)
    low[1:-2] = _LOWER[data]
    n = len(data)
    four = low[:n] | low[1:n + 1] << np.uint32(8) | low[2:n + 2] << np.uint32(16) | low[3:n + 3] << np.uint32(24)
    return (four * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def _counter(column: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column(column).to_pylist(), object)
            parts: dict[str, list[np.ndarray]] = {}
            for row, offsets, data in tx.byte_slices(batch.column("text")):
                letters = _letter_scripts(data)
                buckets = _sequence_buckets(data)
                owner = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(offsets))
                for label in set(labels[row:row + len(offsets) - 1]):
                    own = (labels[owner] == label) & ~tx.SPACES[data]
                    total = parts.setdefault(label, [np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(OTHER_SCRIPT + 1, np.int64)])
                    total[0] += np.bincount(buckets[own], minlength=1 << BUCKET_BITS)
                    total[1] += np.bincount(letters[own], minlength=OTHER_SCRIPT + 1)
            for label, (sequences, scripts) in parts.items():
                both = np.concatenate([sequences, scripts])
                used = np.flatnonzero(both)
                yield pa.RecordBatch.from_pydict({"label": [label] * len(used), "slot": used, "n": both[used]})

    return count


def learn_languages(labelled: DataFrame, column: str = "lang", docs_per_language: int = 1000) -> LanguageModel:
    """Count byte sequences of at most ``docs_per_language`` texts of each label.

    The texts with the smallest hashes are taken, so reruns agree. Rows without
    a text or label are left out. The model has 65,536 numbers a language,
    whatever the size of the corpus.
    """
    rows = labelled.where(F.col(column).isNotNull() & F.col("text").isNotNull()).select(
        F.col(column).cast("string").alias("label"), "text", F.xxhash64("text", "doc_id").alias("_hash"))
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.ones((OTHER_SCRIPT + 1, 0), bool), np.zeros(0), np.zeros(0))
    share = F.lit(1.0)
    for label, n in sizes.items():
        share = F.when(F.col("label") == label, F.lit(min(1.0, docs_per_language / n))).otherwise(share)
    sample = rows.where(F.pmod("_hash", F.lit(1 << 30)) < share * (1 << 30)).select("label", "text")
    counts = sample.mapInArrow(_counter("label"), "label string, slot long, n long") \
        .groupBy("label", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    table = np.zeros(((1 << BUCKET_BITS) + OTHER_SCRIPT + 1, len(languages)))
    table[counts["slot"], np.searchsorted(languages, counts["label"])] = counts["n"]
    sequences, scripts = table[:1 << BUCKET_BITS], table[1 << BUCKET_BITS:]
    scores = np.log((sequences + 0.1) / (sequences.sum(0) + 0.1 * len(sequences))).astype(np.float32)
    unseen = np.log((np.maximum(sequences - 1, 0) + 0.1) / (sequences.sum(0) + 0.1 * len(sequences)))
    usual = (sequences * unseen).sum(0) / np.maximum(sequences.sum(0), 1)
    scripts[0] = 0
    used = scripts >= 0.01 * np.maximum(scripts.sum(0), 1)
    used[~used.any(1)] = True
    return LanguageModel(languages, scores, used, usual, scores.mean(0))


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of many texts at once.

    ``scores[word, language]``; text i has the words ``bounds[i]`` to ``bounds[i + 1]``.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    labels = np.zeros(len(scores), np.int16)
    if not len(scores):
        return labels
    steps = int(sizes[0])
    active = np.searchsorted(-sizes, -np.arange(steps), "left")
    came_from = np.zeros(scores.shape, np.int16)
    everyone = np.arange(scores.shape[1], dtype=np.int16)
    total = scores[starts[:active[0]]].copy()
    last = np.zeros(len(starts), np.int16)
    for step in range(1, steps):
        n = active[step]
        if n < len(total):
            last[n:len(total)] = total[n:].argmax(1)
            total = total[:n]
        best = total.argmax(1).astype(np.int16)
        switch = total[np.arange(n), best][:, None] - penalty
        stay = total >= switch
        rows = starts[:n] + step
        came_from[rows] = np.where(stay, everyone, best[:, None])
        total = np.where(stay, total, switch) + scores[rows]
    last[:len(total)] = total.argmax(1)
    for step in range(steps - 1, -1, -1):
        rows = starts[:active[step]] + step
        now = last[:active[step]]
        labels[rows] = now
        last[:active[step]] = came_from[rows, now] if step else now
    return labels


def _labeller(model: LanguageModel, penalty: float, with_fit: bool):
    spans_type = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
    names = np.array(model.languages, object)

    def word_scores(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, ends, bounds = tx.word_edges(data, offsets)
        if not len(starts):
            return np.zeros((0, len(names)), np.float32), np.zeros(0, np.int64), bounds
        cuts = np.column_stack([starts, ends]).ravel()
        pad = np.append(_letter_scripts(data), np.uint8(0))
        script = np.maximum.reduceat(pad, cuts)[::2]
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        script[(np.bincount(owner, script, len(bounds) - 1) == 0)[owner]] = OTHER_SCRIPT
        buckets = np.append(_sequence_buckets(data), np.uint32(0))
        scores = np.empty((len(starts), len(names)), np.float32)
        for i in range(len(names)):
            scores[:, i] = np.add.reduceat(model.scores[:, i][buckets], cuts)[::2]
        scores = np.where(model.scripts[script], scores, scores.min(1, keepdims=True) - 50)
        scores[script == 0] = 0
        return scores, np.where(script > 0, ends - starts, 0), bounds

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(row, ROWS) for whole in batches for row in range(0, whole.num_rows, ROWS)):
            parts = [word_scores(data, offsets) for _, offsets, data in tx.byte_slices(batch.column("text"))]
            scores = np.concatenate([p[0] for p in parts]) if parts else np.zeros((0, len(names)), np.float32)
            weight = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, np.int64)
            counts = np.concatenate([np.diff(p[2]) for p in parts]) if parts else np.zeros(0, np.int64)
            bounds = np.concatenate([[0], np.cumsum(counts)])
            labels = best_path(scores, bounds, penalty)
            owner = np.repeat(np.arange(len(counts)), counts)
            mass = np.bincount(owner * len(names) + labels, weight, len(counts) * len(names)).reshape(-1, len(names))
            all_mass = mass.sum(1)
            known = (all_mass > 0) & np.array(batch.column(batch.num_columns - 1).fill_null(False))
            best = mass.argmax(1)
            fresh = np.ones(len(labels), bool)
            fresh[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
            firsts = np.flatnonzero(fresh)
            lengths = np.diff(np.append(firsts, len(labels)))
            span_ends = np.concatenate([[0], np.cumsum(np.bincount(owner[firsts], minlength=len(counts)))])
            spans = pa.ListArray.from_arrays(span_ends.astype(np.int32), pa.StructArray.from_arrays(
                [pa.array(names[labels[firsts]], pa.string()), pa.array(firsts - bounds[owner[firsts]], pa.int64()),
                 pa.array(lengths, pa.int64())], ["lang", "first_word", "n_words"]))
            share = mass.max(1, initial=0) / np.maximum(all_mass, 1)
            above = scores[np.arange(len(labels)), labels] - weight * model.chance[labels]
            room = np.bincount(owner, weight * (model.usual - model.chance)[labels], len(counts))
            fit = np.bincount(owner, np.where(weight > 0, above, 0), len(counts)) / np.maximum(room, 1e-9)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(batch.num_columns - 1)),
                 pa.array(np.where(known, names[best], "und"), pa.string()),
                 pa.array(np.where(known, share, 0.0)), spans.cast(spans_type), *([pa.array(fit)] if with_fit else [])],
                names=[*batch.schema.names[:-1], "lang_pred", "lang_score", "lang_spans", *(["lang_fit"] if with_fit else [])])

    return label


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0, with_fit: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_spans``.

    ``lang_pred`` is the language of most of the text's bytes in words and
    ``lang_score`` its share, 0 to 1. A null text, or one without a letter, gets
    ``und`` and 0; so does every text if the model knows no language. Letters of
    no listed script count where a text has no others.
    ``lang_spans`` lists runs of words of one language. ``with_fit`` adds
    ``lang_fit``: how well the words fit their languages, from 0 for random bytes
    to 1 for usual text. Other columns pass unchanged; those with one of the added
    names are replaced.
    """
    added = ["lang_pred", "lang_score", "lang_spans", *(["lang_fit"] if with_fit else [])]
    rest = [c for c in docs.columns if c not in added]
    if not model.languages:
        return docs.select(rest).withColumns({
            "lang_pred": F.lit("und"), "lang_score": F.lit(0.0),
            "lang_spans": F.array().cast("array<struct<lang:string,first_word:bigint,n_words:bigint>>"),
            **({"lang_fit": F.lit(0.0)} if with_fit else {})})
    texts = docs.select(*rest, F.col("text").rlike(r"\p{L}").alias("_has_letter"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema[:-1]),
                        "lang_pred string, lang_score double",
                        "lang_spans array<struct<lang:string,first_word:bigint,n_words:bigint>>", *(["lang_fit double"] if with_fit else [])])
    return texts.mapInArrow(_labeller(model, penalty, with_fit), schema)


def keep_known_languages(docs: DataFrame, model: LanguageModel, least_share: float = 0.5, least_fit: float = 0.5) -> DataFrame:
    """Documents with a learned language that holds at least ``least_share`` of the text; columns as in ``docs``.

    Text in a language or script that the model has not learned fits none of its
    languages (``lang_fit`` below ``least_fit``) and is left out.
    """
    return label_languages(docs, model, with_fit=True).where(
        (F.col("lang_pred") != "und") & (F.col("lang_score") >= least_share) & (F.col("lang_fit") >= least_fit)) \
        .select(docs.columns)


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of all ``documents``, by a model learned from three quarters of them."""
    docs = read(spark, base_dir, "documents")
    model = learn_languages(docs.where(~held_out()))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
