"""How two tokenizers cut the same texts, and which of their tokens go together.

Each distinct text is tokenised and aligned once, however many documents repeat
it. Two tokens are linked where their bytes overlap. How often a pair of ids is
linked in the whole corpus then says how well the links of a text fit.

Neither tokenizer has tokens that reach from a word into the space after it, so
texts are cut there, and each process remembers how it aligned a piece.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tideline.llm.tables import kept, read
from tideline.llm.text import runs_at

#: Remembered pieces; beyond this the memory starts anew, which costs time only.
MOST_PIECES = 250_000
#: Texts whose links are counted together before the corpus-wide count.
BLOCK_CHARS = 4_000_000

_CUT = re.compile(r"(?<=\S)(?= )")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = ("block long, text_key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "places binary, pairs array<long>, counts array<long>")


class Pieces(NamedTuple):
    """Aligned pieces: piece ``i`` owns ``links[starts[i]:starts[i] + measures[i, 3]]``, pairs of ids as ``a << 32 | b``.

    A piece that a tokenizer doesn't give back byte by byte has no links.
    """

    groups: list[bytes]
    measures: np.ndarray
    starts: np.ndarray
    links: np.ndarray


def _letter_bytes() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(itertools.chain.from_iterable(ids), np.int64, int(sizes.sum())), sizes


def _labels(ids: int, last: str) -> np.ndarray:
    """How each id is written inside a group (row 0) and as the last of its side (row 1)."""
    return np.array([[b"%d," % i for i in range(ids)], [b"%d%s" % (i, last.encode()) for i in range(ids)]], object)


class Aligner:
    """Aligns a byte-level tokenizer A (a ``tokenizers`` file) with a SentencePiece model B."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        letters = _letter_bytes()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(letters[c] for c in token) if set(token) <= letters.keys() else token.encode()
        self.b = spm.SentencePieceProcessor(model_file=path_b)
        self.bytes_b = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            code = _BYTE_PIECE.fullmatch(piece) if self.b.is_byte(i) else None
            self.bytes_b.append(bytes([int(code[1], 16)]) if code else piece.replace("▁", " ").encode())
        self.sizes = [np.array([len(x) for x in side], np.int64) for side in (self.bytes_a, self.bytes_b)]
        self.labels = _labels(len(self.bytes_a), "|"), _labels(len(self.bytes_b), ";")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        none = np.zeros(0, np.int64)
        self.pieces = Pieces([], none.reshape(0, 4), none, none)

    def _gives_back(self, text: str, ids_a: Iterable[int], ids_b: Iterable[int]) -> bool:
        return b"".join([self.bytes_a[i] for i in ids_a]) == text.encode() == b"".join([self.bytes_b[i] for i in ids_b])

    def _learn(self, new: list[str]) -> None:
        """Align pieces that begin with a space."""
        encoded_a = [x.ids for x in self.a.encode_batch_fast(new, add_special_tokens=False)]
        # SentencePiece adds the space itself, but not to an empty text.
        encoded_b = [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode([piece[1:] for piece in new], num_threads=1)]
        if not self._gives_back("".join(new), itertools.chain.from_iterable(encoded_a), itertools.chain.from_iterable(encoded_b)):
            good = [self._gives_back(*x) for x in zip(new, encoded_a, encoded_b)]
            encoded_a, encoded_b = ([ids if ok else [] for ids, ok in zip(side, good)] for side in (encoded_a, encoded_b))
        (ids_a, count_a), (ids_b, count_b) = _flat(encoded_a), _flat(encoded_b)
        ends_a, ends_b = np.cumsum(self.sizes[0][ids_a]), np.cumsum(self.sizes[1][ids_b])
        at_a, at_b = np.zeros((2, int(self.sizes[0][ids_a].sum()) + 1), bool)
        at_a[ends_a], at_b[ends_b] = True, True
        # Each stretch between two neighbouring token ends, of either side, lies in one token of A and one of B.
        ends, shared = np.flatnonzero(at_a | at_b), np.flatnonzero(at_a & at_b)
        links = ids_a[np.searchsorted(ends_a, ends)] << 32 | ids_b[np.searchsorted(ends_b, ends)]
        last_a, last_b = at_b[ends_a], at_a[ends_b]
        labels = np.concatenate([self.labels[0][last_a.astype(int), ids_a], self.labels[1][last_b.astype(int), ids_b]])
        group = np.concatenate([np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)])
        labels = labels[np.argsort(group, kind="stable")].tolist()
        piece_ends = np.concatenate([[0], ends_a])[np.cumsum(count_a)]
        counted = [np.diff(np.searchsorted(x, piece_ends, "right"), prepend=0) for x in (shared, ends)]
        cuts = [0, *np.cumsum(count_a + count_b).tolist()]
        old = self.pieces
        starts = len(old.links) + np.cumsum(counted[1]) - counted[1]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.pieces = Pieces(old.groups + [b"".join(labels[i:j]) for i, j in zip(cuts, cuts[1:])],
                             np.concatenate([old.measures, np.stack([count_a, count_b, *counted], axis=1)]),
                             np.concatenate([old.starts, starts]), np.concatenate([old.links, links]))

    def numbers(self, texts: list[str]) -> list[list[int]]:
        """Cut texts, each with a space before it, into pieces and align those not known yet."""
        if len(self.known) > MOST_PIECES:
            self.forget()
        cut = [_CUT.split(" " + text) for text in texts]
        new = list(set().union(*cut) - self.known.keys())
        if new:
            self._learn(new)
        return [[*map(self.known.__getitem__, pieces)] for pieces in cut]


@functools.cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per pair of files and process, so that pieces stay known from task to task."""
    return Aligner(path_a, path_b)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Texts in blocks of about ``BLOCK_CHARS`` characters; a longer text is a block of its own."""
    held, size = [], 0
    for batch in batches:
        for row in batch.to_pandas().itertuples(index=False):
            if held and size + len(row.text) > BLOCK_CHARS:
                yield pd.DataFrame(held)
                held, size = [], 0
            held.append(row)
            size += len(row.text)
    if held:
        yield pd.DataFrame(held)


def _block_rows(tool: Aligner, block: pd.DataFrame) -> pa.RecordBatch:
    """One row per text that could be aligned, and a last one with the block's id pairs and their counts.

    ``places`` says for each link of a text where its pair stands among the block's pairs.
    """
    numbers = tool.numbers(block["text"].tolist())
    pieces = tool.pieces
    flat, sizes = _flat(numbers)
    whole = np.minimum.reduceat(pieces.measures[flat, 3], np.cumsum(sizes) - sizes) > 0
    good, flat, sizes = np.flatnonzero(whole), flat[np.repeat(whole, sizes)], sizes[whole]
    used, which = np.unique(flat, return_inverse=True)
    measures = pieces.measures[used]
    pairs, places = np.unique(pieces.links[runs_at(pieces.starts[used], measures[:, 3])], return_inverse=True)
    copies = np.repeat(block["copies"].to_numpy()[good], sizes)
    uses = np.bincount(which, copies, len(used)).astype(np.int64)
    counts = np.bincount(places, np.repeat(uses, measures[:, 3]), len(pairs)).astype(np.int64)
    before = np.cumsum(measures[:, 3]) - measures[:, 3]
    own_places = places[runs_at(before[which], measures[which, 3])].astype("<u4")
    totals = np.add.reduceat(measures[which], np.cumsum(sizes) - sizes, axis=0) if len(good) else np.zeros((0, 4), np.int64)
    ends = np.cumsum(totals[:, 3])
    digests = [hashlib.sha256(b"".join([pieces.groups[i] for i in numbers[row]])[:-1]).hexdigest() for row in good]
    block_id = int.from_bytes(block["text_key"].iloc[0][:8], "little", signed=True)
    last = [None]
    return pa.RecordBatch.from_arrays([
        pa.array([block_id] * (len(good) + 1), pa.int64()),
        pa.array([*block["text_key"].iloc[good], None], pa.binary()),
        *(pa.array([*totals[:, i].tolist(), None], pa.int64()) for i in range(4)),
        pa.array(digests + last, pa.string()),
        pa.array([own_places[end - n:end].tobytes() for end, n in zip(ends, totals[:, 3])] + last, pa.binary()),
        pa.array([None] * len(good) + [pairs.tolist()], pa.list_(pa.int64())),
        pa.array([None] * len(good) + [counts.tolist()], pa.list_(pa.int64())),
    ], ["block", "text_key", *_MEASURES, "groups_sha256", "places", "pairs", "counts"])


def _fit(texts: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Look up the corpus-wide counts of one block's links."""
    pairs = pairs.sort_values("place")
    count, best = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    places = [np.frombuffer(p, "<u4") for p in texts["places"]]
    return texts.drop(columns=["block", "places"]).assign(
        n_best=[int(best[own].sum()) for own in places], count_sum=[int(count[own].sum()) for own in places])


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> tuple[DataFrame, DataFrame]:
    """How the tokens of A and B fit in each document, and how often each pair of ids is linked.

    The first table has the rows of ``docs`` with n_a, n_b (tokens), n_groups (parts between
    common token ends), n_links (overlapping tokens), n_best (links whose pair is the most
    frequent one of its B id, ties included), count_sum (corpus-wide counts over all links) and
    groups_sha256 (digest of the id groups). The second has a_id, b_id, count and best.

    Texts that are null or empty, or that a tokenizer does not give back byte by byte, have
    zeros and an empty digest. Repeated rows and ids each keep their row. Columns of ``docs``
    with the names of results are replaced.
    """
    texts = docs.where(F.length("text") > 0).groupBy("text").agg(F.count(F.lit(1)).alias("copies")) \
        .withColumn("text_key", F.unhex(F.sha2("text", 256)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield _block_rows(aligner(path_a, path_b), block)

    aligned = kept(texts.mapInArrow(align, _ALIGNED), "aligned")
    listed = aligned.where("text_key IS NULL").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "x")) \
        .select("block", "place", F.col("x.pairs").alias("pair"), F.col("x.counts").alias("count"))
    counted = listed.groupBy("pair").agg(F.sum("count").alias("count")) \
        .withColumn("b_id", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    highest = counted.groupBy("b_id").agg(F.max("count").alias("highest"))
    pairs = kept(counted.join(highest, "b_id").select(
        "pair", F.shiftright("pair", 32).alias("a_id"), "b_id", "count", (F.col("count") == F.col("highest")).alias("best")), "pairs")
    found = listed.drop("count").join(pairs, "pair").select(F.col("block").alias("of_block"), "place", "count", "best")
    own = aligned.where("text_key IS NOT NULL").select("block", "text_key", *_MEASURES, "groups_sha256", "places")
    fitted = own.groupBy("block").cogroup(found.groupBy("of_block")).applyInPandas(
        _fit, "text_key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    counts = [*_MEASURES, "n_best", "count_sum"]
    rest = [F.col(f"d.`{c}`") for c in docs.columns if c.lower() not in (*counts, "groups_sha256")]
    key = F.unhex(F.sha2("text", 256))
    keyed = docs.select(F.struct("*").alias("d"), key.alias("own_key"))
    measured = keyed.join(fitted.alias("f"), F.col("own_key") == F.col("f.text_key"), "left").select(
        *rest, *(F.coalesce(F.col(f"f.{c}"), F.lit(0)).alias(c) for c in counts),
        F.coalesce("f.groups_sha256", F.lit("")).alias("groups_sha256"))
    return measured, pairs.select("a_id", "b_id", "count", "best")


def aligned_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How well a byte-level and a SentencePiece tokenizer agree on each of ``documents``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[0].drop("text")
