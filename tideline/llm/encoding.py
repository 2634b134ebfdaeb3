"""Token ids of whole texts, with each distinct word encoded once per process.

Words come back again and again, while a tokenizer spends its time on merging
their letters. Texts are therefore cut where the tokenizer itself always cuts,
and the ids of each piece are remembered. The result equals encoding the whole text.
"""

from __future__ import annotations

import functools
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tideline.llm import text as tx

#: Remembered pieces; beyond this the memory starts anew, which costs time only.
MOST_PIECES = 4_000_000
#: Every such mark begins a new token after a letter from A to Z.
_MARKS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?"])
_LETTERS = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
_SPACE_LEADS = np.zeros(256, bool)
_SPACE_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True


class Encoded(NamedTuple):
    """Ids of some texts: text ``i`` owns ``ids[bounds[i]:bounds[i + 1]]``."""

    bounds: np.ndarray
    ids: np.ndarray


class Encoder:
    """Encodes Arrow texts with a tokenizer file as it is; special tokens are read from the text, but none are added.

    Made for byte-pair tokenizers of two kinds: those that drop white space, and
    byte-level ones that join one space with the word after it.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.drops_space = not self._ids(["\n \n"])[0]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.parts = np.zeros(0, np.int32)

    def _ids(self, texts: list[str], whole: bool = False) -> list[list[int]]:
        """Ids of whole texts, or of pieces, where an added token is plain text: pieces are remembered without case."""
        self.tokenizer.encode_special_tokens = not whole
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _piece_ids(self, pieces: list[str]) -> list[list[int]]:
        """Plain words go straight to the merges; the rest takes the tokenizer's whole way."""
        merge = self.tokenizer.model.tokenize
        out: list = [None] * len(pieces)
        rest = []
        for i, piece in enumerate(pieces):
            word = piece[1:] if piece[0] == " " else piece
            if word.isascii() and word.isalpha():
                plain = word.lower() if self.drops_space else word if word is piece else "Ġ" + word
                out[i] = [token.id for token in merge(plain)]
            else:
                rest.append(i)
        for i, ids in zip(rest, self._ids([pieces[i] for i in rest])):
            out[i] = ids
        return out

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-end bytes of the pieces: words, what follows a plain word, and wide gaps."""
        starts, ends, _ = tx.word_edges(data, offsets)
        marks = np.flatnonzero(_MARKS[data[1:]] & _LETTERS[data[:-1]]) + 1
        at_text = np.zeros(len(data) + 1, bool)
        at_text[offsets] = True
        marks = marks[~at_text[marks]]
        cut = np.zeros(len(data) + 1, bool)
        cut[marks] = True
        if self.drops_space:
            last = cut.copy()
            cut[starts] = True
            last[ends] = True
            return np.flatnonzero(cut), np.flatnonzero(last)
        behind = ~at_text[starts]
        spaced = behind.copy()
        spaced[behind] = data[starts[behind] - 1] == 0x20
        for more in (offsets, ends, starts - spaced, starts[behind & ~spaced] - 1):
            cut[more] = True
        cuts = np.flatnonzero(cut)
        return cuts[:-1], cuts[1:]

    def _odd_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Texts to encode whole: with an added token, or with white space beyond ASCII, which may join that around it."""
        raw = data.tobytes()
        hits = [m.span() for token in self.added if token in raw for m in re.finditer(re.escape(token), raw)]
        first, last = np.searchsorted(offsets, np.array(hits, np.int64).reshape(-1, 2) - [0, 1], "right").T - 1
        with_token = np.unique(first[first == last])
        if self.drops_space:
            return with_token
        at = np.flatnonzero(_SPACE_LEADS[data])
        at = at[at + 1 < len(data)]
        first, second = data[at], data[at + 1]
        third = data[np.minimum(at + 2, len(data) - 1)]
        odd = (first == 0xC2) & ((second == 0x85) | (second == 0xA0)) | (first == 0xE1) & (second == 0x9A) & (third == 0x80) \
            | (first == 0xE2) & ((second == 0x80) & ((third <= 0x8A) | (third == 0xA8) | (third == 0xA9) | (third == 0xAF))
                                 | (second == 0x81) & (third == 0x9F)) \
            | (first == 0xE3) & (second == 0x80) & (third == 0x80)
        return np.union1d(with_token, np.searchsorted(offsets, at[odd], "right") - 1)

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        found = self._piece_ids([raw[s:e].decode("utf-8") for s, e in zip(starts.tolist(), ends.tolist())])
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self.keys, keys)
        firsts = len(self.parts) + np.cumsum(sizes) - sizes
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, firsts)
        self.sizes = np.insert(self.sizes, at, sizes)
        flat = np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum()))
        self.parts = np.concatenate([self.parts, flat])

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> Encoded:
        starts, ends = self._cuts(data, offsets)
        pieces = tx.hash_ranges(data, starts, ends, self.drops_space)
        distinct, firsts, which = np.unique(pieces, return_index=True, return_inverse=True)
        if len(self.keys) > MOST_PIECES:
            self._forget()
        at = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        new = self.keys[at] != distinct if len(self.keys) else np.ones(len(distinct), bool)
        if new.any():
            self._learn(distinct[new], data, starts[firsts[new]], ends[firsts[new]])
        slots = np.searchsorted(self.keys, distinct)[which]
        sizes = self.sizes[slots]
        ids = self.parts[tx.runs_at(self.starts[slots], sizes)]
        before = np.concatenate([[0], np.cumsum(sizes)])
        bounds = before[np.searchsorted(starts, offsets)]
        odd = self._odd_texts(data, offsets)
        if len(odd):
            parts = [ids[s:e] for s, e in zip(bounds, bounds[1:])]
            texts = [data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8") for i in odd]
            for i, own in zip(odd, self._ids(texts, whole=True)):
                parts[i] = np.array(own, np.int32)
            ids = np.concatenate(parts)
            bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return Encoded(bounds, ids)

    def encode(self, texts: pa.Array):
        """``Encoded`` slices of the texts, in order; null texts are empty."""
        for _, offsets, data in tx.byte_slices(texts, 2 * tx.SLICE_BYTES):
            yield self._encode_slice(data, offsets) if len(data) else Encoded(np.zeros(len(offsets), np.int64), self.parts[:0])


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder per file and process, so that words stay known from task to task."""
    return Encoder(path)
