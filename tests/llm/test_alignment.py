import hashlib
import os
from collections import Counter

import sentencepiece as spm
from tokenizers import Tokenizer

from tideline.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def slow_tokens(text):
    """Whole-text tokens of both tokenizers as (id, first byte, end byte), found without the operator's code."""
    a = Tokenizer.from_file(BYTE_LEVEL)
    a.encode_special_tokens = True
    encoded = a.encode(" " + text, add_special_tokens=False)
    whole = " " + text
    at = [len(whole[:i].encode()) for i in range(len(whole) + 1)]
    b = spm.SentencePieceProcessor(model_file=PIECES)
    second, end = [], 0
    for i in b.encode(text):
        size = 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())
        second.append((i, end, end + size))
        end += size
    # Characters cut into several tokens share their offsets, so byte lengths come from the vocabulary's letters.
    first, end = [], 0
    for i, token in zip(encoded.ids, encoded.tokens):
        first.append((i, end, end + len(token)))
        end += len(token)
    assert end == at[-1]
    return first, second


def slow_rows(docs):
    links, groups = {}, {}
    for doc_id, text in docs:
        if not text or "▁" in text:
            links[doc_id], groups[doc_id] = ([], 0, 0), []
            continue
        a, b = slow_tokens(text)
        links[doc_id] = ([(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]], len(a), len(b))
        edges = sorted({x[2] for x in a} & {y[2] for y in b})
        start, parts = 0, []
        for edge in edges:
            parts.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= edge) for side in (a, b)))
            start = edge
        groups[doc_id] = parts
    counts = Counter(pair for own, _, _ in links.values() for pair in own)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return sorted(
        (doc_id, n_a, n_b, len(groups[doc_id]), len(own), sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own),
         hashlib.sha256(";".join(groups[doc_id]).encode()).hexdigest() if groups[doc_id] else "")
        for doc_id, (own, n_a, n_b) in links.items())


def test_alignment_equals_overlaps_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 60)
    texts = ["The cat sat.\nOn  the   mat \n now", "The cat sat.\nOn  the   mat \n now", None, "", " ", "\n", "a▁b", "日本語 のテキスト 🙂🙂",
             "<|endoftext|> and <s> or <0x41> </s>", "don't\tstop\r\nnow or  never", "x " * 40, "word" * 30, "é trailing  ",
             "tab\t\t  two\x1c three \x85 four", "  leading"]
    docs = list(enumerate(texts))
    got, pairs = alignment.align_tokens(spark.createDataFrame(docs, "doc_id long, text string"), BYTE_LEVEL, PIECES)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.select(columns).collect())) == slow_rows(docs)
    assert pairs.where("best").select("b_id").distinct().count() == pairs.select("b_id").distinct().count()


def test_alignment_keeps_repeated_rows_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "same text", 7), (1, "same text", 8), (None, None, 9)], "doc_id long, text string, n_a int")
    got, _ = alignment.align_tokens(docs.withColumn("text_key", docs.n_a), BYTE_LEVEL, PIECES)
    assert sorted((r["text_key"], r["n_a"], r["count_sum"]) for r in got.collect()) == [(7, 2, 4), (8, 2, 4), (9, 0, 0)]


def test_alignment_of_an_empty_table(spark):
    got, pairs = alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), BYTE_LEVEL, PIECES)
    assert got.count() == 0 and pairs.count() == 0
