"""The methods against brute force, on small tables that the tests make."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tideline.llm import components, encoding, languages, mixing, near_duplicates, nearest, packing, quality, sharding, token_files

RNG = np.random.default_rng(0)


@pytest.mark.parametrize("block", [256, 8])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    base = [f"w{i}" for i in RNG.integers(0, 10_000, 120)]
    texts = [" ".join(base)] * 3
    for i in range(300):  # copies on both sides of the limit
        own = base.copy()
        for at in RNG.integers(0, len(own), RNG.integers(0, 6)):
            own[at] = f"changed{i}"
        texts.append(" ".join(own))
    texts += [" ".join(f"u{i}" for i in RNG.integers(0, 10_000, 40)) for _ in range(50)]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = near_duplicates.near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == root
    assert [r["n_shingles"] for r in found] == list(map(len, sets))


def test_sketches_agree_as_often_as_sets_overlap():
    common = RNG.integers(0, 1 << 62, 300).astype(np.uint64)
    shares = []
    for _ in range(30):
        own = RNG.integers(0, 1 << 62, (2, 100)).astype(np.uint64)
        a, b = (near_duplicates.sketch(np.concatenate([common, x])) for x in own)
        shares.append((a == b).mean())
    assert abs(np.mean(shares) - 0.6) < 0.03
    assert len(set(near_duplicates.sketch(np.array([5], np.uint64)).tolist())) == near_duplicates.BINS


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["root"] for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert len(found) == 71


def test_repeated_blocks_are_removed_from_large_hosts_but_near_copies_stay(spark):
    prose = lambda n: " ".join("".join(RNG.choice(list("abcdefgh"), 6)) for _ in range(n))
    block, article = [prose(20) for _ in range(3)], [prose(12) for _ in range(10)]
    texts = [prose(60) for _ in range(400)]
    texts += ["\n".join([*block, prose(40), prose(40)]) for _ in range(30)]
    for i in range(60):
        near = [line.split() for line in article]
        near[i % 10][int(RNG.integers(12))] = f"edit{'abcdefgh'[i % 8]}{'abcdefgh'[i // 8]}"
        texts.append("\n".join(map(" ".join, near)))
    found = quality.judge(spark.createDataFrame([(i, t, "site") for i, t in enumerate(texts)], "doc_id long, text string, source string"))
    clean = {r["doc_id"]: r["clean_text"] for r in found.collect()}
    assert [sum(line in clean[i] for i in range(400, 430)) for line in block] == [1, 1, 1]
    assert all(clean[i] == texts[i] for i in range(430, 490))


def test_viterbi_finds_the_best_path():
    scores = RNG.normal(size=(14, 3)).astype(np.float32)
    bounds = np.array([0, 5, 5, 12, 14])
    labels = languages.best_path(scores, bounds, 0.7)
    for start, stop in zip(bounds, bounds[1:]):
        total = lambda path: sum(scores[start + i, x] for i, x in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(total, itertools.product(range(3), repeat=stop - start)))
        assert total(labels[start:stop]) == pytest.approx(best, abs=1e-5)


def test_spans_of_mixed_language(spark):
    one, two = ["bana", "nabu", "buna"], ["krest", "strok", "trosk"]
    text = lambda words, n: " ".join(RNG.choice(words, n))
    docs = [(i, text(one, 50), "a") for i in range(20)] + [(i, text(two, 50), "b") for i in range(20, 40)]
    model = languages.learn_languages(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    mixed = spark.createDataFrame([(1, text(one, 30) + " " + text(two, 20))], "doc_id long, text string")
    spans = languages.label_languages(mixed, model).first()["lang_spans"]
    assert [tuple(s) for s in spans] == [("a", 0, 30), ("b", 30, 20)]


def test_compression_is_lossless():
    ids = np.concatenate([np.tile(RNG.integers(0, 50, 9), 400), np.full(500, 3), RNG.integers(0, 50, 3000)])
    bounds = np.array([0, 0, 700, 701, len(ids), len(ids)])
    symbols, cuts, rules = token_files.compress(ids, bounds, 50)
    starts, sizes, flat = token_files.expansions(rules, 50)
    assert len(symbols) < len(ids) / 2
    for i in range(len(bounds) - 1):
        own = [x for s in symbols[cuts[i]:cuts[i + 1]] for x in flat[starts[s]:starts[s] + sizes[s]]]
        assert own == ids[bounds[i]:bounds[i + 1]].tolist()


def test_plan_uses_every_piece():
    counts = np.zeros(65, np.int64)
    np.add.at(counts, RNG.integers(1, 65, 5000), 1)
    plan = packing.plan_sequences(counts)
    used = np.zeros(65, np.int64)
    for lengths, times in plan:
        assert sum(lengths) <= 64 and times > 0
        np.add.at(used, list(lengths), times)
    assert (used == counts).all()
    assert sum(times for _, times in plan) <= -(-int((counts * np.arange(65)).sum()) // 64) * 1.01 + 1


def test_flow_prefers_fresh_documents():
    # The first source can use both patterns, the second one only the shared pattern.
    assert mixing.route([100, 100], [[0], [0, 1]], [100, 100]) == [100, 100]
    assert mixing.route([10], [[0]], [25]) == [25]
    assert mixing.route([10], [[0]], [99]) == [30]
    assert mixing.targets([10, 1000], [2, 1]) == [30.0, 980.0]


def test_mix_comes_near_its_targets(spark):
    docs = [(i, "w " * int(RNG.integers(1, 300)), f"s{min(i % 7, 2)}") for i in range(3000)]
    found = mixing.mix(spark.createDataFrame(docs, "doc_id long, text string, source string")).groupBy("source") \
        .agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 2 for r in found)


def test_few_keys_move_when_a_shard_leaves():
    names = [f"n{i}" for i in range(10)]
    before, after = sharding.fill_table(names, 10_007), sharding.fill_table(names[:-1], 10_007)
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.1 * len(before)


def test_search_matches_brute_force():
    data = RNG.integers(-40, 40, (3000, 6)).astype(float)
    data[500:1500] = data[0]
    ids = RNG.permutation(3000)
    for row, found, scores in nearest.search(data[:90], ids[:90], data, ids, 20):
        all_scores = data @ data[row]
        best = [i for i in np.lexsort((ids, -all_scores)) if i != row][:20]
        assert found.tolist() == ids[best].tolist() and scores.tolist() == all_scores[best].tolist()

@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_added_tokens_in_texts_are_read_as_the_tokenizer_does(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    texts = ["<|ENDOFTEXT|> a", "see <|endoftext|> here", "See<|endoftext|><|startoftext|>it.", "ends in <|endof", "text|> begins",
             None, "<|endoftext|>", "plain <|EndOfText|> words", "a  <|endoftext|>  b"]
    found = [e.ids[a:b].tolist() for e in encoding.Encoder(path).encode(pa.array(texts)) for a, b in zip(e.bounds, e.bounds[1:])]
    plain = Tokenizer.from_file(path)
    assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
