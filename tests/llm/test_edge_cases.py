"""Every operator on an empty table and on rows with nulls, repeats and clashing column names."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tideline.llm import languages, mixing, near_duplicates, nearest, packing, quality, sharding, token_files, toxicity, urls

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size long, kept boolean, n_words string, "
          "rank int, part int, shard string, score double, block long, host string, toxicity int, lang_pred int")
WORDS = ("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi "
         "omega").split()


def prose(seed: int, n: int) -> str:
    """Made-up text for the tests."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


TEXTS = {1: prose(1, 80), 2: prose(1, 80), 3: None, 4: "", 5: " \n\t ", 6: "one", 7: prose(2, 30_000), 8: prose(3, 60) + "\n" + "x" * 50_000,
         9: "12 34 — !!", None: prose(4, 70)}


def rows(texts):
    return [(i, t, None if i == 2 else "en", None if i in (2, 7) else f"s{(i or 0) % 2}", None, 5, True, "w", 1, 2, "z", 0.5, 3, "h", 1, 2)
            for i, t in texts]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blank and very long texts, a repeated row, and columns named like those that operators add."""
    return spark.createDataFrame(rows([*TEXTS.items(), (1, TEXTS[1])]), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality(odd, empty):
    found = {r["doc_id"]: r for r in quality.judge(odd).collect()}
    assert len(found) == len(TEXTS) and found[3]["n_words"] == 0 and found[7]["n_words"] == 30_000
    assert found[3]["base_failed"] and not found[6]["kept"]
    assert quality.judge(empty).count() == 0
    assert quality.keep_good(odd).columns == odd.columns


def test_near_duplicates(odd, empty):
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(odd).collect()}
    assert found[2]["component_id"] == 1 and not found[2]["kept"] and found[1]["kept"]
    assert [found[i]["n_shingles"] for i in (3, 4, 5, 6)] == [0, 0, 0, 1]
    assert all(found[i]["component_id"] == i for i in (3, 4, 5, 6, 7, 8, 9))
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    left = near_duplicates.drop_near_duplicates(odd)
    assert left.columns == odd.columns and left.count() == len(TEXTS) - 1


def test_toxicity(spark, odd, empty):
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (3, 1), (None, 1), (5, None), (6, 7)], "doc_id long, toxic int")
    for train in (odd, empty):
        model = toxicity.learn_toxicity(train, labels)
        scored = toxicity.score_toxicity(odd, model).collect()
        assert len(scored) == len(TEXTS) + 1 and all(0 <= r["toxicity"] <= 1 for r in scored)
    assert toxicity.score_toxicity(empty, model).count() == 0


def test_token_files(spark, odd, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(odd, str(tmp_path / "ids"), path, shard_ids=1000)
    found = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    ordered = sorted([*TEXTS.items(), (1, TEXTS[1])], key=lambda r: (r[0] is not None, r[0]))
    ids = [np.array(e.ids + [1], "<u4") for e in
           Tokenizer.from_file(path).encode_batch([t or "" for _, t in ordered], add_special_tokens=False)]
    start = np.cumsum([0, *map(len, ids)])
    assert [tuple(r) for r in found] == [(d, s, len(x), zlib.crc32(x)) for (d, _), s, x in zip(ordered, start, ids)]
    shard = spark.read.parquet(str(tmp_path / "ids")).where("array_contains(doc_ids, 7)").first().asDict()
    at = shard["doc_ids"].index(7)
    want = ids[[d for d, _ in ordered].index(7)].tolist()
    assert token_files.decode_document(shard, at).tolist() == want
    for first, last in ((0, 1), (100, 117), (len(want) - 3, None), (5, 5), (9, 10 ** 9)):
        assert token_files.decode_document(shard, at, first, last).tolist() == want[first:last]
    token_files.write_token_files(empty, str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_languages(odd, empty):
    model = languages.learn_languages(odd)
    found = {r["doc_id"]: r for r in languages.label_languages(odd, model).collect()}
    assert [found[i]["lang_pred"] for i in (1, 3, 4, 5, 9)] == ["en", "und", "und", "und", "und"]
    assert languages.label_languages(empty, model).count() == 0
    unlearned = languages.label_languages(odd, languages.learn_languages(empty))
    assert {r["lang_pred"] for r in unlearned.collect()} == {"und"}
    assert languages.keep_known_languages(odd, model).columns == odd.columns


def test_mixing(odd, empty):
    found = mixing.mix(odd).collect()
    assert len(found) == len(TEXTS) + 1
    assert all(r["taken"] <= 3 * r["size"] for r in found) and {r["taken"] for r in found if not r["size"]} == {0}
    assert mixing.mix(empty).count() == 0
    assert mixing.take_mix(odd).columns == odd.columns


def test_packing(odd, empty):
    packed = packing.pack_documents(odd, capacity=128).toPandas().sort_values(["sequence_id", "offset"])
    per_sequence = packed.groupby("sequence_id")["length"]
    assert per_sequence.sum().max() <= 128 and (per_sequence.cumsum() - packed["length"] == packed["offset"]).all()
    assert packed[packed.doc_id.isin([3, 4])]["length"].tolist() == [1, 1]
    assert packing.pack_documents(empty).count() == 0


def test_documents_move_to_their_shards(odd, empty, tmp_path):
    names = ["01", "2", "x/y"]
    moved = sharding.write_shards(odd, str(tmp_path / "docs"), names)
    assert moved.columns == [*(c for c in odd.columns if c != "shard"), "shard"]
    place = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(odd, names).collect()}
    assert sorted(map(str, moved.select("doc_id", "text", "shard").collect())) == \
        sorted(str(r) for r in sharding.assign_shards(odd, names).select("doc_id", "text", "shard").collect())
    assert set(place.values()) <= set(names)
    assert sharding.write_shards(empty, str(tmp_path / "none"), names).count() == 0


def test_sharding(odd, empty):
    placed = sharding.assign_shards(odd, ["a", "b", "c"])
    assert placed.count() == len(TEXTS) + 1 and set(placed.columns) == {*odd.columns, "slot"}
    assert sharding.assign_shards(empty, ["a"]).count() == 0


def test_urls(spark):
    pages = spark.createDataFrame([(1, None, "h"), (2, "no scheme", "h"), (3, "http://", "h"), (4, "ftp://WWW.Bad.net/x/?q", "h"),
                                   (4, "ftp://WWW.Bad.net/x/?q", "h"), (5, "http://a.ORG", None), (6, "http://a.org/", "h"),
                                   (7, "http://b.example.org/es/1", "h"), (8, "http://myexample.org/es/1", "h")],
                                  "page_id long, url string, host string")
    listed = spark.createDataFrame([("http://bad.net/x.html",), ("http://bad.net/x",), (None,), ("http://a.org/",)], "url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(pages, listed).collect()}
    assert found == {1: ("", "", None, "allow"), 2: ("", "", None, "allow"), 3: ("", "", None, "allow"),
                     4: ("www.bad.net", "/x/", None, "block"), 5: ("a.org", "", None, "block"), 6: ("a.org", "/", "org/", "allow"),
                     7: ("b.example.org", "/es/1", "example.org/es/", "block"), 8: ("myexample.org", "/es/1", "org/", "allow")}
    assert urls.judge_urls(pages.limit(0), listed).count() == 0 and urls.judge_urls(pages, listed.limit(0)).count() == 9


def test_nearest(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, []),
               (8, [-1.0, 0.5]), (None, [1.0, 1.0]), (1, [1.0, 0.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    found = nearest.nearest(df, F.col("vec_id") % 2 == 0, k=2).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 4096), (0, 2, 2, 4096), (2, 1, 0, 4096), (2, 2, 1, 4096), (8, 1, 0, -4096), (8, 2, 1, -4096)]
    assert nearest.nearest(df.limit(0), F.lit(True)).count() == 0


def test_letters_of_every_script_have_a_language(spark):
    docs = spark.createDataFrame([(i, "the small house", "en", "a") for i in range(5)], "doc_id long, text string, lang string, source string")
    model = languages.learn_languages(docs)
    # Made-up texts: Tifinagh, full-width Latin, Arabic presentation forms, Cherokee, Deseret; then texts without letters.
    texts = ["\u2d30\u2d31", "\uff21\uff42", "\ufe8d\ufe8e", "\u13a0\u13a1", "\U00010400", "12 \u2014 !", "\U0001f600", "", None]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["lang_score"]) for r in languages.label_languages(asked, model).collect()}
    assert [found[i] for i in range(len(texts))] == [("en", 1.0)] * 5 + [("und", 0.0)] * 4


def test_search_keeps_every_finite_vector(spark):
    vectors = [[1.0, 2.0], [5e6, -1.0], [3e9, 7.3], [-3e9, 0.5], [1e300, -1e300], [1e300, 1e300], [0.1, float("inf")], None, [0.0, 0.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = {i: [int(np.floor(64 * x)) if abs(x) < 2 ** 53 else 64 * int(x) for x in v] for i, v in enumerate(vectors) if i not in (6, 7)}
    end = 2 ** 63 - 1
    want = []
    for q, a in whole.items():
        scores = [(-min(max(sum(x * y for x, y in zip(a, b)), -end), end), i) for i, b in whole.items() if i != q]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:4], 1)]
    assert sorted(map(tuple, nearest.nearest(df, F.lit(True), k=4).collect())) == sorted(want)
