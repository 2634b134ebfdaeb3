"""The stages from raw documents to packed sequences, on tables with known survivors."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def packed_ids(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(folder)).collect()
    used = {}
    for piece in pieces:
        used.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    for own in used.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024
    return {piece["doc_id"] for piece in pieces}


def test_short_and_copied_documents_go(spark, tmp_path):
    base = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select(
        "doc_id", "text", "lang", "source", F.col("n_chars").cast("long"))
    long_ones = [r["doc_id"] for r in base.where("size(split(text, ' ')) > 150 and size(split(text, ' ')) < 400")
                 .orderBy("doc_id").limit(5).collect()]
    copies = base.where(F.col("doc_id").isin(long_ones)).withColumn("doc_id", F.col("doc_id") + 1_000_000)
    odd = spark.createDataFrame([(2_000_000, None, None, None, None), (2_000_001, "", "en", "x", 0), (2_000_002, "too short", None, None, 9)],
                                SCHEMA)
    got = packed_ids(spark, base.unionByName(copies).unionByName(odd), tmp_path)
    assert got and max(got) < 1_000_000
    words = {r["doc_id"]: len((r["text"] or "").split()) for r in base.select("doc_id", "text").collect()}
    assert min(words[i] for i in got) >= 20


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    assert packed_ids(spark, spark.createDataFrame([], SCHEMA), tmp_path) == set()
