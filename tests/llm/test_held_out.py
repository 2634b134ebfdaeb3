"""Accuracy on documents that the models have not seen."""

import os

from tideline.llm import languages, toxicity


def test_languages_and_toxicity_of_unseen_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    seen = languages.document_languages(spark, base).where("held_out and lang_pred != 'und'").join(known, "doc_id").toPandas()
    assert len(seen) > 100 and (seen.lang_pred == seen.lang).mean() > 0.97
    labels = spark.read.parquet(f"{base}/labels.parquet")
    scored = toxicity.document_toxicity(spark, base).where("held_out").join(labels, "doc_id").toPandas()
    toxic, clean = scored[scored.toxic == 1].score, scored[scored.toxic == 0].score
    assert (toxic.to_numpy()[:, None] > clean.to_numpy()[None, :]).mean() > 0.85
    assert (clean >= 0.7).mean() < 0.02


def test_documents_in_unlearned_languages_are_left_out(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")) \
        .where("length(text) > 300").select("doc_id", "text", "lang")
    model = languages.learn_languages(docs.where(~languages.held_out() & (docs.lang != "fr")))
    russian = "Все счастливые семьи похожи друг на друга, каждая несчастливая семья несчастлива по своему. " * 3
    unseen = docs.where(languages.held_out()).union(spark.createDataFrame([(-1, russian, "ru")], docs.schema))
    left = languages.keep_known_languages(unseen, model).groupBy("lang").count().collect()
    known = unseen.where("lang not in ('fr', 'ru')").groupBy("lang").count().collect()
    assert known and sorted(left) == sorted(known)
