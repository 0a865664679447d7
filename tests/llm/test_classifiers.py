"""Toxicity and language models on held-out texts."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import language_id, queries, toxicity
from tripmart.llm.sampling import labelled_sample

# Made-up rows that a table may hold besides ordinary texts.
ODD = [(-1, None), (-2, ""), (-3, "123 456 !"), (-4, "the of and " * 30_000), (None, "the and of with")]


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    """The tables of 10,000 documents with odd rows added."""
    source = Path(sf001).with_name("sf0.1")
    path = str(tmp_path_factory.mktemp("texts"))
    docs = spark.read.parquet(f"{source}/documents.parquet")
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    docs.unionByName(odd, allowMissingColumns=True).withColumn("score", F.lit("x")).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


def test_toxic_texts_score_higher(spark, folder):
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = queries.score_toxicity(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held = [(r.score, truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth]
    toxic, clean = (np.array([s for s, t in held if t == label]) for label in (1, 0))
    assert np.mean(toxic[:, None] > clean) > 0.97
    assert np.mean(toxic >= 0.7) > 0.8 and np.mean(clean < 0.7) > 0.99


def test_long_clean_texts_are_not_toxic(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghijklmnoprstuvwy", k=draw.randint(2, 9))) for _ in range(5000)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    # Made-up texts; the toxic ones hold an insult.
    rows = [(k, prose(50) + (" you stupid idiot " if k % 2 else " ") + prose(50), k % 2) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    score = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "label")).scorer()
    clean = [prose(200_000)[:length] for length in (100_000, 1_000_000)]
    assert score(clean).max() < 0.7
    assert score([prose(100) + " you stupid idiot " + prose(100), clean[0] + " you stupid idiot "]).min() >= 0.7


def test_languages_of_held_out_texts(spark, folder):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r.doc_id: r for r in queries.identify_languages(spark, folder).collect()}
    held = [found[i].lang_pred == lang for i, lang in truth.items() if lang and found[i].held_out]
    assert np.mean(held) > 0.97
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (-1, -2, -3))
    assert found[-4].lang_pred == found[None].lang_pred == "en"


def test_no_training_texts(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.score_toxicity(spark, str(tmp_path)).count() == 0
    assert queries.identify_languages(spark, str(tmp_path)).count() == 0


def test_no_language_is_und(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    unknown = docs.select("doc_id", F.lit(None).cast("string").alias("label"))
    found = language_id.predict(docs, language_id.train(docs, unknown)).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 2


def test_number_signs_are_no_letters(spark):
    rows = [(n, text) for n, text in enumerate(["some English words", "des mots en langue"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = language_id.train(docs, docs.select("doc_id", F.when(F.col("doc_id") % 2 == 0, "en").otherwise("fr").alias("label")))
    odd = spark.createDataFrame([(n, text) for n, text in enumerate(["½ ²", "①②", "Ⅷ", "_ 12", "12 x"])], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language_id.predict(odd, model).orderBy("doc_id").collect()] == [True] * 4 + [False]


def test_samples_keep_their_bound(spark):
    docs = spark.createDataFrame([(n % 40, f"text {n}") for n in range(400)] + [(7, "again")] * 300, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    sample = labelled_sample(docs, labels, 10)
    assert sorted(sample.column("label").to_pylist()) == [0] * 10 + [1] * 10
    assert labelled_sample(docs.repartition(7), labels.repartition(5), 10).equals(sample)
