"""Held-out accuracy of the language and quality models, and the stages of the pipeline on odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from ordercash.llm import jobs, language, quality_model


def test_languages_are_told_apart(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang")
    held_out = jobs.languages(spark, source).filter("held_out").join(truth, "doc_id")
    assert held_out.filter("lang = lang_pred").count() >= 0.95 * held_out.count()


def test_every_language_fills_its_dictionary(spark):
    # Made-up words: one text far longer than all others, many copies of one text, a single text, and digits before letters.
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    rows = [(prose(400_000), "long")] + [(prose(20), "long") for _ in range(2000)]
    rows += [("same words again", "copies")] * 3000 + [(prose(80), "copies") for _ in range(400)]
    rows += [(prose(100_000), "single"), ("7 " * 50_000 + "seul", "late"), ("12 !", "none"), (None, "none")]
    learned = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    full = language.DICTIONARY
    assert {lang: len(content) for lang, content in learned.dictionaries.items()} == {"long": full, "copies": full, "single": full, "late": 4}


def test_a_language_without_a_dictionary_is_rejected(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text", F.col("lang").alias("truth"))
    kept = language.keep_identified(docs.withColumn("lang", F.when(F.col("truth") != "fr", F.col("truth"))))
    share = lambda rows: kept.filter(rows).count() / docs.filter(rows).count()
    assert share("truth = 'fr'") < 0.1 and share("truth != 'fr'") > 0.98


def test_texts_without_letters_have_no_language(odd):
    learned = language.learn_languages(odd)
    judged = language.identify_language(odd, learned).select("text", "language.lang", "language.accepted", "language.score").collect()
    for r in judged:
        letters = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang"] != "und") == letters and (letters or not r["accepted"]) and 0 <= r["score"] <= 1
    assert language.keep_identified(odd.withColumn("lang", F.lit(None).cast("string"))).count() == odd.count()


def test_quality_of_held_out_documents(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "quality")
    held_out = jobs.quality_scores(spark, source).filter("held_out").join(labels, "doc_id")
    assert held_out.filter("quality = predicted").count() >= 0.95 * held_out.count()


def test_quality_without_labels(odd, spark):
    weights = quality_model.learn_quality(odd, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["score"] for r in quality_model.score_quality(odd, weights).collect()} == {0.5}


def test_stages_keep_the_columns(spark, odd):
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, odd, "")
        assert made.count() >= 1 and stage(spark, odd.limit(0), "").count() == 0, name
        if name != "tokenization":
            assert made.columns == odd.columns


def test_numerals_are_no_letters():
    assert [language.plain(text) for text in ("½", "② ²", "Ⅷ 12_3", "Été 2")] == [b"", b"", b"", "été".encode()]
