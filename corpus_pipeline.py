"""From raw documents to training tokens: the stages of a corpus, one table after another.

Each stage is a function of (spark, docs, source folder) that returns a DataFrame. Its
result is written and becomes the ``docs`` of the next one, so a stage that fails can be
repeated alone. Every stage but the last returns the columns of ``docs``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ordercash.llm import bpe, exact_dedup, language, mixing, similar_texts
from ordercash.session import output_dir


def known_language(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep documents in a language that can be told."""
    return language.keep_identified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return similar_texts.drop_similar(docs)


def mixed(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Repeat and leave out documents so that small sources weigh more, and shuffle them."""
    return mixing.poisson_mix(docs).drop("copy_no", "copy_rate")


def tokenized(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The token ids of every document in place of its text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_documents(docs, vocabulary).drop("text")


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; returns the tokens."""
    docs = spark.read.parquet(f"{source.rstrip('/')}/documents.parquet")
    folder = f"{output_dir(spark, 'corpus_pipeline')}/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        made = stage(spark, docs, source)
        made.write.parquet(path)
        docs = spark.read.schema(made.schema).parquet(path)
    return docs
