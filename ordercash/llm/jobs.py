"""Runnable corpus jobs: each reads tables under a folder and returns its result.

They apply an operator of this package to every whole text of ``documents`` and
return one row for each document with the figures that another system needs to
compare results, such as counts and checksums of tokens or spans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercash.llm import (
    alignment,
    bpe,
    byte_tokens,
    exact_dedup,
    language,
    manifest,
    mixing,
    quality_model,
    quality_rules,
    sharding,
    similar_texts,
    token_counts,
)
from ordercash.llm import personal_data as personal_data_spans
from ordercash.llm.store import read_table
from ordercash.sources.working import materialise

SHARDS = 24


def _vocabulary(tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_decode(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and checksums of the tokens, and of the text decoded from them."""
    path = _vocabulary(tokenizers)
    ids = bpe.encode_documents(read_table(spark, source, "documents").select("doc_id", "text"), path)
    tokens = ids.select("doc_id", "ids", F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return bpe.decode_documents(tokens, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Counts, base rules and the verdict of the adaptive thresholds."""
    return quality_rules.judge_quality(read_table(spark, source, "documents"))


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Each document with the one that stays of all with its text."""
    return exact_dedup.exact_groups(read_table(spark, source, "documents"))


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Predicted language of every document; one document in five is held out from learning."""
    docs = read_table(spark, source, "documents")
    held_out = language.fold(F.col("doc_id"), 5) == 0
    judged = language.identify_language(docs.select("doc_id", "text"), language.learn_languages(docs.filter(~held_out)))
    return judged.select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.margin", "language.accepted"
    )


def token_lengths(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(read_table(spark, source, "documents"), _vocabulary(tokenizers))


def mixed_corpus(spark: SparkSession, source: str) -> DataFrame:
    """The documents mixed so that small sources weigh more than their size, in random order."""
    return mixing.poisson_mix(read_table(spark, source, "documents"))


def shards(spark: SparkSession, source: str) -> DataFrame:
    """The shard and slot of every document, with shards of nearly equal bytes."""
    placed = sharding.shard_documents(read_table(spark, source, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Probability that a document is of good quality; one in three is held out from learning."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    held_out = language.fold(F.col("doc_id"), 3) == 1
    weights = quality_model.learn_quality(docs, read_table(spark, source, "labels").filter(~held_out))
    scored = quality_model.score_quality(docs, weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data of every document: counts by kind and the places of all spans."""
    found = personal_data_spans.find_personal_data(read_table(spark, source, "documents"))
    counts = (personal_data_spans.count_kind("base", kind).alias(f"n_{kind}") for kind in personal_data_spans.BASE)
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data_spans.written(F.col("base")), 256).alias("base_sha256"),
        personal_data_spans.written(F.concat("base", "added")).alias("spans"),
    )


def similar_texts_groups(spark: SparkSession, source: str) -> DataFrame:
    """Number of 5-word shingles and the group of near copies of every document."""
    return similar_texts.similar_groups(read_table(spark, source, "documents"))


def byte_tokens_round_trip(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and checksums of the packed tokens by rank, and of the bytes decoded from them."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    decoded = byte_tokens.decode_bytes(byte_tokens.encode_bytes(docs, ranks).drop("text"), ranks)
    tokens = F.col("encoded.tokens")
    return decoded.select(
        "doc_id",
        (F.octet_length(tokens) / 4).cast("long").alias("n_tokens"),
        F.sha2(tokens, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def dataset_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Digests and proof of every document, and whether they show that one document in five has been altered.

    The alteration lower-cases the letters A to Z of the text; all other columns stay.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, source, "documents").select(*columns)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    suspect = F.when(altered, manifest.row_digest(*columns[:-1], lowered))
    proven = manifest.prove_rows(docs.withColumn("suspect", suspect), columns, keep=["doc_id", "suspect"])
    folded = manifest.fold(F.coalesce("suspect", "leaf"), F.col("path"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_tokens(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how usual its links are in all documents."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align_tokens(read_table(spark, source, "documents").select("doc_id", "text"), *files)
    groups = F.when(F.col("aligned.n_groups") > 0, F.sha2("aligned.groups", 256)).otherwise("")
    columns = ["aligned.n_a", "aligned.n_b", "aligned.n_groups", "aligned.links", "aligned.times"]
    rows = materialise(
        aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", *columns, groups.alias("groups_sha256")), "aligned"
    )
    rated = alignment.rate_links(rows, alignment.count_links(rows))
    zero = F.lit(0).cast("long")
    return rows.join(rated, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.aggregate("times", zero, lambda total, n: total + n).alias("n_links"),
        F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"),
        "groups_sha256",
    )
