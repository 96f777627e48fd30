"""Encoding, decoding and counting against the tokenizers library."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordercash.llm import bpe, token_counts

PIECES = ["a", "the", " ", "  ", "\n", "\t", "'s", "'ll", "é", "ß", "12", "<|endoftext|>", "<|", "!", "aaaa", "\x1c", "\x85", "한", "😀", "----"]
TEXTS = st.one_of(st.text(max_size=60), st.lists(st.sampled_from(PIECES), max_size=25).map("".join))


def test_tokens_equal_the_library(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    automaton = bpe.compiled(open(vocabulary, encoding="utf-8").read())
    encoder, counter, chunked = bpe.Encoder(automaton), token_counts.Counter(automaton), token_counts.Counter(automaton, chunk=7)

    @settings(max_examples=600, deadline=None)
    @given(TEXTS)
    def check(text):
        want = library.encode(text, add_special_tokens=False).ids
        assert list(memoryview(encoder.encode(text)).cast("i")) == want
        assert counter.count(text) == chunked.count(text) == len(want)

    check()


def test_round_trip_of_odd_rows(odd, vocabulary):
    coded = bpe.encode_documents(odd.withColumn("before", F.col("text")), vocabulary)
    rows = bpe.decode_documents(coded, vocabulary).collect()
    assert len(rows) == odd.count() and all(r["text"] == (r["before"] or "") for r in rows)
    counts = token_counts.count_tokens(odd, vocabulary, limit=10).collect()
    assert sorted(r["n_tokens"] for r in counts) == sorted(len(r["ids"]) for r in rows)
    assert all(r["over_limit"] == (r["n_tokens"] > 10) for r in counts)


def test_broken_tokens_decode_to_replacement_characters(spark, vocabulary):
    half = Tokenizer.from_file(vocabulary).encode("😀", add_special_tokens=False).ids[:1]
    rows = spark.createDataFrame([(half,), (None,), ([10**6],)], "ids array<int>")
    assert [r["text"] for r in bpe.decode_documents(rows, vocabulary).collect()] == ["�", "", ""]


def test_single_words_are_remembered_once(vocabulary):
    automaton = bpe.compiled(open(vocabulary, encoding="utf-8").read())
    encoder, counter = bpe.Encoder(automaton), token_counts.Counter(automaton)
    text = "see the old things, won't we"
    encoder.encode(text), counter.count(text)
    assert set(encoder.words) == set(counter.words) == {"see", " things", ",", " won", "'t"}
