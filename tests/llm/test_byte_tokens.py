"""Byte-level BPE by ranks against the tiktoken library."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordercash.llm import byte_tokens

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = ["a", "the", " ", "  ", "\n", "\t", "'", "'s", "'ll", "'l", "'r", "'re", "é", "12", "<|endoftext|>", "!", "aaaa", "\x1c", "\x85", "한", "😀"]
TEXTS = st.one_of(st.text(max_size=60), st.lists(st.sampled_from(PIECES), max_size=25).map("".join))


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(ranks):
    with open(ranks, "rb") as file:
        return byte_tokens.Codec(file.read())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_tokens_equal_the_library(codec, library):
    @settings(max_examples=400, deadline=None)
    @given(st.lists(TEXTS, min_size=1, max_size=6))
    def check(texts):
        coded = list(codec.encode(texts))
        assert [np.frombuffer(tokens, "<u4").tolist() for tokens, _ in coded] == [library.encode_ordinary(text) for text in texts]
        assert [codec.decode(tokens, ends).decode() for tokens, ends in coded] == texts

    check()


def test_windows_do_not_change_tokens(codec):
    for text in ("we'll see  them,\n\n 'round 12 o'clock!!'s " * 3, "don't" + "'re" * 9, "a" * 50, "한국어 " * 9):
        assert codec.encode_long(text, window=7) == next(codec.encode([text]))


def test_long_words_merge_like_short_ones(codec):
    for word in (b"internationalisation", b"aaaaaaa", "préférences".encode()):
        assert np.array(byte_tokens.merge_pairs(word, codec.ranks), "<u4").tobytes() == codec.pairs.merge([word])[0]


def test_slices_decode_alone(codec):
    tokens, ends = next(codec.encode(["several words in a row"]))
    assert codec.decode(tokens[12:], ends[12:]) == codec.decode(tokens[12:]) == b" in a row"
    assert codec.decode(np.array([10**6, 64], "<u4").tobytes()) == b"a"


def test_round_trip_of_odd_rows(odd, ranks):
    coded = byte_tokens.encode_bytes(odd, ranks)
    rows = byte_tokens.decode_bytes(coded, ranks).select("text", F.col("decoded").cast("string").alias("after")).collect()
    assert len(rows) == odd.count() and all(r["after"] == (r["text"] or "") for r in rows)
    assert byte_tokens.encode_bytes(odd.limit(0), ranks).count() == 0
