"""Alignment of two tokenizers against the definition: groups end where tokens of both end."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordercash.llm import alignment, jobs
from ordercash.llm.bpe import byte_letters

PIECES = ["a", "the", " ", "  ", "\n", "'s", "é", "12", "<|endoftext|>", "!", "houses", "\x1c", "한국어", "😀", "<s>", "Wörter", "▁", "<0x41>"]
TEXTS = st.one_of(st.text(max_size=40), st.lists(st.sampled_from(PIECES), max_size=25).map("".join))


@pytest.fixture(scope="module")
def plain():
    """Groups of a text by its definition, without cuts or memory; None if a tokenizer changes the text."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letter = byte_letters()

    def groups(text):
        ids = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text or "")
        labels = (
            [bytes(letter[c] for c in a.id_to_token(i)) for i in ids[0]],
            [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
        )
        if not text or any(b"".join(side) != (" " + text).encode() for side in labels):
            return None
        ends = [list(accumulate(map(len, side))) for side in labels]
        shared, found = set(ends[0]) & set(ends[1]), []
        for side, at in zip(ids, ends, strict=True):
            groups = [[]]
            for token, end in zip(side, at, strict=True):
                groups[-1].append(token)
                if end in shared:
                    groups.append([])
            found.append(groups[:-1])
        return list(zip(*found, strict=True))

    return groups


def written(groups) -> str:
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups or [])


def test_groups_equal_the_definition(plain):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())

    @settings(max_examples=500, deadline=None)
    @given(TEXTS)
    def check(text):
        assert next(aligner.align_texts([text]))[0] == written(plain(text))

    check()


def test_cuts_are_found_wherever_they_are():
    ends_a, ends_b = [1, 2, 3, 10, 20, 30, 40], [3, 9, 15, 25, 35, 40]
    assert alignment.align(ends_a, ends_b) == [(slice(0, 3), slice(0, 1)), (slice(3, 7), slice(1, 6))]
    assert alignment.align(list(range(1, 5000)), list(range(1, 5000)))[-1] == (slice(4998, 4999), slice(4998, 4999))


def test_every_document_is_rated_by_all(spark, odd, plain, scratch, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT", 20)  # both ways of looking up a pair are taken
    odd.write.parquet(f"{scratch}/documents.parquet")
    got = Counter(tuple(r) for r in jobs.aligned_tokens(spark, scratch).collect())
    docs = [(r["doc_id"], plain(r["text"])) for r in odd.select("doc_id", "text").collect()]
    links = [[(x, y) for a, b in groups or [] for x in a for y in b] for _, groups in docs]
    documents = Counter(pair for pairs in links for pair in set(pairs))
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    want = Counter(
        (
            doc_id,
            sum(len(a) for a, _ in groups or []),
            sum(len(b) for _, b in groups or []),
            len(groups or []),
            len(pairs),
            sum(documents[p] == most[p[0]] for p in pairs),
            sum(documents[p] for p in pairs),
            sha256(written(groups).encode()).hexdigest() if groups else "",
        )
        for (doc_id, groups), pairs in zip(docs, links, strict=True)
    )
    assert got == want
