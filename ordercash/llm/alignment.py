"""Alignment of the tokens that two tokenizers give for the same text.

Where tokens of both end at the same byte, the text can be cut. The tokens are divided
at such a cut near the middle, found by bisection, and both halves likewise, until no cut
is left inside: the tokens of such an interval belong together, as a group.

Both tokenizers end a token before a space that follows another character, so texts are
cut there before they are encoded, and a piece between two such cuts is aligned once.

``count_links`` counts in how many documents a pair of tokens is linked, which says what
a token of one vocabulary is most often in the other; ``rate_links`` measures each document
by these counts.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercash.llm.bpe import byte_letters, few_rows
from ordercash.llm.store import broadcast_if_small
from ordercash.sources.working import materialise

#: A space behind another character, with more text to come.
CUT = re.compile(r"(?<=\S) (?!\Z)")
#: Pieces that a task remembers, and the most characters of such a piece.
KEPT, LONG = 300_000, 100
#: The most pairs that are sent to every executor.
FREQUENT = 200_000
#: Stands for a piece of which nothing is known yet.
NEW = ()

Groups = list[tuple[slice, slice]]


def align(ends_a: list[int], ends_b: list[int]) -> Groups:
    """The groups of two token sequences, given the byte at which each token ends; both end at the same byte."""
    groups, todo = [], [(0, len(ends_a), 0, len(ends_b))]
    while todo:
        a, to_a, b, to_b = todo.pop()
        if to_a - a > 1 and to_b - b > 1:
            i = (a + to_a - 1) // 2
            j = bisect_left(ends_b, ends_a[i], b, to_b - 1)
            if j == to_b - 1 or ends_b[j] != ends_a[i]:
                i, j = _nearest_cut(ends_a, ends_b, (a, to_a, b, to_b), i)
            if j >= 0:
                todo.append((i + 1, to_a, j + 1, to_b))
                todo.append((a, i + 1, b, j + 1))
                continue
        groups.append((slice(a, to_a), slice(b, to_b)))
    return groups


def _nearest_cut(ends_a: list[int], ends_b: list[int], interval: tuple[int, int, int, int], middle: int) -> tuple[int, int]:
    """The tokens before the cut nearest to A's token ``middle``, which is not before one; (-1, -1) without a cut."""
    a, to_a, b, to_b = interval
    for distance in range(1, to_a - a):
        for i in (middle - distance, middle + distance):
            if a <= i < to_a - 1:
                j = bisect_left(ends_b, ends_a[i], b, to_b - 1)
                if j < to_b - 1 and ends_b[j] == ends_a[i]:
                    return i, j
    return -1, -1


class Aligner(dict):
    """Aligns two tokenizers; as a dictionary, what is known of pieces: groups, links, and numbers of tokens and groups."""

    def __init__(self, vocabulary: str, model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(vocabulary), SentencePieceProcessor(model_proto=model)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        letter = byte_letters()
        vocabulary_a = self.a.get_vocab()
        self.labels_a = [b""] * (max(vocabulary_a.values()) + 1)
        for token, i in vocabulary_a.items():
            self.labels_a[i] = bytes(letter.get(c, 0) for c in token)
        self.labels_b = [
            bytes((int(piece[3:5], 16),)) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.written = [str(i) for i in range(max(len(self.labels_a), len(self.labels_b)))]

    def _piece(self, text: str, a: list[int], b: list[int]) -> tuple | None:
        labels_a, labels_b = [self.labels_a[i] for i in a], [self.labels_b[i] for i in b]
        if not b"".join(labels_a) == b"".join(labels_b) == b" " + text.encode():
            return None
        groups = align(list(accumulate(map(len, labels_a))), list(accumulate(map(len, labels_b))))
        name = self.written
        if len(a) == len(b) == len(groups):  # each token has its own group, as in most pieces
            written = [f"{name[x]}|{name[y]}" for x, y in zip(a, b)]
            return ";".join(written), array("q", [x << 32 | y for x, y in zip(a, b)]).tobytes(), len(a), len(b), len(a)
        written, links = [], array("q")
        for i, j in groups:
            x, y = a[i], b[j]
            written.append(",".join([name[k] for k in x]) + "|" + ",".join([name[k] for k in y]))
            links.extend([k << 32 | m for k in x for m in y])
        return ";".join(written), links.tobytes(), len(a), len(b), len(groups)

    def _learn(self, pieces: set[str]) -> dict[str, tuple | None]:
        """What is to be known of new pieces; short ones are kept."""
        new = list(pieces)
        a = self.a.encode_batch_fast([" " + piece for piece in new], add_special_tokens=False)
        b = self.b.encode(new, num_threads=1)
        found = {piece: self._piece(piece, x.ids, y) for piece, x, y in zip(new, a, b, strict=True)}
        if len(self) + len(found) > KEPT:
            self.clear()
        self.update((piece, known) for piece, known in found.items() if len(piece) <= LONG)
        return found

    def align_texts(self, texts: list[str]) -> Iterator[tuple]:
        """``groups``, ``links``, ``times``, ``n_a``, ``n_b`` and ``n_groups`` of each text."""
        cut = [CUT.split(text) if text else [] for text in texts]
        found = [[self.get(piece, NEW) for piece in pieces] for pieces in cut]
        new = self._learn({piece for pieces, known in zip(cut, found) for piece, what in zip(pieces, known) if what is NEW})
        for pieces, known in zip(cut, found):
            known = [new[piece] if what is NEW else what for piece, what in zip(pieces, known)]
            if not known or None in known:
                yield "", [], [], 0, 0, 0
                continue
            groups, links, n_a, n_b, n_groups = zip(*known, strict=True)
            pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
            yield ";".join(groups), pairs, times.astype(np.int32), sum(n_a), sum(n_b), sum(n_groups)


@lru_cache(maxsize=4)
def _aligner(vocabulary: str, model: bytes) -> Aligner:
    """The aligner of two vocabulary files, made once in each Python process."""
    return Aligner(vocabulary, model)


def align_tokens(docs: DataFrame, vocabulary: str, model: str, text_col: str = "text", column: str = "aligned") -> DataFrame:
    """``docs`` with ``column``, the aligned tokens of every whole text with a space in front.

    ``vocabulary`` is the path of a byte-level ``tokenizers`` file (A), ``model`` that of a ``sentencepiece``
    model (B). The column is a struct: ``groups`` lists the tokens of each group as ``a1,a2|b1;a3|b2``;
    ``links`` has each pair of tokens that share a group, A's token times 2**32 plus B's, and ``times`` how
    often; ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups.

    NULL and empty texts, and texts that a tokenizer doesn't keep as they are, have no tokens. Special tokens
    in a text are plain text. An existing column of the same name is replaced.
    """
    context = docs.sparkSession.sparkContext
    with open(vocabulary, encoding="utf-8") as a, open(model, "rb") as b:
        shared = context.broadcast((a.read(), b.read()))

    @F.pandas_udf("groups string, links array<long>, times array<int>, n_a long, n_b long, n_groups long")
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(*shared.value)
        for texts in few_rows(batches):
            yield pd.DataFrame(aligner.align_texts(texts.tolist()), columns=["groups", "links", "times", "n_a", "n_b", "n_groups"])

    return docs.withColumn(column, aligned(F.coalesce(F.col(text_col), F.lit(""))))


def count_links(links: DataFrame) -> DataFrame:
    """For each pair in the column ``links``: ``documents`` that have it, and whether none of A's token has more (``best``)."""
    counts = links.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("documents"))
    counts = materialise(counts.withColumn("a", F.shiftright("link", 32)), "links")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(broadcast_if_small(most), "a").select("link", "documents", (F.col("documents") == F.col("most")).alias("best"))


def rate_links(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``row``, ``n_best`` (links that are the best of their A token) and ``count_sum`` for ``row``, ``links`` and ``times``.

    Frequent pairs are in very many rows, but there are few of them: at most ``FREQUENT`` pairs can have more
    than their share of all, and these are sent to every executor. Only the rows' other pairs are shuffled.
    """
    total = counts.agg(F.sum("documents")).first()[0] or 0
    often = F.col("documents") > total // FREQUENT
    pairs = rows.select("row", F.explode(F.arrays_zip("links", "times")).alias("pair")).select("row", "pair.links", "pair.times")
    pairs = pairs.withColumnRenamed("links", "link")
    frequent = F.broadcast(counts.filter(often))
    rated = pairs.join(frequent, "link").unionByName(pairs.join(frequent, "link", "left_anti").join(counts.filter(~often), "link"))
    return rated.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
