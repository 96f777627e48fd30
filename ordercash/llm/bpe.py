"""Byte-pair encoding and decoding with a tokenization automaton.

An automaton over tokens accepts exactly the token sequences that byte-pair
encoding can produce. It starts with one state that every byte leads back to, and
each merge (u, v) adds a gadget: an arc for the joined token uv past the two arcs
it replaces, and a new state behind u from which v can no longer follow. The
state behind a token is thus settled by the token's right edge and the merges
made until the token was joined, and whether an arc leads on from it by the left
edge of the next token; ``Automaton.follows`` reads both from the merge table and
keeps the answer in the transition table.

A word has exactly one accepted path, which encoding finds from left to right.
Decoding emits the labels (bytes) of the arcs.

Texts are cut into words as the vocabulary's byte-level pre-tokenizer does, and
words that a task has met are not encoded again.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Contractions, then runs of letters, digits or other marks with the space before them, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space between white space, where a text can't be cut before its words are known.
SPACES = re.compile(r"\s (?=\s|\Z)")
#: Words and table entries that a task keeps at once.
KEPT = 150_000
#: Bytes of a word by which the longest token that may begin there is looked up.
OPENING = 4
#: Pieces with more characters are worked out each time, which bounds what a task remembers.
LONG = 100


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones stand for themselves."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Automaton:
    """The tokenization automaton of one vocabulary file (``tokenizers`` JSON, byte-level BPE)."""

    def __init__(self, definition: str) -> None:
        read = json.loads(definition)
        letter = byte_letters()
        vocab = read["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.labels = {i: bytes(letter[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.labels |= {i: token.encode() for token, i in self.special.items()}
        self.made: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.gadget: dict[tuple[int, int], int] = {}
        for time, merge in enumerate(read["model"]["merges"], 1):
            u, v = merge.split(" ") if isinstance(merge, str) else merge
            self._add_gadget(vocab[u], vocab[v], vocab[u + v], time)
        self.arcs: dict[int, bool] = {}
        #: Tokens that merges or single bytes make; others in the vocabulary have no arc.
        self.token_of = {x: i for i, x in self.labels.items() if i in self.made or len(x) == 1}
        #: The longest token by its first bytes; words that begin with others have tokens of fewer bytes.
        self.longest: dict[bytes, int] = {}
        for token in self.token_of:
            if len(token) >= OPENING:
                self.longest[token[:OPENING]] = max(len(token), self.longest.get(token[:OPENING], 0))

    def _add_gadget(self, u: int, v: int, joined: int, time: int) -> None:
        """From ``time`` on, v no longer follows u; ``joined`` runs beside them."""
        self.gadget.setdefault((u, v), time)
        if joined not in self.made:
            self.made[joined], self.halves[joined] = time, (u, v)

    def follows(self, last: int, token: int) -> bool:
        """Whether the state behind ``last`` has an arc for ``token``."""
        arc = last << 32 | token
        known = self.arcs.get(arc)
        if known is None:
            if len(self.arcs) > 2 * KEPT:
                self.arcs.clear()
            known = self.arcs[arc] = self._has_arc(last, token)
        return known

    def _has_arc(self, left: int, right: int) -> bool:
        # Undo the later join of the two edges, again and again: a gadget for the pair in between
        # applied only if it came before the joins that hid the pair. A join runs from left to
        # right, so a pair on equal terms has been taken by the left one already.
        hidden = float("inf")
        while True:
            if self.gadget.get((left, right), hidden) < hidden:
                return False
            a, b = self.made.get(left, 0), self.made.get(right, 0)
            if not a and not b:
                return True
            if a > b:
                hidden, left = a, self.halves[left][1]
            else:
                hidden, right = b + 0.5, self.halves[right][0]

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens on the accepted path of ``word``, longest arcs tried first.

        Only one path leads to each place in the word, so a place from which no arc led on is never
        tried again.
        """
        token_of, follows, longest, arcs = self.token_of, self.follows, self.longest, self.arcs
        path, ends, dead = [], [0], set()
        length = len(word)
        begin, end = 0, min(length, longest.get(word[:OPENING], OPENING - 1))
        while begin < length:
            token = token_of.get(word[begin:end])
            if token is not None and end not in dead and (
                not path or (follows(path[-1], token) if (known := arcs.get(path[-1] << 32 | token)) is None else known)
            ):
                path.append(token)
                ends.append(end)
                begin, end = end, min(length, end + longest.get(word[end : end + OPENING], OPENING - 1))
                continue
            end -= 1
            while end == begin:
                dead.add(begin)
                path.pop()
                end = ends.pop() - 1
                begin = ends[-1]
        return path


def split_text(text: str, special: dict[str, int]) -> Iterator[str]:
    """The parts of ``text`` between special tokens, and these."""
    if any(s in text for s in special):
        yield from re.split("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")", text)
    else:
        yield text


def one_word(piece: str) -> bool:
    """Whether ``piece`` is surely one word, so that it needn't be cut and remembered in parts."""
    return piece.isascii() and piece.isalpha()


class WordMemory(dict):
    """What ``make`` gives for the words of a piece of text, kept for ``KEPT`` pieces."""

    def __init__(self, make: Callable[[str], object]) -> None:
        self.make = make

    def __missing__(self, piece: str) -> object:
        if len(self) >= KEPT:
            self.clear()
        value = self.make(piece)
        if len(piece) <= LONG:
            self[piece] = value
        return value


class Encoder:
    """Encodes whole texts with an automaton; tokens are 32-bit numbers in bytes."""

    def __init__(self, automaton: Automaton) -> None:
        self.automaton = automaton
        self.words = WordMemory(lambda word: array("i", automaton.encode_word(word.encode())).tobytes())
        self.after_space = WordMemory(lambda piece: (self.words.make if one_word(piece) else self._encode)(" " + piece))

    def _encode(self, piece: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORDS.findall(piece)))

    def encode(self, text: str) -> bytes:
        out = []
        for part in split_text(text, self.automaton.special):
            if part in self.automaton.special:
                out.append(np.int32(self.automaton.special[part]).tobytes())
            elif SPACES.search(part):
                out.append(self._encode(part))
            else:
                head, *rest = part.split(" ")
                out.append(self._encode(head))
                out.extend(map(self.after_space.__getitem__, rest))
        return b"".join(out)


def few_rows(batches: Iterator[pd.Series], rows: int = 256) -> Iterator[pd.Series]:
    """The same rows in smaller batches, so that a task never holds the results of a large one."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i : i + rows]


_COMPILED: dict[int, Automaton] = {}


def compiled(definition: str) -> Automaton:
    """The automaton of a vocabulary, compiled once in each Python process."""
    key = hash(definition)
    if key not in _COMPILED:
        _COMPILED[key] = Automaton(definition)
    return _COMPILED[key]


_ENCODERS: dict[int, Encoder] = {}


def encode_documents(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text in ``ids_col``; a NULL text gives no tokens.

    ``vocabulary`` is the path of the vocabulary file, read where the job is started. Special tokens in a
    text are encoded as such, as the ``tokenizers`` library does.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = compiled(definition.value)
        encoder = _ENCODERS.get(id(automaton)) or _ENCODERS.setdefault(id(automaton), Encoder(automaton))
        for texts in few_rows(batches):
            yield texts.map(lambda text: np.frombuffer(encoder.encode(text), np.int32))

    return docs.withColumn(ids_col, encode(F.coalesce(F.col(text_col), F.lit(""))))


def decode_documents(tokens: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with the text of ``ids_col`` in ``text_col``; no or NULL tokens give an empty text.

    Bytes that are no UTF-8, as when tokens are cut off, become replacement characters; unknown ids nothing.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = tokens.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf(T.StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        labels = compiled(definition.value).labels
        for ids in few_rows(batches):
            yield ids.map(lambda row: b"".join([labels.get(i, b"") for i in row.tolist()]).decode("utf-8", "replace"))

    return tokens.withColumn(text_col, decode(F.coalesce(F.col(ids_col), F.array().cast("array<int>"))))
