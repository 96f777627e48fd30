"""Byte-level BPE by ranks, with words found by array operations instead of a pattern.

Texts are cut into words before pairs of bytes are merged: contractions, then runs
of letters, digits or other marks with the space before them, then white space. A
small automaton reads the class of each character and marks where words begin. What
a character does to its states is a function, functions can be composed in any
grouping, and there are few different ones; so blocks of characters are composed
side by side and a prefix scan over the blocks gives the state before each.

Words met before are looked up. The others of a batch merge their pairs side by
side, lowest rank first. The place at which each token ends is kept beside the
tokens, so that decoding puts the labels of all tokens in place at once.

Tokens are packed as unsigned 32-bit numbers, lowest byte first, the usual layout
of training files.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands between texts that are scanned together; no text can hold this code.
END = "\ud800"
#: Characters scanned at once, and characters that one task composes in a row.
WINDOW, BLOCK = 1 << 19, 256
#: Words that a task remembers, and the most bytes of such a word.
KEPT, LONG = 100_000, 100

CLASSES = ("letter", "digit", "mark", "'", " ", "white", "stmd", "rv", "l", "e", "end")
STATES = ("closed", "letter", "digit", "mark", " ", "white", "'", "'r", "'l")
WHITE = ("white", " ")
#: A word begins at this character, or already at the one before it.
HERE, BEFORE = 1, 2


def step(state: str, kind: str) -> tuple[str, int]:
    """The state behind a character of class ``kind``, and where words begin."""
    if state == "'":  # a word that begins with an apostrophe: a contraction, or marks
        if kind == "stmd":
            return "closed", 0
        if kind in ("rv", "l"):
            return ("'r" if kind == "rv" else "'l"), 0
        state = "mark"
    begins = 0
    if state in ("'r", "'l"):
        if (state, kind) in (("'r", "e"), ("'l", "l")):
            return "closed", 0
        state, begins = "letter", BEFORE
    if kind == "end":
        return "closed", begins | HERE
    if kind in WHITE:
        return kind, begins if state in WHITE else begins | HERE
    run = {"'": "mark"}.get(kind, kind if kind in ("digit", "mark") else "letter")
    if state == run:
        return run, begins
    if state in WHITE:  # the last white space leaves its run; a space joins the word behind it
        begins |= BEFORE
    if state == " ":
        return run, begins
    return ("'" if kind == "'" else run), begins | HERE


def character_classes() -> np.ndarray:
    """The class of every code point, by Python's Unicode tables; characters newer than these are marks."""
    letters = {"L": "letter", "N": "digit"}
    kinds = np.fromiter(
        (CLASSES.index(letters.get(unicodedata.category(chr(c))[0], "mark")) for c in range(0x110000)), np.uint8, 0x110000
    )
    spaces = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    kinds[spaces] = CLASSES.index("white")
    for kind in ("'", " ", "stmd", "rv", "l", "e"):
        kinds[[ord(c) for c in kind]] = CLASSES.index(kind)
    kinds[ord(END)] = CLASSES.index("end")
    return kinds


class WordFinder:
    """Finds where the words of a text begin."""

    def __init__(self) -> None:
        self.kinds = character_classes()
        moves = [[step(state, kind) for state in STATES] for kind in CLASSES]
        self.behind = np.array([[STATES.index(after) for after, _ in row] for row in moves], np.uint8)
        self.marks = np.array([[begins for _, begins in row] for row in moves], np.uint8)
        # Every function that a series of characters can be, and which one two of them make.
        functions = [tuple(range(len(STATES))), *dict.fromkeys(map(tuple, self.behind.tolist()))]
        for known in functions:
            for row in self.behind.tolist():
                after = tuple(row[s] for s in known)
                if after not in functions:
                    functions.append(after)
        number = {f: i for i, f in enumerate(functions)}
        self.functions = np.array(functions, np.uint8)
        self.composed = np.empty((len(functions),) * 2, np.uint16)
        for (i, f), (j, g) in product(enumerate(functions), repeat=2):
            self.composed[i, j] = number[tuple(g[s] for s in f)]
        self.function_of = np.array([number[tuple(row)] for row in self.behind.tolist()], np.uint16)

    def begins(self, codes: np.ndarray) -> np.ndarray:
        """The positions in ``codes`` at which words begin; an ``END`` is a word of its own."""
        blocks = -(-len(codes) // BLOCK)
        kinds = np.full(blocks * BLOCK, CLASSES.index("end"), np.uint8)
        kinds[: len(codes)] = self.kinds[codes]
        columns = np.ascontiguousarray(kinds.reshape(blocks, BLOCK).T)
        scan = np.zeros(blocks, np.uint16)  # function 0 leaves every state as it is
        for column in columns:
            scan = self.composed[scan, self.function_of[column]]
        reach = 1
        while reach < blocks:
            scan[reach:] = self.composed[scan[:-reach], scan[reach:]]
            reach *= 2
        state = np.zeros(blocks, np.uint8)
        state[1:] = self.functions[scan[:-1], 0]
        marks = np.empty_like(columns)
        for row, column in enumerate(columns):
            marks[row] = self.marks[column, state]
            state = self.behind[column, state]
        flat = marks.T.ravel()
        found = flat & HERE
        found[:-1] |= flat[1:] >> 1
        return np.flatnonzero(found[: len(codes)])


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of one word of any length, by the same rule as ``PairTable.merge``, with a heap of pairs."""
    size = len(word)
    behind, ahead = list(range(1, size + 2)), list(range(-1, size))  # next and previous part of each part
    pairs = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := word[i : i + 2]) in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, left, end = heapq.heappop(pairs)
        right = behind[left]
        if right >= size or right < 0 or behind[right] != end:
            continue
        behind[left], behind[right] = end, -1
        if end < size:
            ahead[end] = left
            if (rank := ranks.get(word[left : behind[end]])) is not None:
                heapq.heappush(pairs, (rank, left, behind[end]))
        before = ahead[left]
        if before >= 0 and (rank := ranks.get(word[before:end])) is not None:
            heapq.heappush(pairs, (rank, before, end))
    tokens, at = [], 0
    while at < size:
        tokens.append(ranks[word[at : behind[at]]])
        at = behind[at]
    return tokens


class PairTable:
    """Merges the pairs of many short words side by side."""

    NONE = np.iinfo(np.int64).max

    def __init__(self, ranks: dict[bytes, int]) -> None:
        codes, joined = array("q"), array("q")
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None:
                    codes.append(left << 32 | right)
                    joined.append(rank)
        order = np.argsort(codes)
        self.codes, self.joined = np.array(codes)[order], np.array(joined)[order]
        self.byte = np.array([ranks[bytes((b,))] for b in range(256)], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, which is also the token that it makes; ``NONE`` if it makes none."""
        codes = left << 32 | right
        found = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[found] == codes, self.joined[found], self.NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The packed tokens of each word: in every round, each word joins its pair of lowest rank, the leftmost of equals."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        parts = self.byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        ranks = np.full(len(parts), self.NONE)
        inside = np.flatnonzero(word[1:] == word[:-1])
        ranks[inside] = self._rank(parts[inside], parts[inside + 1])
        done = []
        while len(parts):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(word)))
            over = lowest == self.NONE
            done.append((word[over], parts[over]))
            at = np.flatnonzero((ranks == lowest) & ~over)
            at = at[np.diff(word[at], prepend=-1) != 0]
            parts[at] = ranks[at]
            # The right half of each pair goes, and so do finished words; both neighbours have new ranks.
            stays = ~over
            stays[at + 1] = False
            at = (np.cumsum(stays) - 1)[at]
            parts, word, ranks = parts[stays], word[stays], ranks[stays]
            for left in (at - 1, at):
                left = left[(left >= 0) & (left + 1 < len(word))]
                same = word[left] == word[left + 1]
                ranks[left] = np.where(same, self._rank(parts[left], parts[left + 1]), self.NONE)
            if len(at) and at[-1] == len(word) - 1:
                ranks[-1] = self.NONE
        if not done:
            return []
        word, parts = (np.concatenate(column) for column in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        packed = parts[order].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(word, minlength=len(words))) * 4).tolist()
        return [packed[i:j] for i, j in zip([0, *ends], ends, strict=False)]


class Codec(dict):
    """Encodes and decodes with one file of ranks; as a dictionary, the packed tokens of words met before."""

    def __init__(self, ranks: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        # The labels of all tokens in a row; numbers that are no token share an empty one at the end.
        by_rank = sorted((rank, token) for token, rank in self.ranks.items())
        self.widths = np.zeros(by_rank[-1][0] + 2, np.int32)
        self.widths[[rank for rank, _ in by_rank]] = [len(token) for _, token in by_rank]
        self.label_at = (np.cumsum(self.widths) - self.widths).astype(np.int32)
        self.labels = np.frombuffer(b"".join(token for _, token in by_rank), np.uint8)

    @cached_property
    def finder(self) -> WordFinder:
        return WordFinder()

    @cached_property
    def pairs(self) -> PairTable:
        return PairTable(self.ranks)

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The packed tokens of new words; those that aren't too long are kept."""
        long = {word: np.array(merge_pairs(word, self.ranks), "<u4").tobytes() for word in words if len(word) > LONG}
        short = list(words.difference(long))
        tokens = dict(zip(short, self.pairs.merge(short), strict=True))
        if len(self) + len(tokens) > KEPT:
            self.clear()
        self.update(tokens)
        return tokens | long

    def _words(self, text: str) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Where the words of ``text`` begin, which are ``END``, and the tokens of each."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        begins = self.finder.begins(codes)
        data = text.encode("utf-8", "surrogatepass")
        widths = np.ones(len(codes), np.uint8)
        for least in (0x80, 0x800, 0x10000):
            widths += codes >= least
        places = (np.cumsum(widths, dtype=np.int64) - widths)[begins].tolist()
        words = [data[i:j] for i, j in zip(places, [*places[1:], len(data)], strict=True)]
        ends = codes[begins] == ord(END)
        tokens = list(map(self.get, words))
        if None in tokens:
            new = self._learn({word for word, known in zip(words, tokens, strict=True) if known is None})
            tokens = [new[word] if known is None else known for word, known in zip(words, tokens, strict=True)]
        for i in np.flatnonzero(ends).tolist():
            tokens[i] = b""
        return begins, ends, tokens

    def _with_ends(self, tokens: bytes) -> tuple[bytes, bytes]:
        return tokens, np.cumsum(self.widths[np.frombuffer(tokens, "<u4")]).astype("<u4").tobytes()

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Packed tokens of each text, and the packed numbers of the byte at which each token ends."""
        if not texts:
            return
        _, ends, tokens = self._words("".join(text + END for text in texts))
        first = 0
        for last in np.flatnonzero(ends).tolist():
            yield self._with_ends(b"".join(tokens[first:last]))
            first = last + 1

    def encode_long(self, text: str, window: int = WINDOW) -> tuple[bytes, bytes]:
        """``encode_batch`` for a text of any length, a window at a time.

        What follows a window can change its last two words, so the next one begins there.
        """
        at, size, parts = 0, window, []
        while at < len(text):
            begins, _, tokens = self._words(text[at : at + size])
            whole = len(tokens) if at + size >= len(text) else len(tokens) - 2
            if whole <= 0:
                size *= 2
                continue
            parts.append(b"".join(tokens[:whole]))
            at, size = (at + int(begins[whole]) if whole < len(tokens) else len(text)), window
        return self._with_ends(b"".join(parts))

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Packed tokens and their ends for each text, short texts scanned together."""
        batch, size = [], 0
        for text in texts:
            if size + len(text) > WINDOW:
                yield from self.encode_batch(batch)
                batch, size = [], 0
            if len(text) > WINDOW:
                yield self.encode_long(text)
            else:
                batch.append(text)
                size += len(text) + 1
        yield from self.encode_batch(batch)

    def decode(self, tokens: bytes, ends: bytes | None = None) -> bytes:
        """The bytes of packed tokens, each label put where ``ends`` says.

        Any slice of the tokens of a text can be decoded with the same slice of its ends. Without ends,
        they are worked out from the labels.
        """
        numbers = np.minimum(np.frombuffer(tokens, "<u4"), len(self.widths) - 1)
        widths = self.widths[numbers]
        begins = (np.cumsum(widths) if ends is None else np.frombuffer(ends, "<u4").astype(np.int64)) - widths
        out = []
        for i in range(0, len(numbers), WINDOW):
            part = slice(i, i + WINDOW)
            labels = np.repeat(self.label_at[numbers[part]] - (begins[part] - begins[i]), widths[part])
            out.append(self.labels[labels + np.arange(len(labels))].tobytes())
        return b"".join(out)


@lru_cache(maxsize=4)
def _codec(ranks: bytes) -> Codec:
    """The codec of a file of ranks, made once in each Python process."""
    return Codec(ranks)


def few_rows(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The same rows in smaller batches, so that a task never holds the results of a large one."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.slice(i, rows)


def _read(docs: DataFrame, ranks: str):
    with open(ranks, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_bytes(docs: DataFrame, ranks: str, text_col: str = "text", column: str = "encoded") -> DataFrame:
    """``docs`` with ``column``, a struct of the packed ``tokens`` of every whole text and their ``ends``.

    ``ends`` packs the number of the byte at which each token ends. A NULL or empty text has no
    tokens. ``ranks`` is the path of a file of ranks, read where the job is started. Repeated rows are
    encoded one by one; an existing column of the same name is replaced.
    """
    shared = _read(docs, ranks)

    @F.arrow_udf("tokens binary, ends binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in few_rows(batches):
            columns = zip(*_codec(shared.value).encode(texts.to_pylist()), strict=True)
            yield pa.StructArray.from_arrays([pa.array(column, pa.binary()) for column in columns], ["tokens", "ends"])

    return docs.withColumn(column, encode(F.coalesce(F.col(text_col), F.lit(""))))


def decode_bytes(docs: DataFrame, ranks: str, encoded_col: str = "encoded", column: str = "decoded") -> DataFrame:
    """``docs`` with the bytes of ``encoded_col``, made by ``encode_bytes``, in ``column``.

    ``ends`` may be NULL, for tokens made elsewhere; unknown tokens give no bytes.
    """
    shared = _read(docs, ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in few_rows(batches):
            tokens, ends = (rows.field(name).to_pylist() for name in ("tokens", "ends"))
            yield pa.array(map(_codec(shared.value).decode, tokens, ends), pa.binary())

    encoded = F.col(encoded_col)
    tokens = F.coalesce(encoded["tokens"], F.lit(b""))
    return docs.withColumn(column, decode(F.struct(tokens.alias("tokens"), encoded["ends"].alias("ends"))))
