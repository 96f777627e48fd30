"""Token counts with a finite-state transducer, without making the tokens.

The tokenization automaton of a vocabulary is turned into a deterministic
transducer over bytes. Its state holds the tokens that may still be open, and
each transition is annotated with the number of tokens it adds to the count (a
negative number where a longer token takes the place of several). States and
transitions are compiled when a text first needs them.

Long texts are read in chunks that may end anywhere. What a chunk does is a map
from the state before it to the state behind it: all states meet at the first
space behind a word, so the map holds the text up to there, the tokens between
there and the last such space, and the text behind it. The maps are composed in
a parallel prefix scan, pairs first, then pairs of pairs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordercash.llm.bpe import SPACES, WORDS, Automaton, WordMemory, compiled, one_word, split_text

#: Characters of a chunk, and transitions that a task keeps.
CHUNK = 1 << 16
TRANSITIONS = 150_000


class Transducer:
    """Counts the tokens of words; ``arcs`` maps (state, byte) to (next state, tokens added)."""

    def __init__(self, automaton: Automaton) -> None:
        self.automaton = automaton
        # Beginnings of tokens are numbered; ``grow`` leads from one to the next by a byte, and 0 is the empty one.
        self.grow: dict[int, int] = {}
        self.token_at: list[int | None] = [None]
        self.inner = {0}
        for label, token in automaton.token_of.items():
            place = 0
            for byte in label:
                self.inner.add(place)
                step = place << 8 | byte
                place = self.grow.setdefault(step, len(self.token_at))
                if place == len(self.token_at):
                    self.token_at.append(None)
            self.token_at[place] = token
        self.reset()

    def reset(self) -> None:
        self.arcs: dict[int, tuple[int, int]] = {}
        # A state lists (beginning of an open token, token before it, tokens up to there less those up to here).
        self.states: list[tuple] = [((0, None, 0),)]
        self.number = {self.states[0]: 0}

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        grow, token_at, inner, follows = self.grow, self.token_at, self.inner, self.automaton.follows
        ended, still_open = None, []
        for opened, last, count in self.states[state]:
            grown = grow.get(opened << 8 | byte)
            if grown is None:
                continue
            token = token_at[grown]
            # Only one path leads to each place in a word.
            if token is not None and ended is None and (last is None or follows(last, token)):
                ended = (token, count + 1)
            if grown in inner:
                still_open.append((grown, last, count))
        token, added = ended
        after = (*[(opened, last, count - added) for opened, last, count in still_open], (0, token, 0))
        number = self.number.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        arc = self.arcs[state << 8 | byte] = (number, added)
        return arc

    def count(self, word: str) -> int:
        """The number of tokens of one word."""
        if len(self.arcs) > TRANSITIONS:
            self.reset()
        state = total = 0
        arcs = self.arcs
        for byte in word.encode():
            state, added = arcs.get(state << 8 | byte) or self._compile(state, byte)
            total += added
        return total


class ChunkMap(NamedTuple):
    """What a chunk does to a count; without a space behind a word, ``inside`` is None and all is ``head``."""

    head: str
    inside: int | None
    tail: str


class Counter:
    """Counts the tokens of whole texts."""

    def __init__(self, automaton: Automaton, chunk: int = CHUNK) -> None:
        self.special, self.chunk = automaton.special, chunk
        self.words = WordMemory(Transducer(automaton).count)
        self.after_space = WordMemory(lambda piece: (self.words.make if one_word(piece) else self._plain)(" " + piece))

    def _plain(self, text: str) -> int:
        return sum(map(self.words.__getitem__, WORDS.findall(text)))

    def _count(self, text: str) -> int:
        if SPACES.search(text):
            return self._plain(text)
        head, *rest = text.split(" ")
        return self._plain(head) + sum(map(self.after_space.__getitem__, rest))

    def chunk_map(self, chunk: str) -> ChunkMap:
        """The map of one chunk."""
        step = range(1, len(chunk))
        first = next((i for i in step if chunk[i] == " " and not chunk[i - 1].isspace()), None)
        if first is None:
            return ChunkMap(chunk, None, "")
        last = next(i for i in reversed(step) if chunk[i] == " " and not chunk[i - 1].isspace())
        return ChunkMap(chunk[:first], self._count(chunk[first:last]), chunk[last:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if a.inside is None:
            return ChunkMap(a.head + b.head, b.inside, b.tail)
        if b.inside is None:
            return ChunkMap(a.head, a.inside, a.tail + b.head)
        return ChunkMap(a.head, a.inside + self._count(a.tail + b.head) + b.inside, b.tail)

    def _scan(self, text: str) -> int:
        maps = [self.chunk_map(text[i : i + self.chunk]) for i in range(0, len(text), self.chunk)]
        while len(maps) > 1:
            pairs = zip(maps[::2], maps[1::2], strict=False)
            maps = [self.compose(a, b) for a, b in pairs] + maps[len(maps) - len(maps) % 2 :]
        return sum(self._count(part) for part in (maps[0].head, maps[0].tail)) + (maps[0].inside or 0)

    def count(self, text: str) -> int:
        """The number of tokens of ``text``; a special token counts as one."""
        total = 0
        for part in split_text(text, self.special):
            total += 1 if part in self.special else self._count(part) if len(part) <= self.chunk else self._scan(part)
        return total


_COUNTERS: dict[int, Counter] = {}


def count_tokens(
    docs: DataFrame, vocabulary: str, limit: int = 1024, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every document.

    ``vocabulary`` is the path of a byte-level BPE file. NULL and empty texts have no tokens; repeated rows
    are counted one by one.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf(T.LongType())
    def counts(texts):
        automaton = compiled(definition.value)
        counter = _COUNTERS.get(id(automaton)) or _COUNTERS.setdefault(id(automaton), Counter(automaton))
        return texts.map(counter.count)

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), counts(text).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
