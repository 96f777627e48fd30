"""Language identification by compression.

A zstandard dictionary is made of plain text for each language. A document is
compressed with each, and the language whose dictionary gives the smallest
result is the prediction. Where the runner-up comes too close, the document is
rejected. How close depends on its length and is measured on labelled texts, once
with the dictionary of their language and once without.

Long texts are compressed in blocks, as a dictionary helps only near its start.
Only letters count: case, digits and marks are left out of dictionaries and texts.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from typing import NamedTuple

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercash.llm.store import numbered

#: Bytes of a dictionary and of a block.
DICTIONARY, BLOCK = 1 << 16, 1 << 12
#: Characters that a text gives to a dictionary.
PIECE = 1 << 13
#: Texts gathered for each language, in sizes of its dictionary; those beyond it serve to measure margins.
SAMPLE = 4
#: Bytes of letters up to which a margin holds; the last one also holds for all longer texts.
LENGTHS = (32, 64, 128, 256, 512, 1024, 2048, 4096, 8192)
#: Where too few labelled texts are there to measure margins: the runner-up must need more than this share of bytes more.
MARGINS = (0.0, 0.05, 0.08, 0.07, 0.07, 0.05, 0.07, 0.04, 0.04)
#: Most texts that margins are measured on, and the fewest for a length.
PROBES, LEAST_PROBES = 1000, 30
LEVEL = 6
NOT_LETTERS = regex.compile(r"\P{L}+")
UNKNOWN = "und"


def plain(text: str) -> bytes:
    """The words of ``text`` in small letters."""
    return NOT_LETTERS.sub(" ", text.lower()).strip().encode()


class Languages(NamedTuple):
    """The dictionary of each language, and the margin that a text of each of ``LENGTHS`` must exceed."""

    dictionaries: dict[str, bytes]
    margins: tuple[float, ...]


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = DICTIONARY) -> Languages:
    """A dictionary of at most ``size`` bytes for each language that labels a text with letters.

    Each language's different texts are taken in random order until its dictionary is full. Long texts give only
    their first ``PIECE`` letters, unless the language has too few texts for that. The commonest language comes first.
    """
    samples = _samples(docs, text_col, lang_col, size)
    return Languages({lang: _fill(texts, size) for lang, texts in samples.items()}, measure_margins(samples, size))


def measure_margins(samples: dict[str, list[str]], size: int = DICTIONARY) -> tuple[float, ...]:
    """The margin to exceed for each of ``LENGTHS``, from texts that trial dictionaries do not hold.

    Of texts in a known language at most 1 % fall below it. Where texts in a language without a dictionary
    have clearly smaller margins, it lies halfway between the two.
    """
    found, last = [], 1.0
    for usual, known, unknown in zip(MARGINS, *leads(samples, size)):
        if len(known) >= LEAST_PROBES:
            clean = _quantile(known, 0.01)
            last = min(clean, (clean + _quantile(unknown, 0.95)) / 2 if unknown else usual)
        found.append(min(last, usual) if len(known) < LEAST_PROBES else last)
    return tuple(found)


def leads(samples: dict[str, list[str]], size: int = DICTIONARY) -> tuple[list[list[float]], list[list[float]]]:
    """Margins of held-out texts cut to each of ``LENGTHS``: of those told rightly, and with their language left out."""
    known, unknown = [[] for _ in LENGTHS], [[] for _ in LENGTHS]
    samples = {lang: texts for lang, texts in samples.items() if len(texts) > 2}
    if len(samples) < 2:
        return known, unknown
    trial = Classifier({lang: _fill([t for i, t in enumerate(texts) if i % 3], size) for lang, texts in samples.items()})
    for lang, texts in samples.items():
        for text in texts[::3][: max(1, PROBES // len(samples))]:
            letters = plain(text)
            for i, length in enumerate(LENGTHS):
                if len(letters) < length:
                    break
                sizes = trial.sizes(letters[:length])
                if sizes[0][1] == lang:
                    known[i].append(_lead(sizes))
                if len(sizes) > 2:  # without its own language, a text needs two others to choose from
                    unknown[i].append(_lead([x for x in sizes if x[1] != lang]))
    return known, unknown


def _lead(sizes: list[tuple[int, str]]) -> float:
    return (sizes[1][0] - sizes[0][0]) / sizes[0][0]


def _quantile(values: list[float], share: float) -> float:
    return sorted(values)[int(share * (len(values) - 1))]


def _samples(docs: DataFrame, text_col: str, lang_col: str, size: int) -> dict[str, list[str]]:
    """Letters of different texts of each language in the order of a hash: at least ``SAMPLE`` times ``size`` bytes, or all there are."""
    letters = F.trim(F.regexp_replace(text_col, r"\P{L}+", " "))
    draw = F.shiftrightunsigned(F.xxhash64(text_col, F.lit(3)), 11).cast("double") / float(1 << 53)
    # Each level has half the texts of the one before.
    level = F.floor(-F.log2(F.greatest(draw, F.lit(2.0**-53)))).cast("int")
    known = docs.filter(F.col(lang_col).isNotNull() & (F.octet_length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.octet_length(text_col).alias("n"), draw.alias("draw"), level.alias("level"), letters.alias("text")
    )
    each = known.groupBy("lang", "level", "draw").agg(F.sum("n").alias("n"), F.max(F.octet_length(F.left("text", F.lit(PIECE)))).alias("piece"))
    levels: dict[str, dict[int, int]] = {}
    total: dict[str, int] = {}
    for row in each.filter("piece > 0").groupBy("lang", "level").agg(F.sum("n").alias("n"), F.sum("piece").alias("piece")).collect():
        levels.setdefault(row["lang"], {})[row["level"]] = row["piece"]
        total[row["lang"]] = total.get(row["lang"], 0) + row["n"]
    if not levels:
        return {}
    least, longest = [], []
    for lang, pieces in levels.items():
        taken, lowest = 0, 0
        for lowest in sorted(pieces, reverse=True):
            taken += pieces[lowest]
            if taken >= SAMPLE * size:
                break
        least += [F.lit(lang), F.lit(lowest)]
        longest += [F.lit(lang), F.lit(PIECE if taken >= size else size)]
    drawn = known.filter((F.col("text") != "") & (F.col("level") >= F.create_map(*least)[F.col("lang")])).select(
        "lang", "draw", F.left("text", F.create_map(*longest)[F.col("lang")]).alias("text")
    )
    samples: dict[str, list[str]] = {lang: [] for lang in sorted(total, key=lambda x: (-total[x], x))}
    for row in sorted(drawn.dropDuplicates(["lang", "draw"]).collect(), key=lambda r: r["draw"]):
        samples[row["lang"]].append(row["text"])
    return samples


def _fill(texts: list[str], size: int) -> bytes:
    """The words of the first ``texts`` that fill ``size`` bytes."""
    taken, n = [], 0
    for text in texts:
        if n >= size:
            break
        taken.append(plain(text))
        n += len(taken[-1]) + 1
    return b" ".join(taken)[:size]


class Classifier:
    """Compresses texts with the dictionary of each language; of equal results, the first language wins."""

    def __init__(self, dictionaries: dict[str, bytes], margins: tuple[float, ...] = MARGINS) -> None:
        self.coders, self.margins = {}, margins
        for lang, content in dictionaries.items():
            made = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            made.precompute_compress(level=LEVEL)
            self.coders[lang] = zstandard.ZstdCompressor(
                dict_data=made, level=LEVEL, write_checksum=False, write_content_size=False, write_dict_id=False
            )

    def predict(self, text: str | None) -> tuple[str, float, float, bool]:
        """Language, score (0 to 1) and margin to the runner-up of a whole text, and whether that margin is enough."""
        letters = plain(text or "")
        if not letters or not self.coders:
            return UNKNOWN, 0.0, 0.0, False
        sizes = self.sizes(letters)
        best = sizes[0][0]
        score = 1 / sum(math.exp(-8 * (n - best) / max(-(-len(letters) // BLOCK), 8)) for n, _ in sizes)
        margin = _lead(sizes) if len(sizes) > 1 else 1.0
        return sizes[0][1], score, margin, margin > self.margins[min(bisect_left(LENGTHS, len(letters)), len(LENGTHS) - 1)]

    def sizes(self, letters: bytes) -> list[tuple[int, str]]:
        """The compressed size with each dictionary, smallest first."""
        blocks = [letters[i : i + BLOCK] for i in range(0, len(letters), BLOCK)]
        return sorted(((sum(len(coder.compress(b)) for b in blocks), lang) for lang, coder in self.coders.items()), key=lambda x: x[0])


def identify_language(docs: DataFrame, languages: Languages, text_col: str = "text") -> DataFrame:
    """``docs`` with ``language``: struct of ``lang``, ``score``, ``margin`` and ``accepted``.

    A text that is NULL or has no letter is ``und`` and not accepted. Repeated rows are judged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(languages))
    made: list[Classifier] = []

    @F.pandas_udf("lang string, score double, margin double, accepted boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(Classifier(*shared.value))
        return pd.DataFrame([made[0].predict(t) for t in texts], columns=["lang", "score", "margin", "accepted"])

    return docs.withColumn("language", judge(F.col(text_col)))


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose language is clear, with their columns as they were.

    Dictionaries are learned from the labels in ``docs``. Texts that are NULL or have no letter go, and so
    do those that fit two languages about equally well. Without any label, no language is known and no row goes.
    """
    rows, (text, lang) = numbered(docs, text_col, lang_col)
    known = learn_languages(rows.select(text.alias("text"), lang.alias("lang")))
    if not known.dictionaries:
        return docs
    judged = identify_language(rows.withColumn("text", text), known)
    return judged.filter("language.accepted").select(*rows.columns).toDF(*docs.columns)


def fold(id_col: Column, folds: int) -> Column:
    """The fold of a document, from a checksum of its id as text."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % folds
