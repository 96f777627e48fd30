"""Quality rules whose thresholds follow the data.

Fixed cutoffs suit one language or source and fail another. Here the signals of
every document go into quantile sketches, one for each language and source; the
sketches of a language merge into one for sources with few documents, and those
of all languages into one for languages with few. A document is dropped when a
signal lies further from the clean part of its kind than the usual spread allows.

Poor texts may be a large part of a source and mostly lie above the others. Upper
limits therefore start at the lower quartile, lower ones at the median, and the spread
is that of the narrower half. The merged sketches bound the limits of each source, in
case most of it is poor.

Words are separated by white space. All signals are worked out inside the row of
a document, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercash.llm.store import SPACE, broadcast_if_small, let
from ordercash.sources.working import materialise

WINDOW = 8
#: Signals and the least distance from the quartile at which a document can be dropped.
SLACK = {"symbols_per_word": 0.3, "marks_per_word": 1.0, "dup_line_share": 0.5, "repeat_share": 0.2, "chars_per_word": 3.0}
#: The signal that can also be too low.
TWO_SIDED = "chars_per_word"
#: A document is out beyond this many times the distance from the median to the nearer quartile.
SPREADS = 7.0
#: A source may lie this many times ``SLACK`` beyond the given quantile of its language: a style that half the
#: documents share is no fault, and poor texts may be two fifths of them.
APART, SHARED = 1.5, 0.6
#: Fewer documents than this borrow the sketch one level up.
LEAST_DOCS = 200


def repeated_words(words: Column) -> Column:
    """How many words lie in an 8-word window that occurs more than once in ``words``."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered(h)))
    )


def _covered(hashes: Column) -> Column:
    """Words in the windows whose hash occurs again, each counted once."""
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def again(rows: Column) -> Column:
        same = F.filter(rows, lambda r, i: F.coalesce(F.get(rows, i - 1)["h"] == r["h"], F.lit(False)) | F.coalesce(F.get(rows, i + 1)["h"] == r["h"], F.lit(False)))
        return F.array_sort(F.transform(same, lambda r: r["i"]))

    def words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda a, g: a + g)

    return let(let(ordered, again), words)


def signals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The counts of each document: words, their characters, symbols, marks, repeated lines and repeated words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    has_word = r"[^\x20\x09-\x0D]"
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(has_word))

    def counts(words: Column) -> Column:
        return let(
            F.array_join(words, ""),
            lambda joined: let(
                F.regexp_replace(joined, r"[\p{L}\p{M}\p{N}]+", ""),
                lambda marks: F.struct(
                    F.size(words).cast("long").alias("n_words"),
                    F.length(joined).cast("long").alias("word_chars"),
                    F.length(marks).cast("long").alias("n_marks"),
                    F.length(F.regexp_replace(marks, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                    repeated_words(words).cast("long").alias("n_repeat_words"),
                ),
            ),
        )

    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(lang_col).alias("lang"),
        F.col(source_col).alias("source"),
        let(F.array_remove(F.split(text, SPACE), ""), counts).alias("c"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("l"),
    ).select("doc_id", "lang", "source", "c.*", F.col("l.n").cast("long").alias("n_lines"), F.col("l.dup").alias("n_dup_lines"))


def _ratios() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "chars_per_word": F.col("word_chars") / words,
    }


def thresholds(measured: DataFrame) -> DataFrame:
    """The highest accepted value of each signal for every language and source, and the lowest of ``TWO_SIDED``.

    One pass fills a sketch for each (language, source); coarser levels only merge sketches.
    """
    names = list(SLACK)
    fine = materialise(
        measured.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(F.col(s).cast("double")).alias(s) for s in names)
        ),
        "sketches",
    )
    merged = [F.kll_merge_agg_double(s).alias(f"{s}_up") for s in names]
    by_lang = fine.groupBy(F.col("lang").alias("up_lang")).agg(F.sum("n").alias("n_up"), *merged)
    whole = fine.agg(*(F.kll_merge_agg_double(s).alias(f"{s}_all") for s in names))

    def limits(name: str) -> list[Column]:
        wide = F.when(F.col("n_up") >= LEAST_DOCS, F.col(f"{name}_up")).otherwise(F.col(f"{name}_all"))
        own = F.when(F.col("n") >= LEAST_DOCS, F.col(name)).otherwise(wide)
        reach, wide_reach = _reach(own, SLACK[name]), _reach(wide, APART * SLACK[name])
        most = F.least(_quantile(own, 0.25) + reach, _quantile(wide, SHARED) + wide_reach).alias(f"{name}_limit")
        least = F.greatest(_quantile(own, 0.5) - reach, _quantile(wide, 1 - SHARED) - wide_reach).alias(f"{name}_least")
        return [most, least] if name == TWO_SIDED else [most]

    return (
        fine.join(by_lang, F.col("lang").eqNullSafe(F.col("up_lang")))
        .join(F.broadcast(whole))  # one row
        .select("lang", "source", *(x for name in names for x in limits(name)))
    )


def _quantile(sketch: Column, share: float) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit(share))


def _reach(sketch: Column, slack: float) -> Column:
    """How far beyond a quantile of its kind a value may lie."""
    lower, middle, upper = (_quantile(sketch, q) for q in (0.25, 0.5, 0.75))
    return F.greatest(SPREADS * F.least(middle - lower, upper - middle), F.lit(slack))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Each document's counts, whether it fails the base rules, and whether it is kept.

    Base rules: at least 20 words, and at most 30 % of them in repeated windows. A document that passes
    them is kept unless a signal is beyond the limits of its language and source. NULL and empty texts have
    no words and fail. NULL languages and sources are kinds of their own. Repeated rows are judged alike.
    """
    measured = materialise(signals(docs, id_col, text_col, lang_col, source_col).withColumns(_ratios()), "signals")
    limits = thresholds(measured).withColumnsRenamed({"lang": "k_lang", "source": "k_source"})
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    within = F.col(TWO_SIDED) >= F.col(f"{TWO_SIDED}_least")
    for name in SLACK:
        within &= F.col(name) <= F.col(f"{name}_limit")
    kind = F.col("lang").eqNullSafe(F.col("k_lang")) & F.col("source").eqNullSafe(F.col("k_source"))
    return measured.join(broadcast_if_small(materialise(limits, "limits")), kind).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & within).alias("kept"),
        *(F.col(c) for name in SLACK for c in (name, f"{name}_limit")), f"{TWO_SIDED}_least",
    )
