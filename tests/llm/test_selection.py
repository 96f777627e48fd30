"""Quality rules, personal data, mixing and sharding."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ordercash.llm import mixing, personal_data, quality_rules, sharding


def _repeated(words):
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(inside)


def test_counts_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice(["a ", "b ", "c\n", "d#$ ", "\n", " \t\n", "a b c d e f g h i\n"]) for _ in range(rng.randrange(60)))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("x"), "source": F.lit("y")})
    for r in quality_rules.judge_quality(docs).collect():
        text = rows[r["doc_id"]][1]
        words, lines = text.split(), [x for x in text.split("\n") if x.split()]
        assert r["n_words"] == len(words) and r["word_chars"] == sum(map(len, words))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text)) and r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == _repeated(words)
        assert r["base_failed"] == (len(words) < 20 or 100 * _repeated(words) > 30 * len(words))


def test_thresholds_follow_the_source(spark):
    # Marks are usual in source "code" and odd in "news".
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(w + ("++;" if i % 2 else "") for w in words) + f" {i}", "en", "code" if i % 2 else "news") for i in range(600)]
    rows += [(1000, " ".join(w + "++;" for w in words), "en", "news")]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept.pop(1000) and all(kept.values())


def test_limits_withstand_many_poor_texts(spark):
    # Made-up junk: 30 % of source "a" and all of the small source "b" are full of marks; some words are absurdly long or short.
    text = lambda i, word: " ".join(word.format(chr(97 + k % 26) * (1 + k % 3), k) for k in range(i % 50, i % 50 + 40))
    rows = [(i, text(i, "{}w{}..." if i % 10 < 3 else "{}w{}"), "en", "a") for i in range(3000)]
    rows += [(i, text(i, "{}w{}..."), "en", "b") for i in range(3000, 3300)]
    rows += [(9000, text(1, "{}" + "x" * 60 + "{}"), "en", "a"), (9001, " ".join("abcdefghijklmnopqrstuvwxyz"), "en", "a")]
    kept = {r["doc_id"] for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).filter("kept").collect()}
    assert kept == {i for i in range(3000) if i % 10 >= 3}


def test_odd_rows_are_judged_and_searched(odd):
    assert quality_rules.judge_quality(odd).count() == personal_data.find_personal_data(odd).count() == odd.count()
    none = odd.limit(0)
    assert quality_rules.judge_quality(none).count() == personal_data.find_personal_data(none).count() == 0


#: Made-up addresses and numbers.
PIECES = ["a", "b.c", "@", "x@y.co", "_", ".", "12.3.4.5", "256", "4111111111111111", "4111 1111-1111 1111", " ", "-", "+1 (504) 555-2652", "é", "😀", "9" * 7]


def _luhn(number):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


def _spans(text):
    find = lambda kind, pattern, good: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if good(m.group())]
    bare = lambda s: re.sub("[^0-9]", "", s)
    return ",".join(
        find("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool)
        + find("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) < 256 for x in s.split(".")))
        + find("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(bare(s)) <= 19 and _luhn(bare(s)))
        + find("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(bare(s)) <= 15)
    )


def test_certain_spans_equal_plain_patterns(spark):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choice(PIECES) for _ in range(rng.randrange(14)))) for i in range(1500)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    for r in found.select("doc_id", personal_data.written(F.col("base")).alias("spans")).collect():
        assert r["spans"] == _spans(rows[r["doc_id"]][1])


def test_announced_secrets_are_added(spark):
    rng = random.Random(6)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))  # no real keys
    rows = [(i, f'word word token = "{key()}" word' if i % 2 else "nothing to see in fileversion2release3candidate4") for i in range(80)]
    added = {r["doc_id"]: r["added"] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(len(spans) == i % 2 for i, spans in added.items())


def test_announced_numbers_are_told_from_timestamps(spark):
    # Made-up personal numbers among many timestamps.
    rows = [(i, f"SSN: {100 + i % 800}-{10 + i % 89}-{1000 + i}" if i % 40 == 0 else f"it ran at 2024-01-{10 + i % 20} 10:{10 + i % 50} again") for i in range(4000)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"] for r in found.filter(F.size("added") > 0).collect()} == set(range(0, 4000, 40))


def test_poisson_copies_reach_the_target_shares(spark):
    docs = spark.range(40_000).selectExpr("id doc_id", "if(id % 10 < 9, 'big', 'small') source")
    mixed = mixing.poisson_mix(docs, weights={"big": 1, "small": 3})
    n = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["small"] / 30_000 - 1) < 0.03 and abs(n["big"] / 10_000 - 1) < 0.03
    # At a rate of 10000/36000 a document is left out with probability exp(-rate).
    assert abs(mixed.filter("source = 'big'").select("doc_id").distinct().count() / 36_000 - (1 - 2.718281828 ** (-10 / 36))) < 0.01


def test_mixing_odd_rows(odd):
    mixed = mixing.poisson_mix(odd, epochs=50)
    assert mixed.columns == [*odd.columns, "copy_no", "copy_rate"]
    assert {r["source"] for r in mixed.collect()} == {"a", "b", None}
    assert mixing.poisson_mix(odd, weights={}).count() == mixing.poisson_mix(odd.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark, odd):
    docs = spark.range(3000).selectExpr("id doc_id", "if(id % 3 = 0, 'same text', repeat('x', cast(id % 500 as int))) text")
    rows = sharding.shard_documents(docs, 7).collect()
    size, slots = [0] * 7, [[] for _ in range(7)]
    for r in rows:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == 3000 and max(size) < 1.02 * min(size) and all(sorted(s) == list(range(len(s))) for s in slots)
    assert sharding.shard_documents(odd).count() == odd.count() and sharding.shard_documents(odd.limit(0)).count() == 0
