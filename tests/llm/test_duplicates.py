"""Exact and near copies against brute force, and connected components against a plain search."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordercash.llm import exact_dedup, similar_texts, store
from ordercash.operators.components import components


def _bare(text):
    return "".join((text or "").encode().decode().translate({c: None for c in (32, *range(9, 14))}))


def test_exact_groups(odd):
    rows = exact_dedup.exact_groups(odd).collect()
    plain = odd.collect()
    for r in rows:
        text = next(_bare(p["text"]) for p in plain if p["doc_id"] == r["doc_id"])
        same = [p for p in plain if _bare(p["text"]) == text]
        best = min(same, key=lambda p: (-len(p["text"] or ""), p["doc_id"] is None, p["doc_id"] or 0))
        assert (r["keep_id"], r["group_size"], r["kept"]) == (best["doc_id"], len(same), r["doc_id"] == best["doc_id"])


def test_runs_merge_in_several_rounds(spark):
    texts = spark.range(300, numPartitions=9).selectExpr("id doc_id", "cast(id % 7 as string) text")
    runs = texts.select("doc_id", exact_dedup.digest(texts.text).alias("digest"), exact_dedup.rank(texts.doc_id, texts.text).alias("rank"))
    merged = exact_dedup.merge_runs(runs.selectExpr("*", "spark_partition_id() run"), fan_in=2).collect()
    assert sorted(r["best"]["id"] for r in merged) == list(range(7)) and sum(r["group_size"] for r in merged) == 300


def test_drop_copies_leaves_one_row_of_each_text(odd):
    left = exact_dedup.drop_copies(odd.union(odd))
    texts = [_bare(r["text"]) for r in left.collect()]
    assert left.columns == odd.columns and len(texts) == len(set(texts)) == len({_bare(r["text"]) for r in odd.collect()})
    assert exact_dedup.drop_copies(odd.limit(0)).count() == 0


def _near_copies():
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(5000)}"
    rows = []
    for base in range(12):
        text = [word() for _ in range(rng.choice([4, 9, 60, 300]))]
        for _ in range(rng.choice([1, 3, 60])):
            copy = list(text)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy)))
    return rows


def _brute_force(rows):
    sets, group = {}, {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
        group[i] = i
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK", 2_000)  # so that clusters are split
    monkeypatch.setattr(similar_texts, "FREQUENT", 10)
    rows = _near_copies() + [(9001, None), (9002, ""), (9003, " \n")]
    found = similar_texts.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _brute_force(rows)


def test_drop_similar_keeps_odd_rows(odd):
    left = similar_texts.drop_similar(odd)
    assert left.columns == odd.columns
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 1, 4, 5, 6, 7, 8, 9]
    assert similar_texts.drop_similar(odd.limit(0)).count() == 0


def test_different_texts_under_one_id_stay(spark):
    text = "a text with more than a few words in it"
    docs = spark.createDataFrame([(1, text), (7, text), (7, "quite another one"), (7, "and a third"), (8, "last")], "doc_id long, text string")
    left = [r["text"] for r in similar_texts.drop_similar(docs).collect()]
    assert sorted(left) == sorted([text, "quite another one", "and a third", "last"])


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_rows_without_a_match_stay_in_their_partition(spark, monkeypatch, how):
    monkeypatch.setattr(store, "BROADCAST_ROWS", 5)
    rows = spark.range(0, 4000, 1, 7).selectExpr("nullif(id, 9) key", "id", "spark_partition_id() part")
    few = spark.createDataFrame([(i, -i) for i in range(0, 400, 10)] + [(20, 1), (-5, 0), (None, 7)], "_key long, other long")
    found = store.join_few(rows, F.col("key"), few, how)
    plain = rows.join(few, F.col("key").eqNullSafe(F.col("_key")), how)
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))
    if how != "inner":
        moved = found.filter("id >= 400").groupBy((F.spark_partition_id() - F.col("part")).alias("by")).count()
        assert moved.agg(F.max("count")).first()[0] > 0.85 * 3600


def test_large_results_drop_the_same_texts(spark, monkeypatch):
    docs = spark.createDataFrame(_near_copies(), "doc_id long, text string")
    docs = docs.union(docs.selectExpr("doc_id + 1000", "text"))
    want = [sorted(map(tuple, drop(docs).collect())) for drop in (similar_texts.drop_similar, exact_dedup.drop_copies)]
    monkeypatch.setattr(store, "BROADCAST_ROWS", 2)
    assert [sorted(map(tuple, drop(docs).collect())) for drop in (similar_texts.drop_similar, exact_dedup.drop_copies)] == want


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_texts_that_quote_one_passage_are_no_candidates(spark):
    """Each set has ten n-grams of its own and one that all have; two of them share all but one."""
    rows = [(gram, i, 50, 3) for i in range(100) for gram in (-1, *range(100 * i + 1, 100 * i + 11))]
    rows += [(gram, 1000, 50, 3) for gram in (-1, *range(1, 10))]
    links = similar_texts.candidate_links(spark.createDataFrame(rows, "gram long, set_id long, n int, need int"))
    assert [tuple(r) for r in links.collect()] == [(0, 1000)]


def test_texts_with_nothing_but_frequent_ngrams_are_candidates(spark):
    """Sets of a similar size meet, and much larger ones that quote them don't."""
    rows = [(gram, i, 10, 2) for i in range(30) for gram in (-1, -2, -3)]
    rows += [(gram, i, 900, 29) for i in range(30, 60) for gram in (-1, -2, -3)]
    links = similar_texts.candidate_links(spark.createDataFrame(rows, "gram long, set_id long, n int, need int"))
    assert {r[1] for r in links.collect()} == set(range(30))
