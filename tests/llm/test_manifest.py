"""The manifest against a plain recomputation of the same tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ordercash.llm import manifest

FIELDS = ["doc_id", "source", "lang", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last digest over ``nodes``, and for each the digests left and right of it on every level."""
    paths = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, covered = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for place, leaves in enumerate(under[at : at + 16]):
                for leaf in leaves:
                    paths[leaf].append(("".join(run[:place]), "".join(run[place + 1 :])))
            above.append(digest(*run))
            covered.append([leaf for leaves in under[at : at + 16] for leaf in leaves])
        nodes, under = above, covered
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    """Rows of (doc_id, leaf, subroot, root, proof)."""
    groups: dict = {}
    for row in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf, row[0]))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = [levels([leaf for _, leaf, _ in sorted(groups[g], key=lambda x: x[:2])]) for g in order]
    root, tops = levels([subroot for subroot, _ in built])
    out = []
    for group, (subroot, paths), top in zip(order, built, tops, strict=True):
        for (_, leaf, doc_id), path in zip(sorted(groups[group], key=lambda x: x[:2]), paths, strict=True):
            out.append((doc_id, leaf, subroot, root, digest(*(a + b for a, b in [*path, *top]))))
    return out


def corpus(sizes: dict) -> list[tuple]:
    return [(i * 7 % 10_007, source, None if i % 5 else "fr", f"Text {i} é") for source, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize(
    "sizes", [{"a": 1}, {"a": 16}, {"a": 17, None: 1}, {None: 300, "b": 1, "": 40, "é": 16}, {f"s{i}": 1 + i % 3 for i in range(40)}]
)
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = corpus(sizes)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string").repartition(5)
    proven = manifest.prove_rows(docs, FIELDS, keep=["doc_id"])
    got = proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")), manifest.fold(F.col("leaf"), F.col("path")).alias("folded")
    ).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected(rows))
    assert all(r["folded"] == r["root"] for r in got)


def test_an_altered_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame(corpus({"a": 40, "b": 3}), "doc_id long, source string, lang string, text string")
    altered = docs.withColumn("other", manifest.row_digest("doc_id", "source", "lang", F.lower("text")))
    proven = manifest.prove_rows(altered, FIELDS, keep=["other"])
    assert proven.filter(manifest.fold(F.col("other"), F.col("path")) == F.col("root")).count() == 0


def test_odd_rows(odd):
    proven = manifest.prove_rows(odd, odd.columns, keep=["doc_id", "digest"])
    rows = proven.select("doc_id", "digest", "root", manifest.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(rows) == odd.count() and all(r["folded"] == r["root"] and r["digest"] == "own" for r in rows)
    assert manifest.prove_rows(odd.limit(0), odd.columns).count() == 0
