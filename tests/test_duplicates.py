"""Parties entered twice, on hand-worked rows and against a comparison of all with all."""

from __future__ import annotations

from itertools import combinations
from random import Random

from builders import tables
from ordercash.operators.duplicates import close_names, party_duplicates


def company(party_id, name, siret=None):
    return dict(party_id=party_id, company=dict(name=name, siret=siret, category_id=None), person=None)


def person(party_id, name, first_name):
    return dict(party_id=party_id, company=None, person=dict(name=name, first_name=first_name))


def found(spark, known, pending=()):
    return {tuple(r) for r in party_duplicates(tables(spark, {"party": known, "party_import": list(pending)})).collect()}


def test_hand_worked_pairs(spark):
    known = [
        company(1, "Élan Formation", "123 456 789 00011"),
        company(2, "Atelier du Nord", None),
        company(3, "SARL Bois", "1"),
        person(4, "Martin", "Alex"),
        person(5, "Élan", "Formation"),
        dict(party_id=6, company=None, person=None),
        company(7, None, "  "),
    ]
    pending = [
        company(1, "Atelier du Nord", None),  # already known under another name
        company(11, "Quite another name", "12345678900011"),
        company(12, "ATELIER  DU-NORT", "2"),
        company(13, "SARL Bais", None),
        person(14, "MARTIN ", "Âlex"),
        company(15, "Elan formation", "9"),
    ]
    assert found(spark, known, pending) == {(1, 11, True, None), (2, 12, False, 1), (4, 14, False, 0)}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_pairs_equal_a_comparison_of_all(spark):
    draw, names = Random(3), []
    for length in (5, 9, 10, 11, 19, 20, 21, 29, 30, 31, 45) * 2:
        name = "".join(draw.choices("abcd", k=length))
        names.append(name)
        for _ in range(5):
            text = list(name)
            for _ in range(draw.randrange(4)):
                at = draw.randrange(len(text))
                text[at : at + draw.randrange(2)] = draw.choices("abcd", k=draw.randrange(3))
            names.append("".join(text))
    want = set()
    for (i, a), (j, b) in combinations(enumerate(names), 2):
        shorter = min(len(a), len(b))
        if (edits := distance(a, b)) <= (shorter >= 10) + (shorter >= 20) and shorter:
            want.add((i, j, False, edits))
    assert found(spark, [company(i, name) for i, name in enumerate(names)]) == want


def test_lists_of_shortened_names_are_never_broadcast(spark, scratch):
    rows = [(True, "etablissements du nord"), (True, "etablissement du nord"), (False, "quite another person")]
    spark.createDataFrame(rows, "is_company boolean, name string").write.parquet(f"{scratch}/names")
    close = close_names(spark.read.parquet(f"{scratch}/names"))
    broadcasts = close._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[1:]
    assert [tuple(r) for r in close.collect()] == [(True, "etablissement du nord", "etablissements du nord", 1)]
    assert not any("Generate explode" in part.split("Exchange")[0].split("BroadcastHashJoin")[0] for part in broadcasts)
