"""Pairing of present and drafted lines, by hand and against all possible pairings."""

from __future__ import annotations

from decimal import Decimal as D
from itertools import permutations
from random import Random

from builders import invoice, line, order, tables
from ordercash.operators.amendments import amendment_pairs, changes_of_pairs, pair_lines

LINE = "doc_id long, product_id long, line_id long, total decimal(18,2)"


def draft(line_id, doc_id, total, product=500):
    return dict(draft_line_id=line_id, doc_id=doc_id, product_id=product, total=None if total is None else D(total))


def test_hand_worked_amendment(spark):
    rows = {
        "trade_doc": [order(1, status=1400029), order(2), invoice(3, None)],
        "trade_line": [line(11, 1, "100"), line(12, 1, "250"), line(13, 1, None), line(21, 2, "9"), line(31, 3, "5")],
        "draft_line": [draft(1, 1, "100"), draft(2, 1, "240"), draft(3, 1, "0"), draft(4, 1, "70"), draft(5, 1, "8", None), draft(6, 3, "5"), draft(7, 9, "5")],
    }
    pairs = amendment_pairs(tables(spark, rows))
    assert {(r["line_before"], r["line_after"]) for r in pairs.collect()} == {(11, 1), (12, 2), (13, 3), (None, 4), (None, 5)}
    got = {r["product_id"]: tuple(r)[2:] for r in changes_of_pairs(pairs).collect()}
    assert got == {500: (2, 1, 1, 0, D("10.00"), D("350.00"), D("410.00")), None: (0, 0, 1, 0, D("0.00"), D("0.00"), D("8.00"))}


def test_pairs_are_the_cheapest_of_all(spark):
    draw, sides = Random(5), ([], [])
    for doc in range(120):
        for side in sides:
            side.append([draw.randrange(9) for _ in range(draw.randrange(6))])
    frames = [
        spark.createDataFrame([(doc, None if doc % 2 else 7, 10 * doc + i, D(v)) for doc, vs in enumerate(side) for i, v in enumerate(vs)], LINE)
        for side in sides
    ]
    want = {}
    for doc, (a, b) in enumerate(zip(*sides, strict=True)):
        few, many = sorted((a, b), key=len)
        if many:
            options = [list(zip(few, p, strict=True)) for p in permutations(many, len(few))]
            cost, equal = min((sum(abs(x - y) for x, y in o), -sum(x == y for x, y in o)) for o in options)
            want[doc] = (-equal, len(few) + equal, max(len(b) - len(a), 0), max(len(a) - len(b), 0), cost, sum(a), sum(b))
    forth = {r["doc_id"]: tuple(r)[2:] for r in changes_of_pairs(pair_lines(*frames)).collect()}
    back = {r["doc_id"]: tuple(r)[2:] for r in changes_of_pairs(pair_lines(*reversed(frames))).collect()}
    assert forth == want
    assert back == {doc: (k, c, r, a, d, after, before) for doc, (k, c, a, r, d, before, after) in want.items()}
