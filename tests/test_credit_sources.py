"""Credits without their source line, by hand and against the ranking of all pairs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from random import Random

from builders import CREDIT, invoice, line, tables
from ordercash.operators.credit_sources import credit_source_candidates


def test_pairs_follow_the_ranking(spark):
    draw, docs, lines = Random(11), [], []
    for doc_id in range(60):
        doc = invoice(doc_id, None, doc_type=CREDIT if doc_id % 3 == 0 else None)
        doc.update(doc_type=CREDIT if doc_id % 3 == 0 else 1400004, billed_id=draw.choice([1, 1, 2, None]))
        doc.update(created_at=dt.datetime(2024, 1, 1) + dt.timedelta(days=draw.randrange(20)))
        docs.append(doc)
        for i in range(3):
            total = draw.choice([None, *range(1, 12), *range(1, 12)])
            credit = doc_id % 3 == 0
            row = line(doc_id * 10 + i, doc_id, None if total is None else str(-total if credit else total), source=9999 if credit else None)
            lines.append(row | dict(product_id=draw.choice([5, 5, 6, None])))
    lines.append(line(5000, 777, "-3", source=9999))  # its document has no header
    lines.append(line(5001, 3, "-3", source=10))  # its source exists

    header, pairs = {d["doc_id"]: d for d in docs}, []
    credits = [x for x in lines if x["source_line_id"] == 9999]
    for c in credits:
        for x in lines:
            a, b = header.get(c["doc_id"]), header.get(x["doc_id"])
            if not a or not b or b["doc_type"] != 1400004 or None in (a["billed_id"], c["product_id"], c["total"], x["total"]):
                continue
            if a["billed_id"] == b["billed_id"] and c["product_id"] == x["product_id"] and b["created_at"] <= a["created_at"]:
                pairs.append((abs(c["total"] + x["total"]), a["created_at"] - b["created_at"], c["line_id"], x["line_id"]))
    taken, accepted = set(), {}
    for gap, _, credit, source in sorted(pairs):
        if ("c", credit) not in taken and ("i", source) not in taken:
            taken |= {("c", credit), ("i", source)}
            accepted[credit] = (source, source // 10, gap)
    want = {(c["line_id"], c["doc_id"], c["total"], *accepted.get(c["line_id"], (None, None, None))) for c in credits}
    got = {tuple(r) for r in credit_source_candidates(tables(spark, {"trade_doc": docs, "trade_line": lines})).collect()}
    assert got == want and len(accepted) > 10


def test_no_broken_credits(spark):
    rows = {"trade_doc": [invoice(1, None)], "trade_line": [line(11, 1, "5"), line(12, 1, str(D(-5)), source=11)]}
    assert credit_source_candidates(tables(spark, rows)).collect() == []
